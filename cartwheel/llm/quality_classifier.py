"""A quality score for documents, learnt from labelled ones.

Statistics of a text (lengths, letter and sign shares, repetition) are mapped
to random Fourier features, whose inner products approximate a Gaussian
kernel; ridge regression on them is a kernel classifier whose cost is linear in
the documents. Its normal equations are sums over documents, so every
partition adds up its own part. Isotonic regression on labelled documents that
the fit hasn't seen turns the regression value into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import text as T
from cartwheel.llm.files import store

#: Labelled documents that a fit uses at most; of more, an even sample by hash.
MAX_LABELLED = 200_000
FOURIER_FEATURES = 384
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
#: Partitions whose parts of the normal equations go to the driver, under 2 MB each.
PARTS = 16

_CLASSES = {
    "letters": [b for b in range(0x80) if chr(b).isalpha()] + list(range(0xC0, 0x100)),
    "capitals": [b for b in range(0x80) if chr(b).isupper()],
    "digits": list(b"0123456789"),
    "sentence_signs": list(b".,;:?'\"()-"),
    "other_signs": [b for b in range(0x21, 0x7F) if not chr(b).isalnum() and b not in b".,;:?'\"()-"],
    "foreign_bytes": list(range(0x80, 0x100)),
}
_MEMBERS = np.zeros((len(_CLASSES), 256), bool)
for _row, _bytes in zip(_MEMBERS, _CLASSES.values()):
    _row[_bytes] = True


N_STATISTICS = len(_CLASSES) + 9


def block_statistics(block: T.Block) -> np.ndarray:
    """One row of statistics for every text of a block; texts without words get zeros."""
    found, lines = T.words(block), T.words(block, T.LINE_BREAK)
    n_bytes = np.maximum(1, np.diff(block.bounds))
    n_words, n_lines = np.diff(found.bounds), np.diff(lines.bounds)
    some_words, some_lines = np.maximum(1, n_words), np.maximum(1, n_lines)
    shares = [T.counts(member[block.data], block.bounds) / n_bytes for member in _MEMBERS]

    owner, lengths = T.owners(found.bounds), found.ends - found.starts
    word_length = T.counts(lengths, found.bounds) / some_words
    spread = np.sqrt(np.maximum(0, T.counts(lengths * lengths, found.bounds) / some_words - word_length**2))
    ends_signed = _MEMBERS[4][block.data[np.maximum(found.ends, 1) - 1]] if len(lengths) else np.zeros(0, bool)
    next_equal = np.zeros(len(owner), bool)
    next_equal[:-1] = (found.hashes[1:] == found.hashes[:-1]) & (owner[1:] == owner[:-1])
    _, repeats = T.repeated(found.hashes, owner)
    keys, starts = T.windows(found.hashes, found.bounds, 5)
    window_owner = owner[starts]
    _, window_repeats = T.repeated(keys, window_owner)
    line_owner = T.owners(lines.bounds)
    _, line_repeats = T.repeated(lines.hashes, line_owner)
    texts = len(block.bounds) - 1
    columns = [
        np.log1p(n_words) / 3,
        *(4 * share for share in shares),
        np.minimum(word_length, 40) / 4,
        np.minimum(spread, 40) / 4,
        2 * T.counts(ends_signed, found.bounds) / some_words,
        4 * T.counts(next_equal, found.bounds) / some_words,
        T.counts(repeats, found.bounds) / some_words,
        3 * np.bincount(window_owner[window_repeats], minlength=texts) / some_words,
        3 * np.bincount(line_owner[line_repeats], minlength=texts) / some_lines,
        np.log1p(n_words / some_lines) / 3,
    ]
    table = np.stack(columns, 1)
    table[n_words == 0] = 0
    return table


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each whole text (null: empty); other columns aren't looked at."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in T.blocks(batch["text"]):
                table = block_statistics(block).astype(np.float32)
                offsets = pa.array(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1])
                rows = pa.ListArray.from_arrays(offsets, pa.array(table.ravel()))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(block.first, len(table)), rows], ["doc_id", "statistics"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, statistics array<float>")


def _table(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch["statistics"].flatten(), np.float64).reshape(batch.num_rows, -1)


class Classifier(NamedTuple):
    """Means and scales of the statistics, the Fourier projection, ridge weights and calibration points."""

    centre: np.ndarray
    scale: np.ndarray
    projection: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    values: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        waves = np.cos((statistics - self.centre) / self.scale @ self.projection + self.phase)
        return np.hstack((waves * np.sqrt(2 / len(self.phase)), np.ones((len(statistics), 1))))

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of good quality; a trace of the raw value keeps the order within a calibration step."""
        raw = self.raw(statistics)
        return 0.998 * np.interp(raw, self.knots, self.values) + 0.002 * np.clip(raw, 0, 1)


def isotonic(raw: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing fit of labels to raw values: centres and means of its steps."""
    steps: list[list[float]] = []  # labels summed, rows, raw values summed
    order = np.argsort(raw, kind="stable")
    for value, label in zip(raw[order].tolist(), labels[order].tolist()):
        steps.append([label, 1, value])
        while len(steps) > 1 and steps[-2][0] * steps[-1][1] >= steps[-1][0] * steps[-2][1]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    total = np.array(steps)
    # All means are drawn in alike, by one row of each label spread over all rows: off 0 and 1, and still rising.
    return total[:, 2] / total[:, 1], (total[:, 0] / total[:, 1] * len(raw) + 1) / (len(raw) + 2)


def fit(labelled: DataFrame, max_labelled: int = MAX_LABELLED, seed: int = 7) -> Classifier:
    """Learn from rows of ``statistics`` and ``label`` (0 or 1; null labels are left out).

    At most about ``max_labelled`` rows are used: more are sampled evenly by a
    hash of their doc_id. A quarter of them only calibrates. Without rows of
    both labels, every document gets the share of label 1 (0.5 without any).
    """
    labelled = labelled.where("label is not null")
    size, good = labelled.agg(F.count("*"), F.sum("label")).first()
    if not size or good in (0, size):
        share = 0.5 if not size else good / size
        nothing = np.zeros(N_STATISTICS)
        return Classifier(nothing, nothing + 1, nothing[:, None], np.zeros(1), np.zeros(2), np.zeros(1), np.array([float(share)]))
    dice = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    kept = min(1.0, max_labelled / size)
    sample = labelled.where(dice < kept).withColumn("fits", dice < 0.75 * kept).coalesce(PARTS)

    width = N_STATISTICS
    moments = sample.select([F.avg(F.col("statistics")[i]) for i in range(width)] + [F.stddev_pop(F.col("statistics")[i]) for i in range(width)]).first()
    centre, scale = np.array(moments[:width], float), np.maximum(np.array(moments[width:], float), 0.02)
    random = np.random.default_rng(seed)
    start = Classifier(
        centre, scale,
        random.normal(size=(width, FOURIER_FEATURES)) / KERNEL_WIDTH,
        random.uniform(0, 2 * np.pi, FOURIER_FEATURES),
        np.zeros(FOURIER_FEATURES + 1), np.zeros(1), np.zeros(1),
    )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOURIER_FEATURES + 1, FOURIER_FEATURES + 2))
        for batch in batches:
            features, label = start.features(_table(batch)), np.asarray(batch["label"], float)
            total += features.T @ np.hstack((features, label[:, None]))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = sample.where("fits").select("statistics", "label").mapInArrow(add_up, "total binary").collect()
    total = sum(np.frombuffer(part["total"]).reshape(FOURIER_FEATURES + 1, -1) for part in parts)
    gram, target = total[:, :-1], total[:, -1]
    weights = np.linalg.solve(gram + RIDGE * max(gram[-1, -1], 1) / FOURIER_FEATURES * np.eye(len(gram)), target)
    fitted = start._replace(weights=weights)

    held = sample.where("not fits").select("statistics", "label").toArrow()
    if not held.num_rows:
        return fitted._replace(knots=np.array([0.0, 1.0]), values=np.array([0.0, 1.0]))
    table = np.asarray(held["statistics"].combine_chunks().flatten(), np.float64).reshape(held.num_rows, -1)
    knots, values = isotonic(fitted.raw(table), np.asarray(held["label"], float))
    return fitted._replace(knots=knots, values=values)


def learn(statistics: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> Classifier:
    """Fit to the ``quality`` (0 or 1) that ``labels`` gives to some documents of ``statistics``.

    ``learn_from`` restricts the labels used, by a condition on doc_id.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("label"))
    known = known if learn_from is None else known.where(learn_from)
    return fit(statistics.join(known, "doc_id"))


def score(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """doc_id and ``score``, the probability of good quality, of every document.

    Each text is read once. See ``learn`` for the labels.
    """
    statistics = store(document_statistics(docs), "quality_classifier")
    model = docs.sparkSession.sparkContext.broadcast(tuple(learn(statistics, labels, learn_from)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = Classifier(*model.value)
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(fitted.score(_table(batch)))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return statistics.mapInArrow(apply, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, labels: DataFrame, least: float, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``least``.

    About ``max_labelled`` labels are drawn first and sent to the documents, so
    that no text is shuffled to meet its label.
    """
    known = labels.where("quality is not null")
    size = known.count()
    dice = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    few = F.broadcast(known.where(dice < min(1.0, max_labelled / max(size, 1))))
    labelled = docs.join(few.select("doc_id").distinct(), "doc_id", "left_semi")
    model = docs.sparkSession.sparkContext.broadcast(tuple(learn(store(document_statistics(labelled), "quality_classifier"), few)))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = Classifier(*model.value)
        for batch in batches:
            for block in T.blocks(batch["text"]):
                good = fitted.score(block_statistics(block).astype(np.float32)) >= least
                yield batch.slice(block.first, len(good)).filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)
