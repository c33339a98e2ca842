"""Language identification with character language models.

Every language gets an interpolated Kneser-Ney model over its lower-cased
letters. A document belongs to the language whose model gives it the lowest
cross-entropy per letter. Documents that fit no language as well as known
text does are rejected.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import text as T

UNDETERMINED = "und"
ORDER = 5
DISCOUNT = 0.75
#: Training text per language at most; of more, an even sample of documents by hash.
MAX_TRAINING_BYTES = 4_000_000
#: Of the training documents, the share that only calibrates.
CALIBRATION_SHARE = 0.25
#: Cross-entropy beyond that of this share of known documents, plus a margin in bits, is rejected.
ACCEPTED_SHARE = 0.995
MARGIN_BITS = 1.0

#: Different letters that the models tell apart; five of them fit into 64 bits.
LETTERS = 1 << 12
_BITS = np.uint64(12)
_SPACE = 1
_PAD = " " * (ORDER - 1)


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters of each text, single spaces between words and ``_PAD`` behind them, as code points.

    Returns those of all texts and where each text begins. The padding keeps
    the n-grams of a text apart from those of the text before it.
    """
    lowered = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    words = pc.replace_substring_regex(lowered, r"[^\p{L}\p{M}]+", " ")
    nothing, pad = pa.scalar("", pa.large_string()), pa.scalar(_PAD, pa.large_string())
    closed = pc.binary_join_element_wise(pc.utf8_trim(words, " "), nothing, pad)
    _, offsets, data = closed.buffers()
    bounds = np.frombuffer(offsets, np.int64)[closed.offset : closed.offset + len(closed) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32), characters[bounds - bounds[0]]


def alphabet(points: np.ndarray) -> np.ndarray:
    """A number for every code point: the most frequent ones of ``points`` have their own, all others share 0."""
    kinds, counts = np.unique(points, return_counts=True)
    numbers = np.zeros(0x110000, np.uint16)
    numbers[kinds[np.argsort(-counts, kind="stable")][: LETTERS - 2]] = np.arange(2, 2 + min(len(kinds), LETTERS - 2))
    numbers[0x20] = _SPACE
    return numbers


def grams(data: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` letters up to every position, as one number each; a text begins as after a space."""
    padded = np.concatenate((np.full(order - 1, _SPACE, np.uint16), data)).astype(np.uint64)
    found = np.zeros(len(data), np.uint64)
    for place in range(order):
        found = found << _BITS | padded[place : place + len(data)]
    return found


class Level(NamedTuple):
    """The n-grams of one order that occurred, ascending, with their probability in the model."""

    keys: np.ndarray
    probability: np.ndarray


class Contexts(NamedTuple):
    """The contexts of one order, ascending, with the weight that goes to the next lower order."""

    keys: np.ndarray
    weight: np.ndarray


class Model(NamedTuple):
    """Interpolated Kneser-Ney over numbered letters, from order 1 up, in sorted arrays."""

    levels: list[Level]
    contexts: list[Contexts]

    def probability(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Probability of the last letter of each n-gram after the letters before it."""
        if not order:
            return np.full(len(keys), 1 / LETTERS)
        mask = np.uint64((1 << int(_BITS) * order) - 1)
        keys = keys & mask
        level, contexts = self.levels[order - 1], self.contexts[order - 1]
        place = np.minimum(np.searchsorted(level.keys, keys), len(level.keys) - 1)
        found = level.keys[place] == keys
        result = np.where(found, level.probability[place], 0.0)
        missed = np.flatnonzero(~found)
        if len(missed):
            before = keys[missed] >> _BITS
            place = np.minimum(np.searchsorted(contexts.keys, before), len(contexts.keys) - 1)
            weight = np.where(contexts.keys[place] == before, contexts.weight[place], 1.0)
            result[missed] = weight * self.probability(keys[missed], order - 1)
        return result


def train(data: np.ndarray) -> Model:
    """Fit a model to the numbered letters of one language.

    The highest order uses how often an n-gram occurred; lower orders use how
    many different letters stood before it, which is what marks Kneser-Ney.
    """
    levels: list[Level] = []
    contexts: list[Contexts] = []
    model = Model(levels, contexts)
    keys = np.sort(grams(data, ORDER))
    tables = {ORDER: np.unique(keys, return_counts=True)}
    for order in range(ORDER - 1, 0, -1):
        longer = tables[order + 1][0]
        tables[order] = np.unique(longer & np.uint64((1 << int(_BITS) * order) - 1), return_counts=True)
    for order in range(1, ORDER + 1):
        keys, counts = tables[order]
        before, first, kinds = np.unique(keys >> _BITS, return_index=True, return_counts=True)
        totals = np.add.reduceat(counts, first)
        weight = DISCOUNT * kinds / totals
        own = np.repeat(np.arange(len(before)), kinds)
        lower = model.probability(keys, order - 1)
        levels.append(Level(keys, (counts - DISCOUNT) / totals[own] + weight[own] * lower))
        contexts.append(Contexts(before, weight))
    return model


class Identifier(NamedTuple):
    """Models by language, joined for scoring: bits of every known highest-order n-gram in each language."""

    languages: list[str]
    models: list[Model]
    numbers: np.ndarray
    keys: np.ndarray
    bits: np.ndarray
    #: Logistic calibration: slope and offset on (margin in bits per letter) x sqrt(letters).
    slope: float
    offset: float
    limits: np.ndarray

    @staticmethod
    def of(languages: list[str], models: list[Model], numbers: np.ndarray) -> "Identifier":
        keys = np.unique(np.concatenate([model.levels[-1].keys for model in models]))
        bits = np.stack([-np.log2(model.probability(keys)) for model in models], 1).astype(np.float32)
        return Identifier(languages, models, numbers, keys, bits, 1.0, 0.0, np.full(len(languages), np.inf))

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per letter of each whole text in each language, and how long its words are together (0: no letters)."""
        result, sizes = [], []
        for block in T.blocks(texts, T.BLOCK_BYTES // 2):
            some = texts.slice(block.first, len(block.bounds) - 1)
            data, bounds = letters(some)
            wanted = grams(self.numbers[data], ORDER)
            lettered = np.asarray(pc.match_substring_regex(some.fill_null(""), r"\p{L}"))  # marks alone are none
            place = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = self.keys[place] == wanted
            missed = np.flatnonzero(~found)
            columns = []
            for language, model in enumerate(self.models):
                bits = self.bits[place, language].astype(np.float64)
                if len(missed):
                    bits[missed] = -np.log2(model.probability(wanted[missed]))
                columns.append(np.add.reduceat(bits, bounds[:-1]) / np.diff(bounds))
            result.append(np.stack(columns, 1))
            sizes.append(np.where(lettered, np.diff(bounds) - len(_PAD), 0))
        return np.concatenate(result), np.concatenate(sizes)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language (-1: no letters), its calibrated probability, and whether the text is accepted."""
        if not len(texts):
            return np.zeros(0, int), np.zeros(0), np.zeros(0, bool)
        bits, sizes = self.entropies(texts)
        best = bits.argmin(1)
        chance = 1 / (1 + np.exp(-np.clip(self.slope * lead(bits, sizes) + self.offset, -30, 30)))
        # Short texts vary more: their limit is wider.
        accepted = (bits.min(1) <= self.limits[best] + MARGIN_BITS * (1 + 10 / np.sqrt(np.maximum(sizes, 1)))) & (sizes > 0)
        return np.where(sizes > 0, best, -1), np.where(sizes > 0, chance, 0.0), accepted


def lead(bits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """By how much the best language beats the second, in bits that grow with the evidence."""
    if bits.shape[1] < 2:
        return np.sqrt(np.maximum(sizes, 1.0))
    two = np.partition(bits, 1, axis=1)
    return (two[:, 1] - two[:, 0]) * np.sqrt(np.maximum(sizes, 1))


def _logistic(x: np.ndarray, right: np.ndarray) -> tuple[float, float]:
    """Slope and offset of P(right | x), by Newton steps; one mistake is added so that it stays finite."""
    x, right = np.append(x, 0.0), np.append(right, 0.0).astype(float)
    table, weights = np.stack((x, np.ones(len(x))), 1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        curve = table.T @ (table * (chance * (1 - chance))[:, None]) + 1e-3 * np.eye(2)
        weights += np.linalg.solve(curve, table.T @ (right - chance) - 1e-3 * weights)
    return max(float(weights[0]), 1e-3), float(weights[1])


def fit(labelled: DataFrame, max_bytes: int = MAX_TRAINING_BYTES, seed: int = 11) -> Identifier | None:
    """Learn from rows of text and lang; rows without either are left out. None without any.

    Of each language, whole documents of about ``max_bytes`` in total are
    used, an even sample by a hash of their doc_id, so the driver gets a
    bounded amount of text however large the corpus is.
    """
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "text", F.col("lang").cast("string"))
    sizes = {row["lang"]: row["size"] for row in usable.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).collect()}
    sizes = {language: size for language, size in sizes.items() if size}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(x) for language, size in sizes.items() for x in (language, min(1.0, max_bytes / size))))
    dice = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    rows = usable.where(dice < share[F.col("lang")]).withColumn("fits", dice >= CALIBRATION_SHARE * share[F.col("lang")]).toArrow()
    texts, langs, fits = (rows[name].combine_chunks() for name in ("text", "lang", "fits"))
    languages, samples = sorted(sizes), []
    for language in list(languages):
        own = pc.equal(langs, language)
        some = texts.filter(pc.and_(own, fits))
        some = some if len(some) else texts.filter(own)
        if not len(some):  # a few very long documents may all lie outside the sample
            some = usable.where(F.col("lang") == language).select("text").limit(1).toArrow()["text"].combine_chunks()
        samples.append(letters(some)[0])
    numbers = alphabet(np.concatenate(samples))
    found = Identifier.of(languages, [train(numbers[sample]) for sample in samples], numbers)
    held = pc.invert(fits)
    texts, langs = texts.filter(held), langs.filter(held)
    if not len(texts):
        return found
    bits, sizes = found.entropies(texts)
    real = np.array([languages.index(x) for x in langs.to_pylist()])
    lettered = sizes > 0
    slope, offset = _logistic(lead(bits, sizes)[lettered], bits.argmin(1)[lettered] == real[lettered])
    limits = []
    for language in range(len(languages)):
        own = bits[(real == language) & (sizes >= 50), language]
        limits.append(np.quantile(own, ACCEPTED_SHARE) if len(own) else np.inf)
    return found._replace(slope=slope, offset=offset, limits=np.array(limits))


def _learn_and_share(labelled: DataFrame) -> Broadcast | None:
    """The fitted models for all tasks; None without any labelled text.

    Fitting takes many times the memory of the models. The allocators would
    keep it for as long as the session lives, so it is handed back here.
    """
    model = fit(labelled)
    if model is None:
        return None
    shared = labelled.sparkSession.sparkContext.broadcast(tuple(model))
    del model
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim is not None:
        trim(0)
    return shared


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """doc_id, lang_pred, score and ``accepted`` of every whole text of ``docs``.

    ``labelled`` (doc_id, text, lang) is what the models learn from. A text that
    is null or has no letter is ``und`` with score 0 and not accepted. Without
    any labelled text, every document is ``und``.
    """
    shared = _learn_and_share(labelled)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None if shared is None else Identifier(*shared.value)
        names = pa.array([*([] if found is None else found.languages), UNDETERMINED])
        for batch in batches:
            if found is None:
                best, chance, accepted = np.full(batch.num_rows, -1), np.zeros(batch.num_rows), np.zeros(batch.num_rows, bool)
            else:
                best, chance, accepted = found.predict(batch["text"])
            predicted = names.take(pa.array(np.where(best < 0, len(names) - 1, best)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], predicted, pa.array(chance), pa.array(accepted)], ["doc_id", "lang_pred", "score", "accepted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def keep_known(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are accepted as text of a known language.

    Without any labelled text there is nothing to judge by, and all rows stay.
    """
    shared = _learn_and_share(labelled)
    if shared is None:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Identifier(*shared.value)
        for batch in batches:
            yield batch.filter(pa.array(found.predict(batch["text"])[2]))

    return docs.mapInArrow(keep, docs.schema)
