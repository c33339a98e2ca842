"""Hard negatives for contrastive training: rows of other labels that score nearly as high as the positives.

Every anchor is scored against every row, in blocks that a task reads from the
shared folder, so neither side is held whole anywhere. A first pass finds each
anchor's positives. Their scores bound the negatives that can matter, and a
second pass keeps for each anchor and block of rows only those that could still be
among the first of a window. What is left is sorted by (anchor, falling
score, id) in the shuffle, and one pass over the sorted stream opens a window at each
positive and hands out the negatives that follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.files import located, store

POSITIVES = 5
NEGATIVES = 5
#: Least score of a negative, as a percentage of the positive's.
LEAST_PERCENT = 80
#: Vector components are rounded down to whole multiples of 1 / SCALE.
SCALE = 256
#: Rows of a task that are scored together, and how many of them and of the anchors at once.
ROWS_TOGETHER, ROWS_AT_ONCE, ANCHORS_AT_ONCE = 1 << 17, 1 << 13, 512
_LARGEST = (1 << 63) - 1


class Vectors(NamedTuple):
    """Some rows: ids, labels, whole-number vectors, and of anchors a number and the scores of their positives."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    numbers: np.ndarray | None = None
    bars: np.ndarray | None = None

    @staticmethod
    def of(batch: pa.Table | pa.RecordBatch) -> "Vectors":
        anchors = "anchor" in batch.schema.names
        bars = _padded(batch["bars"], -1, POSITIVES) if "bars" in batch.schema.names else None
        points = np.floor(_padded(batch["embedding"], 0) * SCALE)
        ids, labels = np.asarray(batch["vec_id"]), np.asarray(batch["label"])
        return Vectors(ids, labels, points, np.asarray(batch["anchor"]) if anchors else None, bars)

    def take(self, places: np.ndarray) -> "Vectors":
        return Vectors(*(None if part is None else part[places] for part in self))


class Candidates(NamedTuple):
    """Scored pairs, an anchor's best first."""

    anchor: np.ndarray
    score: np.ndarray
    id: np.ndarray


def _padded(column: pa.Array | pa.ChunkedArray, filler: float, width: int = 0) -> np.ndarray:
    """Lists as the rows of a matrix; shorter ones end in ``filler``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(np.asarray(column.offsets))
    values = np.asarray(column.flatten())
    matrix = np.full((len(sizes), max(width, sizes.max(initial=0))), filler, np.float64 if values.dtype.kind == "f" else values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, a shorter one continued by zeros.

    The longest vectors bound every partial sum; the fastest type that holds
    them exactly is used, in the last resort Python's own integers.
    """
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    bound = np.sqrt((a * a).sum(axis=1).max(initial=0)) * np.sqrt((b * b).sum(axis=1).max(initial=0))
    if bound < 1 << 23:
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    if bound < 1 << 52:
        return (a @ b.T).astype(np.int64)
    whole = lambda matrix: np.array([[int(x) for x in row] for row in matrix.tolist()], object).reshape(matrix.shape)
    return np.clip(whole(a) @ whole(b).T, -_LARGEST // 128, _LARGEST // 128).astype(np.int64)


def _first(found: Candidates, most: int) -> Candidates:
    """Of sorted candidates, the first ``most`` of each anchor."""
    starts = np.flatnonzero(np.concatenate(([True], found.anchor[1:] != found.anchor[:-1])))
    rank = np.arange(len(found.anchor)) - np.repeat(starts, np.diff(np.append(starts, len(found.anchor)))) if len(found.anchor) else found.anchor
    return Candidates(*(part[rank < most] for part in found))


def _sorted(parts: list[Candidates]) -> Candidates:
    found = Candidates(*map(np.concatenate, zip(*parts)))
    order = np.lexsort((found.id, -found.score, found.anchor))
    return Candidates(*(part[order] for part in found))


def _chunks(rows: Vectors) -> Iterator[Vectors]:
    for start in range(0, len(rows.ids), ROWS_AT_ONCE):
        yield rows.take(np.s_[start : start + ROWS_AT_ONCE])


def best_alike(anchors: Vectors, rows: Vectors, most: int) -> Candidates:
    """Of rows with an anchor's label but another id, the ``most`` best; anchors by their place."""
    parts = [Candidates(*np.zeros((3, 0), np.int64))]
    for label in np.unique(anchors.labels):
        places = np.flatnonzero(anchors.labels == label)
        some = anchors.take(places)
        for chunk in _chunks(rows.take(np.flatnonzero(rows.labels == label))):
            scores = inner_products(some.points, chunk.points)
            others = some.ids[:, None] != chunk.ids
            ranked = np.where(others, scores, -_LARGEST)
            bar = np.partition(ranked, -most, axis=1)[:, -most] if ranked.shape[1] > most else np.full(len(places), -_LARGEST)
            anchor, row = np.nonzero(others & (ranked >= bar[:, None]))
            parts.append(_first(_sorted([Candidates(places[anchor], scores[anchor, row], chunk.ids[row])]), most))
    return _first(_sorted(parts), most)


def _in_windows(found: Candidates, bars: np.ndarray, most: int, percent: int) -> Candidates:
    """Of sorted candidates, those among the first ``most`` of a window that a positive's score opens."""
    kept = np.zeros(len(found.anchor), bool)
    for bar in bars.T:
        top = bar[found.anchor]
        inside = np.flatnonzero((found.score <= top) & (100 * found.score >= percent * top))
        anchor = found.anchor[inside]
        rank = np.arange(len(inside)) - np.searchsorted(anchor, anchor)
        kept[inside[rank < most]] = True
    return Candidates(*(part[kept] for part in found))


def best_unlike(anchors: Vectors, rows: Vectors, most: int, percent: int) -> Candidates:
    """Of rows with another label, all that any window of an anchor could take from these rows."""
    bars = anchors.bars
    highest, lowest = bars.max(axis=1), np.where(bars < 0, _LARGEST // 128, bars).min(axis=1)
    parts = [Candidates(*np.zeros((3, 0), np.int64))]
    for chunk in _chunks(rows):
        scores = inner_products(anchors.points, chunk.points)
        near = (scores <= highest[:, None]) & (100 * scores >= percent * lowest[:, None]) & (anchors.labels[:, None] != chunk.labels)
        anchor, row = np.nonzero(near)
        parts.append(_in_windows(_sorted([Candidates(anchor, scores[anchor, row], chunk.ids[row])]), bars, most, percent))
    return _in_windows(_sorted(parts), bars, most, percent)


def _scored(rows: DataFrame, anchors: DataFrame, pick: Callable[[Vectors, Vectors], Candidates]) -> DataFrame:
    """Apply ``pick`` to every block of anchors and every group of rows."""
    paths = anchors.inputFiles()
    columns = anchors.columns

    def blocks() -> Iterator[Vectors]:
        for path in paths:
            system, inner = located(path)
            with system.open_input_file(inner) as file:
                for batch in pq.ParquetFile(file).iter_batches(ANCHORS_AT_ONCE, columns=columns):
                    yield Vectors.of(batch)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Vectors]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size >= ROWS_TOGETHER:
                yield Vectors.of(pa.Table.from_batches(waiting))
                waiting, size = [], 0
        if size:
            yield Vectors.of(pa.Table.from_batches(waiting))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches):
            for block in blocks():
                found = pick(block, group)
                values = (block.numbers[found.anchor], block.ids[found.anchor], found.score, found.id)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in values], ["anchor", "anchor_id", "score", "id"])

    return rows.mapInArrow(score, "anchor long, anchor_id long, score long, id long")


def open_windows(rows: Iterator[tuple[tuple, int]], most: int, percent: int) -> Iterator[tuple]:
    """Hand out negatives from a stream of ((anchor, -score, negative or not, id), anchor's id), in sorted order.

    A positive opens a window that closes when it has ``most`` negatives or the
    scores fall below ``percent`` of its own. Only open windows are held.
    """
    current, windows = None, []
    for (anchor, fallen, negative, row_id), anchor_id in rows:
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            windows.append([row_id, -fallen, 0])
            continue
        windows = [window for window in windows if window[2] < most and percent * window[1] <= -100 * fallen <= 100 * window[1]]
        for window in windows:
            window[2] += 1
            yield anchor_id, window[0], window[2], row_id, window[1], -fallen


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, percent: int = LEAST_PERCENT
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score nearly as high.

    ``vectors`` has a whole-number ``vec_id`` and ``label`` and a list
    ``embedding`` of floating-point numbers. A score is the inner product of two
    vectors whose components x became floor(256 * x). Higher scores come first, equal
    ones by smaller id. Positives are the first rows with the anchor's
    label and another id; a negative has another label and scores between
    ``percent`` per cent of the positive's score and all of it, so that a positive with a
    score below zero has none.

    Rows without an id or label, without a vector, or with a null or non-finite
    component take no part. A shorter vector counts as continued by zeros.
    Repeated rows count each by itself. Scores are exact up to 2**52; those
    beyond 2**56 count as 2**56.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Without anchors or rows, the result is empty.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")]
    rows = usable.select(columns)
    chosen = usable.where(is_anchor).select(columns).hint("rebalance")
    anchors = store(chosen.withColumn("anchor", F.monotonically_increasing_id()), "anchors")

    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    alike = _scored(rows, anchors, lambda block, group: best_alike(block, group, positives))
    chosen_alike = store(alike.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives).drop("rank"), "positives")
    bars = chosen_alike.where(F.col("score") >= 0).groupBy("anchor").agg(F.collect_list("score").alias("bars"))
    barred = store(anchors.join(bars, "anchor").hint("rebalance"), "anchors")
    unlike = _scored(rows, barred, lambda block, group: best_unlike(block, group, negatives, percent))

    both = chosen_alike.withColumn("negative", F.lit(0)).unionByName(unlike.withColumn("negative", F.lit(1)))
    keyed = both.rdd.map(lambda row: ((row.anchor, -row.score, row.negative, row.id), row.anchor_id))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = keyed.repartitionAndSortWithinPartitions(parts, lambda key: hash(key[0]))
    mined = dealt.mapPartitions(lambda part: open_windows(part, negatives, percent))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.createDataFrame(mined, schema, verifySchema=False)
