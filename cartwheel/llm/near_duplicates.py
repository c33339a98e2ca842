"""Near-duplicate documents by order-preserving MinHash.

A text is sketched many times; each sketch takes the windows of five words with
the smallest values of one hash function, repeated windows told apart by their
occurrence, and keeps them in text order. Two texts share a sketch only if they
hold the same windows in the same order, which texts close in edit distance
do. Candidates are then verified by a banded alignment of their words.

Equal texts count as one, and members of a shared sketch are first compared with
one centre, so that work mostly grows with the documents, not with the pairs of
a group. Where a group still falls into several classes, all pairs across them
are compared, except those whose outlines rule out that they are alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import text as T
from cartwheel.llm.files import store, store_alone

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 40
SAMPLED = 8
#: 64-bit parts of an outline. Unlike texts of up to about 1,100 words are told apart without reading their words.
OUTLINE_PARTS = 8
#: Each turn compares so many times the documents of the turn before with the others of their buckets.
TURN_GROWTH = 16

_MULTIPLIERS = np.random.default_rng(5).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) | np.uint64(1)
_ADDENDS = np.random.default_rng(6).integers(1, 1 << 63, SKETCHES, dtype=np.uint64)


def sample_size(windows: float) -> int:
    """How many windows a sketch of a text with so many windows takes."""
    return 1 if windows < 8 else 3 if windows < 32 else SAMPLED


def label_occurrences(windows: np.ndarray) -> np.ndarray:
    """Tell repeated windows of a text apart: each gets the number of its occurrence mixed in."""
    order = np.argsort(windows, kind="stable")
    ordered = windows[order]
    fresh = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    if fresh.all():
        return windows
    place = np.arange(len(windows))
    occurrence = np.empty(len(windows), np.uint64)
    occurrence[order] = (place - np.maximum.accumulate(np.where(fresh, place, 0))).astype(np.uint64)
    return np.where(occurrence > 0, T.mix(windows + occurrence * np.uint64(0x632BE59BD9B4E019)), windows)


def sketch(windows: np.ndarray) -> np.ndarray:
    """The sketches of one text from its windows in text order.

    Sizes near a change of ``sample_size`` give sketches of either size, so
    that similar texts on both sides of it still meet.
    """
    labelled = label_occurrences(windows)
    values = labelled[None, :] * _MULTIPLIERS[:, None] + _ADDENDS[:, None]
    values ^= values >> np.uint64(32)
    result = []
    for size in sorted({sample_size(len(windows) * part) for part in (SIMILARITY, 1, 1 / SIMILARITY)}):
        taken = min(size, len(windows))
        places = np.argpartition(values, taken - 1, axis=1)[:, :taken] if taken < len(windows) else np.tile(np.arange(taken), (SKETCHES, 1))
        places.sort(axis=1)
        joined = np.full(SKETCHES, size, np.uint64)
        for column in range(taken):
            joined = T.mix(joined * np.uint64(0x9E3779B97F4A7C15) + labelled[places[:, column]])
        result.append(T.mix(joined + np.arange(SKETCHES, dtype=np.uint64)))
    return np.concatenate(result)


def _word_blocks(texts: pa.Array) -> Iterator[tuple[int, T.Words]]:
    """Words in lower case and without punctuation, by blocks of texts."""
    for block in T.blocks(pc.utf8_lower(texts.cast(pa.large_string()))):
        yield block.first, T.words(block, T.PUNCTUATION)


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, ``content`` (a hash of all words in order, null without words) and the sketches of each text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in _word_blocks(batch["text"]):
                content, rows = [], []
                for start, end in zip(words.bounds[:-1], words.bounds[1:]):
                    own = words.hashes[start:end]
                    content.append(own.tobytes() if end > start else None)
                    shingles, _ = T.windows(own, np.array([0, len(own)]), SHINGLE_WORDS)
                    rows.append(sketch(shingles).view(np.int64) if len(shingles) else np.zeros(0, np.int64))
                offsets = pa.array(np.concatenate(([0], np.cumsum([len(x) for x in rows]))).astype(np.int32))
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(rows)), pa.array([None if x is None else md5(x).digest() for x in content], pa.binary()), lists],
                    ["doc_id", "content", "sketches"],
                )

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, content binary, sketches array<long>")


def _equal_run(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two texts have in common at their beginnings, looked at in growing pieces."""
    start, step, most = 0, 32, min(len(a), len(b))
    while start < most:
        unequal = a[start : min(start + step, most)] != b[start : min(start + step, most)]
        first = int(unequal.argmax())
        if unequal[first]:
            return start + first
        start, step = start + step, 2 * step
    return most


def edits_within(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """Word insertions and deletions between two texts, if at most ``most`` are needed.

    Only diagonals within the band are followed. For each number of edits,
    nothing but the farthest point on each diagonal is kept.
    """
    for turn in (1, -1, 1):  # equal beginnings and ends need no alignment
        a, b = a[::turn], b[::turn]
        equal = _equal_run(a, b)
        a, b = a[equal:], b[equal:]
    if not len(a) or not len(b):
        return len(a) + len(b) if len(a) + len(b) <= most else None
    if abs(len(a) - len(b)) > most:
        return None
    goal = len(a) - len(b)
    middle = most + 1
    farthest = np.full(2 * most + 3, -1, np.int64)
    farthest[middle + 1] = 0
    for edits in range(most + 1):
        diagonals = np.arange(-edits, edits + 1, 2)
        x = np.maximum(farthest[middle + diagonals + 1], farthest[middle + diagonals - 1] + 1)
        y = x - diagonals
        inside = np.flatnonzero((x < len(a)) & (y < len(b)))
        for place in inside[a[x[inside]] == b[y[inside]]].tolist():
            x[place] += _equal_run(a[x[place] :], b[y[place] :])
        farthest[middle + diagonals] = x
        if farthest[middle + goal] >= len(a) and (edits - goal) % 2 == 0 and abs(goal) <= edits:
            return edits
    return None


def distinct_windows(words: np.ndarray) -> np.ndarray:
    """The different five-word windows of a text, from its word hashes."""
    return np.unique(T.windows(words.astype(np.uint64), np.array([0, len(words)]), SHINGLE_WORDS)[0])


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two texts, as word hashes, share 0.8 of their five-word windows and align within the band."""
    if len(a) < SHINGLE_WORDS or len(b) < SHINGLE_WORDS:
        return len(a) == len(b) and bool((a == b).all())
    one, two = distinct_windows(a), distinct_windows(b)
    if min(len(one), len(two)) < SIMILARITY * max(len(one), len(two)):
        return False
    shared = len(np.intersect1d(one, two, assume_unique=True))
    if shared < SIMILARITY * (len(one) + len(two) - shared):
        return False
    return edits_within(a, b, int(2 * (1 - SIMILARITY) * max(len(a), len(b))) + 1) is not None


def verify(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The pairs (a, b) of similar texts; ``words`` has doc_id and word hashes."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = batch["one"].to_pylist(), batch["two"].to_pylist()
            kept = [similar(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)) for x, y in zip(one, two)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    first = words.select(F.col("doc_id").alias("a"), F.col("words").alias("one"))
    second = words.select(F.col("doc_id").alias("b"), F.col("words").alias("two"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "one", "two").mapInArrow(work, "a long, b long")


def word_hashes(docs: DataFrame) -> DataFrame:
    """doc_id and the hashes of its words, four bytes each."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in _word_blocks(batch["text"]):
                size = len(words.bounds) - 1
                short = words.hashes.astype(np.uint32)
                rows = [short[words.bounds[i] : words.bounds[i + 1]].tobytes() for i in range(size)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, size), pa.array(rows, pa.binary())], ["doc_id", "words"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, words binary")


def components(links: DataFrame) -> DataFrame:
    """doc_id and ``class`` (the smallest id reached over links (a, b)) of every linked document.

    Each round points the larger neighbours of a node, then the smaller ones,
    to the smallest of them, until nothing changes. The number of rounds grows
    with the logarithm of the longest chain.
    """

    def state(frame: DataFrame):
        return frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = state(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a")
        links = store(small.select("a", "least").union(small.where("b != least").select("b", "least")).distinct().toDF("a", "b"), "links")
        after = state(links)
        if after == before:
            return links.union(links.select("b", "b").distinct()).toDF("doc_id", "class")
        before = after


def outlines(words: DataFrame) -> DataFrame:
    """doc_id, the number of different ``windows`` and the outline (part0, part1 ...) of each text.

    Each window flips one bit of the outline, so two texts differ in at least
    as many windows as their outlines do in bits.
    """
    parts = [f"part{n}" for n in range(OUTLINE_PARTS)]
    size = 64 * OUTLINE_PARTS

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [distinct_windows(np.frombuffer(x, np.uint32)) for x in batch["words"].to_pylist()]
            bits = np.zeros((len(found), size), bool)
            for row, own in zip(bits, found):
                row[:] = np.bincount((own % np.uint64(size)).astype(np.int64), minlength=size) & 1
            packed = np.packbits(bits, axis=1).view(np.int64)
            columns = [batch["doc_id"], pa.array([len(own) for own in found], pa.int64()), *(pa.array(column) for column in packed.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "windows", *parts])

    return words.select("doc_id", "words").mapInArrow(work, ", ".join(f"{name} long" for name in ("doc_id", "windows", *parts)))


def may_be_alike(one: str, two: str) -> Column:
    """False only for texts that cannot share 0.8 of their windows, by the outlines in rows ``one`` and ``two``."""
    bits = sum((F.bit_count(F.col(f"{one}.part{n}").bitwiseXOR(F.col(f"{two}.part{n}"))) for n in range(OUTLINE_PARTS)), F.lit(0))
    own, other = F.col(f"{one}.windows"), F.col(f"{two}.windows")
    most = (own + other) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
    return (F.abs(own - other) <= most) & (bits <= most)


def mixed_buckets(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """bucket, doc_id and class of the documents in buckets that hold several classes."""
    owned = buckets.join(classes, "doc_id", "left").select("bucket", "doc_id", F.coalesce("class", "doc_id").alias("class"))
    mixed = owned.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high").select("bucket")
    return store(owned.join(mixed, "bucket"), "near_duplicates")


def join_classes(buckets: DataFrame, classes: DataFrame, words: DataFrame) -> DataFrame:
    """``classes``, joined wherever two documents of a bucket are alike.

    Documents take turns at being compared with all others of their buckets.
    The first turn has the document of each bucket that shares most buckets,
    mostly the original that the others were made from; later turns have more
    and more documents, the last one all that are left. Pairs that have come
    into one class meanwhile need no comparison.
    """
    rest = mixed_buckets(buckets, classes)
    largest = rest.groupBy("bucket").count().agg(F.max("count")).first()[0]
    if largest is None:
        return classes
    shares = rest.groupBy("doc_id").agg(F.count("*").alias("shares"))
    first = rest.join(shares, "doc_id").groupBy("bucket").agg(F.max_by("doc_id", F.struct("shares", "doc_id")).alias("doc_id"))
    last = math.ceil(math.log(largest, TURN_GROWTH))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30) * largest
    turn = F.when(F.col("first"), 0).otherwise(sum(((drawn >= TURN_GROWTH**n).cast("int") for n in range(1, last)), F.lit(1)))
    outlined = outlines(words.join(shares, "doc_id", "left_semi"))
    outlined = store(outlined.join(first.select("doc_id", F.lit(True).alias("first")).distinct(), "doc_id", "left").withColumn("turn", turn), "near_duplicates")
    for now in range(last + 1):
        rows = rest.join(outlined, "doc_id")
        later = (F.col("two.turn") > now) | (F.col("two.doc_id") > F.col("one.doc_id"))
        across = (F.col("one.bucket") == F.col("two.bucket")) & (F.col("one.class") != F.col("two.class"))
        pairs = rows.where(F.col("turn") == now).alias("one").join(rows.where(F.col("turn") >= now).alias("two"), across & later & may_be_alike("one", "two"))
        pairs = store(pairs.select(F.col("one.doc_id").alias("a"), F.col("two.doc_id").alias("b")).distinct(), "near_duplicates")
        found = store(verify(pairs, words), "near_duplicates")
        if not found.isEmpty():
            classes = components(classes.toDF("a", "b").union(found))
            rest = mixed_buckets(rest.select("bucket", "doc_id"), classes)
            if rest.isEmpty():
                break
    return classes


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id and ``class_id``, the smallest doc_id among its near duplicates, of every document.

    ``docs`` has doc_id and text. Texts with the same words in the same order
    are one class, and so are texts joined by verified pairs. Null texts and
    texts without words are alike to nothing but themselves. Repeated rows
    stay repeated; rows with a null doc_id are left out. Only the result stays
    in the shared folder.
    """
    return store_alone(lambda: _classes(docs), "near_duplicate_classes")


def _classes(docs: DataFrame) -> DataFrame:
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    sketched = store(sketches(docs), "near_duplicates")
    copies = sketched.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("first"), F.first("sketches").alias("sketches"))
    copies = store(copies, "near_duplicates")

    # Every member of a bucket is first compared with one centre; the same few documents are centres everywhere.
    members = copies.select(F.col("first").alias("doc_id"), F.explode("sketches").alias("bucket")).repartition("bucket")
    centres = members.groupBy("bucket").agg(F.min_by("doc_id", F.xxhash64("doc_id")).alias("centre"), F.count("*").alias("size"))
    buckets = store(members.join(centres.where("size > 1"), "bucket").select("bucket", "doc_id", "centre"), "near_duplicates")
    involved = store(buckets.select("doc_id").distinct(), "near_duplicates")
    words = store(word_hashes(docs.join(involved, "doc_id", "left_semi")), "near_duplicates")
    if words.count() > involved.count():  # repeated ids: any of their texts stands for all
        words = store(words.dropDuplicates(["doc_id"]), "near_duplicates")
    pairs = buckets.where("doc_id != centre").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = store(verify(pairs, words), "near_duplicates")
    classes = join_classes(buckets.select("bucket", "doc_id"), components(links), words)

    whole = copies.join(classes, F.col("first") == F.col("doc_id"), "left").select("content", F.coalesce("class", "first").alias("class_id"))
    return sketched.select("doc_id", "content").join(whole, "content", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
