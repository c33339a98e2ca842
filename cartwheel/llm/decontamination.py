"""Finding benchmark questions in a corpus, also with other numbers, names or units.

Texts are turned into templates: numbers, names and units become typed
placeholders. Windows of template words are joined by hash between documents
and benchmark items. Word-for-word windows always count. Others count if their
slots are filled consistently: where the item repeats a value the document does
too. Different values may become equal by chance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import text as T
from cartwheel.llm.files import store

WINDOW = 8
#: Shorter items occur by chance inside sentences: they count where they are a whole sentence or line, word for word.
SHORTEST_PHRASE = 5
#: Share of a window's words that are not placeholders, at least.
LITERAL_SHARE = 0.5
#: A document holds an item if it has this share of its windows, or so many of them (13 words on end).
MATCHED_SHARE = 0.5
MATCHED_WINDOWS = 6
#: Keys of benchmark windows sent to the executors at once (8 bytes each); more take further scans.
KEYS_AT_ONCE = 4_000_000

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds "
    "ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros percent degree degrees mph kmh"
).split()

_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (0xA1, 0xB2, 0xC3))
_DIGITS = np.array([chr(b).isdigit() and b < 0x80 for b in range(256)])
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?:;\n\"")] = True


class Template(NamedTuple):
    """Template words of a block, their hashes as written, and those of placeholders alone (0 for literal words).

    ``first`` marks the words that begin a sentence.
    """

    words: np.ndarray
    written: np.ndarray
    values: np.ndarray
    first: np.ndarray
    bounds: np.ndarray


def fold_case(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes with ASCII and Latin-1 letters in lower case, and where a capital letter begins."""
    capitals = (data >= 0x41) & (data <= 0x5A)
    folded = np.where(capitals, data | 0x20, data)
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97))
    folded[accented + 1] |= 0x20
    capitals[accented] = True
    return folded, capitals


def _unit_hashes() -> np.ndarray:
    [block] = T.blocks(pa.array(UNITS))
    return np.sort(T.words(block, T.PUNCTUATION).hashes)


def template(block: T.Block) -> Template:
    """Words without case and punctuation; 1,000 and 3.5 are one number each.

    A name is a capitalised word inside a sentence, a unit one of ``UNITS``
    right after a number.
    """
    if not len(block.data):
        return Template(*[np.zeros(0, np.uint64)] * 3, np.zeros(0, bool), np.zeros(len(block.bounds), np.int64))
    data, capitals = fold_case(block.data)
    digits = _DIGITS[data]
    inner = np.flatnonzero(digits[:-2] & digits[2:] & ((data[1:-1] == 0x2C) | (data[1:-1] == 0x2E))) + 1
    joined = data.copy()
    joined[inner] = 0x30
    found = T.words(block._replace(data=joined), T.PUNCTUATION)
    size = len(found.hashes)
    if not size:
        return Template(*[found.hashes] * 3, np.zeros(0, bool), found.bounds)
    ended = np.concatenate(([0], np.cumsum(_ENDS[data])))
    first = np.zeros(size, bool)
    first[found.bounds[:-1][found.bounds[:-1] < size]] = True
    first[1:] |= ended[found.starts[1:]] > ended[found.ends[:-1]]
    number = digits[found.starts]
    # Words in capitals throughout, and single letters, are no names.
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    lengths = characters[found.ends] - characters[found.starts]
    large = np.concatenate(([0], np.cumsum(capitals)))
    name = capitals[found.starts] & ~first & (large[found.ends] - large[found.starts] == 1) & (lengths > 1)
    unit = np.zeros(size, bool)
    unit[1:] = number[:-1] & ~first[1:] & np.isin(found.hashes[1:], _unit_hashes())
    words = found.hashes.copy()
    for kind, mark in ((name, _NAME), (number, _NUMBER), (unit, _UNIT)):
        words[kind] = mark
    return Template(words, found.hashes, np.where(number | name | unit, found.hashes | np.uint64(1), np.uint64(0)), first, found.bounds)


def template_windows(found: Template, width: int, only_whole: bool = False) -> tuple[np.ndarray, ...]:
    """Key, text, first word (within its text) and slot values of a block's windows of one width.

    A window with placeholders comes twice, if it is literal enough: as a
    template, and word for word without slots. The second finds verbatim text
    also where letter case hides a name. Windows shorter than
    ``SHORTEST_PHRASE`` come word for word only, and only whole sentences. With
    ``only_whole``, texts longer than the window give none.
    """
    if width < SHORTEST_PHRASE:
        keys, starts = T.windows(found.written, found.bounds, width)
        owner = T.owners(found.bounds)[starts]
        fits = found.first[starts] & np.append(found.first, True)[starts + width]
        if only_whole:
            fits = np.diff(found.bounds)[owner] == width
        keys, owner, starts = keys[fits], owner[fits], starts[fits]
        begun = np.concatenate(([0], np.cumsum(found.first)))
        sentences = (begun[starts + width] - begun[starts]).astype(np.uint64)  # an item of two sentences is no single one
        return T.mix(keys + np.uint64(width) + sentences * np.uint64(WINDOW + 1)).view(np.int64), owner, starts - found.bounds[owner], np.zeros((len(keys), width), np.int64)
    slots = np.concatenate(([0], np.cumsum(found.values != 0)))
    keys, starts = T.windows(found.words, found.bounds, width)
    filled = slots[starts + width] - slots[starts]
    written, _ = T.windows(found.written, found.bounds, width)
    literal = filled <= (1 - LITERAL_SHARE) * width
    keys, starts = np.concatenate((keys[literal], written[filled > 0])), np.concatenate((starts[literal], starts[filled > 0]))
    values = found.values[starts[:, None] + np.arange(width)]
    values[np.count_nonzero(literal) :] = 0
    owner = T.owners(found.bounds)[starts]
    places = starts - found.bounds[owner]
    fits = slice(None) if not only_whole else np.diff(found.bounds)[owner] == width
    return T.mix(keys[fits] + np.uint64(width)).view(np.int64), owner[fits], places[fits], values[fits].view(np.int64)


def find_windows(texts: DataFrame, key: str, widths: list[int], wanted=None) -> DataFrame:
    """Windows of every whole text: key, the text's id, first word and slot values.

    ``wanted`` is a broadcast, ascending array of the keys to keep. Without it,
    all windows of ``WINDOW`` words are kept, and shorter texts as a whole.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in T.blocks(batch["text"]):
                found = template(block)
                for width in widths:
                    keys, owner, places, values = template_windows(found, width, wanted is None and width < WINDOW)
                    if wanted is not None and len(keys):
                        near = np.minimum(np.searchsorted(wanted.value, keys), len(wanted.value) - 1)
                        kept = wanted.value[near] == keys
                        keys, owner, places, values = keys[kept], owner[kept], places[kept], values[kept]
                    if len(keys):
                        offsets = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * width)
                        ids = batch[key].take(pa.array(owner + block.first))
                        lists = pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))
                        yield pa.RecordBatch.from_arrays([pa.array(keys), ids, pa.array(places), lists], ["key", key, "place", "values"])

    return texts.select(F.col(key).cast("long"), "text").mapInArrow(work, f"key long, {key} long, place long, values array<long>")


def consistent_windows() -> Column:
    """Places of an occurrence's ``windows`` without those that contradict its ``slots``.

    A value of the item stands for what the document has most often in its
    place. If two values are equally frequent there, neither is right.
    """

    def once(value: Column, use: Callable[[Column], Column]) -> Column:
        """``use(value)``, with the value computed once and not for each element that it is compared with."""
        return F.transform(F.array(value), use)[0]

    def equal(one: Column, two: Column) -> Column:
        return (one["own"] == two["own"]) & (one["values"] == two["values"])

    def counted(slot: Column) -> Column:
        times = F.size(F.filter("slots", lambda other: equal(slot, other)))
        return F.struct(slot["own"].alias("own"), slot["values"].alias("values"), times.alias("times"))

    def contradicted(fillings: Column) -> Column:
        rival = lambda one, two: (one["own"] == two["own"]) & (one["values"] != two["values"]) & (one["times"] <= two["times"])
        return F.filter(fillings, lambda one: F.exists(fillings, lambda two: rival(one, two)))

    def kept(wrong: Column) -> Column:
        fits = F.filter("windows", lambda window: ~F.exists(window["slots"], lambda slot: F.exists(wrong, lambda other: equal(slot, other))))
        return F.transform(fits, lambda window: window["at"])

    return once(F.array_distinct(F.transform("slots", counted)), lambda fillings: once(contradicted(fillings), kept))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items (item_id, text) that each document (doc_id, text) holds.

    Returns doc_id, item_id, ``share`` (of the item's windows that the document
    has) and ``verbatim`` (false if numbers, names or units were exchanged).
    An item of fewer than ``SHORTEST_PHRASE`` words is held where it is a
    sentence or line of its own. Null and empty texts hold nothing. Repeated rows of either table change
    nothing; items that share an id are one item.
    """
    spark = docs.sparkSession
    items = find_windows(benchmark.select("item_id", "text").distinct(), "item_id", list(range(1, WINDOW + 1)))
    windows = store(items, "benchmark_windows").withColumnsRenamed({"place": "at", "values": "own"})
    totals = windows.groupBy("item_id").agg(F.count_distinct("at").alias("total"))
    widths = sorted(row["width"] for row in windows.select(F.size("own").alias("width")).distinct().collect())
    parts = 1 + windows.count() // KEYS_AT_ONCE
    hits = None
    for part in range(parts):
        some = windows.where(F.pmod("key", F.lit(parts)) == part).select("key").distinct().toArrow()["key"]
        keys = np.sort(np.asarray(some.combine_chunks(), np.int64))
        if len(keys):
            found = find_windows(docs, "doc_id", widths, spark.sparkContext.broadcast(keys))
            hits = found if hits is None else hits.union(found)
    if hits is None:
        return spark.createDataFrame([], "doc_id long, item_id long, share double, verbatim boolean")

    # One occurrence of an item: all windows that lie equally far from their places in the item.
    slots = F.filter(F.arrays_zip("word", "own", "values"), lambda slot: slot["own"] != 0)
    occurrences = (
        hits.join(windows, "key")
        .withColumn("word", F.sequence("at", F.col("at") + F.size("own") - 1))
        .select("doc_id", "item_id", (F.col("place") - F.col("at")).alias("shift"), "at", slots.alias("slots"))
        .groupBy("doc_id", "item_id", "shift")
        .agg(F.collect_set(F.struct("at", "slots")).alias("windows"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
        .select("doc_id", "item_id", consistent_windows().alias("at"), F.forall("slots", lambda slot: slot["own"] == slot["values"]).alias("same"))
        .where(F.size("at") > 0)
    )
    matched = occurrences.groupBy("doc_id", "item_id").agg(F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("matched"), F.bool_or("same").alias("verbatim"))
    share = F.col("matched") / F.col("total")
    enough = (share >= MATCHED_SHARE) | (F.col("matched") >= MATCHED_WINDOWS)
    return matched.join(totals, "item_id").where(enough).select("doc_id", "item_id", share.alias("share"), "verbatim")
