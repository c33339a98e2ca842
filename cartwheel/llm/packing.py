"""Packing documents into training sequences of a fixed number of tokens.

Lengths are whole numbers up to the capacity, so a corpus of any size has at
most ``capacity`` different ones. The search for good fillings therefore works
on counts per length, on the driver; Spark counts the lengths and then deals
the pieces out to their places.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.files import store
from cartwheel.llm.tokenization import encoder

#: Fillings looked at for one largest piece before the best one so far is taken.
SEARCH_STEPS = 4_000
#: Sequences at the end of a plan that are packed once more, all together.
REPACKED = 16
#: Pieces of equal length that are numbered together in one task.
RANKED_TOGETHER = 50_000


class Run(NamedTuple):
    """``repeats`` sequences with the same filling: (length, how many of it), longest first."""

    repeats: int
    filling: tuple[tuple[int, int], ...]


def best_filling(lengths: list[int], counts: list[int], room: int, steps: int = SEARCH_STEPS) -> dict[int, int]:
    """The pieces that leave the least of ``room`` free: places in ``lengths`` (ascending), and how many of each.

    Depth-first, longest pieces first and as many of a length as fit, so the
    first leaf is the best-fit filling and the first incumbent. A filling
    without free room dominates all others. A branch ends where even all
    shorter pieces together would leave more free than the incumbent does.
    After ``steps`` steps the incumbent is taken.
    """
    best: dict[int, int] = {}
    chosen: dict[int, int] = {}
    least = room
    below = np.concatenate(([0], np.cumsum(np.array(lengths, np.int64) * np.array(counts, np.int64)))).tolist()

    def descend(free: int, highest: int) -> None:
        nonlocal best, least, steps
        if free < least:
            least, best = free, chosen.copy()
        place = min(highest, bisect_right(lengths, free) - 1)
        while place >= 0 and least and steps > 0 and free - below[place + 1] < least:
            for uses in range(min(counts[place], free // lengths[place]), 0, -1):
                steps -= 1
                chosen[place] = uses
                descend(free - uses * lengths[place], place - 1)
                del chosen[place]
                if not least or steps <= 0:
                    break
            place -= 1

    descend(room, len(lengths) - 1)
    return best


def undominated(lengths: list[int], counts: list[int], room: int, slack: int) -> Iterator[dict[int, int]]:
    """All fillings of ``room`` that leave at most ``slack`` free and that no other one dominates.

    A filling is dominated if a piece left over could be added to it, or take
    the place of a shorter one: whatever the rest allows after the first, it allows after the second.
    """

    def fill(free: int, place: int, chosen: dict[int, int], below: int) -> Iterator[dict[int, int]]:
        if free - below > slack:
            return
        if place < 0:
            spare = [i for i, count in enumerate(counts) if count > chosen.get(i, 0)]
            if not any(lengths[i] <= free for i in spare) and not any(0 < lengths[i] - lengths[j] <= free for i in spare for j in chosen):
                yield chosen
            return
        below -= lengths[place] * counts[place]
        for uses in range(min(counts[place], free // lengths[place]), -1, -1):
            yield from fill(free - uses * lengths[place], place - 1, chosen | {place: uses} if uses else chosen, below)

    yield from fill(room, len(lengths) - 1, {}, sum(x * count for x, count in zip(lengths, counts)))


def complete(histogram: dict[int, int], capacity: int, sequences: int, steps: int = SEARCH_STEPS) -> list[dict[int, int]] | None:
    """Fit all pieces into so many sequences, or None where the search finds no way in ``steps`` fillings.

    Each sequence is built around the longest piece left. The free room of all
    sequences together is known from the start, and a branch ends where its
    fillings have wasted more than that.
    """
    lengths = sorted(histogram)
    counts = [histogram[length] for length in lengths]
    found: list[dict[int, int]] = []

    def descend(waste: int) -> bool:
        nonlocal steps
        longest = max((place for place, count in enumerate(counts) if count), default=None)
        if longest is None:
            return True
        counts[longest] -= 1
        for filling in undominated(lengths, counts.copy(), capacity - lengths[longest], waste):
            steps -= 1
            if steps < 0:
                break
            for place, uses in filling.items():
                counts[place] -= uses
            whole = Counter({lengths[longest]: 1}) + Counter({lengths[place]: uses for place, uses in filling.items()})
            found.append(dict(whole))
            if descend(waste - capacity + sum(length * uses for length, uses in whole.items())):
                return True
            found.pop()
            for place, uses in filling.items():
                counts[place] += uses
        counts[longest] += 1
        return False

    waste = sequences * capacity - sum(length * count for length, count in histogram.items())
    return found if waste >= 0 and descend(waste) else None


def fill_greedily(histogram: dict[int, int], capacity: int) -> list[Run]:
    """Fill sequences around the longest piece left, each as well as possible, until none is left.

    A filling is repeated as often as the counts allow, so the plan has about
    as many runs as there are lengths, however many pieces there are.
    """
    lengths = sorted(length for length, count in histogram.items() if count)
    counts = [histogram[length] for length in lengths]
    runs = []
    while lengths:
        if not counts[-1]:
            lengths.pop()
            counts.pop()
            continue
        counts[-1] -= 1
        filling = Counter(best_filling(lengths, counts, capacity - lengths[-1]))
        counts[-1] += 1
        filling[len(lengths) - 1] += 1
        repeats = min(counts[place] // uses for place, uses in filling.items())
        for place, uses in filling.items():
            counts[place] -= repeats * uses
        runs.append(Run(repeats, tuple((lengths[place], uses) for place, uses in sorted(filling.items(), reverse=True))))
    return runs


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[Run]:
    """Pack all pieces into as few sequences as the search finds.

    Filling one sequence after the other is the incumbent. Where it needs more
    sequences than the pieces' total length does, the last ones, which hold
    what was hard to place, are packed again by ``complete`` into one less, as long as that works.
    """
    runs = fill_greedily(histogram, capacity)
    spare = sum(run.repeats for run in runs) - -(-sum(length * count for length, count in histogram.items()) // capacity)
    last: list[dict[int, int]] = []
    while spare and runs and len(last) < REPACKED:
        run = runs.pop()
        taken = min(run.repeats, REPACKED - len(last))
        last += [dict(run.filling)] * taken
        if taken < run.repeats:
            runs.append(run._replace(repeats=run.repeats - taken))
    pieces = sum(map(Counter, last), Counter())
    while spare and (better := complete(pieces, capacity, len(last) - 1)) is not None:
        last, spare = better, spare - 1
    return runs + [Run(1, tuple(sorted(filling.items(), reverse=True))) for filling in last]


class Places(NamedTuple):
    """Where the pieces of each length go, by their number among those of that length.

    Row ``i`` holds for pieces of ``length[i]`` from number ``first[i]`` on,
    ``uses[i]`` of which share a sequence, from ``offset[i]`` on.
    """

    length: np.ndarray
    first: np.ndarray
    uses: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    @staticmethod
    def of(runs: list[Run]) -> "Places":
        rows, placed, sequence = [], Counter(), 0
        for run in runs:
            offset = 0
            for length, uses in run.filling:
                rows.append((length, placed[length], uses, sequence, offset))
                placed[length] += run.repeats * uses
                offset += length * uses
            sequence += run.repeats
        return Places(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their length and number."""
        row = np.searchsorted(self.length << 44 | self.first, length << 44 | number, "right") - 1
        repeat, within = np.divmod(number - self.first[row], self.uses[row])
        return self.sequence[row] + repeat, self.offset[row] + within * length


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int | None = 1, id_type: str = "<u4") -> DataFrame:
    """Encode whole texts (null: empty) and cut those longer than ``capacity`` tokens.

    Returns doc_id, piece (from 0), start (the document's ids before the
    piece), length and ids (binary: little-endian unsigned integers of 32 bits,
    or of 16 with ``id_type`` "<u2", which suits vocabularies up to 65,536 ids).
    Without an ``end_id``, a text without tokens gives no piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, bounds in encoder(tokenizer_path).encode_batches(batches, end_id):
            pieces = -(-np.diff(bounds) // capacity)
            owner = np.repeat(np.arange(batch.num_rows), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, np.diff(bounds)[owner] - start)
            edges = np.concatenate((bounds[owner] + start, bounds[-1:])).astype(np.int32) * np.dtype(id_type).itemsize
            buffers = [None, pa.py_buffer(edges.tobytes()), pa.py_buffer(ids.astype(id_type).tobytes())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                    pa.Array.from_buffers(pa.binary(), len(owner), buffers),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every row of ``pieces`` (with a ``length`` from 1 to ``capacity``) a place in a sequence.

    Adds sequence_id (from 0) and offset; the rows of a sequence follow each
    other without gaps. All other columns are passed through, so they may hold
    the token ids themselves. The pieces are written to the shared folder once.
    An empty input gives an empty result; lengths outside the range are an error.
    """
    spark = pieces.sparkSession
    kept = store(pieces.withColumn("_row", F.monotonically_increasing_id()), "packing")
    histogram = {row["length"]: row["count"] for row in kept.groupBy("length").count().collect()}
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    places = spark.sparkContext.broadcast(tuple(Places.of(plan_sequences(histogram, capacity))))

    # Pieces of one length are numbered in groups of bounded size, each from where the groups before end.
    groups = 1 + sum(histogram.values()) // RANKED_TOGETHER
    dealt = kept.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "_group").agg(F.count("*").alias("_size"))
    bases = sizes.select("length", "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("length", "_group").orderBy("_row")
    numbers = (
        dealt.select("length", "_group", "_row")
        .withColumn("_number", F.row_number().over(within) - 1)
        .join(bases, ["length", "_group"])
        .select("_row", "length", (F.col("_number") + F.col("_base")).alias("_number"))
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Places(*places.value)
        for batch in batches:
            sequence, offset = found.find(np.asarray(batch["length"]), np.asarray(batch["_number"]))
            yield pa.RecordBatch.from_arrays([batch["_row"], pa.array(sequence), pa.array(offset)], ["_row", "sequence_id", "offset"])

    placed = numbers.mapInArrow(place, "_row long, sequence_id long, offset long")
    return kept.join(placed, "_row").drop("_row")
