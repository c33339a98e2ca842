"""Removing lines that many documents share, such as licence texts, menus and notices.

Each line is known by a 128-bit hash. Spark counts the documents that hold it
and finds the largest id among them. The table of documents is cut into shards
of consecutive rows, and each shard gets a small file of its own: a minimal
perfect hash over its shared lines, which leads into arrays of fingerprints,
counts and largest ids. The texts are then read once more, in place, and probe the
file of their shard. Texts are never shuffled or joined, no file grows with the
corpus, and all files together are no larger than the hashes of the lines.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm import text as T
from cartwheel.llm.files import located, store
from cartwheel.llm.perfect_hash import PerfectHash
from cartwheel.session import run_folder

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5
#: Consecutive rows of a file that share one index of lines.
SHARD_ROWS = 50_000
WHITE_SPACE = " \t\n\v\f\r"
#: Stands for a missing document id: smaller than any other.
NO_ID = -(1 << 63)


class Lines(NamedTuple):
    """All lines of some texts. ``long`` gives the places of those that count, ``keys`` their hashes."""

    lines: pa.Array
    bounds: np.ndarray
    long: np.ndarray
    keys: np.ndarray

    @staticmethod
    def of(texts: pa.Array, least_chars: int) -> "Lines":
        """Cut texts (null: empty) at line breaks; hash each line without outer white space and ASCII capitals."""
        split = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), "\n")
        bounds = np.asarray(split.offsets).astype(np.int64)
        lines = split.flatten()
        plain = pc.ascii_lower(pc.ascii_trim(lines, WHITE_SPACE))
        long = np.flatnonzero(pc.greater_equal(pc.utf8_length(plain), least_chars))
        values = plain.take(pa.array(long)).cast(pa.large_binary()).to_pylist()
        hashes = b"".join(blake2b(value, digest_size=16).digest() for value in values)
        return Lines(lines, bounds - bounds[0], long, np.frombuffer(hashes, "<u8").reshape(-1, 2))

    def owners(self) -> np.ndarray:
        """The text that each long line belongs to."""
        return np.searchsorted(self.bounds, self.long, "right") - 1


class LineIndex(NamedTuple):
    """What is known of the shared lines of one shard, at the places that ``places`` gives them."""

    places: PerfectHash
    marks: np.ndarray
    documents: np.ndarray
    last_ids: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each line: how many documents hold it (0 where it isn't shared), and the largest id of those."""
        if not len(self.marks):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        places = self.places.find(keys)
        shared = (places >= 0) & (self.marks[places] == keys[:, 1])
        return np.where(shared, self.documents[places], 0), self.last_ids[places]


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/{shard & (1 << 64) - 1:016x}.npz"


def write_index(folder: str, shard: int, keys: np.ndarray, documents: np.ndarray, last_ids: np.ndarray) -> None:
    """Store the index of a shard. It gets its name when it is complete, so a task that is repeated does no harm."""
    keys, first = np.unique(keys, axis=0, return_index=True)
    places = PerfectHash.build(keys)
    order = np.argsort(places.find(keys))
    system, path = located(shard_path(folder, shard))
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    unfinished = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished, compression=None) as stream:
        np.savez(
            stream, sizes=places.sizes, bits=np.packbits(places.bits), marks=keys[order, 1],
            documents=documents[first][order], last_ids=last_ids[first][order],
        )
    if system.get_file_info(path).type == fs.FileType.NotFound:
        system.move(unfinished, path)


def read_index(folder: str, shard: int) -> LineIndex:
    """The index of a shard; a shard without shared lines has no file."""
    system, path = located(shard_path(folder, shard))
    if system.get_file_info(path).type == fs.FileType.NotFound:
        none = np.zeros(0, np.int64)
        return LineIndex(PerfectHash.build(np.zeros((0, 2), np.uint64)), none.astype(np.uint64), none, none)
    with system.open_input_file(path) as stream, np.load(pa.BufferReader(stream.read())) as stored:
        places = PerfectHash.of(stored["sizes"], stored["bits"])
        return LineIndex(places, stored["marks"], stored["documents"], stored["last_ids"])


def _sharded(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the shard of each row, which is the same however the files are split into tasks.

    Rows that don't come straight from files are stored first.
    """
    shard = F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / SHARD_ROWS))
    try:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", shard.alias("shard"))
    except AnalysisException:
        return _sharded(store(docs.select("doc_id", "text"), "line_dedup"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Cut batches into parts of bounded size with rows of one shard each."""
    for batch in batches:
        for block in T.blocks(batch["text"]):
            rows = batch.slice(block.first, len(block.bounds) - 1)
            shards = np.asarray(rows["shard"])
            cuts = [0, *(np.flatnonzero(shards[1:] != shards[:-1]) + 1).tolist(), len(shards)]
            for start, end in zip(cuts, cuts[1:]):
                yield int(shards[start]), rows.slice(start, end - start)


def drop_shared_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Keep each line that many documents hold only in the document with the largest id.

    ``docs`` has a whole-number ``doc_id`` and a ``text``. Lines are compared
    without outer white space and ASCII capitals. One of at least
    ``least_chars`` characters that at least ``least_documents`` rows hold loses
    all its places, except in rows with the largest id that holds it.

    Returns doc_id, text (the lines left), n_lines (before), n_dropped and
    most_documents (how many documents hold the most common line of the text; 0
    if none is shared). A null text counts as empty and comes back empty. Rows
    with one id count as so many documents and keep or lose a line together. A
    missing id counts as the smallest. An empty table gives an empty result.
    """
    rows = _sharded(docs)
    folder = run_folder(docs.sparkSession, "line_index")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, part in _parts(batches):
            found = Lines.of(part["text"], least_chars)
            ids = np.asarray(part["doc_id"].fill_null(NO_ID))
            held = np.unique(np.column_stack((found.keys.view(np.int64), found.owners())), axis=0)
            if not len(held):
                continue
            starts = np.flatnonzero(np.concatenate(([True], (held[1:, :2] != held[:-1, :2]).any(axis=1))))
            columns = [
                np.full(len(starts), shard), held[starts, 0], held[starts, 1],
                np.diff(np.append(starts, len(held))), np.maximum.reduceat(ids[held[:, 2]], starts),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["shard", "place", "mark", "documents", "last_id"])

    def index(key: tuple[pa.Scalar, ...], lines: pa.Table) -> pa.Table:
        keys = np.column_stack([np.asarray(lines[name]).view(np.uint64) for name in ("place", "mark")])
        write_index(folder, key[0].as_py(), keys, np.asarray(lines["documents"]), np.asarray(lines["last_id"]))
        return pa.table({"lines": pa.array([len(lines)], pa.int64())})

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, known = None, None
        for shard, part in _parts(batches):
            if shard != opened:
                opened, known = shard, read_index(folder, shard)
            found = Lines.of(part["text"], least_chars)
            owners = found.owners()
            documents, last_ids = known.find(found.keys)
            most = np.zeros(len(part), np.int64)
            np.maximum.at(most, owners, documents)
            ids = np.asarray(part["doc_id"].fill_null(NO_ID))
            kept = np.ones(len(found.lines), bool)
            kept[found.long[(documents > 0) & (ids[owners] != last_ids)]] = False
            ends = np.concatenate(([0], np.cumsum(kept)))[found.bounds]
            left = pa.LargeListArray.from_arrays(pa.array(ends), found.lines.filter(pa.array(kept)))
            sizes = np.diff(found.bounds)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pc.binary_join(left, pa.scalar("\n", pa.large_string())).cast(pa.string()), pa.array(sizes), pa.array(sizes - np.diff(ends)), pa.array(most)],
                ["doc_id", "text", "n_lines", "n_dropped", "most_documents"],
            )

    counted = rows.mapInArrow(count, "shard long, place long, mark long, documents long, last_id long")
    line = Window.partitionBy("place", "mark")
    shared = counted.select(
        "shard", "place", "mark", F.sum("documents").over(line).alias("documents"), F.max("last_id").over(line).alias("last_id")
    ).where(F.col("documents") >= least_documents)
    shared.groupBy("shard").applyInArrow(index, "lines long").agg(F.sum("lines")).collect()
    return rows.mapInArrow(drop, "doc_id long, text string, n_lines long, n_dropped long, most_documents long")
