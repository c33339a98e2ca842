"""Token corpora as flat binary files that training jobs map into memory.

A corpus is a folder of shards. Shard ``k`` holds the documents of one range of
ids, ascending, as three flat little-endian files:

- ``tokens-*.bin``: the ids of all its documents, uint16 where the vocabulary
  fits into 65,536 ids and uint32 otherwise;
- ``offsets-*.bin``: uint64, where each document begins in the shard, and the end;
- ``documents-*.bin``: int64, the document ids.

The shard list (``Corpus``) has each shard's first position in the whole
corpus, a prefix sum of the shards' sizes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.files import mapped, new_file
from cartwheel.llm.tokenization import encoder

SHARD_SCHEMA = "first_doc long, tokens string, offsets string, documents string, n_docs long, n_tokens long, dtype string"

#: Stands in the files for a document that has no id.
NO_ID = -(1 << 63)


class Corpus(NamedTuple):
    """Shards in document order: file names, sizes, and ``base``, the ids of all shards before."""

    shards: list[dict]


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None = 1) -> Corpus:
    """Encode ``docs`` (doc_id, text; further columns are ignored) and write them as shards.

    A null text counts as empty. Documents without an id come first, under
    ``NO_ID``; those with equal ids are all kept, one after another. ``end_id``
    closes every document. The driver only gets one row per shard; a task that
    is run again writes new files, and the list names those that count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, first, position, documents = {}, None, 0, 0
        words = encoder(tokenizer_path)
        for batch, ids, starts in words.encode_batches(batches, end_id):
            doc_ids = batch["doc_id"].fill_null(NO_ID)
            if not made:
                first = doc_ids[0].as_py()
                made = {kind: new_file(folder, kind, "bin") for kind in ("tokens", "offsets", "documents")}
            made["tokens"][1].write(ids.tobytes())
            made["offsets"][1].write((starts[:-1] + position).astype("<u8").tobytes())
            made["documents"][1].write(np.asarray(doc_ids).astype("<i8").tobytes())
            position += len(ids)
            documents += batch.num_rows
        if made:
            made["offsets"][1].write(np.array([position], "<u8").tobytes())
            for _, stream in made.values():
                stream.close()
            row = {"first_doc": first, **{kind: uri for kind, (uri, _) in made.items()}}
            yield pa.RecordBatch.from_pylist([row | {"n_docs": documents, "n_tokens": position, "dtype": words.dtype.str}])

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    shards = [row.asDict() for row in ordered.mapInArrow(write, SHARD_SCHEMA).collect()]
    shards.sort(key=lambda x: x["first_doc"])
    base = 0
    for shard in shards:
        shard["base"] = base
        base += shard["n_tokens"]
    return Corpus(shards)


def read_documents(shard: dict) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Document id, position in the corpus and ids of every document of a shard."""
    ids = mapped(shard["tokens"], shard["dtype"])
    offsets = mapped(shard["offsets"], "<u8").astype(np.int64)
    for place, doc_id in enumerate(mapped(shard["documents"], "<i8")):
        yield None if doc_id == NO_ID else int(doc_id), shard["base"] + int(offsets[place]), ids[offsets[place] : offsets[place + 1]]


def token_file_digests(spark: SparkSession, corpus: Corpus, batch_rows: int = 20_000) -> DataFrame:
    """Read the files back: doc_id, start, n_tokens and the CRC-32 of the ids as 32-bit integers.

    One task reads one shard, in order.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not corpus.shards:
        return spark.createDataFrame([], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                rows = []
                for doc_id, start, ids in read_documents(shard):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    if len(rows) == batch_rows:
                        yield _batch(rows)
                        rows = []
                if rows:
                    yield _batch(rows)

    columns = f"{SHARD_SCHEMA}, base long"
    names = [column.split()[0] for column in columns.split(", ")]
    rows = [tuple(shard[name] for name in names) for shard in corpus.shards]
    listed = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), columns)
    return listed.mapInArrow(read, schema)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])
