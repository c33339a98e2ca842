"""Event streams: drain new records under a checkpoint, keep a raw event log,
and keep per-user event counts current.

Counting uses Spark's checkpointed state store: the running count of each
(UserId, EventName) survives restarts and is emitted in update mode only for
keys a batch touched. Each batch writes those keys, and no others, to the
published snapshot table. The counts are all-time, so no watermark applies; use the
RocksDB state store provider when the number of keys is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartwheel import schemas
from cartwheel.functions.decoding import decode_event_messages
from cartwheel.operators.events import user_event_counts
from cartwheel.operators.heavy_hitters import approx_distinct_users
from cartwheel.sources.sinks import SnapshotTable, write_batch
from cartwheel.sources.tables import read_parquet, read_zone

DRAIN_COLUMNS = ["msg_partition", "msg_offset", "msg_time", "value"]


def start_counting(
    records: DataFrame, target: SnapshotTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Count events per key from topic ``records`` and upsert changed keys into ``target`` per batch.

    Records that are not JSON objects are not counted; re-sent records count
    each time they arrive.
    """
    decoded = decode_event_messages(records).filter(~F.col("malformed"))
    counts = user_event_counts(decoded)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        target.change(changed)

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def start_distinct_users(
    records: DataFrame, target: SnapshotTable, checkpoint: str, rsd: float = 0.01, available_now: bool = True
) -> StreamingQuery:
    """Estimate distinct users per event name over the stream and publish the estimates after each batch.

    The HyperLogLog++ registers of each event name live in the state store;
    complete mode re-emits one row per event name, a table that grows with
    the number of names, not with traffic.
    """
    decoded = decode_event_messages(records).filter(~F.col("malformed"))
    estimates = approx_distinct_users(decoded, rsd)

    def publish(batch: DataFrame, batch_id: int) -> None:
        target.publish(batch)

    writer = estimates.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def run_drain(records: DataFrame, out: str, checkpoint: str) -> list[int]:
    """Write every record not yet committed under ``checkpoint`` to ``out``, then stop.

    Returns the micro-batch ids of this run. Each batch is stored under its
    id before Spark commits its offsets, so output is durable first and a
    replayed batch replaces itself.
    """
    seen: list[int] = []

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*DRAIN_COLUMNS), out, batch_id)
        seen.append(int(batch_id))

    query = records.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return sorted(set(seen))


def read_drained(spark: SparkSession, out: str, batch_ids: list[int]) -> DataFrame:
    """The records drained by the given batches; empty when none."""
    drained = T.StructType(
        [f for f in schemas.MESSAGE.fields if f.name in DRAIN_COLUMNS] + [T.StructField("batch_id", T.LongType())]
    )
    if not batch_ids:
        return spark.createDataFrame([], drained).select(*DRAIN_COLUMNS)
    return read_parquet(spark, out, drained).filter(F.col("batch_id").isin(batch_ids)).select(*DRAIN_COLUMNS)


def document_rows(records: DataFrame, topic: str = "events") -> DataFrame:
    """Decoded event records as raw-log documents, with ``malformed`` and the topic position.

    The document id is 24 hex digits: the broker second, then a hash of the
    record's topic position, so a replayed record gets the same id.
    """
    decoded = decode_event_messages(records, keep=("msg_partition", "msg_offset", "msg_time"))
    position = F.concat_ws(":", F.lit(topic), F.col("msg_partition").cast("string"), F.col("msg_offset").cast("string"))
    doc_id = F.concat(F.lpad(F.lower(F.hex(F.unix_seconds("msg_time"))), 8, "0"), F.substring(F.sha2(position, 256), 1, 16))
    return decoded.select(
        "malformed",
        "msg_partition",
        "msg_offset",
        doc_id.alias("doc_id"),
        *schemas.EVENT_COLUMNS,
        F.current_timestamp().alias("ingested_at"),
    )


def run_log_append(records: DataFrame, log: str, report: str, checkpoint: str) -> list[int]:
    """Append every new record that is a JSON object to the raw log; report the others. Then stop.

    Both outputs are written per micro-batch under its id before Spark
    commits the batch's offsets, so a crash never loses a drained record and
    a replayed batch replaces its own output. Returns this run's batch ids.
    """
    seen: list[int] = []

    def store(batch: DataFrame, batch_id: int) -> None:
        docs = document_rows(batch).persist()
        try:
            write_batch(docs.filter(~F.col("malformed")).select(*schemas.EVENT_DOCUMENT.fieldNames()), log, batch_id)
            bad = docs.filter("malformed").select("msg_partition", "msg_offset", F.lit("not a JSON object").alias("reason"))
            write_batch(bad, report, batch_id)
        finally:
            docs.unpersist()
        seen.append(int(batch_id))

    query = records.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return sorted(set(seen))


def raw_log_rows(records: DataFrame) -> DataFrame:
    """Raw log rows: partition, offset, broker time, raw value and the decoded event columns."""
    return decode_event_messages(records, keep=("msg_partition", "msg_offset", "msg_time", "value"))


def start_raw_store(records: DataFrame, log_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every record, duplicates included, to the raw log (a Parquet file sink).

    The file sink commits files through its own log, so a restart appends no
    record twice and readers see only committed files.
    """
    writer = (
        raw_log_rows(records)
        .writeStream.format("parquet")
        .option("path", log_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def read_raw_log(spark: SparkSession, log_path: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("msg_partition", T.IntegerType()),
            T.StructField("msg_offset", T.LongType()),
            T.StructField("msg_time", T.TimestampType()),
            T.StructField("value", T.BinaryType()),
            T.StructField("malformed", T.BooleanType()),
        ]
        + schemas.EVENT.fields
    )
    return read_zone(spark, log_path, schema)
