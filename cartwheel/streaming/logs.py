"""Decoded logs: streams that append typed records to a table, and hourly revenue kept current.

A question about the past of a customer, such as which event led to an order,
must not depend on the order in which a topic delivers its records. The
streams here therefore store decoded records once each, and the answer is computed
over the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.decoding import decode_event_messages, decode_purchase_messages
from cartwheel.operators.quality import valid_purchases
from cartwheel.sources.sinks import SnapshotTable
from cartwheel.sources.tables import read_zone

POSITION = ("msg_partition", "msg_offset", "msg_time")
HOURLY_REVENUE = T.StructType(
    [T.StructField("hour_start", T.TimestampType()), T.StructField("orders", T.LongType()), T.StructField("revenue", T.DoubleType())]
)


def decoded_events(records: DataFrame) -> DataFrame:
    """Event records with their position and time."""
    return decode_event_messages(records, keep=POSITION)


def decoded_purchases(records: DataFrame) -> DataFrame:
    """Valid purchase records with their position and time."""
    return valid_purchases(decode_purchase_messages(records, keep=POSITION))


def append_log(rows: DataFrame, out: str) -> DataFrame:
    """Append everything new of a stream to the log under ``out``, then read the whole log.

    The file sink commits each batch through its own list of files, so no
    record is stored twice across restarts, and a half-written batch is never read.
    """
    writer = rows.writeStream.format("parquet").option("path", f"{out}/log").option("checkpointLocation", f"{out}/_checkpoint")
    writer.outputMode("append").trigger(availableNow=True).start().awaitTermination()
    return read_zone(rows.sparkSession, f"{out}/log", rows.schema)


def start_hourly_revenue(records: DataFrame, target: SnapshotTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Sum up valid purchases per UTC hour of their ``TimeStamp`` and replace changed hours in ``target`` per batch.

    Sums are kept in checkpointed state for all time, as a late order may
    change any hour; there are as many as hours, however many orders come.
    Purchases without a ``TimeStamp`` form the hour null.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("TimeStamp") / 3600) * 3600)
    hours = decoded_purchases(records).groupBy(hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("orders"), F.sum("TotalPrice").alias("revenue"))
    writer = hours.writeStream.outputMode("update").foreachBatch(lambda changed, _: target.change(changed) and None)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()
