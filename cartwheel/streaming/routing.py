"""Purchase routing stream: decode each micro-batch, store valid rows and the
quarantine apart, write one alert per large order to an outbox, and record
the batch's counts.

Every write is keyed by the micro-batch id and replaces that batch's
partition, so a batch replayed after a failure stores nothing twice. Offsets
are committed by Spark only after the batch function returns, i.e. after the
writes are durable. Bind each output root to one checkpoint: batch ids start
again with a new checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartwheel import schemas
from cartwheel.functions.decoding import decode_purchase_messages
from cartwheel.functions.purchases import DEFAULT_ALERT_THRESHOLD, is_high_value, is_valid_purchase
from cartwheel.operators.quality import alert_payload
from cartwheel.sources.sinks import deliver_best_effort, write_batch
from cartwheel.sources.tables import read_zone

OUTBOX = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("OrderId", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

METRICS = T.StructType(
    [
        T.StructField("n_raw", T.LongType()),
        T.StructField("n_valid", T.LongType()),
        T.StructField("n_invalid", T.LongType()),
        T.StructField("n_high_value", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Zones:
    """Output folders of one routing stream."""

    root: str

    @property
    def valid(self) -> str:
        return f"{self.root}/valid"

    @property
    def invalid(self) -> str:
        return f"{self.root}/invalid"

    @property
    def outbox(self) -> str:
        return f"{self.root}/outbox"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def route_batch(
    batch: DataFrame,
    batch_id: int,
    zones: Zones,
    threshold: float = DEFAULT_ALERT_THRESHOLD,
    deliver: Callable[[str], object] | None = None,
) -> None:
    """Process one micro-batch of topic records; an empty batch writes nothing.

    The decoded batch is persisted once and feeds the four outputs. Each
    output is written under the batch id only where it has rows. The counts
    row takes its distinct-invalid count from the quarantine set as a scalar
    subquery, so nothing is collected to the driver.
    """
    if batch.isEmpty():
        return
    decoded = decode_purchase_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
    invalid = None
    try:
        valid = is_valid_purchase()
        write_batch(decoded.filter(valid).select(*schemas.PURCHASE_COLUMNS), zones.valid, batch_id)
        invalid = decoded.filter(~valid).select(*schemas.PURCHASE_COLUMNS).distinct().persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(invalid, zones.invalid, batch_id)
        alerts = decoded.filter(valid & is_high_value(threshold)).select(
            "msg_partition", "msg_offset", "OrderId", alert_payload().alias("payload")
        )
        write_batch(alerts, zones.outbox, batch_id)
        counts = decoded.agg(
            F.count(F.lit(1)).alias("n_raw"),
            F.count_if(valid).alias("n_valid"),
            invalid.agg(F.count(F.lit(1))).scalar().alias("n_invalid"),
            F.count_if(valid & is_high_value(threshold)).alias("n_high_value"),
        )
        write_batch(counts, zones.metrics, batch_id)
    finally:
        decoded.unpersist()
        if invalid is not None:
            invalid.unpersist()
    if deliver is not None:
        # The batch's own folder alone: the outbox keeps the alerts of all batches.
        deliver_best_effort(read_zone(batch.sparkSession, f"{zones.outbox}/batch_id={int(batch_id)}", OUTBOX), deliver)


def route_purchases(
    records: DataFrame,
    zones: Zones,
    threshold: float = DEFAULT_ALERT_THRESHOLD,
    deliver: Callable[[str], object] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the routing stream over topic ``records`` (a streaming DataFrame).

    ``available_now`` processes everything available and stops (a scheduled
    run); otherwise the stream runs on ``processing_time`` triggers.
    """
    writer = records.writeStream.foreachBatch(
        lambda batch, batch_id: route_batch(batch, batch_id, zones, threshold, deliver)
    ).option("checkpointLocation", zones.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "0 seconds")
    return writer.start()


def read_valid_zone(spark: SparkSession, zones: Zones) -> DataFrame:
    return read_zone(spark, zones.valid, schemas.LAKE_PURCHASE)


def read_quarantine_zone(spark: SparkSession, zones: Zones) -> DataFrame:
    return read_zone(spark, zones.invalid, schemas.LAKE_PURCHASE)


def read_outbox(spark: SparkSession, zones: Zones) -> DataFrame:
    return read_zone(spark, zones.outbox, OUTBOX)


def read_metrics(spark: SparkSession, zones: Zones) -> DataFrame:
    return read_zone(spark, zones.metrics, METRICS)
