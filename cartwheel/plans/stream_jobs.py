"""Streaming jobs over the recorded topics, run as scheduled ``availableNow``
runs: each run processes everything not yet committed in its checkpoint and
stops. Outputs and checkpoints live in one run folder under the shared
checkpoint folder unless the caller names one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import schemas
from cartwheel.operators import events
from cartwheel.session import run_folder
from cartwheel.sources.sinks import SnapshotTable
from cartwheel.sources.tables import read_event_log, read_parquet, read_zone, table_path
from cartwheel.sources.topics import recorded_topic_stream
from cartwheel.streaming import events as event_streams
from cartwheel.streaming.routing import Zones, read_outbox, read_valid_zone, route_purchases as start_routing

SOURCE_COLUMNS = ["msg_partition", "msg_offset", "msg_time", "value"]
DISTINCT_USERS = T.StructType([T.StructField("EventName", T.StringType()), T.StructField("users", T.LongType())])


def purchase_stream_source(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Deliver every purchase record unchanged through a checkpointed stream; read the delivered records."""
    out = out or run_folder(spark, "purchase_stream_source")
    stream = recorded_topic_stream(spark, table_path(root, "purchase_messages")).select(*SOURCE_COLUMNS)
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{out}/records")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    delivered = T.StructType([f for f in schemas.MESSAGE.fields if f.name in SOURCE_COLUMNS])
    return read_zone(spark, f"{out}/records", delivered)


def event_stream_drain(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read every event record not yet processed under the run's checkpoint, then stop."""
    out = out or run_folder(spark, "event_stream_drain")
    stream = recorded_topic_stream(spark, table_path(root, "event_messages"))
    batch_ids = event_streams.run_drain(stream, f"{out}/records", f"{out}/_checkpoint")
    return event_streams.read_drained(spark, f"{out}/records", batch_ids)


def raw_event_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append every event record to a raw log as a stream, then read the log back."""
    out = out or run_folder(spark, "raw_event_store")
    stream = recorded_topic_stream(spark, table_path(root, "event_messages"))
    event_streams.start_raw_store(stream, f"{out}/log", f"{out}/_checkpoint").awaitTermination()
    log = event_streams.read_raw_log(spark, f"{out}/log")
    return log.select("msg_partition", "msg_offset", "value", *schemas.EVENT_COLUMNS)


def run_routing(
    spark: SparkSession,
    source: str,
    zones: Zones,
    threshold: float = 10000.0,
    deliver: Callable[[str], object] | None = None,
) -> Zones:
    """One scheduled run of the routing stream over a recorded purchase topic."""
    start_routing(recorded_topic_stream(spark, source), zones, threshold, deliver).awaitTermination()
    return zones


def route_purchases(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Route the purchase topic into zones and an outbox; return the valid zone's seven columns."""
    zones = run_routing(spark, table_path(root, "purchase_messages"), Zones(out or run_folder(spark, "route_purchases")))
    return read_valid_zone(spark, zones).select(*schemas.PURCHASE_COLUMNS)


def alert_outbox(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Route the purchase topic; return the outbox of alert payloads, one per large valid record."""
    zones = run_routing(spark, table_path(root, "purchase_messages"), Zones(out or run_folder(spark, "alert_outbox")))
    return read_outbox(spark, zones).select("msg_partition", "msg_offset", "OrderId", "payload")


def run_counting(spark: SparkSession, source: str, target: SnapshotTable, checkpoint: str) -> SnapshotTable:
    """One scheduled run of the event counting stream into ``target``."""
    event_streams.start_counting(recorded_topic_stream(spark, source), target, checkpoint).awaitTermination()
    return target


def incremental_event_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the event topic, keep running counts in checkpointed state, upsert into the published counts."""
    out = out or run_folder(spark, "incremental_event_counts")
    target = SnapshotTable(spark, f"{out}/event_counts", schemas.EVENT_COUNT, base=table_path(root, "event_counts"))
    run_counting(spark, table_path(root, "event_messages"), target, f"{out}/_checkpoint")
    return target.current()


def approx_distinct_event_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct users per event name, estimated by a stateful stream over the event topic."""
    out = out or run_folder(spark, "approx_distinct_event_users")
    target = SnapshotTable(spark, f"{out}/estimates", DISTINCT_USERS)
    stream = recorded_topic_stream(spark, table_path(root, "event_messages"))
    event_streams.start_distinct_users(stream, target, f"{out}/_checkpoint").awaitTermination()
    return target.current()


def event_count_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Drain new events into the raw log, recount the whole log, upsert and publish the counts.

    The log is the stored event log plus the documents appended by drains
    (``out``/log, keyed by micro-batch); records that are not JSON objects go
    to ``out``/not_objects. The new counts become current only once their
    snapshot is complete. With a fixed ``out`` the job is a scheduled refresh:
    each run drains only what the checkpoint has not seen.
    """
    out = out or run_folder(spark, "event_count_refresh")
    stream = recorded_topic_stream(spark, table_path(root, "event_messages"))
    event_streams.run_log_append(stream, f"{out}/log", f"{out}/not_objects", f"{out}/_checkpoint")
    stored = read_event_log(spark, table_path(root, "event_log"))
    appended = read_zone(spark, f"{out}/log", schemas.EVENT_DOCUMENT)
    log = stored.unionByName(appended.select(*schemas.EVENT_DOCUMENT.fieldNames()))
    target = SnapshotTable(spark, f"{out}/event_counts", schemas.EVENT_COUNT, base=table_path(root, "event_counts"))
    target.publish(events.upsert_event_counts(target.current(), events.user_event_counts(log)))
    return target.current()


def not_object_report(spark: SparkSession, out: str) -> DataFrame:
    """Records of an event_count_refresh run folder that were not JSON objects."""
    return read_parquet(spark, f"{out}/not_objects")


# DuckDB SQL stating what the source and drain jobs return, over views named after the tables.

PURCHASE_STREAM_SOURCE_SQL = "SELECT msg_partition, msg_offset, msg_time, value FROM purchase_messages"

EVENT_STREAM_DRAIN_SQL = "SELECT msg_partition, msg_offset, msg_time, value FROM event_messages"
