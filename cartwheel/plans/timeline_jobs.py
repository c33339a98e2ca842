"""Jobs over the topics that look back in time, run as scheduled ``availableNow`` streams.

Each appends what is new to its log and computes the result over the whole
log. With a fixed ``out`` folder, a run continues where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel import schemas
from cartwheel.operators import timelines
from cartwheel.session import run_folder
from cartwheel.sources.sinks import SnapshotTable
from cartwheel.sources.tables import table_path
from cartwheel.sources.topics import recorded_topic_stream
from cartwheel.streaming import logs

RECORD = ("msg_partition", "msg_offset")


def _events(spark: SparkSession, root: str, out: str) -> DataFrame:
    return logs.append_log(logs.decoded_events(recorded_topic_stream(spark, table_path(root, "event_messages"))), f"{out}/events")


def _purchases(spark: SparkSession, root: str, out: str) -> DataFrame:
    return logs.append_log(logs.decoded_purchases(recorded_topic_stream(spark, table_path(root, "purchase_messages"))), f"{out}/purchases")


def session_paths(spark: SparkSession, root: str, pause: str = "30 minutes", out: str | None = None) -> DataFrame:
    """Each customer's events as numbered steps of visits, which end at a pause."""
    events = _events(spark, root, out or run_folder(spark, "session_paths"))
    return timelines.visits(events, pause).select(*RECORD, "UserId", "visit_start", "step", "EventName", "Attributes.ProductId")


def purchase_attribution(spark: SparkSession, root: str, lookback: str = "24 hours", out: str | None = None) -> DataFrame:
    """Each valid purchase with the customer's last event before it."""
    out = out or run_folder(spark, "purchase_attribution")
    found = timelines.led_by(_purchases(spark, root, out), _events(spark, root, out), lookback)
    return found.withColumnRenamed("msg_time", "purchased_at").select(*RECORD, "UserId", "OrderId", "purchased_at", "EventName", "ProductId", "event_at")


def deduplicated_purchases(spark: SparkSession, root: str, horizon: str = "1 hour", out: str | None = None) -> DataFrame:
    """Valid purchases without the copies that producers sent again within the horizon."""
    purchases = _purchases(spark, root, out or run_folder(spark, "deduplicated_purchases"))
    return timelines.without_resends(purchases, horizon).select(*RECORD, *schemas.PURCHASE_COLUMNS)


def spending_anomalies(spark: SparkSession, root: str, min_orders: int = 5, threshold: float = 3.0, out: str | None = None) -> DataFrame:
    """Orders whose total is far from what the customer spent before."""
    purchases = _purchases(spark, root, out or run_folder(spark, "spending_anomalies"))
    columns = ("UserId", "OrderId", "TotalPrice", "orders_before", "mean_before", "deviation_before", "score")
    return timelines.unusual_totals(purchases, min_orders, threshold).select(*RECORD, *columns)


def revenue_by_window(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Orders and revenue per hour, as published after the last batch."""
    out = out or run_folder(spark, "revenue_by_window")
    target = SnapshotTable(spark, f"{out}/revenue", logs.HOURLY_REVENUE, keys=["hour_start"])
    logs.start_hourly_revenue(recorded_topic_stream(spark, table_path(root, "purchase_messages")), target, f"{out}/_checkpoint").awaitTermination()
    return target.current()
