"""Batch jobs over topics, the raw event log and the published event counts:
decoding, ingress checks, event counting, upserts and message publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.functions.decoding import decode_event_messages, decode_purchase_messages
from cartwheel.operators import events, heavy_hitters, intake
from cartwheel.session import run_folder
from cartwheel.sources.sinks import SnapshotTable, publish_messages
from cartwheel.sources.tables import (
    read_event_counts,
    read_event_log,
    read_purchase_requests,
    read_topic_table,
    table_path,
)

DEFAULT_EVENT_TOPIC = "user-events"
DEFAULT_PURCHASE_TOPIC = "PurchasedItem"


def event_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_topic_table(spark, table_path(root, "event_messages"))


def purchase_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_topic_table(spark, table_path(root, "purchase_messages"))


def decode_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase record decoded permissively into typed, nested purchase columns."""
    return decode_purchase_messages(purchase_messages(spark, root))


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event record decoded, with ``malformed`` flagging values that are not one JSON object."""
    return decode_event_messages(event_messages(spark, root))


def event_contract(spark: SparkSession, root: str) -> DataFrame:
    return intake.event_contract(event_messages(spark, root))


def purchase_contract(spark: SparkSession, root: str) -> DataFrame:
    return intake.purchase_contract(purchase_messages(spark, root))


def purchase_request_fanout(spark: SparkSession, root: str) -> DataFrame:
    return intake.purchase_request_fanout(read_purchase_requests(spark, table_path(root, "purchase_requests")))


def purchase_request_intake(
    spark: SparkSession, root: str, out: str | None = None, topic: str = DEFAULT_PURCHASE_TOPIC, kafka_options: dict | None = None
) -> DataFrame:
    """Validate whole requests, publish each accepted order as one message, keep the side outputs.

    Writes the published messages, the order count of each accepted request
    and the rejected request ids with their reasons under ``out``; returns
    the published messages. With ``kafka_options`` the messages also go to ``topic``.
    """
    out = out or run_folder(spark, "purchase_request_intake")
    requests = read_purchase_requests(spark, table_path(root, "purchase_requests"))
    checked = intake.checked_requests(requests).persist()
    try:
        accepted = checked.filter("accepted")
        messages = accepted.select("request_id", "n_items", F.posexplode("orders").alias("position", "_o")).select(
            "request_id", "position", F.to_json(F.col("_o").dropFields("accepted", "errors")).alias("value")
        )
        publish_messages(messages, f"{out}/messages")
        accepted.select("request_id", "n_items").write.mode("error").parquet(f"{out}/accepted_counts")
        checked.filter(~F.col("accepted")).select("request_id", "errors").write.mode("error").parquet(f"{out}/rejected")
    finally:
        checked.unpersist()
    messages = spark.read.parquet(f"{out}/messages")
    if kafka_options:
        publish_messages(messages, f"{out}/messages", topic, kafka_options)
    return messages


def event_intake(
    spark: SparkSession, root: str, out: str | None = None, topic: str = DEFAULT_EVENT_TOPIC, kafka_options: dict | None = None
) -> DataFrame:
    """Check incoming event bodies, publish accepted ones as normalised JSON, set rejected ones aside.

    With ``kafka_options`` the messages also go to ``topic``.
    """
    out = out or run_folder(spark, "event_intake")
    checked = intake.event_contract(event_messages(spark, root)).persist()
    try:
        publish_messages(intake.accepted_event_messages(checked), f"{out}/messages")
        intake.rejected_events(checked).write.mode("error").parquet(f"{out}/rejected")
    finally:
        checked.unpersist()
    messages = spark.read.parquet(f"{out}/messages")
    if kafka_options:
        publish_messages(messages, f"{out}/messages", topic, kafka_options)
    return messages


def user_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return events.user_event_counts(read_event_log(spark, table_path(root, "event_log")))


def event_counts_upsert(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Upsert the event log's counts into the published counts and publish a new complete snapshot.

    The published table is never overwritten: the new version is written
    next to it and becomes current only once complete.
    """
    target = SnapshotTable(
        spark, target_root or run_folder(spark, "event_counts"), schemas.EVENT_COUNT, base=table_path(root, "event_counts")
    )
    current = target.current()
    updates = events.user_event_counts(read_event_log(spark, table_path(root, "event_log")))
    version = target.publish(events.upsert_event_counts(current, updates))
    return spark.read.schema(schemas.EVENT_COUNT).parquet(f"{target.root}/{version}")


def event_count_drift(spark: SparkSession, root: str) -> DataFrame:
    """Published counts that disagree with a recount of the raw event log, key by key."""
    published = read_event_counts(spark, table_path(root, "event_counts"))
    recounted = events.user_event_counts(read_event_log(spark, table_path(root, "event_log")))
    return events.event_count_drift(published, recounted)


def event_history(spark: SparkSession, root: str) -> DataFrame:
    """One history of the stored event log and the event topic, each event once."""
    records = decode_event_messages(event_messages(spark, root), keep=("msg_time",))
    return events.event_history(read_event_log(spark, table_path(root, "event_log")), records)


def publish_json(spark: SparkSession, root: str, topic: str = DEFAULT_EVENT_TOPIC) -> DataFrame:
    """``doc_id, topic, value``: each stored event document as a JSON message with null fields kept."""
    docs = read_event_log(spark, table_path(root, "event_log"))
    body = F.to_json(F.struct(*schemas.EVENT_COLUMNS), {"ignoreNullFields": "false"})
    return docs.select("doc_id", F.lit(topic).alias("topic"), body.alias("value"))


def approx_distinct_event_users(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitters.approx_distinct_users(decode_event_messages(event_messages(spark, root)))


# DuckDB SQL stating what the jobs above return, over views named after the tables.

USER_EVENT_COUNTS_SQL = """
SELECT UserId, EventName, count(*) AS EventCount FROM event_log GROUP BY UserId, EventName
"""

EVENT_COUNTS_UPSERT_SQL = f"""
WITH u AS ({USER_EVENT_COUNTS_SQL})
SELECT t.UserId, t.EventName, t.EventCount FROM event_counts t
WHERE NOT EXISTS (
  SELECT 1 FROM u WHERE u.UserId IS NOT DISTINCT FROM t.UserId AND u.EventName IS NOT DISTINCT FROM t.EventName)
UNION ALL
SELECT UserId, EventName, EventCount FROM u
"""

EVENT_COUNT_DRIFT_SQL = f"""
WITH u AS ({USER_EVENT_COUNTS_SQL})
SELECT CASE WHEN p.EventCount IS NOT NULL THEN p.UserId ELSE u.UserId END AS UserId,
       CASE WHEN p.EventCount IS NOT NULL THEN p.EventName ELSE u.EventName END AS EventName,
       p.EventCount AS published, u.EventCount AS recounted
FROM event_counts p FULL OUTER JOIN u
  ON p.UserId IS NOT DISTINCT FROM u.UserId AND p.EventName IS NOT DISTINCT FROM u.EventName
WHERE p.EventCount IS DISTINCT FROM u.EventCount
"""
