"""Per-user event counts and the upsert that keeps the published table current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.schemas import EVENT_COUNT_KEYS


def user_event_counts(events: DataFrame) -> DataFrame:
    """All-time ``EventCount`` per exact (UserId, EventName); nulls are keys of their own.

    Partial aggregation folds the heavy users' events map-side, so the
    shuffle carries one row per key and task.
    """
    return events.groupBy(*EVENT_COUNT_KEYS).agg(F.count(F.lit(1)).alias("EventCount"))


def upsert_event_counts(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Target after the upsert: matching keys take the update's count, new keys are added.

    Keys match null-safely; nothing is deleted and counts are replaced, not
    added, so applying the same updates twice gives the same table. Written
    as an anti-join plus a union: a shuffle of both sides on the keys, no
    MERGE support needed from the table format.
    """
    t = target.alias("t")
    u = updates.alias("u")
    matches = [F.col(f"t.{k}").eqNullSafe(F.col(f"u.{k}")) for k in EVENT_COUNT_KEYS]
    kept = t.join(u, matches, "left_anti").select(*[F.col(f"t.{c}") for c in ("UserId", "EventName", "EventCount")])
    return kept.unionByName(updates.select("UserId", "EventName", F.col("EventCount").cast("bigint")))


def event_count_drift(published: DataFrame, recounted: DataFrame) -> DataFrame:
    """Keys whose published count differs from a recount: ``UserId, EventName, published, recounted``.

    A key missing on one side has null there. Keys match null-safely; the
    full outer join shuffles both sides once on the keys.
    """
    p = published.alias("p")
    r = recounted.alias("r")
    matches = [F.col(f"p.{k}").eqNullSafe(F.col(f"r.{k}")) for k in EVENT_COUNT_KEYS]
    joined = p.join(r, matches, "full_outer")
    in_published = F.col("p.EventCount").isNotNull()
    keys = [F.when(in_published, F.col(f"p.{k}")).otherwise(F.col(f"r.{k}")).alias(k) for k in EVENT_COUNT_KEYS]
    both = joined.select(*keys, F.col("p.EventCount").alias("published"), F.col("r.EventCount").alias("recounted"))
    return both.filter(~F.col("published").eqNullSafe(F.col("recounted")))


def event_history(log: DataFrame, records: DataFrame) -> DataFrame:
    """One row per distinct event of the stored log and of decoded topic ``records``, with its copies in each.

    Events are copies when user, session, name, time text and the three
    attributes agree; nulls and NaN equal themselves, and no attributes count
    as three nulls. ``first_seen`` is when the first copy was stored or
    sent. Copies are counted before the shuffle, so an event that was sent
    very often does not crowd one task.
    """
    content = ["UserId", "SessionId", "EventName", "TimeStamp", "Attributes.ProductId", "Attributes.Price", "Attributes.Discount"]
    stored = log.select(*content, F.col("ingested_at").alias("seen"), F.lit(True).alias("in_log"))
    sent = records.where("not malformed").select(*content, F.col("msg_time").alias("seen"), F.lit(False).alias("in_log"))
    return stored.unionByName(sent).groupBy(*[name.rsplit(".", 1)[-1] for name in content]).agg(
        F.min("seen").alias("first_seen"),
        F.count_if("in_log").alias("log_copies"),
        F.count_if(~F.col("in_log")).alias("topic_copies"),
    )
