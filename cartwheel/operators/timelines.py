"""What came before: visits, the event that led to an order, re-sent orders and unusual totals.

Each of these looks back along the records of one customer (or of one order)
in time. A single customer can send a large part of all records, so no task is
given a customer's whole history: it is cut into spans of time, each span is
summed up in one row, and what the spans before hand on is computed from those
rows and joined to the records. Within a span, ordinary windows do the rest.

The time of a record is its broker time, ``msg_time``; among equal times, the
order is that of ``msg_partition`` and ``msg_offset``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.functions.times import interval

#: Length of a span in seconds. A task sees the records of one key and span together, never a key's whole history.
SPAN_SECONDS = 3_600
ORDER = ["msg_time", "msg_partition", "msg_offset"]
#: The smallest deviation that a total is measured by.
LEAST_DEVIATION = 0.01


def in_spans(rows: DataFrame, seconds: int = SPAN_SECONDS) -> DataFrame:
    """Number each record's span of time in ``_span``."""
    return rows.withColumn("_span", F.floor(F.unix_seconds("msg_time") / seconds))


def of_span(key: str) -> WindowSpec:
    return Window.partitionBy(key, "_span").orderBy(*ORDER)


def hand_on(rows: DataFrame, key: str, summary: dict[str, Column], carried: dict[str, Column]) -> DataFrame:
    """Add to each record of ``rows`` (with ``_span``) what the earlier spans of its ``key`` hand on.

    ``summary`` are aggregates that sum up one span. ``carried`` are aggregates
    of the summaries of all spans before, null in a key's first span. Records
    with a null key are dropped.
    """
    before = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy(key, "_span").agg(*[value.alias(name) for name, value in summary.items()])
    return rows.join(spans.select(key, "_span", *[value.over(before).alias(name) for name, value in carried.items()]), [key, "_span"])


def visits(events: DataFrame, pause: str | dt.timedelta = "30 minutes") -> DataFrame:
    """Cut each customer's records into visits at pauses longer than ``pause``, and number their steps.

    Adds ``visit_start``, the time of the visit's first record, and ``step``,
    from 1. Records without a ``UserId`` are left out; re-sent records are steps.
    """
    local = of_span("UserId")
    summary = {"_size": F.count(F.lit(1)), "_last": F.max("msg_time")}
    rows = hand_on(in_spans(events), "UserId", summary, {"_records": F.sum("_size"), "_last_before": F.max("_last")})
    previous = F.coalesce(F.lag("msg_time").over(local), F.col("_last_before"))
    number = F.coalesce("_records", F.lit(0)) + F.row_number().over(local)
    rows = rows.select(*events.columns, "_span", number.alias("_number"), previous.alias("_previous"))

    # Openings grow with time, so the largest one so far is that of the current visit.
    opens = F.col("_previous").isNull() | (F.col("msg_time") > F.col("_previous") + interval(pause))
    rows = rows.withColumn("_opening", F.when(opens, F.struct("msg_time", "_number")))
    rows = hand_on(rows, "UserId", {"_newest": F.max("_opening")}, {"_opening_before": F.max("_newest")})
    so_far = F.max("_opening").over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_visit", F.coalesce(so_far, "_opening_before"))
    return rows.select(*events.columns, F.col("_visit.msg_time").alias("visit_start"), (F.col("_number") - F.col("_visit._number") + 1).alias("step"))


def led_by(purchases: DataFrame, events: DataFrame, lookback: str | dt.timedelta = "24 hours") -> DataFrame:
    """Add to each purchase the same customer's last event before it, at most ``lookback`` earlier.

    Both have a ``UserId`` and the position and time of their record. Adds
    ``EventName``, ``ProductId`` and ``event_at``, all null where no event
    fits. An event at the purchase's own time counts as before it.
    """
    event = F.struct(*ORDER, "EventName", F.col("Attributes.ProductId").alias("ProductId"))
    purchase = F.struct(*purchases.columns)
    rows = events.select("UserId", "msg_time", event.alias("_event"), F.lit(None).cast(purchases.schema).alias("_purchase"))
    rows = rows.unionByName(purchases.select("UserId", "msg_time", F.lit(None).cast(rows.schema["_event"].dataType).alias("_event"), purchase.alias("_purchase")))
    rows = hand_on(in_spans(rows), "UserId", {"_newest": F.max("_event")}, {"_before": F.max("_newest")})
    up_to_now = Window.partitionBy("UserId", "_span").orderBy(F.unix_micros("msg_time")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_event", F.coalesce(F.max("_event").over(up_to_now), "_before")).where("_purchase is not null")
    found = F.when(F.col("_event.msg_time") >= F.col("msg_time") - interval(lookback), F.col("_event"))
    return rows.select("_purchase.*", *[found[name].alias(column) for name, column in (("EventName", "EventName"), ("ProductId", "ProductId"), ("msg_time", "event_at"))])


def order_digest() -> Column:
    """A digest of the seven purchase columns: equal for copies, with nulls equal to nulls and NaN to NaN."""
    unsigned_zero = lambda product: product.withField("ItemPrice", product["ItemPrice"] + 0.0).withField("ItemDiscount", product["ItemDiscount"] + 0.0)
    values = {name: F.col(name) for name in schemas.PURCHASE_COLUMNS}
    values |= {"TimeStamp": F.unix_micros("TimeStamp"), "TotalPrice": F.col("TotalPrice") + 0.0, "Products": F.transform("Products", unsigned_zero)}
    return F.sha2(F.to_json(F.struct(*[value.alias(name) for name, value in values.items()]), {"ignoreNullFields": "false"}), 256)


def without_resends(purchases: DataFrame, horizon: str | dt.timedelta = "1 hour") -> DataFrame:
    """Drop each purchase whose last copy before it came at most ``horizon`` earlier.

    Copies agree in all purchase columns. The copy before counts whether it was
    dropped itself or not, so a series of quick re-sends leaves its first row.
    """
    rows = in_spans(purchases.withColumn("_order", order_digest()))
    rows = hand_on(rows, "_order", {"_last": F.max("msg_time")}, {"_before": F.max("_last")})
    rows = rows.withColumn("_previous", F.coalesce(F.lag("msg_time").over(of_span("_order")), "_before"))
    fresh = F.col("_previous").isNull() | (F.col("msg_time") > F.col("_previous") + interval(horizon))
    return rows.where(fresh).select(*purchases.columns)


def unusual_totals(purchases: DataFrame, min_orders: int = 5, threshold: float = 3.0) -> DataFrame:
    """Purchases whose total lies more than ``threshold`` deviations from the mean of the customer's earlier ones.

    Adds ``orders_before``, ``mean_before``, ``deviation_before`` (population
    deviation, at least 0.01) and ``score``. Rows with fewer than ``min_orders``
    earlier ones are never reported. NaN and infinite totals take no part.

    Sums are taken over differences from the customer's first total. It is
    among the earlier totals of every later row, so squares don't cancel out.
    """
    local = of_span("UserId")
    rows = in_spans(purchases.where(~F.isnan("TotalPrice") & (F.abs("TotalPrice") < float("inf"))))
    rows = hand_on(rows, "UserId", {"_oldest": F.min(F.struct(*ORDER, "TotalPrice"))}, {"_first": F.min("_oldest")})
    rows = rows.withColumn("_first", F.coalesce("_first.TotalPrice", F.first("TotalPrice").over(local)))
    rows = rows.withColumn("_x", F.col("TotalPrice") - F.col("_first"))

    sums = {"_n": F.count("_x"), "_sum": F.sum("_x"), "_squares": F.sum(F.col("_x") * F.col("_x"))}
    rows = hand_on(rows, "UserId", {f"{name}_of_span": value for name, value in sums.items()}, {name: F.sum(f"{name}_of_span") for name in sums})
    earlier = local.rowsBetween(Window.unboundedPreceding, -1)
    before = {name: F.coalesce(name, F.lit(0)) + F.coalesce(value.over(earlier), F.lit(0)) for name, value in sums.items()}
    rows = rows.withColumns(before).where((F.col("_n") >= min_orders) & (F.col("_n") > 0))
    shift = F.col("_sum") / F.col("_n")
    variance = F.greatest(F.col("_squares") / F.col("_n") - shift * shift, F.lit(0.0))
    rows = rows.select(
        *purchases.columns,
        F.col("_n").alias("orders_before"),
        (F.col("_first") + shift).alias("mean_before"),
        F.greatest(F.sqrt(variance), F.lit(LEAST_DEVIATION)).alias("deviation_before"),
    )
    scored = rows.withColumn("score", (F.col("TotalPrice") - F.col("mean_before")) / F.col("deviation_before"))
    return scored.where(F.abs("score") > threshold)
