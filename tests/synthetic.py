"""Seeded synthetic traffic: user events and purchase orders shaped like the
shop front-end's messages, for load tests and demos.

Every draw is derived from ``md5(seed:row:field)``, so the output depends only
on the seed and the row number, never on partitioning. Ids come from bounded
pools (users and products recur) and times from a given range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.purchases import lines_total

# Value ranges of generated traffic: event names, payment types, prices and counts.
EVENT_NAMES = ["PageVisited", "AddedBasket", "CheckedProductReviews"]
PAYMENT_TYPES = ["CreditCard", "Paypal", "CashOnDelivery"]
EVENT_PRICE = (10.0, 500.0)
EVENT_DISCOUNT = (0.0, 50.0)
LINES_PER_ORDER = (1, 4)
ITEM_COUNT = (1, 5)
ITEM_PRICE = (200.0, 1200.0)
ITEM_DISCOUNT = (0.0, 30.0)

_HEX_DIGITS = 15
_SCALE = float(16**_HEX_DIGITS)


def _hash(seed: int, *parts: Column | str) -> Column:
    pieces = [F.lit(str(seed))] + [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.md5(F.concat_ws(":", *[p.cast("string") for p in pieces]))


def uniform(seed: int, *parts: Column | str) -> Column:
    """A draw in [0, 1) from the first 15 hex digits of the hash."""
    return F.conv(F.substring(_hash(seed, *parts), 1, _HEX_DIGITS), 16, 10).cast("double") / F.lit(_SCALE)


def integer(seed: int, low: int, high: int, *parts: Column | str) -> Column:
    """A draw in [low, high]."""
    return (F.lit(low) + F.floor(uniform(seed, *parts) * F.lit(high - low + 1))).cast("int")


def amount(seed: int, low: float, high: float, *parts: Column | str) -> Column:
    """A draw in [low, high] rounded to 2 decimals."""
    return F.round(F.lit(low) + uniform(seed, *parts) * F.lit(high - low), 2)


def uuid_text(seed: int, *parts: Column | str) -> Column:
    """UUID-shaped text (8-4-4-4-12 hex) cut from the hash."""
    h = _hash(seed, *parts)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def _choice(values: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def _time_text(seed: int, start: dt.datetime, end: dt.datetime, row: Column, name: str) -> Column:
    """ISO text (no offset, UTC) of a second drawn in [start, end), built from day arithmetic.

    Dates carry no time zone, so the text is the same in any session zone.
    """
    span = int((end - start).total_seconds())
    base = int(start.replace(tzinfo=dt.timezone.utc).timestamp())
    seconds = (F.lit(base) + F.floor(uniform(seed, row, name) * F.lit(span))).cast("long")
    day = F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(seconds / F.lit(86400)).cast("int"))
    clock = F.pmod(seconds, F.lit(86400))
    parts = [F.floor(clock / F.lit(3600)), F.floor(F.pmod(clock, F.lit(3600)) / F.lit(60)), F.pmod(clock, F.lit(60))]
    hms = F.concat_ws(":", *[F.lpad(p.cast("int").cast("string"), 2, "0") for p in parts])
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"), hms)


def generate_events(
    spark: SparkSession,
    n: int,
    seed: int = 42,
    n_users: int = 1000,
    n_products: int = 500,
    start: dt.datetime = dt.datetime(2026, 1, 1),
    end: dt.datetime = dt.datetime(2026, 2, 1),
    partitions: int | None = None,
) -> DataFrame:
    """``n`` user events with the event schema (TimeStamp as ISO text, UTC)."""
    rows = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    row = F.col("id")
    user = integer(seed, 0, n_users - 1, row, "user")
    return rows.select(
        uuid_text(seed, "user", user).alias("UserId"),
        uuid_text(seed, row, "session").alias("SessionId"),
        _choice(EVENT_NAMES, integer(seed, 0, len(EVENT_NAMES) - 1, row, "name")).alias("EventName"),
        _time_text(seed, start, end, row, "time").alias("TimeStamp"),
        F.struct(
            integer(seed, 1, n_products, row, "product").cast("string").alias("ProductId"),
            amount(seed, *EVENT_PRICE, row, "price").alias("Price"),
            amount(seed, *EVENT_DISCOUNT, row, "discount").alias("Discount"),
        ).alias("Attributes"),
    )


def generate_purchases(
    spark: SparkSession,
    n: int,
    seed: int = 42,
    n_users: int = 1000,
    n_products: int = 500,
    start: dt.datetime = dt.datetime(2026, 1, 1),
    end: dt.datetime = dt.datetime(2026, 2, 1),
    partitions: int | None = None,
) -> DataFrame:
    """``n`` orders with the purchase message fields (TimeStamp as ISO text); TotalPrice is the lines total."""
    rows = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    row = F.col("id")
    user = integer(seed, 0, n_users - 1, row, "user")
    n_lines = integer(seed, *LINES_PER_ORDER, row, "lines")

    def line(i: Column) -> Column:
        return F.struct(
            integer(seed, 1, n_products, row, "product", i).cast("string").alias("ProductId"),
            integer(seed, *ITEM_COUNT, row, "count", i).alias("ItemCount"),
            amount(seed, *ITEM_PRICE, row, "price", i).alias("ItemPrice"),
            amount(seed, *ITEM_DISCOUNT, row, "discount", i).alias("ItemDiscount"),
        )

    orders = rows.select(
        uuid_text(seed, row, "session").alias("SessionId"),
        _time_text(seed, start, end, row, "time").alias("TimeStamp"),
        uuid_text(seed, "user", user).alias("UserId"),
        uuid_text(seed, row, "order").alias("OrderId"),
        _choice(PAYMENT_TYPES, integer(seed, 0, len(PAYMENT_TYPES) - 1, row, "payment")).alias("PaymentType"),
        F.transform(F.sequence(F.lit(1), n_lines), line).alias("Products"),
    )
    return orders.select(
        "SessionId", "TimeStamp", "UserId", lines_total().alias("TotalPrice"), "OrderId", "PaymentType", "Products"
    )


def as_messages(records: DataFrame, topic: str) -> DataFrame:
    """Topic records (keyless JSON values) for generated events or orders, numbered in one partition."""
    return records.select(
        F.lit(topic).alias("topic"),
        F.lit(0).alias("msg_partition"),
        F.monotonically_increasing_id().alias("msg_offset"),
        F.current_timestamp().alias("msg_time"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.to_json(F.struct(*records.columns)).cast("binary").alias("value"),
    )
