"""Sales analyses over valid purchases: units per product, payment mix,
recent top spenders, time range, repeat buyers and per-customer features.

Every function takes a purchase DataFrame (lake schema) and returns a
DataFrame; nothing is collected. Aggregations run as partial plus final hash
aggregates, so hot keys (a heavy user, a best-selling product) are folded on
the map side before the shuffle. Rankings use ``orderBy(...).limit(k)``,
which Spark plans as a per-partition top-k (TakeOrderedAndProject).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.purchases import lines_total
from cartwheel.functions.times import interval, utc_instant
from cartwheel.operators.quality import valid_purchases

DEFAULT_TOP_K = 10


def order_lines(purchases: DataFrame, keep: list[str], fields: list[str]) -> DataFrame:
    """One row per element of Products: ``keep`` columns of the order and ``fields`` of the line.

    Only the listed line fields are extracted before the explode, so the scan
    reads just those nested columns. A null element is a line whose fields are
    all null; a null or empty list gives no line.
    """
    zipped = F.arrays_zip(*[F.col("Products")[f].alias(f) for f in fields])
    exploded = purchases.select(*keep, F.explode(zipped).alias("_line"))
    return exploded.select(*keep, *[F.col("_line")[f].alias(f) for f in fields])


def order_products(purchases: DataFrame) -> DataFrame:
    """``UserId, OrderId, Product`` per line of valid purchases; the element is kept whole."""
    return valid_purchases(purchases).select("UserId", "OrderId", F.explode("Products").alias("Product"))


def line_items(purchases: DataFrame) -> DataFrame:
    """Flat reporting table ``UserId, PaymentType, ProductId, ItemCount, ItemPrice`` per line."""
    return order_lines(valid_purchases(purchases), ["UserId", "PaymentType"], ["ProductId", "ItemCount", "ItemPrice"])


def order_product_ids(purchases: DataFrame) -> DataFrame:
    """``OrderId, ProductId`` of every line of valid purchases."""
    return valid_purchases(purchases).select("OrderId", F.explode("Products.ProductId").alias("ProductId"))


def product_totals(purchases: DataFrame) -> DataFrame:
    """Units sold per ProductId over valid lines, unsorted; null ids are a group, null counts ignored."""
    lines = order_lines(valid_purchases(purchases), [], ["ProductId", "ItemCount"])
    return lines.groupBy("ProductId").agg(F.sum("ItemCount").cast("bigint").alias("TotalSold"))


def product_sales(purchases: DataFrame) -> DataFrame:
    """Units sold per ProductId (null is a group), largest first, then by id."""
    return product_totals(purchases).orderBy(F.desc_nulls_last("TotalSold"), F.asc_nulls_first("ProductId"))


def top_products(purchases: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` best sellers by units; null totals rank last, ties by ProductId (null first)."""
    return product_sales(purchases).limit(k)


def top_products_from_store(product_sales_rows: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Re-aggregate a serving table of ``ProductId, TotalSold`` rows and keep the ``k`` largest."""
    totals = product_sales_rows.groupBy("ProductId").agg(
        F.sum("TotalSold").cast("bigint").alias("TotalPurchasedCount")
    )
    return totals.orderBy(F.desc_nulls_last("TotalPurchasedCount"), F.asc_nulls_first("ProductId")).limit(k)


def payment_type_counts(purchases: DataFrame) -> DataFrame:
    """Valid orders (rows) per PaymentType, null included, largest first."""
    counts = valid_purchases(purchases).groupBy("PaymentType").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc_nulls_first("PaymentType"))


def payment_share_by_line(purchases: DataFrame) -> DataFrame:
    """Order lines per PaymentType and their share of all lines with a payment type.

    ``pct`` is 100 x lines / total, rounded half up once, to one decimal, in
    whole numbers. The total is a scalar subquery over the same
    lines, so the plan needs no join and nothing is collected.
    """
    lines = valid_purchases(purchases).filter(F.col("PaymentType").isNotNull())
    lines = lines.select("PaymentType", F.explode("Products.ProductId").alias("_p"))
    per_type = lines.groupBy("PaymentType").agg(F.count(F.lit(1)).alias("lines"))
    total = per_type.agg(F.sum("lines")).scalar()
    tenths = F.call_function("div", 2000 * F.col("lines") + total, 2 * total)
    return per_type.select("PaymentType", "lines", (tenths / 10).cast("double").alias("pct")).orderBy(
        F.desc("lines"), F.asc_nulls_first("PaymentType")
    )


def purchase_time_range(purchases: DataFrame) -> DataFrame:
    """One row: earliest and latest non-null TimeStamp among valid rows (nulls when none)."""
    return valid_purchases(purchases).agg(F.min("TimeStamp").alias("min_ts"), F.max("TimeStamp").alias("max_ts"))


def recent_orders(purchases: DataFrame, as_of: str | dt.datetime, window: str | dt.timedelta = "1 hour") -> DataFrame:
    """Valid rows with TimeStamp in [as_of - window, as_of], both ends included.

    ``as_of`` is required so that a result never depends on the clock; the
    bounds are literals, so the filter is pushed into the Parquet scan.
    """
    end = utc_instant(as_of)
    start = end - interval(window)
    return valid_purchases(purchases).filter(F.col("TimeStamp").between(start, end))


def top_customers_recent(
    purchases: DataFrame,
    as_of: str | dt.datetime,
    window: str | dt.timedelta = "1 hour",
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Users with the largest sum of TotalPrice in the trailing window; NaN ranks first."""
    spent = recent_orders(purchases, as_of, window).groupBy("UserId").agg(F.sum("TotalPrice").alias("TotalSpent"))
    return spent.orderBy(F.desc_nulls_last("TotalSpent"), F.asc_nulls_first("UserId")).limit(k)


def customer_product_counts(purchases: DataFrame) -> DataFrame:
    """Units per (UserId, ProductId) over valid lines; null ids are groups, null counts ignored."""
    lines = order_lines(valid_purchases(purchases), ["UserId"], ["ProductId", "ItemCount"])
    return lines.groupBy("UserId", "ProductId").agg(F.sum("ItemCount").cast("bigint").alias("TotalCount"))


def repeat_purchases(purchases: DataFrame, min_units: int = 2) -> DataFrame:
    """Customer-product pairs with at least ``min_units`` units in total (units, not orders)."""
    return customer_product_counts(purchases).filter(F.col("TotalCount") >= F.lit(min_units))


def multi_repeat_customers(purchases: DataFrame, min_products: int = 2, min_units: int = 2) -> DataFrame:
    """Users with at least ``min_products`` distinct repeated products.

    Rows of ``repeat_purchases`` are already unique per (UserId, ProductId),
    so counting non-null ProductIds is the distinct count without a second
    distinct aggregation.
    """
    repeats = repeat_purchases(purchases, min_units)
    per_user = repeats.groupBy("UserId").agg(F.count("ProductId").alias("DistinctProducts"))
    return per_user.filter(F.col("DistinctProducts") >= F.lit(min_products))


def customer_features(purchases: DataFrame) -> DataFrame:
    """Per UserId: sum of TotalPrice and number of valid rows with an OrderId (not distinct)."""
    return valid_purchases(purchases).groupBy("UserId").agg(
        F.sum("TotalPrice").alias("TotalSpending"), F.count("OrderId").alias("OrderCount")
    )


def order_totals(purchases: DataFrame) -> DataFrame:
    """``OrderId, TotalPrice, LinesTotal`` for every row, valid or not; the total is reported, not compared."""
    return purchases.select("OrderId", "TotalPrice", lines_total().alias("LinesTotal"))


def top_products_by_revenue(purchases: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` products with the largest sum of price x count, before discounts, and their units."""
    lines = order_lines(valid_purchases(purchases), [], ["ProductId", "ItemCount", "ItemPrice"])
    totals = lines.groupBy("ProductId").agg(
        F.sum(F.col("ItemPrice") * F.col("ItemCount")).alias("Revenue"), F.sum("ItemCount").cast("bigint").alias("TotalSold")
    )
    return totals.orderBy(F.desc_nulls_last("Revenue"), F.asc_nulls_first("ProductId")).limit(k)
