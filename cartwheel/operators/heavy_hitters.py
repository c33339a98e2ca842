"""Frequent items with bounded error: best sellers above a support level,
frequent product pairs, and distinct users per event name.

The thresholds follow the usual heavy-hitter guarantee with support ``s``:
every item at or above ``s * N`` is reported, none below ``s * N / 2`` is,
and each reported value is within ``s * N / 2`` of the truth. The product
and pair versions report exact totals above the support level, which meets
the guarantee. Pairs are pruned first (a pair can reach the support only if
both of its products do), so pairs of rare products are never generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.baskets import basket_pairs, order_items, pair_order
from cartwheel.operators.quality import valid_purchases
from cartwheel.operators.sales import order_lines

DEFAULT_PRODUCT_SUPPORT = 0.001
DEFAULT_PAIR_SUPPORT = 0.0005
DISTINCT_USERS_RSD = 0.01


def approx_top_products(purchases: DataFrame, support: float = DEFAULT_PRODUCT_SUPPORT) -> DataFrame:
    """Products whose units reach ``support`` x all units, those of lines without a ProductId included."""
    lines = order_lines(valid_purchases(purchases), [], ["ProductId", "ItemCount"])
    totals = lines.groupBy("ProductId").agg(F.sum("ItemCount").cast("bigint").alias("TotalSold"))
    all_units = totals.agg(F.sum("TotalSold")).scalar()
    threshold = F.lit(float(support)) * all_units.cast("double")
    return totals.filter(F.col("ProductId").isNotNull() & (F.col("TotalSold") >= threshold)).orderBy(F.desc("TotalSold"), F.asc("ProductId"))


def approx_pair_counts(purchases: DataFrame, support: float = DEFAULT_PAIR_SUPPORT) -> DataFrame:
    """Pairs held by at least ``support`` x B baskets, B being the baskets with two or more products.

    Products held by fewer baskets than the threshold are removed from the
    baskets before pairs are generated. The frequent-product list holds at
    most (mean basket size / support) ids; the semi-join that applies it is
    broadcast by adaptive execution only when its measured size allows.
    """
    items = order_items(purchases)
    multi = items.groupBy("OrderId").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    threshold = F.lit(float(support)) * multi.agg(F.count(F.lit(1))).scalar().cast("double")
    items = items.join(multi, "OrderId", "left_semi")
    frequent = items.groupBy("ProductId").agg(F.count(F.lit(1)).alias("_baskets"))
    frequent = frequent.filter(F.col("_baskets") >= threshold).select("ProductId")
    kept = items.join(frequent, "ProductId", "left_semi")
    counts = basket_pairs(kept).groupBy("ProductA", "ProductB").agg(F.count(F.lit(1)).alias("count"))
    return counts.filter(F.col("count") >= threshold).orderBy(*pair_order())


def approx_distinct_users(events: DataFrame, rsd: float = DISTINCT_USERS_RSD) -> DataFrame:
    """``EventName, users``: HyperLogLog++ estimate of distinct non-null UserIds per event name.

    ``events`` are decoded event rows; malformed records are skipped. With a
    relative standard deviation of 1% the estimates stay well inside 5%.
    The sketch is merged map-side, so a hot event name costs one small
    register array per task.
    """
    rows = events.filter(~F.col("malformed")) if "malformed" in events.columns else events
    return rows.groupBy("EventName").agg(F.approx_count_distinct("UserId", rsd).cast("bigint").alias("users"))
