"""Order values per day and week, from quantile sketches that are stored per day and merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.customers import utc_day_number
from cartwheel.operators.quality import valid_purchases

DEFAULT_QUANTILES = (0.5, 0.9, 0.99)
#: Size of a sketch: ranks are off by about a quarter of a per cent, and a sketch takes some 10 KB.
SKETCH_SIZE = 1_000


def daily_order_values(purchases: DataFrame) -> DataFrame:
    """Per UTC day, the number of valid orders and a mergeable sketch of their totals: ``day``, ``orders``, ``totals``.

    Sketches are built before the shuffle, so a busy day costs its tasks one
    sketch each. Orders without a time or with a NaN total are left out.
    """
    known = valid_purchases(purchases).where(F.col("TimeStamp").isNotNull() & ~F.isnan("TotalPrice"))
    sketch = F.kll_sketch_agg_double("TotalPrice", SKETCH_SIZE).alias("totals")
    return known.groupBy(utc_day_number(F.col("TimeStamp")).alias("day")).agg(F.count(F.lit(1)).alias("orders"), sketch)


def order_value_quantiles(days: DataFrame, quantiles: Sequence[float] = DEFAULT_QUANTILES) -> DataFrame:
    """``period, start, quantile, orders, TotalPrice`` per day and per week (from Monday), from daily summaries alone."""
    monday = F.floor((F.col("day") + 3) / 7).cast("int") * 7 - 3  # day 0 was a Thursday
    weeks = days.groupBy(monday.alias("day")).agg(F.sum("orders").alias("orders"), F.kll_merge_agg_double("totals", SKETCH_SIZE).alias("totals"))
    periods = days.withColumn("period", F.lit("day")).unionByName(weeks.withColumn("period", F.lit("week")))
    asked = F.array(*[F.lit(float(q)) for q in quantiles])
    values = F.arrays_zip(asked.alias("quantile"), F.kll_sketch_get_quantile_double("totals", asked).alias("TotalPrice"))
    each = periods.select("period", F.date_from_unix_date("day").alias("start"), "orders", F.explode(values).alias("_value"))
    return each.select("period", "start", "_value.quantile", "orders", "_value.TotalPrice")
