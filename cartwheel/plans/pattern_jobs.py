"""Jobs that find patterns: products bought together, steps taken in order, order values over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartwheel.functions.decoding import decode_event_messages
from cartwheel.operators import patterns, summaries
from cartwheel.operators.baskets import order_baskets
from cartwheel.plans.event_jobs import event_messages
from cartwheel.plans.lake_jobs import lake
from cartwheel.session import run_folder
from cartwheel.streaming.logs import POSITION


def frequent_item_sets(spark: SparkSession, root: str, support: float = patterns.DEFAULT_SUPPORT, min_baskets: int = patterns.LEAST_HOLDERS) -> DataFrame:
    """Sets of products that are often bought together, with their lift."""
    return patterns.frequent_item_sets(order_baskets(lake(spark, root)), support, min_baskets)


def event_patterns(spark: SparkSession, root: str, support: float = patterns.DEFAULT_SUPPORT, min_sessions: int = patterns.LEAST_HOLDERS) -> DataFrame:
    """Sequences of steps that many sessions share."""
    return patterns.event_patterns(decode_event_messages(event_messages(spark, root), keep=(*POSITION, "value")), support, min_sessions)


def order_value_quantiles(
    spark: SparkSession, root: str, quantiles: Sequence[float] = summaries.DEFAULT_QUANTILES, out: str | None = None
) -> DataFrame:
    """Median and upper quantiles of order totals per day and week; the daily summaries are stored under ``out``."""
    path = f"{out or run_folder(spark, 'order_value_quantiles')}/days"
    summaries.daily_order_values(lake(spark, root)).write.mode("overwrite").parquet(path)
    return summaries.order_value_quantiles(spark.read.parquet(path), quantiles)
