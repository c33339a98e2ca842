"""What customers do in common: products bought together, and steps taken in the same order.

The mining itself is MLlib's: parallel FP-growth for sets and PrefixSpan for
sequences. Both count exactly. Supports are turned into a whole number of
baskets or sessions first, so that no rounding decides on a pattern.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.timelines import ORDER

DEFAULT_SUPPORT = 0.001
LEAST_HOLDERS = 3
#: PrefixSpan wants a limit; no session is as long.
ANY_LENGTH = (1 << 31) - 1


def least_holders(support: float, total: int, least: int) -> int:
    """How many of ``total`` baskets or sessions must hold a pattern: at least ``support`` of them, and ``least``."""
    share = (Decimal(str(support)) * total).to_integral_value(ROUND_CEILING)
    return max(int(share), least, 1)


def frequent_item_sets(baskets: DataFrame, support: float = DEFAULT_SUPPORT, min_baskets: int = LEAST_HOLDERS) -> DataFrame:
    """Sets of two or more products that many baskets hold: ``products`` (sorted), ``baskets`` and ``lift``.

    ``baskets`` has a ``product_set`` per order. Empty ones count towards the
    total. ``lift`` is the share of baskets with the set, divided by the
    product of its products' own shares: 1 means no connection.
    """
    total = baskets.count()
    held = baskets.where(F.size("product_set") > 0).select("product_set")
    least = least_holders(support, total, min_baskets)
    share = (least - 0.5) / max(held.count(), 1)
    if share >= 1:
        return baskets.sparkSession.createDataFrame([], "products array<string>, baskets long, lift double")
    found = FPGrowth(itemsCol="product_set", minSupport=share).fit(held).freqItemsets.withColumnRenamed("freq", "baskets")
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("_item"), (F.col("baskets") / total).alias("_share"))
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("products"), "baskets")
    shares = sets.withColumn("_item", F.explode("products")).join(single, "_item").groupBy("products", "baskets")
    return shares.agg((F.col("baskets") / total / F.product("_share")).alias("lift"))


def session_steps(events: DataFrame) -> DataFrame:
    """The steps of each session in time: ``SessionId``, the position of the record, and ``step``.

    ``events`` are decoded records with their ``value``. A record that repeats
    an earlier one of its session byte for byte is a re-send and no step; nor
    are records without a session, event name or product.
    """
    step = F.struct("EventName", F.col("Attributes.ProductId").alias("ProductId"))
    known = events.where("SessionId is not null and EventName is not null and Attributes.ProductId is not null")
    first = known.groupBy("SessionId", "value").agg(F.min(F.struct(*ORDER, step.alias("step"))).alias("_first"))
    return first.select("SessionId", "_first.*")


def event_patterns(events: DataFrame, support: float = DEFAULT_SUPPORT, min_sessions: int = LEAST_HOLDERS) -> DataFrame:
    """Sequences of two or more steps that many sessions take in this order, others in between or not.

    Returns ``steps`` and ``sessions``. Steps that too few sessions take are
    left out before the sessions are put together, as no pattern can hold them.
    """
    steps = session_steps(events).persist()
    try:
        total = steps.select("SessionId").distinct().count()
        least = least_holders(support, total, min_sessions)
        common = steps.select("SessionId", "step").distinct().groupBy("step").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least)
        in_order = F.array_sort(F.collect_list(F.struct(*ORDER, "step")))
        taken = steps.join(common, "step", "left_semi").groupBy("SessionId").agg(in_order.alias("_steps"))
        sequences = taken.select(F.transform("_steps", lambda x: F.array(x["step"])).alias("sequence")).checkpoint()
    finally:
        steps.unpersist()
    share = (least - 0.5) / max(sequences.count(), 1)
    if share >= 1:
        return events.sparkSession.createDataFrame([], "steps array<struct<EventName:string,ProductId:string>>, sessions long")
    miner = PrefixSpan(minSupport=share, maxPatternLength=ANY_LENGTH)
    found = miner.findFrequentSequentialPatterns(sequences).where(F.size("sequence") > 1)
    return found.select(F.flatten("sequence").alias("steps"), F.col("freq").alias("sessions"))
