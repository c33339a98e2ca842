"""Jobs on customers and their orders, over the purchase lake, the raw event log and the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.decoding import decode_event_messages, decode_purchase_messages
from cartwheel.functions.times import utc_instant
from cartwheel.operators import customers, sales
from cartwheel.operators.quality import valid_purchases
from cartwheel.plans import lake_jobs
from cartwheel.plans.event_jobs import DEFAULT_PURCHASE_TOPIC, event_messages, purchase_messages
from cartwheel.plans.lake_jobs import lake
from cartwheel.session import run_folder
from cartwheel.sources.sinks import publish_messages
from cartwheel.sources.tables import read_event_log, table_path


def top_products_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return sales.top_products_by_revenue(lake(spark, root), k)


def payment_mix_by_day(spark: SparkSession, root: str) -> DataFrame:
    return customers.payment_mix_by_day(lake(spark, root))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_retention(lake(spark, root))


def product_funnel(spark: SparkSession, root: str) -> DataFrame:
    return customers.product_funnel(read_event_log(spark, table_path(root, "event_log")), lake(spark, root))


def customer_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return customers.customer_recommendations(lake(spark, root), k)


def abandoned_baskets(spark: SparkSession, root: str, as_of: str | None = None, wait: str = "24 hours") -> DataFrame:
    """Products left in baskets, from the event and purchase topics."""
    events = decode_event_messages(event_messages(spark, root), keep=("msg_time",))
    purchases = decode_purchase_messages(purchase_messages(spark, root), keep=("msg_time",))
    return customers.abandoned_baskets(events, purchases, None if as_of is None else utc_instant(as_of), wait)


def current_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Orders as they now stand; valid rows with an empty OrderId are stored apart, under ``out``."""
    out = out or run_folder(spark, "current_orders")
    purchases = lake(spark, root)
    valid_purchases(purchases).where("OrderId = ''").write.mode("error").parquet(f"{out}/without_order_id")
    return customers.current_orders(purchases)


def purchase_replay(
    spark: SparkSession, root: str, out: str | None = None, topic: str = DEFAULT_PURCHASE_TOPIC, kafka_options: dict | None = None
) -> DataFrame:
    """Publish every stored valid purchase again, one message each; returns the messages.

    They are written under ``out``, and with ``kafka_options`` also to ``topic``.
    """
    out = out or run_folder(spark, "purchase_replay")
    rows = valid_purchases(lake(spark, root))
    publish_messages(rows.select("batch_id", F.lit(topic).alias("topic"), customers.purchase_message_value().alias("value")), out)
    messages = spark.read.parquet(out)
    if kafka_options:
        publish_messages(messages, out, topic, kafka_options)
    return messages


# DuckDB SQL stating what the jobs above return, over views named after the tables.

_VALID, _LINES = lake_jobs._VALID, lake_jobs._LINES

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT p.ProductId AS ProductId, sum(p.ItemPrice * p.ItemCount) AS Revenue, CAST(sum(p.ItemCount) AS BIGINT) AS TotalSold
FROM ({_LINES}) GROUP BY 1 ORDER BY Revenue DESC NULLS LAST, ProductId NULLS FIRST LIMIT 10
"""

PAYMENT_MIX_BY_DAY_SQL = f"""
SELECT CAST("TimeStamp" AT TIME ZONE 'UTC' AS DATE) AS day, PaymentType, count(*) AS orders,
       CAST(sum(coalesce(len(Products), 0)) AS BIGINT) AS lines
FROM purchase_lake WHERE {_VALID} GROUP BY 1, 2
"""

CUSTOMER_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT UserId, CAST(date_trunc('week', "TimeStamp" AT TIME ZONE 'UTC') AS DATE) AS week
           FROM purchase_lake WHERE {_VALID} AND "TimeStamp" IS NOT NULL),
c AS (SELECT UserId, min(week) AS cohort_week FROM a GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_after, cohort_size, count(*) AS customers,
       count(*) / cohort_size AS retention
FROM a JOIN c USING (UserId) JOIN s USING (cohort_week) GROUP BY 1, 2, 3
"""

PRODUCT_FUNNEL_SQL = f"""
WITH e AS (SELECT Attributes.ProductId AS ProductId, UserId, EventName FROM event_log
           UNION ALL SELECT p.ProductId, UserId, '(bought)' FROM ({_LINES})),
b AS (SELECT ProductId, UserId FROM e WHERE EventName = 'AddedBasket'
      INTERSECT SELECT ProductId, UserId FROM e WHERE EventName = '(bought)'),
n AS (SELECT ProductId, count(DISTINCT UserId) AS basket_buyers FROM b GROUP BY 1),
f AS (SELECT ProductId, count(DISTINCT UserId) FILTER (EventName = 'PageVisited') AS visitors,
             count(DISTINCT UserId) FILTER (EventName = 'CheckedProductReviews') AS reviewers,
             count(DISTINCT UserId) FILTER (EventName = 'AddedBasket') AS basket_users,
             count(DISTINCT UserId) FILTER (EventName = '(bought)') AS buyers
      FROM e WHERE ProductId IS NOT NULL GROUP BY 1)
SELECT f.*, coalesce(basket_buyers, 0) AS basket_buyers, coalesce(basket_buyers, 0) / nullif(basket_users, 0) AS basket_conversion
FROM f LEFT JOIN n USING (ProductId)
"""

CUSTOMER_RECOMMENDATIONS_SQL = f"""
WITH own AS (SELECT DISTINCT UserId, p.ProductId AS ProductId FROM ({_LINES}) WHERE p.ProductId IS NOT NULL),
c AS ({lake_jobs.PAIR_COUNTS_SQL}),
n AS (SELECT ProductA AS a, ProductB AS b, count FROM c UNION ALL SELECT ProductB, ProductA, count FROM c),
s AS (SELECT UserId, b AS ProductId, CAST(sum(count) AS BIGINT) AS Score FROM own JOIN n ON own.ProductId = a GROUP BY 1, 2)
SELECT UserId, CAST(row_number() OVER (PARTITION BY UserId ORDER BY Score DESC, ProductId) AS INT) AS rank, ProductId, Score
FROM s ANTI JOIN own USING (UserId, ProductId) QUALIFY rank <= 10
"""
