"""Batch jobs over the purchase lake and the serving snapshot.

Each job takes a session and a data root holding the platform's tables as
``<root>/<table>.parquet`` and returns a DataFrame; nothing is collected.
Parameters default to the values the reports use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel import schemas
from cartwheel.operators import baskets, heavy_hitters, quality, sales, segments
from cartwheel.session import run_folder
from cartwheel.sources.merging import DEFAULT_FILE_BYTES, MergedZone
from cartwheel.sources.sinks import SnapshotTable, write_batches
from cartwheel.sources.tables import read_product_sales, read_purchase_lake, read_zone, table_path

# Reporting instant and trailing window of the "recent" analyses. Fixed so that
# repeated runs agree; callers pass their own.
REPORT_AS_OF = "2026-05-18T08:00:00Z"
REPORT_WINDOW = "1 hour"


def lake(spark: SparkSession, root: str) -> DataFrame:
    return read_purchase_lake(spark, table_path(root, "purchase_lake"))


def purchase_lake_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every stored purchase row, read with the declared lake schema."""
    return lake(spark, root)


def valid_purchases(spark: SparkSession, root: str) -> DataFrame:
    return quality.valid_purchases(lake(spark, root))


def invalid_purchases(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_purchases(lake(spark, root))


def invalid_purchases_lossless(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_purchases_lossless(lake(spark, root))


def high_value_orders(spark: SparkSession, root: str, threshold: float = 10000.0) -> DataFrame:
    return quality.high_value_orders(lake(spark, root), threshold)


def alert_message(spark: SparkSession, root: str, threshold: float = 10000.0) -> DataFrame:
    return quality.alert_messages(lake(spark, root), threshold)


def batch_metrics(spark: SparkSession, root: str, threshold: float = 10000.0) -> DataFrame:
    return quality.batch_metrics(lake(spark, root), threshold)


def quarantine_reasons(spark: SparkSession, root: str) -> DataFrame:
    return quality.quarantine_reasons(lake(spark, root))


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.product_sales(lake(spark, root))


def top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return sales.top_products(lake(spark, root), k)


def payment_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return sales.payment_type_counts(lake(spark, root))


def purchase_time_range(spark: SparkSession, root: str) -> DataFrame:
    return sales.purchase_time_range(lake(spark, root))


def recent_orders(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, window: str = REPORT_WINDOW) -> DataFrame:
    return sales.recent_orders(lake(spark, root), as_of, window)


def top_customers_recent(
    spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, window: str = REPORT_WINDOW, k: int = 10
) -> DataFrame:
    return sales.top_customers_recent(lake(spark, root), as_of, window, k)


def order_products(spark: SparkSession, root: str) -> DataFrame:
    return sales.order_products(lake(spark, root))


def line_items(spark: SparkSession, root: str) -> DataFrame:
    return sales.line_items(lake(spark, root))


def order_product_ids(spark: SparkSession, root: str) -> DataFrame:
    return sales.order_product_ids(lake(spark, root))


def customer_product_counts(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_product_counts(lake(spark, root))


def repeat_purchases(spark: SparkSession, root: str, min_units: int = 2) -> DataFrame:
    return sales.repeat_purchases(lake(spark, root), min_units)


def multi_repeat_customers(spark: SparkSession, root: str, min_products: int = 2) -> DataFrame:
    return sales.multi_repeat_customers(lake(spark, root), min_products)


def payment_share_by_line(spark: SparkSession, root: str) -> DataFrame:
    return sales.payment_share_by_line(lake(spark, root))


def customer_features(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_features(lake(spark, root))


def order_total(spark: SparkSession, root: str) -> DataFrame:
    return sales.order_totals(lake(spark, root))


def order_baskets(spark: SparkSession, root: str) -> DataFrame:
    return baskets.order_baskets(lake(spark, root))


def basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    return baskets.basket_pairs(baskets.order_items(lake(spark, root)))


def pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return baskets.purchase_pair_counts(lake(spark, root))


def top_pairs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return baskets.top_pairs(baskets.purchase_pair_counts(lake(spark, root)), k)


def pair_label(spark: SparkSession, root: str) -> DataFrame:
    return baskets.label_pairs(baskets.purchase_pair_counts(lake(spark, root)))


def basket_pair_report(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return baskets.basket_pair_report(lake(spark, root), k)


def approx_top_products(spark: SparkSession, root: str, support: float = 0.001) -> DataFrame:
    return heavy_hitters.approx_top_products(lake(spark, root), support)


def approx_pair_counts(spark: SparkSession, root: str, support: float = 0.0005) -> DataFrame:
    return heavy_hitters.approx_pair_counts(lake(spark, root), support)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    return segments.standardize_features(sales.customer_features(lake(spark, root)))


def segment_customers(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return segments.segment_customers(sales.customer_features(lake(spark, root)), k)


def top_products_from_store(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return sales.top_products_from_store(read_product_sales(spark, table_path(root, "product_sales_store")), k)


def valid_sink(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Store each batch's valid rows under its batch_id, write every batch twice, read the zone back.

    The second write replaces each batch's partition, so the zone equals one
    write; batches without valid rows create no partition.
    """
    zone = zone or f"{run_folder(spark, 'valid_sink')}/valid"
    valid = quality.valid_purchases(lake(spark, root))
    write_batches(valid, zone)
    write_batches(valid, zone)
    return read_zone(spark, zone, schemas.LAKE_PURCHASE).select(*schemas.LAKE_PURCHASE.fieldNames())


def quarantine_sink(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Store each batch's distinct invalid rows under its batch_id (twice, idempotently), read back."""
    zone = zone or f"{run_folder(spark, 'quarantine_sink')}/invalid"
    invalid = quality.invalid_purchases(lake(spark, root))
    write_batches(invalid, zone)
    write_batches(invalid, zone)
    return read_zone(spark, zone, schemas.LAKE_PURCHASE).select(*schemas.LAKE_PURCHASE.fieldNames())


def quarantine_recovery(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring back orders that were quarantined only for want of a total; return them.

    Publishes under ``out`` the ``recovered`` orders and the ``quarantine``
    without them, each as a complete new version, so that a further run
    replaces what the last one found and never adds an order twice.
    ``valid_with_recovered`` reads the valid purchases with them.
    """
    out = out or run_folder(spark, "quarantine_recovery")
    purchases = lake(spark, root)
    recovered = SnapshotTable(spark, f"{out}/recovered", schemas.LAKE_PURCHASE)
    recovered.publish(quality.recovered_orders(purchases))
    quarantine = SnapshotTable(spark, f"{out}/quarantine", schemas.LAKE_PURCHASE)
    quarantine.publish(quality.still_invalid(purchases, recovered.current()))
    return recovered.current()


def valid_with_recovered(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Valid purchases and the orders that ``quarantine_recovery`` brought back under ``out``.

    Without ``out``, the recovery runs first. An order that has become valid
    since the recovery is read from the lake only.
    """
    if out is None:
        out = run_folder(spark, "quarantine_recovery")
        quarantine_recovery(spark, root, out)
    valid = valid_purchases(spark, root)
    recovered = SnapshotTable(spark, f"{out}/recovered", schemas.LAKE_PURCHASE).current()
    return valid.unionByName(recovered.join(valid.select("OrderId"), "OrderId", "left_anti"))


def purchase_lake_compaction(
    spark: SparkSession, root: str, target_size: int = DEFAULT_FILE_BYTES, zone: str | None = None
) -> DataFrame:
    """Merge the small files of the valid zone into files of about ``target_size`` bytes and read the zone back.

    Without a ``zone``, one is filled from the lake first. Merged files lie beside it, in ``<zone>_merged``.
    """
    if zone is None:
        zone = f"{run_folder(spark, 'purchase_lake_compaction')}/valid"
        write_batches(valid_purchases(spark, root), zone)
    merged = MergedZone(spark, zone, f"{zone.rstrip('/')}_merged", schemas.LAKE_PURCHASE)
    merged.merge(target_size)
    return merged.rows()


# DuckDB SQL stating what the jobs above return, over views named after the
# tables. Tests compare each job with its statement.

_VALID = (
    "SessionId IS NOT NULL AND UserId IS NOT NULL AND OrderId IS NOT NULL "
    "AND TotalPrice IS NOT NULL AND TotalPrice > 0"
)
_LAKE_COLUMNS = 'SessionId, "TimeStamp", UserId, TotalPrice, OrderId, PaymentType, Products, batch_id'
_LINES = f"SELECT *, unnest(Products) AS p FROM purchase_lake WHERE {_VALID}"

PURCHASE_LAKE_SCAN_SQL = f"SELECT {_LAKE_COLUMNS} FROM purchase_lake"

VALID_PURCHASES_SQL = f"SELECT {_LAKE_COLUMNS} FROM purchase_lake WHERE {_VALID}"

INVALID_PURCHASES_LOSSLESS_SQL = f"SELECT {_LAKE_COLUMNS} FROM purchase_lake WHERE NOT coalesce({_VALID}, false)"

INVALID_PURCHASES_SQL = f"SELECT DISTINCT {_LAKE_COLUMNS} FROM purchase_lake WHERE NOT coalesce({_VALID}, false)"

HIGH_VALUE_ORDERS_SQL = f"SELECT {_LAKE_COLUMNS} FROM purchase_lake WHERE {_VALID} AND TotalPrice > 10000"

ALERT_MESSAGE_SQL = f"""
SELECT OrderId, UserId, TotalPrice,
       'High-value order received' || chr(10) || 'User: ' || UserId || chr(10) || 'Order: ' || OrderId
       || chr(10) || 'Amount: '
       || CASE WHEN isnan(TotalPrice) THEN 'NaN'
               ELSE CAST(CAST(round(CAST(CAST(TotalPrice AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(38, 2)) AS VARCHAR)
          END || ' TL' AS text
FROM purchase_lake WHERE {_VALID} AND TotalPrice > 10000
"""

BATCH_METRICS_SQL = f"""
WITH p AS (SELECT *, coalesce({_VALID}, false) AS v FROM purchase_lake),
inv AS (
  SELECT batch_id, count(*) AS n
  FROM (SELECT DISTINCT {_LAKE_COLUMNS} FROM p WHERE NOT v)
  GROUP BY batch_id)
SELECT p.batch_id,
       count(*) AS n_raw,
       count(*) FILTER (WHERE v) AS n_valid,
       CAST(coalesce(any_value(inv.n), 0) AS BIGINT) AS n_invalid,
       count(*) FILTER (WHERE v AND TotalPrice > 10000) AS n_high_value
FROM p LEFT JOIN inv ON p.batch_id = inv.batch_id
GROUP BY p.batch_id
"""

QUARANTINE_REASONS_SQL = f"""
WITH bad AS (SELECT * FROM purchase_lake WHERE NOT coalesce({_VALID}, false)),
r AS (
  SELECT batch_id,
         CASE WHEN SessionId IS NULL AND "TimeStamp" IS NULL AND UserId IS NULL AND TotalPrice IS NULL
                   AND OrderId IS NULL AND PaymentType IS NULL AND Products IS NULL THEN ['malformed']
              ELSE list_filter([
                     CASE WHEN SessionId IS NULL THEN 'missing SessionId' END,
                     CASE WHEN UserId IS NULL THEN 'missing UserId' END,
                     CASE WHEN OrderId IS NULL THEN 'missing OrderId' END,
                     CASE WHEN TotalPrice IS NULL THEN 'missing TotalPrice' END,
                     CASE WHEN TotalPrice <= 0 THEN 'TotalPrice not positive' END], lambda x: x IS NOT NULL)
         END AS reasons
  FROM bad)
SELECT batch_id, reason, count(*) AS rows FROM (SELECT batch_id, unnest(reasons) AS reason FROM r)
GROUP BY batch_id, reason
"""

PRODUCT_SALES_SQL = f"""
SELECT struct_extract(p, 'ProductId') AS ProductId, CAST(sum(struct_extract(p, 'ItemCount')) AS BIGINT) AS TotalSold
FROM ({_LINES})
GROUP BY 1
ORDER BY TotalSold DESC NULLS LAST, ProductId ASC NULLS FIRST
"""

TOP_PRODUCTS_SQL = PRODUCT_SALES_SQL + "LIMIT 10\n"

PAYMENT_TYPE_COUNTS_SQL = f"""
SELECT PaymentType, count(*) AS count FROM purchase_lake WHERE {_VALID}
GROUP BY PaymentType ORDER BY count DESC, PaymentType ASC NULLS FIRST
"""

PURCHASE_TIME_RANGE_SQL = f"""
SELECT min("TimeStamp") AS min_ts, max("TimeStamp") AS max_ts FROM purchase_lake WHERE {_VALID}
"""

RECENT_ORDERS_SQL = f"""
SELECT {_LAKE_COLUMNS} FROM purchase_lake
WHERE {_VALID}
  AND "TimeStamp" BETWEEN TIMESTAMPTZ '2026-05-18 07:00:00+00' AND TIMESTAMPTZ '2026-05-18 08:00:00+00'
"""

TOP_CUSTOMERS_RECENT_SQL = f"""
SELECT UserId, sum(TotalPrice) AS TotalSpent FROM ({RECENT_ORDERS_SQL})
GROUP BY UserId ORDER BY TotalSpent DESC NULLS LAST, UserId ASC NULLS FIRST LIMIT 10
"""

ORDER_PRODUCTS_SQL = f"SELECT UserId, OrderId, p AS Product FROM ({_LINES})"

LINE_ITEMS_SQL = f"""
SELECT UserId, PaymentType, struct_extract(p, 'ProductId') AS ProductId,
       struct_extract(p, 'ItemCount') AS ItemCount, struct_extract(p, 'ItemPrice') AS ItemPrice
FROM ({_LINES})
"""

ORDER_PRODUCT_IDS_SQL = f"SELECT OrderId, struct_extract(p, 'ProductId') AS ProductId FROM ({_LINES})"

CUSTOMER_PRODUCT_COUNTS_SQL = f"""
SELECT UserId, struct_extract(p, 'ProductId') AS ProductId,
       CAST(sum(struct_extract(p, 'ItemCount')) AS BIGINT) AS TotalCount
FROM ({_LINES}) GROUP BY 1, 2
"""

REPEAT_PURCHASES_SQL = f"SELECT * FROM ({CUSTOMER_PRODUCT_COUNTS_SQL}) WHERE TotalCount >= 2"

MULTI_REPEAT_CUSTOMERS_SQL = f"""
SELECT UserId, count(DISTINCT ProductId) AS DistinctProducts FROM ({REPEAT_PURCHASES_SQL})
GROUP BY UserId HAVING count(DISTINCT ProductId) >= 2
"""

PAYMENT_SHARE_BY_LINE_SQL = f"""
WITH c AS (
  SELECT PaymentType, count(*) AS lines FROM ({_LINES}) WHERE PaymentType IS NOT NULL GROUP BY PaymentType)
SELECT PaymentType, lines,
       (2000 * lines + (SELECT sum(lines) FROM c)) // (2 * (SELECT sum(lines) FROM c)) / 10 AS pct
FROM c ORDER BY lines DESC, PaymentType
"""

CUSTOMER_FEATURES_SQL = f"""
SELECT UserId, sum(TotalPrice) AS TotalSpending, count(OrderId) AS OrderCount
FROM purchase_lake WHERE {_VALID} GROUP BY UserId
"""

ORDER_TOTAL_SQL = """
SELECT OrderId, TotalPrice,
       CASE WHEN Products IS NULL THEN NULL
            WHEN len(Products) = 0 THEN 0.0
            WHEN list_bool_or(list_transform(Products,
                   lambda x: x IS NULL OR x.ItemPrice IS NULL OR x.ItemCount IS NULL)) THEN NULL
            ELSE list_reduce(list_transform(Products, lambda x: x.ItemPrice * x.ItemCount), lambda a, b: a + b)
       END AS LinesTotal
FROM purchase_lake
"""

ORDER_BASKETS_SQL = f"""
SELECT OrderId, list_sort(list_distinct(list(struct_extract(p, 'ProductId')))) AS product_set
FROM ({_LINES}) GROUP BY OrderId
"""

BASKET_PAIRS_SQL = f"""
WITH e AS (SELECT OrderId, unnest(product_set) AS product FROM ({ORDER_BASKETS_SQL}))
SELECT a.OrderId, a.product AS ProductA, b.product AS ProductB
FROM e a JOIN e b ON a.OrderId = b.OrderId AND a.product < b.product
"""

PAIR_COUNTS_SQL = f"""
SELECT ProductA, ProductB, count(*) AS count FROM ({BASKET_PAIRS_SQL})
GROUP BY ProductA, ProductB ORDER BY count DESC, ProductA, ProductB
"""

TOP_PAIRS_SQL = PAIR_COUNTS_SQL + "LIMIT 10\n"

PAIR_LABEL_SQL = f"SELECT ProductA, ProductB, count, ProductA || ' & ' || ProductB AS label FROM ({PAIR_COUNTS_SQL})"

BASKET_PAIR_REPORT_SQL = f"""
SELECT ProductA, ProductB, count, ProductA || ' & ' || ProductB AS label FROM ({PAIR_COUNTS_SQL} LIMIT 20)
ORDER BY count DESC, ProductA, ProductB
"""

APPROX_TOP_PRODUCTS_SQL = f"""
WITH t AS (
  SELECT struct_extract(p, 'ProductId') AS ProductId, CAST(sum(struct_extract(p, 'ItemCount')) AS BIGINT) AS TotalSold
  FROM ({_LINES}) GROUP BY 1)
SELECT ProductId, TotalSold FROM t WHERE ProductId IS NOT NULL AND TotalSold >= 0.001 * (SELECT sum(TotalSold) FROM t)
ORDER BY TotalSold DESC, ProductId
"""

APPROX_PAIR_COUNTS_SQL = f"""
SELECT ProductA, ProductB, count FROM ({PAIR_COUNTS_SQL})
WHERE count >= 0.0005 * (SELECT count(*) FROM ({ORDER_BASKETS_SQL}) WHERE len(product_set) >= 2)
ORDER BY count DESC, ProductA, ProductB
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH k AS (SELECT * FROM ({CUSTOMER_FEATURES_SQL}) WHERE TotalSpending IS NOT NULL AND NOT isnan(TotalSpending)),
s AS (SELECT avg(TotalSpending) AS ms, stddev_pop(TotalSpending) AS ss,
             avg(OrderCount) AS mo, stddev_pop(OrderCount) AS so FROM k)
SELECT UserId, TotalSpending, OrderCount,
       CASE WHEN ss > 0 THEN (TotalSpending - ms) / ss ELSE 0.0 END AS z_spending,
       CASE WHEN so > 0 THEN (OrderCount - mo) / so ELSE 0.0 END AS z_orders
FROM k CROSS JOIN s
"""

TOP_PRODUCTS_FROM_STORE_SQL = """
SELECT ProductId, CAST(sum(TotalSold) AS BIGINT) AS TotalPurchasedCount FROM product_sales_store
GROUP BY ProductId ORDER BY TotalPurchasedCount DESC NULLS LAST, ProductId ASC NULLS FIRST LIMIT 10
"""

VALID_SINK_SQL = VALID_PURCHASES_SQL

QUARANTINE_SINK_SQL = INVALID_PURCHASES_SQL

PURCHASE_LAKE_COMPACTION_SQL = VALID_PURCHASES_SQL

QUARANTINE_RECOVERY_SQL = f"""
WITH missing AS (
  SELECT * REPLACE (
    CASE WHEN len(Products) > 0 AND NOT list_bool_or(list_transform(Products,
                lambda x: x IS NULL OR x.ItemPrice IS NULL OR x.ItemCount IS NULL))
         THEN list_reduce(list_transform(Products, lambda x: x.ItemPrice * x.ItemCount), lambda a, b: a + b)
    END AS TotalPrice)
  FROM purchase_lake
  WHERE SessionId IS NOT NULL AND UserId IS NOT NULL AND OrderId <> '' AND TotalPrice IS NULL)
SELECT {_LAKE_COLUMNS} FROM missing
WHERE TotalPrice > 0 AND isfinite(TotalPrice)
  AND OrderId NOT IN (SELECT OrderId FROM purchase_lake WHERE {_VALID})
QUALIFY row_number() OVER (PARTITION BY OrderId ORDER BY batch_id DESC, TotalPrice DESC, SessionId DESC, UserId DESC) = 1
"""
