"""Purchase quality: split a batch into valid and quarantined rows, pick
high-value orders, build their alert text and count what a batch held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.purchases import (
    ALERT_CURRENCY,
    ALERT_HEADING,
    DEFAULT_ALERT_THRESHOLD,
    alert_text,
    is_high_value,
    is_valid_purchase,
    lines_total,
)


def valid_purchases(purchases: DataFrame) -> DataFrame:
    """Rows with SessionId, UserId, OrderId and a positive TotalPrice; duplicates kept."""
    return purchases.filter(is_valid_purchase())


def invalid_purchases_lossless(purchases: DataFrame) -> DataFrame:
    """Every row that is not valid, with its multiplicity; with the valid rows it gives back the input."""
    return purchases.filter(~is_valid_purchase())


def invalid_purchases(purchases: DataFrame, keep_duplicates: bool = False) -> DataFrame:
    """Quarantine content: the invalid rows as a set over all columns.

    With a ``batch_id`` column this is the per-batch set difference
    "batch minus its valid rows". Spark compares nulls, NaN, arrays and
    structs by value when making rows distinct; partial aggregation folds
    repeated rows (such as all-null rows of malformed messages) before the
    shuffle. ``keep_duplicates`` keeps every invalid row instead, so that
    valid and invalid rows together give back the input.
    """
    invalid = invalid_purchases_lossless(purchases)
    return invalid if keep_duplicates else invalid.distinct()


def high_value_orders(purchases: DataFrame, threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    """Valid rows with TotalPrice strictly above ``threshold`` (NaN counts as above)."""
    return purchases.filter(is_valid_purchase() & is_high_value(threshold))


def alert_messages(
    purchases: DataFrame,
    threshold: float = DEFAULT_ALERT_THRESHOLD,
    heading: str = ALERT_HEADING,
    currency: str = ALERT_CURRENCY,
) -> DataFrame:
    """``OrderId, UserId, TotalPrice, text`` for every high-value row, duplicates included."""
    return high_value_orders(purchases, threshold).select(
        "OrderId", "UserId", "TotalPrice", alert_text(heading, currency).alias("text")
    )


def alert_payload(heading: str = ALERT_HEADING, currency: str = ALERT_CURRENCY) -> F.Column:
    """JSON object ``{"text": <alert text>}`` as sent to a chat webhook."""
    return F.to_json(F.struct(alert_text(heading, currency).alias("text")))


def batch_metrics(purchases: DataFrame, threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    """Per ``batch_id``: raw rows, valid rows, distinct invalid rows and high-value rows.

    One aggregation; the distinct count is planned by Spark as a second
    aggregation level keyed by (batch_id, row), so a large batch spreads over
    many tasks.
    """
    valid = is_valid_purchase()
    row_columns = [c for c in purchases.columns if c != "batch_id"]
    return purchases.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(valid).alias("n_valid"),
        F.count_distinct(F.when(~valid, F.struct(*row_columns))).alias("n_invalid"),
        F.count_if(valid & is_high_value(threshold)).alias("n_high_value"),
    )


def quarantine_reasons(purchases: DataFrame) -> DataFrame:
    """Why rows were quarantined: ``batch_id, reason, rows`` counting invalid rows (with duplicates) per reason.

    An all-null row (a malformed message) has the single reason
    ``malformed``; otherwise a row lists every failed rule: ``missing
    SessionId``, ``missing UserId``, ``missing OrderId``, ``missing
    TotalPrice``, ``TotalPrice not positive``. The reasons are exploded and
    counted with map-side partial aggregation.
    """
    all_null = F.lit(True)
    for name in ("SessionId", "TimeStamp", "UserId", "TotalPrice", "OrderId", "PaymentType", "Products"):
        all_null = all_null & F.col(name).isNull()
    rules = [
        F.when(F.col(name).isNull(), F.lit(f"missing {name}")) for name in ("SessionId", "UserId", "OrderId", "TotalPrice")
    ]
    rules.append(F.when(F.col("TotalPrice") <= F.lit(0.0), F.lit("TotalPrice not positive")))
    reasons = F.when(all_null, F.array(F.lit("malformed"))).otherwise(F.array_compact(F.array(*rules)))
    exploded = invalid_purchases_lossless(purchases).select("batch_id", F.explode(reasons).alias("reason"))
    return exploded.groupBy("batch_id", "reason").agg(F.count(F.lit(1)).alias("rows"))


def recovered_orders(purchases: DataFrame) -> DataFrame:
    """Orders that were quarantined only for want of a total, one row each, with the total of their lines.

    The lines must add up to a finite amount above 0. A zero or negative total
    was sent on purpose and stays as it is. An order with a valid row anywhere
    isn't lost and is left out, and so are rows with the empty OrderId, which
    name no order. Of several rows, the one of the latest batch counts, then
    the one with the largest total, then the last by session and user.
    """
    named = F.col("SessionId").isNotNull() & F.col("UserId").isNotNull() & (F.col("OrderId") != "")
    found = purchases.where(named & F.col("TotalPrice").isNull()).withColumn("TotalPrice", lines_total())
    found = found.where((F.col("TotalPrice") > 0) & (F.col("TotalPrice") < float("inf")))
    latest = F.max_by(F.struct(*purchases.columns), F.struct("batch_id", "TotalPrice", "SessionId", "UserId")).alias("row")
    found = found.groupBy("OrderId").agg(latest).select("row.*")
    return found.join(valid_purchases(purchases).select("OrderId"), "OrderId", "left_anti").select(purchases.columns)


def still_invalid(purchases: DataFrame, recovered: DataFrame) -> DataFrame:
    """Quarantine content without the rows that ``recovered`` brought back."""
    missing = F.lit(None).cast("double")
    return invalid_purchases(purchases).subtract(recovered.withColumn("TotalPrice", missing).select(purchases.columns))
