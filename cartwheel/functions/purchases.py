"""Column expressions over purchase rows: the lake's validity rule, order
totals, alert text and product-pair labels. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ALERT_THRESHOLD = 10000.0

# Alert wording: a heading line, then user, order and amount lines; amounts are in TL.
ALERT_HEADING = "High-value order received"
ALERT_CURRENCY = "TL"


def is_valid_purchase() -> Column:
    """Two-valued lake rule: ids and total present, total positive.

    Empty strings pass and nothing else is checked. Spark orders NaN above
    every number, so a NaN total is valid. The predicate never yields null (a
    null total fails its presence test, and false AND null is false), so its
    negation keeps all-null rows on the invalid side.

    The null checks are pushed into the Parquet scan. The positivity test is
    written with an explicit NaN case so that it stays a row-level filter:
    row-group statistics may leave NaN out of their min/max and must not be
    used to skip a group holding a valid NaN total.
    """
    total = F.col("TotalPrice")
    return (
        F.col("SessionId").isNotNull()
        & F.col("UserId").isNotNull()
        & F.col("OrderId").isNotNull()
        & total.isNotNull()
        & ((total > F.lit(0.0)) | F.isnan(total))
    )


def is_high_value(threshold: float = DEFAULT_ALERT_THRESHOLD) -> Column:
    """Strictly above the threshold; NaN counts as above."""
    return F.coalesce(F.col("TotalPrice") > F.lit(float(threshold)), F.lit(False))


def lines_total(products: str = "Products") -> Column:
    """Sum of ItemPrice x ItemCount over the lines, left to right, no discount, no rounding.

    0 for an empty list; null when the list, an element, a price or a count is null.
    """
    return F.aggregate(
        F.col(products),
        F.lit(0.0),
        lambda acc, p: acc + p["ItemPrice"] * p["ItemCount"].cast("double"),
    )


def alert_text(heading: str = ALERT_HEADING, currency: str = ALERT_CURRENCY) -> Column:
    """Four lines: heading, user, order, and the amount with two decimals.

    ``%.2f`` on the JVM rounds half up from the shortest decimal form of the
    double (10000.125 prints 10000.13) and prints NaN as ``NaN``.
    """
    return F.format_string(
        "%s\nUser: %s\nOrder: %s\nAmount: %.2f %s",
        F.lit(heading),
        F.col("UserId"),
        F.col("OrderId"),
        F.col("TotalPrice"),
        F.lit(currency),
    )


def pair_label(a: str = "ProductA", b: str = "ProductB") -> Column:
    """``A & B``, ids unchanged."""
    return F.concat(F.col(a), F.lit(" & "), F.col(b))
