"""The literal purchase batch: decoding, validity split, alerts and every analysis."""

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.decoding import decode_purchase_messages
from cartwheel.operators import baskets, quality, sales
from tests.literal import AS_OF, PURCHASE_BATCH, topic


@pytest.fixture(scope="module")
def batch(spark):
    decoded = decode_purchase_messages(topic(spark, PURCHASE_BATCH)).drop("msg_partition", "msg_offset")
    return decoded.withColumn("batch_id", F.lit(1).cast("bigint")).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_batch_counts(batch):
    m = quality.batch_metrics(batch).collect()
    assert [(r.n_raw, r.n_valid, r.n_invalid, r.n_high_value) for r in m] == [(13, 7, 4, 1)]
    assert quality.invalid_purchases_lossless(batch).count() == 6
    assert quality.invalid_purchases(batch).count() == 4
    assert quality.valid_purchases(batch).count() + quality.invalid_purchases_lossless(batch).count() == 13


def test_malformed_rows_are_all_null(batch):
    nulls = batch.filter(F.col("OrderId").isNull() & F.col("UserId").isNull())
    assert nulls.count() == 2
    assert quality.invalid_purchases(nulls).count() == 1


def test_high_value_and_alert(batch):
    assert rows(quality.high_value_orders(batch), "OrderId") == [("o4",)]
    text = quality.alert_messages(batch).collect()[0]["text"]
    lines = text.split("\n")
    assert len(lines) == 4
    assert lines[1:] == ["User: u3", "Order: o4", "Amount: 10600.00 TL"]


def test_recent_top_spenders(batch):
    got = rows(sales.top_customers_recent(batch, AS_OF), "UserId", "TotalSpent")
    assert got == [("u1", 2600.0), ("u3", 10600.0)]
    assert sales.recent_orders(batch, AS_OF).count() == 4


def test_product_sales_and_payments(batch):
    assert [tuple(r) for r in sales.product_sales(batch).collect()] == [("C", 20), ("A", 8), ("B", 5)]
    assert [tuple(r) for r in sales.payment_type_counts(batch).collect()] == [
        ("CreditCard", 3), ("Paypal", 2), (None, 1), ("CashOnDelivery", 1)
    ]
    counts = {r.PaymentType: r["count"] for r in sales.payment_type_counts(batch).collect()}
    assert counts == {"CreditCard": 3, "Paypal": 2, "CashOnDelivery": 1, None: 1}
    share = [tuple(r) for r in sales.payment_share_by_line(batch).collect()]
    assert share == [("CreditCard", 5, 45.5), ("CashOnDelivery", 3, 27.3), ("Paypal", 3, 27.3)]


def test_time_range(batch):
    r = sales.purchase_time_range(batch).collect()[0]
    assert (str(r.min_ts), str(r.max_ts)) == ("2025-07-01 10:59:59", "2025-07-01 12:00:01")


def test_repeat_buyers(batch):
    assert rows(sales.repeat_purchases(batch), "UserId", "ProductId", "TotalCount") == [
        ("u1", "A", 7), ("u1", "B", 3), ("u2", "C", 10), ("u3", "C", 10)
    ]
    assert rows(sales.multi_repeat_customers(batch), "UserId", "DistinctProducts") == [("u1", 2)]


def test_pairs(batch):
    counts = baskets.purchase_pair_counts(batch)
    assert [tuple(r) for r in counts.collect()] == [("A", "B", 3), ("A", "C", 1), ("B", "C", 1)]
    labels = [r.label for r in baskets.label_pairs(counts).collect()]
    assert labels == ["A & B", "A & C", "B & C"]


def test_customer_features(batch):
    assert rows(sales.customer_features(batch), "UserId", "TotalSpending", "OrderCount") == [
        ("u1", 2600.0, 3), ("u2", 10050.0, 2), ("u3", 10600.0, 1), ("u4", 400.0, 1)
    ]


def test_order_totals(batch):
    for r in sales.order_totals(quality.valid_purchases(batch)).collect():
        expected = 0.0 if r.OrderId == "o5" else r.TotalPrice
        assert r.LinesTotal == expected


def test_quarantine_reasons(batch):
    got = sorted(tuple(r) for r in quality.quarantine_reasons(batch).collect())
    assert got == [
        (1, "TotalPrice not positive", 1), (1, "malformed", 2), (1, "missing SessionId", 2), (1, "missing TotalPrice", 1)
    ]


def test_times_ignore_the_session_zone(spark):
    def micros():
        decoded = decode_purchase_messages(topic(spark, PURCHASE_BATCH))
        return sorted(r.t for r in decoded.select(F.unix_micros("TimeStamp").alias("t")).collect() if r.t is not None)

    def recent():
        decoded = decode_purchase_messages(topic(spark, PURCHASE_BATCH)).drop("msg_partition", "msg_offset")
        return sales.recent_orders(decoded.withColumn("batch_id", F.lit(1).cast("bigint")), AS_OF).count()

    in_utc, recent_utc = micros(), recent()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert micros() == in_utc
        assert recent() == recent_utc == 4
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
