"""Generated traffic: independent of partitioning, within its ranges, and
decodable by the same jobs as recorded traffic."""

from pyspark.sql import functions as F

from cartwheel.functions.decoding import decode_event_messages, decode_purchase_messages
from cartwheel.functions.purchases import is_valid_purchase
from tests import synthetic
from tests.helpers import as_multiset


def test_events_do_not_depend_on_partitioning(spark):
    a = synthetic.generate_events(spark, 500, seed=7, partitions=1).collect()
    b = synthetic.generate_events(spark, 500, seed=7, partitions=13).collect()
    assert as_multiset(a) == as_multiset(b)
    assert as_multiset(a) != as_multiset(synthetic.generate_events(spark, 500, seed=8).collect())


def test_event_ranges(spark):
    events = synthetic.generate_events(spark, 2000, n_users=50, n_products=20)
    stats = events.agg(
        F.count_distinct("UserId").alias("users"),
        F.min("Attributes.Price").alias("lo"), F.max("Attributes.Price").alias("hi"),
        F.max("Attributes.Discount").alias("dmax"), F.count_distinct("EventName").alias("names"),
        F.count_distinct(F.col("Attributes.ProductId")).alias("products"),
    ).collect()[0]
    assert stats.users <= 50 and stats.names == 3 and stats.products <= 20
    assert 10.0 <= stats.lo and stats.hi <= 500.0 and stats.dmax <= 50.0


def test_purchases_are_valid_and_consistent(spark):
    orders = synthetic.generate_purchases(spark, 1000, partitions=3)
    rows = orders.collect()
    assert as_multiset(rows) == as_multiset(synthetic.generate_purchases(spark, 1000, partitions=9).collect())
    for r in rows:
        assert 1 <= len(r.Products) <= 4
        assert all(1 <= p.ItemCount <= 5 and 200.0 <= p.ItemPrice <= 1200.0 and 0 <= p.ItemDiscount <= 30 for p in r.Products)
        assert abs(r.TotalPrice - sum(p.ItemPrice * p.ItemCount for p in r.Products)) < 1e-6


def test_generated_messages_decode(spark):
    messages = synthetic.as_messages(synthetic.generate_purchases(spark, 200), "purchases")
    decoded = decode_purchase_messages(messages)
    assert decoded.filter(is_valid_purchase() & F.col("TimeStamp").isNotNull()).count() == 200
    events = decode_event_messages(synthetic.as_messages(synthetic.generate_events(spark, 200), "events"))
    assert events.filter(~F.col("malformed") & F.col("Attributes.Price").isNotNull()).count() == 200


def test_generated_times_ignore_the_session_zone(spark):
    utc = [r.TimeStamp for r in synthetic.generate_events(spark, 50).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = [r.TimeStamp for r in synthetic.generate_events(spark, 50).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == elsewhere
    assert all(len(t) == 19 and t[10] == "T" for t in utc)
