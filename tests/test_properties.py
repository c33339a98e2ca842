"""Properties: upserts replace and are idempotent, baskets of n give n(n-1)/2
pairs in binary text order, the lossless split gives back the input, and the
heavy-hitter outputs meet their error bounds."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel.operators import baskets, events, heavy_hitters, quality, sales
from cartwheel.plans import lake_jobs
from tests.helpers import as_multiset

KEYS = st.tuples(st.sampled_from(["u1", "U1", "u2", None]), st.sampled_from(["PageVisited", "PageVisited ", None]))
COUNTS_SCHEMA = "UserId string, EventName string, EventCount bigint"
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(target=st.dictionaries(KEYS, st.integers(1, 9), max_size=6), updates=st.dictionaries(KEYS, st.integers(1, 9), max_size=6))
def test_upsert_replaces_and_is_idempotent(spark, target, updates):
    t = spark.createDataFrame([(k[0], k[1], v) for k, v in target.items()], COUNTS_SCHEMA)
    u = spark.createDataFrame([(k[0], k[1], v) for k, v in updates.items()], COUNTS_SCHEMA)
    once = events.upsert_event_counts(t, u)
    expected = {**target, **updates}
    assert {(r.UserId, r.EventName): r.EventCount for r in once.collect()} == expected
    assert once.count() == len(expected)
    twice = events.upsert_event_counts(once, u)
    assert as_multiset(twice.collect()) == as_multiset(once.collect())


@SLOW
@given(products=st.lists(st.sampled_from(["1", "10", "9", "2", "A", "a", " 7"]), max_size=7))
def test_basket_pairs_count(spark, products):
    items = spark.createDataFrame([("o", product) for product in products], "OrderId string, ProductId string").distinct()
    pairs = [(r.ProductA, r.ProductB) for r in baskets.basket_pairs(items).collect()]
    distinct = sorted(set(products))
    assert sorted(pairs) == sorted(itertools.combinations(distinct, 2))
    assert all(a < b for a, b in pairs)


@SLOW
@given(rows=st.lists(st.tuples(st.sampled_from(["s", None, ""]), st.sampled_from(["u", None]), st.sampled_from([1.0, 0.0, -1.0, None, float("nan")])), max_size=8))
def test_lossless_split_gives_back_the_input(spark, rows):
    data = [(s, None, u, p, "o", None, None, 1) for s, u, p in rows]
    schema = "SessionId string, TimeStamp timestamp, UserId string, TotalPrice double, OrderId string, PaymentType string, Products array<struct<ProductId:string,ItemCount:int,ItemPrice:double,ItemDiscount:double>>, batch_id bigint"
    df = spark.createDataFrame(data, schema)
    back = quality.valid_purchases(df).unionByName(quality.invalid_purchases_lossless(df))
    assert as_multiset(back.collect()) == as_multiset(df.collect())


def test_payment_shares_are_rounded_once(spark):
    """25,000 of 10,000,001 lines are 0.24999...%: 0.2, not 0.3 by way of 0.25."""
    line = "named_struct('ProductId', 'p', 'ItemCount', 1, 'ItemPrice', 1d, 'ItemDiscount', 0d)"
    order = f"SELECT 's' SessionId, 'u' UserId, 'o' OrderId, 1d TotalPrice, {{}} PaymentType, array_repeat({line}, {{}}) Products"
    lines = spark.range(100).selectExpr("id").join(spark.sql(order.format("'A'", 99_750)))
    rows = lines.drop("id").union(spark.sql(order.format("'B'", 25_000))).union(spark.sql(order.format("'A'", 1)))
    shares = {r.PaymentType: (r.lines, r.pct) for r in sales.payment_share_by_line(rows).collect()}
    assert shares == {"A": (9_975_001, 99.8), "B": (25_000, 0.2)}


def test_heavy_hitter_bounds(spark, sf001):
    lake = lake_jobs.lake(spark, sf001)
    support = 0.004
    exact = {r.ProductId: r.TotalSold for r in sales.product_totals(lake).collect() if r.ProductId is not None and r.TotalSold is not None}
    n = sum(exact.values())
    got = {r.ProductId: r.TotalSold for r in heavy_hitters.approx_top_products(lake, support).collect()}
    assert {p for p, v in exact.items() if v >= support * n} <= set(got)
    assert all(exact[p] >= support * n / 2 and abs(got[p] - exact[p]) <= support * n / 2 for p in got)


def test_pair_bounds(spark, sf001):
    lake = lake_jobs.lake(spark, sf001)
    support = 0.005
    exact = {(r.ProductA, r.ProductB): r["count"] for r in baskets.purchase_pair_counts(lake).collect()}
    b = baskets.order_baskets(lake).filter(F.size("product_set") >= 2).count()
    got = {(r.ProductA, r.ProductB): r["count"] for r in heavy_hitters.approx_pair_counts(lake, support).collect()}
    assert {k for k, v in exact.items() if v >= support * b} <= set(got)
    assert all(exact[k] >= support * b / 2 and abs(got[k] - exact[k]) <= support * b / 2 for k in got)
    assert got


def test_large_baskets_split_across_tasks(spark):
    products = [f"p{i:03d}" for i in range(60)]
    orders = {"big": products, "small": ["a", "b", "c"], "one": ["z"]}
    items = spark.createDataFrame([(order, x) for order, held in orders.items() for x in held], "OrderId string, ProductId string")
    got = [tuple(r) for r in baskets.basket_pairs(items, split_above=7).collect()]
    expected = [("big", a, b) for a, b in itertools.combinations(products, 2)]
    expected += [("small", a, b) for a, b in itertools.combinations(["a", "b", "c"], 2)]
    assert sorted(got) == sorted(expected)
