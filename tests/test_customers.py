"""Orders as they now stand, replayed messages and abandoned baskets, on made-up rows."""

import datetime as dt
import random
from collections import Counter
from itertools import permutations

from cartwheel import schemas
from cartwheel.functions.decoding import decode_purchase_messages
from cartwheel.operators import customers
from cartwheel.plans import customer_jobs
from cartwheel.plans.lake_jobs import valid_purchases
from tests.helpers import as_multiset
from tests.literal import topic

DAY = dt.datetime(2026, 5, 1, 8)
NAN = float("nan")


def lake_row(order, total=5.0, batch=1, user="u", products=(("p", 1, 2.0, 0.0),)):
    return ("s", DAY, user, total, order, "Card", products, batch)


def test_current_orders(spark):
    rows = [
        lake_row("o1", 5.0, 1), lake_row("o1", 7.0, 2), lake_row("o1", 5.0, 3),  # the first version sent again
        lake_row("o2", 5.0, 4), lake_row("o2", NAN, 4), lake_row("", 5.0, 1), lake_row("o3", -1.0, 9),
    ]
    got = customers.current_orders(spark.createDataFrame(rows, schemas.LAKE_PURCHASE)).collect()
    assert {(r.OrderId, str(r.TotalPrice), r.batch_id, r.versions) for r in got} == {("o1", "7.0", 2, 2), ("o2", "nan", 4, 2)}


def test_replayed_messages_decode_to_the_stored_rows(spark, odd):
    messages = customer_jobs.purchase_replay(spark, odd)
    stored = valid_purchases(spark, odd).drop("batch_id").collect()
    texts = [row.value for row in messages.collect()]
    decoded = decode_purchase_messages(topic(spark, texts)).drop("msg_partition", "msg_offset").collect()
    assert as_multiset(decoded) == as_multiset(stored)


def test_abandoned_baskets(spark):
    hour = lambda n: DAY + dt.timedelta(hours=n)
    event = "msg_time timestamp, EventName string, UserId string, Attributes struct<ProductId:string>"
    events = spark.createDataFrame(
        [
            (hour(0), "AddedBasket", "a", ("p",)), (hour(5), "AddedBasket", "a", ("p",)), (hour(0), "AddedBasket", "a", ("q",)),
            (hour(0), "AddedBasket", "b", ("p",)), (hour(60), "AddedBasket", "c", ("p",)), (hour(0), "PageVisited", "d", ("p",)),
            (hour(0), "AddedBasket", None, ("p",)), (hour(0), "AddedBasket", "e", (None,)), (hour(72), "PageVisited", "d", ("p",)),
        ],
        event,
    )
    purchases = spark.createDataFrame(
        [(hour(4), *lake_row("o1", user="a")), (hour(0), *lake_row("o2", user="b"))],
        "msg_time timestamp, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.LAKE_PURCHASE.fields),
    )
    got = {(r.UserId, r.ProductId) for r in customers.abandoned_baskets(events, purchases).collect()}
    assert got == {("a", "p"), ("a", "q")}


def test_recommendations_from_shortened_partner_lists(spark):
    """Popular products have more partners than a pass looks at; the result is that of all partners, ties included."""
    draw = random.Random(5)
    orders = [(f"u{int(draw.paretovariate(0.8)) % 60}", {f"p{int(draw.paretovariate(0.6)) % 50}" for _ in range(4)}) for _ in range(300)]
    rows = [lake_row(f"o{i}", user=user, products=[(p, 1, 2.0, 0.0) for p in sorted(ids)]) for i, (user, ids) in enumerate(orders)]
    shared = Counter(pair for _, ids in orders for pair in permutations(ids, 2))
    expected = set()
    for user in {user for user, _ in orders}:
        own = set().union(*(ids for buyer, ids in orders if buyer == user))
        scores = Counter()
        for (a, b), n in shared.items():
            if a in own and b not in own:
                scores[b] += n
        best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:3]
        expected |= {(user, rank, product, score) for rank, (product, score) in enumerate(best, 1)}
    purchases = spark.createDataFrame(rows, schemas.LAKE_PURCHASE)
    for depths in ((1, 4), (6,), (3, 100)):
        assert {tuple(row) for row in customers.customer_recommendations(purchases, 3, depths).collect()} == expected
