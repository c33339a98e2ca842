"""Orders without a total come back once; everything else stays in quarantine."""

import math
from collections import Counter

import pytest

from cartwheel import schemas
from cartwheel.functions.decoding import decode_event_messages
from cartwheel.operators import quality
from cartwheel.plans import event_jobs, lake_jobs
from cartwheel.session import run_folder
from cartwheel.sources.sinks import SnapshotTable
from cartwheel.sources.tables import read_event_log, table_path
from tests.helpers import as_multiset


def order(order_id, total, prices, batch, session="s", user="u"):
    """A made-up lake row."""
    lines = None if prices is None else [("p", 2, price, None) for price in prices]
    return session, None, user, total, order_id, None, lines, batch


def test_which_orders_are_recovered(spark):
    rows = [
        order("a", None, [1.5, 2.0], 1), order("a", None, [1.5, 2.0], 1), order("a", None, [5.0], 2), order("a", None, [4.0], 2),
        order("b", None, [1.0], 1), order("b", 3.0, [1.0], 9),
        order("c", 0.0, [1.0], 1), order("d", None, [], 1), order("e", None, None, 1), order("f", None, [None], 1),
        order("g", None, [math.nan], 1), order("h", None, [math.inf], 1), order("i", None, [-1.0], 1),
        order("", None, [1.0], 1), order(None, None, [1.0], 1), order("j", None, [1.0], 1, session=None), order("k", None, [1.0], 1, user=None),
        order("A", None, [1.0], 3), order("l", None, [1.0], 1), order("l", -1.0, [1.0], 2),
    ]
    purchases = spark.createDataFrame(rows, schemas.LAKE_PURCHASE)
    found = quality.recovered_orders(purchases)
    assert sorted((row.OrderId, row.TotalPrice, row.batch_id) for row in found.collect()) == [("A", 2.0, 3), ("a", 10.0, 2), ("l", 2.0, 1)]
    assert quality.valid_purchases(found).count() == 3
    left = Counter(row.OrderId for row in quality.still_invalid(purchases, found).collect())
    assert left == Counter(["a", "a", "b", "c", "d", "e", "f", "g", "h", "i", "", None, "j", "k", "l"])


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_recovery_run_twice(spark, scale, request):
    root = request.getfixturevalue(scale)
    out = run_folder(spark, "test_recovery")
    first = as_multiset(lake_jobs.quarantine_recovery(spark, root, out).collect())
    again = as_multiset(lake_jobs.quarantine_recovery(spark, root, out).collect())
    assert first == again
    valid = as_multiset(lake_jobs.valid_purchases(spark, root).collect())
    assert as_multiset(lake_jobs.valid_with_recovered(spark, root, out).collect()) == valid + first
    left = SnapshotTable(spark, f"{out}/quarantine", schemas.LAKE_PURCHASE).current().count()
    assert left == lake_jobs.invalid_purchases(spark, root).count() - sum(first.values())


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_event_history_equals_plain_counts(spark, scale, request):
    root = request.getfixturevalue(scale)
    log = read_event_log(spark, table_path(root, "event_log")).collect()
    sent = decode_event_messages(event_jobs.event_messages(spark, root), keep=("msg_time",)).where("not malformed").collect()
    copies = {}
    for place, time, rows in ((0, "ingested_at", log), (1, "msg_time", sent)):
        for row in rows:
            content = (row.UserId, row.SessionId, row.EventName, row.TimeStamp, *(row.Attributes or (None,) * 3))
            key = next(iter(as_multiset([content], 17)))
            entry = copies.setdefault(key, [row[time], 0, 0])
            entry[0] = min(entry[0], row[time])
            entry[1 + place] += 1
    found = event_jobs.event_history(spark, root).collect()
    assert as_multiset(found, 17) == as_multiset([(*key, *entry) for key, entry in copies.items()], 17)
