"""Frequent sets, sequences and quantiles equal those of plain searches over all baskets, sessions and orders."""

import datetime as dt
import math
from collections import defaultdict
from itertools import combinations

import pytest

from cartwheel.functions.decoding import decode_event_messages
from cartwheel.operators import patterns
from cartwheel.operators.baskets import order_baskets
from cartwheel.plans import lake_jobs, pattern_jobs
from cartwheel.plans.event_jobs import event_messages
from tests.helpers import as_multiset


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def plain_sets(baskets, least):
    """Level by level: sets that enough baskets hold, grown by one product at a time."""
    holders = defaultdict(set)
    for number, basket in enumerate(baskets):
        for product in basket:
            holders[(product,)].add(number)
    level = {key: held for key, held in holders.items() if len(held) >= least}
    single, found = {key[0]: len(held) for key, held in level.items()}, {}
    while level:
        keys = sorted(level)
        grown = ((a, b) for a, b in combinations(keys, 2) if a[:-1] == b[:-1])
        level = {(*a, b[-1]): level[a] & level[b] for a, b in grown if len(level[a] & level[b]) >= least}
        found |= level
    n = len(baskets)
    return [(key, len(held), len(held) / n / math.prod(single[x] / n for x in key)) for key, held in found.items()]


def test_item_sets(spark, root):
    baskets = [row.product_set for row in order_baskets(lake_jobs.lake(spark, root)).collect()]
    for support, least in ((0.001, 3), (0.01, 2)):
        found = pattern_jobs.frequent_item_sets(spark, root, support, least).collect()
        assert as_multiset(found) == as_multiset(plain_sets(baskets, max(math.ceil(support * len(baskets)), least)))


def plain_patterns(sessions, least):
    """Grow each pattern by every step that follows its first occurrence in enough sessions."""
    found = []

    def grow(pattern, places):
        following = defaultdict(dict)
        for session, place in places.items():
            for at in range(place, len(sessions[session])):
                following[sessions[session][at]].setdefault(session, at + 1)
        for step, held in following.items():
            if len(held) >= least:
                if pattern:
                    found.append(((*pattern, step), len(held)))
                grow((*pattern, step), held)

    grow((), dict.fromkeys(range(len(sessions)), 0))
    return found


def test_event_patterns(spark, root):
    events = decode_event_messages(event_messages(spark, root), keep=("msg_time", "msg_partition", "msg_offset", "value")).collect()
    sessions, seen = defaultdict(list), set()
    for row in sorted(events, key=lambda row: (row.msg_time, row.msg_partition, row.msg_offset)):
        step = (row.EventName, row.Attributes and row.Attributes.ProductId)
        if None not in (row.SessionId, *step) and (row.SessionId, bytes(row.value)) not in seen:
            seen.add((row.SessionId, bytes(row.value)))
            sessions[row.SessionId].append(step)
    least = max(math.ceil(0.001 * len(sessions)), 3)
    assert as_multiset(pattern_jobs.event_patterns(spark, root).collect()) == as_multiset(plain_patterns(list(sessions.values()), least))


def test_patterns_with_repeated_steps_and_resends(spark):
    start = dt.datetime(2026, 5, 1)
    rows = []
    for session, steps in {"a": "xyxz", "b": "xxyz", "c": "yx", "d": "z"}.items():
        for n, step in enumerate(steps):
            rows += [(0, len(rows), start + dt.timedelta(minutes=n), session, step, ("p",), f"{session}{n}".encode())] * 2  # each sent twice
    schema = "msg_partition int, msg_offset long, msg_time timestamp, SessionId string, EventName string, Attributes struct<ProductId:string>, value binary"
    found = patterns.event_patterns(spark.createDataFrame(rows, schema), 0.5, 1).collect()
    assert {("".join(step.EventName for step in row.steps), row.sessions) for row in found} == {
        ("xx", 2), ("xy", 2), ("xz", 2), ("yx", 2), ("yz", 2), ("xxz", 2), ("xyz", 2)
    }


def test_supports_are_exact():
    assert patterns.least_holders(0.001, 3000, 1) == 3 and patterns.least_holders(0.07, 100, 1) == 7
    assert patterns.least_holders(0.001, 3001, 1) == 4 and patterns.least_holders(0.001, 0, 3) == 3


def test_quantiles(spark, root):
    totals = defaultdict(list)
    for row in lake_jobs.valid_purchases(spark, root).where("TimeStamp is not null and not isnan(TotalPrice)").selectExpr("to_date(TimeStamp) d", "TotalPrice p").collect():
        totals["day", row.d].append(row.p)
        totals["week", row.d - dt.timedelta(days=row.d.weekday())].append(row.p)
    found = pattern_jobs.order_value_quantiles(spark, root).collect()
    assert {(r.period, r.start, r["quantile"]) for r in found} == {(*key, q) for key in totals for q in (0.5, 0.9, 0.99)}
    for row in found:
        values = totals[row.period, row.start]
        assert row.orders == len(values)
        assert sum(x < row.TotalPrice for x in values) <= (row["quantile"] + 0.01) * len(values)
        assert sum(x <= row.TotalPrice for x in values) >= (row["quantile"] - 0.01) * len(values)
