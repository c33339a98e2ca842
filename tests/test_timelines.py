"""Visits, attribution, re-sends and unusual totals equal a plain walk through each customer's records."""

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import pytest

from cartwheel import schemas
from cartwheel.operators import timelines
from cartwheel.plans import timeline_jobs
from cartwheel.sources.sinks import SnapshotTable
from cartwheel.sources.tables import read_topic_table, table_path
from cartwheel.sources.topics import recorded_topic_stream
from cartwheel.session import run_folder
from cartwheel.streaming import logs
from tests.helpers import as_multiset

MINUTE = dt.timedelta(minutes=1)


def position(row):
    return row["msg_time"], row["msg_partition"], row["msg_offset"]


def by_key(rows, key):
    found = defaultdict(list)
    for row in sorted(rows, key=position):
        found[key(row)].append(row)
    return found.values()


def record(row):
    return row["msg_partition"], row["msg_offset"]


def plain_visits(events, pause):
    result = []
    for rows in by_key([row for row in events if row["UserId"] is not None], lambda row: row["UserId"]):
        last = None
        for row in rows:
            if last is None or row["msg_time"] - last > pause:
                start, step = row["msg_time"], 0
            step, last = step + 1, row["msg_time"]
            result.append((*record(row), row["UserId"], start, step, row["EventName"], (row["Attributes"] or {"ProductId": None})["ProductId"]))
    return result


def plain_attribution(purchases, events, lookback):
    of_user = defaultdict(list)
    for event in events:
        of_user[event["UserId"]].append(event)
    result = []
    for row in purchases:
        fitting = [x for x in of_user[row["UserId"]] if row["msg_time"] - lookback <= x["msg_time"] <= row["msg_time"]]
        event = max(fitting, key=position, default=None)
        led = (None,) * 3 if event is None else (event["EventName"], (event["Attributes"] or {"ProductId": None})["ProductId"], event["msg_time"])
        result.append((*record(row), row["UserId"], row["OrderId"], row["msg_time"], *led))
    return result


def plain_fresh(purchases, horizon):
    content = lambda row: next(iter(as_multiset([[row[name] for name in schemas.PURCHASE_COLUMNS]], 17)))
    result = []
    for rows in by_key(purchases, content):
        result += [row for last, row in zip([None, *rows], rows) if last is None or row["msg_time"] - last["msg_time"] > horizon]
    return [(*record(row), *[row[name] for name in schemas.PURCHASE_COLUMNS]) for row in result]


def plain_anomalies(purchases, min_orders, threshold):
    result = []
    for rows in by_key([row for row in purchases if math.isfinite(row["TotalPrice"])], lambda row: row["UserId"]):
        for place, row in enumerate(rows):
            before = [x["TotalPrice"] for x in rows[:place]]
            if len(before) >= max(min_orders, 1):
                mean, deviation = statistics.fmean(before), max(statistics.pstdev(before), 0.01)
                score = (row["TotalPrice"] - mean) / deviation
                if abs(score) > threshold:
                    result.append((*record(row), row["UserId"], row["OrderId"], row["TotalPrice"], len(before), mean, deviation, score))
    return result


@pytest.fixture(params=["sf001", "odd"])
def topics(spark, request):
    """The folder of a scale, its decoded events and its valid purchases."""
    root = request.getfixturevalue(request.param)
    events = logs.decoded_events(read_topic_table(spark, table_path(root, "event_messages"))).collect()
    purchases = logs.decoded_purchases(read_topic_table(spark, table_path(root, "purchase_messages"))).collect()
    return root, events, purchases


def test_jobs_equal_plain_walks(spark, topics):
    root, events, purchases = topics
    same = lambda found, expected: as_multiset(found.collect(), 7) == as_multiset(expected, 7)
    assert same(timeline_jobs.session_paths(spark, root), plain_visits(events, 30 * MINUTE))
    assert same(timeline_jobs.purchase_attribution(spark, root), plain_attribution(purchases, events, 24 * 60 * MINUTE))
    assert same(timeline_jobs.deduplicated_purchases(spark, root), plain_fresh(purchases, 60 * MINUTE))
    assert same(timeline_jobs.spending_anomalies(spark, root), plain_anomalies(purchases, 5, 3))


def made_up_history(seed):
    """Made-up records of few customers, close together, over several hours, with equal times and re-sends."""
    pick = random.Random(seed)
    start = dt.datetime(2026, 5, 1, 22, 30)
    times = [start + dt.timedelta(minutes=pick.choice([pick.randrange(500), 60 * pick.randrange(9)])) for _ in range(300)]
    events = [
        {"msg_partition": n % 3, "msg_offset": n, "msg_time": time, "UserId": pick.choice(["a", "a", "b", "c", None]), "EventName": pick.choice("xy"), "Attributes": {"ProductId": pick.choice(["p", None])}}
        for n, time in enumerate(times)
    ]
    purchases = [
        {
            "msg_partition": n % 3, "msg_offset": n, "msg_time": time, "SessionId": "s", "TimeStamp": start, "UserId": pick.choice("aab"),
            "TotalPrice": pick.choice([10.0, 10.5, 11.0, 5000.0]), "OrderId": "o", "PaymentType": None,
            "Products": pick.choice([None, [], [None], [{"ProductId": "p", "ItemCount": 1, "ItemPrice": pick.choice([0.0, -0.0, math.nan]), "ItemDiscount": None}]]),
        }
        for n, time in enumerate(pick.sample(times, 150))
    ]
    return events, purchases


@pytest.mark.parametrize("seed", range(3))
def test_histories_across_spans(spark, seed):
    events, purchases = made_up_history(seed)
    kind = lambda fields: "msg_partition int, msg_offset long, msg_time timestamp, " + fields
    event_rows = spark.createDataFrame(events, kind("UserId string, EventName string, Attributes struct<ProductId:string>"))
    purchase_rows = spark.createDataFrame(purchases, kind(", ".join(f"{x.name} {x.dataType.simpleString()}" for x in schemas.PURCHASE.fields)))
    found = timelines.visits(event_rows, 20 * MINUTE).select("msg_partition", "msg_offset", "UserId", "visit_start", "step", "EventName", "Attributes.ProductId")
    assert as_multiset(found.collect()) == as_multiset(plain_visits(events, 20 * MINUTE))
    found = timelines.led_by(purchase_rows, event_rows, 45 * MINUTE)
    found = found.select("msg_partition", "msg_offset", "UserId", "OrderId", "msg_time", "EventName", "ProductId", "event_at")
    assert as_multiset(found.collect()) == as_multiset(plain_attribution(purchases, events, 45 * MINUTE))
    found = timelines.without_resends(purchase_rows, 30 * MINUTE).select("msg_partition", "msg_offset", *schemas.PURCHASE_COLUMNS)
    assert as_multiset(found.collect()) == as_multiset(plain_fresh(purchases, 30 * MINUTE))
    found = timelines.unusual_totals(purchase_rows, 2, 1.5).select(
        "msg_partition", "msg_offset", "UserId", "OrderId", "TotalPrice", "orders_before", "mean_before", "deviation_before", "score"
    )
    assert as_multiset(found.collect(), 7) == as_multiset(plain_anomalies(purchases, 2, 1.5), 7)


def test_runs_continue_their_logs_and_hours(spark, sf001):
    """The topic arrives in two parts, the later one first; a third run finds nothing new."""
    out = run_folder(spark, "test_timelines")
    whole = read_topic_table(spark, table_path(sf001, "purchase_messages"))
    target = SnapshotTable(spark, f"{out}/revenue", logs.HOURLY_REVENUE, keys=["hour_start"])
    for part in ("msg_time >= '2026-05-25'", "msg_time < '2026-05-25'", "false"):
        whole.where(part).write.mode("append").parquet(f"{out}/purchase_messages.parquet")
        found = timeline_jobs.deduplicated_purchases(spark, out, out=f"{out}/fresh")
        stream = recorded_topic_stream(spark, f"{out}/purchase_messages.parquet")
        logs.start_hourly_revenue(stream, target, f"{out}/_hours").awaitTermination()
    assert as_multiset(found.collect()) == as_multiset(timeline_jobs.deduplicated_purchases(spark, sf001).collect())

    hours = defaultdict(list)
    for row in logs.decoded_purchases(whole).selectExpr("date_trunc('hour', TimeStamp) as hour", "TotalPrice").collect():
        hours[row.hour].append(row.TotalPrice)
    expected = as_multiset([(hour, len(totals), sum(totals)) for hour, totals in hours.items()])
    assert as_multiset(target.current().collect()) == expected
    assert as_multiset(timeline_jobs.revenue_by_window(spark, sf001).collect()) == expected
