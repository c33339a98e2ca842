"""Streams across restarts: counts, drains, raw log and purchase routing equal
one uninterrupted batch computation, and replays change nothing."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.functions.decoding import decode_event_messages, decode_purchase_messages
from cartwheel.functions.purchases import is_high_value, is_valid_purchase
from cartwheel.operators import events, heavy_hitters
from cartwheel.plans import event_jobs, stream_jobs
from cartwheel.session import run_folder
from cartwheel.sources.sinks import SnapshotTable
from cartwheel.sources.tables import read_event_counts, read_event_log, read_topic_table, table_path
from cartwheel.sources.topics import recorded_topic_stream
from cartwheel.streaming import events as event_streams, routing
from cartwheel.streaming.routing import Zones, read_metrics, read_outbox, read_quarantine_zone, read_valid_zone, route_batch
from tests.helpers import as_multiset
from tests.literal import PURCHASE_BATCH, event, topic


def counts_of(target):
    return {(r.UserId, r.EventName): r.EventCount for r in target.current().collect()}


def test_counting_runs_with_restarts(spark):
    out = run_folder(spark, "test_counting")
    stage, checkpoint = f"{out}/topic", f"{out}/_checkpoint"
    target = SnapshotTable(spark, f"{out}/counts", schemas.EVENT_COUNT)
    run1 = [event("u1", "PageVisited"), event("u1", "PageVisited"), event("u1", "AddedBasket"), event("u2", "PageVisited")]
    topic(spark, run1).write.mode("append").parquet(stage)
    stream_jobs.run_counting(spark, stage, target, checkpoint)
    assert counts_of(target) == {("u1", "PageVisited"): 2, ("u1", "AddedBasket"): 1, ("u2", "PageVisited"): 1}
    run2 = [event("u1", "PageVisited", when="1990-01-01T00:00:00"), event("u3", "CheckedProductReviews")]
    topic(spark, run2, first_offset=10).write.mode("append").parquet(stage)
    stream_jobs.run_counting(spark, stage, target, checkpoint)
    after_two = counts_of(target)
    assert after_two == {
        ("u1", "PageVisited"): 3, ("u1", "AddedBasket"): 1, ("u2", "PageVisited"): 1, ("u3", "CheckedProductReviews"): 1
    }
    version = target.current_version()
    stream_jobs.run_counting(spark, stage, target, checkpoint)
    assert target.current_version() == version
    assert counts_of(target) == after_two


def test_counting_skips_records_that_are_not_objects(spark):
    out = run_folder(spark, "test_counting_bad")
    stage = f"{out}/topic"
    target = SnapshotTable(spark, f"{out}/counts", schemas.EVENT_COUNT)
    topic(spark, [event("u1", "PageVisited"), "[1,2]", None, "", "{trunc", event("u1", "PageVisited ")]).write.parquet(stage)
    stream_jobs.run_counting(spark, stage, target, f"{out}/_checkpoint")
    assert counts_of(target) == {("u1", "PageVisited"): 1, ("u1", "PageVisited "): 1}


def test_drain_rerun_returns_nothing(spark, sf001):
    out = run_folder(spark, "test_drain")
    source = table_path(sf001, "event_messages")
    first = event_streams.run_drain(recorded_topic_stream(spark, source), f"{out}/r", f"{out}/_c")
    drained = event_streams.read_drained(spark, f"{out}/r", first)
    whole = read_topic_table(spark, source).select("msg_partition", "msg_offset", "msg_time", "value")
    assert as_multiset(drained.collect()) == as_multiset(whole.collect())
    second = event_streams.run_drain(recorded_topic_stream(spark, source), f"{out}/r", f"{out}/_c")
    assert event_streams.read_drained(spark, f"{out}/r", second).count() == 0


def test_raw_store_appends_each_record_once(spark):
    out = run_folder(spark, "test_raw")
    stage, log, checkpoint = f"{out}/topic", f"{out}/log", f"{out}/_c"
    topic(spark, [event("u1", "A"), event("u1", "A"), "not json"]).write.parquet(stage)
    event_streams.start_raw_store(recorded_topic_stream(spark, stage), log, checkpoint).awaitTermination()
    topic(spark, [event("u2", "B")], first_offset=5).write.mode("append").parquet(stage)
    event_streams.start_raw_store(recorded_topic_stream(spark, stage), log, checkpoint).awaitTermination()
    event_streams.start_raw_store(recorded_topic_stream(spark, stage), log, checkpoint).awaitTermination()
    rows = event_streams.read_raw_log(spark, log).collect()
    assert sorted(r.msg_offset for r in rows) == [0, 1, 2, 5]
    assert [r.malformed for r in sorted(rows, key=lambda r: r.msg_offset)] == [False, False, True, False]


def test_routing_replay_and_restart(spark):
    out = run_folder(spark, "test_routing")
    stage = f"{out}/topic"
    zones = Zones(f"{out}/zones")
    topic(spark, PURCHASE_BATCH[:7]).write.parquet(stage)
    stream_jobs.run_routing(spark, stage, zones)
    topic(spark, PURCHASE_BATCH[7:], first_offset=7).write.mode("append").parquet(stage)
    stream_jobs.run_routing(spark, stage, zones)
    stream_jobs.run_routing(spark, stage, zones)
    valid = read_valid_zone(spark, zones)
    assert sorted(r.OrderId for r in valid.collect()) == ["o1", "o1", "o2", "o3", "o4", "o5", "o6"]
    outbox = read_outbox(spark, zones).collect()
    assert [(r.msg_offset, r.OrderId) for r in outbox] == [(3, "o4")]
    assert "Amount: 10600.00 TL" in outbox[0].payload
    metrics = sorted((r.batch_id, r.n_raw, r.n_valid, r.n_invalid, r.n_high_value) for r in read_metrics(spark, zones).collect())
    assert metrics == [(0, 7, 7, 0, 1), (1, 6, 0, 4, 0)]
    assert read_quarantine_zone(spark, zones).count() == 4


def test_replayed_batch_stores_nothing_twice(spark):
    out = run_folder(spark, "test_replay")
    zones = Zones(out)
    delivered = []
    batch = topic(spark, PURCHASE_BATCH)
    route_batch(batch, 3, zones, deliver=delivered.append)
    route_batch(batch, 3, zones)
    assert read_valid_zone(spark, zones).count() == 7
    assert read_quarantine_zone(spark, zones).count() == 4
    assert read_outbox(spark, zones).count() == 1


def test_delivery_sends_the_alerts_of_its_own_batch(spark, monkeypatch):
    zones = Zones(run_folder(spark, "test_own_batch"))
    read, sent = [], []
    monkeypatch.setattr(routing, "deliver_best_effort", lambda payloads, deliver: sent.append((payloads.count(), payloads.inputFiles())))
    for batch_id, values in ((0, PURCHASE_BATCH), (1, PURCHASE_BATCH), (2, PURCHASE_BATCH[:1])):
        route_batch(topic(spark, values), batch_id, zones, deliver=read.append)
    assert [count for count, _ in sent] == [1, 1, 0]
    assert all("batch_id=1" in path for path in sent[1][1])


def test_failing_delivery_never_fails_the_batch(spark):
    out = run_folder(spark, "test_delivery")

    def broken(payload):
        raise ConnectionError("webhook down")

    route_batch(topic(spark, PURCHASE_BATCH), 0, Zones(out), deliver=broken)
    assert read_outbox(spark, Zones(out)).count() == 1


def test_empty_batch_writes_nothing(spark):
    out = run_folder(spark, "test_empty")
    route_batch(topic(spark, []), 0, Zones(out))
    assert read_metrics(spark, Zones(out)).count() == 0


def test_routing_equals_batch_decode(spark, sf001):
    valid = stream_jobs.route_purchases(spark, sf001)
    decoded = decode_purchase_messages(read_topic_table(spark, table_path(sf001, "purchase_messages")))
    expected = decoded.filter(is_valid_purchase()).select(*schemas.PURCHASE_COLUMNS)
    assert as_multiset(valid.collect()) == as_multiset(expected.collect())
    outbox = stream_jobs.alert_outbox(spark, sf001)
    high = decoded.filter(is_valid_purchase() & is_high_value()).select("msg_partition", "msg_offset", "OrderId")
    assert as_multiset(outbox.select("msg_partition", "msg_offset", "OrderId").collect()) == as_multiset(high.collect())


def _batch_counts(spark, root, with_log):
    decoded = decode_event_messages(read_topic_table(spark, table_path(root, "event_messages")))
    docs = decoded.filter(~F.col("malformed")).select(*schemas.EVENT_COLUMNS)
    if with_log:
        docs = docs.unionByName(read_event_log(spark, table_path(root, "event_log")).select(*schemas.EVENT_COLUMNS))
    target = read_event_counts(spark, table_path(root, "event_counts"))
    return events.upsert_event_counts(target, events.user_event_counts(docs))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_incremental_counts_equal_batch(spark, scale, request):
    root = request.getfixturevalue(scale)
    got = stream_jobs.incremental_event_counts(spark, root)
    assert as_multiset(got.collect()) == as_multiset(_batch_counts(spark, root, with_log=False).collect())


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_event_count_refresh_equals_batch(spark, scale, request):
    root = request.getfixturevalue(scale)
    got = stream_jobs.event_count_refresh(spark, root)
    assert as_multiset(got.collect()) == as_multiset(_batch_counts(spark, root, with_log=True).collect())


def test_raw_event_store_equals_decode(spark, sf001):
    got = stream_jobs.raw_event_store(spark, sf001)
    expected = decode_event_messages(
        read_topic_table(spark, table_path(sf001, "event_messages")), keep=("msg_partition", "msg_offset", "value")
    ).drop("malformed")
    assert as_multiset(got.collect()) == as_multiset(expected.collect())


def test_distinct_users_within_five_percent(spark, sf001):
    estimates = {r.EventName: r.users for r in event_jobs.approx_distinct_event_users(spark, sf001).collect()}
    decoded = event_jobs.decode_events(spark, sf001).filter(~F.col("malformed"))
    exact = {r.EventName: r.n for r in decoded.groupBy("EventName").agg(F.count_distinct("UserId").alias("n")).collect()}
    assert estimates.keys() == exact.keys()
    for name, n in exact.items():
        assert abs(estimates[name] - n) <= 0.05 * n
    assert heavy_hitters.approx_distinct_users(decoded).count() == len(exact)


def test_streamed_distinct_users_equal_batch(spark, sf001):
    streamed = stream_jobs.approx_distinct_event_users(spark, sf001)
    batch = event_jobs.approx_distinct_event_users(spark, sf001)
    assert as_multiset(streamed.collect()) == as_multiset(batch.collect())


def test_drain_in_bounded_batches_equals_whole(spark):
    out = run_folder(spark, "test_bounded")
    stage = f"{out}/topic"
    for part in range(3):
        topic(spark, [event(f"u{part}", "A"), event(f"u{part}", "B")], first_offset=10 * part).write.mode("append").parquet(stage)
    stream = recorded_topic_stream(spark, stage, max_files_per_trigger=1)
    batch_ids = event_streams.run_drain(stream, f"{out}/r", f"{out}/_c")
    assert len(batch_ids) >= 3
    drained = event_streams.read_drained(spark, f"{out}/r", batch_ids)
    assert sorted(r.msg_offset for r in drained.collect()) == [0, 1, 10, 11, 20, 21]


NAMES = ["PageVisited", "AddedBasket", "pagevisited", "PageVisited "]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    records=st.lists(st.tuples(st.sampled_from(["u1", "u2", "U1"]), st.sampled_from(NAMES)), min_size=1, max_size=12),
    cuts=st.lists(st.integers(0, 12), max_size=2),
)
def test_streamed_counts_equal_batch_under_any_split(spark, records, cuts):
    out = run_folder(spark, "test_split")
    stage, checkpoint = f"{out}/topic", f"{out}/_c"
    target = SnapshotTable(spark, f"{out}/counts", schemas.EVENT_COUNT)
    bounds = sorted({0, len(records), *[min(c, len(records)) for c in cuts]})
    for start, end in zip(bounds, bounds[1:]):
        part = [event(u, n) for u, n in records[start:end]]
        topic(spark, part, first_offset=start).write.mode("append").parquet(stage)
        stream_jobs.run_counting(spark, stage, target, checkpoint)
    expected = {}
    for key in records:
        expected[key] = expected.get(key, 0) + 1
    assert counts_of(target) == expected


def test_refresh_reports_records_that_are_not_objects(spark, sf001):
    out = run_folder(spark, "test_refresh")
    first = stream_jobs.event_count_refresh(spark, sf001, out=out)
    bad = stream_jobs.not_object_report(spark, out).count()
    decoded = decode_event_messages(read_topic_table(spark, table_path(sf001, "event_messages")))
    assert bad == decoded.filter("malformed").count()
    again = stream_jobs.event_count_refresh(spark, sf001, out=out)
    assert as_multiset(again.collect()) == as_multiset(first.collect())
