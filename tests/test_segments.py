"""Standardisation and k-means segmentation."""

import math

from cartwheel.operators import segments
from cartwheel.plans import lake_jobs

NINE = [
    ("a1", 100.0, 1), ("a2", 120.0, 1), ("a3", 140.0, 2),
    ("b1", 5000.0, 10), ("b2", 5200.0, 11), ("b3", 5400.0, 10),
    ("c1", 20000.0, 30), ("c2", 21000.0, 31), ("c3", 22000.0, 32),
]
SCHEMA = "UserId string, TotalSpending double, OrderCount bigint"


def test_z_scores(spark):
    df = spark.createDataFrame([("x", 1.0, 5), ("y", 2.0, 5), ("z", 3.0, 5), ("n", float("nan"), 1), ("m", None, 1)], SCHEMA)
    got = {r.UserId: (r.z_spending, r.z_orders) for r in segments.standardize_features(df).collect()}
    assert set(got) == {"x", "y", "z"}
    assert math.isclose(got["x"][0], -1.224745, abs_tol=1e-6)
    assert math.isclose(got["y"][0], 0.0, abs_tol=1e-9)
    assert math.isclose(got["z"][0], 1.224745, abs_tol=1e-6)
    assert all(v[1] == 0.0 for v in got.values())


def test_planted_segments(spark):
    labelled = segments.segment_customers(spark.createDataFrame(NINE, SCHEMA)).collect()
    by_user = {r.UserId: r.Segment for r in labelled}
    assert {by_user[u] for u in ("a1", "a2", "a3")} == {0}
    assert {by_user[u] for u in ("b1", "b2", "b3")} == {1}
    assert {by_user[u] for u in ("c1", "c2", "c3")} == {2}


def test_segments_are_a_fixed_point(spark, sf001):
    labelled = lake_jobs.segment_customers(spark, sf001)
    scored = lake_jobs.standardize_features(spark, sf001)
    rows = labelled.join(scored.select("UserId", "z_spending", "z_orders"), "UserId").collect()
    members = {}
    for r in rows:
        members.setdefault(r.Segment, []).append((r.z_spending, r.z_orders))
    assert sorted(members) == [0, 1, 2]
    centres = {s: (sum(p[0] for p in ps) / len(ps), sum(p[1] for p in ps) / len(ps)) for s, ps in members.items()}
    for r in rows:
        own = math.dist((r.z_spending, r.z_orders), centres[r.Segment])
        assert all(own <= math.dist((r.z_spending, r.z_orders), c) + 1e-9 for c in centres.values())
    spend = {}
    for r in rows:
        spend.setdefault(r.Segment, []).append(r.TotalSpending)
    means = [sum(spend[s]) / len(spend[s]) for s in sorted(spend)]
    assert means == sorted(means)


def test_fewer_distinct_points_than_segments(spark):
    rows = [("a", 100.0, 1), ("b", 100.0, 1), ("c", 900.0, 9)]
    labelled = {r.UserId: r.Segment for r in segments.segment_customers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert labelled["a"] == labelled["b"] == 0
    assert labelled["c"] == 1


def test_no_customers_and_one_customer(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert segments.segment_customers(empty).collect() == []
    one = segments.segment_customers(spark.createDataFrame([("a", 1.0, 1)], SCHEMA)).collect()
    assert [(r.UserId, r.Segment) for r in one] == [("a", 0)]


def test_a_run_out_of_rounds_goes_on_from_its_centres(spark):
    rows = [(f"u{n}", float(n * n), n % 7) for n in range(200)]
    features = spark.createDataFrame(rows, SCHEMA)
    labelled = {r.UserId: r.Segment for r in segments.segment_customers(features, k=4, max_iter=1).collect()}
    points = {r.UserId: (r.z_spending, r.z_orders) for r in segments.standardize_features(features).collect()}
    members = [[points[user] for user, segment in labelled.items() if segment == i] for i in range(4)]
    centres = [tuple(sum(x) / len(x) for x in zip(*some)) for some in members]
    for user, segment in labelled.items():
        assert math.dist(points[user], centres[segment]) <= min(math.dist(points[user], centre) for centre in centres) + 1e-9
