"""Physical plans: filters reach the scan, only needed nested fields are read,
rankings are per-partition top-k, and nothing is evaluated in Python."""

import pytest

from cartwheel.plans import event_jobs, lake_jobs


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", [
    "product_sales", "top_products", "payment_share_by_line", "basket_pairs", "pair_counts", "approx_pair_counts",
    "customer_product_counts", "batch_metrics", "order_total", "alert_message", "standardize_features",
])
def test_lake_jobs_stay_in_the_jvm(spark, sf001, name):
    text = plan(getattr(lake_jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["decode_purchases", "decode_events", "event_contract", "purchase_contract", "purchase_request_fanout"])
def test_decoding_stays_in_the_jvm(spark, sf001, name):
    text = plan(getattr(event_jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_time_window_is_pushed_to_the_scan(spark, sf001):
    text = plan(lake_jobs.recent_orders(spark, sf001))
    pushed = text[text.index("PushedFilters"):].split("]")[0]
    assert "GreaterThanOrEqual(TimeStamp" in pushed and "LessThanOrEqual(TimeStamp" in pushed


def test_line_fields_are_pruned(spark, sf001):
    text = plan(lake_jobs.line_items(spark, sf001))
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "ItemDiscount" not in read_schema and "ItemPrice" in read_schema


def test_rankings_are_top_k(spark, sf001):
    for name in ("top_products", "top_pairs", "top_customers_recent", "top_products_from_store"):
        assert "TakeOrderedAndProject" in plan(getattr(lake_jobs, name)(spark, sf001))


def test_quarantine_is_a_filter_and_distinct(spark, sf001):
    text = plan(lake_jobs.invalid_purchases(spark, sf001))
    assert "HashAggregate" in text and "Join" not in text


def test_validity_null_checks_are_pushed_but_not_positivity(spark, sf001):
    text = plan(lake_jobs.valid_purchases(spark, sf001))
    pushed = text[text.index("PushedFilters"):].split("]")[0]
    assert "IsNotNull(SessionId)" in pushed and "IsNotNull(TotalPrice)" in pushed
    assert "GreaterThan(TotalPrice" not in pushed


@pytest.mark.parametrize("module,name", [
    (lake_jobs, "customer_product_counts"), (lake_jobs, "product_sales"), (lake_jobs, "pair_counts"),
    (lake_jobs, "order_baskets"), (lake_jobs, "invalid_purchases"), (event_jobs, "user_event_counts"),
])
def test_hot_keys_fold_before_the_shuffle(spark, sf001, module, name):
    text = plan(getattr(module, name)(spark, sf001))
    # A map-side level below the exchange and a final level above it.
    assert text.count("HashAggregate(") >= 2


LAKE_AND_EVENT_JOBS = [
    (lake_jobs, n) for n in (
        "basket_pairs", "pair_counts", "approx_pair_counts", "payment_share_by_line", "standardize_features",
        "batch_metrics", "quarantine_reasons", "multi_repeat_customers", "approx_top_products",
    )
] + [(event_jobs, n) for n in ("event_counts_upsert", "event_count_drift", "purchase_request_fanout")]


@pytest.mark.parametrize("module,name", LAKE_AND_EVENT_JOBS, ids=[n for _, n in LAKE_AND_EVENT_JOBS])
def test_no_cross_joins(spark, sf001, module, name):
    text = plan(getattr(module, name)(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
