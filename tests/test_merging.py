"""The merged zone holds every row once, in few files, whatever is written, replaced or interrupted."""

import os

import pytest
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.operators.quality import valid_purchases
from cartwheel.plans import lake_jobs
from cartwheel.session import run_folder
from cartwheel.sources.merging import MergedZone
from cartwheel.sources.sinks import write_batches
from tests.helpers import as_multiset

TARGET = 60_000


@pytest.fixture
def zone(spark, sf001):
    """A merged zone of the first batches, their rows and the later rows."""
    valid = valid_purchases(lake_jobs.lake(spark, sf001)).where("batch_id % 8 = 0")
    middle = valid.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    folder = run_folder(spark, "test_merging")
    first, later = valid.where(F.col("batch_id") <= middle), valid.where(F.col("batch_id") > middle)
    write_batches(first, f"{folder}/valid")
    return MergedZone(spark, f"{folder}/valid", f"{folder}/merged", schemas.LAKE_PURCHASE), first, later


def same(found, expected):
    return as_multiset(found.collect()) == as_multiset(expected.select(found.columns).collect())


def live_files(merged):
    """Sizes of the files that a reader of the zone opens."""
    paths = [path.removeprefix("file://").removeprefix("file:") for path in merged.rows().inputFiles()]
    return [os.path.getsize(path) for path in paths if "/merged/rows/" in path]


def test_merges_replays_and_later_batches(zone):
    merged, first, later = zone
    assert same(merged.rows(), first)
    assert merged.merge(TARGET)
    assert same(merged.rows(), first)
    sizes = live_files(merged)
    assert len(sizes) < first.select("batch_id").distinct().count() / 4
    assert sum(size < TARGET / 2 for size in sizes) <= 1 and max(sizes) < 2 * TARGET
    assert merged.merge(TARGET) is None

    write_batches(later, merged.zone)
    both = first.unionByName(later)
    assert same(merged.rows(), both)

    batch = first.agg(F.min("batch_id")).first()[0]
    replay = first.where(F.col("batch_id") == batch).limit(1).withColumn("UserId", F.lit("replayed"))
    write_batches(replay, merged.zone)
    expected = both.where(F.col("batch_id") != batch).unionByName(replay)
    assert same(merged.rows(), expected)
    assert merged.merge(TARGET)
    assert same(merged.rows(), expected)
    assert merged.merge(TARGET) is None


def test_small_parts_are_merged_again(zone):
    merged, first, later = zone
    merged.merge(10**9)
    write_batches(later, merged.zone)
    merged.merge(10**9)
    assert len(live_files(merged)) == 1
    assert same(merged.rows(), first.unionByName(later))


def test_broken_run_is_never_read(spark, zone):
    """Rows without a list of their batches are what an interrupted merge leaves."""
    merged, first, _ = zone
    first.write.parquet(f"{merged.merged}/rows/part=p-99999999999999999999-broken")
    assert same(merged.rows(), first)
    merged.merge(TARGET)
    assert same(merged.rows(), first)
