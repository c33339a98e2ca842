"""Zones of many small batches are written by all cores and listed by a few tasks."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwheel.session import run_folder
from cartwheel.sources.sinks import write_batches
from cartwheel.sources.tables import LISTING_TASKS, read_zone
from tests.helpers import as_multiset

BATCHES = 150


@pytest.fixture(scope="module")
def written(spark):
    """Two equal rows in each of many batches, but 3,000 rows in one of them; written twice."""
    rows = spark.range(2 * BATCHES).select(F.lit(1).cast("bigint").alias("value"), F.floor(F.col("id") / 2).alias("batch_id"))
    rows = rows.unionByName(spark.range(3000).select(F.col("id").alias("value"), F.lit(BATCHES).cast("bigint").alias("batch_id")))
    zone = f"{run_folder(spark, 'test_zones')}/zone"
    write_batches(rows, zone)
    write_batches(rows, zone)
    return zone, rows


def test_small_batches_are_written_by_several_tasks(spark, written):
    zone, rows = written
    found = read_zone(spark, zone, rows.schema)
    assert as_multiset(found.collect()) == as_multiset(rows.collect())
    files = Counter(int(re.search(r"batch_id=(\d+)/", path)[1]) for path in found.inputFiles())
    assert len(files) == BATCHES + 1 and files.pop(BATCHES) > 1 and set(files.values()) == {1}
    few = rows.where(F.col("batch_id") < BATCHES)
    write_batches(few, f"{zone}_few")
    tasks = {re.search(r"part-(\d+)", path)[1] for path in read_zone(spark, f"{zone}_few", rows.schema).inputFiles()}
    assert len(tasks) >= min(4, spark.sparkContext.defaultParallelism)


def test_listing_starts_no_task_for_each_batch(spark, written):
    zone, rows = written
    context, before = spark.sparkContext, spark.conf.get(LISTING_TASKS)
    context.setJobGroup("listing", "listing")
    try:
        read_zone(spark, zone, rows.schema)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [stage for job in status.getJobIdsForGroup("listing") for stage in status.getJobInfo(job).stageIds]
    assert stages
    assert max(status.getStageInfo(stage).numTasks for stage in stages) <= 4 * context.defaultParallelism < BATCHES
    assert spark.conf.get(LISTING_TASKS) == before
