"""Snapshot tables: the newest complete version is current; half-written versions are never read."""

import os

from cartwheel import schemas
from cartwheel.session import run_folder
from cartwheel.sources.sinks import SnapshotTable
from cartwheel.sources.tables import table_path


def counts(table):
    return sorted(tuple(r) for r in table.current().collect())


def test_versions_and_base(spark, sf001):
    root = run_folder(spark, "test_snapshots")
    base = table_path(sf001, "event_counts")
    table = SnapshotTable(spark, root, schemas.EVENT_COUNT, base=base)
    assert table.current_version() is None
    assert table.current().count() == spark.read.parquet(base).count()
    first = table.publish(spark.createDataFrame([("u1", "A", 1)], schemas.EVENT_COUNT))
    second = table.publish(spark.createDataFrame([("u1", "A", 2), ("u2", "B", 5)], schemas.EVENT_COUNT))
    assert table.versions() == [first, second]
    assert counts(table) == [("u1", "A", 2), ("u2", "B", 5)]


def test_half_written_version_is_ignored(spark):
    root = run_folder(spark, "test_snapshots_partial")
    table = SnapshotTable(spark, root, schemas.EVENT_COUNT)
    done = table.publish(spark.createDataFrame([("u1", "A", 1)], schemas.EVENT_COUNT))
    local = root.removeprefix("file:")
    # A version folder without its completion marker, as left by a failed write.
    os.makedirs(os.path.join(local, "v-99999999999999999999-partial"))
    assert table.current_version() == done
    assert counts(table) == [("u1", "A", 1)]


def test_changes_replace_and_add_rows(spark, monkeypatch):
    monkeypatch.setattr(SnapshotTable, "MERGE_AFTER", 3)
    table = SnapshotTable(spark, run_folder(spark, "test_snapshot_changes"), schemas.EVENT_COUNT)
    table.publish(spark.createDataFrame([("u1", "A", 1), (None, "A", 4)], schemas.EVENT_COUNT))
    table.change(spark.createDataFrame([("u1", "A", 2), ("u2", "B", 5)], schemas.EVENT_COUNT))
    table.change(spark.createDataFrame([(None, "A", 9), ("u1", "A", 3)], schemas.EVENT_COUNT))
    expected = {("u1", "A", 3), ("u2", "B", 5), (None, "A", 9)}
    assert {tuple(row) for row in table.current().collect()} == expected
    assert len(table.changes()) == 2 and len(table.versions()) == 1
    table.change(spark.createDataFrame([], schemas.EVENT_COUNT))
    assert not table.changes() and len(table.versions()) == 2
    assert {tuple(row) for row in table.current().collect()} == expected
