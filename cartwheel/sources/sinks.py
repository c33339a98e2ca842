"""Idempotent sinks: batch-keyed zones, the alert outbox, versioned snapshots
and the JSON message writer.

A zone is a Parquet table partitioned by ``batch_id``. Writing a batch
replaces that batch's partition only (dynamic partition overwrite), so a
replayed micro-batch leaves the zone as it was. A snapshot table publishes
complete versions side by side, so readers never see a half-written table
and no job overwrites the version it reads.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.sources.tables import read_parquet


def write_batches(df: DataFrame, zone: str) -> None:
    """Write ``df`` (with a ``batch_id`` column) into ``zone``, replacing only the batches it holds.

    Creating files takes most of the time where batches are small, so rows are
    dealt out in even ranges of batches over all cores, however few bytes they
    are. A batch that is too large for one range goes on in the next, in a file
    of its own. Rows are sorted by batch within each task, so a task keeps one
    file open at a time.
    """
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (
        df.repartitionByRange(tasks, "batch_id", F.xxhash64(*df.columns))
        .sortWithinPartitions("batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(zone)
    )


def write_batch(df: DataFrame, zone: str, batch_id: int) -> None:
    """Write one micro-batch into ``zone`` under ``batch_id``, replacing what that batch stored before.

    Every row has the same batch id, so each task writes its own file of the
    one partition directly, with no shuffle. An empty frame creates no
    partition: a batch without rows stores nothing.
    """
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(zone)
    )


def deliver_best_effort(payloads: DataFrame, deliver: Callable[[str], object], column: str = "payload") -> None:
    """Call ``deliver(payload)`` for every row on the executors; failures are swallowed per row.

    Delivery to an outside service is best effort: a failure never fails the
    batch and never removes the row from the outbox.
    """

    def send(rows):
        for row in rows:
            try:
                deliver(row[column])
            except Exception:
                continue

    payloads.select(column).foreachPartition(send)


def publish_messages(messages: DataFrame, path: str, topic: str | None = None, kafka_options: dict | None = None) -> None:
    """Publish keyless messages (a ``value`` column of JSON text).

    With ``kafka_options`` (``kafka.bootstrap.servers`` and friends) the rows
    go to the Kafka ``topic``; otherwise they are appended to a Parquet
    folder at ``path``.
    """
    if kafka_options:
        out = messages.select(F.col("value").cast("string").alias("value"))
        out.write.format("kafka").options(**kafka_options).option("topic", topic).save()
    else:
        messages.write.mode("append").parquet(path)


class SnapshotTable:
    """A table published as complete versions, and changes to them, under one root.

    ``publish`` writes a new version; ``change`` writes only rows that replace
    or join those of the newest version with the same ``keys`` (by default all
    columns but the last). Folder names sort by publish time and Spark's job
    commit marks a folder complete with ``_SUCCESS``, so readers never see a
    half-written one and no job overwrites what it reads. Before the first
    publish, the ``base`` table counts as the version: it is read but never
    written. One job at a time may write.
    """

    #: So many changes are merged into a new version.
    MERGE_AFTER = 20

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, base: str | None = None, keys: list[str] | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.base = base
        self.keys = keys or schema.fieldNames()[:-1]

    def _complete(self, kind: str) -> list[str]:
        """Complete folders of a kind, oldest first, from one glob for their ``_SUCCESS`` markers."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{kind}-*/_SUCCESS")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.globStatus(pattern)
        if found is None:
            return []
        return sorted(status.getPath().getParent().getName() for status in found)

    def versions(self) -> list[str]:
        return self._complete("v")

    def current_version(self) -> str | None:
        found = self.versions()
        return found[-1] if found else None

    def changes(self) -> list[str]:
        """The changes since the newest version, oldest first."""
        version = self.current_version()
        return [name for name in self._complete("c") if version is None or name[2:] > version[2:]]

    def current(self) -> DataFrame:
        """The newest version with all changes since: of each key, the row written last."""
        version = self.current_version()
        if version is not None:
            table = read_parquet(self.spark, f"{self.root}/{version}", self.schema)
        elif self.base is not None:
            table = read_parquet(self.spark, self.base, self.schema)
        else:
            table = self.spark.createDataFrame([], self.schema)
        changes = self.changes()
        if not changes:
            return table
        written = read_parquet(self.spark, [f"{self.root}/{name}" for name in changes], self.schema)
        when = F.regexp_extract("_metadata.file_path", r"/(c-\d+-\w+)/[^/]*$", 1)
        latest = written.groupBy(*self.keys).agg(F.max_by(F.struct(*self.schema.fieldNames()), when).alias("_row")).select("_row.*")
        old, new = table.alias("old"), latest.alias("new")
        same = [F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in self.keys]
        return old.join(new, same, "left_anti").unionByName(latest)

    def _write(self, df: DataFrame, kind: str) -> str:
        name = f"{kind}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.select(*self.schema.fieldNames()).write.mode("error").parquet(f"{self.root}/{name}")
        return name

    def publish(self, df: DataFrame) -> str:
        return self._write(df, "v")

    def change(self, changed: DataFrame) -> str:
        """Insert rows, or replace those with the same keys; writes no others, but merges from time to time."""
        name = self._write(changed, "c")
        if len(self.changes()) >= self.MERGE_AFTER:
            self.publish(self.current())
        return name
