"""Small files of a batch zone merged into large ones, with readers never in between.

Micro-batches leave at least one file each. ``MergedZone`` copies them into
parts of a few large files beside the zone and reads every batch from one
place: its part or, where it is new or was written again since, its own files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.sources.tables import few_listing_tasks, path_exists, read_parquet, read_zone

DEFAULT_FILE_BYTES = 128 * 1024 * 1024
_MERGED_BATCH = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("file", T.StringType()), T.StructField("part", T.StringType())]
)


class MergedZone:
    """A zone that ``write_batch`` or ``write_batches`` fills, and its merged parts under ``merged``.

    A part counts once its list of batches is complete, which is written last;
    what a broken run left is never read. The list names one file of each
    batch. As every write names its files anew, another name in the zone shows
    that the batch was replaced. Nothing is removed: batch folders and parts
    that ``rows`` no longer reads may be deleted when no reader is left. One
    merge at a time may run.
    """

    def __init__(self, spark: SparkSession, zone: str, merged: str, schema: T.StructType):
        self.spark = spark
        self.zone = zone.rstrip("/")
        self.merged = merged.rstrip("/")
        self.schema = schema

    def _parts(self) -> list[str]:
        """Names of the complete parts, oldest first."""
        marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.merged}/batches/*/_SUCCESS")
        found = marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
        return sorted(status.getPath().getParent().getName().removeprefix("part=") for status in found or [])

    def _files(self, folder: str, key: str) -> DataFrame:
        """Per folder ``key=...`` below ``folder``: one of its Parquet files and their size, from the listing alone."""
        with few_listing_tasks(self.spark):
            found = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder)
        name = F.regexp_extract("path", f"/{key}=([^/]*)/([^/]*)$", 1).alias(key)
        return found.groupBy(name).agg(F.max(F.element_at(F.split("path", "/"), -1)).alias("file"), F.sum("length").alias("bytes"))

    def _places(self) -> DataFrame:
        """``batch_id, file, bytes, part``: the part to read a batch from, null for the zone's own files."""
        if path_exists(self.spark, self.zone):
            own = self._files(self.zone, "batch_id").withColumn("batch_id", F.col("batch_id").cast("bigint"))
        else:
            own = self.spark.createDataFrame([], "batch_id bigint, file string, bytes bigint")
        parts = self._parts()
        if not parts:
            return own.withColumn("part", F.lit(None).cast("string"))
        lists = [f"{self.merged}/batches/part={name}" for name in parts]
        known = read_parquet(self.spark, lists, _MERGED_BATCH, basePath=f"{self.merged}/batches")
        known = known.groupBy("batch_id").agg(F.max(F.struct("part", "file")).alias("known"))
        same = F.col("file").isNull() | (F.col("file") == F.col("known.file"))
        return own.join(known, "batch_id", "full").select(
            "batch_id", F.coalesce("file", "known.file").alias("file"), "bytes", F.when(same, F.col("known.part")).alias("part")
        )

    @staticmethod
    def _live_parts(places: DataFrame) -> list[str]:
        return [row.part for row in places.where("part is not null").select("part").distinct().collect()]

    @staticmethod
    def _unmerged(places: DataFrame) -> list[int]:
        """Batches written since the last merge; the list prunes the zone's folders."""
        return [row.batch_id for row in places.where("part is null").select("batch_id").collect()]

    def _read(self, places: DataFrame, parts: list[str], batches: list[int]) -> DataFrame:
        """Rows of ``parts`` that ``places`` still assigns to them, and of the zone's own ``batches``."""
        if batches:
            rows = read_zone(self.spark, self.zone, self.schema).where(F.col("batch_id").isin(batches))
        else:
            rows = self.spark.createDataFrame([], self.schema)
        if parts:
            with_part = T.StructType([*self.schema.fields, T.StructField("part", T.StringType())])
            folders = [f"{self.merged}/rows/part={name}" for name in parts]
            merged = read_parquet(self.spark, folders, with_part, basePath=f"{self.merged}/rows")
            merged = merged.join(places.select("part", "batch_id"), ["part", "batch_id"], "left_semi")
            rows = rows.unionByName(merged.select(*self.schema.fieldNames()))
        return rows.select(*self.schema.fieldNames())

    def rows(self) -> DataFrame:
        """Every row of the zone once, as of this call."""
        places = self._places()
        return self._read(places, self._live_parts(places), self._unmerged(places))

    def merge(self, file_bytes: int = DEFAULT_FILE_BYTES) -> str | None:
        """Merge batches written since the last run into files of about ``file_bytes``; return the new part's name.

        Parts smaller than one such file are merged again with them, so that at
        most one small file is left over. Without new batches nothing happens.
        """
        places = self._places().persist()
        try:
            batches = self._unmerged(places)
            if not batches:
                return None
            small = self._small_parts(self._live_parts(places), file_bytes)
            size = places.where("part is null").agg(F.sum("bytes")).first()[0] + sum(small.values())
            name = self._write(self._read(places, list(small), batches), size, file_bytes)
            written = self._files(f"{self.merged}/rows/part={name}", "part").first()["bytes"]
            if _file_count(written, file_bytes) < 0.7 * _file_count(size, file_bytes):
                # Tiny files are mostly footers. Now that the real size is known, write the right number of files.
                first = name
                name = self._write(read_parquet(self.spark, f"{self.merged}/rows/part={first}", self.schema), written, file_bytes)
                self._remove(f"{self.merged}/rows/part={first}")
            moved = places.where(F.col("part").isNull() | F.col("part").isin(list(small)))
            moved.select("batch_id", "file").coalesce(1).write.parquet(f"{self.merged}/batches/part={name}")
            return name
        finally:
            places.unpersist()

    def _small_parts(self, parts: list[str], file_bytes: int) -> dict[str, int]:
        """Those of ``parts`` that don't fill one file, with their sizes."""
        if not parts:
            return {}
        sizes = self._files(f"{self.merged}/rows", "part").where(F.col("part").isin(parts) & (F.col("bytes") < file_bytes))
        return {row["part"]: row["bytes"] for row in sizes.collect()}

    def _write(self, rows: DataFrame, size: int, file_bytes: int) -> str:
        """Write a part in order of its batches, so that a filter on batches skips most files; return its name."""
        name = f"p-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        within = F.xxhash64("OrderId", "UserId", "TimeStamp", "TotalPrice")
        rows = rows.repartitionByRange(_file_count(size, file_bytes), "batch_id", within).sortWithinPartitions("batch_id")
        rows.write.parquet(f"{self.merged}/rows/part={name}")
        return name

    def _remove(self, folder: str) -> None:
        """Remove a folder that this run wrote."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _file_count(size: int, file_bytes: int) -> int:
    return max(1, round(size / file_bytes))
