"""Reading stored tables: the purchase lake, the raw event log, the published
event counts and recorded topic tables. Every read declares its schema, so
nothing is inferred and a column missing from some files reads as null."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartwheel import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data root laid out as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None, **options: str) -> DataFrame:
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.parquet(*paths)


def read_purchase_lake(spark: SparkSession, path: str | list[str], **options: str) -> DataFrame:
    """Stored purchases with the declared lake schema (seven purchase columns and batch_id).

    Object-store endpoints and credentials are ordinary Hadoop options
    (``fs.s3a.*``) set by the caller on the session.
    """
    return read_parquet(spark, path, schemas.LAKE_PURCHASE, **options)


def read_event_log(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return read_parquet(spark, path, schemas.EVENT_DOCUMENT)


def read_event_counts(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return read_parquet(spark, path, schemas.EVENT_COUNT)


def read_product_sales(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return read_parquet(spark, path, schemas.PRODUCT_SALES)


def read_topic_table(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A recorded topic: one row per record with partition, offset, broker time, key and value."""
    return read_parquet(spark, path, schemas.MESSAGE)


def read_purchase_requests(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return read_parquet(spark, path, schemas.PURCHASE_REQUEST)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders by a few tasks for each core; Spark starts one for every folder, up to 10,000, which costs more than listing."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_zone(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A written zone, listed once by this call; an empty frame with ``schema`` when nothing was ever written there."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    with few_listing_tasks(spark):
        return read_parquet(spark, path, schema)
