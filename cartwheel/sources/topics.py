"""Topic streams: purchases and events arrive as records of a message topic.

In production the topic is Kafka: ``kafka_stream`` subscribes from the
earliest retained offset and keeps going past lost offsets. Recorded topic
tables (Parquet files of the same records) stream through the file source
with the same columns, which is how jobs are replayed and tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.sources.tables import is_file

RECORD_COLUMNS = ["topic", "msg_partition", "msg_offset", "msg_time", "msg_key", "value"]


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to ``topic`` from its earliest retained offset; lost offsets do not fail the stream.

    Needs the Kafka connector on the classpath. Security and client settings
    are passed through ``options`` (``kafka.*`` keys).
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.options(**options).load()
    return raw.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        "value",
    )


def recorded_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a recorded topic table (a Parquet file or a folder of them) with the record schema.

    Every record is delivered unchanged, null and empty values included;
    gaps in offsets mean nothing to the file source. New files dropped into
    the folder are picked up by the next run of the same checkpoint.
    """
    reader = spark.readStream.schema(schemas.MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
