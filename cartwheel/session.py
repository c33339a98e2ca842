"""Session settings and the shared working folder of a job.

Jobs that write (zones, outboxes, snapshots, stream checkpoints) put their
files under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
It is read from the session; nothing here picks a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Recommended settings: UTC times, adaptive execution with skew handling,
# microsecond timestamps in Parquet (pushed-down time filters), the RocksDB
# state store for the all-time counting streams, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cartwheel", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (as set on the context or in the conf)."""
    found = None
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write need a shared folder; "
            "set it on the cluster or call spark.sparkContext.setCheckpointDir(...)"
        )
    return found.rstrip("/")


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cartwheel/{job}/{run_id or uuid.uuid4().hex}"
