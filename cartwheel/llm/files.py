"""Files in the folder that all executors share, and tables kept there between steps.

Paths are URIs (``file:``, ``hdfs:``, ``s3:`` ...) or plain paths; they are
opened through Arrow's file systems, so the same code runs on a laptop and on
a cluster. A task writes under a name of its own and reports it; a retried or
speculative task therefore never damages what another one wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame

from cartwheel.session import run_folder


#: Folders of the tables stored inside ``store_alone`` so far.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back: later steps don't compute it again."""
    spark = df.sparkSession
    path = run_folder(spark, job)
    if (made := _on_the_way.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_alone(make: Callable[[], DataFrame], job: str) -> DataFrame:
    """Store the table that ``make`` returns, then drop those that it stored on the way there."""
    made: list[str] = []
    outside = _on_the_way.set(made)
    try:
        table = make()
    finally:
        _on_the_way.reset(outside)
    result = store(table, job)
    jvm, hadoop = result.sparkSession.sparkContext._jvm, result.sparkSession.sparkContext._jsc.hadoopConfiguration()
    for folder in made:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(hadoop).delete(path, True)
    return result


def located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def new_file(folder: str, stem: str, ending: str):
    """Open a file with a name no other task uses; returns its URI and the stream."""
    system, path = located(folder)
    system.create_dir(path, recursive=True)
    name = f"{stem}-{uuid.uuid4().hex}.{ending}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def mapped(path: str, dtype: str) -> np.ndarray:
    """A flat binary file as an array: memory-mapped where the file system is local, else read."""
    system, inner = located(path)
    if not system.get_file_info(inner).size:
        return np.zeros(0, dtype)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(inner, dtype, mode="r")
    with system.open_input_file(inner) as stream:
        return np.frombuffer(stream.read(), dtype)
