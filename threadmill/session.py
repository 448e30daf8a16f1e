"""Spark session setup and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A row can hold a full JSON page, so the default batch size of 4096 rows needs very large read buffers.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Recording a Python call site for every column expression makes plans ten times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many steps generate more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

LOCAL_SETTINGS = {
    # A single user does not need artifact isolation, and per-session class loaders slow down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Without Hadoop's native library, every checksum file and rename on a local disk forks a process.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session using the ``spark-submit`` master, or local mode if ``local_cores`` is set."""
    builder = SparkSession.builder.appName("threadmill").config(map=SETTINGS)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config(map=LOCAL_SETTINGS)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions as concurrent Spark jobs and return their results in argument order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
