"""Helpers for starting streaming queries that write micro-batches to tables.

Every table write is tagged with its batch number, which makes it idempotent. When Spark replays a batch after
a restart, committed writes are skipped and only the remaining ones are retried.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threadmill.operators.scaling import ensure_parallelism
from threadmill.sources.folders import make_folder, staging_scope
from threadmill.sources.tables import KeyedTable

# Without a watermark, state is never evicted, so store it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Some aggregations are intentionally chained. With no watermark, no upstream update is dropped as late data.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """Handle to a started streaming query.

    ``read`` can be called at any time and returns the result as of the last completed batch.
    ``feeder`` is the optional staging query that prepares the input.
    """

    query: StreamingQuery
    read: Callable[[], DataFrame]
    feeder: StreamingQuery | None = None

    def stop(self) -> None:
        """Stop the main and staging queries. Restarting with the same output resumes from the checkpoint."""
        for query in filter(None, (self.feeder, self.query)):
            query.stop()

    def wait(self) -> None:
        """Block until the query terminates. If it or the staging query fails, stop both and raise the error."""
        try:
            while not self.query.awaitTermination(1):
                if self.feeder and (error := self.feeder.exception()):
                    raise error
        finally:
            self.stop()

    def result(self) -> DataFrame:
        """Block until the query terminates, then return its result."""
        self.wait()
        return self.read()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any state settings that are unset in the session. A query copies them when it starts."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _create_stream_writer(df: DataFrame, every: str | None) -> DataStreamWriter:
    return df.writeStream.trigger(
        **{"availableNow": True} if every is None else {"processingTime": every}
    )


def start_appending(
    df: DataFrame, output: str, path: str, every: str | None
) -> StreamingQuery:
    """Like :func:`start`, but append plain Parquet files to ``path`` using Spark's built-in file sink.

    The sink's metadata log tracks committed files and is compacted automatically. Spark reads only those files
    when loading ``path``.
    """
    return _create_stream_writer(df, every).start(
        path, "parquet", checkpointLocation=f"{output}/checkpoint"
    )


def start(
    df: DataFrame,
    output: str,
    handle_batch: Callable[[DataFrame, int], None],
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with the trigger interval ``every``, such as ``"1 minute"``.

    If ``every`` is ``None``, process all available data and terminate.
    """
    writer = (
        _create_stream_writer(df, every)
        .outputMode(mode)
        .foreachBatch(staging_scope()(handle_batch))
    )
    with _start_lock, _apply_state_defaults(df.sparkSession):
        return writer.start(checkpointLocation=f"{output}/checkpoint")


def prepared(
    df: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    schema: str,
    in_stream: bool,
    output: str,
    every: str | None,
) -> tuple[DataFrame, StreamingQuery | None]:
    """Apply ``prepare`` to ``df`` and return the resulting stream and its staging query (``None`` if ``in_stream``).

    Per-batch joins and regrouping cannot precede an aggregation in the same streaming query, so a staging query
    runs them on each batch and writes the rows to intermediate files. Delivery is at-least-once, so downstream
    operators must tolerate duplicates.
    """
    if in_stream:
        return prepare(df), None
    spark = df.sparkSession
    staging_path = f"{output}/prepared/rows"
    make_folder(spark, staging_path)

    def stage_batch(batch_df: DataFrame, _: int) -> None:
        prepare(ensure_parallelism(batch_df)).write.parquet(staging_path, mode="append")

    staging_query = start(df, f"{output}/prepared", stage_batch, every)
    if every is None:
        staging_query.awaitTermination()
    return spark.readStream.schema(schema).parquet(staging_path), staging_query


def drain_batch(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch and discard the output. Spark only updates state for batches that are evaluated."""
    batch_df.write.save(format="noop", mode="append")


def upsert_updates(table: KeyedTable, updates: DataFrame, batch_no: int) -> None:
    """Upsert the changed rows of a streaming aggregation into a table versioned by ``batch_no``."""
    if table.has(batch_no):
        drain_batch(updates)
    else:
        table.upsert(
            updates.withColumn("batch_no", F.lit(batch_no).cast("bigint")), batch_no
        )
