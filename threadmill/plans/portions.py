"""Split long-running jobs into chunks, each checkpointed before the next begins.

A chunk should be large enough to amortize its write, and small enough that an interruption loses little work.
Model throughput varies by a factor of a million, so the size adapts to the previous chunk's duration.
"""

import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from threadmill.limits import require_positive
from threadmill.operators.scaling import add_prefix_sums
from threadmill.sources.folders import staging_folder

SAVE_SECONDS = 60.0
ROWS_PER_BLOCK = 250_000


@dataclass(frozen=True)
class CheckpointInterval:
    """Checkpoint every ``rows`` rows if set, otherwise roughly every ``seconds`` as measured by ``clock``."""

    seconds: float = SAVE_SECONDS
    rows: int | None = None
    clock: Callable[[], float] = time.monotonic

    def __post_init__(self) -> None:
        require_positive(
            rows=1 if self.rows is None else self.rows, seconds=math.ceil(self.seconds)
        )

    def spans(self, row_count: int, guess: int, least: int) -> Iterator[range]:
        """Yield consecutive ranges covering ``row_count`` rows, measuring throughput from the time between yields.

        Unless ``rows`` is set, the first has ``guess`` rows, capped at half the total (rounded up), and later
        ones target at least ``least`` rows. Fixed overhead is counted as per-row cost, so the chunk size
        converges on its target from below.
        """
        offset = 0
        chunk_size = self.rows or min(guess, math.ceil(row_count / 2))
        while offset < row_count:
            start_time = self.clock()
            row_range = range(offset, min(offset + chunk_size, row_count))
            yield row_range
            rows_per_second = len(row_range) / max(self.clock() - start_time, 1e-3)
            offset = row_range.stop
            chunk_size = self.rows or max(int(rows_per_second * self.seconds), least)


def portions(
    rows: DataFrame,
    order: str,
    interval: CheckpointInterval,
    initial_rows_per_core: int,
) -> Iterator[DataFrame]:
    """Split ``rows`` into chunks by ascending integer column ``order``, adding a zero-based global index ``place``.

    Rows are eagerly staged as Parquet partitioned by block, and kept until the enclosing staging scope exits.
    Each chunk reads only its own blocks and is repartitioned evenly across all cores, so its cost is independent
    of the source and of other chunks.
    """
    spark = rows.sparkSession
    write_metrics = Observation()
    staging_path = f"{staging_folder(spark)}/blocks"
    num_cores = spark.sparkContext.defaultParallelism
    indexed_df = add_prefix_sums(rows, [], order, {"place": F.lit(1)}, ROWS_PER_BLOCK)
    blocks = indexed_df.withColumn(
        "block", F.expr(f"place div {ROWS_PER_BLOCK}")
    ).sortWithinPartitions("block", "place")
    blocks.observe(write_metrics, F.count("*").alias("rows")).write.parquet(
        staging_path, partitionBy="block"
    )

    def read_chunk(row_range: range) -> DataFrame:
        block_ids = range(
            row_range[0] // ROWS_PER_BLOCK, row_range[-1] // ROWS_PER_BLOCK + 1
        )
        chunk_blocks = spark.read.schema(indexed_df.schema).parquet(
            *(f"{staging_path}/block={block_id}" for block_id in block_ids)
        )
        return chunk_blocks.filter(
            F.col("place").between(row_range[0], row_range[-1])
        ).repartition(min(num_cores, len(row_range)))

    return map(
        read_chunk,
        interval.spans(
            write_metrics.get["rows"], initial_rows_per_core * num_cores, num_cores
        ),
    )
