"""Exact global ranking using parallel sorting by regular sampling (Shi and Schaeffer, 1992).

1. Sort each partition locally into a *run*.
2. Sample every run at regular intervals, then pick *splitters* at regular intervals from the sorted sample.
3. Slice each run at the splitters. All slices between the same two splitters form a *segment*, which is at
   most about twice the mean segment size, regardless of the value distribution.
4. Merge each segment's slices in one task, and add the row count of earlier segments to get global ranks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.limits import require_positive
from threadmill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    run_start_mask,
)
from threadmill.llm.tasks import Columns, map_batches, load_once_per_worker
from threadmill.sources.folders import materialize

SEGMENT_ROWS = 1 << 19
_SIGN_BIT = np.uint64(1 << 63)
# The lower bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def _pack_sort_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Encode each row of integers as an order-preserving binary sort key."""
    values = np.stack([column.to_numpy() for column in rows.columns], axis=1)
    return (
        (values.view(np.uint64) ^ _SIGN_BIT)
        .astype(">u8")
        .view(f"S{8 * rows.num_columns}")
        .ravel()
    )


def _unpack_sort_keys(keys: np.ndarray) -> list[np.ndarray]:
    return list((keys.view(">u8") ^ _SIGN_BIT).view(np.int64).reshape(len(keys), -1).T)


def select_splitters(runs: DataFrame, n_rows: int, segment_rows: int) -> np.ndarray:
    """Return the packed keys that split sorted ``runs`` totalling ``n_rows`` into segments, at least one per run."""
    n_runs = max(runs.rdd.getNumPartitions(), 1)
    n_segments = max(math.ceil(n_rows / segment_rows), n_runs)
    stride = max(n_rows // (n_runs * n_segments), 2)
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    sample = runs.filter(row_index % stride == stride - 1)
    step = max(n_rows // (stride * n_segments), 1)
    if n_rows // stride <= segment_rows:
        return np.sort(_pack_sort_keys(sample.toArrow()))[step - 1 :: step]
    # The sample grows quadratically with the number of runs, so rank a large sample in parallel too.
    ranked = compute_exact_ranks(materialize(sample), segment_rows=segment_rows)
    return np.sort(
        _pack_sort_keys(ranked.filter(F.col("rank") % step == 0).drop("rank").toArrow())
    )


def _pieces(runs: DataFrame, splitters: np.ndarray) -> DataFrame:
    get_splitters = load_once_per_worker(runs.sparkSession, lambda: splitters)

    def split_run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for keys in map(_pack_sort_keys, batches):
            segment_ids = np.searchsorted(get_splitters(), keys)
            offsets = np.append(np.flatnonzero(run_start_mask(segment_ids)), len(keys))
            slices = to_binary_array(keys.tobytes(), offsets * keys.itemsize)
            yield {
                "segment": segment_ids[offsets[:-1]],
                "size": np.diff(offsets),
                "keys": slices,
            }

    return map_batches(runs, split_run, "segment long, size long, keys binary")


def compute_exact_ranks(
    rows: DataFrame, limit: int | None = None, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Return the first ``limit`` rows (default: all) with a 1-based ``rank``, ordered by all columns ascending.

    Columns must be non-null longs, and ``rows`` must be cheap to recompute. Tied rows get consecutive ranks but
    land in the same segment, so add a final tie-breaker column to avoid skew. Segments beyond the limit are
    never shuffled. ``segment_rows`` bounds the data held per task and does not affect the result.
    """
    require_positive(segment_rows=segment_rows)
    columns, n_rows = rows.columns, rows.count()
    limit, runs = n_rows if limit is None else limit, rows.sortWithinPartitions(
        *columns
    )
    splitters = select_splitters(runs, n_rows, segment_rows)
    slices = _pieces(runs, splitters)

    segment_ids, row_counts = (
        column.to_numpy()
        for column in slices.groupBy("segment").sum("size").toArrow().columns
    )
    segment_sizes = np.zeros(len(splitters) + 1, np.int64)
    segment_sizes[segment_ids] = row_counts
    segment_offsets = lengths_to_offsets(segment_sizes)

    def merge_segment(segment: pa.Table) -> pa.Table:
        start = segment_offsets[segment["segment"][0].as_py()]
        keys = get_bytes_and_offsets(segment["keys"].combine_chunks())[0].view(
            f"S{8 * len(columns)}"
        )
        # NumPy's stable sort uses Timsort for bytes, which detects the sorted slices and only merges them.
        merged = np.sort(keys, kind="stable")[: limit - start]
        return pa.table(
            [*_unpack_sort_keys(merged), start + 1 + np.arange(len(merged))],
            [*columns, "rank"],
        )

    pruned = slices.filter(
        F.col("segment") < int(np.searchsorted(segment_offsets, limit))
    )
    return pruned.groupBy("segment").applyInArrow(
        merge_segment, ", ".join(f"`{name}` long" for name in [*columns, "rank"])
    )
