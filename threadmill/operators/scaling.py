"""DataFrame utilities that preserve parallelism when keys are heavily skewed."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_HASH_ENTRY = 48


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a batch input across all cores if it has too few partitions. Large inputs are not shuffled."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or 2 * rows.rdd.getNumPartitions() > parallelism:
        return rows
    return rows.repartition(parallelism)


def force_repartition(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition without AQE coalescing, for rows that are expensive to process relative to their size."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose expression is evaluated only once per row.

    Catalyst inlines a projected expression into every filter on it, but does not inline generator output.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per key.

    AQE broadcasts ``lookup`` if it is small and otherwise splits skewed partitions. Splitting requires
    both sides to come directly from a shuffle, which is not the case when one side was just grouped
    by the join keys. A null-safe join condition forces a separate shuffle on each side.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " and ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _can_broadcast(keys: DataFrame) -> bool:
    (key,) = keys.columns
    size_bytes = keys.selectExpr(
        f"zeroifnull(sum(octet_length({key}) + {_BYTES_PER_HASH_ENTRY}))"
    ).first()[0]
    return size_bytes <= MAX_BROADCAST_BYTES


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` (a single string column), broadcasting the keys if small enough."""
    return rows.join(
        F.broadcast(keys) if _can_broadcast(keys) else keys, keys.columns, "left_semi"
    )


def reduce_for_keys(
    rows: DataFrame, keys: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce_fn`` to the wide ``rows`` that match ``keys`` (a single string column).

    If the keys are small enough to broadcast, filter first so that only matching rows are reduced.
    Otherwise filter last, so that only reduced rows are shuffled.
    """
    if _can_broadcast(keys):
        return reduce_fn(rows.join(F.broadcast(keys), keys.columns, "left_semi"))
    return join_lookup(reduce_fn(rows), keys.distinct(), keys.columns, "left_semi")


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``top_n`` rows per key, ranked from 1 in ``rank_col``.

    The limit is applied per input partition before the final ranking. Spark does this automatically
    up to ``windowGroupLimitThreshold``; above it, the per-partition limit is applied explicitly.
    """

    def rank_and_limit(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= top_n)

    if top_n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = rank_and_limit(
            rows.withColumn("_part", F.spark_partition_id()), *keys, "_part"
        ).drop("_part")
    return rank_and_limit(rows, *keys)


def add_prefix_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    values: Mapping[str, Column],
    agg_fn: Callable[[str], Column],
) -> DataFrame:
    """Aggregate each of ``values`` with ``agg_fn`` over the key's preceding rows; null if there are none.

    ``order`` must name a non-null column, and ``block`` must split that ordering into contiguous ranges.
    A plain window would process each key in a single task. Instead, each block is pre-aggregated,
    receives the aggregate of the preceding blocks as an extra first row, and is scanned independently.
    """
    with_blocks = rows.withColumns({"_block": block, **values})

    def build_prefix_exprs(
        partition_cols: Sequence[str], order_col: str
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {name: agg_fn(name).over(window) for name in values}

    block_prefixes = (
        with_blocks.groupBy(*keys, "_block")
        .agg(*(agg_fn(name).alias(name) for name in values))
        .withColumns(build_prefix_exprs(keys, "_block"))
        .dropna("all", subset=list(values))
    )
    return (
        with_blocks.unionByName(block_prefixes, allowMissingColumns=True)
        .withColumns(build_prefix_exprs([*keys, "_block"], order))
        .filter(f"{order} is not null")
        .drop("_block")
    )


def add_prefix_sums(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    values: Mapping[str, Column],
    block_size: int,
) -> DataFrame:
    """Add exclusive prefix sums of ``values`` per key, ordered by ``position_col`` and starting at 0."""
    block = F.expr(f"{position_col} div {block_size}")
    prefix_sums = add_prefix_aggregates(rows, keys, position_col, block, values, F.sum)
    return prefix_sums.fillna(0, list(values))


def share_of_total(count_col: str, *group_cols: str) -> Column:
    """Divide ``count_col`` by its group total. Intended for tables already aggregated to one row per label."""
    return F.try_divide(
        count_col, F.sum(count_col).over(Window.partitionBy(*group_cols))
    )
