"""Deduplication and record version selection.

These operators use aggregations, so each task keeps only one row per key before the shuffle.
They retain every input column, so select only the required columns first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.schemas import LABEL_TASKS


def _select_one_per_key(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[Column], Column]
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_fn(value_struct).alias("_row"))
        .select(*keys, "_row.*")
    )


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one arbitrary row per key. Assumes that rows with the same key are duplicates."""
    return _select_one_per_key(df, keys, F.first)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_cols``."""
    return _select_one_per_key(
        df, keys, lambda row: F.max_by(row, F.struct(*order_cols))
    )


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_cols``."""
    return _select_one_per_key(
        df, keys, lambda row: F.min_by(row, F.struct(*order_cols))
    )


def with_lone_no(store: DataFrame, sequence_col: str) -> DataFrame:
    """Add the fallback key ``lone_no``, so each row with a null ``comment_id`` is a distinct comment."""
    return store.withColumn(
        "lone_no", F.expr(f"if(comment_id is null, {sequence_col}, null)")
    )


def _get_current_rows(
    store: DataFrame, sequence_col: str, columns: Sequence[str]
) -> DataFrame:
    df = with_lone_no(store.select("comment_id", sequence_col, *columns), sequence_col)
    return latest_per_key(df, ["comment_id", "lone_no"], [sequence_col]).drop("lone_no")


def _get_latest_by_id(
    store: DataFrame, sequence_col: str, columns: Sequence[str]
) -> DataFrame:
    df = store.filter("comment_id is not null").select(
        "comment_id", sequence_col, *columns
    )
    return latest_per_key(df, ["comment_id"], [sequence_col])


def get_current_records(comments: DataFrame, *columns: str) -> DataFrame:
    """Return ``comment_id``, ``record_no`` and ``columns`` of each comment's latest record, keeping null ids."""
    return _get_current_rows(comments, "record_no", columns)


def get_current_results(results: DataFrame, *columns: str) -> DataFrame:
    """Return ``comment_id``, ``result_no`` and ``columns`` of each comment's latest result, keeping null ids."""
    return _get_current_rows(results, "result_no", columns)


def get_records_by_id(comments: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record per non-null ``comment_id``, partitioned by that join key."""
    return _get_latest_by_id(comments, "record_no", columns)


def get_results_by_id(results: DataFrame, *columns: str) -> DataFrame:
    """Return the latest result per non-null ``comment_id``, partitioned by that join key."""
    return _get_latest_by_id(results, "result_no", columns)


def merge_new_rows(
    working_copy: DataFrame, source: DataFrame, sequence_col: str
) -> DataFrame:
    """Upsert a store's current rows, ``source``, into its working copy.

    Both inputs have one row per ``comment_id``. In the copy, ``sequence_col`` is the sequence number of the
    originating source row, or null. A source row replaces an existing row only if its number is greater.
    """
    combined = working_copy.withColumn("_own", F.lit(True)).unionByName(
        source.withColumn("_own", F.lit(False))
    )
    return latest_per_key(combined, ["comment_id"], [sequence_col, "_own"]).drop("_own")


def labelled_comments(
    comments: DataFrame,
    results: DataFrame,
    columns: Sequence[str],
    tasks: Sequence[str] = LABEL_TASKS,
) -> DataFrame:
    """Join ``columns`` from each comment's latest record to the ``tasks`` labels from its latest result."""
    return get_records_by_id(comments, *columns).join(
        get_results_by_id(results, *tasks), "comment_id"
    )
