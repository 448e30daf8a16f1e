"""Stateful streaming operators backed by Spark's state store.

Each function turns a stream into a stream of per-batch changes and reads state only for the keys in the batch.
There is no watermark, so late data is never dropped. Duplicate rows do not affect the result.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.scaling import join_lookup, with_column_evaluated_once

# The number of chain segments per state row, and the number of pages covered by a four-level tree of such rows.
FAN_OUT = 32
MAX_PAGES = FAN_OUT**4
_MAX_INT = 2**31 - 1

# Serialize a segment to a string that sorts by version. Many string aggregates compile faster than nested-type ones.
_SERIALIZED_STATE_EXPR = """array_join(transform(version, number -> lpad(hex(number ^ shiftleft(1L, 63)), 16, '0')), '')
    || to_json(struct(leads_on, items)) as stretch"""


def track_max_changes(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return the current (``now``) and previous (``before``) maximum of ``value_column`` for each key in a batch.

    Runs in update mode. ``before`` is null for a new key. Rows are pre-aggregated before the shuffle, and a key's
    state grows by one value for each batch it appears in, regardless of the number of rows in that batch.
    """
    max_df = df.groupBy(*keys).agg(F.max(value_column).alias("winner"))
    history_df = max_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("winner"), asc=False).alias("winners")
    )
    return history_df.selectExpr(
        *keys, "get(winners, 0) as now", "get(winners, 1) as before"
    )


def with_history(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows seen so far for the keys in a batch, emitting each row once per batch. Runs in append mode.

    The stream is joined with one lookup row per key and batch, which avoids both a many-to-many self-join and
    collecting a key's rows in memory. A batch is identified by its timestamp, which is stable across replays.
    """
    batch_keys_df = df.select(
        *keys, F.current_timestamp().alias("_asked_at")
    ).dropDuplicates()
    return (
        join_lookup(df, batch_keys_df, keys)
        .filter(F.col("_asked_at") == F.current_timestamp())
        .drop("_asked_at")
    )


def _merge_segments(
    segments_df: DataFrame, key: str, items_type: str, cap: int
) -> DataFrame:
    """Merge the latest versions of every ``FAN_OUT`` adjacent segments into one, versioned by its update count."""
    latest_per_slot_expr = ", ".join(
        f"max(if(slot = {slot}, stretch, null))" for slot in range(FAN_OUT)
    )
    grouped_df = (
        segments_df.selectExpr(
            key,
            f"place div {FAN_OUT} as place",
            f"int(place % {FAN_OUT}) as slot",
            _SERIALIZED_STATE_EXPR,
        )
        .groupBy(key, "place")
        .agg(
            F.expr("array(count(*)) as version"),
            F.expr(f"array({latest_per_slot_expr}) as slots"),
        )
    )
    deserialize_expr = f"from_json(substr(slot, instr(slot, '{{')), 'leads_on boolean, items {items_type}')"
    end_position_expr = (
        "int(array_position(transform(parts, part -> part.leads_on is true), false))"
    )
    reachable_items_expr = f"array_compact(slice(parts.items, 1, ifnull(nullif({end_position_expr}, 0), {FAN_OUT})))"
    return with_column_evaluated_once(
        grouped_df, "parts", F.expr(f"transform(slots, slot -> {deserialize_expr})")
    ).selectExpr(
        key,
        "place",
        "version",
        f"{end_position_expr} = 0 as leads_on",
        f"slice(flatten({reachable_items_expr}), 1, {cap}) as items",
    )


def take_first_chain_items(
    pages: DataFrame, key: str, cap: int, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return the first ``cap`` ``items`` of the pagination chain for each ``key`` in a batch. Runs in update mode.

    Each page has a ``page_no``, a ``version`` (an array of numbers), ``items`` and a ``leads_on`` flag indicating
    whether a next page exists. The chain consists of the latest page versions from page 0 up to the first gap,
    or up to and including the first page that has no next page.

    A segment of consecutive pages is summarized like a single page, by its first ``cap`` items and ``leads_on``.
    The chain is therefore computed as a tree aggregation: a page updates one node per level, and each node has at
    most ``FAN_OUT`` children. The tree covers at least ``max_pages``. Longer chains are allowed, but if one is still
    below its cap at the end of the tree, the query fails rather than returning a truncated result.
    """
    cap = min(cap, _MAX_INT)
    items_type = pages.schema["items"].dataType.simpleString()
    num_levels = next(depth for depth in count(1) if FAN_OUT**depth >= max_pages)
    segments_df = pages.filter(
        f"page_no >= 0 and page_no < {FAN_OUT**num_levels}"
    ).withColumnRenamed("page_no", "place")
    for _ in range(num_levels):
        segments_df = _merge_segments(segments_df, key, items_type, cap)
    error_expr = f"raise_error({key} || ' is below its cap after {FAN_OUT**num_levels} pages; raise max_pages')"
    return segments_df.selectExpr(
        key, f"if(leads_on and size(items) < {cap}, {error_expr}, items) as items"
    )
