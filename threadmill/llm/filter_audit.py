"""Audit document filter interactions: what each filter removes, alone and after others, in every possible order.

A document's failure *mask* has one bit set per failed filter. All metrics derive from the document count per
mask, so the corpus is aggregated to at most 32 counts per source before any filter order is evaluated.
"""

import math
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.constants import constant_array
from threadmill.llm.arrays import get_bytes_and_offsets, distinct, parent_indices
from threadmill.llm.tasks import with_text_columns
from threadmill.llm.text_trie import deduplicate_texts, text_hash
from threadmill.llm.words import NON_WHITESPACE, TokenizedBatch
from threadmill.operators.scaling import join_lookup, ensure_parallelism

# Filters in bit order: too short, repetitive, too much uppercase, contains symbols, duplicate.
FILTERS = "ABCDE"
MAX_FILTERS = 7
_DUPLICATE_BIT = 1 << FILTERS.index("E")


@dataclass(frozen=True)
class FilterRules:
    """Thresholds and disallowed symbols for filters A to D."""

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 2
    symbols: bytes = b"#$%&*|"


def _compute_text_masks(texts: pa.Array, rules: FilterRules) -> np.ndarray:
    words, (content, offsets) = TokenizedBatch(
        texts, NON_WHITESPACE, lower=False
    ), get_bytes_and_offsets(texts)

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), offsets))

    n_distinct = np.bincount(
        distinct(parent_indices(words.bounds) << 32 | words.ids) >> 32,
        minlength=len(texts),
    )
    n_code_points = np.diff(offsets) - count_per_text(content & 0xC0 == 0x80)
    failures = (
        words.counts < rules.min_words,
        100 * n_distinct < rules.min_distinct_percent * words.counts,
        100 * count_per_text((content >= ord("A")) & (content <= ord("Z")))
        > rules.max_capital_percent * n_code_points,
        count_per_text(np.isin(np.arange(256), list(rules.symbols)).take(content)) > 0,
    )
    return sum(failed.astype(np.int32) << bit for bit, failed in enumerate(failures))


def compute_failure_masks(
    docs: DataFrame, rules: FilterRules = FilterRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` (its ``source``, or an empty string if null) and failure ``mask``.

    Words are split on ASCII whitespace and are case-sensitive. Filters apply to the full text, which fails

    A. if it has fewer than ``min_words`` words,
    B. if fewer than ``min_distinct_percent`` of its words are distinct,
    C. if more than ``max_capital_percent`` of its code points are A to Z,
    D. if it contains any of the ASCII ``symbols``,
    E. if any row with a smaller ``doc_id`` has the same text, even if that row fails other filters.

    Null text is treated as empty, so it fails A and may fail E. Rows sharing an id are not duplicates of each other,
    and rows with a null id are excluded from duplicate detection. Memory use is about 20 times the size of a very
    long text. Other columns are ignored, and empty input returns no rows.
    """
    texts_df = ensure_parallelism(
        docs.selectExpr(
            "bigint(doc_id) as doc_id", "coalesce(string(source), '') as part", "text"
        )
    )
    masks_df = with_text_columns(
        texts_df, lambda batch: {"mask": _compute_text_masks(batch, rules)}, "mask int"
    )
    hashed_df = masks_df.select("doc_id", "part", "mask", text_hash())
    joined_df = join_lookup(
        hashed_df, deduplicate_texts(docs), ["doc_id", "text_hash"], "left"
    )
    return joined_df.selectExpr(
        "doc_id",
        "part",
        f"mask | if(doc_id is not null and copies is null, {_DUPLICATE_BIT}, 0) as mask",
    )


def count_by_mask(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Count documents per ``part`` and ``mask``: the total ``n``, and those labelled ``good`` and ``toxic``.

    A document is good if any of its rows in ``labels`` has ``quality = 1``, and toxic if any has ``toxic = 1``.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.expr("any(quality = 1) as good"), F.expr("any(toxic = 1) as toxic")
    )
    return (
        join_lookup(masks, doc_labels.filter("doc_id is not null"), ["doc_id"], "left")
        .groupBy("part", "mask")
        .agg(
            F.expr("count(*) as n"),
            F.expr("count_if(good) as good"),
            F.expr("count_if(toxic) as toxic"),
        )
    )


def _steps(filters: str) -> list[dict]:
    """List the steps of every permutation, with the current filter's bit (``own``) and prior bits (``earlier``)."""
    bits = {name: 1 << i for i, name in enumerate(filters)}
    return [
        {
            "filter_order": "".join(order),
            "step": i + 1,
            "own": bits[name],
            "earlier": sum(map(bits.get, order[:i])),
        }
        for order in permutations(filters)
        for i, name in enumerate(order)
    ]


def build_interaction_report(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Expand :func:`count_by_mask` output to one row per ``part``, ``filter_order`` and ``step``, including zeros.

    ``kept`` counts documents that pass all filters so far, and ``removed`` counts those dropped at this step;
    ``good_lost`` and ``toxic_lost`` are subsets of ``removed``. ``redundant`` documents fail this filter but were
    dropped earlier, and ``unique_fails`` fail only this filter. ``shapley`` is the filter's removals summed over
    all orders: each filter that a document fails comes first in an equal share of them. ``filters`` has one
    letter per mask bit, least significant first.
    """
    if not 0 < len(set(filters)) == len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"expected 1 to {MAX_FILTERS} different letters, not {filters!r}"
        )
    fails_current = "(cell.mask & own) != 0"
    fails_earlier = "(cell.mask & earlier) != 0"
    metrics = {
        "kept": ("cell.n", f"not {fails_current} and not {fails_earlier}"),
        "removed": ("cell.n", f"{fails_current} and not {fails_earlier}"),
        "redundant": ("cell.n", f"{fails_current} and {fails_earlier}"),
        "unique_fails": ("cell.n", "cell.mask = own"),
        "good_lost": ("cell.good", f"{fails_current} and not {fails_earlier}"),
        "toxic_lost": ("cell.toxic", f"{fails_current} and not {fails_earlier}"),
        "shapley": (
            f"cell.n * ({math.factorial(len(filters))} div bit_count(cell.mask))",
            fails_current,
        ),
    }
    metric_exprs = (
        f"aggregate(cells, 0L, (total, cell) -> total + if({condition}, {value}, 0L)) as {name}"
        for name, (value, condition) in metrics.items()
    )
    steps = constant_array(
        _steps(filters),
        "struct<filter_order: string, step: int, own: int, earlier: int>",
    )
    counts_by_part = counts.groupBy("part").agg(
        F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")
    )
    return counts_by_part.select("part", "cells", F.inline(steps)).selectExpr(
        "part", "filter_order", "step", *metric_exprs
    )


def audit_filters(
    docs: DataFrame, labels: DataFrame, rules: FilterRules = FilterRules()
) -> DataFrame:
    """Run :func:`build_interaction_report` for the five filters. See :func:`compute_failure_masks` for edge cases."""
    return build_interaction_report(
        count_by_mask(compute_failure_masks(docs, rules), labels)
    )
