"""Tests for the vectorized helpers against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    reference_split_words,
)
from threadmill.llm.arrays import lengths_to_offsets, portions, ranges, sums
from threadmill.llm.tasks import with_text_columns
from threadmill.llm.words import (
    ALPHANUMERIC,
    NON_WHITESPACE,
    TokenizedBatch,
    tokenize_lowercase,
    word_count,
)


@pytest.mark.parametrize("pattern", [NON_WHITESPACE, ALPHANUMERIC])
@settings(deadline=None)
@given(st.lists(st.none() | st.text()))
@example(EDGE_CASE_TEXTS)
def test_batch_tokenization_matches_reference(pattern, texts):
    batch = TokenizedBatch(pa.array(["cut off", *texts], pa.string())[1:], pattern)
    tokens = [word.decode() for word in batch.vocabulary.take(batch.ids).to_pylist()]
    tokens_by_text = [
        tokens[start:stop] for start, stop in zip(batch.bounds, batch.bounds[1:])
    ]
    assert tokens_by_text == [reference_split_words(text, pattern) for text in texts]
    assert [
        batch.content[start:stop].lower().decode()
        for start, stop in zip(batch.starts, batch.ends)
    ] == tokens


def test_column_expressions_match_reference_tokenization(spark):
    text = F.col("text")
    actual = documents(spark, EDGE_CASE_TEXTS).select(
        "doc_id", tokenize_lowercase(text, ALPHANUMERIC), word_count(text)
    )
    expected = [
        (
            reference_split_words(text, ALPHANUMERIC),
            len(reference_split_words(text, NON_WHITESPACE)),
        )
        for text in EDGE_CASE_TEXTS
    ]
    assert [row[1:] for row in sorted(actual.collect())] == expected


@pytest.mark.parametrize("pattern", [NON_WHITESPACE, ALPHANUMERIC, "[a-c]+"])
def test_token_boundaries_match_pattern_across_code_points(spark, pattern):
    text = "A".join(map(chr, [*range(0x200), 0x212A, 0x1F600]))
    assert documents(spark, [text]).select(
        tokenize_lowercase(F.col("text"), pattern)
    ).first()[0] == reference_split_words(text, pattern)


@settings(deadline=None)
@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_ragged_array_ranges_sums_and_batching(lengths, capacity):
    sizes = np.array(lengths, np.int64)
    elements = ranges(10 * sizes, sizes)
    assert sums(elements, lengths_to_offsets(sizes)).tolist() == [
        sum(range(10 * n, 11 * n)) for n in lengths
    ]
    batches = [lengths[row_slice] for row_slice in portions(sizes, capacity)]
    assert sum(batches, []) == lengths
    assert all(sum(batch) <= capacity or len(batch) == 1 for batch in batches)


def test_computed_columns_replace_existing_columns_and_are_evaluated_once(spark):
    docs = make_dataframe(
        spark,
        [("abc", "old", "x", "y")],
        "text string, size string, `a.b` string, _____ string",
    )
    docs_with_size = with_text_columns(
        docs,
        lambda texts: {"size": [len(text) for text in texts.to_pylist()]},
        "size int",
    )
    filtered = docs_with_size.filter("size > 1")
    assert filtered.collect() == [("abc", 3, "x", "y")]
    assert (
        filtered._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
