"""Tests for the FM-index and contamination detection against brute-force search."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_dataframe,
    generate_long_text,
    reference_split_words,
)
from threadmill.llm.decontamination import decontaminate, find_contamination
from threadmill.llm.fm_index import FMIndex, build_suffix_array
from threadmill.llm.words import ALPHANUMERIC

BENCHMARK_SCHEMA = "item_id long, text string"
symbols = st.lists(st.integers(1, 4), min_size=1, max_size=200)


@settings(deadline=None)
@given(symbols)
def test_suffix_array_matches_sorted_suffixes(text):
    text = [*text, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None)
@given(symbols, st.lists(st.integers(1, 5), min_size=1, max_size=4), st.integers(1, 20))
def test_fm_index_locates_all_occurrences(text, phrase, sample_distance):
    text = [*text, 5]
    index = FMIndex(np.array(text), sample_distance)
    (first,), (count,) = index.search(np.array([phrase]))
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def reference_contamination(
    text: str | None, items: list[tuple], width: int
) -> tuple[set[int], list[str]]:
    words = reference_split_words(text, ALPHANUMERIC)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = reference_split_words(item_text, ALPHANUMERIC)
        size = min(width, len(item_words))
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions |= set(range(start, start + size))
                matched_ids.add(item_id)
    return hit_positions, sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    "limits", [{}, {"shard_bytes": 2000, "max_broadcast_bytes": 0}]
)
def test_contamination_matches_reference_regardless_of_sharding(spark, limits):
    rng = random.Random(3)

    def make_random_text(num_words: int) -> str:
        return " ".join(rng.choices(["a", "B,", "c.", "d", "é"], k=num_words))

    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(rng.randrange(60)) for _ in range(80)),
    ]
    items = [(n % 11, make_random_text(rng.randrange(3, 9))) for n in range(13)]
    items += [(None, "la la"), (20, None), (21, "!"), (22, "one")]
    results = collect_by_doc_id(
        find_contamination(
            documents(spark, texts),
            make_dataframe(spark, items, BENCHMARK_SCHEMA),
            4,
            **limits,
        )
    )
    for doc_id, text in enumerate(texts):
        row, words, (hit_positions, item_ids) = (
            results[doc_id],
            reference_split_words(text, ALPHANUMERIC),
            reference_contamination(text, items, 4),
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert [start for start, _ in row.spans] == sorted(
            pos for pos in hit_positions if pos - 1 not in hit_positions
        )
        assert {
            start + offset for start, length in row.spans for offset in range(length)
        } == hit_positions
        assert reference_split_words(row.clean_text, ALPHANUMERIC) == [
            w for pos, w in enumerate(words) if pos not in hit_positions
        ]


def test_decontaminate_preserves_unmatched_text_and_other_columns(spark):
    texts = [
        "Keep this. ONE, two: three! And this.",
        "one two three.",
        "ends with one two",
        "three goes on",
        None,
    ]
    rows = [
        (doc_id, text, "mine", "own") for doc_id, text in zip([1, 2, 3, None, 3], texts)
    ]
    docs = make_dataframe(
        spark, rows + rows[:1], "doc_id long, text string, n_hit string, row string", 1
    )
    cleaned = decontaminate(
        docs, make_dataframe(spark, [(1, "one two three")], BENCHMARK_SCHEMA)
    )
    assert cleaned.columns == docs.columns
    expected = [(1, "Keep this. ! And this.", "mine", "own")] * 2 + rows[2:]
    assert sorted(map(tuple, cleaned.collect()), key=str) == sorted(expected, key=str)


def test_finds_contamination_at_end_of_long_text(spark):
    passage = " ".join(f"item{n}" for n in range(12))
    docs = documents(spark, [f"{generate_long_text()} {passage}"])
    (row,) = find_contamination(
        docs, make_dataframe(spark, [(7, passage)], BENCHMARK_SCHEMA)
    ).collect()
    assert (row.spans, row.item_ids, row.clean_text) == (
        [(row.n_words - 12, 12)],
        ["7"],
        generate_long_text() + " ",
    )
