"""Tests for source mixing: target allocation, shard quotas and output rows."""

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_prose,
    generate_long_text,
    reference_split_words,
)
from threadmill.llm.mixing import (
    MixRule,
    allocate_with_caps,
    permute_indices,
    plan_mix,
    compute_shard_quotas,
)
from threadmill.llm.queries import source_weights
from threadmill.llm.words import NON_WHITESPACE

DOCS_SCHEMA = "doc_id long, text string, source string, shard string"
SMALL_SHARDS = MixRule(shard_words=2000, block_words=50)


def test_allocation_redistributes_excess_until_within_caps():
    assert allocate_with_caps(Fraction(80), [5, 2, 1], [99, 99, 99]) == [50, 20, 10]
    assert allocate_with_caps(Fraction(80), [5, 2, 1], [20, 30, 99]) == [20, 30, 30]
    assert allocate_with_caps(Fraction(80), [5, 0, 1], [0, 99, 9]) == [0, 0, 9]


@settings(deadline=None)
@given(st.lists(st.integers(0, 500), min_size=1, max_size=6), st.integers(1, 13))
def test_shard_quotas_are_exact_and_balanced(quotas, n_shards):
    offsets, counts = zip(
        *(
            compute_shard_quotas(np.array(quotas), shard, n_shards, 0)
            for shard in range(n_shards)
        )
    )
    assert np.sum(counts, axis=0).tolist() == quotas
    assert (np.cumsum(counts, axis=0) - counts == offsets).all()
    assert np.ptp(np.sum(counts, axis=1)) <= 1


def test_shard_quotas_match_hypergeometric_mean_and_variance():
    samples = [
        compute_shard_quotas(np.array([300, 700]), 3, 5, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(samples) == pytest.approx(60, abs=0.5)
    assert np.var(samples) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 64, 1000])
def test_permutation_contains_each_index_once(size):
    permuted = permute_indices(
        np.arange(size), np.full(size, size), np.full(size, 7, np.uint64)
    ).tolist()
    assert sorted(permuted) == list(range(size))
    assert size < 64 or permuted != sorted(permuted)


@pytest.fixture(scope="module")
def rows():
    """Return rows for sources of 200, 2000, 7000 and 800 words, including a duplicate, null IDs and empty texts."""
    rng = random.Random(2)
    sources = ["B"] * 10 + ["a"] * 100 + ["é"] * 349 + [None] * 40
    base_rows = [
        (n if n % 50 else None, generate_prose(rng, 20), source, "own")
        for n, source in enumerate(sources)
    ]
    return [*base_rows, base_rows[201], (-1, None, "a", "own"), (-2, " ", "B", "own")]


def test_each_source_meets_exact_word_target(spark, rows):
    rule = replace(SMALL_SHARDS, whole_documents=False)
    docs = make_dataframe(spark, rows, DOCS_SCHEMA)
    mix = plan_mix(docs, source_weights, rule)
    report = mix.taken().collect()
    assert len(report) == len(rows) and all(
        0 <= row.taken <= 3 * row.size for row in report
    )
    targets = {"B": 600, "a": 14000 / 3, "é": 7000 / 3, None: 2400}
    assert {row.source: row.target for row in report} == pytest.approx(targets)

    reported_words = Counter()
    output_words = Counter()
    for row in report:
        reported_words[row.source] += row.taken
    for row in mix.rows(docs).collect():
        output_words[row.source] += len(row.text.split())
    assert (
        reported_words
        == output_words
        == {source: round(target) for source, target in targets.items()}
    )

    reordered_report = (
        plan_mix(
            make_dataframe(spark, rows[::-1], DOCS_SCHEMA, 5), source_weights, rule
        )
        .taken()
        .collect()
    )
    assert Counter((row.doc_id, row.taken) for row in reordered_report) == Counter(
        (row.doc_id, row.taken) for row in report
    )


def reference_targets(sizes: Counter) -> dict:
    """Allocate the word budget by weight, repeatedly redistributing any excess to sources still within their caps."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, excess = dict.fromkeys(sizes, Fraction(0)), Fraction(sizes.total())
    while excess:
        for source, weight in weights.items():
            targets[source] += excess * weight / sum(weights.values())
        capped_sources = [
            source for source in weights if targets[source] > 3 * sizes[source]
        ]
        excess = sum(targets[source] - 3 * sizes[source] for source in capped_sources)
        targets |= {source: 3 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }
    return targets


def test_sharded_sampling_matches_sequential_reference(spark):
    rng = random.Random(3)
    texts = [
        generate_long_text(),
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, rng.randrange(1, 900)) for _ in range(200)),
    ]
    sources = rng.choices(
        ["", "A", "b", "c", "é", None], [1, 2, 4, 8, 30, 3], k=len(texts)
    )
    sources[:2] = "long", "wordless"
    sizes = [len(reference_split_words(text, NON_WHITESPACE)) for text in texts]
    source_sizes = Counter()
    for source, size in zip(sources, sizes):
        source_sizes[source] += size
    targets = reference_targets(source_sizes)

    docs = make_dataframe(
        spark,
        [(n, *row, "own") for n, row in enumerate(zip(texts, sources))],
        DOCS_SCHEMA,
    )
    report = (
        plan_mix(
            docs, source_weights, MixRule(whole_documents=False, shard_words=40_000)
        )
        .taken()
        .collect()
    )
    remaining_budget = {source: round(target) for source, target in targets.items()}
    sampled_words = Counter()
    for _, n in 3 * sorted((row.order, row.doc_id) for row in report):
        n_words = min(sizes[n], remaining_budget[sources[n]])
        sampled_words[n] += n_words
        remaining_budget[sources[n]] -= n_words
    assert sorted(
        (row.doc_id, row.size, row.source_size, row.target, row.taken) for row in report
    ) == [
        (n, sizes[n], source_sizes[source], float(targets[source]), sampled_words[n])
        for n, source in enumerate(sources)
    ]


def test_shards_interleave_sources_and_preserve_whole_documents(spark, rows):
    docs = make_dataframe(spark, rows, DOCS_SCHEMA)
    mixed = (
        plan_mix(docs, {"a": 1, "é": 1}, SMALL_SHARDS).rows(docs, "number").collect()
    )
    assert {row[:4] for row in mixed} <= set(rows)
    assert Counter(row.source for row in mixed) == {"a": 250, "é": 250}
    assert set(Counter(row.text for row in mixed if row.source == "a").values()) == {
        2,
        3,
    }

    assert [row.number for row in mixed] == sorted(row.number for row in mixed)
    for shard in range(5):
        sources = [row.source for row in mixed if row.number == shard]
        assert 85 <= len(sources) <= 115
        assert (
            sum(previous != current for previous, current in zip(sources, sources[1:]))
            > 30
        )


def test_rejects_negative_weights(spark, rows):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(make_dataframe(spark, rows[:1], DOCS_SCHEMA), {"B": -1})
