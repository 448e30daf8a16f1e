"""Tests for the metric-space Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_prose,
    reference_split_words,
)
from threadmill.llm import regions, voronoi
from threadmill.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_documents,
    find_similar_documents,
)
from threadmill.llm.shingles import (
    PARTS_PER_SPARE,
    Similarity,
    build_shingle_sets,
    generate_signatures,
    find_distinctive_shingles,
)
from threadmill.llm.words import NON_WHITESPACE

BIGRAM_SIMILARITY = Similarity(shingle_words=2, percent=80)


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"new{rng.randrange(10**6)}"]
    return " ".join(words)


def make_near_duplicate_corpus() -> list[str | None]:
    """Generate near-duplicates of varying similarity, a chain of successive edits, and clusters sharing a passage."""
    rng = random.Random(4)
    base = generate_prose(rng, 60)
    passage = generate_prose(rng, 50)
    chain = [generate_prose(rng, 50)]
    for _ in range(40):
        chain.append(edited(rng, chain[-1], 2))
    cluster_bases = [f"{passage} {generate_prose(rng, 70)}" for _ in range(4)]
    texts = [edited(rng, base, rng.randrange(9)) for _ in range(90)]
    texts += [
        edited(rng, cluster_base, rng.randrange(14))
        for cluster_base in cluster_bases
        for _ in range(25)
    ]
    texts += [
        f"{passage} {generate_prose(rng, rng.randrange(1, 20))}" for _ in range(40)
    ]
    texts += [*chain, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return texts


def make_templated_pages(count: int, values: int = 10**9) -> list[str]:
    """Generate 100-word pages that differ in eight fields, putting them just below the similarity threshold."""
    rng = random.Random(count)
    return [
        " ".join(
            f"value{rng.randrange(values)}" if pos % 12 == 6 else f"w{pos}"
            for pos in range(100)
        )
        for _ in range(count)
    ]


def reference_similar_pairs(
    texts: list[str | None], similarity: Similarity
) -> dict[tuple[int, int], float]:
    def build_shingles(words: list[str]) -> set[tuple[str, ...]]:
        starts = range(max(len(words) - similarity.shingle_words + 1, 1))
        return {
            tuple(words[start : start + similarity.shingle_words])
            for start in starts
            if words
        }

    sets = [
        build_shingles(reference_split_words(text, NON_WHITESPACE)) for text in texts
    ]
    return {
        (left, right): len(a & b) / len(a | b)
        for (left, a), (right, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    }


def reference_components(num_nodes: int, edges) -> list[int]:
    roots = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = [low if root == high else root for root in roots]
    return roots


TEXTS = make_near_duplicate_corpus()
EXPECTED_PAIRS = reference_similar_pairs(TEXTS, BIGRAM_SIMILARITY)


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 700),
    st.integers(30, 99),
    st.floats(0, 1),
    st.booleans(),
    st.integers(0, 10**6),
)
def test_shared_signatures_exceed_spare_count_at_threshold(
    num_common, percent, split_ratio, evenly_spaced, seed
):
    num_diffs = num_common * (100 - percent) // percent
    hashes = np.random.default_rng(seed).integers(
        2**64, size=num_common + num_diffs, dtype=np.uint64
    )
    if evenly_spaced and num_diffs:
        # Worst case: each differing shingle changes the signature of a separate hash range.
        hashes[num_common:] = (
            np.arange(num_diffs, dtype=np.uint64) * np.uint64((2**64 - 1) // num_diffs)
            + 1
        )
    split_index = num_common + round(split_ratio * num_diffs)
    sets = hashes[:split_index], np.concatenate(
        [hashes[:num_common], hashes[split_index:]]
    )
    left, right = (
        dict(generate_signatures(np.sort(shingle_set), percent)) for shingle_set in sets
    )
    shared_counts = {
        parts: len(set(left[parts]) & set(right[parts]))
        for parts in left.keys() & right.keys()
    }
    assert not num_diffs or any(
        count > parts // PARTS_PER_SPARE for parts, count in shared_counts.items()
    )


def test_pivot_partitioning_reduces_comparisons_without_losing_pairs(monkeypatch):
    monkeypatch.setattr(voronoi, "LEAF_SETS", 16)
    monkeypatch.setattr(voronoi, "SAMPLE_SETS", 8)
    sets = np.fromiter(build_shingle_sets(pa.array(TEXTS), 2), object)
    ids = np.flatnonzero([len(shingle_set) for shingle_set in sets])
    is_home = ids % 3 > 0

    comparisons, original = [], voronoi.linked_pairs
    monkeypatch.setattr(
        voronoi,
        "linked_pairs",
        lambda a, b, s: comparisons.append(len(a) * len(b)) or original(a, b, s),
    )
    actual = {
        (min(pair), max(pair))
        for left, right, _ in voronoi.find_similar_pairs(
            sets[ids], is_home, BIGRAM_SIMILARITY, spanning=False
        )
        for pair in zip(ids[left], ids[right])
        if pair[0] != pair[1]
    }
    assert actual == {
        (left, right) for left, right in EXPECTED_PAIRS if left % 3 or right % 3
    }
    assert sum(comparisons) < len(ids) ** 2 / 4


@pytest.mark.parametrize("block_sets", [1024, 8])
def test_clusters_match_reference_regardless_of_block_size(spark, block_sets):
    clustered = cluster_documents(
        documents(spark, TEXTS), BIGRAM_SIMILARITY, block_sets
    )
    assert [
        row.component_id for row in sorted(clustered.collect())
    ] == reference_components(len(TEXTS), EXPECTED_PAIRS)


@pytest.mark.parametrize("percent", [80, 50])
def test_finds_all_similar_pairs_of_distinct_sets(spark, percent):
    similarity = Similarity(2, percent)
    edges = reference_similar_pairs(TEXTS, similarity)
    canonical_ids = reference_components(
        len(TEXTS), [pair for pair, score in edges.items() if score == 1]
    )
    expected = {
        (a, b): score
        for (a, b), score in edges.items()
        if canonical_ids[a] == a and canonical_ids[b] in (a, b)
    }
    pairs = find_similar_documents(
        documents(spark, TEXTS), similarity, block_sets=24
    ).collect()
    assert sorted(pairs) == sorted((*pair, score) for pair, score in expected.items())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=2),
    st.integers(1, 5),
    st.integers(20, 100),
)
def test_similar_sets_with_distinctive_shingles_share_at_least_one(
    sets, sample_size, percent
):
    arrays = [np.array(sorted(shingle_set), np.uint64) for shingle_set in sets]
    shingles, bounds = find_distinctive_shingles(arrays, arrays[:sample_size], percent)
    for (a, distinctive_a), (b, distinctive_b) in combinations(
        zip(sets, map(set, np.split(shingles, bounds[1:-1]))), 2
    ):
        if distinctive_a and distinctive_b and 100 * len(a & b) >= percent * len(a | b):
            assert distinctive_a & distinctive_b


def test_local_join_compares_only_candidate_pairs_of_templated_pages(monkeypatch):
    texts = make_templated_pages(1000)
    sets = np.fromiter(
        build_shingle_sets(pa.array([*texts, texts[7] + " more"]), 2), object
    )
    comparisons, original = [], voronoi.linked_pairs
    monkeypatch.setattr(
        voronoi,
        "linked_pairs",
        lambda a, b, s: comparisons.append(len(a) * len(b)) or original(a, b, s),
    )
    ((_, roots, _),) = voronoi.find_similar_pairs(
        sets, np.ones(len(sets), bool), BIGRAM_SIMILARITY, spanning=True
    )
    assert roots.tolist() == [*range(1000), 7]
    assert sum(comparisons) <= 2 * len(sets)


@pytest.mark.parametrize("spanning", [True, False])
def test_finds_similar_templated_pages_without_comparing_all_pairs(
    spark, monkeypatch, spanning
):
    rng, texts = random.Random(2), make_templated_pages(700, values=3000)
    texts += [edited(rng, text, rng.randrange(1, 7)) for text in texts[:30]]
    # The unfilled template has few distinctive shingles and matches pages with only their first fields populated.
    for cutoff in (0, 10, 20, 30, 60):
        texts.append(
            " ".join(
                word
                for n, word in enumerate(texts[cutoff].split())
                if n < cutoff or word.startswith("w")
            )
        )
    edges = reference_similar_pairs(texts, BIGRAM_SIMILARITY)
    pair_counts = []
    original_join = regions._join_in_tasks

    def count_pairs_and_join(members, *args):
        by_region = members.groupBy("region").agg(
            F.expr("count_if(home) * count(*) as pairs")
        )
        pair_counts.append(by_region.groupBy().sum("pairs").first()[0])
        return original_join(members, *args)

    monkeypatch.setattr(regions, "_join_in_tasks", count_pairs_and_join)
    if spanning:
        clustered = sorted(
            cluster_documents(
                documents(spark, texts), BIGRAM_SIMILARITY, block_sets=64
            ).collect()
        )
        assert [row.component_id for row in clustered] == reference_components(
            len(texts), edges
        )
    else:
        actual = find_similar_documents(
            documents(spark, texts), BIGRAM_SIMILARITY, block_sets=64
        ).collect()
        assert sorted(actual) == sorted((*pair, score) for pair, score in edges.items())
    assert len(edges) >= 25 and pair_counts[0] < len(texts) ** 2 / 10


def test_similarity_threshold_is_exact(spark):
    words = [f"w{n}" for n in range(100)]
    texts = [" ".join(words), " ".join(words[:85]), " ".join(words[16:])]
    assert find_similar_documents(
        documents(spark, texts), Similarity(1, 85)
    ).collect() == [(0, 1, 0.85)]


def test_drop_near_duplicates_keeps_one_unchanged_document_per_cluster(spark):
    text = generate_prose(random.Random(1), 200)
    expected = [
        (-3, text, "own"),
        (None, text, "own"),
        (5, None, "own"),
        (6, "", "own"),
    ]
    duplicates = [
        (-3, text, "own"),
        (1, text.upper(), "own"),
        (2, text + " and more", "own"),
    ]
    docs = make_dataframe(
        spark, expected + duplicates, "doc_id long, text string, component_id string"
    )
    assert sorted(map(tuple, drop_near_duplicates(docs).collect()), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize("values", [(0, 80), (5, 0), (5, 101)])
def test_rejects_invalid_similarity_settings(values):
    with pytest.raises(ValueError):
        Similarity(*values)
