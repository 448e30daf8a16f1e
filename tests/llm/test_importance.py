"""Tests for importance resampling and its parallel sort against pure-Python reference implementations."""

import math
import random
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_prose,
    generate_long_text,
    reference_split_words,
)
from threadmill.llm import regular_sampling
from threadmill.llm.importance import (
    ResamplingRule,
    rank_by_importance,
    resample,
    compute_ngram_checksums,
)
from threadmill.llm.words import ALPHANUMERIC, TokenizedBatch
from threadmill.sources.folders import materialize

DOCS_SCHEMA = "doc_id long, text string"


def reference_ranks(
    rows: list[tuple], target: list[str | None], rule: ResamplingRule
) -> Counter:
    def hash_ngrams(text: str | None) -> list[int]:
        words = reference_split_words(text, ALPHANUMERIC)
        ngrams = (
            words[i : i + size]
            for size in range(1, rule.run_words + 1)
            for i in range(len(words) - size + 1)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % rule.buckets for ngram in ngrams]

    features = [hash_ngrams(text) for _, text in rows]
    source_counts, target_counts = (
        Counter(bucket for doc in corpus for bucket in doc)
        for corpus in (features, map(hash_ngrams, target))
    )
    source_total = source_counts.total() + rule.buckets
    target_total = target_counts.total() + rule.buckets
    log_ratios = {
        n: math.floor(
            1000
            * math.log(
                (target_counts[n] + 1)
                * source_total
                / ((source_counts[n] + 1) * target_total)
            )
        )
        for n in source_counts
    }

    scored = []
    for (doc_id, text), buckets in zip(rows, features):
        id_hash = int(
            sha256(
                f"{rule.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(map(log_ratios.get, buckets))
        noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append(
            (
                doc_id,
                len(reference_split_words(text, ALPHANUMERIC)),
                len(buckets),
                weight,
                weight + noise,
            )
        )
    scored.sort(
        key=lambda row: (row[1] < rule.min_words, -row[4], row[0] is None, row[0] or 0)
    )
    sample_size = rule.percent * sum(row[1] >= rule.min_words for row in scored) // 100
    return Counter(
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(scored, 1)
    )


@settings(deadline=None)
@given(st.lists(st.text("ab9é😀", min_size=1, max_size=300), max_size=12))
def test_ngram_checksums_match_crc32_of_joined_words(words):
    for offset, checksums in enumerate(
        compute_ngram_checksums(
            TokenizedBatch(pa.array([", ".join(words)]), ALPHANUMERIC), 4
        )
    ):
        ngrams = (
            " ".join(words[end - offset : end + 1]) for end in range(offset, len(words))
        )
        assert checksums[offset:].tolist() == [
            zlib.crc32(ngram.encode()) for ngram in ngrams
        ]


@pytest.mark.parametrize(
    "limit, segment_rows", [(None, 10_000), (None, 100), (701, 300), (0, 10_000)]
)
def test_ranks_match_global_sort_regardless_of_segment_size(spark, limit, segment_rows):
    rng = random.Random(1)
    values = [-(2**63), -256, -1, 0, 0, 0, 0, 1, 256, 2**63 - 1]
    rows = [(rng.choice(values), rng.randrange(-300, 300) << 8) for _ in range(2000)]
    ranked = regular_sampling.compute_exact_ranks(
        materialize(make_dataframe(spark, rows, "a long, b long", 4)),
        limit,
        segment_rows,
    )
    assert sorted(ranked.collect()) == [
        (*row, rank) for rank, row in enumerate(sorted(rows)[:limit], 1)
    ]


@pytest.mark.parametrize("value", ["id", "-id", "if(id % 3 = 0, 0, xxhash64(id))"])
def test_segments_do_not_exceed_twice_target_size(spark, value):
    df = spark.range(24_000, numPartitions=6).selectExpr(f"{value} as value", "id")
    sorted_runs = df.sortWithinPartitions("value", "id")
    splitters = regular_sampling.select_splitters(sorted_runs, 24_000, 1000)
    sizes = np.bincount(
        np.searchsorted(
            splitters, regular_sampling._pack_sort_keys(sorted_runs.toArrow())
        )
    )
    assert len(sizes) >= 24 and sizes.max() <= 2000


@pytest.mark.parametrize(
    "rule", [ResamplingRule(percent=40), ResamplingRule(2, 7, 0, 100, 5)]
)
def test_scores_and_ranks_match_reference_for_edge_case_long_and_duplicate_rows(
    spark, rule
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_long_text(),
        *(generate_prose(rng, rng.randrange(1, 60)) for _ in range(150)),
    ]
    rows = [(3 * n - 40, text) for n, text in enumerate(texts)]
    rows += [*rows[-20:], (None, texts[-1]), (None, None), (rows[-1][0], texts[-2])]
    target = [None, "", *texts[-30::3]]
    docs = make_dataframe(spark, rows, DOCS_SCHEMA, 3).selectExpr(
        "*", "1 as rank", "2 as score", "3 as version", "4 as row_no"
    )
    ranked = rank_by_importance(docs, documents(spark, target), rule, segment_rows=64)
    assert Counter(map(tuple, ranked.collect())) == reference_ranks(rows, target, rule)


def test_breaks_score_ties_by_smallest_id(spark):
    rule = ResamplingRule(min_words=1, percent=50)
    rows = [(n, "same text") for n in range(3000)]
    ranked = rank_by_importance(
        make_dataframe(spark, rows, DOCS_SCHEMA), documents(spark, []), rule
    ).collect()
    assert len({row.score for row in ranked if row.rank}) < 1400
    assert Counter(map(tuple, ranked)) == reference_ranks(rows, [], rule)


def test_resample_returns_rows_similar_to_target_unchanged(spark):
    rng = random.Random(3)
    translation_table = str.maketrans("bdklmnprst", "cfghjqvwxz")
    rows = [
        (
            n,
            generate_prose(rng, 40)
            .lower()
            .translate(translation_table if n % 10 else {}),
            "own",
        )
        for n in range(300)
    ]
    docs = make_dataframe(spark, rows * 2, f"{DOCS_SCHEMA}, row string")
    target = documents(spark, [generate_prose(rng, 20_000)])
    sampled = resample(docs, target, ResamplingRule(percent=10))
    assert sorted(map(tuple, sampled.collect())) == sorted(rows[::10] * 2)


@pytest.mark.parametrize(
    "values", [{"buckets": 0}, {"buckets": 10**9}, {"percent": 101}, {"run_words": 0}]
)
def test_rejects_invalid_resampling_settings(values):
    with pytest.raises(ValueError):
        ResamplingRule(**values)
