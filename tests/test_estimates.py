"""Tests for approximate aggregations against exact results."""

import random
from collections import Counter

import pytest

from tests.builders import at, hit, page, collect_sorted, thread
from tests.comparison import QUERIES, run_duckdb_query
from threadmill.operators import estimates
from threadmill.queries.sql_terms import (
    SEARCH_HIT_CTES,
    TAGGED_THREAD_CTES,
    THREAD_CTES,
    build_normalized_text_ctes,
)
from threadmill.sources.dataset import Dataset


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_dir, data_root):
    return str(awkward_dir if request.param == "awkward" else data_root / "sf0.01")


def _assert_last_column_is_close(result, sql, folder):
    expected = [
        (*row[:-1], pytest.approx(row[-1], rel=0.03))
        for row in sorted(run_duckdb_query(sql, folder))
    ]
    assert collect_sorted(result) == expected


def test_author_counts(spark, folder):
    exact_sql = f"""WITH {THREAD_CTES}
        SELECT video_id, count(*), count(DISTINCT author_channel_id) FROM threads GROUP BY ALL"""
    _assert_last_column_is_close(
        QUERIES["approx_distinct_authors"](spark, folder), exact_sql, folder
    )


def test_category_reach(spark, folder):
    exact_sql = f"""WITH {SEARCH_HIT_CTES}, daily AS (
            SELECT category, fetched_at::DATE AS day, video_id
            FROM hits JOIN (SELECT DISTINCT topic, category FROM search_topics) USING (topic))
        SELECT category, day, count(*),
               (SELECT count(DISTINCT video_id) FROM daily e WHERE e.category = d.category AND e.day <= d.day)
        FROM daily d GROUP BY category, day"""
    _assert_last_column_is_close(
        QUERIES["approx_category_reach"](spark, folder), exact_sql, folder
    )


def test_sketches_are_accurate_at_high_cardinality_and_ignore_duplicates(make):
    def make_pages(make_item, n_pages):
        return [
            page(
                "k",
                n,
                [make_item(str((100 * n + i) % 60_000)) for i in range(100)],
                fetched_at=at(0),
            )
            for n in range(n_pages)
        ]

    def make_author_thread(author_id):
        return thread("", authorChannelId={"value": author_id})

    without_duplicates, with_duplicates = (
        collect_sorted(
            estimates.estimate_distinct_authors(
                make.table("thread_pages", make_pages(make_author_thread, n))
            )
        )[0]
        for n in (600, 900)
    )
    assert without_duplicates == ("k", 60_000, pytest.approx(60_000, rel=0.03))
    assert with_duplicates == ("k", 90_000, without_duplicates[2])
    reach = estimates.estimate_category_reach(
        make.topics("k"), make.table("search_pages", make_pages(hit, 900))
    )
    assert collect_sorted(reach, "hits", "videos_to_date") == [
        (90_000, pytest.approx(60_000, rel=0.03))
    ]


def test_length_quantiles_are_within_rank_error(spark, folder):
    exact_sql = f"""WITH {TAGGED_THREAD_CTES}, {build_normalized_text_ctes("threads")}
        SELECT lang, list_sort(list(len(tokens))) FROM tagged JOIN named USING (comment) GROUP BY lang"""
    lengths_by_lang = dict(run_duckdb_query(exact_sql, folder))
    rows = QUERIES["approx_token_length_quantiles"](spark, folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (lang, len(lengths), lengths[-1]) for lang, lengths in lengths_by_lang.items()
    )
    for row in rows:
        for q, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            acceptable_lengths = [
                length
                for rank, length in enumerate(lengths_by_lang[row.lang], 1)
                if abs(rank - q * row.n) <= 0.005 * row.n + 1
            ]
            assert estimate in acceptable_lengths


def _assert_heavy_hitters(rows, counts, total, support, error):
    assert {token for token, n in counts.items() if n >= support * total} <= {
        row.token for row in rows
    }
    for row in rows:
        assert row.total == total
        assert counts[row.token] >= (support - error) * total
        assert abs(counts[row.token] - row.occurrences) <= error * total


def test_frequent_unweighted_tokens(spark, folder):
    exact_sql = f"""WITH {build_normalized_text_ctes("stored_comments")}
        SELECT token, count(*), token IN (
            SELECT token FROM model_weights JOIN model_classes USING (task, label_pos)
            WHERE task <> 'language')
        FROM (SELECT unnest(tokens) AS token FROM stored_comments JOIN named USING (comment))
        GROUP BY token"""
    counts = run_duckdb_query(exact_sql, folder)
    unweighted_counts = {token: n for token, n, has_weight in counts if not has_weight}
    rows = QUERIES["approx_unweighted_tokens"](spark, folder).collect()
    assert rows
    _assert_heavy_hitters(
        rows, unweighted_counts, sum(n for _, n, _ in counts), 0.0005, 0.0001
    )


def test_finds_frequent_tokens_when_vocabulary_exceeds_sketch_capacity(make):
    rng = random.Random(5)
    texts = [
        [str(int(rng.paretovariate(0.25))) for _ in range(rng.randrange(4))]
        for _ in range(45_000)
    ]
    counts = Counter(token for text in texts for token in text)
    rows = estimates.find_frequent_tokens(
        make.columns(tokens=texts).repartition(2), support=0.03, error=0.01
    ).collect()
    assert len(counts) > 5000 and rows
    _assert_heavy_hitters(rows, counts, counts.total(), 0.03, 0.01)


def test_sampled_language_shares_are_close_to_exact_shares(spark, folder):
    counts = dict(
        run_duckdb_query(
            f"WITH {TAGGED_THREAD_CTES} SELECT lang, count(*) FROM tagged GROUP BY lang",
            folder,
        )
    )
    languages = [
        label
        for (label,) in run_duckdb_query(
            "SELECT label FROM model_classes WHERE task = 'language'", folder
        )
    ]
    total = sum(counts.values())
    rows = collect_sorted(QUERIES["sampled_language_shares"](spark, folder))
    assert rows == [
        (
            lang,
            total,
            min(total, 5000),
            pytest.approx(counts.get(lang, 0) / total, abs=0.03),
        )
        for lang in sorted([*languages, "unknown"])
    ]
    assert sum(row[3] for row in rows) == pytest.approx(1)


def test_sample_depends_on_seed_but_not_partitioning_or_duplicates(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    pages = dataset.table("thread_pages")
    detector = dataset.detector()
    baseline, repartitioned, reseeded = (
        collect_sorted(
            estimates.sampled_language_shares(df, detector, size=300, seed=seed)
        )
        for df, seed in ((pages, 1), (pages.union(pages).repartition(5), 1), (pages, 2))
    )
    assert baseline == repartitioned != reseeded
