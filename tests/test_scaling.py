"""Test skew-resistant operators against brute-force results, and check performance-critical query plans."""

import random
import re
from contextlib import contextmanager
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_page_chain, collect_sorted, threads
from tests.comparison import QUERIES
from threadmill.operators import scaling
from threadmill.operators.collection import (
    truncate_at_cap,
    explode_kept_threads,
    pages_read,
    sifted_pages,
)
from threadmill.operators.matching import match_earliest_outputs
from threadmill.sources.dataset import Dataset


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def temporary_spark_conf(spark, settings):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@pytest.mark.parametrize("block_size", [1, 7, 10_000])
def test_prefix_sums_are_independent_of_block_size(make, block_size):
    rng = random.Random(1)
    rows = [
        (key, position, rng.choice([None, 0, 1, 5]))
        for key in "ab"
        for position in rng.sample(range(-20, 200), 80)
    ]
    df = make.columns(**dict(zip(("key", "place", "value"), map(list, zip(*rows)))))
    sums_df = scaling.add_prefix_sums(
        df, ["key"], "place", {"before": F.col("value")}, block_size
    )
    expected = [
        (k, p, sum(v or 0 for key, position, v in rows if key == k and position < p))
        for k, p, _ in rows
    ]
    assert collect_sorted(sums_df, "key", "place", "before") == sorted(expected)


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_key_is_exact_below_and_above_window_group_limit_threshold(
    spark, count
):
    df = spark.range(0, 8000, numPartitions=2).selectExpr("id < 2 as key", "id")
    top_df = scaling.top_n_per_key(df, ["key"], [F.desc("id")], count, "rank")
    assert collect_sorted(top_df, "key", "rank", "id") == [
        *((False, n + 1, 7999 - n) for n in range(count)),
        (True, 1, 1),
        (True, 2, 0),
    ]


def test_join_lookup_splits_skewed_partition_when_joined_to_aggregate(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "if(id < 57000, 0, id) as key", "xxhash64(id) as load"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_spark_conf(spark, skew_join_conf):
        joined_df = scaling.join_lookup(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
        )
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.max("load"), F.sum("count"))
        )


@pytest.mark.parametrize("limit", [0, scaling.MAX_BROADCAST_BYTES])
def test_keys_are_broadcast_only_when_measured_size_is_within_limit(
    spark, make, monkeypatch, limit
):
    monkeypatch.setattr(scaling, "MAX_BROADCAST_BYTES", limit)
    source_df = make.columns(key=["a", "b", "b", "c"], wide=[1, 2, 3, 4])
    keys_df = make.columns(key=["b", "b", "z"])
    with temporary_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        reduced_df = scaling.reduce_for_keys(
            source_df, keys_df, lambda df: df.selectExpr("key", "-wide as narrow")
        )
        assert ("Broadcast" in get_final_plan(reduced_df)) == bool(limit)
    assert collect_sorted(reduced_df) == [("b", -3), ("b", -2)]


def test_match_earliest_outputs_agrees_with_brute_force(make):
    rng = random.Random(2)
    records = [
        {
            "record_no": n,
            "comment_id": rng.choice([None, *"aaabc"]),
            "collected_at": at(rng.randrange(400) / 4),
        }
        for n in range(200)
    ]
    outputs = [
        {
            "output_id": -n,
            "comment_id": rng.choice("aabd"),
            "scored_at": at(rng.randrange(100)),
        }
        for n in range(60)
    ]
    deadline = timedelta(minutes=3)

    def find_expected_match(record):
        candidates = [
            (output["scored_at"], output["output_id"])
            for output in outputs
            if output["comment_id"] == record["comment_id"]
            and timedelta() <= output["scored_at"] - record["collected_at"] <= deadline
        ]
        return (
            record["record_no"],
            min(candidates)[1] if candidates else None,
            not candidates,
        )

    matched_df = match_earliest_outputs(
        make.table("stored_comments", records),
        make.table("model_outputs", outputs * 2),
        deadline,
    )
    assert collect_sorted(matched_df, "record_no", "output_id", "overdue") == list(
        map(find_expected_match, records)
    )


@pytest.mark.parametrize(
    "name", ["normalize_emoji", "sentiment", "zero_shot_theme", "theme_pair_scores"]
)
def test_labelling_runs_in_jvm_without_hash_shuffle(spark, awkward_dir, name):
    plan = get_final_plan(QUERIES[name](spark, str(awkward_dir)))
    assert not re.search("Python|hashpartitioning|Join", plan)
    assert "ReadSchema: struct<record_no:bigint,comment:string>" in plan
    assert plan.count(r"\p{L}+") <= 1


@pytest.mark.parametrize(
    ("name", "parses"),
    [
        ("topic_video_ids", 1),
        ("category_theme_mix", 1),
        ("fetch_errors", 1),
        ("page_chain_audit", 2),
    ],
)
def test_each_page_table_is_parsed_once(spark, awkward_dir, name, parses):
    plan = get_final_plan(QUERIES[name](spark, str(awkward_dir)))
    assert plan.count('{"parts":[') == parses
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_capped_collection_parses_and_detects_language_once_in_jvm(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    plan = get_final_plan(
        truncate_at_cap(
            sifted_pages(
                dataset.table("thread_pages"), dataset.english_rule(), ["comment"]
            ),
            9,
        )
    )
    assert plan.count('{"parts":[') == plan.count(r"\p{L}+") == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_later_pages_are_read_only_for_videos_below_cap(spark, make, tmp_path):
    english_pages = make_page_chain("popular", *[threads("en")] * 30)
    mostly_german_pages = make_page_chain(
        "foreign", *[threads("de")] * 25, threads("en en en"), threads("en")
    )
    make.file(
        tmp_path / "thread_pages.parquet",
        "thread_pages",
        english_pages + mostly_german_pages,
    )
    fail_on_read_sql = (
        "if(video_id = 'popular' and page_no >= 10, raise_error('read in vain'), body)"
    )
    pages = (
        Dataset(spark, tmp_path)
        .table("thread_pages")
        .withColumn("body", F.expr(fail_on_read_sql))
    )
    assert collect_sorted(
        explode_kept_threads(pages_read(pages, make.rule(cap=2))),
        "video_id",
        "pos",
        "page_no",
    ) == [
        ("foreign", 0, 25),
        ("foreign", 1, 25),
        ("popular", 0, 0),
        ("popular", 1, 1),
    ]


def test_each_page_is_filtered_once_across_page_ranges(make, monkeypatch):
    processed_page_numbers = []

    def spy_sifted_pages(pages, **kwargs):
        processed_page_numbers.extend(collect_sorted(pages, "page_no"))
        return sifted_pages(pages, **kwargs)

    monkeypatch.setattr(
        "threadmill.operators.collection.sifted_pages", spy_sifted_pages
    )
    pages = make.table(
        "thread_pages",
        make_page_chain("v", threads("en"), *[threads("de")] * 12, threads("en en")),
    )
    assert collect_sorted(
        explode_kept_threads(pages_read(pages, make.rule(cap=2))), "pos", "page_no"
    ) == [(0, 0), (1, 13)]
    assert processed_page_numbers == list(range(14))
