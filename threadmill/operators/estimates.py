"""Approximate aggregations with stated error bounds, for metrics whose exact value needs a full-corpus shuffle."""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.constants import constant_table
from threadmill.functions.emoji import EmojiNames
from threadmill.functions.text import tokens
from threadmill.functions.times import utc_date
from threadmill.limits import require_positive
from threadmill.models.language import LanguageDetector
from threadmill.operators.collection import tag_page_languages
from threadmill.operators.pages import parse_search_pages, parse_thread_pages
from threadmill.operators.versions import deduplicate_by_key
from threadmill.schemas import UNKNOWN_LANGUAGE
from threadmill.sources.folders import materialize

# 2 ** 14 entries give both theta and HLL sketches a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 2000
MAX_BROADCAST_SAMPLE = 1_000_000


def _hash_distinct_values(array_column: str) -> Column:
    """Return 64-bit hashes of the distinct non-null strings in an array."""
    return F.expr(
        f"array_distinct(transform(array_compact({array_column}), value -> xxhash64(value)))"
    )


def estimate_distinct_authors(pages: DataFrame) -> DataFrame:
    """Return the exact fetched thread count and approximate distinct author count per video.

    A theta sketch depends only on its set of inputs, so duplicates and row order do not affect the estimate.
    """
    per_page = parse_thread_pages(pages, ["author_channel_id"]).select(
        "fetch_id",
        "video_id",
        F.size("threads").alias("threads"),
        _hash_distinct_values("threads.author_channel_id").alias("authors"),
    )
    return (
        deduplicate_by_key(per_page, "fetch_id")
        .filter("threads > 0")
        .selectExpr(
            "video_id", "threads", "posexplode_outer(authors) as (place, author)"
        )
        .groupBy("video_id")
        .agg(
            F.expr("sum(threads) filter (where zeroifnull(place) = 0) as threads"),
            F.expr(
                f"theta_sketch_estimate(theta_sketch_agg(author, {SKETCH_BITS})) as authors"
            ),
        )
    )


def estimate_category_reach(topics: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the exact hit count and approximate cumulative distinct video count per category and UTC day."""
    per_page = parse_search_pages(pages).select(
        "fetch_id",
        "topic",
        utc_date("fetched_at").alias("fetched_on"),
        F.expr("transform(hits, hit -> xxhash64(hit.video_id)) as videos"),
    )
    cumulative_sketch = (
        "hll_union_agg(sketch) over (partition by category order by fetched_on)"
    )
    return (
        deduplicate_by_key(per_page, "fetch_id")
        .selectExpr("topic", "fetched_on", "explode(videos) as video")
        .groupBy("topic", "fetched_on")
        .agg(
            F.count("*").alias("hits"),
            F.hll_sketch_agg("video", SKETCH_BITS).alias("sketch"),
        )
        .join(topics.select("topic", "category").distinct(), "topic")
        .groupBy("category", "fetched_on")
        .agg(F.sum("hits").alias("hits"), F.hll_union_agg("sketch").alias("sketch"))
        .selectExpr(
            "category",
            "fetched_on",
            "hits",
            f"hll_sketch_estimate({cumulative_sketch}) as videos_to_date",
        )
    )


def estimate_length_quantiles(
    pages: DataFrame, detector: LanguageDetector, emoji: EmojiNames
) -> DataFrame:
    """Return the maximum and approximate p50, p90 and p99 of model input tokens per thread, by language."""

    def count_tokens(thread: Column) -> Column:
        return F.struct(
            thread.lang.alias("lang"),
            F.size(tokens(emoji.replace(thread.comment))).alias("length"),
        )

    per_page = tag_page_languages(pages, detector).select(
        "fetch_id", F.transform("threads", count_tokens).alias("threads")
    )
    return (
        deduplicate_by_key(per_page, "fetch_id")
        .selectExpr("inline(threads)")
        .groupBy("lang")
        .agg(
            F.count("*").alias("n"),
            F.max("length").alias("max_tokens"),
            F.percentile_approx("length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
        .selectExpr(
            "lang", "n", "max_tokens", "at[0] as p50", "at[1] as p90", "at[2] as p99"
        )
    )


def find_frequent_tokens(
    texts: DataFrame, support: float = 0.0005, error: float = 0.0001
) -> DataFrame:
    """Find the tokens that make up at least ``support`` of all occurrences in the ``tokens`` column.

    Counts are underestimated by less than ``error`` times the exact ``total``, and no token with frequency
    below ``support - error`` is reported. Each task keeps a Misra-Gries summary of ``1 / error`` counters.
    Merging the summaries preserves the guarantee (Agarwal et al., 2012), so the vocabulary is never shuffled.
    """
    if not 0 < error < support:
        raise ValueError("error must lie between 0 and support")
    num_counters = math.ceil(1 / error)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = pa.table(
            {"token": pa.array([], pa.string()), "n": pa.array([], pa.int64())}
        )
        total = 0
        for batch in batches:
            occurrences = batch.column(0).flatten().cast(pa.string())
            total += len(occurrences)
            batch_counts = pa.table(
                pc.value_counts(occurrences).flatten(), schema=summary.schema
            )
            merged = pa.concat_tables([summary, batch_counts]).group_by(
                "token", use_threads=False
            )
            ranked = merged.aggregate([("n", "sum")]).sort_by([("n_sum", "descending")])
            decrement = (
                ranked["n_sum"][num_counters] if len(ranked) > num_counters else 0
            )
            summary = pa.table(
                [ranked["token"], pc.subtract(ranked["n_sum"], decrement)],
                schema=summary.schema,
            )
            summary = summary.filter(pc.greater(summary["n"], 0))
        yield from summary.to_batches()
        yield pa.record_batch([[None], [total]], schema=summary.schema)

    summaries = texts.select("tokens").mapInArrow(
        summarize_partition, "token string, n bigint"
    )
    counts = materialize(
        summaries.groupBy("token").agg(F.sum("n").alias("occurrences"))
    )
    total = counts.filter("token is null").select("occurrences").scalar()
    is_frequent = F.isnotnull("token") & (
        F.col("occurrences") >= (support - error) * F.col("total")
    )
    return counts.withColumn("total", total).filter(is_frequent)


def _sample_by_hash(
    candidates: DataFrame, population: int, size: int, seed: int
) -> DataFrame:
    """Sample the ``size`` candidates with the smallest hashes (bottom-k sampling).

    Only hashes below a threshold are sorted. The threshold is chosen to admit enough rows with high
    probability, and is doubled if it does not.
    """
    hashed = candidates.withColumn(
        "lot", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *candidates.columns), 1)
    )
    expected_rows = size + 6 * math.sqrt(size)
    while True:
        sampled = materialize(
            hashed.filter(F.col("lot") <= 2.0**63 * expected_rows / population)
        )
        if sampled.count() >= size:
            return sampled.orderBy("lot", *candidates.columns).limit(size).drop("lot")
        expected_rows *= 2


def sampled_language_shares(
    pages: DataFrame, detector: LanguageDetector, size: int = 5000, seed: int = 0
) -> DataFrame:
    """Estimate language shares from a uniform sample of threads. Only sampled texts are classified or shuffled."""
    require_positive(size=size)
    spark = pages.sparkSession
    item_numbers = parse_thread_pages(pages, []).selectExpr(
        "fetch_id", "threads.item_no as item_nos"
    )
    thread_keys = materialize(deduplicate_by_key(item_numbers, "fetch_id")).selectExpr(
        "fetch_id", "explode(item_nos) as item_no"
    )
    population = thread_keys.count()
    size = min(size, population)

    sampled_keys = (
        _sample_by_hash(thread_keys, population, size, seed)
        if size < population
        else thread_keys
    )
    items_by_fetch = sampled_keys.groupBy("fetch_id").agg(
        F.collect_list("item_no").alias("wanted")
    )
    sampled_pages = pages.join(
        F.broadcast(items_by_fetch) if size <= MAX_BROADCAST_SAMPLE else items_by_fetch,
        "fetch_id",
    )
    sample = parse_thread_pages(sampled_pages, ["comment"]).selectExpr(
        "fetch_id",
        "inline(filter(threads, thread -> array_contains(wanted, thread.item_no)))",
    )
    languages = [*detector.model.labels, UNKNOWN_LANGUAGE] if size else []
    return (
        detector.tag(sample.distinct())
        .selectExpr("lang", "1 as n")
        .union(
            constant_table(
                spark,
                [{"lang": lang, "n": 0} for lang in languages],
                "lang string, n int",
            )
        )
        .groupBy("lang")
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            "lang",
            f"{population}L as population",
            f"{size}L as sample_size",
            f"n / {size} as share",
        )
    )
