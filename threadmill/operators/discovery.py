"""Discover video ids from search topics and their result pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.limits import require_positive
from threadmill.operators.pages import (
    CHAIN_POSITION_SQL,
    SEARCH,
    follow_chain,
    parse_search_pages,
)
from threadmill.operators.scaling import top_n_per_key, join_lookup
from threadmill.schemas import VIDEOS_PER_TOPIC


def distinct_topics(topics: DataFrame, category: str | None = None) -> DataFrame:
    """Return the distinct topics, optionally filtered by category."""
    if category is not None:
        topics = topics.filter(F.col("category") == category)
    return topics.select("topic").distinct()


def build_topic_catalog(topics: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per topic with its first position, entry count, categories and request count."""
    catalog = topics.groupBy("topic").agg(
        F.min("topic_pos").alias("first_pos"),
        F.count("*").alias("entries"),
        F.sort_array(F.collect_set("category")).alias("categories"),
    )
    request_counts = pages.groupBy("topic").agg(
        F.count_distinct("fetch_id").alias("requests")
    )
    return catalog.join(request_counts, "topic", "left").fillna(0, ["requests"])


def build_search_chains(pages: DataFrame) -> DataFrame:
    """Return the parsed pages in each topic's pagination chain."""
    return follow_chain(parse_search_pages(pages.drop("page_token")), SEARCH)


def deduplicate_hits(chains: DataFrame) -> DataFrame:
    """Deduplicate videos within each topic, keeping the ``page_no`` and ``item_no`` of the first occurrence."""
    return (
        chains.selectExpr("topic", "page_no", "inline(hits)")
        .groupBy("topic", "video_id")
        .agg(F.expr(f"min({CHAIN_POSITION_SQL}) as place"))
        .selectExpr(
            "topic",
            "video_id",
            "int(shiftright(place, 32)) as page_no",
            "int(place & 4294967295) as item_no",
        )
    )


def select_top_videos(chains: DataFrame, cap: int = VIDEOS_PER_TOPIC) -> DataFrame:
    """Return the first ``cap`` distinct videos of each chain, ranked from 1 in ``id_rank``."""
    require_positive(cap=cap)
    return top_n_per_key(
        deduplicate_hits(chains), ["topic"], ["page_no", "item_no"], cap, "id_rank"
    )


def topic_videos(
    topics: DataFrame, pages: DataFrame, cap: int = VIDEOS_PER_TOPIC
) -> DataFrame:
    """Return the first ``cap`` distinct videos of each listed topic. A video may belong to many topics."""
    return select_top_videos(build_search_chains(pages), cap).join(
        distinct_topics(topics), "topic", "left_semi"
    )


def compute_topic_yield(
    topics: DataFrame, videos: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Sum the collection ``outcomes`` of each topic's ``videos``; a shared video counts for every topic."""
    totals = (
        join_lookup(videos.select("topic", "video_id"), outcomes, ["video_id"], "left")
        .groupBy("topic")
        .agg(
            F.count("*").alias("videos"),
            F.count("pages").alias("fetched_videos"),
            F.sum("pages").alias("pages"),
            F.sum("examined").alias("examined"),
            F.sum("added").alias("english"),
        )
    )
    topic_totals = distinct_topics(topics).join(totals, "topic", "left").fillna(0)
    return topic_totals.withColumn("english_share", F.try_divide("english", "examined"))
