"""Queries for search topics and video discovery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators import discovery, overlap
from threadmill.operators.collection import pages_read, summarize_video_outcomes
from threadmill.operators.pages import SEARCH
from threadmill.operators.versions import get_current_records
from threadmill.plans import discover, extract, fetch
from threadmill.queries.sql_terms import COLLECTION_CTES, SEARCH_HIT_CTES, STORE_CTES
from threadmill.sources.dataset import Dataset
from threadmill.sources.folders import scratch_folder, materialize
from threadmill.sources.services import RecordedService


def topic_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct search phrases with their categories; those never searched have 0 requests."""
    data = Dataset(spark, data_dir)
    return discovery.build_topic_catalog(
        data.table("search_topics"), data.table("search_pages")
    )


TOPIC_CATALOG_SQL = """
SELECT topic, min(topic_pos) AS first_pos, count(*) AS entries,
       list_sort(list(DISTINCT category)) AS categories,
       (SELECT count(DISTINCT fetch_id) FROM search_pages p WHERE p.topic = t.topic) AS requests
FROM search_topics t GROUP BY topic"""


def search_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages requested for each topic until it yields 100 distinct videos or pagination ends."""
    data = Dataset(spark, data_dir)
    service = RecordedService(SEARCH, data.table("search_pages"))
    cursors = fetch.initial_cursors(data.table("search_topics"), SEARCH)
    progress = fetch.fetch_until(
        cursors, service, fetch.DistinctVideosGoal(), scratch_folder(spark)
    ).progress
    return progress.selectExpr(
        "topic",
        "page_no",
        "fetch_id",
        "items",
        "kept as ids_so_far",
        "next_token",
        "reason",
    )


SEARCH_SOURCE_SQL = f"""WITH {SEARCH_HIT_CTES}
SELECT request_key AS topic, page_no, fetch_id, len(items)::INT AS items,
       (SELECT count(*)
        FROM topic_videos v WHERE v.topic = c.request_key AND v.page_no <= c.page_no)::INT AS ids_so_far,
       next_token, reason
FROM chain c
WHERE source = 'search' AND request_key IN (SELECT topic FROM search_topics)
  AND (SELECT count(*) FROM topic_videos v WHERE v.topic = c.request_key AND v.page_no < c.page_no) < 100"""


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successfully fetched search pages into one row per video hit."""
    return extract.extract_hits(
        Dataset(spark, data_dir).texts("search_pages"), scratch_folder(spark)
    )


SEARCH_HITS_SQL = f"WITH {SEARCH_HIT_CTES} SELECT fetch_id, item_no, topic, page_no, video_id FROM hits"


def first_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each searched topic's videos, keeping the first occurrence and applying no cap."""
    chains = discovery.build_search_chains(
        Dataset(spark, data_dir).texts("search_pages")
    )
    return discovery.deduplicate_hits(chains)


FIRST_SEEN_IDS_SQL = f"WITH {SEARCH_HIT_CTES} SELECT * FROM first_hits"


def topic_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's first 100 distinct videos in discovery order."""
    data = Dataset(spark, data_dir)
    return discovery.topic_videos(
        data.table("search_topics"), data.texts("search_pages")
    )


TOPIC_VIDEO_IDS_SQL = f"WITH {SEARCH_HIT_CTES} SELECT * FROM topic_videos"


def discover_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage one for the News topics and return the distinct video ids it writes."""
    data = Dataset(spark, data_dir)
    topics = data.table("search_topics")
    pages = data.texts("search_pages")
    return discover.discover_videos(topics, pages, scratch_folder(spark)).rows


DISCOVER_VIDEOS_SQL = f"""WITH {SEARCH_HIT_CTES}
SELECT DISTINCT video_id
FROM topic_videos WHERE topic IN (SELECT topic FROM search_topics WHERE category = 'News')"""


def topic_english_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pages read and English comments collected for each topic's videos."""
    data = Dataset(spark, data_dir)
    rule = data.english_rule()
    videos = materialize(topic_video_ids(spark, data_dir))
    outcomes = summarize_video_outcomes(
        pages_read(data.texts("thread_pages"), rule, videos=videos), rule.cap
    )
    return discovery.compute_topic_yield(data.table("search_topics"), videos, outcomes)


TOPIC_ENGLISH_YIELD_SQL = f"""WITH {COLLECTION_CTES}
SELECT topic, count(video_id) AS videos, count(pages) AS fetched_videos,
       coalesce(sum(pages), 0)::BIGINT AS pages,
       coalesce(sum(examined), 0)::BIGINT AS examined, coalesce(sum(added), 0)::BIGINT AS english,
       sum(added) / nullif(sum(examined), 0) AS english_share
FROM (SELECT DISTINCT topic FROM search_topics) LEFT JOIN topic_videos USING (topic)
LEFT JOIN video_totals USING (video_id) GROUP BY topic"""


def topic_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of topics that share at least 20 videos."""
    return overlap.find_overlapping_topics(topic_video_ids(spark, data_dir))


_TOPIC_EDGES_CTE = """
links AS (
    SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS shared
    FROM topic_videos a JOIN topic_videos b USING (video_id) GROUP BY ALL HAVING shared >= 20)"""

TOPIC_OVERLAP_SQL = f"""WITH {SEARCH_HIT_CTES}, {_TOPIC_EDGES_CTE},
sizes AS (SELECT topic, count(*) AS n FROM topic_videos GROUP BY topic)
SELECT links.*, a.n AS videos_a, b.n AS videos_b, shared / (a.n + b.n - shared) AS jaccard
FROM links JOIN sizes a ON a.topic = topic_a JOIN sizes b ON b.topic = topic_b WHERE topic_a < topic_b"""


def topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every topic to a connected component, linking topics that share at least 20 videos."""
    topics = discovery.distinct_topics(Dataset(spark, data_dir).table("search_topics"))
    return overlap.cluster_topics(topics, topic_video_ids(spark, data_dir))


TOPIC_CLUSTERS_SQL = f"""WITH RECURSIVE {SEARCH_HIT_CTES}, {_TOPIC_EDGES_CTE},
reachable AS (
    SELECT topic, topic AS other FROM search_topics
    UNION SELECT topic, topic_b FROM reachable JOIN links ON topic_a = other),
members AS (SELECT topic, min(other) AS first_topic FROM reachable GROUP BY topic)
SELECT * FROM members JOIN (
    SELECT first_topic, count(DISTINCT topic) AS topics, count(DISTINCT video_id) AS videos
    FROM members LEFT JOIN topic_videos USING (topic) GROUP BY first_topic) USING (first_topic)"""


def topic_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to twelve topics whose videos together cover the most stored comments."""
    records = get_current_records(
        Dataset(spark, data_dir).table("stored_comments"), "video_id"
    )
    comment_counts = records.groupBy("video_id").agg(F.count("*").alias("worth"))
    return overlap.greedy_cover(topic_video_ids(spark, data_dir), comment_counts)


TOPIC_COVER_SQL = f"""WITH RECURSIVE {SEARCH_HIT_CTES}, {STORE_CTES},
offers AS MATERIALIZED (
    SELECT topic, video_id, count(*) AS worth FROM topic_videos JOIN records USING (video_id) GROUP BY ALL),
picks AS (
    SELECT 0 AS pick_no, '' AS topic, 0::BIGINT AS gain, 0::BIGINT AS covered, []::VARCHAR[] AS videos
    UNION ALL (
        SELECT p.pick_no + 1, o.topic, sum(worth)::BIGINT AS added, (p.covered + sum(worth))::BIGINT,
               p.videos || list(video_id)
        FROM picks p JOIN offers o ON NOT list_contains(p.videos, o.video_id) WHERE p.pick_no < 12
        GROUP BY p.pick_no, p.covered, p.videos, o.topic ORDER BY added DESC, o.topic LIMIT 1))
SELECT pick_no, topic, gain, covered FROM picks WHERE pick_no > 0"""
