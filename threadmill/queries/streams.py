"""Streaming queries that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.queries.sql_terms import (
    COLLECTION_CTES,
    DETAIL_COLUMNS,
    SEARCH_HIT_CTES,
    LABEL_COLUMNS,
    PAGE_CTES,
    STORE_CTES,
    TAGGED_THREAD_CTES,
    build_model_label_ctes,
)
from threadmill.sources.dataset import Dataset
from threadmill.sources.folders import scratch_folder
from threadmill.streaming.collection import collect_capped, upsert_threads
from threadmill.streaming.discovery import track_videos
from threadmill.streaming.labelling import (
    label_incoming_comments,
    match_model_outputs,
    aggregate_daily_sentiment,
)
from threadmill.streaming.monitors import monitor_fetch_health, monitor_languages


def label_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all four labels to each record, saving the results per micro-batch."""
    dataset = Dataset(spark, data_dir)
    return label_incoming_comments(
        dataset.stream("stored_comments"), dataset.labeller(), scratch_folder(spark)
    ).result()


LABEL_STREAM_SQL = f"""WITH {build_model_label_ctes("stored_comments")}
SELECT record_no, comment_id, video_id, text AS comment, {LABEL_COLUMNS}
FROM stored_comments JOIN model_labels USING (comment)"""


def language_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running language distribution of all fetched threads."""
    dataset = Dataset(spark, data_dir)
    return monitor_languages(
        dataset.stream("thread_pages"), dataset.detector(), scratch_folder(spark)
    ).result()


LANGUAGE_MONITOR_SQL = f"""WITH {TAGGED_THREAD_CTES}
SELECT lang, count(*) AS n, sum(n) OVER ()::BIGINT AS total, n / total AS share FROM tagged GROUP BY lang"""


def stream_video_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discovered video with its first-seen time, first topic and distinct topic count."""
    return track_videos(
        Dataset(spark, data_dir).stream("search_pages"), scratch_folder(spark)
    ).result()


STREAM_VIDEO_DISCOVERY_SQL = f"""WITH {SEARCH_HIT_CTES}
SELECT video_id, min(fetched_at) AS first_seen_at, first(topic ORDER BY fetched_at, fetch_id) AS first_topic,
       count(DISTINCT topic) AS topics
FROM hits GROUP BY video_id"""


def stream_thread_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert English comments and return the latest version of each."""
    dataset = Dataset(spark, data_dir)
    return upsert_threads(
        dataset.stream("thread_pages"), dataset.detector(), scratch_folder(spark)
    ).result()


STREAM_THREAD_UPSERT_SQL = f"""WITH {TAGGED_THREAD_CTES}
SELECT comment_id, video_id, {DETAIL_COLUMNS}, fetched_at FROM tagged WHERE lang = 'en' AND comment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY comment_id
                           ORDER BY fetched_at DESC, fetch_id DESC, item_no DESC) = 1"""


def stream_capped_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1000 English comments per video, regardless of page arrival order."""
    dataset = Dataset(spark, data_dir)
    return collect_capped(
        dataset.stream("thread_pages"), dataset.english_rule(), scratch_folder(spark)
    ).result()


STREAM_CAPPED_COLLECTION_SQL = f"""WITH {COLLECTION_CTES}
SELECT video_id, pos, page_no, item_no, comment_id, comment FROM kept"""


def stream_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sentiment totals, updating them for late-arriving and re-collected comments."""
    dataset = Dataset(spark, data_dir)
    labeller = dataset.labeller(["sentiment"])
    return aggregate_daily_sentiment(
        dataset.stream("stored_comments"), labeller, scratch_folder(spark)
    ).result()


STREAM_SENTIMENT_WINDOWS_SQL = f"""WITH {STORE_CTES}, {build_model_label_ctes("records")}
SELECT make_timestamp(epoch_us(published_at))::DATE AS published_on, sentiment, count(*) AS n,
       coalesce(sum(like_count), 0)::BIGINT AS likes
FROM records JOIN model_labels USING (comment) WHERE published_at IS NOT NULL GROUP BY ALL"""


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, failures and quota errors per source and hour."""
    dataset = Dataset(spark, data_dir)
    search_pages = dataset.stream("search_pages")
    thread_pages = dataset.stream("thread_pages")
    return monitor_fetch_health(
        search_pages, thread_pages, scratch_folder(spark)
    ).result()


STREAM_FETCH_HEALTH_SQL = f"""WITH {PAGE_CTES}
SELECT source, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS requests,
       count(reason) AS failed, count(*) FILTER (reason = 'quotaExceeded') AS quota_errors,
       count(reason) / count(*) AS failed_share
FROM requests GROUP BY ALL"""


def stream_scoring_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each record to its earliest external model output within one day, or flag it as overdue."""
    dataset = Dataset(spark, data_dir)
    comments = dataset.stream("stored_comments")
    model_outputs = dataset.stream("model_outputs")
    return match_model_outputs(comments, model_outputs, scratch_folder(spark)).result()


STREAM_SCORING_DELAY_SQL = """
SELECT record_no, c.comment_id, output_id, scored_at, output_id IS NULL AS overdue
FROM stored_comments c LEFT JOIN model_outputs o
  ON o.comment_id = c.comment_id AND epoch_us(scored_at) - epoch_us(collected_at) BETWEEN 0 AND 86400000000
WHERE comment IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY scored_at, output_id) = 1"""
