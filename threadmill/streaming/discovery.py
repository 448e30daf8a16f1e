"""Streaming video discovery from search pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.pages import parse_search_pages
from threadmill.sources.folders import materialize
from threadmill.sources.tables import KeyedTable, Table
from threadmill.streaming.runner import StreamJob, start, upsert_updates

_VIDEOS_SCHEMA = "video_id string, first_seen_at timestamp, first_topic string, topics bigint, batch_no bigint"


def track_videos(pages: DataFrame, output: str, every: str | None = None) -> StreamJob:
    """Maintain the ``videos`` table (first occurrence and topic count per video) and the ``video_ids`` list.

    An id is appended to the list in the batch where it first appears. The cost of a batch depends only on
    its own size: the state holds three small rows per video and one per (video, topic) pair.
    """
    spark = pages.sparkSession
    videos_table = KeyedTable(
        spark, f"{output}/videos", _VIDEOS_SCHEMA, ["video_id"], ["batch_no"]
    )
    video_ids_table = Table(spark, f"{output}/video_ids", "video_id string", "text")

    hits_df = parse_search_pages(pages).selectExpr(
        "topic", "fetched_at", "fetch_id", "explode(hits.video_id) as video_id"
    )
    occurrences_df = hits_df.selectExpr(
        "video_id", "struct(fetched_at, fetch_id, topic) as sighting"
    )
    new_topics_df = hits_df.select("video_id", "topic").dropDuplicates()
    # These rows form separate groups, each updated only in the batch where its video first appears.
    new_videos_df = (
        hits_df.select("video_id").dropDuplicates().withColumn("is_new", F.lit(True))
    )
    summary_df = (
        occurrences_df.unionByName(new_topics_df, allowMissingColumns=True)
        .unionByName(new_videos_df, allowMissingColumns=True)
        .groupBy("video_id", "is_new")
        .agg(
            F.expr("min(sighting).fetched_at as first_seen_at"),
            F.expr("min(sighting).topic as first_topic"),
            F.expr("count(topic) as topics"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        updates_df = materialize(batch_df)
        upsert_updates(
            videos_table, updates_df.filter("is_new is null").drop("is_new"), batch_no
        )
        video_ids_table.append(updates_df.filter("is_new").select("video_id"), batch_no)

    return StreamJob(
        start(summary_df, output, write_batch, every, "update"),
        lambda: videos_table.read().drop("batch_no"),
    )
