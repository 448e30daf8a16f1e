"""Streaming comment labelling, daily sentiment aggregation and model output matching."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.times import utc_date
from threadmill.models.labeller import Labeller
from threadmill.operators.matching import SCORING_DEADLINE, match_earliest_outputs
from threadmill.operators.scaling import ensure_parallelism
from threadmill.operators.versions import with_lone_no
from threadmill.sources.folders import exists, materialize
from threadmill.sources.tables import KeyedTable, Table
from threadmill.streaming.runner import (
    StreamJob,
    drain_batch,
    prepared,
    start,
    start_appending,
    upsert_updates,
)
from threadmill.streaming.state import track_max_changes, with_history

_COMMENT_KEY = ["comment_id", "lone_no"]
_RATINGS_SCHEMA = (
    "comment_id string, lone_no bigint, "
    "rating struct<record_no: bigint, published_on: date, sentiment: string, likes: bigint>"
)
_DAILY_SENTIMENT_SCHEMA = "published_on date, sentiment string, n bigint, likes bigint"
_MATCHES_SCHEMA = (
    "record_no bigint, comment_id string, output_id bigint, scored_at timestamp, "
    "overdue boolean, batch_no bigint"
)


def label_incoming_comments(
    comments: DataFrame, labeller: Labeller, output: str, every: str | None = None
) -> StreamJob:
    """Label each incoming record that has comment text and append it to ``results`` exactly once.

    Labels are computed as a projection and written through Spark's file sink, so the cost of a batch does not grow
    with the number of earlier batches. Models that require a weight table join cannot run in the streaming plan.
    In that case each batch is labelled separately and written to its own directory, and an output initialized
    with this layout continues to use it.
    """
    spark = comments.sparkSession
    label_fields = ", ".join(f"{task} string" for task in labeller.models)
    schema = f"record_no bigint, comment_id string, video_id string, comment string, {label_fields}"
    table = Table(spark, f"{output}/results", schema)
    records_df = comments.select("record_no", "comment_id", "video_id", "comment")

    if labeller.is_projection and not table.writes():
        # A batch may be one large file or thousands of small ones, so repartition to balance it across all cores.
        labelled_df = labeller.label(
            records_df.repartition(spark.sparkContext.defaultParallelism)
        )
        return StreamJob(
            start_appending(labelled_df, output, table.root, every),
            lambda: table.load([table.root]),
        )
    if exists(spark, f"{table.root}/_spark_metadata"):
        raise ValueError(
            f"{output} was begun with models that need no join; choose a new output folder"
        )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        table.append(labeller.label(ensure_parallelism(batch_df)), batch_no)

    return StreamJob(start(records_df, output, write_batch, every), table.read)


def _rate_records(records: DataFrame, rater: Labeller) -> DataFrame:
    """Build each record's ``rating``. A missing text or date nulls ``published_on``, excluding it from the totals."""
    texts_df = with_lone_no(records, "record_no").select(
        *_COMMENT_KEY,
        "record_no",
        F.when(F.isnotnull("comment"), utc_date("published_at")).alias("published_on"),
        F.expr("zeroifnull(like_count) as likes"),
        F.expr("coalesce(comment, '') as comment"),
    )
    return rater.label(texts_df).selectExpr(
        *_COMMENT_KEY, "struct(record_no, published_on, sentiment, likes) as rating"
    )


def _compute_daily_deltas(changes_df: DataFrame) -> DataFrame:
    """Return deltas to the daily totals that add current ratings (``now``) and retract previous ones (``before``)."""
    return (
        changes_df.selectExpr(
            "inline(array((now as change, 1L as n), (before as change, -1L as n)))"
        )
        .filter("change.published_on is not null")
        .selectExpr(
            "change.published_on", "change.sentiment", "n", "n * change.likes as likes"
        )
    )


def aggregate_daily_sentiment(
    comments: DataFrame, labeller: Labeller, output: str, every: str | None = None
) -> StreamJob:
    """Maintain the ``days`` table: comment and like counts by publication date and sentiment.

    Only the latest record of each comment counts. The state store tracks each comment's contribution, so a newer
    record retracts the previous one's contribution without rating its text again.
    """
    table = Table(comments.sparkSession, f"{output}/days", _DAILY_SENTIMENT_SCHEMA)
    rater = replace(labeller, models={"sentiment": labeller.models["sentiment"]})

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        if table.has(batch_no):
            drain_batch(batch_df)
            return
        totals_df = (
            _compute_daily_deltas(batch_df)
            .union(table.read(before=batch_no))
            .groupBy("published_on", "sentiment")
            .agg(F.sum("n").alias("n"), F.sum("likes").alias("likes"))
        )
        table.replace(totals_df.filter("n > 0"), batch_no)

    records_df = comments.select(
        "record_no", "comment_id", "comment", "published_at", "like_count"
    )
    ratings_df, staging_query = prepared(
        records_df,
        partial(_rate_records, rater=rater),
        _RATINGS_SCHEMA,
        rater.is_projection,
        output,
        every,
    )
    changes_df = track_max_changes(ratings_df, _COMMENT_KEY, "rating")
    return StreamJob(
        start(changes_df, output, write_batch, every, "update"),
        table.read,
        staging_query,
    )


def _bucket_events(
    comments: DataFrame, outputs: DataFrame, deadline: timedelta
) -> DataFrame:
    """Assign time buckets (``period``) so that each output shares a bucket with every record it can match.

    A record without a comment id cannot match any output and gets its own bucket.
    """
    bucket_micros = max(1, deadline // timedelta(microseconds=1))
    record_events_df = comments.filter("comment is not null").selectExpr(
        "comment_id",
        f"nvl2(comment_id, unix_micros(collected_at) div {bucket_micros}, record_no) as period",
        "record_no",
        "collected_at",
    )
    bucket_expr = f"unix_micros(scored_at) div {bucket_micros}"
    output_events_df = outputs.filter("comment_id is not null").selectExpr(
        "comment_id",
        f"explode(array({bucket_expr} - 1, {bucket_expr})) as period",
        "output_id",
        "scored_at",
    )
    return record_events_df.unionByName(output_events_df, allowMissingColumns=True)


def match_model_outputs(
    comments: DataFrame,
    outputs: DataFrame,
    output: str,
    deadline: timedelta = SCORING_DEADLINE,
    every: str | None = None,
) -> StreamJob:
    """Maintain the ``matches`` table: the earliest model output within ``deadline`` for each record with text.

    Either side may arrive first or arbitrarily late. The state store holds ids and timestamps keyed by comment and
    by a time bucket as wide as the deadline. Each batch recomputes matches only for records in the affected buckets.
    """
    table = KeyedTable(
        comments.sparkSession,
        f"{output}/matches",
        _MATCHES_SCHEMA,
        ["record_no"],
        ["batch_no"],
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        events_df = materialize(batch_df)
        records_df = (
            events_df.dropna(subset="record_no")
            .select("record_no", "comment_id", "collected_at")
            .distinct()
        )
        upsert_updates(
            table,
            match_earliest_outputs(
                records_df, events_df.dropna(subset="output_id"), deadline
            ),
            batch_no,
        )

    history_df = with_history(
        _bucket_events(comments, outputs, deadline), ["comment_id", "period"]
    )
    return StreamJob(
        start(history_df, output, write_batch, every),
        lambda: table.read().drop("batch_no"),
    )
