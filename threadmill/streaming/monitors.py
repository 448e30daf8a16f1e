"""Streaming metrics for the fetchers.

Requests are deduplicated no matter how late a duplicate arrives, so the state holds one key per request. Pages are
reduced to a few bytes before being shuffled to the state store.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.times import utc_hour
from threadmill.models.language import LanguageDetector
from threadmill.operators.audits import union_requests
from threadmill.operators.collection import tag_page_languages
from threadmill.operators.pages import QUOTA_EXCEEDED, parse_thread_pages
from threadmill.sources.folders import materialize
from threadmill.sources.tables import KeyedTable, Table
from threadmill.streaming.runner import StreamJob, drain_batch, start, upsert_updates

_LANGUAGE_COUNTS_SCHEMA = "lang string, n bigint, total bigint, share double"
_HOURLY_HEALTH_SCHEMA = (
    "source string, hour_start timestamp, "
    "requests bigint, failed bigint, quota_errors bigint, batch_no bigint"
)


def _update_language_totals(previous_df: DataFrame, threads_df: DataFrame) -> DataFrame:
    counts_df = previous_df.select("lang", "n").union(
        threads_df.selectExpr("lang", "1L as n")
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("n").alias("n"))
    return totals_df.selectExpr(
        "*", "sum(n) over () as total", "n / sum(n) over () as share"
    )


def monitor_languages(
    pages: DataFrame, detector: LanguageDetector, output: str, every: str | None = None
) -> StreamJob:
    """Write the cumulative language distribution of threads to the ``languages`` table after each batch."""
    table = Table(pages.sparkSession, f"{output}/languages", _LANGUAGE_COUNTS_SCHEMA)
    # A detector that requires a join cannot run in the streaming plan, so it is applied in foreachBatch instead.
    in_stream = detector.model.inline is not None
    if in_stream:
        values_df = tag_page_languages(pages, detector).selectExpr(
            "fetch_id", "threads.lang as values"
        )
    else:
        values_df = parse_thread_pages(pages, ["comment"]).selectExpr(
            "fetch_id", "threads.comment as values"
        )
    exploded_df = values_df.dropDuplicates(["fetch_id"]).select(F.explode("values"))

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        if table.has(batch_no):
            drain_batch(batch_df)
        else:
            threads_df = (
                batch_df.toDF("lang")
                if in_stream
                else detector.tag(materialize(batch_df.toDF("comment")))
            )
            table.replace(
                _update_language_totals(table.read(before=batch_no), threads_df),
                batch_no,
            )

    return StreamJob(start(exploded_df, output, write_batch, every), table.read)


def monitor_fetch_health(
    search_pages: DataFrame,
    thread_pages: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamJob:
    """Maintain the ``hours`` table: request, failure and quota error counts per source and UTC hour."""
    table = KeyedTable(
        search_pages.sparkSession,
        f"{output}/hours",
        _HOURLY_HEALTH_SCHEMA,
        ["source", "hour_start"],
        ["batch_no"],
    )
    hourly_df = (
        union_requests(search_pages, thread_pages)
        .select(
            "source", "fetch_id", utc_hour("fetched_at").alias("hour_start"), "reason"
        )
        .dropDuplicates(["source", "fetch_id"])
        .groupBy("source", "hour_start")
        .agg(
            F.count("*").alias("requests"),
            F.count("reason").alias("failed"),
            F.count_if(F.col("reason") == QUOTA_EXCEEDED).alias("quota_errors"),
        )
    )

    def read_result() -> DataFrame:
        return table.read().selectExpr(
            "* except (batch_no)", "failed / requests as failed_share"
        )

    return StreamJob(
        start(hourly_df, output, partial(upsert_updates, table), every, "update"),
        read_result,
    )
