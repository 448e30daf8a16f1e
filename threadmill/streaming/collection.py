"""Streaming comment collection from thread pages that may be duplicated or out of order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.models.labeller import Labeller
from threadmill.models.language import LanguageDetector
from threadmill.operators.collection import (
    CollectionRule,
    sifted_pages,
    tag_page_languages,
)
from threadmill.operators.pages import FETCH_ORDER, THREAD_FIELDS
from threadmill.operators.scaling import ensure_parallelism
from threadmill.operators.versions import latest_per_key
from threadmill.schemas import COMMENT_SCHEMA, COMMENT_COLUMNS, ENGLISH
from threadmill.session import run_concurrently
from threadmill.sources.folders import materialize
from threadmill.sources.tables import KeyedTable, Table
from threadmill.streaming.runner import StreamJob, prepared, start, upsert_updates
from threadmill.streaming.state import MAX_PAGES, take_first_chain_items

_VERSION_ORDER = (*FETCH_ORDER, "item_no")
_COMMENTS_SCHEMA = (
    f"{COMMENT_SCHEMA}, fetched_at timestamp, fetch_id bigint, item_no int"
)

_PAGE_KEY = ["video_id", "page_no"]
_THREAD_SCHEMA = "page_no int, item_no int, comment_id string, comment string"
_PAGE_SCHEMA = "video_id string, page_no int, version array<bigint>, leads_on boolean"


def _get_latest_threads(df: DataFrame, language: str) -> DataFrame:
    filtered_df = df.filter(F.isnotnull("comment_id") & (F.col("lang") == language))
    return latest_per_key(
        filtered_df.select(*COMMENT_COLUMNS, *_VERSION_ORDER),
        ["comment_id"],
        _VERSION_ORDER,
    )


def _get_quarantine_rows(df: DataFrame) -> DataFrame:
    invalid_df = df.filter(
        "reason is not null or (item_no is not null and comment_id is null)"
    )
    cause_expr = "coalesce(reason, 'no_comment_id') as cause"
    return invalid_df.selectExpr(
        "fetch_id", "video_id", "page_no", "item_no", "comment", cause_expr
    ).distinct()


def upsert_threads(
    pages: DataFrame,
    detector: LanguageDetector,
    output: str,
    language: str = ENGLISH,
    every: str | None = None,
) -> StreamJob:
    """Upsert the most recently fetched version of each comment in ``language`` into the ``comments`` table.

    Failed pages and threads without an id are appended to ``quarantine``.
    """
    spark = pages.sparkSession
    comments_table = KeyedTable(
        spark, f"{output}/comments", _COMMENTS_SCHEMA, ["comment_id"], _VERSION_ORDER
    )
    quarantine_table = Table(spark, f"{output}/quarantine")

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        tagged_df = tag_page_languages(
            ensure_parallelism(batch_df), detector, THREAD_FIELDS
        )
        threads_df = materialize(
            tagged_df.selectExpr(
                *_PAGE_KEY, *FETCH_ORDER, "reason", "inline_outer(threads)"
            )
        )
        run_concurrently(
            spark,
            lambda: comments_table.upsert(
                _get_latest_threads(threads_df, language), batch_no
            ),
            lambda: quarantine_table.append(_get_quarantine_rows(threads_df), batch_no),
        )

    return StreamJob(
        start(pages, output, write_batch, every),
        lambda: comments_table.read().drop("fetch_id", "item_no"),
    )


def _filter_threads_by_language(pages: DataFrame, rule: CollectionRule) -> DataFrame:
    """Return each page with its threads in the target language as ``items``."""
    to_item_expr = (
        "thread -> struct(page_no, thread.item_no, thread.comment_id, thread.comment)"
    )
    return sifted_pages(pages, rule, ["comment_id", "comment"]).selectExpr(
        *_PAGE_KEY,
        "array(unix_micros(fetched_at), fetch_id) as version",
        "next_token is not null as leads_on",
        f"cast(transform(kept, {to_item_expr}) as array<struct<{_THREAD_SCHEMA}>>) as items",
    )


def _label_latest_pages(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """Return the latest version of each page, with its ``items`` labelled and their emoji converted to names."""
    latest_df = materialize(latest_per_key(pages, _PAGE_KEY, ["version"]))
    page_columns = latest_df.drop("items").columns
    items_df = ensure_parallelism(latest_df).select(
        F.struct(*page_columns).alias("page"), F.inline("items")
    )
    labelled_df = labeller.label(items_df)
    sorted_items = F.sort_array(
        F.collect_list(F.struct(*labelled_df.drop("page").columns))
    ).alias("items")
    non_empty_df = (
        labelled_df.groupBy("page").agg(sorted_items).select("page.*", "items")
    )
    return non_empty_df.unionByName(
        latest_df.filter("size(items) = 0").select(*page_columns),
        allowMissingColumns=True,
    )


def collect_capped(
    pages: DataFrame,
    rule: CollectionRule,
    output: str,
    every: str | None = None,
    labeller: Labeller | None = None,
    max_pages: int = MAX_PAGES,
) -> StreamJob:
    """Maintain the ``kept`` table: each video's first comments under ``rule``, across all pages received so far.

    A late or refetched page can truncate or extend a pagination chain, so the matching threads from the latest
    response for every page stay in the state store. Each batch atomically publishes the selected comments of the
    affected videos. With a ``labeller``, threads are labelled when their page arrives and are not relabelled when
    their position changes. The query fails if a video is still below its cap after ``max_pages`` consecutive pages.
    """
    label_fields = (
        "".join(f", {task} string" for task in labeller.models) if labeller else ""
    )
    items_field = f"items array<struct<{_THREAD_SCHEMA}{label_fields}>>"
    schema = f"video_id string, {items_field}, batch_no bigint"
    table = KeyedTable(
        pages.sparkSession, f"{output}/kept", schema, ["video_id"], ["batch_no"]
    )

    def prepare_pages(raw_df: DataFrame) -> DataFrame:
        filtered_df = _filter_threads_by_language(raw_df, rule)
        return _label_latest_pages(filtered_df, labeller) if labeller else filtered_df

    def read_result() -> DataFrame:
        threads_df = table.read().selectExpr(
            "video_id", "posexplode(items) as (pos, thread)"
        )
        return threads_df.selectExpr("video_id", "bigint(pos) as pos", "thread.*")

    in_stream = labeller is None and rule.detector.model.inline is not None
    prepared_df, staging_query = prepared(
        pages, prepare_pages, f"{_PAGE_SCHEMA}, {items_field}", in_stream, output, every
    )
    capped_df = take_first_chain_items(prepared_df, "video_id", rule.cap, max_pages)
    return StreamJob(
        start(capped_df, output, partial(upsert_updates, table), every, "update"),
        read_result,
        staging_query,
    )
