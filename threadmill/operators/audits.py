"""Data quality audits for recorded requests and the comment and result stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.pages import (
    FETCH_ORDER,
    SEARCH,
    THREADS,
    as_requests,
    mark_chain,
    parse_outcomes,
    parse_search_pages,
    parse_thread_pages,
)
from threadmill.operators.scaling import join_lookup
from threadmill.operators.versions import (
    deduplicate_by_key,
    latest_per_key,
    get_records_by_id,
)
from threadmill.schemas import LABEL_TASKS

REQUEST_KEY = ["source", "request_key"]


def union_requests(search_pages: DataFrame, thread_pages: DataFrame) -> DataFrame:
    """Union the recorded requests of both feeds, with a ``reason`` for failures. Supports streaming DataFrames."""
    pages = as_requests(search_pages, SEARCH).unionByName(
        as_requests(thread_pages, THREADS)
    )
    return parse_outcomes(pages).select(
        *REQUEST_KEY, "page_no", "fetch_id", "fetched_at", "reason"
    )


def fetch_errors(search_pages: DataFrame, thread_pages: DataFrame) -> DataFrame:
    """Return every failed request, flagged as ``recovered`` if the latest response for its page succeeded."""
    page_key = [*REQUEST_KEY, "page_no"]
    requests = deduplicate_by_key(
        union_requests(search_pages, thread_pages), "source", "fetch_id"
    )
    outcomes = latest_per_key(requests, page_key, FETCH_ORDER).selectExpr(
        *page_key, "reason is null as recovered"
    )
    return join_lookup(
        requests.filter("reason is not null"), outcomes, page_key
    ).select(
        "source",
        "fetch_id",
        "request_key",
        "page_no",
        "fetched_at",
        "reason",
        "recovered",
    )


# Audit markers emitted for each page's latest response. A cursor is emitted by both the page requested with it and
# the page that returned it, keyed by the page number it points to, so an intact link is a marker that appears twice.
_AUDIT_MARKERS_SQL = """
    if(in_chain,
       concat(
           array(('chain' as kind, 0 as place, '' as value),
                 ('cursor' as kind, page_no as place, page_token as value),
                 ('cursor' as kind, page_no + 1 as place, next_token as value)),
           transform(ids, id -> ('id' as kind, 0 as place, id as value))),
       array(('stranded' as kind, 0 as place, '' as value)))"""


def page_chain_audit(search_pages: DataFrame, thread_pages: DataFrame) -> DataFrame:
    """Audit pagination per topic and video, counting requests by outcome, broken cursor links and duplicate IDs."""
    page_cols = ("page_no", "fetch_id", "fetched_at", "page_token", "next_token")
    searches = parse_search_pages(search_pages).selectExpr(
        "topic", *page_cols, "hits.video_id as ids"
    )
    threads = parse_thread_pages(thread_pages, ["comment_id"]).selectExpr(
        "video_id", *page_cols, "threads.comment_id as ids"
    )
    chain_stats = (
        mark_chain(
            as_requests(searches, SEARCH).unionByName(as_requests(threads, THREADS)),
            REQUEST_KEY,
        )
        .selectExpr(*REQUEST_KEY, f"inline({_AUDIT_MARKERS_SQL})")
        .filter("value is not null")
        .groupBy(*REQUEST_KEY, "kind", "place", "value")
        .agg(F.count("*").alias("n"))
        .groupBy(*REQUEST_KEY)
        .agg(
            F.expr("sum(if(kind = 'chain', n, 0)) as chain_pages"),
            F.expr("sum(if(kind = 'stranded', n, 0)) as stranded"),
            F.expr("sum(if(kind = 'cursor', n - 1, 0)) as intact_links"),
            F.expr("sum(if(kind = 'id', n - 1, 0)) as repeated_ids"),
        )
    )
    request_counts = (
        as_requests(search_pages, SEARCH)
        .unionByName(as_requests(thread_pages, THREADS))
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count("*").alias("recorded"),
            F.count_distinct("fetch_id").alias("requests"),
        )
    )
    return request_counts.join(chain_stats, REQUEST_KEY).selectExpr(
        *REQUEST_KEY,
        "requests",
        "recorded - requests as copies",
        "requests - chain_pages - stranded as superseded",
        "chain_pages",
        "stranded",
        "greatest(chain_pages - 1, 0) - intact_links as cursor_breaks",
        "repeated_ids",
    )


def labelling_backlog(comments: DataFrame, results: DataFrame) -> DataFrame:
    """Count each video's labelled and pending current records, and its duplicate and conflicting results."""
    has_conflict = " or ".join(f"min({task}) != max({task})" for task in LABEL_TASKS)
    result_stats = (
        results.filter("comment_id is not null")
        .groupBy("comment_id")
        .agg(F.count("*").alias("results"), F.expr(f"{has_conflict} as disagrees"))
    )
    records = comments.selectExpr(
        "comment_id",
        "record_no",
        "video_id",
        "collected_at",
        "comment is not null as has_text",
    )
    is_pending = "results is null and has_text"
    return (
        get_records_by_id(records, "video_id", "collected_at", "has_text")
        .join(result_stats, "comment_id", "left")
        .unionByName(records.filter("comment_id is null"), allowMissingColumns=True)
        .groupBy("video_id")
        .agg(
            F.expr("count(*) as records"),
            F.expr("count(results) as labelled"),
            F.expr(f"count_if({is_pending}) as pending"),
            F.expr(
                f"min(collected_at) filter (where {is_pending}) as oldest_pending_at"
            ),
            F.expr("coalesce(sum(results - 1), 0) as surplus_results"),
            F.expr("count_if(disagrees) as conflicting"),
        )
    )
