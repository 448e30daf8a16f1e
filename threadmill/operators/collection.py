"""Collect the first comments of each video in a target language and report collection statistics.

The language filter is applied before the cap: a video is read until it has ``cap`` matching comments,
regardless of how many others are skipped. Threads stay nested in their page's row until the end, so the
shuffles that order a video's pages move one row per page, with only the fields the caller requested.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.text import format_percentage, strip_whitespace
from threadmill.limits import require_positive
from threadmill.models.language import LanguageDetector
from threadmill.operators.pages import (
    CHAIN_POSITION_SQL,
    THREADS,
    follow_chain,
    filter_page_range,
    parse_thread_pages,
)
from threadmill.operators.scaling import (
    force_repartition,
    join_lookup,
    reduce_for_keys,
    add_prefix_sums,
)
from threadmill.operators.versions import deduplicate_by_key
from threadmill.schemas import COMMENTS_PER_VIDEO, ENGLISH
from threadmill.sources.folders import materialize

# The first page range scanned can hold at least ten times the cap. Ranges align with page band boundaries.
INITIAL_SCAN_CAP_MULTIPLIER = 10
SCAN_GROWTH_FACTOR = 10

LINES_PER_BLOCK = 100_000
LISTINGS_PER_TASK = 256


@dataclass(frozen=True)
class CollectionRule:
    """Rule that keeps the first ``cap`` comments per video that ``detector`` classifies as ``language``."""

    detector: LanguageDetector
    language: str = ENGLISH
    cap: int = COMMENTS_PER_VIDEO

    def __post_init__(self) -> None:
        require_positive(cap=self.cap)


def parse_video_ids(lines: DataFrame) -> DataFrame:
    """Return ``line_no`` and ``video_id`` for each non-blank line. Duplicate ids are preserved."""
    return lines.select("line_no", strip_whitespace("line").alias("video_id")).filter(
        "video_id != ''"
    )


def add_video_positions(ids: DataFrame) -> DataFrame:
    """Add ``video_pos``, a contiguous zero-based index of the listed ids."""
    return add_prefix_sums(ids, [], "line_no", {"video_pos": F.lit(1)}, LINES_PER_BLOCK)


def _select_thread_fields(threads: Column | str, fields: Sequence[str]) -> Column:
    return F.transform(
        threads, lambda thread: F.struct(*(thread[name].alias(name) for name in fields))
    )


def tag_page_languages(
    pages: DataFrame, detector: LanguageDetector, fields: Sequence[str] = ()
) -> DataFrame:
    """Parse and tag thread pages so that ``threads`` hold ``comment``, ``fields``, ``lang`` and ``score``."""
    return detector.tag_threads(
        parse_thread_pages(pages, list(dict.fromkeys([*fields, "comment"])))
    )


def detect_thread_languages(pages: DataFrame, detector: LanguageDetector) -> DataFrame:
    """Return ``lang`` and ``score`` for every thread of every request."""
    predictions = _select_thread_fields("threads", ["item_no", "lang", "score"]).alias(
        "verdicts"
    )
    requests = deduplicate_by_key(
        tag_page_languages(pages, detector).select("fetch_id", predictions), "fetch_id"
    )
    return requests.selectExpr("fetch_id", "inline(verdicts)")


def sifted_pages(
    pages: DataFrame,
    rule: CollectionRule,
    fields: Sequence[str] = (),
    seen_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse thread pages and filter their threads by language.

    ``seen`` holds the language of every thread, and ``kept`` holds the fields of the matching threads.
    ``seen_fields`` is the subset of ``fields`` that is also needed for non-matching threads.
    """
    matching_threads = F.filter("threads", lambda thread: thread.lang == rule.language)
    return tag_page_languages(pages, rule.detector, fields).select(
        "video_id",
        "page_no",
        "fetch_id",
        "fetched_at",
        "next_token",
        "reason",
        _select_thread_fields("threads", ["item_no", "lang", *seen_fields]).alias(
            "seen"
        ),
        _select_thread_fields(matching_threads, ["item_no", *fields]).alias("kept"),
    )


def truncate_at_cap(
    pages: DataFrame, cap: int, start: int = 0, prior_counts: DataFrame | None = None
) -> DataFrame:
    """Return each video's chain pages, truncated after the thread that reaches the cap.

    ``kept_before`` counts the threads kept from earlier pages. To resume chains at page ``start``, pass
    ``prior_counts`` with the running count for each ``video_id`` in its ``reached`` column.
    """
    chain = follow_chain(pages, THREADS, start, kept_before=F.size("kept"))
    if start:
        chain = join_lookup(chain, prior_counts, ["video_id"])
        chain = chain.withColumn("kept_before", F.expr("reached + kept_before")).drop(
            "reached"
        )
    last_item = F.expr(f"get(kept, try_cast({cap} - kept_before - 1 as int)).item_no")
    truncate_sql = (
        "if(last_item is null, {0}, filter({0}, thread -> thread.item_no <= last_item))"
    )
    return (
        chain.filter(F.col("kept_before") < cap)
        .withColumn("last_item", last_item)
        .withColumns(
            {name: F.expr(truncate_sql.format(name)) for name in ("seen", "kept")}
        )
        .drop("last_item")
    )


def pages_read(
    pages: DataFrame,
    rule: CollectionRule,
    fields: Sequence[str] = (),
    videos: DataFrame | None = None,
    seen_fields: Sequence[str] = (),
) -> DataFrame:
    """Return the materialized pages a run reads for ``videos`` (default: all); see :func:`truncate_at_cap`.

    Nearly every video ends or reaches its cap early, so chains are scanned in page ranges of increasing
    size. Each scan covers only the unfinished videos and resumes from their running counts. No page is
    parsed twice, and the long tail of a popular video is never parsed. If ``pages`` is partitioned by band,
    no file is opened twice either.
    """
    parse_and_filter = partial(
        sifted_pages, rule=rule, fields=fields, seen_fields=seen_fields
    )
    min_last_page = (
        INITIAL_SCAN_CAP_MULTIPLIER * math.ceil(rule.cap / THREADS.page_size) - 1
    )
    batches = []
    start = 0
    end = SCAN_GROWTH_FACTOR ** len(str(min_last_page))
    while True:
        in_range = filter_page_range(pages, start, end)
        filtered = (
            parse_and_filter(in_range)
            if videos is None
            else reduce_for_keys(in_range, videos.select("video_id"), parse_and_filter)
        )
        batches.append(materialize(truncate_at_cap(filtered, rule.cap, start, videos)))
        videos = (
            batches[-1]
            .filter(f"page_no = {end - 1} and next_token is not null")
            .selectExpr("video_id", "kept_before + size(kept) as reached")
            .filter(F.col("reached") < rule.cap)
        )
        if videos.isEmpty():
            return reduce(DataFrame.unionByName, batches)
        start, end = end, end * SCAN_GROWTH_FACTOR


def explode_kept_threads(scanned_pages: DataFrame, *page_columns: str) -> DataFrame:
    """Return one row per kept thread, with its zero-based position within the video in ``pos``."""
    return scanned_pages.selectExpr(
        "*", "posexplode(kept) as (place, thread)"
    ).selectExpr(
        "video_id", "kept_before + place as pos", "page_no", *page_columns, "thread.*"
    )


def explode_examined_threads(scanned_pages: DataFrame, *seen_fields: str) -> DataFrame:
    """Return one row per examined thread, with its language, ``kept`` flag and count of earlier kept threads."""
    examined = scanned_pages.selectExpr(
        "video_id", "page_no", "kept_before", "kept.item_no as taken", "inline(seen)"
    )
    return examined.selectExpr(
        "video_id",
        "page_no",
        "item_no",
        *seen_fields,
        "kept_before + size(filter(taken, earlier -> earlier < item_no)) as kept_before",
        "lang",
        "array_contains(taken, item_no) as kept",
    )


def join_threads_to_listings(ids: DataFrame, scanned_pages: DataFrame) -> DataFrame:
    """Join kept threads to the numbered ids, repeating them for every line that lists the video.

    A frequently listed id causes a large fan-out. To avoid skew, its lines are grouped into batches
    that are repartitioned across tasks before being exploded.
    """
    listing_batches = ids.groupBy(
        "video_id", F.expr(f"video_pos div {LISTINGS_PER_TASK} as bundle")
    ).agg(F.collect_list(F.struct("line_no", "video_pos")).alias("listings"))
    pages = scanned_pages.filter("size(kept) > 0").select(
        "video_id", "page_no", "fetched_at", "kept_before", "kept"
    )
    repartitioned = force_repartition(
        join_lookup(listing_batches, pages, ["video_id"]),
        "video_id",
        "bundle",
        "page_no",
    )
    return explode_kept_threads(
        repartitioned.selectExpr("*", "inline(listings)"),
        "line_no",
        "video_pos",
        "fetched_at",
    )


def summarize_video_outcomes(scanned_pages: DataFrame, cap: int) -> DataFrame:
    """Summarize each video's pages read, threads examined and added, outcome and last cursor."""
    return (
        scanned_pages.groupBy("video_id")
        .agg(
            F.expr("count(*) as pages"),
            F.expr("sum(size(seen)) as examined"),
            F.expr("sum(size(kept)) as added"),
            F.expr("count(next_token) as cursors"),
            F.expr("max(reason) as reason"),
            F.expr(
                "max_by(next_token, page_no) filter (where reason is null) as last_cursor"
            ),
        )
        .selectExpr(
            "* except (cursors)",
            f"""case when added >= {cap} then 'capped'
                     when reason is not null then 'failed'
                     when cursors < pages then 'complete'
                     else 'unfinished' end as outcome""",
        )
    )


def _with_outcomes(ids: DataFrame, scanned_pages: DataFrame, cap: int) -> DataFrame:
    unfetched_defaults = {
        "pages": 0,
        "examined": 0,
        "added": 0,
        "outcome": "unfinished",
    }
    return join_lookup(
        ids, summarize_video_outcomes(scanned_pages, cap), ["video_id"], "left"
    ).fillna(unfetched_defaults)


def run_counts(ids: DataFrame, scanned_pages: DataFrame, cap: int) -> DataFrame:
    """Return the counts and outcome for every listed line, including those that added no threads."""
    columns = ("line_no", "video_id", "pages", "examined", "added", "outcome", "reason")
    return _with_outcomes(ids, scanned_pages, cap).select(*columns)


def open_requests(ids: DataFrame, scanned_pages: DataFrame, cap: int) -> DataFrame:
    """Return the resume point, remaining count and cause for each listed video that failed or is unfinished."""
    return (
        _with_outcomes(ids.select("video_id").distinct(), scanned_pages, cap)
        .filter("outcome in ('failed', 'unfinished')")
        .selectExpr(
            "video_id",
            "int(pages - int(reason is not null)) as next_page_no",
            "last_cursor as page_token",
            f"{cap} - added as remaining",
            "coalesce(reason, 'not_fetched') as cause",
        )
    )


def count_video_languages(scanned_pages: DataFrame) -> DataFrame:
    """Count examined threads per video and language, with the first one's chain position in ``place``."""
    return (
        scanned_pages.selectExpr("video_id", "page_no", "inline(seen)")
        .groupBy("video_id", "lang")
        .agg(F.expr("count(*) as n"), F.expr(f"min({CHAIN_POSITION_SQL}) as place"))
    )


def count_languages(ids: DataFrame, scanned_pages: DataFrame) -> DataFrame:
    """Count examined threads per language and find each language's first occurrence.

    Counts are aggregated per video first, then weighted by how often the video is listed.
    """
    listings = ids.groupBy("video_id").agg(
        F.expr("count(*) as listed"), F.expr("min(line_no) as line_no")
    )
    return (
        count_video_languages(scanned_pages)
        .join(listings, "video_id")
        .groupBy("lang")
        .agg(
            F.expr("sum(n * listed) as n"),
            F.expr("min(struct(line_no, place)) as first_seen"),
        )
    )


def language_report(ids: DataFrame, scanned_pages: DataFrame) -> DataFrame:
    """Return the language ranking for a run; see :func:`rank_languages`."""
    return rank_languages(count_languages(ids, scanned_pages))


def rank_languages(counts: DataFrame) -> DataFrame:
    """Compute the share of each ``lang`` and rank by descending count ``n``, breaking ties by ``first_seen``."""
    global_window = Window.partitionBy()
    total = F.sum("n").over(global_window)
    return counts.select(
        "lang",
        "n",
        total.alias("total"),
        format_percentage(F.col("n"), total).alias("share"),
        F.row_number()
        .over(global_window.orderBy(F.desc("n"), "first_seen"))
        .alias("lang_rank"),
    )
