"""Fetch pages for many keys in parallel, without over-fetching or repeating requests.

Cursor pagination is sequential, and whether a key needs another page depends on Spark processing the
pages fetched so far, so fetching runs in rounds. Each round requests only the pages a key would need even
if every item counted toward its goal. Raw pages are persisted before they are processed.

Two tables are written under the output folder: ``pages`` (raw responses) and ``progress`` (per-page counts
and cursors). Rerunning on the same folder resumes after the last committed write, first recovering any
responses from an interrupted write from the ``journal``. A run that exhausted its request budget or API quota
resumes the same way: its unfinished keys remain pending.
"""

import logging
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.limits import require_positive
from threadmill.operators.collection import CollectionRule, tag_page_languages
from threadmill.operators.pages import (
    Feed,
    follow_chain,
    parse_pages,
    parse_search_pages,
)
from threadmill.operators.scaling import ensure_parallelism
from threadmill.operators.versions import latest_per_key
from threadmill.schemas import VIDEOS_PER_TOPIC
from threadmill.sources.folders import materialize
from threadmill.sources.journal import Journal
from threadmill.sources.page_store import PageTable
from threadmill.sources.services import PageService
from threadmill.sources.tables import Table

log = logging.getLogger(__name__)

_PAGE_COLUMNS = ("page_no", "fetch_id", "items", "next_token", "reason")
PROGRESS_SCHEMA = (
    "page_no int, fetch_id bigint, items int, next_token string, reason string, "
    "round_no int, kept int, resume struct<first_page int, cursor string, found array<string>>"
)

PageSource = DataFrame | PageService


class IncompleteFetchError(RuntimeError):
    """Raised when the request budget or API quota is exhausted with keys still pending."""


class Goal(Protocol):
    """Stopping condition for paginating a key."""

    @property
    def cap(self) -> int | None:
        """The item count at which a key is complete, or None to fetch all of its pages."""

    def advance(self, pages: DataFrame, requests: DataFrame) -> DataFrame:
        """Parse pages and join them to their requests, with ``kept`` and ``found`` as of the end of each page."""


@dataclass(frozen=True)
class DistinctVideosGoal:
    """Fetch a topic's search results until ``cap`` distinct videos are found."""

    cap: int = VIDEOS_PER_TOPIC

    def __post_init__(self) -> None:
        require_positive(cap=self.cap)

    def advance(self, pages: DataFrame, requests: DataFrame) -> DataFrame:
        cumulative_ids_sql = "flatten(collect_list(hits.video_id) over (partition by topic order by page_no))"
        return (
            parse_search_pages(pages)
            .join(requests, "topic")
            .withColumn("found", F.expr(f"array_union(found, {cumulative_ids_sql})"))
            .withColumn("kept", F.size("found"))
        )


@dataclass(frozen=True)
class CommentCapGoal:
    """Fetch a video's comments until the collection rule's cap is reached."""

    rule: CollectionRule

    @property
    def cap(self) -> int:
        return self.rule.cap

    def advance(self, pages: DataFrame, requests: DataFrame) -> DataFrame:
        match_count = F.size(
            F.filter("threads", lambda thread: thread.lang == self.rule.language)
        )
        return (
            tag_page_languages(ensure_parallelism(pages), self.rule.detector)
            .withColumn("wanted", match_count)
            .join(requests, "video_id")
            .withColumn(
                "kept",
                F.expr(
                    "kept + sum(wanted) over (partition by video_id order by page_no)"
                ),
            )
        )


@dataclass(frozen=True)
class AllPagesGoal:
    """Fetch all pages for a key."""

    feed: Feed
    cap = None

    def advance(self, pages: DataFrame, requests: DataFrame) -> DataFrame:
        return (
            parse_pages(pages)
            .withColumn("items", F.size("items"))
            .join(requests, self.feed.key)
        )


class Fetched(NamedTuple):
    """A run's two tables, read back from storage, and the number of keys pending for the next run."""

    pages: DataFrame
    progress: DataFrame
    open_keys: int


def initial_cursors(keys: DataFrame, feed: Feed) -> DataFrame:
    """Return a cursor at page 0 for each distinct key."""
    return (
        keys.select(feed.key)
        .distinct()
        .selectExpr(
            "*",
            "0 as first_page",
            "string(null) as cursor",
            "0 as kept",
            "cast(array() as array<string>) as found",
        )
    )


def restart_cursors(pending_requests: DataFrame, cap: int) -> DataFrame:
    """Return cursors that resume each video in a restart plan where it stopped."""
    return pending_requests.selectExpr(
        "video_id",
        "next_page_no as first_page",
        "page_token as cursor",
        f"int({cap} - remaining) as kept",
        "cast(array() as array<string>) as found",
    )


def get_run_tables(
    spark: SparkSession, feed: Feed, output: str
) -> tuple[PageTable, Table]:
    """Return the ``pages`` and ``progress`` tables under ``output``."""
    progress = Table(
        spark, f"{output}/progress", f"{feed.key} string, {PROGRESS_SCHEMA}"
    )
    return PageTable(spark, f"{output}/pages", feed), progress


def _compute_page_progress(
    pages: DataFrame, goal: Goal, service: PageService, round_no: int
) -> DataFrame:
    """Return each page's running count and the ``resume`` cursor to use if it is its key's latest page."""
    needs_next_page = "next_token is not null" + (
        "" if goal.cap is None else f" and kept < {goal.cap}"
    )
    resume_sql = f"if({needs_next_page}, (page_no + 1 as first_page, next_token as cursor, found), null)"
    if service.allowance is None:
        # Without a request budget, receiving fewer pages than requested means the key has no more pages.
        resume_sql = f"if(page_no - first_page + 1 = max_pages, {resume_sql}, null)"
    if service.refusal is not None:
        resume_sql = f"if(reason = '{service.refusal}', (page_no as first_page, page_token as cursor, found), {resume_sql})"
    kept_sql = "kept" if goal.cap is None else f"int(least(kept, {goal.cap})) as kept"
    return pages.selectExpr(
        service.feed.key,
        *_PAGE_COLUMNS,
        f"{round_no} as round_no",
        kept_sql,
        f"{resume_sql} as resume",
    )


def _extract_resume_cursors(pages: DataFrame, feed: Feed) -> DataFrame:
    return pages.filter("resume is not null").select(feed.key, "kept", "resume.*")


def pending_cursors(
    cursors: DataFrame, progress: DataFrame, feed: Feed, *leading_order_cols: str
) -> DataFrame:
    """Advance ``cursors`` past the pages in ``progress`` and drop completed keys."""
    latest_pages = latest_per_key(
        progress, [feed.key], [*leading_order_cols, "round_no", "page_no"]
    )
    updates = latest_pages.selectExpr(feed.key, "(kept, resume) as moved")
    position_sql = (
        "coalesce(moved, (kept, (first_page, cursor, found) as resume)) as place"
    )
    return _extract_resume_cursors(
        cursors.join(updates, feed.key, "left")
        .selectExpr(feed.key, position_sql)
        .select(feed.key, "place.*"),
        feed,
    )


def fetch_until(
    cursors: DataFrame,
    service: PageService,
    goal: Goal,
    output: str,
    renewed: bool = True,
) -> Fetched:
    """Fetch from ``cursors`` until each key reaches its goal, fails or runs out of pages.

    Unused request budget carries over to the next round. The run stops early, leaving keys pending,
    when the budget is exhausted or the API returns a quota error. If ``renewed`` is false, requests from
    earlier calls on the same ``output`` also count against the budget.

    Existing progress is read once; after that, only pending cursors are passed between rounds.
    """
    spark = cursors.sparkSession
    feed = service.feed
    has_budget = service.allowance is not None
    (pages, progress), journal = get_run_tables(spark, feed, output), Journal(
        spark, f"{output}/journal"
    )
    page_limit_exprs = (
        []
        if goal.cap is None
        else [f"int(ceil(({goal.cap} - kept) / {feed.page_size})) as max_pages"]
    )

    round_no = max(progress.next_number() - 1, 0)
    should_stop = False
    requests_used = 0 if renewed else max(pages.read().count(), journal.requests())
    if round_no:
        cursors = materialize(pending_cursors(cursors, progress.read(), feed))
    while not (should_stop or round_no and cursors.isEmpty()):
        round_no = round_no + 1
        requests = cursors.selectExpr("*", *page_limit_exprs)
        is_recovery = pages.has(round_no) or journal.requests(round_no) > 0
        if is_recovery:
            pages.append(journal.answers(round_no, pages.schema), round_no)
        else:
            fetched_count = pages.append(
                service.fetch(requests, requests_used, journal.for_round(round_no)),
                round_no,
            )
            requests_used += max(fetched_count, journal.requests(round_no))
        parsed_pages = goal.advance(pages.read_write(round_no), requests)
        response_count = progress.append(
            _compute_page_progress(parsed_pages, goal, service, round_no), round_no
        )

        round_progress = progress.read_write(round_no)
        # With a request budget, some keys may not have been fetched in this round.
        cursors = (
            materialize(pending_cursors(cursors, round_progress, feed))
            if has_budget
            else _extract_resume_cursors(round_progress, feed)
        )
        if has_budget:
            quota_exceeded = (
                service.refusal
                and not round_progress.filter(
                    F.col("reason") == service.refusal
                ).isEmpty()
            )
            should_stop = (
                requests_used >= service.allowance
                or not is_recovery
                and (quota_exceeded or not response_count)
            )

    pending_count = cursors.count() if should_stop else 0
    log.info("Fetched %d %s pages", requests_used, feed.name)
    if pending_count:
        log.warning(
            "%d keys are still open; run again to go on with them", pending_count
        )
    return Fetched(pages.read(), progress.read(), pending_count)


def fetch_all(keys: DataFrame, service: PageService, output: str) -> DataFrame:
    """Fetch all pages for each key, within the request budget, and return the saved raw pages."""
    cursors = initial_cursors(keys, service.feed)
    if service.allowance is not None:
        return fetch_until(cursors, service, AllPagesGoal(service.feed), output).pages
    pages, _ = get_run_tables(keys.sparkSession, service.feed, output)
    if not pages.has(1):
        pages.append(
            service.fetch(
                cursors, 0, Journal(keys.sparkSession, f"{output}/journal").for_round(1)
            ),
            1,
        )
    return pages.read()


def resolve_pages(
    keys: DataFrame, source: PageSource, goal: Goal, output: str
) -> DataFrame:
    """Return raw pages for ``keys``: a DataFrame source unchanged, or pages fetched from a service to meet ``goal``.

    Raises :class:`IncompleteFetchError` instead of returning partial data. Fetched pages are saved for the next run.
    """
    if isinstance(source, DataFrame):
        return source
    result = fetch_until(initial_cursors(keys, source.feed), source, goal, output)
    if result.open_keys:
        raise IncompleteFetchError(
            f"{result.open_keys} keys still lack {source.feed.name} pages"
        )
    return get_run_tables(keys.sparkSession, source.feed, output)[0].banded()


def build_page_log(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per fetched page with its item count, first item offset, cursor and failure reason."""
    parsed_pages = (
        parse_pages(pages)
        .withColumn("items", F.size("items"))
        .select(feed.key, "fetched_at", *_PAGE_COLUMNS)
    )
    return follow_chain(parsed_pages, feed, first_pos=F.col("items")).drop("fetched_at")


def build_round_log(progress: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per key and round with the first page number, page count and running ``kept`` count."""
    return progress.groupBy(feed.key, "round_no").agg(
        F.min("page_no").alias("first_page"),
        F.count("*").cast("int").alias("pages"),
        F.max("kept").alias("kept"),
    )
