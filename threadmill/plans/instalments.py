"""Incrementally collect comments for a video ID list that exceeds a single run's request budget.

Under the output folder, ``comments`` is the working copy of the store, ``requests`` has one row per fetched
page, and ``runs/<number>`` holds each run's raw pages. These are the only state shared between runs.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.limits import require_positive
from threadmill.operators.collection import (
    CollectionRule,
    parse_video_ids,
    add_video_positions,
    sifted_pages,
)
from threadmill.operators.pages import PAGES_PER_BLOCK, THREAD_FIELDS, THREADS
from threadmill.operators.scaling import (
    join_lookup,
    ensure_parallelism,
    add_prefix_sums,
)
from threadmill.operators.versions import earliest_per_key
from threadmill.plans import fetch
from threadmill.plans.collect import append_threads, sync_working_store
from threadmill.session import run_concurrently
from threadmill.sources.folders import exists, materialize, staging_scope, touch
from threadmill.sources.services import PageService
from threadmill.sources.tables import Table
from threadmill.sources.working_copy import Store

log = logging.getLogger(__name__)

_REQUEST_LOG_SCHEMA = f"video_id string, {fetch.PROGRESS_SCHEMA}, added bigint, run_no int, store_rows bigint"


class IncrementalRunResult(NamedTuple):
    """The number of pages fetched and comments added in one run."""

    pages: int
    added: int


def get_request_log(spark: SparkSession, output: str) -> Table:
    """Return the log of fetched pages, each with its ``run_no``, ``added`` comment count and post-run ``store_rows``."""
    return Table(spark, f"{output}/requests", _REQUEST_LOG_SCHEMA)


def _truncate_at_cap(
    pages: DataFrame, cursors: DataFrame, rule: CollectionRule
) -> DataFrame:
    """Truncate each page's matching threads at the per-video cap, including the prior counts in ``cursors``."""
    filtered_pages = sifted_pages(ensure_parallelism(pages), rule, THREAD_FIELDS).drop(
        "seen"
    )
    pages_with_offsets = add_prefix_sums(
        filtered_pages,
        ["video_id"],
        "page_no",
        {"kept_before": F.size("kept")},
        PAGES_PER_BLOCK,
    )
    return (
        join_lookup(
            pages_with_offsets,
            cursors.selectExpr("video_id", "kept as reached"),
            ["video_id"],
        )
        .withColumn("kept_before", F.expr("reached + kept_before"))
        .withColumn(
            "kept",
            F.expr(f"slice(kept, 1, int(greatest({rule.cap} - kept_before, 0)))"),
        )
    )


@staging_scope()
def collect_next(
    lines: DataFrame,
    stored: Store,
    service: PageService,
    rule: CollectionRule,
    allowance: int,
    output: str,
) -> IncrementalRunResult:
    """Run one increment: make at most ``allowance`` requests for the listed videos and append their comments.

    Each distinct video resumes from the previous run's cursor until it reaches its cap, fails or runs out of pages.
    The list may change between runs. The next call completes an interrupted run using its remaining request
    budget, and its comments are appended exactly once. Nothing is written if the list has no IDs.
    """
    require_positive(allowance=allowance)
    spark = lines.sparkSession
    video_ids = parse_video_ids(lines)
    if video_ids.isEmpty():
        log.warning("No video ids are listed, so nothing is collected")
        return IncrementalRunResult(0, 0)

    request_log = get_request_log(spark, output)
    run_no = request_log.next_number() or 1
    run_path = f"{output}/runs/{run_no}"
    history = request_log.read()
    store, video_positions, cursors = run_concurrently(
        spark,
        lambda: sync_working_store(spark, stored, output),
        lambda: materialize(
            add_video_positions(earliest_per_key(video_ids, ["video_id"], ["line_no"]))
        ),
        lambda: materialize(
            fetch.pending_cursors(
                fetch.initial_cursors(video_ids, THREADS), history, THREADS, "run_no"
            )
        ),
    )
    if not exists(spark, f"{run_path}/fetched"):
        fetch.fetch_until(
            cursors,
            service.within(allowance),
            fetch.CommentCapGoal(rule),
            run_path,
            renewed=False,
        )
        touch(spark, f"{run_path}/fetched")

    pages, progress = (
        table.read() for table in fetch.get_run_tables(spark, THREADS, run_path)
    )
    capped_pages = materialize(_truncate_at_cap(pages, cursors, rule))
    added_count = append_threads(
        store, video_positions, capped_pages, rule.cap, f"instalment {run_no}"
    )
    run_columns = {
        "run_no": F.lit(run_no),
        "store_rows": F.lit(store.table.read().count()).cast("long"),
    }
    page_stats = progress.join(
        capped_pages.selectExpr("fetch_id", "bigint(size(kept)) as added"), "fetch_id"
    )
    fetched_count = request_log.append(page_stats.withColumns(run_columns), run_no)
    log.info(
        "Run %d fetched %d pages and added %d comments",
        run_no,
        fetched_count,
        added_count,
    )
    return IncrementalRunResult(fetched_count, added_count)


def collect_in_runs(
    lines: DataFrame,
    stored: Store,
    service: PageService,
    rule: CollectionRule,
    allowance: int,
    output: str,
) -> DataFrame:
    """Call :func:`collect_next` until a run ends under budget, then return the rows of :func:`get_request_log`."""
    fetched_count = allowance
    while fetched_count == allowance:
        fetched_count = collect_next(
            lines, stored, service, rule, allowance, output
        ).pages
    return get_request_log(lines.sparkSession, output).read()
