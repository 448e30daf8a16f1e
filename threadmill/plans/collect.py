"""Stage two: collect and store comments for a list of video ids."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators.collection import (
    CollectionRule,
    explode_examined_threads,
    explode_kept_threads,
    language_report,
    parse_video_ids,
    add_video_positions,
    open_requests,
    pages_read,
    run_counts,
    join_threads_to_listings,
)
from threadmill.operators.pages import THREAD_FIELDS, THREADS, failed_requests
from threadmill.operators.versions import (
    merge_new_rows,
    earliest_per_key,
    get_records_by_id,
)
from threadmill.plans.fetch import CommentCapGoal, fetch_until, restart_cursors
from threadmill.schemas import (
    COMMENT_SCHEMA,
    COMMENT_COLUMNS,
    COMMENT_DETAILS,
    TABLE_SCHEMAS,
)
from threadmill.session import run_concurrently
from threadmill.sources.folders import materialize, staging_scope
from threadmill.sources.json_files import to_comment_records, export_changes
from threadmill.sources.page_store import PageTable
from threadmill.sources.services import PageService
from threadmill.sources.tables import Saved, Table, save
from threadmill.sources.working_copy import Store, WorkingCopy, rows_in

log = logging.getLogger(__name__)

# Comment store schema with lineage columns that trace each row to a source record or a line of the id list.
WORKING_STORE = (
    f"origin string, source_no bigint, pos bigint, {TABLE_SCHEMAS['stored_comments']}"
)
_STORED_COLUMNS = ("record_no", *COMMENT_COLUMNS, "collected_at")


class CollectionResult(NamedTuple):
    """The store after a run, and the number of comments that the run added."""

    store: DataFrame
    added: int


class RunSummary(NamedTuple):
    """The outcome for each line of the id list, and the total number of comments added."""

    counts: DataFrame
    added: int


def _select_existing_records(stored: DataFrame) -> DataFrame:
    lineage_exprs = ("'stored' as origin", "record_no as source_no", "0L as pos")
    return stored.selectExpr(*lineage_exprs, *_STORED_COLUMNS)


def _new_records(
    ids: DataFrame, read: DataFrame, cap: int, last_record: int
) -> DataFrame:
    """Number the collected threads after ``last_record``, reserving ``cap`` record numbers per input line."""
    lineage_exprs = ("'new' as origin", "line_no as source_no", "pos")
    record_no = f"{last_record + 1}L + video_pos * {cap} + pos as record_no"
    threads = join_threads_to_listings(ids, read)
    return threads.selectExpr(
        *lineage_exprs, record_no, *COMMENT_COLUMNS, "fetched_at as collected_at"
    )


def sync_working_store(spark: SparkSession, stored: Store, output: str) -> WorkingCopy:
    """Sync the ``comments`` table under ``output`` with ``stored`` and return the working copy."""
    table = Table(spark, f"{output}/comments", WORKING_STORE)
    store = WorkingCopy(
        table,
        "record_no",
        _select_existing_records,
        ("record_no", *COMMENT_COLUMNS),
        verbatim=_STORED_COLUMNS,
    )
    store.take_over(stored)
    return store


def append_threads(
    store: WorkingCopy, ids: DataFrame, read: DataFrame, cap: int, run_name: str | None
) -> int:
    """Atomically append the kept threads, unless the last append used this ``run_name``. Return their count."""
    if not run_name or store.note.get("run_name") != run_name:
        store.append(
            _new_records(ids, read, cap, store.last_no),
            run_name=run_name or "",
            added=F.count("*"),
        )
    return store.note["added"]


def _write_reports(ids: DataFrame, read: DataFrame, cap: int, output: str) -> None:
    failures, *_ = run_concurrently(
        ids.sparkSession,
        lambda: save(failed_requests(read, THREADS), f"{output}/failed_requests"),
        lambda: save(language_report(ids, read), f"{output}/language_report"),
        lambda: save(run_counts(ids, read, cap), f"{output}/run_counts"),
    )
    log.info("%d videos failed", failures.count)


@staging_scope()
def collect_comments(
    lines: DataFrame,
    pages: DataFrame,
    stored: Store,
    rule: CollectionRule,
    output: str,
    json_copy: bool = True,
    run_name: str | None = None,
) -> CollectionResult:
    """Append the comments of every listed video to a working copy of ``stored``.

    Nothing is deduplicated: an id listed twice is collected twice, and stored comments are collected again.
    Writes ``comments``, its export ``comments_json``, and this run's ``failed_requests``, ``language_report`` and
    ``run_counts`` under ``output``. Writes nothing if the id list is empty.

    The store is copied once. Later runs with the same ``output`` atomically append only their own comments,
    so an interruption never leaves a partial write. Retrying a run with the same ``run_name`` appends only once.
    """
    spark = lines.sparkSession
    listed_ids = parse_video_ids(lines)
    if listed_ids.isEmpty():
        log.warning("No video ids are listed, so nothing is collected")
        return CollectionResult(_select_existing_records(rows_in(stored)), 0)

    def export_json_if_enabled(working_copy: WorkingCopy) -> WorkingCopy:
        if json_copy:
            export_changes(
                working_copy.table, f"{output}/comments_json", to_comment_records
            )
        return working_copy

    def append_and_export() -> CollectionResult:
        added_count = append_threads(store, ids, read, rule.cap, run_name)
        log.info("Added %d comments, making %d", added_count, store.note["rows"])
        return CollectionResult(export_json_if_enabled(store).table.read(), added_count)

    read, ids, store = run_concurrently(
        spark,
        lambda: pages_read(pages, rule, THREAD_FIELDS, listed_ids),
        lambda: materialize(add_video_positions(listed_ids)),
        lambda: export_json_if_enabled(sync_working_store(spark, stored, output)),
    )
    return run_concurrently(
        spark, append_and_export, lambda: _write_reports(ids, read, rule.cap, output)
    )[0]


@staging_scope()
def collect_with_trace(
    lines: DataFrame, pages: DataFrame, rule: CollectionRule, output: str
) -> Saved:
    """Collect each distinct listed video into a new store, with a trace for evaluating the language detector.

    Writes the same tables as :func:`collect_comments`, plus ``examined``: every thread read, with its id,
    text, language and whether it was kept.
    """
    spark = lines.sparkSession
    ids = materialize(
        add_video_positions(
            earliest_per_key(parse_video_ids(lines), ["video_id"], ["line_no"])
        )
    )
    read = pages_read(
        pages, rule, THREAD_FIELDS, ids, seen_fields=("comment_id", "comment")
    )
    trace, *_ = run_concurrently(
        spark,
        lambda: save(
            explode_examined_threads(read, "comment_id", "comment"),
            f"{output}/examined",
        ),
        lambda: save(_new_records(ids, read, rule.cap, 0), f"{output}/comments"),
        lambda: _write_reports(ids, read, rule.cap, output),
    )
    return trace


@staging_scope()
def summarize_run(
    lines: DataFrame, pages: DataFrame, rule: CollectionRule, output: str
) -> RunSummary:
    """Write the outcome for each line of the id list to ``run_counts`` and sum the comments added."""
    ids = parse_video_ids(lines)
    read = pages_read(pages, rule, videos=ids)
    counts = save(run_counts(ids, read, rule.cap), f"{output}/run_counts").rows
    added_count = counts.selectExpr("zeroifnull(sum(added))").first()[0]
    log.info("The run adds %d comments in total", added_count)
    return RunSummary(counts, added_count)


@staging_scope()
def plan_restart(
    lines: DataFrame, pages: DataFrame, rule: CollectionRule, output: str
) -> Saved:
    """Write the resume point of each unfinished video to ``open_requests``."""
    ids = parse_video_ids(lines)
    read = pages_read(pages, rule, videos=ids)
    plan = save(open_requests(ids, read, rule.cap), f"{output}/open_requests")
    log.info("%d videos are unfinished", plan.count)
    return plan


def fetch_remaining(
    lines: DataFrame, service: PageService, rule: CollectionRule, output: str
) -> DataFrame:
    """Fetch missing pages for the listed videos and return the full ``thread_pages`` table under ``output``.

    Each run resumes from a restart plan built from previously fetched pages. Rerun whenever the
    API quota resets, until ``open_requests`` contains only permanent failures.
    """
    page_table = PageTable(lines.sparkSession, f"{output}/thread_pages", THREADS)
    run_no = len(page_table.writes())
    cursors = restart_cursors(
        plan_restart(lines, page_table.banded(), rule, output).rows, rule.cap
    )
    fetched = fetch_until(
        cursors, service, CommentCapGoal(rule), f"{output}/runs/{run_no}"
    )
    page_table.append(fetched.pages, run_no)
    return page_table.read()


def _upsert_comments(target: DataFrame, source: DataFrame) -> DataFrame:
    value_struct = F.struct("video_id", *COMMENT_DETAILS)
    action_sql = """case when new is null then 'kept' when old is null then 'inserted'
                     when new <=> old then 'unchanged' else 'updated' end as action"""
    return (
        target.select("comment_id", "record_no", value_struct.alias("old"))
        .join(
            source.select("comment_id", value_struct.alias("new")), "comment_id", "full"
        )
        .selectExpr("comment_id", "coalesce(new, old) as row", action_sql, "record_no")
        .select("comment_id", "row.*", "action", "record_no")
    )


@staging_scope()
def merge_comments(
    lines: DataFrame,
    pages: DataFrame,
    stored: DataFrame,
    rule: CollectionRule,
    output: str,
) -> DataFrame:
    """Collect comments for the listed videos and upsert them by id, recording each outcome in ``action``.

    The ``comments`` table under ``output`` is initialised from the latest records in ``stored``. Later runs
    merge into the existing table and also pick up new records from ``stored``. Rows with a null
    ``comment_id`` cannot be merged and are written to ``comments_without_id``.
    """
    spark = lines.sparkSession
    table = Table(
        spark,
        f"{output}/comments",
        f"{COMMENT_SCHEMA}, action string, record_no bigint",
    )
    target = get_records_by_id(stored, "video_id", *COMMENT_DETAILS)
    if table.writes():
        target = merge_new_rows(table.read().drop("action"), target, "record_no")
    collected = explode_kept_threads(
        pages_read(pages, rule, THREAD_FIELDS, parse_video_ids(lines))
    )
    source = earliest_per_key(
        collected.filter("comment_id is not null"), ["comment_id"], ["video_id", "pos"]
    )
    existing = stored.selectExpr("'stored' as origin", *COMMENT_COLUMNS)
    combined = existing.union(collected.selectExpr("'new' as origin", *COMMENT_COLUMNS))
    row_count, without_id = run_concurrently(
        spark,
        lambda: table.replace(_upsert_comments(target, source)),
        lambda: save(
            combined.filter("comment_id is null"), f"{output}/comments_without_id"
        ),
    )
    log.info(
        "The merged table holds %d comments; %d rows have no id",
        row_count,
        without_id.count,
    )
    return table.read().drop("record_no")
