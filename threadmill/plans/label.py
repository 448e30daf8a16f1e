"""Stage three: label stored comments and persist the results."""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.constants import constant_table
from threadmill.functions.text import stars
from threadmill.models.batch import BATCH_SIZE
from threadmill.models.labeller import Labeller
from threadmill.operators.scaling import force_repartition
from threadmill.operators.versions import get_records_by_id, get_results_by_id
from threadmill.plans.portions import CheckpointInterval, portions
from threadmill.schemas import RESULT_COLUMNS, RESULT_RECORD_SCHEMA
from threadmill.session import run_concurrently
from threadmill.sources.folders import materialize, staging_scope
from threadmill.sources.json_files import (
    export_changes,
    export_results,
    extract_readable_entries,
    to_result_records,
)
from threadmill.sources.tables import Saved, Table, save
from threadmill.sources.working_copy import TableWriter, Store, WorkingCopy, rows_in

log = logging.getLogger(__name__)

MAX_REPORTED_CHECKPOINTS = 20

_OUTPUT_COLUMNS = ("result_no", "comment_id", *RESULT_COLUMNS)
_PROGRESS_SCHEMA = (
    "save_no int, last_record_no bigint, labelled bigint, remaining bigint, results_saved bigint, "
    "mean_stars double"
)


class Labelled(NamedTuple):
    """The results store after a run, and the number of comments that the run labelled."""

    store: DataFrame
    labelled: int


def _save_chunk(store: WorkingCopy, new_results: DataFrame) -> int:
    """Append new results. The commit metadata also serves as the checkpoint for restarts."""
    rating = stars(F.col("sentiment"))
    return store.append(
        new_results,
        save_no=store.note.get("save_no", 0) + 1,
        last_record_no=F.max("source_no"),
        labelled=F.count("*") + store.note.get("labelled", 0),
        results_saved=F.count("*") + store.note["rows"],
        rated=F.count(rating),
        stars=F.sum(rating),
    )


@staging_scope()
def label_comments(
    comments: DataFrame,
    results: Store,
    labeller: Labeller,
    output: str,
    pace: CheckpointInterval = CheckpointInterval(),
    carry: Sequence[str] = (),
    json_copy: bool = True,
    after_save: Callable[[Mapping[str, Any]], None] | None = None,
) -> Labelled:
    """Label every record with non-null text and append the labels to a working copy of ``results``.

    Comments with existing results are labelled again; use :func:`label_missing` to skip them. The ``carry``
    columns are passed through to new rows. Writes ``results`` and its export ``results_json`` under ``output``,
    or nothing if no record has text. Records are saved in ascending chunks, and ``after_save`` receives each
    chunk's commit metadata. Rerunning on the same ``output`` syncs any changes from ``results`` and resumes
    after the last saved record.
    """
    spark = comments.sparkSession
    null_columns = {
        name: F.lit(None).cast(comments.schema[name].dataType) for name in carry
    }

    def normalize_results(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "'stored' as origin", "result_no as source_no", *_OUTPUT_COLUMNS
        ).withColumns(null_columns)

    existing_results = normalize_results(rows_in(results))
    texts = comments.filter("comment is not null").select(
        "record_no", "comment_id", "comment", *carry
    )
    if texts.isEmpty():
        log.warning("There are no comments, so nothing is labelled")
        return Labelled(existing_results, 0)

    store = WorkingCopy(
        Table(spark, f"{output}/results", existing_results.schema),
        "result_no",
        normalize_results,
        _OUTPUT_COLUMNS,
    )
    labelled_count = 0
    if "last_record_no" in store.note:
        texts = texts.filter(F.col("record_no") > store.note["last_record_no"])
    _, chunks = run_concurrently(
        spark,
        lambda: store.take_over(results),
        lambda: portions(texts, "record_no", pace, labeller.first_portion_per_core),
    )
    lineage_exprs = (
        "'new' as origin",
        "record_no as source_no",
        f"{store.last_no + 1}L + place as result_no",
    )
    for chunk in chunks:
        labelled_count += _save_chunk(
            store,
            labeller.label(chunk)
            .selectExpr("*", *lineage_exprs)
            .select(*existing_results.columns),
        )
        log.info("Saved the labels of %d comments", labelled_count)
        if after_save is not None:
            after_save(store.note)
    if json_copy:
        export_changes(store.table, f"{output}/results_json", to_result_records)
    log.info(
        "Processed %d comments; %d results are saved",
        labelled_count,
        store.note["rows"],
    )
    return Labelled(store.table.read(), labelled_count)


def label_with_progress(
    comments: DataFrame,
    results: Store,
    labeller: Labeller,
    output: str,
    batches_per_checkpoint: int | None = None,
) -> DataFrame:
    """Run :func:`label_comments` with periodic checkpoints and return the progress log.

    A checkpoint follows every ``batches_per_checkpoint`` batches of eight comments; by default there are at most
    twenty checkpoints. Each immediately appends a row to ``progress`` under ``output`` for external monitoring.
    A restart produces the same log, even after an interruption between a checkpoint and its log row.
    """
    spark = comments.sparkSession
    total = comments.filter("comment is not null").count()
    progress = TableWriter(Table(spark, f"{output}/progress", _PROGRESS_SCHEMA))
    if batches_per_checkpoint is None:
        batches_per_checkpoint = math.ceil(
            max(total, 1) / (MAX_REPORTED_CHECKPOINTS * BATCH_SIZE)
        )

    def record_progress(metadata: Mapping[str, Any]) -> None:
        if metadata.get("save_no", 0) > progress.note["rows"]:
            mean_stars = (
                metadata["stars"] / metadata["rated"] if metadata["rated"] else None
            )
            row = {
                **metadata,
                "remaining": total - metadata["labelled"],
                "mean_stars": mean_stars,
            }
            progress.append(constant_table(spark, [row], _PROGRESS_SCHEMA))

    record_progress(TableWriter(Table(spark, f"{output}/results")).note)
    label_comments(
        comments,
        results,
        labeller,
        output,
        CheckpointInterval(rows=batches_per_checkpoint * BATCH_SIZE),
        (),
        False,
        record_progress,
    )
    return progress.table.read()


def _find_unlabelled(comments: DataFrame, results: DataFrame) -> DataFrame:
    """Return the current records that have text but no result. Only IDs are shuffled to find them."""
    unlabelled_keys = (
        get_records_by_id(comments)
        .join(results, "comment_id", "left_anti")
        .select("record_no")
    )
    texts = comments.filter("comment is not null").select(
        "record_no", "comment_id", "comment"
    )
    return materialize(
        texts.join(materialize(unlabelled_keys), "record_no", "left_semi")
    )


@staging_scope()
def label_missing(
    comments: DataFrame,
    results: Store,
    labeller: Labeller,
    output: str,
    pace: CheckpointInterval = CheckpointInterval(),
) -> Labelled:
    """Keep one result per ``comment_id``, labelling only the comments that have none.

    Each run first syncs the current rows of ``results`` into the ``results`` table under ``output``, then
    appends new labels in chunks. Comments already in that table are never rescored, so a run can be
    interrupted and restarted at any point.
    """

    def normalize_results(df: DataFrame) -> DataFrame:
        return get_results_by_id(df, *RESULT_COLUMNS).selectExpr(
            "comment_id", "'stored' as origin", *RESULT_COLUMNS
        )

    table = Table(
        comments.sparkSession,
        f"{output}/results",
        f"comment_id string, origin string, {RESULT_RECORD_SCHEMA}",
    )
    store = WorkingCopy(table, "result_no", normalize_results, ["comment_id"])
    labelled_count = 0
    _, (null_id_count, null_text_count) = run_concurrently(
        table.spark,
        lambda: store.take_over(results),
        lambda: comments.selectExpr(
            "count_if(comment_id is null)", "count_if(comment is null)"
        ).first(),
    )
    log.info(
        "%d records lack a comment_id and %d lack a text",
        null_id_count,
        null_text_count,
    )

    for chunk in portions(
        _find_unlabelled(comments, table.read()),
        "record_no",
        pace,
        labeller.first_portion_per_core,
    ):
        labelled_count += store.append(
            labeller.label(chunk).selectExpr(
                "comment_id", "'new' as origin", *RESULT_COLUMNS
            )
        )
        log.info("Saved the labels of %d comments", labelled_count)
    log.info("Labelled %d comments that had no result", labelled_count)
    return Labelled(table.read(), labelled_count)


@staging_scope()
def label_files(files: DataFrame, labeller: Labeller, output: str) -> Saved:
    """Label the entries of JSON comment files and union them with those of existing JSON result files.

    Writes ``results``, ``results_json`` and ``unreadable_files`` under ``output``. Inputs are never overwritten.
    """
    supported_files = files.filter("kind in ('comments', 'results')")
    entries = extract_readable_entries(
        supported_files, RESULT_RECORD_SCHEMA, f"{output}/unreadable_files"
    )
    # Each file split is parsed by a single task; repartition to spread labelling across all tasks.
    texts = entries.filter("kind = 'comments'").select("file_id", "pos", "comment")
    new_results = labeller.label(force_repartition(texts, "file_id", "pos")).withColumn(
        "origin", F.lit("new")
    )
    existing_results = entries.filter("kind = 'results'").withColumn(
        "origin", F.lit("stored")
    )
    columns = ("file_id", "pos", "origin", *RESULT_COLUMNS)
    results = save(
        existing_results.select(*columns).union(new_results.select(*columns)),
        f"{output}/results",
    )
    export_results(results.rows, f"{output}/results_json")
    return results
