"""Maintain the comment and result stores, and publish the corpus derived from them."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.models.classes import TaskClasses
from threadmill.operators.decoding import SCORING_ORDER, decode_labels
from threadmill.operators.pages import THREADS, follow_chain, parse_pages
from threadmill.operators.scaling import join_lookup, ensure_parallelism
from threadmill.operators.scoring import unpivot_tasks_sql
from threadmill.operators.versions import (
    merge_new_rows,
    latest_per_key,
    get_records_by_id,
    get_results_by_id,
    with_lone_no,
)
from threadmill.schemas import COMMENT_COLUMNS, COMMENT_DETAILS, LABEL_TASKS
from threadmill.session import run_concurrently
from threadmill.sources.folders import materialize, staging_scope
from threadmill.sources.tables import Saved, Table, save

log = logging.getLogger(__name__)

_SHOWN = ["video_id", "comment_id"]


class PruneResult(NamedTuple):
    """Both pruned stores, read back from storage, and the number of rows removed from each."""

    comments: DataFrame
    results: DataFrame
    removed_comments: int
    removed_results: int


def compact_comments(comments: DataFrame, output: str) -> DataFrame:
    """Write each comment's latest record and a summary of its version history to ``comments`` under ``output``.

    The new table is published only if its ``versions`` column sums to the source row count.
    """
    compacted_df = (
        with_lone_no(comments, "record_no")
        .groupBy("comment_id", "lone_no")
        .agg(
            F.max_by(
                F.struct("record_no", *COMMENT_COLUMNS, "collected_at"), "record_no"
            ).alias("last"),
            F.expr("count(*) as versions"),
            F.expr("min(collected_at) as first_collected_at"),
            F.expr("not (min(comment) <=> max(comment)) as edited"),
        )
        .select("last.*", "versions", "first_collected_at", "edited")
    )

    def validate_row_count(written_df: DataFrame) -> None:
        version_count = written_df.selectExpr("zeroifnull(sum(versions))").first()[0]
        source_count = comments.count()
        if version_count != source_count:
            raise RuntimeError(
                f"the compacted store accounts for {version_count} of {source_count} rows"
            )

    table = Table(comments.sparkSession, f"{output}/comments")
    log.info(
        "Compacted the store to %d comments",
        table.replace(compacted_df, check=validate_row_count),
    )
    return table.read()


@staging_scope()
def publish_corpus(
    comments: DataFrame,
    results: DataFrame,
    classes: dict[str, TaskClasses],
    output: str,
) -> Saved:
    """Overwrite ``corpus`` under ``output`` with the current comments that have text and four valid labels.

    All other current results are written to ``quarantine`` with the first applicable ``cause``.
    """
    cause = F.when(F.isnull("record_no"), "no_stored_comment").when(
        F.isnull("comment"), "no_text"
    )
    for task in LABEL_TASKS:
        cause = cause.when(~classes[task].contain(task), f"unknown_{task}")
    records = get_records_by_id(comments, "video_id", *COMMENT_DETAILS)
    joined_df = get_results_by_id(results, *LABEL_TASKS).join(
        records, "comment_id", "left"
    )
    validated_df = materialize(joined_df.withColumn("cause", cause))
    quarantine_columns = ("result_no", "comment_id", *LABEL_TASKS)
    invalid_df = validated_df.filter("cause is not null").select(
        *quarantine_columns, "cause"
    )
    null_id_df = results.filter("comment_id is null").select(
        *quarantine_columns, F.lit("no_comment_id")
    )
    corpus, quarantine = run_concurrently(
        comments.sparkSession,
        lambda: save(
            validated_df.filter("cause is null").select(*COMMENT_COLUMNS, *LABEL_TASKS),
            f"{output}/corpus",
        ),
        lambda: save(invalid_df.union(null_id_df), f"{output}/quarantine"),
    )
    log.info(
        "Published %d comments and quarantined %d results",
        corpus.count,
        quarantine.count,
    )
    return corpus


@staging_scope()
def merge_outputs(
    results: DataFrame, outputs: DataFrame, classes: dict[str, TaskClasses], output: str
) -> DataFrame:
    """Upsert the labels decoded from each comment's latest model output into the current results.

    The ``results`` table under ``output`` is initialized from the current rows of ``results``. Later runs merge
    into that table and also pick up new rows from ``results``. An array that cannot be decoded leaves the
    stored label unchanged and is listed in ``unusable_arrays``.
    """
    spark = results.sparkSession
    table = Table(spark, f"{output}/results")
    target_df = get_results_by_id(results, *LABEL_TASKS)
    if table.writes():
        target_df = merge_new_rows(
            table.read().select(*target_df.columns), target_df, "result_no"
        )
    decoded_df = materialize(decode_labels(outputs, classes))
    labels = decoded_df.selectExpr(
        "output_id", unpivot_tasks_sql(LABEL_TASKS, "{task} as label")
    )
    invalid_arrays = (
        labels.filter("label is null").select("output_id", "task").distinct()
    )
    merged_df = (
        target_df.alias("old")
        .join(
            latest_per_key(decoded_df, ["comment_id"], SCORING_ORDER).alias("new"),
            "comment_id",
            "full",
        )
        .selectExpr(
            "comment_id",
            *(f"coalesce(new.{task}, old.{task}) as {task}" for task in LABEL_TASKS),
            "new.output_id",
            " + ".join(f"int(new.{task} is not null)" for task in LABEL_TASKS)
            + " as decoded",
            "result_no",
        )
    )
    row_count, quarantine = run_concurrently(
        spark,
        lambda: table.replace(merged_df),
        lambda: save(invalid_arrays, f"{output}/unusable_arrays"),
    )
    log.info(
        "The merged table holds %d results; %d arrays were unusable",
        row_count,
        quarantine.count,
    )
    return table.read().drop("result_no")


def _find_deleted_records(pages: DataFrame, comments: DataFrame) -> DataFrame:
    """Return ``record_no`` for records missing from a complete fetch of their video begun after their collection."""
    parsed_pages = parse_pages(
        ensure_parallelism(pages), "struct<id: string>"
    ).withColumn("items", F.col("items.id"))
    page_chains = materialize(follow_chain(parsed_pages.drop("page_token"), THREADS))
    complete_fetches = (
        page_chains.groupBy("video_id")
        .agg(
            F.min("fetched_at").alias("since"),
            F.expr("any(reason is null and next_token is null) as ended"),
        )
        .filter("ended")
    )
    records = comments.filter("comment_id is not null").select(
        "record_no", *_SHOWN, "collected_at"
    )
    deletion_candidates = join_lookup(records, complete_fetches, ["video_id"]).filter(
        "collected_at < since"
    )
    fetched_ids = page_chains.select(
        "video_id", F.explode("items").alias("comment_id")
    ).distinct()
    return join_lookup(deletion_candidates, fetched_ids, _SHOWN, "left_anti").select(
        "record_no"
    )


@staging_scope()
def prune_deleted(
    pages: DataFrame, comments: DataFrame, results: DataFrame, output: str
) -> PruneResult:
    """Write ``comments`` and ``results`` under ``output``, excluding comments deleted upstream.

    A deletion is inferred only from a complete page chain fetched entirely after the record was collected.
    A result is removed when all records of its comment are removed. Rows without a ``comment_id`` are always kept.
    """
    spark = comments.sparkSession
    deleted_records = materialize(_find_deleted_records(pages, comments))
    fully_deleted_comments = (
        comments.filter("comment_id is not null")
        .join(deleted_records.withColumn("deleted", F.lit(True)), "record_no", "left")
        .groupBy("comment_id")
        .agg(F.expr("count(deleted) = count(*) as wholly"))
        .filter("wholly")
    )
    retained_comments, retained_results, comment_count, result_count = run_concurrently(
        spark,
        lambda: save(
            comments.join(deleted_records, "record_no", "left_anti"),
            f"{output}/comments",
        ),
        lambda: save(
            join_lookup(results, fully_deleted_comments, ["comment_id"], "left_anti"),
            f"{output}/results",
        ),
        comments.count,
        results.count,
    )
    removed_counts = (
        comment_count - retained_comments.count,
        result_count - retained_results.count,
    )
    log.info("Removed %d deleted comments and %d of their results", *removed_counts)
    return PruneResult(retained_comments.rows, retained_results.rows, *removed_counts)
