"""Incrementally refresh stored results while minimizing calls to expensive models."""

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.models.labeller import Labeller, add_labels, with_tokens
from threadmill.operators.scaling import join_lookup, with_column_evaluated_once
from threadmill.operators.versions import get_records_by_id, get_results_by_id
from threadmill.plans.portions import CheckpointInterval, portions
from threadmill.schemas import LABEL_TASKS, RESULT_COLUMNS
from threadmill.sources.folders import materialize, staging_scope
from threadmill.sources.tables import Table, save
from threadmill.sources.working_copy import TableWriter

log = logging.getLogger(__name__)

ACTIONS = ("unchecked", "relabelled", "repaired", "kept")
_NEW_LABELS_SCHEMA = "text_key binary, task string, label string"


class RelabelResult(NamedTuple):
    """The updated results, read back from storage, and the row count per action."""

    results: DataFrame
    actions: dict[str, int]


def _assign_actions(
    comments: DataFrame, results: DataFrame, labeller: Labeller
) -> DataFrame:
    """Add ``action`` and ``due_<task>`` flags to the current results, plus the ``text`` to score if any flag is set."""
    records = get_records_by_id(comments, "comment")
    texts = with_column_evaluated_once(
        records, "text", labeller.emoji.replace(F.col("comment"))
    ).select("comment_id", "text")
    joined = get_results_by_id(results, *RESULT_COLUMNS).join(
        texts, "comment_id", "left"
    )
    without_id = results.filter("comment_id is null").select(
        "result_no", *RESULT_COLUMNS
    )

    has_text = F.isnotnull("text")
    is_edited = F.expr("not comment <=> text")
    is_valid = {
        task: F.col(task).isin(*labeller.models[task].labels).eqNullSafe(True)
        for task in LABEL_TASKS
    }
    due_flags = {
        f"due_{task}": has_text & (is_edited | ~is_valid[task]) for task in LABEL_TASKS
    }
    is_stale = F.greatest(*due_flags.values())
    action = (
        F.when(~has_text, "unchecked")
        .when(is_edited, "relabelled")
        .when(is_stale, "repaired")
        .otherwise("kept")
    )
    text = F.when(is_stale, F.col("text"))
    return joined.unionByName(without_id, allowMissingColumns=True).withColumns(
        {
            **due_flags,
            "action": action,
            "text": text,
            "text_key": F.unhex(F.sha2(text, 256)),
        }
    )


def _group_labels_by_text(saved_labels: DataFrame) -> DataFrame:
    return saved_labels.groupBy("text_key").agg(
        F.expr("map_from_entries(collect_list((task, label))) as new_labels")
    )


def _find_pending_texts(stale: DataFrame, saved_labels: DataFrame) -> DataFrame:
    """Return one row per pending text, with the ``tasks`` that any of its results needs and that have no saved label."""
    due_tasks = F.array_compact(
        F.array(*(F.when(F.bool_or(f"due_{task}"), task) for task in LABEL_TASKS))
    )
    return (
        stale.groupBy("text_key")
        .agg(
            F.min("result_no").alias("result_no"),
            F.first("text").alias("comment"),
            due_tasks.alias("tasks"),
        )
        .join(_group_labels_by_text(saved_labels), "text_key", "left")
        .withColumn(
            "tasks",
            F.expr("array_except(tasks, coalesce(map_keys(new_labels), array()))"),
        )
        .filter("size(tasks) > 0")
        .drop("new_labels")
    )


def _answers(batch: DataFrame, labeller: Labeller) -> DataFrame:
    def predict_task(task: str) -> DataFrame:
        texts = with_tokens(batch.filter(F.array_contains("tasks", task)))
        labelled = add_labels(texts, {"label": labeller.models[task]})
        return labelled.select("text_key", F.lit(task).alias("task"), "label")

    return reduce(DataFrame.union, map(predict_task, LABEL_TASKS))


@staging_scope()
def relabel_stale(
    comments: DataFrame,
    results: DataFrame,
    labeller: Labeller,
    output: str,
    pace: CheckpointInterval = CheckpointInterval(),
) -> RelabelResult:
    """Refresh stale labels and write every current result, with its ``action``, to ``results`` under ``output``.

    A result is ``unchecked`` if its comment has no current record with non-null text. It is ``relabelled`` if that
    text, after emoji replacement, differs from the labelled text. Otherwise it is ``repaired`` if any label is not a
    class of its model, or else ``kept``. Each model scores only the distinct texts that need its label, once each.

    Predictions are checkpointed to ``new_labels`` in batches, and a rerun on the same ``output`` computes only the
    missing ones. Use a different output folder when the models change.
    """
    writer = TableWriter(
        Table(comments.sparkSession, f"{output}/new_labels", _NEW_LABELS_SCHEMA)
    )
    with_actions = materialize(_assign_actions(comments, results, labeller))
    stale = with_actions.filter("text_key is not null")
    unchanged = with_actions.filter("text_key is null")
    for batch in portions(
        _find_pending_texts(stale, writer.table.read()),
        "result_no",
        pace,
        labeller.first_portion_per_core,
    ):
        writer.append(_answers(batch, labeller))
        log.info("Saved %d new labels", writer.note["rows"])

    new_values = {
        task: F.expr(f"if(due_{task}, new_labels['{task}'], {task})")
        for task in LABEL_TASKS
    }
    with_new_labels = join_lookup(
        stale, _group_labels_by_text(writer.table.read()), ["text_key"]
    )
    columns = ("result_no", "comment_id", *RESULT_COLUMNS, "action")
    refreshed = with_new_labels.withColumns(
        {**new_values, "comment": F.col("text")}
    ).select(*columns)
    updated = save(
        unchanged.select(*columns).union(refreshed), f"{output}/results"
    ).rows
    action_counts = dict.fromkeys(ACTIONS, 0) | dict(
        updated.groupBy("action").count().collect()
    )
    log.info("Results by action: %s", action_counts)
    return RelabelResult(updated, action_counts)
