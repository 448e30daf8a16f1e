"""Decode the raw logits produced by external models.

An array is *valid* if it has exactly one finite entry per class of its task. Invalid arrays yield no prediction.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.binding import let
from threadmill.functions.constants import constant_lookup
from threadmill.functions.logits import (
    argmax_index,
    argmax_label,
    is_valid_logits,
    lead,
    pair_log_odds,
    sigmoid,
    softmax,
)
from threadmill.models.classes import TaskClasses
from threadmill.operators.scaling import with_column_evaluated_once
from threadmill.operators.versions import deduplicate_by_key, latest_per_key
from threadmill.schemas import CLASSIFIER_TASKS, LABEL_TASKS

CONFIDENCE_BANDS = 10
SCORING_ORDER = ("scored_at", "output_id")


def validated_logits(task: str, classes: Mapping[str, TaskClasses]) -> Column:
    """Return the task's logits as doubles (log-odds for theme pairs), or null if the array is invalid."""
    raw = F.col(f"{task}_logits")
    logits = pair_log_odds(raw) if task == "theme" else raw.cast("array<double>")
    return let(
        logits,
        lambda values: F.when(
            is_valid_logits(values, len(classes[task].labels)), values
        ),
    )


def _explode_classifiers(
    outputs: DataFrame, classes: Mapping[str, TaskClasses]
) -> DataFrame:
    task_structs = (
        F.struct(
            F.lit(task).alias("task"), validated_logits(task, classes).alias("logits")
        )
        for task in CLASSIFIER_TASKS
    )
    return outputs.select("output_id", "comment_id", F.inline(F.array(*task_structs)))


def _add_top_labels(
    outputs: DataFrame, classes: Mapping[str, TaskClasses]
) -> DataFrame:
    positions = constant_lookup(
        {task: classes[task].positions for task in CLASSIFIER_TASKS}, "array<int>"
    )
    labels = constant_lookup(
        {task: classes[task].labels for task in CLASSIFIER_TASKS}, "array<string>"
    )
    task = F.col("task")
    top_index = argmax_index(F.col("logits"))
    valid_outputs = _explode_classifiers(outputs, classes).filter("logits is not null")
    return valid_outputs.withColumns(
        {"label_pos": positions(task)[top_index], "label": labels(task)[top_index]}
    )


def _deduplicate_classifier_outputs(outputs: DataFrame) -> DataFrame:
    return deduplicate_by_key(outputs.drop("scored_at", "theme_logits"), "output_id")


def class_probabilities(
    outputs: DataFrame, classes: Mapping[str, TaskClasses]
) -> DataFrame:
    """Apply softmax to each output's three classifier arrays, returning null for invalid arrays."""
    task_logits = _explode_classifiers(
        _deduplicate_classifier_outputs(outputs), classes
    )
    return task_logits.select(
        "output_id", "task", softmax(F.col("logits")).alias("probabilities")
    )


def top_classes(outputs: DataFrame, classes: Mapping[str, TaskClasses]) -> DataFrame:
    """Return the predicted class of every valid classifier array and its ``margin`` over the runner-up."""
    predictions = _add_top_labels(_deduplicate_classifier_outputs(outputs), classes)
    margin = lead(F.col("logits")).alias("margin")
    return predictions.select(
        "output_id", "task", "comment_id", "label_pos", "label", margin
    )


def top_themes(outputs: DataFrame, classes: Mapping[str, TaskClasses]) -> DataFrame:
    """Return the theme with the highest entailment probability for every output with valid theme pairs."""
    log_odds = F.col("log_odds")
    validated = with_column_evaluated_once(
        outputs, "log_odds", validated_logits("theme", classes)
    )
    themes = validated.filter(log_odds.isNotNull()).select(
        "output_id",
        "comment_id",
        argmax_label(log_odds, classes["theme"].labels).alias("theme"),
        sigmoid(F.array_max(log_odds)).alias("score"),
    )
    return themes.distinct()


def confidence_histogram(
    outputs: DataFrame, classes: Mapping[str, TaskClasses]
) -> DataFrame:
    """Count each comment's latest output by predicted label and confidence bin of width 0.1."""
    latest_outputs = latest_per_key(
        outputs.drop("theme_logits"), ["comment_id"], SCORING_ORDER
    )
    band_sql = f"int(least(floor({CONFIDENCE_BANDS} * confidence), {CONFIDENCE_BANDS - 1})) as band"
    return (
        _add_top_labels(latest_outputs, classes)
        .withColumn("confidence", F.array_max(softmax(F.col("logits"))))
        .groupBy("task", "label", F.expr(band_sql))
        .agg(F.count("*").alias("n"), F.avg("confidence").alias("mean_confidence"))
    )


def decode_labels(outputs: DataFrame, classes: Mapping[str, TaskClasses]) -> DataFrame:
    """Replace each output's four arrays with their predicted labels, or null where an array is invalid."""
    labels = (
        let(
            validated_logits(task, classes),
            lambda logits: argmax_label(logits, classes[task].labels),
        ).alias(task)
        for task in LABEL_TASKS
    )
    return outputs.select("output_id", "comment_id", "scored_at", *labels)
