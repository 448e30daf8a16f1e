"""Train lightweight models, save them and evaluate the reloaded copies.

Every job writes ``model_classes`` and ``model_weights`` under its output folder. :func:`load_models`
loads them for a labeller, and :func:`load_detector` for a collection rule.
"""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.text import HAS_LETTERS_MARKER, char_ngrams_with_marker
from threadmill.models.classes import TaskClasses
from threadmill.models.labeller import Labeller, add_labels, with_tokens
from threadmill.models.language import LanguageDetector
from threadmill.models.training import ModelTables, train
from threadmill.models.weights import WeightModel, load_weight_models
from threadmill.operators.scaling import ensure_parallelism
from threadmill.operators.scoring import unpivot_tasks_sql
from threadmill.operators.versions import (
    get_current_results,
    get_records_by_id,
    get_results_by_id,
)
from threadmill.schemas import LABEL_TASKS, TABLE_SCHEMAS, UNKNOWN_LANGUAGE
from threadmill.session import run_concurrently
from threadmill.sources.folders import materialize, staging_scope
from threadmill.sources.tables import Table, save

log = logging.getLogger(__name__)

# Hold out every fifth row from training for evaluation.
HOLD_OUT_EVERY = 5


class TrainingResult(NamedTuple):
    """Model predictions and accuracy per task and class; a null ``expected`` marks a task's overall accuracy."""

    predictions: DataFrame
    accuracy: DataFrame


def _get_model_tables(spark: SparkSession, folder: str) -> list[Table]:
    return [
        Table(spark, f"{folder}/{name}", TABLE_SCHEMAS[name])
        for name in ("model_classes", "model_weights")
    ]


def _versions(table: Table) -> set[int]:
    return {commit.number for commit in table.writes()}


def load_models(
    spark: SparkSession, folder: str, tasks: Sequence[str]
) -> dict[str, WeightModel]:
    """Load the latest model version present in both tables under ``folder``, with input truncation disabled."""
    classes, weights = _get_model_tables(spark, folder)
    version = max(_versions(classes) & _versions(weights), default=None)
    if version is None:
        raise FileNotFoundError(f"no models are saved in {folder}")
    models = load_weight_models(
        classes.read_write(version), weights.read_write(version), tasks
    )
    return {task: model.without_budget() for task, model in models.items()}


def load_detector(spark: SparkSession, folder: str) -> LanguageDetector:
    """Load the latest language detector saved in ``folder``."""
    return LanguageDetector(
        load_models(spark, folder, ["language"])["language"], char_ngrams_with_marker
    )


def save_and_reload(
    tables: ModelTables, tasks: Sequence[str], output: str
) -> dict[str, WeightModel]:
    """Save newly trained models under ``output`` and reload them."""
    spark = tables.classes.sparkSession
    classes, weights = _get_model_tables(spark, output)
    version = max(_versions(classes) | _versions(weights), default=-1) + 1
    run_concurrently(
        spark,
        lambda: classes.replace(tables.classes, version),
        lambda: weights.replace(tables.weights, version),
    )
    return load_models(spark, output, tasks)


def _report_accuracy(comparisons: DataFrame, path: str) -> DataFrame:
    """Write and log how often ``predicted`` equals ``expected``."""
    accuracy = (
        comparisons.filter("expected is not null")
        .groupingSets([["task"], ["task", "expected"]], "task", "expected")
        .agg(
            F.count("*").alias("n"),
            F.expr("avg(int(predicted <=> expected)) as accuracy"),
        )
    )
    report = save(accuracy, path)
    for task, _, row_count, task_accuracy in report.rows.filter(
        "expected is null"
    ).collect():
        log.info(
            "%s: %.1f%% of %d rows agree; see %s for each class",
            task,
            100 * task_accuracy,
            row_count,
            report.path,
        )
    return report.rows


def _is_held_out(id_col: str) -> Column:
    return (F.pmod(id_col, F.lit(HOLD_OUT_EVERY)) == 0).alias("held_out")


@staging_scope()
def train_and_evaluate(
    results: DataFrame, classes: TaskClasses, task: str, output: str
) -> TrainingResult:
    """Train a model for one task from the current results with a label in ``classes``, then score them all.

    Writes ``predictions`` and the held-out ``accuracy``.
    """
    valid_results = get_current_results(results, "comment", task).filter(
        F.isnotnull("comment") & classes.contain(task)
    )
    dataset = valid_results.select(
        "result_no",
        F.col(task).alias("weak_label"),
        _is_held_out("result_no"),
        "comment",
    )
    tokenized_df = with_tokens(ensure_parallelism(materialize(dataset)))
    task_sql = f"'{task}' as task"
    examples = tokenized_df.filter("not held_out").selectExpr(
        task_sql, "weak_label as label", "tokens"
    )
    model = save_and_reload(train(examples), [task], output)[task]
    scored_df = add_labels(tokenized_df, {"predicted": model}).drop("comment", "tokens")
    predictions = save(scored_df, f"{output}/predictions").rows
    comparisons = predictions.filter("held_out").selectExpr(
        task_sql, "weak_label as expected", "predicted"
    )
    return TrainingResult(
        predictions, _report_accuracy(comparisons, f"{output}/accuracy")
    )


@staging_scope()
def train_label_models(
    results: DataFrame, classes: Mapping[str, TaskClasses], output: str
) -> dict[str, WeightModel]:
    """Train the four task models on all current results with non-null text and a label in the task's ``classes``."""
    valid_labels = {
        task: F.when(classes[task].contain(task), F.col(task)) for task in LABEL_TASKS
    }
    weak_labels = (
        get_current_results(results, "comment", *LABEL_TASKS)
        .filter("comment is not null")
        .withColumns(valid_labels)
    )
    examples = with_tokens(weak_labels).selectExpr(
        unpivot_tasks_sql(LABEL_TASKS, "{task} as label"), "tokens"
    )
    return save_and_reload(
        train(examples.filter("label is not null")), LABEL_TASKS, output
    )


@staging_scope()
def train_detector(samples: DataFrame, output: str) -> LanguageDetector:
    """Train a character n-gram language detector on all ``samples`` that have text and a language tag.

    Unless the training set is empty, any text containing a letter is assigned one of the training languages.
    """
    valid_samples = samples.filter("text is not null and lang is not null")
    examples = valid_samples.select(
        F.lit("language"), "lang", char_ngrams_with_marker("text")
    )
    classes, weights = train(examples.toDF("task", "label", "tokens"))
    # Keep the marker in the vocabulary with zero weight, so text in an unseen script falls back to the class biases.
    marker_weights = classes.select(
        "task", "label_pos", F.lit(HAS_LETTERS_MARKER), F.lit(0), F.lit(0)
    )
    weights = weights.filter(F.col("token") != HAS_LETTERS_MARKER).union(marker_weights)
    models = save_and_reload(ModelTables(classes, weights), ["language"], output)
    return LanguageDetector(models["language"], char_ngrams_with_marker)


def learn_languages(samples: DataFrame, output: str) -> TrainingResult:
    """Run :func:`train_detector` on the training split and predict the language of every sample with text.

    Writes ``predictions`` and the held-out ``accuracy``.
    """
    texts = samples.filter("text is not null").select(
        "sample_id", _is_held_out("sample_id"), "lang", "text"
    )
    detector = train_detector(texts.filter("not held_out"), output)
    task_sql = "'language' as task"
    tagged_df = detector.tag(texts.withColumnRenamed("lang", "given"), "text")
    scored_df = tagged_df.selectExpr(
        "sample_id", "held_out", "given as lang", "lang as predicted"
    )
    predictions = save(scored_df, f"{output}/predictions").rows
    eval_df = predictions.filter(f"held_out and predicted != '{UNKNOWN_LANGUAGE}'")
    comparisons = eval_df.selectExpr(task_sql, "lang as expected", "predicted")
    return TrainingResult(
        predictions, _report_accuracy(comparisons, f"{output}/accuracy")
    )


def _find_unlabelled(comments: DataFrame, results: DataFrame) -> DataFrame:
    columns = ("record_no", "comment_id", "comment")
    joined_df = get_records_by_id(comments, "comment").join(
        get_results_by_id(results), "comment_id", "left"
    )
    return (
        joined_df.filter("result_no is null")
        .select(*columns)
        .union(comments.filter("comment_id is null").select(*columns))
    )


@staging_scope()
def backfill_labels(
    comments: DataFrame,
    results: DataFrame,
    classes: Mapping[str, TaskClasses],
    checker: Labeller,
    output: str,
) -> TrainingResult:
    """Train the four task models on the current results and label the current comments that have no result.

    New labels are written to ``learned_labels``, separately from the results. The ``checker`` models are used
    only for comparison: ``agreement`` reports how often they predict the same label.
    """
    trained_models, unlabelled_df = run_concurrently(
        comments.sparkSession,
        lambda: train_label_models(results, classes, output),
        lambda: materialize(_find_unlabelled(comments, results)),
    )
    reference_models = {f"checked_{task}": checker.models[task] for task in LABEL_TASKS}
    labelled_df = materialize(
        Labeller(checker.emoji, trained_models | reference_models)
        .label(ensure_parallelism(unlabelled_df))
        .drop("comment")
    )
    comparison_sql = unpivot_tasks_sql(
        LABEL_TASKS, "checked_{task} as expected, {task} as predicted"
    )
    labels, agreement = run_concurrently(
        comments.sparkSession,
        lambda: save(
            labelled_df.select("record_no", "comment_id", *LABEL_TASKS),
            f"{output}/learned_labels",
        ),
        lambda: _report_accuracy(
            labelled_df.selectExpr(comparison_sql), f"{output}/agreement"
        ),
    )
    return TrainingResult(labels.rows, agreement)
