"""Queries that train lightweight models on annotated samples and weak labels."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.models.labeller import Labeller
from threadmill.operators.collection import CollectionRule
from threadmill.plans import collect, learn, themes
from threadmill.session import run_concurrently
from threadmill.sources.dataset import Dataset
from threadmill.sources.folders import scratch_folder
from threadmill.streaming.collection import collect_capped


def learn_language_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language detector on the manually annotated samples and predict each sample's language."""
    samples = Dataset(spark, data_dir).texts("language_samples")
    return learn.learn_languages(samples, scratch_folder(spark)).predictions.drop(
        "lang"
    )


def collect_with_learned_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language detector and return the threads scanned up to each listed video's 1000th English one."""
    data = Dataset(spark, data_dir)
    output_dir = scratch_folder(spark)
    rule = CollectionRule(
        learn.train_detector(data.texts("language_samples"), f"{output_dir}/detector")
    )
    trace = collect.collect_with_trace(
        data.table("video_id_lines"), data.texts("thread_pages"), rule, output_dir
    )
    return trace.rows.drop("kept_before").withColumnRenamed("lang", "predicted")


def _train_and_predict(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    results = data.table("stored_results")
    classes = data.classes()[task]
    return learn.train_and_evaluate(
        results, classes, task, scratch_folder(spark)
    ).predictions


def learn_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model on weak labels and return each result's weak and predicted star ratings."""
    return _train_and_predict(spark, data_dir, "sentiment")


def learn_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an emotion model on weak labels and return each result's weak and predicted labels."""
    return _train_and_predict(spark, data_dir, "emotion")


def learn_intention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an intent model on weak labels and return each result's weak and predicted labels."""
    return _train_and_predict(spark, data_dir, "intention")


def learn_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a theme model on weak labels and return each result's weak and predicted labels."""
    return _train_and_predict(spark, data_dir, "theme")


def learned_label_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train models and backfill all four labels for current comments that have no result."""
    data = Dataset(spark, data_dir)
    reference_labeller = data.labeller()
    classes = {task: model.classes for task, model in reference_labeller.models.items()}
    comments = data.table("stored_comments")
    results = data.table("stored_results")
    return learn.backfill_labels(
        comments, results, classes, reference_labeller, scratch_folder(spark)
    ).predictions


def stream_pages_to_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train four models, then label each video's first 1000 English comments from the page stream."""
    data = Dataset(spark, data_dir)
    output_dir = scratch_folder(spark)
    rule, emoji, models = run_concurrently(
        spark,
        data.english_rule,
        data.emoji,
        lambda: learn.train_label_models(
            data.table("stored_results"), data.classes(), f"{output_dir}/models"
        ),
    )
    job = collect_capped(
        data.stream("thread_pages"), rule, output_dir, labeller=Labeller(emoji, models)
    )
    return job.result().drop("page_no", "item_no")


def discover_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster comments without labels and return each cluster's size, keywords and a representative comment."""
    data = Dataset(spark, data_dir)
    return themes.discover_themes(
        data.table("stored_comments"), data.emoji(), scratch_folder(spark)
    )
