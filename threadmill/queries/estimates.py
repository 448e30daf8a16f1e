"""Approximate queries based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.models.labeller import model_inputs
from threadmill.operators import estimates
from threadmill.schemas import LABEL_TASKS
from threadmill.sources.dataset import Dataset


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct comment authors per video."""
    return estimates.estimate_distinct_authors(
        Dataset(spark, data_dir).table("thread_pages")
    )


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative number of distinct videos found per category and day."""
    data = Dataset(spark, data_dir)
    return estimates.estimate_category_reach(
        data.table("search_topics"), data.table("search_pages")
    )


def approx_token_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of comment length in tokens, per language."""
    data = Dataset(spark, data_dir)
    return estimates.estimate_length_quantiles(
        data.texts("thread_pages"), data.detector(), data.emoji()
    )


def approx_unweighted_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent tokens in the stored comments that have no weight in any labelling model."""
    data = Dataset(spark, data_dir)
    weights = data.table("model_weights").filter(F.col("task").isin(*LABEL_TASKS))
    valid_weights = weights.join(
        data.table("model_classes"), ["task", "label_pos"], "left_semi"
    )
    frequent_tokens = estimates.find_frequent_tokens(
        model_inputs(data.texts("stored_comments"), data.emoji())
    )
    return frequent_tokens.join(valid_weights, "token", "left_anti")


def sampled_language_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the language distribution from a random sample of 5000 threads."""
    data = Dataset(spark, data_dir)
    return estimates.sampled_language_shares(
        data.table("thread_pages"), data.detector()
    )
