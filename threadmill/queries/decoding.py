"""Queries that decode logits from external models."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import decoding
from threadmill.plans.maintain import merge_outputs
from threadmill.queries.sql_terms import (
    LABEL_PIVOT_EXPRS,
    MODEL_OUTPUT_CTES,
    STORE_CTES,
)
from threadmill.sources.dataset import Dataset
from threadmill.sources.folders import scratch_folder


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class probabilities for each model output and classifier."""
    data = Dataset(spark, data_dir)
    return decoding.class_probabilities(data.table("model_outputs"), data.classes())


CLASS_PROBABILITIES_SQL = f"""WITH {MODEL_OUTPUT_CTES}
SELECT output_id, task, [p / list_sum(powers) FOR p IN powers] AS probabilities
FROM arrays LEFT JOIN decoded USING (output_id, task) WHERE task <> 'theme'"""


def top_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class and its logit margin for each model output and classifier."""
    data = Dataset(spark, data_dir)
    return decoding.top_classes(data.table("model_outputs"), data.classes())


TOP_CLASS_SQL = f"""WITH {MODEL_OUTPUT_CTES}
SELECT output_id, task, comment_id, label_pos, label,
       logits[best] - list_max(logits[:best - 1] || logits[best + 1:]) AS margin
FROM decoded WHERE task <> 'theme'"""


def top_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the theme with the highest entailment probability for each model output."""
    data = Dataset(spark, data_dir)
    return decoding.top_themes(data.table("model_outputs"), data.classes())


TOP_THEME_SQL = f"""WITH {MODEL_OUTPUT_CTES}
SELECT output_id, comment_id, label AS theme, 1 / (1 + exp(-logits[best])) AS score
FROM decoded WHERE task = 'theme'"""


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the four labels of each model output, returning null where a logit array is invalid."""
    data = Dataset(spark, data_dir)
    return decoding.decode_labels(
        data.table("model_outputs"), data.classes()
    ).distinct()


DECODE_LABELS_SQL = f"""WITH {MODEL_OUTPUT_CTES}
SELECT output_id, outputs.comment_id, scored_at, {LABEL_PIVOT_EXPRS}
FROM outputs LEFT JOIN decoded USING (output_id) GROUP BY ALL"""


def label_confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of external classifier confidence per label, in bins of width 0.1."""
    data = Dataset(spark, data_dir)
    return decoding.confidence_histogram(data.table("model_outputs"), data.classes())


LABEL_CONFIDENCE_HISTOGRAM_SQL = f"""WITH {MODEL_OUTPUT_CTES}
SELECT task, label, least(floor(10 * confidence), 9)::INT AS band, count(*) AS n,
       avg(confidence) AS mean_confidence
FROM (SELECT *, 1 / list_sum(powers) AS confidence FROM decoded WHERE newest AND task <> 'theme')
GROUP BY ALL"""


def merge_external_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge external model labels into the stored results and return one row of labels per comment."""
    data = Dataset(spark, data_dir)
    results = data.table("stored_results")
    outputs = data.table("model_outputs")
    return merge_outputs(results, outputs, data.classes(), scratch_folder(spark))


MERGE_EXTERNAL_LABELS_SQL = f"""WITH {MODEL_OUTPUT_CTES}, {STORE_CTES},
fresh AS (
    SELECT outputs.comment_id, output_id, count(task) AS n,
           map_from_entries(list((task, label)) FILTER (task IS NOT NULL)) AS labels
    FROM outputs LEFT JOIN decoded USING (output_id) WHERE outputs.newest GROUP BY ALL)
SELECT comment_id, coalesce(labels['sentiment'], sentiment) AS sentiment,
       coalesce(labels['emotion'], emotion) AS emotion,
       coalesce(labels['intention'], intention) AS intention, coalesce(labels['theme'], theme) AS theme,
       output_id, coalesce(n, 0)::INT AS decoded
FROM (FROM results WHERE comment_id IS NOT NULL) FULL JOIN fresh USING (comment_id)"""
