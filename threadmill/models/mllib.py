"""Labelling with a fitted MLlib classifier."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class FittedModel:
    """A wrapper for a fitted ``PipelineModel`` that reads the ``comment`` or ``tokens`` column.

    Raw predictions are treated as logits, which is exact for logistic regression and naive Bayes.
    ``labels`` lists the class names in index order.
    """

    labels: Sequence[str]
    fitted: Transformer
    raw_column: str = "rawPrediction"

    def add_logits(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the raw predictions as an array column, dropping the model's other output columns."""
        return self.fitted.transform(df).select(
            *df.columns, vector_to_array(self.raw_column).alias(output_col)
        )
