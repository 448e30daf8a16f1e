"""Comment labelling with a pluggable model for each task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.emoji import EmojiNames
from threadmill.functions.logits import argmax_label
from threadmill.functions.text import tokens
from threadmill.models.batch import BatchModel, add_worker_logits
from threadmill.models.weights import (
    WeightModel,
    add_joined_logits,
    add_inline_logits,
    load_weight_models,
)
from threadmill.operators.scaling import with_column_evaluated_once
from threadmill.schemas import LABEL_TASKS
from threadmill.session import run_concurrently

# Initial rows per core, before throughput is measured: FAST for weight models, SLOW for models of unknown cost.
FAST_CHUNK_ROWS = 25_000
SLOW_CHUNK_ROWS = 32


class TextModel(Protocol):
    """The interface for labelling models. A theme model's logits are log-odds of entailment."""

    @property
    def labels(self) -> Sequence[str]:
        """The class names, in the order of the logits."""

    def add_logits(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an ``array<double>`` column of logits, computed from the ``comment`` or ``tokens`` column."""


def with_tokens(df: DataFrame) -> DataFrame:
    """Tokenize ``comment`` into a ``tokens`` column."""
    return df.withColumn("tokens", tokens("comment"))


def add_logits(df: DataFrame, models: Mapping[str, TextModel]) -> DataFrame:
    """Add a ``<key>_logits`` column per model to a tokenized DataFrame."""
    models_by_col = {f"{name}_logits": model for name, model in models.items()}
    weight_models = {
        column: model
        for column, model in models_by_col.items()
        if isinstance(model, WeightModel)
    }
    inline_models = {
        column: model
        for column, model in weight_models.items()
        if model.inline is not None
    }
    join_models = {
        column: model for column, model in weight_models.items() if model.inline is None
    }
    batch_models = {
        column: model
        for column, model in models_by_col.items()
        if isinstance(model, BatchModel)
    }
    scored_df = add_joined_logits(df, join_models) if join_models else df
    scored_df = (
        add_worker_logits(scored_df, batch_models) if batch_models else scored_df
    )
    scored_df = (
        add_inline_logits(scored_df, inline_models)
        if len(inline_models) > 1
        else scored_df
    )
    for column, model in models_by_col.items():
        if column not in scored_df.columns:
            scored_df = model.add_logits(scored_df, column)
    return scored_df.select(*df.columns, *models_by_col)


def add_labels(df: DataFrame, models: Mapping[str, TextModel]) -> DataFrame:
    """Add each model's predicted label to a tokenized DataFrame, in a column named by its key."""
    label_cols = (
        argmax_label(F.col(f"{name}_logits"), model.labels).alias(name)
        for name, model in models.items()
    )
    labelled_df = with_column_evaluated_once(
        add_logits(df, models), "_labels", F.struct(*label_cols)
    )
    return labelled_df.select(*df.columns, "_labels.*")


@dataclass(frozen=True)
class Labeller:
    """Labels comments using emoji names and one model per task. Inline and batch models require no shuffle."""

    emoji: EmojiNames
    models: Mapping[str, TextModel]

    @classmethod
    def from_tables(
        cls,
        emoji_df: DataFrame,
        classes_df: DataFrame,
        weights_df: DataFrame,
        tasks: Sequence[str] = LABEL_TASKS,
    ) -> Labeller:
        """Build a labeller from the ``emoji_names``, ``model_classes`` and ``model_weights`` tables."""
        emoji_names, models = run_concurrently(
            emoji_df.sparkSession,
            lambda: EmojiNames.from_table(emoji_df),
            lambda: load_weight_models(classes_df, weights_df, tasks),
        )
        return cls(emoji_names, models)

    @property
    def first_portion_per_core(self) -> int:
        """The number of texts to label per core before the first write."""
        all_weight_models = all(
            isinstance(model, WeightModel) for model in self.models.values()
        )
        return FAST_CHUNK_ROWS if all_weight_models else SLOW_CHUNK_ROWS

    @property
    def is_projection(self) -> bool:
        """Whether labelling is a row-wise projection with no join, which is required for streaming."""
        return not any(
            isinstance(model, WeightModel) and model.inline is None
            for model in self.models.values()
        )

    def logits(self, comments_df: DataFrame) -> DataFrame:
        """Drop null comments, replace emoji and add a ``<task>_logits`` column per task."""
        return add_logits(model_inputs(comments_df, self.emoji), self.models).drop(
            "tokens"
        )

    def label(self, comments_df: DataFrame) -> DataFrame:
        """Drop null comments, replace emoji and add a label column per task."""
        return add_labels(model_inputs(comments_df, self.emoji), self.models).drop(
            "tokens"
        )


def model_inputs(comments_df: DataFrame, emoji_names: EmojiNames) -> DataFrame:
    """Drop rows with a null ``comment``, replace emoji and add ``tokens``. Empty comments are kept."""
    non_null_df = comments_df.filter("comment is not null")
    return with_tokens(
        non_null_df.withColumn("comment", emoji_names.replace(F.col("comment")))
    )
