"""Deterministic language detection."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.binding import let
from threadmill.functions.logits import argmax_label
from threadmill.functions.text import tokens
from threadmill.models.weights import WeightModel, load_weight_models
from threadmill.operators.scaling import with_column_evaluated_once
from threadmill.schemas import UNKNOWN_LANGUAGE


@dataclass(frozen=True)
class LanguageDetector:
    """Predicts the highest-scoring language from all ``features`` of a text, without a confidence threshold.

    A text whose features are all out of vocabulary is tagged ``unknown`` with a null score.
    """

    model: WeightModel
    features: Callable[[Column], Column] = tokens

    @classmethod
    def from_tables(
        cls,
        classes_df: DataFrame,
        weights_df: DataFrame,
        features: Callable[[Column], Column] = tokens,
    ) -> LanguageDetector:
        """Load the ``language`` task from the ``model_classes`` and ``model_weights`` tables."""
        return cls(
            load_weight_models(classes_df, weights_df, ["language"])["language"],
            features,
        )

    def tag(self, df: DataFrame, text_col: str = "comment") -> DataFrame:
        """Add ``lang`` and ``score`` columns for the text in ``text_col``."""
        scored_df = self.model.add_scores(df, self.features(F.col(text_col)), "_scores")
        tagged_df = with_column_evaluated_once(
            scored_df, "_verdict", self._with_verdict(F.struct(), F.col("_scores"))
        )
        return tagged_df.select(*df.columns, "_verdict.*")

    def tag_threads(self, pages_df: DataFrame) -> DataFrame:
        """Add ``lang`` and ``score`` fields to each element of the ``threads`` array in parsed pages."""
        if self.model.inline is not None:
            return with_column_evaluated_once(pages_df, "threads", self._tagged_threads)
        if self.model.parts == 1:
            scores = self.model.scores_of_each(
                F.transform("threads", lambda thread: self.features(thread.comment))
            )
            tagged = F.zip_with("threads", "_scores", self._with_verdict)
            return with_column_evaluated_once(
                pages_df.withColumn("_scores", scores), "threads", tagged
            ).drop("_scores")
        page_cols = [name for name in pages_df.columns if name != "threads"]
        tagged = self.tag(pages_df.select(*page_cols, F.inline_outer("threads")))
        thread = F.struct(*(name for name in tagged.columns if name not in page_cols))
        threads = F.sort_array(F.collect_set(F.when(F.isnotnull("item_no"), thread)))
        return tagged.groupBy(*page_cols).agg(threads.alias("threads"))

    @cached_property
    def _tagged_threads(self) -> Column:
        def tag_thread(thread: Column) -> Column:
            scores = self.model.scores(self.features(thread.comment))
            return let(
                scores, lambda bound_scores: self._with_verdict(thread, bound_scores)
            )

        return F.transform("threads", tag_thread)

    def _with_verdict(self, record: Column, scores: Column) -> Column:
        lang = F.coalesce(
            argmax_label(scores, self.model.labels), F.lit(UNKNOWN_LANGUAGE)
        )
        return record.withField("lang", lang).withField("score", F.array_max(scores))
