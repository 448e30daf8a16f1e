"""Linear text models stored as tables of integer weights.

A class's score is its bias plus the weights of all token occurrences, in hundredths of a logit. Integer
addition is order-independent, so ties and labels never depend on partitioning.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import regex
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from threadmill.functions.binding import let
from threadmill.functions.constants import constant_array, constant_lookup
from threadmill.functions.text import TOKEN_PATTERN
from threadmill.limits import collect_if_small
from threadmill.models.classes import TaskClasses, load_classes
from threadmill.models.weight_sums import (
    build_broadcast_scorer,
    count_weight_shards,
    sum_weights_by_join,
)
from threadmill.operators.scaling import join_lookup
from threadmill.schemas import CLASSIFIER_TASKS
from threadmill.session import run_concurrently

HUNDREDTHS = 100

# Maximum number of tokens a model reads from a single text, and from a (text, candidate theme) pair.
TEXT_BUDGET = 512
PAIR_BUDGET = 128

# Size limits for inlining weights in the query plan. Larger models are broadcast, or joined if too large for one task.
MAX_INLINE_ROWS = 200_000
MAX_INLINE_CELLS = 200_000


@dataclass(frozen=True)
class WeightModel:
    """A linear model for one task.

    ``table`` has ``token``, ``label_pos`` and ``weight``. ``inline`` holds the same weights as one vector
    per token, if the model is small enough. ``budgets`` limits how many leading tokens are scored for each
    class; if it is empty, all tokens are scored.
    """

    classes: TaskClasses
    table: DataFrame
    inline: Mapping[str, Sequence[int]] | None
    budgets: tuple[int, ...] = ()

    @property
    def labels(self) -> tuple[str, ...]:
        return self.classes.labels

    def without_budget(self) -> WeightModel:
        """Return a copy of the model that scores texts without truncation."""
        return replace(self, budgets=())

    @cached_property
    def parts(self) -> int:
        """The number of shards needed to hold the weights. A single-shard model needs no shuffle."""
        return (
            1
            if self.inline is not None
            else count_weight_shards(_group_weights_by_token([self]))
        )

    @cached_property
    def _broadcast_scores(self) -> Callable[[Column], Column]:
        return build_broadcast_scorer(
            _group_weights_by_token([self]),
            self.classes.biases,
            _column_budgets([self]),
        )

    def scores(self, tokens: Column) -> Column:
        """Return one score per class, or null if no token has a weight. Requires an inline model."""
        return self._total(
            F.transform(tokens, constant_lookup(self.inline, "array<bigint>"))
        )

    def scores_of_each(self, texts: Column) -> Column:
        """Return :meth:`scores` for each token array in the array ``texts``. Requires a single-shard model."""
        return self._broadcast_scores(
            F.transform(texts, self._within_budget) if self.budgets else texts
        )

    def add_scores(self, texts: DataFrame, tokens: Column, output: str) -> DataFrame:
        """Add :meth:`scores` as the column ``output``, for a model of any size."""
        if self.inline is not None:
            return texts.withColumn(output, self.scores(tokens))
        if self.parts == 1:
            return texts.withColumn(
                output, F.explode(self.scores_of_each(F.array(tokens)))
            )
        return _add_joined_scores(texts, tokens, {output: self})

    def add_logits(self, texts: DataFrame, output: str) -> DataFrame:
        """Add one logit per class from the ``tokens`` column, falling back to the biases if no token is known."""
        scored = self.add_scores(texts, F.col("tokens"), output)
        return scored.withColumn(output, self.logits_of_scores(F.col(output)))

    def logits_of_vectors(self, vectors: Column) -> Column:
        """Compute logits for a text whose tokens are already mapped to their ``inline`` weight vectors."""
        return self.logits_of_scores(self._total(vectors))

    def logits_of_scores(self, scores: Column) -> Column:
        """Convert :meth:`scores` to logits."""
        return F.transform(
            F.coalesce(scores, self._biases()), lambda score: score / HUNDREDTHS
        )

    def _biases(self) -> Column:
        return constant_array(self.classes.biases, "bigint")

    def _within_budget(self, per_token: Column) -> Column:
        return F.slice(per_token, 1, max(self.budgets)) if self.budgets else per_token

    def _total(self, vectors: Column) -> Column:
        def add(acc: Column, vector: Column) -> Column:
            summed = F.zip_with(
                vector, F.coalesce(acc, self._biases()), lambda a, b: a + b
            )
            return F.coalesce(summed, acc)

        vectors = self._within_budget(vectors)
        if len(set(self.budgets)) > 1:
            vectors = F.transform(vectors, self._for_classes_still_reading)
        return F.aggregate(vectors, F.lit(None).cast("array<bigint>"), add)

    def _for_classes_still_reading(self, vector: Column, place: Column) -> Column:
        budgets = constant_array(self.budgets, "int")
        masked = F.zip_with(
            vector,
            budgets,
            lambda weight, budget: weight * (place < budget).cast("int"),
        )
        return F.when(place < min(self.budgets), vector).otherwise(masked)


def _group_weights_by_token(models: Sequence[WeightModel]) -> DataFrame:
    """Group ``weights`` by token, with ``columns`` indexing into the concatenated classes of all ``models``."""
    tables, offset = [], 0
    for model in models:
        position = F.array_position(
            constant_array(model.classes.positions, "int"), F.col("label_pos")
        )
        tables.append(
            model.table.select(
                "token", (offset + position - 1).cast("int").alias("column"), "weight"
            )
        )
        offset += len(model.labels)
    return (
        reduce(DataFrame.union, tables)
        .filter("token is not null")
        .groupBy("token")
        .agg(
            F.collect_list(
                F.struct("column", F.zeroifnull("weight").alias("weight"))
            ).alias("entries")
        )
        .selectExpr("token", "entries.column as columns", "entries.weight as weights")
    )


def _column_budgets(models: Sequence[WeightModel]) -> list[int]:
    return [
        budget
        for model in models
        for budget in model.budgets or [sys.maxsize] * len(model.labels)
    ]


def _add_joined_scores(
    texts: DataFrame, tokens: Column, models: Mapping[str, WeightModel]
) -> DataFrame:
    """Add scores for all ``models`` with one shared join, using a hash of each text's tokens as the join key."""
    model_list = list(models.values())
    if all(model.budgets for model in model_list):
        tokens = F.slice(tokens, 1, max(max(model.budgets) for model in model_list))
    keyed = texts.withColumn("_text", F.unhex(F.sha2(F.to_json(tokens), 256)))
    keyed_tokens = keyed.select("_text", tokens).toDF("key", "tokens")
    sums = sum_weights_by_join(
        keyed_tokens,
        _group_weights_by_token(model_list),
        _column_budgets(model_list),
        sum(model.parts for model in model_list),
    )
    scores, start = [], 1
    for model in model_list:
        model_sums = F.slice("sums", start, len(model.labels))
        biases = constant_array(model.classes.biases, "bigint")
        scores.append(F.zip_with(model_sums, biases, lambda a, b: a + b))
        start += len(model.labels)
    return join_lookup(
        keyed, sums.select("key", *scores).toDF("_text", *models), ["_text"], "left"
    ).drop("_text")


def add_joined_logits(texts: DataFrame, models: Mapping[str, WeightModel]) -> DataFrame:
    """Add a logits column per model, named by its key. Models may be any size; multi-shard ones share one join."""
    sharded_models = {name: model for name, model in models.items() if model.parts > 1}
    scored = (
        _add_joined_scores(texts, F.col("tokens"), sharded_models)
        if sharded_models
        else texts
    )
    for name, model in models.items():
        if name not in sharded_models:
            scored = model.add_scores(scored, F.col("tokens"), name)
    return scored.withColumns(
        {name: model.logits_of_scores(F.col(name)) for name, model in models.items()}
    )


def add_inline_logits(texts: DataFrame, models: Mapping[str, WeightModel]) -> DataFrame:
    """Add a logits column per inline model, named by its key. All models share one lookup per token."""
    by_token: dict[str, dict[str, Sequence[int]]] = {}
    for name, model in models.items():
        for token, vector in model.inline.items():
            by_token.setdefault(token, {})[name] = vector
    fields = ", ".join(f"`{name}`: array<bigint>" for name in models)

    def compute_logits(vectors: Column) -> Column:
        return F.struct(
            *(
                model.logits_of_vectors(vectors[name]).alias(name)
                for name, model in models.items()
            )
        )

    weights = F.transform("tokens", constant_lookup(by_token, f"struct<{fields}>"))
    return texts.withColumn("_logits", let(weights, compute_logits)).select(
        *texts.columns, "_logits.*"
    )


def _token_budgets(task: str, classes: TaskClasses) -> tuple[int, ...]:
    if task == "theme":
        lengths = (
            len(regex.findall(TOKEN_PATTERN, label.lower())) for label in classes.labels
        )
        return tuple(max(PAIR_BUDGET - length, 0) for length in lengths)
    return (TEXT_BUDGET,) * len(classes.labels) if task in CLASSIFIER_TASKS else ()


def _build_weight_vectors(
    rows: Sequence[Row] | None, task: str, classes: TaskClasses
) -> dict[str, list[int]] | None:
    """Map each of the task's tokens to its per-class weights, or return None if they are too large to inline."""
    if not classes.labels:
        return {}
    if rows is None:
        return None
    class_index = {position: i for i, position in enumerate(classes.positions)}
    vectors: dict[str, list[int]] = {}
    for row_task, token, position, weight in rows:
        if row_task == task and position in class_index:
            if token not in vectors:
                vectors[token] = [0] * len(class_index)
                if len(vectors) * len(class_index) > MAX_INLINE_CELLS:
                    return None
            vectors[token][class_index[position]] = weight
    return vectors


def load_weight_models(
    class_table: DataFrame,
    weight_table: DataFrame,
    tasks: Sequence[str],
    max_inline_rows: int = MAX_INLINE_ROWS,
) -> dict[str, WeightModel]:
    """Load the models for ``tasks`` from a ``model_classes`` and a ``model_weights`` table.

    A theme's score is its entailment logit minus its other logit, so its two weights are replaced by
    their difference and the theme model's logits are log-odds. Weights without a class are ignored.
    """
    weights = weight_table.filter(F.col("task").isin(*tasks)).selectExpr(
        "task",
        "token",
        "label_pos",
        "if(task = 'theme', weight - other_weight, weight) as weight",
    )
    classes, rows = run_concurrently(
        weights.sparkSession,
        lambda: load_classes(class_table),
        lambda: collect_if_small(weights, max_inline_rows),
    )

    def build_model(task: str) -> WeightModel:
        task_classes = classes[task]
        has_class = F.array_contains(
            constant_array(task_classes.positions, "int"), F.col("label_pos")
        )
        table = weights.filter((F.col("task") == task) & has_class)
        return WeightModel(
            task_classes,
            table,
            _build_weight_vectors(rows, task, task_classes),
            _token_budgets(task, task_classes),
        )

    return {task: build_model(task) for task in tasks}
