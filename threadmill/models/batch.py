"""Batch inference for Python models that map texts to logits."""

import sys
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import regex
from numpy.typing import ArrayLike
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.text import TOKEN_PATTERN
from threadmill.limits import require_positive
from threadmill.models.weights import HUNDREDTHS, WeightModel
from threadmill.operators.scaling import with_column_evaluated_once

# Pickle this module by value so the package does not need to be installed on workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_SIZE = 8

Predict = Callable[[list[str]], ArrayLike]
PredictPairs = Callable[[list[tuple[str, str]]], ArrayLike]


def predict_in_batches(
    predict: Predict, texts: list[str], num_classes: int, batch_size: int
) -> np.ndarray:
    """Return one row of logits per text, batching texts by length to reduce padding."""
    logits = np.empty((len(texts), num_classes))
    sorted_indices = np.argsort([len(text) for text in texts], kind="stable")
    for start in range(0, len(texts), batch_size):
        batch_indices = sorted_indices[start : start + batch_size]
        batch_logits = np.asarray(
            predict([texts[index] for index in batch_indices]), dtype=np.float64
        )
        if batch_logits.shape != (len(batch_indices), num_classes):
            raise ValueError(
                f"expected logits of shape {(len(batch_indices), num_classes)}, got {batch_logits.shape}"
            )
        logits[batch_indices] = batch_logits
    if not np.isfinite(logits).all():
        raise ValueError("the model returned a logit that is not finite")
    return logits


class BatchModel:
    """A wrapper that runs a user-defined model in batches on Python workers.

    ``load`` is called once per Python worker. It returns a function that maps a list of at most
    ``batch_size`` texts to one row of logits per text, in the order of ``labels``.
    """

    def __init__(
        self,
        labels: Sequence[str],
        load: Callable[[], Predict],
        batch_size: int = BATCH_SIZE,
    ):
        require_positive(batch_size=batch_size)
        self.labels = tuple(labels)
        self.batch_size = batch_size
        self._load = load
        self._slot: Broadcast | None = None

    def add_logits(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the logits for the ``comment`` column as ``output_col``."""
        return add_worker_logits(df, {output_col: self})

    def logits(self, spark: SparkSession) -> Column:
        """Return a UDF expression that computes logits for the ``comment`` column."""
        if self._slot is None:
            # Workers cache broadcast values across tasks, so storing the loaded model in one avoids reloading it.
            self._slot = spark.sparkContext.broadcast(
                {"load": cloudpickle.dumps(self._load)}
            )
        model_cache = self._slot
        num_classes = len(self.labels)
        batch_size = self.batch_size

        @F.arrow_udf("array<double>")
        def batch_logits(comments: pa.Array) -> pa.Array:
            if "predict" not in model_cache.value:
                model_cache.value["predict"] = cloudpickle.loads(
                    model_cache.value["load"]
                )()
            logits = predict_in_batches(
                model_cache.value["predict"],
                comments.to_pylist(),
                num_classes,
                batch_size,
            )
            offsets = np.arange(len(logits) + 1, dtype=np.int32) * num_classes
            return pa.ListArray.from_arrays(offsets, logits.ravel())

        return batch_logits("comment")


def add_worker_logits(df: DataFrame, models: Mapping[str, BatchModel]) -> DataFrame:
    """Add each model's logits for ``comment``, in a column named by its key.

    Each task sends its texts once, to a single Python worker that runs all the models. A separate step per model would
    need one worker per model per core, and since Spark assigns workers arbitrarily, each would load every model.
    """
    # Spark cannot plan a Python UDF whose argument contains lambda expressions, as emoji replacement does.
    input_df = with_column_evaluated_once(df, "comment", F.col("comment"))
    return input_df.withColumns(
        {
            output_col: model.logits(df.sparkSession)
            for output_col, model in models.items()
        }
    )


def build_entailment_model(
    candidate_labels: Sequence[str],
    load: Callable[[], PredictPairs],
    entailment_index: int = 0,
    template: str = "{}",
    batch_size: int = 1,
) -> BatchModel:
    """Build a zero-shot theme classifier from a model that scores (text, hypothesis) pairs (Yin, Hay and Roth, 2019).

    Each text is paired with every candidate label, formatted with ``template``. A label's logit is the
    log-odds of the class at ``entailment_index`` for that pair. ``batch_size`` counts texts, not pairs.
    """
    hypotheses = [template.format(label) for label in candidate_labels]

    def load_theme_model() -> Predict:
        predict_pairs = load()

        def predict(texts: list[str]) -> np.ndarray:
            pairs = [(text, hypothesis) for text in texts for hypothesis in hypotheses]
            logits = np.asarray(predict_pairs(pairs), dtype=np.float64)
            non_entailment_logits = np.logaddexp.reduce(
                np.delete(logits, entailment_index, axis=1), axis=1
            )
            return (logits[:, entailment_index] - non_entailment_logits).reshape(
                len(texts), len(hypotheses)
            )

        return predict

    return BatchModel(candidate_labels, load_theme_model, batch_size)


def to_batch_model(
    models: Sequence[WeightModel], batch_size: int = BATCH_SIZE
) -> BatchModel:
    """Combine weight models into one NumPy batch model that concatenates their logits.

    Also serves as a reference implementation for custom models. Raises ``ValueError`` if a model is too large
    to send to the workers or the token budgets differ.
    """
    budgets = {
        budget for model in models if model.labels for budget in model.budgets or [None]
    }
    if len(budgets) > 1 or any(model.inline is None for model in models):
        raise ValueError(
            "only weight models that fit into a task and share one budget can run in batches"
        )
    model_params = [(model.classes.biases, dict(model.inline)) for model in models]
    budget = min(budgets, default=0)

    def load() -> Predict:
        tokenize = regex.compile(TOKEN_PATTERN).findall
        vocab = sorted({token for _, vectors in model_params for token in vectors})
        token_to_row = {token: row for row, token in enumerate(vocab, start=1)}
        weight_matrix = np.hstack(
            [
                [biases, *(vectors.get(token, [0] * len(biases)) for token in vocab)]
                for biases, vectors in model_params
            ]
        )

        def predict(texts: list[str]) -> np.ndarray:
            offsets, row_indices = [], []
            for text in texts:
                offsets.append(len(row_indices))
                row_indices += [
                    0,
                    *filter(
                        None, map(token_to_row.get, tokenize(text.lower())[:budget])
                    ),
                ]
            return np.add.reduceat(weight_matrix[row_indices], offsets) / HUNDREDTHS

        return predict

    return BatchModel(
        [label for model in models for label in model.labels], load, batch_size
    )


def to_entailment_model(model: WeightModel, batch_size: int = BATCH_SIZE) -> BatchModel:
    """Convert a theme weight model to a NumPy batch model that scores (text, theme) pairs.

    Also serves as a reference implementation for custom entailment models.
    """
    if model.inline is None:
        raise ValueError("only a weight model that fits into a task can run in batches")
    labels = model.labels
    biases = model.classes.biases
    vectors = dict(model.inline)
    budgets = model.budgets or (sys.maxsize,) * len(labels)

    def load() -> PredictPairs:
        tokenize = regex.compile(TOKEN_PATTERN).findall
        zero_vector = [0] * len(labels)

        def compute_theme_logits(text: str) -> dict[str, float]:
            tokens = tokenize(text.lower())[: max(budgets)]
            cumulative_scores = np.cumsum(
                [biases, *(vectors.get(token, zero_vector) for token in tokens)], axis=0
            )
            scores = (
                cumulative_scores[
                    np.minimum(budgets, len(tokens)), np.arange(len(labels))
                ]
                / HUNDREDTHS
            )
            return {
                label: score for score, label in sorted(zip(scores.tolist(), labels))
            }

        def predict(pairs: list[tuple[str, str]]) -> np.ndarray:
            logits_by_text = {text: compute_theme_logits(text) for text in dict(pairs)}
            return np.reshape(
                [(logits_by_text[text][theme], 0) for text, theme in pairs], (-1, 2)
            )

        return predict

    return build_entailment_model(labels, load, batch_size=batch_size)


def to_batch_models(
    models: Mapping[str, WeightModel], batch_size: int = BATCH_SIZE
) -> dict[str, BatchModel]:
    """Convert each task's weight model to a ``BatchModel``."""
    return {
        task: (
            to_entailment_model(model, batch_size)
            if task == "theme"
            else to_batch_model([model], batch_size)
        )
        for task, model in models.items()
    }


def add_batched_logits(
    df: DataFrame, models: Mapping[str, WeightModel], batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add a ``<key>_logits`` column per model. Each text is sent to Python and tokenized only once."""
    logit_cols, start = {}, 1
    for name, model in models.items():
        logit_cols[f"{name}_logits"] = F.slice("_logits", start, len(model.labels))
        start += len(model.labels)
    scored_df = to_batch_model(list(models.values()), batch_size).add_logits(
        df, "_logits"
    )
    return scored_df.withColumns(logit_cols).drop("_logits")
