"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a small latent vector, and each pair of terms in a text contributes the dot
product of their vectors. This lets the model learn that a word is harmless alone but abusive alongside a group's
name. All terms in the labelled texts are used as features, however rare; regularization prevents overfitting.

The number of pairs grows quadratically with text length, so the model scores fixed-size sliding *windows*.
A text's score is the maximum over its windows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.limits import require_positive
from threadmill.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    distinct,
    parent_indices,
    ranges,
    splitmix64,
)
from threadmill.llm.samples import sample_labelled_docs
from threadmill.llm.tasks import (
    Columns,
    map_batches,
    load_once_per_worker,
    shuffle_cleanup,
    chunk_texts,
    with_text_columns,
)
from threadmill.llm.words import ALPHANUMERIC, TokenizedBatch, hash_words
from threadmill.sources.folders import materialize, staging_scope

MAX_LABELLED_ROWS = 20_000
MAX_SHARDS = 8
SHARD_BYTES = 12 * 1024 * 1024
# Window stride in words. The window size is twice the stride.
WINDOW_STEP = 128
STEM_BYTES = (4, 5, 6, 7)
# Large enough to make hash collisions rare. A model stores only buckets that occur in its training data.
TERM_BUCKETS = 1 << 24

_STEPS = 300
_STEPS_PER_CHOICE = 50
_STEP_ROWS = 256
_LEARNING_RATE = 0.15
_DROPOUT = 0.6
_WEIGHT_PENALTY = 0.1
_FACTOR_PENALTY = 1.0
_NEGLIGIBLE = 1e-3
_PORTION_BYTES, _ROWS_AT_ONCE = 1024 * 1024, 1024


def _extract_terms(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word and its prefix stems (shared by inflections), with their word indices."""
    word_bytes, offsets = get_bytes_and_offsets(vocabulary)
    padded = np.append(word_bytes, np.zeros(8, np.uint8))
    prefixes = np.ndarray(len(word_bytes), "<u8", padded, strides=1)[offsets[:-1]]
    hashes = [
        hash_words(vocabulary),
        *(splitmix64(prefixes & (1 << 8 * size) - 1) for size in STEM_BYTES),
    ]
    word_ids, term_types = np.nonzero(
        np.diff(offsets)[:, None] >= np.array([0, *STEM_BYTES])
    )
    return (np.stack(hashes)[term_types, word_ids] % TERM_BUCKETS).view(
        np.int64
    ), word_ids


def _windows(words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (window, word) pairs and per-text window offsets. Every text has at least one window."""
    offsets = lengths_to_offsets(np.maximum((words.counts - 1) // WINDOW_STEP, 1))
    text_ids = parent_indices(offsets)
    starts = words.bounds[text_ids] + WINDOW_STEP * (
        np.arange(len(text_ids)) - offsets[text_ids]
    )
    sizes = np.minimum(words.bounds[text_ids + 1] - starts, 2 * WINDOW_STEP)
    return (
        *np.divmod(
            distinct(
                parent_indices(lengths_to_offsets(sizes)) << 32
                | words.ids[ranges(starts, sizes)]
            ),
            1 << 32,
        ),
        offsets,
    )


@dataclass(frozen=True)
class _SparseBinaryMatrix:
    """A binary matrix in CSR format: ``columns`` holds the nonzero column indices and ``bounds`` the row offsets."""

    columns: np.ndarray
    bounds: np.ndarray

    def __matmul__(self, values: np.ndarray) -> np.ndarray:
        result = np.zeros((len(self.bounds) - 1, *values.shape[1:]))
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        for batch_start in range(0, len(nonempty_rows), _ROWS_AT_ONCE):
            rows = nonempty_rows[batch_start : batch_start + _ROWS_AT_ONCE]
            start = self.bounds[rows[0]]
            stop = self.bounds[rows[-1] + 1]
            batch_values = values.take(self.columns[start:stop], axis=0)
            result[rows] = np.add.reduceat(
                batch_values, self.bounds[rows] - start, dtype=np.float64
            )
        return result


def _build_feature_matrix(
    texts: pa.Array, known: np.ndarray | None = None
) -> tuple[_SparseBinaryMatrix, np.ndarray]:
    """Return the window-by-term matrix and per-text window offsets.

    Columns are hash buckets or, if the sorted ``known`` buckets are given, indices into them.
    """
    words = TokenizedBatch(texts, ALPHANUMERIC)
    terms, term_word_ids = _extract_terms(words.vocabulary)
    if known is not None:
        indices = np.searchsorted(known, terms)
        is_known = np.append(known, -1)[indices] == terms
        terms = indices[is_known]
        term_word_ids = term_word_ids[is_known]
    window_ids, word_ids, text_offsets = _windows(words)
    term_offsets = np.searchsorted(term_word_ids, np.arange(len(words.vocabulary) + 1))
    counts = np.diff(term_offsets)[word_ids]
    window_ids, term_ids = np.divmod(
        distinct(
            np.repeat(window_ids, counts) << 32
            | terms[ranges(term_offsets[word_ids], counts)]
        ),
        1 << 32,
    )
    return (
        _SparseBinaryMatrix(
            term_ids.astype(np.int32),
            lengths_to_offsets(np.bincount(window_ids, minlength=text_offsets[-1])),
        ),
        text_offsets,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a bias, plus a linear weight and a latent vector for each of the sorted term buckets."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @cached_property
    def _own(self) -> np.ndarray:
        return self.weights - 0.5 * np.einsum("ij,ij->i", self.factors, self.factors)

    def logits(self, features: _SparseBinaryMatrix | np.ndarray) -> np.ndarray:
        """Return each row's logit, computing the pairwise interactions as ``(|sum(v)|^2 - sum(|v|^2)) / 2``."""
        return (
            self.bias
            + features @ self._own
            + 0.5 * np.square(features @ self.factors).sum(axis=1)
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features, text_offsets = _build_feature_matrix(texts, self.terms)
        return _sigmoid(
            np.maximum.reduceat(self.logits(features), text_offsets[:-1])
        ).round(12)


def _average_models(models: Sequence[FactorizationMachine]) -> FactorizationMachine:
    """Merge ``models`` into one that outputs the mean of their logits. Latent vectors are scaled and concatenated."""
    terms = distinct(np.concatenate([model.terms for model in models]))
    weights = np.zeros(len(terms), np.float32)
    factors = np.zeros(
        (len(terms), len(models), models[0].factors.shape[1]), np.float32
    )
    for model_index, model in enumerate(models):
        indices = np.searchsorted(terms, model.terms)
        weights[indices] += model.weights / len(models)
        factors[indices, model_index] = model.factors / math.sqrt(len(models))
    bias = np.mean([model.bias for model in models], axis=0)
    return FactorizationMachine(
        terms, bias, weights, factors.reshape(len(terms), math.prod(factors.shape[1:]))
    )


def _cumulative_window_weights(
    logits: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the cumulative sum of the per-text softmax over windows. Values for text n lie between n and n + 1."""
    text_ids = parent_indices(text_offsets)
    exp_logits = np.exp(
        logits - np.maximum.reduceat(logits, text_offsets[:-1])[text_ids]
    )
    return np.cumsum(
        exp_logits / np.add.reduceat(exp_logits, text_offsets[:-1])[text_ids]
    )


def _adam_update(
    moments: np.ndarray, rows: np.ndarray, gradient: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Update both Adam moments for ``rows`` in place and return the first moment and adaptive learning rate."""
    first_moment, second_moment = moments.take(rows, axis=1)
    first_moment += 0.1 * (gradient - first_moment)
    second_moment += 0.01 * (np.square(gradient) - second_moment)
    moments[0][rows], moments[1][rows] = first_moment, second_moment
    lr = (
        _LEARNING_RATE * (1 - step / _STEPS) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
    )
    return first_moment, lr / (np.sqrt(second_moment) + 1e-4)


def _minimize_loss(
    model: FactorizationMachine,
    windows: _SparseBinaryMatrix,
    text_offsets: np.ndarray,
    labels: np.ndarray,
) -> None:
    """Minimize the regularized log loss in place with proximal Adam. Each step updates only its mini-batch's terms.

    Labels are per text, so each step samples one window per text, weighted towards those scoring highest so far.

    Penalties scale with the square root of a term's frequency, as its gradient noise does, and the L1 penalty on
    the weights also scales with the residual error. The many pairs of rare terms in a window could memorize it,
    so latent vectors get a higher L2 penalty and a lower learning rate the more terms they co-occur with.

    Term dropout is applied to every other row, so that a single insult is detected even though most toxic texts
    contain several. The remaining rows keep all their terms, as they do at inference time.
    """
    rng = np.random.default_rng(0)
    lengths = np.diff(windows.bounds)
    window_weights = np.repeat(1 / np.diff(text_offsets), np.diff(text_offsets))
    frequency = np.bincount(windows.columns, np.repeat(window_weights, lengths))
    mean_cooccurrences = (
        np.bincount(windows.columns, np.repeat(window_weights * lengths, lengths))
        / frequency
    )
    frequency = np.maximum(frequency, 1)
    bias_moments, weight_moments, factor_moments = (
        np.zeros((2, *values.shape), np.float32)
        for values in (model.bias, model.weights, model.factors)
    )
    for step in range(1, _STEPS + 1):
        if step % _STEPS_PER_CHOICE == 1:
            cumulative_weights = _cumulative_window_weights(
                replace(model).logits(windows), text_offsets
            )
        text_ids = rng.integers(len(labels), size=_STEP_ROWS)
        window_ids = np.searchsorted(
            cumulative_weights, text_ids + rng.random(_STEP_ROWS)
        ).clip(text_offsets[text_ids], text_offsets[text_ids + 1] - 1)
        row_ids, term_ids = (
            parent_indices(lengths_to_offsets(lengths[window_ids])),
            windows.columns[ranges(windows.bounds[window_ids], lengths[window_ids])],
        )
        keep_mask = rng.random(len(row_ids)) >= _DROPOUT * (row_ids & 1)
        row_ids, (batch_terms, term_ids, counts) = row_ids[keep_mask], np.unique(
            term_ids[keep_mask], return_inverse=True, return_counts=True
        )
        features = _SparseBinaryMatrix(
            term_ids, lengths_to_offsets(np.bincount(row_ids, minlength=_STEP_ROWS))
        )
        weights = model.weights[batch_terms]
        factors = model.factors.take(batch_terms, axis=0)

        logits = FactorizationMachine(
            model.terms[batch_terms], model.bias, weights, factors
        ).logits(features)
        error = (_sigmoid(logits) - labels[text_ids]) / _STEP_ROWS
        row_grads = (error, *(error * (features @ factors).T))
        weight_grad, interaction_grad = np.hsplit(
            np.stack([np.bincount(term_ids, grad[row_ids]) for grad in row_grads], 1),
            [1],
        )
        # Spread each term's penalty across its occurrences.
        penalty_scale = counts / (
            np.sqrt(frequency[batch_terms]) * _STEP_ROWS * (1 - _DROPOUT / 2)
        )

        first_moment, lr = _adam_update(bias_moments, np.arange(1), error.sum(), step)
        model.bias[:] -= lr * first_moment

        first_moment, lr = _adam_update(
            weight_moments, batch_terms, weight_grad[:, 0], step
        )
        penalty = (
            max(_WEIGHT_PENALTY, _STEP_ROWS * np.sqrt(np.square(error).mean()))
            * penalty_scale
        )
        weights -= lr * first_moment
        model.weights[batch_terms] = np.sign(weights) * np.maximum(
            np.abs(weights) - lr * penalty, 0
        )

        first_moment, lr = _adam_update(
            factor_moments, batch_terms, interaction_grad - weight_grad * factors, step
        )
        penalty = (
            _FACTOR_PENALTY
            * (1 + mean_cooccurrences[batch_terms] / frequency[batch_terms])
            * penalty_scale
        )
        lr /= np.sqrt(mean_cooccurrences[batch_terms])[:, None]
        model.factors[batch_terms] = (factors - lr * first_moment) / (
            1 + lr * penalty[:, None]
        )


def _fit_shard(
    texts: pa.Array, labels: np.ndarray, factors: int
) -> FactorizationMachine:
    """Fit a model on one in-memory shard and prune the terms that regularization has made negligible."""
    bias = np.log(np.float32([(labels.sum() + 0.1) / (len(labels) - labels.sum() + 1)]))
    chunks = [
        _build_feature_matrix(texts[rows])
        for rows in chunk_texts(texts, _PORTION_BYTES)
    ] or [_build_feature_matrix(texts)]
    terms = distinct(
        np.concatenate([distinct(features.columns) for features, _ in chunks])
    )
    initial_factors = 0.01 * np.random.default_rng(0).standard_normal(
        (len(terms), factors), np.float32
    )
    model = FactorizationMachine(
        terms, bias, np.zeros(len(terms), np.float32), initial_factors
    )
    if len(terms):
        columns = np.concatenate(
            [
                np.searchsorted(terms, features.columns).astype(np.int32)
                for features, _ in chunks
            ]
        )
        window_offsets = lengths_to_offsets(
            np.concatenate([np.diff(features.bounds) for features, _ in chunks])
        )
        text_offsets = lengths_to_offsets(
            np.concatenate([np.diff(offsets) for _, offsets in chunks])
        )
        _minimize_loss(
            model, _SparseBinaryMatrix(columns, window_offsets), text_offsets, labels
        )
    keep_mask = (
        np.abs(np.column_stack([model.weights, model.factors])).max(axis=1)
        > _NEGLIGIBLE
    )
    return FactorizationMachine(
        terms[keep_mask], bias, model.weights[keep_mask], model.factors[keep_mask]
    )


@staging_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_LABELLED_ROWS,
    factors: int = 4,
    max_shards: int = MAX_SHARDS,
    shard_bytes: int = SHARD_BYTES,
) -> FactorizationMachine:
    """Fit a model on up to ``max_rows`` documents from :func:`~threadmill.llm.samples.sample_labelled_docs`.

    The sample is hash-partitioned into up to ``max_shards`` shards, each limited to the whole texts that fit in
    ``shard_bytes``. One task fits each shard, and only the models are collected and averaged, so memory usage
    stays bounded regardless of text length. Duplicate (text, label) pairs count once. ``factors`` is the latent
    dimension; 0 gives a linear model. With no labelled rows, the model classifies nothing as toxic.
    """
    require_positive(max_shards=max_shards, shard_bytes=shard_bytes)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        training_rows, remaining_bytes = [], shard_bytes
        for row in (row for batch in batches for row in batch.to_pylist()):
            if len(row["text"]) <= remaining_bytes:
                training_rows.append(row)
                remaining_bytes -= len(row["text"])
        if training_rows:
            shard = pa.RecordBatch.from_pylist(training_rows)
            model = _fit_shard(shard["text"], shard["label"].to_numpy(), factors)
            yield {
                name: [getattr(model, name).ravel()]
                for name in ("terms", "bias", "weights", "factors")
            }

    with shuffle_cleanup(docs.sparkSession):
        labelled_df = sample_labelled_docs(docs, labels, max_rows).selectExpr(
            "binary(coalesce(text, '')) as text", "label"
        )
        sample_df = materialize(labelled_df.distinct())
        total_bytes = sample_df.selectExpr("zeroifnull(sum(length(text)))").first()[0]
        num_shards = min(total_bytes // shard_bytes + 1, max_shards)
        partitioned_df = sample_df.repartitionById(
            num_shards, F.pmod(F.xxhash64("text"), F.lit(num_shards)).cast("int")
        )
        schema = "terms array<int>, bias array<float>, weights array<float>, factors array<float>"
        model_table = map_batches(
            partitioned_df.sortWithinPartitions(F.xxhash64("text"), "label"),
            fit_partition,
            schema,
        ).toArrow()

    models = []
    for terms, bias, weights, flat_factors in zip(
        *(column.to_numpy() for column in model_table.columns)
    ):
        models.append(
            FactorizationMachine(
                terms, bias, weights, flat_factors.reshape(len(terms), factors)
            )
        )
    return _average_models(
        models or [_fit_shard(pa.array([], pa.binary()), np.zeros(0), factors)]
    )


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, computed from all windows of ``text`` and no other column.

    A null or empty text has no terms and is scored on the bias alone. A very long text needs about 60 times its
    size in memory. Duplicate rows get equal scores, an existing ``score`` column is replaced, and an empty input
    gives an empty result.
    """
    get_model = load_once_per_worker(docs.sparkSession, lambda: model)
    return with_text_columns(
        docs,
        lambda texts: {"score": get_model().scores(texts)},
        "score double",
        _PORTION_BYTES,
    )
