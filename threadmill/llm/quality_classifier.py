"""A k-nearest-neighbours (k-NN) classifier for document quality.

Texts are encoded as TF-IDF vectors of hashed terms, then reduced to a few dimensions with latent semantic
analysis (Deerwester et al., 1990). The labelled vectors are broadcast, and documents are scored against all of
them in blocks, using exact brute-force search.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadmill.limits import require_positive
from threadmill.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    parent_indices,
    splitmix64,
)
from threadmill.llm.samples import sample_labelled_docs
from threadmill.llm.tasks import (
    Columns,
    map_chunks,
    load_once_per_worker,
    with_text_columns,
)
from threadmill.llm.words import NON_WHITESPACE, TokenizedBatch, hash_words

MAX_LABELLED_ROWS = 8192
TERM_BUCKETS = 2048
_BLOCK_ROWS = 256
_CHUNK_BYTES = 1024 * 1024
_TIE_TOLERANCE = 1e-9

# Maps each byte to its word-shape class: uppercase, lowercase or digit. ASCII punctuation maps to itself.
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[128:] = ord("a")


def _compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the square roots of its hashed term frequencies (count / number of words).

    Each word yields two terms, hashed into separate halves of the buckets: the word itself, and its shape combined
    with the previous word's shape and whether it repeats that word. Shapes separate prose from markup in any language.
    """
    words = TokenizedBatch(texts, NON_WHITESPACE, lower=False)
    vocab_bytes, offsets = get_bytes_and_offsets(words.vocabulary)
    first, middle, last = (
        _BYTE_SHAPES[vocab_bytes[pos]]
        for pos in (
            offsets[:-1],
            (offsets[:-1] + offsets[1:] - 1) // 2,
            offsets[1:] - 1,
        )
    )
    shapes = (first << 16 | middle << 8 | last)[words.ids]
    doc_indices = parent_indices(words.bounds)
    context = np.zeros_like(shapes)
    context[1:] = ((shapes[:-1] & 0xFF) << 1 | (words.ids[1:] == words.ids[:-1])) * (
        doc_indices[1:] == doc_indices[:-1]
    )

    half = TERM_BUCKETS // 2
    features = (hash_words(words.vocabulary) % half)[words.ids], splitmix64(
        context << 24 | shapes
    ) % half + half
    flat_indices = np.concatenate(
        [doc_indices * TERM_BUCKETS + buckets.astype(np.int64) for buckets in features]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * TERM_BUCKETS).reshape(
        len(texts), TERM_BUCKETS
    )
    return np.sqrt(counts / np.maximum(words.counts, 1)[:, None])


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-30)[
        :, None
    ]
    return vectors


def _top_singular_vectors(matrix: np.ndarray, n_components: int) -> np.ndarray:
    """Return the leading right singular vectors as columns, using subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], n_components + 10), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    return (
        basis @ np.linalg.svd(matrix @ basis, full_matrices=False)[2][:n_components].T
    )


@dataclass(frozen=True)
class NeighbourModel:
    """A fitted k-NN model: a projection from terms to the latent space, and labelled unit vectors in that space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    temperature: float

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the weighted fraction of label 1 among the nearest neighbours of each unit vector."""
        similarities = vectors @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, -k, axis=1)[:, -k]
        rows, neighbour_indices = np.nonzero(
            similarities >= kth_similarity[:, None] - _TIE_TOLERANCE
        )
        weights = np.exp(
            (similarities[rows, neighbour_indices] - similarities.max(axis=1)[rows])
            / self.temperature
        )
        return np.bincount(
            rows, weights * self.labels[neighbour_indices]
        ) / np.bincount(rows, weights)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the k-NN quality score of each text."""
        if not len(self.labels):
            return np.ones(len(texts))
        vectors = _normalize_rows(_compute_term_weights(texts) @ self.projection)
        blocks = np.split(vectors, range(_BLOCK_ROWS, len(vectors), _BLOCK_ROWS))
        return np.concatenate([self.vote(block) for block in blocks]).round(9)


def fit_neighbours(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_LABELLED_ROWS,
    dimensions: int = 48,
    neighbours: int = 15,
    temperature: float = 0.05,
) -> NeighbourModel:
    """Fit a k-NN model on at most ``max_rows`` documents from :func:`~threadmill.llm.samples.sample_labelled_docs`.

    This limits the model to ``(max_rows + 2048) * dimensions`` values. The driver collects 4 KB per document,
    regardless of its length. A neighbour's weight is ``exp(-gap / temperature)``, where ``gap`` is how far
    its cosine similarity falls below the nearest neighbour's.
    """
    require_positive(dimensions=dimensions, neighbours=neighbours)

    def extract_features(batch: pa.RecordBatch) -> Columns:
        weights = _compute_term_weights(batch["text"]).astype(np.float16)
        terms = to_binary_array(weights, np.arange(len(batch) + 1) * weights.strides[0])
        return {"doc_id": batch["doc_id"], "label": batch["label"], "terms": terms}

    schema = "doc_id long, label int, terms binary"
    sample = map_chunks(
        sample_labelled_docs(docs, labels, max_rows),
        extract_features,
        schema,
        capacity=_CHUNK_BYTES,
    )
    table = sample.toArrow().sort_by("doc_id")
    if not len(table):
        return NeighbourModel(
            np.zeros((TERM_BUCKETS, 0)),
            np.zeros((0, 0)),
            np.zeros(0),
            neighbours,
            temperature,
        )
    matrix = (
        get_bytes_and_offsets(table["terms"].combine_chunks())[0]
        .view(np.float16)
        .astype(np.float32)
    )
    matrix = matrix.reshape(len(table), TERM_BUCKETS)
    idf = 1 + np.log((1 + len(table)) / (1 + np.count_nonzero(matrix, axis=0)))
    matrix *= idf
    components = _top_singular_vectors(_normalize_rows(matrix), dimensions)
    vectors = _normalize_rows((matrix @ components).astype(np.float64))
    return NeighbourModel(
        idf[:, None] * components,
        vectors,
        table["label"].to_numpy(),
        neighbours,
        temperature,
    )


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1, computed from the full ``text`` and no other column.

    All neighbours tied for k-th place are included. A null or empty text is equidistant from all labelled
    vectors, so its score is the fraction of label 1 in the sample. A model with no labelled rows has no basis to
    reject a text and always returns 1. Duplicate rows get equal scores, and an existing ``score`` column is
    overwritten. Term counts are normalized by length, so very long texts are scored like any other. Empty input
    returns no rows.
    """
    get_model = load_once_per_worker(docs.sparkSession, lambda: model)
    return with_text_columns(
        docs,
        lambda texts: {"score": get_model().scores(texts)},
        "score double",
        _CHUNK_BYTES,
    )


def filter_by_min_score(
    docs: DataFrame, model: NeighbourModel, min_score: float
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``, with their columns unchanged."""
    scored = score_quality(docs.selectExpr("struct(*) as row", "text"), model)
    return scored.filter(scored.score >= min_score).select("row.*")
