"""Unsupervised subject (topic) discovery in texts.

Words about the same subject co-occur. Subjects are the leading principal components of the word similarity matrix,
varimax-rotated to give sparse loadings (Rohe and Zeng, 2023). Every word is its own feature, and frequent words are
down-weighted.

The similarity matrix is never materialized. A *basis* is a table with one vector (``cells``) per word, and each step of
the subspace iteration is a join: every block of texts receives the vectors of its words and computes partial products,
which are then summed by word. Nothing as large as the vocabulary is collected or broadcast.

A word's vector is hundreds of times larger than one of its occurrences, and is shuffled to every block containing the
word. Texts are therefore packed once into a few large blocks, which stay cached across iterations. To preserve
parallelism, each block is processed by several *lanes*, each handling a slice of the basis columns.
"""

import hashlib
import math
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.models.training import ModelTables
from threadmill.models.weights import HUNDREDTHS
from threadmill.operators.scaling import (
    force_repartition,
    top_n_per_key,
    ensure_parallelism,
    add_prefix_sums,
)
from threadmill.sources.folders import materialize
from threadmill.sources.tables import empty_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TASK = "subject"
NUM_KEYWORDS = 8

# Smoothing term added to each word's mass, so that chance co-occurrences of rare words do not form a subject.
MASS_OFFSET = 1.0
# An isolated word has strength (eigenvalue) 1. A subject's words must reach a minimum fraction of its top loading.
MIN_STRENGTH = 1.3
MIN_RELATIVE_LOADING = 0.3

# Word occurrences per block of texts. Bounds task memory and does not affect the result.
WORDS_PER_BLOCK = 1 << 24
# A task decompresses one chunk (piece) at a time. Chunks with few occurrences per word count as larger, which also
# bounds a block's vocabulary.
_PIECES_PER_BLOCK = 16
_USES_PER_WORD = 16
_MAX_LANES = 4
_FIRST_WIDTH = 80
_SPARE_AXES = 16
_PASSES = 9
_LEADING_WORDS_PER_AXIS = 16

# ``scale`` down-weights a word, ``mean`` is its component in the sum of all text vectors, and ``blocks`` is the number
# of blocks containing it.
_BASIS_SCHEMA = "token string, scale double, mean double, blocks long, cells binary"
# A chunk of packed texts: ``sizes`` holds their lengths and ``codes`` their words, as indices into ``tokens``.
_CHUNK_SCHEMA = "load long, tokens array<string>, sizes binary, codes binary"

ArrowData = pa.Table | pa.RecordBatch
Value = Callable[[ArrowData], np.ndarray]


class _BlockLayout(NamedTuple):
    """Text chunks (``pieces``) partitioned by ``slot``, a (block, lane) ID, and the word-to-block ``routes``."""

    pieces: DataFrame
    routes: DataFrame
    lanes: int
    partitions: int


def _unpack_vectors(batch: ArrowData, dtype: type = np.float64) -> np.ndarray:
    """Decode ``cells`` into a matrix. They are packed float32 bytes, which Spark transfers much faster than arrays."""
    return (
        np.frombuffer(b"".join(batch["cells"].to_pylist()), np.float32)
        .reshape(len(batch), -1)
        .astype(dtype)
    )


def _with_vectors(batch: ArrowData, vectors: np.ndarray) -> ArrowData:
    buffer = pa.py_buffer(vectors.astype(np.float32, order="C"))
    packed = pa.Array.from_buffers(
        pa.binary(4 * vectors.shape[1]), len(vectors), [None, buffer]
    ).cast(pa.binary())
    return batch.select(["token", "scale", "mean", "blocks"]).append_column(
        "cells", packed
    )


def _sum_vectors_by_word(
    batches: Iterator[pa.RecordBatch], lanes: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Sum the vectors of rows sorted by word and lane, then concatenate each word's lanes.

    A word may span batches, so the last word of each batch is carried over to the next.
    """

    def aggregate(rows: pa.RecordBatch) -> pa.RecordBatch:
        group_ids = (
            rows["token"].dictionary_encode().indices.to_numpy() * lanes
            + rows["lane"].to_numpy()
        )
        offsets = np.flatnonzero(np.diff(group_ids, prepend=-1))
        words = rows.take(offsets[::lanes])
        return _with_vectors(
            words,
            _segment_sums(_unpack_vectors(rows), offsets).reshape(len(words), -1)[
                :, :width
            ],
        )

    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        last_word_start = pc.index(rows["token"], rows["token"][-1]).as_py()
        carryover = [rows[last_word_start:]]
        if last_word_start:
            yield aggregate(rows[:last_word_start])
    yield from map(aggregate, carryover)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the contiguous row segments starting at ``offsets``.

    Equal-length segments are summed together, which is several times faster than ``np.add.reduceat`` on short ones.
    """
    lengths = np.diff(offsets, append=len(values))
    sums = np.empty((len(offsets), values.shape[1]), values.dtype)
    for length in np.unique(lengths):
        segments = np.flatnonzero(lengths == length)
        sums[segments] = values[offsets[segments] + np.arange(length)[:, None]].sum(
            axis=0
        )
    return sums


def _map_basis(basis: DataFrame, func: Value) -> DataFrame:
    return basis.mapInArrow(
        lambda batches: (_with_vectors(batch, func(batch)) for batch in batches),
        _BASIS_SCHEMA,
    )


def _unpack_basis(basis: DataFrame, mix: np.ndarray) -> DataFrame:
    """Return ``token``, ``scale`` and each word's vector multiplied by ``mix`` as the array column ``loads``."""

    def unpack(batch: ArrowData) -> ArrowData:
        return batch.select(["token", "scale"]).append_column(
            "loads", pa.array(list(_unpack_vectors(batch) @ mix))
        )

    return basis.mapInArrow(
        lambda batches: map(unpack, batches),
        "token string, scale double, loads array<double>",
    )


def _sum_over_basis(basis: DataFrame, func: Value) -> np.ndarray:
    """Sum a matrix-valued function over all rows of a basis. Each task sends one matrix to the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if np.ndim(total := sum(map(func, batches))):
            yield pa.record_batch({"total": [list(total)]})

    return sum(
        map(
            np.stack,
            basis.mapInArrow(sum_partition, "total array<array<double>>")
            .toArrow()["total"]
            .to_numpy(),
        )
    )


def _expand_basis(
    basis: DataFrame, mix: np.ndarray, width: int, vocab_size: int
) -> DataFrame:
    """Multiply the basis by ``mix`` and pad it to ``width`` with random, roughly unit-norm columns seeded by token."""
    num_new = width - mix.shape[1]

    def expand(batch: ArrowData) -> np.ndarray:
        noise = b"".join(
            hashlib.shake_128(word.encode()).digest(width)[-num_new:]
            for word in batch["token"].to_pylist()
        )
        uniform = np.frombuffer(noise, np.uint8).reshape(-1, num_new) / 255 - 0.5
        return np.hstack(
            [_unpack_vectors(batch) @ mix, uniform * math.sqrt(12 / vocab_size)]
        )

    return materialize(_map_basis(basis, expand))


def _compress_ints(values: pa.Array) -> bytes:
    return pa.compress(
        values.to_numpy().astype(np.int32).tobytes(), "zstd", asbytes=True
    )


def _decompress_ints(compressed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(
        pa.input_stream(compressed.as_buffer(), "zstd").read(), np.int32
    ).astype(np.intp)


def _pack_texts(
    batches: Iterator[pa.RecordBatch], piece_size: int
) -> Iterator[pa.RecordBatch]:
    """Pack whole texts into dictionary-encoded chunks of about ``piece_size`` word occurrences."""

    def encode_chunk(arrays: list[pa.ListArray]) -> pa.RecordBatch:
        texts = pa.concat_arrays(arrays)
        encoded = texts.flatten().dictionary_encode()
        return pa.record_batch(
            {
                "load": [max(len(encoded), _USES_PER_WORD * len(encoded.dictionary))],
                "tokens": pa.ListArray.from_arrays(
                    [0, len(encoded.dictionary)], encoded.dictionary
                ),
                "sizes": [_compress_ints(texts.value_lengths())],
                "codes": [_compress_ints(encoded.indices)],
            }
        )

    buffer, remaining = [], piece_size
    for batch in batches:
        texts = batch["words"]
        while len(texts):
            ends = np.cumsum(texts.value_lengths())
            split_at = min(int(np.searchsorted(ends, remaining)) + 1, len(texts))
            buffer, texts, remaining = (
                [*buffer, texts[:split_at]],
                texts[split_at:],
                remaining - ends[split_at - 1],
            )
            if remaining <= 0:
                yield encode_chunk(buffer)
                buffer, remaining = [], piece_size
    if buffer:
        yield encode_chunk(buffer)


@contextmanager
def _partition_into_blocks(word_sets: DataFrame) -> Iterator[_BlockLayout]:
    """Pack texts into blocks and cache one replica per lane. Lost partitions are reloaded from materialized chunks."""
    piece_size = math.ceil(WORDS_PER_BLOCK / _PIECES_PER_BLOCK)
    packed = word_sets.select("words").mapInArrow(
        partial(_pack_texts, piece_size=piece_size), _CHUNK_SCHEMA
    )
    chunks = materialize(packed.withColumn("piece_no", F.monotonically_increasing_id()))
    offsets = add_prefix_sums(
        chunks.select("piece_no", "load"),
        [],
        "piece_no",
        {"before": F.col("load")},
        piece_size,
    )
    assignments = materialize(
        offsets.selectExpr(
            "piece_no", "load", f"int(before div {WORDS_PER_BLOCK}) as block"
        )
    )
    num_blocks, total_load = assignments.selectExpr(
        "max(block) + 1", "sum(load)"
    ).first()
    lanes = min(_MAX_LANES, math.ceil(total_load / piece_size))
    num_partitions = min(
        num_blocks * lanes,
        int(word_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    assigned_chunks = chunks.join(assignments, "piece_no")
    routes = materialize(
        assigned_chunks.selectExpr("block", "explode(tokens) as token").distinct()
    )
    slot_expr = f"explode(sequence(block * {lanes}, (block + 1) * {lanes} - 1)) as slot"
    replicas = assigned_chunks.selectExpr(slot_expr, "tokens", "sizes", "codes")
    cached = (
        replicas.repartitionById(num_partitions, "slot")
        .sortWithinPartitions("slot")
        .persist()
    )
    try:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        cached.count()
        yield _BlockLayout(cached, routes, lanes, num_partitions)
    finally:
        cached.unpersist()


def _multiply_similarity_matrix(
    blocks: _BlockLayout, basis: DataFrame, mix: np.ndarray, shift: float
) -> DataFrame:
    """Compute ``(S - shift * I) @ basis @ mix``, where ``S`` is the similarity matrix of the words in ``blocks``."""
    lanes, width = blocks.lanes, mix.shape[1]

    def multiply_block(chunks: pa.Table, words: pa.Table) -> pa.Table:
        """Compute a block's partial product by adding each text's mean vector to each of its words."""
        indices = pc.index_in(
            pc.list_flatten(chunks["tokens"]), value_set=words["token"].combine_chunks()
        ).to_numpy()
        chunk_rows = np.split(
            indices, np.cumsum(pc.list_value_length(chunks["tokens"]).to_numpy())[:-1]
        )
        scale = words["scale"].to_numpy()
        vectors = _unpack_vectors(words, np.float32)
        total = vectors * (-shift / words["blocks"].to_numpy()[:, None]).astype(
            np.float32
        )
        for rows, sizes, codes in zip(
            chunk_rows,
            map(_decompress_ints, chunks["sizes"]),
            map(_decompress_ints, chunks["codes"]),
        ):
            offsets = np.cumsum(sizes) - sizes
            text_ids = np.repeat(np.arange(len(sizes)), sizes)
            axes = np.multiply(vectors[rows].T, scale[rows], order="C")
            for axis in axes:
                axis[:] = np.bincount(
                    codes, (np.add.reduceat(axis[codes], offsets) / sizes)[text_ids]
                )
            total[rows] += (axes * scale[rows]).T
        return _with_vectors(words, total).append_column("lane", words["lane"])

    padded = np.pad(mix, [(0, 0), (0, -width % lanes)])
    lane_bytes = 4 * padded.shape[1] // lanes
    slot_vectors = (
        _map_basis(basis, lambda batch: _unpack_vectors(batch) @ padded)
        .join(blocks.routes, "token")
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
        .withColumn(
            "cells", F.expr(f"substring(cells, lane * {lane_bytes} + 1, {lane_bytes})")
        )
        .selectExpr(f"block * {lanes} + lane as slot", "* except (block)")
        .repartitionById(blocks.partitions, "slot")
    )
    cogrouped = blocks.pieces.groupBy("slot").cogroup(slot_vectors.groupBy("slot"))
    partial_products = cogrouped.applyInArrow(
        multiply_block, f"{_BASIS_SCHEMA}, lane int"
    )
    by_word = force_repartition(partial_products, "token").sortWithinPartitions(
        "token", "lane"
    )
    return materialize(
        by_word.mapInArrow(
            partial(_sum_vectors_by_word, lanes=lanes, width=width), _BASIS_SCHEMA
        )
    )


def _find_dominant_eigenpairs(
    multiply: Callable[[DataFrame, np.ndarray, float], DataFrame],
    basis: DataFrame,
    vocab_size: int,
    threshold: float,
) -> tuple[np.ndarray, DataFrame, np.ndarray]:
    """Return all eigenvalues above ``threshold``, plus a basis and mixing matrix whose product is their eigenvectors.

    The basis is expanded until it has spare dimensions, so the number of subjects needs no cap.
    """
    width = min(_FIRST_WIDTH, vocab_size)
    mix = np.zeros((0, 0))
    while True:
        basis = _expand_basis(basis, mix, width, vocab_size)
        mix = np.eye(width)
        for step in range(_PASSES):
            # Shift on alternate steps to damp the middle of the noise spectrum instead of its lower end.
            # The last step is unshifted.
            basis = multiply(basis, mix, step % 2 * threshold / 2)
            gram_eigvals, gram_eigvecs = np.linalg.eigh(
                _sum_over_basis(
                    basis, lambda batch: (vectors := _unpack_vectors(batch)).T @ vectors
                )
            )
            # Drop directions that have shrunk to rounding error, as they cannot be orthonormalized.
            is_nonzero = gram_eigvals > 1e-12 * gram_eigvals.max()
            eigenvalues = np.sqrt(gram_eigvals[is_nonzero])
            mix = gram_eigvecs[:, is_nonzero] / eigenvalues
            is_significant = eigenvalues > threshold
            needs_expansion = width < min(
                np.count_nonzero(is_significant) + _SPARE_AXES, vocab_size
            )
            if needs_expansion or not len(eigenvalues):
                break
        if not needs_expansion:
            return eigenvalues[is_significant], basis, mix[:, is_significant]
        width = min(2 * width, vocab_size)


def _varimax(
    sum_over_rows: Callable[[Callable], np.ndarray],
    rotation: np.ndarray,
    vocab_size: int,
    max_iter: int = 100,
) -> np.ndarray:
    """Refine a rotation of orthonormal axes with varimax so that each has few large loadings (Kaiser, 1958)."""

    def gradient(vectors: np.ndarray, current_rotation: np.ndarray) -> np.ndarray:
        rotated = vectors @ current_rotation
        return vectors.T @ (np.square(rotated) * rotated)

    objective = 0.0
    for _ in range(max_iter):
        u, singular_values, vt = np.linalg.svd(
            sum_over_rows(partial(gradient, current_rotation=rotation))
            - rotation / vocab_size
        )
        rotation = u @ vt
        if singular_values.sum() <= objective * (1 + 1e-4):
            break
        objective = singular_values.sum()
    return rotation


def _compute_rotation(
    eigenvectors: DataFrame, eigenvalues: np.ndarray, vocab_size: int, num_texts: int
) -> np.ndarray:
    """Compute the rotation from orthonormal ``eigenvectors`` to subjects with positive loadings, strongest first."""
    # Warm-start on the words with the largest loadings. This nearly converges, so few full passes are needed.
    rotation, squared_norm = np.eye(len(eigenvalues)), F.expr(
        "aggregate(loads, 0d, (total, load) -> total + load * load)"
    )
    top_words = (
        _unpack_basis(eigenvectors, rotation)
        .orderBy(squared_norm.desc(), "token")
        .limit(_LEADING_WORDS_PER_AXIS * len(rotation))
    )
    top_loadings = np.stack(top_words.toArrow()["loads"].to_numpy())
    rotation = _varimax(lambda func: func(top_loadings), rotation, vocab_size)
    rotation = _varimax(
        lambda func: _sum_over_basis(
            eigenvectors, lambda batch: func(_unpack_vectors(batch))
        ),
        rotation,
        vocab_size,
    )

    def compute_moments(batch: ArrowData) -> np.ndarray:
        rotated = _unpack_vectors(batch) @ rotation
        return np.stack([(rotated**3).sum(axis=0), batch["mean"].to_numpy() @ rotated])

    skews, projected_sum = _sum_over_basis(eigenvectors, compute_moments)
    # Frequent words form a component of their own, whose strength vanishes after mean-centering.
    centered_strengths = (
        eigenvalues @ np.square(rotation) - np.square(projected_sum) / num_texts
    )
    return (rotation * np.where(skews < 0, -1, 1))[
        :,
        np.argsort(-centered_strengths, kind="stable")[
            : np.sum(centered_strengths > MIN_STRENGTH)
        ],
    ]


def _noise_threshold(vocab: DataFrame, num_texts: int) -> float:
    """Return a threshold just above the top eigenvalue expected from unrelated words (Silverstein and Choi, 1995)."""
    scale_buckets = vocab.groupBy(F.round(F.log("scale"), 2)).agg(
        F.min("scale"), F.count("*")
    )
    _, scales, counts = (
        column.to_numpy() for column in scale_buckets.toArrow().columns
    )
    self_similarity = 1 - MASS_OFFSET * np.square(scales)
    grid = self_similarity.max() * (1 + np.geomspace(1e-3, 1e2, 60))
    spectral_edge = min(
        x * (1 + counts @ (self_similarity / (x - self_similarity)) / num_texts)
        for x in grid
    )
    return max(MIN_STRENGTH, 1.05 * spectral_edge)


def _compute_loadings(word_sets: DataFrame) -> DataFrame:
    """Compute the relative ``loading`` and ``weight`` of each subject's words, numbering subjects strongest first."""
    num_texts = word_sets.count()
    empty_df = empty_table(
        word_sets.sparkSession,
        "label_pos int, token string, weight long, loading double",
    )
    if not num_texts:
        return empty_df
    masses = ensure_parallelism(word_sets).selectExpr(
        "explode(words) as token", "1 / size(words) as mass"
    )
    scale = f"pow(sum(mass) + {MASS_OFFSET}d, -0.5d)"
    word_stats = masses.groupBy("token").agg(
        F.expr(f"{scale} as scale"), F.expr(f"{scale} * sum(sqrt(mass)) as mean")
    )
    with _partition_into_blocks(word_sets) as blocks:
        vocab = materialize(
            word_stats.join(
                blocks.routes.groupBy("token").agg(F.count("*").alias("blocks")),
                "token",
            )
        )
        vocab_size = vocab.count()
        initial_basis = vocab.withColumn("cells", F.lit(b""))
        eigenvalues, basis, mix = _find_dominant_eigenpairs(
            partial(_multiply_similarity_matrix, blocks),
            initial_basis,
            vocab_size,
            _noise_threshold(vocab, num_texts),
        )
    if not len(eigenvalues):
        return empty_df
    eigenvectors = materialize(
        _map_basis(basis, lambda batch: _unpack_vectors(batch) @ mix)
    )
    rotation = _compute_rotation(eigenvectors, eigenvalues, vocab_size, num_texts)
    rotated = _unpack_basis(eigenvectors, rotation)
    loadings = rotated.selectExpr(
        "token", "scale", "posexplode(loads) as (label_pos, value)"
    ).filter("value > 0")
    return (
        loadings.join(
            F.broadcast(loadings.groupBy("label_pos").agg(F.max("value").alias("top"))),
            "label_pos",
        )
        .filter(F.col("value") / F.col("top") >= MIN_RELATIVE_LOADING)
        .selectExpr(
            "label_pos",
            "token",
            f"bigint(rint({HUNDREDTHS} * sqrt({num_texts}) * scale * value)) as weight",
            "round(value / top, 3) as loading",
        )
    )


def find_subjects(word_sets: DataFrame) -> ModelTables:
    """Fit a weight model of the subjects in arrays of distinct ``words``, labelling each with its top keywords.

    The model includes every subject above the noise threshold.
    """
    loadings = materialize(
        _compute_loadings(word_sets.filter("size(words) > 0")).selectExpr(
            f"'{TASK}' as task", "*"
        )
    )
    keywords = top_n_per_key(
        loadings, ["label_pos"], [F.desc("loading"), "token"], NUM_KEYWORDS, "place"
    )
    label = F.expr(
        "array_join(sort_array(collect_list(struct(place, token))).token, ' ') as label"
    )
    return ModelTables(
        keywords.groupBy("task", "label_pos").agg(label, F.expr("0L as bias")),
        loadings.selectExpr("* except (loading)", "0L as other_weight"),
    )
