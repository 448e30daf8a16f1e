"""Select documents that match a target distribution using importance resampling (Xie et al., 2023).

The corpus and target are each modelled as a bag of hashed word n-grams. Each bucket has a target-to-corpus log
probability ratio, and a document's *weight* is the sum of its features' log ratios, looked up in a single array.
Adding Gumbel noise and taking the top scores samples without replacement in proportion to the importance weights.
Log ratios, weights and scores are fixed-point integers (thousandths), so they do not depend on summation order.

Texts are scanned twice and never shuffled. Only three integers per document are sorted.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.limits import require_positive
from threadmill.llm.arrays import get_bytes_and_offsets, sums
from threadmill.llm.regular_sampling import SEGMENT_ROWS, compute_exact_ranks
from threadmill.llm.tasks import (
    Columns,
    map_batches,
    load_once_per_worker,
    chunk_texts,
    with_text_columns,
)
from threadmill.llm.words import ALPHANUMERIC, TokenizedBatch
from threadmill.operators.scaling import join_lookup, ensure_parallelism
from threadmill.operators.versions import deduplicate_by_key
from threadmill.session import run_concurrently
from threadmill.sources.folders import materialize

FIXED_POINT_SCALE = 1000
# Limits the size of the broadcast log ratios, which take eight bytes per bucket.
MAX_BUCKETS = 1 << 22

_BITS_OF_BYTE = (
    np.arange(256, dtype=np.uint32)[:, None] >> np.arange(8, dtype=np.uint32)
) & 1


@dataclass(frozen=True)
class ResamplingRule:
    """Settings to sample ``percent`` of texts with at least ``min_words`` words, using n-grams up to ``run_words``."""

    run_words: int = 3
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        require_positive(run_words=self.run_words, buckets=self.buckets)
        if self.buckets > MAX_BUCKETS or not 0 <= self.percent <= 100:
            raise ValueError(
                f"expected at most {MAX_BUCKETS} buckets and 0 to 100 percent, not {self}"
            )


def _build_crc_shift_table(length: int) -> np.ndarray:
    """Build a 4 x 256 lookup table of each CRC-32 byte's contribution to the checksum ``length`` bytes later."""
    zeros = bytes(length)
    by_bit = np.array(
        [zlib.crc32(zeros, 1 << bit) for bit in range(32)], np.uint32
    ) ^ zlib.crc32(zeros)
    return np.bitwise_xor.reduce(by_bit.reshape(4, 1, 8) * _BITS_OF_BYTE, axis=2)


def compute_ngram_checksums(
    words: TokenizedBatch, max_ngram_size: int
) -> Iterator[np.ndarray]:
    """For n = 1 to ``max_ngram_size``, yield the CRC-32 of the space-joined n-gram ending at each word.

    CRC-32 is linear, so an n-gram's checksum is derived from those of its prefix and last word without building
    the string. Values are meaningless where the n-gram would start before the beginning of its text.
    """
    vocab = words.vocabulary.to_pylist()
    word_crcs = np.fromiter(map(zlib.crc32, vocab), "<u4", len(vocab))
    suffix_crcs = np.fromiter(
        (zlib.crc32(b" " + word) for word in vocab), "<u4", len(vocab)
    )[words.ids]
    lengths, length_indices = np.unique(
        np.diff(get_bytes_and_offsets(words.vocabulary)[1]) + 1, return_inverse=True
    )
    tables = np.array(
        [_build_crc_shift_table(length) for length in lengths.tolist()], np.uint32
    ).reshape(-1, 4, 256)
    table_offsets = (length_indices * 4 * 256)[words.ids[1:]]

    checksums = word_crcs[words.ids]
    yield checksums
    for _ in range(1, max_ngram_size):
        prefix_crc_bytes = checksums[:-1].view(np.uint8).reshape(-1, 4)
        checksums = suffix_crcs.copy()
        for byte in range(4):
            checksums[1:] ^= tables.ravel()[256 * byte :].take(
                table_offsets + prefix_crc_bytes[:, byte]
            )
        yield checksums


def _hash_features(words: TokenizedBatch, rule: ResamplingRule) -> Iterator[np.ndarray]:
    """For each n-gram size, yield a bucket per word. Incomplete n-grams go to the sentinel bucket ``rule.buckets``."""
    positions = np.arange(len(words.ids)) - np.repeat(words.bounds[:-1], words.counts)
    for prefix_length, checksums in enumerate(
        compute_ngram_checksums(words, rule.run_words)
    ):
        yield np.where(
            positions >= prefix_length, checksums % rule.buckets, rule.buckets
        )


def count_features(
    docs: DataFrame, rule: ResamplingRule = ResamplingRule()
) -> np.ndarray:
    """Count features per bucket over all texts, without truncation. Each task emits one partial count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(rule.buckets + 1, np.int64)
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in chunk_texts(batch["text"])
        ):
            for buckets in _hash_features(TokenizedBatch(texts, ALPHANUMERIC), rule):
                totals += np.bincount(buckets, minlength=len(totals))
        nonempty_buckets = np.flatnonzero(totals[:-1])
        yield {"bucket": nonempty_buckets, "features": totals[nonempty_buckets]}

    partials = map_batches(
        ensure_parallelism(docs.select(F.col("text").cast("string"))),
        count_partition,
        "bucket int, features long",
    )
    buckets, features = (
        column.to_numpy()
        for column in partials.groupBy("bucket").sum("features").toArrow().columns
    )
    counts = np.zeros(rule.buckets, np.int64)
    counts[buckets] = features
    return counts


def fit_log_ratios(
    docs: DataFrame, target: DataFrame, rule: ResamplingRule = ResamplingRule()
) -> np.ndarray:
    """Return each bucket's fixed-point log ratio, rounded down. Add-one smoothing allows either input to be empty."""
    counts = run_concurrently(
        docs.sparkSession,
        lambda: count_features(docs, rule),
        lambda: count_features(target, rule),
    )
    corpus_counts, target_counts = (raw_counts + 1 for raw_counts in counts)
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return np.array(
        [math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios.tolist()]
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-FIXED_POINT_SCALE * F.log(-F.log(uniform)))


def score_importance(
    docs: DataFrame, log_ratios: np.ndarray, rule: ResamplingRule = ResamplingRule()
) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` and ``score``, overwriting existing columns with those names.

    The noise in the score depends only on the seed and ``doc_id``; a null id is treated as an empty string.
    """
    get_ratios = load_once_per_worker(
        docs.sparkSession, lambda: np.append(log_ratios, 0)
    )

    def compute_weights(texts: pa.Array) -> Columns:
        words = TokenizedBatch(texts, ALPHANUMERIC)
        return {
            "n_words": words.counts,
            "n_features": np.maximum(
                words.counts[:, None] - np.arange(rule.run_words), 0
            ).sum(axis=1),
            "weight": sums(
                sum(
                    get_ratios().take(buckets)
                    for buckets in _hash_features(words, rule)
                ),
                words.bounds,
            ),
        }

    weighted = with_text_columns(
        docs, compute_weights, "n_words long, n_features long, weight long"
    )
    return weighted.withColumn("score", F.col("weight") + _gumbel_noise(rule.seed))


def _version() -> Column:
    return F.xxhash64(F.isnull("text"), "text").alias("version")


def _score_and_rank(
    docs: DataFrame, target: DataFrame, rule: ResamplingRule, segment_rows: int
) -> DataFrame:
    texts = ensure_parallelism(
        docs.select(F.col("doc_id").cast("long"), "text", _version())
    )
    scores = score_importance(texts, fit_log_ratios(docs, target, rule), rule).drop(
        "text"
    )
    scored = materialize(scores.withColumn("row_no", F.monotonically_increasing_id()))
    eligible = scored.filter(F.col("n_words") >= rule.min_words)
    sort_keys = eligible.selectExpr(
        "-score as cost", f"coalesce(doc_id, {2**63 - 1}L) as tie", "version", "row_no"
    )
    sampled = compute_exact_ranks(
        sort_keys, rule.percent * eligible.count() // 100, segment_rows
    )
    return scored.join(
        materialize(sampled.select("row_no", "rank")), "row_no", "left"
    ).drop("row_no")


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    rule: ResamplingRule = ResamplingRule(),
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`score_importance` columns and 1-based ``rank`` in the sample.

    Unsampled rows have a null rank. Ties are broken by ascending id, with nulls last. Duplicate rows count as
    separate documents and get consecutive ranks. Null or empty text has no features and weight 0. Long texts are
    not truncated and need about 30 times their size in memory. Other columns are ignored. An empty corpus
    returns no rows, and an empty ``target`` is treated as a uniform distribution over buckets.
    """
    return _score_and_rank(docs, target, rule, segment_rows).drop("version")


def resample(
    docs: DataFrame, target: DataFrame, rule: ResamplingRule = ResamplingRule()
) -> DataFrame:
    """Return the rows of ``docs`` sampled by :func:`rank_by_importance`, with all columns unchanged.

    Rows with the same id and text are treated as interchangeable.
    """
    sampled = (
        _score_and_rank(docs, target, rule, SEGMENT_ROWS)
        .filter("rank is not null")
        .select("doc_id", "version")
    )
    keyed = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long"), _version()
    )
    deduplicated = deduplicate_by_key(
        join_lookup(
            keyed, materialize(sampled.distinct()), sampled.columns, "left_semi"
        ),
        *sampled.columns,
    )
    return join_lookup(sampled, deduplicated, sampled.columns).select("row.*")
