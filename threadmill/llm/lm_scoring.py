"""Document likelihood scoring with a subword lattice model and a word-level unigram baseline.

No piece spans whitespace, so a text's marginal probability is the product of its words' marginals and the
end-of-text probability. Each distinct word in the corpus is therefore scored by the lattice only once. The
most frequent words are broadcast with their scores, which removes every hot key from the join that handles
the rest of the vocabulary, regardless of its size.
"""

import math
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import to_list_array, lengths_to_offsets, sums
from threadmill.llm.lattice import PieceModel
from threadmill.llm.tasks import (
    Columns,
    map_batches,
    map_chunks,
    load_once_per_worker,
    materialize_result,
)
from threadmill.llm.words import NON_WHITESPACE, TokenizedBatch
from threadmill.operators.scaling import ensure_parallelism
from threadmill.sources.folders import materialize

MAX_COMMON_WORDS = 200_000
PRIOR_PSEUDOCOUNT = 50_000
SMOOTHING = 0.1
_MAX_COMMON_BYTES = 64
_CHUNK_BYTES = 6 * 1024 * 1024
# Scores are summed in fixed point, as integer multiples of this unit, so totals do not depend on summation order.
_SCORE_UNIT = 2.0**-32

_SUM_COLUMNS = ("n_known", "base_score", "score")
_SUM_SCHEMA = "n_known long, base_score long, score long"


def _count_words(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each ``word`` in all texts (``seen``) and in the training texts (``trained``)."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = TokenizedBatch(batch["text"], NON_WHITESPACE)
        train_ids = words.ids[
            np.repeat(batch["training"].to_numpy(zero_copy_only=False), words.counts)
        ]
        all_counts, train_counts = (
            np.bincount(ids, minlength=len(words.vocabulary))
            for ids in (words.ids, train_ids)
        )
        return {"word": words.vocabulary, "seen": all_counts, "trained": train_counts}

    partial_counts = map_chunks(
        texts,
        count_batch,
        "word binary, seen long, trained long",
        capacity=_CHUNK_BYTES,
    )
    return partial_counts.groupBy("word").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
    )


def _adapt_model(
    model: PieceModel,
    word_counts: DataFrame,
    n_train_docs: int,
    prior_pseudocount: float,
) -> PieceModel:
    """Run one expectation-maximisation (EM) step over all training words, with ``model`` as the prior."""
    get_model = load_once_per_worker(word_counts.sparkSession, lambda: model)

    def compute_expected_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = sum(
            get_model().expected_uses(batch["word"], batch["trained"].to_numpy())
            for batch in batches
        )
        yield {"piece": np.flatnonzero(counts), "uses": np.extract(counts, counts)}

    piece_counts = prior_pseudocount * np.exp(model.log_probabilities)
    piece_counts[model.end] += n_train_docs
    expected_counts = map_batches(
        word_counts.filter("trained > 0"),
        compute_expected_counts,
        "piece int, uses double",
    )
    for piece, count in (
        expected_counts.groupBy("piece").agg(F.round(F.sum("uses"), 3)).collect()
    ):
        piece_counts[piece] += count
    return PieceModel(dict(zip(model.pieces, piece_counts)))


def _score_words(
    word_counts: DataFrame, model: PieceModel, denominator: float
) -> DataFrame:
    get_model = load_once_per_worker(word_counts.sparkSession, lambda: model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        train_counts = batch["trained"].to_numpy()
        return {
            "word": batch["word"],
            "seen": batch["seen"],
            "n_known": np.sign(train_counts),
            "base_score": np.rint(
                np.log10((train_counts + SMOOTHING) / denominator) / _SCORE_UNIT
            ),
            "score": np.rint(
                get_model().log_likelihoods(batch["word"]) / math.log(10) / _SCORE_UNIT
            ),
        }

    return map_chunks(
        word_counts, score_batch, f"word binary, seen long, {_SUM_SCHEMA}", "word"
    )


def _collect_common_words(vocabulary: DataFrame, limit: int) -> dict[str, pa.Array]:
    """Collect up to ``limit`` frequent short words with scores. A histogram sets the cutoff to avoid a global sort."""
    eligible = vocabulary.filter(F.length("word") <= _MAX_COMMON_BYTES).withColumn(
        "band", F.floor(4 * F.log2("seen"))
    )
    bands = sorted(eligible.groupBy("band").count().collect(), reverse=True)
    top_bands = [
        band
        for (band, _), total in zip(bands, accumulate(size for _, size in bands))
        if total <= limit
    ]
    common_words = (
        eligible.filter(F.col("band").isin(top_bands))
        .select("word", *_SUM_COLUMNS)
        .toArrow()
    )
    return {
        name: common_words[name].combine_chunks() for name in common_words.column_names
    }


def _sum_common_words(
    texts: DataFrame, common_words: Mapping[str, pa.Array]
) -> DataFrame:
    """Sum each text's scores for the words in ``common_words``, and list its remaining words in ``rare``."""
    get_lookup = load_once_per_worker(texts.sparkSession, lambda: common_words)

    def sum_batch(batch: pa.RecordBatch) -> Columns:
        words = TokenizedBatch(batch["text"], NON_WHITESPACE)
        lookup_indices = pc.index_in(
            words.vocabulary, value_set=get_lookup()["word"].cast(pa.large_binary())
        )
        word_metrics = {
            name: get_lookup()[name].take(lookup_indices).fill_null(0).to_numpy()
            for name in _SUM_COLUMNS
        }
        is_rare = lookup_indices.is_null().to_numpy(zero_copy_only=False)[words.ids]
        return {
            "doc_id": batch["doc_id"],
            "training": batch["training"],
            "n_tokens": words.counts + 1,
            **{
                name: sums(values[words.ids], words.bounds)
                for name, values in word_metrics.items()
            },
            "rare": to_list_array(
                words.vocabulary.take(words.ids[is_rare]),
                lengths_to_offsets(sums(is_rare, words.bounds)),
            ),
        }

    schema = f"doc_id long, training boolean, n_tokens long, {_SUM_SCHEMA}, rare array<binary>"
    return map_chunks(texts, sum_batch, schema, capacity=_CHUNK_BYTES)


def _sum_word_scores(
    texts: DataFrame, vocabulary: DataFrame, max_common_words: int
) -> DataFrame:
    """Return each text's ``n_tokens`` and the metrics in ``vocabulary`` summed over its words."""
    common_sums = _sum_common_words(
        texts, _collect_common_words(vocabulary, max_common_words)
    )
    common_sums = materialize(
        common_sums.withColumn("row", F.monotonically_increasing_id())
    )
    rare_sums = (
        common_sums.select("row", F.explode("rare").alias("word"))
        .join(vocabulary, "word")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS))
    )
    totals = (f"{name} + zeroifnull(rare_{name}) as {name}" for name in _SUM_COLUMNS)
    return (
        common_sums.drop("rare")
        .join(rare_sums, "row", "left")
        .selectExpr("doc_id", "training", "n_tokens", *totals)
    )


def score_documents(
    docs: DataFrame,
    piece_weights: Mapping[bytes, float],
    train_condition: Column,
    prior_pseudocount: float | None = PRIOR_PSEUDOCOUNT,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Score each full ``text`` after ASCII lowercasing, training on the rows that match ``train_condition``.

    ``score`` is the log10 of the text's probability, summed over all segmentations into the pieces of an
    existing vocabulary, such as one from :func:`~threadmill.llm.lattice.read_piece_scores`. The vocabulary's
    scores form a prior worth ``prior_pseudocount`` observed pieces, to which the expected counts from the
    training texts are added. Pass None to use the scores unchanged. The set of pieces never changes.

    ``base_score`` is the log10 probability under a smoothed unigram model whose tokens are the
    whitespace-delimited words plus one end-of-text token per text. ``n_tokens`` counts a text's tokens,
    ``n_known`` those seen in training, and ``train_tokens`` all training tokens. The output also includes
    ``doc_id`` and ``training``; other input columns are ignored.

    A null or empty text contains only the end-of-text token. Duplicate rows are each counted and scored. A null
    condition is treated as false. With no training rows, the vocabulary's scores are used and no token is known.
    """
    is_training = F.coalesce(train_condition, F.lit(False)).alias("training")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), is_training
    )
    n_train_docs, texts = texts.filter("training").count(), ensure_parallelism(texts)

    def compute_scores() -> DataFrame:
        word_counts = ensure_parallelism(
            materialize(_count_words(texts.drop("doc_id")))
        )
        n_train_words, vocab_size = word_counts.selectExpr(
            "zeroifnull(sum(trained))", "count_if(trained > 0)"
        ).first()
        denominator = (
            n_train_words
            + n_train_docs
            + SMOOTHING * (vocab_size + bool(n_train_docs) + 1)
        )
        model = PieceModel(piece_weights)
        if prior_pseudocount is not None:
            model = _adapt_model(model, word_counts, n_train_docs, prior_pseudocount)

        totals = _sum_word_scores(
            texts,
            materialize(_score_words(word_counts, model, denominator)),
            max_common_words,
        )
        return totals.select(
            "doc_id",
            "training",
            "n_tokens",
            (F.col("n_known") + min(n_train_docs, 1)).alias("n_known"),
            F.lit(n_train_words + n_train_docs).cast("long").alias("train_tokens"),
            (
                F.col("base_score") * _SCORE_UNIT
                + math.log10((n_train_docs + SMOOTHING) / denominator)
            ).alias("base_score"),
            (
                F.col("score") * _SCORE_UNIT
                + float(model.log_probabilities[model.end]) / math.log(10)
            ).alias("score"),
        )

    return materialize_result(docs.sparkSession, compute_scores)
