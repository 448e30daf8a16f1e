"""Tests for lattice likelihoods against brute-force enumeration of segmentations."""

import math
import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_dataframe,
    generate_prose,
    generate_long_text,
)
from threadmill.llm.lattice import END_PIECE, PieceModel, read_piece_scores
from threadmill.llm.lm_scoring import score_documents
from threadmill.llm.queries import PIECES, get_tokenizer_path

WEIGHTS = {bytes([byte]): 0.01 for byte in range(256)}
WEIGHTS |= {
    END_PIECE: 2,
    b"a": 5,
    b"b": 3,
    b"ab": 4,
    b" a": 2,
    b"bab": 1,
    b" abab": 0.5,
    "é".encode(): 1,
}
PIECE_PROBS = {
    piece: weight / sum(WEIGHTS.values()) for piece, weight in WEIGHTS.items()
}


def segmentations(data: bytes) -> Iterator[list[bytes]]:
    if not data:
        yield []
    for size in range(1, len(data) + 1):
        if data[:size] in PIECE_PROBS:
            yield from (
                [data[:size], *suffix_pieces]
                for suffix_pieces in segmentations(data[size:])
            )


def weighted_segmentations(
    word: str, piece_probs: dict[bytes, float]
) -> list[tuple[list[bytes], float]]:
    return [
        (pieces, math.prod(map(piece_probs.get, pieces)))
        for pieces in segmentations(f" {word}".encode())
    ]


def marginal_probability(
    word: str, piece_probs: dict[bytes, float] = PIECE_PROBS
) -> float:
    return sum(
        probability for _, probability in weighted_segmentations(word, piece_probs)
    )


def expected_uses(words: list[str]) -> Counter:
    piece_counts = Counter()
    for word in words:
        total = marginal_probability(word)
        for pieces, probability in weighted_segmentations(word, PIECE_PROBS):
            for piece in pieces:
                piece_counts[piece] += probability / total
    return piece_counts


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text("abéz", min_size=1, max_size=7), max_size=6))
def test_likelihoods_and_expected_counts_match_brute_force(words):
    model = PieceModel(WEIGHTS)
    column = pa.array(words, pa.string())
    assert model.log_likelihoods(column) == pytest.approx(
        [math.log(marginal_probability(word)) for word in words]
    )
    piece_counts = expected_uses(words)
    assert model.expected_uses(column, np.full(len(words), 2)) == pytest.approx(
        [2 * piece_counts[p] for p in WEIGHTS]
    )


def test_long_word_does_not_underflow():
    (score,) = PieceModel(WEIGHTS).log_likelihoods(pa.array(["z" * 20_000]))
    assert score == pytest.approx(20_001 * math.log(PIECE_PROBS[b"z"]))


@pytest.mark.parametrize("prior_uses, common_words", [(None, 0), (10, 2), (10, 1000)])
def test_document_score_is_log_marginal_probability(spark, prior_uses, common_words):
    rows = [
        (1, "ABab ab\nbé", True),
        (1, "ABab ab\nbé", True),
        (2, "zb abab", None),
        (None, None, True),
    ]
    docs = make_dataframe(spark, rows, "doc_id long, text string, score boolean")
    scored = score_documents(
        docs, WEIGHTS, F.col("score"), prior_uses, common_words
    ).collect()

    piece_probs = PIECE_PROBS
    if prior_uses:
        piece_counts = expected_uses(["abab", "ab", "bé"] * 2) + Counter({END_PIECE: 3})
        piece_probs = {
            p: (piece_counts[p] + prior_uses * PIECE_PROBS[p])
            / (piece_counts.total() + prior_uses)
            for p in PIECE_PROBS
        }
    words_by_doc_id = {1: ["abab", "ab", "bé"], 2: ["zb", "abab"], None: []}
    for row in scored:
        probability = piece_probs[END_PIECE] * math.prod(
            marginal_probability(word, piece_probs)
            for word in words_by_doc_id[row.doc_id]
        )
        assert row.score == pytest.approx(math.log10(probability), abs=1e-3)
    expected_row_counts = {
        (1, True, 4, 4, 9): 2,
        (2, False, 3, 2, 9): 1,
        (None, True, 1, 1, 9): 1,
    }
    assert Counter(row[:5] for row in scored) == expected_row_counts


def test_long_text_score_is_additive_across_halves(spark):
    text = generate_long_text()
    pieces = read_piece_scores(get_tokenizer_path(PIECES))
    middle = text.index(" ", len(text) // 2)
    docs = documents(spark, [text, "", text[:middle], text[middle:]])
    whole, empty, head, tail = sorted(
        score_documents(docs, pieces, F.lit(True)).collect()
    )
    assert whole.n_tokens == len(text.split()) + 1
    assert whole.score + empty.score == pytest.approx(head.score + tail.score)


def test_training_favors_held_out_in_domain_text(spark):
    rng = random.Random(1)
    pieces = read_piece_scores(get_tokenizer_path(PIECES))
    texts = [generate_prose(rng, 300) for _ in range(100)]
    docs = documents(spark, [texts[0][::-1], *texts])
    baseline, trained = (
        collect_by_doc_id(
            score_documents(docs, pieces, F.col("doc_id") > 1, prior_uses)
        )
        for prior_uses in (None, 1000)
    )
    assert trained[1].score > 0.7 * baseline[1].score
    assert trained[1].score > 0.7 * trained[0].score
