"""A built-in language detector that requires no external weights, training data or network access.

It is a regular weight model derived from :mod:`~threadmill.models.language_cues`. It identifies a language by its
script, common words, distinctive letters and suffixes, so it is more accurate on sentences than on single words.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.constants import constant_table
from threadmill.functions.text import tokens
from threadmill.models.classes import TaskClasses
from threadmill.models.language import LanguageDetector
from threadmill.models.language_cues import (
    COMMON_WORDS,
    SUFFIXES,
    DISTINCTIVE_LETTERS,
    SCRIPTS,
)
from threadmill.models.weights import HUNDREDTHS, WeightModel

# Log-likelihood ratios of a feature in a language that has it versus one that does not.
SCRIPT_EVIDENCE = 6.0
LETTER_EVIDENCE = 2.5
ENDING_EVIDENCE = 1.5
# By Zipf's law, the word of rank r is about TOP_WORD_ODDS / (r + 3) times as likely as an out-of-vocabulary word.
TOP_WORD_ODDS = 5000
# Ties are broken in favour of the more common languages, in this order.
_MOST_COMMON_LANGUAGES = (
    "en",
    "es",
    "pt",
    "ru",
    "de",
    "fr",
    "id",
    "tr",
    "it",
    "ar",
    "zh",
)
_BLOCK_BITS = 7


def extract_features(text: Column) -> Column:
    """Extract tokens, ``-suffixes``, non-ASCII ``+letters`` and a Unicode ``#block`` per 1-3 non-Latin letters."""

    def extract(pattern: str, prefix: str, transform=lambda match: match) -> Column:
        matches = F.regexp_extract_all(F.lower(text), F.lit(pattern), 1)
        return F.transform(
            matches, lambda match: F.concat(F.lit(prefix), transform(match))
        )

    letters = extract(r"([\xdf-\x{6ff}\x{1ea0}-\x{1eff}])", "+")
    blocks = extract(
        r"([\p{L}&&[^\x00-\x{36f}]])\p{L}{0,2}",
        "#",
        lambda ch: F.shiftright(F.ascii(ch), _BLOCK_BITS),
    )
    non_ascii_features = F.when(
        F.octet_length(text) > F.length(text), F.concat(letters, blocks)
    ).otherwise(F.array())
    return F.concat(
        tokens(text), extract(r"\p{L}{5,}+(?<=(...))", "-"), non_ascii_features
    )


def _iter_feature_weights() -> Iterator[tuple[str, str, float]]:
    for language, words in COMMON_WORDS.items():
        for rank, word in enumerate(words.split(), 1):
            yield word, language, math.log(TOP_WORD_ODDS / (rank + 3))
    for language, suffixes in SUFFIXES.items():
        yield from (
            (f"-{suffix}", language, ENDING_EVIDENCE) for suffix in suffixes.split()
        )
    for language, letters in DISTINCTIVE_LETTERS.items():
        yield from ((f"+{letter}", language, LETTER_EVIDENCE) for letter in letters)
    for (first, last), languages in SCRIPTS.items():
        blocks = range(first >> _BLOCK_BITS, (last >> _BLOCK_BITS) + 1)
        yield from (
            (f"#{block}", language, SCRIPT_EVIDENCE)
            for block in blocks
            for language in languages.split()
        )


def build_default_detector(spark: SparkSession) -> LanguageDetector:
    """Build a detector for 46 languages. Text with no known features, such as text without letters, is ``unknown``."""
    feature_weights = list(_iter_feature_weights())
    labels = tuple(sorted({language for _, language, _ in feature_weights}))
    rows = [
        {
            "token": feature,
            "label_pos": labels.index(language),
            "weight": round(HUNDREDTHS * logit),
        }
        for feature, language, logit in feature_weights
    ]
    vectors: dict[str, list[int]] = {}
    for row in rows:
        vectors.setdefault(row["token"], [0] * len(labels))[row["label_pos"]] = row[
            "weight"
        ]
    biases = tuple(-(*_MOST_COMMON_LANGUAGES, label).index(label) for label in labels)
    weights_df = constant_table(
        spark, rows, "token string, label_pos int, weight bigint"
    )
    return LanguageDetector(
        WeightModel(
            TaskClasses(tuple(range(len(labels))), labels, biases), weights_df, vectors
        ),
        extract_features,
    )
