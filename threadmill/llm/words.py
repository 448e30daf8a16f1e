"""The words of texts, as a column expression and for whole Arrow batches at once."""

import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from threadmill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)

# The two kinds of word: runs between ASCII white space, and runs of digits, a to z and non-ASCII characters.
NON_WHITESPACE = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_IS_WORD_BYTE = {
    pattern: bytes(re.fullmatch(pattern, chr(byte)) is not None for byte in range(256))
    for pattern in (NON_WHITESPACE, ALPHANUMERIC)
}

# The same patterns with every separator listed. Java tries ranges in turn, but finds listed characters in one step.
_EXPANDED_PATTERNS = {
    pattern: "[^"
    + "".join(rf"\x{byte:02X}" for byte in range(128) if not is_word_byte[byte])
    + "]+"
    for pattern, is_word_byte in _IS_WORD_BYTE.items()
}


def tokenize_lowercase(text: Column, pattern: str) -> Column:
    """The array of a text's words, with A to Z in lower case. Null has no words."""
    whole = F.coalesce(text, F.lit(""))
    # ``lower`` is many times faster, but would also change letters beyond ASCII.
    is_ascii = (F.octet_length(whole) == F.length(whole)) & F.is_valid_utf8(whole)
    lowered = F.when(is_ascii, F.lower(whole)).otherwise(
        F.translate(whole, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(
        lowered, F.lit(_EXPANDED_PATTERNS.get(pattern, pattern)), 0
    )


def word_count(text: Column) -> Column:
    """The number of words between white space. Null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(NON_WHITESPACE)), F.lit(0)).cast(
        "long"
    )


class TokenizedBatch:
    """All words of a batch of texts, in order, without a Python object per word.

    ``ids`` holds each word's place in ``vocabulary``, the batch's distinct words as bytes, and ``bounds``
    cuts it into texts. ``starts`` and ``ends`` are byte positions in ``content``, which has every text
    after a line feed; ``text_starts`` are the positions of the texts. Null has no words.
    """

    def __init__(self, texts: pa.Array, pattern: str, lower: bool = True):
        nothing, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        whole = texts.cast(pa.large_binary()).fill_null(nothing)
        content, text_bounds = get_bytes_and_offsets(
            pc.binary_join_element_wise(nothing, whole, line_feed)
        )
        self.content = content.tobytes() + b"\n"
        self.text_starts = text_bounds + 1

        cased = self.content.lower() if lower else self.content
        is_word_byte = _IS_WORD_BYTE[pattern]
        inside = np.frombuffer(cased.translate(is_word_byte), bool)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts = edges[0::2] + 1
        self.ends = edges[1::2] + 1
        self.bounds = np.searchsorted(self.starts, text_bounds)

        separators = bytes(byte for byte in range(256) if not is_word_byte[byte])
        spelled = to_binary_array(
            cased.translate(None, separators),
            lengths_to_offsets(self.ends - self.starts),
        )
        encoded = spelled.dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every batch and process."""
    return np.fromiter(
        map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )
