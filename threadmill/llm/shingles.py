"""Word shingle sets, and signatures that similar sets are guaranteed to share."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa

from threadmill.llm.arrays import (
    lengths_to_offsets,
    distinct,
    run_start_mask,
    splitmix64,
    sums,
)
from threadmill.llm.words import NON_WHITESPACE, TokenizedBatch, hash_words

_MIN_PARTS = 8
PARTS_PER_SPARE = 8


@dataclass(frozen=True)
class Similarity:
    """Match criteria: Jaccard similarity of at least ``percent`` over shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"expected at least one word and 1 to 100 percent, not {self}"
            )

    @property
    def radius(self) -> float:
        """Maximum Jaccard distance between two matching sets."""
        return 1 - self.percent / 100


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, lowercasing ASCII letters.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = TokenizedBatch(texts, NON_WHITESPACE)
    word_hashes = hash_words(words.vocabulary)[words.ids]

    def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
        count = max(0, len(hashes) - n + 1)
        shifted = (hashes[shift : shift + count] for shift in range(1, n))
        return reduce(
            lambda acc, word_hash: splitmix64(acc) ^ word_hash, shifted, hashes[:count]
        )

    shingles = hash_ngrams(word_hashes, width)
    return [
        (
            distinct(shingles[start:][: count - width + 1])
            if count >= width
            else hash_ngrams(word_hashes[start:][:count], count)
        )
        for start, count in zip(words.bounds.tolist(), words.counts.tolist())
    ]


def find_distinctive_shingles(
    sets: Sequence[np.ndarray], sample: Sequence[np.ndarray], percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a list of distinctive shingles for each set, as a flat array and offsets.

    Two matching sets with non-empty lists are guaranteed to share an entry.

    The *template* consists of the shingles found in at least two sets of the ``sample``. If two sets match on
    template shingles alone, one of them contains enough of the template to match another set of its own size.
    Such a set gets an empty list; every other set gets all its non-template shingles.
    """
    sample_shingles = np.sort(np.concatenate(sample))
    shingles = np.concatenate(sets)
    template = distinct(sample_shingles[~run_start_mask(sample_shingles)])
    sizes = np.array([len(s) for s in sets])
    is_distinctive = np.searchsorted(template, shingles) == np.searchsorted(
        template, shingles, "right"
    )
    n_distinctive = sums(is_distinctive, lengths_to_offsets(sizes))
    is_eligible = (100 + percent) * (sizes - n_distinctive) < 2 * percent * sizes
    return shingles[is_distinctive & np.repeat(is_eligible, sizes)], lengths_to_offsets(
        n_distinctive * is_eligible
    )


def generate_signatures(
    shingles: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(n_parts, signatures)`` pairs. Two non-identical matching sets are guaranteed to share more than
    ``n_parts / PARTS_PER_SPARE`` signatures for some common ``n_parts``.

    Matching sets differ in at most ``max_difference`` shingles, determined by the smaller set's size. If the
    hash space is split into more parts than that, the remaining parts are identical in both sets (Arasu, Ganti
    and Kaushik, 2006). A signature covers a whole part, so unlike a single shingle it is rarely shared by
    chance. Both sets emit their largest parts first, so the first identical parts appear in both outputs.
    """

    def max_difference(size: int) -> int:
        return size * (100 - percent) // percent

    def get_part_count(size: int) -> int:
        """Return the smallest power of two ``n >= _MIN_PARTS`` with ``3 * n / 4 > max_difference(size)``."""
        return max(_MIN_PARTS, 1 << (4 * max_difference(size) // 3).bit_length())

    size = len(shingles)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    n_parts = get_part_count(-(-size * percent // 100))
    while max_difference(size) and n_parts <= get_part_count(size):
        lower_bounds = np.arange(n_parts, dtype=np.uint64) * np.uint64(
            (1 << 64) // n_parts
        )
        starts = np.searchsorted(shingles, lower_bounds)
        stops = np.concatenate([starts[1:], [size]])
        signatures = (
            prefix_sums[stops] - prefix_sums[starts] + lower_bounds + np.uint64(n_parts)
        ).view(np.int64)
        prefix_length = (
            min(max_difference(size) + 1, 3 * n_parts // 4) + n_parts // PARTS_PER_SPARE
        )
        yield n_parts, signatures[
            np.argsort(starts - stops, kind="stable")[:prefix_length]
        ]
        n_parts *= 2
