"""Find emoji in text and replace them with their names."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.constants import constant_lookup
from threadmill.limits import collect_bounded

# Unicode defines about 5,000 emoji, counting every variant.
MAX_EMOJI = 50_000


def _escape_for_regex(text: str) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


def _character_ranges(
    characters: Iterable[str], group_key: Callable[[int, str], object]
) -> list[str]:
    """Return one regex character range per run of sorted characters with the same ``group_key`` value."""
    runs = (
        list(group)
        for _, group in groupby(
            enumerate(sorted(characters)), lambda pair: group_key(*pair)
        )
    )
    return [
        f"{_escape_for_regex(run[0][1])}-{_escape_for_regex(run[-1][1])}"
        for run in runs
    ]


def character_class(characters: Iterable[str]) -> str:
    """Build a Java regex character class that matches exactly the given characters."""
    return f"[{''.join(_character_ranges(characters, lambda index, character: ord(character) - index))}]"


def _build_split_pattern(sequences: Iterable[str]) -> str:
    """Build a Java regex that splits text into the longest matching sequences and the remaining text.

    Non-emoji text is consumed in runs using a few coarse character ranges. Leading characters with the
    same suffixes share one branch, which keeps the alternation small.
    """
    suffixes_by_prefix = defaultdict(list)
    for sequence in sorted(sequences, key=lambda sequence: (-len(sequence), sequence)):
        suffixes_by_prefix[sequence[0]].append(_escape_for_regex(sequence[1:]))
    if not suffixes_by_prefix:
        return "(?s).+"
    prefix_groups = defaultdict(list)
    for prefix, suffixes in suffixes_by_prefix.items():
        prefix_groups["|".join(suffixes)].append(prefix)

    ascii_prefixes = _escape_for_regex(
        "".join(prefix for prefix in suffixes_by_prefix if prefix.isascii())
    )
    non_ascii_ranges = _character_ranges(
        (prefix for prefix in suffixes_by_prefix if not prefix.isascii()),
        lambda _, prefix: len(prefix.encode()),
    )
    alternatives = [f"[^{ascii_prefixes}{''.join(non_ascii_ranges)}]++"]
    alternatives += [
        f"{character_class(prefixes)}(?:{suffixes})"
        for suffixes, prefixes in prefix_groups.items()
    ]
    return "(?s)" + "|".join([*alternatives, "."])


class EmojiNames:
    """Column expressions backed by an emoji name lookup table.

    Text is scanned from left to right using longest match, so a skin-tone, flag or zero-width joiner
    sequence in the table is treated as a single emoji.
    """

    def __init__(self, names: Mapping[str, str]):
        self._names = {emoji: name for emoji, name in names.items() if emoji}
        self._pattern = _build_split_pattern(self._names)

    @classmethod
    def from_table(cls, df: DataFrame) -> EmojiNames:
        """Load the lookup table from a DataFrame with ``emoji`` and ``name`` columns."""
        return cls(
            dict(collect_bounded(df.select("emoji", "name"), MAX_EMOJI, "emoji names"))
        )

    @cached_property
    def _lookup(self) -> Callable[[Column], Column]:
        return constant_lookup(self._names, "string")

    def _pieces(self, text: Column) -> Column:
        segments = F.regexp_extract_all(text, F.lit(self._pattern), 0)
        if any(emoji.isascii() for emoji in self._names):
            return segments
        # Fast path: most comments are plain ASCII and can skip the regex.
        return F.when(F.octet_length(text) == F.length(text), F.array(text)).otherwise(
            segments
        )

    def name(self, emoji: Column) -> Column:
        """Return the name of an emoji, or null if it is not in the lookup table."""
        return self._lookup(emoji)

    def find(self, text: Column) -> Column:
        """Extract known emoji from the text in order, including duplicates."""
        return F.filter(
            self._pieces(text), lambda segment: self.name(segment).isNotNull()
        )

    def replace(self, text: Column) -> Column:
        """Replace each known emoji in the text with ``:name:``."""

        def replace_segment(segment: Column) -> Column:
            return F.coalesce(
                F.concat(F.lit(":"), self.name(segment), F.lit(":")), segment
            )

        return F.array_join(F.transform(self._pieces(text), replace_segment), "")
