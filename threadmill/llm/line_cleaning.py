"""Line-level quality filters that clean a document and reject it if too little text remains.

The line rules follow those published for C4 (Raffel et al., 2020) and RefinedWeb (Penedo et al., 2023).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    parent_indices,
    sums,
)
from threadmill.llm.tasks import Columns, materialize_result, with_text_columns
from threadmill.llm.words import NON_WHITESPACE, TokenizedBatch
from threadmill.operators.scaling import join_lookup
from threadmill.sources.folders import materialize

SYMBOLS = "#*$%&|<>"

# Separators between menu entries, and labels that count as navigation when alone on a line.
MENU_SEPARATORS = ("|", "»", "›", ">", "•", "·", "/")
MENU_ENTRIES = (
    "home",
    "menu",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "share",
)

# Phrases found in consent banners, account prompts, footers and placeholder text.
BOILERPLATE = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "sign in to",
    "items in cart",
    "lorem ipsum",
)

_SENTENCE_END = r"""[.!?…。！？؟।]["'”’»)\]]*[\s\v]*$"""
_REPEATED_PUNCTUATION = r"[!?]{2}|[#*$%&|<>]{2}"

# Number of salt values per join key, to limit skew from frequent lines and heavily duplicated texts.
_NUM_SALTS = 1024

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_punctuation_lines long, n_navigation_lines long, "
    "n_boilerplate_lines long, lost_share double, clean_text string"
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds for :func:`clean_lines`."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 40
    min_unfinished_words: int = 12
    max_noisy_percent: int = 30
    max_words_per_menu_entry: int = 3
    max_boilerplate_words: int = 20
    boilerplate: tuple[str, ...] = BOILERPLATE
    min_sharing_texts: int | None = 100
    min_sharing_ratio: int = 10


def _find_shared_lines(docs: DataFrame, rules: LineRules) -> DataFrame:
    """Find short lines shared by many texts, and return each affected text's hash with those line numbers.

    Only hashes are shuffled. Exact duplicates count once. Near-duplicates share their long lines as well, so a short
    line is flagged only if its document frequency is far higher than that of the long lines in the same text.
    """
    text = F.col("text").cast("string")
    short_pattern = rf"^\s*+(?:\S++\s*+){{0,{rules.max_boilerplate_words}}}+\z"
    exploded = docs.select(
        F.xxhash64(text).alias("version"),
        F.posexplode(F.split(text, "\n")).alias("number", "line"),
    )
    lines = materialize(
        exploded.filter(F.col("line").rlike(r"\S"))
        .groupBy(
            "version",
            F.xxhash64("line").alias("mark"),
            F.col("line").rlike(short_pattern).alias("short"),
        )
        .agg(F.min("number").alias("number"))
    ).withColumn("salt", F.pmod("version", F.lit(_NUM_SALTS)))
    doc_freqs = lines.groupBy("mark", "salt").agg(
        F.expr("sum(count(*)) over (partition by mark) as holders")
    )
    is_candidate = f"short and holders >= {rules.min_sharing_texts}"
    return (
        join_lookup(
            lines,
            materialize(doc_freqs.filter("holders > 1")),
            ["mark", "salt"],
            "left",
        )
        .groupBy("version")
        .agg(
            F.expr("avg(ifnull(holders, 1)) filter (where not short) as usual"),
            F.expr(
                f"collect_list(struct(number, holders)) filter (where {is_candidate}) as suspects"
            ),
        )
        .selectExpr(
            "version",
            f"filter(suspects, line -> line.holders >= {rules.min_sharing_ratio} * usual) as found",
        )
        .filter("size(found) > 0")
        .select("version", "found.number")
    )


def _with_shared_lines(docs: DataFrame, rules: LineRules, output_col: str) -> DataFrame:
    """Add each text's widely shared line numbers. The lookup table grows with the corpus, so it is not broadcast."""
    join_keys = {
        f"{output_col}_version": F.expr("xxhash64(string(text))"),
        f"{output_col}_salt": F.pmod(
            F.xxhash64("doc_id" if "doc_id" in docs.columns else "text"),
            F.lit(_NUM_SALTS),
        ),
    }

    def build_salted_lookup() -> DataFrame:
        salted_keys = (
            docs.select(*join_keys.values()).toDF("version", "salt").distinct()
        )
        return salted_keys.join(_find_shared_lines(docs, rules), "version")

    lookup = (
        materialize_result(docs.sparkSession, build_salted_lookup)
        .toDF(*join_keys, output_col)
        .hint("shuffle_hash")
    )
    return join_lookup(
        docs.withColumns(join_keys), lookup, list(join_keys), "left"
    ).drop(*join_keys)


def _matches_regex(strings: pa.Array, pattern: str) -> np.ndarray:
    matches = pc.match_substring_regex(strings.view(pa.large_string()), pattern)
    return matches.to_numpy(zero_copy_only=False)


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return (
        "(?i:" + ("|".join(rf"\Q{phrase}\E" for phrase in phrases) or r"[^\s\S]") + ")"
    )


def _find_repeats_in_document(
    values: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of values that recur in the same document, and the indices of their next occurrences."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sorted_values, indices = np.divmod(
        np.sort(values * np.int64(len(values)) + np.arange(len(values))), len(values)
    )
    repeats = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    repeats = repeats[
        doc_indices[indices[repeats]] == doc_indices[indices[repeats + 1]]
    ]
    return indices[repeats], indices[repeats + 1]


def _count_repeated_trigram_words(words: TokenizedBatch) -> np.ndarray:
    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            pa.array(left.astype(np.int64) << 32 | right)
            .dictionary_encode()
            .indices.to_numpy()
        )

    word_ids = words.ids
    doc_indices = parent_indices(words.bounds)
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    trigram_ids = encode_pairs(
        encode_pairs(word_ids[starts], word_ids[starts + 1]), word_ids[starts + 2]
    )
    repeat_starts = starts[
        np.concatenate(_find_repeats_in_document(trigram_ids, doc_indices[starts]))
    ]
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    in_repeated_trigram[repeat_starts[:, None] + np.arange(3)] = True
    return sums(in_repeated_trigram, words.bounds)


class _LineBatch:
    """All lines in a batch. ``bounds`` holds each text's line offsets, and ``word_bounds`` each line's word offsets."""

    def __init__(self, words: TokenizedBatch):
        newlines = np.flatnonzero(np.frombuffer(words.content, np.uint8) == ord("\n"))
        self.texts = to_binary_array(
            words.content.replace(b"\n", b""), newlines - np.arange(len(newlines))
        )
        self.bounds = np.searchsorted(newlines, words.text_starts - 1)
        self.word_bounds = np.searchsorted(words.starts, newlines)
        self.n_words = np.diff(self.word_bounds)
        self._word_ids = words.ids

        _, duplicates = _find_repeats_in_document(
            self.texts.dictionary_encode().indices.to_numpy(),
            parent_indices(self.bounds),
        )
        self.is_duplicate = np.zeros(len(self.texts), bool)
        self.is_duplicate[duplicates] = self.n_words[duplicates] > 0

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, indexed by word ID, over the words of each line."""
        return sums(vocab_values[self._word_ids], self.word_bounds)


def _evaluate_line_rules(
    lines: _LineBatch, vocabulary: pa.Array, rules: LineRules
) -> dict[str, np.ndarray]:
    """Return a boolean mask of the failing lines for each rule. Blank lines never fail."""
    n_words = lines.n_words
    is_fragment = (n_words < rules.min_unfinished_words) & ~_matches_regex(
        lines.texts, _SENTENCE_END
    )
    is_noisy = (
        100 * lines.total(_matches_regex(vocabulary, _REPEATED_PUNCTUATION))
        > rules.max_noisy_percent * n_words
    )
    n_separators = lines.total(
        _matches_regex(vocabulary, f"^{_build_phrase_pattern(MENU_SEPARATORS)}$")
    )
    is_menu = (n_separators > 1) & (
        n_words - n_separators <= rules.max_words_per_menu_entry * (n_separators + 1)
    )
    boilerplate_pattern = (
        rf"(?:^|[^\pL\pN]){_build_phrase_pattern(rules.boilerplate)}(?:$|[^\pL\pN])"
    )
    is_boilerplate = n_words <= rules.max_boilerplate_words
    is_boilerplate[is_boilerplate] = _matches_regex(
        lines.texts.filter(is_boilerplate), boilerplate_pattern
    )
    return {
        "punctuation": (n_words > 0) & (is_fragment | is_noisy),
        "navigation": is_menu
        | _matches_regex(
            lines.texts, rf"^[^\pL\pN]*{_build_phrase_pattern(MENU_ENTRIES)}[^\pL\pN]*$"
        ),
        "boilerplate": is_boilerplate | lines.is_duplicate,
    }


def _clean_batch(
    texts: pa.Array, shared: pa.ListArray | None = None, *, rules: LineRules
) -> Columns:
    words = TokenizedBatch(texts, NON_WHITESPACE, lower=False)
    lines = _LineBatch(words)
    vocab_bytes, vocab_offsets = get_bytes_and_offsets(words.vocabulary)
    char_counts = lines.total(sums(vocab_bytes & 0xC0 != 0x80, vocab_offsets))
    symbol_counts = lines.total(
        sums(
            np.isin(np.arange(256), list(SYMBOLS.encode()))[vocab_bytes], vocab_offsets
        )
    )

    failures = _evaluate_line_rules(lines, words.vocabulary, rules)
    if shared is not None:
        first_lines = np.repeat(
            lines.bounds[:-1], shared.value_lengths().fill_null(0).to_numpy()
        )
        failures["boilerplate"][first_lines + shared.flatten().to_numpy()] = True
    is_removed = np.logical_or.reduce(list(failures.values()))
    word_chars = sums(char_counts, lines.bounds)
    removed_chars = sums(char_counts * is_removed, lines.bounds)
    n_repeat_words = _count_repeated_trigram_words(words)
    base_failed = (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * words.counts
    )

    is_changed = removed_chars > 0
    is_retained = ~is_removed & is_changed[parent_indices(lines.bounds)]
    retained_lines = to_list_array(
        lines.texts.filter(is_retained),
        lengths_to_offsets(sums(is_retained, lines.bounds)),
    )
    cleaned_texts = pc.binary_join(
        retained_lines, pa.scalar(b"\n", pa.large_binary())
    ).view(pa.large_string())
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": sums(symbol_counts, lines.bounds),
        "n_dup_lines": sums(lines.is_duplicate, lines.bounds),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (100 * removed_chars <= rules.max_lost_percent * word_chars),
        **{
            f"n_{rule}_lines": sums(failed, lines.bounds)
            for rule, failed in failures.items()
        },
        "lost_share": removed_chars / np.maximum(word_chars, 1),
        "clean_text": pc.if_else(is_changed, cleaned_texts, None),
    }


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove the lines of each ``text`` that fail a quality rule, then flag whether to keep the document.

    A non-blank line fails the

    * punctuation rule if it is short and lacks terminal punctuation, or too many words have repeated punctuation;
    * navigation rule if it is a menu of short entries, or a single entry such as "Read more";
    * boilerplate rule if it duplicates an earlier line in its text, or is short and either contains a boilerplate
      phrase (matched on word boundaries) or is widely shared.

    A line is widely shared if it occurs in at least ``min_sharing_texts`` distinct texts in ``docs``, and that
    document frequency is at least ``min_sharing_ratio`` times the average for its own text's long lines. This detects
    footers and banners in any language without flagging duplicate texts or texts with no long lines. It shuffles the
    texts once; set ``min_sharing_texts=None`` to skip the check and avoid any shuffle.

    ``n_<rule>_lines`` counts each rule's failing lines, ``clean_text`` holds the remaining lines, and ``lost_share``
    is the removed fraction of ``word_chars``, the number of code points in words. ``n_words``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` (words in a repeated trigram) are also computed on the original text.
    ``base_failed`` flags texts that were too short or repetitive before cleaning. Other texts are ``kept`` unless
    more than ``max_lost_percent`` is removed.

    Every row gets a result, including duplicates, and existing columns with these names are overwritten. A null or
    empty text is unchanged, has all counts 0 and is not kept. A very long text needs about 30 times its size in
    memory. Empty input returns no rows.
    """
    clean_fn = partial(_clean_batch, rules=rules)
    if rules.min_sharing_texts is None:
        cleaned = with_text_columns(docs, clean_fn, _RESULT_SCHEMA)
    else:
        shared_col = "_" * (1 + max(map(len, docs.columns)))
        annotated = _with_shared_lines(docs, rules, shared_col)
        cleaned = with_text_columns(
            annotated, clean_fn, _RESULT_SCHEMA, beside=[F.col(shared_col)]
        ).drop(shared_col)
    return cleaned.withColumn("clean_text", F.coalesce("clean_text", "text"))
