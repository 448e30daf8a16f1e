"""Detect licence notices with a positional index of their rarest words, using only built-in DataFrame functions.

1. Compute the inverse document frequency (IDF) of each template word in the corpus. A template's rarest
   words are its *anchors*, and the index stores each anchor's offset in the template.
2. Look up each anchor occurrence in a document. Each hit votes for a template start position.
3. Where most anchors agree on a start, verify that the surrounding words contain the template's key phrases.
4. Drop matches that overlap a more specific match.
"""

import json
import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.binding import let
from threadmill.functions.constants import constant_array
from threadmill.llm.license_templates import TEMPLATES, Template
from threadmill.llm.words import ALPHANUMERIC, tokenize_lowercase
from threadmill.sources.folders import materialize

MAX_TEMPLATE_WORDS = 100_000
MAX_ANCHORS = 4
SLACK_WORDS = 3

_POSTINGS_SCHEMA = (
    "anchor string, offset int, template int, label string, exact boolean, votes_needed int, "
    "length int, key_phrases array<string>, weights array<struct<word: string, share: double>>"
)


def _words(text: str) -> list[str]:
    return re.findall(ALPHANUMERIC, text.encode().lower().decode())


def _may_match(known_words: Column, templates: Sequence[Template]) -> Column:
    """Check whether ``known_words`` contains every key phrase word of at least one template."""
    required_words = [
        _words(" ".join(template.key_phrases or [template.notice]))
        for template in templates
    ]
    return F.exists(
        constant_array(required_words, "array<string>"),
        lambda required: F.forall(
            required, lambda word: F.array_contains(known_words, word)
        ),
    )


def _extract_license_words(
    docs: DataFrame, vocabulary: list[str], templates: Sequence[Template]
) -> DataFrame:
    """Return each text's ``n_words`` and in-vocabulary words (``known``), materialized to tokenize only once.

    Only candidate texts keep their ordered ``words``, with out-of-vocabulary words replaced by empty strings.
    """
    text = F.col("text").cast("string")
    tokenized = docs.select(
        "doc_id",
        F.xxhash64(text).alias("version"),
        tokenize_lowercase(text, ALPHANUMERIC).alias("words"),
    )
    known_words = F.array_distinct(
        F.filter("words", lambda word: word.isin(vocabulary))
    )
    annotated = tokenized.withColumns(
        {"n_words": F.size("words"), "known": known_words}
    )
    masked_words = F.transform(
        "words", lambda word: F.when(word.isin(vocabulary), word).otherwise("")
    )
    return materialize(
        annotated.withColumn(
            "words", F.when(_may_match(F.col("known"), templates), masked_words)
        )
    )


def _compute_idf(texts: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each word. An empty-string sentinel provides the total document count."""
    counts = dict(
        texts.select(F.explode(F.array_union("known", F.lit([""]))))
        .groupBy("col")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def _build_postings(
    template_id: int, template: Template, idf: Mapping[str, float]
) -> list[dict]:
    """Build a template's anchor postings from the rarer half of its required words, which every true match contains."""
    words = _words(template.notice)
    phrases = [
        f" {' '.join(_words(phrase))} "
        for phrase in template.key_phrases or [template.notice]
    ]
    if not words or any(phrase not in f" {' '.join(words)} " for phrase in phrases):
        raise ValueError(
            f"the notice for {template.label} must have words and hold its key phrases"
        )
    required_offsets = [
        offset
        for offset, word in enumerate(words)
        if any(f" {word} " in phrase for phrase in phrases)
    ]
    anchors = sorted(required_offsets, key=lambda offset: -idf[words[offset]])
    anchors = anchors[: min(MAX_ANCHORS, math.ceil(len(anchors) / 2))]

    is_exact = not template.key_phrases
    total_idf = sum(map(idf.get, words))
    metadata = {
        "template": template_id,
        "label": template.label,
        "exact": is_exact,
        "votes_needed": len(anchors) if is_exact else len(anchors) // 2 + 1,
        "length": len(words),
        "key_phrases": phrases,
        "weights": [{"word": word, "share": idf[word] / total_idf} for word in words],
    }
    return [
        {"anchor": words[offset], "offset": offset, **metadata} for offset in anchors
    ]


def _find_anchor_hits(texts: DataFrame, anchors: list[str], radius: int) -> DataFrame:
    """Return a row per anchor hit with ``radius`` words of ``context`` on each side. Texts without hits get one row."""
    words = F.col("words")

    def build_hit(pos: Column) -> Column:
        context_start = F.greatest(pos - radius, F.lit(0))
        context = F.slice(words, context_start + 1, 2 * radius + 1)
        fields = {
            "anchor": F.get(words, pos),
            "place": pos,
            "first": context_start,
            "context": context,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    positions = F.array_compact(
        F.transform(
            words, lambda word, pos: F.when((word != "") & word.isin(anchors), pos)
        )
    )
    hits = texts.select(
        "doc_id", "version", "n_words", F.transform(positions, build_hit).alias("hits")
    )
    return hits.select("doc_id", "version", "n_words", F.inline_outer("hits"))


def _verify_match() -> Column:
    """Return the match at a candidate start position, or null if it has too few votes or lacks a key phrase."""
    slack = F.when(F.col("exact"), 0).otherwise(SLACK_WORDS)
    window_start = F.col("start") - slack - F.col("hit.first")
    window_size = F.greatest(
        F.col("length") + 2 * slack + F.least(window_start, F.lit(0)), F.lit(0)
    )
    window = F.slice("hit.context", F.greatest(window_start, F.lit(0)) + 1, window_size)

    window_text = F.concat(F.lit(" "), F.array_join(window, " "), F.lit(" "))
    matched_weights = F.filter(
        "weights", lambda weight: F.array_contains(window, weight.word)
    )
    score = F.round(
        F.aggregate(
            matched_weights, F.lit(0.0), lambda acc, weight: acc + weight.share
        ),
        9,
    )
    is_match = (F.col("votes") >= F.col("votes_needed")) & F.forall(
        "key_phrases", lambda phrase: window_text.contains(phrase)
    )
    return F.when(
        is_match, F.struct("start", "label", "exact", score.alias("score"), "length")
    )


def _keep_most_specific(matches: Column, templates: Sequence[Template]) -> Column:
    """Drop any of the sorted matches that overlap one whose label extends theirs. Exact phrases are always kept."""
    # Each template matches at most once per start position, which bounds the overlapping neighbours on either side.
    radius = len(templates) * max(
        len(_words(template.notice)) for template in templates
    )

    def should_keep(match: Column, pos: Column) -> Column:
        def supersedes(other: Column) -> Column:
            overlaps = (other.start < match.start + match.length) & (
                match.start < other.start + other.length
            )
            return overlaps & other.label.startswith(F.concat(match.label, F.lit("-")))

        return match.exact | ~F.exists(
            F.slice(matches, F.greatest(pos - radius, F.lit(0)) + 1, 2 * radius + 1),
            supersedes,
        )

    return F.transform(
        F.filter(matches, should_keep), lambda match: match.dropFields("length")
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and licence ``matches``, ordered by position.

    Matching ignores ASCII case and punctuation. Each match has the template's 0-based ``start`` word offset,
    its ``label``, an ``exact`` phrase flag, and a ``score``: the IDF-weighted fraction of the template's
    words found there. Key phrases determine a match regardless of its score. "cc-by-nc" supersedes "cc-by"
    where they overlap, so that a restricted licence is never mistaken for a free one.

    Null or empty text has no words or matches, and long texts are scanned in full. Rows with the same ``doc_id``
    and ``text`` produce one result, a null id is treated like any other id, and empty input returns no rows.
    Other columns are ignored. The index is broadcast, so the templates are limited to ``MAX_TEMPLATE_WORDS``
    words in total. Only the context around anchors is shuffled, never the full texts.
    """
    notices = [_words(template.notice) for template in templates]
    if not 0 < sum(map(len, notices)) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"expected templates of 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    vocabulary = sorted({word for notice in notices for word in notice})
    texts = _extract_license_words(docs, vocabulary, templates)
    idf = _compute_idf(texts, vocabulary)
    postings = [
        row
        for template_id, template in enumerate(templates)
        for row in _build_postings(template_id, template, idf)
    ]
    postings_array = F.from_json(
        F.lit(json.dumps(postings)), f"array<struct<{_POSTINGS_SCHEMA}>>"
    )
    index = docs.sparkSession.range(1, numPartitions=1).select(F.inline(postings_array))

    doc_keys = ["doc_id", "version", "n_words"]
    hits = _find_anchor_hits(
        texts,
        sorted({row["anchor"] for row in postings}),
        max(map(len, notices)) + SLACK_WORDS,
    )
    candidates = (
        hits.join(
            F.broadcast(index.select("anchor", "offset", "template")), "anchor", "left"
        )
        .groupBy(
            *doc_keys, "template", (F.col("place") - F.col("offset")).alias("start")
        )
        .agg(
            F.size(F.collect_set("offset")).alias("votes"),
            F.min(F.struct("first", "context")).alias("hit"),
        )
        .join(
            F.broadcast(index.drop("anchor", "offset").distinct()), "template", "left"
        )
    )
    matches = F.sort_array(F.collect_list(_verify_match())).alias("matches")
    most_specific = let(
        F.col("matches"), lambda verified: _keep_most_specific(verified, templates)
    ).alias("matches")
    return (
        candidates.groupBy(*doc_keys)
        .agg(matches)
        .select("doc_id", F.col("n_words").cast("long"), most_specific)
    )
