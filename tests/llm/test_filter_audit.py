"""Tests for the radix trie against dictionaries, and for the audit against running every filter ordering."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_prose,
    generate_long_text,
)
from threadmill.llm.filter_audit import (
    FILTERS,
    audit_filters,
    compute_failure_masks,
    build_interaction_report,
)
from threadmill.llm.queries import TABLES
from threadmill.llm.text_trie import (
    RadixTrie,
    deduplicate_texts,
    compute_prefix_ranges,
    text_hash,
)
from threadmill.llm.words import NON_WHITESPACE

DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_failures(
    doc_id: int | None, text: str | None, rows: list[tuple]
) -> set[str]:
    text = text or ""
    words = re.findall(NON_WHITESPACE, text)
    failure_flags = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        re.search("[#$%&*|]", text),
        any(
            None not in (doc_id, other_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text, _ in rows
        ),
    )
    return {filter_id for filter_id, failed in zip(FILTERS, failure_flags) if failed}


def reference_audit(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[col_index] == 1} - {None}
        for col_index in (1, 2)
    )
    evaluated = [
        (source or "", doc_id, reference_failures(doc_id, text, rows))
        for doc_id, text, source in rows
    ]
    report, shapley = [], Counter()
    for part in {part for part, _, _ in evaluated}:
        part_docs = [
            (doc_id, failed) for source, doc_id, failed in evaluated if source == part
        ]
        for order in permutations(FILTERS):
            remaining = part_docs
            for step, filter_id in enumerate(order, 1):
                removed = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if filter_id not in failed
                ]
                redundant = sum(filter_id in failed for _, failed in part_docs) - len(
                    removed
                )
                unique = sum(failed == {filter_id} for _, failed in part_docs)
                removed_by_label = [
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                ]
                report.append(
                    (
                        part,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *removed_by_label,
                    )
                )
                shapley[part, filter_id] += len(removed)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in report)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("ab\0é", max_size=6).map(str.encode), st.integers(-5, 5))
    )
)
def test_trie_terminals_store_min_id_and_occurrence_count(entries):
    trie = RadixTrie()
    for text, doc_id in entries:
        trie.insert(text, doc_id)
    ids_by_text = {
        text: [doc_id for other_text, doc_id in entries if other_text == text]
        for text, _ in entries
    }
    assert sorted(trie.terminals()) == sorted(
        (text, min(ids), len(ids)) for text, ids in ids_by_text.items()
    )


def test_deep_trie_stores_common_prefix_once():
    trie = RadixTrie()
    for length in range(1500, 0, -1):
        trie.insert(b"x" * 100_000 + b"y" * length, length)
    assert trie.size < 1_000_000
    assert sorted(min_id for _, min_id, _ in trie.terminals()) == list(range(1, 1501))


@pytest.mark.parametrize("sample_bytes", [1_000_000, 10_000])
def test_ranges_stay_balanced_when_most_texts_share_prefix(spark, sample_bytes):
    rng = random.Random(1)
    prefix = generate_prose(rng, 60)
    docs = documents(
        spark,
        [prefix * (n % 4 > 0) + generate_prose(rng, 60) for n in range(2000)]
        + ["hot"] * 1000,
    )
    ranges = compute_prefix_ranges(docs, 16, sample_bytes)
    range_sizes = Counter()
    for text, hash_value in docs.select("text", text_hash()).distinct().collect():
        range_sizes[ranges.number(text.encode(), hash_value)] += len(text)
    assert (
        len(range_sizes) == 16
        and max(range_sizes.values()) < 2 * range_sizes.total() / 16
    )
    lengths = sorted(map(len, ranges.splitters))
    assert lengths[0] < 12 and lengths[-1] > min(len(prefix), ranges.depth)


@pytest.mark.parametrize(
    "options", [{}, {"ranges": 1, "trie_bytes": 1}, {"ranges": 7, "trie_bytes": 3000}]
)
def test_deduplication_is_independent_of_range_count_and_trie_size(spark, options):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["hot"] * 300,
        *("".join(rng.choices("ab ", k=n % 7)) for n in range(600)),
    ]
    rng.shuffle(texts)
    filled_texts = [text or "" for text in texts]
    actual = (
        deduplicate_texts(documents(spark, texts, 4), **options)
        .select("doc_id", "copies")
        .collect()
    )
    assert sorted(actual) == sorted(
        (filled_texts.index(text), count)
        for text, count in Counter(filled_texts).items()
    )


def test_filter_thresholds_are_exact(spark):
    words = [f"w{n}" for n in range(200)]
    cases = {
        " ".join(words): "",
        " ".join(words[1:]): "A",
        " ".join(words[:100] * 2): "",
        " ".join(words[:100] * 2 + words[:1]): "B",
        "x X": "AC",
        "A" + "é" * 49: "A",
        "A" + "é" * 48: "AC",
        "É<>": "A",
        "a|b": "AD",
    }
    masks = dict(
        compute_failure_masks(
            documents(spark, list(cases)).selectExpr("*", "'' as source")
        )
        .drop("part")
        .collect()
    )
    assert masks == {
        n: sum(1 << FILTERS.index(filter_id) for filter_id in failed)
        for n, failed in enumerate(cases.values())
    }


def test_audit_matches_reference_for_all_filter_orderings(spark):
    rng = random.Random(3)

    def make_text() -> str:
        prose = generate_prose(rng, rng.choice([30, 250]), rng.choice([20, 90_000]))
        return rng.choice([str.upper, str.lower, str.lower])(prose) + rng.choice(
            ["", "", " 5%"]
        )

    texts = [*EDGE_CASE_TEXTS, *(make_text() for _ in range(60))]
    rows = [
        (n if n % 17 else None, rng.choice(texts), rng.choice([None, "", "a", "é"]))
        for n in range(-9, 150)
    ]
    rows += [*rows[:20], (5, "shares only its id", "a")]
    rows += [(n, generate_long_text() + "!" * (n % 2), "a") for n in range(3)]
    labels = [
        (n % 120 or None, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for n in range(160)
    ]
    docs = make_dataframe(spark, rows, DOCS_SCHEMA, 3).selectExpr(
        "*", "1 as part", "2 as mask", "3 as copies", "4 as text_hash"
    )
    audit = audit_filters(
        docs,
        make_dataframe(spark, labels, TABLES["labels"]).selectExpr(
            "*", "5 as part", "6 as good"
        ),
    )
    assert sorted(audit.collect()) == reference_audit(rows, labels)


def test_report_accepts_custom_filters_and_rejects_too_many(spark):
    counts = make_dataframe(
        spark,
        [("", 1, 4, 1, 0), ("", 3, 2, 0, 1)],
        "part string, mask int, n long, good long, toxic long",
    )
    assert sorted(build_interaction_report(counts, "xy").drop("part").collect()) == [
        ("xy", 1, 0, 6, 0, 4, 1, 1, 10),
        ("xy", 2, 0, 0, 2, 0, 0, 0, 2),
        ("yx", 1, 4, 2, 0, 0, 0, 1, 2),
        ("yx", 2, 0, 4, 2, 4, 1, 0, 10),
    ]
    with pytest.raises(ValueError):
        build_interaction_report(counts, "abcdefgh")
