"""Tests for license scanning on synthetic texts."""

import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_dataframe,
    generate_long_text,
    reference_split_words,
)
from threadmill.llm.license_templates import TEMPLATES, Template
from threadmill.llm.licenses import scan_licenses
from threadmill.llm.words import ALPHANUMERIC

CASES = {
    "Intro words. Licensed under the Apache License, Version 2.0. More.": [
        (2, "apache-2.0")
    ],
    "Offered under an Apache License (version 2.0)": [(0, "apache-2.0")],
    "Licensed under the Apache License, Version 1.1": [],
    "The Apache people, a license plate and version 2.0 of the map": [],
    "CC BY-NC 4.0, cc by": [(-2, "cc-by-nc"), (0, "cc-by"), (5, "cc-by")],
    "all rights are reserved; reserved rights all": [],
    "Er fuhr mit dem Zug und mit der Bahn.": [],
    "filler " * 30_000 + "ALL RIGHTS RESERVED": [(30_000, "reserved")],
    "cc by " * 2000: [(start, "cc-by") for start in range(0, 4000, 2)],
    "": [],
    None: [],
}


@pytest.fixture(scope="module")
def scanned(spark):
    return scan_licenses(
        documents(
            spark, [*CASES, *(f"Note: {template.notice}." for template in TEMPLATES)]
        )
    )


@pytest.fixture(scope="module")
def found(scanned):
    return collect_by_doc_id(scanned)


@pytest.mark.parametrize("case", range(len(CASES)))
def test_match_requires_key_phrases_at_expected_positions(found, case):
    assert [(match.start, match.label) for match in found[case].matches] == list(
        CASES.values()
    )[case]


def test_full_notices_score_one_and_partial_notice_scores_lower(found):
    for doc_id, template in enumerate(TEMPLATES, len(CASES)):
        assert (1, template.label, not template.key_phrases, 1.0) in found[
            doc_id
        ].matches
    assert all(0.5 <= match.score < 1 for match in found[1].matches)


def test_key_phrase_matches_without_optional_words(spark):
    scanned = collect_by_doc_id(
        scan_licenses(
            documents(spark, ["MIT License", "The MIT License", "A license from MIT"])
        )
    )
    assert [[match.label for match in scanned[n].matches] for n in range(3)] == [
        ["mit"],
        ["mit"],
        [],
    ]
    assert 0 < scanned[0].matches[0].score < scanned[1].matches[0].score < 0.5


def test_restrictive_license_is_not_misclassified_as_permissive(spark):
    restrictive = "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
    cases = {
        restrictive: ["cc-by-nc-nd"],
        f"{restrictive}. {'Other words. ' * 9} Pictures: Creative Commons Attribution 4.0": [
            "cc-by-nc-nd",
            "cc-by",
        ],
        "CC BY-NC-SA 3.0": ["cc-by-nc-sa", "cc-by"],
        "// SPDX-License-Identifier: GPL-2.0-only": ["gpl-2.0"],
        f"{generate_long_text()} BSD-3-Clause": ["bsd-3-clause"],
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License": [
            "gpl-3.0",
            "gpl",
        ],
    }
    scanned = collect_by_doc_id(scan_licenses(documents(spark, list(cases))))
    assert [
        [match.label for match in scanned[n].matches] for n in range(len(cases))
    ] == list(cases.values())


def reference_matches(words: list[str], idf) -> list[tuple]:
    """Find license matches by trying every template at every word offset, without an index."""
    matches = []
    for template in TEMPLATES:
        notice, exact = (
            reference_split_words(template.notice, ALPHANUMERIC),
            not template.key_phrases,
        )
        phrases = [
            reference_split_words(phrase, ALPHANUMERIC)
            for phrase in template.key_phrases
        ] or [notice]
        required = [
            (offset, word)
            for offset, word in enumerate(notice)
            if any(word in phrase for phrase in phrases)
        ]
        anchors = sorted(required, key=lambda anchor: -idf(anchor[1]))[
            : min(4, (len(required) + 1) // 2)
        ]
        slack, word_by_position = 0 if exact else 3, dict(enumerate(words))
        for start in range(-len(notice), len(words)):
            if 2 * sum(
                word_by_position.get(start + offset) == word for offset, word in anchors
            ) <= len(anchors):
                continue
            window = words[max(0, start - slack) : start + len(notice) + slack]
            if all(
                any(window[i : i + len(phrase)] == phrase for i in range(len(window)))
                for phrase in phrases
            ):
                score = sum(idf(word) for word in notice if word in window) / sum(
                    map(idf, notice)
                )
                matches.append(
                    (start, template.label, exact, score, start + len(notice))
                )
    return [
        (start, label, exact, pytest.approx(score))
        for start, label, exact, score, end in sorted(matches)
        if exact
        or not any(
            name.startswith(f"{label}-") and a < end and start < b
            for a, name, _, _, b in matches
        )
    ]


def test_indexed_scan_matches_brute_force_on_perturbed_notices(spark):
    rng = random.Random(1)

    def perturb_notice(template: Template) -> str:
        edited_words = (
            rng.choices([word, "", f"{word} also"], [14, 1, 1])[0]
            for word in template.notice.split()
        )
        return " ".join(edited_words)

    texts = [
        *EDGE_CASE_TEXTS,
        *(
            ". ".join(map(perturb_notice, rng.choices(TEMPLATES, k=n % 4)))
            for n in range(160)
        ),
    ]
    tokenized = [reference_split_words(text, ALPHANUMERIC) for text in texts]
    doc_freq = Counter(word for words in tokenized for word in set(words))
    scanned = collect_by_doc_id(scan_licenses(documents(spark, texts)))
    for doc_id, words in enumerate(tokenized):
        expected = reference_matches(
            words, lambda word: 1 + math.log((1 + len(texts)) / (1 + doc_freq[word]))
        )
        assert scanned[doc_id] == (doc_id, len(words), expected)
    assert sum(len(row.matches) for row in scanned.values()) > 150


def test_scan_plan_has_no_python_operators(scanned):
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def test_stages_words_only_for_candidate_documents(spark):
    texts = [
        "All rights reserved",
        "reserved all my rights",
        "all of the rights",
        "other words",
        "",
        None,
    ]
    scanned = scan_licenses(documents(spark, texts))
    candidates = spark.read.parquet(*scanned.inputFiles()).where("words is not null")
    assert sorted(collect_by_doc_id(candidates)) == [0, 1]
    counts = [(row.n_words, len(row.matches)) for row in sorted(scanned.collect())]
    assert counts == [(3, 1), (4, 0), (4, 0), (2, 0), (0, 0), (0, 0)]


def test_returns_one_row_per_distinct_non_candidate_document(spark):
    rows = [
        (None, None),
        (None, ""),
        (1, None),
        (1, "the rights"),
        (1, "no notice"),
        (2, "no notice"),
    ]
    scanned = scan_licenses(make_dataframe(spark, rows * 2, "doc_id long, text string"))
    expected = [
        (doc_id, len(reference_split_words(text, ALPHANUMERIC)), 0)
        for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, row.n_words, len(row.matches)) for row in scanned.collect()
    ) == Counter(expected)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "cc by", "x", 9),
        (1, "cc by", "y", 9),
        (1, "other", "x", 9),
        (None, "a cc by", None, None),
    ]
    scanned = scan_licenses(
        make_dataframe(spark, rows, "doc_id long, text string, words string, start int")
    )
    result = {
        (row.doc_id, row.n_words): [match.start for match in row.matches]
        for row in scanned.collect()
    }
    assert result == {(1, 2): [0], (1, 1): [], (None, 3): [1]}


@pytest.mark.parametrize(
    "templates",
    [[], [Template("a", "...")], [Template("a", "some words", ("others",))]],
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), templates)
