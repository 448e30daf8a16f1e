"""Tests for line-level cleaning rules on synthetic documents."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_dataframe,
    generate_prose,
    generate_long_text,
)
from threadmill.llm.line_cleaning import (
    BOILERPLATE,
    MENU_ENTRIES,
    MENU_SEPARATORS,
    LineRules,
    clean_lines,
)
from threadmill.llm.queries import cleaning_report, table
from threadmill.llm.words import NON_WHITESPACE

BODY = generate_prose(random.Random(1), 80).replace("\n", " ")

# Expected (punctuation, navigation, boilerplate) failure counts when each line is prepended to BODY.
LINE_CASES = {
    "A short sentence ends here.": (0, 0, 0),
    "Er sagte: «Fertig!» \r": (0, 0, 0),
    "a long line of more than twelve words is prose even if it has no full stop": (
        0,
        0,
        0,
    ),
    "   ": (0, 0, 0),
    "Posted in Uncategorized": (1, 0, 0),
    "BUY!! NOW!! CHEAP$$$ today.": (1, 0, 0),
    "Home | About us | Contact.": (0, 1, 0),
    "» Read more...": (0, 1, 0),
    "This site uses cookies.": (0, 0, 1),
    "Good design in today's cities matters to everyone.": (0, 0, 0),
    "She smiled because cookies were on the table.": (0, 0, 0),
    "We measure it in terms of user growth.": (0, 0, 0),
    "Sign in to comment.": (0, 0, 1),
    "© 2020 | All Rights Reserved | Imprint": (1, 1, 1),
}


@pytest.fixture(scope="module")
def cleaned(spark):
    return collect_by_doc_id(
        clean_lines(documents(spark, [f"{line}\n{BODY}" for line in LINE_CASES]))
    )


@pytest.mark.parametrize("doc_id, line", list(enumerate(LINE_CASES)))
def test_removes_failing_lines_and_keeps_document(cleaned, doc_id, line):
    row = cleaned[doc_id]
    assert (
        row.n_punctuation_lines,
        row.n_navigation_lines,
        row.n_boilerplate_lines,
    ) == LINE_CASES[line]
    assert row.kept and row.clean_text == (BODY if any(LINE_CASES[line]) else row.text)


def reference_line_fails(line: str, seen_lines: set[str]) -> bool:
    words = re.findall(NON_WHITESPACE, line)
    ends_sentence = (
        line.rstrip(" \t\v\f\r").rstrip("\"'”’»)]").endswith(tuple(".!?…。！？؟।"))
    )
    noisy_word_count = sum(
        bool(re.search("[!?]{2}|[#*$%&|<>]{2}", word)) for word in words
    )
    separator_count = sum(word in MENU_SEPARATORS for word in words)
    return bool(words) and (
        (len(words) < 12 and not ends_sentence)
        or 10 * noisy_word_count > 3 * len(words)
        or (
            separator_count > 1
            and len(words) - separator_count <= 3 * (separator_count + 1)
        )
        or re.sub(r"^\W+|\W+$", "", line).lower() in MENU_ENTRIES
        or (
            len(words) <= 20
            and bool(re.search(rf"\b({'|'.join(BOILERPLATE)})\b", line.lower()))
        )
        or line in seen_lines
    )


def test_clean_text_matches_line_by_line_reference(spark):
    rng = random.Random(2)
    lines = [
        *LINE_CASES,
        *(
            generate_prose(rng, n_words).replace("\n", " ")[: -(n_words % 2) or None]
            for n_words in range(1, 40)
        ),
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_long_text(),
        *("\n".join(rng.choices(lines, k=n)) for n in range(60)),
    ]
    for doc_id, row in collect_by_doc_id(clean_lines(documents(spark, texts))).items():
        retained_lines, seen_lines = [], set()
        for line in texts[doc_id].split("\n"):
            retained_lines += [line] * (not reference_line_fails(line, seen_lines))
            seen_lines.add(line)
        retained_chars = len(
            "".join(re.findall(NON_WHITESPACE, " ".join(retained_lines)))
        )
        assert row.clean_text == "\n".join(retained_lines)
        assert row.kept == (
            not row.base_failed and 10 * retained_chars >= 6 * row.word_chars
        )


def test_removes_frequent_lines_in_any_language_but_preserves_duplicate_documents(
    spark,
):
    rng = random.Random(3)
    rules = LineRules(min_sharing_texts=20)
    footer = "Alle Rechte vorbehalten."
    rare_line = "Danke fürs Lesen."
    near_duplicate_line = "That is all."
    bodies = [generate_prose(rng, 60).replace("\n", " ") for _ in range(70)]
    texts_with_footer = [f"\n{body}\n{footer}" for body in bodies[:19]]
    unchanged_texts = [
        f"A text of short lines.\n{footer}",
        *(f"{body}\n{rare_line}" for body in bodies[20:39] * 2),
        None,
        "",
    ]
    unchanged_texts += [
        f"{BODY}\n{near_duplicate_line}\n{suffix}" for suffix in bodies[40:]
    ]
    docs = documents(spark, unchanged_texts + texts_with_footer, partitions=3)
    cleaned = [
        row for _, row in sorted(collect_by_doc_id(clean_lines(docs, rules)).items())
    ]
    assert [row.clean_text for row in cleaned] == unchanged_texts + [
        f"\n{body}" for body in bodies[:19]
    ]
    assert [row.n_boilerplate_lines for row in cleaned] == [0] * len(
        unchanged_texts
    ) + [1] * len(texts_with_footer)
    assert (
        clean_lines(docs, LineRules(min_sharing_texts=None))
        .filter("clean_text != text")
        .isEmpty()
    )


def test_rejects_document_only_above_loss_threshold(spark):
    texts = ["abcde.\nabcd", "abcde.\nabcde", "ab.\n\nab.\ncd."]
    rows = collect_by_doc_id(
        clean_lines(documents(spark, texts), LineRules(min_words=1))
    )
    assert [
        (row.lost_share, row.kept, row.clean_text) for _, row in sorted(rows.items())
    ] == [
        (4 / 10, True, "abcde."),
        (5 / 11, False, "abcde."),
        (3 / 9, True, "ab.\n\ncd."),
    ]


def test_handles_null_empty_and_duplicate_rows_with_conflicting_columns(spark):
    docs = make_dataframe(
        spark,
        [(None, None, "x"), (1, "", "x"), (1, "", "x")],
        "doc_id long, text string, kept string",
    )
    rows = (
        clean_lines(docs)
        .orderBy("doc_id")
        .select("clean_text", "n_words", "base_failed", "kept")
        .collect()
    )
    assert rows == [(None, 0, True, False), ("", 0, True, False), ("", 0, True, False)]


def test_filter_decisions_match_sample_quality_labels(spark, data_root):
    folder = str(data_root / "sf0.01")
    labeled_report = (
        cleaning_report(spark, folder)
        .join(table(spark, folder, "labels"), "doc_id")
        .filter("n_words >= 50")
    )
    assert {(row.quality, row.kept) for row in labeled_report.collect()} == {
        (0, False),
        (1, True),
    }
