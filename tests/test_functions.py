"""Tests comparing column expressions with plain Python. The malformed JSON and edge-case strings are synthetic."""

import json
import math
import sys
from datetime import datetime

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from threadmill.functions import logits, text, times
from threadmill.functions.constants import constant_lookup
from threadmill.functions.emoji import EmojiNames
from threadmill.functions.strict_json import parse_strict_json


@pytest.fixture(scope="module")
def apply(make):
    def evaluate(column_fn, values):
        result = make.columns(value=list(values)).select(column_fn(F.col("value")))
        return result.toArrow().column(0).to_pylist()

    return evaluate


def test_tokens_are_letter_sequences_in_lowercased_text(apply):
    texts = ["Don't stop_2day", "é É", "ΟΔΟΣ İz", "山ミ1𝐛𝐞", "Ⅷ ² 👍", ""]
    assert apply(text.tokens, texts) == [
        regex.findall(r"\p{L}+", value.lower()) for value in texts
    ]


def test_char_ngrams_mark_word_boundaries_and_preserve_non_bmp_letters(apply):
    assert apply(text.char_ngrams, ["Ab, 𝐛", "12"]) == [
        ["a", "b", "𝐛", " ab", "ab ", "b 𝐛", " 𝐛 "],
        [],
    ]


def test_strip_whitespace_matches_python_strip(apply):
    assert set(text.WHITESPACE_CHARS) == {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    lines = [" a b\t\r", "\u3000\x1ca\xa0", "\ufeffa\u200b", "\x85"]
    assert apply(text.strip_whitespace, lines) == [line.strip() for line in lines]


def test_percentages_round_like_python(apply):
    ratios = [
        [numerator, denominator]
        for denominator in (7, 32, 160, 4000)
        for numerator in range(denominator + 1)
    ]
    assert apply(lambda ratio: text.format_percentage(ratio[0], ratio[1]), ratios) == [
        f"{a / b:.2%}" for a, b in ratios
    ]


def test_stars_parses_only_exact_rating_labels(apply):
    assert apply(text.stars, ["1 star", "5 stars", "1 stars", "5 Stars", "", None]) == [
        1,
        5,
        None,
        None,
        None,
        None,
    ]


def test_parse_timestamp_follows_rfc_3339(apply):
    valid = [
        "2025-03-04T05:06:07Z",
        "2024-02-29t00:00:00.25z",
        "2025-01-01T00:00:00.1234567-00:30",
        "2025-01-01T00:00:00+23:59",
    ]
    invalid = [
        "2025-02-29T00:00:00Z",
        "2025-03-04T05:06:07",
        "2025-03-04",
        "2025-03-04T24:00:00Z",
        "",
    ]
    invalid += [
        "2025-03-04T05:06:07+0200",
        "2025-03-04T05:06:07+24:00",
        "2025-03-04T05:06:07Z\n",
        None,
    ]
    expected = [datetime.fromisoformat(value.upper()) for value in valid] + [
        None
    ] * len(invalid)
    assert apply(times.parse_timestamp, valid + invalid) == expected


def test_dates_hours_and_formatting_are_in_utc(apply):
    timestamps = [
        datetime.fromisoformat(value)
        for value in ("2025-03-04T23:59:59.999999Z", "1969-12-31T23:59:59.5Z")
    ]
    assert apply(times.format_timestamp, timestamps) == [
        "2025-03-04T23:59:59Z",
        "1969-12-31T23:59:59Z",
    ]
    assert apply(times.utc_date, timestamps) == [ts.date() for ts in timestamps]
    assert apply(times.utc_hour, timestamps) == [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]


def test_timestamps_are_unaffected_by_session_time_zone_dst_gap(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    texts = session.sql(
        "select explode(array('2025-03-09T02:34:12Z', '2025-03-09T12:34:12+10:00')) as text"
    )
    formatted = texts.select(
        times.format_timestamp(times.parse_timestamp(F.col("text")))
    )
    assert formatted.collect() == [("2025-03-09T02:34:12Z",)] * 2


def _is_single_json_object(body: str) -> bool:
    try:
        return isinstance(json.loads(body, parse_constant=int), dict)
    except ValueError:
        return False


def test_strict_json_requires_exactly_one_complete_value(apply):
    valid_json = '{"items": [{"n": 1, "s": "a\\"]}"}, null], "other": [1.5, {}]}'
    bodies = [valid_json[:i] for i in range(len(valid_json) + 1)]
    bodies += [valid_json[:i] + valid_json[i + 1 :] for i in range(len(valid_json))]
    bodies += [
        valid_json[:i] + char + valid_json[i:]
        for i in range(len(valid_json) + 1)
        for char in ' x,]}"\\\n'
    ]
    bodies += [
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        "null",
        "7",
        '{"a": NaN}',
        "{'a': 1}",
        '{"items": 7}',
        # Injection attempts that try to close the JSON wrapper added by the parser.
        valid_json + '],"x":[1',
        valid_json + '],"x":[{}',
        valid_json + '],"closed":true}} junk',
        valid_json + '],"parts":[' + valid_json,
        valid_json + ']},"frame":{"parts":[' + valid_json,
    ]
    parsed = apply(
        lambda body: parse_strict_json(
            body, "struct<items: array<struct<n: int, s: string>>>"
        ),
        bodies,
    )
    assert [
        body
        for body, value in zip(bodies, parsed)
        if (value is not None) != _is_single_json_object(body)
    ] == []


def test_type_mismatch_nulls_only_the_affected_field(apply):
    parsed = apply(
        lambda body: parse_strict_json(body, "array<struct<n: int, s: string>>"),
        ['[{"n": "x", "s": "a"}, {"n": 2}]'],
    )
    assert parsed == [[{"n": None, "s": "a"}, {"n": 2, "s": None}]]


def test_softmax_is_numerically_stable_for_large_logits(apply):
    tied, large, small = apply(
        logits.softmax, [[1.0, 3.0, 3.0], [1000.0, 999.0], [-1000.0, -1001.0]]
    )
    assert tied == pytest.approx([0.063379, 0.468311, 0.468311], abs=1e-6)
    assert large == small == pytest.approx([0.731059, 0.268941], abs=1e-6)
    assert apply(logits.sigmoid, [-2000.0, 0.0, 2000.0]) == [0.0, 0.5, 1.0]


def test_ties_resolve_to_first_class(apply):
    arrays = [[1.0, 3.0, 3.0], [-0.0, 0.0, -1.0], [2.0], []]
    assert apply(lambda array: logits.argmax_label(array, "abc"), arrays) == [
        "b",
        "a",
        "a",
        None,
    ]
    assert apply(logits.lead, arrays) == [0.0, 0.0, None, None]
    assert apply(logits.argsort_descending, arrays) == [[1, 2, 0], [0, 1, 2], [0], []]


def test_themes_are_ranked_by_pair_log_odds(apply):
    pairs = [[[5.0, 6.0], [1.0, -1.0], [0.0, 0.0]]]
    assert apply(
        lambda array: logits.argmax_label(
            logits.pair_log_odds(array), ["Gaming", "Music", "Movies"]
        ),
        pairs,
    ) == ["Music"]


def test_valid_logits_have_one_finite_value_per_class(apply):
    arrays = [
        [1.0, 2.0],
        [1.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [],
        None,
    ]
    assert (
        apply(lambda array: logits.is_valid_logits(array, 2), arrays)
        == [True] + [False] * 6
    )
    assert not any(apply(lambda array: logits.is_valid_logits(array, 0), arrays))


def test_constant_lookup_matches_dict_get(apply):
    entries = {f"ключ{n}": n for n in range(500)} | {"": -1}
    keys = [*entries, "other", None]
    assert apply(constant_lookup(entries, "int"), keys) == [
        entries.get(key) for key in keys
    ]


def _reference_demojize(value: str, names: dict[str, str]) -> tuple[str, list[str]]:
    output, matches = "", []
    while value:
        match = max(
            (emoji for emoji in names if value.startswith(emoji)), key=len, default=None
        )
        matches += [match] if match else []
        output += f":{names[match]}:" if match else value[0]
        value = value[len(match or value[0]) :]
    return output, matches


_TEXT_ALPHABET = "a1 \n*^]\\©👍🏽👨\u200d\ufe0f\u20e3🇩🇪山❤"


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    names=st.dictionaries(
        st.text(_TEXT_ALPHABET, min_size=1, max_size=3),
        st.text(_TEXT_ALPHABET + "$", max_size=3),
        max_size=40,
    ),
    texts=st.lists(st.text(_TEXT_ALPHABET, max_size=12), min_size=20, max_size=40),
)
def test_emoji_replacement_uses_leftmost_longest_match(apply, names, texts):
    emoji = EmojiNames(names)
    texts = [*texts, "".join(names), "".join(reversed(names))]
    results = apply(
        lambda value: F.struct(
            emoji.replace(value).alias("text"), emoji.find(value).alias("found")
        ),
        texts,
    )
    assert [(result["text"], result["found"]) for result in results] == [
        _reference_demojize(value, names) for value in texts
    ]


def test_emoji_replacement_handles_very_long_text(apply):
    emoji = EmojiNames({"🔥": "fire"})
    assert apply(emoji.replace, ["a" * 300_000 + "🔥" * 50_000, None]) == [
        "a" * 300_000 + ":fire:" * 50_000,
        None,
    ]
