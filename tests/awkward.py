"""Small seeded test tables with frequent ties, missing data, duplicates and malformed values.

All data, including the corrupted text, is synthetic.
"""

import json
import math
import random
from functools import cache

from tests.builders import at, make_page_chain, failed_page, hit, page, thread

MODEL_CLASSES = {
    "language": ["de", "en", "fr"],
    "sentiment": ["1 star", "3 stars", "5 stars"],
    "emotion": ["sadness", "joy"],
    "intention": ["statement"],
    "theme": ["Gaming", "TV Shows", "Do It Yourself", "80"],
}
WORDS = ["der", "le", "good", "bad", "fire", "up", "né", "мир", "山", "null"]
EMOJI = {
    "👍": "thumbs_up",
    "👍🏽": "good_🔥",
    "🔥": "fire",
    "*\ufe0f\u20e3": "bad-*",
    "🇩🇪": "Der",
    "❤": "le",
    "❤\ufe0f": "$1\\",
}
TEXT_FRAGMENTS = [
    "",
    " ",
    "\n",
    "'",
    "_",
    "7",
    "\u0301",
    "\u200d",
    "🏽",
    "*",
    "🇩",
    "🙃",
    '"\\',
    "THE",
    "\u2028",
]
TIMESTAMP_STRINGS = [
    None,
    "",
    "2025-02-30T00:00:00Z",
    "2025-03-01",
    "2025-03-01 10:00:00",
    "2025-03-01T24:00:00Z",
    "2025-03-01T23:59:59.25Z",
    "2025-03-01t10:00:00z",
    "2025-03-01T00:10:00-05:30",
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>",
    '{"items": [',
    "{} {}",
    "{},{}",
    '{"items": []}]',
    "{'items': []}",
]
VIDEOS = [f"v{n}" for n in range(24)]


def _text(rng: random.Random) -> str:
    length = rng.choice([0, 1, 2, 3, 5, 8])
    parts = rng.choices([*WORDS, *EMOJI, *TEXT_FRAGMENTS, "the", "the"], k=length)
    if rng.random() < 0.12:
        num_padding_words = rng.choice([123, 124, 125, 126, 127, 510, 511])
        return "x " * num_padding_words + " ".join(rng.choices(WORDS, k=5))
    return rng.choice(["", " "]).join(parts)


def _value_or_none(rng: random.Random, value, keep_probability: float = 0.85):
    return value if rng.random() < keep_probability else None


def _random_model_tables(rng: random.Random) -> tuple[list[dict], list[dict]]:
    classes, weights = [], []
    for task, labels in MODEL_CLASSES.items():
        for n, label in enumerate(labels):
            classes.append(
                {
                    "task": task,
                    "label_pos": 2 * n,
                    "label": label,
                    "bias": rng.choice([0, 0, 10]),
                }
            )
        for position in range(2 * len(labels)):
            for token in rng.sample(WORDS, 5):
                weight = rng.choice([-20, 0, 10, 10, 20, 4000])
                other_weight = rng.choice([-10, 0, 30])
                weights.append(
                    {
                        "task": task,
                        "label_pos": position,
                        "token": token,
                        "weight": weight,
                        "other_weight": other_weight,
                    }
                )
    weights.append(
        {
            "task": "language",
            "label_pos": 2,
            "token": "the",
            "weight": 90_000,
            "other_weight": 0,
        }
    )
    return classes, weights


def _random_thread(rng: random.Random) -> dict | None:
    if rng.random() < 0.06:
        return rng.choice([None, {}, {"id": "c1", "snippet": None}, thread(None, "c2")])
    return thread(
        rng.choice(["", "the "]) + _text(rng),
        _value_or_none(rng, f"c{rng.randrange(150)}"),
        _value_or_none(rng, rng.randrange(3)),
        authorDisplayName=_value_or_none(rng, "@someone"),
        authorChannelId=_value_or_none(
            rng, {"value": rng.choice([None, "", "a", "A", "b"])}
        ),
        publishedAt=rng.choice(TIMESTAMP_STRINGS),
        likeCount=_value_or_none(rng, rng.randrange(4)),
    )


def _random_pages_with_errors(
    rng: random.Random, keys: list[str], make_items
) -> list[dict]:
    rows = []
    for key in keys:
        num_pages = rng.randrange(1, 6)
        for page_no in range(num_pages):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
                row = page(
                    key,
                    page_no,
                    _value_or_none(rng, make_items(key), 0.95),
                    last=page_no == num_pages - 1,
                )
                row.update(
                    rng.choice(
                        [{}] * 30
                        + [
                            {"body": rng.choice(MALFORMED_BODIES)},
                            {"body": row["body"] + " x"},
                            {"body": row["body"].replace(f'"to-{page_no + 1}"', '""')},
                            {"page_token": rng.choice([None, "stale"])},
                            {"error": {"message": None, "details": []}},
                            {
                                "error": {
                                    "message": "HTTP 400",
                                    "details": [None, {"reason": "second"}],
                                }
                            },
                            {
                                "error": failed_page(key, page_no, "quotaExceeded")[
                                    "error"
                                ],
                                "body": None,
                            },
                        ]
                    )
                )
                row["fetched_at"] = at(rng.choice([0, 59.99, 60, 1439, 1440, 5000]))
                rows += [row] * rng.choice([1, 1, 1, 2])
    return rows + [
        page(f"broken{n}", 0, body=body) for n, body in enumerate(MALFORMED_BODIES)
    ]


def _random_search_tables(rng: random.Random) -> tuple[list[dict], list[dict]]:
    search_terms = [f"{prefix}{n}" for n in range(9) for prefix in "tTé"]

    def make_items(topic: str) -> list:
        id_offset = 45 * search_terms.index(topic)
        video_ids = [
            *(f"w{n}" for n in range(id_offset, id_offset + 130)),
            *VIDEOS[:20],
            "long",
            "full",
        ]
        return [
            (
                hit(rng.choice(video_ids))
                if rng.random() < 0.95
                else {"id": {"channelId": "x"}}
            )
            for _ in range(50)
        ]

    topic_names = [*search_terms[2:], *search_terms[2:6], "never searched"]
    topics = [
        {"topic_pos": 3 * n, "category": rng.choice(["News", "Tech"]), "topic": t}
        for n, t in enumerate(topic_names)
    ]
    return topics, _random_pages_with_errors(rng, search_terms, make_items)


def _random_thread_pages(rng: random.Random) -> list[dict]:
    return [
        *_random_pages_with_errors(
            rng,
            VIDEOS,
            lambda _: [_random_thread(rng) for _ in range(rng.randrange(8))],
        ),
        *make_page_chain(
            "long", *([thread("der" if n % 12 == 0 else "the")] for n in range(1200))
        ),
        *make_page_chain(
            "full",
            *(
                [
                    thread(rng.choice(["the", "the", "the good", "7"]))
                    for _ in range(100)
                ]
                for _ in range(16)
            ),
        ),
        *make_page_chain("exact", *[[thread("the")] * 100] * 10, open_ended=True),
        failed_page("exact", 10),
        page("full", -1, [thread("the")]),
    ]


def _labels(rng: random.Random) -> dict:
    return {
        task: rng.choice([*labels * 6, None, "", labels[0].upper()])
        for task, labels in MODEL_CLASSES.items()
        if task != "language"
    }


def _random_record(rng: random.Random, record_no: int) -> dict:
    return {
        "record_no": record_no,
        "comment_id": _value_or_none(rng, f"c{rng.randrange(120)}"),
        "video_id": rng.choice([*VIDEOS, "w50", "w300", "w700"]),
        "comment": _value_or_none(rng, _text(rng)),
        "author": _value_or_none(rng, "@someone"),
        "author_channel_id": rng.choice([None, "", "a", "A", "b", "c"]),
        "published_at": _value_or_none(
            rng, at(rng.randrange(14) * 1440 - rng.choice([0, 0.001]))
        ),
        "like_count": _value_or_none(rng, rng.randrange(4)),
        "reply_count": _value_or_none(rng, rng.randrange(3)),
        "collected_at": at(rng.choice([0, 1, 1440])),
    }


def _random_model_output(rng: random.Random, output_id: int) -> dict:
    def random_logits(size: int) -> list | None:
        values = rng.choices([0.0, -0.0, 0.5, 1.25, 1000.0, -1000.0], k=size)
        invalid_logits = [
            None,
            [],
            [*values, 1.0],
            [None, *values[1:]],
            [math.nan, *values[1:]],
            [-math.inf, *values[1:]],
        ]
        return values if rng.random() < 0.85 else rng.choice(invalid_logits)

    return {
        "output_id": output_id,
        "comment_id": f"c{rng.randrange(90, 140)}",
        "scored_at": at(rng.choice([-1, 0, 1, 1440, 1440.001, 1441, 2880])),
        **{
            f"{task}_logits": random_logits(len(MODEL_CLASSES[task]))
            for task in ("sentiment", "emotion", "intention")
        },
        "theme_logits": _value_or_none(
            rng, [random_logits(2) for _ in MODEL_CLASSES["theme"]]
        ),
    }


def _random_file(rng: random.Random, file_id: int) -> dict:
    def random_entry() -> dict:
        fields = {
            "videoId": "v1",
            "comment": _value_or_none(rng, _text(rng)),
            "author": "@someone",
            "checked": [{}],
        }
        fields |= {
            "publishedAt": rng.choice(TIMESTAMP_STRINGS),
            "likeCount": _value_or_none(rng, 2),
            "replyCount": 0,
            **_labels(rng),
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    valid_json = json.dumps(
        [random_entry() for _ in range(rng.randrange(5))], indent=rng.choice([None, 2])
    )
    malformed_contents = [
        None,
        "",
        " \t\r\n",
        "\xa0",
        valid_json[:-1],
        valid_json + valid_json,
        valid_json + "]",
        f"{valid_json},{valid_json}",
        "{}",
        "null",
    ]
    content = (
        malformed_contents[file_id // 3]
        if file_id < 3 * len(malformed_contents)
        else f"\n{valid_json} "
    )
    return {
        "file_id": file_id,
        "kind": ["comments", "results", "other"][file_id % 3],
        "path": f"f{file_id}",
        "content": content,
    }


@cache
def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return shuffled rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    classes, weights = _random_model_tables(rng)
    topics, search_pages = _random_search_tables(rng)
    lines = [
        *VIDEOS[3:],
        "full",
        "\u3000full\r",
        "exact",
        "\x1cv5\xa0",
        "",
        " \t",
        "\ufeffv6",
        "V7",
        "v 8",
        "broken1",
    ]
    tables = {
        "model_classes": classes,
        "model_weights": weights,
        "emoji_names": [
            {"emoji": emoji, "name": name} for emoji, name in EMOJI.items()
        ],
        "search_topics": topics,
        "search_pages": search_pages,
        "video_id_lines": [
            {"line_no": 40_000 * n, "line": line} for n, line in enumerate(lines)
        ],
        "thread_pages": _random_thread_pages(rng),
        "stored_comments": [_random_record(rng, 3 * n) for n in range(320)],
        "stored_results": [
            {
                "result_no": 2 * n,
                "comment_id": _value_or_none(rng, f"c{rng.randrange(20, 135)}"),
                "comment": _value_or_none(rng, _text(rng)),
                **_labels(rng),
            }
            for n in range(220)
        ],
        "model_outputs": [
            row
            for n in range(120)
            for row in [_random_model_output(rng, n)] * rng.choice([1, 1, 2])
        ],
        "json_files": [_random_file(rng, n) for n in range(75)],
        "language_samples": [
            {
                "sample_id": n,
                "text": _value_or_none(rng, _text(rng)),
                "lang": _value_or_none(rng, rng.choice(["de", "en"])),
            }
            for n in range(40)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
