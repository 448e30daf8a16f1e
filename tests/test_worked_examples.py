"""Test reports and audits on a small synthetic dataset against results computed by hand from their specs."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import exp

import pytest

from tests.builders import at, make_page_chain, failed_page, hits, page, thread, threads
from tests.comparison import QUERIES, assert_same_rows
from threadmill.schemas import LABEL_TASKS

MINUTES_PER_DAY = 24 * 60

_RECORD_COLUMNS = (
    "comment_id",
    "video_id",
    "comment",
    "author_channel_id",
    "published_at",
    "like_count",
    "reply_count",
)
RECORDS = [
    ("a", "v1", "bad", "ann", at(0), 1, 0),
    ("a", "v1", "good😂😂", "ann", at(0), 3, 2),
    ("b", "v1", "bad why", "ann", at(6 * MINUTES_PER_DAY), 1, None),
    ("c", "v2", "good😂😂", "ann", at(7 * MINUTES_PER_DAY), None, 0),
    ("d", "v2", "waiting", "bob", None, 5, 0),
    (None, "v2", None, None, at(0), 9, 9),
]
RESULTS = [
    ("a", "old", "1 star", "joy", "statement", "Gaming"),
    ("a", "game game fun", "5 stars", "joy", "statement", "Gaming"),
    ("b", "game", "1 star", "joy", "question", "Gaming"),
    ("c", "fun", "5 stars", None, "question", "Gaming"),
    ("gone", "fun show", None, None, None, "Odd"),
]


def tables() -> dict[str, list[dict]]:
    """Build the input tables: comment "a" has a superseded record, "d" has no result, and one result is orphaned."""
    quota_error_page = {
        **failed_page("t1", 0, "quotaExceeded"),
        "fetch_id": 1,
        "fetched_at": at(0),
    }
    search_pages = [
        quota_error_page,
        quota_error_page,
        page("t1", 0, hits("v1 v2 v1 v3"), last=True, fetch_id=2, fetched_at=at(59)),
        page("t1", 1, hits("stale"), fetch_id=3, fetched_at=at(60)),
    ]
    first_page, second_page = make_page_chain(
        "v1", [thread("en", "x"), thread("de", "x")], threads("en")
    )
    thread_pages = [
        {**first_page, "fetch_id": 1, "fetched_at": at(1)},
        {
            **second_page,
            "fetch_id": 2,
            "fetched_at": at(2),
            "page_token": "not the cursor",
        },
        page("v2", 0, body="{", fetch_id=3, fetched_at=at(3)),
    ]
    topics = [("News", "t1"), ("Tech", "t1"), ("News", "t2"), ("News", "t1")]
    outputs = [("a", [9, 0], None), ("a", [0, 1], [5]), ("b", [1000, 1001], [2, 2])]
    return {
        "search_topics": [
            {"topic_pos": n, "category": c, "topic": t}
            for n, (c, t) in enumerate(topics)
        ],
        "search_pages": search_pages,
        "thread_pages": thread_pages,
        "stored_comments": [
            {"record_no": n, "collected_at": at(n), **dict(zip(_RECORD_COLUMNS, row))}
            for n, row in enumerate(RECORDS)
        ],
        "stored_results": [
            dict(zip(("result_no", "comment_id", "comment", *LABEL_TASKS), (n, *row)))
            for n, row in enumerate(RESULTS)
        ],
        "model_outputs": [
            {
                "output_id": n,
                "comment_id": c,
                "scored_at": at(n),
                "sentiment_logits": s,
                "emotion_logits": e,
            }
            for n, (c, s, e) in enumerate(outputs)
        ],
        "emoji_names": [{"emoji": "😂", "name": "joy"}],
    }


# Expected subtotals over sentiment, emotion and intention. All three comments have the same theme.
_CUBE = [
    (0, "5 stars", "joy", "statement", 1, 3),
    (0, "1 star", "joy", "question", 1, 1),
    (0, "5 stars", None, "question", 1, 0),
    (2, "5 stars", "joy", None, 1, 3),
    (2, "1 star", "joy", None, 1, 1),
    (2, "5 stars", None, None, 1, 0),
    (4, "5 stars", None, "statement", 1, 3),
    (4, "1 star", None, "question", 1, 1),
    (4, "5 stars", None, "question", 1, 0),
    (6, "5 stars", None, None, 2, 3),
    (6, "1 star", None, None, 1, 1),
    (8, None, "joy", "statement", 1, 3),
    (8, None, "joy", "question", 1, 1),
    (8, None, None, "question", 1, 0),
    (10, None, "joy", None, 2, 4),
    (10, None, None, None, 1, 0),
    (12, None, None, "statement", 1, 3),
    (12, None, None, "question", 2, 1),
    (14, None, None, None, 3, 4),
]

EXPECTED = {
    "label_distribution": [
        ("sentiment", "1 star", True, 1, 1 / 3),
        ("sentiment", "5 stars", True, 2, 2 / 3),
        ("emotion", "sadness", True, 0, 0.0),
        ("emotion", "joy", True, 2, 1.0),
        ("intention", "statement", True, 1, 1 / 3),
        ("intention", "question", True, 2, 2 / 3),
        ("theme", "Gaming", True, 3, 0.75),
        ("theme", "TV Shows", True, 0, 0.0),
        ("theme", "Odd", False, 1, 0.25),
    ],
    "label_cube": [
        (grouping_id + theme_bit, *labels, theme, n, likes)
        for grouping_id, *labels, n, likes in _CUBE
        for theme_bit, theme in enumerate(["Gaming", None])
    ],
    "video_label_profile": [
        ("v1", 2, 3.0, (5 * 3 + 1 * 1) / 4, "joy", "question", "Gaming"),
        ("v2", 1, 5.0, None, None, "question", "Gaming"),
    ],
    "author_label_profile": [
        ("ann", 3, 2, 2, at(0), at(7 * MINUTES_PER_DAY), 3, 11 / 3, "question"),
        ("bob", 1, 1, 1, None, None, 0, None, None),
    ],
    "daily_sentiment_trend": [
        ("Gaming", date(2025, 3, 1), 1, 5.0, 1, 5.0),
        ("Gaming", date(2025, 3, 7), 1, 1.0, 2, 3.0),
        ("Gaming", date(2025, 3, 8), 1, 5.0, 2, 3.0),
    ],
    "engagement_by_label": [
        ("sentiment", "1 star", 1, 1, 0, 0.0, 1, 1),
        ("sentiment", "5 stars", 2, 3, 2, 0.5, 0, 3),
        ("emotion", "joy", 2, 4, 2, 0.5, 1, 3),
        ("intention", "statement", 1, 3, 2, 1.0, 3, 3),
        ("intention", "question", 2, 1, 0, 0.0, 0, 1),
        ("theme", "Gaming", 3, 4, 2, 1 / 3, 1, 3),
    ],
    "top_comments_per_theme": [
        ("Gaming", 1, "a", "v1", "good😂😂", 3, "5 stars"),
        ("Gaming", 2, "b", "v1", "bad why", 1, "1 star"),
        ("Gaming", 3, "c", "v2", "good😂😂", 0, "5 stars"),
    ],
    "emoji_sentiment": [("😂", "joy", 4, 2, 5.0, "joy")],
    "theme_keywords": [
        ("Gaming", "game", 2, 2, (2 * 4 - 2 * 3) / 4, 1),
        ("Gaming", "fun", 2, 3, (2 * 4 - 3 * 3) / 4, 2),
        ("Odd", "show", 1, 1, (1 * 4 - 1 * 1) / 4, 1),
        ("Odd", "fun", 1, 3, (1 * 4 - 3 * 1) / 4, 2),
    ],
    "category_theme_mix": [
        ("News", "Gaming", 3, 2, 1.0, 11 / 3),
        ("Tech", "Gaming", 3, 2, 1.0, 11 / 3),
    ],
    "topic_catalog": [("t1", 0, 3, ["News", "Tech"], 3), ("t2", 2, 1, ["News"], 0)],
    "topic_english_yield": [("t1", 3, 2, 3, 3, 2, 2 / 3), ("t2", 0, 0, 0, 0, 0, None)],
    "fetch_errors": [
        ("search", 1, "t1", 0, at(0), "quotaExceeded", True),
        ("thread", 3, "v2", 0, at(3), "bad_body", False),
    ],
    "page_chain_audit": [
        ("search", "t1", 3, 1, 1, 1, 1, 0, 1),
        ("thread", "v1", 2, 0, 0, 2, 0, 1, 1),
        ("thread", "v2", 1, 0, 0, 1, 0, 0, 0),
    ],
    "labelling_backlog": [("v1", 2, 2, 0, None, 1, 1), ("v2", 3, 1, 1, at(4), 0, 0)],
    "label_drift": [
        ("sentiment", "5 stars", "5 stars", 2, 1.0),
        ("sentiment", "1 star", "1 star", 1, 1.0),
        ("emotion", "joy", "joy", 1, 0.5),
        ("emotion", "joy", "sadness", 1, 0.5),
        ("intention", "statement", "statement", 1, 1.0),
        ("intention", "question", "question", 1, 0.5),
        ("intention", "question", "statement", 1, 0.5),
        ("theme", "Gaming", "Gaming", 3, 1.0),
    ],
    "emoji_label_effect": [
        ("sentiment", "5 stars", "5 stars", 2),
        ("emotion", "sadness", "joy", 2),
        ("intention", "statement", "statement", 2),
        ("theme", "Gaming", "Gaming", 2),
    ],
    "label_confidence_histogram": [
        ("sentiment", "5 stars", 7, 2, 1 / (1 + exp(-1))),
        ("emotion", "sadness", 5, 1, 0.5),
    ],
    "stream_fetch_health": [
        ("search", at(0), 2, 1, 1, 0.5),
        ("search", at(60), 1, 0, 0, 0.0),
        ("thread", at(0), 3, 1, 0, 1 / 3),
    ],
    "stream_sentiment_windows": [
        (date(2025, 3, 1), "5 stars", 1, 3),
        (date(2025, 3, 7), "1 star", 1, 1),
        (date(2025, 3, 8), "5 stars", 1, 0),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, make, tmp_path_factory):
    """Yield a result future per selected query. Queries are submitted up front because each uses only one core."""
    data_dir = tmp_path_factory.mktemp("examples")
    model_tables = zip(("model_classes", "model_weights"), make.plain_models())
    for name, rows in (
        tables() | {name: df.toArrow().to_pylist() for name, df in model_tables}
    ).items():
        make.file(data_dir / f"{name}.parquet", name, rows)

    def run_query(name: str):
        return QUERIES[name](spark, str(data_dir)).toArrow()

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), list(map(list, EXPECTED[name])))
