"""Builders for small test inputs. All ids, names and texts are synthetic."""

import itertools
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.models.labeller import Labeller
from threadmill.models.language import LanguageDetector
from threadmill.operators.collection import CollectionRule
from threadmill.schemas import TABLE_SCHEMAS

START = datetime(2025, 3, 1, tzinfo=UTC)
_fetch_ids = itertools.count(1)

# In the test models, each keyword has a weight of 100 for its class: "en" for English, "joy" for joy, and so on.
LABEL_KEYWORDS = {
    "language": {"de": "de", "en": "en", "es": "es", "fr": "fr"},
    "sentiment": {"1 star": "bad", "5 stars": "good"},
    "emotion": {"sadness": "sad", "joy": "joy"},
    "intention": {"statement": "so", "question": "why"},
    "theme": {"Gaming": "game", "TV Shows": "show"},
}


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def thread(
    text: str | None,
    comment_id: str | None = None,
    reply_count: int | None = None,
    **fields,
) -> dict:
    top_level_comment = {"snippet": {"textDisplay": text, **fields}}
    return {
        "id": comment_id,
        "snippet": {
            "totalReplyCount": reply_count,
            "topLevelComment": top_level_comment,
        },
    }


def hit(video_id: str) -> dict:
    return {"id": {"videoId": video_id}}


def page(
    key: str, page_no: int, items: list | None = None, last: bool = False, **overrides
) -> dict:
    """Build a ``search_pages`` or ``thread_pages`` row with a later fetch time than all previously built rows."""
    fetch_id = next(_fetch_ids)
    body = {"items": items, "nextPageToken": None if last else f"to-{page_no + 1}"}
    return {
        "fetch_id": fetch_id,
        "topic": key,
        "video_id": key,
        "page_no": page_no,
        "page_token": f"to-{page_no}" if page_no else None,
        "fetched_at": at(fetch_id),
        "body": json.dumps(body, ensure_ascii=fetch_id % 2 == 0),
        **overrides,
    }


def failed_page(
    key: str, page_no: int, reason: str | None = None, message: str | None = "HTTP 500"
) -> dict:
    return page(
        key,
        page_no,
        body=None,
        error={"message": message, "details": reason and [{"reason": reason}]},
    )


def make_page_chain(key: str, *pages: list, open_ended: bool = False) -> list[dict]:
    """Build consecutive page rows, one per list of items."""
    return [
        page(key, n, items, last=n == len(pages) - 1 and not open_ended)
        for n, items in enumerate(pages)
    ]


def threads(texts: str) -> list[dict]:
    return [thread(text) for text in texts.split()]


def hits(video_ids: str) -> list[dict]:
    return [hit(video_id) for video_id in video_ids.split()]


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as sorted values if there is only one column."""
    rows = sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=_nulls_first_key
    )
    return [row[0] if len(row) == 1 else row for row in rows]


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


class DataFrameFactory:
    """Builds tables from dicts. Missing columns are null and extra keys are ignored."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def arrow(self, name: str, rows: list[dict]) -> pa.Table:
        return pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        )

    def table(self, name: str, rows: list[dict]) -> DataFrame:
        return self.spark.createDataFrame(self.arrow(name, rows), TABLE_SCHEMAS[name])

    def file(self, path: Path, name: str, rows: list[dict]) -> None:
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(self.arrow(name, rows), path)

    def columns(self, **values: list) -> DataFrame:
        return self.spark.createDataFrame(pa.table(values))

    def lines(self, *lines: str) -> DataFrame:
        return self.table(
            "video_id_lines",
            [{"line_no": n, "line": line} for n, line in enumerate(lines, 1)],
        )

    def topics(self, *topics: str, category: str = "News") -> DataFrame:
        rows = [
            {"topic_pos": n, "category": category, "topic": topic}
            for n, topic in enumerate(topics)
        ]
        return self.table("search_topics", rows)

    def comments(self, *records: tuple[str | None, str | None]) -> DataFrame:
        """Build a ``stored_comments`` DataFrame from (comment_id, comment) pairs, numbered from 1."""
        rows = [
            {
                "record_no": n,
                "comment_id": comment_id,
                "comment": text,
                "video_id": "v",
                "collected_at": at(n),
            }
            for n, (comment_id, text) in enumerate(records, 1)
        ]
        return self.table("stored_comments", rows)

    def results(self, *rows: dict) -> DataFrame:
        return self.table(
            "stored_results", [{"result_no": n, **row} for n, row in enumerate(rows, 1)]
        )

    def plain_models(self) -> tuple[DataFrame, DataFrame]:
        rows = [
            {
                "task": task,
                "label_pos": n,
                "label": label,
                "token": keyword,
                "bias": 0,
                "weight": 100,
                "other_weight": 0,
            }
            for task, keywords in LABEL_KEYWORDS.items()
            for n, (label, keyword) in enumerate(keywords.items())
        ]
        return self.table("model_classes", rows), self.table("model_weights", rows)

    def rule(self, cap: int = 1000, language: str = "en") -> CollectionRule:
        return CollectionRule(
            LanguageDetector.from_tables(*self.plain_models()), language, cap
        )

    def labeller(self) -> Labeller:
        return Labeller.from_tables(
            self.table("emoji_names", [{"emoji": "😂", "name": "joy"}]),
            *self.plain_models(),
        )
