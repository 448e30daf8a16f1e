"""Jobs that return valid rows and write rejected rows to a separate table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.models.language import LanguageDetector
from threadmill.operators.pages import (
    SEARCH,
    THREAD_FIELDS,
    THREADS,
    parse_search_pages,
    parse_thread_pages,
    get_rejected_records,
)
from threadmill.operators.versions import deduplicate_by_key
from threadmill.schemas import ENGLISH
from threadmill.sources.folders import materialize
from threadmill.sources.tables import save

log = logging.getLogger(__name__)


def _write_rejects(df: DataFrame, path: str) -> None:
    saved = save(df, path)
    log.info("Set %d rows aside in %s", saved.count, saved.path)


def _deduplicate_requests(parsed: DataFrame) -> DataFrame:
    """Deduplicate parsed pages and materialize them to avoid reparsing for the valid and rejected outputs."""
    return materialize(
        deduplicate_by_key(
            parsed.drop("page_token", "next_token", "fetched_at"), "fetch_id"
        )
    )


def extract_hits(pages: DataFrame, output: str) -> DataFrame:
    """Extract all video hits, writing malformed responses and non-video items to ``rejected_hits``."""
    parsed = _deduplicate_requests(parse_search_pages(pages))
    _write_rejects(
        get_rejected_records(parsed, SEARCH, "hits", "no_video_id"),
        f"{output}/rejected_hits",
    )
    hits = parsed.selectExpr("*", "inline(hits)")
    return hits.select("fetch_id", "item_no", "topic", "page_no", "video_id")


def extract_threads(pages: DataFrame, output: str) -> DataFrame:
    """Extract all threads, writing malformed responses and items without text to ``rejected_threads``."""
    parsed = _deduplicate_requests(parse_thread_pages(pages))
    _write_rejects(
        get_rejected_records(parsed, THREADS, "threads", "no_text"),
        f"{output}/rejected_threads",
    )
    threads = parsed.selectExpr("*", "inline(threads)")
    return threads.select("fetch_id", "item_no", "page_no", "video_id", *THREAD_FIELDS)


def filter_by_language(
    comments: DataFrame,
    detector: LanguageDetector,
    output: str,
    language: str = ENGLISH,
) -> DataFrame:
    """Return comments in ``language``, writing the rest to ``other_languages`` with their detected language."""
    tagged = materialize(detector.tag(comments).drop("score"))
    _write_rejects(
        tagged.filter(F.col("lang") != language), f"{output}/other_languages"
    )
    return tagged.filter(F.col("lang") == language).drop("lang")
