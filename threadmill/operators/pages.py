"""Parse recorded API responses from the video site and follow their pagination cursors.

A page is *successful* if it has no error and its body is one complete JSON object; otherwise it *failed*.
The *latest response* for a page is the one fetched last. A key's *chain* is its latest responses from
page 0 on, up to a gap or through the first page that failed or has no next-page cursor.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.strict_json import parse_strict_json
from threadmill.functions.times import parse_timestamp
from threadmill.operators.scaling import add_prefix_sums, with_column_evaluated_once
from threadmill.operators.versions import latest_per_key
from threadmill.schemas import COMMENT_DETAILS

BAD_BODY = "bad_body"
QUOTA_EXCEEDED = "quotaExceeded"
FETCH_ORDER = ("fetched_at", "fetch_id")
THREAD_FIELDS = ("comment_id", *COMMENT_DETAILS)

# An item's position in its chain, packed into one integer. Unlike a struct, it can be hash-aggregated.
CHAIN_POSITION_SQL = "shiftleft(bigint(page_no), 32) + item_no"

# A task scans at most this many consecutive pages of one key.
PAGES_PER_BLOCK = 1024
BAND_COLUMN = "page_band"


@dataclass(frozen=True)
class Feed:
    """A paginated endpoint, described by its name, request key column and page size."""

    name: str
    key: str
    page_size: int


SEARCH = Feed("search", "topic", 50)
THREADS = Feed("thread", "video_id", 100)

# Item schemas for the two feeds. The narrower schemas let the parser skip fields that a job does not use.
_ANY_ITEM = "struct<kind: string>"
_SEARCH_ITEM = "struct<id: struct<videoId: string>>"
_THREAD_TEXT_ITEM = """struct<
    id: string,
    snippet: struct<topLevelComment: struct<snippet: struct<textDisplay: string>>>>"""
_THREAD_ITEM = """struct<
    id: string,
    snippet: struct<
        totalReplyCount: bigint,
        topLevelComment: struct<snippet: struct<
            textDisplay: string, authorDisplayName: string, authorChannelId: struct<value: string>,
            publishedAt: string, likeCount: bigint>>>>"""


def page_band(page_no: Column) -> Column:
    """Return a page's band, the partition value given by the number of digits in ``page_no``."""
    return F.length(page_no.cast("string"))


def filter_page_range(pages: DataFrame, start: int, stop: int) -> DataFrame:
    """Return the pages in ``[start, stop)``, pruning partitions if the table is partitioned by band."""
    in_range = pages.filter(f"page_no >= {start} and page_no < {stop}")
    if BAND_COLUMN not in pages.columns:
        return in_range
    first_band = page_band(F.lit(start))
    last_band = page_band(F.lit(stop - 1))
    return in_range.filter(
        F.isnull(BAND_COLUMN) | F.col(BAND_COLUMN).between(first_band, last_band)
    ).drop(BAND_COLUMN)


def _parse_body(pages: DataFrame, body_schema: str) -> DataFrame:
    content = F.when(F.isnull("error"), parse_strict_json("body", body_schema))
    reason_sql = f"coalesce(get(error.details, 0).reason, error.message, '{BAD_BODY}')"
    return with_column_evaluated_once(pages, "content", content).selectExpr(
        "* except (body, error)",
        "nullif(content.nextPageToken, '') as next_token",
        f"if(content is null, {reason_sql}, null) as reason",
    )


def parse_outcomes(pages: DataFrame) -> DataFrame:
    """Replace ``body`` and ``error`` with ``next_token`` and ``reason``, which is null for successful pages."""
    return _parse_body(pages, "struct<nextPageToken: string>").drop("content")


def parse_pages(pages: DataFrame, item_schema: str = _ANY_ITEM) -> DataFrame:
    """Parse pages like :func:`parse_outcomes` and add ``items``, which is empty for failed pages."""
    parsed = _parse_body(
        pages, f"struct<items: array<{item_schema}>, nextPageToken: string>"
    )
    return parsed.selectExpr(
        "* except (content)", "coalesce(content.items, array()) as items"
    )


def _extract_entries(
    fields: Callable[[Column], Mapping[str, Column]],
    required_field: Callable[[Column], Column],
) -> Column:
    """Extract ``item_no`` and ``fields`` from the items whose ``required_field`` is not null."""

    def build_entry(item: Column, index: Column) -> Column:
        columns = (value.alias(name) for name, value in fields(item).items())
        return F.when(
            required_field(item).isNotNull(), F.struct(index.alias("item_no"), *columns)
        )

    return F.array_compact(F.transform("items", build_entry))


def parse_search_pages(pages: DataFrame) -> DataFrame:
    """Parse search pages, adding ``hits`` (the items with a video id) and ``items`` (the total item count)."""
    hits = _extract_entries(
        lambda item: {"video_id": item.id.videoId}, lambda item: item.id.videoId
    )
    return parse_pages(pages, _SEARCH_ITEM).withColumns(
        {"hits": hits, "items": F.size("items")}
    )


def _top_level_comment(item: Column) -> Column:
    return item.snippet.topLevelComment.snippet


_THREAD_FIELD_EXTRACTORS: Mapping[str, Callable[[Column], Column]] = {
    "comment_id": lambda item: item.id,
    "comment": lambda item: _top_level_comment(item).textDisplay,
    "author": lambda item: _top_level_comment(item).authorDisplayName,
    "author_channel_id": lambda item: _top_level_comment(item).authorChannelId.value,
    "published_at": lambda item: parse_timestamp(_top_level_comment(item).publishedAt),
    "like_count": lambda item: F.coalesce(_top_level_comment(item).likeCount, F.lit(0)),
    "reply_count": lambda item: F.coalesce(item.snippet.totalReplyCount, F.lit(0)),
}


def parse_thread_pages(
    pages: DataFrame, fields: Sequence[str] = THREAD_FIELDS
) -> DataFrame:
    """Parse thread pages, adding ``threads`` (the items with comment text) and ``items`` (the total item count).

    Each thread holds ``item_no`` and the given ``fields``.
    """
    item_schema = (
        _THREAD_TEXT_ITEM if set(fields) <= {"comment_id", "comment"} else _THREAD_ITEM
    )
    threads = _extract_entries(
        lambda item: {name: _THREAD_FIELD_EXTRACTORS[name](item) for name in fields},
        _THREAD_FIELD_EXTRACTORS["comment"],
    )
    return parse_pages(pages, item_schema).withColumns(
        {"threads": threads, "items": F.size("items")}
    )


def mark_chain(
    parsed: DataFrame, keys: Sequence[str], start: int = 0, **counts: Column
) -> DataFrame:
    """Return the latest responses with an ``in_chain`` flag and each of ``counts`` summed over earlier pages.

    Page n is in the chain if and only if n earlier pages have a next-page cursor, so a running count
    determines membership and no task has to traverse a whole chain. Chains known to reach page ``start``
    can be resumed from there.
    """
    values = {"_links": F.expr("int(next_token is not null)"), **counts}
    masked_values = {
        name: F.when(F.col("page_no") >= start, value) for name, value in values.items()
    }
    latest_responses = latest_per_key(parsed, [*keys, "page_no"], FETCH_ORDER)
    with_prefix_sums = add_prefix_sums(
        latest_responses, keys, "page_no", masked_values, PAGES_PER_BLOCK
    )
    return with_prefix_sums.selectExpr(
        "* except (_links)", f"{start} + _links = page_no as in_chain"
    )


def follow_chain(
    parsed: DataFrame, feed: Feed, start: int = 0, **counts: Column
) -> DataFrame:
    """Return the pages in each key's chain, with each of ``counts`` summed over earlier pages."""
    return (
        mark_chain(parsed, [feed.key], start, **counts)
        .filter("in_chain")
        .drop("in_chain")
    )


def as_requests(pages: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed name as ``source`` and rename its key to ``request_key``, so both feeds share a schema."""
    return pages.selectExpr(
        f"'{feed.name}' as source",
        f"{feed.key} as request_key",
        f"* except ({feed.key})",
    )


def failed_requests(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return the failed requests among the parsed pages, with their failure reasons."""
    failed = parsed.filter("reason is not null")
    return as_requests(
        failed.select(feed.key, "page_no", "fetch_id", "fetched_at", "reason"), feed
    )


def get_rejected_records(
    parsed: DataFrame, feed: Feed, entries_column: str, cause: str
) -> DataFrame:
    """Return parse rejects: malformed bodies, and items missing from ``entries_column`` (tagged with ``cause``)."""
    skipped_sql = f"if(items = 0, array(), array_except(sequence(0, items - 1), {entries_column}.item_no))"
    return parsed.selectExpr(
        "fetch_id",
        feed.key,
        "page_no",
        f"explode(if(reason = '{BAD_BODY}', array(null), {skipped_sql})) as item_no",
        f"coalesce(reason, '{cause}') as cause",
    ).distinct()
