"""Stage one: discover video ids from search topics."""

import logging

from pyspark.sql import DataFrame

from threadmill.limits import require_positive
from threadmill.operators.discovery import distinct_topics, select_top_videos
from threadmill.operators.pages import (
    SEARCH,
    failed_requests,
    follow_chain,
    parse_search_pages,
)
from threadmill.operators.scaling import reduce_for_keys
from threadmill.schemas import VIDEOS_PER_TOPIC
from threadmill.session import run_concurrently
from threadmill.sources.folders import materialize, staging_scope
from threadmill.sources.id_list import write_id_list
from threadmill.sources.tables import Saved, save
from threadmill.sources.topics import DEFAULT_CATEGORY

log = logging.getLogger(__name__)


@staging_scope()
def discover_videos(
    topics: DataFrame,
    pages: DataFrame,
    output: str,
    category: str | None = DEFAULT_CATEGORY,
    cap: int = VIDEOS_PER_TOPIC,
) -> Saved:
    """List the first ``cap`` videos per topic in ``category``, or in all categories if it is None.

    The cap applies before deduplication, so a video in two topics counts towards both but is listed once.
    Writes the text list ``video_ids`` and the table ``failed_searches`` under ``output``.
    """
    require_positive(cap=cap)
    parsed = reduce_for_keys(
        pages.drop("page_token"), distinct_topics(topics, category), parse_search_pages
    )
    page_chains = materialize(follow_chain(parsed, SEARCH))
    ids, failures = run_concurrently(
        topics.sparkSession,
        lambda: write_id_list(
            select_top_videos(page_chains, cap).select("video_id").distinct(),
            f"{output}/video_ids",
        ),
        lambda: save(failed_requests(page_chains, SEARCH), f"{output}/failed_searches"),
    )
    log.info(
        "Listed %d video ids in %s; %d searches failed",
        ids.count,
        ids.path,
        failures.count,
    )
    return ids
