"""The page service protocol, and an implementation that replays recorded responses."""

from typing import Protocol, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.pages import Feed, follow_chain, parse_outcomes
from threadmill.operators.scaling import (
    add_prefix_aggregates,
    join_lookup,
    filter_by_keys,
)
from threadmill.operators.versions import deduplicate_by_key
from threadmill.sources.folders import materialize
from threadmill.sources.journal import RoundJournal


class PageService(Protocol):
    """Serves page requests for one feed, with ``feed.page_size`` items per page.

    ``allowance`` is the maximum number of pages to fetch per run. If it is set, requests may go unserved and
    must be resubmitted. If it is None, any page that is not returned does not exist. ``refusal`` is the
    error reason that defers a request to a later run; all other failures are permanent.
    """

    feed: Feed
    allowance: int | None
    refusal: str | None

    def within(self, allowance: int) -> Self:
        """Return a copy of this service with ``allowance`` as its request budget."""

    def fetch(
        self, requests: DataFrame, requests_made: int, journal: RoundJournal
    ) -> DataFrame:
        """Fetch the raw pages for ``requests``, using the ``search_pages`` or ``thread_pages`` schema.

        Each request has a key, a ``first_page`` and the ``cursor`` for that page. The service paginates from
        there, up to ``max_pages`` if that column is present. It stops after a failed page and never
        retries. ``requests_made`` is the number of requests issued so far in this run.
        A service whose requests are metered records them in ``journal``.
        """


class RecordedService:
    """Replays the latest response for each page from a table of recorded pages.

    A multi-page request takes one join, regardless of the length of the pagination chain. Pages for keys that
    the run does not request are filtered out at the scan.
    """

    refusal = None

    def __init__(self, feed: Feed, pages: DataFrame, allowance: int | None = None):
        self.feed, self.allowance = feed, allowance
        self._pages = pages
        self._filed: DataFrame | None = None

    def within(self, allowance: int) -> Self:
        """See :meth:`PageService.within`."""
        return type(self)(self.feed, self._pages, allowance)

    def fetch(
        self,
        requests: DataFrame,
        requests_made: int = 0,
        journal: RoundJournal | None = None,
    ) -> DataFrame:
        """See :meth:`PageService.fetch`. Unrecorded pages produce no rows and do not count against the budget."""
        requested_pages = self._wanted(requests, requests_made)
        if self.allowance is not None:
            requested_pages = self._first(
                requested_pages, self.allowance - requests_made
            )
        return requested_pages.select(*self._pages.columns)

    @staticmethod
    def _first(pages: DataFrame, limit: int) -> DataFrame:
        """Select up to ``limit`` pages breadth-first: every key's first page before any key's second, and so on."""
        sort_key = F.expr(
            "(page_no - first_page as depth, xxhash64(fetch_id) as luck, fetch_id)"
        )
        bucket = F.expr("(turn.depth, shiftright(turn.luck, 52))")
        ranked = add_prefix_aggregates(
            pages.withColumn("turn", sort_key),
            [],
            "turn",
            bucket,
            {"earlier": F.lit(1)},
            F.sum,
        )
        return ranked.filter(f"zeroifnull(earlier) < {limit}")

    def _wanted(self, requests: DataFrame, requests_made: int) -> DataFrame:
        if "max_pages" not in requests.columns:
            return self._from_first_page(self._chains(requests), requests)
        if self._filed is None or not requests_made:
            # A run's first round of requests covers all its keys, so later rounds can reuse this copy.
            self._filed = self._file_by_page_no(self._chains(requests))
        bounds = (
            "zeroifnull(min(first_page))",
            "zeroifnull(max(first_page + max_pages - 1))",
        )
        min_page, max_page = requests.selectExpr(*bounds).first()
        candidate_pages = self._filed.filter(
            F.col("bits").between(min_page.bit_length(), max_page.bit_length())
            & F.col("page_no").between(min_page, max_page)
        )
        return self._from_first_page(candidate_pages, requests).filter(
            "page_no < first_page + max_pages"
        )

    def _chains(self, requests: DataFrame) -> DataFrame:
        """Return the raw pages in the pagination chains of the requested keys."""
        pages = filter_by_keys(self._pages, requests.select(self.feed.key))
        chains = follow_chain(
            parse_outcomes(pages).drop("page_token", "reason"), self.feed
        )
        return deduplicate_by_key(pages, "fetch_id").join(
            chains.select("fetch_id"), "fetch_id"
        )

    def _from_first_page(self, pages: DataFrame, requests: DataFrame) -> DataFrame:
        return join_lookup(pages, requests, [self.feed.key]).filter(
            "page_no >= first_page"
        )

    @staticmethod
    def _file_by_page_no(pages: DataFrame) -> DataFrame:
        """Materialize ``pages`` partitioned by the bit length of ``page_no``, so each round can prune partitions."""
        bit_length = F.expr("length(trim(leading '0' from bin(page_no)))")
        return materialize(
            pages.withColumn("bits", bit_length).sortWithinPartitions(
                "bits", "page_no"
            ),
            "bits",
        )
