"""Fetch pages from the YouTube Data API on the executors."""

import hashlib
import json
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import count, islice
from typing import Self

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.limits import require_positive
from threadmill.operators.pages import QUOTA_EXCEEDED, SEARCH, Feed
from threadmill.schemas import TABLE_SCHEMAS
from threadmill.sources.folders import scratch_folder
from threadmill.sources.journal import Journal, RoundJournal, WorkerJournal

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

API_URL = "https://www.googleapis.com/youtube/v3"
KEY_VARIABLE = "YOUTUBE_API_KEY"
TIMEOUT_SECONDS = 30
PAGES_PER_BATCH = 100

# Sends a GET request for a URL with the given headers, and returns the status and the body.
Transport = Callable[[str, Mapping[str, str]], tuple[int, str]]


def https_get(url: str, headers: Mapping[str, str]) -> tuple[int, str]:
    """Send a GET request (the default transport). Headers are not forwarded on redirects."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", "replace")


def _get_json_field(body: str | None, *path: str) -> object:
    try:
        value = json.loads(body)
        for name in path:
            value = value[name]
        return value
    except (ValueError, TypeError, KeyError):
        return None


@dataclass(frozen=True)
class _Client:
    """A per-worker client for one API endpoint. Each request appends a topic or video id to ``url``."""

    url: str
    key_column: str
    key_variable: str
    transport: Transport
    seconds_per_request: float

    def pages(
        self,
        key: str,
        first_page: int,
        cursor: str | None,
        journal: WorkerJournal,
        budget: int,
    ) -> Iterator[dict]:
        """Paginate lazily from ``cursor``, replaying journaled pages and then fetching new ones within ``budget``."""
        for page_no in count(first_page):
            page = journal.answer(key, page_no)
            if page is None:
                if journal.requests >= budget:
                    return
                page = self._new_page(key, page_no, cursor, journal)
            yield page
            cursor = _get_json_field(page["body"], "nextPageToken")
            if not cursor:
                return

    def _new_page(
        self, key: str, page_no: int, cursor: str | None, journal: WorkerJournal
    ) -> dict:
        api_key = os.environ.get(self.key_variable)
        if not api_key:
            raise RuntimeError(f"the workers' environment has no {self.key_variable}")
        journal.announce()
        next_request_at = time.monotonic() + self.seconds_per_request
        body, error = self._request(key, cursor, api_key)
        now = datetime.now(UTC)
        fetch_hash = hashlib.blake2b(repr((key, page_no, now)).encode(), digest_size=8)
        page = {
            "fetch_id": int.from_bytes(fetch_hash.digest(), signed=True),
            self.key_column: key,
            "page_no": page_no,
            "page_token": cursor,
            "fetched_at": now,
            "body": body,
            "error": error,
        }
        journal.keep(key, page)
        time.sleep(max(next_request_at - time.monotonic(), 0))
        return page

    def _request(
        self, key: str, cursor: str | None, api_key: str
    ) -> tuple[str | None, dict | None]:
        url = self.url + urllib.parse.quote_plus(key)
        if cursor:
            url += "&" + urllib.parse.urlencode({"pageToken": cursor})
        try:
            status, body = self.transport(url, {"X-Goog-Api-Key": api_key})
        except (OSError, HTTPException) as exc:
            return None, {
                "message": f"No answer: {exc}".replace(api_key, "***"),
                "details": None,
            }
        if status == 200:
            return body, None
        message = f"HTTP {status}: {_get_json_field(body, 'error', 'message') or body}"
        details = [
            {"reason": entry.get("reason")}
            for entry in _get_json_field(body, "error", "errors") or []
        ]
        return None, {"message": message.replace(api_key, "***"), "details": details}


def _stop_on_quota_exceeded(pages: Iterator[dict]) -> Iterator[dict]:
    for page in pages:
        yield page
        if page["error"] and {"reason": QUOTA_EXCEEDED} in (
            page["error"]["details"] or []
        ):
            return


@dataclass(frozen=True)
class LiveService:
    """A page service backed by the live API, with at most ``workers`` concurrent connections.

    ``allowance`` is the request budget per run and ``requests_per_second`` is the rate limit; both are
    split across the workers. A worker stops when its budget is exhausted or the API reports that the quota
    is exceeded, and its remaining keys stay pending for the next round or run. A retried task replays its
    saved pages from the journal and can use only the remainder of its budget. Concurrent task attempts
    would not see each other's requests, so speculative execution is rejected.

    The API key is read from the executor environment and sent in a header. It never appears in a query plan,
    a URL or a stored row.
    """

    feed: Feed
    allowance: int
    workers: int = 8
    requests_per_second: float = 50.0
    api_url: str = API_URL
    key_variable: str = KEY_VARIABLE
    transport: Transport = https_get
    refusal = QUOTA_EXCEEDED

    def __post_init__(self) -> None:
        require_positive(allowance=self.allowance, workers=self.workers)

    def within(self, allowance: int) -> Self:
        """See :meth:`PageService.within`."""
        return replace(self, allowance=allowance)

    def _client(self) -> _Client:
        page_size = self.feed.page_size
        if self.feed == SEARCH:
            endpoint = f"search?part=id&type=video&maxResults={page_size}&q="
        else:
            endpoint = f"commentThreads?part=snippet&textFormat=plainText&maxResults={page_size}&videoId="
        request_interval = self.workers / self.requests_per_second
        return _Client(
            f"{self.api_url}/{endpoint}",
            self.feed.key,
            self.key_variable,
            self.transport,
            request_interval,
        )

    def fetch(
        self,
        requests: DataFrame,
        requests_made: int = 0,
        journal: RoundJournal | None = None,
    ) -> DataFrame:
        """See :meth:`PageService.fetch`. ``journal`` defaults to a new journal in a scratch directory."""
        spark = requests.sparkSession
        if spark.conf.get("spark.speculation", "false").lower() == "true":
            raise RuntimeError("turn spark.speculation off for live fetching")
        journal = journal or Journal(spark, scratch_folder(spark)).for_round(1)
        key_column = self.feed.key
        client = self._client()
        remaining_budget = max(self.allowance - requests_made, 0)
        # Cap the worker count so that each worker has a non-zero budget and every round makes progress.
        num_workers = max(
            1, requests.limit(min(self.workers, remaining_budget)).count()
        )
        schema = StructType.fromDDL(TABLE_SCHEMAS[f"{self.feed.name}_pages"])
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            worker = TaskContext.get().partitionId()
            worker_journal = WorkerJournal(journal, worker)
            budget = len(range(worker, remaining_budget, num_workers))
            requested_pages = (
                page
                for batch in batches
                for request in batch.to_pylist()
                for page in islice(
                    client.pages(
                        request[key_column],
                        request["first_page"],
                        request["cursor"],
                        worker_journal,
                        budget,
                    ),
                    request.get("max_pages"),
                )
            )
            pages = _stop_on_quota_exceeded(requested_pages)
            while rows := list(islice(pages, PAGES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        # Sort so that every task attempt processes its keys in the same order and replays all journaled pages.
        return (
            requests.repartition(num_workers)
            .sortWithinPartitions(key_column)
            .mapInArrow(fetch_partition, schema)
        )
