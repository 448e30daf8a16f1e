"""Tests for pagination against recorded and live services. The site and its API key are fake."""

import json
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import (
    make_page_chain,
    failed_page,
    hits,
    page,
    collect_sorted,
    thread,
    threads,
)
from threadmill.operators.pages import SEARCH, THREADS
from threadmill.plans import collect, fetch, instalments, stages
from threadmill.sources.journal import Journal
from threadmill.sources.live import LiveService
from threadmill.sources.services import RecordedService
from threadmill.sources.tables import Table

FAKE_API_KEY = "made-up-key-for-tests"


class SpyService:
    """Service wrapper that records each call's requests and raises at call index `stop_at`."""

    def __init__(self, service, stop_at=None):
        self.feed = service.feed
        self.service = service
        self.stop_at = stop_at
        self.calls = []
        self.allowance = service.allowance
        self.refusal = service.refusal

    def fetch(self, requests, spent, journal):
        if len(self.calls) == self.stop_at:
            raise InterruptedError
        self.calls.append(
            (
                spent,
                collect_sorted(
                    requests, self.feed.key, "first_page", "cursor", "max_pages"
                ),
            )
        )
        return self.service.fetch(requests, spent, journal)


def test_search_stops_paginating_at_cap(make, tmp_path):
    pages = [
        *make_page_chain("t1", hits("a b a"), hits("c d"), hits("f")),
        page("t2", 1, hits("no first page")),
        failed_page("t3", 0),
    ]
    service = RecordedService(SEARCH, make.table("search_pages", pages))
    cursors = fetch.initial_cursors(make.topics("t1", "t1", "t2", "t3"), SEARCH)
    run = fetch.fetch_until(
        cursors, service, fetch.DistinctVideosGoal(3), str(tmp_path)
    )
    assert collect_sorted(run.progress, "topic", "page_no", "kept", "reason") == [
        ("t1", 0, 2, None),
        ("t1", 1, 3, None),
        ("t3", 0, 0, "HTTP 500"),
    ]
    assert collect_sorted(run.pages, "topic", "page_no", "body") == [
        ("t1", 0, pages[0]["body"]),
        ("t1", 1, pages[1]["body"]),
        ("t3", 0, None),
    ]


def test_interrupted_run_resumes_without_repeating_requests(make, tmp_path):
    pages = make_page_chain(
        "v", threads("en " * 60), threads("de"), threads("en " * 100), threads("en")
    )
    recorded_service = RecordedService(
        THREADS,
        make.table("thread_pages", [*pages, *make_page_chain("w", threads("en"))]),
    )
    cursors = fetch.initial_cursors(make.columns(video_id=["v", "w"]), THREADS)
    goal = fetch.CommentCapGoal(make.rule(cap=150))
    services = [
        SpyService(recorded_service, stop_at=1),
        SpyService(recorded_service),
        SpyService(recorded_service),
    ]
    with pytest.raises(InterruptedError):
        fetch.fetch_until(cursors, services[0], goal, str(tmp_path))
    fetch.fetch_until(cursors, services[1], goal, str(tmp_path))
    run = fetch.fetch_until(cursors, services[2], goal, str(tmp_path))
    assert [service.calls for service in services] == [
        [(0, [("v", 0, None, 2), ("w", 0, None, 2)])],
        [(0, [("v", 2, "to-2", 1)])],
        [],
    ]
    assert collect_sorted(fetch.build_round_log(run.progress, THREADS)) == [
        ("v", 1, 0, 2, 60),
        ("v", 2, 2, 1, 150),
        ("w", 1, 0, 1, 1),
    ]


def test_next_run_resumes_from_restart_plan(spark, make, tmp_path):
    lines, rule = make.lines("v"), make.rule(cap=2)
    first_day_pages = [
        page("v", 0, threads("en")),
        failed_page("v", 1, "quotaExceeded"),
    ]
    second_day_pages = make_page_chain("v", threads("en"), threads("en"), threads("en"))
    for recorded_pages in (first_day_pages, second_day_pages):
        service = SpyService(
            RecordedService(THREADS, make.table("thread_pages", recorded_pages))
        )
        pages = collect.fetch_remaining(lines, service, rule, str(tmp_path))
    restart_plan = Table(spark, str(tmp_path / "open_requests")).read()
    assert collect_sorted(restart_plan) == [("v", 1, "to-1", 1, "quotaExceeded")]
    assert service.calls == [(0, [("v", 1, "to-1", 1)])]
    assert collect_sorted(pages, "page_no", "error.message") == [
        (0, None),
        (1, None),
        (1, "HTTP 500"),
    ]


@pytest.fixture
def live(spark, tmp_path, monkeypatch):
    """Provide a helper that builds live services with a fake in-process transport and exposes their requests."""
    monkeypatch.setitem(spark.sparkContext.environment, "TEST_SITE_KEY", FAKE_API_KEY)
    request_log_path = tmp_path / "requests.jsonl"
    thread_item = thread("en")
    quota_reset_marker = tmp_path / "renewed"
    crash_marker = tmp_path / "crashing"

    def fake_transport(url, headers):
        with request_log_path.open("a") as file:
            file.write(json.dumps([url, headers]) + "\n")
        params = dict(parse_qsl(urlsplit(url).query))
        key = params.get("videoId") or params["q"]
        page_no = int(params.get("pageToken", 0))
        if crash_marker.exists() and crash_marker.read_text() == str(page_no):
            crash_marker.write_text("")
            raise MemoryError("the worker is lost with a request under way")
        if key == "unreachable":
            raise TimeoutError(f"timed out with {headers}")
        if (
            key in ("commentsDisabled", "quotaExceeded")
            and page_no == 1
            and not quota_reset_marker.exists()
        ):
            return 403, json.dumps(
                {
                    "error": {
                        "message": f"refused {headers}",
                        "errors": [{"reason": key}],
                    }
                }
            )
        items = [
            {"id": {"videoId": f"{key}{page_no}"}} if "q" in params else thread_item
        ]
        is_last = page_no == (9 if key == "long" else 2)
        return 200, json.dumps(
            {"items": items, "nextPageToken": None if is_last else str(page_no + 1)}
        )

    class FakeApi:
        renew_quota = staticmethod(quota_reset_marker.touch)

        @staticmethod
        def crash_once_at(page_no):
            crash_marker.write_text(str(page_no))

        @staticmethod
        def pages_asked():
            return [
                int(dict(parse_qsl(urlsplit(url).query)).get("pageToken", 0))
                for url, _ in FakeApi.requests()
            ]

        @staticmethod
        def service(feed, allowance=100, key_variable="TEST_SITE_KEY", workers=2):
            return LiveService(
                feed,
                allowance,
                workers,
                1000,
                "https://site.invalid",
                key_variable,
                fake_transport,
            )

        @staticmethod
        def requests():
            return [
                json.loads(line) for line in request_log_path.read_text().splitlines()
            ]

    return FakeApi


def test_live_errors_are_isolated_per_video_and_do_not_leak_api_key(
    make, live, tmp_path
):
    video_ids = make.columns(video_id=["fine", "commentsDisabled", "unreachable"])
    pages = fetch.fetch_all(video_ids, live.service(THREADS), str(tmp_path))
    page_log = collect_sorted(
        fetch.build_page_log(pages, THREADS),
        "video_id",
        "page_no",
        "first_pos",
        "reason",
    )
    assert page_log[:-1] == [
        ("commentsDisabled", 0, 0, None),
        ("commentsDisabled", 1, 1, "commentsDisabled"),
        *(("fine", n, n, None) for n in range(3)),
    ]
    assert page_log[-1][3].startswith("No answer")
    assert FAKE_API_KEY not in str(pages.collect())
    assert len(live.requests()) == 6
    for url, headers in live.requests():
        assert FAKE_API_KEY not in url and headers == {"X-Goog-Api-Key": FAKE_API_KEY}
        assert "textFormat=plainText&maxResults=100" in url


def test_live_run_stays_within_request_budget(make, live, tmp_path):
    cursors = fetch.initial_cursors(make.topics("Q&A é", "b", "c", "d"), SEARCH)
    run = fetch.fetch_until(
        cursors,
        live.service(SEARCH, allowance=9, workers=1),
        fetch.DistinctVideosGoal(),
        str(tmp_path),
    )
    assert run.pages.count() == len(live.requests()) == 9
    assert (
        "https://site.invalid/search?part=id&type=video&maxResults=50&q=Q%26A+%C3%A9"
        in dict(live.requests())
    )


def test_long_page_chain_gets_budget_unused_by_other_workers(make, live, tmp_path):
    video_ids = make.columns(video_id=["long", "a", "b"])
    pages = fetch.fetch_all(
        video_ids, live.service(THREADS, allowance=16, workers=8), str(tmp_path)
    )
    assert collect_sorted(pages.filter("video_id = 'long'"), "page_no") == list(
        range(10)
    )
    assert len(live.requests()) == 16


def test_request_key_stays_pending_after_quota_error(make, live, tmp_path):
    inputs = (
        make.columns(video_id=["quotaExceeded"]),
        live.service(THREADS),
        fetch.CommentCapGoal(make.rule()),
    )
    with pytest.raises(fetch.IncompleteFetchError, match="1 keys"):
        fetch.resolve_pages(*inputs, str(tmp_path))
    live.renew_quota()
    page_log = fetch.build_page_log(
        fetch.resolve_pages(*inputs, str(tmp_path)), THREADS
    )
    assert collect_sorted(page_log, "page_no", "reason") == [
        (0, None),
        (1, None),
        (2, None),
    ]
    assert len(live.requests()) == 4


def test_stage_completes_only_after_all_pages_are_fetched(make, live, tmp_path):
    models = (make.rule(), make.labeller())
    completed_stages = []
    for budget in (2, 4, 100):
        services = (live.service(feed, budget) for feed in (SEARCH, THREADS))
        results = stages.TopicsToLabelsPipeline(
            make.topics("t"), *services, *models, str(tmp_path)
        ).run()
        completed_stages.append(
            sorted(marker.name for marker in tmp_path.glob("finished/[!.]*"))
        )
    assert completed_stages == [[], ["discover"], ["collect", "discover", "label"]]
    assert collect_sorted(results, "video_id", "pos") == [
        (f"t{video_no}", n) for video_no in range(3) for n in range(3)
    ]
    assert len(dict(live.requests())) == len(live.requests()) == 12


def test_single_round_requests_all_pages_needed_for_large_cap(make, tmp_path):
    service = SpyService(
        RecordedService(
            THREADS, make.table("thread_pages", make_page_chain("v", threads("en")))
        )
    )
    cursors = fetch.initial_cursors(make.columns(video_id=["v"]), THREADS)
    fetch.fetch_until(
        cursors, service, fetch.CommentCapGoal(make.rule(cap=500_000)), str(tmp_path)
    )
    assert service.calls == [(0, [("v", 0, None, 5000)])]


def test_body_is_not_evaluated_for_unrequested_keys(make, tmp_path):
    make.file(
        tmp_path / "pages",
        "thread_pages",
        [*make_page_chain("v", threads("en")), *make_page_chain("other", [])],
    )
    pages = make.spark.read.parquet(str(tmp_path / "pages"))
    guarded_pages = pages.withColumn(
        "body", F.expr("if(video_id = 'v', body, raise_error('touched'))")
    )
    fetched_pages = fetch.fetch_all(
        make.columns(video_id=["v"]),
        RecordedService(THREADS, guarded_pages),
        str(tmp_path / "a"),
    )
    assert collect_sorted(fetched_pages, "video_id") == ["v"]


def test_worker_stops_sending_requests_when_quota_is_exhausted(spark, live, tmp_path):
    requests = spark.sql(
        "select explode(array('quotaExceeded', 'waiting')) as video_id, "
        "0 as first_page, '' as cursor, 9 as max_pages"
    )
    assert (
        collect_sorted(live.service(THREADS, workers=1).fetch(requests), "video_id")
        == ["quotaExceeded"] * 2
    )


def test_missing_api_key_raises(make, live, tmp_path):
    with pytest.raises(PySparkException, match="has no UNSET_VARIABLE"):
        fetch.fetch_all(
            make.columns(video_id=["v"]),
            live.service(THREADS, key_variable="UNSET_VARIABLE"),
            str(tmp_path),
        )


@pytest.mark.parametrize("torn", [False, True])
def test_retried_task_skips_saved_pages_and_stays_within_its_budget(
    spark, make, live, tmp_path, torn
):
    cursors = fetch.initial_cursors(make.columns(video_id=["long"]), THREADS)
    journal = Journal(spark, str(tmp_path))
    pages = live.service(THREADS, allowance=7).fetch(cursors, 0, journal.for_round(1))
    live.crash_once_at(3)
    with pytest.raises(PySparkException, match="the worker is lost"):
        pages.collect()
    for file in tmp_path.glob("answers/1/0/*.json"):
        if torn and json.loads(file.read_text())["page_no"] == 2:
            file.write_text(file.read_text()[:20])

    assert collect_sorted(pages, "page_no") == list(range(5 if torn else 6))
    assert live.pages_asked() == [0, 1, 2, 3, *((2, 3, 4) if torn else (3, 4, 5))]
    assert journal.requests() == 7
    assert not any(
        FAKE_API_KEY in file.read_text() for file in tmp_path.glob("answers/**/*.json")
    )


@pytest.mark.parametrize("renewed, last_page", [(True, 8), (False, 4)])
def test_restart_recovers_pages_saved_by_failed_round(
    make, live, tmp_path, renewed, last_page
):
    cursors = fetch.initial_cursors(make.columns(video_id=["long"]), THREADS)
    inputs = (
        cursors,
        live.service(THREADS, allowance=6),
        fetch.AllPagesGoal(THREADS),
        str(tmp_path),
    )
    live.crash_once_at(3)
    with pytest.raises(PySparkException, match="the worker is lost"):
        fetch.fetch_until(*inputs)
    run = fetch.fetch_until(*inputs, renewed)
    assert live.pages_asked() == [0, 1, 2, 3, *range(3, last_page + 1)]
    assert (
        collect_sorted(fetch.build_page_log(run.pages, THREADS), "page_no"),
        run.open_keys,
    ) == (list(range(last_page + 1)), 1)
    assert run.pages.filter("fetched_at is null").isEmpty()


def test_incremental_collection_resumes_after_worker_crash_and_quota_error(
    spark, make, live, tmp_path
):
    def run_collection(*video_ids):
        service = live.service(THREADS, workers=1)
        return instalments.collect_next(
            make.lines(*video_ids),
            make.comments(),
            service,
            make.rule(),
            4,
            str(tmp_path),
        )

    live.crash_once_at(1)
    with pytest.raises(PySparkException):
        run_collection("fine")
    assert (run_collection("fine", "quotaExceeded"), len(live.requests())) == (
        (3, 3),
        4,
    )
    assert run_collection("fine", "quotaExceeded") == (2, 1)
    live.renew_quota()
    assert run_collection("fine", "quotaExceeded") == (2, 2)
    stored_comments = Table(spark, str(tmp_path / "comments")).read()
    assert collect_sorted(stored_comments, "video_id", "pos") == [
        (video_id, n) for video_id in ("fine", "quotaExceeded") for n in range(3)
    ]
