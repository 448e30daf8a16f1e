"""Tests for incremental collection with per-run request budgets, and for reading pages partitioned by band."""

import math
from collections import Counter
from itertools import accumulate, pairwise

import pytest

from tests.builders import make_page_chain, failed_page, collect_sorted, threads
from tests.comparison import QUERIES, assert_matches_sql, run_duckdb_query
from threadmill.operators.collection import explode_kept_threads, pages_read
from threadmill.operators.pages import THREADS
from threadmill.plans import instalments
from threadmill.queries.collection import NEEDED_PAGES_SQL
from threadmill.queries.sql_terms import ID_LIST_CTE
from threadmill.sources.page_store import PageTable
from threadmill.sources.services import RecordedService
from threadmill.sources.tables import Table


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_each_run_uses_its_budget_only_on_needed_pages(
    spark, data_root, awkward_dir, tables
):
    data_dir = str(data_root / "sf0.01" if tables == "sample" else awkward_dir)
    request_log = QUERIES["collect_within_allowance"](spark, data_dir)
    page_count = assert_matches_sql(
        request_log.drop("run_no", "store_rows"), NEEDED_PAGES_SQL, data_dir
    )
    counts_sql = f"WITH {ID_LIST_CTE} SELECT count(DISTINCT video_id), (SELECT count(*) FROM stored_comments) FROM listed"
    ((video_count, stored_count),), rows = run_duckdb_query(
        counts_sql, data_dir
    ), sorted(request_log.collect())

    budget = math.ceil(video_count / 2)
    assert Counter(row.run_no for row in rows) == Counter(
        i // budget + 1 for i in range(page_count)
    )
    assert all(
        a.run_no <= b.run_no for a, b in pairwise(rows) if a.video_id == b.video_id
    )
    run_numbers = range(1, math.ceil(page_count / budget) + 1)
    running_totals = list(
        accumulate(
            (
                sum(row.added for row in rows if row.run_no == run_no)
                for run_no in run_numbers
            ),
            initial=stored_count,
        )
    )
    assert all(row.store_rows == running_totals[row.run_no] for row in rows)


def test_run_interrupted_after_append_resumes_without_duplicate_append(
    spark, make, tmp_path
):
    pages = make_page_chain(
        "v", threads("en.0 de"), threads("en.1 en.2"), threads("en.3")
    )
    pages.append(failed_page("w", 0, "quotaExceeded"))
    recorded_service = RecordedService(THREADS, make.table("thread_pages", pages))
    stored_comments = make.comments(("old", "x"))

    def run_collection(*video_ids, service=recorded_service):
        return instalments.collect_next(
            make.lines(*video_ids),
            stored_comments,
            service,
            make.rule(cap=2),
            2,
            str(tmp_path),
        )

    assert (run_collection(" "), list(tmp_path.iterdir())) == ((0, 0), [])
    assert run_collection("v", "unrecorded", "v", "w") == (2, 1)
    max(tmp_path.glob("requests/*/_SUCCESS")).unlink()
    assert run_collection("v", "unrecorded", "v", "w", service=None) == (2, 1)
    assert run_collection("w", "v") == (1, 1)

    request_log = instalments.get_request_log(spark, str(tmp_path)).read()
    assert collect_sorted(
        request_log, "run_no", "video_id", "page_no", "added", "reason", "store_rows"
    ) == [
        (1, "v", 0, 1, None, 2),
        (1, "w", 0, 0, "quotaExceeded", 2),
        (2, "v", 1, 1, None, 3),
    ]
    store = Table(spark, str(tmp_path / "comments"))
    assert [
        collect_sorted(store.load([path]), "comment") for path in store.paths()
    ] == [["x"], ["en.0"], ["en.1"]]


def test_each_page_range_scans_only_its_band_partition(spark, make, tmp_path):
    page_table = PageTable(spark, str(tmp_path), THREADS)
    pages = make_page_chain(
        "v", *(threads("en" if n in (3, 40, 50) else "de") for n in range(150))
    )
    for batch in (pages[::2], pages[1::2]):
        page_table.append(make.table("thread_pages", batch))
    assert page_table.read().columns == make.table("thread_pages", []).columns
    # Corrupt this partition's files so that the job fails if it reads any of them.
    corrupted = [
        file.write_bytes(b"not Parquet")
        for file in tmp_path.glob("*/page_band=3/*.parquet")
    ]
    scanned_pages = pages_read(page_table.banded(), make.rule(cap=2))
    assert corrupted and collect_sorted(
        explode_kept_threads(scanned_pages), "page_no"
    ) == [3, 40]


def test_banded_read_handles_unpartitioned_and_missing_tables(spark, make, tmp_path):
    make.file(
        tmp_path / "plain" / "0.parquet",
        "thread_pages",
        make_page_chain("v", threads("en")),
    )
    for table_name, expected_pages in (("plain", [0]), ("missing", [])):
        banded_pages = PageTable(spark, str(tmp_path / table_name), THREADS).banded()
        assert (
            collect_sorted(
                explode_kept_threads(pages_read(banded_pages, make.rule())), "page_no"
            )
            == expected_pages
        )
