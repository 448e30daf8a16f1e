"""Compare every query that has an exact result with its reference SQL, on sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import QUERIES, STATED_IN_SQL, assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir):
    """Yield futures for the selected comparisons, submitted up front because each uses only about one core."""
    data_dirs = {"sample": str(data_root / "sf0.01"), "awkward": str(awkward_dir)}

    def compare(name: str, tables: str) -> int:
        return assert_matches_sql(
            QUERIES[name](spark, data_dirs[tables]),
            STATED_IN_SQL[name],
            data_dirs[tables],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATED_IN_SQL)
@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_query_matches_reference_sql(comparisons, name, tables):
    assert comparisons[name, tables].result() > 0
