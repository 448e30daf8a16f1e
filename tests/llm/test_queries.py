"""Tests for every query on sample, edge-case and empty tables, checked against reference SQL where available."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql, connect
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, write_tables
from threadmill.llm import queries

DOCUMENT_QUERIES = [
    "token_digests",
    "license_report",
    "contamination_report",
    "mix_report",
    "toxicity_scores",
    "quality_scores",
    "cleaning_report",
    "likelihood_scores",
    "near_duplicate_groups",
    "importance_ranks",
    "byte_token_digests",
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    passage = generate_prose(rng, 30)
    license_notices = [
        "cc by",
        "CC-BY cc, by. cc",
        "by cc",
        "ALL rights\nreserved: General_Public_License",
        "écc by",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *license_notices,
        passage,
        f"x {passage.upper()} y {passage[40:]}",
    ]
    texts += [generate_prose(rng, n_words) for n_words in range(1, 120, 7)]
    sources = [None, "", "a", "B", "é", "￿", "😀"]
    return {
        "documents": [
            (7 * i - 20, text, None, rng.choice(sources), None)
            for i, text in enumerate(texts)
        ],
        "labels": [
            (7 * i - 20, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
            for i in range(70)
        ],
        "benchmark": [
            (9, passage),
            (10, passage),
            (10, passage),
            (2, "One!"),
            (3, None),
            (4, "?"),
            (5, "la la"),
        ],
    }


@pytest.fixture(scope="module")
def results(request, spark, data_root, tmp_path_factory):
    """Yield futures for the selected test cases, run concurrently because each uses only about one core."""
    folders = {
        "sample": str(data_root / "sf0.001"),
        "awkward": write_tables(
            spark, tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
        ),
        "empty": write_tables(spark, tmp_path_factory.mktemp("empty")),
    }

    def run_and_check_query(name: str, tables: str) -> tuple[list, list]:
        folder = folders[tables]
        result = spark.createDataFrame(getattr(queries, name)(spark, folder).toArrow())
        if sql := getattr(queries, f"{name.upper()}_SQL", None):
            with connect(folder) as connection:
                assert_matches_sql(
                    result.select(connection.sql(sql).columns), sql, folder
                )
        return (
            result.collect(),
            queries.table(spark, folder, "documents").select("doc_id").collect(),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_and_check_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DOCUMENT_QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_returns_one_valid_row_per_document(results, name, tables):
    rows, documents = results[name, tables].result()
    assert sorted(row.doc_id for row in rows) == sorted(row.doc_id for row in documents)
    if name in ("license_report", "toxicity_scores", "quality_scores"):
        assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize("name", ["filter_interactions"])
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_audit_accounts_for_all_documents_in_every_filter_order(results, name, tables):
    rows, documents = results[name, tables].result()
    assert sum(row.removed + row.kept * (row.step == 5) for row in rows) == 120 * len(
        documents
    )
