"""Tests for the five pipeline stages on a synthetic corpus with junk text, duplicates and benchmark contamination."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    generate_long_text,
    write_tables,
)
from threadmill.llm.queries import table
from threadmill.llm.token_files import read_token_files
from threadmill.sources.folders import materialize
from threadmill.sources.tables import Table

CLEAN = range(120)
JUNK = range(120, 150)
COPIES = range(150, 160)
LEAK = 160
ONLY_LEAK = 161


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(11)
    passage, texts = generate_prose(rng, 25), [generate_prose(rng, 100) for _ in CLEAN]
    texts += [generate_prose(rng, 100).replace(" ", "### ") for _ in JUNK]
    texts += [texts[n % 5] + " Indeed." * (n % 2) for n in COPIES]
    texts += [f"{generate_prose(rng, 100)}\n{passage}", passage]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("planted"),
        documents=[
            (n, text, "en", "abc"[n % 3], len(text)) for n, text in enumerate(texts)
        ],
        labels=[(n, int(n not in JUNK), 0) for n in range(0, 150, 2)],
        benchmark=[(1, passage)],
    )


@pytest.fixture(scope="module")
def outputs(spark, folder):
    docs = table(spark, folder, "documents")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == table(spark, folder, "documents").dtypes
        docs = materialize(stage(spark, docs, folder))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def ids(rows: list) -> list[int]:
    return sorted(row.doc_id for row in rows)


def test_filters_remove_only_injected_junk_duplicates_and_contamination(outputs):
    assert ids(outputs["quality_classifier"]) == [*CLEAN, *COPIES, LEAK, ONLY_LEAK]
    assert ids(outputs["jaccard_join"]) == [*CLEAN, LEAK, ONLY_LEAK]
    assert ids(outputs["decontamination"]) == [*CLEAN, LEAK]
    (changed,) = set(outputs["decontamination"]) - set(outputs["quality_classifier"])
    assert (changed.doc_id, changed.text.split()[100:], changed.n_chars) == (
        LEAK,
        ["."],
        len(changed.text),
    )


def test_mix_matches_source_weights_and_is_fully_written(outputs):
    assert set(outputs["mixing"]) <= set(outputs["decontamination"])
    assert Counter(row.source for row in outputs["mixing"]) == {
        "a": 76,
        "b": 30,
        "c": 15,
    }
    assert ids(outputs["token_files"]) == ids(outputs["mixing"])


def test_interrupted_run_resumes_from_cli_and_preserves_shuffled_order(
    spark, folder, outputs, tmp_path, monkeypatch, capsys
):
    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, interrupt) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3] + failing_stages[3:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, folder, str(tmp_path))

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:3] + stages[3:])
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda cores: spark)
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", folder, str(tmp_path)])
    corpus_pipeline.main()
    assert (
        f"{sum(row.n_tokens for row in outputs['token_files'])}|"
        in capsys.readouterr().out
    )

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert sorted(
        corpus_pipeline.run(spark, folder, str(tmp_path)).collect()
    ) == sorted(outputs["token_files"])
    written = read_token_files(
        spark, *Table(spark, str(tmp_path / "token_files")).paths()
    ).orderBy("start")
    mix = corpus_pipeline.mix_sources(
        spark, Table(spark, str(tmp_path / "decontamination")).read(), folder
    )
    assert (
        [row.doc_id for row in written.collect()]
        == [row.doc_id for row in mix.collect()]
        != ids(outputs["mixing"])
    )


@pytest.mark.parametrize("texts", [[], [generate_long_text(), *EDGE_CASE_TEXTS * 2]])
def test_all_stages_handle_empty_tables_and_edge_case_rows(spark, tmp_path, texts):
    rows = [(n % 9 or None, text, None, None, None) for n, text in enumerate(texts)]
    folder = write_tables(spark, tmp_path, documents=rows + rows[-1:])
    extra_columns = (
        "1 as score",
        "2 as row",
        "3 as size",
        "4 as region",
        "5 as start",
        "6 as clean_text",
    )
    docs = table(spark, folder, "documents").selectExpr("*", *extra_columns)
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns[5:] == [expr.split()[-1] for expr in extra_columns]
        docs = materialize(stage(spark, docs, folder))
    assert docs.isEmpty() == (not texts)
