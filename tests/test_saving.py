"""Tests for the cost of checkpoints, restarts and incremental runs: chunking, working copies and store versions."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import LABEL_KEYWORDS, make_page_chain, collect_sorted, threads
from threadmill.models.batch import BatchModel
from threadmill.plans import collect, label, portions, relabel
from threadmill.plans.portions import CheckpointInterval
from threadmill.schemas import (
    COMMENT_RECORD_SCHEMA,
    LABEL_TASKS,
    RESULT_RECORD_SCHEMA,
    TABLE_SCHEMAS,
)
from threadmill.sources import tables, working_copy
from threadmill.sources.tables import Table
from threadmill.sources.working_copy import TableWriter

FIRST_LABELS = {task: next(iter(LABEL_KEYWORDS[task])) for task in LABEL_TASKS}


@pytest.fixture(scope="module")
def labeller(make):
    return make.labeller()


def count_rows_per_write(
    spark, path: Path, schema=None, file_format="parquet"
) -> list[int]:
    """Return the row count of each write that makes up the table."""
    table = Table(spark, str(path), schema, file_format)
    return [table.load([folder]).count() for folder in table.paths()]


@pytest.mark.parametrize("seconds_per_row", [1e-5, 1e-3, 0.5])
def test_chunk_duration_converges_to_checkpoint_interval_for_any_model_latency(
    seconds_per_row,
):
    row_count = round(3600 / seconds_per_row)
    seconds_per_save = 1.0
    durations = []
    spans = []
    for span in CheckpointInterval(seconds=60, clock=lambda: sum(durations)).spans(
        row_count, guess=256, least=8
    ):
        spans.append(span)
        durations.append(seconds_per_save + len(span) * seconds_per_row)
    assert [span.start for span in spans] + [row_count] == [0] + [
        span.stop for span in spans
    ]
    assert max(durations[1:]) <= 61 and len(durations) * seconds_per_save < 0.02 * sum(
        durations
    )


def test_chunks_shrink_when_inference_slows_down():
    durations = []
    for span in CheckpointInterval(seconds=10, clock=lambda: sum(durations)).spans(
        5000, guess=1000, least=1
    ):
        durations.append(len(span) * (0.01 if span.start < 2000 else 0.1))
    assert durations[:5] == pytest.approx([10, 10, 100, 10, 10], abs=0.2)


@pytest.mark.parametrize("values", [{"rows": 0}, {"seconds": 0}])
def test_rejects_zero_checkpoint_interval(values):
    with pytest.raises(ValueError):
        CheckpointInterval(**values)


def test_chunk_reads_only_its_own_blocks(spark, monkeypatch):
    monkeypatch.setattr(portions, "ROWS_PER_BLOCK", 10)
    chunks = list(
        portions.portions(
            spark.range(-50, 250, 3), "id", CheckpointInterval(rows=25), 1
        )
    )
    assert [collect_sorted(chunk, "id") for chunk in chunks] == [
        list(range(n, n + 75, 3)) for n in range(-50, 250, 75)
    ]
    assert [
        len({Path(file).parent for file in chunk.inputFiles()}) for chunk in chunks
    ] == [3] * 4


def test_table_writer_lists_table_once_and_persists_metadata(
    spark, tmp_path, monkeypatch
):
    writer = TableWriter(Table(spark, str(tmp_path), "id long"))
    with monkeypatch.context() as patch:
        patch.setattr(tables, "finished_folders", None)
        counts = [
            writer.append(spark.range(size), top=F.max("id"), name="own")
            for size in (3, 5, 0)
        ]
    assert counts == [3, 5, 0]
    reopened = TableWriter(Table(spark, str(tmp_path)))
    assert reopened.note == writer.note == {"rows": 8, "top": 4, "name": "own"}
    reopened.replace(spark.range(2))
    assert (reopened.note["rows"], collect_sorted(reopened.table.read())) == (2, [0, 1])


def test_table_writer_rejects_table_without_metadata(spark, tmp_path):
    Table(spark, str(tmp_path)).append(spark.range(1))
    with pytest.raises(ValueError, match="another kind of job"):
        TableWriter(Table(spark, str(tmp_path)))


def test_directory_listings_do_not_grow_with_checkpoint_count(
    make, labeller, tmp_path, monkeypatch
):
    listed_paths = []
    list_folders = tables.finished_folders
    monkeypatch.setattr(
        tables,
        "finished_folders",
        lambda *args: listed_paths.append(args[1]) or list_folders(*args),
    )
    for name, count in (("one", 8), ("four", 32)):
        comments = make.comments(*[("a", "good")] * count)
        assert (
            label.label_with_progress(
                comments, make.results(), labeller, str(tmp_path / name)
            ).count()
            == count // 8
        )
    assert sum("/one/" in path for path in listed_paths) == sum(
        "/four/" in path for path in listed_paths
    )


@pytest.mark.parametrize("job", [label.label_comments, label.label_missing])
def test_restart_syncs_only_store_changes(
    spark, make, labeller, tmp_path, monkeypatch, job
):
    store = Table(spark, str(tmp_path / "store"), TABLE_SCHEMAS["stored_results"])
    comments = make.comments(("own", "new"))

    def write_and_run(filename: str, *rows: dict):
        if rows:
            make.file(tmp_path / "store" / filename, "stored_results", list(rows))
        stored_rows = collect_sorted(
            job(comments, store, labeller, str(tmp_path)).store,
            "comment_id",
            "comment",
            "sentiment",
        )
        return stored_rows[:-1], count_rows_per_write(spark, tmp_path / "results")

    first, second = (
        {"result_no": n, "comment_id": comment_id, "comment": "x"}
        for n, comment_id in enumerate("ab", 1)
    )
    assert write_and_run("1.parquet", first) == ([("a", "x", None)], [1, 1])
    with monkeypatch.context() as patch:
        patch.setattr(working_copy, "rows_in", None)
        assert write_and_run("unchanged")[1] == [1, 1]
    assert write_and_run("1.parquet", first)[1] == [1, 1]
    assert write_and_run("2.parquet", second) == (
        [("a", "x", None), ("b", "x", None)],
        [1, 1, 1],
    )
    updated = {**first, "comment": None, "sentiment": "x"}
    assert write_and_run("1.parquet", updated) == (
        [("a", None, "x"), ("b", "x", None)],
        [3],
    )
    if job is label.label_comments:
        assert collect_sorted(
            Table(spark, str(tmp_path / "results")).read(), "result_no"
        ) == [1, 2, 3]
        assert count_rows_per_write(
            spark, tmp_path / "results_json", RESULT_RECORD_SCHEMA, "json"
        ) == [3]


def test_stored_result_overrides_generated_result_for_same_comment(
    make, labeller, tmp_path
):
    comments = make.comments(("a", "good"), ("b", "good"))
    label.label_missing(comments, make.results(), labeller, str(tmp_path))
    store = label.label_missing(
        comments, make.results({"comment_id": "a"}), labeller, str(tmp_path)
    ).store
    assert collect_sorted(store, "comment_id", "origin") == [
        ("a", "stored"),
        ("b", "new"),
    ]


def test_subsequent_collection_appends_only_its_own_comments(spark, make, tmp_path):
    pages = make.table(
        "thread_pages",
        [*make_page_chain("v", threads("en en")), *make_page_chain("w", threads("en"))],
    )
    stored = make.comments(*[("old", "x")] * 5)
    rule = make.rule()
    output_table = Table(
        spark, str(tmp_path / "comments"), TABLE_SCHEMAS["stored_comments"]
    )
    runs = [
        ("v", stored, None, 2),
        ("w", stored, "once", 1),
        ("w", stored, "once", 1),
        ("v", output_table, None, 2),
    ]
    for video_id, source, run_name, expected_added in runs:
        run = collect.collect_comments(
            make.lines(video_id), pages, source, rule, str(tmp_path), run_name=run_name
        )
        assert run.added == expected_added
    assert count_rows_per_write(spark, tmp_path / "comments") == [5, 2, 1, 2]
    assert count_rows_per_write(
        spark, tmp_path / "comments_json", COMMENT_RECORD_SCHEMA, "json"
    ) == [5, 2, 1, 2]
    record_numbers, video_ids = zip(*collect_sorted(run.store, "record_no", "video_id"))
    assert (len(set(record_numbers)), "".join(video_ids[5:])) == (10, "vvwvv")


def test_initial_sync_reads_comment_store_once(spark, make, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    stored = make.comments(*[("old", "x")] * 5)
    working_store = collect.sync_working_store(
        spark, stored.mapInArrow(count_rows, stored.schema), str(tmp_path)
    )
    assert (working_store.note["rows"], rows_read.value) == (5, 5)


@pytest.mark.parametrize("count, extra", [(0, {}), (2, {}), (2, {"origin": "new"})])
def test_sync_is_idempotent_for_store_with_edge_case_rows(
    spark, make, tmp_path, count, extra
):
    records = [
        {"record_no": 1, "comment_id": None, "comment": None},
        {"record_no": 7, "comment": ""},
    ] * count
    stored = make.table("stored_comments", records).withColumns(
        {name: F.lit(value) for name, value in extra.items()}
    )
    first, second = (
        collect.sync_working_store(spark, stored, str(tmp_path)) for _ in range(2)
    )
    assert tuple(first.note["source"]) == tuple(second.note["source"])
    assert len(second.table.writes()) == 1
    assert count_rows_per_write(spark, tmp_path / "comments") == [len(records)]


def test_relabelling_runs_only_required_predictions_once_across_restarts(
    make, labeller, tmp_path
):
    prediction_log = tmp_path / "asked"
    failure_flag = tmp_path / "stopping"

    def make_logging_model(task: str) -> BatchModel:
        def predict(texts):
            if "4" in texts and failure_flag.read_text():
                raise MemoryError("stopped")
            with prediction_log.open("a") as file:
                file.writelines(f"{task} {text}\n" for text in texts)
            return [[0, 1]] * len(texts)

        return BatchModel(list(LABEL_KEYWORDS[task]), lambda: predict)

    custom_labeller = replace(
        labeller, models={task: make_logging_model(task) for task in LABEL_TASKS}
    )
    predicted_labels = {
        task: model.labels[1] for task, model in custom_labeller.models.items()
    }
    comments = make.comments(
        ("a", "old"),
        ("a", "1😂"),
        ("b", "2"),
        ("c", "2"),
        ("d", "3"),
        ("e", None),
        ("f", "4"),
    )
    results = make.results(
        {"comment_id": "a", "comment": "old", **FIRST_LABELS},
        {"comment_id": "b", "comment": "2", **FIRST_LABELS, "emotion": "JOY"},
        {"comment_id": "c", "comment": "2", **FIRST_LABELS, "emotion": None},
        {"comment_id": "d", "comment": "superseded"},
        {"comment_id": "d", "comment": "3", **FIRST_LABELS},
        {"comment_id": "e"},
        {"comment": "no id"},
        {"comment_id": "f", "comment": "4", **FIRST_LABELS, "theme": ""},
    )
    inputs = (
        comments,
        results,
        custom_labeller,
        str(tmp_path),
        CheckpointInterval(rows=2),
    )
    failure_flag.write_text("yes")
    with pytest.raises(Exception, match="stopped"):
        relabel.relabel_stale(*inputs)
    failure_flag.write_text("")
    run = relabel.relabel_stale(*inputs)

    expected = [*(f"{task} 1:joy:" for task in LABEL_TASKS), "emotion 2", "theme 4"]
    assert sorted(prediction_log.read_text().splitlines()) == sorted(expected)
    assert run.actions == {"unchecked": 2, "relabelled": 1, "repaired": 3, "kept": 1}
    assert collect_sorted(run.results.drop("comment_id")) == [
        (1, "1:joy:", *predicted_labels.values(), "relabelled"),
        *(
            (n, "2", *(FIRST_LABELS | {"emotion": "joy"}).values(), "repaired")
            for n in (2, 3)
        ),
        (5, "3", *FIRST_LABELS.values(), "kept"),
        (6, *[None] * 5, "unchecked"),
        (7, "no id", *[None] * 4, "unchecked"),
        (8, "4", *(FIRST_LABELS | {"theme": "TV Shows"}).values(), "repaired"),
    ]
