"""End-to-end tests for CLI commands, chained through their output directories."""

import json

import pytest

from tests.builders import collect_sorted
from threadmill import cli
from threadmill.sources.tables import Table
from threadmill.sources.topics import default_topics


@pytest.fixture
def run(spark, data_root, tmp_path, monkeypatch):
    """Provide a helper that runs a command, writing to a subdirectory, and returns a reader for its output tables."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_command(output_subdir, *args):
        cli.main(
            [
                *map(str, args),
                "--data",
                str(data_root / "sf0.001"),
                "--output",
                str(tmp_path / output_subdir),
            ]
        )
        return lambda name="": Table(spark, str(tmp_path / output_subdir / name)).read()

    return run_command


def test_discover_collect_and_label_match_full_run(run, tmp_path):
    missing_path = tmp_path / "missing"
    run("one", "discover", "--category", "all", "--videos", 60)
    run(
        "two",
        "collect",
        "--ids",
        tmp_path / "one/video_ids",
        "--comments",
        missing_path,
        "--cap",
        4,
    )
    read_stepwise = run(
        "three",
        "label",
        "--comments",
        tmp_path / "two/comments",
        "--results",
        missing_path,
    )
    read_full_run = run("whole", "run", "--category", "all", "--videos", 60, "--cap", 4)
    columns = ("comment_id", "comment", "sentiment", "theme")
    assert (
        collect_sorted(read_stepwise("results"), *columns)
        == collect_sorted(read_full_run("results"), *columns)
        != []
    )


def test_imports_and_labels_files(run, tmp_path):
    file = tmp_path / "saved.json"
    file.write_text(
        json.dumps([{"videoId": "v", "comment": "so good", "likeCount": 3}], indent=2)
    )
    assert collect_sorted(
        run("a", "import-files", "--comment-files", file)("comments"),
        "video_id",
        "like_count",
    ) == [("v", 3)]
    read_labeled = run(
        "b",
        "label-files",
        "--comment-files",
        file,
        "--result-files",
        tmp_path / "none.json",
    )
    assert collect_sorted(read_labeled("results"), "origin", "comment") == [
        ("new", "so good")
    ]


def test_restores_corpus_from_exported_results(run, tmp_path):
    labeled = run("a", "label", "--results", tmp_path / "none")("results")
    export_path = tmp_path / "a" / "results_json"
    read_restored = run(
        "b",
        "restore",
        "--comment-files",
        export_path,
        "--result-files",
        export_path,
        "--format",
        "lines",
    )
    assert collect_sorted(
        read_restored("corpus"), "comment", "theme"
    ) == collect_sorted(labeled, "comment", "theme")


def test_collect_uses_trained_language_detector(run, tmp_path):
    run("detector", "learn-languages")
    options = (
        "--detector",
        tmp_path / "detector",
        "--comments",
        tmp_path / "none",
        "--cap",
        2,
    )
    read_trained = run("a", "collect", *options)
    read_default = run("b", "collect", *options[2:])
    assert max(collect_sorted(read_trained("run_counts"), "added")) == 2
    assert collect_sorted(read_trained("language_report")) != collect_sorted(
        read_default("language_report")
    )


def test_stream_labeling_uses_trained_models(run, tmp_path):
    backfilled = run("models", "learn")("learned_labels")
    streamed = run("s", "stream", "labels", "--learned", tmp_path / "models")("results")
    assert (
        set()
        < set(collect_sorted(backfilled))
        < set(collect_sorted(streamed, *backfilled.columns))
    )


def test_incremental_collection_matches_batch_collection_from_stored_pages(
    run, tmp_path
):
    options = ("--comments", tmp_path / "none", "--cap", 5)
    run("pages", "file-pages")
    batch = run("a", "collect", "--pages", tmp_path / "pages", *options)("comments")
    for quota in (3, 1000):
        incremental = run(
            "b", "collect-next", "--recorded", "--allowance", quota, *options
        )("comments")
    assert collect_sorted(incremental, "video_id", "pos", "comment") == sorted(
        set(collect_sorted(batch, "video_id", "pos", "comment"))
    )


def test_relabeled_results_round_trip_through_array_export(run, tmp_path):
    updated = run("a", "relabel", "--save-seconds", 5)("results")
    run("b", "export-arrays", "--results", tmp_path / "a/results")
    file_options = (
        "--comment-files",
        tmp_path / "b/comment_file",
        "--result-files",
        tmp_path / "b/result_file",
    )
    imported = run("c", "import-files", *file_options)("results")
    assert collect_sorted(imported, "comment", "theme") == collect_sorted(
        updated, "comment", "theme"
    )


def test_queries_and_streams_run_by_name(run):
    assert run("q", "query", "label_distribution")().columns == [
        "task",
        "label",
        "known",
        "n",
        "share",
    ]
    assert "en" in collect_sorted(run("s", "stream", "languages")("languages"), "lang")


def test_default_topics_cover_seven_categories(spark):
    counts = default_topics(spark).selectExpr(
        "count(*)", "count(distinct topic)", "count(distinct category)"
    )
    assert collect_sorted(counts) == [(72, 71, 7)]
