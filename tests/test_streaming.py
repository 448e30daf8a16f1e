"""Test streaming jobs against the batch reference SQL, with out-of-order input, restarts and replays."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import make_edge_case_tables
from tests.builders import at, failed_page, hits, page, collect_sorted, thread, threads
from tests.comparison import STATED_IN_SQL, assert_matches_sql
from threadmill.models.batch import to_entailment_model
from threadmill.models.language import LanguageDetector
from threadmill.sources.dataset import Dataset
from threadmill.sources.tables import Table
from threadmill.streaming import collection, discovery, labelling, monitors, runner
from threadmill.streaming.state import FAN_OUT

# Query name -> (input tables, model loader, function that starts the stream).
STREAMS = {
    "label_stream": (
        ["stored_comments"],
        lambda dataset: [dataset.labeller()],
        labelling.label_incoming_comments,
    ),
    "language_monitor": (
        ["thread_pages"],
        lambda dataset: [dataset.detector()],
        monitors.monitor_languages,
    ),
    "stream_video_discovery": (
        ["search_pages"],
        lambda dataset: [],
        discovery.track_videos,
    ),
    "stream_thread_upsert": (
        ["thread_pages"],
        lambda dataset: [dataset.detector()],
        collection.upsert_threads,
    ),
    "stream_capped_collection": (
        ["thread_pages"],
        lambda dataset: [dataset.english_rule()],
        collection.collect_capped,
    ),
    "stream_sentiment_windows": (
        ["stored_comments"],
        lambda dataset: [dataset.labeller(["sentiment"])],
        labelling.aggregate_daily_sentiment,
    ),
    "stream_fetch_health": (
        ["search_pages", "thread_pages"],
        lambda dataset: [],
        monitors.monitor_fetch_health,
    ),
    "stream_scoring_delay": (
        ["stored_comments", "model_outputs"],
        lambda dataset: [],
        labelling.match_model_outputs,
    ),
}
NUM_BATCHES = 3


def delete_last_commit(output_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits = [
        path
        for path in (output_dir / "checkpoint" / "commits").iterdir()
        if path.name.isdigit()
    ]
    max(commits, key=lambda path: int(path.name)).unlink()


@pytest.fixture(scope="module")
def runs(request, spark, make, awkward_dir, tmp_path_factory):
    """Yield a result future per selected stream. Streams run concurrently because each uses only about one core."""
    tables = make_edge_case_tables()

    def run_stream(name, base_dir):
        input_tables, load_models, start_job = STREAMS[name]
        models = load_models(Dataset(spark, awkward_dir))
        input_dataset = Dataset(spark, base_dir / "in")
        for batch_no in range(NUM_BATCHES):
            for table in input_tables:
                make.file(
                    base_dir / "in" / f"{table}.parquet" / f"{batch_no}.parquet",
                    table,
                    tables[table][batch_no::NUM_BATCHES],
                )
            if batch_no > 0:
                streams = (
                    input_dataset.stream(table, files_per_batch=1)
                    for table in input_tables
                )
                result_df = start_job(*streams, *models, str(base_dir / "out")).result()
                delete_last_commit(base_dir / "out")
        return result_df

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    names = [
        item.callspec.params["stream"]
        for item in module_items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_stream, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_matches_reference_sql_after_restarts_and_replays(
    runs, awkward_dir, stream
):
    assert_matches_sql(runs[stream].result(), STATED_IN_SQL[stream], awkward_dir)


@pytest.fixture
def arrive(spark, make, tmp_path):
    """Provide a helper that appends rows to a table as a new file and returns a stream of that table."""

    def append_and_stream(table, rows):
        table_dir = tmp_path / f"{table}.parquet"
        if rows:
            make.file(
                table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table, rows
            )
        return Dataset(spark, tmp_path).stream(table)

    return append_and_stream


def test_restart_labels_only_new_records(make, arrive, tmp_path):
    labeller, counts = make.labeller(), []
    for record_numbers in (range(8), range(8, 17), []):
        comments = arrive(
            "stored_comments",
            [{"record_no": n, "comment": "good"} for n in record_numbers],
        )
        counts.append(
            labelling.label_incoming_comments(comments, labeller, str(tmp_path))
            .result()
            .count()
        )
    assert counts == [8, 17, 17]


def test_labels_use_file_sink_and_compacted_metadata_log(spark, make, arrive, tmp_path):
    base = make.labeller()
    labeller = replace(
        base, models={**base.models, "theme": to_entailment_model(base.models["theme"])}
    )
    for record_no in range(10):
        arrive("stored_comments", [{"record_no": record_no, "comment": "good show"}])
    job = labelling.label_incoming_comments(
        Dataset(spark, tmp_path).stream("stored_comments", 1), labeller, str(tmp_path)
    )
    job.query.awaitTermination()
    assert [
        path.name for path in (tmp_path / "results").iterdir() if path.is_dir()
    ] == ["_spark_metadata"]
    assert (tmp_path / "results" / "_spark_metadata" / "9.compact").exists()
    # Simulate an orphan file left by a task in an uncommitted batch.
    make.file(
        tmp_path / "results" / "part-lost.parquet",
        "stored_comments",
        [{"record_no": 99}],
    )
    assert collect_sorted(job.read(), "record_no", "theme") == [
        (record_no, "TV Shows") for record_no in range(10)
    ]


def test_join_based_models_label_per_batch_and_reject_existing_file_sink_output(
    make, arrive, tmp_path
):
    inline = make.labeller()
    join_based = replace(
        inline,
        models={
            task: replace(model, inline=None) for task, model in inline.models.items()
        },
    )
    for record_no, labeller in enumerate([join_based, inline]):
        comments = arrive(
            "stored_comments", [{"record_no": record_no, "comment": "good"}]
        )
        labels_df = labelling.label_incoming_comments(
            comments, labeller, str(tmp_path / "a")
        ).result()
        delete_last_commit(tmp_path / "a")
    assert collect_sorted(labels_df, "record_no", "sentiment") == [
        (0, "5 stars"),
        (1, "5 stars"),
    ]
    labelling.label_incoming_comments(comments, inline, str(tmp_path / "b")).result()
    with pytest.raises(ValueError, match="new output folder"):
        labelling.label_incoming_comments(comments, join_based, str(tmp_path / "b"))


def test_language_monitor_supports_join_based_detector(make, arrive, tmp_path):
    detector = LanguageDetector(replace(make.rule().detector.model, inline=None))
    first_page = page("v", 0, threads("en de en"))
    snapshots = []
    for rows in ([first_page], [first_page, page("v", 1, threads("?"))]):
        job = monitors.monitor_languages(
            arrive("thread_pages", rows), detector, str(tmp_path)
        )
        snapshots.append(collect_sorted(job.result(), "lang", "n"))
    assert snapshots == [[("de", 1), ("en", 2)], [("de", 1), ("en", 2), ("unknown", 1)]]


def test_video_id_is_written_once_in_first_batch_containing_it(spark, arrive, tmp_path):
    discovery.track_videos(
        arrive("search_pages", [page("late", 0, hits("a b a"), fetched_at=at(9))]),
        str(tmp_path),
    ).result()
    discovery.track_videos(
        arrive("search_pages", [page("early", 0, hits("b c"), fetched_at=at(1))]),
        str(tmp_path),
    ).result()
    delete_last_commit(tmp_path)
    videos_df = discovery.track_videos(
        arrive("search_pages", []), str(tmp_path)
    ).result()
    assert collect_sorted(videos_df, "video_id", "first_topic", "topics") == [
        ("a", "late", 1),
        ("b", "early", 2),
        ("c", "early", 1),
    ]
    id_list = Table(spark, str(tmp_path / "video_ids"), form="text")
    assert [
        collect_sorted(id_list.read_write(write.number)) for write in id_list.writes()
    ] == [["a", "b"], ["c"]]


def test_late_and_refetched_pages_extend_shift_and_truncate_collection(
    make, arrive, tmp_path
):
    rule = make.rule(cap=3)
    steps = [
        (page("v", 1, threads("en.3 en.4")), []),
        (page("v", 0, threads("en.1 de en.2")), ["en.1", "en.2", "en.3"]),
        (page("v", 0, threads("en.0")), ["en.0", "en.3", "en.4"]),
        (failed_page("v", 0), []),
    ]
    for row, expected in steps:
        result_df = collection.collect_capped(
            arrive("thread_pages", [row]), rule, str(tmp_path)
        ).result()
        assert collect_sorted(result_df, "pos", "comment") == list(enumerate(expected))


def test_failed_pages_and_threads_without_an_id_are_quarantined(
    spark, make, arrive, tmp_path
):
    pages = arrive(
        "thread_pages",
        [
            page("v", 0, [thread("en", "a"), thread("en")]),
            failed_page("v", 1, "gone"),
            page("w", 0),
        ],
    )
    job = collection.upsert_threads(
        pages, make.rule().detector, str(tmp_path), every="1 second"
    )
    job.query.processAllAvailable()
    assert job.query.isActive and collect_sorted(job.read(), "comment_id") == ["a"]
    job.query.stop()
    assert collect_sorted(
        Table(spark, str(tmp_path / "quarantine")).read(), "page_no", "cause"
    ) == [
        (0, "no_comment_id"),
        (1, "gone"),
    ]


@pytest.mark.parametrize("joined", [False, True])
def test_newer_record_retracts_previous_version_from_aggregates(
    make, arrive, tmp_path, joined
):
    labeller = make.labeller()
    if joined:
        labeller = replace(
            labeller,
            models={"sentiment": replace(labeller.models["sentiment"], inline=None)},
        )
    steps = [
        (
            [(1, "a", "bad"), (5, "a", "good"), *[(2, None, "bad")] * 2],
            [("1 star", 1, 2), ("5 stars", 1, 5)],
        ),
        ([(3, "a", "bad"), (4, None, "good")], [("1 star", 1, 2), ("5 stars", 2, 9)]),
        ([(6, "a", None)], [("1 star", 1, 2), ("5 stars", 1, 4)]),
    ]
    for records, expected in steps:
        rows = [
            {
                "record_no": n,
                "comment_id": comment_id,
                "comment": text,
                "like_count": n,
                "published_at": at(0),
            }
            for n, comment_id, text in records
        ]
        daily_df = labelling.aggregate_daily_sentiment(
            arrive("stored_comments", rows), labeller, str(tmp_path)
        ).result()
        assert collect_sorted(daily_df, "sentiment", "n", "likes") == expected


def test_large_output_batch_reads_only_days_within_deadline(spark, arrive, tmp_path):
    per_day, minutes_per_day = 1500, 24 * 60
    for day in range(6):
        rows = [
            {"record_no": day * per_day + n, "comment_id": str(n)}
            for n in range(per_day)
        ]
        arrive(
            "stored_comments",
            [
                {**row, "comment": "", "collected_at": at(day * minutes_per_day + 9)}
                for row in rows
            ],
        )
    late_outputs = [
        {"output_id": n, "comment_id": str(n), "scored_at": at(2 * minutes_per_day)}
        for n in range(per_day)
    ]
    for rows in ([{"output_id": -1}], late_outputs):
        comments = Dataset(spark, tmp_path).stream("stored_comments", files_per_batch=2)
        job = labelling.match_model_outputs(
            comments, arrive("model_outputs", rows), str(tmp_path)
        )
        matches_df = job.result()
    assert collect_sorted(matches_df.filter("not overdue"), "record_no") == list(
        range(per_day, 2 * per_day)
    )

    table = Table(spark, str(tmp_path / "matches"))
    assert collect_sorted(
        table.read_write(table.writes()[-1].number), "record_no"
    ) == list(range(per_day, 3 * per_day))
    assert "symmetricHashJoin" in [
        operator.operatorName for operator in job.query.lastProgress.stateOperators
    ]


def test_long_page_chain_is_extended_and_truncated_with_one_state_update_per_level(
    make, arrive, tmp_path
):
    rule = make.rule(cap=4)
    num_pages = FAN_OUT**2 + 3 * FAN_OUT
    english_page_nos = [
        FAN_OUT - 2,
        FAN_OUT - 1,
        2 * FAN_OUT,
        num_pages - 2,
        num_pages - 1,
    ]
    gap = FAN_OUT**2
    chain = [
        page("v", n, threads(f"en.{n}" if n in english_page_nos else "de"))
        for n in range(num_pages)
    ]
    max_int_page = page("v", 2**31 - 1, threads("en"))
    steps = [
        ([*chain[:gap], *chain[gap + 1 :], max_int_page], english_page_nos[:3]),
        ([chain[gap]], english_page_nos[:4]),
        ([failed_page("v", FAN_OUT)], english_page_nos[:2]),
    ]
    for rows, expected in steps:
        job = collection.collect_capped(
            arrive("thread_pages", rows), rule, str(tmp_path)
        )
        assert collect_sorted(job.result(), "pos", "page_no") == list(
            enumerate(expected)
        )
    assert {
        operator.numRowsUpdated for operator in job.query.lastProgress.stateOperators
    } == {1}


def test_exceeding_max_pages_below_cap_raises_instead_of_truncating(
    make, arrive, tmp_path
):
    pages = arrive(
        "thread_pages", [page("v", n, threads("en")) for n in range(FAN_OUT + 1)]
    )
    start_collection = partial(collection.collect_capped, pages, max_pages=FAN_OUT)
    assert (
        start_collection(make.rule(cap=FAN_OUT), str(tmp_path / "a")).result().count()
        == FAN_OUT
    )
    with pytest.raises(StreamingQueryException, match="raise max_pages"):
        start_collection(make.rule(cap=FAN_OUT + 1), str(tmp_path / "b")).wait()


def test_batch_with_many_videos_does_not_read_previous_output(
    spark, make, arrive, tmp_path
):
    rule = make.rule()
    video_ids = range(5000)
    table = Table(spark, str(tmp_path / "kept"))
    for page_no in (1, 0):
        for file in (tmp_path / "kept").glob("*/*.parquet"):
            file.write_text("damaged on purpose, so that any reader fails")
        pages = arrive(
            "thread_pages",
            [page(str(video_id), page_no, threads("en")) for video_id in video_ids],
        )
        collection.collect_capped(pages, rule, str(tmp_path)).wait()
    assert collect_sorted(
        table.read_write(table.writes()[-1].number).selectExpr("size(items)")
    ) == [2] * len(video_ids)


def test_feeder_labels_pages_with_join_based_models_and_tolerates_replay(
    make, arrive, tmp_path
):
    rule = make.rule(cap=2)
    rule = replace(
        rule, detector=LanguageDetector(replace(rule.detector.model, inline=None))
    )
    first_batch = [page("v", 1, threads("de")), page("v", 2, threads("en.bad en.good"))]
    for rows in (first_batch, [page("v", 0, threads("en.good"))]):
        pages = arrive("thread_pages", rows)
        result_df = collection.collect_capped(
            pages, rule, str(tmp_path), labeller=make.labeller()
        ).result()
        delete_last_commit(tmp_path / "prepared")
    assert collect_sorted(result_df, "pos", "page_no", "sentiment") == [
        (0, 0, "5 stars"),
        (1, 2, "1 star"),
    ]


def test_feeder_failure_stops_downstream_query(arrive, tmp_path):
    def fail_batch(batch_df):
        return batch_df.selectExpr(
            "bigint(raise_error('the model is gone')) as record_no"
        )

    comments = arrive("stored_comments", [{"record_no": 1}])
    output_dir = str(tmp_path)
    trigger_interval = "1 second"
    prepared_df, feeder = runner.prepared(
        comments, fail_batch, "record_no bigint", False, output_dir, trigger_interval
    )
    query = runner.start(
        prepared_df,
        output_dir,
        lambda batch_df, _: runner.drain_batch(batch_df),
        trigger_interval,
    )
    with pytest.raises(StreamingQueryException, match="the model is gone"):
        runner.StreamJob(query, lambda: prepared_df, feeder).result()
    assert not query.isActive
