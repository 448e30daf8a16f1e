"""Tests for batch job outputs, reporting, input validation and recovery after an interruption.

The malformed pages and files are synthetic.
"""

import pytest
from pyspark.errors import PySparkException

from tests.builders import (
    LABEL_KEYWORDS,
    at,
    make_page_chain,
    failed_page,
    hits,
    page,
    collect_sorted,
    thread,
    threads,
)
from threadmill.models.classes import load_classes
from threadmill.plans import (
    collect,
    discover,
    extract,
    imports,
    label,
    maintain,
    stages,
)
from threadmill.plans.portions import CheckpointInterval
from threadmill.schemas import COMMENT_RECORD_SCHEMA, LABEL_TASKS, RESULT_RECORD_SCHEMA
from threadmill.sources.tables import Table

FIRST_LABELS = {task: next(iter(LABEL_KEYWORDS[task])) for task in LABEL_TASKS}


@pytest.fixture
def written(spark, tmp_path):
    def read_output(table_name, *columns, schema=None, file_format="parquet"):
        return collect_sorted(
            Table(spark, str(tmp_path / table_name), schema, file_format).read(),
            *columns,
        )

    return read_output


@pytest.fixture(scope="module")
def classes(make):
    return load_classes(make.plain_models()[0])


@pytest.fixture(scope="module")
def labeller(make):
    return make.labeller()


class SimulatedInterrupt(Exception):
    pass


class SpyLabeller:
    """Labeller wrapper that records each batch's texts and raises at batch index `stop_at`."""

    def __init__(self, labeller, stop_at=None):
        self.labeller = labeller
        self.stop_at = stop_at
        self.portions = []
        self.first_portion_per_core = labeller.first_portion_per_core

    def label(self, comments):
        if len(self.portions) == self.stop_at:
            raise SimulatedInterrupt
        self.portions.append(collect_sorted(comments, "comment"))
        return self.labeller.label(comments)


def test_discovery_caps_each_topic_before_deduplicating_ids(make, tmp_path, written):
    pages = [
        *make_page_chain("t1", hits("a b a"), hits("c d"), hits("f")),
        *make_page_chain("t2", hits("b e"), open_ended=True),
        failed_page("t2", 1, "quotaExceeded"),
        *make_page_chain("t3", []),
        *make_page_chain("other", hits("z")),
    ]
    topics = make.topics("t1", "t2", "t3", "t1", "unsearched").union(
        make.topics("other", category="Tech")
    )
    video_ids = discover.discover_videos(
        topics, make.table("search_pages", pages), str(tmp_path), cap=3
    )
    assert (collect_sorted(video_ids.rows), video_ids.count) == (
        ["a", "b", "c", "e"],
        4,
    )
    assert written("failed_searches", "request_key", "page_no", "reason") == [
        ("t2", 1, "quotaExceeded")
    ]


def test_caps_below_one_are_rejected(make, tmp_path):
    with pytest.raises(ValueError, match="cap"):
        discover.discover_videos(
            make.topics("t"), make.table("search_pages", []), str(tmp_path), cap=0
        )
    with pytest.raises(ValueError, match="cap"):
        make.rule(cap=0)


def test_collection_filters_then_caps_and_keeps_comments_fetched_before_error(
    make, tmp_path, written
):
    pages = [
        *make_page_chain(
            "v1", threads("en de en"), threads("? en fr en"), open_ended=True
        ),
        failed_page("v1", 2, "neverRequested"),
        *make_page_chain("v2", threads("en es"), open_ended=True),
        failed_page("v2", 1, "commentsDisabled"),
        failed_page("v3", 0),
        page("v4", 0, body="{}"),
    ]
    lines = make.lines("v1", "v2", " ", "v3", "v4", "v5")
    stored_comments = make.comments(("old", "kept as it is"))
    run = collect.collect_comments(
        lines,
        make.table("thread_pages", pages),
        stored_comments,
        make.rule(cap=3),
        str(tmp_path),
    )

    assert run.added == 4
    ordered_rows = (
        run.store.orderBy("record_no").select("origin", "source_no", "pos").collect()
    )
    assert ordered_rows == [
        ("stored", 1, 0),
        ("new", 1, 0),
        ("new", 1, 1),
        ("new", 1, 2),
        ("new", 2, 0),
    ]
    assert written("language_report", "lang_rank", "lang", "n", "total", "share") == [
        (1, "en", 4, 7, "57.14%"),
        (2, "de", 1, 7, "14.29%"),
        (3, "unknown", 1, 7, "14.29%"),
        (4, "es", 1, 7, "14.29%"),
    ]
    assert written(
        "run_counts", "video_id", "pages", "examined", "added", "outcome"
    ) == [
        ("v1", 2, 5, 3, "capped"),
        ("v2", 2, 2, 1, "failed"),
        ("v3", 1, 0, 0, "failed"),
        ("v4", 1, 0, 0, "complete"),
        ("v5", 0, 0, 0, "unfinished"),
    ]
    assert written("failed_requests", "request_key", "reason") == [
        ("v2", "commentsDisabled"),
        ("v3", "HTTP 500"),
    ]
    assert written(
        "comments_json", "videoId", schema=COMMENT_RECORD_SCHEMA, file_format="json"
    ) == [
        "v",
        "v1",
        "v1",
        "v1",
        "v2",
    ]


def test_jobs_without_input_write_nothing(make, labeller, tmp_path):
    stored_comments = make.comments(("c", None))
    results = make.results({"comment": "earlier"})
    run = collect.collect_comments(
        make.lines("", " "),
        make.table("thread_pages", []),
        stored_comments,
        make.rule(),
        str(tmp_path),
    )
    assert (run.added, collect_sorted(run.store, "origin")) == (0, ["stored"])
    run = label.label_comments(stored_comments, results, labeller, str(tmp_path))
    assert (run.labelled, collect_sorted(run.store, "comment")) == (0, ["earlier"])
    assert list(tmp_path.iterdir()) == []


def test_merge_comments_is_idempotent(make, tmp_path, written):
    pages = make.table(
        "thread_pages",
        make_page_chain(
            "v",
            [
                thread("de 1", "a"),
                thread("de 2", "b"),
                thread("de 3", "b"),
                thread("de 4"),
            ],
        ),
    )
    inputs = (
        make.lines("v", "v"),
        pages,
        make.comments(("a", "old"), ("z", "stays"), (None, "lone")),
        make.rule(language="de"),
    )
    first_merge, second_merge = (
        collect_sorted(
            collect.merge_comments(*inputs, str(tmp_path)),
            "comment_id",
            "comment",
            "action",
        )
        for _ in "12"
    )
    assert first_merge == [
        ("a", "de 1", "updated"),
        ("b", "de 2", "inserted"),
        ("z", "stays", "kept"),
    ]
    assert second_merge == [
        ("a", "de 1", "unchanged"),
        ("b", "de 2", "unchanged"),
        ("z", "stays", "kept"),
    ]
    assert written("comments_without_id", "origin", "comment") == [
        ("new", "de 4"),
        ("stored", "lone"),
    ]


def test_checkpointed_labels_survive_interruption(make, labeller, tmp_path, written):
    comments = make.comments(
        ("a", "1 good😂"), ("a", "2"), ("b", None), (None, "3 why show"), ("c", "4")
    )
    results = make.results({"comment_id": "a", "comment": "0"})
    with pytest.raises(SimulatedInterrupt):
        label.label_comments(
            comments,
            results,
            SpyLabeller(labeller, stop_at=1),
            str(tmp_path),
            CheckpointInterval(rows=2),
        )
    assert written("results", "comment") == ["0", "1 good:joy:", "2"]

    spy = SpyLabeller(labeller)
    run = label.label_comments(
        comments, results, spy, str(tmp_path), CheckpointInterval(rows=2)
    )
    assert (run.labelled, spy.portions) == (2, [["3 why show", "4"]])
    assert len(set(collect_sorted(run.store, "result_no"))) == 5
    assert written("results_json", schema=RESULT_RECORD_SCHEMA, file_format="json") == [
        ("0", None, None, None, None),
        ("1 good:joy:", "5 stars", "joy", "statement", "Gaming"),
        ("2", *FIRST_LABELS.values()),
        ("3 why show", "1 star", "sadness", "question", "TV Shows"),
        ("4", *FIRST_LABELS.values()),
    ]


def test_resumed_labelling_scores_only_comments_without_results(
    make, labeller, tmp_path, caplog
):
    caplog.set_level("INFO", "threadmill")
    comments = make.comments(
        ("a", "edited"),
        ("b", "old"),
        ("b", "1"),
        ("c", "2"),
        ("d", "gone"),
        ("d", None),
        (None, "x"),
    )
    inputs = comments, make.results(
        {"comment_id": "a", "comment": "0"}, {"comment": "no id"}
    )
    spies = [
        SpyLabeller(labeller, stop_at=1),
        SpyLabeller(labeller),
        SpyLabeller(labeller),
    ]
    with pytest.raises(SimulatedInterrupt):
        label.label_missing(
            *inputs, spies[0], str(tmp_path), CheckpointInterval(rows=1)
        )
    label.label_missing(*inputs, spies[1], str(tmp_path))
    store = label.label_missing(*inputs, spies[2], str(tmp_path)).store
    assert [spy.portions for spy in spies] == [[["1"]], [["2"]], []]
    assert collect_sorted(store, "comment_id", "origin", "comment") == [
        ("a", "stored", "0"),
        ("b", "new", "1"),
        ("c", "new", "2"),
    ]
    assert "1 records lack a comment_id and 1 lack a text" in caplog.text


@pytest.mark.parametrize("job", [label.label_comments, label.label_missing])
def test_resume_with_default_settings_keeps_progress_and_picks_up_newly_stored_results(
    make, labeller, tmp_path, written, job
):
    comments = make.comments(("a", "1"), ("b", "2"), ("c", "3 good"), ("d", "4"))
    with pytest.raises(SimulatedInterrupt):
        job(comments, make.results(), SpyLabeller(labeller, stop_at=1), str(tmp_path))
    assert written("results", "comment") == ["1", "2"]

    spy = SpyLabeller(labeller)
    updated_results = make.results({"comment_id": "c", "sentiment": "1 star"})
    store = job(comments, updated_results, spy, str(tmp_path)).store
    skips_labelled = job is label.label_missing
    assert sum(spy.portions, []) == (["4"] if skips_labelled else ["3 good", "4"])
    assert collect_sorted(
        store.filter("origin = 'stored'"), "comment_id", "sentiment"
    ) == [("c", "1 star")]
    assert collect_sorted(store.filter("origin = 'new'"), "comment_id") == list(
        "abd" if skips_labelled else "abcd"
    )
    assert skips_labelled or collect_sorted(store, "result_no") == [1, 2, 3, 4, 5]


def test_results_reused_as_input_are_not_duplicated(make, labeller, tmp_path):
    comments = make.comments(("a", "1"))
    first_results = label.label_comments(
        comments, make.results(), labeller, str(tmp_path), json_copy=False
    ).store
    second_results = label.label_comments(
        comments, first_results, labeller, str(tmp_path), json_copy=False
    ).store
    assert collect_sorted(second_results, "origin", "comment") == [("stored", "1")]


def test_progress_log_recovers_from_interruption_between_checkpoint_and_log_write(
    make, labeller, tmp_path, written
):
    comments = make.comments(*[("a", "good")] * 10, ("b", None), *[("c", "bad")] * 9)
    inputs = comments, make.results({"comment": "earlier"})
    with pytest.raises(SimulatedInterrupt):
        label.label_with_progress(
            *inputs, SpyLabeller(labeller, stop_at=2), str(tmp_path)
        )
    assert written("progress", "save_no") == [1, 2]
    max(tmp_path.glob("progress/*/_SUCCESS")).unlink()

    spy = SpyLabeller(labeller)
    progress_log = label.label_with_progress(*inputs, spy, str(tmp_path))
    assert spy.portions == [["bad"] * 3]
    assert collect_sorted(progress_log) == [
        (1, 8, 8, 11, 9, 5.0),
        (2, 17, 16, 3, 17, 2.0),
        (3, 20, 19, 0, 20, 1.0),
    ]


def test_failed_rerun_leaves_comment_store_intact(make, tmp_path, written, monkeypatch):
    pages = make.table("thread_pages", make_page_chain("v", threads("en en")))
    inputs = (
        make.lines("v"),
        pages,
        make.comments(("old", "x")),
        make.rule(),
        str(tmp_path),
    )
    collect.collect_comments(*inputs)
    original_new_records = collect._new_records
    monkeypatch.setattr(
        collect,
        "_new_records",
        lambda *args: original_new_records(*args).filter("1 / pos > 0"),
    )
    with pytest.raises(PySparkException):
        collect.collect_comments(*inputs)
    assert written("comments", "origin") == ["new", "new", "stored"]


def test_next_merge_picks_up_newly_stored_comments(make, tmp_path):
    pages = make.table(
        "thread_pages", make_page_chain("v", [thread("en fetched", "a")])
    )
    records = [("a", "old"), ("b", "old")]
    rule = make.rule()
    collect.merge_comments(
        make.lines("v"), pages, make.comments(*records), rule, str(tmp_path)
    )
    updated_comments = make.comments(*records, ("b", "edited"), ("c", "added"))
    merged = collect.merge_comments(
        make.lines("w"), pages, updated_comments, rule, str(tmp_path)
    )
    assert collect_sorted(merged, "comment_id", "comment") == [
        ("a", "en fetched"),
        ("b", "edited"),
        ("c", "added"),
    ]


def test_prune_deletes_only_comments_missing_from_later_complete_fetch(make, tmp_path):
    fetched_threads = [thread("en", "shown"), thread(None, "textless")]
    rows = [
        *make_page_chain("v", fetched_threads, []),
        *make_page_chain("open", [], open_ended=True),
        failed_page("failed", 0),
    ]
    pages = make.table(
        "thread_pages", [{**row, "fetched_at": at(10 + row["page_no"])} for row in rows]
    )
    retained_records = [
        ("shown", "v", 0),
        ("textless", "v", 0),
        (None, "v", 0),
        ("x", "open", 0),
        ("y", "failed", 0),
    ]
    records = [
        *retained_records,
        ("twice", "v", 10),
        ("twice", "v", 9),
        ("gone", "v", 0),
    ]
    comments = make.table(
        "stored_comments",
        [
            {
                "record_no": n,
                "comment_id": comment_id,
                "video_id": video_id,
                "collected_at": at(minute),
            }
            for n, (comment_id, video_id, minute) in enumerate(records)
        ],
    )
    results = make.results(
        *(
            {"comment_id": comment_id}
            for comment_id in ("gone", "gone", "twice", "unstored", None)
        )
    )
    pruned = maintain.prune_deleted(pages, comments, results, str(tmp_path))
    assert collect_sorted(pruned.comments, "record_no") == list(range(6))
    assert collect_sorted(pruned.results, "comment_id") == [None, "twice", "unstored"]
    assert (pruned.comments.columns, pruned[2:]) == (comments.columns, (2, 2))


def test_pipeline_resumes_from_first_incomplete_stage(
    make, labeller, tmp_path, written
):
    searches = make.table("search_pages", make_page_chain("t", hits("v w v")))
    pages = make.table(
        "thread_pages",
        [
            *make_page_chain("v", threads("en😂 de en")),
            *make_page_chain("unlisted", threads("en")),
        ],
    )

    def build_pipeline(search_pages, pipeline_labeller):
        return stages.TopicsToLabelsPipeline(
            make.topics("t"),
            search_pages,
            pages,
            make.rule(),
            pipeline_labeller,
            str(tmp_path),
        )

    with pytest.raises(RuntimeError, match="needs the stage discover"):
        build_pipeline(searches, labeller).run(["label"])
    assert collect_sorted(build_pipeline(searches, labeller).run(["discover"])) == []
    with pytest.raises(SimulatedInterrupt):
        build_pipeline(searches.limit(0), SpyLabeller(labeller, stop_at=0)).run()
    for _ in range(2):
        results = build_pipeline(searches.limit(0), labeller).run()
        assert collect_sorted(results, "video_id", "pos", "comment", "emotion") == [
            ("v", 0, "en:joy:", "joy"),
            ("v", 1, "en", "sadness"),
        ]
    assert written("language_report", "lang", "n") == [("de", 1), ("en", 2)]


def test_extraction_quarantines_invalid_records(make, tmp_path, written):
    items = [*hits("a"), thread("text"), None]
    rows = [
        *[page("k", 0, items)] * 2,
        page("k", 1, body='{"items": [{'),
        failed_page("k", 2),
        page("k", 3, []),
    ]
    assert collect_sorted(
        extract.extract_hits(make.table("search_pages", rows), str(tmp_path)), "item_no"
    ) == [0]
    assert written("rejected_hits", "page_no", "item_no", "cause") == [
        (0, 1, "no_video_id"),
        (0, 2, "no_video_id"),
        (1, None, "bad_body"),
    ]
    extracted_threads = extract.extract_threads(
        make.table("thread_pages", rows), str(tmp_path)
    )
    assert collect_sorted(
        extracted_threads,
        "item_no",
        "author",
        "published_at",
        "like_count",
        "reply_count",
    ) == [(1, None, None, 0, 0)]
    assert written("rejected_threads", "page_no", "item_no", "cause") == [
        (0, 0, "no_text"),
        (0, 2, "no_text"),
        (1, None, "bad_body"),
    ]


def test_language_filter_writes_excluded_rows_with_detected_language(
    make, tmp_path, written
):
    comments = make.comments(
        ("a", "EN en de"), ("tie", "en de"), ("c", "👍"), ("d", None)
    )
    assert collect_sorted(
        extract.filter_by_language(comments, make.rule().detector, str(tmp_path)),
        "comment_id",
    ) == ["a"]
    assert written("other_languages", "comment_id", "lang") == [
        ("c", "unknown"),
        ("d", "unknown"),
        ("tie", "de"),
    ]


def test_unreadable_files_are_reported_and_skipped(
    make, labeller, tmp_path, written, caplog
):
    contents = [
        '[{"comment": "a"}, {"x": 1}, {"comment": null}, {"comment": ""}]',
        '[{"comment": "b"}] junk',
        " ",
        None,
    ]
    files = make.table(
        "json_files",
        [
            {"file_id": n, "kind": "comments", "path": f"f{n}", "content": c}
            for n, c in enumerate(contents)
        ],
    )
    assert imports.import_comment_files(files, str(tmp_path)).count == 4
    assert written("unreadable_files", "path", "status") == [
        ("f1", "corrupt"),
        ("f2", "blank"),
        ("f3", "missing"),
    ]
    assert "3 files are unreadable" in caplog.text and "f2 is blank" in caplog.text
    assert collect_sorted(
        label.label_files(files, labeller, str(tmp_path)).rows, "pos", "comment"
    ) == [
        (0, "a"),
        (3, ""),
    ]
    assert written(
        "results_json", "comment", schema=RESULT_RECORD_SCHEMA, file_format="json"
    ) == ["", "a"]


def test_compaction_that_loses_rows_is_not_committed(
    spark, make, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        maintain,
        "with_lone_no",
        lambda df, _: df.selectExpr("*", "0 as lone_no").limit(1),
    )
    with pytest.raises(RuntimeError, match="1 of 2 rows"):
        maintain.compact_comments(make.comments(("a", "x"), ("b", "y")), str(tmp_path))
    assert Table(spark, str(tmp_path / "comments")).writes() == []


def test_publish_corpus_quarantines_invalid_rows_with_cause(
    make, classes, tmp_path, written
):
    results = make.results(
        *(
            {"comment_id": comment_id, **FIRST_LABELS}
            for comment_id in ("a", "b", "c", "gone", None)
        ),
        {"comment_id": "c", **FIRST_LABELS, "theme": "gaming"},
    )
    corpus = maintain.publish_corpus(
        make.comments(("a", ""), ("b", None), ("c", "x")),
        results,
        classes,
        str(tmp_path),
    )
    assert (collect_sorted(corpus.rows, "comment_id"), corpus.count) == (["a"], 1)
    assert written("quarantine", "comment_id", "cause") == [
        (None, "no_comment_id"),
        ("b", "no_text"),
        ("c", "unknown_theme"),
        ("gone", "no_stored_comment"),
    ]


def test_merging_external_model_outputs_is_idempotent(make, classes, tmp_path, written):
    output = {
        "output_id": 1,
        "comment_id": "a",
        "scored_at": at(0),
        "sentiment_logits": [0, 1],
        "emotion_logits": [1],
    }
    outputs = make.table(
        "model_outputs", [{**output, "theme_logits": [[5, 6], [1, -1]]}] * 2
    )
    for _ in range(2):
        merged = maintain.merge_outputs(
            make.results({"comment_id": "a", "emotion": "kept"}),
            outputs,
            classes,
            str(tmp_path),
        )
        assert collect_sorted(merged) == [
            ("a", "5 stars", "kept", None, "TV Shows", 1, 2)
        ]
    assert written("unusable_arrays") == [(1, "emotion"), (1, "intention")]
