"""Tests for parallel reads and writes of large JSON files. The corrupt files are synthetic."""

import json
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import at, collect_sorted
from threadmill.functions.emoji import EmojiNames
from threadmill.plans import imports, restore
from threadmill.schemas import RESULT_COLUMNS
from threadmill.sources import json_splits
from threadmill.sources.json_arrays import (
    read_array_index,
    export_comment_array,
    export_result_array,
)
from threadmill.sources.json_files import (
    audit_files,
    export_comments,
    export_results,
    extract_readable_entries,
)
from threadmill.sources.json_pieces import ARRAY, LINES, read_json_folder
from threadmill.sources.tables import Table

RECORDS = [
    {"comment": 'é😀 "}],\\\n', "n": [-1.5e3, True, {}]},
    None,
    {"comment": "\\" * 4},
    {"comment": None},
]


def read_all(spark, folder: Path, contents: list[bytes], **options) -> list:
    """Return each file's comments ordered by ``pos``, or its status if the file is unreadable."""
    (folder / "in").mkdir()
    for file_id, content in enumerate(contents):
        (folder / "in" / f"{file_id}.json").write_bytes(content)
    files = read_json_folder(spark, str(folder / "in"), "comments", **options)
    files_with_id = files.withColumn(
        "file_id", F.regexp_extract("path", r"(\d+)\.json$", 1).cast("long")
    )
    comments_by_file = defaultdict(list)
    for file_id, pos, comment in collect_sorted(
        extract_readable_entries(
            files_with_id, "comment string", str(folder / "bad")
        ).drop("kind")
    ):
        assert pos == len(comments_by_file[file_id])
        comments_by_file[file_id].append(comment)
    unreadable = dict(
        collect_sorted(Table(spark, str(folder / "bad")).read(), "file_id", "status")
    )
    assert not unreadable.keys() & comments_by_file.keys()
    return [
        unreadable.get(file_id, comments_by_file[file_id])
        for file_id in range(len(contents))
    ]


def reference_parse(text):
    try:
        # A lone surrogate cannot be encoded as UTF-8, so it is replaced with a question mark.
        value = json.loads(
            json.dumps(json.loads(text), ensure_ascii=False).encode(errors="replace")
        )
    except ValueError:
        return "corrupt" if text.strip() else "blank"
    is_record_array = isinstance(value, list) and all(
        entry is None or isinstance(entry, dict) for entry in value
    )
    return (
        [(entry or {}).get("comment") for entry in value]
        if is_record_array
        else "corrupt"
    )


@pytest.mark.parametrize(
    "split_bytes, escaped", [(5, False), (23, True), (None, False)]
)
def test_truncated_and_mutated_json_matches_reference_parser(
    spark, tmp_path, split_bytes, escaped
):
    valid_json = json.dumps(RECORDS, ensure_ascii=escaped)
    texts = [
        valid_json[:offset] + char + valid_json[offset:]
        for offset in range(len(valid_json) + 1)
        for char in ' x,]}"\\'
    ]
    texts += [
        *(valid_json[:offset] for offset in range(len(valid_json))),
        "[]",
        "{}",
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        " " * 99,
    ]
    actual = read_all(
        spark, tmp_path, [text.encode() for text in texts], split_bytes=split_bytes
    )
    assert dict(zip(texts, actual)) == {text: reference_parse(text) for text in texts}


def test_split_can_start_at_any_byte_offset(spark, tmp_path):
    texts = [
        json.dumps(RECORDS * 2, indent=indent, ensure_ascii=False)
        for indent in (None, 2)
    ]
    texts.append(json.dumps([{"comment": "\\" * 2100 + '",{'}, {}]))
    assert read_all(
        spark, tmp_path, [text.encode() for text in texts], split_bytes=1
    ) == list(map(reference_parse, texts))


@pytest.mark.parametrize("split_bytes", [3, None])
def test_invalid_json_or_utf8_is_marked_corrupt(spark, tmp_path, split_bytes):
    contents = [
        b'[{},{"n": NaN}]',
        b'[{},{"s": "\xff"}]',
        b"[{},{}]\xc3",
        b"\xef\xbb\xbf[{},{}]",
    ]
    assert (
        read_all(spark, tmp_path, contents, split_bytes=split_bytes) == ["corrupt"] * 4
    )


def test_json_lines_file_is_rejected_if_any_line_is_malformed(spark, tmp_path):
    cases = {
        b"": [],
        b'{}\r\n\n \n{"comment": "a"}': [None, "a"],
        b"{}\n{": "corrupt",
        b"{}\n{},{}": "corrupt",
        b"{} junk\n{}": "corrupt",
        b'{"comment": "\xff"}': "corrupt",
    }
    assert read_all(spark, tmp_path, list(cases), form=LINES) == list(cases.values())


def test_data_per_task_is_bounded_by_split_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(json_splits, "MAX_ENTRY_BYTES", 1000)
    entries = ",".join([json.dumps({"comment": "x" * 500})] * 4000)
    for name, text in {
        "whole": f"[{entries}]",
        "open": f'[{{"a}},{entries}]',
        "nested": f"[[{entries}]]",
    }.items():
        (tmp_path / f"{name}.json").write_text(text)
    files = read_json_folder(spark, str(tmp_path), "comments")
    splits = collect_sorted(
        files.filter("flaw is null"), F.length("content"), F.spark_partition_id()
    )
    assert max(splits)[0] < json_splits.MIN_SPLIT_BYTES + 1000
    assert len({partition_id for _, partition_id in splits}) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert collect_sorted(audit_files(files), "status", "entries") == [
        ("corrupt", 0),
        ("oversized", 0),
        ("readable", 4000),
    ]


@pytest.mark.parametrize("form", [ARRAY, LINES])
def test_positions_are_contiguous_across_partitions_and_late_corruption_rejects_file(
    spark, tmp_path, caplog, form
):
    session = spark.newSession()
    records = [{"likeCount": n} for n in range(3000)]
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    text = (
        json.dumps(records, indent=2)
        if form == ARRAY
        else "\n\n".join(map(json.dumps, records))
    )
    for name, content in {
        "a/whole": text,
        "a/b/again": text,
        "junk": text.replace("2990", "29x0"),
    }.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / f"{name}.json").write_text(content)
    files = read_json_folder(
        session, str(tmp_path / "in"), "comments", form=form, split_bytes=5000
    )
    imported = imports.import_comment_files(files, str(tmp_path / "out"))
    assert collect_sorted(imported.rows, "pos", "like_count") == [
        (n, n) for n in range(3000) for _ in "ab"
    ]
    assert "junk.json is corrupt" in caplog.text
    if form == LINES:
        plan = files._jdf.queryExecution().executedPlan().toString()
        assert files.rdd.getNumPartitions() > 30 and not any(
            keyword in plan for keyword in ("Python", "Arrow", "Exchange")
        )


@pytest.mark.parametrize("can_concatenate", [True, False])
def test_exported_array_is_byte_identical_to_json_dumps(
    spark, make, tmp_path, monkeypatch, can_concatenate
):
    if not can_concatenate:
        monkeypatch.setattr(
            "threadmill.sources.folders._CAN_CONCATENATE", "no.such.capability"
        )
    rng = random.Random(1)
    fragments = [
        *map(chr, range(0x23)),
        "\\",
        "\\u001F",
        ',"theme":',
        "}",
        "\x7f\u2028é😀/",
        "$1",
    ]
    entries = [
        {
            name: rng.choice([None, "".join(rng.choices(fragments, k=n % 9))])
            for name in RESULT_COLUMNS
        }
        for n in range(3000)
    ]
    session = spark.newSession()
    results = make.results(*entries).toArrow()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    exported = export_result_array(
        session.createDataFrame(results).repartition(5), str(tmp_path)
    )

    content = Path(exported.path).read_bytes()
    assert (content, exported.count) == (
        json.dumps(entries, ensure_ascii=False, indent=2).encode(),
        3000,
    )
    assert sorted(path.name for path in Path(exported.path).parent.iterdir()) == [
        "_SUCCESS",
        "results.json",
    ]
    index = collect_sorted(read_array_index(spark, exported.path))
    assert [(pos, json.loads(entry)) for pos, _, entry in index] == list(
        enumerate(entries)
    )
    assert all(content.startswith(entry.encode(), offset) for _, offset, entry in index)


def test_export_overwrites_array_only_on_success(spark, make, tmp_path):
    assert (
        Path(
            export_comment_array(make.comments(), str(tmp_path / "file")).path
        ).read_bytes()
        == b"[]"
    )
    comments = make.comments(("a", "first"), ("b", "second"))
    export_comment_array(comments, str(tmp_path / "file"))
    with pytest.raises(PySparkException):
        export_comment_array(
            comments.withColumn("author", F.expr("raise_error(comment)")),
            str(tmp_path / "file"),
        )
    imported = imports.import_comment_files(
        read_json_folder(spark, str(tmp_path / "file"), "comments"), str(tmp_path)
    )
    assert collect_sorted(imported.rows, "pos", "comment") == [
        (0, "first"),
        (1, "second"),
    ]


def test_restores_corpus_from_latest_exports(spark, make, tmp_path):
    export_comments(
        make.comments(("z", "from an earlier export")), str(tmp_path / "comments")
    )
    records = [
        {"comment": text, "published_at": at(0.51)}
        for text in ("fun😂", "fun😂", "Fun😂", "", None)
    ]
    export_comments(make.table("stored_comments", records), str(tmp_path / "comments"))
    text_themes = [
        ("fun:joy:", "b"),
        ("fun:joy:", "a"),
        ("fun:joy:", None),
        ("", "c"),
        (None, "d"),
        ("fun😂", "e"),
    ]
    results = make.results(
        *({"comment": text, "theme": theme} for text, theme in text_themes)
    )
    export_results(results, str(tmp_path / "results"))

    exports = [
        read_json_folder(spark, str(tmp_path / kind), kind, form=LINES)
        for kind in ("comments", "results")
    ]
    corpus = restore.restore_corpus(
        exports[0].union(exports[1]), EmojiNames({"😂": "joy"}), str(tmp_path / "out")
    )
    assert collect_sorted(corpus.rows, "comment", "matches", "theme") == [
        (None, 0, None),
        ("", 1, "c"),
        ("Fun😂", 0, None),
        *[("fun😂", 3, "a")] * 2,
    ]
    assert set(corpus.rows.toArrow()["published_at"].to_pylist()) == {at(0.5)}
    assert collect_sorted(
        Table(spark, str(tmp_path / "out" / "unmatched_results")).read(), "theme"
    ) == ["d", "e"]


def run_restore(
    spark, make, folder: Path, comments: list, results: list
) -> tuple[list, list]:
    """Restore a corpus and return its (text, match count) pairs and the texts of unmatched results."""
    files = [
        {
            "file_id": file_id,
            "kind": kind,
            "path": kind,
            "content": json.dumps([{"comment": text} for text in texts]),
        }
        for file_id, (kind, texts) in enumerate(
            {"comments": comments, "results": results}.items()
        )
    ]
    corpus = restore.restore_corpus(
        make.table("json_files", files), EmojiNames({"😂": "joy"}), str(folder)
    )
    unmatched = Table(spark, str(folder / "unmatched_results")).read()
    return collect_sorted(corpus.rows, "comment", "matches"), collect_sorted(
        unmatched, "comment"
    )


def test_restore_demojizes_and_hashes_each_text_once_per_table(
    spark, make, tmp_path, monkeypatch
):
    plans, original_save = [], restore.save

    def save_and_capture_plan(df, root):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_save(df, root)

    monkeypatch.setattr(restore, "save", save_and_capture_plan)
    corpus, unmatched = run_restore(
        spark, make, tmp_path, ["😂", "😂", ":joy:", "a"], [":joy:", ":joy:", "b", "b"]
    )
    assert (corpus, unmatched) == (
        [(":joy:", 2), ("a", 0), ("😂", 2), ("😂", 2)],
        ["b", "b"],
    )
    assert [
        (plan.count("regexp_extract_all("), plan.count("sha2(")) for plan in plans
    ] == [(1, 2), (1, 2)]


@pytest.mark.parametrize("comments", [[], [None, None]])
def test_all_results_are_unmatched_when_no_comment_has_text(
    spark, make, tmp_path, comments
):
    corpus, unmatched = run_restore(spark, make, tmp_path, comments, [None, None, ""])
    assert (corpus, unmatched) == ([(None, 0)] * len(comments), [None, None, ""])
