"""Test output tables, staging directories, ID lists and JSON files. The corrupt files are synthetic."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException

from tests.builders import at, collect_sorted
from threadmill.operators.collection import parse_video_ids, add_video_positions
from threadmill.session import run_concurrently
from threadmill.sources import folders, tables
from threadmill.sources.id_list import read_id_lines, write_id_list
from threadmill.sources.json_files import audit_files, export_comments
from threadmill.sources.json_pieces import read_json_folder
from threadmill.sources.tables import KeyedTable, Table


def test_table_reads_latest_snapshot_and_later_appends(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"), "id bigint")
    assert collect_sorted(table.read()) == []
    table.append(spark.range(5))
    assert table.replace(table.read().filter("id > 2")) == 2
    table.append(spark.range(1))
    assert collect_sorted(Table(spark, table.root).read()) == [0, 3, 4]
    assert collect_sorted(table.read(before=1)) == [0, 1, 2, 3, 4]


def test_replace_removes_old_versions_from_current_run_only(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(spark.range(1))
    table = Table(spark, str(tmp_path))
    for num_rows in range(4):
        table.replace(spark.range(num_rows))
    assert [write.number for write in table.writes()] == [0, 3, 4]


def test_append_with_same_write_number_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert [table.append(spark.range(2), 7), table.append(spark.range(2), 7)] == [2, 0]
    assert collect_sorted(table.read()) == [0, 1]


def test_failed_or_rejected_write_leaves_table_unchanged(spark, tmp_path):
    def reject_write(written_df):
        raise RuntimeError(f"{written_df.count()} rows are too many")

    table = Table(spark, str(tmp_path), "id bigint")
    with pytest.raises(RuntimeError, match="9 rows"):
        table.replace(spark.range(9), check=reject_write)
    assert collect_sorted(table.read()) == []
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('stop'), id) as id")
        )
    assert collect_sorted(table.read()) == [0, 1]


def test_plain_parquet_files_are_read_as_a_table(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "plain"))
    assert collect_sorted(Table(spark, str(tmp_path / "plain")).read()) == [0, 1, 2]


def test_keyed_table_keeps_highest_version_after_compaction(spark, make, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "key string, version bigint",
        ["key"],
        ["version"],
        compact_after=2,
    )
    for batch_no, (keys, version) in enumerate(
        [("ab", 5), ("bc", 1), ("a", 9), ("ad", 2)]
    ):
        table.upsert(
            make.columns(key=list(keys), version=[version] * len(keys)), batch_no
        )
    assert len(Table(spark, str(tmp_path)).paths()) == 2
    assert collect_sorted(table.read()) == [("a", 9), ("b", 5), ("c", 1), ("d", 2)]


def test_keyed_table_compacts_only_after_doubling_in_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FOLDER_COST_BYTES", 0)
    table = KeyedTable(
        spark,
        str(tmp_path),
        "key bigint, version int",
        ["key"],
        ["version"],
        compact_after=1,
    )
    for batch_no, num_rows in enumerate([10_000, 2000, 2000, 9000, 2000]):
        batch_df = spark.range(num_rows, numPartitions=1).selectExpr(
            f"xxhash64(id, {batch_no}) as key", "0 as version"
        )
        table.upsert(batch_df, batch_no)
    assert [
        write.number // 2
        for write in Table(spark, str(tmp_path)).writes()
        if write.full
    ] == [3]


def test_staging_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with folders.staging_scope():
        (staged_df,) = run_concurrently(
            spark, lambda: folders.materialize(spark.range(3))
        )
        files = [Path(urlsplit(file).path) for file in staged_df.inputFiles()]
        assert files and all(file.is_relative_to(checkpoint_dir) for file in files)
    assert not any(file.exists() for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_id_list_preserves_order_and_duplicates(spark, tmp_path):
    (tmp_path / "ids.txt").write_bytes("\ufeffv1\n  v2\t\r\n\n \t\nv1\né\xa0".encode())
    ids_df = add_video_positions(
        parse_video_ids(read_id_lines(spark, str(tmp_path / "ids.txt")))
    )
    assert collect_sorted(ids_df) == [
        (1, "\ufeffv1", 0),
        (2, "v2", 1),
        (5, "v1", 2),
        (6, "é", 3),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "ids.txt").write_text("".join(f"{n}\n" for n in range(1, 3001)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    assert collect_sorted(read_id_lines(session, str(tmp_path / "ids.txt"))) == [
        (n, str(n)) for n in range(1, 3001)
    ]


def test_missing_id_list_is_logged_and_returns_no_rows(spark, tmp_path, caplog):
    assert collect_sorted(read_id_lines(spark, str(tmp_path / "absent.txt"))) == []
    assert "absent.txt" in caplog.text


def test_write_id_list_overwrites_existing_list(spark, make, tmp_path):
    write_id_list(make.columns(video_id=["old"]), str(tmp_path))
    write_id_list(make.columns(video_id=["a", "é"]), str(tmp_path))
    assert collect_sorted(read_id_lines(spark, str(tmp_path)), "line") == ["a", "é"]


def test_json_folder_audit_includes_empty_files(spark, tmp_path):
    contents = {
        "a b/whole.json": '[{"comment": "é"}, {}]',
        "a b/empty.json": "",
        "cut.json": '[{"comment": "a"}',
        "x.txt": "[]",
    }
    (tmp_path / "a b").mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_text(content, encoding="utf-8")
    files_df = read_json_folder(spark, str(tmp_path), "comments").union(
        read_json_folder(spark, str(tmp_path / "no"), "results")
    )
    assert collect_sorted(
        audit_files(files_df), "status", "entries", "with_comment"
    ) == [
        ("blank", 0, 0),
        ("corrupt", 0, 0),
        ("missing", 0, 0),
        ("readable", 2, 1),
    ]


def test_export_writes_nulls_and_leaves_unicode_unescaped(make, tmp_path):
    record = {"video_id": "v", "comment": 'é👍\n"null"\\', "published_at": at(0.51)}
    export_comments(make.comments(("c", "replaced by the rerun")), str(tmp_path))
    exported = export_comments(make.table("stored_comments", [record]), str(tmp_path))
    (line,) = [
        line
        for file in Path(exported.path).glob("*.json")
        for line in file.read_text("utf-8").splitlines()
    ]
    assert "é👍" in line
    assert json.loads(line) == {
        "videoId": "v",
        "comment": record["comment"],
        "author": None,
        "authorChannelId": None,
        "publishedAt": "2025-03-01T00:00:30Z",
        "likeCount": None,
        "replyCount": None,
    }
    assert (exported.count, collect_sorted(exported.rows, "comment")) == (
        1,
        [record["comment"]],
    )
