"""Import JSON exchange files (JSON Lines, or arrays from single-machine runs) and export JSON Lines.

Input is either the ``json_files`` table or the chunks from :func:`~threadmill.sources.json_pieces.read_json_folder`.
To export JSON arrays, see :mod:`~threadmill.sources.json_arrays`.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.strict_json import parse_strict_json
from threadmill.functions.times import format_timestamp, parse_timestamp
from threadmill.operators.scaling import with_column_evaluated_once
from threadmill.schemas import RESULT_COLUMNS
from threadmill.sources.folders import materialize
from threadmill.sources.tables import Saved, Table, save

log = logging.getLogger(__name__)

# Maximum number of unreadable files to log individually. The quarantine table lists all of them.
MAX_WARNINGS = 10_000
MAX_BROADCAST_SPLITS = 1_000_000
_FILE_KEY = ["file_id", "kind"]


def parse_chunks(files: DataFrame, record_schema: str) -> DataFrame:
    """Replace ``content`` with its ``entries``, parsed using ``record_schema``, and a parse ``status``.

    A chunk is ``readable`` if it is exactly one JSON array or, for JSON Lines, exactly one record. Otherwise it is
    ``missing``, ``blank`` or ``corrupt``. Malformed JSON yields no entries, not even those before the error.
    """
    if "first_pos" not in files.columns:
        files = files.selectExpr(
            "*", "0L as first_pos", "string(null) as flaw", "bigint(null) as split"
        )
    return with_column_evaluated_once(
        files, "parsed", parse_strict_json("content", f"array<struct<{record_schema}>>")
    ).selectExpr(
        *_FILE_KEY,
        "path",
        """case when flaw is not null then flaw
                when parsed is not null and (split is null or size(parsed) = 1) then 'readable'
                when content is null then 'missing'
                when btrim(content, ' \\t\\r\\n') = '' then 'blank'
                else 'corrupt' end as status""",
        "first_pos",
        "split",
        "coalesce(parsed, array()) as entries",
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's status, entry count and number of entries with a non-null comment."""
    all_readable = "every(status = 'readable')"
    return (
        parse_chunks(files, "comment string")
        .groupBy(*_FILE_KEY)
        .agg(
            F.expr("coalesce(min(nullif(status, 'readable')), 'readable') as status"),
            F.expr(f"if({all_readable}, sum(size(entries)), 0) as entries"),
            F.expr(
                f"if({all_readable}, sum(size(array_compact(entries.comment))), 0) as with_comment"
            ),
        )
    )


def _renumber_across_splits(entries: DataFrame) -> DataFrame:
    """Convert per-split JSON Lines ``pos`` values to file positions, using the line counts of preceding splits."""
    preceding_window = (
        Window.partitionBy(*_FILE_KEY)
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(F.sum("lines").over(preceding_window), F.lit(0)) - F.col(
        "first"
    )
    grouped_by_split = entries.filter("split is not null").groupBy(*_FILE_KEY, "split")
    split_stats = grouped_by_split.agg(
        F.count("*").alias("lines"), F.min("pos").alias("first")
    )
    offsets = materialize(
        split_stats.select(*_FILE_KEY, "split", offset.alias("shift"))
    )
    if not (num_splits := offsets.count()):
        return entries
    joined_df = entries.join(
        F.broadcast(offsets) if num_splits <= MAX_BROADCAST_SPLITS else offsets,
        [*_FILE_KEY, "split"],
        "left",
    )
    return joined_df.withColumn("pos", F.expr("pos + zeroifnull(shift)"))


def extract_readable_entries(
    files: DataFrame, record_schema: str, quarantine_path: str
) -> DataFrame:
    """Return one row per entry from fully readable files, with ``pos`` as its 0-based position in the file.

    Files with any unreadable chunk are logged and listed in the table at ``quarantine_path``. Parsed entries are
    materialized so that both outputs share a single parse.
    """
    chunks = parse_chunks(files, record_schema).withColumn(
        "path", F.expr("if(status = 'readable', null, path)")
    )
    parsed_df = materialize(
        chunks.selectExpr(
            "* except (entries)", "posexplode_outer(entries) as (place, entry)"
        )
    )
    unreadable_files = (
        parsed_df.filter("status != 'readable'")
        .groupBy(*_FILE_KEY, "path")
        .agg(F.min("status").alias("status"))
    )
    quarantined = save(unreadable_files, quarantine_path)
    if quarantined.count:
        for path, status in quarantined.rows.select("path", "status").take(
            MAX_WARNINGS
        ):
            log.warning("%s is %s and counts as empty", path, status)
        log.warning(
            "%d files are unreadable; they are listed in %s",
            quarantined.count,
            quarantined.path,
        )

    entries = parsed_df.filter("place is not null").withColumn(
        "pos", F.expr("first_pos + place")
    )
    if "first_pos" in files.columns:
        entries = _renumber_across_splits(entries)
        entries = (
            entries.join(quarantined.rows, _FILE_KEY, "left_anti")
            if quarantined.count
            else entries
        )
    return entries.select(*_FILE_KEY, "pos", "entry.*")


def cast_comment_entries(entries: DataFrame) -> DataFrame:
    """Convert comment file entries to the store's column names and types. Missing fields remain null."""
    return entries.select(
        "file_id",
        "pos",
        F.col("videoId").alias("video_id"),
        "comment",
        "author",
        F.col("authorChannelId").alias("author_channel_id"),
        parse_timestamp(F.col("publishedAt")).alias("published_at"),
        F.col("likeCount").alias("like_count"),
        F.col("replyCount").alias("reply_count"),
    )


def _export(records: DataFrame, path: str) -> Saved:
    exported = save(records, path, "json")
    log.info("Exported %d records to %s", exported.count, exported.path)
    return exported


def to_comment_records(comments: DataFrame, *carry: str) -> DataFrame:
    """Select the seven exchange fields of each comment, followed by the pass-through columns in ``carry``."""
    return comments.select(
        F.col("video_id").alias("videoId"),
        "comment",
        "author",
        F.col("author_channel_id").alias("authorChannelId"),
        format_timestamp("published_at").alias("publishedAt"),
        F.col("like_count").alias("likeCount"),
        F.col("reply_count").alias("replyCount"),
        *carry,
    )


def to_result_records(results: DataFrame) -> DataFrame:
    """Select the five exchange fields of each result."""
    return results.select(*RESULT_COLUMNS)


def export_changes(
    table: Table, path: str, to_records: Callable[[DataFrame], DataFrame]
) -> None:
    """Incrementally sync the export at ``path`` with ``table``, converting rows with ``to_records``.

    Each export write uses the version number of the latest table write that it includes.
    """
    export_table = Table(table.spark, path, form="json")
    next_version = export_table.next_number()
    if new_writes := [
        write for write in table.current_writes() if write.number >= next_version
    ]:
        records = to_records(table.load([write.path for write in new_writes]))
        row_count = (
            export_table.replace if new_writes[0].full else export_table.append
        )(records, new_writes[-1].number)
        log.info("Exported %d records to %s", row_count, path)


def export_comments(comments: DataFrame, path: str) -> Saved:
    """Overwrite the export at ``path`` with the comments' exchange fields, with explicit nulls and minimal escaping."""
    return _export(to_comment_records(comments), path)


def export_results(results: DataFrame, path: str) -> Saved:
    """Overwrite the export at ``path`` with the text and four labels of each result."""
    return _export(to_result_records(results), path)
