"""Queries that import, export, compact and publish the comment and results stores."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import audits
from threadmill.plans import imports, maintain
from threadmill.queries.sql_terms import (
    DETAIL_COLUMNS,
    JSON_FILE_CTES,
    VALID_LABELS_PREDICATE,
    LABEL_COLUMNS,
    PAGE_CTES,
    STORE_CTES,
    build_timestamp_expr,
)
from threadmill.schemas import RESULT_COLUMNS
from threadmill.session import run_concurrently
from threadmill.sources import json_arrays, json_files
from threadmill.sources.dataset import Dataset
from threadmill.sources.folders import scratch_folder


def json_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parse status and entry counts of each saved JSON file."""
    return json_files.audit_files(Dataset(spark, data_dir).table("json_files"))


JSON_FILE_AUDIT_SQL = rf"""WITH {JSON_FILE_CTES}
SELECT file_id, kind,
       CASE WHEN content IS NULL THEN 'missing' WHEN regexp_full_match(content, '[ \t\r\n]*') THEN 'blank'
            WHEN entries IS NULL THEN 'corrupt' ELSE 'readable' END AS status,
       coalesce(len(entries), 0) AS entries,
       (SELECT count(comment) FROM file_entries e WHERE e.file_id = files.file_id) AS with_comment
FROM files"""


def import_comment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the entries of all readable JSON comment files into one typed table."""
    return imports.import_comment_files(
        Dataset(spark, data_dir).table("json_files"), scratch_folder(spark)
    ).rows


IMPORT_COMMENT_FILES_SQL = f"""WITH {JSON_FILE_CTES}
SELECT file_id, pos, entry ->> 'videoId' AS video_id, comment, entry ->> 'author' AS author,
       entry ->> 'authorChannelId' AS author_channel_id,
       {build_timestamp_expr("(entry ->> 'publishedAt')")} AS published_at,
       (entry ->> 'likeCount')::BIGINT AS like_count, (entry ->> 'replyCount')::BIGINT AS reply_count
FROM file_entries WHERE kind = 'comments'"""


def import_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the entries of all readable JSON result files into one table and validate their labels."""
    data = Dataset(spark, data_dir)
    return imports.import_result_files(
        data.table("json_files"), data.classes(), scratch_folder(spark)
    ).rows


IMPORT_RESULT_FILES_SQL = f"""WITH {JSON_FILE_CTES}
SELECT file_id, pos, comment, {LABEL_COLUMNS}, coalesce(comment IS NOT NULL AND {VALID_LABELS_PREDICATE}, false) AS valid
FROM file_entries WHERE kind = 'results'"""


def export_comments_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the comment store as JSON Lines and read it back."""
    return json_files.export_comments(
        Dataset(spark, data_dir).table("stored_comments"), scratch_folder(spark)
    ).rows


EXPORT_COMMENTS_JSON_SQL = """
SELECT video_id AS videoId, comment, author, author_channel_id AS authorChannelId,
       strftime(make_timestamp(epoch_us(published_at)), '%Y-%m-%dT%H:%M:%SZ') AS publishedAt,
       like_count AS likeCount, reply_count AS replyCount
FROM stored_comments"""


def export_results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the results store as JSON Lines and read it back."""
    return json_files.export_results(
        Dataset(spark, data_dir).table("stored_results"), scratch_folder(spark)
    ).rows


EXPORT_RESULTS_JSON_SQL = f"SELECT comment, {LABEL_COLUMNS} FROM stored_results"


def save_original_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each store as an indented JSON array and read back each entry's position, byte offset and text."""
    data = Dataset(spark, data_dir)
    output_dir = scratch_folder(spark)

    def export_and_read_index(kind: str, export_fn) -> DataFrame:
        exported_file = export_fn(data.table(f"stored_{kind}"), f"{output_dir}/{kind}")
        return json_arrays.read_array_index(spark, exported_file.path).selectExpr(
            f"'{kind}' as kind", "*"
        )

    comments, results = run_concurrently(
        spark,
        lambda: export_and_read_index("comments", json_arrays.export_comment_array),
        lambda: export_and_read_index("results", json_arrays.export_result_array),
    )
    return comments.union(results)


def _build_json_entry_expr(**fields: str) -> str:
    """Build a SQL expression that serializes the given fields as an indented JSON object."""
    segments_template = r"regexp_extract_all({}, '\\u....|\\.|[^\\]+')"
    lowercase_escapes_template = rf"[if(starts_with(unit, '\'), lower(unit), unit) FOR unit IN {segments_template}]"
    value_exprs = {
        name: lowercase_escapes_template.format(
            f"coalesce(to_json({value})::VARCHAR, 'null')"
        )
        for name, value in fields.items()
    }
    line_exprs = ", ".join(
        f"""'    "{name}": ' || array_to_string({value}, '')"""
        for name, value in value_exprs.items()
    )
    return f"'{{' || chr(10) || concat_ws(',' || chr(10), {line_exprs}) || chr(10) || '  }}'"


_COMMENT_ENTRY_EXPR = _build_json_entry_expr(
    videoId="video_id",
    comment="comment",
    author="author",
    authorChannelId="author_channel_id",
    publishedAt="strftime(make_timestamp(epoch_us(published_at)), '%Y-%m-%dT%H:%M:%SZ')",
    likeCount="like_count",
    replyCount="reply_count",
)
SAVE_ORIGINAL_JSON_FILES_SQL = f"""
SELECT kind, row_number() OVER in_order - 1 AS pos,
       (sum(4 + strlen(entry)) OVER in_order - strlen(entry))::BIGINT AS start_byte, entry
FROM (SELECT 'comments' AS kind, record_no AS number, {_COMMENT_ENTRY_EXPR} AS entry FROM stored_comments
      UNION ALL SELECT 'results', result_no, {_build_json_entry_expr(**{name: name for name in RESULT_COLUMNS})} FROM stored_results)
WINDOW in_order AS (PARTITION BY kind ORDER BY number)"""


def compact_comment_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate comments appended by reruns, keeping the latest record for each comment."""
    return maintain.compact_comments(
        Dataset(spark, data_dir).table("stored_comments"), scratch_folder(spark)
    )


COMPACT_COMMENT_STORE_SQL = """
SELECT *, count(*) OVER history AS versions, min(collected_at) OVER history AS first_collected_at,
       count(DISTINCT comment) OVER history > 1 AS edited
FROM stored_comments WINDOW history AS (PARTITION BY comment_id, if(comment_id IS NULL, record_no, 0))
QUALIFY record_no = max(record_no) OVER history"""


def prune_deleted_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove comments deleted at the source from both stores and return the remaining rows."""
    tables = map(
        Dataset(spark, data_dir).table,
        ("thread_pages", "stored_comments", "stored_results"),
    )
    pruned = maintain.prune_deleted(*tables, scratch_folder(spark))
    comment_columns = ("comment_id", "comment")
    comments = pruned.comments.selectExpr(
        "'comments' as store", "record_no as source_no", *comment_columns
    )
    return comments.union(
        pruned.results.selectExpr("'results'", "result_no", *comment_columns)
    )


PRUNE_DELETED_COMMENTS_SQL = f"""WITH {PAGE_CTES},
chains AS (FROM chain WHERE source = 'thread'),
shown AS (SELECT request_key, item ->> 'id' AS id FROM items WHERE source = 'thread' AND in_chain),
judged AS (
    SELECT *, comment_id IS NOT NULL
        AND EXISTS (FROM chains WHERE request_key = video_id AND reason IS NULL AND next_token IS NULL)
        AND NOT EXISTS (FROM chains WHERE request_key = video_id AND fetched_at <= collected_at)
        AND NOT EXISTS (FROM shown WHERE request_key = video_id AND id = comment_id) AS deleted
    FROM stored_comments)
SELECT 'comments' AS store, record_no AS source_no, comment_id, comment FROM judged WHERE NOT deleted
UNION ALL
SELECT 'results', result_no, comment_id, comment FROM stored_results
ANTI JOIN (SELECT comment_id FROM judged GROUP BY ALL HAVING bool_and(deleted)) USING (comment_id)"""


def publish_labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the final corpus of deduplicated comments with their details and four validated labels."""
    data = Dataset(spark, data_dir)
    comments = data.table("stored_comments")
    results = data.table("stored_results")
    return maintain.publish_corpus(
        comments, results, data.classes(), scratch_folder(spark)
    ).rows


PUBLISH_LABELLED_CORPUS_SQL = f"""WITH {STORE_CTES}
SELECT comment_id, video_id, {DETAIL_COLUMNS}, {LABEL_COLUMNS} FROM labelled WHERE comment IS NOT NULL AND {VALID_LABELS_PREDICATE}"""


def labelling_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each video's labelled comments, pending comments and comments with conflicting labels from reruns."""
    data = Dataset(spark, data_dir)
    return audits.labelling_backlog(
        data.table("stored_comments"), data.table("stored_results")
    )


LABELLING_BACKLOG_SQL = f"""WITH {STORE_CTES}
SELECT video_id, count(*) AS records, count(n) AS labelled,
       count(*) FILTER (n IS NULL AND comment IS NOT NULL) AS pending,
       min(collected_at) FILTER (n IS NULL AND comment IS NOT NULL) AS oldest_pending_at,
       coalesce(sum(n - 1), 0)::BIGINT AS surplus_results, count(*) FILTER (variants > 1) AS conflicting
FROM records LEFT JOIN (
    SELECT comment_id, count(*) AS n, greatest(count(DISTINCT sentiment), count(DISTINCT emotion),
                                               count(DISTINCT intention), count(DISTINCT theme)) AS variants
    FROM stored_results GROUP BY comment_id) USING (comment_id)
GROUP BY video_id"""
