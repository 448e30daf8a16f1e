"""Queries that fetch thread pages and collect their comments."""

import math

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import audits, collection
from threadmill.operators.pages import THREAD_FIELDS, THREADS
from threadmill.plans import collect, extract, fetch, instalments, prepare
from threadmill.queries import sql_terms
from threadmill.queries.sql_terms import (
    COLLECTION_CTES,
    DETAIL_COLUMNS,
    ID_LIST_CTE,
    PAGE_CTES,
    STORE_CTES,
    TAGGED_THREAD_CTES,
)
from threadmill.sources.dataset import Dataset
from threadmill.sources.folders import scratch_folder
from threadmill.sources.services import RecordedService


def id_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and number the ids in the hand-edited list, keeping duplicates and dropping blank lines."""
    return collection.add_video_positions(
        collection.parse_video_ids(Dataset(spark, data_dir).table("video_id_lines"))
    )


ID_LIST_SCAN_SQL = f"WITH {ID_LIST_CTE} SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS video_pos FROM listed"


def thread_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each listed video's pages up to its last page or first failure, and return the page log."""
    data = Dataset(spark, data_dir)
    service = RecordedService(THREADS, data.table("thread_pages"))
    pages = fetch.fetch_all(
        collection.parse_video_ids(data.table("video_id_lines")),
        service,
        scratch_folder(spark),
    )
    columns = (
        "video_id",
        "page_no",
        "fetch_id",
        "items",
        "first_pos",
        "next_token",
        "reason",
    )
    return fetch.build_page_log(pages, THREADS).select(*columns)


THREAD_SOURCE_SQL = f"""WITH {PAGE_CTES}, {ID_LIST_CTE}
SELECT request_key AS video_id, page_no, fetch_id, len(items)::INT AS items,
       (sum(len(items)) OVER (PARTITION BY request_key ORDER BY page_no) - len(items))::BIGINT AS first_pos,
       next_token, reason
FROM chain WHERE source = 'thread' AND request_key IN (SELECT video_id FROM listed)"""


def fetch_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch pages in rounds, targeting 1000 English comments per listed video, and return the round log."""
    data = Dataset(spark, data_dir)
    service = RecordedService(THREADS, data.table("thread_pages"))
    cursors = fetch.initial_cursors(
        collection.parse_video_ids(data.table("video_id_lines")), THREADS
    )
    run = fetch.fetch_until(
        cursors,
        service,
        fetch.CommentCapGoal(data.english_rule()),
        scratch_folder(spark),
    )
    return fetch.build_round_log(run.progress, THREADS)


FETCH_ROUNDS_SQL = f"""WITH RECURSIVE {COLLECTION_CTES},
yields AS MATERIALIZED (
    SELECT request_key AS video_id, list(english ORDER BY page_no) AS english
    FROM (SELECT *, (SELECT count(*) FROM tagged t WHERE t.fetch_id = c.fetch_id AND lang = 'en') AS english
          FROM chain c WHERE source = 'thread' AND request_key IN (SELECT video_id FROM listed))
    GROUP BY ALL),
steps AS (
    SELECT video_id, english, 0 AS round_no, 0 AS first_page, 0 AS pages, 0 AS kept FROM yields
    UNION ALL
    SELECT video_id, english, round_no + 1, start, taken, least(list_sum(english[:start + taken]), 1000)::INT
    FROM (SELECT *, first_page + pages AS start,
                 least(ceil((1000 - kept) / 100), len(english) - start)::INT AS taken
          FROM steps)
    WHERE taken > 0)
SELECT video_id, round_no, first_page, pages, kept FROM steps WHERE round_no > 0"""


def flatten_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successfully fetched thread pages into one typed row per thread."""
    return extract.extract_threads(
        Dataset(spark, data_dir).texts("thread_pages"), scratch_folder(spark)
    )


FLATTEN_THREADS_SQL = f"""WITH {sql_terms.THREAD_CTES}
SELECT fetch_id, item_no, page_no, video_id, comment_id, {DETAIL_COLUMNS} FROM threads"""


def fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed search and thread requests with the failure reason and whether a retry succeeded."""
    data = Dataset(spark, data_dir)
    return audits.fetch_errors(data.table("search_pages"), data.table("thread_pages"))


FETCH_ERRORS_SQL = f"""WITH {PAGE_CTES}
SELECT source, r.fetch_id, request_key, page_no, r.fetched_at, r.reason, a.reason IS NULL AS recovered
FROM requests r JOIN answers a USING (source, request_key, page_no) WHERE r.reason IS NOT NULL"""


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, superseded and unreachable pages, broken cursors and duplicate ids per topic and video."""
    data = Dataset(spark, data_dir)
    return audits.page_chain_audit(
        data.table("search_pages"), data.table("thread_pages")
    )


PAGE_CHAIN_AUDIT_SQL = f"""WITH {COLLECTION_CTES},
counted AS (
    SELECT source, request_key, count(DISTINCT fetch_id) AS requests, count(*) - requests AS copies,
           count(DISTINCT page_no) AS answers
    FROM recorded GROUP BY source, request_key),
linked AS (
    SELECT source, request_key, count(*) AS length,
           count(*) FILTER (page_no > 0 AND page_token IS DISTINCT FROM offered) AS breaks
    FROM (SELECT *, lag(next_token) OVER (PARTITION BY source, request_key ORDER BY page_no) AS offered
          FROM chain)
    GROUP BY ALL),
repeated AS (
    SELECT 'search' AS source, topic AS request_key, count(video_id) - count(DISTINCT video_id) AS repeats
    FROM hits WHERE in_chain GROUP BY topic
    UNION ALL
    SELECT 'thread', video_id, count(comment_id) - count(DISTINCT comment_id)
    FROM threads WHERE in_chain GROUP BY video_id)
SELECT source, request_key, requests, copies, requests - answers AS superseded,
       coalesce(length, 0) AS chain_pages,
       answers - chain_pages AS stranded, coalesce(breaks, 0) AS cursor_breaks,
       coalesce(repeats, 0) AS repeated_ids
FROM counted LEFT JOIN linked USING (source, request_key) LEFT JOIN repeated USING (source, request_key)"""


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected language and its score for every fetched thread."""
    data = Dataset(spark, data_dir)
    return collection.detect_thread_languages(
        data.texts("thread_pages"), data.detector()
    )


DETECT_LANGUAGE_SQL = (
    f"WITH {TAGGED_THREAD_CTES} SELECT fetch_id, item_no, lang, score FROM tagged"
)


def english_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored comments that are in English."""
    data = Dataset(spark, data_dir)
    comments = data.texts("stored_comments").select(
        "record_no", "comment_id", "video_id", "comment"
    )
    return extract.filter_by_language(comments, data.detector(), scratch_folder(spark))


ENGLISH_FILTER_SQL = f"""WITH {sql_terms.build_language_ctes("stored_comments")}
SELECT record_no, comment_id, video_id, comment FROM tagged WHERE lang = 'en'"""


def examined_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's threads in any language, up to its 1000th English thread."""
    data = Dataset(spark, data_dir)
    pages = collection.pages_read(data.texts("thread_pages"), data.english_rule())
    return collection.explode_examined_threads(pages).withColumnRenamed(
        "kept_before", "english_before"
    )


EXAMINED_PREFIX_SQL = f"""WITH {COLLECTION_CTES}
SELECT video_id, page_no, item_no, pos AS english_before, lang, lang = 'en' AS kept FROM examined"""


def cap_comments_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1000 English comments of every fetched video, listed or not, without accessing the store."""
    data = Dataset(spark, data_dir)
    pages = collection.pages_read(
        data.texts("thread_pages"), data.english_rule(), THREAD_FIELDS
    )
    return collection.explode_kept_threads(pages)


CAP_COMMENTS_PER_VIDEO_SQL = f"""WITH {COLLECTION_CTES}
SELECT video_id, pos, page_no, item_no, comment_id, {DETAIL_COLUMNS} FROM kept"""


def collect_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage two: append each listed video's first 1000 English comments and return the comment store."""
    data = Dataset(spark, data_dir)
    lines = data.table("video_id_lines")
    pages = data.texts("thread_pages")
    stored = data.store("stored_comments")
    run = collect.collect_comments(
        lines, pages, stored, data.english_rule(), scratch_folder(spark)
    )
    return run.store.drop("record_no", "collected_at")


COLLECT_COMMENTS_SQL = f"""WITH {COLLECTION_CTES}
SELECT 'stored' AS origin, record_no AS source_no, 0::BIGINT AS pos, comment_id, video_id, {DETAIL_COLUMNS}
FROM stored_comments
UNION ALL SELECT 'new', line_no, pos, comment_id, video_id, {DETAIL_COLUMNS}
FROM listed JOIN kept USING (video_id)"""


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count examined comments per fetched video and language, to show where the filter rejects the most."""
    data = Dataset(spark, data_dir)
    pages = collection.pages_read(data.texts("thread_pages"), data.english_rule())
    return collection.count_video_languages(pages).drop("place")


LANGUAGE_COUNTS_SQL = f"WITH {COLLECTION_CTES} SELECT video_id, lang, count(*) AS n FROM examined GROUP BY ALL"


def collection_language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the languages of all comments examined in a collection run by descending frequency."""
    data = Dataset(spark, data_dir)
    video_ids = collection.parse_video_ids(data.table("video_id_lines"))
    pages = collection.pages_read(
        data.texts("thread_pages"), data.english_rule(), videos=video_ids
    )
    return collection.language_report(video_ids, pages)


COLLECTION_LANGUAGE_REPORT_SQL = f"""WITH {COLLECTION_CTES}
SELECT lang, n, sum(n) OVER ()::BIGINT AS total, printf('%.2f%%', n / total * 100) AS share,
       row_number() OVER (ORDER BY n DESC, first_seen)::INT AS lang_rank
FROM (SELECT lang, count(*) AS n, min([line_no, page_no, item_no]) AS first_seen
      FROM listed JOIN examined USING (video_id) GROUP BY lang)"""


def collection_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pages read, comments examined and added, and the outcome for each entry in the video id list."""
    data = Dataset(spark, data_dir)
    lines = data.table("video_id_lines")
    pages = data.texts("thread_pages")
    return collect.summarize_run(
        lines, pages, data.english_rule(), scratch_folder(spark)
    ).counts


COLLECTION_RUN_COUNTS_SQL = f"""WITH {COLLECTION_CTES}
SELECT line_no, video_id, coalesce(pages, 0) AS pages, coalesce(examined, 0) AS examined,
       coalesce(added, 0) AS added,
       CASE WHEN added = 1000 THEN 'capped' WHEN last.reason IS NOT NULL THEN 'failed'
            WHEN pages > 0 AND last.next_token IS NULL THEN 'complete' ELSE 'unfinished' END AS outcome,
       last.reason AS reason
FROM listed LEFT JOIN video_totals USING (video_id)"""


def collection_restart_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resume point for each unfinished video, so that successful pages are not refetched."""
    data = Dataset(spark, data_dir)
    lines = data.table("video_id_lines")
    pages = data.texts("thread_pages")
    return collect.plan_restart(
        lines, pages, data.english_rule(), scratch_folder(spark)
    ).rows


COLLECTION_RESTART_PLAN_SQL = f"""WITH {COLLECTION_CTES}
SELECT video_id, (coalesce(pages, 0) - (last.reason IS NOT NULL)::INT)::INT AS next_page_no,
       last_cursor AS page_token,
       1000 - coalesce(added, 0) AS remaining, coalesce(last.reason, 'not_fetched') AS cause
FROM (SELECT DISTINCT video_id FROM listed) LEFT JOIN video_totals USING (video_id)
WHERE pages IS NULL OR (added < 1000 AND (last.reason IS NOT NULL OR last.next_token IS NOT NULL))"""


def collect_comments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a collection run into the comment store by comment id and return the merged store."""
    data = Dataset(spark, data_dir)
    lines = data.table("video_id_lines")
    pages = data.texts("thread_pages")
    stored = data.store("stored_comments")
    return collect.merge_comments(
        lines, pages, stored.read(), data.english_rule(), scratch_folder(spark)
    )


COLLECT_COMMENTS_UPSERT_SQL = f"""WITH {COLLECTION_CTES}, {STORE_CTES},
old AS (SELECT comment_id, video_id, {DETAIL_COLUMNS} FROM records WHERE comment_id IS NOT NULL),
fresh AS (
    SELECT comment_id, video_id, {DETAIL_COLUMNS} FROM kept
    WHERE comment_id IS NOT NULL AND video_id IN (SELECT video_id FROM listed)
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY video_id, page_no, item_no) = 1)
SELECT *, 'kept' AS action FROM old ANTI JOIN fresh USING (comment_id)
UNION ALL SELECT *, 'inserted' FROM fresh ANTI JOIN old USING (comment_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM fresh INTERSECT FROM old)
UNION ALL SELECT *, 'updated' FROM (FROM fresh EXCEPT FROM old) SEMI JOIN old USING (comment_id)"""


def collect_within_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect in as many runs as needed, each with a quota of one request per two listed videos; return the request log."""
    data = Dataset(spark, data_dir)
    lines = data.table("video_id_lines")
    stored = data.store("stored_comments")
    quota = (
        math.ceil(
            collection.parse_video_ids(lines).select("video_id").distinct().count() / 2
        )
        or 1
    )
    service = RecordedService(THREADS, data.table("thread_pages"))
    rule = data.english_rule()
    output = scratch_folder(spark)
    requests = instalments.collect_in_runs(lines, stored, service, rule, quota, output)
    return requests.select(
        "video_id", "page_no", "fetch_id", "added", "reason", "run_no", "store_rows"
    )


# Covers only the request log columns that do not depend on which run fetched a page.
NEEDED_PAGES_SQL = f"""WITH {COLLECTION_CTES}
SELECT video_id, page_no, fetch_id, (SELECT count(*) FROM kept k WHERE k.fetch_id = p.fetch_id) AS added, reason
FROM pages_read p WHERE video_id IN (SELECT video_id FROM listed)"""


def prepare_text_without_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect thread languages and prepare English model input text, using the built-in detector and emoji names."""
    threads = prepare.prepare_texts(
        Dataset(spark, data_dir).table("thread_pages"), scratch_folder(spark)
    )
    return threads.select(
        "video_id", "page_no", "item_no", "comment", "lang", "model_text"
    )
