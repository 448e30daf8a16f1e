"""DuckDB common table expressions (CTEs) and SQL fragments shared by the queries.

They favour readability over performance and deliberately use different approaches from the Spark code.
"""

from threadmill.schemas import COMMENT_DETAILS, LABEL_TASKS

LABEL_COLUMNS = ", ".join(LABEL_TASKS)
DETAIL_COLUMNS = ", ".join(COMMENT_DETAILS)
LABEL_PIVOT_EXPRS = ", ".join(
    f"any_value(label) FILTER (task = '{task}') AS {task}" for task in LABEL_TASKS
)


def build_tokens_expr(text_expr: str) -> str:
    """Build a SQL expression that splits text into lowercase tokens."""
    return rf"regexp_extract_all(lower({text_expr}), '\p{{L}}+')"


def build_timestamp_expr(text_expr: str) -> str:
    """Build a SQL expression that parses an RFC 3339 timestamp."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    return f"TRY_CAST(regexp_extract(upper({text_expr}), '^{pattern}$') AS TIMESTAMPTZ)"


def build_mode_expr(column: str) -> str:
    """Build a SQL aggregate for a column's most frequent non-null value, breaking ties by smallest value."""
    return f"list_sort([(-e.value::BIGINT, e.key) FOR e IN map_entries(histogram({column}))])[1][2]"


PAGE_CTES = """
recorded AS (
    SELECT 'search' AS source, topic AS request_key, * EXCLUDE (topic) FROM search_pages
    UNION ALL SELECT 'thread', video_id, * EXCLUDE (video_id) FROM thread_pages),
documents_of_requests AS (
    SELECT DISTINCT *, CASE WHEN error IS NULL AND json_valid(body)
                            THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM recorded),
requests AS (
    SELECT source, request_key, page_no, fetch_id, fetched_at, page_token,
           coalesce(json_extract(doc, '$.items[*]'), []) AS items,
           nullif(doc ->> 'nextPageToken', '') AS next_token,
           CASE WHEN doc IS NULL THEN coalesce(error.details[1].reason, error.message, 'bad_body')
               END AS reason
    FROM documents_of_requests),
answers AS (
    FROM requests
    QUALIFY row_number() OVER (PARTITION BY source, request_key, page_no
                               ORDER BY fetched_at DESC, fetch_id DESC) = 1),
chain AS (
    FROM answers WHERE page_no >= 0
    WINDOW earlier AS (PARTITION BY source, request_key ORDER BY page_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = page_no
        AND coalesce(bool_and(next_token IS NOT NULL) OVER earlier, true)),
items AS (
    SELECT r.source, r.request_key, r.page_no, r.fetch_id, r.fetched_at, c.fetch_id IS NOT NULL AS in_chain,
           (generate_subscripts(r.items, 1) - 1)::INT AS item_no, unnest(r.items) AS item
    FROM requests r LEFT JOIN chain c ON c.source = r.source AND c.fetch_id = r.fetch_id)"""

SEARCH_HIT_CTES = f"""{PAGE_CTES},
hits AS (
    SELECT request_key AS topic, page_no, fetch_id, fetched_at, in_chain, item_no,
           item ->> '$.id.videoId' AS video_id
    FROM items WHERE source = 'search' AND video_id IS NOT NULL),
first_hits AS (
    SELECT topic, video_id, page_no, item_no FROM hits WHERE in_chain
    QUALIFY row_number() OVER (PARTITION BY topic, video_id ORDER BY page_no, item_no) = 1),
topic_videos AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY page_no, item_no)::INT AS id_rank
    FROM first_hits WHERE topic IN (SELECT topic FROM search_topics) QUALIFY id_rank <= 100)"""

_TOP_COMMENT_JSON_PATH = "$.snippet.topLevelComment.snippet"
_THREADS_CTE = f"""
threads AS (
    SELECT request_key AS video_id, page_no, fetch_id, fetched_at, in_chain, item_no,
           item ->> 'id' AS comment_id,
           item ->> '{_TOP_COMMENT_JSON_PATH}.textDisplay' AS comment,
           item ->> '{_TOP_COMMENT_JSON_PATH}.authorDisplayName' AS author,
           item ->> '{_TOP_COMMENT_JSON_PATH}.authorChannelId.value' AS author_channel_id,
           {build_timestamp_expr(f"(item ->> '{_TOP_COMMENT_JSON_PATH}.publishedAt')")} AS published_at,
           coalesce((item ->> '{_TOP_COMMENT_JSON_PATH}.likeCount')::BIGINT, 0) AS like_count,
           coalesce((item ->> '$.snippet.totalReplyCount')::BIGINT, 0) AS reply_count
    FROM items WHERE source = 'thread' AND comment IS NOT NULL)"""

THREAD_CTES = f"{PAGE_CTES}, {_THREADS_CTE}"


def build_language_ctes(table: str) -> str:
    """Build the ``tagged`` CTE, which adds the detected ``lang`` and ``score`` of each ``comment`` in ``table``."""
    return f"""
language_hits AS (
    SELECT comment, label_pos, weight
    FROM (SELECT comment, unnest({build_tokens_expr("comment")}) AS token FROM (SELECT DISTINCT comment FROM {table}))
    JOIN model_weights USING (token) JOIN model_classes USING (task, label_pos) WHERE task = 'language'),
languages AS (
    SELECT comment, c.label, (c.bias + sum(if(h.label_pos = c.label_pos, weight, 0)))::BIGINT AS score
    FROM language_hits h JOIN model_classes c ON c.task = 'language'
    GROUP BY comment, c.label_pos, c.label, c.bias
    QUALIFY row_number() OVER (PARTITION BY comment ORDER BY score DESC, c.label_pos) = 1),
tagged AS (SELECT t.*, coalesce(label, 'unknown') AS lang, score
           FROM {table} t LEFT JOIN languages USING (comment))"""


TAGGED_THREAD_CTES = f"{THREAD_CTES}, {build_language_ctes('threads')}"

ID_LIST_CTE = r"""
listed AS (
    SELECT line_no,
           regexp_replace(line, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS video_id
    FROM video_id_lines WHERE video_id <> '')"""

COLLECTION_CTES = f"""{SEARCH_HIT_CTES}, {_THREADS_CTE}, {build_language_ctes("threads")}, {ID_LIST_CTE},
examined AS (
    SELECT *, (count(*) FILTER (lang = 'en') OVER (PARTITION BY video_id ORDER BY page_no, item_no)
               - (lang = 'en')::INT) AS pos
    FROM tagged WHERE in_chain QUALIFY pos < 1000),
kept AS (FROM examined WHERE lang = 'en'),
pages_read AS (
    SELECT request_key AS video_id, * FROM chain c WHERE source = 'thread' AND NOT EXISTS (
        FROM kept k WHERE k.video_id = c.request_key AND k.pos = 999 AND k.page_no < c.page_no)),
video_totals AS (
    SELECT video_id, pages, last, last_cursor, coalesce(examined, 0) AS examined, coalesce(added, 0) AS added
    FROM (SELECT video_id, count(*) AS pages, arg_max(struct_pack(reason, next_token), page_no) AS last,
                 arg_max(next_token, page_no) AS last_cursor
          FROM pages_read GROUP BY ALL)
    LEFT JOIN (SELECT video_id, count(*) AS examined, count(*) FILTER (lang = 'en') AS added
               FROM examined GROUP BY ALL) USING (video_id))"""


def build_normalized_text_ctes(table: str) -> str:
    """Build the ``named`` CTE, with one row per distinct ``comment`` in ``table``.

    Each row holds the matched emoji (``found``), the normalized ``text`` and its ``tokens``.
    """
    return rf"""
pieces AS (
    SELECT comment, generate_subscripts(parts, 1) AS place, unnest(parts) AS piece
    FROM (SELECT comment, [''] || regexp_extract_all(comment, (
              SELECT '(?s)' || concat_ws('|', string_agg(regexp_escape(emoji), '|'
                                                         ORDER BY length(emoji) DESC), '.')
              FROM emoji_names WHERE contains(comment, emoji))) AS parts
          FROM (SELECT DISTINCT comment FROM {table} WHERE comment IS NOT NULL))),
named AS (
    SELECT comment, coalesce(list(emoji) FILTER (emoji IS NOT NULL), []) AS found,
           string_agg(coalesce(':' || name || ':', piece), '' ORDER BY place) AS text,
           {build_tokens_expr("text")} AS tokens
    FROM pieces LEFT JOIN emoji_names ON emoji = piece GROUP BY comment)"""


def build_scores_cte(
    cte_name: str, tokens_expr: str = "tokens", budgets: bool = True
) -> str:
    """Build a CTE with the score and rank (``place``) of every label task's classes for each text in ``named``."""
    token_limit_expr = (
        f"if(task = 'theme', 128 - len({build_tokens_expr('label')}), 512)"
        if budgets
        else "token_no"
    )
    return f"""
{cte_name}_sums AS (
    SELECT comment, task, label_pos, sum(weight - if(task = 'theme', other_weight, 0)) AS total
    FROM (SELECT comment, generate_subscripts({tokens_expr}, 1) AS token_no, unnest({tokens_expr}) AS token FROM named)
    JOIN model_weights USING (token) JOIN model_classes USING (task, label_pos)
    WHERE token_no <= {token_limit_expr} GROUP BY ALL),
{cte_name} AS (
    SELECT comment, text, task, label_pos, label, (bias + coalesce(total, 0))::BIGINT AS score,
           row_number() OVER (PARTITION BY comment, task ORDER BY score DESC, label_pos)::INT AS place
    FROM named JOIN model_classes ON task <> 'language'
    LEFT JOIN {cte_name}_sums USING (comment, task, label_pos))"""


def build_model_label_ctes(table: str) -> str:
    """Build the ``named``, ``scores`` and ``model_labels`` CTEs to predict four labels per comment in ``table``."""
    return f"""{build_normalized_text_ctes(table)}, {build_scores_cte("scores")},
model_labels AS (
    SELECT comment, text, {LABEL_PIVOT_EXPRS} FROM scores WHERE place = 1 GROUP BY ALL)"""


STAR_RATING_EXPR = """CASE sentiment WHEN '1 star' THEN 1 WHEN '2 stars' THEN 2 WHEN '3 stars' THEN 3
                        WHEN '4 stars' THEN 4 WHEN '5 stars' THEN 5 END"""

STORE_CTES = f"""
records AS (
    FROM stored_comments
    QUALIFY comment_id IS NULL OR record_no = max(record_no) OVER (PARTITION BY comment_id)),
results AS (
    FROM stored_results
    QUALIFY comment_id IS NULL OR result_no = max(result_no) OVER (PARTITION BY comment_id)),
labelled AS (
    SELECT records.*, {LABEL_COLUMNS}, coalesce(like_count, 0) AS likes, coalesce(reply_count, 0) AS replies,
           {STAR_RATING_EXPR} AS stars
    FROM records JOIN results USING (comment_id))"""

VALID_LABELS_PREDICATE = " AND ".join(
    f"{task} IN (SELECT label FROM model_classes WHERE task = '{task}')"
    for task in LABEL_TASKS
)

JSON_FILE_CTES = """
files AS (
    SELECT *, CASE WHEN json_valid(content)
                   THEN CASE WHEN json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]') END
                       END AS entries
    FROM json_files),
file_entries AS (
    SELECT *, entry ->> 'comment' AS comment, entry ->> 'sentiment' AS sentiment,
           entry ->> 'emotion' AS emotion,
           entry ->> 'intention' AS intention, entry ->> 'theme' AS theme
    FROM (SELECT file_id, kind, generate_subscripts(entries, 1) - 1 AS pos, unnest(entries) AS entry
          FROM files))"""

MODEL_OUTPUT_CTES = """
outputs AS (
    SELECT *, row_number() OVER (PARTITION BY comment_id
                                 ORDER BY scored_at DESC, output_id DESC) = 1 AS newest
    FROM (SELECT DISTINCT * FROM model_outputs)),
arrays AS (
    SELECT output_id, comment_id, newest, unnest(['sentiment', 'emotion', 'intention', 'theme']) AS task,
           unnest([sentiment_logits::DOUBLE[], emotion_logits::DOUBLE[], intention_logits::DOUBLE[],
                   [if(len(p) = 2, p[1]::DOUBLE - p[2]::DOUBLE, NULL) FOR p IN theme_logits]]) AS logits
    FROM outputs),
decoded AS (
    SELECT arrays.*, list_position(logits, list_max(logits)) AS best,
           labels[best] AS label, positions[best] AS label_pos,
           [exp(x - list_max(logits)) FOR x IN logits] AS powers
    FROM arrays JOIN (SELECT task, list(label ORDER BY label_pos) AS labels,
                             list(label_pos ORDER BY label_pos) AS positions
                      FROM model_classes GROUP BY task) USING (task)
    WHERE len(logits) = len(labels) AND len([x FOR x IN logits IF isfinite(x)]) = len(labels))"""
