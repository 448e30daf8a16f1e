"""Reports on the labelled corpus."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import reports
from threadmill.operators.discovery import topic_videos
from threadmill.queries.sql_terms import (
    SEARCH_HIT_CTES,
    LABEL_COLUMNS,
    STORE_CTES,
    build_mode_expr,
    build_normalized_text_ctes,
    build_tokens_expr,
)
from threadmill.sources.dataset import Dataset


def _load_stores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    data = Dataset(spark, data_dir)
    return data.table("stored_comments"), data.table("stored_results")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the results, including unused classes and unknown labels."""
    data = Dataset(spark, data_dir)
    return reports.label_distribution(
        data.table("stored_results"), data.table("model_classes")
    )


LABEL_DISTRIBUTION_SQL = f"""WITH {STORE_CTES}
SELECT task, label, listed IS NOT NULL AS known, coalesce(used, 0) AS n,
       n / nullif(sum(n) OVER (PARTITION BY task), 0) AS share
FROM (SELECT task, label, count(*) AS used
      FROM (UNPIVOT results ON {LABEL_COLUMNS} INTO NAME task VALUE label) GROUP BY ALL)
FULL JOIN (SELECT DISTINCT task, label, true AS listed
           FROM model_classes WHERE task <> 'language') USING (task, label)"""


def label_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment and like counts for every combination of the four labels, including all subtotals."""
    return reports.label_cube(*_load_stores(spark, data_dir))


LABEL_CUBE_SQL = f"""WITH {STORE_CTES}
SELECT grouping({LABEL_COLUMNS})::INT AS rolled_up, {LABEL_COLUMNS}, count(*) AS n, sum(likes)::BIGINT AS likes
FROM labelled GROUP BY CUBE ({LABEL_COLUMNS}) HAVING n > 0"""


def video_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's mean rating, like-weighted rating and most frequent labels."""
    return reports.video_profiles(*_load_stores(spark, data_dir))


VIDEO_LABEL_PROFILE_SQL = f"""WITH {STORE_CTES}
SELECT video_id, count(*) AS n, avg(stars) AS mean_stars,
       sum(stars * likes) / nullif(sum(likes) FILTER (stars IS NOT NULL), 0) AS liked_stars,
       {build_mode_expr("emotion")} AS top_emotion, {build_mode_expr("intention")} AS top_intention,
       {build_mode_expr("theme")} AS top_theme
FROM labelled GROUP BY video_id"""


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each theme's daily mean rating and seven-day rolling average."""
    return reports.daily_trend(*_load_stores(spark, data_dir))


DAILY_SENTIMENT_TREND_SQL = f"""WITH {STORE_CTES},
rated AS (
    SELECT theme, make_timestamp(epoch_us(published_at))::DATE AS day, stars
    FROM labelled WHERE stars IS NOT NULL)
SELECT d.theme, d.day AS published_on, count(*) FILTER (r.day = d.day) AS n,
       avg(stars) FILTER (r.day = d.day) AS mean_stars, count(*) AS n_7d, avg(stars) AS mean_stars_7d
FROM (SELECT DISTINCT theme, day FROM rated) d
JOIN rated r ON r.theme = d.theme AND r.day BETWEEN d.day - 6 AND d.day
GROUP BY d.theme, d.day"""


def engagement_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute like and reply statistics for each label."""
    return reports.engagement(*_load_stores(spark, data_dir))


ENGAGEMENT_BY_LABEL_SQL = f"""WITH {STORE_CTES}
SELECT task, label, count(*) AS n, sum(l.likes)::BIGINT AS likes, sum(l.replies)::BIGINT AS replies,
       avg((l.replies > 0)::INT) AS replied_share, list_sort(list(l.likes))[(n + 1) // 2] AS median_likes,
       list_sort(list(l.likes))[(9 * n + 9) // 10] AS p90_likes
FROM (UNPIVOT labelled ON {LABEL_COLUMNS} INTO NAME task VALUE label) l GROUP BY task, label"""


def top_comments_per_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most liked comments for each theme."""
    return reports.most_liked_per_theme(*_load_stores(spark, data_dir))


TOP_COMMENTS_PER_THEME_SQL = f"""WITH {STORE_CTES}
SELECT theme, row_number() OVER (PARTITION BY theme ORDER BY likes DESC, comment_id)::INT AS like_rank,
       comment_id, video_id, comment, likes AS like_count, sentiment
FROM labelled WHERE theme IS NOT NULL AND comment IS NOT NULL QUALIFY like_rank <= 10"""


def author_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's activity, distinct text count, mean rating and most frequent intent."""
    return reports.author_profiles(*_load_stores(spark, data_dir))


AUTHOR_LABEL_PROFILE_SQL = f"""WITH {STORE_CTES}
SELECT author_channel_id, count(*) AS n, count(DISTINCT video_id) AS videos,
       count(DISTINCT comment) AS distinct_texts,
       min(published_at) AS first_at, max(published_at) AS last_at, count(l.record_no) AS labelled,
       avg(stars) AS mean_stars, {build_mode_expr("intention")} AS top_intention
FROM records r LEFT JOIN (SELECT record_no, stars, intention FROM labelled) l ON l.record_no = r.record_no
WHERE author_channel_id IS NOT NULL GROUP BY author_channel_id"""


def emoji_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the usage count, mean rating and most frequent emotion for each emoji."""
    return reports.emoji_usage(
        *_load_stores(spark, data_dir), Dataset(spark, data_dir).emoji()
    )


EMOJI_SENTIMENT_SQL = f"""WITH {STORE_CTES}, {build_normalized_text_ctes("labelled")}
SELECT emoji, name, sum(len([e FOR e IN found IF e = emoji]))::BIGINT AS uses, count(*) AS n,
       avg(stars) AS mean_stars, {build_mode_expr("emotion")} AS top_emotion
FROM labelled JOIN named USING (comment) JOIN emoji_names ON list_contains(found, emoji)
GROUP BY emoji, name"""


def theme_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most overrepresented tokens for each theme."""
    return reports.theme_keywords(Dataset(spark, data_dir).table("stored_results"))


THEME_KEYWORDS_SQL = f"""WITH {STORE_CTES},
texts AS (
    SELECT theme, comment, count(*) OVER () AS total, count(*) OVER (PARTITION BY theme) AS size
    FROM results WHERE comment IS NOT NULL AND theme IS NOT NULL),
counts AS (
    SELECT theme, token, total, size, count(*) AS n_theme,
           sum(n_theme) OVER (PARTITION BY token)::BIGINT AS n_all
    FROM (SELECT *, unnest(list_distinct({build_tokens_expr("comment")})) AS token FROM texts)
    GROUP BY theme, token, total, size)
SELECT theme, token, n_theme, n_all, (n_theme * total - n_all * size) / total AS excess,
       row_number() OVER (PARTITION BY theme
                          ORDER BY n_theme * total - n_all * size DESC, token)::INT AS token_rank
FROM counts QUALIFY token_rank <= 10"""


def category_theme_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of comment themes for each search category."""
    data = Dataset(spark, data_dir)
    topics = data.table("search_topics")
    videos = topic_videos(topics, data.texts("search_pages"))
    return reports.category_theme_mix(topics, videos, *_load_stores(spark, data_dir))


CATEGORY_THEME_MIX_SQL = f"""WITH {SEARCH_HIT_CTES}, {STORE_CTES}
SELECT category, theme, count(*) AS n, count(DISTINCT video_id) AS videos,
       n / sum(n) OVER (PARTITION BY category) AS share, avg(stars) AS mean_stars
FROM (SELECT DISTINCT category, video_id FROM search_topics JOIN topic_videos USING (topic))
JOIN labelled USING (video_id) WHERE theme IS NOT NULL GROUP BY category, theme"""
