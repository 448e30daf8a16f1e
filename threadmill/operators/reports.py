"""Aggregate reports on the labelled corpus.

The comment and results stores may contain duplicates from reruns; each report counts a comment only once.
Medians and modes are computed from value counts, so no group is ever held in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.emoji import EmojiNames
from threadmill.functions.text import stars, tokens
from threadmill.functions.times import utc_date
from threadmill.operators.scaling import top_n_per_key, join_lookup, share_of_total
from threadmill.operators.scoring import unpivot_tasks_sql
from threadmill.operators.versions import (
    get_current_results,
    labelled_comments,
    get_records_by_id,
    get_results_by_id,
)
from threadmill.schemas import LABEL_TASKS

_UNPIVOT_LABELS = unpivot_tasks_sql(LABEL_TASKS, "{task} as label")
_STAR_SUMS = ("sum(stars) as stars", "count(stars) as rated")
_MEAN_STARS = "try_divide(sum(stars), sum(rated)) as mean_stars"


def _aggregate(
    df: DataFrame, keys: Sequence[Column | str], *agg_exprs: str
) -> DataFrame:
    return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def _with_stars(labelled: DataFrame) -> DataFrame:
    return labelled.withColumn("stars", stars(F.col("sentiment")))


def _mode_sql(column: str) -> str:
    """Build SQL for the non-null mode of ``column`` from the counts in ``n``. Ties go to the lowest value."""
    return f"min_by({column}, struct(-n, {column})) filter (where {column} is not null) as top_{column}"


def _count_values_with_totals(
    df: DataFrame, key: str, columns: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Count each column's values per key as ``n``, and add a total row per key, flagged ``whole``."""
    grouping_sets = [[key], *([key, column] for column in columns)]
    total_flag = f"grouping_id() = {2 ** len(columns) - 1} as whole"
    return df.groupingSets(grouping_sets, key, *columns).agg(
        *map(F.expr, ("count(*) as n", total_flag, *agg_exprs))
    )


def _total_row_exprs(*columns: str) -> list[str]:
    return [f"max({column}) filter (where whole) as {column}" for column in columns]


def most_common_labels(results: DataFrame, key: str) -> DataFrame:
    """Return the result count ``n`` and the most frequent label of each task per ``key``."""
    counts = _count_values_with_totals(results, key, LABEL_TASKS)
    modes = _aggregate(
        counts, [key], *_total_row_exprs("n"), *map(_mode_sql, LABEL_TASKS)
    )
    return modes.toDF(key, "n", *LABEL_TASKS)


def label_distribution(results: DataFrame, classes: DataFrame) -> DataFrame:
    """Count current results per label, including unused classes and labels unknown to the models."""
    observed = get_current_results(results, *LABEL_TASKS).selectExpr(
        _UNPIVOT_LABELS, "false as known", "1 as n"
    )
    known = classes.filter(F.col("task").isin(*LABEL_TASKS)).selectExpr(
        "task", "label", "true", "0"
    )
    labels = observed.union(known).filter("label is not null")
    counts = _aggregate(labels, ["task", "label"], "any(known) as known", "sum(n) as n")
    return counts.withColumn("share", share_of_total("n", "task"))


def label_cube(comments: DataFrame, results: DataFrame) -> DataFrame:
    """Cube comment and like counts over the four labels. ``rolled_up`` is the grouping id bitmask."""
    labelled = labelled_comments(comments, results, ["like_count"])
    counts = _aggregate(
        labelled, LABEL_TASKS, "count(*) as n", "zeroifnull(sum(like_count)) as likes"
    )
    totals = counts.cube(*LABEL_TASKS).agg(
        F.expr("int(grouping_id()) as rolled_up"),
        F.sum("n").alias("n"),
        F.sum("likes").alias("likes"),
    )
    return totals.select("rolled_up", *LABEL_TASKS, "n", "likes")


def video_profiles(comments: DataFrame, results: DataFrame) -> DataFrame:
    """Return each video's mean and like-weighted ratings and most frequent emotion, intention and theme."""
    tasks = ("emotion", "intention", "theme")
    counts = _count_values_with_totals(
        _with_stars(labelled_comments(comments, results, ["video_id", "like_count"])),
        "video_id",
        tasks,
        "avg(stars) as mean_stars",
        "try_divide(sum(stars * double(like_count)), sum(nvl2(stars, double(like_count), 0))) as liked_stars",
    )
    return _aggregate(
        counts,
        ["video_id"],
        *_total_row_exprs("n", "mean_stars", "liked_stars"),
        *map(_mode_sql, tasks),
    )


def author_profiles(comments: DataFrame, results: DataFrame) -> DataFrame:
    """Return each author channel's activity, distinct video and text counts, mean rating and top intention."""
    columns = ("author_channel_id", "video_id", "comment", "published_at")
    labels = get_results_by_id(results, "sentiment", "intention")
    records = (
        get_records_by_id(comments, *columns)
        .join(labels, "comment_id", "left")
        .unionByName(
            comments.filter("comment_id is null").select(*columns),
            allowMissingColumns=True,
        )
        .filter("author_channel_id is not null")
    )
    counts = _count_values_with_totals(
        _with_stars(records),
        "author_channel_id",
        ["video_id", "comment", "intention"],
        "min(published_at) as first_at",
        "max(published_at) as last_at",
        "count(result_no) as labelled",
        "avg(stars) as mean_stars",
    )
    return _aggregate(
        counts,
        ["author_channel_id"],
        *_total_row_exprs("n"),
        "count(video_id) as videos",
        "count(comment) as distinct_texts",
        *_total_row_exprs("first_at", "last_at", "labelled", "mean_stars"),
        _mode_sql("intention"),
    )


def daily_trend(comments: DataFrame, results: DataFrame) -> DataFrame:
    """Return each theme's daily and trailing seven-day mean rating by UTC publication date."""
    labelled = _with_stars(
        labelled_comments(comments, results, ["published_at"], ["sentiment", "theme"])
    )
    daily_totals = _aggregate(
        labelled.dropna(subset=["stars", "theme", "published_at"]),
        ["theme", utc_date("published_at").alias("published_on")],
        "count(*) as n",
        "sum(stars) as stars",
    )
    window_7d = (
        "(partition by theme order by unix_date(published_on) range 6 preceding)"
    )
    return daily_totals.selectExpr(
        "theme",
        "published_on",
        "n",
        "stars / n as mean_stars",
        f"sum(n) over {window_7d} as n_7d",
        f"sum(stars) over {window_7d} / sum(n) over {window_7d} as mean_stars_7d",
    )


def engagement(comments: DataFrame, results: DataFrame) -> DataFrame:
    """Aggregate likes and replies per label, with the exact median and 90th percentile of likes."""
    unpivoted = (
        labelled_comments(comments, results, ["like_count", "reply_count"])
        .fillna(0, ["like_count", "reply_count"])
        .selectExpr(_UNPIVOT_LABELS, "like_count", "reply_count")
        .filter("label is not null")
    )
    histogram = _aggregate(
        unpivoted,
        ["task", "label", "like_count"],
        "count(*) as n",
        "sum(reply_count) as replies",
        "count_if(reply_count > 0) as replied",
    ).selectExpr(
        "*",
        "sum(n) over (partition by task, label order by like_count) as reached",
        "sum(n) over (partition by task, label) as total",
    )
    return _aggregate(
        histogram,
        ["task", "label"],
        "sum(n) as n",
        "sum(n * like_count) as likes",
        "sum(replies) as replies",
        "sum(replied) / sum(n) as replied_share",
        "min(like_count) filter (where 2 * reached >= total) as median_likes",
        "min(like_count) filter (where 10 * reached >= 9 * total) as p90_likes",
    )


def most_liked_per_theme(
    comments: DataFrame, results: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most liked comments per theme, breaking ties by lowest ``comment_id``."""
    labelled = labelled_comments(
        comments, results, ["video_id", "comment", "like_count"], ["sentiment", "theme"]
    )
    candidates = labelled.dropna(subset=["theme", "comment"]).fillna(0, ["like_count"])
    ranked = top_n_per_key(
        candidates, ["theme"], [F.desc("like_count"), "comment_id"], top_n, "like_rank"
    )
    return ranked.select(
        "theme",
        "like_rank",
        "comment_id",
        "video_id",
        "comment",
        "like_count",
        "sentiment",
    )


def emoji_usage(
    comments: DataFrame, results: DataFrame, emoji: EmojiNames
) -> DataFrame:
    """Return each emoji's usage count, comment count, mean rating and top emotion in labelled comments."""
    with_emoji = comments.withColumn("found", emoji.find(F.col("comment")))
    per_comment = (
        _with_stars(
            labelled_comments(with_emoji, results, ["found"], ["sentiment", "emotion"])
        )
        .selectExpr(
            "stars", "emotion", "found", "explode(array_distinct(found)) as emoji"
        )
        .selectExpr(
            "emoji",
            "emotion",
            "stars",
            "size(found) - size(array_remove(found, emoji)) as uses",
        )
    )
    per_emotion = _aggregate(
        per_comment,
        ["emoji", "emotion"],
        "count(*) as n",
        "sum(uses) as uses",
        *_STAR_SUMS,
    )
    keys = ["emoji", emoji.name(F.col("emoji")).alias("name")]
    return _aggregate(
        per_emotion,
        keys,
        "sum(uses) as uses",
        "sum(n) as n",
        _MEAN_STARS,
        _mode_sql("emotion"),
    )


def theme_keywords(results: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` tokens per theme, ranked by observed minus expected document frequency."""
    texts = get_current_results(results, "comment", "theme").dropna(
        subset=["comment", "theme"]
    )
    theme_sizes = _aggregate(texts, ["theme"], "count(*) as size").selectExpr(
        "*", "sum(size) over () as total"
    )
    occurrences = texts.select(
        "theme", F.explode(F.array_distinct(tokens("comment"))).alias("token")
    )
    token_counts = _aggregate(
        occurrences, ["theme", "token"], "count(*) as n_theme"
    ).selectExpr("*", "sum(n_theme) over (partition by token) as n_all")
    # Use decimals: products of corpus-sized counts can overflow 64 bits, and the ranking must be exact.
    surplus_sql = "n_theme::decimal(18) * total::decimal(18) - n_all::decimal(18) * size::decimal(18)"
    scored = join_lookup(token_counts, theme_sizes, ["theme"]).withColumn(
        "surplus", F.expr(surplus_sql)
    )
    return top_n_per_key(
        scored, ["theme"], [F.desc("surplus"), "token"], top_n, "token_rank"
    ).selectExpr(
        "theme",
        "token",
        "n_theme",
        "n_all",
        "double(surplus) / total as excess",
        "token_rank",
    )


def category_theme_mix(
    topics: DataFrame, videos: DataFrame, comments: DataFrame, results: DataFrame
) -> DataFrame:
    """Return the theme distribution and mean ratings of comments on each search category's ``videos``."""
    topic_categories = topics.select("topic", "category").distinct()
    category_videos = (
        videos.join(topic_categories, "topic").select("category", "video_id").distinct()
    )
    labelled = _with_stars(
        labelled_comments(comments, results, ["video_id"], ["sentiment", "theme"])
    )
    per_video = _aggregate(
        labelled.filter("theme is not null"),
        ["video_id", "theme"],
        "count(*) as n",
        *_STAR_SUMS,
    )
    per_category = _aggregate(
        per_video.join(category_videos, "video_id"),
        ["category", "theme"],
        "sum(n) as n",
        "count(*) as videos",
        _MEAN_STARS,
    )
    return per_category.select(
        "category",
        "theme",
        "n",
        "videos",
        share_of_total("n", "category").alias("share"),
        "mean_stars",
    )
