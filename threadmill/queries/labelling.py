"""Text preprocessing and labelling queries that use the pretrained models."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.models.batch import add_batched_logits, to_batch_models
from threadmill.models.labeller import Labeller, model_inputs
from threadmill.operators import scoring
from threadmill.operators.collection import explode_kept_threads, pages_read
from threadmill.plans import label, relabel
from threadmill.plans.stages import TopicsToLabelsPipeline
from threadmill.queries.sql_terms import (
    COLLECTION_CTES,
    JSON_FILE_CTES,
    LABEL_COLUMNS,
    STAR_RATING_EXPR,
    STORE_CTES,
    build_model_label_ctes,
    build_normalized_text_ctes,
    build_scores_cte,
    build_tokens_expr,
)
from threadmill.schemas import CLASSIFIER_TASKS, LABEL_TASKS
from threadmill.session import run_concurrently
from threadmill.sources.dataset import Dataset
from threadmill.sources.folders import scratch_folder

_NORMALIZED_STORE_CTES = build_normalized_text_ctes("stored_comments")
_SCORED_STORE_CTES = build_model_label_ctes("stored_comments")


def _load_comment_texts(data: Dataset) -> DataFrame:
    return data.texts("stored_comments").select("record_no", "comment")


def normalize_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace emoji with their names in each stored comment."""
    data = Dataset(spark, data_dir)
    return scoring.replace_emoji(_load_comment_texts(data), data.emoji())


NORMALIZE_EMOJI_SQL = f"""WITH {_NORMALIZED_STORE_CTES}
SELECT record_no, text AS comment, coalesce(len(found), 0)::INT AS replaced
FROM stored_comments LEFT JOIN named USING (comment)"""


def prepare_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each stored comment and apply the models' token limits."""
    data = Dataset(spark, data_dir)
    return scoring.truncate_inputs(_load_comment_texts(data), data.emoji()).drop(
        "comment"
    )


PREPARE_MODEL_INPUTS_SQL = f"""WITH {_NORMALIZED_STORE_CTES}
SELECT record_no, len(tokens)::INT AS n_tokens, tokens[:512] AS tokens, n_tokens > 512 AS truncated,
       least(n_tokens, 127) AS pair_tokens
FROM stored_comments JOIN named USING (comment)"""


def batch_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three classifiers as pluggable batch models and return their raw logits."""
    data = Dataset(spark, data_dir)
    pretrained_labeller = data.labeller(CLASSIFIER_TASKS)
    normalized_df = model_inputs(
        _load_comment_texts(data), pretrained_labeller.emoji
    ).drop("tokens")
    return add_batched_logits(normalized_df, pretrained_labeller.models).drop("comment")


BATCH_INFERENCE_SQL = f"""WITH {_SCORED_STORE_CTES}
SELECT record_no,
       list(score / 100 ORDER BY label_pos) FILTER (task = 'sentiment') AS sentiment_logits,
       list(score / 100 ORDER BY label_pos) FILTER (task = 'emotion') AS emotion_logits,
       list(score / 100 ORDER BY label_pos) FILTER (task = 'intention') AS intention_logits
FROM stored_comments JOIN scores USING (comment) GROUP BY record_no"""


def _classify_comments(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return scoring.classify(
        _load_comment_texts(data), data.labeller([task]), task
    ).drop("comment")


def _build_classification_sql(task: str) -> str:
    return f"""WITH {_SCORED_STORE_CTES}
SELECT record_no, best.label AS {task}, 1 / sum(exp((other.score - best.score) / 100)) AS probability
FROM stored_comments JOIN scores best USING (comment) JOIN scores other USING (comment, task)
WHERE task = '{task}' AND best.place = 1 GROUP BY ALL"""


def sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted rating (one to five stars) and its probability for each stored comment."""
    return _classify_comments(spark, data_dir, "sentiment")


SENTIMENT_SQL = _build_classification_sql("sentiment")


def emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted emotion and its probability for each stored comment."""
    return _classify_comments(spark, data_dir, "emotion")


EMOTION_SQL = _build_classification_sql("emotion")


def intention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted dialogue intent and its probability for each stored comment."""
    return _classify_comments(spark, data_dir, "intention")


INTENTION_SQL = _build_classification_sql("intention")


def theme_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank all candidate themes for each stored comment."""
    data = Dataset(spark, data_dir)
    labeller = data.labeller(["theme"])
    return scoring.rank_themes(
        _load_comment_texts(data), labeller, labeller.models["theme"].classes.positions
    ).drop("comment")


THEME_PAIR_SCORES_SQL = f"""WITH {_SCORED_STORE_CTES}
SELECT record_no, label_pos, label AS theme, 1 / (1 + exp(-score / 100)) AS score, place AS theme_rank
FROM stored_comments JOIN scores USING (comment) WHERE task = 'theme'"""


def zero_shot_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate theme with the highest entailment probability for each stored comment."""
    data = Dataset(spark, data_dir)
    return scoring.predict_theme(
        _load_comment_texts(data), data.labeller(["theme"])
    ).drop("comment")


ZERO_SHOT_THEME_SQL = f"SELECT record_no, theme, score FROM ({THEME_PAIR_SCORES_SQL}) WHERE theme_rank = 1"


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens dropped and the labels changed by truncation for each task."""
    data = Dataset(spark, data_dir)
    return scoring.truncation_report(_load_comment_texts(data), data.labeller())


TRUNCATION_REPORT_SQL = f"""WITH {_SCORED_STORE_CTES}, {build_scores_cte("uncut", budgets=False)},
compared AS (
    SELECT task, len(tokens) AS length, scores.label <> uncut.label AS changed
    FROM stored_comments JOIN named USING (comment) JOIN scores USING (comment)
    JOIN uncut USING (comment, task)
    WHERE scores.place = 1 AND uncut.place = 1)
SELECT task, budget, count(length) AS texts, count(*) FILTER (length > budget) AS truncated,
       sum(greatest(length - budget, 0))::BIGINT AS tokens_dropped,
       count(*) FILTER (changed) AS labels_changed
FROM (VALUES ('sentiment', 512), ('emotion', 512), ('intention', 512), ('theme', 127)) budgets(task, budget)
LEFT JOIN compared USING (task) GROUP BY task, budget"""


def emoji_label_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted labels before and after emoji normalization."""
    data = Dataset(spark, data_dir)
    return scoring.emoji_label_effect(data.table("stored_comments"), data.labeller())


EMOJI_LABEL_EFFECT_SQL = f"""WITH {STORE_CTES}, {_SCORED_STORE_CTES}, {build_scores_cte("raw", build_tokens_expr("comment"))}
SELECT task, raw.label AS raw_label, scores.label AS named_label, count(*) AS n
FROM records JOIN named USING (comment) JOIN scores USING (comment) JOIN raw USING (comment, task)
WHERE len(found) > 0 AND scores.place = 1 AND raw.place = 1 GROUP BY ALL"""


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored labels with the current models' predictions."""
    data = Dataset(spark, data_dir)
    return scoring.label_drift(
        data.table("stored_comments"), data.table("stored_results"), data.labeller()
    )


LABEL_DRIFT_SQL = f"""WITH {STORE_CTES}, {build_model_label_ctes("labelled")}
SELECT task, stored_label, label AS model_label, count(*) AS n,
       n / sum(n) OVER (PARTITION BY task, stored_label) AS share
FROM (UNPIVOT labelled ON {LABEL_COLUMNS} INTO NAME task VALUE stored_label) JOIN scores USING (comment, task)
WHERE place = 1 GROUP BY task, stored_label, label"""


def sentiment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall sentiment distribution across each video's first 1000 English comments."""
    data = Dataset(spark, data_dir)
    rule, labeller = run_concurrently(
        spark, data.english_rule, lambda: data.labeller(["sentiment"])
    )
    comments = explode_kept_threads(
        pages_read(data.texts("thread_pages"), rule, ["comment"])
    )
    return scoring.label_distribution(labeller.label(comments), "sentiment")


SENTIMENT_MIX_SQL = f"""WITH {COLLECTION_CTES}, {build_model_label_ctes("kept")}
SELECT sentiment, count(*) AS n, count(DISTINCT video_id) AS videos, n / sum(n) OVER () AS share
FROM kept JOIN model_labels USING (comment) GROUP BY sentiment"""


def label_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage three: append four labels for each stored comment and return the updated results store."""
    data = Dataset(spark, data_dir)
    comments = data.store("stored_comments").read()
    results = data.store("stored_results")
    return label.label_comments(
        comments, results, data.labeller(), scratch_folder(spark)
    ).store.drop("result_no")


LABEL_COMMENTS_SQL = f"""WITH {_SCORED_STORE_CTES}
SELECT 'stored' AS origin, result_no AS source_no, comment_id, comment, {LABEL_COLUMNS} FROM stored_results
UNION ALL SELECT 'new', record_no, comment_id, text, {LABEL_COLUMNS}
FROM stored_comments JOIN model_labels USING (comment)"""


def label_comments_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label only comments without an existing result, then return one result per comment."""
    data = Dataset(spark, data_dir)
    comments = data.store("stored_comments").read()
    results = data.store("stored_results")
    return label.label_missing(
        comments, results, data.labeller(), scratch_folder(spark)
    ).store


LABEL_COMMENTS_RESUME_SQL = f"""WITH {STORE_CTES}, {_SCORED_STORE_CTES}
SELECT comment_id, 'stored' AS origin, comment, {LABEL_COLUMNS} FROM results WHERE comment_id IS NOT NULL
UNION ALL SELECT comment_id, 'new', text, {LABEL_COLUMNS}
FROM records JOIN model_labels USING (comment) ANTI JOIN results USING (comment_id)
WHERE comment_id IS NOT NULL"""


def labelling_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label comments with up to 20 checkpoints and return the progress and mean rating for each checkpoint."""
    data = Dataset(spark, data_dir)
    comments = data.store("stored_comments").read()
    results = data.store("stored_results")
    return label.label_with_progress(
        comments, results, data.labeller(), scratch_folder(spark)
    )


LABELLING_PROGRESS_SQL = f"""WITH {_SCORED_STORE_CTES},
placed AS (
    SELECT record_no, {STAR_RATING_EXPR} AS stars, count(*) OVER () AS total,
           (row_number() OVER (ORDER BY record_no) - 1) // (8 * ((total + 159) // 160)) + 1 AS save_no
    FROM stored_comments JOIN named USING (comment) LEFT JOIN model_labels USING (comment))
SELECT save_no::INT AS save_no, max(record_no) AS last_record_no,
       sum(count(*)) OVER (ORDER BY save_no)::BIGINT AS labelled, total - labelled AS remaining,
       (SELECT count(*) FROM stored_results) + labelled AS results_saved, avg(stars) AS mean_stars
FROM placed GROUP BY save_no, total"""


def relabel_stale_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel changed comments and repair invalid labels with batch models, then return the latest results."""
    data = Dataset(spark, data_dir)
    pretrained_labeller = data.labeller()
    comments = data.table("stored_comments")
    results = data.table("stored_results")
    batch_labeller = Labeller(
        pretrained_labeller.emoji, to_batch_models(pretrained_labeller.models)
    )
    return relabel.relabel_stale(
        comments, results, batch_labeller, scratch_folder(spark)
    ).results


_VALID_LABEL_TEMPLATE = "coalesce({task} IN (SELECT label FROM model_classes WHERE task = '{task}'), false) AS valid_{task}"
_REPAIRED_LABEL_TEMPLATE = "if(action = 'relabelled' OR (action = 'repaired' AND NOT valid_{task}), m.{task}, r.{task}) AS {task}"
RELABEL_STALE_RESULTS_SQL = f"""WITH {STORE_CTES}, {build_model_label_ctes("labelled")},
judged AS (SELECT *, {", ".join(_VALID_LABEL_TEMPLATE.format(task=task) for task in LABEL_TASKS)} FROM results)
SELECT * EXCLUDE (action), action FROM (
    SELECT result_no, r.comment_id, coalesce(n.text, r.comment) AS comment,
           CASE WHEN n.text IS NULL THEN 'unchecked' WHEN r.comment IS DISTINCT FROM n.text THEN 'relabelled'
                WHEN valid_{" AND valid_".join(LABEL_TASKS)} THEN 'kept' ELSE 'repaired' END AS action,
           {", ".join(_REPAIRED_LABEL_TEMPLATE.format(task=task) for task in LABEL_TASKS)}
    FROM judged r LEFT JOIN records c USING (comment_id) LEFT JOIN named n ON n.comment = c.comment
    LEFT JOIN model_labels m ON m.comment = c.comment)"""


def label_comment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage three on JSON files and return the existing results plus new labels for each comment entry."""
    data = Dataset(spark, data_dir)
    return label.label_files(
        data.texts("json_files"), data.labeller(), scratch_folder(spark)
    ).rows


LABEL_COMMENT_FILES_SQL = f"""WITH {JSON_FILE_CTES}, {build_model_label_ctes("file_entries")}
SELECT file_id, pos, 'stored' AS origin, comment, {LABEL_COLUMNS} FROM file_entries WHERE kind = 'results'
UNION ALL SELECT file_id, pos, 'new', text, {LABEL_COLUMNS}
FROM (SELECT file_id, pos, comment FROM file_entries WHERE kind = 'comments')
JOIN model_labels USING (comment)"""


def topics_to_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages for every category: discover videos, collect English comments and label them."""
    data = Dataset(spark, data_dir)
    rule, labeller = run_concurrently(spark, data.english_rule, data.labeller)
    topics = data.table("search_topics")
    search_pages = data.table("search_pages")
    thread_pages = data.texts("thread_pages")
    return TopicsToLabelsPipeline(
        topics, search_pages, thread_pages, rule, labeller, scratch_folder(spark)
    ).run()


TOPICS_TO_LABELS_SQL = f"""WITH {COLLECTION_CTES}, {build_model_label_ctes("kept")}
SELECT video_id, pos, comment_id, text AS comment, {LABEL_COLUMNS} FROM kept JOIN model_labels USING (comment)
WHERE video_id IN (SELECT video_id FROM topic_videos)"""
