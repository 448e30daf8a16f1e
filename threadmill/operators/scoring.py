"""Scores, probabilities and what-if comparisons of the labelling models."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.constants import constant_array
from threadmill.functions.emoji import EmojiNames
from threadmill.functions.logits import (
    argmax_label,
    argsort_descending,
    sigmoid,
    softmax,
)
from threadmill.models.labeller import Labeller, add_labels, model_inputs, with_tokens
from threadmill.models.weights import PAIR_BUDGET, TEXT_BUDGET
from threadmill.operators.scaling import share_of_total
from threadmill.operators.versions import get_current_records, labelled_comments

# Token budget for the text in a text-theme pair, reserving one token for the theme.
PAIR_TEXT_BUDGET = PAIR_BUDGET - 1


def unpivot_tasks_sql(tasks: Iterable[str], fields: str) -> str:
    """Build SQL that emits one row per task with ``task`` and ``fields``, substituting ``{task}`` in ``fields``."""
    structs = ", ".join(
        f"struct('{task}' as task, {fields.format(task=task)})" for task in tasks
    )
    return f"inline(array({structs}))"


def replace_emoji(comments: DataFrame, emoji: EmojiNames) -> DataFrame:
    """Replace the emoji in ``comment`` with their names and count them in ``replaced``."""
    emoji_count = F.coalesce(F.array_size(emoji.find(F.col("comment"))), F.lit(0))
    return comments.withColumns(
        {"replaced": emoji_count, "comment": emoji.replace(F.col("comment"))}
    )


def truncate_inputs(comments: DataFrame, emoji: EmojiNames) -> DataFrame:
    """Truncate ``tokens`` to the classifier's budget and add length metrics for the text and pair budgets."""
    return model_inputs(comments, emoji).selectExpr(
        "* except (tokens)",
        "size(tokens) as n_tokens",
        f"slice(tokens, 1, {TEXT_BUDGET}) as tokens",
        f"size(tokens) > {TEXT_BUDGET} as truncated",
        f"least(size(tokens), {PAIR_TEXT_BUDGET}) as pair_tokens",
    )


def classify(comments: DataFrame, labeller: Labeller, task: str) -> DataFrame:
    """Add the predicted label for ``task`` and its ``probability``."""
    logits = F.col(f"{task}_logits")
    label = argmax_label(logits, labeller.models[task].labels)
    return labeller.logits(comments).select(
        *comments.columns,
        label.alias(task),
        F.array_max(softmax(logits)).alias("probability"),
    )


def predict_theme(comments: DataFrame, labeller: Labeller) -> DataFrame:
    """Add the ``theme`` with the highest entailment probability, and that probability as ``score``."""
    log_odds = F.col("theme_logits")
    theme = argmax_label(log_odds, labeller.models["theme"].labels)
    return labeller.logits(comments).select(
        *comments.columns,
        theme.alias("theme"),
        sigmoid(F.array_max(log_odds)).alias("score"),
    )


def rank_themes(
    comments: DataFrame, labeller: Labeller, label_positions: Iterable[int]
) -> DataFrame:
    """Return one row per text and candidate theme, ranking within each input row to avoid a shuffle.

    ``label_positions`` gives each candidate's ``label_pos``.
    """
    index = F.col("index")
    ranked = labeller.logits(comments).select(
        "*",
        F.posexplode(argsort_descending(F.col("theme_logits"))).alias("place", "index"),
    )
    return ranked.select(
        *comments.columns,
        constant_array(list(label_positions), "int")[index].alias("label_pos"),
        constant_array(labeller.models["theme"].labels, "string")[index].alias("theme"),
        sigmoid(F.col("theme_logits")[index]).alias("score"),
        F.expr("place + 1 as theme_rank"),
    )


def truncation_report(comments: DataFrame, labeller: Labeller) -> DataFrame:
    """Count the texts truncated, tokens dropped and labels changed by each weight model's token budget.

    Only texts longer than the smallest budget can change label, so the rest are counted as one group.
    """
    models = labeller.models
    budgets = {
        task: PAIR_TEXT_BUDGET if task == "theme" else TEXT_BUDGET for task in models
    }
    min_budget = min(
        [
            *budgets.values(),
            *(budget for model in models.values() for budget in model.budgets),
        ]
    )
    long_texts = (
        model_inputs(comments, labeller.emoji)
        .selectExpr(f"if(size(tokens) > {min_budget}, tokens, array()) as tokens")
        .groupBy("tokens")
        .agg(F.count("*").alias("n"))
    )
    full_text_models = {
        f"uncut_{task}": model.without_budget() for task, model in models.items()
    }
    task_structs = ", ".join(
        f"""struct('{task}' as task, {budget} as budget, zeroifnull(sum(n)) as texts,
                   zeroifnull(sum(if(size(tokens) > {budget}, n, 0))) as truncated,
                   zeroifnull(sum(n * greatest(size(tokens) - {budget}, 0))) as tokens_dropped,
                   zeroifnull(sum(if({task} != uncut_{task}, n, 0))) as labels_changed)"""
        for task, budget in budgets.items()
    )
    return add_labels(long_texts, {**models, **full_text_models}).selectExpr(
        f"inline(array({task_structs}))"
    )


def emoji_label_effect(comments: DataFrame, labeller: Labeller) -> DataFrame:
    """Count current comments containing emoji by predicted label before and after emoji replacement."""
    comment = F.col("comment")
    with_emoji = comments.withColumn(
        "comment", F.when(F.size(labeller.emoji.find(comment)) > 0, comment)
    )
    texts = (
        get_current_records(with_emoji, "comment")
        .select("comment")
        .filter("comment is not null")
    )
    raw_labelled = add_labels(
        with_tokens(texts),
        {f"raw_{task}": model for task, model in labeller.models.items()},
    )
    return (
        labeller.label(raw_labelled)
        .selectExpr(
            unpivot_tasks_sql(
                labeller.models, "raw_{task} as raw_label, {task} as named_label"
            )
        )
        .groupBy("task", "raw_label", "named_label")
        .agg(F.count("*").alias("n"))
    )


def label_drift(
    comments: DataFrame, results: DataFrame, labeller: Labeller
) -> DataFrame:
    """Count labelled comments by stored label and current model prediction."""
    tasks = list(labeller.models)
    stored = labelled_comments(comments, results, ["comment"], tasks)
    return (
        labeller.label(
            stored.withColumnsRenamed({task: f"stored_{task}" for task in tasks})
        )
        .selectExpr(
            unpivot_tasks_sql(
                tasks, "stored_{task} as stored_label, {task} as model_label"
            )
        )
        .filter("stored_label is not null")
        .groupBy("task", "stored_label", "model_label")
        .agg(F.count("*").alias("n"))
        .withColumn("share", share_of_total("n", "task", "stored_label"))
    )


def label_distribution(labelled: DataFrame, task: str) -> DataFrame:
    """Return the comment count, distinct video count and share of all comments for each ``task`` label."""
    return (
        labelled.groupBy(task)
        .agg(F.count("*").alias("n"), F.count_distinct("video_id").alias("videos"))
        .withColumn("share", share_of_total("n"))
    )
