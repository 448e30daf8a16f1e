"""Cluster comments by subject, unsupervised, to find what the fixed candidate themes miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.constants import constant_array
from threadmill.functions.emoji import EmojiNames
from threadmill.functions.logits import argmax_index
from threadmill.functions.text import tokens
from threadmill.models.subjects import TASK, find_subjects
from threadmill.operators.scaling import share_of_total, ensure_parallelism
from threadmill.operators.versions import get_current_records
from threadmill.plans.learn import save_and_reload
from threadmill.sources.folders import materialize, staging_scope
from threadmill.sources.tables import save


def _words(text: Column, emoji: EmojiNames) -> Column:
    """Return the distinct tokens of a text. Each emoji name stays one token so its parts do not form a subject."""
    emoji_tokens = F.transform(
        emoji.find(text),
        lambda symbol: F.concat(F.lit(":"), emoji.name(symbol), F.lit(":")),
    )
    return F.sort_array(F.array_union(tokens(text), emoji_tokens))


@staging_scope()
def discover_themes(comments: DataFrame, emoji: EmojiNames, output: str) -> DataFrame:
    """Cluster the current comments and return each subject's keywords, size and most representative comment.

    Comments with no subject word are grouped under a null ``subject_no``. Texts are deduplicated by token set
    before clustering, so repeated spam does not become a subject. Writes the subject model and the
    per-comment ``assignments`` table under ``output``.
    """
    current = get_current_records(comments, "comment").filter("comment is not null")
    texts = materialize(current.withColumn("words", _words(F.col("comment"), emoji)))
    model_tables = find_subjects(materialize(texts.select("words").distinct()))
    model = save_and_reload(model_tables, [TASK], output)[TASK]

    scores = F.col("scores")
    scored = model.add_scores(ensure_parallelism(texts), F.col("words"), "scores")
    assignments = scored.select(
        "record_no",
        "comment_id",
        "comment",
        argmax_index(scores).alias("subject_no"),
        F.try_divide(F.array_max(scores), F.sqrt(F.size("words"))).alias("strength"),
    )
    keywords = constant_array(
        [label.split() for label in model.labels], "array<string>"
    )
    return (
        save(assignments, f"{output}/assignments")
        .rows.groupBy("subject_no")
        .agg(
            F.count("*").alias("n"),
            F.expr("max_by(comment, struct(strength, record_no)) as example"),
        )
        .select(
            "subject_no",
            F.get(keywords, "subject_no").alias("keywords"),
            "n",
            share_of_total("n").alias("share"),
            "example",
        )
    )
