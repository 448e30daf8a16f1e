"""Rebuild the labelled corpus from saved JSON files in which neither comments nor results have ids."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.emoji import EmojiNames
from threadmill.operators.reports import most_common_labels
from threadmill.operators.scaling import join_lookup, ensure_parallelism
from threadmill.plans.imports import import_comment_files, import_result_files
from threadmill.session import run_concurrently
from threadmill.sources.tables import Saved, save

log = logging.getLogger(__name__)


def _with_text_key(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``text_key``, the SHA-256 hash of ``text``. Avoid filtering on this column, which recomputes the hash."""
    return rows.withColumn("text_key", F.unhex(F.sha2(text, 256)))


def restore_corpus(files: DataFrame, emoji: EmojiNames, output: str) -> Saved:
    """Import comment and result files, and join the result labels to the comments by text.

    ``matches`` counts the results whose text exactly equals the comment's after emoji replacement. If they
    disagree, the most frequent label per task is used. Writes ``corpus`` and ``unmatched_results`` under
    ``output``, in addition to the tables from both imports. Results are aggregated to one row per text before
    the join, so a text that is frequent on both sides does not cause join fan-out.
    """
    spark = files.sparkSession
    comments, results = run_concurrently(
        spark,
        lambda: import_comment_files(files, output).rows,
        lambda: import_result_files(files, None, output).rows,
    )
    model_text = emoji.replace(F.col("comment"))
    comments = _with_text_key(ensure_parallelism(comments), model_text)
    results = _with_text_key(results, F.col("comment"))

    labels = most_common_labels(
        results.dropna(subset="comment"), "text_key"
    ).withColumnRenamed("n", "matches")
    restored = join_lookup(comments, labels, ["text_key"], "left").fillna(
        0, ["matches"]
    )
    corpus = save(restored.drop("file_id", "pos", "text_key"), f"{output}/corpus")

    matched_keys = (
        _with_text_key(corpus.rows.filter("matches > 0"), model_text)
        .select("text_key")
        .distinct()
    )
    unmatched = join_lookup(results, matched_keys, ["text_key"], "left_anti")
    saved_unmatched = save(unmatched.drop("text_key"), f"{output}/unmatched_results")
    log.info(
        "Restored %d comments; %d results match none of them",
        corpus.count,
        saved_unmatched.count,
    )
    return corpus
