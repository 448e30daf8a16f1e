"""Prepare model input text from fetched pages, with no user-supplied models or lookup tables required."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.emoji import EmojiNames
from threadmill.functions.unicode_emoji import UnicodeEmoji
from threadmill.models.builtin import build_default_detector
from threadmill.models.language import LanguageDetector
from threadmill.operators.collection import rank_languages, tag_page_languages
from threadmill.operators.pages import THREAD_FIELDS, THREADS, follow_chain
from threadmill.operators.scaling import ensure_parallelism
from threadmill.schemas import ENGLISH
from threadmill.session import run_concurrently
from threadmill.sources.folders import materialize, staging_scope
from threadmill.sources.tables import save

log = logging.getLogger(__name__)

_POSITION_COLUMNS = ("video_id", "page_no", "item_no")


@staging_scope()
def prepare_texts(
    pages: DataFrame,
    output: str,
    detector: LanguageDetector | None = None,
    emoji: EmojiNames | None = None,
    language: str = ENGLISH,
) -> DataFrame:
    """Return every thread in each video's page chain with ``lang`` and ``model_text`` columns.

    ``model_text`` is the comment with emoji replaced by their names, and is set only for threads in ``language``.
    Under ``output``, writes those threads with all their fields to ``texts``, the rest to ``other_languages``, and
    the language distribution to ``language_report``. ``detector`` and ``emoji`` default to the built-in ones.
    """
    spark = pages.sparkSession
    tagged = tag_page_languages(
        ensure_parallelism(pages),
        detector or build_default_detector(spark),
        THREAD_FIELDS,
    )
    chains = follow_chain(tagged.drop("page_token", "reason", "items"), THREADS)
    threads = materialize(
        chains.selectExpr("video_id", "page_no", "inline(threads)").drop("score")
    )

    is_target = F.col("lang") == language
    model_text = (emoji or UnicodeEmoji()).replace(F.col("comment"))
    counts = threads.groupBy("lang").agg(
        F.count("*").alias("n"), F.min(F.struct(*_POSITION_COLUMNS)).alias("first_seen")
    )
    prepared, other_languages, _ = run_concurrently(
        spark,
        lambda: save(
            ensure_parallelism(threads.filter(is_target)).withColumn(
                "model_text", model_text
            ),
            f"{output}/texts",
        ),
        lambda: save(threads.filter(~is_target), f"{output}/other_languages"),
        lambda: save(rank_languages(counts), f"{output}/language_report"),
    )
    log.info(
        "Prepared %d texts; %d are in other languages",
        prepared.count,
        other_languages.count,
    )
    return prepared.rows.unionByName(other_languages.rows, allowMissingColumns=True)
