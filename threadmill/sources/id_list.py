"""Read and write video ID lists as UTF-8 text with one ID per line."""

import codecs
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators.scaling import add_prefix_aggregates
from threadmill.schemas import TABLE_SCHEMAS
from threadmill.sources.folders import exists, read_bytes
from threadmill.sources.tables import Saved, Table, empty_table, save

log = logging.getLogger(__name__)


def read_id_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, a directory of text files, or an ID list written by this library.

    Return the columns ``line_no`` (1-based) and ``line``. If ``path`` does not exist, log a warning and return
    an empty DataFrame.
    """
    if not exists(spark, path):
        log.warning("There is no id list at %s", path)
        return empty_table(spark, TABLE_SCHEMAS["video_id_lines"])
    lines = spark.read.text(
        Table(spark, path).paths() or [path], lineSep="\n"
    ).selectExpr(
        "value as line",
        "struct(_metadata.file_path, _metadata.file_block_start) as split",
        "monotonically_increasing_id() as place_in_split",
    )
    numbered_lines = add_prefix_aggregates(
        lines, [], "place_in_split", F.col("split"), {"earlier": F.lit(1)}, F.sum
    )
    if read_bytes(spark, path, len(codecs.BOM_UTF8)) == codecs.BOM_UTF8:
        # Spark's reader strips the byte order mark (BOM). It is not whitespace, so restore it on the first line.
        numbered_lines = numbered_lines.withColumn(
            "line", F.expr("if(earlier is null, '\ufeff' || line, line)")
        )
    return numbered_lines.selectExpr("zeroifnull(earlier) + 1 as line_no", "line")


def write_id_list(video_ids: DataFrame, path: str) -> Saved:
    """Overwrite the ID list at ``path`` with the ``video_id`` column."""
    return save(video_ids.select("video_id"), path, "text")
