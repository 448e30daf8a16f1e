"""Export a store as one ordered, pretty-printed JSON array, the only format that single-machine runs can read.

Each task sorts and formats its own range partition. The resulting part files only need to be concatenated.
"""

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.schemas import RESULT_COLUMNS
from threadmill.sources.folders import NewFolder, merge_part_files, write_bytes
from threadmill.sources.json_files import to_comment_records
from threadmill.sources.json_pieces import stat_file
from threadmill.sources.json_splits import compute_entry_ranges, locate_entries
from threadmill.sources.tables import Table

log = logging.getLogger(__name__)

_OPENING = b"[\n  "
_BETWEEN = ",\n  "
_CLOSING = b"\n]"


class ExportedArray(NamedTuple):
    """The path and entry count of an exported JSON array file."""

    path: str
    count: int


def _lowercase_unicode_escapes(text: Column) -> Column:
    """Lowercase the hex digits in control character escapes, which Spark writes in uppercase.

    NUL is used as a temporary placeholder for escaped backslashes.
    """
    escape_pairs = [
        (f"\\u{code:04X}", f"\\u{code:04x}") for code in range(0x20) if code % 16 > 9
    ]
    replacements = [("\\\\", "\0"), *escape_pairs, ("\0", "\\\\")]
    normalized_text = reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
    )
    return F.when(text.contains("\\u00"), normalized_text).otherwise(text)


def _format_entries(records: DataFrame) -> DataFrame:
    """Format each flat record as an indented JSON object.

    Quotes inside values are escaped, so the regex cannot mistake a value for a field name.
    """
    compact_df = records.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("text")
    )
    indented_fields = F.expr(
        r"""regexp_replace(rtrim('}', text), '([{,])("\\w+":)', '$1\n    $2 ')"""
    )
    formatted_df = compact_df.select(
        F.concat(indented_fields, F.lit("\n  }")).alias("text")
    )
    return formatted_df.select(_lowercase_unicode_escapes(F.col("text")))


def export_array(
    records: DataFrame, order_col: str, path: str, file_name: str
) -> ExportedArray:
    """Overwrite the export at ``path`` with a single JSON array file named ``file_name``.

    Records are sorted by ``order_col``, which is omitted from the output. The file is UTF-8 with two-space
    indentation, explicit nulls and minimal escaping. Like all outputs, it is written to a new versioned directory,
    so an interrupted job leaves either the old or the new version intact.
    """
    spark = records.sparkSession
    table = Table(
        spark, path, form="text", options={"lineSep": _BETWEEN, "compression": "none"}
    )
    with table.writing(table.next_number(), full=True) as output_dir:
        parts_dir = NewFolder(spark, output_dir, "_parts")
        file_path = f"{output_dir}/{file_name}"
        row_count = table.store(
            _format_entries(records.orderBy(order_col).drop(order_col)), parts_dir.path
        )["rows"]
        if row_count:
            merge_part_files(
                spark, parts_dir.path, file_path, _OPENING, _CLOSING, cut=len(_BETWEEN)
            )
        else:
            write_bytes(spark, file_path, b"[]")
        parts_dir.remove()
    log.info("Saved %d entries in %s", row_count, file_path)
    return ExportedArray(file_path, row_count)


def export_comment_array(comments: DataFrame, path: str) -> ExportedArray:
    """Export the exchange fields of each comment to ``comments.json``, ordered by ``record_no``."""
    return export_array(
        to_comment_records(comments, "record_no"), "record_no", path, "comments.json"
    )


def export_result_array(results: DataFrame, path: str) -> ExportedArray:
    """Save the text and the four labels of each result as ``results.json``, in the order of the store."""
    return export_array(
        results.select("result_no", *RESULT_COLUMNS), "result_no", path, "results.json"
    )


def read_array_index(spark: SparkSession, file_path: str) -> DataFrame:
    """Read a JSON array file in parallel, returning each element's ``pos``, ``start_byte`` and raw ``entry`` text."""
    return locate_entries(compute_entry_ranges(stat_file(spark, file_path))).drop(
        "path"
    )
