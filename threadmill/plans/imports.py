"""Import JSON files from single-machine runs into typed tables. Source files are never modified."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.models.classes import TaskClasses
from threadmill.schemas import COMMENT_RECORD_SCHEMA, LABEL_TASKS, RESULT_RECORD_SCHEMA
from threadmill.sources.folders import staging_scope
from threadmill.sources.json_files import extract_readable_entries, cast_comment_entries
from threadmill.sources.tables import Saved, save


@staging_scope()
def import_comment_files(files: DataFrame, output: str) -> Saved:
    """Write the entries of readable comment files to ``comments`` and list the other files in ``unreadable_files``."""
    entries = extract_readable_entries(
        files.filter("kind = 'comments'"),
        COMMENT_RECORD_SCHEMA,
        f"{output}/unreadable_files",
    )
    return save(cast_comment_entries(entries), f"{output}/comments")


@staging_scope()
def import_result_files(
    files: DataFrame, classes: dict[str, TaskClasses] | None, output: str
) -> Saved:
    """Write the entries of readable result files to ``results`` and list the other files in ``unreadable_result_files``.

    If ``classes`` is given, an entry is marked ``valid`` when it has non-null text and a known label for all four tasks.
    """
    quarantine_path = f"{output}/unreadable_result_files"
    entries = extract_readable_entries(
        files.filter("kind = 'results'"), RESULT_RECORD_SCHEMA, quarantine_path
    ).drop("kind")
    if classes is not None:
        label_checks = (classes[task].contain(task) for task in LABEL_TASKS)
        entries = entries.withColumn(
            "valid", reduce(and_, label_checks, F.isnotnull("comment"))
        )
    return save(entries, f"{output}/results")
