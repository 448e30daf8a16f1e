"""Read JSON files of any size as *chunks*: small JSON arrays that tasks can parse in parallel.

This module does not parse records. :mod:`~threadmill.sources.json_files` parses them once in the JVM, and drops
the entire file if any of its chunks is corrupt.
"""

import sys
from collections.abc import Iterator
from fnmatch import fnmatch
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from threadmill.functions.constants import constant_table
from threadmill.operators.scaling import force_repartition
from threadmill.sources.folders import as_uri, is_file, size_in_bytes, materialize
from threadmill.sources.json_splits import compute_entry_ranges, read_chunks
from threadmill.sources.tables import Table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARRAY, LINES = FORMS = ("array", "lines")

_CHUNK_SCHEMA = "path string, content string, first_pos long, flaw string, split long"
# The size is null for directories.
_FILE_LISTING_SCHEMA = pa.schema({"path": "string", "size": "int64"})


def stat_file(spark: SparkSession, path: str) -> DataFrame:
    """Return a single-row DataFrame with the file's ``path`` as a URI and its ``size`` in bytes."""
    row = {"path": as_uri(spark, path), "size": size_in_bytes(spark, path)}
    return constant_table(spark, [row], "path string, size long")


def _list_files_recursively(
    spark: SparkSession, roots: list[str], pattern: str
) -> DataFrame:
    """List non-hidden files matching ``pattern`` under ``roots``, scanning each directory level in parallel."""

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            fs, directory = FileSystem.from_uri(uri)
            children = [
                {
                    "path": f"{uri}/{quote(child.base_name)}",
                    "size": child.size if child.is_file else None,
                }
                for child in fs.get_file_info(FileSelector(directory))
                if not child.base_name.startswith((".", "_"))
                and (
                    child.type == FileType.Directory
                    or child.is_file
                    and fnmatch(child.base_name, pattern)
                )
            ]
            yield pa.RecordBatch.from_pylist(children, _FILE_LISTING_SCHEMA)

    pending_dirs = constant_table(
        spark, [{"path": as_uri(spark, root)} for root in roots], "path string"
    )
    listings = []
    while True:
        listings.append(
            materialize(
                pending_dirs.mapInArrow(
                    list_children, from_arrow_schema(_FILE_LISTING_SCHEMA)
                )
            )
        )
        if listings[-1].where("size is null").isEmpty():
            return reduce(DataFrame.union, listings).where("size is not null")
        pending_dirs = force_repartition(listings[-1].where("size is null"))


def _read_array_chunks(
    spark: SparkSession, roots: list[str], pattern: str | None, split_bytes: int | None
) -> DataFrame:
    files = (
        _list_files_recursively(spark, roots, pattern)
        if pattern
        else stat_file(spark, *roots)
    )
    return read_chunks(compute_entry_ranges(files, split_bytes)).withColumn(
        "split", F.lit(None).cast("long")
    )


def _read_line_chunks(
    spark: SparkSession, roots: list[str], pattern: str | None
) -> DataFrame:
    lines = spark.read.text(
        roots, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return lines.where(F.col("value").rlike("[^ \t\r]")).selectExpr(
        "_metadata.file_path as path",
        "concat('[', value, ']') as content",
        "monotonically_increasing_id() as first_pos",
        "string(null) as flaw",
        "_metadata.file_block_start as split",
    )


def read_json_folder(
    spark: SparkSession,
    path: str,
    kind: str,
    pattern: str = "*.json",
    form: str = ARRAY,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read a file, the matching files under a directory, or an export's current version as chunks for import.

    The result has one row per chunk and includes the ``json_files`` columns, with ``file_id`` as a hash of the path.
    ``flaw`` is set for chunks known to be invalid. A nonexistent path is reported as a single missing file.

    With ``form="array"``, each file is one JSON array. Tasks read ranges of about ``split_bytes`` with PyArrow, and
    ``first_pos`` is the number of records before the chunk. With ``form="lines"`` (JSON Lines), Spark splits and
    reads the files natively. Each chunk is one line, and ``first_pos`` is only consecutive within its ``split``.
    """
    if form not in FORMS:
        raise ValueError(f"form must be one of {FORMS}, not {form!r}")
    roots = Table(spark, path).locations()
    pattern = None if is_file(spark, path) else pattern
    if not roots:
        chunks = constant_table(
            spark, [{"path": as_uri(spark, path), "flaw": "missing"}], _CHUNK_SCHEMA
        )
    elif form == ARRAY:
        chunks = _read_array_chunks(spark, roots, pattern, split_bytes)
    else:
        chunks = _read_line_chunks(spark, roots, pattern)
    return chunks.withColumn("kind", F.lit(kind)).selectExpr(
        "xxhash64(path) as file_id",
        "kind",
        "path",
        "string(content) as content",
        "first_pos",
        "if(not is_valid_utf8(string(content)), 'corrupt', flaw) as flaw",
        "split",
    )
