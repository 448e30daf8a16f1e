"""Read a single large JSON array in parallel.

A task that starts mid-file cannot know its nesting depth or whether it is inside a string, so reading takes 3 steps:

1. Summarise each byte range independently for both possible start states: outside and inside a string.
2. Use prefix sums over a file's summaries to resolve each range's start state, depth and preceding entry count.
3. Align range boundaries to the top-level commas, so that each chunk can be parsed as a standalone array.

A file is a valid array if and only if all its chunks are valid and non-empty. File contents are never shuffled.
"""

import re
import sys
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.limits import require_positive
from threadmill.operators.scaling import force_repartition

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each file is split into two ranges per core, clamped to these sizes. A task holds one range in memory at a time.
MIN_SPLIT_BYTES = 256 * 1024
MAX_SPLIT_BYTES = 4 * 1024 * 1024
MAX_ENTRY_BYTES = 64 * 1024 * 1024

_QUOTE, _OPEN, _CLOSE, _COMMA = range(1, 5)
_MARKS = {'"': _QUOTE, "[": _OPEN, "{": _OPEN, "]": _CLOSE, "}": _CLOSE, ",": _COMMA}
_KIND_OF_BYTE = bytes(_MARKS.get(chr(byte), 0) for byte in range(256))
_EMPTY_ARRAY = re.compile(rb"\s*\[\s*\]")

_READING = "struct<rise: long, comma_depth: long, commas: long, first_comma: long>"


def _find_delimiters(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offset, kind and running quote parity (True if odd) of each unescaped quote, bracket and comma."""
    unescaped = content.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    kinds = np.frombuffer(unescaped.translate(_KIND_OF_BYTE), np.uint8)
    offsets = np.flatnonzero(kinds != 0)
    return offsets, kinds[offsets], np.logical_xor.accumulate(kinds[offsets] == _QUOTE)


def _compute_nesting_depths(kinds: np.ndarray) -> np.ndarray:
    return np.cumsum((kinds == _OPEN).view(np.int8) - (kinds == _CLOSE))


def _summarise_delimiters(offsets: np.ndarray, kinds: np.ndarray) -> dict:
    """Summarise the net depth change and the minimum-depth commas, the only ones that can separate entries."""
    depths = _compute_nesting_depths(kinds)
    is_comma = kinds == _COMMA
    summary = {"rise": depths[-1] if len(depths) else 0}
    if is_comma.any():
        min_depth = depths[is_comma].min()
        comma_offsets = offsets[is_comma & (depths == min_depth)]
        summary |= {
            "comma_depth": min_depth,
            "commas": len(comma_offsets),
            "first_comma": comma_offsets[0],
        }
    return summary


def _is_escaped(file: pa.NativeFile, offset: int) -> bool:
    """Return whether an odd number of backslashes immediately precedes ``offset``."""
    start = offset
    while start:
        chunk = file.read_at(min(start, 4096), max(start - 4096, 0))
        stripped = chunk.rstrip(b"\\")
        start -= len(chunk) - len(stripped)
        if stripped:
            break
    return (offset - start) % 2 == 1


def _summarise_range(file: pa.NativeFile, row: dict) -> dict:
    start = row["start"] + _is_escaped(file, row["start"])
    offsets, kinds, odd_quotes = _find_delimiters(
        file.read_at(row["stop"] - start, start)
    )
    summaries = [
        _summarise_delimiters(start + offsets[mask], kinds[mask])
        for mask in (~odd_quotes, odd_quotes)
    ]
    record = {**row, "quotes": np.count_nonzero(kinds == _QUOTE), "readings": summaries}
    return {name: [value] for name, value in record.items()}


def _map_ranges(
    ranges: DataFrame,
    func: Callable[[pa.NativeFile, dict], Mapping[str, Any]],
    schema: str,
) -> DataFrame:
    """Repartition ``ranges`` evenly and map ``func`` over each row and its open file to produce the output columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            filesystem, path = FileSystem.from_uri(row["path"])
            with filesystem.open_input_file(path) as file:
                yield pa.RecordBatch.from_pydict(func(file, row), arrow_schema)

    return force_repartition(ranges).mapInArrow(process_partition, schema)


def _align_ranges(summaries: DataFrame) -> DataFrame:
    """Align ranges to entries (steps 2 and 3). One narrow row per range keeps the window small, even for a terabyte."""
    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("start")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(expr: str):
        return F.coalesce(F.sum(F.expr(expr)).over(preceding_window), F.lit(0))

    separator_count = "if(depth + reading.comma_depth = 1, reading.commas, 0)"
    is_balanced = (F.sum("quotes").over(file_window) % 2 == 0) & (
        F.sum("reading.rise").over(file_window) == 0
    )
    return (
        summaries.withColumn(
            "reading", F.get("readings", (sum_preceding("quotes") % 2).cast("int"))
        )
        .withColumn("depth", sum_preceding("reading.rise"))
        .withColumns(
            {"entries_before": sum_preceding(separator_count), "balanced": is_balanced}
        )
        .where(f"start = 0 or (balanced and {separator_count} > 0)")
        .withColumn(
            "stop",
            F.coalesce(F.lead("reading.first_comma").over(ordered_window), "size"),
        )
        .selectExpr(
            "path",
            "size",
            "if(start = 0, 0, reading.first_comma + 1) as start",
            "stop",
            "if(start = 0, 0, entries_before + 1) as first_pos",
            "if(balanced, null, 'corrupt') as flaw",
        )
    )


def compute_entry_ranges(files: DataFrame, split_bytes: int | None = None) -> DataFrame:
    """Split files (``path``, ``size``) at entry boundaries into byte ranges from ``start`` to ``stop``.

    ``first_pos`` is the number of entries preceding a range. ``flaw`` is "corrupt" if the file has unbalanced quotes
    or brackets, and "oversized" if the range ends in an entry larger than ``MAX_ENTRY_BYTES``.
    """
    require_positive(split_bytes=1 if split_bytes is None else split_bytes)
    num_splits = 2 * files.sparkSession.sparkContext.defaultParallelism
    step = (
        split_bytes
        or f"least(greatest(size div {num_splits} + 1, {MIN_SPLIT_BYTES}), {MAX_SPLIT_BYTES})"
    )
    starts = files.where(f"size > {step}").selectExpr(
        "*", f"explode(sequence(0L, size - 1, bigint({step}))) as start"
    )
    splits = starts.selectExpr(
        "path", "size", "start", f"least(start + {step}, size) as stop"
    )
    schema = (
        f"path string, size long, start long, quotes long, readings array<{_READING}>"
    )
    unsplit_ranges = files.where(f"size <= {step}").selectExpr(
        "path", "size", "0L", "size", "0L", "string(null)"
    )
    oversized_expr = f"if(stop - start > {step} + {MAX_ENTRY_BYTES}, 'oversized', null)"
    ranges = _align_ranges(_map_ranges(splits, _summarise_range, schema)).union(
        unsplit_ranges
    )
    return ranges.withColumn("flaw", F.expr(f"coalesce(flaw, {oversized_expr})"))


def _read_range_as_array(file: pa.NativeFile, row: dict) -> bytes:
    """Read a range as a standalone JSON array, replacing the commas at its boundaries with brackets."""
    content = file.read_at(row["stop"] - row["start"], row["start"])
    return b"".join(
        [b"[" * (row["start"] > 0), content, b"]" * (row["stop"] < row["size"])]
    )


def read_chunks(ranges: DataFrame) -> DataFrame:
    """Return ``path``, ``first_pos`` and either ``content`` or ``flaw`` per range from :func:`compute_entry_ranges`."""

    def read_chunk(file: pa.NativeFile, row: dict) -> dict:
        content = None if row["flaw"] else _read_range_as_array(file, row)
        error = row["flaw"]
        if (
            content
            and row["stop"] - row["start"] < row["size"]
            and _EMPTY_ARRAY.match(content)
        ):
            content, error = None, "corrupt"
        return {
            "path": [row["path"]],
            "content": [content],
            "first_pos": [row["first_pos"]],
            "flaw": [error],
        }

    return _map_ranges(
        ranges, read_chunk, "path string, content binary, first_pos long, flaw string"
    )


def locate_entries(ranges: DataFrame) -> DataFrame:
    """Return ``path``, ``pos``, ``start_byte`` and the raw text of each top-level object in valid arrays."""

    def extract_entries(file: pa.NativeFile, row: dict) -> dict:
        if row["flaw"]:
            raise ValueError(f"{row['path']} is {row['flaw']}")
        content = _read_range_as_array(file, row)
        offsets, kinds, in_string = _find_delimiters(content)
        offsets, kinds, depths = (
            offsets[~in_string],
            kinds[~in_string],
            _compute_nesting_depths(kinds[~in_string]),
        )
        starts = offsets[(kinds == _OPEN) & (depths == 2)]
        ends = offsets[(kinds == _CLOSE) & (depths == 1)]
        return {
            "path": [row["path"]] * len(starts),
            "pos": row["first_pos"]
            + np.searchsorted(offsets[(kinds == _COMMA) & (depths == 1)], starts),
            "start_byte": max(row["start"] - 1, 0) + starts,
            "entry": [
                content[start : end + 1]
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
        }

    return _map_ranges(
        ranges, extract_entries, "path string, pos long, start_byte long, entry string"
    )
