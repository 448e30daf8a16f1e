"""Output tables with atomic commits.

Every write goes to a new, numbered directory under the table root and is committed once its ``_SUCCESS``
marker exists::

    comments/0000000000-full-<random>/    full snapshot
    comments/0000000001-part-<random>/    appended rows

A table consists of its latest ``full`` commit plus all later ``part`` commits. Nothing is overwritten and no
data from an earlier run is deleted, so a job can never destroy its own input, and readers see either the old
version or the new one. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.operators.versions import latest_per_key
from threadmill.sources.folders import (
    NewFolder,
    exists,
    finished_folders,
    matching_paths,
    size_in_bytes,
    touch,
)

_FOLDER_NAME = re.compile(r"(\d{10})-(full|part)-[0-9a-f]+")
_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "ignoreNullFields": "false",
    "lineSep": "\n",
}

# Estimated cost of opening a directory, expressed as the equivalent number of bytes scanned.
FOLDER_COST_BYTES = 4 * 1024 * 1024

Validator = Callable[[DataFrame], None]


class Commit(NamedTuple):
    """A committed write."""

    number: int
    full: bool
    path: str


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame in a form that lets the optimizer prune dependent operators."""
    row_type = schema if isinstance(schema, StructType) else f"struct<{schema}>"
    return (
        spark.range(1)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


class Table:
    """A table of Parquet, JSON Lines or text files under ``root``.

    A write may specify its commit ``number``, such as a streaming batch id. Repeating a committed
    number is a no-op, which makes replays idempotent. Writes return the number of rows written.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str | None = None,
        form: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.form = form
        self._options = {**_OPTIONS, **(options or {})}
        self._own_current: list[NewFolder] = []
        self._own_replaced: list[NewFolder] = []

    def writes(self, number: int | None = None) -> list[Commit]:
        """List all commits in order, including superseded ones, or only commit ``number`` if given."""
        names = finished_folders(
            self.spark, self.root, "" if number is None else f"{number:010d}"
        )
        matches = filter(None, map(_FOLDER_NAME.fullmatch, names))
        commits = (
            Commit(int(match[1]), match[2] == "full", f"{self.root}/{match[0]}")
            for match in matches
        )
        return list({commit.number: commit for commit in commits}.values())

    def has(self, number: int) -> bool:
        """Return whether commit ``number`` exists."""
        return bool(self.writes(number))

    def next_number(self) -> int:
        """Return the next commit number."""
        return max((commit.number for commit in self.writes()), default=-1) + 1

    def current_writes(self, before: int | None = None) -> list[Commit]:
        """List the commits that make up the current table, or its state just prior to commit ``before``."""
        commits = [
            commit
            for commit in self.writes()
            if before is None or commit.number < before
        ]
        snapshot_number = max(
            (commit.number for commit in commits if commit.full), default=0
        )
        return [commit for commit in commits if commit.number >= snapshot_number]

    def paths(self, before: int | None = None) -> list[str]:
        """Return the directories of the commits from :meth:`current_writes`."""
        return [commit.path for commit in self.current_writes(before)]

    def locations(self) -> list[str]:
        """Return the data directories: :meth:`paths`, or ``root`` if it exists and has no commit directories."""
        if paths := self.paths():
            return paths
        uncommitted_paths = matching_paths(
            self.spark, f"{self.root}/{'[0-9]' * 10}-{{full,part}}-*"
        )
        return (
            [self.root]
            if exists(self.spark, self.root) and not uncommitted_paths
            else []
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table. Plain files at ``root`` are read as is; a missing table with a known schema is empty."""
        return self.load(self.locations() if before is None else self.paths(before))

    def read_write(self, number: int) -> DataFrame:
        """Read the rows of a single commit."""
        return self.load([commit.path for commit in self.writes(number)])

    def load(self, paths: list[str]) -> DataFrame:
        """Read the rows in the given table directories."""
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(f"no table at {self.root}")
            return empty_table(self.spark, self.schema)
        return self.spark.read.load(paths, self.form, self.schema, **self._options)

    def replace(
        self, rows: DataFrame, number: int | None = None, check: Validator | None = None
    ) -> int:
        """Replace the table with ``rows``. ``check`` validates the written data and can raise to abort the commit."""
        return self._write(rows, True, number, check)

    def append(self, rows: DataFrame, number: int | None = None) -> int:
        """Append ``rows`` to the table."""
        return self._write(rows, False, number)

    @contextmanager
    def writing(self, number: int, full: bool) -> Iterator[str]:
        """Yield a new directory and commit it as ``number`` if the block succeeds. Requires no file listing."""
        folder = NewFolder(
            self.spark, self.root, f"{number:010d}-{'full' if full else 'part'}"
        )
        yield folder.path
        touch(self.spark, f"{folder.path}/_SUCCESS")
        if full:
            self._retire_own_writes()
        self._own_current.append(folder)

    def store(self, rows: DataFrame, path: str, **aggregates: Column) -> dict[str, Any]:
        """Write ``rows`` to a new directory. Return the row count as ``rows``, along with the ``aggregates`` values."""
        observation = Observation()
        metrics = {"rows": F.count("*"), **aggregates}
        observed = rows.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        )
        observed.write.save(path, self.form, **self._options)
        return observation.get

    def _write(
        self,
        rows: DataFrame,
        full: bool,
        number: int | None,
        check: Validator | None = None,
    ) -> int:
        if self.schema is None:
            self.schema = rows.schema
        if number is not None and self.has(number):
            return 0
        with self.writing(
            self.next_number() if number is None else number, full
        ) as path:
            row_count = self.store(rows, path)["rows"]
            if check is not None:
                check(self.load([path]))
        return row_count

    def _retire_own_writes(self) -> None:
        """Delete this instance's commits from two versions ago. Readers may still be using the previous version."""
        for folder in self._own_replaced:
            folder.remove()
        self._own_replaced, self._own_current = self._own_current, []


class KeyedTable:
    """A merge-on-read table that keeps the latest row per ``keys``, as ranked by ``order``.

    An upsert appends only its own rows, and readers deduplicate. Every ``compact_after`` upserts, the table
    is compacted into a new snapshot if the accumulated deltas are at least as large as the last snapshot. This
    bounds write amplification: the total rewritten stays proportional to the data upserted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[str],
        compact_after: int = 32,
    ):
        # Batch n is commit 2n. Commit 2n + 1 is reserved for the compaction that may follow it.
        self._versions = Table(spark, root, schema)
        self._keys = keys
        self._order = order
        self._compact_after = compact_after

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._versions.has(2 * batch_id)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, which must have unique keys. An already committed batch is skipped."""
        self._versions.append(rows, 2 * batch_id)
        base_path, *delta_paths = self._versions.paths()
        if delta_paths and len(delta_paths) % self._compact_after == 0:
            get_size = partial(size_in_bytes, rows.sparkSession)
            if sum(
                FOLDER_COST_BYTES + get_size(path) for path in delta_paths
            ) >= get_size(base_path):
                self._versions.replace(self.read(), 2 * batch_id + 1)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        paths = self._versions.paths()
        rows = self._versions.load(paths)
        return (
            rows
            if len(paths) <= 1
            else latest_per_key(rows, self._keys, self._order).select(*rows.columns)
        )


class Saved(NamedTuple):
    """The result of a snapshot write: the rows as read back, the row count and the commit directory."""

    rows: DataFrame
    count: int
    path: str


def save(rows: DataFrame, root: str, form: str = "parquet") -> Saved:
    """Replace the table at ``root`` with ``rows``."""
    table = Table(rows.sparkSession, root, form=form)
    row_count = table.replace(rows)
    return Saved(table.read(), row_count, table.paths()[0])
