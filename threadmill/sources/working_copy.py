"""A writer for frequently appended tables, and a job's working copy of a source store.

Every commit includes a small metadata file that becomes visible atomically with its rows. The latest one describes
the table's current state, so saves and restarts do not need to relist earlier commits, count rows or compare them.
"""

import json
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators.scaling import join_lookup
from threadmill.sources.folders import as_uri, read_bytes, write_bytes
from threadmill.sources.tables import Table

_NOTE, _MAX_NOTE_BYTES = "_NOTE.json", 1 << 16

# A source dataset. Passing a Table allows an unchanged store to be detected from file metadata alone.
Store = DataFrame | Table


def rows_in(store: Store) -> DataFrame:
    """Return the store's rows as a DataFrame."""
    return store.read() if isinstance(store, Table) else store


class TableWriter:
    """The single writer of a table. It lists commits only once, so the overhead per write is constant.

    ``note`` holds the commit metadata: the total row count (``rows``) and the latest value of each entry passed to
    a write. Column entries are aggregates computed during the write; a null leaves the previous value unchanged.
    """

    def __init__(self, table: Table):
        self.table = table
        self.note = {"rows": 0}
        self._number = 0
        for last_commit in table.writes()[-1:]:
            raw_metadata = read_bytes(
                table.spark, f"{last_commit.path}/{_NOTE}", _MAX_NOTE_BYTES
            )
            if not raw_metadata:
                raise ValueError(
                    f"{table.root} was written by another kind of job; choose a new output folder"
                )
            self.note = json.loads(raw_metadata)
            self._number = last_commit.number + 1

    def append(self, rows: DataFrame, **metadata: Any) -> int:
        """Atomically append ``rows`` and return the number of rows written."""
        return self._write(rows, False, metadata)

    def replace(self, rows: DataFrame, **metadata: Any) -> int:
        """Atomically replace the table with ``rows`` and return the number of rows written."""
        return self._write(rows, True, metadata)

    def _write(self, rows: DataFrame, full: bool, metadata: dict[str, Any]) -> int:
        aggregates = {
            name: value for name, value in metadata.items() if isinstance(value, Column)
        }
        with self.table.writing(self._number, full) as path:
            updates = metadata | self.table.store(rows, path, **aggregates)
            merged_metadata = self.note | {
                name: value for name, value in updates.items() if value is not None
            }
            merged_metadata["rows"] += 0 if full else self.note["rows"]
            write_bytes(
                self.table.spark,
                f"{path}/{_NOTE}",
                json.dumps(merged_metadata).encode(),
            )
        self.note, self._number = merged_metadata, self._number + 1
        return updates["rows"]


class StoreFingerprint(NamedTuple):
    """A store's maximum sequence number, row digest and (if available) file digest, used for change detection."""

    last_no: int | None
    rows: str
    files: str | None


def _aggregate_hashes(hashes: Column) -> Column:
    """Aggregate hashes into an order-independent digest, ignoring nulls."""
    return F.concat_ws("/", F.count(hashes), F.sum(hashes.cast("decimal(20)")))


def _file_digest(store: Store) -> str | None:
    if not isinstance(store, Table) or not (paths := store.locations()):
        return None
    files = store.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.select(
        _aggregate_hashes(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def _row_hash(columns: Sequence[str]) -> Column:
    """Hash ``columns`` with null flags. Spark's hash skips nulls and would miss a value moving to an adjacent null."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


class WorkingCopy(TableWriter):
    """A table of rows copied from a store (``origin`` "stored") and rows added by job runs (``origin`` "new").

    ``sequence_column`` holds the store's row numbers, and ``transform`` converts store rows to the copy's schema. Rows
    that match on ``key_columns`` are duplicates, and the store's version takes precedence. If the copy includes
    ``sequence_column``, its values are kept unique and :attr:`last_no` is the high-water mark. If ``transform``
    preserves every row, ``verbatim`` may list the columns that it passes through unchanged.
    """

    def __init__(
        self,
        table: Table,
        sequence_column: str,
        transform: Callable[[DataFrame], DataFrame],
        key_columns: Sequence[str],
        verbatim: Sequence[str] = (),
    ):
        super().__init__(table)
        self._numbered_by = sequence_column
        self._adopt = transform
        self._same = key_columns
        self._verbatim = verbatim

    @property
    def last_no(self) -> int:
        """The maximum sequence number in the copy, or 0 if there is none."""
        return self.note.get("last_no", 0)

    def take_over(self, store: Store) -> None:
        """Sync the copy with ``store``, incrementally where possible.

        The copy records a :class:`StoreFingerprint`. If the files are unchanged, the store is not read. Otherwise a
        single scan, which shuffles only one digest per task, checks whether the previously synced rows are unchanged.
        If so, only the new rows are appended. A full refresh happens only if the store was rewritten or its new rows
        already exist in the copy. Rows added by the job are retained unless the store now contains them.

        If the store has only ``verbatim`` columns, the initial load computes the fingerprint on write, in one scan.
        """
        spark = self.table.spark
        previous = (
            StoreFingerprint(*self.note["source"]) if "source" in self.note else None
        )
        if (
            previous
            and isinstance(store, Table)
            and as_uri(spark, store.root) == as_uri(spark, self.table.root)
        ):
            return
        file_digest = _file_digest(store)
        if previous and file_digest and file_digest == previous.files:
            return

        rows = rows_in(store)
        seq_no = F.col(self._numbered_by)
        is_old = (seq_no <= (previous and previous.last_no)).eqNullSafe(True)
        hashes = _row_hash(rows.columns)
        if not previous and set(rows.columns) <= set(self._verbatim):
            self.replace(
                self._adopt(rows),
                source=F.struct(
                    F.max(seq_no), _aggregate_hashes(hashes), F.lit(file_digest)
                ),
            )
            return

        last_no, row_digest, old_row_digest = rows.select(
            F.max(seq_no),
            _aggregate_hashes(hashes),
            _aggregate_hashes(F.when(is_old, hashes)),
        ).first()
        fingerprint = StoreFingerprint(last_no, row_digest, file_digest)
        new_rows = self._adopt(rows.filter(~is_old))
        if previous and row_digest == previous.rows:
            self.note["source"] = fingerprint
        elif (
            previous
            and old_row_digest == previous.rows
            and not self._holds_any(new_rows)
        ):
            self.append(self._moved_behind(new_rows, self.last_no), source=fingerprint)
        else:
            source_rows = self._adopt(rows)
            self.replace(
                (
                    source_rows.unionByName(self._own_rows(source_rows, last_no or 0))
                    if previous
                    else source_rows
                ),
                source=fingerprint,
            )

    def _write(self, rows: DataFrame, full: bool, metadata: dict[str, Any]) -> int:
        high_water_mark = (
            {"last_no": F.max(self._numbered_by)}
            if self._numbered_by in rows.columns
            else {}
        )
        return super()._write(rows, full, metadata | high_water_mark)

    def _holds_any(self, rows: DataFrame) -> bool:
        existing, incoming = (
            df.select(_row_hash(self._same).alias("hash"))
            for df in (self.table.read(), rows)
        )
        return not existing.intersect(incoming).isEmpty()

    def _own_rows(self, source_rows: DataFrame, last_no: int) -> DataFrame:
        job_rows = self.table.read().filter("origin = 'new'")
        return self._moved_behind(
            join_lookup(
                job_rows, source_rows.select(*self._same), self._same, "left_anti"
            ),
            last_no,
        )

    def _moved_behind(self, rows: DataFrame, last_no: int) -> DataFrame:
        if self._numbered_by not in rows.columns:
            return rows
        offset = F.lit(last_no + 1) - rows.agg(F.min(self._numbered_by)).scalar()
        return rows.withColumn(
            self._numbered_by, F.col(self._numbered_by) + F.greatest(offset, F.lit(0))
        )
