"""A durable journal of API requests, written directly by Spark tasks.

Spark discards a failed task's output, but its requests still count against the API quota. Each task therefore
writes a *ticket* (an empty marker file) before a request and the response right after it, for retries to read::

    tickets/<round>/<worker>/<random>
    answers/<round>/<worker>/<digest of key and page>.json

Saved pages are never requested again, and a request is counted even if its response was lost.
"""

import hashlib
import json
import sys
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from threadmill.sources.folders import as_uri, exists, file_count
from threadmill.sources.tables import empty_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class RoundJournal:
    """The journal location for one round. Tasks open ``uri`` with PyArrow."""

    uri: str
    round_no: int


class WorkerJournal:
    """The requests and responses of one task across all its attempts. ``requests`` is the request count."""

    def __init__(self, journal: RoundJournal, worker_id: int):
        self._files, root = FileSystem.from_uri(journal.uri)
        self._tickets, self._answers = (
            f"{root}/{subdir}/{journal.round_no}/{worker_id}"
            for subdir in ("tickets", "answers")
        )
        self.requests, self._saved = len(self._names(self._tickets)), self._names(
            self._answers
        )

    def _names(self, directory: str) -> set[str]:
        self._files.create_dir(directory)
        return {
            file_info.path
            for file_info in self._files.get_file_info(FileSelector(directory))
        }

    def _path(self, key: str, page_no: int) -> str:
        return f"{self._answers}/{hashlib.sha256(f'{page_no} {key}'.encode()).hexdigest()}.json"

    def answer(self, key: str, page_no: int) -> dict | None:
        """Return the page response saved by an earlier attempt, or None if it is missing or partially written."""
        if self._path(key, page_no) not in self._saved:
            return None
        with self._files.open_input_stream(self._path(key, page_no)) as stream:
            try:
                page = json.loads(stream.read())
            except ValueError:
                return None
        return page | {"fetched_at": datetime.fromisoformat(page["fetched_at"])}

    def announce(self) -> None:
        """Record that a request is about to be made."""
        self._files.open_output_stream(f"{self._tickets}/{uuid.uuid4().hex}").close()
        self.requests += 1

    def keep(self, key: str, page: dict) -> None:
        """Save a page response to the journal."""
        with self._files.open_output_stream(self._path(key, page["page_no"])) as stream:
            stream.write(json.dumps(page, default=datetime.isoformat).encode())


@dataclass(frozen=True)
class Journal:
    """Driver-side view of the journal for all rounds under ``folder``."""

    spark: SparkSession
    folder: str

    def for_round(self, round_no: int) -> RoundJournal:
        """Return the journal location for one round, to pass to a page service."""
        return RoundJournal(as_uri(self.spark, self.folder), round_no)

    def requests(self, round_no: int | None = None) -> int:
        """Count the requests in one round or in all rounds, including those without a response."""
        return file_count(
            self.spark, f"{self.folder}/tickets/{'' if round_no is None else round_no}"
        )

    def answers(self, round_no: int, schema: str) -> DataFrame:
        """Read the page responses saved in a round, even if the round did not complete."""
        responses_dir = f"{self.folder}/answers/{round_no}"
        if not exists(self.spark, responses_dir):
            return empty_table(self.spark, schema)
        return self.spark.read.json(
            responses_dir, schema, mode="DROPMALFORMED", recursiveFileLookup=True
        )
