"""Utilities for Hadoop-compatible file systems and scratch storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_CAN_CONCATENATE = "fs.capability.paths.concat"
_staged_in_scope: ContextVar[list["NewFolder"]] = ContextVar("staged_in_scope")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a URI, qualified with Spark's default file system and working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def file_count(spark: SparkSession, path: str) -> int:
    """Count the files under a directory recursively. Return 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getFileCount()
        if fs.exists(hadoop_path)
        else 0
    )


def read_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read up to ``max_bytes`` from the start of a file. Return empty bytes if ``path`` is not a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        return b""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(max_bytes))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob. They are fetched from the JVM in bulk to avoid slow per-path calls."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
        if paths
        else []
    )


def finished_folders(spark: SparkSession, parent: str, prefix: str = "") -> list[str]:
    """Return the sorted directory names in ``parent`` that start with ``prefix`` and have a ``_SUCCESS`` marker."""
    return sorted(
        marker.split("/")[-2]
        for marker in matching_paths(spark, f"{parent}/{prefix}*/_SUCCESS")
    )


def _copy_to_stream(
    spark: SparkSession, source: str, output_stream, cut: int = 0
) -> None:
    """Copy a file to an open output stream within the JVM, omitting the last ``cut`` bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    with closing(fs.open(hadoop_path)) as input_stream:
        bytes_to_copy = size_in_bytes(spark, source) - cut
        getattr(spark._jvm, "org.apache.commons.io.IOUtils").copyLarge(
            input_stream, output_stream, 0, bytes_to_copy
        )


def _concatenate(spark: SparkSession, sources: list[str], target: str) -> None:
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.hasPathCapability(target_path, _CAN_CONCATENATE):
        paths = spark.sparkContext._gateway.new_array(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), len(sources)
        )
        paths[:] = [_resolve_hadoop_path(spark, source)[1] for source in sources]
        fs.createNewFile(target_path)
        fs.concat(target_path, paths)
        return
    with closing(fs.create(target_path, False)) as output_stream:
        for source in sources:
            _copy_to_stream(spark, source, output_stream)


def merge_part_files(
    spark: SparkSession,
    parts_dir: str,
    target: str,
    header: bytes,
    footer: bytes,
    cut: int,
) -> None:
    """Merge ``header``, the Spark part files in ``parts_dir`` and ``footer`` into a new file at ``target``.

    The final ``cut`` bytes of the last part are dropped. On file systems with native concatenation, such as HDFS,
    only the last part's data is copied. Otherwise all parts are streamed through a small buffer.
    """
    sorted_paths = sorted(
        matching_paths(spark, f"{parts_dir}/part-*"), key=lambda path: (len(path), path)
    )
    *leading_parts, last_part = [
        path for path in sorted_paths if size_in_bytes(spark, path)
    ]
    fs, tail_path = _resolve_hadoop_path(spark, f"{parts_dir}/tail")
    with closing(fs.create(tail_path, False)) as output_stream:
        _copy_to_stream(spark, last_part, output_stream, cut)
        output_stream.write(footer)
    write_bytes(spark, f"{parts_dir}/head", header)
    _concatenate(
        spark,
        [f"{parts_dir}/head", *leading_parts, f"{parts_dir}/tail"],
        f"{parts_dir}/joined",
    )
    if not fs.rename(
        *(
            _resolve_hadoop_path(spark, path)[1]
            for path in (f"{parts_dir}/joined", target)
        )
    ):
        raise OSError(f"could not make {target}")


class NewFolder:
    """A randomly named directory under ``parent``, owned by this run. No other directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:16]}"
        self._files, self._location = _resolve_hadoop_path(spark, self.path)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion on application exit."""
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="threadmill-"))
    return sc.getCheckpointDir()


def _create_scratch_folder(spark: SparkSession) -> NewFolder:
    folder = NewFolder(spark, _get_checkpoint_dir(spark), "threadmill")
    folder.remove_at_exit()
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``. It is removed when the application ends."""
    return _create_scratch_folder(spark).path


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the staging directories created in a ``with`` block or decorated function when it exits."""
    folders: list[NewFolder] = []
    token = _staged_in_scope.set(folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in folders:
            folder.remove()


def staging_folder(spark: SparkSession) -> str:
    """Create a :func:`scratch_folder` that is deleted when the enclosing :func:`staging_scope` exits."""
    folder = _create_scratch_folder(spark)
    _staged_in_scope.get([]).append(folder)
    return folder.path


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss, and gives downstream readers
    column pruning and accurate size statistics. The copy is deleted when the enclosing
    :func:`staging_scope` exits, or on application exit if there is no scope.
    """
    path = f"{staging_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
