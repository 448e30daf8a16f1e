"""Read and write a tokenized corpus as binary files.

Token ids are replaced by their frequency rank in the corpus, so that the most frequent take one byte, and
the ranks are encoded with :mod:`~threadmill.llm.stream_vbyte`. An output folder contains:

``shards/*.bin``
    Concatenated frames. Each frame consists of a header, its document ids and token counts as little-endian
    64-bit integers, the control bytes and the data bytes.
``ranks``
    Parquet table with the ``token_id`` and ``occurrences`` of each ``rank``.
``frames``
    Parquet manifest, written last, with the ``file``, ``offset`` and ``size`` of each frame. Frames are ordered
    by ``shard`` and ``offset``. Each task attempt writes its own file and only files in the manifest are read,
    so executor failures and task retries do not affect the result.
"""

import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.arrays import to_list_array, lengths_to_offsets, run_start_mask
from threadmill.llm.stream_vbyte import control_size, decode, encode
from threadmill.llm.tasks import (
    Columns,
    map_batches,
    load_once_per_worker,
    shuffle_cleanup,
    chunk_texts,
)
from threadmill.llm.tokenizing import TextEncoder
from threadmill.operators.scaling import force_repartition, add_prefix_sums
from threadmill.sources.folders import (
    as_uri,
    materialize,
    staging_folder,
    staging_scope,
)

FRAME_TEXT_BYTES = 6 * 1024 * 1024
_SHARDS_PER_BLOCK = 256
BY_ID, AS_STORED = ORDERS = ("doc_id", "stored")

# Header fields: magic bytes, document count, count of leading documents with a null id, token count.
_HEADER = "<8sQQQ"
_HEADER_BYTES = struct.calcsize(_HEADER)
_MAGIC = b"TMTOKEN1"

_FRAME_LOCATION_SCHEMA = "file string, offset long, size long"


class _Frame(NamedTuple):
    """A batch of consecutive documents: their ids, their token counts, and one value (id or rank) per token."""

    doc_ids: pa.Array
    lengths: np.ndarray
    values: np.ndarray


def _serialize_frame(frame: _Frame) -> bytes:
    header = struct.pack(
        _HEADER, _MAGIC, len(frame.doc_ids), frame.doc_ids.null_count, len(frame.values)
    )
    doc_metadata = np.concatenate(
        [frame.doc_ids.fill_null(0).to_numpy(), frame.lengths]
    ).astype("<i8")
    return b"".join([header, doc_metadata, *encode(frame.values)])


def _deserialize_frame(data: bytes) -> _Frame:
    magic, num_docs, num_null_ids, num_tokens = struct.unpack_from(_HEADER, data)
    if magic != _MAGIC:
        raise ValueError("not a frame of token ids")
    doc_metadata = np.frombuffer(data, "<i8", 2 * num_docs, _HEADER_BYTES)
    payload = np.frombuffer(data, np.uint8, offset=_HEADER_BYTES + doc_metadata.nbytes)
    doc_ids = pa.array(doc_metadata[:num_docs], mask=np.arange(num_docs) < num_null_ids)
    return _Frame(
        doc_ids,
        doc_metadata[num_docs:],
        decode(*np.split(payload, [control_size(num_tokens)]), num_tokens),
    )


def _write_shard(
    uri: str, shard: int, frames: Iterable[_Frame]
) -> Iterator[tuple[_Frame, Columns]]:
    """Write ``frames`` to a new file under ``uri``, yielding each frame with its manifest entry."""
    file_name, (fs, root) = (
        f"{shard:06}-{uuid.uuid4().hex[:12]}.bin",
        FileSystem.from_uri(uri),
    )
    fs.create_dir(root)
    with fs.open_output_stream(f"{root}/{file_name}") as output:
        for frame in frames:
            entry = {
                "shard": shard,
                "file": file_name,
                "offset": output.tell(),
                "tokens": len(frame.values),
            }
            entry["size"] = output.write(_serialize_frame(frame))
            yield frame, {column: [value] for column, value in entry.items()}


def _read_frame(uri: str, entry: dict) -> _Frame:
    fs, root = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{root}/{entry['file']}") as shard_file:
        return _deserialize_frame(shard_file.read_at(entry["size"], entry["offset"]))


def _iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _partition_documents(docs: DataFrame, order: str, shards: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and a shard key, ``stretch``, whose values sort in the requested output order."""
    texts_df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    partition_id = F.spark_partition_id()
    if order == AS_STORED:
        shard_key = F.format_string(
            "%s %020d %010d",
            F.input_file_name(),
            F.input_file_block_start(),
            partition_id,
        )
        return texts_df.withColumn("stretch", shard_key)
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_df.withColumn("stretch", F.format_string("%010d", partition_id))


def _split_into_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch of rows per frame. All rows in a frame have the same shard key."""
    for batch in batches:
        starts = np.flatnonzero(
            run_start_mask(batch["stretch"].dictionary_encode().indices.to_numpy())
        )
        for start, stop in pairwise([*starts, len(batch)]):
            shard_rows = batch[start:stop]
            yield from (
                shard_rows[chunk]
                for chunk in chunk_texts(shard_rows["text"], FRAME_TEXT_BYTES)
            )


def _write_token_ids(
    texts_df: DataFrame, get_encoder: Callable[[], TextEncoder], end_id: int, uri: str
) -> DataFrame:
    """Write a file of raw token ids per shard key. Each task emits a row per frame, then a count per token id."""

    def tokenize_batch(batch: pa.RecordBatch) -> _Frame:
        token_ids, offsets = get_encoder().encode(batch["text"])
        return _Frame(
            batch["doc_id"],
            np.diff(offsets) + 1,
            np.insert(token_ids, offsets[1:], end_id),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(0, np.int64)
        for shard_key, shard_batches in groupby(
            _split_into_frames(batches), lambda batch: batch["stretch"][0].as_py()
        ):
            for frame, entry in _write_shard(
                uri, 0, map(tokenize_batch, shard_batches)
            ):
                previous_counts = counts
                counts = np.bincount(frame.values, minlength=len(counts))
                counts[: len(previous_counts)] += previous_counts
                yield {
                    **entry,
                    "stretch": [shard_key],
                    "token_id": [None],
                    "occurrences": [None],
                }
        seen_ids = np.flatnonzero(counts)
        null_columns = dict.fromkeys(
            ("stretch", "file", "offset", "size"), pa.nulls(len(seen_ids))
        )
        yield {**null_columns, "token_id": seen_ids, "occurrences": counts[seen_ids]}

    return map_batches(
        texts_df,
        write_partition,
        f"stretch string, {_FRAME_LOCATION_SCHEMA}, token_id long, occurrences long",
    )


def _rank_token_ids(entries_df: DataFrame) -> DataFrame:
    """Rank the observed token ids by descending frequency. The row count is bounded by the vocabulary size."""
    counts_df = (
        entries_df.dropna(subset="token_id")
        .groupBy("token_id")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    return counts_df.selectExpr(
        "row_number() over (order by occurrences desc, token_id) - 1 as rank", "*"
    )


def _load_ids_by_rank(spark: SparkSession, folder: str) -> np.ndarray:
    ranks = (
        spark.read.schema("rank int, token_id long")
        .parquet(f"{folder}/ranks")
        .toArrow()
    )
    return ranks.sort_by("rank")["token_id"].to_numpy().astype("<u4")


def _write_ranks(
    entries_df: DataFrame, ids_by_rank: np.ndarray, source_uri: str, target_uri: str
) -> DataFrame:
    """Rewrite the raw token ids of each shard key as a numbered shard, replacing each id with its rank."""
    ranks_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))

    def read_as_ranks(entry: dict) -> _Frame:
        frame = _read_frame(source_uri, entry)
        return frame._replace(values=ranks_by_id.take(frame.values))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, shard_entries in groupby(
            _iter_entries(batches), itemgetter("shard")
        ):
            yield from (
                entry
                for _, entry in _write_shard(
                    target_uri, shard, map(read_as_ranks, shard_entries)
                )
            )

    shard_keys_df = entries_df.select("stretch").dropna().distinct()
    shards_df = shard_keys_df.selectExpr(
        "stretch", "row_number() over (order by stretch) - 1 as shard"
    )
    frames_df = force_repartition(
        entries_df.join(shards_df, "stretch").select("shard", "file", "offset", "size"),
        "shard",
    )
    return map_batches(
        frames_df.sortWithinPartitions("shard", "offset"),
        write_partition,
        f"shard long, {_FRAME_LOCATION_SCHEMA}, tokens long",
    )


@staging_scope()
def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shards: int | None = None,
    order: str = BY_ID,
) -> None:
    """Tokenize the full ``text`` of each row, append ``end_id``, and write the documents in the given ``order``.

    Ordering by ``doc_id`` writes at most ``shards`` files, by default one per shuffle partition. Null ids sort
    first, and ties are broken by text hash. For a file-based table, ``stored`` instead preserves the input order,
    with files sorted by name. This retains the order of a pre-shuffled dataset mix and avoids sending the text
    through a Spark shuffle.

    Duplicate rows are kept. A null or empty text produces only the end id, and an oversized text gets its own
    frame. Other columns are ignored, and an empty table produces no frames. ``folder`` must not already exist.
    Both it and the session's shared folder must be on file systems that PyArrow can also access.

    Ranks depend on global token counts, so raw ids are written to staging files first and then re-encoded.
    """
    if order not in ORDERS:
        raise ValueError(f"order must be one of {ORDERS}, not {order!r}")
    spark = docs.sparkSession
    tokenizer_config = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = load_once_per_worker(spark, lambda: TextEncoder(tokenizer_config))
    staging_uri = as_uri(spark, staging_folder(spark))
    texts_df = _partition_documents(
        docs, order, shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    with shuffle_cleanup(spark):
        entries_df = materialize(
            _write_token_ids(texts_df, get_encoder, end_id, staging_uri)
        )
    _rank_token_ids(entries_df).write.parquet(f"{folder}/ranks")
    manifest_df = _write_ranks(
        entries_df,
        _load_ids_by_rank(spark, folder),
        staging_uri,
        as_uri(spark, f"{folder}/shards"),
    )
    manifest_df.write.parquet(f"{folder}/frames")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read the output of :func:`write_token_files` into a DataFrame with one row per document.

    The columns are ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens``, ``ids_crc32``
    (the checksum of its ids as little-endian unsigned 32-bit integers) and, if ``with_ids`` is true, ``ids``.
    """
    uri = as_uri(spark, f"{folder}/shards")
    ids_by_rank = _load_ids_by_rank(spark, folder)

    def read_documents(entry: dict) -> Columns:
        frame = _read_frame(uri, entry)
        token_ids = ids_by_rank.take(frame.values)
        offsets = lengths_to_offsets(frame.lengths)
        return {
            "doc_id": frame.doc_ids,
            "start": entry["start"] + offsets[:-1],
            "n_tokens": frame.lengths,
            "ids_crc32": [
                zlib.crc32(doc_tokens)
                for doc_tokens in np.split(token_ids, offsets[1:-1])
            ],
            "ids": to_list_array(token_ids, offsets),
        }

    manifest_df = spark.read.parquet(f"{folder}/frames").withColumn(
        "place", F.expr("(shard << 40) + offset")
    )
    frames_df = add_prefix_sums(
        manifest_df, [], "place", {"start": F.col("tokens")}, _SHARDS_PER_BLOCK << 40
    )
    schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )
    return map_batches(
        force_repartition(frames_df, "place"),
        lambda batches: map(read_documents, _iter_entries(batches)),
        schema,
    )
