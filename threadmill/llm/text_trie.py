"""Exact text deduplication using radix tries (Morrison, 1968).

1. Sample the texts to find prefixes that split them into range partitions of equal byte size. Each prefix is as
   short as possible: a byte or two where texts differ early, and much longer where many share a common prefix.
2. Each task deduplicates its texts in a trie before shuffling them to their range. This map-side combine means
   that a text with a million duplicates is shuffled once per trie rather than a million times.
3. Each range deduplicates its input in tries again. Their terminal nodes hold the minimum id of each text.

Full texts are compared byte for byte. Prefixes and hashes are used only for partitioning.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from os.path import commonprefix
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.limits import require_positive
from threadmill.llm.arrays import distinct
from threadmill.llm.tasks import Columns, map_batches, load_once_per_worker, chunk_texts

TRIE_BYTES = 32 * 1024 * 1024
# Driver memory budget for the prefix sample, and the number of rows sampled per range.
SAMPLE_BYTES = 16 * 1024 * 1024
SAMPLES_PER_RANGE = 32
_NODE_BYTES = 400
_ROWS_PER_BATCH = 1024
_CELLS_PER_RANGE = 1 << 12


class _Node:
    __slots__ = ("edge", "children", "least", "copies")

    def __init__(self, edge: bytes):
        self.edge = edge
        self.children = {}
        self.least = None
        self.copies = 0


def _common_prefix_length(edge: bytes, text: bytes, start: int) -> int:
    """Return the length in bytes of the common prefix of ``edge`` and ``text[start:]``."""
    size = min(len(edge), len(text) - start)
    mismatches = np.frombuffer(edge, np.uint8, size) != np.frombuffer(
        text, np.uint8, size, start
    )
    first_mismatch = int(mismatches.argmax())
    return first_mismatch if mismatches[first_mismatch] else size


class RadixTrie:
    """A compressed trie of byte strings. ``size`` is its approximate memory usage in bytes."""

    def __init__(self) -> None:
        self._root, self.size = _Node(b""), 0

    def insert(self, text: bytes, value: Any, copies: int = 1) -> None:
        """Add ``copies`` occurrences of ``text``, keeping the minimum ``value`` seen at its terminal node."""
        node, offset = self._root, 0
        while offset < len(text):
            child = node.children.get(text[offset])
            if child is None:
                child = node.children[text[offset]] = _Node(text[offset:])
                self.size += len(child.edge) + _NODE_BYTES
            elif not text.startswith(child.edge, offset):
                prefix_length = _common_prefix_length(child.edge, text, offset)
                suffix_node = child
                child = node.children[text[offset]] = _Node(
                    suffix_node.edge[:prefix_length]
                )
                suffix_node.edge = suffix_node.edge[prefix_length:]
                child.children[suffix_node.edge[0]] = suffix_node
                self.size += _NODE_BYTES
            node, offset = child, offset + len(child.edge)
        node.least = min(node.least, value) if node.copies else value
        node.copies += copies

    def terminals(self) -> Iterator[tuple[bytes, Any, int]]:
        """Yield each distinct text with its minimum value and occurrence count."""
        path, stack = bytearray(), [(self._root, 0)]
        while stack:
            node, depth = stack.pop()
            path[depth:] = node.edge
            if node.copies:
                yield bytes(path), node.least, node.copies
            stack.extend((child, len(path)) for child in node.children.values())


@dataclass(frozen=True)
class PrefixRanges:
    """Range partitions bounded by ``splitters``. Texts with the same first ``depth`` bytes are ordered by hash."""

    splitters: list[bytes]
    depth: int

    def key(self, text: bytes, text_hash: int) -> bytes:
        """Return the partition key to compare with the splitters."""
        return text[: self.depth] + text_hash.to_bytes(8, signed=True)

    def number(self, text: bytes, text_hash: int) -> int:
        """Return the zero-based index of the range containing ``text``."""
        return bisect_right(self.splitters, self.key(text, text_hash))


def text_hash() -> Column:
    """Hash the ``text`` column, treating null as an empty string."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text_hash"
    )


def compute_prefix_ranges(
    docs: DataFrame, num_ranges: int, sample_bytes: int = SAMPLE_BYTES
) -> PrefixRanges:
    """Compute up to ``num_ranges`` ranges that split the distinct texts about evenly by byte size."""
    num_samples = num_ranges * SAMPLES_PER_RANGE
    ranges = PrefixRanges([], sample_bytes // (2 * num_samples))
    text_bytes = F.expr("binary(coalesce(string(text), ''))")
    sample = (
        docs.filter(F.pmod(text_hash(), F.lit(max(docs.count(), 1))) < num_samples)
        .select(
            F.substring(text_bytes, 1, ranges.depth),
            text_hash(),
            F.length(text_bytes) + _NODE_BYTES,
        )
        .distinct()
        .take(2 * num_samples)
    )
    if not sample:
        return ranges
    keys, sizes = zip(
        *sorted(
            (ranges.key(bytes(prefix), hash_value), size)
            for prefix, hash_value, size in sample
        )
    )
    split_indices = distinct(
        np.searchsorted(
            np.cumsum(sizes), np.arange(1, num_ranges) * sum(sizes) / num_ranges
        )
    )
    splitters = (
        keys[index][: len(commonprefix(keys[index - 1 : index + 1])) + 1]
        for index in split_indices
        if index
    )
    return PrefixRanges(list(splitters), ranges.depth)


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[Columns]:
    """Deduplicate rows in a trie. Once it reaches ``trie_bytes``, flush it at the next ``cell`` boundary."""

    def flush_trie(trie: RadixTrie) -> Iterator[Columns]:
        terminals = trie.terminals()
        while entries := list(islice(terminals, _ROWS_PER_BATCH)):
            texts, doc_keys, copies = zip(*entries)
            doc_ids, hashes = zip(*doc_keys)
            yield {
                "doc_id": doc_ids,
                "text_hash": hashes,
                "copies": copies,
                "text": texts,
            }

    trie, last_cell = RadixTrie(), None
    for rows in (
        batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"])
    ):
        columns = (
            rows[name].to_pylist()
            for name in ("text", "doc_id", "text_hash", "copies", "cell")
        )
        for text, doc_id, hash_value, copies, cell in zip(*columns):
            if trie.size >= trie_bytes and cell != last_cell:
                yield from flush_trie(trie)
                trie = RadixTrie()
            trie.insert(text, (doc_id, hash_value), copies)
            last_cell = cell
    yield from flush_trie(trie)


def deduplicate_texts(
    docs: DataFrame, ranges: int | None = None, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return one row per distinct ``text`` with its minimum ``doc_id``, ``text_hash`` and number of ``copies``.

    An input row duplicates the text of a smaller id if and only if its id and :func:`text_hash` are absent from
    the result; the hash only distinguishes rows that share an id. Null text is treated as empty, and rows with a
    null id are ignored, as are all other columns. ``ranges`` defaults to the number of shuffle partitions. Each
    range is processed in hash buckets (``cell``), limiting a trie to about ``trie_bytes`` or one oversized text.
    """
    spark = docs.sparkSession
    num_ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    require_positive(ranges=num_ranges, trie_bytes=trie_bytes)
    texts_df = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id is not null"
    )
    prefix_ranges = compute_prefix_ranges(texts_df, num_ranges)
    get_ranges = load_once_per_worker(spark, lambda: prefix_ranges)

    def deduplicate_and_assign_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for columns in _deduplicate_batches(batches, trie_bytes):
            yield {
                **columns,
                "range": list(
                    map(get_ranges().number, columns["text"], columns["text_hash"])
                ),
            }

    schema = "doc_id long, text_hash long, copies long"
    cell = F.pmod("text_hash", F.lit(_CELLS_PER_RANGE))
    input_df = texts_df.select(
        "doc_id",
        text_hash(),
        F.expr("1L as copies"),
        F.expr("binary(nvl(string(text), '')) as text"),
    )
    combined_df = map_batches(
        input_df.withColumn("cell", cell),
        deduplicate_and_assign_ranges,
        f"{schema}, text binary, range int",
    )
    partitioned_df = (
        combined_df.withColumn("cell", cell)
        .repartitionById(num_ranges, "range")
        .sortWithinPartitions("cell")
    )
    return map_batches(
        partitioned_df,
        lambda batches: _deduplicate_batches(batches, trie_bytes),
        schema,
    )
