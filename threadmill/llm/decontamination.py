"""Find and remove benchmark passages in training documents.

Each task splits its documents into shards, builds a word-level FM-index per shard, and searches it for
every benchmark window. The corpus is read once and never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.dataset import dataset
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.limits import require_positive
from threadmill.llm.arrays import (
    to_list_array,
    distinct,
    parent_indices,
    ranges,
    splitmix64,
    sums,
)
from threadmill.llm.fm_index import FMIndex
from threadmill.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    load_once_per_worker,
    chunk_texts,
    with_text_columns,
)
from threadmill.llm.words import ALPHANUMERIC, TokenizedBatch, hash_words
from threadmill.sources.folders import as_uri, scratch_folder

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_SHARD_BYTES = 4 * 1024 * 1024
_BETWEEN_DOCUMENTS, _FIRST_WORD = 1, 2
_BIGRAM_HASH_BITS = 22

_CONTAMINATION_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<first_word: long, n_words: long>>, clean_text string"
)


def _hash_bigrams(words: TokenizedBatch) -> np.ndarray:
    """Hash each pair of adjacent words."""
    hashes = hash_words(words.vocabulary)
    return (
        (splitmix64(hashes)[words.ids[:-1]] ^ hashes[words.ids[1:]])
        >> np.uint64(64 - _BIGRAM_HASH_BITS)
    ).astype(np.int32)


class _BenchmarkBlock:
    """A batch of benchmark items encoded as word ids, with window start positions grouped by window length."""

    def __init__(self, rows: pa.RecordBatch, width: int):
        words = TokenizedBatch(rows["text"], ALPHANUMERIC)
        self.item_ids = rows["item_id"]
        self.vocabulary = words.vocabulary
        self.ids, self.bounds = words.ids, words.bounds
        self.pairs = _hash_bigrams(words)
        self.starts = {}
        lengths = np.minimum(words.counts, width)
        for length in distinct(lengths[lengths > 0]).tolist():
            item_idx = np.flatnonzero(lengths == length)
            self.starts[length] = ranges(
                words.bounds[item_idx], words.counts[item_idx] - length + 1
            ).astype(np.int32)


def _make_benchmark_loader(
    items: DataFrame, width: int, in_memory: bool
) -> Callable[[], Iterable[_BenchmarkBlock]]:
    """Return a loader of benchmark blocks, cached per worker if ``in_memory``, otherwise reread from shared files."""

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_BenchmarkBlock]:
        return (
            _BenchmarkBlock(batch[rows], width)
            for batch in batches
            for rows in chunk_texts(batch["text"])
        )

    spark = items.sparkSession
    if in_memory:
        table = items.toArrow().combine_chunks()
        return load_once_per_worker(
            spark, lambda: list(build_blocks(table.to_batches()))
        )
    path = f"{scratch_folder(spark)}/items"
    items.write.parquet(path)
    uri = as_uri(spark, path)
    return lambda: build_blocks(
        dataset(uri).to_batches(
            batch_size=1024, batch_readahead=1, fragment_readahead=1
        )
    )


class _Shard:
    """A word-level index over a batch of documents that accumulates benchmark matches."""

    def __init__(self, texts: pa.Array):
        self._words = words = TokenizedBatch(texts, ALPHANUMERIC)
        self._index = FMIndex(
            np.insert(words.ids + _FIRST_WORD, words.bounds[1:], _BETWEEN_DOCUMENTS)
        )
        self._indexed_bounds = words.bounds + np.arange(len(words.bounds))
        self._reach = np.zeros(len(words.ids), np.int64)
        self._items: list[set[str]] = [set() for _ in range(len(texts))]
        self._has_pair = np.zeros(1 << _BIGRAM_HASH_BITS, bool)
        self._has_pair[_hash_bigrams(words)] = True

    def _windows(
        self, block: _BenchmarkBlock
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield item indices and symbols per window length, pruning windows with a word or bigram not in the shard."""
        for length, starts in block.starts.items():
            for offset in range(length - 1):
                starts = starts[self._has_pair[block.pairs[offset:][starts]]]
            if len(starts):
                unique_ids, inverse = np.unique(
                    block.ids[starts[:, None] + np.arange(length)], return_inverse=True
                )
                shard_word_ids = pc.index_in(
                    block.vocabulary.take(unique_ids), value_set=self._words.vocabulary
                )
                phrases = (
                    pc.add(shard_word_ids, _FIRST_WORD)
                    .fill_null(0)
                    .to_numpy()[inverse.reshape(-1, length)]
                )
                is_candidate = phrases.all(axis=1)
                yield np.searchsorted(
                    block.bounds, starts[is_candidate], "right"
                ) - 1, phrases[is_candidate]

    def search(self, block: _BenchmarkBlock) -> None:
        """Record every occurrence of the block's windows. Duplicate windows are located only once."""
        n_docs = len(self._items)
        for item_idx, phrases in self._windows(block):
            range_starts, counts = self._index.search(phrases)
            matched = np.flatnonzero(counts)
            rows, first_idx, window_idx = np.unique(
                range_starts[matched], return_index=True, return_inverse=True
            )
            match_counts = counts[matched][first_idx]
            positions = self._index.locate(ranges(rows, match_counts))
            doc_idx = np.searchsorted(self._indexed_bounds, positions, "right") - 1
            starts = positions - doc_idx
            self._reach[starts] = np.maximum(
                self._reach[starts], starts + phrases.shape[1]
            )

            window_doc_keys = distinct(
                np.repeat(np.arange(len(rows)), match_counts) * n_docs + doc_idx
            )
            offsets = np.searchsorted(
                window_doc_keys, np.arange(len(rows) + 1) * n_docs
            )
            fan_out = np.diff(offsets)[window_idx]
            matched_docs = (
                window_doc_keys[ranges(offsets[window_idx], fan_out)] % n_docs
            )
            for item_doc_key in distinct(
                np.repeat(item_idx[matched], fan_out) * n_docs + matched_docs
            ).tolist():
                self._items[item_doc_key % n_docs].add(
                    block.item_ids[item_doc_key // n_docs].as_py()
                )

    def _text_without(
        self, doc_idx: int, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> str:
        words = self._words
        starts = [words.text_starts[doc_idx], *words.ends[span_ends - 1]]
        ends = [*words.starts[span_starts], words.text_starts[doc_idx + 1] - 1]
        return b"".join(
            words.content[start:end] for start, end in zip(starts, ends)
        ).decode(errors="replace")

    def findings(self) -> Columns:
        """Merge matches into spans and return the result columns. ``clean_text`` is null if nothing is removed."""
        words = self._words
        is_hit = np.maximum.accumulate(self._reach) > np.arange(len(self._reach))
        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, words.bounds)
        run_starts = np.flatnonzero(
            np.diff(hits + parent_indices(hit_offsets), prepend=-2) > 1
        )
        span_starts = hits[run_starts]
        lengths = np.diff(run_starts, append=len(hits))
        offsets = np.searchsorted(span_starts, words.bounds)

        clean_texts: list[str | None] = [None] * len(self._items)
        for doc_idx in np.flatnonzero(np.diff(offsets)):
            doc_spans = slice(offsets[doc_idx], offsets[doc_idx + 1])
            clean_texts[doc_idx] = self._text_without(
                doc_idx,
                span_starts[doc_spans],
                span_starts[doc_spans] + lengths[doc_spans],
            )
        spans = [span_starts - words.bounds[parent_indices(offsets)], lengths]
        return {
            "n_words": words.counts,
            "n_hit": sums(lengths, offsets),
            "item_ids": [sorted(item_ids - {None}) for item_ids in self._items],
            "spans": to_list_array(
                pa.StructArray.from_arrays(spans, ["first_word", "n_words"]), offsets
            ),
            "clean_text": clean_texts,
        }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap between its ``text`` and the ``benchmark`` items (``item_id``, ``text``).

    Matching ignores ASCII case and punctuation. A window is ``window_words`` consecutive words of an item, or
    the whole item if it is shorter. A document word is a hit if it falls within any matched window. The
    output columns, which overwrite any with the same name, are ``n_words``, ``n_hit``, ``item_ids`` (distinct,
    sorted strings), ``spans`` (maximal runs of hits, zero-indexed) and ``clean_text`` (the
    text with those spans removed).

    Null and empty texts have no words and are left unchanged; as items they match nothing. Items with a null id
    produce hits but are omitted from ``item_ids``. Duplicate rows are preserved, and either input may be empty.

    A shard holds about ``shard_bytes`` of text, or one longer document, and needs about 30 times that much memory
    to build. Each shard scans the whole benchmark, so the default shard size scales with the benchmark size.
    """
    items = benchmark.selectExpr(
        "string(item_id) as item_id", "string(text) as text"
    ).filter("text != ''")
    benchmark_bytes = items.selectExpr(
        "zeroifnull(sum(octet_length(concat_ws('', item_id, text)) + 16))"
    ).first()[0]
    shard_bytes = (
        min(max(benchmark_bytes // 4, CHUNK_BYTES), MAX_SHARD_BYTES)
        if shard_bytes is None
        else shard_bytes
    )
    require_positive(window_words=window_words, shard_bytes=shard_bytes)
    load_blocks = _make_benchmark_loader(
        items, window_words, benchmark_bytes <= max_broadcast_bytes
    )

    def search_shard(texts: pa.Array) -> Columns:
        shard = _Shard(texts)
        for block in load_blocks():
            shard.search(block)
        return shard.findings()

    annotated_df = with_text_columns(
        docs, search_shard, _CONTAMINATION_SCHEMA, shard_bytes
    )
    return annotated_df.withColumn("clean_text", F.coalesce("clean_text", "text"))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Remove benchmark passages from ``text`` and drop fully contaminated rows.

    Other columns and uncontaminated rows are unchanged.
    """
    nested_df = docs.select(F.struct("*").alias("row"), "text")
    retained_df = find_contamination(
        nested_df, benchmark, window_words, shard_bytes
    ).filter("n_hit = 0 or n_hit < n_words")
    return retained_df.select(
        F.col("row").withField("text", F.col("clean_text")).alias("row")
    ).select("row.*")
