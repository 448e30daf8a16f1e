"""Mix the sources of a corpus by target weight into shuffled shards of equal size.

Each source's documents are concatenated in random order, for multiple epochs if the source is upsampled,
and that stream is split into blocks of words. A source's quota is the number of blocks that fill its target.
A binary tree splits all quotas among the shards, with one multivariate hypergeometric draw per node. Shard
compositions are thus distributed as in a global shuffle of all blocks, although each shard computes only its
own path. Each shard then takes a disjoint range of every source's permuted blocks, so no block is drawn twice.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.limits import require_positive, collect_bounded
from threadmill.llm.arrays import ranges, splitmix64
from threadmill.llm.tasks import Columns, map_batches
from threadmill.llm.words import NON_WHITESPACE, word_count
from threadmill.operators.scaling import (
    add_prefix_aggregates,
    join_lookup,
    ensure_parallelism,
)
from threadmill.sources.folders import materialize

MAX_SOURCES = 1_000_000
# NumPy's hypergeometric sampler requires a population of fewer than a billion items.
_MAX_BLOCKS = 900_000_000
_RANGE_BITS = 12

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


@dataclass(frozen=True)
class MixRule:
    """Size and sharding settings for a mix.

    ``share`` is the mix size as a fraction of the corpus word count. No document is sampled more than
    ``max_repeats`` times. With ``whole_documents``, each source ends at the document boundary nearest to its
    target. Otherwise, its last document is truncated to meet the target word count exactly.
    """

    share: float = 1.0
    max_repeats: int = 3
    whole_documents: bool = True
    shard_words: int = 1 << 22
    block_words: int = 1 << 11
    seed: int = 0


def allocate_with_caps(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess until no cap is exceeded."""
    allocations = [Fraction(0)] * len(caps)
    remaining_weight = sum(map(Fraction, weights))
    cap_ratios = [
        (cap / Fraction(weight), index)
        for index, (cap, weight) in enumerate(zip(caps, weights))
        if weight
    ]
    for _, index in sorted(cap_ratios):
        allocations[index] = min(
            Fraction(caps[index]), total * Fraction(weights[index]) / remaining_weight
        )
        total = total - allocations[index]
        remaining_weight = remaining_weight - Fraction(weights[index])
    return allocations


def compute_shard_quotas(
    quotas: np.ndarray, shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to all shards before ``shard``, and to ``shard`` itself."""
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = n_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_size = total * middle // n_shards - total * low // n_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_size)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = middle
    return offsets, quotas


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` selected by its key.

    A Feistel network permutes the range up to the next power of four, with cycle walking until the result is in range.
    """
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        half_bits = ((np.frexp(sizes[pending])[1] + 1) // 2).astype(np.uint64)
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_index in range(4):
            left, right = (
                right,
                left ^ splitmix64(keys[pending] + (right << 2 | round_index)) & mask,
            )
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)


def _sample_blocks(
    spark: SparkSession, quotas: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = compute_shard_quotas(quotas, shard, n_shards, seed)
            sources = np.repeat(np.arange(len(quotas)), counts)
            blocks = permute_indices(
                ranges(offsets, counts),
                quotas[sources],
                splitmix64(splitmix64(sources) + seed),
            )
            yield {
                "source_no": sources,
                "block": blocks,
                "shard": np.full(len(sources), shard),
            }

    # Hint a sort-merge join: Spark would estimate this table's size from its few input rows and broadcast it.
    return map_batches(
        spark.range(n_shards), assign_blocks, "source_no int, block long, shard int"
    ).hint("merge")


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Key ``docs`` by ID and content hash, to distinguish rows that share an ID but differ in source or text."""
    source = F.col("source").cast("string")
    text = F.col("text").cast("string")
    content_hash = F.xxhash64(source.isNull(), source, text.isNull(), text).alias(
        "version"
    )
    return docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        content_hash,
        source,
        word_count(text).alias("size"),
    )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix, without document text.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size`` and ``target`` for every input row.
    ``draws`` has a row for each time a document is sampled: ``doc_id``, the number of ``words`` sampled, the
    ``shard`` and ``place``, a random sort key within the shard.
    """

    documents: DataFrame
    draws: DataFrame

    def taken(self) -> DataFrame:
        """Return ``documents`` with ``taken``, each document's sampled word count across shards, including repeats."""
        join_keys = ["doc_id", "version", "before"]
        totals = self.draws.groupBy(*join_keys).agg(F.sum("words").alias("taken"))
        return join_lookup(self.documents, totals, join_keys, "left").fillna(
            0, ["taken"]
        )

    def rows(self, docs: DataFrame, shard_column: str | None = None) -> DataFrame:
        """Return the sampled rows of ``docs``, one per draw, sorted by shard and shuffled within each shard."""
        join_key = F.struct("doc_id", "version").alias("key")
        unique_docs = (
            _with_row_key(docs).groupBy(join_key).agg(F.first("row").alias("row"))
        )
        sampled = unique_docs.join(
            self.draws.select(join_key, "size", "words", "shard", "place"), "key"
        )

        spaced_words = F.regexp_extract_all(
            "row.text", F.lit(rf"\s*+{NON_WHITESPACE}"), 0
        )
        truncated = F.col("row").withField(
            "text", F.array_join(F.slice(spaced_words, 1, F.col("words")), "")
        )
        row = F.when(F.col("words") < F.col("size"), truncated).otherwise(F.col("row"))
        ordered = sampled.select(row.alias("row"), "shard", "place").orderBy(
            "shard", "place"
        )
        return ordered.select(
            "row.*", *([F.col("shard").alias(shard_column)] if shard_column else [])
        )


def _build_source_table(
    doc_sizes: DataFrame, weights: Weights, rule: MixRule
) -> pa.Table:
    """Build a table of each source's index, size and target, sorted by name in code point order with null last."""
    sizes = dict(
        collect_bounded(doc_sizes.groupBy("source").sum("size"), MAX_SOURCES, "sources")
    )
    names = sorted(sizes, key=lambda name: (name is None, name))
    source_weights = (
        list(weights(names))
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if (
        len(source_weights) != len(names)
        or min(source_weights, default=0) < 0
        or rule.share < 0
    ):
        raise ValueError(
            "expected a weight for every source, and no negative weight or share"
        )
    caps = [rule.max_repeats * sizes[name] for name in names]
    targets = allocate_with_caps(
        Fraction(rule.share) * sum(sizes.values()), source_weights, caps
    )
    return pa.table(
        {
            "source": pa.array(names, pa.string()),
            "source_no": pa.array(range(len(names)), pa.int32()),
            "source_size": pa.array([sizes[name] for name in names], pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
            "wanted": pa.array(map(round, targets), pa.int64()),
        }
    )


def _with_cumulative_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add a random ``order`` and ``before``, each row's word offset in its source. Large sources span many tasks."""
    ordered = documents.withColumn(
        "order", F.xxhash64("doc_id", "version", F.lit(seed))
    )
    range_bucket = F.shiftright("order", 64 - _RANGE_BITS)
    with_offsets = add_prefix_aggregates(
        ordered, ["source"], "order", range_bucket, {"before": F.col("size")}, F.sum
    )
    return with_offsets.fillna(0, ["before"])


def plan_mix(docs: DataFrame, weights: Weights, rule: MixRule = MixRule()) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id``, ``text``, ``source``). The plan is deterministic for the same input rows.

    ``weights`` maps sources to weights (0 if absent), or is a function from the sorted sources to their
    weights. At most ``MAX_SOURCES`` sources are allowed, and null counts as a source. Sizes are counts of
    whitespace-delimited words, so null and empty texts have size 0 and are never sampled. Every row is a
    document, including duplicates and rows without an ID. Other columns are ignored, and empty input gives an
    empty mix. A very long text is assigned entirely to the shard that draws its first block.
    """
    require_positive(
        max_repeats=rule.max_repeats,
        shard_words=rule.shard_words,
        block_words=rule.block_words,
    )
    spark = docs.sparkSession
    doc_sizes = materialize(
        _with_row_key(ensure_parallelism(docs.select("doc_id", "text", "source"))).drop(
            "row"
        )
    )
    sources = _build_source_table(doc_sizes, weights, rule)
    documents = join_lookup(
        _with_cumulative_offsets(doc_sizes, rule.seed),
        F.broadcast(spark.createDataFrame(sources)),
        ["source"],
    )

    targets = sources["wanted"].to_numpy()
    block_words = max(rule.block_words, math.ceil(targets.sum() / _MAX_BLOCKS))
    blocks = _sample_blocks(
        spark,
        -(-targets // block_words),
        math.ceil(targets.sum() / rule.shard_words),
        rule.seed,
    )

    words_sql = (
        "if(2 * start + size < 2 * wanted, size, 0)"
        if rule.whole_documents
        else "least(size, wanted - start)"
    )
    draws = (
        documents.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(rule.max_repeats - 1)))
        )
        .withColumn("start", F.expr("epoch * source_size + before"))
        .withColumns(
            {"words": F.expr(words_sql), "block": F.expr(f"start div {block_words}")}
        )
        .filter("words > 0")
        .join(blocks, ["source_no", "block"])
        .withColumn("place", F.xxhash64("order", "start"))
    )
    return MixPlan(documents, draws)
