"""Distributed similarity join over regions of shingle sets.

A region is a group of rows (``region``, ``doc_id``, ``home``, ``shingles``) with the same ``region`` key. Its
candidate pairs are those with at least one home row, meaning a row whose ``home`` flag is true. No task
receives more than two blocks of a region.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import to_list_array
from threadmill.llm.shingles import Similarity, find_distinctive_shingles
from threadmill.llm.tasks import Columns, map_batches
from threadmill.llm.voronoi import (
    SAMPLE_SETS,
    assign,
    choose_pivots,
    find_similar_pairs,
    linked_pairs,
    should_split,
)
from threadmill.operators.scaling import force_repartition, join_lookup
from threadmill.sources.folders import materialize

MAX_LEVELS = 4
# A set counts as one extra set per this many shingles, which also bounds block size in bytes.
_SHINGLES_PER_SET = 4096
_LINKS_PER_BATCH = 65_536

_MEMBER = ["region", "doc_id", "home", "shingles"]
_LINK = ["left", "right", "similarity"]

# Maps a region's sample and one block of its rows to output row indices, home flags and a value per output row.
PlacementFn = Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, pa.Array]]


def _unpack_sets(packed: list[bytes]) -> np.ndarray:
    return np.fromiter(
        (np.frombuffer(buffer, np.uint64) for buffer in packed), object, len(packed)
    )


def _join_in_tasks(
    members: DataFrame, similarity: Similarity, spanning: bool
) -> DataFrame:
    def iter_region_links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for _, region_rows in groupby(rows, itemgetter(0)):
            _, doc_ids, is_home, packed = zip(*region_rows)
            doc_ids = np.array(doc_ids)
            for left, right, scores in find_similar_pairs(
                _unpack_sets(packed), np.array(is_home), similarity, spanning
            ):
                yield doc_ids[left], doc_ids[right], scores

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, n_buffered = [], 0
        for links in iter_region_links(batches):
            if n_buffered >= _LINKS_PER_BATCH:
                yield dict(zip(_LINK, map(np.concatenate, zip(*buffer))))
                buffer, n_buffered = [], 0
            buffer.append(links)
            n_buffered += len(links[0])
        if buffer:
            yield dict(zip(_LINK, map(np.concatenate, zip(*buffer))))

    sorted_members = force_repartition(members, "region").sortWithinPartitions(
        "region", "doc_id"
    )
    return map_batches(
        sorted_members, join_partition, "left long, right long, similarity double"
    )


def _apply_placement(
    oversized_members: DataFrame,
    placement_fn: PlacementFn,
    name: str,
    kind: str = "long",
) -> DataFrame:
    """Apply ``placement_fn`` to every block. All blocks of a region receive the same sample of its home rows."""

    def place_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [
                ("sampled", "descending"),
                ("doc_id", "ascending"),
                ("shingles", "ascending"),
            ]
        )
        n_sampled = rows["sampled"].to_numpy().sum()
        row_indices, is_home, values = placement_fn(rows[:n_sampled], rows[n_sampled:])
        rows = rows[n_sampled:].take(row_indices)
        return pa.table(
            [rows["region"], rows["doc_id"], is_home, rows["shingles"], values],
            [*_MEMBER, name],
        )

    row_hash = F.xxhash64("doc_id", "region")
    rows = oversized_members.select(
        *_MEMBER,
        F.lit(False).alias("sampled"),
        F.pmod(row_hash, "blocks").alias("block"),
    )
    samples = (
        oversized_members.filter("home")
        .groupBy("region", "blocks", F.pmod(row_hash, F.lit(SAMPLE_SETS)))
        .agg(F.min(F.struct(row_hash, F.struct(*_MEMBER).alias("row"))).alias("drawn"))
        .selectExpr("drawn.row.*", "true", "explode(sequence(0, blocks - 1))")
    )
    schema = f"region long, doc_id long, home boolean, shingles binary, {name} {kind}"
    return materialize(
        rows.union(samples).groupBy("region", "block").applyInArrow(place_block, schema)
    )


def _merge_into_pivot(
    oversized_members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Tag sets that match the region's most central ``pivot`` with its id, and clear their ``home`` flag.

    These sets are already connected through the pivot, so they need no pairwise comparison. This collapses a
    large cluster of near-duplicates in one step.
    """

    def match_to_pivot(
        sample: pa.Table, rows: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        candidates = _unpack_sets(sample["shingles"].to_pylist())
        is_home = np.ones(len(rows), bool)
        pivot = choose_pivots(candidates, similarity.radius)[:1] or [0]
        is_home[
            linked_pairs(
                _unpack_sets(rows["shingles"].to_pylist()),
                candidates[pivot],
                similarity,
            )[0]
        ] = False
        return (
            np.arange(len(rows)),
            is_home,
            pa.array(sample["doc_id"].to_numpy()[pivot * len(rows)], mask=is_home),
        )

    return _apply_placement(oversized_members, match_to_pivot, "pivot")


def _partition_by_pivots(oversized_members: DataFrame, radius: float) -> DataFrame:
    """Replicate each row to every Voronoi ``cell`` in its window. The cell is null if splitting saves no work."""

    def assign_cells(
        sample: pa.Table, rows: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        candidates = _unpack_sets(sample["shingles"].to_pylist())
        is_home = rows["home"].to_numpy()
        pivots = candidates[choose_pivots(candidates)]
        if not should_split(
            *assign(candidates, np.ones(len(sample), bool), pivots, radius)
        ):
            return np.arange(len(rows)), is_home, pa.nulls(len(rows), pa.int64())
        member_mask, home_mask = assign(
            _unpack_sets(rows["shingles"].to_pylist()), is_home, pivots, radius
        )
        row_indices, cells = np.nonzero(member_mask)
        return row_indices, home_mask[member_mask], pa.array(cells)

    return _apply_placement(oversized_members, assign_cells, "cell")


def _count_region_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    """Count the blocks needed for all rows and for home rows, in each region that has a candidate pair."""
    weight_sql = f"least(1 + length(shingles) div {8 * _SHINGLES_PER_SET}, {max(1, block_sets // 4)})"
    block_counts = members.groupBy("region").agg(
        F.expr(f"ceil(sum({weight_sql}) / {block_sets}) as blocks"),
        F.expr(f"ceil(sum(if(home, {weight_sql}, 0)) / {block_sets}) as home_blocks"),
        F.expr("any(home) and count(*) > 1 as has_pair"),
    )
    return materialize(block_counts.filter("has_pair").drop("has_pair"))


def _build_shingle_regions(distinctive_df: DataFrame, block_sets: int) -> DataFrame:
    """Group a region's documents into subregions by shared distinctive shingles (the ``telling`` column).

    Return each document's subregion ids (``meets``) and replication factor (``copies``). Shingles with the same
    minimum ``doc_id`` share a subregion.
    """
    postings = distinctive_df.selectExpr(
        "region", "doc_id", "explode(telling) as shingle"
    )
    id_ranges = postings.groupBy("region", "shingle").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared = join_lookup(
        postings, id_ranges.filter("first < last"), ["region", "shingle"]
    )
    assignments = materialize(
        shared.selectExpr(
            "region", "doc_id", "xxhash64(first, region) as meeting"
        ).distinct()
    )
    block_counts = assignments.groupBy("meeting").agg(
        F.expr(f"ceil(count(*) / {block_sets}) as blocks")
    )
    return (
        join_lookup(assignments, block_counts, ["meeting"])
        .groupBy("region", "doc_id")
        .agg(F.collect_list("meeting").alias("meets"), F.sum("blocks").alias("copies"))
    )


def _partition_by_shingles(
    members: DataFrame, similarity: Similarity, block_sets: int
) -> DataFrame:
    """Partition templated pages by their distinctive shingles, since they are roughly equidistant from any pivot.

    Sets with distinctive shingles become non-home rows and are compared with each other only in the subregions
    of those shingles. A set remains a home row if block-pair partitioning would replicate it fewer times. A
    region is left unchanged unless this reduces its number of home rows.
    """
    large_regions = _count_region_blocks(members, block_sets).filter("home_blocks > 1")
    if large_regions.isEmpty():
        return members

    def extract_distinctive(
        sample: pa.Table, rows: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        sets, sample_sets = (
            _unpack_sets(table["shingles"].to_pylist()) for table in (rows, sample)
        )
        shingles, offsets = find_distinctive_shingles(
            sets, sample_sets, similarity.percent
        )
        return (
            np.arange(len(rows)),
            rows["home"].to_numpy(),
            to_list_array(shingles.view(np.int64), offsets),
        )

    distinctive_df = _apply_placement(
        members.join(large_regions, "region"),
        extract_distinctive,
        "telling",
        "array<long>",
    )
    assigned = join_lookup(
        distinctive_df.join(large_regions, "region"),
        _build_shingle_regions(distinctive_df, block_sets),
        ["region", "doc_id"],
        "left",
    )
    rows = materialize(
        assigned.selectExpr(
            *_MEMBER,
            "meets",
            "size(telling) > 0 and nvl(copies, 0) <= home_blocks as apart",
        )
    )
    split_flags = rows.groupBy("region").agg(
        F.expr("count_if(not apart) < count_if(home) as sifted")
    )
    rows = rows.join(materialize(split_flags), "region")
    parent_rows = rows.selectExpr(
        "region", "doc_id", "if(sifted, not apart, home)", "shingles"
    )
    subregion_rows = rows.filter("sifted and apart").selectExpr(
        "explode(meets)", "doc_id", "home", "shingles"
    )
    return (
        members.join(large_regions, "region", "left_anti")
        .union(parent_rows)
        .union(subregion_rows)
    )


def _partition_by_block_pairs(members: DataFrame, block_sets: int) -> DataFrame:
    """Create a region per block pair whose first block has home rows; an exact fallback when pivots do not help."""
    non_home_blocks = "(blocks - home_blocks + 1)"
    own_block = f"if(home, pmod(xxhash64(doc_id), home_blocks), home_blocks + pmod(xxhash64(doc_id), {non_home_blocks}))"
    other_blocks = (
        f"explode(sequence(0, home_blocks - 1 + if(home, {non_home_blocks}, 0)))"
    )
    paired = members.join(
        _count_region_blocks(members, block_sets), "region"
    ).selectExpr("*", f"{own_block} own", f"{other_blocks} other")
    pair_key = "xxhash64(region, least(own, other), greatest(own, other))"
    return paired.selectExpr(
        f"{pair_key} as region", "doc_id", "own <= other as home", "shingles"
    )


def join_regions(
    members: DataFrame, similarity: Similarity, spanning: bool, block_sets: int
) -> DataFrame:
    """Return each region's matching pairs as ``left`` id, ``right`` id and ``similarity``. Pairs may repeat.

    With ``spanning``, return only enough pairs to preserve the connected components, without similarity scores.
    """
    members = materialize(members.select(_MEMBER))
    joinable_dfs = []
    unsplit_dfs = []
    link_dfs = []
    for level in range(MAX_LEVELS + 1):
        block_counts = _count_region_blocks(members, block_sets)
        joinable_dfs.append(
            members.join(block_counts.filter("blocks = 1"), "region", "left_semi")
        )
        large_regions = block_counts.filter("blocks > 1")
        if large_regions.isEmpty():
            break
        oversized_members = members.join(large_regions, "region")
        if level == MAX_LEVELS:
            unsplit_dfs.append(oversized_members.select(_MEMBER))
        elif level == 0 and spanning:
            assigned = _merge_into_pivot(oversized_members, similarity)
            link_dfs.append(
                assigned.filter("pivot is not null").selectExpr(
                    "doc_id", "pivot", "double(null)"
                )
            )
            members = assigned.select(_MEMBER)
        else:
            assigned = _partition_by_pivots(oversized_members, similarity.radius)
            unsplit_dfs.append(assigned.filter("cell is null").select(_MEMBER))
            members = (
                assigned.dropna(subset="cell")
                .withColumn("region", F.xxhash64("region", "cell"))
                .drop("cell")
            )
    if unsplit_dfs:
        joinable_dfs.append(
            _partition_by_block_pairs(
                _partition_by_shingles(
                    reduce(DataFrame.union, unsplit_dfs), similarity, block_sets
                ),
                block_sets,
            )
        )
    joined = _join_in_tasks(reduce(DataFrame.union, joinable_dfs), similarity, spanning)
    return reduce(DataFrame.union, link_dfs, joined).filter("left != right")
