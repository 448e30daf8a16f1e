"""In-memory distance computation, pivot selection and Voronoi partitioning for the Jaccard similarity join.

Jaccard distance is a metric, so two matching sets are about equally far from any pivot. A set's *home cell* is
that of its nearest pivot, and its *window* is all cells that could contain a match (Jacox and Samet, 2008).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from threadmill.llm.arrays import lengths_to_offsets, distinct, parent_indices
from threadmill.llm.shingles import Similarity, find_distinctive_shingles

# Sets farther than this from every pivot are assigned to the outer cell.
CELL_RADIUS = 0.5
SAMPLE_SETS = 32
LEAF_SETS = 128
_MAX_WORK_LEFT = 0.75
_COLUMNS_AT_ONCE = 8192
_ROUNDING = 1e-9

Sets = Sequence[np.ndarray]


def pairwise_overlap_sizes(left: Sets, right: Sets) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for every pair of sets from ``left`` and ``right``."""
    sizes = [
        np.array([len(shingles) for shingles in side], np.int64)
        for side in (left, right)
    ]
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    if intersection_sizes.size:
        elements = [np.concatenate(side) for side in (left, right)]
        common_elements = np.intersect1d(*map(distinct, elements), assume_unique=True)
        for columns in np.split(
            common_elements,
            range(_COLUMNS_AT_ONCE, len(common_elements), _COLUMNS_AT_ONCE),
        ):
            left_matrix, right_matrix = (
                _build_membership_matrix(*side, columns)
                for side in zip(elements, sizes)
            )
            intersection_sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return intersection_sizes, sizes[0][:, None] + sizes[1] - intersection_sizes


def _build_membership_matrix(
    elements: np.ndarray, sizes: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((len(sizes), len(columns)), np.float32)
    if len(columns):
        indices = np.searchsorted(columns[:-1], elements)
        is_match = columns[indices] == elements
        matrix[
            parent_indices(lengths_to_offsets(sizes))[is_match], indices[is_match]
        ] = 1
    return matrix


def jaccard_distances(left: Sets, right: Sets) -> np.ndarray:
    """Return the pairwise Jaccard distance matrix between ``left`` and ``right``."""
    intersection_sizes, union_sizes = pairwise_overlap_sizes(left, right)
    return 1 - intersection_sizes / union_sizes


def linked_pairs(
    left: Sets, right: Sets, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left indices, right indices and similarities of matching pairs, thresholded in integer arithmetic."""
    intersection_sizes, union_sizes = pairwise_overlap_sizes(left, right)
    matches = np.nonzero(100 * intersection_sizes >= similarity.percent * union_sizes)
    return *matches, intersection_sizes[matches] / union_sizes[matches]


def choose_pivots(sample: Sets, radius: float = CELL_RADIUS) -> list[int]:
    """Return the indices of cluster centres, largest cluster first, skipping sets with no neighbour in ``radius``."""
    distances = jaccard_distances(sample, sample)
    affinity = np.where(distances <= radius + _ROUNDING, 2 - distances, 0)
    pivots = []
    while affinity.sum(axis=1).max() > 2:
        pivots.append(int(affinity.sum(axis=1).argmax()))
        is_covered = affinity[pivots[-1]] > 0
        affinity[is_covered] = affinity[:, is_covered] = 0
    return pivots


def assign(
    sets: Sets, is_home: np.ndarray, pivots: Sets, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Assign sets to cells, returning set-by-cell membership and home masks with the outer cell last.

    A region compares only pairs that include one of its home sets. If a home set lies in the cell of pivot p,
    the triangle inequality puts any matching set at most two radii farther from p than from its own nearest
    pivot. For a pair of home sets, only the one in the later cell needs to be replicated to the other's cell.
    """
    distances = jaccard_distances(sets, pivots)
    nearest_distance = distances.min(axis=1, initial=2, keepdims=True)
    distance_limit = (
        np.minimum(nearest_distance + 2 * radius, CELL_RADIUS + radius) + _ROUNDING
    )
    in_window = np.hstack(
        [
            distances <= distance_limit,
            nearest_distance >= CELL_RADIUS - radius - _ROUNDING,
        ]
    )
    home_cell = np.hstack(
        [distances, np.full_like(nearest_distance, CELL_RADIUS)]
    ).argmin(axis=1, keepdims=True)
    cells = np.arange(len(pivots) + 1)
    is_home = is_home[:, None]
    return in_window & (~is_home | (cells <= home_cell)), is_home & (cells == home_cell)


def should_split(member_mask: np.ndarray, home_mask: np.ndarray) -> bool:
    """Return whether splitting a region into these cells substantially reduces the number of candidate pairs."""
    return (
        member_mask.sum(axis=0) @ home_mask.sum(axis=0)
        < _MAX_WORK_LEFT * len(member_mask) * home_mask.sum()
    )


def _iter_leaf_blocks(
    sets: np.ndarray, rows: np.ndarray, is_home: np.ndarray, similarity: Similarity
) -> Iterator[tuple]:
    """Recursively partition a region by pivots and yield the pairs of row blocks to compare.

    When splitting does not help, comparisons between sets that both have too many unique shingles can be pruned.
    """
    if len(rows) > LEAF_SETS and is_home.sum() > SAMPLE_SETS:
        sample = sets[
            np.random.default_rng(0).choice(rows[is_home], SAMPLE_SETS, replace=False)
        ]
        member_mask, home_mask = assign(
            sets[rows], is_home, sample[choose_pivots(sample)], similarity.radius
        )
        if should_split(member_mask, home_mask):
            for in_cell, is_cell_home in zip(member_mask.T, home_mask.T):
                yield from _iter_leaf_blocks(
                    sets, rows[in_cell], is_cell_home[in_cell], similarity
                )
            return
        lacks_distinctive_shingles = (
            np.diff(
                find_distinctive_shingles(sets[rows], sets[rows], similarity.percent)[1]
            )
            == 0
        )
        is_home = min(is_home, lacks_distinctive_shingles, key=np.count_nonzero)
    ordered_rows = np.concatenate([rows[is_home], rows[~is_home]])
    for left_start in range(0, is_home.sum(), LEAF_SETS):
        left_block = ordered_rows[
            left_start : min(left_start + LEAF_SETS, is_home.sum())
        ]
        yield from (
            (left_block, ordered_rows[right_start : right_start + LEAF_SETS])
            for right_start in range(left_start, len(rows), LEAF_SETS)
        )


def _merge_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each pair in place. ``roots`` maps each row to the minimum row in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def find_similar_pairs(
    sets: np.ndarray, is_home: np.ndarray, similarity: Similarity, spanning: bool
) -> Iterator[tuple]:
    """Yield batches of a region's matching row pairs that include at least one home set, with their similarities.

    With ``spanning``, each row is paired only with the first row of its connected component, the similarity
    is NaN, and blocks that are already connected are skipped.
    """
    rows = np.arange(len(sets))
    roots = rows.copy()
    for left, right in _iter_leaf_blocks(sets, rows, is_home, similarity):
        if spanning and np.ptp(roots[np.concatenate([left, right])]) == 0:
            continue
        left_indices, right_indices, similarities = linked_pairs(
            sets[left], sets[right], similarity
        )
        if spanning:
            _merge_components(roots, left[left_indices], right[right_indices])
        else:
            has_home_set = is_home[left[left_indices]] | is_home[right[right_indices]]
            yield left[left_indices[has_home_set]], right[
                right_indices[has_home_set]
            ], similarities[has_home_set]
    if spanning:
        yield rows, roots, np.full(len(rows), np.nan)
