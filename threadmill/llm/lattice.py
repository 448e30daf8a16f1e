"""Word probabilities under a unigram subword model, marginalized over all segmentations.

A word's lattice has a node at every byte boundary and an edge for every matching piece (Kudo, 2018).
The forward and backward passes are vectorized across words and advance one byte position at a time.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from threadmill.llm.arrays import (
    get_bytes_and_offsets,
    run_start_mask,
    parent_indices,
    portions,
)

END_PIECE = b""
_WORD_START = " "
_CHUNK_BYTES = 128 * 1024
_RANK_OFFSET = 10


def read_piece_scores(model_file: str) -> dict[bytes, float]:
    """Read piece weights from a SentencePiece model, replacing the word-start marker with a space.

    Unigram scores are log probabilities. BPE scores are negated ranks, converted to weights using Zipf's law.
    Every single byte gets at least the minimum weight so that any word can be segmented. The end-of-text
    marker :data:`END_PIECE` gets the 99.9th percentile weight.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    weights = (
        1 / (_RANK_OFFSET - scores.clip(-len(model)))
        if (scores % 1 == 0).all()
        else np.exp(scores)
    )

    piece_weights = defaultdict(
        float, {bytes([byte]): weights.min() for byte in range(256)}
    )
    for piece, weight in zip(model.id_to_piece(ids), weights):
        piece_weights[piece.replace("▁", _WORD_START).encode()] += weight
    return {**piece_weights, END_PIECE: np.quantile(weights, 0.999)}


def _forward_log_sums(
    sources: np.ndarray,
    targets: np.ndarray,
    depths: np.ndarray,
    scores: np.ndarray,
    num_nodes: int,
) -> np.ndarray:
    """Return the log of the total weight of all paths into each node, or 0 for start nodes.

    ``depths`` holds the distance from each edge's target to the start node of its word's paths.
    """
    order = np.argsort(depths * num_nodes + targets)
    sources = sources[order]
    targets = targets[order]
    scores = scores[order]
    edge_offsets = np.append(np.flatnonzero(run_start_mask(targets)), len(targets))
    level_offsets = np.append(
        np.flatnonzero(run_start_mask(depths[order[edge_offsets[:-1]]])),
        len(edge_offsets) - 1,
    ).tolist()
    totals = np.zeros(num_nodes)
    for first, stop in zip(level_offsets, level_offsets[1:]):
        starts = edge_offsets[first:stop]
        edges = slice(edge_offsets[first], edge_offsets[stop])
        totals[targets[starts]] = np.logaddexp.reduceat(
            totals[sources[edges]] + scores[edges], starts - edges.start
        )
    return totals


class PieceModel:
    """Unigram subword model with a trie for matching pieces in words.

    ``weights`` must include every single byte and :data:`END_PIECE`, and is normalized to sum to 1.
    """

    def __init__(self, weights: Mapping[bytes, float]):
        self.pieces = list(weights)
        self.log_probabilities = np.log(
            np.array(list(weights.values())) / sum(weights.values())
        )
        self.end = self.pieces.index(END_PIECE)

        children, piece_by_node = {}, {}
        for piece_id, piece in enumerate(self.pieces):
            node = 0
            for byte in piece:
                node = children.setdefault(node << 9 | byte, len(children) + 1)
            piece_by_node[node] = piece_id
        self._branches, self._children = np.array(sorted(children.items())).T.copy()
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[list(piece_by_node)] = list(piece_by_node.values())

    def _edges(self, symbols: np.ndarray) -> list[np.ndarray]:
        """Return each edge's start, end and piece id by traversing the trie from all positions at once."""
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        length = 0
        edges = []
        while len(starts):
            lookup_keys = nodes << 9 | symbols[starts + length]
            branches = np.searchsorted(self._branches[:-1], lookup_keys)
            active = np.flatnonzero(self._branches[branches] == lookup_keys)
            starts = starts[active]
            nodes = self._children[branches[active]]
            length = length + 1
            terminal = np.flatnonzero(self._piece_at[nodes] >= 0)
            edges.append(
                (
                    starts[terminal],
                    starts[terminal] + length,
                    self._piece_at[nodes[terminal]],
                )
            )
        return [np.concatenate(column) for column in zip(*edges)]

    def _lattices(
        self, words: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray], np.ndarray]]:
        """Yield the row slice, node offsets, edges and forward log sums for each chunk of words."""
        for rows in portions(
            np.diff(get_bytes_and_offsets(words)[1]) + 2, _CHUNK_BYTES
        ):
            word_bytes, offsets = get_bytes_and_offsets(words[rows])
            # Wrap each word in the word-start marker and a sentinel that appears in no piece.
            delimiters = np.tile([ord(_WORD_START), 256], len(offsets) - 1)
            symbols = np.insert(
                word_bytes.astype(np.int64), np.repeat(offsets, 2)[1:-1], delimiters
            )
            offsets = offsets + 2 * np.arange(len(offsets))
            starts, ends, pieces = edges = self._edges(symbols)
            depths = ends - offsets[parent_indices(offsets)[ends]]
            yield rows, offsets, edges, _forward_log_sums(
                starts, ends, depths, self.log_probabilities[pieces], len(symbols)
            )

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        totals = np.empty(len(words))
        for rows, offsets, _, forward in self._lattices(words):
            totals[rows] = forward[offsets[1:] - 1]
        return totals

    def expected_uses(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count using forward-backward, weighting words by ``word_counts``."""
        expected_counts = np.zeros(len(self.pieces))
        for rows, offsets, (starts, ends, pieces), forward in self._lattices(words):
            word_indices = parent_indices(offsets)[ends]
            scores = self.log_probabilities[pieces]
            final_nodes = offsets[word_indices + 1] - 1
            backward = _forward_log_sums(
                ends, starts, final_nodes - starts, scores, len(forward)
            )
            posteriors = np.exp(
                forward[starts] + scores + backward[ends] - forward[final_nodes]
            )
            expected_counts += np.bincount(
                pieces,
                posteriors * word_counts[rows][word_indices],
                len(expected_counts),
            )
        return expected_counts
