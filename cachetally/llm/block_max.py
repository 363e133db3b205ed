"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel 2011).

Indexed vectors are split into blocks, and the index stores each term's maximum weight per block.
This gives an upper bound on a query's score in each block. Queries run in vectorised batches: each
scans blocks by descending bound and terminates once the next bound is below its k-th best score.
"""

from math import ceil
from typing import NamedTuple

import numpy as np

from cachetally.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

_BLOCK_SIZE = 64
_ROUNDING_TOLERANCE = 1e-12


class SparseVectors(NamedTuple):
    """Vector `i` has the `terms` and non-negative `weights` at `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> "SparseVectors":
        lengths = np.diff(self.offsets)[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return SparseVectors(
            lengths_to_offsets(lengths), self.terms[indices], self.weights[indices]
        )


class BlockMaxIndex:
    """Inverted index that prunes best when similar `vectors` are adjacent, but is always exact."""

    def __init__(self, vectors: SparseVectors, dimensions: int):
        blocks, block_positions = np.divmod(
            offsets_to_parent_indices(vectors.offsets), _BLOCK_SIZE
        )
        self._maxima = np.zeros((ceil(vectors.size / _BLOCK_SIZE), dimensions))
        np.maximum.at(self._maxima, (blocks, vectors.terms), vectors.weights)
        posting_keys = blocks * dimensions + vectors.terms
        order = np.argsort(posting_keys, kind="stable")
        self._lists = posting_keys[order]
        self._places = block_positions[order]
        self._weights = vectors.weights[order]

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` vector ids and scores, by descending score and then by id.

        If fewer than `k` vectors have a positive score, results are padded with id -1 and score 0.
        """
        upper_bounds = np.zeros((queries.size, len(self._maxima)))
        query_indices = offsets_to_parent_indices(queries.offsets)
        for block, max_weights in enumerate(self._maxima):
            term_bounds = queries.weights * max_weights[queries.terms]
            upper_bounds[:, block] = np.bincount(
                query_indices, term_bounds, queries.size
            )

        top_ids = np.full((queries.size, k), -1)
        scores = np.zeros((queries.size, k))
        active = np.arange(queries.size)
        for blocks in np.argsort(-upper_bounds, axis=1).T:
            bound = upper_bounds[active, blocks[active]]
            active = active[
                (bound > 0) & (bound + _ROUNDING_TOLERANCE >= scores[active, -1])
            ]
            if not len(active):
                break
            candidate_ids = np.hstack(
                [
                    top_ids[active],
                    blocks[active, None] * _BLOCK_SIZE + np.arange(_BLOCK_SIZE),
                ]
            )
            candidate_scores = np.hstack(
                [scores[active], self._scores(queries.take(active), blocks[active])]
            )
            top_k = np.lexsort((candidate_ids, -candidate_scores))[:, :k]
            top_ids[active] = np.take_along_axis(candidate_ids, top_k, axis=1)
            scores[active] = np.take_along_axis(candidate_scores, top_k, axis=1)
        return top_ids, scores

    def _scores(self, queries: SparseVectors, blocks: np.ndarray) -> np.ndarray:
        """Score each query against the vectors in its block, using the posting lists."""
        query_indices = offsets_to_parent_indices(queries.offsets)
        posting_keys = blocks[query_indices] * self._maxima.shape[1] + queries.terms
        starts = np.searchsorted(self._lists, posting_keys)
        lengths = np.searchsorted(self._lists, posting_keys, "right") - starts
        postings = concat_ranges(starts, lengths)
        score_indices = (
            np.repeat(query_indices * _BLOCK_SIZE, lengths) + self._places[postings]
        )
        products = np.repeat(queries.weights, lengths) * self._weights[postings]
        return np.bincount(score_indices, products, queries.size * _BLOCK_SIZE).reshape(
            -1, _BLOCK_SIZE
        )
