"""Exact top-k search by inner product over sparse, non-negative vectors, with a block-max inverted index."""

from __future__ import annotations

import numpy as np

from minutebook.llm.text import RaggedArray, find_sorted, concat_ranges


class BlockMaxIndex:
    """Posting lists split into one segment per block of `block_size` vectors, with each segment's maximum weight.

    The query weights times those maxima give an upper bound on every score in a block. Blocks are scored in
    descending order of that bound, stopping when no remaining block can reach the k-th best score. Empty segments
    are not stored, so the index size scales with the number of postings, however large the vocabulary.
    """

    def __init__(
        self,
        terms: RaggedArray,
        weights: np.ndarray,
        vocabulary_size: int,
        block_size: int = 64,
    ) -> None:
        self._size = len(terms)
        self._blocks = -(-self._size // block_size)
        segment_keys = terms.values * self._blocks + terms.rows // block_size
        order = np.argsort(segment_keys, kind="stable")
        self._vectors = terms.rows[order].astype(np.int32)
        self._weights = weights[order]
        self._cells, starts = np.unique(segment_keys[order], return_index=True)
        self._starts, self._maxima = np.append(
            starts, len(segment_keys)
        ), np.maximum.reduceat(self._weights, starts)
        self._first_pieces = np.searchsorted(
            self._cells, np.arange(vocabulary_size + 1) * self._blocks
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` vectors that share a term with the query, and their scores. Lower indexes win ties."""
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        if not len(terms):
            return top_ids, scores
        sizes = self._first_pieces[terms + 1] - self._first_pieces[terms]
        segments = concat_ranges(self._first_pieces[terms], sizes)
        upper_bounds = np.bincount(
            self._cells[segments] % self._blocks,
            self._maxima[segments] * np.repeat(weights, sizes),
        )
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        batch_size = 4
        while len(pending):
            batch_ids, batch_scores = self._score_blocks(
                terms, weights, pending[:batch_size]
            )
            top_ids = np.concatenate([top_ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            order = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[order]
            scores = scores[order]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1] - 1e-12]
        return top_ids, scores

    def _score_blocks(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        matched, segments = find_sorted(
            self._cells, (terms[:, None] * self._blocks + blocks).ravel()
        )
        sizes = self._starts[segments + 1] - self._starts[segments]
        postings = concat_ranges(self._starts[segments], sizes)
        products = self._weights[postings] * np.repeat(
            weights[matched // len(blocks)], sizes
        )
        scores = np.bincount(self._vectors[postings], products, self._size)
        vector_ids = np.flatnonzero(scores > 0)
        return vector_ids, scores[vector_ids]
