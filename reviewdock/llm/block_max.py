"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from reviewdock.llm.batches import concat_ranges

# Term IDs in ascending order, and their positive weights.
SparseVector = tuple[np.ndarray, np.ndarray]

# Round dot products to this many decimals so that summation order cannot affect ties.
_DECIMALS = 12


class BlockMaxIndex:
    """Inverted index that stores each term's maximum weight per block of `block_size` vectors.

    The maxima give an upper bound on the score of any vector in a block. Blocks are scanned in
    descending order of that bound, stopping once no remaining block can reach the k-th best score.
    Similar vectors should be adjacent for effective pruning.
    """

    def __init__(
        self, vectors: Sequence[SparseVector], n_terms: int, block_size: int = 128
    ) -> None:
        self._block_size = block_size
        n_blocks = -(-len(vectors) // block_size)
        terms = np.concatenate(
            [np.empty(0, np.int64), *(vector[0] for vector in vectors)]
        )
        weights = np.concatenate([np.empty(0), *(vector[1] for vector in vectors)])
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(vector[0]) for vector in vectors]
        )

        term_block_ids = terms * n_blocks + vector_ids // block_size
        order = np.argsort(term_block_ids, kind="stable")
        self._places = vector_ids[order] % block_size
        self._weights = weights[order]
        lengths = np.bincount(term_block_ids, minlength=n_terms * n_blocks)
        maxima = np.zeros(n_terms * n_blocks)
        np.maximum.at(maxima, term_block_ids, weights)
        self._starts = (np.cumsum(lengths) - lengths).reshape(n_terms, n_blocks)
        self._lengths = lengths.reshape(n_terms, n_blocks)
        self._maxima = maxima.reshape(n_terms, n_blocks)

    def search(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top `k` vectors that share a term with the query.

        Results are sorted by descending score, with ties broken by ascending index.
        """
        terms, weights = query
        upper_bounds = weights @ self._maxima[terms]
        vector_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        for block in np.argsort(-upper_bounds, kind="stable"):
            threshold = scores[-1] if len(scores) == k else 0
            if (
                upper_bounds[block] == 0
                or upper_bounds[block] + 10.0**-_DECIMALS < threshold
            ):
                break
            block_scores = self._score_block(query, block)
            candidate_offsets = np.flatnonzero(
                (block_scores > 0) & (block_scores >= threshold)
            )
            vector_ids = np.concatenate(
                [vector_ids, block * self._block_size + candidate_offsets]
            )
            scores = np.concatenate([scores, block_scores[candidate_offsets]])
            top_k = np.lexsort((vector_ids, -scores))[:k]
            vector_ids = vector_ids[top_k]
            scores = scores[top_k]
        return vector_ids, scores

    def _score_block(self, query: SparseVector, block: int) -> np.ndarray:
        terms, weights = query
        lengths = self._lengths[terms, block]
        postings = concat_ranges(self._starts[terms, block], lengths)
        products = self._weights[postings] * np.repeat(weights, lengths)
        return np.bincount(self._places[postings], products).round(_DECIMALS)
