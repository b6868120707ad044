"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from bomcast.llm.batches import (
    lengths_to_offsets,
    positions_within_runs,
    count_unique_values,
)


def _gather_ranges(
    offsets: np.ndarray, range_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated indices of the selected ranges and the length of each range."""
    lengths = offsets[range_ids + 1] - offsets[range_ids]
    return (
        np.repeat(offsets[range_ids], lengths) + positions_within_runs(lengths),
        lengths,
    )


class BlockMaxIndex:
    """Inverted index of positive sparse vectors, built from (vector id, term, weight) entries.

    Vectors are grouped into blocks by id. A cell is the part of a term's posting list within one
    block, stored with its maximum weight. The cells of the query terms give an upper bound on the
    score of any vector in a block. Bounds are tightest when similar vectors have adjacent ids.
    """

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 32,
    ) -> None:
        order = np.lexsort((vector_ids, terms))
        self.block_size = block_size
        self.n_blocks = int(vector_ids.max(initial=0)) // block_size + 1
        blocks, self.place_in_block = np.divmod(vector_ids[order], block_size)
        self.weights = weights[order]
        cells, lengths = count_unique_values(
            terms[order].astype(np.int64) * self.n_blocks + blocks
        )
        cell_term, self.cell_block = np.divmod(cells, self.n_blocks)
        self.cell_start = lengths_to_offsets(lengths)
        self.cell_max = np.maximum.reduceat(self.weights, self.cell_start[:-1])
        self.first_cell = np.searchsorted(cell_term, np.arange(n_terms + 1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k vectors with positive scores, highest first.

        Ties are broken by lowest id. Blocks are scored in growing batches, in descending order of
        upper bound, until all remaining bounds are below the k-th score.
        """
        cells, lengths = _gather_ranges(self.first_cell, terms)
        query_weights = np.repeat(weights, lengths)
        blocks = self.cell_block[cells]
        upper_bounds = np.bincount(
            blocks, query_weights * self.cell_max[cells], self.n_blocks
        )
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        top_ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = 8
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 8 * batch_size
            slots = np.full(self.n_blocks, -1)
            slots[batch] = np.arange(len(batch))
            selected = np.flatnonzero(slots[blocks] >= 0)
            postings, lengths = _gather_ranges(self.cell_start, cells[selected])
            batch_scores = np.bincount(
                np.repeat(slots[blocks[selected]] * self.block_size, lengths)
                + self.place_in_block[postings],
                np.repeat(query_weights[selected], lengths) * self.weights[postings],
            )
            candidates = np.flatnonzero(
                batch_scores >= scores[-1] if len(top_ids) == k else batch_scores > 0
            )
            slot, offset = np.divmod(candidates, self.block_size)
            top_ids = np.append(top_ids, batch[slot] * self.block_size + offset)
            scores = np.append(scores, batch_scores[candidates])
            top_indices = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_indices]
            scores = scores[top_indices]
            if len(top_ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return top_ids, scores
