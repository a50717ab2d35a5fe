"""Exact k-NN search over sparse non-negative vectors using a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from cardsieve.llm.words import lengths_to_offsets, concat_ranges


class BlockMaxIndex:
    """Posting lists split into one run per block of consecutive example IDs. Each run stores its maximum weight."""

    def __init__(
        self,
        example_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 32,
    ) -> None:
        order = np.lexsort((example_ids, terms))
        self._examples = example_ids[order]
        self._weights = weights[order]
        terms = terms[order]
        blocks = self._examples // block_size
        self._run_starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._run_lengths = np.diff(self._run_starts, append=len(terms))
        self._run_blocks = blocks[self._run_starts]
        self._run_maxima = np.maximum.reduceat(self._weights, self._run_starts)
        self._term_runs = lengths_to_offsets(
            np.bincount(terms[self._run_starts], minlength=n_terms)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and dot products of the top ``k`` examples that share a term with the query.

        Blocks are scored in descending order of their upper bound, in batches that double in size, until no remaining
        block can reach the ``k``-th best score. Ties are broken by the lower example ID.
        """
        n_runs = self._term_runs[terms + 1] - self._term_runs[terms]
        runs = concat_ranges(self._term_runs[terms], n_runs)
        query_weights = np.repeat(weights, n_runs)
        blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(blocks, query_weights * self._run_maxima[runs])
        pending = np.flatnonzero(upper_bounds)
        pending = pending[np.argsort(-upper_bounds[pending])]
        top_ids = np.zeros(0, np.int64)
        top_scores = np.zeros(0)
        batch_size = 4
        while len(pending):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending[:batch_size]] = True
            example_ids, scores = self._scores(
                runs[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            example_ids = np.concatenate([top_ids, example_ids])
            scores = np.concatenate([top_scores, scores])
            top_k = np.lexsort((example_ids, -scores))[:k]
            top_ids = example_ids[top_k]
            top_scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            if len(top_ids) == k:
                pending = pending[upper_bounds[pending] >= top_scores[-1]]
        return top_ids, top_scores

    def _scores(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the examples in ``runs``.

        Terms are summed in the same order as for the upper bounds, so rounding cannot push a score above its bound.
        """
        postings = concat_ranges(self._run_starts[runs], self._run_lengths[runs])
        example_ids, inverse = np.unique(self._examples[postings], return_inverse=True)
        return example_ids, np.bincount(
            inverse,
            np.repeat(query_weights, self._run_lengths[runs]) * self._weights[postings],
        )
