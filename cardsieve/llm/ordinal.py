"""Cumulative-link regression (McCullagh, 1980): P(grade > k) = sigmoid(features . weights - thresholds[k])."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-7


class SparseRows(NamedTuple):
    """A CSR-like sparse matrix: non-zero entries in row-major order, with the count per row in ``lengths``."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        rows = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return np.bincount(
            rows, self.values * weights.take(self.columns), len(self.lengths)
        )

    def weighted_sum(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * np.repeat(row_weights, self.lengths), n_columns
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    blocks: Sequence[SparseRows],
    n_columns: int,
    grades: np.ndarray,
    penalty: float,
    counts: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ordered thresholds to row blocks by maximum likelihood, with an L2 ``penalty`` on the weights.

    ``grades`` must be zero-based with every grade present. ``counts[i]`` is the sample weight of row ``i`` (default 1).
    Thresholds are parameterised as the first threshold and the log gaps after it, so they stay ordered at every step.
    """
    counts = np.ones(len(grades)) if counts is None else counts
    grade_counts = np.bincount(grades, counts)
    if len(grade_counts) < 2:
        return np.zeros(n_columns), np.zeros(0)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_columns], np.cumsum(
            [params[n_columns], *np.exp(params[n_columns + 1 :])]
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        edges = np.array([-np.inf, *thresholds, np.inf])
        scores = np.concatenate([block.times(weights) for block in blocks])
        low = edges[grades] - scores
        high = edges[grades + 1] - scores

        # sigmoid(high) - sigmoid(low) = sigmoid(high) * sigmoid(-low) * (1 - exp(low - high)) avoids cancellation error.
        gap_factor = -np.expm1(low - high)
        losses = np.logaddexp(0, -high) + np.logaddexp(0, low) - np.log(gap_factor)
        grad_high = counts * (-sigmoid(-high) - (1 - gap_factor) / gap_factor)
        grad_low = counts * (sigmoid(low) + (1 - gap_factor) / gap_factor)
        grad_scores = np.split(
            -(grad_high + grad_low), np.cumsum([len(block.lengths) for block in blocks])
        )
        grad_weights = sum(
            block.weighted_sum(block_grad, n_columns)
            for block, block_grad in zip(blocks, grad_scores)
        )
        grad_thresholds = (
            np.bincount(grades, grad_high)[:-1] + np.bincount(grades, grad_low)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * [1, *np.diff(thresholds)]
        loss = counts @ losses + penalty / 2 * weights @ weights
        return loss, np.concatenate([grad_weights + penalty * weights, grad_gaps])

    cumulative_counts = np.cumsum(grade_counts)[:-1]
    log_odds = np.log(cumulative_counts / (grade_counts.sum() - cumulative_counts))
    initial_params = np.concatenate(
        [np.zeros(n_columns), log_odds[:1], np.log(np.diff(log_odds))]
    )
    return unpack_params(_minimise_lbfgs(loss_and_gradient, initial_params))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = _lbfgs_direction(gradient, history)
        while (
            not (trial := objective(params + step))[0] <= loss + 1e-4 * gradient @ step
        ):
            step = step / 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= _TOLERANCE * loss:
            break
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction by two-loop recursion over past steps and their gradient differences."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
