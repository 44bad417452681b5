"""Fit a cumulative-link model (McCullagh, "Regression models for ordinal data").

The probability that a row is above level ``k`` is ``sigmoid(score - thresholds[k])``. All levels
share the weights used to compute the score, and the thresholds are in ascending order.
"""

import collections
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Fitting raises an error if it has not converged after this many iterations.
MOST_STEPS = 2000
# Second derivative of the loss for a well-fitted row. Only affects convergence speed.
TYPICAL_CURVATURE = 0.003


class SparseRows(NamedTuple):
    """A sparse matrix stored as per-row entry counts, column indices and values."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        nonempty = self.sizes > 0
        products = weights[self.columns]
        products *= self.values
        scores = np.zeros(len(self.sizes))
        scores[nonempty] = np.add.reduceat(
            products, (np.cumsum(self.sizes) - self.sizes)[nonempty]
        )
        return scores

    def transposed_times(self, factors: np.ndarray, width: int) -> np.ndarray:
        products = np.repeat(factors, self.sizes)
        products *= self.values
        return np.bincount(self.columns, products, width)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    blocks: Sequence[SparseRows],
    levels: np.ndarray,
    width: int,
    penalty: float,
    counts: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with L2 regularisation.

    The regularisation term is ``penalty / 2 * ||weights||^2``. Rows are passed in ``blocks`` to
    keep intermediate arrays small. ``levels`` must contain every integer from 0 to its maximum.
    ``counts`` gives each row's frequency weight.
    """
    counts = np.ones(len(levels)) if counts is None else counts
    max_level = levels.max()
    offsets = np.cumsum([len(block.sizes) for block in blocks])[:-1]

    def to_thresholds(raw_cuts: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(raw_cuts[:1], np.exp(raw_cuts[1:])))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:width]
        raw_cuts = parameters[width:]
        cutpoints = np.concatenate([[-np.inf], to_thresholds(raw_cuts), [np.inf]])
        scores = np.concatenate([block.times(weights) for block in blocks])
        above = scores - cutpoints[levels]
        below = cutpoints[levels + 1] - scores
        # P(level) = sigmoid(above) * sigmoid(below) * gap_factor avoids catastrophic cancellation.
        gap_factor = -np.expm1(-(above + below))
        loss = counts @ (
            np.logaddexp(0, -above) + np.logaddexp(0, -below) - np.log(gap_factor)
        )
        grad_above = counts * (1 - 1 / gap_factor - sigmoid(-above))
        grad_below = counts * (1 - 1 / gap_factor - sigmoid(-below))
        grad_cutpoints = np.bincount(levels + 1, grad_below, len(cutpoints))
        grad_cutpoints -= np.bincount(levels, grad_above, len(cutpoints))
        grad_raw = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.append(
            1, np.exp(raw_cuts[1:])
        )
        grad_weights = penalty * weights
        for block, factors in zip(
            blocks, np.split(grad_above - grad_below, offsets), strict=True
        ):
            grad_weights += block.transposed_times(factors, width)
        return loss + penalty / 2 * weights @ weights, np.append(grad_weights, grad_raw)

    if not max_level:
        return np.zeros(width), np.empty(0)

    # Frequent features have far higher curvature than rare ones. Preconditioning saves most steps.
    squares = sum(
        block._replace(values=block.values**2).transposed_times(factors, width)
        for block, factors in zip(blocks, np.split(counts, offsets), strict=True)
    )
    scale = (
        penalty + TYPICAL_CURVATURE * np.append(squares, [counts.sum()] * max_level)
    ) ** -0.5

    def scaled_objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(parameters * scale)
        return loss, gradient * scale

    fitted = _minimise(scaled_objective, np.zeros(width + max_level)) * scale
    return fitted[:width], to_thresholds(fitted[width:])


def _minimise(
    objective: Callable, point: np.ndarray, tolerance: float = 1e-5
) -> np.ndarray:
    """Run L-BFGS with backtracking until the relative loss decrease is within ``tolerance``."""
    history = collections.deque(maxlen=8)
    loss, gradient = objective(point)
    for _ in range(MOST_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        while (
            not (trial := objective(point + step))[0] <= loss + 1e-4 * gradient @ step
        ):
            step /= 2
        point = point + step
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        loss, gradient = trial
        if improvement <= tolerance * max(loss, 1):
            return point
        if step @ grad_delta > 0:
            history.append((step, grad_delta, step @ grad_delta))
    raise ArithmeticError(f"The fit has not converged after {MOST_STEPS} steps.")


def _apply_inverse_hessian(
    gradient: np.ndarray, history: collections.deque
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(step @ result / curvature)
        result -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    result *= curvature / (grad_delta @ grad_delta)
    for step, grad_delta, curvature in history:
        result += (alphas.pop() - grad_delta @ result / curvature) * step
    return result
