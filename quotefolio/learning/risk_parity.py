"""Risk parity (equal risk contribution) portfolio weights.

Off-diagonal covariances are shrunk by half, which makes the solution unique even with more tickers
than days. Let u be a ticker's L2-normalised return series, y its weight times its volatility, and
z the sum of y*u, i.e. the portfolio's return series. Up to scale, equal risk contribution means
y * (y + u.z) = 1 for every ticker. Given z, this is solved independently per ticker, so the only
unknown is z, with one value per day. It minimises a convex objective, and Newton's method finds it
in a few passes over the tickers.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quotefolio import scratch
from quotefolio.learning.factors import compute_principal_components
from quotefolio.learning.return_matrix import MAX_CELLS, ReturnMatrix, unit_rows
from quotefolio.operators.columns import create_empty_df
from quotefolio.operators.positions import traded_tickers

MOST_PASSES = 500
# Below this predicted improvement per ticker, one last step reaches the limit of double precision.
TOLERANCE = 1e-14
# Near convergence, the objective improves by less than the rounding error of its sum over tickers.
ROUNDING_NOISE = 1e-12


@dataclass(frozen=True)
class _NewtonIterate:
    portfolio: np.ndarray
    misfit: float
    step: np.ndarray
    improvement: float


def compute_risk_parity_weights(
    trades: DataFrame, quotes: DataFrame, max_cells: int = MAX_CELLS
) -> DataFrame:
    """Compute the ``volatility`` and ``weight`` of every traded ticker with enough returns."""
    matrix = ReturnMatrix.from_quotes(quotes, among=traded_tickers(trades))
    schema = "volatility double, weight double"
    if matrix.tickers == 0:
        return create_empty_df(quotes.sparkSession, f"ticker string, {schema}")
    portfolio = _solve_portfolio_series(matrix, max_cells)

    def compute_block_weights(block: np.ndarray) -> dict[str, np.ndarray]:
        volatility = block.std(axis=1, ddof=1)
        risk = _solve_risk_quadratic(unit_rows(block) @ portfolio)
        return {"volatility": volatility, "weight": risk / volatility}

    weights = scratch.checkpoint(matrix.map_blocks(compute_block_weights, schema))
    return weights.withColumn(
        "weight", col("weight") / weights.agg(F.sum("weight")).scalar()
    )


def _solve_risk_quadratic(dot_product: np.ndarray) -> np.ndarray:
    """Solve ``y * (y + dot_product) = 1`` for positive y, avoiding catastrophic cancellation."""
    return np.exp(-np.arcsinh(dot_product / 2))


def _solve_portfolio_series(matrix: ReturnMatrix, max_cells: int) -> np.ndarray:
    """Run Newton's method with backtracking line search, starting from inverse-volatility weights.

    If a days x days matrix would exceed ``max_cells``, the Hessian is exact along the leading
    principal components and averaged elsewhere. This takes more passes to reach the same solution.
    """
    if matrix.days**2 <= max_cells:
        basis = np.eye(matrix.days)
    else:
        _, basis = compute_principal_components(matrix, 1, unit_rows, max_cells)
    initial_series = matrix.sum_blocks(lambda block: unit_rows(block).sum(axis=0))
    scale = np.sqrt(matrix.tickers / (matrix.tickers + initial_series @ initial_series))
    best = _evaluate_iterate(matrix, basis, scale * initial_series)
    step_size = 1.0
    for _ in range(MOST_PASSES):
        if best.improvement < TOLERANCE * matrix.tickers:
            return best.portfolio + best.step
        trial = _evaluate_iterate(matrix, basis, best.portfolio + step_size * best.step)
        is_accepted = trial.misfit <= best.misfit + ROUNDING_NOISE * matrix.tickers
        best, step_size = (trial, 1.0) if is_accepted else (best, step_size / 2)
    raise ArithmeticError(f"The weights did not settle within {MOST_PASSES} passes")


def _evaluate_iterate(
    matrix: ReturnMatrix, basis: np.ndarray, portfolio: np.ndarray
) -> _NewtonIterate:
    """Compute the objective and the Newton step at ``portfolio`` in a single pass."""

    def compute_block_sums(block: np.ndarray) -> np.ndarray:
        rows = unit_rows(block)
        dot_product = rows @ portfolio
        risk = _solve_risk_quadratic(dot_product)
        curvature = risk / np.hypot(dot_product, 2)
        projected = rows @ basis
        loss = np.log(risk) + risk**2 / 2
        hessian = (projected.T * curvature) @ projected
        return np.concatenate(
            [[loss.sum(), curvature.sum()], risk @ rows, hessian.ravel()]
        )

    days, rank = basis.shape
    (loss, curvature), implied, hessian = np.split(
        matrix.sum_blocks(compute_block_sums), [2, 2 + days]
    )
    hessian = hessian.reshape(rank, rank)
    neg_gradient = implied - portfolio
    projected_neg_gradient = basis.T @ neg_gradient
    residual_curvature = (curvature - np.trace(hessian)) / max(1, days - rank)
    step = basis @ np.linalg.solve(np.eye(rank) + hessian, projected_neg_gradient)
    step += (neg_gradient - basis @ projected_neg_gradient) / (1 + residual_curvature)
    return _NewtonIterate(
        portfolio, loss + portfolio @ portfolio / 2, step, neg_gradient @ step
    )
