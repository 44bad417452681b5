"""Extract common factors from daily returns with principal component analysis (PCA)."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, struct, transform, when

from quotefolio.learning.return_matrix import MAX_CELLS, RETURN_LIMIT, ReturnMatrix, dot
from quotefolio.operators.columns import create_empty_df

MOST_PASSES = 200
# A component has converged once its residual, relative to the largest eigenvalue, is within this.
RESIDUAL_TOLERANCE = 1e-8
# A factor with an explained variance ratio below this is rounding noise.
LEAST_SHARE = 1e-10


def compute_return_factors(
    quotes: DataFrame, num_factors: int = 3, most_cells: int = MAX_CELLS
) -> DataFrame:
    """Return each ticker's ``loading`` on each factor, with the factor's explained variance ratio.

    Each factor's loadings have unit norm and a non-negative sum. The result is empty if there are
    fewer tickers than factors.
    """
    matrix = ReturnMatrix.from_quotes(quotes, RETURN_LIMIT, varying_only=False)
    if matrix.tickers < num_factors:
        schema = "ticker string, factor int, loading double, variance_share double"
        return create_empty_df(quotes.sparkSession, schema)

    variances, components = compute_principal_components(
        matrix, num_factors, most_cells=most_cells
    )
    variances = np.pad(variances, (0, num_factors))[:num_factors]
    components = np.pad(components, ((0, 0), (0, num_factors)))[:, :num_factors]
    *sums, total_variance = matrix.sum_blocks(
        lambda block: np.append(
            (block @ components).sum(axis=0), np.square(block).sum()
        )
    )
    is_nonzero = variances > LEAST_SHARE * total_variance
    scale = (
        np.where(np.array(sums) < 0, -1, 1)
        * is_nonzero
        / np.sqrt(np.where(is_nonzero, variances, 1))
    )
    loadings = matrix.map_blocks(
        lambda block: {"loadings": block @ components * scale}, "loadings array<double>"
    )
    for factor_index in np.flatnonzero(~is_nonzero):
        loadings = _add_zero_variance_factor(loadings, int(factor_index))
    variance_ratios = lit((variances * is_nonzero / (total_variance or 1)).tolist())
    return loadings.select(
        "ticker", posexplode("loadings").alias("place", "loading")
    ).select(
        "ticker",
        (col("place") + 1).alias("factor"),
        "loading",
        variance_ratios[col("place")].alias("variance_share"),
    )


def compute_principal_components(
    matrix: ReturnMatrix,
    num_components: int,
    preprocess: Callable[[np.ndarray], np.ndarray] = np.asarray,
    most_cells: int = MAX_CELLS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top eigenvalues and orthonormal column eigenvectors of the days' scatter matrix.

    Runs subspace iteration with as many vectors as fit in ``most_cells``. Stops when the first
    ``num_components`` have converged, and raises ``ArithmeticError`` if they do not.
    """
    subspace_dim = min(matrix.days, max(num_components, most_cells // matrix.days))
    basis = np.linalg.qr(
        np.random.default_rng(0).standard_normal((matrix.days, subspace_dim))
    )[0]
    for _ in range(MOST_PASSES):
        product = _multiply_by_scatter_matrix(matrix, preprocess, basis)
        eigenvalues, rotation = np.linalg.eigh(basis.T @ product)
        eigenvalues = eigenvalues[::-1]
        rotation = rotation[:, ::-1]
        components = basis @ rotation
        residuals = np.linalg.norm(
            product @ rotation - components * eigenvalues, axis=0
        )
        if residuals[:num_components].max() <= RESIDUAL_TOLERANCE * eigenvalues[0]:
            return eigenvalues, components
        basis = np.linalg.qr(product)[0]
    raise ArithmeticError(f"The factors did not settle within {MOST_PASSES} passes")


def _multiply_by_scatter_matrix(
    matrix: ReturnMatrix,
    preprocess: Callable[[np.ndarray], np.ndarray],
    basis: np.ndarray,
) -> np.ndarray:
    def multiply_block(block: np.ndarray) -> np.ndarray:
        rows = preprocess(block)
        return rows.T @ (rows @ basis)

    return matrix.sum_blocks(multiply_block).reshape(basis.shape)


def _add_zero_variance_factor(loadings: DataFrame, place: int) -> DataFrame:
    """Fill in loadings for a zero-variance factor, e.g. when all tickers are perfectly correlated.

    Any direction orthogonal to the other factors is valid. This applies Gram-Schmidt to the basis
    vector of the ticker with the smallest sum of squared loadings.
    """
    vector = col("loadings")
    squared_norm = dot(vector, vector)
    pivot = loadings.agg(
        F.min(struct(squared_norm.alias("described"), "ticker", vector))
    ).first()[0]
    is_pivot = (col("ticker") == pivot.ticker).cast("double")
    residual = (is_pivot - dot(vector, lit(pivot.loadings))) / (
        1 - pivot.described
    ) ** 0.5
    sign = -1 if loadings.agg(F.sum(residual)).first()[0] < 0 else 1
    new_loading = sign * residual
    filled = transform(
        vector, lambda value, i: when(i == place, new_loading).otherwise(value)
    )
    return loadings.withColumn("loadings", filled)
