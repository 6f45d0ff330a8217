"""Statistical factors: the leading singular vectors of the time-by-stock matrix of returns.

The stock-by-stock covariance matrix is never materialised. Subspace iteration multiplies a tall, skinny block of
candidate loadings by the returns matrix and then by its transpose, computing each product as a join and an
aggregation. Only square matrices as wide as that block are collected to the driver.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.errors import ConvergenceError
from candlehouse.operators.joins import join_lookup
from candlehouse.operators.market import MIN_BARS, returns_of
from candlehouse.storage import RunFolder, stage

# Iterating with extra factors makes the requested ones converge in a few iterations.
OVERSAMPLING_FACTORS = 21
MAX_ITERATIONS = 200

# The factors must reach 99% of the optimal explained variance. Half of the 1% allowance is a safety margin.
TOLERANCE = 0.005

# Each iteration adds this multiple of the previous loadings, scaled by the top eigenvalue, to keep the block full rank.
_SHIFT = 1e-3
_MAX_BROADCAST_VECTORS = 100_000


def fit_return_factors(
    bars: DataFrame,
    n_factors: int = 3,
    min_bars: int = MIN_BARS,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each stock's ``loading`` on each ``factor``. Factors are orthonormal, by descending explained variance.

    Iteration stops when both the residuals and the convergence rate indicate a remaining relative gain within
    ``TOLERANCE``. Raises ``ConvergenceError`` if that does not happen within ``max_passes`` iterations.
    """
    with RunFolder(bars.sparkSession, "factors") as run:
        returns = run.stage(returns_of(bars))
        stocks = (
            returns.groupBy("stock_code").count().filter(F.col("count") >= min_bars)
        )
        width = min(n_factors + OVERSAMPLING_FACTORS, stocks.count())
        if width == 0:
            return stage(
                stocks.select(
                    "stock_code", F.lit(1).alias("factor"), F.lit(0.0).alias("loading")
                )
            )
        initial_vector = F.transform(
            F.lit(list(range(width))), lambda i: F.xxhash64("stock_code", i) / 2.0**63
        )
        loadings = run.stage(
            stocks.select("stock_code", initial_vector.alias("vector"))
        )

        prev_eigenvalues, shift = None, 0.0
        for iteration in range(1, max_passes + 1):
            scores = run.stage(
                _sum_weighted_vectors(
                    _join_vectors(returns, loadings, "stock_code", "bar_end"),
                    "bar_end",
                    width,
                )
            )
            loadings_gram, scores_gram = _compute_gram_matrices(loadings, scores, width)
            eigenvalues, rotation = _find_best_rotation(loadings_gram, scores_gram)
            if prev_eigenvalues is not None:
                explained_variance = eigenvalues[:n_factors].sum()
                extrapolated_gain = (
                    explained_variance - prev_eigenvalues[:n_factors].sum()
                ) * iteration
                residual_gain = (
                    _estimate_max_explained_variance(
                        prev_eigenvalues, shift, loadings_gram
                    )[:n_factors].sum()
                    - explained_variance
                )
                if (
                    max(extrapolated_gain, residual_gain)
                    <= TOLERANCE * explained_variance
                ):
                    final_loadings = F.posexplode(
                        _multiply_by_matrix(rotation[:, :n_factors])
                    ).alias("place", "loading")
                    output_cols = [
                        "stock_code",
                        (F.col("place") + 1).alias("factor"),
                        "loading",
                    ]
                    return stage(
                        loadings.select("stock_code", final_loadings).select(
                            *output_cols
                        )
                    )
            prev_eigenvalues, shift = eigenvalues, _SHIFT * eigenvalues[0] or 1.0
            shift_terms = loadings.withColumn("value", F.lit(shift))
            weighted_vectors = _join_vectors(
                returns, scores, "bar_end", "stock_code"
            ).unionByName(shift_terms)
            # The returns table still includes stocks with too few bars, so exclude them from the matrix.
            products = _sum_weighted_vectors(
                weighted_vectors, "stock_code", width
            ).join(loadings, "stock_code", "left_semi")
            superseded = loadings, scores
            loadings = run.stage(
                products.withColumn(
                    "vector", _multiply_by_matrix(rotation / (eigenvalues + shift))
                )
            )
            run.release(*superseded)
    raise ConvergenceError(
        f"the factors were still improving after {max_passes} passes"
    )


def _estimate_max_explained_variance(
    eigenvalues: np.ndarray, shift: float, loadings_gram: np.ndarray
) -> np.ndarray:
    """Estimate the maximum variance each factor of the last iteration could explain, from its residual and eigengap.

    An iteration leaves an exact factor's norm at 1, so any increase seen in ``loadings_gram`` gives the residual.
    """
    residuals = (eigenvalues + shift) * np.sqrt(
        np.maximum(np.diag(loadings_gram) - 1, 0)
    )
    half_gap = (eigenvalues - eigenvalues[-1]) / 2
    return eigenvalues + (np.hypot(half_gap, residuals) - half_gap) * (
        eigenvalues[0] > 0
    )


def _join_vectors(
    returns: DataFrame, vectors: DataFrame, on: str, by: str
) -> DataFrame:
    """Join each return to its vector using the join key ``on``."""
    joined = join_lookup(
        returns, vectors, [on], F.col(by), max_broadcast_rows=_MAX_BROADCAST_VECTORS
    )
    return joined.select(by, "vector", "value")


def _sum_weighted_vectors(
    weighted_vectors: DataFrame, by: str, width: int
) -> DataFrame:
    sums = (F.sum(F.col("value") * F.col("vector")[i]) for i in range(width))
    return weighted_vectors.groupBy(by).agg(F.array(*sums).alias("vector"))


def _compute_gram_matrices(
    loadings: DataFrame, scores: DataFrame, width: int
) -> np.ndarray:
    """Compute the Gram matrices (sums of each vector's outer product with itself) of the loadings and the scores."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, width, width))
        for batch in batches:
            vectors, matrix_ids = (
                batch["vector"].flatten().to_numpy().reshape(-1, width),
                batch["matrix"].to_numpy(),
            )
            sums += [
                vectors[matrix_ids == i].T @ vectors[matrix_ids == i] for i in range(2)
            ]
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    combined = loadings.select(F.lit(0).alias("matrix"), "vector").union(
        scores.select(F.lit(1), "vector")
    )
    cells = (
        combined.mapInArrow(compute_partial_sums, "cell long, total double")
        .groupBy("cell")
        .agg(F.sum("total"))
    )
    return np.array([total for _, total in sorted(cells.collect())]).reshape(
        2, width, width
    )


def _find_best_rotation(
    loadings_gram: np.ndarray, scores_gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Rayleigh-Ritz eigenvalues in descending order, and the matrix that orthonormalises the loadings."""
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(loadings_gram)
    whitening = gram_eigenvectors / np.sqrt(
        np.maximum(gram_eigenvalues, gram_eigenvalues[-1] * np.finfo(float).eps)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(whitening.T @ scores_gram @ whitening)
    return np.maximum(eigenvalues[::-1], 0), whitening @ eigenvectors[:, ::-1]


def _multiply_by_matrix(matrix: np.ndarray) -> Column:
    """Multiply the ``vector`` column by a small matrix."""

    def dot(column: Column) -> Column:
        return F.aggregate(
            F.zip_with("vector", column, lambda x, y: x * y),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    # Pass the matrix as JSON so the query plan has one literal instead of hundreds.
    return F.transform(
        F.from_json(F.lit(json.dumps(matrix.T.tolist())), "array<array<double>>"), dot
    )
