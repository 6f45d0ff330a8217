"""Per-stock GARCH(1,1) with variance targeting: the long-run variance is fixed at the mean squared return.

The variance starts at the mean square m and follows h' = m (1 - alpha - beta) + alpha r^2 + beta h. The only
state it needs is the exponentially decayed sum of squared returns for each beta. These sums initialise
fixed-size chunks of the history, so each chunk's log likelihood is computed independently for every candidate
pair, then summed across chunks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.functions.candles import log_return
from candlehouse.operators.joins import join_lookup
from candlehouse.operators.series import (
    CHUNK_ROWS,
    LinearRecurrence,
    compute_chunk_initial_values,
    chunk_index,
    with_position,
)
from candlehouse.session import register_pickle_by_value
from candlehouse.storage import stage

register_pickle_by_value(__name__)

MIN_BARS = 50

# Alpha and beta are grid-searched over multiples of 1 / GRID_STEPS with alpha + beta < 1. When alpha is 0
# the variance is constant regardless of beta, so it is only paired with a beta of 0.
GRID_STEPS = 20
_BETAS = np.arange(GRID_STEPS) / GRID_STEPS
_ALPHA_STEP, _BETA_STEP = np.array(
    [(0, 0), *((a, b) for a in range(1, GRID_STEPS) for b in range(GRID_STEPS - a))]
).T

_CHUNKS_PER_BATCH = 128
_FITS_SCHEMA = "stock_code string, mean_square double, chunk long, scores array<double>, variances array<double>"


def fit_garch(bars: DataFrame, min_bars: int = MIN_BARS) -> DataFrame:
    """Return each stock's maximum-likelihood ``alpha`` and ``beta``, and its variance forecast for the next bar."""
    series = stage(
        with_position(bars).select(
            "stock_code", "position", F.pow(log_return(), 2).alias("square")
        )
    )
    stock_stats = stage(
        series.groupBy("stock_code")
        .agg(F.count("*").alias("bars"), F.avg("square").alias("mean_square"))
        .filter((F.col("bars") >= min_bars) & (F.col("mean_square") > 0))
    )
    recurrences = {
        f"sum_{step}": LinearRecurrence(F.col("square"), float(beta))
        for step, beta in enumerate(_BETAS)
    }
    initial_sums = compute_chunk_initial_values(series, recurrences).select(
        "stock_code", "chunk", F.array(*recurrences).alias("carried")
    )
    chunks = series.groupBy("stock_code", chunk_index().alias("chunk")).agg(
        F.sort_array(F.collect_list(F.struct("position", "square")))["square"].alias(
            "squares"
        )
    )
    chunks_with_state = chunks.join(initial_sums, ["stock_code", "chunk"], "left")
    inputs = join_lookup(
        chunks_with_state, stock_stats, ["stock_code"], spread_by=F.col("chunk")
    )

    chunk_scores = inputs.mapInArrow(_score_chunks, _FITS_SCHEMA).select(
        "stock_code",
        "mean_square",
        "chunk",
        "variances",
        F.posexplode("scores").alias("pair", "score"),
    )
    pair_scores = chunk_scores.groupBy("stock_code", "mean_square", "pair").agg(
        F.sum("score").alias("score"),
        F.max_by(F.col("variances")[F.col("pair")], "chunk").alias("next_variance"),
    )
    sort_key = F.struct((-F.col("score")).alias("loss"), "pair", "next_variance")
    best_fits = pair_scores.groupBy("stock_code", "mean_square").agg(
        F.min(sort_key).alias("best")
    )
    return best_fits.select(
        "stock_code",
        "mean_square",
        F.lit(_ALPHA_STEP / GRID_STEPS)[F.col("best.pair")].alias("alpha"),
        F.lit(_BETA_STEP / GRID_STEPS)[F.col("best.pair")].alias("beta"),
        "best.next_variance",
    )


def _score_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the log likelihood and the variance after the last bar, for each chunk and (alpha, beta) pair."""
    alpha = _ALPHA_STEP[:, None] / GRID_STEPS
    beta = _BETA_STEP[:, None] / GRID_STEPS
    floor_ratio = (1 - alpha - beta) / (1 - beta)
    decay = beta ** np.arange(CHUNK_ROWS + 1)
    for batch in batches:
        for start in range(0, len(batch), _CHUNKS_PER_BATCH):
            chunks = batch.slice(start, _CHUNKS_PER_BATCH)
            squared_returns = [item.values.to_numpy() for item in chunks["squares"]]
            decayed_sums = _compute_decayed_sums(
                squared_returns, chunks["carried"].to_pylist()
            )
            scores, variances = [], []
            chunk_keys = chunks.select(["stock_code", "mean_square", "chunk"])
            for row, chunk in enumerate(chunk_keys.to_pylist()):
                n_steps = len(squared_returns[row]) + 1
                initial_weight = decay[:, :n_steps] * beta ** (
                    chunk["chunk"] * CHUNK_ROWS
                )
                base_variance = chunk["mean_square"] * (
                    floor_ratio + (1 - floor_ratio) * initial_weight
                )
                variance = (
                    base_variance + alpha * decayed_sums[:n_steps, row].T[_BETA_STEP]
                )
                scores.append(
                    -0.5
                    * (
                        np.log(variance[:, :-1])
                        + squared_returns[row] / variance[:, :-1]
                    ).sum(axis=1)
                )
                variances.append(variance[:, -1].copy())
            yield chunk_keys.append_column("scores", pa.array(scores)).append_column(
                "variances", pa.array(variances)
            )


def _compute_decayed_sums(
    squared_returns: list[np.ndarray], initial_sums: list[list[float] | None]
) -> np.ndarray:
    """Return ``sums[t, chunk, beta]``, the exponentially decayed sum of squared returns before bar t of the chunk."""
    sums = np.zeros((CHUNK_ROWS + 1, len(squared_returns), GRID_STEPS))
    for row, (values, initial) in enumerate(zip(squared_returns, initial_sums)):
        sums[0, row] = initial or 0.0
        sums[1 : len(values) + 1, row] = values[:, None]
    for step in range(max(map(len, squared_returns))):
        sums[step + 1] += _BETAS * sums[step]
    return sums
