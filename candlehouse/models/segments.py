"""Segment stocks by their intraday volatility profile.

Implements Lloyd's k-means with one aggregation per iteration, initialized from equal-sized buckets ordered by
morning share. Spark ML's ``KMeans`` does not accept initial centroids from Python. This initialization is
deterministic, and since no iteration can increase the cost, the result is never worse than the initial buckets.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.errors import ConvergenceError
from candlehouse.functions.candles import log_range
from candlehouse.functions.times import HOUR_MS, MINUTE_MS, seoul_time_of_day_ms
from candlehouse.operators.market import MIN_BARS
from candlehouse.operators.series import with_balanced_blocks, with_running_aggregate
from candlehouse.storage import stage

SHARE_COLUMNS = ("morning", "midday", "afternoon")

# Start of the midday and afternoon periods, Seoul time.
MIDDAY_MS = 11 * HOUR_MS
AFTERNOON_MS = 13 * HOUR_MS + 30 * MINUTE_MS

MAX_ITERATIONS = 100

# Clustering has converged when the fraction of stocks that would be reassigned is at most
# CONVERGED_REASSIGNMENT_RATE. The final iteration relaxes this threshold to MAX_REASSIGNMENT_RATE.
CONVERGED_REASSIGNMENT_RATE = 0.005
MAX_REASSIGNMENT_RATE = 0.05


def build_activity_profiles(bars: DataFrame, min_bars: int = MIN_BARS) -> DataFrame:
    """Return the share of each stock's total log range that falls in each period of the day."""
    time_of_day_ms = seoul_time_of_day_ms("bar_end")
    period = (
        F.when(time_of_day_ms < MIDDAY_MS, "morning")
        .when(time_of_day_ms < AFTERNOON_MS, "midday")
        .otherwise("afternoon")
    )
    period_sums = (
        F.sum(F.when(period == name, log_range()).otherwise(0.0)).alias(name)
        for name in SHARE_COLUMNS
    )
    stock_totals = bars.groupBy("stock_code").agg(
        F.count("*").alias("bars"), *period_sums
    )
    total = reduce(add, map(F.col, SHARE_COLUMNS))
    active_stocks = stock_totals.filter((F.col("bars") >= min_bars) & (total > 0))
    return active_stocks.select(
        "stock_code", *((F.col(name) / total).alias(name) for name in SHARE_COLUMNS)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Assign each profile a zero-based ``cluster``. Raises ``ConvergenceError`` if k-means does not converge."""
    order = [SHARE_COLUMNS[0], "stock_code"]
    blocks = with_balanced_blocks(
        profiles, order, profiles.sparkSession.sparkContext.defaultParallelism
    )
    ranked = stage(
        with_running_aggregate(
            blocks, "rank", F.sum, F.lit(1), keys=[], order=order, block=F.col("block")
        )
    )
    num_stocks = ranked.count()
    bucket_size, remainder = divmod(num_stocks, num_clusters)
    boundaries = [
        bucket_size * bucket + min(bucket, remainder)
        for bucket in range(1, num_clusters)
    ]

    assignment = reduce(
        add,
        ((F.col("rank") > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    centroids, _ = _compute_centroids(ranked, assignment, assignment)
    for iteration in count(1) if num_stocks else ():
        next_assignment = _nearest_cluster(centroids)
        centroids, num_reassigned = _compute_centroids(
            ranked, next_assignment, assignment
        )
        if (
            num_reassigned
            <= (
                CONVERGED_REASSIGNMENT_RATE
                if iteration < max_passes
                else MAX_REASSIGNMENT_RATE
            )
            * num_stocks
        ):
            break
        if iteration >= max_passes:
            raise ConvergenceError(
                f"{num_reassigned} of {num_stocks} stocks would still change clusters after {iteration} passes"
            )
        assignment = next_assignment
    return ranked.select("stock_code", *SHARE_COLUMNS, assignment.alias("cluster"))


def _compute_centroids(
    profiles: DataFrame, assignment: Column, previous_assignment: Column
) -> tuple[dict[int, Sequence[float]], int]:
    """Return the centroids under ``assignment`` and the number of stocks reassigned since ``previous_assignment``."""
    assigned = profiles.withColumns(
        {"cluster": assignment, "before": previous_assignment}
    )
    num_reassigned = F.count_if(F.col("cluster") != F.col("before"))
    rows = (
        assigned.groupBy("cluster")
        .agg(
            F.array(*map(F.avg, SHARE_COLUMNS)).alias("mean"),
            num_reassigned.alias("moved"),
        )
        .collect()
    )
    return {row.cluster: row.mean for row in rows}, sum(row.moved for row in rows)


def _nearest_cluster(centroids: Mapping[int, Sequence[float]]) -> Column:
    def build_candidate(cluster: int) -> Column:
        squared_distance = reduce(
            add,
            (
                (F.col(name) - value) ** 2
                for name, value in zip(SHARE_COLUMNS, centroids[cluster])
            ),
        )
        return F.struct(
            squared_distance.alias("distance"), F.lit(cluster).alias("cluster")
        )

    return F.array_min(F.array(*map(build_candidate, centroids)))["cluster"]
