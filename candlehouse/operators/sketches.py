"""Approximate aggregations using mergeable sketches, which avoid shuffling or retaining raw rows."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.functions.times import seoul_date
from candlehouse.operators.bars import filter_valid_candles

# 2^14 registers give a standard error of 0.8%, in at most 8 KB.
HLL_REGISTER_BITS = 14

RETURN_PERCENTS = (1, 5, 50, 95, 99)

# A quantile's rank error is at most the number of values divided by this.
QUANTILE_ACCURACY = 10_000


def build_candle_sketches(**sources: DataFrame) -> DataFrame:
    """Count valid candles and build a HyperLogLog sketch of their keys, per named source and trading date."""
    tagged_sources = (
        filter_valid_candles(df).withColumn("source", F.lit(name))
        for name, df in sources.items()
    )
    candles = reduce(
        DataFrame.union,
        (
            df.select("source", "stock_code", "candle", "bar_end")
            for df in tagged_sources
        ),
    )
    # xxhash64 skips nulls, so include a flag to distinguish a missing candle label.
    key_hash = F.xxhash64("stock_code", F.col("candle").isNull(), "candle", "bar_end")
    return candles.groupBy("source", seoul_date("bar_end").alias("trade_date")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(key_hash, HLL_REGISTER_BITS).alias("sketch"),
    )


def estimate_distinct_candles(sketches: DataFrame) -> DataFrame:
    """Merge sketches from ``build_candle_sketches`` to estimate distinct candles per trading date and overall ('all')."""
    aggregates = (
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_candles"),
    )
    daily_counts = sketches.groupBy(
        F.col("trade_date").cast("string").alias("period")
    ).agg(*aggregates)
    return daily_counts.union(
        sketches.select(F.lit("all").alias("period"), *aggregates)
    )


def estimate_return_quantiles(
    bars: DataFrame, percentiles: Sequence[int] = RETURN_PERCENTS
) -> DataFrame:
    """Estimate quantiles of close / open across all stocks' bars for each trading date."""
    fractions = [percentile / 100 for percentile in percentiles]
    daily_quantiles = bars.groupBy("trade_date").agg(
        F.count("*").alias("bars"),
        F.percentile_approx(
            F.col("close") / F.col("open"), fractions, QUANTILE_ACCURACY
        ).alias("ratios"),
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "ratios")
    ).alias("percent", "ratio")
    return daily_quantiles.select("*", by_percentile).select(
        "trade_date", "percent", "bars", "ratio"
    )


def find_frequent_stocks(
    messages: DataFrame, min_share: float = 0.015, max_error: float = 0.002
) -> DataFrame:
    """Find stocks whose estimated share of messages exceeds ``min_share``, using a single frequent-items sketch.

    Count error is at most ``max_error`` times the total, regardless of message order.
    """
    top_k = math.ceil(1 / (min_share - max_error))
    # The sketch's error is at most 3.5 / table size, and its table is larger than the number of items tracked.
    max_items_tracked = max(top_k, math.ceil(3.5 / max_error))
    top_stocks = F.call_function(
        "approx_top_k", F.col("stock_code"), F.lit(top_k), F.lit(max_items_tracked)
    )
    summary = messages.filter(F.col("stock_code").isNotNull()).agg(
        top_stocks.alias("top"), F.count("*").alias("total")
    )
    stock_counts = summary.select(
        F.inline("top").alias("stock_code", "approx_messages"), "total"
    )
    return stock_counts.filter(F.col("approx_messages") > min_share * F.col("total"))
