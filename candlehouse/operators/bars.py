"""Deduplicate archived five-minute candles into one bar per stock and end time, and resample to longer intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.functions.candles import (
    FIVE_MINUTES,
    has_valid_code_and_prices,
    is_valid_candle,
    rollup_aggregates,
)
from candlehouse.functions.times import (
    MINUTE_MS,
    ceil_time,
    parse_timestamp,
    seoul_date,
)

RESAMPLED_MINUTES = (15, 30, 60)


def filter_valid_candles(candles: DataFrame) -> DataFrame:
    """Return the valid candles, with their end time parsed into ``bar_end``."""
    return candles.withColumn("bar_end", parse_timestamp("window_end")).filter(
        is_valid_candle()
    )


def build_five_minute_bars(archive: DataFrame) -> DataFrame:
    """Return one five-minute bar per stock and end time, with its Seoul ``trade_date``."""
    return deduplicate_by_widest_range(archive, FIVE_MINUTES).drop("candle")


def deduplicate_by_widest_range(archive: DataFrame, *labels: str) -> DataFrame:
    """Return one valid candle per stock, interval label and end time, with its Seoul ``trade_date``.

    The archive does not record arrival order, so the version with the widest price range is treated
    as final: highest high, then lowest low, then highest close, then highest open.
    """
    version_key = F.struct("high", (-F.col("low")).alias("depth"), "close", "open")
    candles = archive.filter(
        F.col("candle").isin(*labels) & has_valid_code_and_prices()
    )
    # Drop unparseable timestamps after the aggregation. This parses each string once and keeps the shuffle
    # identical under column pruning, so a plan that reads the bars twice scans the archive only once.
    deduplicated = (
        candles.withColumn("bar_end", parse_timestamp("window_end"))
        .groupBy("stock_code", "bar_end", "candle")
        .agg(F.max(F.when(F.col("bar_end").isNotNull(), version_key)).alias("best"))
        .filter(F.col("best").isNotNull())
    )
    return deduplicated.select(
        "stock_code",
        "bar_end",
        seoul_date("bar_end").alias("trade_date"),
        "best.open",
        "best.high",
        (-F.col("best.depth")).alias("low"),
        "best.close",
        "candle",
    )


def aggregate_daily(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per stock and trading date, with the input bar count in ``bars``."""
    return bars.groupBy("stock_code", "trade_date").agg(
        *rollup_aggregates(), F.count("*").alias("bars")
    )


def resample(
    bars: DataFrame, interval_minutes: Sequence[int] = RESAMPLED_MINUTES
) -> DataFrame:
    """Resample bars to each interval using epoch-aligned windows. Partial windows are included."""
    exploded = bars.withColumn("minutes", F.explode(F.lit(list(interval_minutes))))
    window_end = ceil_time("bar_end", F.col("minutes").cast("long") * MINUTE_MS)
    return (
        exploded.groupBy("stock_code", "minutes", window_end.alias("window_end"))
        .agg(*rollup_aggregates(), F.count("*").alias("bars"))
        .withColumnRenamed("window_end", "bar_end")
    )
