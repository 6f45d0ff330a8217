"""Technical indicators computed per stock. Prices are not adjusted for splits unless stated."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlehouse.functions.candles import log_range
from candlehouse.operators.bars import aggregate_daily
from candlehouse.operators.joins import join_lookup
from candlehouse.operators.series import (
    LinearRecurrence,
    with_lookback_columns,
    with_position,
    with_running_aggregate,
    with_recurrences,
)
from candlehouse.storage import stage


def compute_split_adjusted_returns(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Compute split-adjusted daily closes and close-to-close gross returns.

    Closes and splits are unioned into one timeline per stock, with at most one of each per day. The
    adjustment is the cumulative product of later split factors, taken in reverse date order.
    """
    is_valid_split = (
        F.col("effective_on").isNotNull()
        & (F.col("old_shares") > 0)
        & (F.col("new_shares") > 0)
    )
    factors = (
        splits.filter(is_valid_split)
        .distinct()
        .groupBy("stock_code", F.col("effective_on").alias("trade_date"))
        .agg(F.product(F.col("old_shares") / F.col("new_shares")).alias("factor"))
    )
    closes = aggregate_daily(bars).select("stock_code", "trade_date", "close")
    stock_window = Window.partitionBy("stock_code")
    # Sort a close before a split on the same date, since that close already reflects the split.
    later_splits_window = stock_window.orderBy(
        F.desc("trade_date"), F.asc_nulls_first("factor")
    ).rowsBetween(Window.unboundedPreceding, 0)
    adjusted_close = F.col("adjusted_close")
    return (
        closes.unionByName(factors, allowMissingColumns=True)
        .withColumn(
            "adjusted_close",
            F.col("close")
            * F.coalesce(F.product("factor").over(later_splits_window), F.lit(1.0)),
        )
        .filter(F.col("close").isNotNull())
        .withColumn(
            "gross_return",
            F.try_divide(
                adjusted_close,
                F.lead(adjusted_close).over(stock_window.orderBy(F.desc("trade_date"))),
            ),
        )
        .drop("factor")
    )


def detect_price_spikes(bars: DataFrame, threshold_percent: int = 5) -> DataFrame:
    """Return bars whose close is more than ``threshold_percent`` above or below both adjacent closes on the same day."""
    close = F.col("close")
    neighbour_columns = ("previous_close", "next_close")
    direction = F.when(
        100 * close > (100 + threshold_percent) * F.greatest(*neighbour_columns), "up"
    ).when(
        100 * close < (100 - threshold_percent) * F.least(*neighbour_columns), "down"
    )
    bars_with_neighbours = bars.select(
        "stock_code",
        "bar_end",
        close,
        F.lag(close).over(_intraday_window()).alias("previous_close"),
        F.lead(close).over(_intraday_window()).alias("next_close"),
    )
    return bars_with_neighbours.withColumn("direction", direction).dropna(
        subset=[*neighbour_columns, "direction"]
    )


def compute_realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute close-to-close realized volatility and Parkinson volatility per stock and day."""
    log_return = F.log(F.col("close") / F.lag("close").over(_intraday_window()))
    return (
        bars.withColumn("step", log_return)
        .groupBy("stock_code", "trade_date")
        .agg(
            F.count("*").alias("bars"),
            F.sqrt(F.sum(F.pow("step", 2))).alias("realized"),
            F.sqrt(F.sum(F.pow(log_range(), 2)) / (4 * math.log(2))).alias("parkinson"),
        )
    )


def compute_bollinger_bands(
    bars: DataFrame, length: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute the moving average of the last ``length`` closes, with bands at ``num_stddevs`` standard deviations."""

    def compute_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - length, 0)
        return {
            "mean": F.avg("close").over(frame),
            "deviation": F.stddev_pop("close").over(frame),
        }

    middle = F.when(F.col("position") >= length - 1, F.col("mean"))
    half_width = num_stddevs * F.col("deviation")
    bands = {
        "middle": middle,
        "upper": middle + half_width,
        "lower": middle - half_width,
    }
    bars_with_bands = with_lookback_columns(
        with_position(bars), length - 1, compute_rolling_stats
    ).withColumns(bands)
    return bars_with_bands.select("stock_code", "bar_end", "close", *bands)


def compute_emas(bars: DataFrame, lengths: Sequence[int] = (12, 26)) -> DataFrame:
    """Compute exponential moving averages of the close as ``ema_<length>``, each seeded with the first close."""

    def build_ema_recurrence(length: int) -> LinearRecurrence:
        alpha = 2 / (length + 1)
        return LinearRecurrence(
            F.col("close") * F.when(F.col("position") == 0, 1.0).otherwise(alpha),
            1 - alpha,
        )

    recurrences = {f"ema_{length}": build_ema_recurrence(length) for length in lengths}
    series = stage(
        with_position(bars).select("stock_code", "bar_end", "position", "close")
    )
    return with_recurrences(series, recurrences).select(
        "stock_code", "bar_end", *recurrences
    )


def compute_wilder_indicators(bars: DataFrame, length: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index and average true range once ``length`` price changes are available."""
    position = F.col("position")
    close = F.col("close")
    previous_close = F.col("before")
    price_changes = with_lookback_columns(
        with_position(bars), 1, lambda window: {"before": F.lag(close).over(window)}
    )
    price_changes = price_changes.filter(position > 0).select(
        "stock_code",
        "bar_end",
        position,
        (close - previous_close).alias("move"),
        (F.greatest("high", previous_close) - F.least("low", previous_close)).alias(
            "true_range"
        ),
    )
    # Scale up the warm-up terms to offset their remaining decay, so the seed value is their simple average.
    decay = (length - 1) / length
    weight = F.pow(decay, F.least(position - length, F.lit(0))) / length
    terms = {
        "gain": F.greatest("move", F.lit(0.0)),
        "loss": F.greatest(-F.col("move"), F.lit(0.0)),
        "atr": F.col("true_range"),
    }
    averages = with_recurrences(
        stage(price_changes),
        {name: LinearRecurrence(term * weight, decay) for name, term in terms.items()},
    )
    rsi = 100 * F.try_divide("gain", F.col("gain") + F.col("loss"))
    return averages.filter(position >= length).select(
        "stock_code", "bar_end", rsi.alias("rsi"), "atr"
    )


def compute_max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each stock's maximum drawdown, with its peak, trough and recovery times."""
    closes = stage(bars.select("stock_code", "bar_end", "trade_date", "close"))
    # Break ties between equal closes by taking the earliest as the peak.
    peak_key = F.struct("close", (-F.unix_micros("bar_end")).alias("age"), "bar_end")
    peaks = with_running_aggregate(
        closes,
        "peak",
        F.max,
        peak_key,
        keys=["stock_code"],
        order=["bar_end"],
        block=F.col("trade_date"),
    )
    drawdown = F.struct(
        (F.col("close") / F.col("peak.close")).alias("ratio"),
        F.col("bar_end").alias("trough_end"),
        F.col("peak.bar_end").alias("peak_end"),
        F.col("peak.close").alias("peak_close"),
    )
    troughs = stage(
        peaks.groupBy("stock_code")
        .agg(F.min(drawdown).alias("worst"))
        .select("stock_code", "worst.*")
    )
    is_recovered = (F.col("bar_end") > F.col("trough_end")) & (
        F.col("close") >= F.col("peak_close")
    )
    return (
        join_lookup(closes, troughs, ["stock_code"], spread_by=F.col("bar_end"))
        .groupBy(
            "stock_code",
            (1 - F.col("ratio")).alias("drawdown"),
            "peak_end",
            "trough_end",
        )
        .agg(F.min(F.when(is_recovered, F.col("bar_end"))).alias("recovered_end"))
    )


def _intraday_window() -> WindowSpec:
    return Window.partitionBy("stock_code", "trade_date").orderBy("bar_end")
