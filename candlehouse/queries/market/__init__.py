"""Market analytics over the archive's five-minute candles: bars, indicators and market-wide metrics."""

from pyspark.sql import DataFrame, SparkSession

from candlehouse.operators import backtest, grid, indicators, portfolios
from candlehouse.operators.bars import aggregate_daily, build_five_minute_bars, resample
from candlehouse.queries.targets import write_and_read_back
from candlehouse.sources.tables import Tables


def archived_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's valid five-minute candles, one per stock and end time. All market queries build on these."""
    return build_five_minute_bars(Tables(spark, data_dir).archive)


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table with one OHLC bar per stock and trading day."""
    return write_and_read_back(
        spark, "daily", aggregate_daily(archived_bars(spark, data_dir))
    )


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of candles resampled to 15, 30 and 60 minutes."""
    return write_and_read_back(
        spark, "resampled", resample(archived_bars(spark, data_dir))
    )


def missing_bar_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each stock's candles during trading hours, for use in backfills."""
    return grid.find_missing_ranges(
        archived_bars(spark, data_dir), Tables(spark, data_dir).calendar
    )


def filled_bar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each stock to the exchange's five-minute grid, forward-filling empty windows with the last close."""
    return grid.forward_fill_grid(
        archived_bars(spark, data_dir), Tables(spark, data_dir).calendar
    )


def split_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split-adjusted daily closes and returns."""
    return indicators.compute_split_adjusted_returns(
        archived_bars(spark, data_dir), Tables(spark, data_dir).splits
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bad prints that pass basic validation: closes more than 5% away from both adjacent closes."""
    return indicators.detect_price_spikes(archived_bars(spark, data_dir))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar moving average with bands at two standard deviations."""
    return indicators.compute_bollinger_bands(archived_bars(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute close-to-close and range-based volatility per stock and trading day."""
    return indicators.compute_realized_volatility(archived_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's maximum drawdown and when it recovered."""
    return indicators.compute_max_drawdown(archived_bars(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar exponential moving averages (EMAs) of the close over each stock's full history."""
    return indicators.compute_emas(archived_bars(spark, data_dir))


def wilder_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) and average true range (ATR)."""
    return indicators.compute_wilder_indicators(archived_bars(spark, data_dir))


def backtest_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest intraday breakouts with a trailing stop. Write and return trades with per-stock equity net of costs."""
    return write_and_read_back(
        spark,
        "trades",
        backtest.simulate_breakout_trades(archived_bars(spark, data_dir)),
    )


def ranked_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build quintile portfolios by ascending prior-day return, rebalanced daily, with growth and turnover."""
    tables = Tables(spark, data_dir)
    return portfolios.build_ranked_portfolios(
        archived_bars(spark, data_dir), tables.listings, tables.calendar
    )
