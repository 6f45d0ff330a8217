"""Sketch, search and model queries. Results are approximate or scored, so they have no SQL equivalent."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlehouse.models import anomalies, factors, forecasts, garch, segments
from candlehouse.operators import patterns, similarity, sketches
from candlehouse.operators.decode import accepted
from candlehouse.queries.market import archived_bars
from candlehouse.queries.targets import write_and_read_back
from candlehouse.sources.tables import Tables
from candlehouse.storage import RunFolder, stage

# Models are trained on the trading days before this date and evaluated on the rest.
TRAINING_CUTOFF = date(2024, 12, 20)


def approx_distinct_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct candle count across the feed and the archive from persisted daily sketches."""
    tables = Tables(spark, data_dir)
    sketches_df = write_and_read_back(
        spark,
        "sketches",
        sketches.build_candle_sketches(
            log=accepted(tables.feed), archive=tables.archive
        ),
    )
    return sketches.estimate_distinct_candles(sketches_df)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of market-wide five-minute returns per trading day."""
    return sketches.estimate_return_quantiles(archived_bars(spark, data_dir))


def approx_busiest_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed's heavy hitters: every stock with over 2% of the messages, and none with under 1%."""
    return sketches.find_frequent_stocks(accepted(Tables(spark, data_dir).feed))


def approx_similar_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock pairs with similar returns across the market. May miss a few pairs in a large market."""
    return similarity.find_similar_stocks(archived_bars(spark, data_dir))


def search_price_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stock's latest 12 bars, find the five most similar earlier subsequences across all stocks."""
    return patterns.find_similar_subsequences(archived_bars(spark, data_dir))


def forecast_daily_range(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each holdout day's actual price range and a saved model's forecast from the preceding days."""
    model_path = RunFolder(spark, "range").path("model")
    return forecasts.forecast_ranges(archived_bars(spark, data_dir), cutoff, model_path)


def next_bar_direction(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return whether each holdout bar closed up, along with the probability predicted by a saved model."""
    model_path = RunFolder(spark, "direction").path("model")
    return forecasts.forecast_directions(
        archived_bars(spark, data_dir), cutoff, model_path
    )


def cluster_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stocks into four clusters by their intraday volatility profile."""
    return segments.cluster_profiles(
        segments.build_activity_profiles(archived_bars(spark, data_dir))
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's loadings on the three factors that explain the most variance in five-minute returns."""
    return factors.fit_return_factors(archived_bars(spark, data_dir))


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per stock and forecast the next candle's variance."""
    return garch.fit_garch(archived_bars(spark, data_dir))


def candle_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the feed's unarchived candles by anomaly score within each day."""
    tables = Tables(spark, data_dir)
    candles_df = stage(
        anomalies.extract_feed_signals(accepted(tables.feed), tables.archive)
    )
    baselines_df = write_and_read_back(
        spark, "baselines", anomalies.fit_baselines(candles_df, tables.archive)
    )
    return anomalies.score_new_candles(candles_df, baselines_df)
