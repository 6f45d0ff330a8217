"""Rank the feed's new candles by how far they deviate from their stock's baseline.

Each candle has five signals, where higher values are more anomalous. Three describe its shape and are
baselined on the archive: its ``range``, its ``wick`` beyond open and close, and its ``jump`` from the previous
close. Two describe its publication and are baselined on the part of the feed that is already archived: its
``delay`` and its number of ``repeats``. Baselines use quantiles, so they are robust to outliers in the
historical data.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlehouse.functions.candles import log_range, log_return
from candlehouse.functions.times import seoul_date
from candlehouse.operators.bars import filter_valid_candles
from candlehouse.operators.feed import NO_TIMESTAMP, publish_delay_ms
from candlehouse.operators.joins import join_lookup
from candlehouse.operators.series import with_running_aggregate
from candlehouse.operators.versions import latest
from candlehouse.schemas import PRICE_COLUMNS, PUBLICATION_ORDER
from candlehouse.storage import stage

# A stock with fewer observations of a signal falls back to the market-wide baseline.
MIN_OBSERVATIONS = 30

# Lower bound on each signal's spread, so a stock with no variation does not get an infinite score for any change.
MIN_SPREAD = {"range": 5e-4, "wick": 5e-4, "jump": 5e-4, "delay": 0.5, "repeats": 1.0}

_CANDLE_KEY_COLUMNS = ["stock_code", "candle", "bar_end"]
_QUANTILE_ACCURACY = 200
_RANK_BLOCKS_PER_E_FOLD = 256


def extract_feed_signals(messages: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the signals of each valid, labelled feed candle, with ``is_new`` set if it is newer than the archive."""
    repeats = F.count("*").alias("repeats")
    candles = latest(
        _filter_valid_labelled(messages),
        _CANDLE_KEY_COLUMNS,
        PUBLICATION_ORDER,
        [*PRICE_COLUMNS, "timestamptype"],
        repeats,
    )
    delay_seconds = F.when(
        F.col("timestamptype") != NO_TIMESTAMP, F.abs(publish_delay_ms()) / 1000
    )
    watermarks = stage(
        _filter_valid_labelled(archive)
        .groupBy("stock_code")
        .agg(F.max("bar_end").alias("archived_until"))
    )
    is_new = F.coalesce(F.col("bar_end") > F.col("archived_until"), F.lit(True))
    return (
        join_lookup(
            _with_shape_signals(candles),
            watermarks,
            ["stock_code"],
            spread_by=F.col("bar_end"),
            how="left",
        )
        .withColumns({"delay": F.log1p(delay_seconds), "is_new": is_new})
        .select(*_CANDLE_KEY_COLUMNS, "is_new", *MIN_SPREAD)
    )


def fit_baselines(candles: DataFrame, archive: DataFrame) -> DataFrame:
    """Compute each signal's median (``usual``) and ``spread`` per stock and interval. A null code is market-wide."""
    archived = _with_shape_signals(
        latest(
            _filter_valid_labelled(archive),
            _CANDLE_KEY_COLUMNS,
            ["high"],
            ["low", "open", "close"],
        )
    )
    feed_history = candles.filter(~F.col("is_new"))
    history = _unpivot_signals(archived, "range", "wick", "jump").union(
        _unpivot_signals(feed_history, "delay", "repeats")
    )
    market_keys = ["candle", "signal"]
    stock_keys = ["candle", "signal", "stock_code"]
    quantiles = F.percentile_approx("value", [0.5, 0.95], _QUANTILE_ACCURACY)
    median = F.col("quantiles")[0]
    p95 = F.col("quantiles")[1]
    return (
        history.groupingSets([market_keys, stock_keys], *stock_keys)
        .agg(F.count("*").alias("observations"), quantiles.alias("quantiles"))
        .filter(F.col("observations") >= MIN_OBSERVATIONS)
        .withColumns(
            {
                "usual": median,
                "spread": F.greatest(p95 - median, _lookup_by_signal(MIN_SPREAD)),
            }
        )
        .drop("quantiles")
    )


def score_new_candles(candles: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each new candle's anomaly ``score``, top contributing signal (``reason``) and ``rank`` within its day.

    A signal's excess is the number of spreads it lies above the median, and the score is the L2 norm of the
    excesses. A score of 1 is therefore roughly the 95th percentile. A score of 0 has a null reason and rank.
    """
    stats = F.struct("usual", "spread")
    stock_baselines = baselines.filter(F.col("stock_code").isNotNull()).select(
        "stock_code", "candle", "signal", stats.alias("own")
    )
    market_baselines = baselines.filter(F.col("stock_code").isNull()).select(
        "candle", "signal", stats.alias("market")
    )
    signals = _unpivot_signals(candles.filter("is_new"), *MIN_SPREAD)
    for lookup in (stock_baselines, market_baselines):
        signals = join_lookup(
            signals, lookup, lookup.columns[:-1], spread_by=F.col("bar_end"), how="left"
        )
    baseline = F.coalesce("own", "market")
    excess = F.greatest(
        (F.col("value") - baseline["usual"]) / baseline["spread"], F.lit(0.0)
    )
    scored = signals.groupBy(
        *_CANDLE_KEY_COLUMNS, seoul_date("bar_end").alias("trade_date")
    ).agg(
        F.sqrt(F.sum(excess * excess)).alias("score"),
        F.max(F.when(excess > 0, F.struct(excess, "signal")))["signal"].alias("reason"),
    )
    return _rank_by_day(stage(scored)).select(
        "trade_date", "rank", *_CANDLE_KEY_COLUMNS, "score", "reason"
    )


def _rank_by_day(scored: DataFrame) -> DataFrame:
    """Rank each day's candles with a positive score, highest first, processing them in blocks of similar scores."""
    is_anomalous = F.col("score") > 0
    order = [F.desc("score"), *_CANDLE_KEY_COLUMNS]
    block = -F.floor(F.log("score") * _RANK_BLOCKS_PER_E_FOLD)
    ranked = with_running_aggregate(
        scored.filter(is_anomalous),
        "rank",
        F.sum,
        F.lit(1),
        keys=["trade_date"],
        order=order,
        block=block,
    )
    return ranked.unionByName(scored.filter(~is_anomalous), allowMissingColumns=True)


def _filter_valid_labelled(candles: DataFrame) -> DataFrame:
    return filter_valid_candles(candles).filter(F.col("candle").isNotNull())


def _with_shape_signals(candles: DataFrame) -> DataFrame:
    day_window = Window.partitionBy("stock_code", "candle", "trade_date").orderBy(
        "bar_end"
    )
    jump = F.abs(F.log(F.col("open") / F.lag("close").over(day_window)))
    with_date = candles.withColumn("trade_date", seoul_date("bar_end"))
    return with_date.withColumns(
        {"range": log_range(), "wick": log_range() - F.abs(log_return()), "jump": jump}
    )


def _unpivot_signals(candles: DataFrame, *signal_cols: str) -> DataFrame:
    return candles.unpivot(
        _CANDLE_KEY_COLUMNS, list(signal_cols), "signal", "value"
    ).filter(F.col("value").isNotNull())


def _lookup_by_signal(mapping: Mapping[str, float]) -> Column:
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[
        F.col("signal")
    ]
