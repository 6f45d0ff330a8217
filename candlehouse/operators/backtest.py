"""Backtest an intraday breakout strategy with a trailing stop.

No position is held overnight, so each stock's trading day is simulated independently. Only equity carries across days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlehouse.operators.series import with_running_aggregate
from candlehouse.storage import stage

_ENTRY_TYPE = "struct<entry_end: timestamp, entry_price: double>"
_TRADES_TYPE = "array<struct<entry_end: timestamp, exit_end: timestamp, entry_price: double, exit_price: double>>"


def simulate_breakout_trades(
    bars: DataFrame, look_back: int = 12, stop_percent: float = 1, cost: float = 0.002
) -> DataFrame:
    """Return one row per trade, with ``growth`` net of ``cost`` and ``equity``, the stock's cumulative product of growth.

    When flat, a close above the highest high of the day's previous ``look_back`` bars signals an entry. When long, a
    close at least ``stop_percent`` below the highest close since entry signals an exit. Orders fill at the next bar's
    open, and any position still open at the end of the day is sold at that day's last close.
    """
    if look_back < 1 or not 0 <= stop_percent < 100 or not 0 <= cost < 1:
        raise ValueError(
            "the look-back must be positive, the stop below 100 percent, and the cost below 1"
        )

    def update_state(state: Column, bar: Column) -> Column:
        is_entry = state["signal"] & state["entry"].isNull()
        is_exit = state["signal"] & state["entry"].isNotNull()
        new_entry = F.struct(
            bar["bar_end"].alias("entry_end"), bar["open"].alias("entry_price")
        )
        entry = F.when(is_entry, new_entry).when(~is_exit, state["entry"])
        peak = F.when(is_entry, bar["close"]).otherwise(
            F.greatest(state["peak"], bar["close"])
        )
        is_breakout = F.coalesce(bar["close"] > bar["ceiling"], F.lit(False))
        signal = F.when(entry.isNull(), is_breakout).otherwise(
            100 * bar["close"] <= (100 - stop_percent) * peak
        )
        return _build_state(
            signal,
            entry,
            peak,
            _append_closed_trade(state, is_exit, bar["bar_end"], bar["open"]),
        )

    def close_open_position(state: Column) -> Column:
        last_bar = F.element_at("bars", -1)
        return _append_closed_trade(
            state, state["entry"].isNotNull(), last_bar["bar_end"], last_bar["close"]
        )

    day_keys = ["stock_code", "trade_date"]
    breakout_level = F.max("high").over(
        Window.partitionBy(*day_keys).orderBy("bar_end").rowsBetween(-look_back, -1)
    )
    sorted_bars = F.sort_array(
        F.collect_list(F.struct("bar_end", "open", "close", "ceiling"))
    ).alias("bars")
    bars_by_day = (
        bars.withColumn("ceiling", breakout_level).groupBy(*day_keys).agg(sorted_bars)
    )
    initial_state = _build_state(
        F.lit(False),
        F.lit(None).cast(_ENTRY_TYPE),
        F.lit(0.0),
        F.array().cast(_TRADES_TYPE),
    )
    trades = bars_by_day.select(
        *day_keys,
        F.inline(F.aggregate("bars", initial_state, update_state, close_open_position))
    )
    trades = stage(
        trades.withColumn(
            "growth", (1 - cost) * F.col("exit_price") / F.col("entry_price")
        )
    )
    order = ["entry_end"]
    trade_date = F.col("trade_date")
    compounded = with_running_aggregate(
        trades,
        "equity",
        F.product,
        F.col("growth"),
        keys=["stock_code"],
        order=order,
        block=trade_date,
    )
    return compounded.drop("trade_date")


def _build_state(signal: Column, entry: Column, peak: Column, trades: Column) -> Column:
    return F.struct(
        signal.alias("signal"),
        entry.alias("entry"),
        peak.alias("peak"),
        trades.alias("trades"),
    )


def _append_closed_trade(
    state: Column, is_exit: Column, exit_end: Column, exit_price: Column
) -> Column:
    """Return the day's trades, appending the open position as a closed trade when ``is_exit`` is true."""
    entry = state["entry"]
    trade = F.struct(
        entry["entry_end"],
        exit_end.alias("exit_end"),
        entry["entry_price"],
        exit_price.alias("exit_price"),
    )
    return F.when(
        is_exit, F.concat(state["trades"], F.array(trade).cast(_TRADES_TYPE))
    ).otherwise(state["trades"])
