"""Align bars to the exchange calendar, where each session has a slot every five minutes after the open."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlehouse.functions.times import MINUTE_MS, utc_date
from candlehouse.operators.joins import join_lookup
from candlehouse.operators.series import with_running_aggregate
from candlehouse.schemas import PRICE_COLUMNS
from candlehouse.storage import stage

_SLOT_MICROS = 5 * MINUTE_MS * 1000


def find_missing_ranges(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find contiguous ranges of missing slots per stock and session, between the stock's first and last bar.

    Expected slots are never materialized per stock. Gaps are found by comparing consecutive observed
    slots, with a sentinel row added at each end of the session.
    """
    bar_ends = stage(bars.select("stock_code", "bar_end"))
    slots = _get_sessions_with_slots(calendar).withColumn(
        "slot", F.explode(F.sequence(F.lit(1), "slots"))
    )
    slots = slots.select(
        "trade_date", "opens_at", "slot", _slot_time("slot").alias("bar_end")
    )
    observed_slots = join_lookup(
        bar_ends, slots, ["bar_end"], spread_by=F.col("stock_code")
    )
    sentinel_slots = F.array(F.col("first") - 1, F.col("last") + 1)
    sentinels = _get_stock_sessions(bar_ends, calendar).withColumn(
        "slot", F.explode(sentinel_slots)
    )

    columns = ["stock_code", "trade_date", "opens_at", "slot"]
    window = Window.partitionBy("stock_code", "trade_date").orderBy("slot")
    slot_pairs = (
        observed_slots.select(columns)
        .union(sentinels.select(columns))
        .withColumn("before", F.lag("slot").over(window))
    )
    return slot_pairs.select(
        "stock_code",
        "trade_date",
        _slot_time(F.col("before") + 1).alias("first_missing"),
        _slot_time(F.col("slot") - 1).alias("last_missing"),
        (F.col("slot") - F.col("before") - 1).alias("slots"),
    ).filter(F.col("slots") > 0)


def forward_fill_grid(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per slot from each stock's first bar to its last, forward-filling gaps with the previous close."""
    bars = stage(bars)
    slots = _get_stock_sessions(bars, calendar).withColumn(
        "slot", F.explode(F.sequence("first", "last"))
    )
    slots = slots.select(
        "stock_code", "trade_date", _slot_time("slot").alias("bar_end")
    )
    observed_bars = bars.select(
        "stock_code", "bar_end", F.struct("bar_end", *PRICE_COLUMNS).alias("bar")
    )
    timeline = with_running_aggregate(
        observed_bars.unionByName(slots, allowMissingColumns=True),
        "newest",
        F.max,
        F.col("bar"),
        keys=["stock_code"],
        order=["bar_end", F.col("bar").isNull()],
        block=utc_date("bar_end"),
    )
    latest_bar = F.col("newest")
    is_filled = latest_bar["bar_end"] != F.col("bar_end")
    prices = (
        F.when(is_filled, latest_bar["close"]).otherwise(latest_bar[name]).alias(name)
        for name in PRICE_COLUMNS
    )
    grid_rows = timeline.filter(F.col("bar").isNull())
    return grid_rows.select(
        "stock_code", "trade_date", "bar_end", *prices, is_filled.alias("filled")
    )


def _get_sessions_with_slots(calendar: DataFrame) -> DataFrame:
    """Return sessions that have at least one slot, with the slot count in ``slots``."""
    return calendar.withColumn("slots", F.floor(_slots_until("closes_at"))).filter(
        F.col("slots") > 0
    )


def _get_stock_sessions(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` slot per stock and session, limited to the time range of the stock's bars.

    The range join is implemented as an equi-join on the calendar years that each range overlaps.
    """

    def explode_years(start_column: str, end_column: str) -> Column:
        return F.explode(
            F.sequence(F.year(utc_date(start_column)), F.year(utc_date(end_column)))
        )

    stock_ranges = (
        bars.groupBy("stock_code")
        .agg(F.min("bar_end").alias("first_end"), F.max("bar_end").alias("last_end"))
        .withColumn("year", explode_years("first_end", "last_end"))
    )
    sessions = _get_sessions_with_slots(calendar).withColumn(
        "year", explode_years("opens_at", "closes_at")
    )
    first_shared_year = F.year(utc_date(F.greatest("first_end", "opens_at")))
    return (
        join_lookup(stock_ranges, sessions, ["year"], spread_by=F.col("stock_code"))
        .withColumn("first", F.greatest(F.ceil(_slots_until("first_end")), F.lit(1)))
        .withColumn("last", F.least(F.floor(_slots_until("last_end")), "slots"))
        .filter(
            (F.col("year") == first_shared_year) & (F.col("first") <= F.col("last"))
        )
        .select("stock_code", "trade_date", "opens_at", "first", "last")
    )


def _slots_until(time_column: str) -> Column:
    return (F.unix_micros(time_column) - F.unix_micros("opens_at")) / _SLOT_MICROS


def _slot_time(slot: Column | str) -> Column:
    slot = F.col(slot) if isinstance(slot, str) else slot
    return F.timestamp_micros(F.unix_micros("opens_at") + slot * _SLOT_MICROS)
