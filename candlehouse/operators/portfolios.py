"""Build quantile portfolios ranked by daily return and held the next day, to measure momentum or reversal.

Ranking runs in blocks so that no single task processes all of a day's stocks. Only the calendar and the daily stock
counts are collected to the driver.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlehouse.operators.bars import aggregate_daily
from candlehouse.operators.joins import join_lookup
from candlehouse.operators.series import with_balanced_blocks, with_running_aggregate
from candlehouse.schemas import DATE, LONG, build_schema
from candlehouse.session import shuffle_partitions, create_local_dataframe
from candlehouse.storage import stage

NUM_PORTFOLIOS = 5

_STOCK_DAY_KEY = ["stock_code", "trade_date"]


def build_ranked_portfolios(
    bars: DataFrame,
    listings: DataFrame,
    calendar: DataFrame,
    portfolio_count: int = NUM_PORTFOLIOS,
) -> DataFrame:
    """Return the daily size, new member count (``entered``), ``growth`` and ``equity`` of each portfolio of listed stocks.

    Portfolio 1 holds the previous day's worst performers. A holding that does not trade has a zero return.
    """
    listed_bars = aggregate_daily(bars).join(
        listings.select("stock_code"), "stock_code", "left_semi"
    )
    daily_returns = listed_bars.select(
        *_STOCK_DAY_KEY, (F.col("close") / F.col("open")).alias("move")
    )
    daily_returns = with_balanced_blocks(
        daily_returns,
        ["trade_date", "move", "stock_code"],
        shuffle_partitions(bars.sparkSession),
    )
    holdings = stage(_assign_portfolios(daily_returns, calendar, portfolio_count))
    previous_holdings = holdings.select(
        "stock_code",
        F.col("trade_date").alias("ranked_on"),
        F.col("portfolio").alias("before"),
    )
    is_new_member = ~F.col("portfolio").eqNullSafe(F.col("before"))
    daily_stats = (
        holdings.join(previous_holdings, ["stock_code", "ranked_on"], "left")
        .join(daily_returns, _STOCK_DAY_KEY, "left")
        .groupBy("trade_date", "portfolio")
        .agg(
            F.count("*").alias("stocks"),
            F.count_if(is_new_member).alias("entered"),
            F.avg(F.coalesce("move", F.lit(1.0))).alias("growth"),
        )
    )
    return daily_stats.withColumn(
        "equity",
        F.product("growth").over(Window.partitionBy("portfolio").orderBy("trade_date")),
    )


def _assign_portfolios(
    daily_returns: DataFrame, calendar: DataFrame, portfolio_count: int
) -> DataFrame:
    """Assign each stock a ``portfolio`` per ``trade_date`` by its previous trading day's rank, breaking ties by stock code."""
    stock_counts = dict(daily_returns.groupBy("trade_date").count().collect())
    trading_days = sorted({day for (day,) in calendar.select("trade_date").collect()})
    schedule = [
        (day, next_day, stock_counts[day])
        for day, next_day in pairwise(trading_days)
        if {day, next_day} <= stock_counts.keys()
    ]
    schedule = create_local_dataframe(
        daily_returns.sparkSession,
        schedule,
        build_schema(trade_date=DATE, held_on=DATE, stocks=LONG),
    )
    order = ["move", "stock_code"]
    ranked = with_running_aggregate(
        daily_returns,
        "place",
        F.sum,
        F.lit(1),
        keys=["trade_date"],
        order=order,
        block=F.col("block"),
    )
    portfolio = 1 + F.expr(f"(place - 1) * {portfolio_count:d} div stocks")
    return join_lookup(
        ranked, schedule, ["trade_date"], spread_by=F.col("stock_code")
    ).select(
        "stock_code",
        F.col("trade_date").alias("ranked_on"),
        F.col("held_on").alias("trade_date"),
        portfolio.cast("int").alias("portfolio"),
    )
