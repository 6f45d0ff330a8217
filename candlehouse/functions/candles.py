"""Validation rules and derived columns for candles."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlehouse.functions.times import parse_timestamp
from candlehouse.schemas import PRICE_COLUMNS

ONE_MINUTE, FIVE_MINUTES = "1m", "5m"

_INFINITY = float("inf")


def all_non_empty(*columns: str) -> Column:
    """Return true if none of the string columns is null or empty. The result is never null."""
    return reduce(
        and_, (F.col(name).isNotNull() & (F.col(name) != "") for name in columns)
    )


def partition_code() -> Column:
    """Return the stock code with empty strings as null, since partition paths cannot distinguish the two."""
    return F.when(F.col("stock_code") != "", F.col("stock_code"))


def prices_in_range() -> Column:
    """Check that open and close are between low and high."""
    return F.col("open").between(F.col("low"), F.col("high")) & F.col("close").between(
        F.col("low"), F.col("high")
    )


def has_valid_code_and_prices() -> Column:
    """Check for a non-empty stock code and finite, positive, consistent prices.

    Spark orders NaN above infinity, so one upper bound excludes both.
    """
    return (
        all_non_empty("stock_code")
        & (F.col("low") > 0)
        & (F.col("high") < _INFINITY)
        & prices_in_range()
    )


def is_valid_candle() -> Column:
    """Check that a candle has the stock code, valid prices and non-null ``bar_end`` required for analysis."""
    return has_valid_code_and_prices() & F.col("bar_end").isNotNull()


def first_validation_error() -> Column:
    """Return the first validation error for an archive row, or null if the row is valid."""
    valid_prices = reduce(
        and_, ((F.col(name) > 0) & (F.col(name) < _INFINITY) for name in PRICE_COLUMNS)
    )
    return (
        F.when(~all_non_empty("stock_code"), "no_code")
        .when(
            F.col("year").isNull() | F.col("month").isNull() | F.col("day").isNull(),
            "no_date",
        )
        .when(parse_timestamp("window_end").isNull(), "bad_end")
        .when(~F.coalesce(valid_prices, F.lit(False)), "bad_price")
        .when(~prices_in_range(), "bad_range")
    )


def normalize_stock_code(code: Column | str) -> Column:
    """Normalize a stock code by trimming spaces, removing an 'A' prefix and restoring leading zeros."""
    stripped = F.regexp_replace(F.trim(code), r"\AA", "")
    return F.when(
        stripped.rlike(r"\A[0-9]{1,5}\z"), F.lpad(stripped, 6, "0")
    ).otherwise(stripped)


def log_return() -> Column:
    """Compute a candle's open-to-close log return."""
    return F.log(F.col("close") / F.col("open"))


def log_range() -> Column:
    """Compute a candle's high-low log range."""
    return F.log(F.col("high") / F.col("low"))


def rollup_aggregates(order_by: str = "bar_end") -> list[Column]:
    """Return the OHLC aggregates that roll up consecutive candles into a longer interval."""
    return [
        F.min_by("open", order_by).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order_by).alias("close"),
    ]
