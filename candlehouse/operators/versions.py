"""Deduplicate and version candles that are published repeatedly as drafts, retries and corrections."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.functions.candles import all_non_empty
from candlehouse.operators.joins import join_lookup
from candlehouse.operators.series import with_balanced_blocks, with_running_aggregate
from candlehouse.schemas import CANDLE_KEY, FIELDS, PRICE_COLUMNS, PUBLICATION_ORDER
from candlehouse.storage import stage

# A candle with more messages than this is a hot key, sorted in blocks of about this size rather than in one task.
MAX_MESSAGES_PER_TASK = 200_000


def latest(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return the ``order`` and ``values`` columns of each key's latest row by ``order``, plus any ``aggregates``.

    Using an aggregation reduces hot keys before the shuffle and also works on streaming DataFrames.
    """
    latest_rows = rows.groupBy(*key).agg(
        F.max(F.struct(*order, *values)).alias("_latest"), *aggregates
    )
    return latest_rows.select("*", "_latest.*").drop("_latest")


def has_candle_key() -> Column:
    """Return whether all candle key columns are non-empty."""
    return all_non_empty(*CANDLE_KEY)


def get_latest_versions(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the fields and ``extra_columns`` of each candle's latest message and of all messages with an incomplete key."""
    # Give messages with an incomplete candle key a unique surrogate key so they are not deduplicated.
    keyed = messages.withColumn(
        "_alone", F.when(~has_candle_key(), F.struct("partition", "offset"))
    )
    value_columns = [
        name for name in (*FIELDS, *extra_columns) if name not in CANDLE_KEY
    ]
    return latest(
        keyed, [*CANDLE_KEY, "_alone"], PUBLICATION_ORDER, value_columns
    ).select(*FIELDS, *extra_columns)


def find_republished_candles(messages: DataFrame) -> DataFrame:
    """Return candles published more than once, with message count, distinct version count, and first and last timestamps."""
    timestamp_ms = F.unix_millis("timestamp")
    versions = (
        messages.dropna(subset=CANDLE_KEY)
        .groupBy(*CANDLE_KEY, *PRICE_COLUMNS)
        .agg(
            F.count("*").alias("messages"),
            F.min(timestamp_ms).alias("first_ms"),
            F.max(timestamp_ms).alias("last_ms"),
        )
    )
    candles = versions.groupBy(*CANDLE_KEY).agg(
        F.sum("messages").alias("messages"),
        F.count("*").alias("versions"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
    )
    return candles.filter(F.col("messages") > 1)


def build_version_history(
    messages: DataFrame, max_messages_per_task: int = MAX_MESSAGES_PER_TASK
) -> DataFrame:
    """Build an SCD Type 2 history of each candle's price changes, with version numbers and validity intervals.

    Nearly all candles have only a few messages and need a single shuffle. Hot keys, caused by a stuck
    producer resending a candle, are detected first and sorted in blocks.
    """
    keyed_messages = stage(
        messages.dropna(subset=CANDLE_KEY).select(
            *CANDLE_KEY, *PUBLICATION_ORDER, *PRICE_COLUMNS
        )
    )
    hot_keys = (
        keyed_messages.groupBy(*CANDLE_KEY)
        .count()
        .filter(F.col("count") > max_messages_per_task)
    )
    hot_message_count = hot_keys.agg(F.sum("count")).first()[0]
    if not hot_message_count:
        return _build_revisions(keyed_messages, block=None)

    flagged = join_lookup(
        keyed_messages,
        stage(hot_keys),
        CANDLE_KEY,
        spread_by=F.col("offset"),
        how="left",
    )
    block_count = math.ceil(hot_message_count / max_messages_per_task)
    hot_messages = with_balanced_blocks(
        flagged.filter(F.col("count").isNotNull()),
        [*CANDLE_KEY, *PUBLICATION_ORDER],
        block_count,
    )
    return _build_revisions(
        flagged.filter(F.col("count").isNull()), block=None
    ).unionByName(_build_revisions(hot_messages, F.col("block")))


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each candle that was current at ``as_of``, which should be timezone-aware."""
    as_of_ms = F.unix_millis(F.lit(as_of))
    still_valid = F.col("valid_to_ms").isNull() | (F.col("valid_to_ms") > as_of_ms)
    return history.filter((F.col("valid_from_ms") <= as_of_ms) & still_valid)


def _build_revisions(messages: DataFrame, block: Column | None) -> DataFrame:
    ascending = {"keys": CANDLE_KEY, "order": PUBLICATION_ORDER, "block": block}
    descending = {
        "keys": CANDLE_KEY,
        "order": [F.desc("version")],
        "block": None if block is None else -block,
    }

    prices = F.struct(*PRICE_COLUMNS)
    message = F.struct(*PUBLICATION_ORDER, prices.alias("prices"))
    with_previous = with_running_aggregate(
        messages, "_before", F.max, message, exclusive=True, **ascending
    )
    changes = with_previous.filter(~F.col("_before.prices").eqNullSafe(prices)).drop(
        "_before"
    )
    if block is not None:
        changes = stage(changes)
    versions = with_running_aggregate(changes, "version", F.sum, F.lit(1), **ascending)
    history = with_running_aggregate(
        versions,
        "valid_to_ms",
        F.min,
        F.unix_millis("timestamp"),
        exclusive=True,
        **descending,
    )
    return history.select(
        *CANDLE_KEY,
        F.col("version").cast("int").alias("version"),
        *PRICE_COLUMNS,
        F.unix_millis("timestamp").alias("valid_from_ms"),
        "valid_to_ms",
    )
