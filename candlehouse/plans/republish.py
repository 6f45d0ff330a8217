"""Republish the archive as feed messages so that subscribers can replay history beyond broker retention."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.errors import RowCountError
from candlehouse.functions.candles import FIVE_MINUTES, ONE_MINUTE
from candlehouse.functions.times import HOUR_MS, MINUTE_MS, utc_date
from candlehouse.operators import decode
from candlehouse.operators.bars import deduplicate_by_widest_range
from candlehouse.operators.series import with_running_aggregate
from candlehouse.schemas import FIELDS, LOG_SCHEMA, PRICE_COLUMNS
from candlehouse.sources.log import FileLog
from candlehouse.storage import RunFolder

logger = logging.getLogger(__name__)

REPLAY_TOPIC = "candles_replay"
NUM_PARTITIONS = 64

_WIDTH_MINUTES = {ONE_MINUTE: 1, FIVE_MINUTES: 5}
_FEED_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}


class ReplayOutcome(NamedTuple):
    """Replay counts. ``skipped`` covers rows that were invalid, had an unsupported interval, or were deduplicated."""

    messages: int
    skipped: int


def replay_archive(
    archive_df: DataFrame,
    target: FileLog,
    topic: str = REPLAY_TOPIC,
    partitions: int = NUM_PARTITIONS,
) -> ReplayOutcome:
    """Write a new log with one message per valid one- or five-minute candle, and verify the reader accepts them all."""
    with RunFolder(archive_df.sparkSession, "replay") as run_folder:
        candles_df = run_folder.stage(
            deduplicate_by_widest_range(archive_df, *_WIDTH_MINUTES)
        )
        encode_messages(candles_df, topic, partitions).write.parquet(target.path)
        message_count = candles_df.count()
    accepted_count = decode.accepted(target.topic(topic)).count()
    if accepted_count != message_count:
        raise RowCountError(
            f"wrote {message_count} messages to {target.path}, but the reader accepts {accepted_count}"
        )
    outcome = ReplayOutcome(message_count, archive_df.count() - message_count)
    logger.info(
        "topic %s: replayed %d candles and left out %d archive rows", topic, *outcome
    )
    return outcome


def encode_messages(candles_df: DataFrame, topic: str, partitions: int) -> DataFrame:
    """Encode staged candles as log messages, hash-partitioned by stock and timestamped and ordered by end time."""
    partitioned_df = candles_df.withColumn(
        "partition", F.pmod(F.xxhash64("stock_code"), F.lit(partitions)).cast("int")
    )
    order_cols = ["bar_end", "candle", "stock_code"]
    hour = F.floor(F.unix_millis("bar_end") / HOUR_MS)
    numbered_df = with_running_aggregate(
        partitioned_df,
        "counted",
        F.sum,
        F.lit(1),
        keys=["partition"],
        order=order_cols,
        block=hour,
    )
    envelope = {
        "key": F.col("stock_code").cast("binary"),
        "value": _build_payload().cast("binary"),
        "topic": F.lit(topic),
        "offset": F.col("counted") - 1,
        "timestamp": F.col("bar_end"),
        "timestamptype": F.lit(0),
    }
    return numbered_df.withColumns(envelope).select(*LOG_SCHEMA.names)


def decode_with_sequence(messages_df: DataFrame) -> DataFrame:
    """Decode replayed messages and add ``sequence``, a zero-based row number per stock in offset order."""
    day = utc_date("timestamp")
    numbered_df = with_running_aggregate(
        messages_df,
        "counted",
        F.sum,
        F.lit(1),
        keys=["key"],
        order=["offset"],
        block=day,
    )
    return decode.classify_messages(numbered_df).select(
        "key", "value", (F.col("counted") - 1).alias("sequence"), *FIELDS
    )


def _build_payload() -> Column:
    minutes = F.create_map(
        *(F.lit(item) for pair in _WIDTH_MINUTES.items() for item in pair)
    )[F.col("candle")]
    start = F.timestamp_millis(F.unix_millis("bar_end") - minutes * MINUTE_MS)
    window = F.struct(start.alias("start"), F.col("bar_end").alias("end")).alias(
        "window"
    )
    return F.to_json(
        F.struct(
            window, F.col("stock_code").alias(decode.CODE_KEY), *PRICE_COLUMNS, "candle"
        ),
        _FEED_TIMESTAMP_OPTIONS,
    )
