"""Data quality audits of the producer feed: rejected messages, schema drift, latency and partition skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlehouse.functions.candles import FIVE_MINUTES, ONE_MINUTE
from candlehouse.functions.json_tokens import ANY_KEYS_SCHEMA
from candlehouse.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SEOUL_OFFSET_MS,
    ceil_time,
    parse_timestamp,
    seoul_date,
)
from candlehouse.operators.bars import filter_valid_candles
from candlehouse.operators.decode import (
    accepted,
    classify_messages,
    payload_shape,
    rejected,
)
from candlehouse.operators.joins import join_lookup
from candlehouse.operators.offsets import PARTITION_KEY
from candlehouse.operators.series import with_running_aggregate
from candlehouse.operators.versions import latest
from candlehouse.schemas import POSITION_COLUMNS, PRICE_COLUMNS, PUBLICATION_ORDER
from candlehouse.session import repartition_small_input
from candlehouse.storage import stage

# The nightly run starts at this hour, Seoul time.
NIGHTLY_RUN_HOUR = 22

# Timestamp type for messages without a timestamp.
NO_TIMESTAMP = -1

DELAY_PERCENTS = (50, 95, 99)
_DELAY_BLOCK_BITS = 16


def count_accepted_and_rejected(log: DataFrame) -> DataFrame:
    """Count accepted and rejected messages per topic and Seoul date of the message timestamp."""
    reason = F.col("reject_reason")
    return (
        classify_messages(log)
        .groupBy("topic", seoul_date("timestamp").alias("message_date"))
        .agg(
            F.count_if(reason.isNull()).alias("accepted"),
            F.count(reason).alias("rejected"),
        )
    )


def build_reject_report(log: DataFrame) -> DataFrame:
    """Return the log position, reject reason and payload size of each rejected message."""
    return rejected(log).select(
        *POSITION_COLUMNS,
        "reject_reason",
        F.length("value").cast("long").alias("value_bytes"),
    )


def profile_schema_drift(log: DataFrame) -> DataFrame:
    """Return message counts and first- and last-seen times per topic, top-level key and JSON type.

    Messages are pre-aggregated by payload shape, which has low cardinality, so only distinct shapes are exploded.
    """
    timestamp_ms = F.unix_millis("timestamp")
    shapes = (
        repartition_small_input(log, "offset")
        .groupBy("topic", payload_shape().alias("shape"))
        .agg(
            F.count("*").alias("messages"),
            F.min(timestamp_ms).alias("first_seen_ms"),
            F.max(timestamp_ms).alias("last_seen_ms"),
        )
    )
    entries = shapes.select(
        "*",
        F.posexplode(F.from_json("shape", ANY_KEYS_SCHEMA)).alias(
            "index", "key", "type"
        ),
    )
    last_entry_per_key = entries.groupBy("topic", "shape", "key").agg(
        F.max_by("type", "index").alias("json_type"),
        *(
            F.first(name).alias(name)
            for name in ("messages", "first_seen_ms", "last_seen_ms")
        ),
    )
    return last_entry_per_key.groupBy(
        "topic", F.substr("key", F.lit(2)).alias("field"), "json_type"
    ).agg(
        F.sum("messages").alias("messages"),
        F.min("first_seen_ms").alias("first_seen_ms"),
        F.max("last_seen_ms").alias("last_seen_ms"),
    )


def publish_delay_ms() -> Column:
    """Return the milliseconds from ``bar_end`` to the message timestamp. Negative for in-progress candles."""
    return F.unix_millis("timestamp") - F.unix_millis("bar_end")


def compute_delay_percentiles(log: DataFrame) -> DataFrame:
    """Compute exact publish delay percentiles per trading date and candle interval.

    Uses a cumulative count over a histogram to avoid collecting a whole day's delays in a single task.
    """
    group_keys = ["trade_date", "candle"]
    candles = _with_end_time(log.filter(F.col("timestamptype") != NO_TIMESTAMP)).filter(
        F.col("candle").isNotNull()
    )
    histogram = stage(
        candles.groupBy(*group_keys, publish_delay_ms().alias("delay")).agg(
            F.count("*").alias("count")
        )
    )
    block = F.shiftright("delay", _DELAY_BLOCK_BITS)
    cumulative_counts = with_running_aggregate(
        histogram,
        "up_to",
        F.sum,
        F.col("count"),
        keys=group_keys,
        order=["delay"],
        block=block,
    )
    totals = histogram.groupBy(*group_keys).agg(F.sum("count").alias("messages"))

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = F.col("up_to") * 100 >= F.col("messages") * percent
        return F.min(F.when(reaches_percentile, F.col("delay"))).alias(f"p{percent}_ms")

    return (
        join_lookup(cumulative_counts, totals, group_keys, spread_by=F.col("delay"))
        .groupBy(*group_keys, "messages")
        .agg(
            F.min("delay").alias("min_ms"),
            *map(compute_percentile, DELAY_PERCENTS),
            F.max("delay").alias("max_ms"),
        )
    )


def find_late_candles(log: DataFrame) -> DataFrame:
    """Return messages published after their trading date's nightly run started, with the lateness in ``late_ms``."""
    midnight_ms = F.unix_date("trade_date").cast("long") * DAY_MS - SEOUL_OFFSET_MS
    late_ms = F.unix_millis("timestamp") - (midnight_ms + NIGHTLY_RUN_HOUR * HOUR_MS)
    return (
        _with_end_time(log)
        .select(
            *POSITION_COLUMNS,
            "stock_code",
            "candle",
            "window_end",
            "trade_date",
            late_ms.alias("late_ms"),
        )
        .filter(F.col("late_ms") > 0)
    )


def detect_clock_skew(log: DataFrame) -> DataFrame:
    """Count messages timestamped before their window start, by partition, trading date and skew rounded to hours.

    An in-progress candle can be published before its window ends but not before it starts, so these indicate a
    wrong producer clock or time zone. This matters because a candle's latest version is selected by timestamp.
    """
    candles = _with_end_time(log.filter(F.col("timestamptype") != NO_TIMESTAMP))
    skew_ms = F.unix_millis(parse_timestamp("window_start")) - F.unix_millis(
        "timestamp"
    )
    return (
        candles.withColumn("hours_slow", F.floor(skew_ms / HOUR_MS + 0.5).cast("int"))
        .filter(F.col("hours_slow") > 0)
        .groupBy(*PARTITION_KEY, "trade_date", "hours_slow")
        .agg(F.count("*").alias("messages"), F.min("offset").alias("first_offset"))
    )


def compute_partition_skew(log: DataFrame) -> DataFrame:
    """Return each partition's message and byte counts, share of the topic's messages, and most frequent stock."""
    code = F.when(F.col("reject_reason").isNull(), F.col("stock_code")).alias("code")
    per_stock = (
        classify_messages(log)
        .groupBy(*PARTITION_KEY, code)
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.coalesce(F.length("value"), F.lit(0))).alias("value_bytes"),
        )
    )
    rank_key = F.when(
        F.col("code").isNotNull(), F.struct((-F.col("messages")).alias("rank"), "code")
    )
    per_partition = per_stock.groupBy(*PARTITION_KEY).agg(
        F.sum("messages").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        F.min(rank_key).alias("top"),
    )
    return per_partition.select(
        *PARTITION_KEY,
        "messages",
        "value_bytes",
        (F.col("messages") / F.sum("messages").over(Window.partitionBy("topic"))).alias(
            "topic_share"
        ),
        F.col("top.code").alias("top_stock"),
        F.coalesce(-F.col("top.rank"), F.lit(0)).alias("top_messages"),
    )


def find_minute_rollup_mismatches(log: DataFrame) -> DataFrame:
    """Return mismatches between five-minute candles and their one-minute rollups, using each candle's latest version."""
    is_one_minute = F.col("candle") == ONE_MINUTE
    candles = filter_valid_candles(accepted(log)).filter(
        F.col("candle").isin(ONE_MINUTE, FIVE_MINUTES)
    )
    latest_candles = latest(
        candles, ["stock_code", "candle", "bar_end"], PUBLICATION_ORDER, PRICE_COLUMNS
    )
    slot = F.when(is_one_minute, ceil_time("bar_end", 5 * MINUTE_MS)).otherwise(
        F.col("bar_end")
    )
    minute_end = F.when(is_one_minute, F.col("bar_end"))
    comparison = latest_candles.groupBy("stock_code", slot.alias("slot")).agg(
        F.count(minute_end).alias("minutes"),
        F.array(
            F.min_by("open", minute_end),
            F.max(F.when(is_one_minute, F.col("high"))),
            F.min(F.when(is_one_minute, F.col("low"))),
            F.max_by("close", minute_end),
        ).alias("rolled"),
        F.max(F.when(~is_one_minute, F.array(*PRICE_COLUMNS))).alias("published"),
    )
    mismatch_reason = (
        F.when(F.col("published").isNull(), "no_5m")
        .when(F.col("minutes") == 0, "no_1m")
        .when(F.col("rolled") != F.col("published"), "differs")
    )
    return comparison.select(
        "stock_code",
        F.col("slot").alias("bar_end"),
        mismatch_reason.alias("problem"),
        "minutes",
    ).filter(F.col("problem").isNotNull())


def _with_end_time(log: DataFrame) -> DataFrame:
    candles = (
        accepted(log)
        .withColumn("bar_end", parse_timestamp("window_end"))
        .filter(F.col("bar_end").isNotNull())
    )
    return candles.withColumn("trade_date", seoul_date("bar_end"))
