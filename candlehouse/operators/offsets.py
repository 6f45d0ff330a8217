"""Audit log offsets: available ranges, gaps, and per-run completeness and backlog."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlehouse.functions.bounds import build_offset_filter
from candlehouse.operators.decode import classify_messages
from candlehouse.operators.joins import join_lookup
from candlehouse.operators.series import with_running_aggregate
from candlehouse.schemas import INT, LOG_SCHEMA, LONG, build_schema
from candlehouse.session import create_local_dataframe
from candlehouse.storage import stage

PARTITION_KEY = ["topic", "partition"]

# Offsets are nearly consecutive, so pack them into 64-bit masks before the shuffle.
_WORD_BITS = 6
_WORD_SIZE = 1 << _WORD_BITS
_BLOCK_BITS = 18

_MIN_OFFSET = -(2**63 - 1)

TALLY_SCHEMA = build_schema(
    partition=INT, accepted=LONG, rejected=LONG, first_offset=LONG, last_offset=LONG
)


class Tally(NamedTuple):
    """Message counts and offset range for one partition. The range includes rejected messages."""

    partition: int
    accepted: int
    rejected: int
    first_offset: int
    last_offset: int

    def plus(self, other: "Tally") -> "Tally":
        first = min(self.first_offset, other.first_offset)
        last = max(self.last_offset, other.last_offset)
        return Tally(
            self.partition,
            self.accepted + other.accepted,
            self.rejected + other.rejected,
            first,
            last,
        )


def collect_partition_tallies(classified: DataFrame) -> list[Tally]:
    """Collect a ``Tally`` per partition. The input must cover a single topic and have a ``reject_reason`` column."""
    reason = F.col("reject_reason")
    aggregates = (
        F.count_if(reason.isNull()),
        F.count(reason),
        F.min("offset"),
        F.max("offset"),
    )
    return sorted(
        Tally(*row)
        for row in classified.groupBy("partition").agg(*aggregates).collect()
    )


def filter_to_latest_end_offsets(log: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Keep messages below the end offsets captured by each topic's latest run."""
    latest_runs = watermarks.groupBy("topic").agg(F.max("run_at").alias("run_at"))
    end_offsets = (
        watermarks.join(latest_runs, ["topic", "run_at"])
        .select(*PARTITION_KEY, "high_offset")
        .dropna()
    )
    end_offset_rows = end_offsets.collect()
    # The join enforces the exact bounds. This filter only lets the scan skip data beyond all high watermarks.
    pruned = log.filter(
        build_offset_filter(
            (partition, _MIN_OFFSET, high) for _, partition, high in end_offset_rows
        )
    )
    joined = join_lookup(
        pruned,
        create_local_dataframe(log.sparkSession, end_offset_rows, end_offsets.schema),
        PARTITION_KEY,
        F.col("offset"),
    )
    return joined.filter(F.col("offset") < F.col("high_offset")).select(
        *LOG_SCHEMA.names
    )


def offset_ranges(log: DataFrame) -> DataFrame:
    """Return each partition's first offset, exclusive end offset and message count."""
    return log.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("low"),
        (F.max("offset") + 1).alias("high"),
        F.count("*").alias("messages"),
    )


def find_last_accepted_offsets(log: DataFrame) -> DataFrame:
    """Return each partition's last successfully decoded offset and the number of rejected messages after it.

    Only the first pass decodes payloads; the second reads just topic, partition and offset.
    """
    last_accepted = (
        classify_messages(log)
        .groupBy(*PARTITION_KEY)
        .agg(
            F.max(F.when(F.col("reject_reason").isNull(), F.col("offset"))).alias(
                "last_offset"
            )
        )
    )
    offsets = join_lookup(
        log.select(*PARTITION_KEY, "offset"),
        stage(last_accepted),
        PARTITION_KEY,
        spread_by=F.col("offset"),
    )
    is_trailing = F.col("last_offset").isNull() | (
        F.col("offset") > F.col("last_offset")
    )
    return offsets.groupBy(*PARTITION_KEY, "last_offset").agg(
        F.count_if(is_trailing).alias("trailing_rejects")
    )


def compute_read_completeness(log: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Report whether the log reaches the captured end offset for each run and partition."""
    max_offsets = log.groupBy(*PARTITION_KEY).agg(F.max("offset").alias("last_seen"))
    is_complete = F.coalesce(
        F.col("last_seen") >= F.col("high_offset") - 1, F.lit(False)
    )
    return watermarks.join(max_offsets, PARTITION_KEY, "left").select(
        "run_at",
        *PARTITION_KEY,
        F.col("high_offset").alias("end_offset"),
        "last_seen",
        is_complete.alias("complete"),
    )


def find_offset_gaps(log: DataFrame) -> DataFrame:
    """Return each range of missing offsets between adjacent messages in a partition."""
    mask = F.col("mask")
    word_start = F.shiftleft("word", _WORD_BITS)
    present_offsets = F.filter(
        F.sequence(word_start, word_start + (_WORD_SIZE - 1)),
        lambda _, bit: F.getbit(mask, bit) == 1,
    )
    last_offset = F.when(mask == -1, word_start + (_WORD_SIZE - 1)).otherwise(
        F.array_max(present_offsets)
    )
    words = _with_prefix_aggregate(_words(log), "before", F.max, last_offset)
    # A word with all bits set has no internal gaps, so only its first offset needs checking.
    offsets = words.withColumn(
        "offsets", F.when(mask == -1, F.array(word_start)).otherwise(present_offsets)
    )
    exploded = offsets.select(
        *PARTITION_KEY,
        "before",
        "offsets",
        F.posexplode("offsets").alias("index", "offset"),
    )
    previous_offset = F.coalesce(F.get("offsets", F.col("index") - 1), "before")
    return exploded.select(
        *PARTITION_KEY,
        (previous_offset + 1).alias("first_missing"),
        (F.col("offset") - 1).alias("last_missing"),
        (F.col("offset") - previous_offset - 1).alias("missing"),
    ).filter(F.col("missing") > 0)


def compute_run_backlog(log: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Count retained messages, messages new since the previous run, and offsets that expired unread, per run and partition.

    Each range count is the difference of two prefix counts, so the log is read once regardless of the
    number of runs or how much their ranges overlap.
    """
    low = F.col("low_offset")
    high = F.col("high_offset")
    previous_high = F.col("previous_high")
    runs = watermarks.filter(low.isNotNull() & high.isNotNull()).withColumn(
        "previous_high",
        F.lag(high).over(Window.partitionBy(*PARTITION_KEY).orderBy("run_at")),
    )
    boundary_offsets = F.create_map(
        F.lit("low"),
        low,
        F.lit("new"),
        F.greatest(low, previous_high),
        F.lit("high"),
        high,
    )
    boundaries = runs.select(
        "run_at",
        *PARTITION_KEY,
        "previous_high",
        F.greatest(low - previous_high, F.lit(0)).alias("expired_unread"),
        F.explode(boundary_offsets).alias("edge", "offset"),
    ).withColumn("word", F.shiftright("offset", _WORD_BITS))

    # A boundary row sorts just before its bitmap word, so that word's lower bits are counted separately.
    words, mask = stage(_words(log)), F.col("mask")
    lower_bit_count = F.bit_count(mask.bitwiseAND(F.bitwise_not(_shift_to_offset(-1))))
    boundary_counts = (
        boundaries.join(words, [*PARTITION_KEY, "word"], "left")
        .withColumn("inside", lower_bit_count)
        .drop("mask")
    )
    combined = words.unionByName(boundary_counts, allowMissingColumns=True)
    prefix_counts = _with_prefix_aggregate(
        combined, "before", F.sum, F.bit_count(mask).cast("long")
    )
    count_below = F.coalesce("before", F.lit(0)) + F.coalesce("inside", F.lit(0))

    def count_messages_from(start_edge: str) -> Column:
        signed_count = F.when(F.col("edge") == "high", count_below).when(
            F.col("edge") == start_edge, -count_below
        )
        return F.greatest(F.sum(signed_count), F.lit(0))

    return (
        prefix_counts.filter(F.col("edge").isNotNull())
        .groupBy("run_at", *PARTITION_KEY, "previous_high", "expired_unread")
        .agg(
            count_messages_from("low").alias("retained_messages"),
            count_messages_from("new").alias("new_messages"),
        )
        .select(
            "run_at",
            *PARTITION_KEY,
            "previous_high",
            "retained_messages",
            "new_messages",
            "expired_unread",
        )
    )


def _words(log: DataFrame) -> DataFrame:
    """Build a bitmap of the offsets present, with one 64-bit ``mask`` per partition and ``word`` index."""
    word = F.shiftright("offset", _WORD_BITS).alias("word")
    return log.groupBy(*PARTITION_KEY, word).agg(
        F.bit_or(_shift_to_offset(1)).alias("mask")
    )


def _shift_to_offset(bits: int) -> Column:
    """Shift ``bits`` left by the bit position of ``offset`` within its word."""
    bit_position = F.pmod("offset", F.lit(_WORD_SIZE)).cast("int")
    return F.call_function("shiftleft", F.lit(bits).cast("long"), bit_position)


def _with_prefix_aggregate(
    words: DataFrame, name: str, aggregate: Callable[[str], Column], value: Column
) -> DataFrame:
    """Add column ``name`` with the ``aggregate`` of ``value`` over the partition's preceding bitmap words."""
    order = ["word", F.col("mask").isNotNull()]
    block = F.shiftright("word", _BLOCK_BITS)
    return with_running_aggregate(
        words,
        name,
        aggregate,
        value,
        keys=PARTITION_KEY,
        order=order,
        block=block,
        exclusive=True,
    )
