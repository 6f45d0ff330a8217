"""Audit reports on the message log: completeness, message validity and producer behaviour."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from candlehouse.operators import decode, feed, offsets, versions
from candlehouse.operators.layout import archive_rows
from candlehouse.queries.targets import write_and_read_back
from candlehouse.sources.tables import Tables
from candlehouse.storage import scratch


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's start offset, end offset (exclusive) and message count."""
    return offsets.offset_ranges(Tables(spark, data_dir).messages)


def last_accepted_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's last accepted offset and the number of rejected messages after it."""
    return offsets.find_last_accepted_offsets(Tables(spark, data_dir).messages)


def accepted_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected messages per topic and Seoul date."""
    return feed.count_accepted_and_rejected(Tables(spark, data_dir).messages)


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rejected message with its log position and reject reason."""
    return feed.build_reject_report(Tables(spark, data_dir).messages)


def read_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the log reaches the end offset that each run captured for each partition."""
    tables = Tables(spark, data_dir)
    return offsets.compute_read_completeness(tables.messages, tables.marks)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the log, which may indicate data loss."""
    return offsets.find_offset_gaps(Tables(spark, data_dir).messages)


def run_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's new backlog, what a full replay would reprocess, and what expired before any run read it."""
    tables = Tables(spark, data_dir)
    return offsets.compute_run_backlog(tables.messages, tables.marks)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and value types, and when each first appeared. The fixed schema hides this drift."""
    return feed.profile_schema_drift(Tables(spark, data_dir).messages)


def publish_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the delay from window end to publication, per trading day and candle interval."""
    return feed.compute_delay_percentiles(Tables(spark, data_dir).feed)


def late_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving candles, published after their day's nightly run, which leave that archived day stale."""
    return feed.find_late_candles(Tables(spark, data_dir).feed)


def republished_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candles that a full replay would archive more than once. A single distinct version indicates retries."""
    return versions.find_republished_candles(
        decode.accepted(Tables(spark, data_dir).feed)
    )


def candle_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history table of every candle version and its validity period (SCD Type 2)."""
    with scratch(spark):
        return write_and_read_back(
            spark,
            "history",
            versions.build_version_history(
                decode.accepted(Tables(spark, data_dir).feed)
            ),
        )


def candles_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 1, 6, 1, 5, tzinfo=UTC),
) -> DataFrame:
    """Return each candle's point-in-time version as of ``moment``, to avoid look-ahead bias in backtests."""
    return versions.get_versions_as_of(candle_version_history(spark, data_dir), moment)


def wrong_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect producer clock skew: timestamps that are hours too early can make a stale version appear the latest."""
    return feed.detect_clock_skew(Tables(spark, data_dir).messages)


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's share of its topic's messages and its most frequent stock."""
    return feed.compute_partition_skew(Tables(spark, data_dir).messages)


def minute_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five-minute candles that do not match the rollup of their one-minute candles."""
    return feed.find_minute_rollup_mismatches(Tables(spark, data_dir).feed)
