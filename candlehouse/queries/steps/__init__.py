"""Individual steps of the archive job, for debugging where a message failed.

Rows keep their topic, partition and offset, which serve as the join key between any two steps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.functions.times import date_parts, parse_timestamp, utc_date
from candlehouse.operators import decode
from candlehouse.operators.layout import archive_rows
from candlehouse.plans import ingest
from candlehouse.queries.targets import create_archive, create_seeded_archive
from candlehouse.schemas import FIELDS, POSITION_COLUMNS, PRICE_COLUMNS
from candlehouse.sources.tables import FEED_TOPIC, Tables
from candlehouse.storage import RunFolder


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all raw feed messages from each partition's earliest offset."""
    return _read_feed(spark, data_dir).select(
        *POSITION_COLUMNS,
        F.unix_millis("timestamp").alias("timestamp_ms"),
        "key",
        "value"
    )


def empty_source(
    spark: SparkSession, data_dir: str, topic: str = "heartbeats"
) -> DataFrame:
    """Decode a topic with no candles, returning an empty DataFrame with the full 12-column schema."""
    return decode.records(ingest.replay_topic(Tables(spark, data_dir).log, topic))


def message_time_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's timestamp in epoch milliseconds, regardless of timestamp type."""
    return _read_feed(spark, data_dir).select(
        *POSITION_COLUMNS, F.unix_millis("timestamp").alias("timestamp")
    )


def decode_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payload as UTF-8. The text is null if the payload is missing or is not valid UTF-8."""
    return _read_feed(spark, data_dir).select(
        *POSITION_COLUMNS, decode.message_text().alias("text")
    )


def skip_undecodable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only messages that decode as UTF-8."""
    return (
        _read_feed(spark, data_dir)
        .filter(decode.message_text().isNotNull())
        .select(*POSITION_COLUMNS, "value")
    )


def skip_malformed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only messages whose payload is exactly one JSON object."""
    return _filter_passing_checks(_read_feed(spark, data_dir), decode.MALFORMED_JSON)


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only messages with all eight required fields. An explicit null counts as present."""
    return _filter_passing_checks(_read_feed(spark, data_dir), decode.MISSING_FIELD)


def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed message into its eight typed fields."""
    return _fields(spark, data_dir, FIELDS)


def project_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each record's Kafka metadata: topic, partition, offset and timestamp."""
    return _fields(spark, data_dir, ["timestamp"])


def flatten_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested window into start and end columns, preserving the original strings."""
    return _fields(spark, data_dir, ["window_start", "window_end"])


def rename_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the payload's Korean-named symbol field as ``stock_code``, preserving leading zeros."""
    return _fields(spark, data_dir, ["stock_code"])


def project_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the OHLC prices and the candle interval label, ignoring any extra keys."""
    return _fields(spark, data_dir, [*PRICE_COLUMNS, "candle"])


def parse_window_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's window start as a timestamp. Unparseable values become null."""
    return _fields(
        spark,
        data_dir,
        ["window_start", parse_timestamp("window_start").alias("window_start_ts")],
    )


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's ``year`` partition value."""
    return _extract_start_date_part(spark, data_dir, "year")


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's ``month`` partition value."""
    return _extract_start_date_part(spark, data_dir, "month")


def extract_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's ``day`` partition value (day of month)."""
    return _extract_start_date_part(spark, data_dir, "day")


def project_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten archive columns without writing them."""
    return archive_rows(decode.accepted(_read_feed(spark, data_dir)))


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive table partitioned by date and stock, and read it back."""
    return create_seeded_archive(
        RunFolder(spark, "partitioned"), Tables(spark, data_dir)
    ).read()


def overwrite_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the decoded records, then fully overwrite the archive with the feed and read it back."""
    tables = Tables(spark, data_dir)
    archive = create_archive(RunFolder(spark, "overwrite"))
    ingest.write_records(tables.records, archive)
    ingest.archive_topic(tables.log, FEED_TOPIC, archive)
    return archive.read()


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.replay_topic(Tables(spark, data_dir).log, FEED_TOPIC)


def _filter_passing_checks(log: DataFrame, reject_reason: str) -> DataFrame:
    """Keep only messages that pass every check up to and including the one for ``reject_reason``."""
    reason_col = F.col("reject_reason")
    later_reasons = decode.REJECT_REASONS[
        decode.REJECT_REASONS.index(reject_reason) + 1 :
    ]
    return (
        decode.classify_messages(log)
        .filter(reason_col.isNull() | reason_col.isin(*later_reasons))
        .select(*POSITION_COLUMNS, "value")
    )


def _fields(
    spark: SparkSession, data_dir: str, columns: Sequence[Column | str]
) -> DataFrame:
    return decode.records(_read_feed(spark, data_dir)).select(
        *POSITION_COLUMNS, *columns
    )


def _extract_start_date_part(
    spark: SparkSession, data_dir: str, part: str
) -> DataFrame:
    return _fields(
        spark,
        data_dir,
        [date_parts(utc_date(parse_timestamp("window_start")))[part].alias(part)],
    )
