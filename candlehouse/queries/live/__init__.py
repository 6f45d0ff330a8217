"""Streaming queries. Each consumes the log until it has caught up."""

from pyspark.sql import DataFrame, SparkSession

from candlehouse.queries.targets import create_archive
from candlehouse.sources.tables import FEED_TOPIC, RETRY_TOPIC, Tables
from candlehouse.storage import RunFolder
from candlehouse.streaming.archiving import ArchiveUpserter, CandleDeduplicator
from candlehouse.streaming.closing import CandleFinalizer
from candlehouse.streaming.monitoring import FeedSessions, IngestHealth
from candlehouse.streaming.prices import HourlyBars, LatestPrices, PriceAlerts


def stream_dedup_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and retry topics and deduplicate their candle messages."""
    job = CandleDeduplicator(
        spark,
        *_new_table_and_checkpoint_paths(spark, "distinct_candles"),
        FEED_TOPIC,
        RETRY_TOPIC
    )
    return job.catch_up(Tables(spark, data_dir).log)


def stream_upsert_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert candles into an archive as newer versions arrive."""
    run = RunFolder(spark, "live_archive")
    return ArchiveUpserter(
        create_archive(run), run.path("checkpoint"), FEED_TOPIC
    ).catch_up(Tables(spark, data_dir).log)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest candle for each stock and interval."""
    return LatestPrices(
        spark, *_new_table_and_checkpoint_paths(spark, "latest_prices"), FEED_TOPIC
    ).catch_up(Tables(spark, data_dir).log)


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the one-minute feed into hourly candles, applying corrections."""
    return HourlyBars(
        spark, *_new_table_and_checkpoint_paths(spark, "hourly_bars"), FEED_TOPIC
    ).catch_up(Tables(spark, data_dir).log)


def stream_final_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize each candle ten minutes after its window ends. Late messages go to a separate table."""
    return CandleFinalizer(
        spark, *_new_table_and_checkpoint_paths(spark, "final_candles"), FEED_TOPIC
    ).catch_up(Tables(spark, data_dir).log)


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message volume and reject rate per topic over 15-minute sliding windows."""
    return IngestHealth(
        spark, *_new_table_and_checkpoint_paths(spark, "ingest_health")
    ).catch_up(Tables(spark, data_dir).log)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each stock's messages. Trading halts and feed stalls appear as gaps between sessions."""
    return FeedSessions(
        spark, *_new_table_and_checkpoint_paths(spark, "feed_sessions"), FEED_TOPIC
    ).catch_up(Tables(spark, data_dir).log)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a stock's feed price is 10% above or below its last archived close."""
    tables = Tables(spark, data_dir)
    return PriceAlerts(
        tables.archive,
        *_new_table_and_checkpoint_paths(spark, "price_alerts"),
        FEED_TOPIC
    ).catch_up(tables.log)


def _new_table_and_checkpoint_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    """Return new output table and checkpoint paths for a streaming job."""
    run = RunFolder(spark, label)
    return run.path("table"), run.path("checkpoint")
