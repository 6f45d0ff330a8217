"""Archive maintenance queries: lookups, validation, repair, compaction and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from candlehouse.plans import upkeep
from candlehouse.queries.targets import (
    create_archive,
    create_catalogued_archive,
    write_and_read_back,
    create_seeded_archive,
)
from candlehouse.sources.tables import Tables
from candlehouse.storage import RunFolder

_MAX_CONCURRENT_DELETES = 8


def stock_day_candles(
    spark: SparkSession,
    data_dir: str,
    stock_code: str = "000417",
    day: date = date(2024, 12, 17),
) -> DataFrame:
    """Read one stock's candles for one day, scanning only that archive partition."""
    return create_seeded_archive(
        RunFolder(spark, "stock_day"), Tables(spark, data_dir)
    ).read_stock_day(stock_code, day)


def stock_history(
    spark: SparkSession, data_dir: str, stock_code: str = "000417"
) -> DataFrame:
    """Read one stock's full candle history. Catalog partition pruning avoids listing other stocks' directories."""
    archive = create_catalogued_archive(RunFolder(spark, "stock_history"))
    archive.replace(Tables(spark, data_dir).archive, allow_empty=True)
    return archive.read().filter(F.col("stock_code") == stock_code)


def upsert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert backfilled and corrected records and return the updated archive."""
    tables = Tables(spark, data_dir)
    run = RunFolder(spark, "backfill")
    archive = create_seeded_archive(run, tables)
    upkeep.merge_backfill(tables.records, archive, run.path("quarantine"))
    return archive.read()


def deduplicate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates caused by retries, in place, and return the updated archive."""
    archive = create_seeded_archive(
        RunFolder(spark, "deduplicated"), Tables(spark, data_dir)
    )
    upkeep.deduplicate(archive)
    return archive.read()


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive's small files into a copy with a few large files per month."""
    run = RunFolder(spark, "compacted")
    return upkeep.compact(
        create_seeded_archive(run, Tables(spark, data_dir)), run.path("monthly")
    ).read()


def expire_old_partitions(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 9)
) -> DataFrame:
    """Delete day partitions before ``cutoff`` without rewriting any files, and return the remaining rows.

    Only partitions written by this run are deleted.
    """
    run = RunFolder(spark, "retention")
    archive = create_seeded_archive(run, Tables(spark, data_dir))
    upkeep.expire_partitions(
        archive, cutoff, delete=run.remove, at_once=_MAX_CONCURRENT_DELETES
    )
    return archive.read()


def validate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into a clean copy and a quarantine table. Return the quarantined rows with failure reasons."""
    run = RunFolder(spark, "validated")
    return upkeep.validate_and_quarantine(
        Tables(spark, data_dir).archive, create_archive(run), run.path("quarantine")
    )


def refile_by_trading_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy partitioned by Seoul trading date, which moves opening-auction candles and recovers undated ones."""
    archive = create_archive(RunFolder(spark, "refiled"))
    upkeep.rewrite_by_trading_date(Tables(spark, data_dir).archive, archive)
    return archive.read()


def repair_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an archive with corrupted stock codes repaired. Return the unknown codes and their replacements."""
    tables = Tables(spark, data_dir)
    return upkeep.repair_codes(
        tables.archive, tables.listings, create_archive(RunFolder(spark, "repaired"))
    )
