"""Batch maintenance jobs that keep an existing archive correct and efficient to read."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.errors import RowCountError
from candlehouse.functions.candles import first_validation_error
from candlehouse.operators.inventory import counted_rows
from candlehouse.operators.joins import semi_join
from candlehouse.operators.layout import archive_rows, with_trading_date_partitions
from candlehouse.operators.repair import find_unknown_codes, apply_code_replacements
from candlehouse.operators.versions import has_candle_key, latest
from candlehouse.schemas import (
    CANDLE_KEY,
    ARCHIVE_PARTITION_COLUMNS,
    POSITION_COLUMNS,
    PRICE_COLUMNS,
)
from candlehouse.sources.archive import Archive
from candlehouse.sources.folders import ROWS_PER_FILE, PartitionedTable
from candlehouse.storage import RunFolder, stage, write_table

logger = logging.getLogger(__name__)

MONTH_KEY = ("year", "month")


def merge_backfill(
    records_df: DataFrame, archive: Archive, quarantine_path: str
) -> None:
    """Upsert the latest record for each candle, replacing all archived versions of that candle.

    Records without a candle key are quarantined. A corrected window start can move a candle to another
    date, so all partitions of the affected stocks are searched for earlier versions.
    """
    write_table(records_df.filter(~has_candle_key()), quarantine_path)
    keyed_df = records_df.filter(has_candle_key())
    latest_df = latest(
        keyed_df,
        CANDLE_KEY,
        ["timestamp", *POSITION_COLUMNS],
        ["window_start", *PRICE_COLUMNS],
    )
    archive.upsert(
        archive_rows(latest_df), CANDLE_KEY, look_in=keyed_df.select("stock_code")
    )


def deduplicate(archive: Archive) -> None:
    """Remove exact duplicate rows in place, rewriting only the partitions that contain duplicates."""
    archive.recover()
    with RunFolder(archive.spark, "deduplicate") as run_folder:
        row_counts_df = run_folder.stage(counted_rows(archive.read(), *archive.added))
        affected_partitions_df = run_folder.stage(
            row_counts_df.filter(F.col("copies") > 1)
            .select(*ARCHIVE_PARTITION_COLUMNS)
            .distinct()
        )
        archive.rewrite(
            affected_partitions_df,
            semi_join(row_counts_df, affected_partitions_df, ARCHIVE_PARTITION_COLUMNS),
        )


def compact(
    archive: Archive, target_path: str, rows_per_file: int = ROWS_PER_FILE
) -> PartitionedTable:
    """Write a compacted copy of the archive, partitioned by month, and verify each month's row count."""
    monthly_table = PartitionedTable(
        archive.spark, target_path, archive.schema, MONTH_KEY, rows_per_file
    )
    monthly_table.replace(archive.read(), allow_empty=True)
    expected_counts = _count_rows_per_month(archive.read_keys())
    written_counts = _count_rows_per_month(monthly_table.read_keys())
    if written_counts != expected_counts:
        raise RowCountError(
            f"rows per month are {expected_counts} in {archive.path} but {written_counts} in {target_path}"
        )
    return monthly_table


def expire_partitions(
    archive: Archive, cutoff: date, delete: Callable[[str], object], at_once: int = 1
) -> list[str]:
    """Call ``delete`` on each day partition before ``cutoff`` and return the paths. Retained files are not rewritten.

    The library only deletes files it created, so the archive's owner supplies the deletion logic, such as a
    file system call or tagging the directory for the store's lifecycle rules. Each day has a subdirectory per
    stock, so if ``delete`` is thread-safe, set ``at_once`` to the number of days to delete concurrently.
    """
    archive.recover()
    expired_paths = archive.expired_folders(cutoff)
    if expired_paths:
        with archive.changing(), ThreadPoolExecutor(at_once) as pool:
            list(
                pool.map(delete, expired_paths)
                if at_once > 1
                else map(delete, expired_paths)
            )
    logger.info(
        "%d days before %s expired from %s", len(expired_paths), cutoff, archive.path
    )
    return expired_paths


def validate_and_quarantine(
    df: DataFrame, target: Archive, quarantine_path: str
) -> DataFrame:
    """Write valid rows to ``target`` and quarantine the rest. Returns the quarantined rows with a ``problem`` column."""
    validated_df = df.select(
        *(name for name in target.schema.names if name in df.columns),
        first_validation_error().alias("problem"),
    )
    expected_count = df.count()
    quarantine_df = write_table(
        validated_df.filter(F.col("problem").isNotNull()), quarantine_path
    )
    target.replace(validated_df.filter(F.col("problem").isNull()), allow_empty=True)
    _check_count(
        expected_count, target.read_keys().count() + quarantine_df.count(), target.path
    )
    return quarantine_df


def rewrite_by_trading_date(df: DataFrame, target: Archive) -> int:
    """Write archive rows partitioned by their Seoul trading date."""
    return target.replace(with_trading_date_partitions(df), allow_empty=True)


def repair_codes(df: DataFrame, listings_df: DataFrame, target: Archive) -> DataFrame:
    """Write archive rows with malformed stock codes corrected. Returns each unknown code and its resolution."""
    unknown_codes_df = stage(find_unknown_codes(df, listings_df))
    expected_count = df.count()
    target.replace(apply_code_replacements(df, unknown_codes_df), allow_empty=True)
    _check_count(expected_count, target.read_keys().count(), target.path)
    return unknown_codes_df


def _count_rows_per_month(df: DataFrame) -> dict[tuple, int]:
    return {
        (year, month): count
        for year, month, count in df.groupBy(*MONTH_KEY).count().collect()
    }


def _check_count(expected_count: int, written_count: int, path: str) -> None:
    if written_count != expected_count:
        raise RowCountError(
            f"read {expected_count} rows but wrote {written_count}; see {path}"
        )
    logger.info("all %d rows are accounted for in %s", written_count, path)
