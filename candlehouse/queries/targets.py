"""Helpers that create per-run output locations for queries."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from candlehouse.sources.archive import Archive
from candlehouse.sources.catalog import CataloguedArchive, PublishedArchive
from candlehouse.sources.tables import Tables
from candlehouse.storage import RunFolder, write_table


def create_archive(run: RunFolder) -> Archive:
    """Create an empty archive."""
    return Archive(run.spark, run.path("archive"))


def create_catalogued_archive(run: RunFolder) -> CataloguedArchive:
    """Create an empty archive that is registered in the session catalog under a unique name on first use."""
    return CataloguedArchive(
        run.spark, run.path("archive"), f"candles_{uuid.uuid4().hex}"
    )


def create_published_archive(run: RunFolder) -> PublishedArchive:
    """Create an archive with a unique name in the session catalog and no published version yet."""
    return PublishedArchive(
        run.spark, run.path("archive"), f"candles_{uuid.uuid4().hex}"
    )


def create_seeded_archive(run: RunFolder, tables: Tables) -> Archive:
    """Create a partitioned copy of the input archive table that a job can modify."""
    archive = create_archive(run)
    archive.replace(tables.archive, allow_empty=True)
    return archive


def write_and_read_back(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a derived table and read it back."""
    return write_table(df, RunFolder(spark, name).path("table"))
