"""Readers for the feed's tables, each stored in a data directory as a file or subdirectory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlehouse import schemas
from candlehouse.sources.log import FileLog

FEED_TOPIC = "candles"
RETRY_TOPIC = "candles_retry"


class Tables:
    """Reads the tables in a data directory with explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @property
    def log(self) -> FileLog:
        """The message log, as a source that jobs can replay or stream."""
        return FileLog(self.spark, f"{self.folder}/candle_log.parquet")

    @property
    def messages(self) -> DataFrame:
        """The raw messages of all topics."""
        return self.log.messages

    @property
    def feed(self) -> DataFrame:
        """The raw messages of the candle topic."""
        return self.log.topic(FEED_TOPIC)

    @property
    def marks(self) -> DataFrame:
        return self._read("partition_marks", schemas.OFFSET_MARKS_SCHEMA)

    @property
    def records(self) -> DataFrame:
        return self._read("candle_records", schemas.RECORDS_SCHEMA)

    @property
    def archive(self) -> DataFrame:
        return self._read("candle_archive", schemas.ARCHIVE_SCHEMA)

    @property
    def listings(self) -> DataFrame:
        return self._read("stock_listings", schemas.LISTINGS_SCHEMA)

    @property
    def splits(self) -> DataFrame:
        return self._read("stock_splits", schemas.SPLITS_SCHEMA)

    @property
    def calendar(self) -> DataFrame:
        return self._read("trading_days", schemas.CALENDAR_SCHEMA)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
