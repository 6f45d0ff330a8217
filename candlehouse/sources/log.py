"""The message log source interface and a Parquet-backed implementation."""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.functions.bounds import MAX_RANGES_IN_FILTER, build_offset_filter
from candlehouse.operators.joins import join_lookup
from candlehouse.schemas import INT, LOG_SCHEMA, LONG, build_schema
from candlehouse.session import repartition_small_input, create_local_dataframe
from candlehouse.storage import Files

# Sentinel start offset that resolves to the earliest offset retained at read time.
EARLIEST = -2

_UNLIMITED_FILE_AGE = timedelta(days=36_500)


class OffsetRange(NamedTuple):
    """A partition's offset range, from ``low`` (inclusive) to ``high`` (exclusive)."""

    partition: int
    low: int
    high: int


OFFSET_RANGE_SCHEMA = build_schema(partition=INT, low=LONG, high=LONG)


class LogSource(Protocol):
    """A source of messages matching ``LOG_SCHEMA``. Reads never commit offsets.

    A partition's last offset holds a message, unless the log is ``transactional``, where it may be a transaction marker.
    """

    transactional: bool

    def offsets(self, topic: str) -> list[OffsetRange]:
        """Return the current offset range of each partition, or an empty list for an unknown topic."""

    def read(self, topic: str, ranges: Sequence[OffsetRange]) -> DataFrame:
        """Read exactly the messages in the given offset ranges. Accepts at most one range per partition."""

    def stream(self, *topics: str) -> DataFrame:
        """Stream the given topics from the earliest offset, or all topics if none are given."""


class FileLog:
    """A log source backed by a single Parquet file or an append-only directory of Parquet files.

    ``remember`` sets ``maxFileAge``: a stream tracks processed file names in memory for that period, relative to the
    newest file. New files with an older modification time are skipped, so the default is effectively unlimited.
    """

    transactional = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_batch_bytes: int = 2**36,
        remember: timedelta = _UNLIMITED_FILE_AGE,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.max_batch_bytes = max_batch_bytes
        self.remember = remember

    @property
    def messages(self) -> DataFrame:
        """Messages from all topics in the files currently present."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.path)

    def topic(self, name: str) -> DataFrame:
        return self.messages.filter(F.col("topic") == name)

    def offsets(self, topic: str) -> list[OffsetRange]:
        ranges_df = (
            self.topic(topic)
            .groupBy("partition")
            .agg(F.min("offset"), F.max("offset") + 1)
        )
        return sorted(OffsetRange(*row) for row in ranges_df.collect())

    def read(self, topic: str, ranges: Sequence[OffsetRange]) -> DataFrame:
        filtered_df = self.topic(topic).filter(build_offset_filter(ranges))
        if len(ranges) <= MAX_RANGES_IN_FILTER:
            return filtered_df
        offset = F.col("offset")
        joined_df = join_lookup(
            filtered_df,
            create_local_dataframe(self.spark, ranges, OFFSET_RANGE_SCHEMA),
            ["partition"],
            spread_by=offset,
        )
        return joined_df.filter(
            (offset >= F.col("low")) & (offset < F.col("high"))
        ).select(*LOG_SCHEMA.names)

    def stream(self, *topics: str) -> DataFrame:
        options = {
            "maxBytesPerTrigger": self.max_batch_bytes,
            "maxFileAge": f"{self.remember.total_seconds():.0f}s",
        }
        reader = self.spark.readStream.schema(LOG_SCHEMA).options(**options)
        if Files(self.spark, self.path).is_file(self.path):
            # The file stream source requires a directory or glob, so wrap a single file name in a glob.
            parent_dir, separator, file_name = self.path.rpartition("/")
            log_df = repartition_small_input(
                reader.parquet(f"{parent_dir}{separator}{{{file_name}}}"),
                "offset",
                sized_like=self.messages,
            )
        else:
            log_df = reader.parquet(self.path)
        return log_df.filter(F.col("topic").isin(*topics)) if topics else log_df
