"""Offset watermarks: each partition's low and high offsets, as reported by the broker at each scheduled run."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.schemas import OFFSET_MARKS_SCHEMA
from candlehouse.session import create_local_dataframe
from candlehouse.sources.log import LogSource, OffsetRange

_EPOCH = datetime.fromtimestamp(0, UTC)


class OffsetWatermarks(NamedTuple):
    """A partition's low and high watermarks for one run. Each is None if its lookup failed."""

    partition: int
    low: int | None
    high: int | None


def capture_watermarks(
    spark: SparkSession, source: LogSource, topics: Iterable[str], run_at: datetime
) -> DataFrame:
    """Snapshot the topics' current watermarks. Append the result to a table to make the run reproducible."""
    return create_local_dataframe(
        spark,
        [
            (run_at, topic, *offset_range)
            for topic in topics
            for offset_range in source.offsets(topic)
        ],
        OFFSET_MARKS_SCHEMA,
    )


def get_run_times(watermarks_df: DataFrame, topic: str) -> list[datetime]:
    """Return the topic's distinct run timestamps in ascending order."""
    runs_df = (
        watermarks_df.filter(F.col("topic") == topic)
        .select(F.unix_micros("run_at"))
        .distinct()
    )
    return sorted(
        _EPOCH + timedelta(microseconds=micros) for (micros,) in runs_df.collect()
    )


def get_watermarks_at(
    watermarks_df: DataFrame, topic: str, run_at: datetime | None
) -> list[OffsetWatermarks]:
    """Return each partition's watermarks for a run, or an empty list if the run does not exist."""
    run_df = watermarks_df.filter(
        (F.col("topic") == topic) & (F.col("run_at") == F.lit(run_at))
    )
    return sorted(
        OffsetWatermarks(*row)
        for row in run_df.select("partition", "low_offset", "high_offset").collect()
    )


def get_retained_ranges(watermarks: Iterable[OffsetWatermarks]) -> list[OffsetRange]:
    """Return the offset ranges retained by the broker at a run, skipping partitions with a missing watermark."""
    return [
        OffsetRange(*watermark) for watermark in watermarks if None not in watermark
    ]
