"""The candle archive: Parquet files partitioned as ``year=/month=/day=/stock_code=``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.schemas import ARCHIVE_SCHEMA, ARCHIVE_PARTITION_COLUMNS
from candlehouse.sources.folders import PartitionedTable
from candlehouse.sources.names import NULL_PARTITION_VALUE
from candlehouse.storage import RunFolder

_DateParts = tuple[int, int, int]


class Archive(PartitionedTable):
    """A ``PartitionedTable`` of candles, with operations on day partitions."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ARCHIVE_SCHEMA, ARCHIVE_PARTITION_COLUMNS)

    def read_stock_day(self, stock_code: str, day: date) -> DataFrame:
        """Read the partition for one stock and day. The cost is independent of archive size."""
        return self.read_folder((*_to_date_parts(day), stock_code))

    def read_period(self, start_date: date, end_date: date) -> DataFrame:
        """Read the day partitions in the inclusive date range, without listing files for other days."""
        return self._load(self._days_within(start_date, end_date))

    def replace_period(self, df: DataFrame, start_date: date, end_date: date) -> int:
        """Overwrite every day partition in the inclusive date range with the matching rows of ``df``.

        Stocks absent from ``df`` are also removed from those days. The archive is not modified until all new rows
        are staged, and is not overwritten if there are none. Return the number of rows written.
        """
        self.recover()
        with RunFolder(self.spark, "period") as run:
            staged_df = run.stage(
                self._conform(df).filter(
                    F.make_date("year", "month", "day").between(start_date, end_date)
                )
            )
            if row_count := staged_df.count():
                self.rewrite(
                    self._load(
                        self._days_within(start_date, end_date), keys_only=True
                    ).distinct(),
                    staged_df,
                )
        return row_count

    def expired_folders(self, cutoff: date) -> list[str]:
        """Return the paths of day partitions before ``cutoff``. Partitions with a null date part never expire."""
        return [
            path
            for day, path in sorted(self._dated_folders().items())
            if day < _to_date_parts(cutoff)
        ]

    def _days_within(self, start_date: date, end_date: date) -> list[str]:
        day_partitions = (
            (_date_or_none(day), path) for day, path in self._dated_folders().items()
        )
        return [
            path
            for day, path in day_partitions
            if day and start_date <= day <= end_date
        ]

    def _dated_folders(self) -> dict[_DateParts, str]:
        dated_paths = (
            path
            for path in self.branches()
            if NULL_PARTITION_VALUE not in path[len(self.path) :]
        )
        return {_parse_date_parts(path): path for path in dated_paths}


def parse_partition_date(partition_path: str) -> date | None:
    """Parse a path such as ``year=2025/month=1/day=3``. Return ``None`` if a part is null or the date is invalid."""
    return (
        None
        if NULL_PARTITION_VALUE in partition_path
        else _date_or_none(_parse_date_parts(partition_path))
    )


def _parse_date_parts(path: str) -> _DateParts:
    return tuple(int(segment.partition("=")[2]) for segment in path.split("/")[-3:])


def _to_date_parts(day: date) -> _DateParts:
    return day.year, day.month, day.day


def _date_or_none(parts: _DateParts) -> date | None:
    try:
        return date(*parts)
    except ValueError:
        return None
