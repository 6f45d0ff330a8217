"""Explicit schemas. Schema inference is never used, so column types do not depend on a run's input."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from candlehouse.errors import MissingColumnsError

BINARY = BinaryType()
STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` if ``df`` is missing any of the given columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"input lacks the columns {missing}; it has {df.columns}"
        )


PRICE_COLUMNS = ("open", "high", "low", "close")
PRICE_TYPES = dict.fromkeys(PRICE_COLUMNS, DOUBLE)

# The eight payload fields of a candle message.
FIELD_TYPES = {
    "window_start": STRING,
    "window_end": STRING,
    "stock_code": STRING,
    **PRICE_TYPES,
    "candle": STRING,
}
FIELDS = tuple(FIELD_TYPES)

# Sort key that defines the publication order of messages within a topic.
PUBLICATION_TYPES = {"timestamp": TIMESTAMP, "partition": INT, "offset": LONG}
PUBLICATION_ORDER = tuple(PUBLICATION_TYPES)

# Key columns that identify a message, a candle and an archive partition, respectively.
POSITION_COLUMNS = ("topic", "partition", "offset")
CANDLE_KEY = ("stock_code", "candle", "window_end")
ARCHIVE_PARTITION_COLUMNS = ("year", "month", "day", "stock_code")

LOG_SCHEMA = build_schema(
    key=BINARY,
    value=BINARY,
    topic=STRING,
    partition=INT,
    offset=LONG,
    timestamp=TIMESTAMP,
    timestamptype=INT,
)
OFFSET_MARKS_SCHEMA = build_schema(
    run_at=TIMESTAMP, topic=STRING, partition=INT, low_offset=LONG, high_offset=LONG
)
RECORDS_SCHEMA = build_schema(
    topic=STRING, partition=INT, offset=LONG, timestamp=LONG, **FIELD_TYPES
)
ARCHIVE_SCHEMA = build_schema(
    window_end=STRING,
    **PRICE_TYPES,
    candle=STRING,
    year=INT,
    month=INT,
    day=INT,
    stock_code=STRING,
)
LISTINGS_SCHEMA = build_schema(
    stock_code=STRING, sector=STRING, industry=STRING, listed_on=DATE, delisted_on=DATE
)
SPLITS_SCHEMA = build_schema(
    stock_code=STRING, effective_on=DATE, old_shares=INT, new_shares=INT
)
CALENDAR_SCHEMA = build_schema(trade_date=DATE, opens_at=TIMESTAMP, closes_at=TIMESTAMP)
