"""Builders for small test inputs. All messages, stock codes and prices are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlehouse import schemas
from candlehouse.operators.bars import build_five_minute_bars
from candlehouse.sources.log import FileLog

FIRST_SESSION_OPEN = datetime(2024, 12, 16, tzinfo=UTC)
SLOTS_PER_DAY = 78
ABSENT = object()


def session_time(minutes: float = 0, days: int = 0) -> datetime:
    """Return a timestamp relative to the open of the first synthetic trading session."""
    return FIRST_SESSION_OPEN + timedelta(days=days, minutes=minutes)


def slot_end(index: int) -> datetime:
    """Return the end time of a five-minute slot. Slot indexes continue across daily sessions."""
    day, slot = divmod(index, SLOTS_PER_DAY)
    return session_time(5 * (slot + 1), day)


def format_timestamp(time: datetime) -> str:
    return time.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def payload(
    code: object = "000100",
    end: datetime = session_time(5),
    price: float = 100.0,
    label: object = "5m",
    **changes: object,
) -> bytes:
    """Build a candle payload in the feed's standard JSON format. Set a field to ``ABSENT`` to omit it."""
    start = end - timedelta(minutes=1 if label == "1m" else 5)
    fields = {
        "window": {"start": format_timestamp(start), "end": format_timestamp(end)},
        "종목코드": code,
        "open": price,
        "high": price + 2,
        "low": price - 1,
        "close": price + 1,
        "candle": label,
    }
    present_fields = {
        key: value for key, value in (fields | changes).items() if value is not ABSENT
    }
    return json.dumps(
        present_fields, ensure_ascii=False, separators=(",", ":")
    ).encode()


def make_message(
    value: bytes | None,
    offset: int,
    partition: int = 0,
    topic: str = "candles",
    time: datetime = session_time(6),
    time_type: int = 0,
) -> tuple:
    return None, value, topic, partition, offset, time, time_type


def messages(
    values: Iterable[bytes | None], first_offset: int = 0, **metadata: object
) -> list[tuple]:
    """Build messages with consecutive offsets in a single partition."""
    return [
        make_message(value, offset, **metadata)
        for offset, value in enumerate(values, first_offset)
    ]


def archive_row(
    code: str | None = "000100",
    end: datetime = session_time(5),
    price: float = 100.0,
    label: str | None = "5m",
) -> tuple:
    """Build the expected archive row for a ``payload`` with the same arguments."""
    start = end - timedelta(minutes=1 if label == "1m" else 5)
    return (
        format_timestamp(end),
        price,
        price + 2,
        price - 1,
        price + 1,
        label,
        start.year,
        start.month,
        start.day,
        code,
    )


def make_arrow_table(rows: Sequence[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def deliver(spark: SparkSession, folder: Path, rows: Sequence[Sequence]) -> FileLog:
    """Write messages to a new Parquet file in a log folder."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schemas.LOG_SCHEMA),
        folder / f"part-{len(list(folder.iterdir()))}.parquet",
    )
    return FileLog(spark, str(folder))


def write_data_folder(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write the input tables to a folder as Parquet. Omitted tables are written empty."""
    table_schemas = {
        "candle_log": schemas.LOG_SCHEMA,
        "partition_marks": schemas.OFFSET_MARKS_SCHEMA,
        "candle_records": schemas.RECORDS_SCHEMA,
        "candle_archive": schemas.ARCHIVE_SCHEMA,
        "stock_listings": schemas.LISTINGS_SCHEMA,
        "stock_splits": schemas.SPLITS_SCHEMA,
        "trading_days": schemas.CALENDAR_SCHEMA,
    }
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in table_schemas.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_rows_with_returns(
    returns_by_stock: Mapping[str, Sequence[float]],
) -> list[tuple]:
    """Build archive rows with the given log returns per stock and slot. A NaN return produces no bar."""
    rows = []
    for code, log_returns in returns_by_stock.items():
        for index, log_return in enumerate(log_returns):
            if not np.isnan(log_return):
                end = slot_end(index)
                close = 100 * float(np.exp(log_return))
                prices = (100.0, max(100.0, close), min(100.0, close), close)
                rows.append(
                    (
                        format_timestamp(end),
                        *prices,
                        "5m",
                        end.year,
                        end.month,
                        end.day,
                        code,
                    )
                )
    return rows


def make_bars(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build five-minute bars from archive rows, adding duplicate and invalid rows that must not affect the result."""
    code = rows[0][-1] if rows else "000100"
    invalid_rows = [
        archive_row(None),
        archive_row(""),
        archive_row(code, label="1m"),
        archive_row(code, label=None),
        archive_row(code, price=float("nan")),
        archive_row(code, price=-5.0),
        ("pending", *archive_row(code)[1:]),
        (None,) * len(schemas.ARCHIVE_SCHEMA),
    ]
    return build_five_minute_bars(
        make_dataframe(
            spark, [*rows, *rows[::7], *invalid_rows], schemas.ARCHIVE_SCHEMA
        )
    )


def list_data_files(folder: Path | str) -> set[str]:
    """Return the relative paths of the Parquet files under a folder, excluding hidden paths."""
    paths = (path.relative_to(folder) for path in Path(folder).rglob("*.parquet"))
    return {
        str(path) for path in paths if not any(part[0] in "_." for part in path.parts)
    }
