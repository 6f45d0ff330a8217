"""Compare Spark results with DuckDB results or plain Python rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "candle_log",
    "partition_marks",
    "candle_records",
    "candle_archive",
    "stock_listings",
    "stock_splits",
    "trading_days",
)


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.sql(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples. Timestamps are timezone-aware, regardless of the system time zone."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates. Floats use a tolerance, and NaN equals NaN."""
    actual_rows = to_sorted_rows(actual_df)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {actual_rows[len(expected_rows) :][:3]} {expected_rows[len(actual_rows) :][:3]}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: Path | str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual_df.columns == expected.column_names
    assert_rows_equal(actual_df, to_sorted_rows(expected))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by the non-float columns first, so that rounding cannot change which rows are compared."""

    def sort_key(row: tuple) -> tuple:
        exact_values, float_values = [], []
        for index, value in enumerate(row):
            if isinstance(value, float):
                float_values.append(
                    (index, 1, 0.0) if math.isnan(value) else (index, 0, value)
                )
            elif value is not None:
                exact_values.append((index, value))
        return exact_values, float_values

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
