"""Tests for deriving partition dates from the window start string. The timestamps are synthetic and often invalid."""

from itertools import product

import pytest

from candlehouse.functions.times import date_parts, parse_timestamp, utc_date
from candlehouse.operators.layout import archive_rows
from candlehouse.schemas import FIELD_TYPES, build_schema
from candlehouse.session import session_setting
from tests.builders import make_dataframe
from tests.comparing import assert_rows_equal, to_sorted_rows

DATES = [
    "0000-01-01",
    "1582-10-10",
    "1900-02-29",
    "2024-02-29",
    "2024-04-31",
    "2024-00-10",
    "2024-13-01",
    "2024-01-00",
]
TIMES_OF_DAY = [
    "00:00:00",
    "19:09:09",
    "23:59:59",
    "24:00:00",
    "30:00:00",
    "12:60:00",
    "23:59:60",
    "1:00:00",
]
START_TIMESTAMPS = [
    *map(
        "".join,
        product(DATES, "Tt ", TIMES_OF_DAY, [".0Z", ".999z", "Z", ".1234Z", ".0Z\n"]),
    ),
    "",
    None,
]


@pytest.fixture
def records(spark):
    return make_dataframe(
        spark,
        [(start, *[None] * 7) for start in START_TIMESTAMPS],
        build_schema(**FIELD_TYPES),
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_partition_date_matches_utc_date_of_window_start(spark, records, ansi):
    with session_setting(spark, "spark.sql.ansi.enabled", ansi):
        expected = to_sorted_rows(
            records.select(
                "window_start",
                *date_parts(utc_date(parse_timestamp("window_start"))).values()
            )
        )
        assert_rows_equal(
            archive_rows(records, "window_start").select(
                "window_start", "year", "month", "day"
            ),
            expected,
        )


def test_partition_date_is_derived_without_parsing_timestamps(records):
    assert (
        "timestamp"
        not in archive_rows(records)._jdf.queryExecution().analyzed().toString()
    )
