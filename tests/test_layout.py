import pytest
from pyspark.sql import functions as F

from candlehouse.errors import MissingColumnsError
from candlehouse.functions.candles import normalize_stock_code
from candlehouse.operators.layout import archive_rows, with_trading_date_partitions
from candlehouse.schemas import ARCHIVE_SCHEMA, RECORDS_SCHEMA, STRING, build_schema
from candlehouse.session import session_setting
from tests.builders import archive_row, session_time, make_dataframe
from tests.comparing import assert_rows_equal

UNDATED = (None, None, None)
START_DATES = {
    "2024-03-04T23:30:00.000Z": (2024, 3, 4),
    "2023-12-31T23:55:00.000Z": (2023, 12, 31),
    "2024-02-29T00:00:00.000Z": (2024, 2, 29),
    "2024-03-10T02:30:00.000Z": (2024, 3, 10),
    "1969-12-31T23:59:59.999Z": (1969, 12, 31),
    "9999-12-31T23:59:59.999Z": (9999, 12, 31),
    "2024-03-04t23:30:00.5z": (2024, 3, 4),
    "2024-03-04T23:30:00Z": UNDATED,
    "2024-03-04T23:30:00.123456Z": UNDATED,
    "2024-03-05T08:30:00.000+09:00": UNDATED,
    "2024-02-30T00:00:00.000Z": UNDATED,
    "2024-03-04T24:00:00.000Z": UNDATED,
    "2024-03-04T23:59:60.000Z": UNDATED,
    "2024-03-04T23:30:00.000Z\n": UNDATED,
    " 2024-03-04T23:30:00.000Z": UNDATED,
    "pending": UNDATED,
    "": UNDATED,
    None: UNDATED,
}


@pytest.mark.parametrize("zone", ["UTC", "Asia/Seoul", "America/New_York"])
def test_partition_date_matches_window_start_in_any_session_time_zone(spark, zone):
    records = [
        ("t", 0, 0, 0, start, start, "000100", 1.0, 1.0, 1.0, 1.0, "5m")
        for start in START_DATES
    ]
    with session_setting(spark, "spark.sql.session.timeZone", zone):
        dates_df = archive_rows(make_dataframe(spark, records, RECORDS_SCHEMA)).select(
            "window_end", "year", "month", "day"
        )
        assert_rows_equal(
            dates_df, [(start, *date) for start, date in START_DATES.items()]
        )


def test_missing_required_column_raises(spark):
    with pytest.raises(MissingColumnsError, match="window_start"):
        archive_rows(make_dataframe(spark, [], RECORDS_SCHEMA).drop("window_start"))


def test_opening_auction_candle_moves_to_trading_date_partition(spark):
    auction_row = archive_row(end=session_time(0))
    unparseable_row = ("pending", *archive_row()[1:])
    result_df = with_trading_date_partitions(
        make_dataframe(spark, [auction_row, unparseable_row], ARCHIVE_SCHEMA)
    )
    assert auction_row[6:9] == (2024, 12, 15)
    assert_rows_equal(
        result_df, [(*auction_row[:8], 16, auction_row[9]), unparseable_row]
    )


def test_malformed_stock_codes_are_normalized_in_a_single_pass(spark):
    expected_codes = {" A417 ": "000417", "000417 ": "000417", "AA417": "A417", "A": ""}
    expected_codes |= {code: code for code in ("a417", "417\n", "1234567")}
    codes_df = make_dataframe(
        spark, [(code,) for code in expected_codes], build_schema(code=STRING)
    )
    assert_rows_equal(
        codes_df.select("code", normalize_stock_code(F.col("code"))),
        expected_codes.items(),
    )
