"""Timestamp parsing and date arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlehouse.schemas import DATE, TIMESTAMP

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
SEOUL_OFFSET_MS = 9 * HOUR_MS

# The feed's timestamp format, yyyy-MM-ddTHH:mm:ss.fZ: UTC, with one to three fractional digits.
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d\.\d{1,3}[Zz]\z"
_STRICT_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[Tt](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,3}[Zz]\z"
)


def parse_timestamp(text: Column | str) -> Column:
    """Parse a window bound in the feed's timestamp format. Return null for other formats or invalid dates."""
    normalized = F.replace(
        F.replace(text, F.lit("t"), F.lit("T")), F.lit("z"), F.lit("Z")
    )
    return F.when(
        F.rlike(text, F.lit(_TIMESTAMP_PATTERN)), normalized.try_cast(TIMESTAMP)
    )


def parse_utc_date(text: Column) -> Column:
    """Return the equivalent of ``utc_date(parse_timestamp(text))`` without the cost of parsing the full timestamp."""
    return F.when(
        text.rlike(_STRICT_TIMESTAMP_PATTERN), F.substring(text, 1, 10).try_cast(DATE)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date. For a window bound, this is the date in the original string."""
    return _date_from_millis(F.unix_millis(timestamp))


def seoul_date(timestamp: Column | str) -> Column:
    """Return the date in Seoul. For a candle's end time, this is its trading date."""
    return _date_from_millis(F.unix_millis(timestamp) + SEOUL_OFFSET_MS)


def seoul_time_of_day_ms(timestamp: Column | str) -> Column:
    """Return the milliseconds since midnight in Seoul."""
    return F.pmod(F.unix_millis(timestamp) + SEOUL_OFFSET_MS, F.lit(DAY_MS))


def ceil_time(timestamp: Column | str, interval_ms: Column | int) -> Column:
    """Round ``timestamp`` up to a multiple of ``interval_ms`` since the epoch."""
    millis = F.unix_millis(timestamp)
    return F.timestamp_millis(millis + F.pmod(-millis, F.lit(interval_ms)))


def date_parts(date: Column | str) -> dict[str, Column]:
    """Return the archive's ``year``, ``month`` and ``day`` columns."""
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def hourly_partition_columns(timestamp: Column | str) -> dict[str, Column]:
    """Return the ``date`` and ``hour`` partition columns, in Seoul time, for tables with intraday updates."""
    return {
        "date": seoul_date(timestamp),
        "hour": (seoul_time_of_day_ms(timestamp) / HOUR_MS).cast("int"),
    }


def _date_from_millis(millis: Column) -> Column:
    return F.date_from_unix_date(F.floor(millis / DAY_MS).cast("int"))
