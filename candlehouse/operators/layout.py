"""Assign candles to archive partitions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from candlehouse.functions.candles import partition_code
from candlehouse.functions.times import (
    date_parts,
    parse_timestamp,
    seoul_date,
    parse_utc_date,
)
from candlehouse.operators.decode import classify_messages, with_extra_fields
from candlehouse.schemas import ARCHIVE_SCHEMA, FIELDS, require_columns


def archive_rows(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert records to the archive schema plus ``extra_columns``, taking the date from ``window_start`` as written.

    Records with an unparseable ``window_start`` are kept with a null date. Provenance columns and
    ``window_start`` itself are not archived.
    """
    require_columns(records, FIELDS)
    return (
        records.withColumn(
            "_date", parse_utc_date(F.col("window_start").cast("string"))
        )
        .withColumns({**date_parts("_date"), "stock_code": partition_code()})
        .select(*ARCHIVE_SCHEMA.names, *extra_columns)
    )


def build_classified_archive_rows(
    log: DataFrame, extra_fields: Mapping[str, DataType]
) -> DataFrame:
    """Convert every raw message to an archive row with ``extra_fields``, partition, offset and ``reject_reason``.

    A job can stage the result once and use it both to write its output and to audit its input.
    """
    return archive_rows(
        with_extra_fields(classify_messages(log), extra_fields),
        *extra_fields,
        "partition",
        "offset",
        "reject_reason"
    )


def with_trading_date_partitions(archive: DataFrame) -> DataFrame:
    """Recompute date partitions from ``window_end`` in Seoul time, keeping the existing date if it cannot be parsed."""
    date_columns = {
        name: F.coalesce(part, F.col(name))
        for name, part in date_parts("_date").items()
    }
    return (
        archive.withColumn("_date", seoul_date(parse_timestamp("window_end")))
        .withColumns(date_columns)
        .drop("_date")
    )
