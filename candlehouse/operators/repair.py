"""Repair data affected by known producer errors."""

import codecs

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.functions.candles import all_non_empty, normalize_stock_code
from candlehouse.operators.decode import INVALID_UTF8, classify_messages
from candlehouse.operators.joins import join_lookup
from candlehouse.schemas import BINARY, FIELDS, POSITION_COLUMNS
from candlehouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The Korean code page that some producers use instead of UTF-8.
LEGACY_ENCODING = "cp949"


def retry_rejected(rejects: DataFrame) -> DataFrame:
    """Repair and re-decode rejected messages, adding a ``recovered`` flag and the fields of recovered rows.

    Transcodes CP949 to UTF-8, strips one leading byte-order mark, and applies lenient field validation.
    The original ``value`` and ``reject_reason`` are preserved.
    """
    value = F.col("value")
    non_utf8_value = F.when(F.col("reject_reason") == INVALID_UTF8, value)
    bom = F.lit(codecs.BOM_UTF8)
    repaired = (
        rejects.withColumns({"_value": value, "_reason": F.col("reject_reason")})
        .withColumn(
            "value",
            F.coalesce(F.arrow_udf(_legacy_to_utf8, BINARY)(non_utf8_value), value),
        )
        .withColumn(
            "value",
            F.when(
                F.startswith(value, bom), F.substr(value, F.length(bom) + 1)
            ).otherwise(value),
        )
        .drop("reject_reason")
    )
    return classify_messages(repaired, lenient=True).select(
        *POSITION_COLUMNS,
        "timestamp",
        F.col("_value").alias("value"),
        F.col("_reason").alias("reject_reason"),
        F.col("reject_reason").isNull().alias("recovered"),
        *FIELDS,
    )


def find_unknown_codes(archive: DataFrame, listings: DataFrame) -> DataFrame:
    """Return archived stock codes missing from ``listings``, with row counts and the normalized code if it is listed."""
    code_counts = (
        archive.filter(all_non_empty("stock_code"))
        .groupBy("stock_code")
        .agg(F.count("*").alias("row_count"))
    )
    unknown_codes = code_counts.join(
        listings, "stock_code", "left_anti"
    ).withColumnRenamed("stock_code", "old_code")
    listed_codes = listings.select(F.col("stock_code").alias("new_code"))
    resolved = unknown_codes.join(
        listed_codes, normalize_stock_code("old_code") == F.col("new_code"), "left"
    )
    return resolved.select("old_code", "new_code", "row_count")


def apply_code_replacements(archive: DataFrame, unknown_codes: DataFrame) -> DataFrame:
    """Apply the stock code replacements from ``find_unknown_codes`` to the archive."""
    replacements = unknown_codes.filter(F.col("new_code").isNotNull()).select(
        F.col("old_code").alias("stock_code"), "new_code"
    )
    joined = join_lookup(
        archive,
        replacements,
        ["stock_code"],
        spread_by=F.struct("window_end", "close"),
        how="left",
    )
    return joined.withColumn("stock_code", F.coalesce("new_code", "stock_code")).select(
        *archive.columns
    )


def _legacy_to_utf8(values: pa.Array) -> pa.Array:
    """Transcode CP949 to UTF-8, returning null for invalid input. Spark's ``decode`` does not support this code page."""

    def transcode(value: bytes | None) -> bytes | None:
        try:
            return value and value.decode(LEGACY_ENCODING).encode()
        except UnicodeDecodeError:
            return None

    return pa.array(map(transcode, values.to_pylist()), pa.binary())
