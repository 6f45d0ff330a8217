"""Build and parse Hive-style ``key=value`` partition directory names using Spark's escaping rules."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from candlehouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Spark's placeholder for null partition values, and the characters it escapes in other values.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def folder_name(key: str, value: object) -> str:
    """Return the partition directory name that Spark writes for this key and value."""
    text = "" if value is None else str(value)
    return f"{key}=" + (
        _ESCAPED_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)
        or NULL_PARTITION_VALUE
    )


def extract_partition_value(
    key: StructField, levels_up: int, path_column: str | None = None
) -> Column:
    """Extract the value of partition column ``key`` from the directory ``levels_up`` levels above a file.

    The file path comes from ``path_column`` (a plain path, not a URI) if given, otherwise from ``_metadata.file_path``.
    Spark uses filters on the value to prune files before opening them.
    """
    path = F.col(path_column or "_metadata.file_path")
    prefix = f"{key.name}="
    dir_name = F.substring_index(F.substring_index(path, "/", -levels_up - 1), "/", 1)
    raw_value = F.substring_index(dir_name, "=", -1)
    # _metadata.file_path is a URI, so escaped characters in the directory name are double-encoded.
    unescaped = _unescape_path_name(
        raw_value if path_column else _unescape_path_name(raw_value)
    )
    value = F.when(raw_value.contains("%"), unescaped).when(
        raw_value != NULL_PARTITION_VALUE, raw_value
    )
    missing_partition_error = F.raise_error(
        F.concat(path, F.lit(f" lies in no {prefix} folder"))
    )
    return (
        F.when(dir_name.startswith(prefix), value)
        .otherwise(missing_partition_error)
        .cast(key.dataType)
    )


def _unescape_path_name(encoded: Column) -> Column:
    """Decode percent escapes, preserving plus signs and percent signs that do not start a valid escape."""
    sanitized = F.regexp_replace(encoded, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(F.replace(sanitized, F.lit("+"), F.lit("%2B")))
