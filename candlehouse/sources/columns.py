"""Schema evolution metadata: the columns added to a table, stored in the table's directory.

This lets every job resolve the schema without opening a data file, so partition rewrites never drop a column.
"""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, StructField

from candlehouse.storage import Files

_ADDED_COLUMNS_DIR = "_columns"


def read_added_columns(spark: SparkSession, table_path: str) -> dict[str, DataType]:
    """Return the added columns in the order they were added, or an empty dict if none are recorded."""
    files = Files(spark, table_path)
    metadata_dir = f"{table_path}/{_ADDED_COLUMNS_DIR}"
    entries = (
        files.read_text(f"{metadata_dir}/{name}")
        for name in files.names(metadata_dir)
        if name.endswith(".json")
    )
    return {
        field.name: field.dataType
        for field in (StructField.fromJson(json.loads(entry)) for entry in entries)
    }


def record_added_columns(
    spark: SparkSession, table_path: str, added_columns: Mapping[str, DataType]
) -> None:
    """Write a metadata entry for each column that lacks one. Existing entries are never modified."""
    for index, (name, data_type) in enumerate(added_columns.items()):
        files = Files(spark, table_path)
        entry_path = f"{table_path}/{_ADDED_COLUMNS_DIR}/{index:04d}.json"
        if not files.exists(entry_path):
            files.write_text(entry_path, StructField(name, data_type).json())
