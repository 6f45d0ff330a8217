"""Tests for row ordering when one task writes multiple partitions, including a simulated hash collision."""

import re

from pyspark.sql import functions as F

from candlehouse.schemas import ARCHIVE_SCHEMA, ARCHIVE_PARTITION_COLUMNS
from candlehouse.sources import local_files
from candlehouse.sources.archive import Archive
from tests.builders import archive_row, make_dataframe
from tests.comparing import assert_rows_equal

STORED_ROWS = [
    archive_row(code, price=float(price))
    for price in range(5)
    for code in ("000100", "000200", None)
]


def test_partition_sort_uses_single_bigint_key(spark):
    sorted_df = local_files._sort_by_partition_keys(
        make_dataframe(spark, STORED_ROWS, ARCHIVE_SCHEMA), ARCHIVE_PARTITION_COLUMNS
    )
    assert re.search(
        r"Sort \[\w+#\d+L ASC NULLS FIRST\]",
        sorted_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_partition_hash_collision_preserves_all_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0))
    local_files.append_files(
        make_dataframe(spark, STORED_ROWS, ARCHIVE_SCHEMA).coalesce(1),
        ARCHIVE_PARTITION_COLUMNS,
        str(tmp_path),
        "part",
        2,
    )
    assert_rows_equal(Archive(spark, str(tmp_path)).read(), STORED_ROWS)
