"""Tests that the cost of reading a table scales linearly with its partition count."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candlehouse.schemas import ARCHIVE_SCHEMA
from candlehouse.session import session_setting
from candlehouse.sources.archive import Archive
from tests.builders import archive_row, make_dataframe
from tests.comparing import assert_rows_equal

CODES = ["000100", "a+b", "a+b c", "%2B", "100%", "%25", "x=y/z", "종목 😀", "?#", None]


@pytest.fixture
def archive(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "year=1 %41+" / "archive"))
    archive.replace(
        make_dataframe(spark, [archive_row(code) for code in CODES], ARCHIVE_SCHEMA)
    )
    return archive


def test_reads_partition_columns_without_partition_discovery(archive):
    df = archive.read()
    assert (
        df._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .relation()
        .partitionSchema()
        .isEmpty()
    )
    assert_rows_equal(df, map(archive_row, CODES))


def test_small_files_are_coalesced_into_fewer_tasks(spark, archive):
    cores = spark.sparkContext.defaultParallelism
    partition_dir = archive.folder([2024, 12, 16, "000100"])
    for index in range(8 * cores):
        shutil.copytree(partition_dir, f"{partition_dir}{index}")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4m"):
        assert archive.read().rdd.getNumPartitions() <= 4 * cores
        assert archive.read().count() == len(CODES) + 8 * cores


def test_partition_filter_prunes_other_files(archive):
    for path in Path(archive.folder([2024, 12, 16, "000100"])).glob("*.parquet"):
        path.write_bytes(b"made-up damage")
    partition_filter = (F.col("day") == 16) & F.col("stock_code").isin(CODES[1:-1])
    assert_rows_equal(
        archive.read().filter(partition_filter), map(archive_row, CODES[1:-1])
    )


def test_file_outside_partition_layout_raises(archive):
    (file,) = Path(archive.folder([2024, 12, 16, "000100"])).glob("*.parquet")
    shutil.copy(file, file.parents[1])
    with pytest.raises(Exception, match="lies in no"):
        archive.read().collect()
