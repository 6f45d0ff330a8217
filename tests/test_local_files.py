"""Tests for writing many partitions to local disk. Failures are simulated."""

import math
import shutil
import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from candlehouse.schemas import ARCHIVE_SCHEMA, ARCHIVE_PARTITION_COLUMNS
from candlehouse.session import session_setting
from candlehouse.sources.archive import Archive
from candlehouse.sources.folders import PartitionedTable
from tests.builders import archive_row, session_time, list_data_files, make_dataframe
from tests.comparing import assert_rows_equal

CODES = [
    "000100",
    "100",
    "000100 ",
    "a",
    "A",
    "a/b",
    "%41",
    "a+b",
    "x=y:z",
    "{a,b}*",
    "종목",
    None,
]
EDGE_CASE_ROWS = [
    archive_row(code, price=price) for code in CODES for price in (1.5, math.nan)
] + [(None,) * 10]
NEXT_DAY_ROW = archive_row(end=session_time(5, 1))


@pytest.fixture
def archive(spark, tmp_path, monkeypatch):
    """Return an archive that uses the many-partition code path for every write, however small."""
    monkeypatch.setattr("candlehouse.sources.folders.MANY_FOLDERS", 1, raising=False)
    return Archive(spark, str(tmp_path / "an %41 archive"))


def checksum_files(archive):
    return list(Path(archive.path).glob("year=*/**/.*.crc"))


def test_many_partition_write_creates_one_file_per_partition(spark, tmp_path):
    archive = Archive(spark, f"file:{tmp_path}/archive")
    rows = [archive_row(f"{code:06d}") for code in range(400)]
    archive.replace(make_dataframe(spark, rows, ARCHIVE_SCHEMA))
    assert sum(path.is_file() for path in tmp_path.glob("archive/year=*/**/*")) == len(
        rows
    )
    assert_rows_equal(archive.read(), rows)


def test_replace_removes_old_data_and_writes_standard_parquet(spark, archive):
    archive.replace(make_dataframe(spark, [NEXT_DAY_ROW], ARCHIVE_SCHEMA))
    archive.replace(
        make_dataframe(spark, [*EDGE_CASE_ROWS, archive_row("")], ARCHIVE_SCHEMA)
    )
    for df in (archive.read(), spark.read.schema(ARCHIVE_SCHEMA).parquet(archive.path)):
        assert_rows_equal(df, [*EDGE_CASE_ROWS, archive_row(None)])
        assert df.filter(F.col("open") > 10).count() == len(CODES) + 1
    assert not checksum_files(archive) and not list(
        Path(archive.path).glob("_incoming*")
    )


def test_retried_append_detects_already_written_files(spark, archive, tmp_path):
    archive.append(make_dataframe(spark, EDGE_CASE_ROWS, ARCHIVE_SCHEMA))
    batch_df = make_dataframe(spark, [*EDGE_CASE_ROWS, NEXT_DAY_ROW], ARCHIVE_SCHEMA)
    assert (
        archive.append_once(batch_df, str(tmp_path / "receipt"))
        == len(EDGE_CASE_ROWS) + 1
    )
    (tmp_path / "receipt" / "landed").unlink()
    assert archive.append_once(batch_df, str(tmp_path / "receipt")) == 0
    assert_rows_equal(archive.read(), [*EDGE_CASE_ROWS, *EDGE_CASE_ROWS, NEXT_DAY_ROW])


def test_failed_append_leaves_no_partial_output(spark, archive):
    archive.append(make_dataframe(spark, [NEXT_DAY_ROW], ARCHIVE_SCHEMA))
    paths_before = set(Path(archive.path).rglob("*"))
    with pytest.raises(Exception, match="too long"):
        archive.append(
            make_dataframe(
                spark, [archive_row("a"), archive_row("z" * 300)], ARCHIVE_SCHEMA
            )
        )
    assert set(Path(archive.path).rglob("*")) == paths_before


def test_rows_per_file_limit_holds_across_arrow_batches(spark, archive):
    table = PartitionedTable(
        spark, archive.path, ARCHIVE_SCHEMA, ARCHIVE_PARTITION_COLUMNS, rows_per_file=10
    )
    rows = [archive_row(price=float(price)) for price in range(45)] + [NEXT_DAY_ROW]
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        table.replace(make_dataframe(spark, rows, ARCHIVE_SCHEMA))
    assert all(
        0 < pq.read_metadata(Path(table.path, name)).num_rows <= 10
        for name in list_data_files(table.path)
    )
    assert_rows_equal(table.read(), rows)


def test_overwritten_partitions_have_no_checksum_files(spark, archive):
    archive.replace(
        make_dataframe(spark, [*EDGE_CASE_ROWS, NEXT_DAY_ROW], ARCHIVE_SCHEMA)
    )
    archive.replace_folders(
        make_dataframe(spark, [archive_row(end=session_time(10, 1))], ARCHIVE_SCHEMA)
    )
    assert_rows_equal(
        archive.read(), [*EDGE_CASE_ROWS, archive_row(end=session_time(10, 1))]
    )
    assert not checksum_files(archive)


def test_large_day_partitions_are_deleted_in_parallel_without_following_symlinks(
    spark, archive, tmp_path, monkeypatch
):
    archive.replace(
        make_dataframe(spark, [*EDGE_CASE_ROWS, NEXT_DAY_ROW], ARCHIVE_SCHEMA)
    )
    symlink_target = shutil.copytree(archive.folder([2024, 12]), tmp_path / "elsewhere")
    Path(archive.folder([2024, 11])).symlink_to(symlink_target)
    day_paths = {
        day_path for day_path in archive.branches() if "month=11" not in day_path
    }
    target_paths_before = set(symlink_target.rglob("*"))
    threads_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        threads_by_path[path] = threading.current_thread()
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    archive.replace(make_dataframe(spark, [NEXT_DAY_ROW], ARCHIVE_SCHEMA))
    assert {
        path
        for path, thread in threads_by_path.items()
        if thread is not threading.current_thread()
    } == day_paths
    assert (
        archive.branches() == [archive.folder([2024, 12, 17])]
        and set(symlink_target.rglob("*")) == target_paths_before
    )
    assert_rows_equal(archive.read(), [NEXT_DAY_ROW])


def test_only_large_files_use_dictionary_encoding(spark, archive):
    archive.replace(
        make_dataframe(
            spark, [archive_row()] * 1000 + [NEXT_DAY_ROW] * 10, ARCHIVE_SCHEMA
        )
    )
    row_groups = (
        pq.read_metadata(Path(archive.path, name)).row_group(0)
        for name in list_data_files(archive.path)
    )
    assert {
        row_group.num_rows: row_group.column(0).has_dictionary_page
        for row_group in row_groups
    } == {1000: True, 10: False}


def test_partitions_with_colliding_key_hashes_stay_separate(spark, archive):
    # Spark's hash function ignores nulls, so these partition keys collide.
    rows = [
        (*NEXT_DAY_ROW[:6], *date_parts, "000100")
        for date_parts in ((1, None, None), (None, 1, None), (None, None, 1))
    ] * 3
    archive.replace(make_dataframe(spark, rows, ARCHIVE_SCHEMA))
    assert len(list_data_files(archive.path)) == 3
    assert_rows_equal(archive.read(), rows)


def test_writes_table_with_only_integer_partition_columns(spark, archive):
    monthly_table = PartitionedTable(
        spark, archive.path, ARCHIVE_SCHEMA, ["year", "month"]
    )
    monthly_table.replace(make_dataframe(spark, EDGE_CASE_ROWS, ARCHIVE_SCHEMA))
    assert_rows_equal(monthly_table.read(), EDGE_CASE_ROWS)
