"""Tests for reading large numbers of small files from local disk. File corruption is simulated."""

import math
import shutil
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candlehouse.schemas import ARCHIVE_SCHEMA, LONG
from candlehouse.sources.archive import Archive
from tests.builders import archive_row, session_time, make_dataframe
from tests.comparing import assert_rows_equal

CODES = [
    "000100",
    "100",
    "000100 ",
    "a+b",
    "a+b c",
    "%2B",
    "100%",
    "%25",
    "x=y/z",
    "종목 😀",
    "?#",
    None,
]
STORED_ROWS = [
    archive_row(code, price=price) for code in CODES for price in (1.5, 1.5, math.nan)
] + [(None,) * 10]
NEXT_DAY_ROW = archive_row(end=session_time(5, 1))


@pytest.fixture(scope="module")
def template(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("template") / "archive"
    Archive(spark, str(path)).replace(
        make_dataframe(spark, STORED_ROWS, ARCHIVE_SCHEMA)
    )
    return path


@pytest.fixture
def archive(spark, template, tmp_path, monkeypatch):
    """Return an archive that uses the read path for tables with many partitions."""
    monkeypatch.setattr(
        "candlehouse.sources.folders.MANY_FOLDERS_TO_READ", 1, raising=False
    )
    return Archive(
        spark, str(shutil.copytree(template, tmp_path / "year=1 %41+" / "archive"))
    )


def first_file(archive):
    (file,) = Path(archive.folder([2024, 12, 16, CODES[0]])).glob("*.parquet")
    return file


def test_large_file_listing_is_not_held_on_driver(spark, tmp_path):
    archive = Archive(spark, f"file:{tmp_path}/archive")
    rows = [archive_row(f"{code:06d}") for code in range(1000)]
    archive.replace(make_dataframe(spark, rows, ARCHIVE_SCHEMA))
    df = archive.read()
    assert not df.inputFiles()
    assert_rows_equal(df, rows)


def test_edge_case_values_round_trip_for_any_split_size(spark, archive, monkeypatch):
    assert archive.read().dtypes == make_dataframe(spark, [], ARCHIVE_SCHEMA).dtypes
    for rows_per_split in (1, 2, 3, 100):
        monkeypatch.setattr(
            "candlehouse.sources.local_files.ROWS_PER_PIECE",
            rows_per_split,
            raising=False,
        )
        assert_rows_equal(archive.read(), STORED_ROWS)


def test_hidden_and_empty_files_are_ignored(archive):
    file = first_file(archive)
    for name in ("_copy.parquet", ".copy.parquet", "copy.parquet._COPYING_"):
        shutil.copy(file, file.with_name(name))
    file.with_name("no-bytes.parquet").touch()
    pq.write_table(
        pq.ParquetFile(file).read().slice(0, 0), file.with_name("no-rows.parquet")
    )
    assert_rows_equal(archive.read(), STORED_ROWS)


def test_columns_resolve_by_name_and_missing_columns_are_null(archive):
    archive.add_column("volume", LONG)
    mismatched_table = pa.table(
        {"unknown": ["x"], "Volume": pa.array([7], pa.int32()), "open": [2.5]}
    )
    pq.write_table(mismatched_table, first_file(archive).with_name("other.parquet"))
    added_row = (None, 2.5, None, None, None, None, 7, 2024, 12, 16, CODES[0])
    assert_rows_equal(
        archive.read(),
        [*((*row[:6], None, *row[6:]) for row in STORED_ROWS), added_row],
    )


def test_reads_only_requested_partitions(spark, archive):
    first_file(archive).write_bytes(b"made-up damage")
    expected = [row for row in STORED_ROWS if row[-1] in CODES[1:-1]]
    assert_rows_equal(
        archive.read().filter(F.col("stock_code").isin(CODES[1:-1])), expected
    )
    assert_rows_equal(
        archive.read_folders(
            make_dataframe(spark, [*expected, STORED_ROWS[-1]], ARCHIVE_SCHEMA)
        ),
        [*expected, STORED_ROWS[-1]],
    )
    assert_rows_equal(
        archive.read_folders(
            make_dataframe(spark, expected, ARCHIVE_SCHEMA).select("stock_code")
        ),
        expected,
    )
    with pytest.raises(Exception, match=first_file(archive).name):
        archive.read().collect()


def test_read_excludes_files_appended_later(spark, archive):
    snapshot_df = archive.read()
    archive.append(
        make_dataframe(spark, [STORED_ROWS[0], NEXT_DAY_ROW], ARCHIVE_SCHEMA)
    )
    assert_rows_equal(snapshot_df, STORED_ROWS)


def test_small_file_listing_does_not_trigger_broadcast_join(spark, archive):
    large_df = spark.range(10**9).select(F.col("id").cast("string").alias("window_end"))
    joined_df = large_df.join(archive.read(), "window_end", "left_anti")
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_retried_append_reads_only_its_own_files(spark, archive, tmp_path):
    batch_df = make_dataframe(spark, [STORED_ROWS[0], NEXT_DAY_ROW], ARCHIVE_SCHEMA)
    commit_dir = tmp_path / "receipt"
    assert archive.append_once(batch_df, str(commit_dir)) == 2
    (commit_dir / "landed").unlink()
    shutil.rmtree(archive.folder([2024, 12, 17]))
    assert archive.append_once(batch_df, str(commit_dir)) == 1
    assert_rows_equal(archive.read(), [*STORED_ROWS, STORED_ROWS[0], NEXT_DAY_ROW])


@pytest.mark.parametrize("rows_per_piece", [2, 100])
def test_counts_rows_without_reading_data_pages(archive, monkeypatch, rows_per_piece):
    monkeypatch.setattr(
        "candlehouse.sources.local_files.ROWS_PER_PIECE", rows_per_piece
    )
    with first_file(archive).open("r+b") as file:
        file.write(b"PAR1 made-up damage")
    assert_rows_equal(archive.read_keys(), [row[6:] for row in STORED_ROWS])
    monkeypatch.setattr("candlehouse.sources.folders.MANY_FOLDERS_TO_READ", 1000)
    assert_rows_equal(archive.read_keys(), [row[6:] for row in STORED_ROWS])


def test_replace_period_does_not_read_existing_rows(spark, archive):
    with first_file(archive).open("r+b") as file:
        file.write(b"PAR1 made-up damage")
    assert (
        archive.replace_period(
            make_dataframe(spark, [NEXT_DAY_ROW], ARCHIVE_SCHEMA),
            date(2024, 12, 16),
            date(2024, 12, 17),
        )
        == 1
    )
    assert_rows_equal(archive.read(), [STORED_ROWS[-1], NEXT_DAY_ROW])
