"""Tests for archive consistency with simulated crashes, retries, duplicates and edge-case partition values."""

import math
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from candlehouse.errors import EmptyInputError, MissingColumnsError
from candlehouse.plans import upkeep
from candlehouse.schemas import ARCHIVE_SCHEMA, CANDLE_KEY, ARCHIVE_PARTITION_COLUMNS
from candlehouse.session import session_setting
from candlehouse.sources.archive import Archive
from candlehouse.sources.folders import PartitionedTable
from tests.builders import archive_row, session_time, list_data_files, make_dataframe
from tests.comparing import assert_rows_equal

MONDAY, TUESDAY, WEDNESDAY = (
    archive_row(end=session_time(5, days)) for days in range(3)
)
OTHER_STOCK_ROW = archive_row("000200", session_time(5, 1))
UNDATED_ROW = (*archive_row(end=session_time(10))[:6], None, None, None, "000100")
STORED_ROWS = [MONDAY, TUESDAY, TUESDAY, OTHER_STOCK_ROW, UNDATED_ROW]


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(spark, values, ARCHIVE_SCHEMA)


@pytest.fixture(scope="module")
def template(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("template") / "archive"
    Archive(spark, str(path)).replace(
        make_dataframe(spark, STORED_ROWS, ARCHIVE_SCHEMA)
    )
    return path


@pytest.fixture
def archive(spark, template, tmp_path):
    return Archive(spark, str(shutil.copytree(template, tmp_path / "archive")))


def get_partition_dirs(file_paths):
    return {path.rpartition("/")[0] for path in file_paths}


def test_edge_case_values_round_trip(spark, tmp_path, rows):
    codes = [
        "000100",
        "100",
        "000100 ",
        "a",
        "A",
        "1e3",
        "a/b",
        "%41",
        "x=y:z",
        "{a,b}*",
        "종목",
        None,
    ]
    input_rows = [
        archive_row(code, price=price) for code in codes for price in (1.5, math.nan)
    ] + [(None,) * 10]
    archive = Archive(spark, str(tmp_path / "archive"))
    assert archive.replace(rows(*input_rows, archive_row(""))) == len(input_rows) + 1
    assert archive.read().dtypes == rows().dtypes
    assert_rows_equal(archive.read(), [*input_rows, archive_row(None)])
    for code in codes[:-1]:
        assert_rows_equal(
            archive.read_stock_day(code, date(2024, 12, 16)),
            [row for row in input_rows if row[-1] == code],
        )


def test_read_stock_day_scans_only_matching_partition(archive):
    result_df = archive.read_stock_day("000100", date(2024, 12, 17))
    assert_rows_equal(result_df, [TUESDAY, TUESDAY])
    assert all(
        "/year=2024/month=12/day=17/stock_code=000100/" in path
        for path in result_df.inputFiles()
    )
    empty_df = archive.read_stock_day("100", date(2024, 12, 17))
    assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes


@pytest.mark.parametrize("folders_in_filter", [1, 10])
def test_read_folders_returns_only_requested_partitions(
    archive, rows, monkeypatch, folders_in_filter
):
    monkeypatch.setattr(
        "candlehouse.sources.folders.MAX_FOLDERS_IN_FILTER", folders_in_filter
    )
    requested_df = rows(MONDAY, OTHER_STOCK_ROW, UNDATED_ROW, WEDNESDAY).withColumn(
        "year", F.col("year").cast("long")
    )
    assert_rows_equal(
        archive.read_folders(requested_df), [MONDAY, OTHER_STOCK_ROW, UNDATED_ROW]
    )
    assert_rows_equal(
        archive.read_folders(rows(OTHER_STOCK_ROW).select("stock_code")),
        [OTHER_STOCK_ROW],
    )


def test_read_folders_prunes_unrequested_partitions(archive, rows):
    for path in Path(archive.folder([2024, 12, 17, "000100"])).glob("*.parquet"):
        path.write_bytes(b"made-up damage")
    assert_rows_equal(
        archive.read_folders(rows(MONDAY, OTHER_STOCK_ROW)), [MONDAY, OTHER_STOCK_ROW]
    )


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, archive, rows
):
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        archive.replace(rows(WEDNESDAY))
    assert get_partition_dirs(list_data_files(archive.path)) == {
        "year=2024/month=12/day=18/stock_code=000100"
    }


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_failing_empty_or_wrong_schema_input_leaves_archive_unchanged(
    spark, archive, rows, adaptive
):
    paths_before = set(Path(archive.path).rglob("*"))
    error_expr = F.when(F.col("day") == 18, F.raise_error("lost"))
    failing_df = rows(MONDAY, WEDNESDAY).repartition(2).withColumn("candle", error_expr)
    with session_setting(spark, "spark.sql.adaptive.enabled", adaptive):
        for write in (archive.replace, archive.replace_folders):
            with pytest.raises(Exception, match="lost"):
                write(failing_df)
        with pytest.raises(EmptyInputError):
            archive.replace(rows())
        with pytest.raises(MissingColumnsError):
            archive.replace(spark.range(1))
        assert archive.replace_folders(rows()) == 0
    assert set(Path(archive.path).rglob("*")) == paths_before


def test_write_error_propagates_and_preserves_staged_rows(
    spark, tmp_path, rows, caplog
):
    (tmp_path / "file").touch()
    with pytest.raises(Exception, match="file"):
        Archive(spark, str(tmp_path / "file" / "archive")).replace(rows(MONDAY))
    staging_path = caplog.messages[-1].rpartition(" kept under ")[2]
    assert_rows_equal(spark.read.parquet(f"{staging_path}/*"), [MONDAY])


def fail_during_overwrite(archive, replacement_df):
    """Simulate an archive overwrite that fails after Spark has cleared the target directory."""
    error_expr = F.when(F.col("day") == 18, F.raise_error("lost")).otherwise(
        F.col("candle")
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(
            archive,
            "_writer",
            lambda staged: staged.rows.withColumn("candle", error_expr).write,
        )
        archive.replace(replacement_df)


def test_recover_completes_interrupted_overwrite(spark, archive, rows):
    fail_during_overwrite(archive, rows(TUESDAY, WEDNESDAY))
    fail_during_overwrite(archive, rows(MONDAY, WEDNESDAY))
    assert archive.read().isEmpty()
    Archive(spark, f"file:{archive.path}/").recover()
    assert_rows_equal(archive.read(), [MONDAY, WEDNESDAY])
    archive.insert_new(rows(UNDATED_ROW))
    archive.recover()
    assert_rows_equal(archive.read(), [MONDAY, WEDNESDAY, UNDATED_ROW])


def test_later_overwrite_supersedes_failed_overwrite(archive, rows):
    fail_during_overwrite(archive, rows(WEDNESDAY))
    archive.replace(rows(MONDAY))
    archive.recover()
    assert_rows_equal(archive.read(), [MONDAY])


def test_replace_folders_preserves_other_partitions(archive, rows):
    files_before = list_data_files(archive.path)
    new_rows = [archive_row(end=session_time(10, 1)), ("pending", *UNDATED_ROW[1:])]
    archive.replace_folders(rows(*new_rows))
    assert_rows_equal(archive.read(), [MONDAY, OTHER_STOCK_ROW, *new_rows])
    assert len(files_before & list_data_files(archive.path)) == 2


def test_replace_period_overwrites_whole_days_only_within_date_range(archive, rows):
    files_before = list_data_files(archive.path)
    assert (
        archive.replace_period(
            rows(MONDAY, UNDATED_ROW), date(2024, 12, 17), date(2024, 12, 18)
        )
        == 0
    )
    assert list_data_files(archive.path) == files_before
    for _ in range(2):
        assert (
            archive.replace_period(
                rows(MONDAY, WEDNESDAY, UNDATED_ROW),
                date(2024, 12, 17),
                date(2024, 12, 18),
            )
            == 1
        )
        assert_rows_equal(archive.read(), [MONDAY, WEDNESDAY, UNDATED_ROW])
    assert len(files_before & list_data_files(archive.path)) == 2


def test_expiry_deletes_only_via_callback_without_rewriting_files(archive):
    files_before = list_data_files(archive.path)
    cutoff = date(2024, 12, 17)
    assert upkeep.expire_partitions(archive, cutoff, delete=lambda _: None) == [
        f"{archive.path}/year=2024/month=12/day=16"
    ]
    assert list_data_files(archive.path) == files_before
    assert [
        len(upkeep.expire_partitions(archive, cutoff, delete=shutil.rmtree))
        for _ in range(2)
    ] == [1, 0]
    assert list_data_files(archive.path) == {
        path for path in files_before if "day=16" not in path
    }
    assert_rows_equal(archive.read(), STORED_ROWS[1:])


def test_skewed_partition_of_identical_rows_is_written_by_multiple_tasks(
    spark, tmp_path, rows
):
    table = PartitionedTable(
        spark,
        str(tmp_path / "table"),
        ARCHIVE_SCHEMA,
        ARCHIVE_PARTITION_COLUMNS,
        rows_per_file=1000,
    )
    table.replace(rows(*[MONDAY] * 6000, TUESDAY, OTHER_STOCK_ROW))
    skewed_partition_files = [
        path for path in list_data_files(table.path) if "day=16" in path
    ]
    assert len({Path(path).name.split("-")[1] for path in skewed_partition_files}) >= 6
    assert (
        max(
            pq.read_metadata(Path(table.path, path)).num_rows
            for path in skewed_partition_files
        )
        <= 1000
    )
    assert table.read().count() == 6002


def test_append_once_resumes_partial_commit_without_duplicating_rows(
    archive, rows, tmp_path
):
    batch = [TUESDAY, TUESDAY, WEDNESDAY]
    commit_dir = str(tmp_path / "receipt")
    files_before = list_data_files(archive.path)
    assert archive.append_once(rows(*batch), commit_dir) == 3
    # Simulate a job killed mid-commit, with one file still in its task's temporary directory.
    (uncommitted_file,) = (
        path
        for path in list_data_files(archive.path) - files_before
        if "day=18" in path
    )
    task_output_path = Path(
        archive.path, "_temporary/0/task_202401010000_0001_m_000000", uncommitted_file
    )
    task_output_path.parent.mkdir(parents=True)
    Path(archive.path, uncommitted_file).rename(task_output_path)
    Path(commit_dir, "landed").unlink()
    assert [archive.append_once(rows(*batch), commit_dir) for _ in range(2)] == [1, 0]
    assert_rows_equal(archive.read(), STORED_ROWS + batch)


def test_append_once_is_idempotent_after_files_are_rewritten(archive, rows, tmp_path):
    archive.append_once(rows(WEDNESDAY, WEDNESDAY), str(tmp_path / "receipt"))
    upkeep.deduplicate(archive)
    assert (
        archive.append_once(rows(WEDNESDAY, WEDNESDAY), str(tmp_path / "receipt")) == 0
    )
    assert_rows_equal(archive.read(), {*STORED_ROWS, WEDNESDAY})


def test_upsert_moves_candle_between_partitions_without_rewriting_others(archive, rows):
    dated_row = archive_row(end=session_time(10), price=7.0)
    files_before = list_data_files(archive.path)
    updates_df = rows(dated_row, OTHER_STOCK_ROW)
    archive.upsert(updates_df, CANDLE_KEY, look_in=updates_df.select("stock_code"))
    assert_rows_equal(
        archive.read(), [MONDAY, TUESDAY, TUESDAY, OTHER_STOCK_ROW, dated_row]
    )
    files_after = list_data_files(archive.path)
    assert files_before & files_after == {
        path for path in files_before if "day=17" in path
    }
    archive.upsert(updates_df, CANDLE_KEY, look_in=updates_df.select("stock_code"))
    assert list_data_files(archive.path) == files_after and not list(
        Path(archive.path).glob("_pending*")
    )


def test_deduplicate_rewrites_only_partitions_with_duplicates(archive):
    files_before = list_data_files(archive.path)
    upkeep.deduplicate(archive)
    files_after = list_data_files(archive.path)
    assert_rows_equal(archive.read(), set(STORED_ROWS))
    assert get_partition_dirs(files_before - files_after) == {
        "year=2024/month=12/day=17/stock_code=000100"
    }
    upkeep.deduplicate(archive)
    assert list_data_files(archive.path) == files_after


def test_rewrite_interrupted_after_partition_delete_recovers_all_rows(
    archive, rows, monkeypatch
):
    def delete_partition_then_crash(_):
        shutil.rmtree(archive.folder([2024, 12, 17, "000100"]))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(archive, "_overwrite_folders", delete_partition_then_crash)
        upkeep.deduplicate(archive)
    assert_rows_equal(archive.read(), [MONDAY, OTHER_STOCK_ROW, UNDATED_ROW])
    upkeep.deduplicate(archive)
    assert_rows_equal(archive.read(), set(STORED_ROWS))

    # The interrupted run's journal has already been applied, so recovery must not revert later writes.
    archive.replace_folders(rows(archive_row(end=session_time(15, 1))))
    archive.recover()
    assert_rows_equal(
        archive.read(),
        [MONDAY, OTHER_STOCK_ROW, UNDATED_ROW, archive_row(end=session_time(15, 1))],
    )


def test_compaction_limits_rows_per_file_and_preserves_all_rows(archive, tmp_path):
    monthly_table = upkeep.compact(archive, str(tmp_path / "monthly"), rows_per_file=3)
    file_paths = list_data_files(monthly_table.path)
    assert_rows_equal(monthly_table.read(), STORED_ROWS)
    assert all(
        path.count("/") == 2
        and pq.read_metadata(Path(monthly_table.path, path)).num_rows <= 3
        for path in file_paths
    )


def test_model_fits_and_scores_after_archive_writes(spark, archive, rows, tmp_path):
    archive.replace(rows(MONDAY))
    archive.append_once(rows(TUESDAY), str(tmp_path / "receipt"))
    archive.upsert(rows(WEDNESDAY), CANDLE_KEY)
    features = array_to_vector(F.array(F.col("day").cast("double"))).alias("features")
    train_df = archive.read().select(
        features, (F.col("day") > 16).cast("double").alias("label")
    )
    predictions_df = LogisticRegression(maxIter=5).fit(train_df).transform(train_df)
    assert_rows_equal(
        predictions_df.select("label", "prediction"),
        [(0.0, 0.0), (1.0, 1.0), (1.0, 1.0)],
    )
