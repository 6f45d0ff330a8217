"""Tests for overwriting many partitions on local disk with Spark's native writer. The failure is simulated."""

from itertools import count
from pathlib import Path

import pytest

from candlehouse.schemas import ARCHIVE_SCHEMA, CANDLE_KEY
from candlehouse.session import session_setting
from candlehouse.sources.archive import Archive
from tests.builders import archive_row, list_data_files, make_dataframe
from tests.comparing import assert_rows_equal


def count_child_page_faults(spark):
    """Return the total minor page faults of the terminated child processes that the JVM has waited for."""
    stat = Path(
        f"/proc/{spark._jvm.java.lang.ProcessHandle.current().pid()}/stat"
    ).read_text()
    return int(stat.rpartition(")")[2].split()[8])


def test_overwrite_does_not_spawn_a_process_per_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("candlehouse.sources.folders.MANY_FOLDERS", 1)
    archive = Archive(spark, str(tmp_path / "archive"))
    page_faults = []
    for num_partitions in (1, 100):
        rows = [archive_row(f"{code:06d}") for code in range(num_partitions)]
        faults_before = count_child_page_faults(spark)
        archive.replace_folders(make_dataframe(spark, rows, ARCHIVE_SCHEMA).coalesce(1))
        page_faults.append(count_child_page_faults(spark) - faults_before)
    assert page_faults[1] <= 3 * page_faults[0]
    assert_rows_equal(archive.read(), rows)


def test_overwritten_partitions_respect_session_umask(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("candlehouse.sources.folders.MANY_FOLDERS", 1)
    session = spark.newSession()
    with session_setting(session, "fs.permissions.umask-mode", "027"):
        Archive(session, str(tmp_path)).replace_folders(
            make_dataframe(session, [archive_row()], ARCHIVE_SCHEMA)
        )
    (file,) = tmp_path.rglob("*.parquet")
    assert (file.stat().st_mode & 0o777, file.parent.stat().st_mode & 0o777) == (
        0o640,
        0o750,
    )


def test_upsert_is_split_across_overwrites_and_recovers_when_one_fails(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("candlehouse.sources.folders.MANY_FOLDERS", 1)
    monkeypatch.setattr("candlehouse.sources.folders.FOLDERS_PER_OVERWRITE", 5)
    archive = Archive(spark, str(tmp_path / "archive"))
    codes = [None, *(f"{code:06d}" for code in range(40))]
    old_rows, new_rows = (
        [archive_row(code, price=price) for code in codes] for price in (1.0, 2.0)
    )
    archive.replace(
        make_dataframe(spark, [*old_rows, archive_row("kept")], ARCHIVE_SCHEMA)
    )
    files_before = list_data_files(archive.path)
    call_counter = count()
    original_overwriter = archive._overwriter

    def fail_on_second_call(*args):
        if next(call_counter) == 1:
            raise ConnectionError
        return original_overwriter(*args)

    monkeypatch.setattr(archive, "_overwriter", fail_on_second_call)
    with pytest.raises(ConnectionError):
        archive.upsert(make_dataframe(spark, new_rows, ARCHIVE_SCHEMA), CANDLE_KEY)
    assert archive.read().count() == len(codes) + 1
    archive.recover()
    assert_rows_equal(archive.read(), [*new_rows, archive_row("kept")])
    assert len(files_before & list_data_files(archive.path)) == 1
