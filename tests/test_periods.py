"""Tests for archiving a log with one directory per period. Crashes and file corruption are simulated."""

import os
import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from candlehouse import __main__ as command
from candlehouse.errors import SettingsError
from candlehouse.plans import ingest
from candlehouse.settings import Settings
from candlehouse.sources.archive import Archive
from candlehouse.sources.receipts import BatchCommitMarker
from candlehouse.streaming.ledger import Counts
from candlehouse.streaming.periods import CLOSED, OPEN, RETIRED, PeriodAppender
from tests.builders import deliver, messages, payload
from tests.comparing import assert_rows_equal
from tests.odd_data import make_edge_case_log


@pytest.fixture
def job(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    return PeriodAppender(
        str(tmp_path / "log"),
        "candles",
        archive,
        str(tmp_path / "progress"),
        open_periods=1,
    )


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that writes a single-candle log file to each given day's directory."""
    offsets = iter(range(100))

    def write_log_files(*days):
        for day in days:
            deliver(
                spark,
                tmp_path / "log" / f"day={day}",
                messages([payload()], next(offsets)),
            )

    return write_log_files


@pytest.fixture
def first_day_closed(job, arrive):
    arrive(1, 2)
    assert [job.run(), job.run()] == [(2, 0), (0, 0)]
    assert job.states() == {"day=1": CLOSED, "day=2": OPEN}


def test_archiving_by_period_matches_full_replay(spark, tmp_path, job):
    log_rows = random.Random(0).sample(make_edge_case_log(count=120), 122)
    run_counts = []
    for day, rows in [
        (2, log_rows[:30]),
        (3, log_rows[30:60]),
        (3, log_rows[60:90]),
        (1, log_rows[90:]),
    ]:
        deliver(spark, tmp_path / "log" / f"day={day}", rows)
        run_counts.append(job.run())
    full_log = deliver(spark, tmp_path / "whole", log_rows)
    replay_archive = Archive(spark, str(tmp_path / "replayed"))
    accepted = ingest.archive_topic(full_log, "candles", replay_archive)
    assert_rows_equal(job.archive.read(), replay_archive.read().collect())
    assert Counts.total(run_counts) == (
        accepted,
        full_log.topic("candles").count() - accepted,
    )
    assert Counts.total(job.totals().collect()) == Counts.total(run_counts)


@pytest.mark.usefixtures("first_day_closed")
def test_run_skips_files_and_checkpoint_of_closed_period(tmp_path, job, arrive):
    (tmp_path / "log" / "day=1" / "part-9.parquet").write_text("damaged")
    for path in (tmp_path / "progress" / "periods" / "day=1").rglob("*"):
        if path.is_file():
            path.write_text("damaged")
    arrive(2)
    assert job.run() == (1, 0)
    source_metadata = "".join(
        path.read_text()
        for path in (tmp_path / "progress/periods/day=2/stream/sources/0").glob(
            "[0-9]*"
        )
    )
    assert source_metadata.count("day=2/") == 2 and "day=1" not in source_metadata


def test_period_stays_open_while_receiving_files(job, arrive):
    arrive(1, 9)
    job.run()
    arrive(1)
    assert job.run() == (1, 0) and job.states()["day=1"] == OPEN


@pytest.mark.usefixtures("first_day_closed")
def test_late_file_of_any_age_is_archived_exactly_once_despite_crash(
    tmp_path, job, arrive, monkeypatch
):
    def simulate_crash(_):
        raise RuntimeError("stopped for the test")

    arrive(1)
    os.utime(tmp_path / "log" / "day=1" / "part-1.parquet", (10**9, 10**9))
    assert job.recheck(since="day=2") == (0, 0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(BatchCommitMarker, "finish", simulate_crash)
        job.recheck()
    assert [job.run(), job.recheck()] == [
        (1, 0),
        (0, 0),
    ] and job.archive.read().count() == 3


@pytest.mark.usefixtures("first_day_closed")
def test_retired_period_loses_no_data_and_needs_no_file_source_log(job, arrive):
    arrive(1)
    (obsolete_dir,) = job.retire(before="day=9")
    shutil.rmtree(obsolete_dir)
    assert (
        job.states() == {"day=1": RETIRED, "day=2": OPEN}
        and job.retire(before="day=9") == []
    )
    assert job.run() == job.recheck() == (0, 0) and job.archive.read().count() == 3
    assert_rows_equal(
        job.totals(), [("day=1", 0, 2, 0, 0, 2), ("day=2", 0, 1, 0, 1, 1)]
    )


def test_missing_log_is_treated_as_empty_and_file_outside_any_period_raises(
    spark, tmp_path, job
):
    assert job.run() == (0, 0) and job.totals().isEmpty()
    deliver(spark, tmp_path / "log", messages([payload()]))
    with pytest.raises(SettingsError, match="no period"):
        job.run()


@pytest.mark.usefixtures("first_day_closed")
def test_cli_supports_periods_and_recheck_modes(spark, job, arrive):
    settings = Settings("candles", job.archive.path, log_path=job.log_path)
    arrive(1, 1, 2)
    assert [
        command.run(spark, settings, mode, job.checkpoint)
        for mode in ("periods", "recheck")
    ] == [1, 2]
    with pytest.raises(SettingsError, match="LOG_PATH"):
        command.run(
            spark,
            Settings("candles", job.archive.path, kafka_servers="broker"),
            "periods",
            job.checkpoint,
        )
