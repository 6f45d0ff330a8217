"""Tests for the source-to-archive batch jobs. Malformed messages and failures are simulated."""

import logging
import os
import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

import candlehouse
from candlehouse import __main__ as command
from candlehouse.errors import EmptyInputError
from candlehouse.plans import ingest, upkeep
from candlehouse.plans.incremental import IncrementalArchiver
from candlehouse.schemas import OFFSET_MARKS_SCHEMA, PRICE_COLUMNS, RECORDS_SCHEMA
from candlehouse.settings import Settings
from candlehouse.sources.archive import Archive
from candlehouse.sources.log import FileLog
from candlehouse.sources.marks import capture_watermarks
from tests.builders import (
    archive_row,
    session_time,
    deliver,
    list_data_files,
    make_dataframe,
    messages,
    payload,
    format_timestamp,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive"))


def make_payloads_with_prices(*prices):
    return [payload(price=float(price)) for price in prices]


def make_rows_with_prices(*prices):
    return [archive_row(price=float(price)) for price in prices]


class FailingLog(FileLog):
    def read(self, topic, ranges):
        value = F.when(
            F.col("offset") == 1, F.raise_error("connection lost")
        ).otherwise(F.col("value"))
        return super().read(topic, ranges).withColumn("value", value)


def test_candles_are_partitioned_by_window_not_message_time(
    spark, tmp_path, archive, caplog
):
    log = deliver(
        spark,
        tmp_path / "log",
        messages(
            [payload("005930"), b"{", payload("005930")], time=session_time(days=-400)
        ),
    )
    with caplog.at_level(logging.INFO, "candlehouse"):
        assert [ingest.archive_topic(log, "candles", archive) for _ in range(2)] == [
            2,
            2,
        ]
    assert "archived 2 accepted messages" in caplog.text
    assert_rows_equal(archive.read(), [archive_row("005930")] * 2)
    (file_path,) = list_data_files(archive.path)
    assert file_path.startswith("year=2024/month=12/day=16/stock_code=005930/")


def test_integer_prices_are_archived_as_doubles(spark, archive):
    record = (
        "candles",
        0,
        0,
        0,
        format_timestamp(session_time(0)),
        format_timestamp(session_time(5)),
        "000100",
        *archive_row()[1:6],
    )
    records_df = make_dataframe(spark, [record], RECORDS_SCHEMA).withColumns(
        {name: F.col(name).cast("long") for name in PRICE_COLUMNS}
    )
    ingest.write_records(records_df, archive)
    assert spark.read.parquet(archive.path).select(*PRICE_COLUMNS).dtypes == [
        (name, "double") for name in PRICE_COLUMNS
    ]
    assert_rows_equal(archive.read(), [archive_row()])


def test_replay_ignores_messages_arriving_after_it_starts(spark, tmp_path):
    replayed_df = ingest.replay_topic(
        deliver(spark, tmp_path, messages(make_payloads_with_prices(1, 2))), "candles"
    )
    deliver(spark, tmp_path, messages(make_payloads_with_prices(3), first_offset=2))
    assert replayed_df.count() == 2


def test_failed_runs_leave_archive_intact_and_need_no_cleanup(spark, tmp_path, archive):
    log = deliver(
        spark,
        tmp_path / "log",
        messages(make_payloads_with_prices(1))
        + messages([b"{}", None], topic="heartbeats"),
    )
    ingest.archive_topic(log, "candles", archive)
    paths_before = set(Path(archive.path).rglob("*"))
    deliver(
        spark, tmp_path / "log", messages(make_payloads_with_prices(2), first_offset=1)
    )
    with pytest.raises(Exception, match="connection lost"):
        ingest.archive_topic(FailingLog(spark, log.path), "candles", archive)
    for topic in ("heartbeats", "unknown"):
        with pytest.raises(EmptyInputError):
            ingest.archive_topic(log, topic, archive)
    assert set(Path(archive.path).rglob("*")) == paths_before
    ingest.archive_topic(log, "candles", archive)
    assert_rows_equal(archive.read(), make_rows_with_prices(1, 2))


def test_scheduled_run_logs_skipped_partitions(spark, tmp_path, archive, caplog):
    rows = [
        row
        for partition in range(3)
        for row in messages(make_payloads_with_prices(1, 2, 3), partition=partition)
    ]
    watermark_rows = [
        (session_time(1), "candles", 0, 1, 2),
        (session_time(1), "candles", 1, 0, None),
        (session_time(2), "candles", 0, 3, 3),
    ]
    log = deliver(spark, tmp_path / "log", rows)
    watermarks_df = make_dataframe(spark, watermark_rows, OFFSET_MARKS_SCHEMA)
    assert (
        ingest.archive_run(log, watermarks_df, "candles", session_time(1), archive) == 1
    )
    assert "partitions [1, 2]" in caplog.text
    assert (
        ingest.archive_run(log, watermarks_df, "candles", session_time(2), archive) == 0
    )
    assert_rows_equal(archive.read(), make_rows_with_prices(2))


def test_captured_watermarks_make_run_reproducible(spark, tmp_path, archive):
    log = deliver(spark, tmp_path / "log", messages(make_payloads_with_prices(1, 2), 5))
    watermarks_df = capture_watermarks(
        spark, log, ["candles", "unknown"], session_time(780)
    )
    assert_rows_equal(watermarks_df, [(session_time(780), "candles", 0, 5, 7)])
    deliver(spark, tmp_path / "log", messages(make_payloads_with_prices(3), 7))
    assert (
        ingest.archive_run(log, watermarks_df, "candles", session_time(780), archive)
        == 2
    )


def test_quarantine_preserves_raw_bytes_and_is_overwritten_on_rerun(
    spark, tmp_path, archive
):
    log = deliver(spark, tmp_path / "log", messages([payload(), b"\xff", None]))
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        counts = ingest.archive_with_quarantine(
            log, "candles", archive, quarantine_path
        )
    assert counts == dict.fromkeys(ingest.OUTCOMES, 0) | {
        "archived": 1,
        "invalid_utf8": 1,
        "tombstone": 1,
    }
    assert_rows_equal(
        spark.read.parquet(quarantine_path),
        [
            ("candles", 0, 1, session_time(6), b"\xff", "invalid_utf8"),
            ("candles", 0, 2, session_time(6), None, "tombstone"),
        ],
    )


def test_recovery_reprocesses_quarantine_table_in_place(spark, tmp_path, archive):
    log = deliver(spark, tmp_path / "log", messages([payload(open="5"), b"\xff"]))
    quarantine_path = str(tmp_path / "quarantine")
    ingest.archive_with_quarantine(log, "candles", archive, quarantine_path)
    recovered_df = ingest.recover_rejected(
        spark.read.parquet(quarantine_path),
        str(tmp_path / "recovered"),
        quarantine_path,
    )
    assert_rows_equal(recovered_df.select("offset", "open"), [(0, 5.0)])
    assert_rows_equal(
        spark.read.parquet(quarantine_path).select("offset", "value"), [(1, b"\xff")]
    )


def test_backfill_quarantines_records_with_invalid_candle_keys(
    spark, tmp_path, archive
):
    def make_record(offset, code, price):
        return (
            "backfill",
            0,
            offset,
            0,
            format_timestamp(session_time(0)),
            format_timestamp(session_time(5)),
            code,
            *archive_row(price=price)[1:6],
        )

    records_df = make_dataframe(
        spark,
        [
            make_record(0, "000100", 1.0),
            make_record(1, "000100", 2.0),
            make_record(2, "", 3.0),
        ],
        RECORDS_SCHEMA,
    )
    upkeep.merge_backfill(records_df, archive, str(tmp_path / "quarantine"))
    assert_rows_equal(archive.read(), make_rows_with_prices(2))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")), [make_record(2, "", 3.0)]
    )


def test_incremental_runs_process_each_offset_exactly_once(spark, tmp_path, archive):
    log = deliver(
        spark,
        tmp_path / "log",
        messages(make_payloads_with_prices(1, 1, 3, 4), 10)
        + messages(make_payloads_with_prices(5), partition=1),
    )

    def run(end_offsets=None):
        return IncrementalArchiver(
            log, "candles", archive, str(tmp_path / "progress")
        ).run(end_offsets)

    assert [run({0: 12, 1: None}), run({0: 12}), run({0: 11}), run()] == [2, 0, 0, 3]
    assert_rows_equal(archive.read(), make_rows_with_prices(1, 1, 3, 4, 5))


def test_incremental_run_does_not_skip_offsets_missing_from_lagging_log(
    spark, tmp_path, archive
):
    log = deliver(spark, tmp_path / "log", messages(make_payloads_with_prices(1)))
    archiver = IncrementalArchiver(log, "candles", archive, str(tmp_path / "progress"))
    assert archiver.run({0: 2, 1: 1}) == 1
    deliver(
        spark,
        tmp_path / "log",
        messages(make_payloads_with_prices(2, 3), 1)
        + messages(make_payloads_with_prices(4), partition=1),
    )
    assert archiver.run({0: 2, 1: 1}) == 2
    assert_rows_equal(archive.read(), make_rows_with_prices(1, 2, 4))


@pytest.mark.parametrize("rows_landed", [False, True])
def test_incremental_run_resumes_after_interruption(
    spark, tmp_path, archive, monkeypatch, rows_landed
):
    log = deliver(spark, tmp_path / "log", messages(make_payloads_with_prices(1, 1, 3)))
    archiver = IncrementalArchiver(log, "candles", archive, str(tmp_path / "progress"))
    original_append = archive.append_once

    def failing_append(df, marker_path, vet):
        if rows_landed:
            original_append(df, marker_path, vet=vet)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(archive, "append_once", failing_append)
        archiver.run({0: 2})
    archiver.run({0: 3})
    assert archiver.positions() == {0: 3}
    assert_rows_equal(archive.read(), make_rows_with_prices(1, 1, 3))


@pytest.mark.parametrize(
    "mode, expected", [("touched", 2), ("latest", 1), ("append", 2)]
)
def test_cli_modes_archive_expected_row_count(spark, tmp_path, archive, mode, expected):
    settings = Settings(
        "candles",
        archive.path,
        log_path=deliver(
            spark, tmp_path / "log", messages(make_payloads_with_prices(1, 2))
        ).path,
    )
    assert (
        command.run(spark, settings, mode, str(tmp_path / "progress"))
        == archive.read().count()
        == expected
    )


def test_cli_propagates_job_failure_and_stops_session(monkeypatch):
    session = Mock()
    monkeypatch.setattr(command, "build_session", lambda *_: session)
    monkeypatch.setattr(command, "run", Mock(side_effect=OSError("the store is down")))
    with pytest.raises(OSError, match="the store is down"):
        command.main(
            [], {"TOPIC_NAME": "candles", "LOG_PATH": "/log", "MINIO_PATH": "/archive"}
        )
    session.stop.assert_called_once()


def test_cli_runs_with_only_environment_variables(spark, tmp_path, archive):
    log = deliver(spark, tmp_path / "log", messages(make_payloads_with_prices(1)))
    environment = {
        "TOPIC_NAME": "candles",
        "LOG_PATH": log.path,
        "MINIO_PATH": archive.path,
        "SPARK_URL": "local[2]",
        "CHECKPOINT_DIR": str(tmp_path / "shared"),
        "PYTHONPATH": str(Path(candlehouse.__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell",
    }
    result = subprocess.run(
        [sys.executable, "-m", "candlehouse"],
        env=os.environ | environment,
        cwd=tmp_path,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0 and "archived 1 rows" in result.stdout, result.stderr
    assert_rows_equal(archive.read(), make_rows_with_prices(1))
