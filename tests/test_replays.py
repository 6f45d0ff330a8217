"""Tests that a replay must reach its end offsets before overwriting data. The broker and its failures are simulated."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from candlehouse.errors import IncompleteReadError
from candlehouse.operators.layout import build_classified_archive_rows
from candlehouse.plans import ingest
from candlehouse.plans.incremental import IncrementalArchiver
from candlehouse.plans.replays import Replay
from candlehouse.schemas import ARCHIVE_SCHEMA, LONG, OFFSET_MARKS_SCHEMA
from candlehouse.sources.archive import Archive
from candlehouse.storage import shared_folder, stage
from tests.builders import (
    archive_row,
    session_time,
    deliver,
    make_dataframe,
    make_message,
    messages,
    payload,
)
from tests.comparing import assert_rows_equal
from tests.stubs import StubConsumer

DAY = date(2024, 12, 16)
JOBS = {
    "replace": ingest.archive_topic,
    "latest": ingest.archive_latest_versions,
    "touched": ingest.archive_touched_folders,
    "period": lambda *args: ingest.archive_period(*args, DAY, DAY),
    "quarantine": lambda *args: ingest.archive_with_quarantine(
        *args, f"{args[-1].path}/quarantine"
    ),
    "new_key": lambda *args: ingest.archive_with_new_column(
        *args, "volume", LONG, date.min
    ),
}


@pytest.fixture
def archive(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.replace(make_dataframe(spark, [archive_row(price=7.0)], ARCHIVE_SCHEMA))
    return archive


@pytest.fixture
def broker(spark, tmp_path):
    def make_log(served_offsets, updated_watermarks, **options):
        """Build a two-partition log of offsets 0 to 3. On read, partition 1 uses the given offsets and watermarks."""
        consumer = StubConsumer({"candles": {0: (0, 4), 1: (0, 4)}})
        rows = messages([payload()] * 3 + [None]) + [
            make_message(payload(), offset, 1) for offset in served_offsets
        ]
        log = consumer.log(**options)
        file_log = deliver(spark, tmp_path / "log", rows)

        def read(topic, ranges):
            consumer.marks["candles"] = {
                0: (0, 4),
                **({1: updated_watermarks} if updated_watermarks else {}),
            }
            return file_log.read(topic, ranges)

        log.read = read
        return log

    return make_log


@pytest.mark.parametrize("job", JOBS)
def test_truncated_partition_fails_job_without_leaving_files(
    spark, archive, broker, job
):
    def list_files():
        directories = (archive.path, urlparse(shared_folder(spark)).path)
        return {
            path
            for directory in directories
            for path in Path(directory).rglob("*")
            if path.is_file()
        }

    files_before = list_files()
    with pytest.raises(IncompleteReadError, match=r"their end: 1 \(from 2 up to 4\)$"):
        JOBS[job](broker([0, 1], (0, 2)), "candles", archive)
    assert list_files() == files_before
    assert_rows_equal(archive.read(), [archive_row(price=7.0)])


@pytest.mark.parametrize(
    ("served", "marks_by_then", "transactional"),
    [
        ([], None, False),
        ([], (0, 0), False),
        ([0, 1, 2], (0, 4), False),
        ([0, 1], (0, 2), True),
    ],
    ids=[
        "partition gone",
        "partition emptied",
        "read ended early",
        "truncated despite transactions",
    ],
)
def test_replay_raises_when_end_offset_is_not_reached(
    archive, broker, served, marks_by_then, transactional
):
    replay = Replay.of_topic(
        broker(served, marks_by_then, transactional=transactional), "candles"
    )
    with pytest.raises(IncompleteReadError):
        ingest.archive_replay(replay, archive)
    assert [partition.state for partition in replay.partitions] == ["complete", "short"]


@pytest.mark.parametrize(
    ("served", "marks_by_then", "transactional", "warning"),
    [
        ([2, 3], (2, 4), False, "low offsets: {1: 2}"),
        ([], (4, 4), False, "offsets 0 up to 4 are not retained"),
        ([0, 1, 2], (0, 4), True, ""),
        ([0, 2, 5], (0, 6), False, ""),
    ],
    ids=["low offset moved", "all expired", "ends in a marker", "hole at the end"],
)
def test_tolerated_offset_gaps_do_not_fail_job(
    archive, broker, caplog, served, marks_by_then, transactional, warning
):
    count = ingest.archive_topic(
        broker(served, marks_by_then, transactional=transactional), "candles", archive
    )
    assert count == archive.read().count() == 3 + sum(offset < 4 for offset in served)
    logged_warnings = "".join(
        record.getMessage()
        for record in caplog.records
        if record.levelname == "WARNING"
    )
    assert warning in logged_warnings and bool(logged_warnings) == bool(warning)


def test_verification_ignores_messages_arriving_after_read(spark, tmp_path):
    log = deliver(spark, tmp_path, messages([payload()] * 2))
    replay = Replay.of_run(
        log,
        make_dataframe(
            spark, [(session_time(1), "candles", 0, 0, 3)], OFFSET_MARKS_SCHEMA
        ),
        "candles",
        session_time(1),
    )
    staged_df = stage(build_classified_archive_rows(replay.messages(), {}))
    deliver(spark, tmp_path, messages([payload()] * 2, 2))
    with pytest.raises(IncompleteReadError):
        replay.verify(staged_df)


def test_incomplete_incremental_run_does_not_skip_offsets(
    spark, tmp_path, archive, broker
):
    progress_path = str(tmp_path / "progress")
    with pytest.raises(IncompleteReadError):
        IncrementalArchiver(
            broker([0, 1], (0, 2)), "candles", archive, progress_path
        ).run()
    assert archive.read().count() == 1
    complete_log = deliver(
        spark, tmp_path / "log", messages([payload()] * 2, 2, partition=1)
    )
    assert (
        IncrementalArchiver(complete_log, "candles", archive, progress_path).run() == 7
    )


def test_incomplete_nightly_run_does_not_affect_other_runs(
    spark, tmp_path, archive, caplog
):
    log = deliver(spark, tmp_path / "log", messages([payload(), payload(), b"{"], 5))
    nightly_runs = [
        [(0, 3, 6), (1, None, 4)],
        [(0, 5, 8), (1, 0, 1)],
        [(0, 7, 8), (1, 2, 2)],
        [(0, 5, 8)],
    ]
    watermarks_df = make_dataframe(
        spark,
        [
            (session_time(index), "candles", *watermarks)
            for index, run in enumerate(nightly_runs)
            for watermarks in run
        ],
        OFFSET_MARKS_SCHEMA,
    )
    assert list(
        ingest.archive_verified_runs(log, watermarks_df, "candles", archive)
    ) == [
        (
            session_time(0),
            [(0, "complete", 1, 0, 2), (1, "left_out", 0, 0, None)],
            True,
            1,
        ),
        (
            session_time(1),
            [(0, "complete", 2, 1, 0), (1, "short", 0, 0, None)],
            False,
            1,
        ),
        (
            session_time(2),
            [(0, "complete", 0, 1, 0), (1, "empty", 0, 0, None)],
            False,
            1,
        ),
        (session_time(3), [(0, "complete", 2, 1, 0)], True, 2),
    ]
    assert (
        "partitions [1] have no marks" in caplog.text
        and "their end: 1 (from 0 up to 1)" in caplog.text
    )
