"""Tests for the archiving stream's counts and progress files. Crashes and file corruption are simulated."""

import os
import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from candlehouse.operators.feed import count_accepted_and_rejected
from candlehouse.operators.offsets import Tally
from candlehouse.schemas import ARCHIVE_SCHEMA
from candlehouse.sources.archive import Archive
from candlehouse.sources.log import FileLog
from candlehouse.sources.receipts import BatchCommitMarker
from candlehouse.streaming.archiving import ArchiveAppender
from candlehouse.streaming.ledger import ENTRIES_PER_FOLDER, Counts, Ledger
from tests.builders import (
    archive_row,
    session_time,
    deliver,
    make_dataframe,
    messages,
    payload,
)
from tests.comparing import assert_rows_equal
from tests.odd_data import make_edge_case_log

CRASH_POINTS = {
    "before any row lands": (Archive, "_append", False),
    "before the receipt": (BatchCommitMarker, "finish", False),
    "before the ledger": (Ledger, "record", False),
    "before the commit": (Ledger, "record", True),
}


def make_job(spark, base_dir):
    return ArchiveAppender(
        Archive(spark, str(base_dir / "archive")),
        str(base_dir / "checkpoint"),
        "candles",
    )


@pytest.mark.parametrize("crash", CRASH_POINTS)
def test_counts_reconcile_after_crash_at_any_point(spark, tmp_path, monkeypatch, crash):
    target_class, method_name, crash_after_call = CRASH_POINTS[crash]
    log_rows = random.Random(0).sample(make_edge_case_log(count=120), 122)
    batches = []
    original_method = getattr(target_class, method_name)

    def simulate_crash(*args):
        if crash_after_call:
            original_method(*args)
        raise RuntimeError("stopped for the test")

    job = make_job(spark, tmp_path)
    with job.reporting(batches.append):
        run_counts = [job.run(deliver(spark, tmp_path / "log", log_rows[:50]))]
        source = deliver(spark, tmp_path / "log", log_rows[50:])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(target_class, method_name, simulate_crash)
            make_job(spark, tmp_path).run(source)
        run_counts += [make_job(spark, tmp_path).run(source) for _ in range(2)]

    expected = tuple(
        count_accepted_and_rejected(source.topic("candles"))
        .agg(F.sum("accepted"), F.sum("rejected"))
        .first()
    )
    assert (
        Counts.total(run_counts) == Counts.total(batches) == expected
        and min(expected) > 0
    )
    assert [(report.batch, report.accepted, report.rejected) for report in batches] == [
        (0, *run_counts[0]),
        (1, *run_counts[1]),
    ]
    assert run_counts[2] == (0, 0) and job.read().count() == expected[0]
    aggregations = (
        F.sum("accepted"),
        F.sum("rejected"),
        F.min("first_offset"),
        F.max("last_offset"),
    )
    assert_rows_equal(
        job.ledger.totals(),
        job.ledger.entries().groupBy("partition").agg(*aggregations).collect(),
    )


def test_totals_read_only_the_latest_entry(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    last_batch_id = ENTRIES_PER_FOLDER
    assert ledger.totals().isEmpty() and ledger.entries().isEmpty()
    ledger.record(
        last_batch_id - 2, [Tally(0, 2, 1, 10, 14), Tally(1, 0, 1, 2**33, 2**33)]
    )
    ledger.record(last_batch_id - 1, [])
    for tally in (Tally(0, 1, 0, 3, 3), Tally(0, 99, 0, 0, 99)):
        ledger.record(last_batch_id, [tally])
    assert ledger.counts(last_batch_id - 1) == (0, 0) and ledger.entries().count() == 3
    for older_entry_path in sorted(tmp_path.rglob("[!.]*.json"))[:-1]:
        older_entry_path.write_text("damaged")
    assert_rows_equal(ledger.totals(), [(0, 3, 1, 3, 14), (1, 0, 1, 2**33, 2**33)])


def test_commit_markers_do_not_accumulate_and_tolerate_truncation(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    marker_dir = tmp_path / "receipt"

    def append(batch_id):
        return archive.append_once(
            make_dataframe(spark, [archive_row()], ARCHIVE_SCHEMA),
            str(marker_dir),
            batch_id,
        )

    def truncate_marker(name):
        (marker_dir / f".{name}.crc").unlink()
        (marker_dir / name).write_text('{"batch": ')

    assert [append(batch_id) for batch_id in (0, 1, 1, 0, 2)] == [1, 1, 0, 0, 1]
    truncate_marker("landed")
    assert append(2) == 0
    truncate_marker("begun")
    assert append(3) == 1 and archive.read().count() == 4
    assert sorted(path.name for path in marker_dir.glob("[!.]*")) == ["begun", "landed"]


def test_retry_lists_only_day_partitions_in_its_batch(spark, tmp_path, monkeypatch):
    archive = Archive(spark, str(tmp_path / "archive"))
    marker_dir = tmp_path / "receipt"
    listed_paths = []
    archive.replace(
        make_dataframe(
            spark,
            [archive_row(end=session_time(5, days)) for days in range(4)],
            ARCHIVE_SCHEMA,
        )
    )
    batch_df = make_dataframe(
        spark, [archive_row(end=session_time(10, 2))], ARCHIVE_SCHEMA
    )
    original_load = archive._load
    archive.append_once(batch_df, str(marker_dir))
    (marker_dir / "landed").unlink()
    monkeypatch.setattr(archive, "branches", None)
    monkeypatch.setattr(
        archive,
        "_load",
        lambda paths, **options: listed_paths.extend(paths)
        or original_load(paths, **options),
    )
    assert archive.append_once(batch_df, str(marker_dir)) == 0
    assert listed_paths == [archive.folder([2024, 12, 18])]


@pytest.mark.parametrize(
    ("remember", "accepted"), [({}, 1), ({"remember": timedelta(days=30)}, 0)]
)
def test_stream_skips_old_files_only_when_max_file_age_is_set(
    spark, tmp_path, remember, accepted
):
    job = make_job(spark, tmp_path)
    log = FileLog(spark, str(tmp_path / "log"), **remember)
    deliver(spark, Path(log.path), messages([payload()]))
    job.run(log)
    deliver(spark, Path(log.path), messages([payload()], 1))
    os.utime(Path(log.path, "part-1.parquet"), (10**9, 10**9))
    assert job.run(log).accepted == accepted
