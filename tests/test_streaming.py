"""Streaming results do not depend on arrival order, on how the log is split, or on where a run stopped."""

import random
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from candlehouse.operators.versions import latest
from candlehouse.queries import archiving, live, load_reference_sql
from candlehouse.sources.archive import Archive
from candlehouse.sources.tables import Tables
from candlehouse.streaming.archiving import (
    ArchiveAppender,
    ArchiveUpserter,
    CandleDeduplicator,
)
from candlehouse.streaming.closing import CandleFinalizer
from candlehouse.streaming.monitoring import FeedSessions, IngestHealth
from candlehouse.streaming.prices import HourlyBars, LatestPrices, PriceAlerts
from tests.builders import (
    archive_row,
    session_time,
    write_data_folder,
    deliver,
    list_data_files,
    make_message,
    messages,
    payload,
)
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.odd_data import make_edge_case_tables

BOTH_TOPICS = ("candles", "candles_retry")


def make_archive_job_factory(job):
    return lambda tables, path, checkpoint: job(
        Archive(tables.spark, path), checkpoint, "candles"
    )


JOBS = {
    archiving.archive_available_now: make_archive_job_factory(ArchiveAppender),
    live.stream_upsert_archive: make_archive_job_factory(ArchiveUpserter),
    live.stream_dedup_candles: lambda tables, *places: CandleDeduplicator(
        tables.spark, *places, *BOTH_TOPICS
    ),
    live.stream_latest_prices: lambda tables, *places: LatestPrices(
        tables.spark, *places, "candles"
    ),
    live.stream_hourly_bars: lambda tables, *places: HourlyBars(
        tables.spark, *places, "candles"
    ),
    live.stream_final_candles: lambda tables, *places: CandleFinalizer(
        tables.spark, *places, "candles"
    ),
    live.stream_ingest_health: lambda tables, *places: IngestHealth(
        tables.spark, *places
    ),
    live.stream_feed_sessions: lambda tables, *places: FeedSessions(
        tables.spark, *places, "candles"
    ),
    live.stream_price_alerts: lambda tables, *places: PriceAlerts(
        tables.archive, *places, "candles"
    ),
}


def fail_after_batch_write(job):
    """Make the job fail once it has stored a batch, before Spark notes that, so the batch comes again."""
    absorb = job.absorb

    def absorb_and_stop(batch, batch_id):
        absorb(batch, batch_id)
        raise RuntimeError("stopped for the test")

    job.absorb = absorb_and_stop
    return job


def get_table_and_checkpoint_paths(folder):
    return str(folder / "table"), str(folder / "checkpoint")


@pytest.mark.parametrize("query", JOBS, ids=lambda query: query.__name__)
def test_shuffled_instalments_with_a_stop_equal_one_pass(
    spark, tmp_path_factory, side_by_side, request, query
):
    def check(query):
        folder = tmp_path_factory.mktemp(query.__name__)
        rows = make_edge_case_tables(seed=2)
        data_dir = write_data_folder(folder / "data", **rows)
        log = random.Random(3).sample(rows["candle_log"], len(rows["candle_log"]))

        def new_job():
            return JOBS[query](
                Tables(spark, data_dir), *get_table_and_checkpoint_paths(folder)
            )

        new_job().catch_up(deliver(spark, folder / "log", log[:60]))
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            fail_after_batch_write(new_job()).catch_up(
                deliver(spark, folder / "log", log[60:400])
            )
        source = deliver(spark, folder / "log", log[400:])
        new_job().catch_up(source)
        written = list_data_files(folder / "table")
        assert_matches_sql(
            new_job().catch_up(source), load_reference_sql(query), data_dir
        )
        assert list_data_files(folder / "table") == written

    side_by_side(request.node, check)


def test_an_older_version_that_comes_later_rewrites_nothing(spark, tmp_path):
    job = ArchiveUpserter(
        Archive(spark, str(tmp_path / "table")), str(tmp_path / "checkpoint"), "candles"
    )
    job.catch_up(
        deliver(
            spark,
            tmp_path / "log",
            [make_message(payload(price=2.0), 0, time=session_time(9))],
        )
    )
    written = list_data_files(job.archive.path)
    result = job.catch_up(
        deliver(
            spark,
            tmp_path / "log",
            [make_message(payload(price=1.0), 1, time=session_time(8))],
        )
    )
    assert_rows_equal(result, [archive_row(price=2.0)])
    assert list_data_files(job.archive.path) == written


def test_a_new_price_rewrites_only_its_own_bucket(spark, tmp_path):
    job = LatestPrices(spark, *get_table_and_checkpoint_paths(tmp_path), "candles")
    codes = [f"{number:06d}" for number in range(20)]
    job.catch_up(deliver(spark, tmp_path / "log", messages(map(payload, codes))))
    before = list_data_files(job.table.path)
    result = job.catch_up(
        deliver(
            spark,
            tmp_path / "log",
            [make_message(payload(codes[0], session_time(10), 7.0), 20)],
        )
    )
    assert_rows_equal(
        result.select("stock_code", "open"), zip(codes, [7.0] + [100.0] * 19)
    )
    assert len(before) > 4 and len(before - list_data_files(job.table.path)) == 1


def test_a_candle_is_published_once_when_the_clock_passes_its_deadline(spark, tmp_path):
    job = CandleFinalizer(spark, *get_table_and_checkpoint_paths(tmp_path), "candles")

    def send(*timed):
        rows = [
            make_message(
                payload(end=session_time(end), price=price),
                int(price),
                time=session_time(sent),
            )
            for end, sent, price in timed
        ]
        return job.catch_up(deliver(spark, tmp_path / "log", rows)).select(
            "bar_end", "open", "messages"
        )

    assert_rows_equal(
        send((5, 5, 2.0), (15, 15, 3.0)),
        [(session_time(5), 2.0, 1), (session_time(15), 3.0, 1)],
    )
    assert job.closed.read().isEmpty()
    assert_rows_equal(
        send((5, 15, 4.0), (5, 16, 5.0)),
        [(session_time(5), 4.0, 2), (session_time(15), 3.0, 1)],
    )
    assert_rows_equal(
        send((5, 6, 6.0)), [(session_time(5), 4.0, 3), (session_time(15), 3.0, 1)]
    )
    for table, opens in [
        (job.closed, [4.0]),
        (job.late, [5.0]),
        (job.amendments, [6.0]),
    ]:
        assert_rows_equal(table.read().select("open"), [(price,) for price in opens])


@pytest.mark.parametrize("partitions", [1, 2])
def test_one_message_stamped_far_ahead_closes_nothing_early(
    spark, tmp_path, partitions
):
    job = CandleFinalizer(spark, *get_table_and_checkpoint_paths(tmp_path), "candles")

    def send(*timed):
        rows = [
            make_message(
                payload(end=session_time(end)),
                sent,
                sent % partitions,
                time=session_time(sent),
            )
            for end, sent in timed
        ]
        job.catch_up(deliver(spark, tmp_path / "log", rows))
        return sorted(row.messages for row in job.closed.read().collect())

    assert send((5, 5), (5, 6), (5, 100_000)) == []
    assert send((5, 7), (10, 10), (10, 11), (10, 12)) == []
    assert send((25, 25), (25, 26)) == [3, 3] and job.amendments.read().isEmpty()


def test_the_clock_runs_on_one_message_per_partition_and_batch_and_resumes_after_a_pause(
    spark, tmp_path
):
    job = CandleFinalizer(spark, *get_table_and_checkpoint_paths(tmp_path), "candles")

    def send(end, sent):
        rows = [
            make_message(
                payload(end=session_time(end)), sent, partition, time=session_time(sent)
            )
            for partition in range(2)
        ]
        job.start(deliver(spark, tmp_path / "log", rows)).awaitTermination()
        return job.closed.read().count()

    timed = [(5, 5), (20, 20), (20, 100_000), (300, 300), (315, 315)]
    assert [send(*times) for times in timed] == [0, 1, 1, 1, 3]
    assert len(list((tmp_path / "checkpoint" / "clock").glob("[!.]*"))) == 2


def test_the_upserting_stream_has_no_state_and_a_very_late_correction_still_wins(
    spark, tmp_path
):
    job = ArchiveUpserter(
        Archive(spark, str(tmp_path / "table")), str(tmp_path / "checkpoint"), "candles"
    )
    history = [
        make_message(payload(end=session_time(5, day)), day, time=session_time(6, day))
        for day in (0, 400)
    ]
    job.catch_up(deliver(spark, tmp_path / "log", history))
    written = list_data_files(job.winners.path)
    run = job.start(
        deliver(
            spark,
            tmp_path / "log",
            [make_message(payload(price=7.0), 401, time=session_time(0, 401))],
        )
    )
    run.awaitTermination()
    assert_rows_equal(
        job.read(), [archive_row(price=7.0), archive_row(end=session_time(5, 400))]
    )
    assert (
        not run.lastProgress["stateOperators"]
        and len(written & list_data_files(job.winners.path)) == 1
    )


def test_a_late_message_joins_two_sessions_across_midnight(spark, tmp_path):
    job = FeedSessions(spark, *get_table_and_checkpoint_paths(tmp_path), "candles")
    before_midnight = session_time(15 * 60 - 5)
    first, middle, last, apart = (
        before_midnight + timedelta(minutes=minutes) for minutes in (0, 15, 30, 45.001)
    )
    punctual = [
        make_message(payload(), offset, time=time)
        for offset, time in enumerate([first, last, apart])
    ]
    assert job.catch_up(deliver(spark, tmp_path / "log", punctual)).count() == 3
    result = job.catch_up(
        deliver(spark, tmp_path / "log", [make_message(payload(), 3, time=middle)])
    )
    assert_rows_equal(result, [("000100", first, last, 3), ("000100", apart, apart, 1)])


def test_a_job_can_keep_running_and_leaves_the_session_as_it_was(spark, tmp_path):
    settings = spark.conf.getAll
    job = LatestPrices(spark, *get_table_and_checkpoint_paths(tmp_path), "candles")
    running = job.start(
        deliver(spark, tmp_path / "log", [make_message(payload(), 0)]),
        every="100 milliseconds",
    )
    try:
        running.processAllAvailable()
        assert running.isActive and job.read().count() == 1
    finally:
        running.stop()
    assert spark.conf.getAll == settings


def test_a_batch_of_upserts_is_grouped_once_and_its_last_version_wins(
    spark, tmp_path, monkeypatch
):
    grouping = Mock(side_effect=latest)
    monkeypatch.setattr("candlehouse.streaming.archiving.latest", grouping)
    job = ArchiveUpserter(
        Archive(spark, str(tmp_path / "table")), str(tmp_path / "checkpoint"), "candles"
    )
    sent = [
        make_message(payload(price=float(minute)), offset, time=session_time(minute))
        for offset, minute in enumerate((8, 9, 7))
    ]
    assert_rows_equal(
        job.catch_up(deliver(spark, tmp_path / "log", sent)), [archive_row(price=9.0)]
    )
    assert grouping.call_count == 1
