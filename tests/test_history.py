"""Tests for replaying the archive to a topic and backtesting on archived data. All prices are synthetic."""

import json

from candlehouse.operators.backtest import simulate_breakout_trades
from candlehouse.plans.republish import replay_archive
from candlehouse.schemas import ARCHIVE_SCHEMA, LOG_SCHEMA
from candlehouse.sources.log import FileLog
from tests.builders import (
    archive_row,
    session_time,
    make_bars,
    make_dataframe,
    payload,
    slot_end,
)
from tests.comparing import assert_rows_equal


def test_replay_writes_each_stock_to_one_partition_in_time_order(spark, tmp_path):
    candles = [
        (code, session_time(end), label)
        for code in ("000100", 'a"b', "종목")
        for end in (5, 70)
        for label in ("1m", "5m")
    ]
    rows = [archive_row(code, end, label=label) for code, end, label in candles]
    skipped_rows = [
        rows[0],
        archive_row(None),
        archive_row(label="5M"),
        archive_row(price=99.0),
    ]
    log = FileLog(spark, str(tmp_path / "log"))
    assert replay_archive(
        make_dataframe(spark, rows[::-1] + skipped_rows, ARCHIVE_SCHEMA),
        log,
        partitions=2,
    ) == (12, 4)
    assert spark.read.parquet(log.path).schema == LOG_SCHEMA
    replayed = sorted(
        log.messages.toArrow().to_pylist(), key=lambda msg: (msg["key"], msg["offset"])
    )
    assert [json.loads(msg["value"]) for msg in replayed] == [
        json.loads(payload(code, end, label=label)) for code, end, label in candles
    ]
    assert [msg["timestamp"] for msg in replayed] == [end for _, end, _ in candles]
    assert len({(msg["key"], msg["partition"]) for msg in replayed}) == 3
    assert len({(msg["partition"], msg["offset"]) for msg in replayed}) == 12


def test_breakout_trades_apply_lookback_stop_loss_and_transaction_cost(spark):
    open_prices = [200.0, 100.0, 110.0, 120.0, 107.0, 130.0, 140.0]
    bars = make_bars(
        spark,
        [
            archive_row(end=slot_end(slot), price=price)
            for slot, price in enumerate(open_prices)
        ],
    )
    assert simulate_breakout_trades(bars).isEmpty()
    stop_exit_factor = 0.9 * 130 / 120
    close_exit_factor = 0.9 * 141 / 140
    assert_rows_equal(
        simulate_breakout_trades(bars, look_back=1, stop_percent=10, cost=0.1),
        [
            (
                "000100",
                slot_end(3),
                slot_end(5),
                120.0,
                130.0,
                stop_exit_factor,
                stop_exit_factor,
            ),
            (
                "000100",
                slot_end(6),
                slot_end(6),
                140.0,
                141.0,
                close_exit_factor,
                stop_exit_factor * close_exit_factor,
            ),
        ],
    )
