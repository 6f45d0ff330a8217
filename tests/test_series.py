"""Tests that the code paths for skewed keys and long histories match simple reference implementations."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from candlehouse.operators import indicators, versions
from candlehouse.operators.decode import accepted
from candlehouse.operators.joins import join_lookup
from candlehouse.operators.series import CHUNK_ROWS, with_running_aggregate
from candlehouse.queries import audit, load_reference_sql
from candlehouse.schemas import LONG, STRING, build_schema
from candlehouse.sources.tables import Tables
from tests.builders import (
    archive_row,
    session_time,
    make_bars,
    write_data_folder,
    make_dataframe,
    make_message,
    payload,
    slot_end,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, to_sorted_rows
from tests.odd_data import make_edge_case_log


@pytest.mark.parametrize("exclusive", [False, True])
def test_running_sum_accumulates_across_blocks(spark, exclusive):
    rng = random.Random(1)
    series = {
        key: [
            (position, rng.randrange(9))
            for position in sorted(rng.sample(range(-500, 500), 60))
        ]
        for key in ("a", "", None)
    }
    schema = build_schema(key=STRING, place=LONG, value=LONG)
    block = F.shiftright("place", 5)
    df = make_dataframe(
        spark, [(key, *pair) for key in series for pair in series[key]], schema
    )
    result_df = with_running_aggregate(
        df,
        "sum",
        F.sum,
        F.col("value"),
        keys=["key"],
        order=["place"],
        block=block,
        exclusive=exclusive,
    )

    expected = []
    for key, pairs in series.items():
        sums = list(itertools.accumulate(value for _, value in pairs))
        expected += [
            (key, *pair, total)
            for pair, total in zip(pairs, [None, *sums] if exclusive else sums)
        ]
    assert_rows_equal(result_df, expected)


@pytest.fixture(scope="module")
def long_history(tmp_path_factory):
    """Write price histories sized around chunk boundaries, with one flat for over a chunk and one flat throughout."""
    rng, rows = random.Random(2), []
    lengths = {
        "long": 3 * CHUNK_ROWS + 5,
        "exact": CHUNK_ROWS,
        "flat": CHUNK_ROWS + 1,
        "short": 15,
        "one": 1,
    }
    for code, length in lengths.items():
        price = 50_000.0
        for index in range(length):
            is_flat = code == "flat" or 700 < index < 800 + CHUNK_ROWS
            price += 0 if is_flat else rng.choice([-50, -10, 0, 10, 50])
            rows.append(archive_row(code, slot_end(index), price))
    return write_data_folder(tmp_path_factory.mktemp("long"), candle_archive=rows)


def test_short_period_emas_match_recursive_formula(spark):
    closes = [101.0 + 7 * (index * index % 13) for index in range(700)]
    periods = [1, 2, 3, 26]
    bars = make_bars(
        spark,
        [
            archive_row(end=slot_end(index), price=close - 1)
            for index, close in enumerate(closes)
        ],
    )
    emas, expected = [closes[0]] * len(periods), []
    for index, close in enumerate(closes):
        emas = [
            ema + 2 / (period + 1) * (close - ema) for ema, period in zip(emas, periods)
        ]
        expected.append(("000100", slot_end(index), *emas))
    assert_rows_equal(indicators.compute_emas(bars, periods), expected)
    with pytest.raises(ValueError):
        indicators.compute_emas(bars, lengths=[0])


def test_version_history_for_hot_key_is_built_in_blocks(spark, tmp_path):
    rng = random.Random(3)
    hot_key_messages = [
        make_message(payload(price=rng.choice([1.0] * 6 + [2.0])), offset, partition=9)
        for offset in range(400)
    ]
    data_dir = write_data_folder(
        tmp_path, candle_log=make_edge_case_log() + hot_key_messages
    )
    history_df = versions.build_version_history(
        accepted(Tables(spark, data_dir).feed), max_messages_per_task=12
    )
    assert_matches_sql(
        history_df, load_reference_sql(audit.candle_version_history), data_dir
    )


def test_point_in_time_read_returns_version_as_of_timestamp(spark, tmp_path):
    log = [
        make_message(payload(price=price), offset, time=session_time(offset))
        for offset, price in enumerate([1.0, 1.0, 2.0, 1.0])
    ]
    history_df = versions.build_version_history(
        accepted(Tables(spark, write_data_folder(tmp_path, candle_log=log)).feed)
    )
    as_of_versions = [
        to_sorted_rows(
            versions.get_versions_as_of(history_df, session_time(minute)).select(
                "version"
            )
        )
        for minute in (-1, 1, 2, 9)
    ]
    assert as_of_versions == [[], [(1,)], [(2,)], [(3,)]]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_above_broadcast_limit_matches_regular_join(spark, how):
    facts_df = make_dataframe(
        spark,
        list(enumerate(["hot"] * 50 + ["cold", "none", None])),
        build_schema(id=LONG, key=STRING),
    )
    lookup_df = make_dataframe(
        spark,
        [("hot", 1), ("cold", 2), ("cold", 3), ("unused", 4)],
        build_schema(key=STRING, value=LONG),
    )
    salted_df = join_lookup(
        facts_df,
        lookup_df,
        ["key"],
        spread_by=F.col("id"),
        how=how,
        max_broadcast_rows=3,
    )
    assert_rows_equal(salted_df, to_sorted_rows(facts_df.join(lookup_df, "key", how)))
