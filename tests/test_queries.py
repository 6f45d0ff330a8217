"""Tests for deterministic queries against their DuckDB reference SQL, and for all queries on empty tables."""

import pytest

from candlehouse.errors import EmptyInputError
from candlehouse.queries import __main__ as command
from candlehouse.queries import (
    archiving,
    audit,
    estimates,
    live,
    market,
    load_reference_sql,
    steps,
    upkeep,
)
from candlehouse.queries.catalogue import get_all_queries, discover_queries
from tests.builders import write_data_folder, make_message, payload
from tests.comparing import assert_matches_sql, to_sorted_rows
from tests.odd_data import make_edge_case_tables


def make_query_params(*modules):
    return [
        pytest.param(query, id=name)
        for name, query in discover_queries(*modules).items()
    ]


EXACT_QUERIES = make_query_params(archiving, steps, audit, upkeep, market, live)

# These queries overwrite the entire archive, so they reject empty input.
QUERIES_REQUIRING_INPUT = {
    archiving.archive_topic,
    archiving.write_records_archive,
    archiving.archive_latest_versions,
    archiving.object_store_target,
}


def check_against_sql(spark, query, data_dir):
    result_df = query(spark, data_dir)
    # A replayed message has many valid serializations, so compare the decoded fields instead of the raw bytes.
    comparable_df = (
        result_df.drop("value")
        if query is archiving.replay_archive_to_topic
        else result_df
    )
    assert_matches_sql(comparable_df, load_reference_sql(query), data_dir)


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "query", make_query_params(archiving, audit, upkeep, market, live, estimates)
)
def test_query_handles_empty_tables(spark, empty_folder, side_by_side, request, query):
    def check(query):
        if query in QUERIES_REQUIRING_INPUT:
            with pytest.raises(EmptyInputError):
                query(spark, empty_folder)
        elif query is estimates.approx_distinct_candles:
            assert to_sorted_rows(query(spark, empty_folder)) == [("all", 0, 0)]
        elif query is archiving.archive_with_quarantine:
            assert [
                count for _, count in to_sorted_rows(query(spark, empty_folder))
            ] == [0] * 7
        else:
            assert to_sorted_rows(query(spark, empty_folder)) == []

    side_by_side(request.node, check)


def test_archive_available_now_includes_messages_with_null_timestamp(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        candle_log=[make_message(payload(), 0, time=None), make_message(payload(), 1)],
    )
    assert archiving.archive_available_now(spark, data_dir).count() == 2


def test_cli_lists_all_queries_with_descriptions(capsys):
    command.main([])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(get_all_queries())


def test_cli_writes_query_result(spark, odd_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda: spark)
    command.main(["offset_ranges", odd_folder, "--output", str(tmp_path / "result")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        load_reference_sql(audit.offset_ranges),
        odd_folder,
    )
