"""Tests for exposing the archive as catalog tables, with partition pruning and atomic swaps."""

import shutil
import threading
import uuid
from datetime import date
from pathlib import Path

import pytest

from candlehouse import __main__ as command
from candlehouse.queries.archiving import archive_topic
from candlehouse.schemas import ARCHIVE_SCHEMA
from candlehouse.settings import Settings
from tests.builders import (
    archive_row,
    session_time,
    write_data_folder,
    deliver,
    make_dataframe,
    messages,
    payload,
)
from tests.comparing import assert_rows_equal

OLD_ROWS = [
    archive_row(code, session_time(5, days), 1.0)
    for code in ("000100", "000200")
    for days in range(3)
]
NEW_ROWS = [
    archive_row(code, session_time(5, days), 2.0)
    for code in ("000200", "000300")
    for days in range(2, 4)
]
SINGLE_PARTITION_FILTER = (
    "year = 2024 AND month = 12 AND day = 18 AND stock_code = '000200'"
)


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(spark, values, ARCHIVE_SCHEMA)


@pytest.fixture
def name():
    return f"candles_{uuid.uuid4().hex}"


def count_listed_files(spark, action):
    counter = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    count_before = counter.getCount()
    action()
    return counter.getCount() - count_before


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_archive_topic_result_lists_files_only_in_queried_partitions(spark, tmp_path):
    payloads = [
        payload(code, session_time(5, days), 1.0)
        for code in ("000100", "000200")
        for days in range(3)
    ]
    archive_df = archive_topic(
        spark, write_data_folder(tmp_path, candle_log=messages(payloads))
    )
    assert (
        count_listed_files(
            spark,
            lambda: assert_rows_equal(
                archive_df.filter(SINGLE_PARTITION_FILTER), OLD_ROWS[-1:]
            ),
        )
        == 1
    )


@pytest.mark.parametrize("mode", ["replace", "stream"])
def test_cli_registers_catalog_table_when_configured(spark, tmp_path, name, mode):
    log = deliver(spark, tmp_path / "log", messages([payload(), b"{"]))
    environment = {
        "TOPIC_NAME": "candles",
        "LOG_PATH": log.path,
        "MINIO_PATH": str(tmp_path / "archive"),
    }
    settings = Settings.from_environment(
        environment | {"ARCHIVE_TABLE": f"default.{name}"}
    )
    assert command.run(spark, settings, mode, str(tmp_path / "progress")) == 1
    assert_rows_equal(spark.table(name), [archive_row()])
