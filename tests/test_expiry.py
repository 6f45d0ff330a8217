"""Tests for concurrent expiry of daily partitions, including a simulated delete failure."""

import shutil
import threading
from datetime import date
from unittest.mock import Mock

import pytest

from candlehouse.plans import upkeep
from candlehouse.schemas import ARCHIVE_SCHEMA
from candlehouse.sources.archive import Archive
from tests.builders import archive_row, session_time, make_dataframe
from tests.comparing import assert_rows_equal

STORED_ROWS = [archive_row(end=session_time(5, days)) for days in range(3)]
CUTOFF = date(2024, 12, 18)


@pytest.fixture
def archive(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.replace(make_dataframe(spark, STORED_ROWS, ARCHIVE_SCHEMA))
    return archive


def test_deletes_expired_partitions_concurrently(archive):
    barrier = threading.Barrier(2, timeout=30)

    def delete(partition_dir):
        barrier.wait()
        shutil.rmtree(partition_dir)

    assert len(upkeep.expire_partitions(archive, CUTOFF, delete, at_once=2)) == 2
    assert_rows_equal(archive.read(), STORED_ROWS[2:])


def test_expiry_propagates_delete_errors_and_uses_calling_thread_by_default(archive):
    with pytest.raises(PermissionError):
        upkeep.expire_partitions(
            archive, CUTOFF, Mock(side_effect=PermissionError), at_once=2
        )
    threads = []
    upkeep.expire_partitions(
        archive, CUTOFF, lambda _: threads.append(threading.current_thread())
    )
    assert threads == [threading.current_thread()] * 2
