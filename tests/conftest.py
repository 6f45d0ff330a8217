import os
import sys
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

# Without its native library, Hadoop spawns a process for each local file. On Linux, vfork halves the launch time.
JVM_LAUNCH_OPTIONS = (
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)
JVM_TUNING_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Tests run thousands of tiny jobs, so they benefit from fast JIT compilation and larger code caches.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": f"{JVM_TUNING_OPTIONS} {JVM_LAUNCH_OPTIONS}",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a SparkSession in a time zone far from UTC and Seoul to expose any dependence on the session time zone."""
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=FAST_STARTUP_CONF)
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root folder of the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module")
def side_by_side(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[[pytest.Item, Callable], object]]:
    """Run a check concurrently for all selected cases of a parametrized test, and return each case's own result.

    Jobs on a few rows mostly wait for Spark's scheduler, so running them sequentially leaves the cores idle.
    """
    futures: dict[str, Future] = {}

    def get_result(test_case: pytest.Item, check: Callable) -> object:
        if test_case.nodeid not in futures:
            for item in request.session.items:
                if (
                    item.module is test_case.module
                    and item.originalname == test_case.originalname
                ):
                    futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        return futures[test_case.nodeid].result()

    pool = ThreadPoolExecutor(6)
    yield get_result
    pool.shutdown(cancel_futures=True)
