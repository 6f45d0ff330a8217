"""A preconfigured SparkSession for the CLI, and utilities that work with any session."""

import sys
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

APP_NAME = "candlehouse"

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Spark's minimum file split size. For a compressed log, one split takes seconds to decode.
_MIN_SPLIT_BYTES = 4 * 2**20

_LISTING_TASKS_PER_CORE = 4

_SETTINGS_LOCK = threading.Lock()

# Per session and config key: the original value, followed by the active overrides, oldest first.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The library also works with any other session."""
    builder = SparkSession.builder.appName(APP_NAME).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL config. No lock is held while the ``with`` body runs.

    Overrides from multiple threads may overlap and exit in any order. The most recent active override takes
    precedence, and the last to exit restores the original value.
    """
    token = object()
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        overrides = _conf_overrides.setdefault((spark, key), {None: previous_value})
        overrides[token] = value
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            del overrides[token]
            if len(overrides) == 1:
                del _conf_overrides[spark, key]
            if (restored_value := next(reversed(overrides.values()))) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, restored_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete shuffle files when their job ends instead of waiting for garbage collection."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def split_codegen(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, split generated code that is too large to JIT-compile and would otherwise be interpreted.

    One example is the offset filter for a topic with many partitions.
    """
    return session_setting(spark, "spark.sql.codegen.hugeMethodLimit", "8000")


def row_limited_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, limit Arrow batches by row count only, unless the session is configured otherwise.

    With any lower byte limit, Spark recomputes the size of the whole batch after every row.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    has_row_limit = (
        int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > 0
    )
    return (
        session_setting(spark, key, spark.conf.get(key, str(2**31 - 1)))
        if has_row_limit
        else nullcontext()
    )


@contextmanager
def sharing_small_files(spark: SparkSession) -> Iterator[None]:
    """Within this context, use fewer tasks to list and scan catalog tables with many small files.

    By default, Spark launches one listing task per directory, up to 10,000, and one scan task for every few files.
    """
    with ExitStack() as stack:
        for key, value in _small_file_scan_settings(spark).items():
            stack.enter_context(session_setting(spark, key, value))
        yield


def table_of_small_files(spark: SparkSession, table_name: str) -> DataFrame:
    """Read a catalog table with the ``sharing_small_files`` settings, regardless of when it is evaluated.

    A scan uses the config of the session that resolved its table, so the table is resolved in a cloned session.
    """
    scan_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _small_file_scan_settings(spark)
    ).items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan_session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    # A union inherits the session of its left side, which binds the result to the caller's session.
    return spark.table(table_name).limit(0).union(scan_session.table(table_name))


def _small_file_scan_settings(spark: SparkSession) -> dict[str, str]:
    listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
        "spark.sql.files.openCostInBytes": "64k",
    }


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow gives the planner an accurate size estimate."""
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate. For a plain scan, this is the total file size."""
    return df._jdf.queryExecution().analyzed().stats().sizeInBytes()


def hide_size_estimate(df: DataFrame) -> DataFrame:
    """Stop the planner from treating ``df`` as small, preserving rows and partitions. Use for high fan-out inputs."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def repartition_small_input(
    df: DataFrame, partition_column: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition an input that is large enough to parallelize but too small for Spark to split across all cores.

    Other inputs are returned unchanged, so large ones are never shuffled. A streaming DataFrame has no size
    estimate, so it needs a batch DataFrame as ``sized_like``.
    """
    reference_df = df if sized_like is None else sized_like
    if reference_df.isStreaming:
        return df
    size_bytes = estimate_size_in_bytes(reference_df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, partition_column)
        if _MIN_SPLIT_BYTES / 4 <= size_bytes < _MIN_SPLIT_BYTES * num_cores
        else df
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
