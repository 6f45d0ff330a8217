"""Regression tests for scalable physical plans: pruned scans, a single parse, a single scan and no Python UDFs."""

import re
from functools import reduce

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from candlehouse.operators import decode, offsets
from candlehouse.operators.layout import archive_rows
from candlehouse.queries import archiving, audit, market
from candlehouse.schemas import LOG_SCHEMA
from candlehouse.session import repartition_small_input, session_setting
from candlehouse.sources.log import FileLog, OffsetRange
from candlehouse.sources.tables import Tables
from tests.builders import make_arrow_table, messages

# The JVM does not JIT-compile methods above this size, which makes generated code several times slower.
MAX_METHOD_BYTES = 8000


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def get_final_plan(spark, df) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    execution = df._jdf.queryExecution()
    explain_output = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
    return (
        explain_output
        if "== Initial Plan ==" not in explain_output
        else execution.executedPlan().executedPlan().toString()
    )


def get_scan_stats(df) -> tuple[str, int]:
    """Execute the DataFrame and return the log scan's pushed-down filters and output row count."""
    with session_setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return (
        scan.metadata().apply("PushedFilters"),
        scan.metrics().apply("numOutputRows").value(),
    )


def test_decoding_is_a_single_jvm_pass_without_shuffle(spark, folder):
    plan = get_final_plan(
        spark, archive_rows(decode.accepted(Tables(spark, folder).feed))
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert (
        "ReadSchema: struct<value:binary,topic:string>" in plan
        and "EqualTo(topic,candles)" in plan
    )
    assert plan.count('{"guard":1}') == 1 and plan.count("$1,$2,$3") == 1


def test_only_input_too_small_to_split_is_repartitioned(spark, data_root):
    log_df = Tables(spark, str(data_root / "sf0.1")).messages
    large_df = reduce(DataFrame.union, [log_df] * spark.sparkContext.defaultParallelism)
    assert (
        repartition_small_input(log_df, "offset").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_small_input(large_df, "offset") is large_df
    unknown_size_df = spark.createDataFrame([(1,)], "offset long")
    assert repartition_small_input(unknown_size_df, "offset") is unknown_size_df


def test_offset_bounds_are_pushed_down(spark, folder):
    pushed_filters = re.search(
        "PushedFilters: .*",
        get_final_plan(spark, archiving.topic_partition_subset(spark, folder)),
    )[0]
    assert (
        "EqualTo(partition,3)" in pushed_filters
        and "LessThan(offset," in pushed_filters
    )


def test_snapshot_end_offsets_are_pushed_down(spark, folder):
    tables = Tables(spark, folder)
    assert (
        "LessThan(offset,"
        in get_scan_stats(
            offsets.filter_to_latest_end_offsets(tables.messages, tables.marks)
        )[0]
    )


def test_offset_bounds_prune_row_groups_with_200_partitions(spark, tmp_path):
    first_offsets = [partition * 7919 % 200 for partition in range(200)]
    rows = [
        row
        for partition, first_offset in enumerate(first_offsets)
        for row in messages([None] * 200, first_offset, partition=partition)
    ]
    pq.write_table(
        make_arrow_table(rows, LOG_SCHEMA), tmp_path / "log.parquet", row_group_size=50
    )
    ranges = [
        OffsetRange(partition, first_offset + 110, first_offset + 140)
        for partition, first_offset in enumerate(first_offsets)
    ]
    log_df = FileLog(spark, str(tmp_path)).read("candles", ranges)
    pushed_filters, rows_scanned = get_scan_stats(log_df)
    assert (
        "GreaterThanOrEqual(offset," in pushed_filters
        and "LessThan(offset," in pushed_filters
    )
    assert rows_scanned == 200 * 50 and log_df.count() == 200 * 30


@pytest.mark.parametrize(
    "query", [audit.offset_ranges, audit.offset_gaps, audit.read_completeness]
)
def test_offset_audits_prune_payload_column(spark, folder, query):
    assert "value#" not in get_final_plan(spark, query(spark, folder))


@pytest.mark.parametrize(
    "query", [audit.offset_gaps, audit.payload_schema_drift, market.bollinger_bands]
)
def test_large_table_is_scanned_once(spark, folder, query):
    plan = get_final_plan(spark, query(spark, folder))
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*(?:offset|value|window_end)#", plan))
        == 1
    )
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("query", [market.missing_bar_ranges, market.filled_bar_grid])
def test_grids_are_built_only_from_staged_bars(spark, folder, query):
    plan = get_final_plan(spark, query(spark, folder))
    assert not re.search(
        "window_end#|CartesianProduct|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "query", [archiving.read_topic_records, audit.minute_rollup_check]
)
def test_generated_methods_stay_below_jit_size_limit(spark, folder, query):
    df = query(spark, folder)
    df.collect()
    explain_output = spark._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain_output)))
        < MAX_METHOD_BYTES
    )
