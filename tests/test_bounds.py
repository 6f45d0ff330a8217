"""Tests for the offset range filter on topics with many partitions."""

from pyspark.sql import functions as F

from candlehouse.functions.bounds import build_offset_filter


def test_offset_outside_all_ranges_is_dropped_without_partition_lookup(spark):
    partition_expr = F.when(F.col("id") < 5, F.col("id").cast("int")).otherwise(
        F.raise_error("looked up")
    )
    log_df = spark.range(20).select(
        partition_expr.alias("partition"), F.col("id").alias("offset")
    )
    filtered_df = log_df.filter(
        build_offset_filter(
            (partition, 0, 4 + partition // 500) for partition in range(1000)
        )
    )
    assert sorted(row.offset for row in filtered_df.select("offset").collect()) == [
        0,
        1,
        2,
        3,
    ]
