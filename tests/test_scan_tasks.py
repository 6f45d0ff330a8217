"""Tests for the parallelism of the source scan during an archive write."""

from pyspark.sql import functions as F

from candlehouse.operators.layout import build_classified_archive_rows
from candlehouse.sources.archive import Archive
from tests.builders import deliver, messages, payload


def test_multi_file_log_is_decoded_with_multiple_tasks_per_core(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    task_ids = set()
    for offset in range(4 * cores):
        log = deliver(spark, tmp_path / "log", messages([payload()], offset))
    df = build_classified_archive_rows(log.messages, {}).withColumn(
        "task", F.spark_partition_id()
    )
    archive = Archive(spark, str(tmp_path / "archive"))
    original_conf = spark.conf.getAll
    assert (
        archive.replace(
            df,
            vet=lambda staged_df: task_ids.update(staged_df.select("task").collect()),
        )
        == 4 * cores
    )
    assert len(task_ids) >= 2 * cores and spark.conf.getAll == original_conf
