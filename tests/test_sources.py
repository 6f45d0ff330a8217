"""Tests for sources and settings. All hosts and credentials are fake."""

import itertools
import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from candlehouse.errors import SettingsError
from candlehouse.functions.bounds import MAX_RANGES_IN_FILTER
from candlehouse.plans.ingest import replay_topic
from candlehouse.schemas import LOG_SCHEMA
from candlehouse.settings import Settings
from candlehouse.sources.kafka import KAFKA_PACKAGE, KafkaLog, to_log_schema
from candlehouse.sources.log import OffsetRange
from candlehouse.sources.object_store import S3_PACKAGE, ObjectStore
from candlehouse.storage import RunFolder, scratch, shared_folder, stage
from tests.builders import deliver, make_dataframe, messages, payload
from tests.comparing import assert_rows_equal
from tests.stubs import StubConsumer

ENVIRONMENT = {
    "TOPIC_NAME": "candles",
    "KAFKA_URL": "broker.test:9092",
    "MINIO_PATH": "s3a://bucket/candles",
    "MINIO_URL": "http://store.test:9000",
    "MINIO_ACCESS_KEY": "made-up-access",
    "MINIO_SECRET_KEY": "made-up-secret",
}


@pytest.mark.parametrize("partitions", [2, MAX_RANGES_IN_FILTER + 1])
def test_file_log_reads_exact_offset_ranges(spark, tmp_path, partitions):
    rows = [
        row
        for partition in range(partitions + 1)
        for row in messages([payload()] * 5, partition=partition)
    ]
    log = deliver(spark, tmp_path, rows + messages([payload()] * 5, topic="other"))
    df = log.read(
        "candles", [OffsetRange(partition, 1, 3) for partition in range(partitions)]
    )
    assert df.columns == LOG_SCHEMA.names
    assert_rows_equal(
        df.select("partition", "offset"), itertools.product(range(partitions), (1, 2))
    )


def test_file_log_reports_offsets(spark, tmp_path):
    log = deliver(
        spark, tmp_path, messages([None] * 3, 7, partition=1) + messages([None], 2**32)
    )
    assert log.offsets("candles") == [(0, 2**32, 2**32 + 1), (1, 7, 10)]
    assert log.offsets("unknown") == [] and log.read("candles", []).isEmpty()


def test_kafka_batch_options_pin_start_and_end_offsets_without_committing(spark):
    ranges = [OffsetRange(0, 5, 9), OffsetRange(3, 0, 2**33)]
    options = KafkaLog(spark, "broker.test:9092").batch_options("candles", ranges)
    assert json.loads(options["assign"]) == {"candles": [0, 3]}
    assert json.loads(options["startingOffsets"]) == {"candles": {"0": 5, "3": 0}}
    assert json.loads(options["endingOffsets"]) == {"candles": {"0": 9, "3": 2**33}}
    assert (
        options["kafka.bootstrap.servers"] == "broker.test:9092"
        and options["failOnDataLoss"] == "true"
    )
    assert not any("group" in name or "commit" in name for name in options)


def test_kafka_offsets_handle_empty_partitions_and_unknown_topics():
    consumer = StubConsumer({"candles": {2: (0, 0), 0: (5, 2**33), 1: (7, 7)}})
    assert consumer.log().offsets("candles") == [(0, 5, 2**33), (1, 7, 7), (2, 0, 0)]
    assert consumer.log().offsets("unknown") == []
    assert (
        consumer.closed and consumer.properties["allow.auto.create.topics"] == "false"
    )


def test_failed_offset_lookup_raises_and_closes_consumer():
    consumer = StubConsumer({"candles": {0: None}})
    with pytest.raises(TypeError):
        consumer.log().offsets("candles")
    assert consumer.closed


def test_full_replay_pins_only_end_offsets_to_tolerate_retention():
    log = StubConsumer({"candles": {0: (5, 9), 1: (7, 7)}}).log()
    log.read = log.batch_options
    options = replay_topic(log, "candles")
    assert json.loads(options["startingOffsets"]) == {"candles": {"0": -2}}
    assert (
        json.loads(options["endingOffsets"]) == {"candles": {"0": 9}}
        and options["failOnDataLoss"] == "false"
    )


def test_kafka_streams_start_from_earliest_offsets(spark):
    log = KafkaLog(spark, "broker.test:9092", {"security.protocol": "SSL"})
    options = log.stream_options("candles", "candles_retry")
    assert (options["subscribe"], options["startingOffsets"]) == (
        "candles,candles_retry",
        "earliest",
    )
    assert (
        options["kafka.security.protocol"] == "SSL"
        and "subscribePattern" in log.stream_options()
    )


def test_empty_kafka_ranges_do_not_require_broker(spark):
    df = KafkaLog(spark, "broker.test:9092").read("candles", [OffsetRange(0, 4, 4)])
    assert df.schema == LOG_SCHEMA and df.isEmpty()


def test_kafka_columns_are_renamed_to_match_log_schema(spark):
    assert (
        to_log_schema(
            make_dataframe(spark, [], LOG_SCHEMA).withColumnRenamed(
                "timestamptype", "timestampType"
            )
        ).schema
        == LOG_SCHEMA
    )


@pytest.mark.parametrize(
    "endpoint, tls",
    [("http://h:9000", "false"), ("https://h", "true"), ("h:9000", "true")],
)
def test_tls_is_disabled_only_for_http_endpoints(endpoint, tls):
    assert ObjectStore(
        endpoint, "made-up-access", "made-up-secret"
    ).spark_settings() == {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": "made-up-access",
        "spark.hadoop.fs.s3a.secret.key": "made-up-secret",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": tls,
    }


def test_settings_load_from_environment_and_hide_credentials():
    settings = Settings.from_environment(
        ENVIRONMENT | {"CHECKPOINT_DIR": "s3a://bucket/work", "SPARK_URL": ""}
    )
    assert (settings.topic, settings.target, settings.master) == (
        "candles",
        "s3a://bucket/candles",
        None,
    )
    assert settings.spark_settings()["spark.checkpoint.dir"] == "s3a://bucket/work"
    assert (
        settings.spark_settings()["spark.hadoop.fs.s3a.secret.key"] == "made-up-secret"
    )
    assert "made-up" not in repr(settings)


def test_required_connectors_are_fetched_unless_preinstalled():
    def get_packages(**overrides):
        return (
            Settings.from_environment(ENVIRONMENT | overrides)
            .spark_settings()
            .get("spark.jars.packages")
        )

    assert get_packages() == f"{KAFKA_PACKAGE},{S3_PACKAGE}"
    assert get_packages(KAFKA_URL="", LOG_PATH="/log") == S3_PACKAGE
    assert get_packages(FETCH_CONNECTORS="false") is None


def test_s3_connector_version_matches_hadoop_version(spark):
    assert S3_PACKAGE.endswith(
        ":" + spark._jvm.org.apache.hadoop.util.VersionInfo.getVersion()
    )


@pytest.mark.parametrize(
    "change",
    [
        {"TOPIC_NAME": ""},
        {"MINIO_SECRET_KEY": ""},
        {"KAFKA_URL": ""},
        {"LOG_PATH": "/log"},
    ],
)
def test_rejects_missing_or_conflicting_settings(change):
    with pytest.raises(SettingsError, match=next(iter(change))):
        Settings.from_environment(ENVIRONMENT | change)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    def make_stub_session(conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_stub_session({"spark.checkpoint.dir": "hdfs:///work/"}))
        == "hdfs:///work"
    )
    with pytest.raises(SettingsError):
        shared_folder(make_stub_session({}))


def test_run_folder_removes_only_paths_under_its_root(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with RunFolder(spark, "test", parent=str(tmp_path)) as run_folder:
        assert run_folder.stage(spark.range(3)).count() == 3
        for path in (
            str(tmp_path),
            str(tmp_path / "theirs"),
            run_folder.path("../theirs"),
            run_folder.root + "-other",
        ):
            with pytest.raises(ValueError):
                run_folder.remove(path)
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_staged_files_remain_in_shared_folder_until_scratch_context_exits(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    with scratch(spark):
        staged_file = get_first_input_file(stage(spark.range(3)))
        assert staged_file.exists() and staged_file.is_relative_to(
            urlparse(shared_folder(spark)).path
        )
    assert (
        not staged_file.exists()
        and get_first_input_file(stage(spark.range(3))).exists()
    )
