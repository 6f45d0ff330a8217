"""Tests for configuring separate archive, log and checkpoint stores from the environment. Hosts and keys are fake."""

import pytest

from candlehouse.errors import SettingsError
from candlehouse.settings import Settings
from candlehouse.sources.object_store import S3_PACKAGE, StoreAccess

PATHS = {
    "MINIO_PATH": "s3a://market/candles",
    "LOG_PATH": "s3a://raw/log",
    "CHECKPOINT_DIR": "s3a://work/spark",
}
JOB = {"TOPIC_NAME": "candles", **PATHS}


def store(prefix, url):
    return {
        f"{prefix}_URL": url,
        f"{prefix}_ACCESS_KEY": f"{prefix}-key",
        f"{prefix}_SECRET_KEY": "made-up-secret",
    }


ARCHIVE_STORE = store("MINIO", "http://a.test")
LOG_STORE = store("LOG_STORE", "https://b.test")
THREE_STORES = (
    JOB | ARCHIVE_STORE | LOG_STORE | store("CHECKPOINT_STORE", "http://c.test")
)


def test_each_path_resolves_to_its_configured_store(spark):
    settings = Settings.from_environment(THREE_STORES)
    session = spark.newSession()
    for name, value in settings.spark_settings().items():
        if name.startswith("spark.hadoop."):
            session.conf.set(name.removeprefix("spark.hadoop."), value)
    assert [StoreAccess.of(session, path) for path in PATHS.values()] == [
        ("http://a.test", "MINIO-key", True, False),
        ("https://b.test", "LOG_STORE-key", True, True),
        ("http://c.test", "CHECKPOINT_STORE-key", True, False),
    ]
    assert "made-up-secret" not in repr(settings)


def test_log_store_does_not_override_cluster_defaults_for_other_buckets():
    settings = Settings.from_environment(JOB | LOG_STORE).spark_settings()
    assert settings["spark.jars.packages"] == S3_PACKAGE
    assert all(".bucket.raw." in name for name in settings if ".s3a." in name)


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (
            {"LOG_STORE_SECRET_KEY": ""},
            "missing environment variables: LOG_STORE_SECRET_KEY",
        ),
        ({"LOG_PATH": "/data/log"}, "LOG_STORE_URL needs a LOG_PATH"),
        ({"CHECKPOINT_DIR": ""}, "CHECKPOINT_STORE_URL needs a CHECKPOINT_DIR"),
        ({"LOG_PATH": "s3a://market/log"}, "bucket market of LOG_PATH"),
        ({"CHECKPOINT_DIR": "s3a://raw/spark"}, "bucket raw of CHECKPOINT_DIR"),
    ],
)
def test_rejects_invalid_store_settings_before_spark_starts(change, complaint):
    with pytest.raises(SettingsError, match=complaint):
        Settings.from_environment(THREE_STORES | change)
