"""Tests for multiple object stores in one session. Hosts and keys are fake, and local directories back the buckets."""

import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from functools import partial

import pytest

from candlehouse.errors import SettingsError
from candlehouse.plans.ingest import archive_to_store
from candlehouse.session import eager_shuffle_cleanup, session_setting
from candlehouse.sources.archive import Archive
from candlehouse.sources.log import FileLog
from candlehouse.sources.object_store import ObjectStore, StoreAccess, get_bucket
from candlehouse.storage import Files
from candlehouse.streaming.archiving import ArchiveAppender
from tests.builders import deliver, list_data_files, messages, payload

A = ObjectStore("http://a.test:9000", "key-a", "made-up-a")
STORE_B = ObjectStore("https://b.test", "key-b", "made-up-b")
ACCESS = {
    A: (A.endpoint, "key-a", True, False),
    STORE_B: (STORE_B.endpoint, "key-b", True, True),
}
TIMEOUT_SECONDS = 180


@pytest.fixture
def new_bucket(spark, tmp_path):
    """Yield a factory for ``s3a://`` paths mounted on local directories via Hadoop ViewFs, one client per bucket."""

    def mount_bucket():
        bucket_dir = tmp_path / f"bucket-{uuid.uuid4().hex}"
        bucket_dir.mkdir()
        mount_key = f"fs.viewfs.mounttable.{bucket_dir.name}.link./data"
        stack.enter_context(session_setting(spark, mount_key, bucket_dir.as_uri()))
        return f"s3a://{bucket_dir.name}/data/candles"

    with ExitStack() as stack:
        viewfs_class = "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
        stack.enter_context(session_setting(spark, "fs.s3a.impl", viewfs_class))
        yield mount_bucket


def uses_store_client(spark, path, store):
    return Files(spark, path).made_with(store.bucket_settings(get_bucket(path)))


def test_store_settings_are_scoped_to_bucket():
    settings = A.bucket_settings(get_bucket("s3a://market.eu/candles/x"))
    assert all(name.startswith("fs.s3a.bucket.market.eu.") for name in settings)
    assert settings["fs.s3a.bucket.market.eu.secret.key"] == "made-up-a"


def test_store_settings_apply_only_during_write(spark, tmp_path, monkeypatch):
    def get_hadoop_settings():
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        names = ("endpoint", "secret.key", "connection.ssl.enabled")
        return [hadoop_conf.get(f"fs.s3a.bucket.one.{name}") for name in names]

    def spy_replace(*args, vet):
        observed_settings.append(get_hadoop_settings())
        return original_replace(*args, vet=vet)

    original_conf = spark.conf.getAll
    observed_settings = []
    original_replace = Archive.replace
    monkeypatch.setattr(Archive, "replace", spy_replace)
    log = deliver(spark, tmp_path / "log", messages([payload()] * 2))
    for store in (A, STORE_B):
        assert archive_to_store(
            spark, log, "candles", store, str(tmp_path / "one")
        ) == (ACCESS[store], 2, 1)
        assert observed_settings.pop() == [
            store.endpoint,
            store.secret_key,
            str(store.uses_tls).lower(),
        ]
        assert (
            spark.conf.getAll == original_conf and get_hadoop_settings() == [None] * 3
        )


def test_concurrent_stream_and_batch_job_use_separate_stores(
    spark, tmp_path, new_bucket
):
    stream_path = new_bucket()
    batch_path = new_bucket()
    observed_access = []
    for offset in range(2):
        log = deliver(spark, tmp_path / "log", messages([payload()], offset))
    stream_started = threading.Event()
    batch_job_finished = threading.Event()

    class SpyAppender(ArchiveAppender):
        def absorb(self, batch_df, batch_id):
            stream_started.set()
            super().absorb(batch_df, batch_id)
            assert batch_job_finished.wait(TIMEOUT_SECONDS)
            observed_access.append(
                (
                    StoreAccess.of(spark, stream_path),
                    uses_store_client(spark, stream_path, A),
                )
            )

    def run_batch_job():
        try:
            assert stream_started.wait(TIMEOUT_SECONDS)
            return archive_to_store(spark, log, "candles", STORE_B, batch_path)
        finally:
            batch_job_finished.set()

    with ThreadPoolExecutor(1) as pool, A.in_force(spark, stream_path):
        batch_future = pool.submit(run_batch_job)
        stream_job = SpyAppender(
            Archive(spark, stream_path), str(tmp_path / "checkpoint"), "candles"
        )
        assert stream_job.start(
            FileLog(spark, log.path, max_batch_bytes=1)
        ).awaitTermination(TIMEOUT_SECONDS)
        assert stream_job.read().count() == 2
    assert observed_access == [(ACCESS[A], True)] * 2
    assert batch_future.result() == (ACCESS[STORE_B], 2, 1) and uses_store_client(
        spark, batch_path, STORE_B
    )
    assert [
        len(list_data_files(tmp_path / get_bucket(path)))
        for path in (stream_path, batch_path)
    ] == [2, 1]


def test_rejects_conflicting_stores_for_same_bucket(spark, new_bucket):
    path = new_bucket()
    with A.in_force(spark, path):
        with A.in_force(spark, f"{path}/other"):
            pass
        with pytest.raises(SettingsError) as exc_info, STORE_B.in_force(
            spark, new_bucket(), path
        ):
            pass
        assert StoreAccess.of(spark, path) == ACCESS[A] and "made-up" not in str(
            exc_info.value
        )
    assert not any("s3a.bucket" in name for name in spark.conf.getAll)


def test_switching_stores_does_not_reuse_stale_client(spark, new_bucket):
    path = new_bucket()
    for store, cache_disabled in [(A, None), (STORE_B, "true"), (A, None)]:
        with store.in_force(spark, path):
            assert uses_store_client(spark, path, store)
            assert spark.conf.get("fs.s3a.impl.disable.cache", None) == cache_disabled


def test_session_setting_contexts_can_exit_in_any_order(spark):
    first, second = (
        session_setting(spark, "candlehouse.test", value) for value in "12"
    )
    exit_calls = [
        partial(context.__exit__, None, None, None) for context in (first, second)
    ]
    steps = [first.__enter__, second.__enter__, *exit_calls]
    assert [step() or spark.conf.get("candlehouse.test", None) for step in steps] == [
        "1",
        "2",
        "2",
        None,
    ]


def test_session_setting_contexts_do_not_block_other_threads(spark):
    def override_settings():
        with eager_shuffle_cleanup(spark), session_setting(
            spark, "candlehouse.test", "1"
        ):
            return True

    with ThreadPoolExecutor(1) as pool, eager_shuffle_cleanup(spark):
        assert pool.submit(override_settings).result(TIMEOUT_SECONDS)
