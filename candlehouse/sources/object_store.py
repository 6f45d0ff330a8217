"""Configuration for S3-compatible object stores, such as MinIO, accessed through ``s3a://`` paths.

In a running session, S3A per-bucket settings scope each store to its own buckets. This lets jobs and streams use
different stores concurrently, and lets a single job use separate stores for input, staging and output.
"""

import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from pathlib import PurePosixPath
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from candlehouse.errors import SettingsError
from candlehouse.session import session_setting
from candlehouse.storage import Files

# The connector version must match the Hadoop client bundled with Spark.
S3_PACKAGE = "org.apache.hadoop:hadoop-aws:3.4.2"

_SCHEME = "s3a"

# Authenticates with the access and secret keys only, ignoring any session token or role configured for other buckets.
_STATIC_CREDENTIALS_PROVIDER = "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"

_STORE_REGISTRY_LOCK = threading.Lock()
_store_registry: list[tuple[SparkSession, str, "ObjectStore"]] = []


def is_object_store_path(path: str) -> bool:
    return urlsplit(path).scheme == _SCHEME


def get_bucket(path: str) -> str:
    """Return the bucket of an ``s3a://`` path. For other paths, use the last component as the bucket name."""
    url = urlsplit(path)
    return url.netloc if is_object_store_path(path) else PurePosixPath(url.path).name


@dataclass(frozen=True)
class ObjectStore:
    """An endpoint and its static credentials. Credentials are excluded from ``repr`` to keep them out of logs."""

    endpoint: str
    access_key: str = field(repr=False)
    secret_key: str = field(repr=False)

    @property
    def uses_tls(self) -> bool:
        """True unless the endpoint explicitly uses plain HTTP."""
        return not self.endpoint.startswith("http://")

    def spark_settings(self) -> dict[str, str]:
        """Return the session startup settings that make this the default store for all buckets."""
        return {
            f"spark.hadoop.fs.s3a.{name}": value
            for name, value in self._options().items()
        }

    def bucket_settings(self, bucket: str) -> dict[str, str]:
        """Return the per-bucket Hadoop settings that point ``bucket`` at this store."""
        options = {
            **self._options(),
            "aws.credentials.provider": _STATIC_CREDENTIALS_PROVIDER,
        }
        return {
            f"fs.s3a.bucket.{bucket}.{name}": value for name, value in options.items()
        }

    @contextmanager
    def in_force(
        self, spark: SparkSession, path: str, *other_paths: str
    ) -> Iterator[None]:
        """Temporarily configure the buckets of the given paths to use this store, across all threads.

        Other buckets are unaffected, and the context does not block other callers. A bucket can use only one store
        at a time, so a conflicting configuration raises ``SettingsError``.
        """
        with ExitStack() as stack:
            for store_path in (path, *other_paths):
                stack.enter_context(self._claim(spark, get_bucket(store_path)))
                settings = self.bucket_settings(get_bucket(store_path))
                for name, value in settings.items():
                    stack.enter_context(session_setting(spark, name, value))
                # Hadoop caches a bucket's first client indefinitely. Bypass the cache if that client's settings differ.
                if is_object_store_path(store_path) and not Files(
                    spark, store_path
                ).made_with(settings):
                    stack.enter_context(
                        session_setting(spark, "fs.s3a.impl.disable.cache", "true")
                    )
            yield

    def _options(self) -> dict[str, str]:
        """Return the S3A connection options, with path-style access enabled for self-hosted stores."""
        return {
            "endpoint": self.endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "path.style.access": "true",
            "connection.ssl.enabled": str(self.uses_tls).lower(),
        }

    @contextmanager
    def _claim(self, spark: SparkSession, bucket: str) -> Iterator[None]:
        with _STORE_REGISTRY_LOCK:
            for session, registered_bucket, store in _store_registry:
                if session is spark and registered_bucket == bucket and store != self:
                    raise SettingsError(
                        f"bucket {bucket} is in use with other settings, for {store.endpoint}"
                    )
            _store_registry.append((spark, bucket, self))
        try:
            yield
        finally:
            with _STORE_REGISTRY_LOCK:
                _store_registry.remove((spark, bucket, self))


class StoreAccess(NamedTuple):
    """A session's connection settings for a bucket, excluding the secret key."""

    endpoint: str | None
    access_key: str | None
    path_style: bool
    tls: bool

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "StoreAccess":
        """Resolve the effective Hadoop settings for ``path``. Per-bucket settings override session defaults."""
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

        def get_option(name: str) -> str | None:
            return hadoop_conf.get(
                f"fs.s3a.bucket.{get_bucket(path)}.{name}"
            ) or hadoop_conf.get(f"fs.s3a.{name}")

        path_style = get_option("path.style.access") == "true"
        tls = get_option("connection.ssl.enabled") != "false"
        return cls(get_option("endpoint"), get_option("access.key"), path_style, tls)
