"""Archive job settings, loaded from environment variables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from candlehouse.errors import SettingsError
from candlehouse.sources.kafka import KAFKA_PACKAGE
from candlehouse.sources.object_store import (
    S3_PACKAGE,
    ObjectStore,
    get_bucket,
    is_object_store_path,
)
from candlehouse.storage import CHECKPOINT_DIR_KEY

_STORE_SETTING_SUFFIXES = ("URL", "ACCESS_KEY", "SECRET_KEY")

# Paths that may use a different object store from the archive, keyed by that store's environment variable prefix.
_STORE_PATH_SETTINGS = {"LOG_STORE": "LOG_PATH", "CHECKPOINT_STORE": "CHECKPOINT_DIR"}


@dataclass(frozen=True)
class Settings:
    """Topic, source and target configuration for the archive job. See the README for each variable.

    ``store`` is the default object store; ``bucket_stores`` holds per-bucket overrides.
    """

    topic: str
    target: str
    kafka_servers: str | None = None
    log_path: str | None = None
    store: ObjectStore | None = None
    master: str | None = None
    shared_folder: str | None = None
    fetch_connectors: bool = True
    log_level: str = "INFO"
    table: str | None = None
    transactional: bool = False
    bucket_stores: Mapping[str, ObjectStore] = field(default_factory=dict)

    @classmethod
    def from_environment(cls, environment: Mapping[str, str]) -> "Settings":
        """Load and validate the settings, failing fast before Spark starts."""
        env_vars = {name: value for name, value in environment.items() if value}
        store_vars = {
            prefix: [f"{prefix}_{suffix}" for suffix in _STORE_SETTING_SUFFIXES]
            for prefix in ("MINIO", *_STORE_PATH_SETTINGS)
        }
        active_store_vars = {
            prefix: names
            for prefix, names in store_vars.items()
            if env_vars.keys() & names
        }
        required = chain(["TOPIC_NAME", "MINIO_PATH"], *active_store_vars.values())
        missing = [name for name in required if name not in env_vars]
        if missing:
            raise SettingsError(f"missing environment variables: {', '.join(missing)}")
        if ("KAFKA_URL" in env_vars) == ("LOG_PATH" in env_vars):
            raise SettingsError("set exactly one of KAFKA_URL and LOG_PATH")
        stores = {
            prefix: ObjectStore(*map(env_vars.get, names))
            for prefix, names in active_store_vars.items()
        }
        return cls(
            topic=env_vars["TOPIC_NAME"],
            target=env_vars["MINIO_PATH"],
            kafka_servers=env_vars.get("KAFKA_URL"),
            log_path=env_vars.get("LOG_PATH"),
            store=stores.get("MINIO"),
            master=env_vars.get("SPARK_URL"),
            shared_folder=env_vars.get("CHECKPOINT_DIR"),
            fetch_connectors=env_vars.get("FETCH_CONNECTORS", "true").lower()
            != "false",
            log_level=env_vars.get("LOGGING_LEVEL", cls.log_level).upper(),
            table=env_vars.get("ARCHIVE_TABLE"),
            transactional=env_vars.get("KAFKA_TRANSACTIONAL", "false").lower()
            == "true",
            bucket_stores=_resolve_bucket_stores(env_vars, stores),
        )

    def spark_settings(self) -> dict[str, str]:
        """Return the Spark config required at session startup."""
        settings = self.store.spark_settings() if self.store else {}
        for bucket, store in self.bucket_stores.items():
            settings |= {
                f"spark.hadoop.{name}": value
                for name, value in store.bucket_settings(bucket).items()
            }
        if self.shared_folder:
            settings[CHECKPOINT_DIR_KEY] = self.shared_folder
        connectors = {
            KAFKA_PACKAGE: self.kafka_servers,
            S3_PACKAGE: self.store or self.bucket_stores,
        }
        packages = [name for name, required in connectors.items() if required]
        if packages and self.fetch_connectors:
            settings["spark.jars.packages"] = ",".join(packages)
        return settings


def _resolve_bucket_stores(
    env_vars: Mapping[str, str], stores: Mapping[str, ObjectStore]
) -> dict[str, ObjectStore]:
    """Resolve per-bucket store overrides. Hadoop identifies buckets by name alone, so each can use only one store."""
    target, overrides = env_vars["MINIO_PATH"], {}
    assigned_stores = (
        {get_bucket(target): stores.get("MINIO")}
        if is_object_store_path(target)
        else {}
    )
    for prefix, path_var in _STORE_PATH_SETTINGS.items():
        if store := stores.get(prefix):
            if not is_object_store_path(env_vars.get(path_var, "")):
                raise SettingsError(
                    f"{prefix}_URL needs a {path_var} that starts with s3a://"
                )
            bucket = get_bucket(env_vars[path_var])
            if assigned_stores.setdefault(bucket, store) != store:
                raise SettingsError(
                    f"bucket {bucket} of {path_var} is in use with other settings"
                )
            overrides[bucket] = store
    return overrides
