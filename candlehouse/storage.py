"""File system access through Hadoop, supporting local, HDFS and object store paths.

Intermediate results are staged in the shared directory set by ``spark.checkpoint.dir``, so they survive
executor loss. This library only deletes paths within a ``RunFolder`` that it created.
"""

import json
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from candlehouse.errors import SettingsError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class Files:
    """A Hadoop ``FileSystem`` wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(base_path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``."""
        return self._system.makeQualified(self._path(path)).toString()

    def on_disk(self, path: str) -> str | None:
        """Return the OS path if ``path`` is on a local or mounted disk, otherwise None."""
        uri = self._system.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, directory: str, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if name.startswith(prefix))

    def touch(self, path: str) -> None:
        """Create an empty marker file and any missing parent directories."""
        self._system.create(self._path(path), True).close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        self._write(temp_path, text)
        if not self._system.rename(self._path(temp_path), self._path(path)):
            raise OSError(f"could not create {path}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def put(self, path: str, record: dict) -> None:
        """Overwrite ``path`` with a small JSON record. A crash may lose both the old and new records, but never mixes them."""
        self._write(path, json.dumps(record))

    def get(self, path: str) -> dict | None:
        """Read a JSON record written by ``put``, or return None if it is missing or truncated."""
        try:
            return json.loads(self.read_text(path)) if self.exists(path) else None
        except json.JSONDecodeError:
            return None

    def made_with(self, settings: Mapping[str, str]) -> bool:
        """Return whether the file system client, which may come from Hadoop's cache, has the given settings."""
        client_conf = self._system.getConf()
        return all(
            client_conf.getRaw(name) == value for name, value in settings.items()
        )

    def _write(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise SettingsError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="candlehouse-"))
    return sc.getCheckpointDir()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` as an unpartitioned Parquet table and return a DataFrame that reads it."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class RunFolder:
    """A unique working directory for one run. As a context manager, it is deleted on exit unless ``keep`` is set."""

    def __init__(self, spark: SparkSession, label: str, parent: str | None = None):
        parent = parent or f"{shared_folder(spark)}/candlehouse"
        self.spark = spark
        self.root = f"{parent}/{label}-{uuid.uuid4().hex}"
        self.keep = False
        self._staged: list[tuple[DataFrame, str]] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to Parquet and return a DataFrame that reads the staged files.

        This truncates lineage, snapshots the data and gives the planner accurate size statistics, so a staged
        join input is broadcast only when it is actually small.
        """
        path = self.path(f"stage-{uuid.uuid4().hex}")
        rows.write.parquet(path)
        staged_df = self.spark.read.schema(rows.schema).parquet(path)
        self._staged.append((staged_df, path))
        return staged_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by this instance's ``stage``. They must not be read again."""
        for staged_df, path in list(self._staged):
            if any(staged_df is df for df in dfs):
                self.remove(path)
                self._staged = [
                    entry for entry in self._staged if entry[0] is not staged_df
                ]

    def remove(self, path: str) -> None:
        """Recursively delete this directory or a path inside it. Raise ``ValueError`` for any other path."""
        if not f"{path}/".startswith(f"{self.root}/") or ".." in path[
            len(self.root) :
        ].split("/"):
            raise ValueError(
                f"{path} is not inside {self.root}, the folder that this run made"
            )
        fs = Files(self.spark, self.root)
        fs._system.delete(fs._path(path), True)

    def __enter__(self) -> "RunFolder":
        return self

    def __exit__(self, *_) -> None:
        if not self.keep:
            self.remove(self.root)


_scratch: ContextVar[RunFolder | None] = ContextVar("scratch", default=None)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize rows backing a lazy result with ``RunFolder.stage``. Outside ``scratch``, the files persist like checkpoints."""
    return (_scratch.get() or RunFolder(rows.sparkSession, "staged")).stage(rows)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete files written by ``stage`` within this context. Write or collect dependent results first."""
    with RunFolder(spark, "scratch") as run_folder:
        token = _scratch.set(run_folder)
        try:
            yield
        finally:
            _scratch.reset(token)
