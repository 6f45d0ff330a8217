"""A Hive-style partitioned Parquet table (``key=value`` directories) with failure-safe writes.

Spark's overwrite deletes the target before computing the new rows, so a failed or empty read would destroy
the table. Every write therefore stages its rows in durable storage before modifying the table.
Only one writer per table is supported at a time.
"""

import hashlib
import logging
import math
import os
import secrets
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from candlehouse.errors import EmptyInputError, SchemaChangeError
from candlehouse.operators.joins import semi_join, anti_join
from candlehouse.schemas import STRING, require_columns
from candlehouse.session import (
    split_codegen,
    hide_size_estimate,
    session_setting,
    estimate_size_in_bytes,
    create_local_dataframe,
)
from candlehouse.sources import local_disk, local_files
from candlehouse.sources.columns import read_added_columns, record_added_columns
from candlehouse.sources.names import folder_name, extract_partition_value
from candlehouse.sources.receipts import BatchCommitMarker
from candlehouse.storage import Files, RunFolder, shared_folder, stage

logger = logging.getLogger(__name__)

ROWS_PER_FILE = 8_000_000
MAX_FOLDERS_IN_FILTER = 10_000

# Add one write task per this many table partitions or rows, capped at a few tasks per core.
_FOLDERS_PER_TASK, _ROWS_PER_TASK = 16, 500_000
_TASKS_PER_CORE = 4
_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

# Partition count at which writing to local disk with ``local_files`` outweighs the Python worker startup cost.
MANY_FOLDERS = 200

# The same threshold for reads, unless the average file is large enough to amortize Spark's per-file overhead.
MANY_FOLDERS_TO_READ = 1000
_SMALL_FILE_BYTES = 256 * 2**10

_MAX_CONCURRENT_OVERWRITES = 8
FOLDERS_PER_OVERWRITE = 10_000

# Spark treats every file as at least 4 MB, so by default it would launch a task for every few small files.
_BYTES_PER_READ_TASK = 16 * 2**20

# Readers ignore files and directories whose names start with an underscore.
_JOURNAL = "_pending"
_EMPTIED = "_emptied"

# Most files are small, so per-file setup cost dominates. Each file allocates a page-sized buffer.
_PARQUET_WRITE_OPTIONS = {"parquet.page.size": str(128 * 2**10)}

# For small local files, the thread overhead of vectored I/O outweighs its benefit. Not every local file has a
# checksum sidecar file, so verify the Parquet page checksums.
LOCAL_READ_OPTIONS = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "parquet.page.verify-checksum.enabled": "true",
}

# A callback that receives the staged rows, with all input columns, before the table is modified, and raises to abort
# the write. Rows with a non-null reject reason are staged for validation only.
Validator = Callable[[DataFrame], object]
_REJECT_REASON_FIELD = StructField("reject_reason", STRING)


class _Staged(NamedTuple):
    """Rows staged in durable storage, with their count and, once computed, an approximate partition count."""

    rows: DataFrame
    count: int
    folders: int | None = None

    @classmethod
    def of(cls, staged_df: DataFrame) -> "_Staged":
        """Wrap a staged DataFrame with its row count. Counting a plain scan reads only the Parquet footers."""
        return cls(staged_df, staged_df.count())


class PartitionedTable:
    """A Parquet table at ``path`` with the given ``schema``, partitioned by ``keys``.

    The last partition column may have any cardinality. The directories above it, called *branches*, are handled by
    path and must have low cardinality, such as one per day. With a single key, every partition is a branch.
    ``added`` holds the columns added by schema evolution. They are null in existing or new rows that lack them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.rows_per_file = rows_per_file
        self.added = read_added_columns(spark, self.path)
        self._declared = schema
        self._files = Files(spark, self.path)
        self._branch_keys = self.keys[:-1] or self.keys

    @property
    def schema(self) -> StructType:
        """The declared schema, with added columns inserted before any trailing partition columns."""
        fields = self._declared.fields
        index = len(self._declared)
        while index and fields[index - 1].name in self.keys:
            index -= 1
        return StructType(
            [
                *fields[:index],
                *(StructField(*column) for column in self.added.items()),
                *fields[index:],
            ]
        )

    def folder(self, values: Sequence) -> str:
        """Return the directory path for the given values of the leading partition columns."""
        return "/".join([self.path, *map(folder_name, self.keys, values)])

    def branches(self) -> list[str]:
        """List the paths of all branch directories."""
        paths = [self.path]
        for key in self._branch_keys:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in self._files.names(path, f"{key}=")
            ]
        return paths

    def has_folders(self) -> bool:
        return bool(self._files.names(self.path, f"{self.keys[0]}="))

    def read(self) -> DataFrame:
        """Read all rows, or none if the table is missing. The explicit schema stops 000100 being inferred as 100."""
        return self._load(self.branches())

    def read_keys(self) -> DataFrame:
        """Return the partition columns of every row, for counting. Reads only the Parquet footers."""
        return self._load(self.branches(), keys_only=True)

    def read_folder(self, values: Sequence) -> DataFrame:
        """Read a single partition without listing or opening any other."""
        return self._load(filter(self._files.exists, [self.folder(values)]))

    def read_folders(self, partitions_df: DataFrame) -> DataFrame:
        """Read the partitions listed in ``partitions_df``, which may have all or some of the partition columns."""
        given_keys = [key for key in self.keys if key in partitions_df.columns]
        partitions_df = self._conform(partitions_df, given_keys).distinct()
        if not set(self._branch_keys) <= set(given_keys):
            return self._read_within(partitions_df)
        return self._load(
            self._branches_of(partitions_df),
            only=None if given_keys == self._branch_keys else partitions_df,
        )

    def add_column(self, name: str, data_type: DataType) -> None:
        """Add a column without rewriting any data files. Idempotent."""
        self.recover()
        if self.added.get(name) == data_type:
            return
        if not name.isidentifier() or name.lower() in map(str.lower, self.schema.names):
            raise SchemaChangeError(
                f"{self.path} cannot gain a column {name!r}; it has {self.schema.simpleString()}"
            )
        record_added_columns(self.spark, self.path, self.added | {name: data_type})
        self.added[name] = data_type

    def replace(
        self, df: DataFrame, allow_empty: bool = False, vet: Validator | None = None
    ) -> int:
        """Overwrite the whole table with ``df`` and return the row count.

        The table is unchanged if the read or validation fails, or if the input is empty and ``allow_empty`` is false.
        Staged rows stay in the shared directory until the write completes, so ``recover`` can finish it if interrupted.
        """
        journal = self._replacements()
        self._learn_columns(self._open_replacements()[-1:])
        with RunFolder(
            self.spark,
            f"{len(Files(self.spark, journal).names(journal)):08d}",
            parent=journal,
        ) as run:
            staged = self._stage(run, df, vet)
            if staged.count == 0 and not allow_empty:
                raise EmptyInputError(
                    f"no rows to write; {self.path} was left as it was"
                )
            record_added_columns(self.spark, run.root, self.added)
            Files(self.spark, journal).touch(run.path("_ready"))
            run.keep = True
            try:
                self._replace_with(staged)
            except BaseException:
                logger.error(
                    "%s may be incomplete until recovered; its rows are kept under %s",
                    self.path,
                    run.root,
                )
                raise
            run.keep = False
        return staged.count

    def replace_folders(self, df: DataFrame, vet: Validator | None = None) -> int:
        """Overwrite only the partitions that receive rows and return the row count."""
        self.recover()
        with RunFolder(self.spark, "replace") as run:
            return self._overwrite_folders(self._stage(run, df, vet))

    def append(self, df: DataFrame, vet: Validator | None = None) -> int:
        """Append ``df`` and return the row count. Not idempotent: a retry appends duplicates."""
        self.recover()
        with RunFolder(self.spark, "append") as run:
            return self._append(self._stage(run, df, vet))

    def append_once(
        self,
        df: DataFrame,
        receipt: str,
        batch_id: int = 0,
        vet: Validator | None = None,
    ) -> int:
        """Append a batch idempotently, even when retrying after a partial write.

        ``receipt`` is the commit marker directory for one sequence of increasing batch IDs. It stores a tag that
        prefixes the batch's file names. A retry uses the tag to find rows already written to the batch's branches and
        appends only the missing ones. No other job may rewrite those files until the call has succeeded once.
        ``vet`` validates the full batch on every attempt.
        """
        self.recover()
        commit_marker = BatchCommitMarker(self.spark, receipt, batch_id)
        if commit_marker.landed and not vet:
            return 0
        with RunFolder(self.spark, "append") as run:
            staged = self._stage(run, df, vet)
            if commit_marker.landed:
                return 0
            if commit_marker.tag:
                written_df = self._load(
                    self._branches_of(staged.rows), pattern=f"{commit_marker.tag}-*"
                )
                staged = self._stage(run, staged.rows.exceptAll(written_df))
            row_count = self._append(staged, commit_marker.begin())
        commit_marker.finish()
        return row_count

    def insert_new(self, df: DataFrame) -> int:
        """Deduplicate ``df`` and append the rows not already in the table. Idempotent."""
        self.recover()
        with RunFolder(self.spark, "insert") as run:
            staged = self._stage(run, self._conform(df).distinct())
            if self.has_folders():
                staged = self._stage(
                    run,
                    anti_join(
                        staged.rows, self.read_folders(staged.rows), self.schema.names
                    ),
                )
            return self._append(staged)

    def upsert(
        self, df: DataFrame, merge_keys: Sequence[str], look_in: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all rows that match on ``merge_keys`` and rewriting only changed partitions.

        By default, only the partitions of the incoming rows are searched for matches. If rows can move between
        partitions, pass the partitions to search as ``look_in``, in the format ``read_folders`` accepts. Idempotent.
        """
        self.recover()
        with RunFolder(self.spark, "upsert") as run:
            staged = self._stage(run, df)
            if not self.has_folders():
                self._append(staged)
                return
            updates_df = staged.rows
            matched_df = semi_join(
                self.read_folders(updates_df if look_in is None else look_in),
                updates_df,
                merge_keys,
            )
            changed_partitions_df = run.stage(
                self.differing_folders(matched_df, updates_df)
            )
            unmatched_df = anti_join(
                self.read_folders(changed_partitions_df), updates_df, merge_keys
            )
            self.rewrite(
                changed_partitions_df,
                unmatched_df.unionByName(
                    semi_join(updates_df, changed_partitions_df, self.keys)
                ),
            )

    def differing_folders(self, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
        """Return the partitions in which the two DataFrames differ, taking duplicate counts into account."""
        signed_df = before_df.withColumn("_sign", F.lit(-1)).unionByName(
            after_df.withColumn("_sign", F.lit(1))
        )
        net_counts_df = signed_df.groupBy(*self.schema.names).agg(
            F.sum("_sign").alias("_balance")
        )
        return (
            net_counts_df.filter(F.col("_balance") != 0).select(*self.keys).distinct()
        )

    def rewrite(self, partitions_df: DataFrame, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and truncate the remaining ones in ``partitions_df``.

        Both inputs may be derived from this table; if so, call ``recover`` before reading it. The new data is
        first written to a journal inside the table directory. If the partition swap is interrupted, ``recover``
        replays the journal, so no rows are lost.
        """
        entry = RunFolder(self.spark, _JOURNAL, parent=self.path)
        try:
            self._conform(df).write.parquet(entry.path("rows"))
            nonempty_df = (
                self.spark.read.schema(self.schema)
                .parquet(entry.path("rows"))
                .select(*self.keys)
                .distinct()
            )
            anti_join(
                self._conform(partitions_df, self.keys), nonempty_df, self.keys
            ).write.parquet(entry.path("emptied"))
        except Exception:
            entry.remove(entry.root)
            raise
        self._files.touch(entry.path("ready"))
        self._apply(entry.root)
        entry.remove(entry.root)

    def recover(self) -> None:
        """Complete any interrupted ``replace`` or ``rewrite``. Its journal entry is retained and marked as done."""
        pending_entries = self._open_replacements()[-1:]
        self._learn_columns(pending_entries)
        for entry in pending_entries:
            staged_df = self.spark.read.schema(
                StructType([*self.schema, _REJECT_REASON_FIELD])
            ).parquet(f"{entry}/stage-*")
            self._replace_with(self._without_rejects(staged_df))
        for name in self._files.names(self.path, _JOURNAL):
            markers = self._files.names(f"{self.path}/{name}")
            if "ready" in markers and "done" not in markers:
                self._apply(f"{self.path}/{name}")

    @contextmanager
    def changing(self, df: DataFrame | None = None) -> Iterator[None]:
        """Wrap each write to the partitions of ``df`` (any if None). A hook for subclasses that track partitions."""
        yield

    def _learn_columns(self, pending_entries: Sequence[str]) -> None:
        """Load columns added by other jobs. An interrupted ``replace`` may hold the only record of them."""
        for directory in (self.path, *pending_entries):
            self.added |= read_added_columns(self.spark, directory)

    def _branches_of(self, df: DataFrame) -> list[str]:
        """Return the existing branch paths for the rows in ``df``, without listing other branches."""
        branch_values = (
            df.select(*(F.col(key).cast("string") for key in self._branch_keys))
            .distinct()
            .collect()
        )
        return list(filter(self._files.exists, map(self.folder, branch_values)))

    def _replacements(self) -> str:
        """Return the path of the ordered ``replace`` journal, kept outside the table to survive a full overwrite."""
        path_hash = hashlib.sha256(
            self._files.qualified(self.path).encode()
        ).hexdigest()[:32]
        return f"{shared_folder(self.spark)}/candlehouse/replacing-{path_hash}"

    def _open_replacements(self) -> list[str]:
        journal = self._replacements()
        files = Files(self.spark, journal)
        entries = (f"{journal}/{name}" for name in files.names(journal))
        return [
            entry
            for entry in entries
            if files.exists(f"{entry}/_ready") and not files.exists(f"{entry}/_done")
        ]

    def _replace_with(self, staged: _Staged) -> None:
        staged = self._with_folders(staged)
        local_path = self._disk_for(staged)
        with self.changing():
            # Always delete existing data through Spark's overwrite.
            self._clear_large_branches()
            writer = (
                staged.rows.limit(0).write.partitionBy(*self.keys)
                if local_path
                else self._writer(staged)
            )
            writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                self.path
            )
            if local_path:
                local_files.append_files(
                    self._dealt(staged),
                    self.keys,
                    local_path,
                    "part",
                    self.rows_per_file,
                )
            record_added_columns(self.spark, self.path, self.added)
        for entry in self._open_replacements():
            Files(self.spark, entry).touch(f"{entry}/_done")

    def _clear_large_branches(self) -> None:
        """Clear large local branches with concurrent overwrites, since a single one deletes directories serially."""
        if not (root := self._files.on_disk(self.path)):
            return
        root_prefix = os.path.join(os.path.realpath(root), "")
        empty_df = create_local_dataframe(self.spark, [], self.schema)

        def clear_branch(branch: str) -> None:
            directory = self._files.on_disk(branch)
            # Skip symlinks that resolve outside the table.
            is_inside_table = os.path.isdir(directory) and os.path.realpath(
                directory
            ).startswith(root_prefix)
            if is_inside_table and local_files.has_min_entries(
                [directory], MANY_FOLDERS
            ):
                writer = empty_df.write.partitionBy(*self.keys).mode("overwrite")
                writer.option("partitionOverwriteMode", "static").parquet(branch)

        with ThreadPoolExecutor(_MAX_CONCURRENT_OVERWRITES) as pool:
            list(pool.map(clear_branch, self.branches()))

    def _apply(self, entry: str) -> None:
        self._overwrite_in_shares(
            _Staged.of(self.spark.read.schema(self.schema).parquet(f"{entry}/rows"))
        )
        # Dynamic overwrite only replaces partitions that receive a file, so write a marker to each truncated one.
        key_schema = StructType([self.schema[key] for key in self.keys])
        markers_df = (
            self.spark.read.schema(key_schema)
            .parquet(f"{entry}/emptied")
            .withColumn("line", F.lit(""))
        )
        self._overwrite_folders(_Staged.of(markers_df), _EMPTIED, "text")
        self._files.touch(f"{entry}/done")

    def _overwrite_in_shares(self, staged: _Staged) -> None:
        """Shard a large overwrite into concurrent jobs, since each job commits its partitions serially on the driver.

        Shards can fail independently, so only use this for rows that can be recovered from a journal.
        """
        staged = self._with_folders(staged)
        num_shards = min(
            staged.folders // FOLDERS_PER_OVERWRITE, _MAX_CONCURRENT_OVERWRITES
        )
        if num_shards < 2:
            self._overwrite_folders(staged)
            return

        def overwrite_shard(shard: int) -> None:
            shard_df = staged.rows.filter(
                F.pmod(F.xxhash64(*self.keys), F.lit(num_shards)) == shard
            )
            self._overwriter(
                _Staged(
                    shard_df, staged.count // num_shards, staged.folders // num_shards
                )
            ).parquet(self.path)

        with self.changing(staged.rows), ThreadPoolExecutor(num_shards) as pool:
            list(pool.map(overwrite_shard, range(num_shards)))

    def _overwrite_folders(
        self, staged: _Staged, file_prefix: str = "part", file_format: str = "parquet"
    ) -> int:
        if staged.count:
            writer = self._overwriter(self._with_folders(staged), file_prefix)
            with self.changing(staged.rows):
                writer.format(file_format).save(self.path)
        return staged.count

    def _overwriter(
        self, staged: _Staged, file_prefix: str = "part"
    ) -> DataFrameWriter:
        writer = (
            self._writer(staged, file_prefix)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        if staged.folders >= MANY_FOLDERS and self._files.on_disk(self.path):
            return writer.options(**local_disk.write_options(staged.rows.sparkSession))
        return writer

    def _append(self, staged: _Staged, file_prefix: str = "part") -> int:
        if staged.count:
            staged = self._with_folders(staged)
            with self.changing(staged.rows):
                if local_path := self._disk_for(staged):
                    local_files.append_files(
                        self._dealt(staged),
                        self.keys,
                        local_path,
                        file_prefix,
                        self.rows_per_file,
                    )
                else:
                    self._writer(staged, file_prefix).mode("append").parquet(self.path)
        return staged.count

    def _stage(
        self, run: RunFolder, df: DataFrame, vet: Validator | None = None
    ) -> _Staged:
        """Stage ``df`` for writing. ``vet`` runs on the staged files, so it sees the same snapshot that is written."""
        extra_fields = [
            field for field in df.schema if vet and field.name not in self.schema.names
        ]
        # Spark plans one scan task per core by default, so tasks whose files a replay skips would leave cores idle.
        scan_tasks = df.sparkSession.conf.get(
            _MIN_SCAN_PARTITIONS_KEY, str(self._useful_tasks())
        )
        with split_codegen(df.sparkSession), session_setting(
            df.sparkSession, _MIN_SCAN_PARTITIONS_KEY, scan_tasks
        ):
            staged_df = run.stage(self._conform(df, others=extra_fields))
        if vet is None:
            return _Staged.of(staged_df)
        vet(staged_df)
        return self._without_rejects(staged_df)

    def _without_rejects(self, df: DataFrame) -> _Staged:
        valid_df = (
            df.filter(F.col(_REJECT_REASON_FIELD.name).isNull())
            if _REJECT_REASON_FIELD.name in df.columns
            else df
        )
        return _Staged.of(valid_df.select(*self.schema.names))

    def _with_folders(self, staged: _Staged) -> _Staged:
        """Fill in the partition count, estimating it only once and only if there are enough rows for it to matter."""
        if staged.folders is not None:
            return staged
        if staged.count < 2 * _FOLDERS_PER_TASK:
            return staged._replace(folders=1)
        partition_count = F.approx_count_distinct(F.xxhash64(*self.keys), rsd=0.25)
        return staged._replace(folders=staged.rows.agg(partition_count).first()[0])

    def _disk_for(self, staged: _Staged) -> str | None:
        """Return the table's local path if ``local_files`` should write these rows, otherwise None."""
        use_arrow = staged.folders >= MANY_FOLDERS and local_files.can_write(
            staged.rows, self.keys
        )
        return self._files.on_disk(self.path) if use_arrow else None

    def _useful_tasks(self) -> int:
        return _TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism

    def _tasks_for(self, staged: _Staged) -> int:
        """Return the number of write tasks for the staged rows."""
        desired_tasks = (
            staged.count // _ROWS_PER_TASK
            + self._with_folders(staged).folders // _FOLDERS_PER_TASK
        )
        return max(
            1,
            min(desired_tasks, self._useful_tasks()),
            math.ceil(staged.count / self.rows_per_file),
        )

    def _dealt(self, staged: _Staged) -> DataFrame:
        """Range-partition the staged rows across write tasks by the partition columns.

        Most table partitions get a single file, while a skewed one, even with identical rows, is split across
        tasks in proportion to its size. The row index in the staged file is the tiebreaker, which keeps the
        split deterministic across task retries.
        """
        indexed_df = staged.rows.withColumn("_place", F.col("_metadata.row_index"))
        return indexed_df.repartitionByRange(
            self._tasks_for(staged), *self.keys, "_place"
        ).drop("_place")

    def _writer(self, staged: _Staged, file_prefix: str = "part") -> DataFrameWriter:
        return (
            self._dealt(staged)
            .write.partitionBy(*self.keys)
            .options(maxRecordsPerFile=self.rows_per_file, **_PARQUET_WRITE_OPTIONS)
            .option("mapreduce.output.basename", file_prefix)
            # A fresh attempt ID stops the commit from picking up stale task output from a killed job.
            .option(
                "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**31 - 1)
            )
        )

    def _read_within(self, partitions_df: DataFrame) -> DataFrame:
        """Read the matching partitions across all branches."""
        return self._load(self.branches(), only=partitions_df)

    def _load(
        self,
        paths: Iterable[str],
        pattern: str = "*",
        only: DataFrame | None = None,
        keys_only: bool = False,
    ) -> DataFrame:
        """Read the files under ``paths`` that match ``pattern``, optionally limited to the partitions in ``only``.

        Spark's partition discovery runs on the driver and is quadratic in the number of partitions. To avoid it,
        the files are read as unpartitioned data and the partition values are parsed from each file's path.
        """
        paths = list(paths)
        schema = (
            StructType([self.schema[key] for key in self.keys])
            if keys_only
            else self.schema
        )
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        data_schema = StructType(
            [field for field in schema if field.name not in self.keys]
        )
        if self._files.on_disk(self.path) and local_files.can_read(data_schema):
            files_df = self._small_files(
                [self._files.on_disk(path) for path in paths], pattern, only
            )
            if files_df is not None:
                return local_files.read_files(files_df, data_schema).select(
                    *schema.names
                )
        df = self._scan(paths, pattern, data_schema).select(*schema.names)
        return df if only is None else filter_to_partitions(df, only)

    def _small_files(
        self, directories: Sequence[str], pattern: str, only: DataFrame | None
    ) -> DataFrame | None:
        """Return a repartitioned snapshot of file paths and partition values, or None to use Spark's reader."""
        if not local_files.has_min_entries(directories, MANY_FOLDERS_TO_READ):
            return None
        listing_df = stage(
            local_files.list_files(
                self.spark, directories, pattern, self._useful_tasks()
            )
        )
        file_count, total_bytes = listing_df.agg(F.count("*"), F.sum("_bytes")).first()
        if not file_count or total_bytes > file_count * _SMALL_FILE_BYTES:
            return None
        files_df = listing_df.select("_path", *self._key_values("_path").values())
        if only is not None:
            files_df = semi_join(files_df, only, only.columns)
        return hide_size_estimate(
            files_df.repartition(self._read_tasks(total_bytes), "_path")
        )

    def _scan(
        self, paths: Sequence[str], pattern: str, data_schema: StructType
    ) -> DataFrame:
        options = LOCAL_READ_OPTIONS if self._files.on_disk(self.path) else {}
        reader = self.spark.read.schema(data_schema).options(
            recursiveFileLookup=True, pathGlobFilter=pattern, **options
        )
        # List all paths in one job. By default Spark would start one job per path, with a task per subdirectory.
        with session_setting(
            self.spark, "spark.sql.sources.parallelPartitionDiscovery.threshold", "1"
        ):
            df = reader.parquet(*paths)
        partition_columns = self._key_values()
        num_tasks = self._read_tasks(estimate_size_in_bytes(df))
        return df.select(*data_schema.names, *partition_columns.values()).coalesce(
            num_tasks
        )

    def _key_values(self, path_column: str | None = None) -> dict[str, Column]:
        levels = enumerate(reversed(self.keys), 1)
        return {
            key: extract_partition_value(self.schema[key], level, path_column).alias(
                key
            )
            for level, key in levels
        }

    def _read_tasks(self, total_bytes: int) -> int:
        return max(self._useful_tasks(), total_bytes // _BYTES_PER_READ_TASK)

    def _conform(
        self,
        df: DataFrame,
        columns: Sequence[str] = (),
        others: Sequence[StructField] = (),
    ) -> DataFrame:
        """Select and cast the table's columns, or just ``columns``. Empty partition values become null, as on read."""
        schema = self.schema
        target_schema = StructType(
            [*(schema[name] for name in columns or schema.names), *others]
        )
        if missing_columns := {
            name: F.lit(None).cast(dtype)
            for name, dtype in self.added.items()
            if name not in df.columns
        }:
            df = df.withColumns(missing_columns)
        require_columns(df, target_schema.names)
        string_keys = [
            key
            for key in self.keys
            if key in target_schema.names and target_schema[key].dataType == STRING
        ]
        typed_df = df.select(*target_schema.names).to(target_schema)
        return typed_df.withColumns(
            {key: F.when(F.col(key) != "", F.col(key)) for key in string_keys}
        )


def filter_to_partitions(df: DataFrame, partitions_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``partitions_df``. If there are few partitions, also filter by hash to prune files."""
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in partitions_df.columns)})"
    hashes = [
        str(value)
        for (value,) in partitions_df.selectExpr(hash_expr).take(
            MAX_FOLDERS_IN_FILTER + 1
        )
    ]
    if 0 < len(hashes) <= MAX_FOLDERS_IN_FILTER:
        df = df.filter(f"{hash_expr} IN ({', '.join(hashes)})")
    return semi_join(df, partitions_df, partitions_df.columns)
