"""Read and append many small Parquet files on a local or mounted disk using Arrow.

Without its native library, Hadoop forks a process for every local directory, file and checksum file it creates, which
takes far longer than writing a small file. Here Spark still repartitions and sorts the rows, but the tasks write the
files with Arrow. As with Spark's writer, no output is visible until all tasks have succeeded.

Spark's reader is also dominated by per-file overhead on small files, and keeps the full file listing on the driver.
Here the listing is a DataFrame that Spark filters and repartitions, and the tasks read the files with Arrow.
"""

import itertools
import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from fnmatch import fnmatchcase
from functools import partial
from itertools import accumulate, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from candlehouse.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, build_schema
from candlehouse.session import (
    row_limited_batches,
    register_pickle_by_value,
    create_local_dataframe,
)
from candlehouse.sources.names import folder_name
from candlehouse.storage import RunFolder

register_pickle_by_value(__name__)

# Each write task buffers one file's rows in memory.
MAX_ROWS_PER_FILE = 500_000

# Files are read in chunks of this many rows. Each task holds about two chunks in memory.
ROWS_PER_PIECE = 20_000

_FILES_PER_BATCH = 10_000

# Below this row count, dictionary encoding saves no space and doubles the pages to write and read.
_MIN_ROWS_FOR_DICTIONARY_ENCODING = 500

# Types and codecs that Arrow and Spark store identically, regardless of other session settings.
_SUPPORTED_TYPES = (BOOLEAN, DOUBLE, INT, LONG, STRING)
_SUPPORTED_CODECS = ("snappy", "gzip", "zstd")


def can_write(df: DataFrame, keys: Sequence[str]) -> bool:
    return _codec(df) in _SUPPORTED_CODECS and all(
        field.dataType in _SUPPORTED_TYPES for field in df.drop(*keys).schema
    )


def can_read(data_schema: StructType) -> bool:
    return all(field.dataType in _SUPPORTED_TYPES for field in data_schema)


def has_min_entries(directories: Sequence[str], min_entries: int) -> bool:
    """Check whether the local directories have at least ``min_entries`` entries in total. Stops listing once found."""
    for directory in directories:
        with os.scandir(directory) as entries:
            min_entries -= len(list(islice(entries, min_entries)))
        if not min_entries:
            return True
    return False


def list_files(
    spark: SparkSession, directories: Sequence[str], pattern: str, max_tasks: int
) -> DataFrame:
    """List the ``_path`` and ``_bytes`` of each data file matching ``pattern`` under the local directories."""
    directories_df = create_local_dataframe(
        spark, [(directory,) for directory in directories], build_schema(folder=STRING)
    )
    repartitioned_df = directories_df.repartition(min(len(directories), max_tasks))
    return repartitioned_df.mapInArrow(
        partial(_list_file_batches, pattern=pattern),
        build_schema(_path=STRING, _bytes=LONG),
    )


def read_files(files_df: DataFrame, data_schema: StructType) -> DataFrame:
    """Read the ``data_schema`` columns from each file in ``_path``, keeping the other columns of ``files_df``.

    Spark pushes filters on those other columns down to the file listing, so only matching files are opened.
    If ``data_schema`` is empty, only the Parquet footers are read.
    """
    data_schema = StructType(
        [StructField(field.name, field.dataType) for field in data_schema]
    )
    arrow_schema = to_arrow_schema(data_schema)
    limit = ROWS_PER_PIECE

    @F.arrow_udf(ArrayType(INT))
    def get_chunk_sizes(paths: pa.Array) -> pa.Array:
        row_counts = map(_read_row_count, paths.to_pylist())
        sizes = [
            [min(limit, remaining) for remaining in range(row_count, 0, -limit)]
            for row_count in row_counts
        ]
        return pa.array(sizes, pa.list_(pa.int32()))

    @F.arrow_udf(ArrayType(data_schema))
    def read_chunks(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        chunk_ids = (
            chunk_id
            for paths, indices in batches
            for chunk_id in zip(paths.to_pylist(), indices.to_pylist())
        )
        return _batch_as_list_arrays(_pieces(chunk_ids, arrow_schema, limit), limit)

    chunks_df = files_df.select(
        "*", F.posexplode(get_chunk_sizes("_path")).alias("_piece", "_size")
    )
    extra_columns = files_df.drop("_path").columns
    if not data_schema.fields:
        return chunks_df.select(
            *extra_columns, F.explode(F.array_repeat(F.lit(0), "_size")).alias("_row")
        ).drop("_row")
    return chunks_df.select(*extra_columns, F.inline(read_chunks("_path", "_piece")))


def append_files(
    df: DataFrame, keys: Sequence[str], root: str, file_prefix: str, rows_per_file: int
) -> None:
    """Append ``df`` to the table at the local path ``root``. Each task writes the table partitions it has rows for."""
    sorted_df = _sort_by_partition_keys(df, keys)
    limit = min(rows_per_file, MAX_ROWS_PER_FILE)
    with RunFolder(
        df.sparkSession, "_incoming", parent=f"file:{root}"
    ) as run, row_limited_batches(df.sparkSession):
        staging_dir = run.root.removeprefix("file:")
        write = partial(
            _write,
            keys=list(keys),
            root=staging_dir,
            prefix=file_prefix,
            limit=limit,
            codec=_codec(df),
        )
        # Each task attempt writes to its own directory. Only successful attempts return an ID and get committed.
        for (attempt_id,) in sorted_df.mapInArrow(write, "attempt string").collect():
            _merge_directory_into(root, f"{staging_dir}/{attempt_id}")


def _sort_by_partition_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster each task's rows by partition key, casting keys as needed so that Python formats them as Spark would.

    Spark can sort by a single numeric column without comparing rows, so this sorts by the key hash alone.
    A hash collision may interleave table partitions, which only results in extra files.
    """
    keys_to_cast = (key for key in keys if df.schema[key].dataType not in (INT, LONG))
    string_columns = {
        key: F.make_valid_utf8(F.col(key).cast("string")) for key in keys_to_cast
    }
    # xxhash64 ignores nulls, so include a null flag for each key.
    hashed_df = df.withColumns(string_columns).withColumn(
        "_folder", F.xxhash64(*keys, *map(F.isnull, keys))
    )
    return hashed_df.sortWithinPartitions("_folder").drop("_folder")


def _codec(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.parquet.compression.codec").lower()


def _write(
    batches: Iterator[pa.RecordBatch],
    keys: list[str],
    root: str,
    prefix: str,
    limit: int,
    codec: str,
) -> Iterator[pa.RecordBatch]:
    attempt_id = uuid.uuid4().hex
    file_counter = itertools.count()
    stem = f"{prefix}-{TaskContext.get().partitionId():05d}-{attempt_id}"
    os.makedirs(f"{root}/{attempt_id}")
    for partition_values, slices in groupby(
        _split_by_partition_keys(batches, keys), itemgetter(0)
    ):
        partition_dir = "/".join(
            [root, attempt_id, *map(folder_name, keys, partition_values)]
        )
        os.makedirs(partition_dir, exist_ok=True)
        for table, file_index in zip(
            _chunk_into_tables(map(itemgetter(1), slices), limit), file_counter
        ):
            # Omit float statistics: Arrow excludes NaN from min/max, but Spark sorts NaN highest and would skip those rows.
            stats_columns = [
                field.name
                for field in table.schema
                if not pa.types.is_floating(field.type)
            ]
            options = {
                "write_statistics": stats_columns,
                "write_page_checksum": True,
                "store_schema": False,
            }
            buffer = pa.BufferOutputStream()
            use_dictionary = len(table) >= _MIN_ROWS_FOR_DICTIONARY_ENCODING
            pq.write_table(
                table,
                buffer,
                compression=codec,
                use_dictionary=use_dictionary,
                **options,
            )
            with open(
                f"{partition_dir}/{stem}.c{file_index:03d}.{codec}.parquet", "xb"
            ) as file:
                file.write(buffer.getvalue())
    yield pa.record_batch({"attempt": [attempt_id]})


def _split_by_partition_keys(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield the partition values and data columns for each contiguous slice of a batch with the same keys."""
    for batch in filter(len, batches):
        boundaries = sorted(
            {0}.union(
                *(pc.run_end_encode(batch[key]).run_ends.to_pylist() for key in keys)
            )
        )
        partition_values = zip(
            *(batch[key].take(boundaries[:-1]).to_pylist() for key in keys)
        )
        data = batch.select([name for name in batch.schema.names if name not in keys])
        yield from zip(
            partition_values,
            (data.slice(start, stop - start) for start, stop in pairwise(boundaries)),
        )


def _chunk_into_tables(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``limit`` rows. The last table may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        while row_count + len(batch) >= limit:
            yield pa.Table.from_batches([*buffer, batch.slice(0, limit - row_count)])
            batch = batch.slice(limit - row_count)
            buffer = []
            row_count = 0
        buffer.append(batch)
        row_count += len(batch)
    if row_count:
        yield pa.Table.from_batches(buffer)


def _merge_directory_into(target: str, source: str) -> None:
    """Merge ``source`` into ``target``, moving new directories whole. File names are unique, so none is overwritten."""
    for name in os.listdir(source):
        if os.path.isdir(f"{target}/{name}"):
            _merge_directory_into(f"{target}/{name}", f"{source}/{name}")
        else:
            os.rename(f"{source}/{name}", f"{target}/{name}")


def _list_file_batches(
    batches: Iterator[pa.RecordBatch], pattern: str
) -> Iterator[pa.RecordBatch]:
    directories = (
        directory for batch in batches for directory in batch["folder"].to_pylist()
    )
    files = (
        file
        for directory in directories
        for file in _walk_data_files(directory, pattern)
    )
    while file_batch := list(islice(files, _FILES_PER_BATCH)):
        yield pa.record_batch(
            list(map(pa.array, zip(*file_batch))), ["_path", "_bytes"]
        )


def _walk_data_files(directory: str, pattern: str) -> Iterator[tuple[str, int]]:
    """Recursively yield each matching file's path and size. Like Spark, skip hidden, partially copied and empty files."""
    with os.scandir(directory) as entries:
        for entry in entries:
            name = entry.name
            if (
                name.startswith(".")
                or (name.startswith("_") and "=" not in name)
                or name.endswith("._COPYING_")
            ):
                continue
            if entry.is_dir():
                yield from _walk_data_files(entry.path, pattern)
            elif fnmatchcase(name, pattern) and (size := entry.stat().st_size):
                yield entry.path, size


@contextmanager
def _open_parquet_file(path: str) -> Iterator[pq.ParquetFile]:
    """Open a Parquet file and add its path to read errors, since Arrow does not report which file is corrupt."""
    try:
        with pa.OSFile(path) as source:
            yield pq.ParquetFile(source, page_checksum_verification=True)
    except (OSError, pa.ArrowException) as error:
        raise OSError(f"cannot read {path}: {error}") from error


def _read_row_count(path: str) -> int:
    with _open_parquet_file(path) as file:
        return file.metadata.num_rows


def _pieces(
    chunk_ids: Iterator[tuple[str, int]], schema: pa.Schema, limit: int
) -> Iterator[pa.Table]:
    """Yield a table for each (path, chunk index) pair. A file's chunks arrive in order, so it is read only once."""
    for path, file_chunk_ids in groupby(chunk_ids, itemgetter(0)):
        with _open_parquet_file(path) as file:
            batches = (
                _conform_to_schema(batch, schema)
                for batch in file.iter_batches(limit, use_threads=False)
            )
            tables = enumerate(_chunk_into_tables(batches, limit))
            for _, chunk_index in file_chunk_ids:
                yield next(table for index, table in tables if index == chunk_index)


def _conform_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Align ``batch`` with ``schema``, matching names case-insensitively and filling missing columns with nulls."""
    if batch.schema == schema:
        return batch
    columns_by_name = dict(zip(map(str.lower, batch.schema.names), batch.columns))
    columns = (
        columns_by_name.get(field.name.lower(), pa.nulls(len(batch), field.type))
        for field in schema
    )
    return pa.record_batch(list(columns), schema=schema)


def _batch_as_list_arrays(
    tables: Iterator[pa.Table], limit: int
) -> Iterator[pa.ListArray]:
    """Yield list arrays with one list of rows per table, flushing once at least ``limit`` rows are buffered."""
    buffer, row_count = [], 0
    for table in tables:
        buffer.append(table)
        row_count += len(table)
        if row_count >= limit:
            yield _to_list_array(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield _to_list_array(buffer)


def _to_list_array(tables: Sequence[pa.Table]) -> pa.ListArray:
    rows = pa.concat_tables(tables).combine_chunks().to_struct_array().combine_chunks()
    return pa.ListArray.from_arrays(
        pa.array(accumulate(map(len, tables), initial=0), pa.int32()), rows
    )
