"""Queries that ingest the topic into the archive: full, partial, nightly and streaming loads."""

from collections.abc import Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from candlehouse.errors import EmptyInputError
from candlehouse.operators import decode, offsets
from candlehouse.operators.layout import build_classified_archive_rows
from candlehouse.plans import ingest, republish
from candlehouse.plans.incremental import IncrementalArchiver
from candlehouse.plans.replays import Replay
from candlehouse.queries.targets import (
    create_archive,
    create_catalogued_archive,
    create_published_archive,
    write_and_read_back,
    create_seeded_archive,
)
from candlehouse.schemas import (
    BOOLEAN,
    INT,
    LONG,
    POSITION_COLUMNS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from candlehouse.session import sharing_small_files, create_local_dataframe
from candlehouse.sources.archive import Archive
from candlehouse.sources.log import FileLog
from candlehouse.sources.marks import get_watermarks_at, get_run_times
from candlehouse.sources.names import folder_name
from candlehouse.sources.object_store import ObjectStore
from candlehouse.sources.tables import FEED_TOPIC, Tables
from candlehouse.storage import RunFolder
from candlehouse.streaming.archiving import ArchiveAppender

# Dummy endpoints and credentials. No endpoint is contacted because each bucket is simulated by a directory.
EXAMPLE_STORES = (
    ObjectStore("http://store-a.example:9000", "key-a", "made-up-secret-a"),
    ObjectStore("https://store-b.example", "key-b", "made-up-secret-b"),
)


def archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: replay the feed, skip malformed messages, and overwrite the archive with the rest.

    The result is read through the catalog, so filters prune partitions before their directories are listed.
    """
    archive = create_catalogued_archive(RunFolder(spark, "archive_topic"))
    ingest.archive_topic(Tables(spark, data_dir).log, FEED_TOPIC, archive)
    return archive.read()


def read_topic_records(
    spark: SparkSession, data_dir: str, topic: str = FEED_TOPIC
) -> DataFrame:
    """Run only the reader: decode the topic as of its latest run into typed records with source metadata."""
    tables = Tables(spark, data_dir)
    latest_run_at = max(get_run_times(tables.marks, topic), default=None)
    return decode.records(
        ingest.replay_run(tables.log, tables.marks, topic, latest_run_at)
    )


def write_records_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the writer: archive already decoded records, partitioned by window start date and stock."""
    archive = create_archive(RunFolder(spark, "write_records"))
    ingest.write_records(Tables(spark, data_dir).records, archive)
    return archive.read()


def nightly_archive_refresh(
    spark: SparkSession, data_dir: str, nights: int = 2
) -> DataFrame:
    """Run the most recent nightly refreshes on one archive. Messages past broker retention are dropped from it."""
    tables = Tables(spark, data_dir)
    archive = create_archive(RunFolder(spark, "nightly_refresh"))
    for run_at in get_run_times(tables.marks, FEED_TOPIC)[-nights:]:
        ingest.archive_run(tables.log, tables.marks, FEED_TOPIC, run_at, archive)
    return archive.read()


def archive_verified_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each nightly refresh only if all partitions were fully read. Returns one row per run and partition."""
    tables = Tables(spark, data_dir)
    archive = create_archive(RunFolder(spark, "verified_runs"))
    rows = [
        (
            run.run_at,
            result.partition,
            result.state,
            result.accepted,
            result.start_gap,
            run.replaced,
            run.archive_rows,
        )
        for run in ingest.archive_verified_runs(
            tables.log, tables.marks, FEED_TOPIC, archive
        )
        for result in run.partitions
    ]
    partition_fields = {
        "partition": INT,
        "state": STRING,
        "accepted": LONG,
        "start_gap": LONG,
    }
    return create_local_dataframe(
        spark,
        rows,
        build_schema(
            run_at=TIMESTAMP, **partition_fields, replaced=BOOLEAN, archive_rows=LONG
        ),
    )


def evolve_archive_schema(
    spark: SparkSession,
    data_dir: str,
    key: str = "volume",
    data_type: DataType = LONG,
    last_archived: date = date(2024, 12, 30),
) -> DataFrame:
    """Add a column for a new payload field to the stored archive, and append feed data after ``last_archived``."""
    tables = Tables(spark, data_dir)
    archive = create_seeded_archive(RunFolder(spark, "evolved"), tables)
    ingest.archive_with_new_column(
        tables.log, FEED_TOPIC, archive, key, data_type, last_archived
    )
    return archive.read()


def archive_available_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed with streaming runs that each process the available messages and stop.

    The log is delivered in two batches, split at the approximate median message timestamp. One run follows
    each batch, and a third finds no new data.
    """
    run_folder = RunFolder(spark, "available_now")
    messages_df = Tables(spark, data_dir).messages
    source = FileLog(spark, run_folder.path("inbox"))
    appender = ArchiveAppender(
        create_archive(run_folder), run_folder.path("checkpoint"), FEED_TOPIC
    )
    timestamp_ms = F.unix_millis("timestamp")
    in_first_batch = F.coalesce(
        timestamp_ms
        <= F.lit(
            messages_df.agg(F.percentile_approx(timestamp_ms, 0.5, 100)).first()[0]
        ),
        F.lit(True),
    )
    for batch_df in (
        messages_df.filter(in_first_batch),
        messages_df.filter(~in_first_batch),
    ):
        batch_df.write.mode("append").parquet(source.path)
        appender.start(source).awaitTermination()
    return appender.catch_up(source)


def archive_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed and quarantine rejected messages. Returns counts per outcome, which sum to the topic total."""
    tables = Tables(spark, data_dir)
    run_folder = RunFolder(spark, "with_quarantine")
    outcome_counts = ingest.archive_with_quarantine(
        tables.log,
        FEED_TOPIC,
        create_archive(run_folder),
        run_folder.path("quarantine"),
    )
    return create_local_dataframe(
        spark, list(outcome_counts.items()), build_schema(outcome=STRING, messages=LONG)
    )


def archive_new_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each nightly load incrementally, appending only the offsets that earlier runs have not processed."""
    tables = Tables(spark, data_dir)
    run_folder = RunFolder(spark, "new_offsets")
    archiver = IncrementalArchiver(
        tables.log, FEED_TOPIC, create_archive(run_folder), run_folder.path("progress")
    )
    for run_at in get_run_times(tables.marks, FEED_TOPIC):
        archiver.run(
            {
                w.partition: w.high
                for w in get_watermarks_at(tables.marks, FEED_TOPIC, run_at)
            }
        )
    return archiver.archive.read()


def archive_each_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each known topic to its own target, skipping topics without candles. Returns one row per topic."""
    tables = Tables(spark, data_dir)
    run_folder = RunFolder(spark, "each_topic")
    topics_df = tables.messages.select("topic", F.lit(1).alias("logged")).union(
        tables.marks.select("topic", F.lit(0))
    )
    message_counts = dict(topics_df.groupBy("topic").agg(F.sum("logged")).collect())
    archives = {
        topic: Archive(spark, run_folder.path(folder_name("topic", topic)))
        for topic in sorted(message_counts)
    }
    rows = [
        (topic, message_counts[topic], *rest)
        for topic, *rest in ingest.archive_topics(tables.log, archives)
    ]
    schema = build_schema(
        topic=STRING,
        messages=LONG,
        written=BOOLEAN,
        archive_rows=LONG,
        archive_folders=LONG,
    )
    return create_local_dataframe(spark, rows, schema)


def archive_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 12, 30),
    last: date = date(2025, 1, 3),
) -> DataFrame:
    """Rebuild a date range of the stored archive from the feed, leaving files for other dates unchanged."""
    tables = Tables(spark, data_dir)
    archive = create_seeded_archive(RunFolder(spark, "date_range"), tables)
    ingest.archive_period(tables.log, FEED_TOPIC, archive, first, last)
    return archive.read()


def topic_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a raw, reproducible snapshot of each topic up to the end offsets of its latest run."""
    tables = Tables(spark, data_dir)
    bounded_df = offsets.filter_to_latest_end_offsets(tables.messages, tables.marks)
    snapshot_df = bounded_df.select(
        *POSITION_COLUMNS,
        F.unix_millis("timestamp").alias("timestamp_ms"),
        "key",
        "value",
    )
    return write_and_read_back(spark, "snapshot", snapshot_df)


def topic_partition_subset(
    spark: SparkSession, data_dir: str, partitions: Iterable[int] = (0, 3, 6)
) -> DataFrame:
    """Read records from only the given topic partitions, for example to recover from a partial outage."""
    return decode.records(
        ingest.replay_topic(Tables(spark, data_dir).log, FEED_TOPIC, partitions)
    )


def overwrite_touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the stored archive partitions that the feed has data for, preserving older history."""
    tables = Tables(spark, data_dir)
    archive = create_seeded_archive(RunFolder(spark, "touched_folders"), tables)
    ingest.archive_touched_folders(tables.log, FEED_TOPIC, archive)
    return archive.read()


def archive_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive only the latest published version of each candle in the feed."""
    archive = create_archive(RunFolder(spark, "latest_versions"))
    ingest.archive_latest_versions(Tables(spark, data_dir).log, FEED_TOPIC, archive)
    return archive.read()


def recover_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the feed's rejected messages using known repairs, and quarantine those that cannot be repaired."""
    rejected_df = decode.rejected(Tables(spark, data_dir).feed)
    run_folder = RunFolder(spark, "recovered")
    return ingest.recover_rejected(
        rejected_df, run_folder.path("records"), run_folder.path("quarantine")
    )


def object_store_target(
    spark: SparkSession, data_dir: str, stores: Iterable[ObjectStore] = EXAMPLE_STORES
) -> DataFrame:
    """Archive the feed with each object store's settings in turn, and report the settings used for each write."""
    source = Tables(spark, data_dir).log
    run_folder = RunFolder(spark, "object_stores")
    rows = []
    for index, store in enumerate(stores):
        access, *counts = ingest.archive_to_store(
            spark, source, FEED_TOPIC, store, run_folder.path(f"bucket-{index}")
        )
        rows.append((*access, *counts))
    access = {
        "endpoint": STRING,
        "access_key": STRING,
        "path_style": BOOLEAN,
        "tls": BOOLEAN,
    }
    return create_local_dataframe(
        spark, rows, build_schema(**access, archive_rows=LONG, archive_folders=LONG)
    )


def replay_archive_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archive as feed messages and read them back as a subscriber, with per-stock sequence numbers."""
    replay_log = FileLog(spark, RunFolder(spark, "replay").path("log"))
    republish.replay_archive(Tables(spark, data_dir).archive, replay_log)
    return republish.decode_with_sequence(replay_log.topic(republish.REPLAY_TOPIC))
