"""Batch jobs that ingest a topic into the archive.

Jobs that replay a full topic raise ``IncompleteReadError`` and change nothing if a partition is only partly read.
"""

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from candlehouse.errors import EmptyInputError, IncompleteReadError, RowCountError
from candlehouse.operators import decode
from candlehouse.operators.inventory import size_of
from candlehouse.operators.layout import build_classified_archive_rows, archive_rows
from candlehouse.operators.repair import retry_rejected
from candlehouse.operators.versions import get_latest_versions
from candlehouse.plans.replays import PartitionReadResult, Replay
from candlehouse.schemas import FIELDS, POSITION_COLUMNS
from candlehouse.session import split_codegen
from candlehouse.sources.archive import Archive
from candlehouse.sources.catalog import PublishedArchive
from candlehouse.sources.log import LogSource
from candlehouse.sources.marks import get_run_times
from candlehouse.sources.object_store import ObjectStore, StoreAccess
from candlehouse.storage import RunFolder, write_table

logger = logging.getLogger(__name__)

ARCHIVED = "archived"
ARCHIVED_UNDATED = "archived_undated"
OUTCOMES = (ARCHIVED, ARCHIVED_UNDATED, *decode.REJECT_REASONS)


class TopicOutcome(NamedTuple):
    """Result of archiving one topic, with counts read back from its archive."""

    topic: str
    written: bool
    archive_rows: int
    archive_folders: int


class RunOutcome(NamedTuple):
    """Result of one scheduled run, including the archive's row count after the run."""

    run_at: datetime
    partitions: list[PartitionReadResult]
    replaced: bool
    archive_rows: int


def replay_topic(
    source: LogSource, topic: str, partitions: Iterable[int] | None = None
) -> DataFrame:
    """Read all messages currently in the topic, or in the given partitions.

    End offsets are pinned up front, so later actions on the result never see newer messages. Start offsets are
    not pinned, so a long replay does not fail if messages expire while it runs.
    """
    return Replay.of_topic(source, topic, partitions).messages()


def replay_run(
    source: LogSource, watermarks_df: DataFrame, topic: str, run_at: datetime | None
) -> DataFrame:
    """Read the topic as of a scheduled run. Partitions missing either watermark are skipped with a warning."""
    return Replay.of_run(source, watermarks_df, topic, run_at).messages()


def write_records(records_df: DataFrame, archive: Archive | PublishedArchive) -> int:
    """Overwrite the archive with decoded records. Empty input or a schema mismatch raises and changes nothing."""
    row_count = archive.replace(
        archive_rows(
            records_df, *(name for name in archive.added if name in records_df.columns)
        )
    )
    logger.info("archived %d accepted messages in %s", row_count, archive.path)
    return row_count


def archive_topic(
    source: LogSource, topic: str, archive: Archive | PublishedArchive
) -> int:
    """Run the main job: overwrite the archive with the topic's well-formed messages and return their count."""
    return archive_replay(Replay.of_topic(source, topic), archive)


def archive_replay(replay: Replay, archive: Archive | PublishedArchive) -> int:
    """Overwrite the archive with a replay's well-formed messages after checking the staged rows for completeness."""
    row_count = archive.replace(
        build_classified_archive_rows(replay.messages(), archive.added),
        vet=replay.verify,
    )
    rejected_count = sum(partition.rejected for partition in replay.partitions)
    logger.info(
        "archived %d accepted messages in %s, and skipped %d",
        row_count,
        archive.path,
        rejected_count,
    )
    return row_count


def archive_verified_runs(
    source: LogSource, watermarks_df: DataFrame, topic: str, archive: Archive
) -> Iterator[RunOutcome]:
    """Refresh the archive for each scheduled run in order. An incomplete or empty run fails, but later runs continue."""
    for run_at in get_run_times(watermarks_df, topic):
        replay = Replay.of_run(source, watermarks_df, topic, run_at)
        try:
            replaced = archive_replay(replay, archive) > 0
        except (IncompleteReadError, EmptyInputError) as error:
            logger.error("the run at %s failed: %s", run_at, error)
            replaced = False
        yield RunOutcome(
            run_at, replay.partitions, replaced, archive.read_keys().count()
        )


def archive_to_store(
    spark: SparkSession,
    source: LogSource,
    topic: str,
    store: ObjectStore,
    path: str,
    *other_paths: str,
) -> tuple[StoreAccess, int, int]:
    """Archive the topic with an object store's settings, scoped to this job and the bucket of ``path``.

    Pass the log or shared directory in ``other_paths`` if it is in another bucket of the same store.
    Returns the settings used for the write, and the row and partition counts read back from the archive.
    """
    with store.in_force(spark, path, *other_paths):
        archive = Archive(spark, path)
        archive_topic(source, topic, archive)
        return StoreAccess.of(spark, path), *size_of(archive.read_keys())


def archive_run(
    source: LogSource,
    watermarks_df: DataFrame,
    topic: str,
    run_at: datetime,
    archive: Archive,
) -> int:
    """Refresh the archive from the messages retained at the time of a scheduled run. An empty run is a no-op.

    Unlike ``archive_verified_runs``, this accepts an incomplete read from a lagging copy of the topic.
    """
    try:
        return write_records(
            decode.accepted(replay_run(source, watermarks_df, topic, run_at)), archive
        )
    except EmptyInputError as error:
        logger.warning("topic %s, run at %s: %s", topic, run_at, error)
        return 0


def archive_latest_versions(
    source: LogSource, topic: str, archive: Archive | PublishedArchive
) -> int:
    """Overwrite the archive with the latest version of each candle, dropping earlier versions and duplicates."""
    with _stage_verified_records(source, topic, archive.added) as records_df:
        return write_records(get_latest_versions(records_df, *archive.added), archive)


def archive_touched_folders(
    source: LogSource, topic: str, archive: Archive | PublishedArchive
) -> int:
    """Overwrite only the archive partitions the topic has data for, preserving history beyond broker retention."""
    replay = Replay.of_topic(source, topic)
    return archive.replace_folders(
        build_classified_archive_rows(replay.messages(), archive.added),
        vet=replay.verify,
    )


def archive_period(
    source: LogSource,
    topic: str,
    archive: Archive | PublishedArchive,
    start_date: date,
    end_date: date,
) -> int:
    """Rebuild ``start_date`` through ``end_date`` from the topic, leaving all other dates unchanged."""
    with _stage_verified_records(source, topic, archive.added) as records_df:
        return archive.replace_period(
            archive_rows(records_df, *archive.added), start_date, end_date
        )


def archive_with_new_column(
    source: LogSource,
    topic: str,
    archive: Archive,
    field_name: str,
    data_type: DataType,
    last_archived: date,
) -> int:
    """Add an archive column for a new payload field and append messages whose window starts after ``last_archived``.

    Messages without a parseable window start are also appended. Existing files are not rewritten, and the other jobs
    populate the column from then on. Idempotent for a given field and date. Returns the number of rows added.
    """
    with _stage_verified_records(
        source, topic, archive.added | {field_name: data_type}
    ) as records_df:
        archive.add_column(field_name, data_type)
        is_new_or_undated = F.coalesce(
            F.make_date("year", "month", "day") > last_archived, F.lit(True)
        )
        commit_marker_path = (
            f"{archive.path}/_receipts/{field_name}-after-{last_archived}"
        )
        return archive.append_once(
            archive_rows(records_df, *archive.added).filter(is_new_or_undated),
            commit_marker_path,
        )


def archive_topics(
    source: LogSource, archives: Mapping[str, Archive]
) -> list[TopicOutcome]:
    """Archive each topic to its own target. Topics without candles are skipped; any other error stops the job."""
    outcomes = []
    for topic, archive in archives.items():
        try:
            archive_topic(source, topic, archive)
        except EmptyInputError as error:
            logger.warning("topic %s: %s", topic, error)
            outcomes.append(TopicOutcome(topic, False, 0, 0))
        else:
            outcomes.append(TopicOutcome(topic, True, *size_of(archive.read_keys())))
    return outcomes


def archive_with_quarantine(
    source: LogSource, topic: str, archive: Archive, quarantine_path: str
) -> dict[str, int]:
    """Archive the topic, quarantine its rejected messages, and return the written message count per outcome.

    The topic is read once, so both outputs come from the same snapshot and their row counts must reconcile with it.
    If no message is well-formed, the archive is unchanged, but the quarantine table still records the reject reasons.
    """
    reject_reason = F.col("reject_reason")
    replay = Replay.of_topic(source, topic)
    classified_df = decode.with_extra_fields(
        decode.classify_messages(replay.messages()), archive.added
    )
    snapshot_df = classified_df.withColumn(
        "value", F.when(reject_reason.isNotNull(), F.col("value"))
    )
    quarantine_dfs = []

    def verify_and_quarantine(staged_df: DataFrame) -> None:
        replay.verify(staged_df)
        rejected_df = staged_df.filter(reject_reason.isNotNull()).select(
            *decode.REJECT_COLUMNS
        )
        quarantine_dfs.append(
            write_table(rejected_df, quarantine_path).select(reject_reason)
        )

    try:
        row_count = archive.replace(
            archive_rows(snapshot_df, *archive.added, *decode.REJECT_COLUMNS),
            vet=verify_and_quarantine,
        )
    except EmptyInputError as error:
        logger.warning("topic %s: %s", topic, error)
        outcomes_df = quarantine_dfs[0]
    else:
        logger.info("archived %d accepted messages in %s", row_count, archive.path)
        archive_outcome = F.when(F.col("year").isNull(), ARCHIVED_UNDATED).otherwise(
            ARCHIVED
        )
        outcomes_df = quarantine_dfs[0].union(
            archive.read_keys().select(archive_outcome)
        )

    read_count = sum(
        partition.accepted + partition.rejected for partition in replay.partitions
    )
    outcome_counts = dict.fromkeys(OUTCOMES, 0) | dict(
        outcomes_df.groupBy(reject_reason).count().collect()
    )
    if sum(outcome_counts.values()) != read_count:
        raise RowCountError(
            f"read {read_count} messages of topic {topic}, but wrote {outcome_counts}"
        )
    return outcome_counts


def recover_rejected(
    rejected_df: DataFrame, recovered_path: str, quarantine_path: str
) -> DataFrame:
    """Write repairable rejected messages as records, and quarantine the rest unchanged.

    ``rejected_df`` is a quarantine table or the result of ``decode.rejected``. Returns the recovered records.
    """
    with RunFolder(rejected_df.sparkSession, "recovery") as run_folder:
        retried_df = run_folder.stage(retry_rejected(rejected_df))
        recovered_df = write_table(
            retried_df.filter("recovered").select(
                *POSITION_COLUMNS, "reject_reason", *FIELDS
            ),
            recovered_path,
        )
        write_table(
            retried_df.filter(~F.col("recovered")).select(*decode.REJECT_COLUMNS),
            quarantine_path,
        )
    return recovered_df


@contextmanager
def _stage_verified_records(
    source: LogSource, topic: str, extras: Mapping[str, DataType]
) -> Iterator[DataFrame]:
    """Verify that the topic was fully read and yield its well-formed messages, staged until the context exits."""
    replay = Replay.of_topic(source, topic)
    classified_df = decode.with_extra_fields(
        decode.classify_messages(replay.messages()), extras
    ).drop("key", "value")
    with RunFolder(classified_df.sparkSession, "snapshot") as run_folder:
        with split_codegen(classified_df.sparkSession):
            snapshot_df = run_folder.stage(classified_df)
        replay.verify(snapshot_df)
        yield snapshot_df.filter(F.col("reject_reason").isNull()).drop("reject_reason")
