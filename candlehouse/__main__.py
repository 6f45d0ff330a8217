"""Entry point for the scheduled archive job: ``python -m candlehouse``, configured by environment variables."""

import argparse
import logging
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from candlehouse.errors import SettingsError
from candlehouse.plans import ingest
from candlehouse.plans.incremental import IncrementalArchiver
from candlehouse.session import build_session
from candlehouse.settings import Settings
from candlehouse.sources.archive import Archive
from candlehouse.sources.catalog import CataloguedArchive, PublishedArchive
from candlehouse.sources.kafka import KafkaLog
from candlehouse.sources.log import FileLog, LogSource
from candlehouse.streaming.archiving import ArchiveAppender
from candlehouse.streaming.periods import PeriodAppender

_REPLAY_JOBS = {
    "replace": ingest.archive_topic,
    "touched": ingest.archive_touched_folders,
    "latest": ingest.archive_latest_versions,
}
_PERIOD_JOBS = {"periods": PeriodAppender.run, "recheck": PeriodAppender.recheck}
_RESUMABLE_MODES = ("append", "stream", *_PERIOD_JOBS)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="candlehouse", description="Archive a topic of candles as Parquet folders."
    )
    parser.add_argument(
        "--mode",
        choices=[*_REPLAY_JOBS, *_RESUMABLE_MODES, "rollback"],
        default="replace",
        help="replace the whole archive (the default), only the folders that the topic touches, the whole "
        "archive with only each candle's latest version, or add what no earlier run took: by offsets (append) "
        "or as a stream that stops when it has caught up (stream). periods streams a log that has a folder for each "
        "period, and recheck looks for late files in its closed ones. rollback shows the previous version of a table",
    )
    parser.add_argument(
        "--progress",
        metavar="FOLDER",
        help="where the modes that add rows keep their progress",
    )
    args = parser.parse_args(argv)
    if (args.mode in _RESUMABLE_MODES) != bool(args.progress):
        parser.error(
            f"--progress goes with the modes {', '.join(_RESUMABLE_MODES)}, and they need it"
        )
    return args


def run(
    spark: SparkSession,
    settings: Settings,
    mode: str = "replace",
    progress: str | None = None,
) -> int:
    """Run the job in the caller's session and return the number of rows archived."""
    if mode == "rollback":
        return _roll_back(spark, settings)
    source = _create_source(spark, settings)
    archive = _create_target(spark, settings, mode)
    if mode == "append":
        return IncrementalArchiver(source, settings.topic, archive, progress).run()
    if mode == "stream":
        job = ArchiveAppender(archive, progress, settings.topic)
        with job.reporting():
            return job.run(source).accepted
    if mode in _PERIOD_JOBS:
        if settings.log_path is None:
            raise SettingsError("only a log in files, named by LOG_PATH, has periods")
        return _PERIOD_JOBS[mode](
            PeriodAppender(settings.log_path, settings.topic, archive, progress)
        ).accepted
    return _REPLAY_JOBS[mode](source, settings.topic, archive)


def _roll_back(spark: SparkSession, settings: Settings) -> int:
    if settings.table is None:
        raise SettingsError(
            "only an archive that is published as ARCHIVE_TABLE has earlier versions"
        )
    archive = PublishedArchive(spark, settings.target, settings.table)
    return archive.rows_in(archive.roll_back())


def _create_source(spark: SparkSession, settings: Settings) -> LogSource:
    if settings.kafka_servers:
        return KafkaLog(
            spark, settings.kafka_servers, transactional=settings.transactional
        )
    return FileLog(spark, settings.log_path)


def _create_target(
    spark: SparkSession, settings: Settings, mode: str
) -> Archive | PublishedArchive:
    if settings.table is None:
        return Archive(spark, settings.target)
    return (PublishedArchive if mode in _REPLAY_JOBS else CataloguedArchive)(
        spark, settings.target, settings.table
    )


def main(
    argv: Sequence[str] | None = None, environment: Mapping[str, str] = os.environ
) -> None:
    """Start a Spark session, run the job, and always stop the session. Any error fails the process."""
    args = parse_arguments(argv)
    settings = Settings.from_environment(environment)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("candlehouse").setLevel(settings.log_level)
    spark = build_session(settings.master, settings.spark_settings())
    try:
        print(
            f"archived {run(spark, settings, args.mode, args.progress)} rows in {settings.target}"
        )
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
