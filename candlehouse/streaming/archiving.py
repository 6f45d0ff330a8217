"""Streaming jobs that store the feed's candles unmodified, by appending, upserting or deduplicating them."""

import logging
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.functions.times import (
    date_parts,
    hourly_partition_columns,
    parse_timestamp,
    seoul_date,
    utc_date,
)
from candlehouse.operators.decode import accepted
from candlehouse.operators.joins import semi_join
from candlehouse.operators.layout import build_classified_archive_rows, archive_rows
from candlehouse.operators.offsets import collect_partition_tallies
from candlehouse.operators.versions import has_candle_key, latest
from candlehouse.schemas import (
    CANDLE_KEY,
    DATE,
    FIELD_TYPES,
    FIELDS,
    INT,
    PRICE_COLUMNS,
    PUBLICATION_ORDER,
    PUBLICATION_TYPES,
    build_schema,
)
from candlehouse.sources.archive import Archive
from candlehouse.sources.folders import PartitionedTable
from candlehouse.sources.log import LogSource
from candlehouse.storage import RunFolder
from candlehouse.streaming.job import StreamJob
from candlehouse.streaming.ledger import (
    BatchReport,
    Counts,
    Ledger,
    LedgerListener,
    log_batch,
)

logger = logging.getLogger(__name__)

_LATEST_MESSAGES_SCHEMA = build_schema(
    **FIELD_TYPES, **PUBLICATION_TYPES, date=DATE, hour=INT
)


class ArchiveAppender(StreamJob):
    """Appends every well-formed message to the archive exactly once, preserving history beyond broker retention.

    Spark's file sink would make the directory depend on its metadata log. This job writes a plain archive that
    the maintenance jobs can process as usual. Per-batch accepted and rejected counts are recorded in ``ledger``.
    """

    def __init__(self, archive: Archive, checkpoint: str, topic: str):
        super().__init__(archive.spark, checkpoint, topic)
        self.archive = archive
        self.ledger = Ledger(self.spark, f"{self.checkpoint}/ledger")
        self._this_run = Counts()

    def plan(self, log_df: DataFrame) -> DataFrame:
        return log_df.select("partition", "offset", "value")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # The ledger entry is written last, so its presence means the whole batch has been appended.
        if not self.ledger.has(batch_id):
            classified_df = build_classified_archive_rows(batch_df, self.archive.added)
            tallies = []
            marker_dir = self.receipt("archive")
            self.archive.append_once(
                classified_df,
                marker_dir,
                batch_id,
                vet=lambda staged_df: tallies.extend(
                    collect_partition_tallies(staged_df)
                ),
            )
            self.ledger.record(batch_id, tallies)
        self._this_run = Counts.total([self._this_run, self.ledger.counts(batch_id)])

    def run(self, source: LogSource) -> Counts:
        """Archive all available messages, stop, and return the accepted and rejected counts.

        A batch left incomplete by a failed run is counted in the run that completes it.
        """
        self._this_run = Counts()
        self.start(source).awaitTermination()
        logger.info(
            "accepted %d messages and rejected %d for %s",
            *self._this_run,
            self.archive.path,
        )
        return self._this_run

    def catch_up(self, source: LogSource) -> DataFrame:
        self.run(source)
        return self.read()

    def reporting(
        self, callback: Callable[[BatchReport], object] = log_batch
    ) -> AbstractContextManager[None]:
        """Return a context manager that passes each batch's counts to ``callback`` once Spark commits the batch."""
        return LedgerListener(self.name, self.ledger, callback).listening()

    def read(self) -> DataFrame:
        return self.archive.read()


class ArchiveUpserter(StreamJob):
    """Upserts the latest version of each candle into the archive, regardless of message arrival order.

    The archive has no source metadata, so each candle's latest message is stored in a table under the checkpoint
    directory, partitioned by the date and hour of its window end. A batch reads only the affected partitions. The
    query is therefore stateless, and arbitrarily late corrections are still compared with the right message.
    """

    def __init__(self, archive: Archive, checkpoint: str, topic: str):
        super().__init__(archive.spark, checkpoint, topic)
        self.archive = archive
        self.winners = PartitionedTable(
            self.spark,
            f"{self.checkpoint}/winners",
            _LATEST_MESSAGES_SCHEMA,
            ["date", "hour"],
        )

    def plan(self, log_df: DataFrame) -> DataFrame:
        messages_df = (
            accepted(log_df)
            .filter(has_candle_key())
            .withColumns(hourly_partition_columns(parse_timestamp("window_end")))
        )
        return messages_df.select(*_LATEST_MESSAGES_SCHEMA.names)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        key_columns = [*CANDLE_KEY, *self.winners.keys]
        value_columns = ["window_start", *PRICE_COLUMNS]
        partition_dates = F.collect_set(
            F.struct(utc_date(parse_timestamp("window_start")).alias("filed_on"))
        ).alias("days")
        self.winners.recover()
        with RunFolder(self.spark, "batch") as run_folder:
            versions_df = run_folder.stage(batch_df)
            if self.winners.branches():
                versions_df = versions_df.unionByName(
                    semi_join(
                        self.winners.read_folders(versions_df), versions_df, key_columns
                    )
                )
            latest_df = run_folder.stage(
                latest(
                    versions_df,
                    key_columns,
                    PUBLICATION_ORDER,
                    value_columns,
                    partition_dates,
                )
            )
            partitions_df = latest_df.select(
                "stock_code", F.inline("days")
            ).withColumns(date_parts("filed_on"))
            # Upsert the archive first: until ``winners`` is updated, a retried batch can still find the old partitions.
            self.archive.upsert(
                archive_rows(latest_df), CANDLE_KEY, look_in=partitions_df
            )
            self.winners.upsert(latest_df, key_columns)

    def read(self) -> DataFrame:
        return self.archive.read()


class CandleDeduplicator(StreamJob):
    """Merges topics into one table, deduplicating on all eight candle fields.

    Each batch is deduplicated against only the affected date partitions of the target table. This detects
    duplicates after any delay or restart without a separate, growing state store.
    """

    def __init__(self, spark: SparkSession, path: str, checkpoint: str, *topics: str):
        super().__init__(spark, checkpoint, *topics)
        self.table = PartitionedTable(
            spark, path, build_schema(**FIELD_TYPES, trade_date=DATE), ["trade_date"]
        )

    def plan(self, log_df: DataFrame) -> DataFrame:
        return accepted(log_df).select(
            *FIELDS, seoul_date(parse_timestamp("window_end")).alias("trade_date")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.insert_new(batch_df)

    def read(self) -> DataFrame:
        return self.table.read().select(*FIELDS)
