"""A persistent ledger of accepted and rejected message counts per micro-batch, and a listener that reports them.

Spark's progress metrics are lost when the session ends and omit batches interrupted by a crash. Each batch writes its
own ledger entry exactly once, even if retried. Entries also store running totals, so reading the totals takes a single
entry no matter how long the job has run.
"""

import json
import logging
import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)
from pyspark.sql.types import ArrayType

from candlehouse.operators.offsets import TALLY_SCHEMA, Tally
from candlehouse.schemas import LONG, build_schema
from candlehouse.session import create_local_dataframe
from candlehouse.storage import Files

logger = logging.getLogger(__name__)

ENTRIES_PER_FOLDER = 1000

_ENTRY_SCHEMA = build_schema(batch=LONG, tallies=ArrayType(TALLY_SCHEMA))
_LAST_EVENTS_SECONDS = 60


class Counts(NamedTuple):
    """Counts of accepted (well-formed) and rejected (malformed) messages."""

    accepted: int = 0
    rejected: int = 0

    @classmethod
    def total(cls, counts: Iterable["Counts | Tally"]) -> "Counts":
        return cls(
            *map(sum, zip(*((count.accepted, count.rejected) for count in counts)))
        )


class Ledger:
    """Stores one small JSON file per batch under ``path``, containing a ``Tally`` for each partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = Files(spark, self.path)

    def has(self, batch_id: int) -> bool:
        return self._files.exists(self._entry_path(batch_id))

    def record(self, batch_id: int, tallies: list[Tally]) -> None:
        """Atomically write the entry for the next batch, unless it already exists."""
        if self.has(batch_id):
            return
        totals = {total.partition: total for total in self.tallies()}
        for tally in tallies:
            totals[tally.partition] = (
                totals[tally.partition].plus(tally)
                if tally.partition in totals
                else tally
            )
        sections = {"tallies": tallies, "totals": sorted(totals.values())}
        entry = {
            "batch": batch_id,
            **{
                name: [item._asdict() for item in section]
                for name, section in sections.items()
            },
        }
        self._files.write_text(self._entry_path(batch_id), json.dumps(entry))

    def counts(self, batch_id: int) -> Counts:
        """Return the accepted and rejected counts for a recorded batch."""
        return Counts.total(self._part(self._entry_path(batch_id), "tallies"))

    def entries(self) -> DataFrame:
        """Return the ledger with one row per ``batch`` and partition."""
        if self._last_entry() is None:
            entries_df = create_local_dataframe(self.spark, [], _ENTRY_SCHEMA)
        else:
            entries_df = self.spark.read.schema(_ENTRY_SCHEMA).json(
                self.path, recursiveFileLookup=True, pathGlobFilter="*.json"
            )
        return entries_df.select("batch", F.inline("tallies"))

    def totals(self) -> DataFrame:
        """Return the totals across all batches, with one row per partition."""
        return create_local_dataframe(self.spark, self.tallies(), TALLY_SCHEMA)

    def tallies(self) -> list[Tally]:
        """Return the rows of ``totals`` without running a Spark job."""
        last_entry_path = self._last_entry()
        return self._part(last_entry_path, "totals") if last_entry_path else []

    def _part(self, entry_path: str, section_name: str) -> list[Tally]:
        return [
            Tally(**record)
            for record in json.loads(self._files.read_text(entry_path))[section_name]
        ]

    def _last_entry(self) -> str | None:
        directories = (
            f"{self.path}/{name}" for name in reversed(self._files.names(self.path))
        )
        paths = (
            f"{directory}/{name}"
            for directory in directories
            for name in reversed(self._files.names(directory))
        )
        return next((path for path in paths if path.endswith(".json")), None)

    def _entry_path(self, batch_id: int) -> str:
        return f"{self.path}/{batch_id // ENTRIES_PER_FOLDER:09d}/{batch_id:012d}.json"


class BatchReport(NamedTuple):
    """Message counts for a committed batch and the duration of its last attempt, in seconds."""

    batch: int
    accepted: int
    rejected: int
    seconds: float


def log_batch(report: BatchReport) -> None:
    logger.info("batch %d: accepted %d messages and rejected %d in %.1f s", *report)


class LedgerListener(StreamingQueryListener):
    """Calls ``report`` with the ledger counts for each committed batch of the streaming query ``name``.

    Spark runs listeners on a separate thread, so a slow or failing callback never blocks or stops the query.
    """

    def __init__(
        self, name: str, ledger: Ledger, report: Callable[[BatchReport], object]
    ):
        self.name = name
        self.ledger = ledger
        self.report = report
        self._open_runs: set[str] = set()
        self._run_ended = threading.Condition()

    @contextmanager
    def listening(self) -> Iterator[None]:
        """Register the listener for this context. On exit, wait up to a timeout for all batches of stopped runs to be reported."""
        streams = self.ledger.spark.streams
        streams.addListener(self)
        try:
            yield
        finally:
            active_run_ids = {str(query.runId) for query in streams.active}
            with self._run_ended:
                self._run_ended.wait_for(
                    lambda: self._open_runs <= active_run_ids, _LAST_EVENTS_SECONDS
                )
            streams.removeListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.name:
            with self._run_ended:
                self._open_runs.add(str(event.runId))

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        # Triggers with no new data also emit progress, using the ID of a batch that has not run yet.
        if progress.name == self.name and "addBatch" in progress.durationMs:
            duration_seconds = progress.durationMs["triggerExecution"] / 1000
            self.report(
                BatchReport(
                    progress.batchId,
                    *self.ledger.counts(progress.batchId),
                    duration_seconds,
                )
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._run_ended:
            self._open_runs.discard(str(event.runId))
            self._run_ended.notify_all()
