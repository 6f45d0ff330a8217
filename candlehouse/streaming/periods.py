"""Archive a log partitioned by period, at a cost that does not grow with the number of files already processed.

Spark's file source lists its whole folder on every start and tracks the name of every file it has ever read. Here
each period, such as ``day=2025-01-03``, is a stream with its own checkpoint and ledger, in one of three states:

- *Open*: every run scans it for new files. A new folder starts as open, even if it is for an old period.
- *Closed*: runs neither list it nor load its checkpoint, but ``recheck`` still ingests late files exactly once.
- *Retired*: it is never read again, so its list of processed files may be deleted. Its ledger is retained.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from candlehouse.errors import SettingsError
from candlehouse.operators.offsets import TALLY_SCHEMA
from candlehouse.schemas import STRING, build_schema
from candlehouse.session import create_local_dataframe
from candlehouse.sources.archive import Archive
from candlehouse.sources.log import FileLog
from candlehouse.storage import Files
from candlehouse.streaming.archiving import ArchiveAppender
from candlehouse.streaming.ledger import Counts

logger = logging.getLogger(__name__)

OPEN = "open"
CLOSED = "closed"
RETIRED = "retired"

_TOTALS_SCHEMA = StructType([*build_schema(period=STRING), *TALLY_SCHEMA])


class PeriodAppender:
    """Append every well-formed message of ``topic`` in the folders under ``log_path`` to the archive, exactly once.

    Folder names must sort chronologically. The latest ``open_periods`` periods stay open. An older period is closed by
    the first run that finds no new messages in it, so one that is still receiving data also stays open.
    """

    def __init__(
        self,
        log_path: str,
        topic: str,
        archive: Archive,
        checkpoint: str,
        open_periods: int = 2,
    ):
        if open_periods < 1:
            raise ValueError("the newest period must stay open")
        self.log_path = log_path.rstrip("/")
        self.topic = topic
        self.archive = archive
        self.checkpoint = checkpoint.rstrip("/")
        self.open_periods = open_periods
        self._log, self._files = Files(archive.spark, self.log_path), Files(
            archive.spark, self.checkpoint
        )
        self._rechecking = f"{self.checkpoint}/rechecking"

    def run(self) -> Counts:
        """Archive new messages in the open periods, close older idle periods, and return the counts."""
        states = self.states()
        latest_periods = list(states)[-self.open_periods :]
        counts = [self._finish_recheck()]
        for period in _get_periods_in_state(states, OPEN):
            counts.append(self._catch_up(period))
            if period not in latest_periods and not any(counts[-1]):
                self._mark(period, CLOSED)
        return Counts.total(counts)

    def recheck(self, since: str = "") -> Counts:
        """Archive late-arriving files in closed periods, starting from period ``since`` (inclusive)."""
        closed_periods = [
            period
            for period in _get_periods_in_state(self.states(), CLOSED)
            if period >= since
        ]
        return Counts.total(
            [self._finish_recheck(), *map(self._recheck, closed_periods)]
        )

    def retire(self, before: str) -> list[str]:
        """Run a final recheck of the closed periods earlier than ``before``, then retire them.

        Returns the obsolete stream checkpoint folders, which the caller may delete.
        """
        self._finish_recheck()
        expired_periods = sorted(
            period
            for period in self._marked(CLOSED) - self._marked(RETIRED)
            if period < before
        )
        for period in expired_periods:
            if self._log.exists(f"{self.log_path}/{period}"):
                self._recheck(period)
            self._mark(period, RETIRED)
        return [self.job(period).stream_progress for period in expired_periods]

    def states(self) -> dict[str, str]:
        """Return the state of each period currently in the log, oldest first."""
        markers = {
            period: state
            for state in (CLOSED, RETIRED)
            for period in self._marked(state)
        }
        states = {
            name: markers.get(name, OPEN)
            for name in self._log.names(self.log_path)
            if name[0] not in "_."
        }
        for name in _get_periods_in_state(states, OPEN):
            if self._log.is_file(f"{self.log_path}/{name}"):
                raise SettingsError(
                    f"{self.log_path} holds the file {name}, which is in no period's folder"
                )
        return states

    def totals(self) -> DataFrame:
        """Return ledger totals per ``period`` and partition, including periods no longer in the log."""
        periods = self._files.names(f"{self.checkpoint}/periods")
        rows = [
            (period, *tally)
            for period in periods
            for tally in self.job(period).ledger.tallies()
        ]
        return create_local_dataframe(self.archive.spark, rows, _TOTALS_SCHEMA)

    def job(self, period: str) -> ArchiveAppender:
        """Return the streaming job for a period. Its ledger records every batch."""
        return ArchiveAppender(
            self.archive, f"{self.checkpoint}/periods/{period}", self.topic
        )

    def _catch_up(self, period: str) -> Counts:
        return self.job(period).run(
            FileLog(self.archive.spark, f"{self.log_path}/{period}")
        )

    def _recheck(self, period: str) -> Counts:
        # Regular runs skip closed periods, so write a marker that lets the next run resume an interrupted recheck.
        self._files.put(self._rechecking, {"period": period})
        return self._finish_recheck()

    def _finish_recheck(self) -> Counts:
        pending_recheck = self._files.get(self._rechecking)
        if not pending_recheck:
            return Counts()
        late_counts = self._catch_up(pending_recheck["period"])
        if any(late_counts):
            logger.warning(
                "%d messages came to %s after it was closed",
                sum(late_counts),
                pending_recheck["period"],
            )
        self._files.put(self._rechecking, {})
        return late_counts

    def _mark(self, period: str, state: str) -> None:
        self._files.touch(f"{self.checkpoint}/{state}/{period}")
        logger.info("%s of %s is %s", period, self.log_path, state)

    def _marked(self, state: str) -> set[str]:
        return set(self._files.names(f"{self.checkpoint}/{state}"))


def _get_periods_in_state(states: dict[str, str], target_state: str) -> list[str]:
    return [period for period, state in states.items() if state == target_state]
