"""Incremental batch ingestion: each run appends only the offsets that earlier runs have not processed."""

import json
import logging
from collections.abc import Mapping

from candlehouse.operators.layout import build_classified_archive_rows
from candlehouse.plans.replays import Replay
from candlehouse.sources.archive import Archive
from candlehouse.sources.log import LogSource, OffsetRange
from candlehouse.sources.marks import OffsetWatermarks
from candlehouse.storage import Files

logger = logging.getLogger(__name__)


class IncrementalArchiver:
    """Append a topic to an archive, checkpointing each partition's offset in ``progress_path``.

    Each run has a numbered checkpoint directory. It records its end offsets before appending and writes a
    ``done`` marker afterwards. The next run first completes any interrupted run using that run's recorded
    offsets. This includes a run whose read stopped before reaching those offsets.
    """

    def __init__(
        self, source: LogSource, topic: str, archive: Archive, progress_path: str
    ):
        self.source = source
        self.topic = topic
        self.archive = archive
        self.progress_path = progress_path.rstrip("/")
        self._files = Files(archive.spark, self.progress_path)

    def run(self, end_offsets: Mapping[int, int | None] | None = None) -> int:
        """Append new messages up to each partition's end offset (exclusive) and return the number of rows added.

        By default, all available messages are read. A partition whose end offset is missing, None or not past its
        checkpoint is deferred to a later run, as are offsets that a lagging copy of the topic does not have yet.
        """
        retained_ranges = {
            offset_range.partition: offset_range
            for offset_range in self.source.offsets(self.topic)
        }
        target_offsets = {
            partition: offset_range.high
            for partition, offset_range in retained_ranges.items()
        }
        if end_offsets is not None:
            target_offsets = {
                p: min(high, end_offsets[p])
                for p, high in target_offsets.items()
                if end_offsets.get(p) is not None
            }

        last_run_id = self._last_run()
        rows_added = (
            self._append(last_run_id, retained_ranges)
            if last_run_id
            and not self._files.exists(f"{self._folder(last_run_id)}/done")
            else 0
        )
        committed_offsets = self._positions(last_run_id)
        new_offsets = {
            p: end
            for p, end in target_offsets.items()
            if end > committed_offsets.get(p, retained_ranges[p].low)
        }
        if new_offsets:
            self._files.write_text(
                f"{self._folder(last_run_id + 1)}/positions.json",
                json.dumps(committed_offsets | new_offsets),
            )
            rows_added += self._append(last_run_id + 1, retained_ranges)
        return rows_added

    def positions(self) -> dict[int, int]:
        """Return the next offset to read from each partition."""
        return self._positions(self._last_run())

    def _append(self, run_id: int, retained_ranges: Mapping[int, OffsetRange]) -> int:
        start_offsets = self._positions(run_id - 1)
        watermarks = []
        for partition, end in self._positions(run_id).items():
            earliest = (
                retained_ranges[partition].low if partition in retained_ranges else end
            )
            start = start_offsets.get(partition, earliest)
            if start < min(earliest, end):
                logger.warning(
                    "topic %s, partition %d: offsets from %d expired unread",
                    self.topic,
                    partition,
                    start,
                )
            if max(start, earliest) < end:
                watermarks.append(
                    OffsetWatermarks(partition, max(start, earliest), end)
                )
        replay = Replay(self.source, self.topic, watermarks, pinned=True)
        classified_df = build_classified_archive_rows(
            replay.messages(), self.archive.added
        )
        rows_added = self.archive.append_once(
            classified_df, receipt=self._folder(run_id), vet=replay.verify
        )
        self._files.touch(f"{self._folder(run_id)}/done")
        logger.info(
            "topic %s, run %d: appended %d rows", self.topic, run_id, rows_added
        )
        return rows_added

    def _last_run(self) -> int:
        """Return the ID of the latest run that recorded its end offsets, or 0 if there is none."""
        run_ids = (
            int(name.removeprefix("run-"))
            for name in reversed(self._files.names(self.progress_path, "run-"))
        )
        return next(
            (
                run_id
                for run_id in run_ids
                if self._files.exists(f"{self._folder(run_id)}/positions.json")
            ),
            0,
        )

    def _positions(self, run_id: int) -> dict[int, int]:
        stored_offsets = (
            json.loads(self._files.read_text(f"{self._folder(run_id)}/positions.json"))
            if run_id
            else {}
        )
        return {int(partition): offset for partition, offset in stored_offsets.items()}

    def _folder(self, run_id: int) -> str:
        return f"{self.progress_path}/run-{run_id:08d}"
