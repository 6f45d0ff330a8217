"""Bounded topic reads with a completeness check.

A read can be silently truncated: a copy of the topic may lag, and a broker that has lost a partition's tail still
serves the remaining messages. Messages are therefore staged, and their offsets compared with the requested ranges,
before anything is overwritten.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from candlehouse.errors import IncompleteReadError
from candlehouse.operators.offsets import Tally, collect_partition_tallies
from candlehouse.sources.log import EARLIEST, LogSource, OffsetRange
from candlehouse.sources.marks import (
    OffsetWatermarks,
    get_watermarks_at,
    get_retained_ranges,
)

logger = logging.getLogger(__name__)

LEFT_OUT = "left_out"
EMPTY = "empty"
COMPLETE = "complete"
SHORT = "short"


class PartitionReadResult(NamedTuple):
    """Result of reading a partition. ``start_gap`` is the first offset read, if any, minus the low watermark."""

    partition: int
    state: str
    accepted: int = 0
    rejected: int = 0
    start_gap: int | None = None


class Replay:
    """A read of ``topic`` between each partition's offset watermarks. Partitions missing a watermark are skipped.

    Unless ``pinned``, the read starts at the earliest retained offset, so it tolerates messages expiring meanwhile.
    ``verify`` stores its results in ``partitions``, even when it raises.
    """

    def __init__(
        self,
        source: LogSource,
        topic: str,
        watermarks: Sequence[OffsetWatermarks],
        pinned: bool,
    ):
        self.source = source
        self.topic = topic
        self.marks = watermarks
        self.pinned = pinned
        self.partitions: list[PartitionReadResult] = []
        self._ranges = [r for r in get_retained_ranges(watermarks) if r.low < r.high]

    @classmethod
    def of_topic(
        cls, source: LogSource, topic: str, partitions: Iterable[int] | None = None
    ) -> "Replay":
        """Create a replay of the topic, or the given partitions, bounded by the current end offsets."""
        requested = None if partitions is None else set(partitions)
        watermarks = [
            OffsetWatermarks(*r)
            for r in source.offsets(topic)
            if requested is None or r.partition in requested
        ]
        logger.info(
            "topic %s: reading up to %s",
            topic,
            {w.partition: w.high for w in watermarks},
        )
        return cls(source, topic, watermarks, pinned=False)

    @classmethod
    def of_run(
        cls,
        source: LogSource,
        watermarks_df: DataFrame,
        topic: str,
        run_at: datetime | None,
    ) -> "Replay":
        """Create a replay of the topic as of a scheduled run, logging a warning for any skipped partitions."""
        watermarks = get_watermarks_at(watermarks_df, topic, run_at)
        known_partitions = {r.partition for r in (*watermarks, *source.offsets(topic))}
        skipped = sorted(
            known_partitions - {r.partition for r in get_retained_ranges(watermarks)}
        )
        if skipped:
            logger.warning(
                "topic %s, run at %s: partitions %s have no marks and are left out",
                topic,
                run_at,
                skipped,
            )
        return cls(source, topic, watermarks, pinned=True)

    def messages(self) -> DataFrame:
        ranges = (
            self._ranges
            if self.pinned
            else [r._replace(low=EARLIEST) for r in self._ranges]
        )
        return self.source.read(self.topic, ranges)

    def verify(self, staged_df: DataFrame) -> None:
        """Raise ``IncompleteReadError`` unless every partition reached its end offset. Start gaps are only reported.

        ``staged_df`` must contain the ``partition``, ``offset`` and ``reject_reason`` of every message read.
        """
        tallies = {
            tally.partition: tally for tally in collect_partition_tallies(staged_df)
        }
        unread_ranges = self._short_tails(tallies)
        self.partitions = [
            _build_read_result(
                w, tallies.get(w.partition), w.partition in unread_ranges
            )
            for w in self.marks
        ]
        if start_gaps := {
            result.partition: result.start_gap
            for result in self.partitions
            if (result.start_gap or 0) > 0
        }:
            logger.warning(
                "topic %s: partitions began this far above their low offsets: %s",
                self.topic,
                start_gaps,
            )
        if unread_ranges:
            details = ", ".join(
                f"{r.partition} (from {r.low} up to {r.high})"
                for r in unread_ranges.values()
            )
            raise IncompleteReadError(
                f"topic {self.topic}: these partitions were not read to their end: {details}"
            )

    def _short_tails(self, tallies: Mapping[int, Tally]) -> dict[int, OffsetRange]:
        """Return each partition's unread trailing offset range, unless the source shows it is empty or expired."""
        next_offsets = {
            partition: tally.last_offset + 1 for partition, tally in tallies.items()
        }
        tails = (
            r._replace(low=next_offsets.get(r.partition, r.low)) for r in self._ranges
        )
        tails = {tail.partition: tail for tail in tails if tail.low < tail.high}
        if not tails:
            return {}
        # The tail may just be an offset gap if the log continues past it or ends with a transaction marker.
        ranges_to_check = []
        for retained in self.source.offsets(self.topic):
            if (tail := tails.get(retained.partition)) is None:
                continue
            if retained.low >= tail.high:
                logger.warning(
                    "topic %s, partition %d: offsets %d up to %d are not retained",
                    self.topic,
                    *tail,
                )
                del tails[retained.partition]
            elif retained.high > tail.high or (
                retained.high == tail.high and self.source.transactional
            ):
                ranges_to_check.append(tail._replace(low=max(tail.low, retained.low)))
        if ranges_to_check:
            non_empty_partitions = (
                self.source.read(self.topic, ranges_to_check)
                .select("partition")
                .distinct()
                .collect()
            )
            for partition in {tail.partition for tail in ranges_to_check} - {
                row.partition for row in non_empty_partitions
            }:
                del tails[partition]
        return tails


def _build_read_result(
    watermarks: OffsetWatermarks, tally: Tally | None, is_incomplete: bool
) -> PartitionReadResult:
    if None in watermarks:
        return PartitionReadResult(watermarks.partition, LEFT_OUT)
    state = (
        EMPTY
        if watermarks.low >= watermarks.high
        else SHORT if is_incomplete else COMPLETE
    )
    if tally is None:
        return PartitionReadResult(watermarks.partition, state)
    return PartitionReadResult(
        watermarks.partition,
        state,
        tally.accepted,
        tally.rejected,
        tally.first_offset - watermarks.low,
    )
