"""Finalize each candle a fixed grace period after its window ends, and emit it exactly once."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.functions.candles import FIVE_MINUTES, ONE_MINUTE
from candlehouse.functions.times import MINUTE_MS, seoul_date
from candlehouse.operators.joins import join_lookup
from candlehouse.operators.versions import latest
from candlehouse.schemas import (
    DATE,
    LONG,
    PRICE_TYPES,
    PRICE_COLUMNS,
    PUBLICATION_ORDER,
    PUBLICATION_TYPES,
    STRING,
    TIMESTAMP,
    build_schema,
)
from candlehouse.session import create_local_dataframe
from candlehouse.sources.folders import PartitionedTable
from candlehouse.storage import Files, RunFolder, write_table
from candlehouse.streaming.job import StreamJob
from candlehouse.streaming.prices import parse_valid_candles

GRACE_MINUTES = 10

# A partition's latest timestamp is trusted only if it is at most this far ahead of its second latest or of stream time.
MAX_LEAP_MINUTES = 30

_CANDLE_KEY = ["stock_code", "candle", "bar_end"]
_CANDLES_SCHEMA = build_schema(
    stock_code=STRING,
    candle=STRING,
    bar_end=TIMESTAMP,
    **PUBLICATION_TYPES,
    **PRICE_TYPES,
    messages=LONG,
    batch=LONG,
    trade_date=DATE,
)


class _Clock(NamedTuple):
    """The stream time after a batch, plus any unconfirmed latest timestamp per partition, in epoch microseconds."""

    batch: int = -1
    time: int = -(2**63)
    unconfirmed: tuple[tuple[int, int], ...] = ()

    def after(self, batch_id: int, messages_df: DataFrame) -> "_Clock":
        """Return the clock after processing a batch. Stream time never decreases.

        If a partition has only one distinct timestamp in the batch, an earlier unconfirmed one serves as its second latest.
        """
        unconfirmed = dict(self.unconfirmed)
        partition_times = []
        for partition, latest_ts, second_latest_ts in _get_latest_two_timestamps(
            messages_df
        ):
            unconfirmed_ts = unconfirmed.pop(partition, latest_ts)
            if second_latest_ts is None and unconfirmed_ts < latest_ts:
                second_latest_ts = unconfirmed_ts
            reference_ts = (
                self.time
                if second_latest_ts is None
                else max(self.time, second_latest_ts)
            )
            if latest_ts <= reference_ts + MAX_LEAP_MINUTES * MINUTE_MS * 1000:
                partition_times.append(latest_ts)
                continue
            unconfirmed[partition] = latest_ts
            if second_latest_ts is not None:
                partition_times.append(second_latest_ts)
        return _Clock(
            batch_id,
            max(self.time, min(partition_times, default=self.time)),
            tuple(unconfirmed.items()),
        )


class CandleFinalizer(StreamJob):
    """Finalizes candles and maintains three append-only tables under ``path``.

    A message is on time if its timestamp is within the grace period, regardless of arrival time. A candle closes
    when stream time passes its deadline. Stream time advances to the time of the slowest partition in each batch,
    so an idle partition cannot stall it and a single far-future timestamp cannot advance it.

    - ``closed`` receives each candle once, when it closes.
    - ``late`` receives messages timestamped after the grace period.
    - ``amendments`` receives on-time messages that arrive after their candle has closed. It stays empty if
      messages arrive in order. ``read`` merges it in, so the result is independent of arrival order.

    Only open candles are kept as state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        checkpoint: str,
        topic: str,
        grace_minutes: int = GRACE_MINUTES,
    ):
        super().__init__(spark, checkpoint, topic)
        self.closed, self.amendments, self.late = (
            PartitionedTable(spark, f"{path}/{name}", _CANDLES_SCHEMA, ["trade_date"])
            for name in ("closed", "amendments", "late")
        )
        self._deadline = F.unix_micros("bar_end") + grace_minutes * MINUTE_MS * 1000
        self._files = Files(spark, self.checkpoint)

    def plan(self, log_df: DataFrame) -> DataFrame:
        candles_df = parse_valid_candles(log_df, ONE_MINUTE, FIVE_MINUTES)
        return candles_df.select(
            *_CANDLE_KEY,
            *PUBLICATION_ORDER,
            *PRICE_COLUMNS,
            F.lit(1).cast("long").alias("messages"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_clock = self._clock()
        if previous_clock.batch >= batch_id:
            return
        metadata_columns = {
            "batch": F.lit(batch_id).cast("long"),
            "trade_date": seoul_date("bar_end"),
        }
        is_on_time = F.unix_micros("timestamp") <= self._deadline
        with RunFolder(self.spark, "batch") as run_folder:
            messages_df = run_folder.stage(batch_df)
            clock = previous_clock.after(batch_id, messages_df)
            open_df = self._open(batch_id - 1).select(*messages_df.columns)
            candles_df = run_folder.stage(
                _merged(messages_df.filter(is_on_time).union(open_df)).withColumns(
                    metadata_columns
                )
            )

            was_closed = self._deadline < previous_clock.time
            is_closed = self._deadline < clock.time
            self.late.append_once(
                messages_df.filter(~is_on_time).withColumns(metadata_columns),
                self.receipt("late"),
                batch_id,
            )
            self.closed.append_once(
                candles_df.filter(is_closed & ~was_closed),
                self.receipt("closed"),
                batch_id,
            )
            if batch_id:
                self.amendments.append_once(
                    candles_df.filter(was_closed), self.receipt("amendments"), batch_id
                )
            write_table(candles_df.filter(~is_closed), self._open_path(batch_id))
        self._files.put(self._clock_path(batch_id), clock._asdict())

    def read(self) -> DataFrame:
        """Return all open and closed candles that have an on-time message, as of the last completed batch."""
        last_batch_id = self._clock().batch
        stored_df = (
            self.closed.read()
            .union(self.amendments.read())
            .filter(F.col("batch") <= last_batch_id)
        )
        return _merged(stored_df.union(self._open(last_batch_id))).select(
            *_CANDLE_KEY, *PRICE_COLUMNS, "messages"
        )

    def _open(self, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return create_local_dataframe(self.spark, [], _CANDLES_SCHEMA)
        return self.spark.read.schema(_CANDLES_SCHEMA).parquet(
            self._open_path(batch_id)
        )

    def _open_path(self, batch_id: int) -> str:
        """Return the open-candle state path. Batches alternate between two directories so a retry can read the previous state."""
        return f"{self.checkpoint}/open/{batch_id % 2}"

    def _clock(self) -> _Clock:
        records = filter(
            None, (self._files.get(self._clock_path(slot)) for slot in range(2))
        )
        return max(
            (_Clock(**record) for record in records),
            key=lambda clock: clock.batch,
            default=_Clock(),
        )

    def _clock_path(self, batch_id: int) -> str:
        """Return the clock path, alternating between two files. The clock is written last, so it also marks the batch complete."""
        return f"{self.checkpoint}/clock/turn-{batch_id % 2}"


def _get_latest_two_timestamps(
    messages_df: DataFrame,
) -> list[tuple[int, int, int | None]]:
    """Return each partition with its two latest distinct timestamps. The second is None if there is only one."""
    timestamps_df = messages_df.select(
        "partition", F.unix_micros("timestamp").alias("time")
    ).dropna()
    latest_df = timestamps_df.groupBy("partition").agg(F.max("time").alias("newest"))
    second_latest_ts = F.max(F.when(F.col("time") < F.col("newest"), F.col("time")))
    latest_two_df = (
        join_lookup(timestamps_df, latest_df, ["partition"], F.col("time"))
        .groupBy("partition", "newest")
        .agg(second_latest_ts)
    )
    return latest_two_df.collect()


def _merged(versions_df: DataFrame) -> DataFrame:
    return latest(
        versions_df,
        _CANDLE_KEY,
        PUBLICATION_ORDER,
        PRICE_COLUMNS,
        F.sum("messages").alias("messages"),
    )
