"""Base classes for streaming jobs: starting a query, stopping once caught up, and resuming from a checkpoint.

No job sets a watermark, because the feed's timestamps are unreliable and a watermark would drop corrections
that arrive days late. Spark replays the last micro-batch on restart, so every job's ``absorb`` must be
idempotent.
"""

import hashlib
from abc import ABC, abstractmethod
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlehouse.session import session_setting
from candlehouse.sources.folders import PartitionedTable
from candlehouse.sources.log import LogSource
from candlehouse.storage import scratch

# State never expires, so keep it on disk with RocksDB. Session settings override these defaults.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that consumes ``topics`` (all by default) and tracks progress in the ``checkpoint`` directory."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, checkpoint: str, *topics: str):
        self.spark = spark
        self.checkpoint = checkpoint.rstrip("/")
        self.stream_progress = f"{self.checkpoint}/stream"
        self.topics = topics
        self.name = f"{type(self).__name__}-{hashlib.sha256(self.checkpoint.encode()).hexdigest()[:16]}"

    @abstractmethod
    def plan(self, log_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformation to the raw messages."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of ``plan`` to the target tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, source: LogSource, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as "1 minute". If omitted, process available data and stop."""
        writer = (
            self.plan(source.stream(*self.topics))
            .writeStream.outputMode(self.output_mode)
            .queryName(self.name)
            .foreachBatch(self._absorb_tidily)
            .option("checkpointLocation", self.stream_progress)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        with ExitStack() as stack:
            for key, value in _STATE_SETTINGS.items():
                stack.enter_context(
                    session_setting(self.spark, key, self.spark.conf.get(key, value))
                )
            return writer.start()

    def catch_up(self, source: LogSource) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(source).awaitTermination()
        return self.read()

    def receipt(self, output_name: str) -> str:
        """Return the commit marker directory that tracks the latest batch's append to the given output."""
        return f"{self.checkpoint}/receipts/{output_name}"

    def _absorb_tidily(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, then delete its staged data, such as file listings, so it does not accumulate."""
        with scratch(self.spark):
            self.absorb(batch_df, batch_id)


class AggregationJob(StreamJob):
    """A streaming aggregation whose changed rows are upserted into ``table`` by ``key``.

    Spark's state store provides exactly-once aggregation, and the upsert is idempotent.
    """

    output_mode = "update"
    table: PartitionedTable
    key: tuple[str, ...]

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, self.key)

    def read(self) -> DataFrame:
        return self.table.read()
