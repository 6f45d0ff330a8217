"""Streaming jobs that monitor feed volume, rejected messages, and publishing gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlehouse.functions.times import MINUTE_MS, seoul_date
from candlehouse.operators.decode import accepted, classify_messages
from candlehouse.operators.feed import NO_TIMESTAMP
from candlehouse.operators.joins import semi_join
from candlehouse.schemas import BOOLEAN, DATE, LONG, STRING, TIMESTAMP, build_schema
from candlehouse.sources.folders import PartitionedTable
from candlehouse.storage import RunFolder
from candlehouse.streaming.job import AggregationJob, StreamJob

# A window raises an alert when more than one message in this many is rejected.
MESSAGES_PER_TOLERATED_REJECT = 20

# An inactivity gap longer than this ends a stock's session.
GAP_MINUTES = 15


class IngestHealth(AggregationJob):
    """Count total and rejected messages per topic in 15-minute windows that slide by five minutes."""

    key = ("topic", "starts_at")

    def __init__(self, spark: SparkSession, path: str, checkpoint: str, *topics: str):
        super().__init__(spark, checkpoint, *topics)
        schema = build_schema(
            topic=STRING,
            starts_at=TIMESTAMP,
            messages=LONG,
            rejected=LONG,
            alert=BOOLEAN,
            date=DATE,
        )
        self.table = PartitionedTable(spark, path, schema, ["date"])

    def plan(self, log_df: DataFrame) -> DataFrame:
        should_alert = F.col("rejected") * MESSAGES_PER_TOLERATED_REJECT > F.col(
            "messages"
        )
        return (
            classify_messages(log_df)
            .groupBy("topic", F.window("timestamp", "15 minutes", "5 minutes"))
            .agg(
                F.count("*").alias("messages"),
                F.count("reject_reason").alias("rejected"),
            )
            .withColumns(
                {
                    "starts_at": F.col("window.start"),
                    "alert": should_alert,
                    "date": seoul_date("window.start"),
                }
            )
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("date")


class FeedSessions(StreamJob):
    """Sessionize each stock's messages by inactivity gap. A late message can extend a session or merge two.

    Spark's session windows do not support update mode, and would send all of a busy stock's messages to one task.
    Instead, each batch is pre-aggregated into time buckets no longer than the gap, so a bucket never spans two
    sessions. The buckets are then merged with the stored sessions that end late enough to be affected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        checkpoint: str,
        topic: str,
        gap_minutes: int = GAP_MINUTES,
    ):
        super().__init__(spark, checkpoint, topic)
        schema = build_schema(
            stock_code=STRING,
            first_at=TIMESTAMP,
            last_at=TIMESTAMP,
            messages=LONG,
            batch=LONG,
            last_date=DATE,
        )
        self.table = PartitionedTable(spark, path, schema, ["last_date"])
        self._gap_micros = gap_minutes * MINUTE_MS * 1000

    def plan(self, log_df: DataFrame) -> DataFrame:
        timestamped_df = accepted(log_df.filter(F.col("timestamptype") != NO_TIMESTAMP))
        return timestamped_df.filter(F.col("stock_code").isNotNull()).select(
            "stock_code", "timestamp"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.recover()
        buckets_df = batch_df.groupBy(
            "stock_code",
            F.floor(F.unix_micros("timestamp") / self._gap_micros).alias("cell"),
        ).agg(
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            F.count("*").alias("messages"),
        )
        with RunFolder(self.spark, "batch") as run_folder:
            buckets_df = run_folder.stage(
                buckets_df.drop("cell").withColumn(
                    "batch", F.lit(batch_id).cast("long")
                )
            )
            lookback_start = F.timestamp_micros(
                F.unix_micros(F.min("first_at")) - self._gap_micros
            )
            first_day = buckets_df.agg(F.unix_date(seoul_date(lookback_start))).first()[
                0
            ]
            stored_df = self.table.read().filter(
                F.unix_date("last_date") >= F.lit(first_day)
            )
            # Rewrites are atomic, so any session with this batch ID means the batch is already committed.
            if not stored_df.filter(F.col("batch") == batch_id).isEmpty():
                return
            sessions_df = run_folder.stage(
                self._merged(buckets_df.unionByName(stored_df.drop("last_date")))
            )
            changed_partitions_df = run_folder.stage(
                self.table.differing_folders(stored_df, sessions_df)
            )
            self.table.rewrite(
                changed_partitions_df,
                semi_join(sessions_df, changed_partitions_df, self.table.keys),
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("batch", "last_date")

    def _merged(self, intervals_df: DataFrame) -> DataFrame:
        stock_window = Window.partitionBy("stock_code").orderBy("first_at", "last_at")
        prev_max_end = F.max(F.unix_micros("last_at")).over(
            stock_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals_df.withColumn(
                "breaks", F.unix_micros("first_at") - prev_max_end > self._gap_micros
            )
            .withColumn("session", F.count_if("breaks").over(stock_window))
            .groupBy("stock_code", "session")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("messages").alias("messages"),
                F.max("batch").alias("batch"),
            )
            .withColumn("last_date", seoul_date("last_at"))
            .drop("session")
        )
