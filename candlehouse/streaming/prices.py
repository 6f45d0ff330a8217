"""Streaming jobs that derive live price tables from the feed's valid candles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.functions.candles import FIVE_MINUTES, ONE_MINUTE, rollup_aggregates
from candlehouse.functions.times import (
    HOUR_MS,
    ceil_time,
    hourly_partition_columns,
    seoul_date,
)
from candlehouse.operators.bars import filter_valid_candles
from candlehouse.operators.decode import accepted
from candlehouse.operators.joins import join_lookup, semi_join
from candlehouse.operators.versions import latest
from candlehouse.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    PRICE_TYPES,
    PRICE_COLUMNS,
    PUBLICATION_ORDER,
    PUBLICATION_TYPES,
    STRING,
    TIMESTAMP,
    build_schema,
)
from candlehouse.sources.folders import PartitionedTable
from candlehouse.storage import Files, RunFolder, write_table
from candlehouse.streaming.job import AggregationJob, StreamJob

PRICE_BUCKETS = 8

_LATEST_PRICES_SCHEMA = build_schema(
    stock_code=STRING, candle=STRING, bar_end=TIMESTAMP, **PRICE_TYPES, bucket=INT
)
_MINUTE_BARS_SCHEMA = build_schema(
    stock_code=STRING,
    bar_end=TIMESTAMP,
    **PUBLICATION_TYPES,
    **PRICE_TYPES,
    date=DATE,
    hour=INT,
)
_HOURLY_BARS_SCHEMA = build_schema(
    stock_code=STRING,
    hour_end=TIMESTAMP,
    **PRICE_TYPES,
    minutes=LONG,
    date=DATE,
    hour=INT,
)
_ALERTS_SCHEMA = build_schema(
    stock_code=STRING,
    trade_date=DATE,
    direction=STRING,
    reference_close=DOUBLE,
    first_end=TIMESTAMP,
    messages=LONG,
)


def parse_valid_candles(log_df: DataFrame, *intervals: str) -> DataFrame:
    """Parse raw messages and return the valid candles for the given intervals."""
    return filter_valid_candles(accepted(log_df)).filter(
        F.col("candle").isin(*intervals)
    )


class LatestPrices(AggregationJob):
    """Maintain the latest candle per stock and interval. A correction to an older window never replaces a newer one.

    Stocks are hashed into ``buckets`` partitions per interval, and a batch rewrites only those where a price changed.
    The number of buckets must not change after the table is created.
    """

    key = ("stock_code", "candle")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        checkpoint: str,
        topic: str,
        buckets: int = PRICE_BUCKETS,
    ):
        super().__init__(spark, checkpoint, topic)
        self.table = PartitionedTable(
            spark, path, _LATEST_PRICES_SCHEMA, ["candle", "bucket"]
        )
        self.buckets = buckets

    def plan(self, log_df: DataFrame) -> DataFrame:
        latest_df = latest(
            parse_valid_candles(log_df, ONE_MINUTE, FIVE_MINUTES),
            self.key,
            ["bar_end", *PUBLICATION_ORDER],
            PRICE_COLUMNS,
        )
        return latest_df.withColumn(
            "bucket", F.pmod(F.xxhash64("stock_code"), F.lit(self.buckets))
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")


class HourlyBars(StreamJob):
    """Roll up one-minute candles into hourly bars, updating them when corrections arrive.

    A correction can lower a high, which a running maximum cannot retract. The latest version of each minute is
    therefore also stored, partitioned by hour, and used to recompute the hours affected by a batch.
    """

    def __init__(self, spark: SparkSession, path: str, checkpoint: str, topic: str):
        super().__init__(spark, checkpoint, topic)
        self.minutes = PartitionedTable(
            spark, f"{self.checkpoint}/minutes", _MINUTE_BARS_SCHEMA, ["date", "hour"]
        )
        self.hours = PartitionedTable(
            spark, path, _HOURLY_BARS_SCHEMA, ["date", "hour"]
        )

    def plan(self, log_df: DataFrame) -> DataFrame:
        partition_cols = hourly_partition_columns(ceil_time("bar_end", HOUR_MS))
        return (
            parse_valid_candles(log_df, ONE_MINUTE)
            .withColumns(partition_cols)
            .select(*self.minutes.schema.names)
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        key_cols = ["stock_code", "bar_end", *self.minutes.keys]
        self.minutes.recover()
        with RunFolder(self.spark, "batch") as run_folder:
            updates_df = run_folder.stage(
                latest(batch_df, key_cols, PUBLICATION_ORDER, PRICE_COLUMNS)
            )
            versions_df = self.minutes.read_folders(updates_df).unionByName(updates_df)
            latest_df = run_folder.stage(
                latest(versions_df, key_cols, PUBLICATION_ORDER, PRICE_COLUMNS)
            )
            self.minutes.upsert(semi_join(latest_df, updates_df, key_cols), key_cols)
            by_hour = latest_df.groupBy(
                "stock_code",
                "date",
                "hour",
                ceil_time("bar_end", HOUR_MS).alias("hour_end"),
            )
            self.hours.upsert(
                by_hour.agg(*rollup_aggregates(), F.count("*").alias("minutes")),
                ["stock_code", "hour_end"],
            )

    def read(self) -> DataFrame:
        return self.hours.read().drop("date", "hour")


class PriceAlerts(AggregationJob):
    """Count messages with a price move of at least 10% from the last archived close, per stock, day and direction.

    Reference closes are snapshotted from ``archive`` when the job first starts, so they stay the same across
    restarts. Corrections do not retract alerts.
    """

    key = ("stock_code", "trade_date", "direction")

    def __init__(self, archive: DataFrame, path: str, checkpoint: str, topic: str):
        super().__init__(archive.sparkSession, checkpoint, topic)
        self.table = PartitionedTable(self.spark, path, _ALERTS_SCHEMA, ["trade_date"])
        self.archive = archive

    def plan(self, log_df: DataFrame) -> DataFrame:
        reference_close = F.col("reference_close")
        is_up = 10 * F.col("high") >= 11 * reference_close
        is_down = 10 * F.col("low") <= 9 * reference_close
        return (
            join_lookup(
                filter_valid_candles(accepted(log_df)),
                self._last_closes(),
                ["stock_code"],
                spread_by=F.col("offset"),
            )
            .filter(F.col("bar_end") > F.col("closed_at"))
            .withColumn(
                "direction",
                F.explode(F.array(F.when(is_up, "up"), F.when(is_down, "down"))),
            )
            .filter(F.col("direction").isNotNull())
            .groupBy(
                "stock_code",
                seoul_date("bar_end").alias("trade_date"),
                "direction",
                reference_close,
            )
            .agg(F.min("bar_end").alias("first_end"), F.count("*").alias("messages"))
        )

    def _last_closes(self) -> DataFrame:
        path = f"{self.checkpoint}/closes"
        files = Files(self.spark, self.checkpoint)
        candles_df = filter_valid_candles(
            self.archive.filter(F.col("candle") == FIVE_MINUTES)
        )
        latest_df = latest(candles_df, ["stock_code"], ["bar_end"], ["close"])
        closes_df = latest_df.withColumnsRenamed(
            {"bar_end": "closed_at", "close": "reference_close"}
        )
        if not files.exists(f"{path}/_ready"):
            write_table(closes_df, path)
            files.touch(f"{path}/_ready")
        return self.spark.read.schema(closes_df.schema).parquet(path)
