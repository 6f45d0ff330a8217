"""Kafka-backed message log. Requires ``KAFKA_PACKAGE`` on the classpath."""

import json
from collections.abc import Mapping, Sequence

import pyspark
from pyspark.sql import DataFrame, SparkSession

from candlehouse.schemas import LOG_SCHEMA
from candlehouse.session import create_local_dataframe
from candlehouse.sources.log import EARLIEST, OffsetRange

KAFKA_PACKAGE = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"

# Maximum offsets per task, so that a hot partition is split across multiple tasks.
RECORDS_PER_TASK = 1_000_000
RECORDS_PER_MICRO_BATCH = 500_000_000

_BYTES_DESERIALIZER = "org.apache.kafka.common.serialization.ByteArrayDeserializer"


class KafkaLog:
    """A ``LogSource`` backed by Kafka. ``client_config`` holds extra consumer properties, such as SASL settings.

    Set ``transactional`` if producers use transactions. Otherwise, the transaction marker at the end of each
    partition is mistaken for an unread message.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        client_config: Mapping[str, str] | None = None,
        transactional: bool = False,
    ):
        self.spark = spark
        self.transactional = transactional
        self.client = {
            "bootstrap.servers": servers,
            "allow.auto.create.topics": "false",
            **(client_config or {}),
        }

    def offsets(self, topic: str) -> list[OffsetRange]:
        """Fetch offset ranges from the broker. Spark resolves "latest" per task, so it gives no consistent snapshot."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(
            {
                **self.client,
                "key.deserializer": _BYTES_DESERIALIZER,
                "value.deserializer": _BYTES_DESERIALIZER,
            }
        )
        consumer = jvm.org.apache.kafka.clients.consumer.KafkaConsumer(properties)
        try:
            partitions = [
                jvm.org.apache.kafka.common.TopicPartition(
                    topic, partition_info.partition()
                )
                for partition_info in consumer.partitionsFor(topic) or ()
            ]
            start_offsets = consumer.beginningOffsets(partitions)
            end_offsets = consumer.endOffsets(partitions)
            return sorted(
                OffsetRange(tp.partition(), start_offsets[tp], end_offsets[tp])
                for tp in partitions
            )
        finally:
            consumer.close()

    def read(self, topic: str, ranges: Sequence[OffsetRange]) -> DataFrame:
        ranges = [r for r in ranges if r.low < r.high]
        if not ranges:
            return create_local_dataframe(self.spark, [], LOG_SCHEMA)
        return to_log_schema(
            self.spark.read.format("kafka")
            .options(**self.batch_options(topic, ranges))
            .load()
        )

    def stream(self, *topics: str) -> DataFrame:
        return to_log_schema(
            self.spark.readStream.format("kafka")
            .options(**self.stream_options(*topics))
            .load()
        )

    def batch_options(
        self, topic: str, ranges: Sequence[OffsetRange]
    ) -> dict[str, str]:
        """Build source options for exactly these offset ranges, since the Kafka source has no filter pushdown.

        The read fails if offsets expire while it runs, unless every range starts at ``EARLIEST``. In that case Spark
        also ignores data loss at the end of a range, so jobs check such reads with ``Replay.verify``.
        """
        return {
            **self._common_options(),
            "failOnDataLoss": str(any(r.low != EARLIEST for r in ranges)).lower(),
            "assign": json.dumps({topic: [r.partition for r in ranges]}),
            "startingOffsets": json.dumps(
                {topic: {r.partition: r.low for r in ranges}}
            ),
            "endingOffsets": json.dumps({topic: {r.partition: r.high for r in ranges}}),
        }

    def stream_options(self, *topics: str) -> dict[str, str]:
        """Build source options to subscribe to ``topics``, or to all non-internal topics if none are given."""
        return {
            **self._common_options(),
            **(
                {"subscribe": ",".join(topics)}
                if topics
                else {"subscribePattern": "(?!__).*"}
            ),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(RECORDS_PER_MICRO_BATCH),
        }

    def _common_options(self) -> dict[str, str]:
        return {
            **{f"kafka.{name}": value for name, value in self.client.items()},
            "maxRecordsPerPartition": str(RECORDS_PER_TASK),
            "failOnDataLoss": "true",
        }


def to_log_schema(kafka_df: DataFrame) -> DataFrame:
    """Rename and select the Kafka source columns to match ``LOG_SCHEMA``."""
    return kafka_df.withColumnRenamed("timestampType", "timestamptype").select(
        *LOG_SCHEMA.names
    )
