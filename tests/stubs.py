"""Kafka client stubs for running tests without a broker. The broker hostname is a placeholder."""

from types import SimpleNamespace
from typing import NamedTuple

from candlehouse.sources.kafka import KafkaLog


class StubConsumer:
    """Stub for the JVM KafkaConsumer. ``marks`` maps each topic to its partitions' (low, high) watermark offsets."""

    def __init__(self, marks):
        self.marks = marks
        self.properties = {}
        self.closed = False

    def log(self, **options):
        """Return a KafkaLog whose stubbed Spark session uses this consumer."""
        kafka = SimpleNamespace(
            clients=SimpleNamespace(
                consumer=SimpleNamespace(KafkaConsumer=lambda _: self)
            ),
            common=SimpleNamespace(TopicPartition=StubPartition),
        )
        java = SimpleNamespace(
            util=SimpleNamespace(
                Properties=lambda: SimpleNamespace(putAll=self.properties.update)
            )
        )
        jvm = SimpleNamespace(
            java=java, org=SimpleNamespace(apache=SimpleNamespace(kafka=kafka))
        )
        return KafkaLog(SimpleNamespace(_jvm=jvm), "broker.test:9092", **options)

    def partitionsFor(self, topic):
        return (
            [StubPartition(topic, partition_id) for partition_id in self.marks[topic]]
            if topic in self.marks
            else None
        )

    def beginningOffsets(self, partitions):
        return {
            partition: self.marks[partition.topic][partition.number][0]
            for partition in partitions
        }

    def endOffsets(self, partitions):
        return {
            partition: self.marks[partition.topic][partition.number][1]
            for partition in partitions
        }

    def close(self):
        self.closed = True


class StubPartition(NamedTuple):
    topic: str
    number: int

    def partition(self):
        return self.number
