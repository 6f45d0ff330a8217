"""Route array entries to their shards with a multi-stage shuffle whose payload count grows only with the data size.

Sending a payload from every block to every shard would produce blocks * shards increasingly small payloads. Instead,
a task emits at most ``fan_out`` payloads per block, each addressed to a range of shards. While a range covers more
than one shard, the next stage merges its payloads into new blocks and forwards them to narrower ranges.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlehouse.llm.packing import (
    PAYLOAD_SCHEMA,
    group_indices_by_shard,
    unpack_payloads,
    pack,
    build_payload_table,
)

FAN_OUT = 256

Arrays = Sequence[np.ndarray]


def _take(arrays: Arrays, at: np.ndarray) -> Arrays:
    return [array[at] for array in arrays]


def _concat(contents: Sequence[Arrays]) -> Arrays:
    return [np.concatenate(column) for column in zip(*contents)]


@dataclass(frozen=True)
class ShardRouter:
    """Routes one type of entry to shards. By default a block is a set of parallel arrays with one element per entry.

    ``shard_of`` returns the shard of each entry in a block, ``take`` selects entries as the contents of a payload, and
    ``join`` merges the contents of several payloads back into a block.
    """

    shards: int
    fan_out: int
    shard_of: Callable[[Arrays], np.ndarray]
    take: Callable[[Arrays, np.ndarray], Arrays] = _take
    join: Callable[[Sequence[Arrays]], Arrays] = _concat

    def send(self, block: Arrays) -> pa.Table:
        """Split a block into its first-stage payloads. Runs inside a task."""
        return self._parcels(block, self._spans()[0])

    def deliver(self, payloads: DataFrame) -> DataFrame:
        """Apply the remaining shuffle stages so that each payload holds only entries for its ``shard``."""
        for span in self._spans()[1:]:
            # Rebalancing splits a shard range across as many tasks as its data volume requires.
            rebalanced = payloads.hint("rebalance", "shard").sortWithinPartitions(
                "shard"
            )
            payloads = rebalanced.mapInArrow(
                partial(self._relay, span=span), PAYLOAD_SCHEMA
            )
        return payloads

    def _spans(self) -> list[int]:
        """Return the number of shards that one payload covers at each stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _parcels(self, block: Arrays, span: int) -> pa.Table:
        return build_payload_table(
            (destination, pack(*self.take(block, indices)))
            for destination, indices in group_indices_by_shard(
                self.shard_of(block) // span
            )
        )

    def _relay(
        self, batches: Iterator[pa.RecordBatch], span: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from self._parcels(
                self.join(list(unpack_payloads(batch))), span
            ).to_batches()
