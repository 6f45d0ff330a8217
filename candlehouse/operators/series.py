"""Skew-resistant window calculations over ordered series.

A window partitioned by stock or by topic partition sends all of a hot key's rows to a single task. These
operators split each key's rows into blocks, process the blocks in parallel, and propagate only one small
partial aggregate per block.
"""

import math
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlehouse.storage import stage

CHUNK_ROWS = 1024

# Upper bound on inverse powers of a decay factor within one chunk, set well below overflow.
_MAX_GROWTH = 1e230


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    aggregate: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column | None,
    exclusive: bool = False,
) -> DataFrame:
    """Add column ``name`` with the running ``aggregate`` of ``value`` for each key.

    ``aggregate`` must be associative, like sum, product, min and max. ``block`` must be non-decreasing in
    ``order``; pass None if every key is known to have few rows. ``exclusive`` excludes the current row.
    ``rows`` is read twice, so it should be a scan or come directly from a shuffle.
    """
    frame = (Window.unboundedPreceding, -1 if exclusive else 0)
    input_rows = rows.withColumn(name, value)
    if block is None:
        key_window = Window.partitionBy(*keys).orderBy(*order).rowsBetween(*frame)
        return input_rows.withColumn(name, aggregate(name).over(key_window))

    blocks = input_rows.withColumn("_block", block)
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = (
        blocks.groupBy(*keys, "_block")
        .agg(aggregate(name).alias(name))
        .withColumns(
            {name: aggregate(name).over(preceding_blocks), "_real": F.lit(False)}
        )
    )
    # Prepend each block's prefix aggregate to its window as a synthetic row to avoid a join.
    block_window = (
        Window.partitionBy(*keys, "_block").orderBy("_real", *order).rowsBetween(*frame)
    )
    return (
        blocks.withColumn("_real", F.lit(True))
        .unionByName(block_prefixes, allowMissingColumns=True)
        .withColumn(name, aggregate(name).over(block_window))
        .filter("_real")
        .drop("_real", "_block")
    )


def with_balanced_blocks(
    rows: DataFrame, order: Sequence[str], block_count: int
) -> DataFrame:
    """Range-partition by ``order`` into evenly sized blocks and add the partition ID as ``block``."""
    return stage(
        rows.repartitionByRange(block_count, *order).withColumn(
            "block", F.spark_partition_id()
        )
    )


def with_position(bars: DataFrame) -> DataFrame:
    """Add ``position``, the zero-based index of each stock's bars in time order."""
    numbered = with_running_aggregate(
        bars,
        "position",
        F.sum,
        F.lit(1),
        keys=["stock_code"],
        order=["bar_end"],
        block=F.col("trade_date"),
    )
    return numbered.withColumn("position", F.col("position") - 1)


def chunk_index(position: Column | str = "position", rows: int = CHUNK_ROWS) -> Column:
    """Return the index of the chunk containing ``position``. The chunk size, ``rows``, must be a power of two."""
    return F.shiftright(position, rows.bit_length() - 1)


def with_lookback_columns(
    series: DataFrame,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that read at most ``lookback`` preceding bars of a series from ``with_position``.

    ``build_columns`` receives the window spec. Each chunk's trailing bars are copied into the next chunk as overlap.
    """
    chunks = F.sequence(chunk_index(), chunk_index(F.col("position") + lookback))
    return (
        series.withColumn("_chunk", F.explode(chunks))
        .withColumns(
            dict(
                build_columns(
                    Window.partitionBy("stock_code", "_chunk").orderBy("position")
                )
            )
        )
        .filter(F.col("_chunk") == chunk_index())
        .drop("_chunk")
    )


class LinearRecurrence(NamedTuple):
    """The recurrence y[i] = decay * y[i - 1] + term[i], where y is 0 before a stock's first bar."""

    term: Column
    decay: float


def compute_chunk_initial_values(
    series: DataFrame,
    recurrences: Mapping[str, LinearRecurrence],
    rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Compute each recurrence's value just before each ``chunk``, per stock, for a series from ``with_position``.

    By linearity, this is the sum of the preceding chunks' contributions, each decayed over the chunks
    in between. The sum covers every chunk whose weight does not underflow to zero as a double.
    """
    steps_to_chunk_end = rows - 1 - F.col("position") % rows
    contributions = series.groupBy(
        "stock_code", chunk_index(rows=rows).alias("chunk")
    ).agg(
        *(
            F.sum(term * F.pow(decay, steps_to_chunk_end)).alias(name)
            for name, (term, decay) in recurrences.items()
        )
    )
    slowest_decay = max(decay for _, decay in recurrences.values())
    max_chunk_gap = (
        math.ceil(
            math.log(sys.float_info.min * sys.float_info.epsilon, slowest_decay) / rows
        )
        if slowest_decay
        else 0
    )
    chunk_gap = F.col("_between")
    decay_steps = chunk_gap * rows
    decayed_sums = (
        F.sum(F.col(name) * F.pow(decay, decay_steps)).alias(name)
        for name, (_, decay) in recurrences.items()
    )
    return (
        contributions.withColumn(
            "_between", F.explode(F.sequence(F.lit(0), F.lit(max_chunk_gap)))
        )
        .groupBy("stock_code", (F.col("chunk") + chunk_gap + 1).alias("chunk"))
        .agg(*decayed_sums)
    )


def with_recurrences(
    series: DataFrame, recurrences: Mapping[str, LinearRecurrence]
) -> DataFrame:
    """Add each recurrence's value at every bar of a series from ``with_position``. The series is read twice.

    Within a chunk, y[i] = decay^i * (decay * initial + sum of term[j] / decay^j for j <= i), which is a
    running sum. Non-negative terms cause no numerical cancellation. Faster decays use smaller chunks to avoid overflow.
    """
    if not all(0 <= decay < 1 for _, decay in recurrences.values()):
        raise ValueError("a decay must be at least 0 and below 1")
    fastest_decay = min(
        (decay for _, decay in recurrences.values() if decay), default=1
    )
    chunk_size = CHUNK_ROWS
    while chunk_size > 1 and fastest_decay**chunk_size * _MAX_GROWTH < 1:
        chunk_size //= 2
    initial_values = compute_chunk_initial_values(
        series,
        {f"_carried_{name}": recurrence for name, recurrence in recurrences.items()},
        chunk_size,
    )
    chunk_offset = F.col("position") % chunk_size
    running_window = (
        Window.partitionBy("stock_code", "chunk")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    values = {
        name: (
            F.pow(decay, chunk_offset)
            * (
                decay * F.coalesce(f"_carried_{name}", F.lit(0.0))
                + F.sum(term * F.pow(decay, -chunk_offset)).over(running_window)
            )
            if decay
            else term
        )
        for name, (term, decay) in recurrences.items()
    }
    joined = series.withColumn("chunk", chunk_index(rows=chunk_size)).join(
        initial_values, ["stock_code", "chunk"], "left"
    )
    return joined.withColumns(values).select(*series.columns, *recurrences)
