"""Offset range predicates that can be pushed down to a Parquet scan to skip row groups."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A filter with more predicates than this is slow to plan and too large to compile.
MAX_RANGES_IN_FILTER = 64


def build_offset_filter(ranges: Iterable[tuple[int, int, int]]) -> Column:
    """Build a filter matching every message in the given (partition, start offset, end offset) ranges.

    Exact up to ``MAX_RANGES_IN_FILTER`` ranges. Beyond that, similar ranges are merged, so extra rows may match.
    """
    ranges = sorted((r for r in ranges if r[1] < r[2]), key=lambda r: r[1] + r[2])
    group_size = max(1, math.ceil(len(ranges) / MAX_RANGES_IN_FILTER))
    predicates = []
    for start in range(0, len(ranges), group_size):
        partitions, lows, highs = zip(*ranges[start : start + group_size])
        in_list = ", ".join(f"{partition:d}" for partition in partitions)
        # Predicates are evaluated in order for each row, so put the cheap comparisons before the IN lookup.
        predicates.append(
            f"`offset` < {max(highs):d} AND `offset` >= {min(lows):d} AND `partition` IN ({in_list})"
        )
    return F.expr(" OR ".join(predicates) or "false")
