"""Skew-resistant and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.session import shuffle_partitions

# Lookup rows are a few dozen bytes wide, so this limits a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
SALT_BUCKETS = 32


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Column,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a large fact table to a lookup table using a broadcast or salted join.

    The lookup is counted first, so it should be cheap to read twice, such as a file or a staged result. A small
    lookup is broadcast. Otherwise it is replicated per salt bucket, and the facts are salted by hashing ``spread_by``.
    """
    if lookup.count() <= max_broadcast_rows:
        return facts.join(F.broadcast(lookup), list(join_keys), how)
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALT_BUCKETS)).cast("int")
    )
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted_facts.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")


def join_skewed(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join a skewed fact table to a lookup of similar size using salting. ``facts`` should be cheap to read twice.

    Facts are salted across all partitions by hashing ``spread_by``, and each lookup row is replicated only for the
    salts that occur for its key. A rare key therefore needs one lookup row, and a hot key one per partition.
    """
    salt = F.pmod(
        F.xxhash64(spread_by), F.lit(shuffle_partitions(facts.sparkSession))
    ).cast("int")
    salted_facts = facts.withColumn("_salt", salt)
    salted_lookup = (
        salted_facts.select(*join_keys, "_salt")
        .distinct()
        .join(lookup, list(join_keys))
    )
    return salted_facts.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")


def semi_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return rows of ``left`` that have a null-safe match in ``right`` on ``join_keys``."""
    return _filter_join(left, right, join_keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return rows of ``left`` that have no null-safe match in ``right`` on ``join_keys``."""
    return _filter_join(left, right, join_keys, "left_anti")


def _filter_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(
        *(F.col(name).alias(f"_other_{name}") for name in join_keys)
    )
    return left.join(
        right_keys,
        [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in join_keys],
        how,
    )
