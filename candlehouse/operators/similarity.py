"""Find stocks whose returns have high cosine similarity using locality-sensitive hashing (LSH).

To avoid an all-pairs comparison, each stock's history is hashed to a bit signature using random hyperplanes
(Charikar, 2002). Stocks that match on a band of those bits share a bucket, full signatures are compared
within buckets, and only the resulting candidates are compared exactly. Similar pairs are occasionally
missed, but every reported similarity is exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.operators.joins import join_lookup
from candlehouse.operators.market import MIN_BARS, returns_of
from candlehouse.operators.tiles import (
    CELL,
    TILE_STOCKS,
    Cell,
    compare,
    dense_strips,
    in_code_order,
    seat_all_pairs,
    seat_opposite,
    segments,
    stock_numbers,
    tile_of,
)
from candlehouse.session import register_pickle_by_value
from candlehouse.storage import stage

register_pickle_by_value(__name__)

SIGNATURE_BITS = 1024

# The probability that a pair exactly at the threshold shares no bucket, and the target bucket size.
MISS_RATE = 0.01
STOCKS_PER_BUCKET = 256
MIN_BAND_BITS = 3

# Signatures pass if their bit agreement is at most this many standard errors below that expected at the threshold.
_SCREEN_MARGIN = 3.0
_SEED = 20_241_125


def find_similar_stocks(
    bars: DataFrame,
    threshold: float = 0.5,
    min_bars: int = MIN_BARS,
    tile_stocks: int = TILE_STOCKS,
    bucket_stocks: int = STOCKS_PER_BUCKET,
) -> DataFrame:
    """Find stock pairs whose return vectors have a cosine similarity of at least ``threshold``. Missing bars count as 0."""

    def select_similar_pairs(cell: Cell) -> pa.RecordBatch:
        cosine = np.minimum(cell.sums[0], 1)
        i, j = np.nonzero(cell.pairs & (cosine >= threshold))
        return pa.record_batch(
            {
                "a": cell.left.take(i),
                "b": cell.right.take(j),
                "similarity": cosine[i, j],
            }
        )

    returns = stage(returns_of(bars))
    stock_stats = stage(
        returns.groupBy("stock_code")
        .agg(
            F.count("*").alias("bars"), F.sqrt(F.sum(F.pow("value", 2))).alias("length")
        )
        .filter((F.col("bars") >= min_bars) & (F.col("length") > 0))
    )
    returns_with_norm = join_lookup(
        returns, stock_stats.drop("bars"), ["stock_code"], spread_by=F.col("bar_end")
    )
    normalized_returns = returns_with_norm.withColumn(
        "value", F.col("value") / F.col("length")
    )
    members = stock_stats.select("stock_code", "bars", F.lit("").alias("group"))

    stock_count = max(stock_stats.count(), 1)
    tile_count = math.ceil(stock_count / tile_stocks)
    bit_agreement = 1 - math.acos(threshold) / math.pi
    band_bits = max(MIN_BAND_BITS, int(math.log2(stock_count / bucket_stocks)))
    signatures = stage(
        _compute_signatures(
            normalized_returns, members, tile_count, band_bits, bit_agreement
        )
    )
    assignments = stage(
        _assign_candidate_tiles(
            signatures, tile_count, tile_stocks, bit_agreement
        ).join(members, "stock_code")
    )
    pairs = compare(
        normalized_returns,
        assignments,
        _dot_products,
        select_similar_pairs,
        "a string, b string, similarity double",
    )
    return pairs.select(*in_code_order("a", "b"), "similarity")


def _compute_signatures(
    normalized_returns: DataFrame,
    members: DataFrame,
    tile_count: int,
    band_bits: int,
    bit_agreement: float,
) -> DataFrame:
    """Compute each stock's LSH ``signature`` and ``buckets``, one per band, using enough bands to meet ``MISS_RATE``."""
    band_count = math.ceil(
        math.log(MISS_RATE) / math.log1p(-(bit_agreement**band_bits))
    )

    def hash_projections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(_SEED)
        bit_indices = np.array(
            [
                rng.choice(SIGNATURE_BITS, band_bits, replace=False)
                for _ in range(band_count)
            ]
        )
        for batch in batches:
            partial_projections, sums = batch["projections"], np.zeros(
                (len(batch), SIGNATURE_BITS), np.float32
            )
            np.add.at(
                sums,
                pc.list_parent_indices(partial_projections).to_numpy(),
                _to_matrix(partial_projections.flatten(), np.float32),
            )
            signatures = [np.packbits(bits).tobytes() for bits in sums > 0]
            buckets = [
                bits[bit_indices] @ (1 << np.arange(band_bits)) for bits in sums > 0
            ]
            yield pa.record_batch(
                {
                    "stock_code": batch["stock_code"],
                    "signature": signatures,
                    "buckets": buckets,
                }
            )

    home_tile = tile_of(tile_count)
    return (
        segments(normalized_returns, members.withColumn("home", home_tile), ["home"])
        .withColumn("home", home_tile)
        .groupBy("home", "slab")
        .applyInArrow(_project, "stock_code string, projection binary")
        .groupBy("stock_code")
        .agg(F.collect_list("projection").alias("projections"))
        .mapInArrow(
            hash_projections, "stock_code string, signature binary, buckets array<long>"
        )
    )


def _assign_candidate_tiles(
    signatures: DataFrame, tile_count: int, tile_stocks: int, bit_agreement: float
) -> DataFrame:
    """Pair each stock with every tile containing a candidate: a stock in the same bucket with a similar signature."""
    min_agreement = bit_agreement - _SCREEN_MARGIN * math.sqrt(
        bit_agreement * (1 - bit_agreement) / SIGNATURE_BITS
    )

    def filter_candidates(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, tile_a, tile_b = (part.as_py() for part in key)
        is_left = table["is_left"].to_numpy()
        left = np.flatnonzero(is_left)
        right = np.flatnonzero(is_left if tile_a == tile_b else ~is_left)
        signed_bits = (
            np.unpackbits(_to_matrix(table["signature"], np.uint8), axis=1).astype(
                np.float32
            )
            - 0.5
        )
        i, j = np.nonzero(
            0.5 + 2 * (signed_bits[left] @ signed_bits[right].T) / SIGNATURE_BITS
            >= min_agreement
        )
        stock_indices = np.concatenate([left[i], right[j]])
        candidate_indices = np.concatenate([right[j], left[i]])
        stock_tile_keys = np.unique(
            (stock_indices * tile_count + table["home"].to_numpy()[candidate_indices])[
                stock_indices != candidate_indices
            ]
        )
        return pa.table(
            {
                "stock_code": table["stock_code"].take(stock_tile_keys // tile_count),
                "other": stock_tile_keys % tile_count,
            }
        )

    home_tile = tile_of(tile_count)
    bucketed = signatures.select(
        "*", home_tile.alias("home"), F.posexplode("buckets").alias("band", "bucket")
    )
    members = bucketed.select(
        "stock_code",
        "signature",
        "home",
        F.concat_ws(":", "band", "bucket").alias("group"),
    )
    cells = seat_all_pairs(members, tile_stocks).groupBy(*CELL)
    candidate_tiles = cells.applyInArrow(
        filter_candidates, "stock_code string, other long"
    ).distinct()
    return candidate_tiles.withColumns(seat_opposite(home_tile, F.col("other"))).drop(
        "other"
    )


def _project(table: pa.Table) -> pa.Table:
    """Project segments onto the hyperplane normals. Seeding by bar end time keeps the normals identical across tasks."""
    codes, _ = stock_numbers(table)
    projections = np.zeros((len(codes), SIGNATURE_BITS), np.float32)
    for times, matrix in dense_strips(table):
        generators = (
            np.random.default_rng([_SEED, seed]) for seed in times.view(np.uint64)
        )
        normals = np.stack(
            [rng.standard_normal(SIGNATURE_BITS, np.float32) for rng in generators]
        )
        projections += np.nan_to_num(matrix).astype(np.float32) @ normals
    return pa.table(
        {"stock_code": codes, "projection": [row.tobytes() for row in projections]}
    )


def _to_matrix(rows: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(len(rows), -1)


def _dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (np.nan_to_num(left) @ np.nan_to_num(right).T)[None]
