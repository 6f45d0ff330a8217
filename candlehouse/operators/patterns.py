"""Find the historical price subsequences, across all stocks, most similar to each stock's latest one.

A subsequence (or *stretch*) is a window of consecutive closes. After mean-centring and L2 normalization, the dot product
of two subsequences is their Pearson correlation. Each normalized vector is indexed in a ``CellTree`` cell. A query searches
its own cell for a similarity lower bound, then only the cells that could hold a better match. This prunes most pairs
while keeping the result exact. Large cells are split into tiles and searched in parallel.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlehouse.operators.cells import CellTree
from candlehouse.operators.joins import join_lookup
from candlehouse.operators.series import with_lookback_columns, with_position
from candlehouse.operators.versions import latest
from candlehouse.session import register_pickle_by_value
from candlehouse.storage import RunFolder, stage

register_pickle_by_value(__name__)

SUBSEQUENCE_BARS = 12
NUM_MATCHES = 5
SUBSEQUENCES_PER_CELL = 256
TILE_STRETCHES, TILE_QUERIES = 32_768, 4096

# The tree is fitted on at most this many subsequences, with at most one cell per ``_SAMPLES_PER_CELL`` samples.
MAX_SAMPLE_SIZE = 1_000_000
_SAMPLES_PER_CELL = 16

_QUERIES_PER_PRODUCT = 128
_TILE_KEY = ["cell", "part", "lane"]
_MATCH_SCHEMA = (
    "stock_code string, match_code string, match_end long, similarity double"
)


def extract_subsequences(bars: DataFrame, length: int = SUBSEQUENCE_BARS) -> DataFrame:
    """Return each non-constant window of ``length`` closes, with its first and last bar end times in epoch milliseconds."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        closes = F.array(
            *(F.lag("close", lag).over(window) for lag in reversed(range(length)))
        )
        return {
            "closes": closes,
            "first_end": F.unix_millis(F.lag("bar_end", length - 1).over(window)),
        }

    series = with_lookback_columns(with_position(bars), length - 1, build_lag_columns)
    valid_windows = series.filter(
        F.col("first_end").isNotNull() & (F.array_min("closes") < F.array_max("closes"))
    )
    return valid_windows.select(
        "stock_code", "first_end", F.unix_millis("bar_end").alias("last_end"), "closes"
    )


def find_similar_subsequences(
    bars: DataFrame,
    length: int = SUBSEQUENCE_BARS,
    matches: int = NUM_MATCHES,
    cell_stretches: int = SUBSEQUENCES_PER_CELL,
    tile: tuple[int, int] = (TILE_STRETCHES, TILE_QUERIES),
    max_sample_size: int = MAX_SAMPLE_SIZE,
) -> DataFrame:
    """Return up to ``matches`` nearest neighbours of each stock's latest subsequence, among those ending before it starts.

    Ties at the cutoff are broken arbitrarily.
    """
    with RunFolder(bars.sparkSession, "patterns") as run:
        subsequences = run.stage(extract_subsequences(bars, length))
        tree = _fit_tree(subsequences, length, cell_stretches, max_sample_size)

        @F.arrow_udf("long")
        def assign_cell(closes: pa.Array) -> pa.Array:
            return pa.array(tree.cells_of(_normalize_closes(closes, length)))

        @F.arrow_udf("array<long>")
        def find_candidate_cells(closes: pa.Array, lower_bounds: pa.Array) -> pa.Array:
            radii = np.sqrt(2 - 2 * lower_bounds.to_numpy())
            return pa.array(
                map(tree.cells_near, _normalize_closes(closes, length), radii),
                pa.list_(pa.int64()),
            )

        indexed = run.stage(subsequences.withColumn("cell", assign_cell("closes")))
        run.release(subsequences)
        queries = run.stage(
            latest(indexed, ["stock_code"], ["first_end"], ["cell", "closes"])
        )
        search = partial(
            _search, run, indexed, length=length, matches=matches, tile=tile
        )

        same_cell_matches = run.stage(
            _select_top_matches(
                search(queries.withColumn("floor", F.lit(-1.0))), matches
            )
        )
        lower_bound = F.when(F.count("*") == matches, F.min("similarity")).alias(
            "floor"
        )
        bounded_queries = queries.join(
            same_cell_matches.groupBy("stock_code").agg(lower_bound),
            "stock_code",
            "left",
        ).fillna({"floor": -1.0})
        other_cells = F.explode(
            F.array_remove(find_candidate_cells("closes", "floor"), F.col("cell"))
        )
        top_matches = _select_top_matches(
            same_cell_matches.union(
                search(bounded_queries.withColumn("cell", other_cells))
            ),
            matches,
        )
        return stage(
            top_matches.withColumn("match_end", F.timestamp_millis("match_end"))
        )


def _fit_tree(
    stretches: DataFrame, length: int, cell_stretches: int, max_sample_size: int
) -> CellTree:
    count = stretches.count()
    cell_count = min(count // cell_stretches, max_sample_size // _SAMPLES_PER_CELL)
    is_sampled = (
        F.pmod(F.xxhash64("stock_code", "last_end"), F.lit(max(count, 1)))
        < cell_count * _SAMPLES_PER_CELL
    )
    sample = (
        stretches.filter(is_sampled).select("closes").limit(max_sample_size).toArrow()
    )
    return CellTree.fit(
        _normalize_closes(sample["closes"].combine_chunks(), length), cell_count
    )


def _search(
    run: RunFolder,
    stretches: DataFrame,
    probes: DataFrame,
    length: int,
    matches: int,
    tile: tuple[int, int],
) -> DataFrame:
    """Return each probe's top matches per tile of its cell. Subsequences are salted by ``part`` and probes by ``lane``."""
    probes = run.stage(probes)
    part_counts, lane_counts = (
        df.groupBy("cell").agg(F.ceil(F.count("*") / size).alias(name))
        for df, size, name in zip((stretches, probes), tile, ("parts", "lanes"))
    )
    salt_counts = run.stage(part_counts.join(lane_counts, "cell"))

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        row_hash = F.xxhash64("stock_code", "first_end")
        salted = join_lookup(df, salt_counts, ["cell"], row_hash).withColumn(
            salt_column, F.pmod(row_hash, F.col(f"{salt_column}s"))
        )
        replica_ids = F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(f"{replica_column}s") - 1)
        )
        return salted.withColumn(replica_column, replica_ids).drop("parts", "lanes")

    tiles = (
        salt_and_replicate(probes, "lane", "part")
        .groupBy(*_TILE_KEY)
        .cogroup(salt_and_replicate(stretches, "part", "lane").groupBy(*_TILE_KEY))
    )
    return tiles.applyInArrow(
        lambda queries, candidates: _search_tile(queries, candidates, length, matches),
        _MATCH_SCHEMA,
    )


def _search_tile(
    probes: pa.Table, stretches: pa.Table, length: int, matches: int
) -> pa.Table:
    queries, candidates = (
        _normalize_closes(table["closes"].combine_chunks(), length)
        for table in (probes, stretches)
    )
    query_starts = probes["first_end"].to_numpy()
    lower_bounds = probes["floor"].to_numpy()
    candidate_ends = stretches["last_end"].to_numpy()
    top_k = min(matches, len(candidates))
    top_indices = np.zeros((len(queries), top_k), np.int64)
    scores = np.zeros((len(queries), top_k))
    for start in range(0, len(queries) if top_k else 0, _QUERIES_PER_PRODUCT):
        batch = slice(start, start + _QUERIES_PER_PRODUCT)
        similarities = np.where(
            candidate_ends < query_starts[batch, None],
            np.clip(queries[batch] @ candidates.T, -1, 1),
            -np.inf,
        )
        top_indices[batch] = np.argpartition(similarities, -top_k, axis=1)[:, -top_k:]
        scores[batch] = np.take_along_axis(similarities, top_indices[batch], axis=1)
    query_indices, _ = match_indices = np.nonzero(scores >= lower_bounds[:, None])
    matched = stretches.take(top_indices[match_indices])
    columns = [
        probes["stock_code"].take(query_indices),
        matched["stock_code"],
        matched["last_end"],
        scores[match_indices],
    ]
    return pa.table(columns, ["stock_code", "match_code", "match_end", "similarity"])


def _normalize_closes(closes: pa.Array, length: int) -> np.ndarray:
    """Mean-centre and L2-normalize closes. Rescaling the deltas first preserves precision for huge or nearly equal prices."""
    values = closes.flatten().to_numpy().reshape(-1, length)
    deltas = values - values[:, :1]
    deltas /= np.abs(deltas).max(axis=1, keepdims=True)
    deltas -= deltas.mean(axis=1, keepdims=True)
    return deltas / np.linalg.norm(deltas, axis=1, keepdims=True)


def _select_top_matches(candidates: DataFrame, matches: int) -> DataFrame:
    rank_window = Window.partitionBy("stock_code").orderBy(
        F.desc("similarity"), "match_code", "match_end"
    )
    return (
        candidates.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= matches)
        .drop("place")
    )
