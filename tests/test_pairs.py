"""Tests for tiled pairwise stock statistics against a brute-force NumPy reference."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from candlehouse.operators.components import smallest_connected
from candlehouse.operators.joins import join_skewed
from candlehouse.operators.similarity import find_similar_stocks
from candlehouse.schemas import LISTINGS_SCHEMA, LONG, build_schema
from candlehouse.session import session_setting
from tests.builders import make_bars, make_dataframe, make_rows_with_returns
from tests.comparing import assert_rows_equal, to_sorted_rows

SLOTS = 120


def make_correlated_returns(num_stocks, group_size, seed=1):
    """Generate returns for groups of stocks with varying correlation and missing values, plus a few edge cases."""
    rng = np.random.default_rng(seed)
    group_returns = rng.normal(0, 0.01, (num_stocks // group_size + 1, SLOTS))
    returns = {
        f"{index:06d}": group_returns[index // group_size]
        + rng.normal(0, rng.uniform(0.004, 0.014), SLOTS)
        for index in range(num_stocks)
    }
    for values in returns.values():
        values[rng.random(SLOTS) < 0.1] = np.nan
    is_early = np.arange(SLOTS) < 40
    return returns | {
        "flat": np.zeros(SLOTS),
        "steady": np.full(SLOTS, 0.01),
        "early": np.where(is_early, group_returns[0], np.nan),
        "late": np.where(is_early, np.nan, group_returns[0]),
        "brief": np.where(np.arange(SLOTS) < 29, group_returns[0], np.nan),
    }


def pearson_pairs(returns):
    for a, b in itertools.combinations(sorted(returns), 2):
        overlap_mask = ~np.isnan(returns[a] + returns[b])
        x = returns[a][overlap_mask]
        y = returns[b][overlap_mask]
        if len(x) >= 30:
            yield a, b, len(x), (
                float(np.corrcoef(x, y)[0, 1]) if np.ptp(x) and np.ptp(y) else None
            )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {
        node: (min(component), len(component)) for node, component in components.items()
    }


def cosine_pairs(returns):
    vectors = {
        code: np.nan_to_num(values)
        for code, values in returns.items()
        if (~np.isnan(values)).sum() >= 30
    }
    unit_vectors = {
        code: vector / np.linalg.norm(vector)
        for code, vector in vectors.items()
        if vector.any()
    }
    cosines = {
        (a, b): float(unit_vectors[a] @ unit_vectors[b])
        for a, b in itertools.combinations(sorted(unit_vectors), 2)
    }
    return {pair: cosine for pair, cosine in cosines.items() if cosine >= 0.5}


def test_skewed_join_distributes_hot_key_and_preserves_fact_rows(spark):
    facts_df = spark.range(3000).select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    lookup_df = spark.range(2000).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("value")
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            joined_df = join_skewed(facts_df, lookup_df, ["key"], F.col("id"), "left")
            rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(3000))
    assert all(row.value == (row.key + 1 if row.key < 2000 else None) for row in rows)
    assert len({row.task for row in rows if row.key == 0}) > 3


def test_connected_components_handle_long_path_star_and_cycles(spark):
    path = random.Random(3).sample(range(300), 300)
    edges = [
        *itertools.pairwise(path),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    expected_components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = smallest_connected(
        make_dataframe(spark, edges, build_schema(a=LONG, b=LONG))
    )
    assert_rows_equal(
        result_df,
        [
            (node, root)
            for node, (root, _) in expected_components.items()
            if node != root
        ],
    )


@pytest.mark.parametrize(
    ("stocks", "group_size", "options"),
    [(90, 6, {}), (520, 3, {"tile_stocks": 32, "bucket_stocks": 32})],
)
def test_similarity_search_has_high_recall_and_no_false_positives(
    spark, stocks, group_size, options
):
    returns = make_correlated_returns(stocks, group_size)
    bars_df = make_bars(spark, make_rows_with_returns(returns))
    expected = cosine_pairs(returns)
    actual = to_sorted_rows(find_similar_stocks(bars_df, **options))
    assert (
        len({(a, b) for a, b, _ in actual}) == len(actual) >= 0.97 * len(expected) > 100
    )
    assert all(
        math.isclose(cosine, expected[a, b], rel_tol=1e-9) for a, b, cosine in actual
    )
