"""Tests for pattern search against a brute-force comparison of every query with every subsequence."""

from collections import defaultdict

import numpy as np
import pytest

from candlehouse.operators.cells import CellTree
from candlehouse.operators.patterns import find_similar_subsequences
from candlehouse.queries.estimates import search_price_patterns
from candlehouse.queries.market import archived_bars
from tests.builders import make_bars, write_data_folder, make_rows_with_returns
from tests.comparing import to_sorted_rows
from tests.odd_data import make_edge_case_tables


def assert_matches_brute_force(result_df, bars_df):
    series = defaultdict(list)
    subsequences = {}
    actual_scores = defaultdict(dict)
    for code, end, close in to_sorted_rows(
        bars_df.select("stock_code", "bar_end", "close")
    ):
        series[code].append((end, close))
    for code, points in series.items():
        for start in range(len(points) - 11):
            ends, closes = zip(*points[start : start + 12])
            if len(set(closes)) > 1:
                subsequences[code, ends[-1]] = ends[0], (
                    np.array(closes) - np.mean(closes)
                ) / np.std(closes)
    rows = to_sorted_rows(result_df)
    for code, match_code, match_end, similarity in rows:
        actual_scores[code][match_code, match_end] = similarity
    expected_count = 0
    for code, (query_start, query_vector) in {
        code: subsequence for (code, _), subsequence in subsequences.items()
    }.items():
        expected_scores = {
            key: float(query_vector @ candidate) / 12
            for key, (_, candidate) in subsequences.items()
            if key[1] < query_start
        }
        assert actual_scores[code] == pytest.approx(
            {key: expected_scores[key] for key in actual_scores[code]}, abs=1e-9
        )
        assert sorted(actual_scores[code].values()) == pytest.approx(
            sorted(expected_scores.values())[-5:], abs=1e-9
        )
        expected_count += min(5, len(expected_scores))
    assert len(rows) == expected_count > 0


def random_shapes(count, seed):
    walks = np.random.default_rng(seed).normal(size=(count, 12)).cumsum(axis=1)
    walks -= walks.mean(axis=1, keepdims=True)
    return walks / np.linalg.norm(walks, axis=1, keepdims=True)


def test_radius_search_covers_all_neighbors_and_prunes_more_as_data_grows():
    mean_scan_fractions = []
    for count in (20_000, 320_000):
        vectors = random_shapes(count, 0)
        scan_fractions = []
        tree = CellTree.fit(vectors[::16], count // 256)
        cells = tree.cells_of(vectors)
        for query in random_shapes(40, 1):
            distances = np.linalg.norm(vectors - query, axis=1)
            radius = np.partition(distances, 4)[4]
            is_candidate = np.isin(cells, tree.cells_near(query, radius))
            assert is_candidate[distances <= radius].all()
            scan_fractions.append(is_candidate.mean())
        mean_scan_fractions.append(np.mean(scan_fractions))
    assert (
        mean_scan_fractions[1] < 0.6 * mean_scan_fractions[0]
        and mean_scan_fractions[1] < 0.25
    )


def test_tree_fit_on_degenerate_sample_assigns_every_vector_to_a_cell():
    base_vector = random_shapes(1, 0)
    vectors = random_shapes(50, 1)
    for sample in (
        base_vector.repeat(40, axis=0),
        np.vstack([base_vector, -base_vector]),
        base_vector[:0],
    ):
        tree = CellTree.fit(sample, 100)
        assert all(
            cell in tree.cells_near(vector, 0.0)
            for vector, cell in zip(vectors, tree.cells_of(vectors))
        )


def test_search_handles_dense_cells_ties_and_stocks_with_few_candidates(spark):
    rng = np.random.default_rng(0)
    returns = {f"{code:06d}": rng.normal(0, 0.01, 150).cumsum() for code in range(8)}
    returns |= {f"zigzag{code}": [0.0, 0.01] * 100 for code in range(3)}
    returns |= {
        "flat": [0.0] * 40,
        "then flat": [0.0, 0.02] * 20 + [0.0] * 30,
        "short": [0.01, 0.0] * 5,
    }
    returns |= {"first": rng.normal(0, 0.01, 12), "early": rng.normal(0, 0.01, 24)}
    bars_df = make_bars(spark, make_rows_with_returns(returns))
    assert_matches_brute_force(
        find_similar_subsequences(bars_df, cell_stretches=16, tile=(100, 2)), bars_df
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_search_price_patterns_returns_exact_top_matches(
    spark, data_root, tmp_path, tables
):
    data_dir = (
        str(data_root / "sf0.01")
        if tables == "sample"
        else write_data_folder(tmp_path, **make_edge_case_tables())
    )
    assert_matches_brute_force(
        search_price_patterns(spark, data_dir), archived_bars(spark, data_dir)
    )
