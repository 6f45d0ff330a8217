"""Tests that validate sketches against exact counts, and models against NumPy fits or held-out data."""

import bisect
import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from candlehouse.errors import ConvergenceError
from candlehouse.models import factors, forecasts, garch, segments
from candlehouse.operators import sketches
from candlehouse.operators.series import CHUNK_ROWS
from candlehouse.queries import estimates, with_shared_views
from candlehouse.schemas import DOUBLE, STRING, build_schema
from candlehouse.storage import RunFolder
from tests.builders import (
    SLOTS_PER_DAY,
    archive_row,
    session_time,
    make_bars,
    write_data_folder,
    make_dataframe,
    messages,
    payload,
    make_rows_with_returns,
    slot_end,
)
from tests.comparing import assert_rows_equal, to_sorted_rows, run_sql
from tests.odd_data import make_edge_case_tables


@pytest.fixture(scope="module", params=["odd", "sample"])
def data_dir(request, tmp_path_factory, data_root):
    if request.param == "odd":
        return write_data_folder(
            tmp_path_factory.mktemp("odd"), **make_edge_case_tables()
        )
    return str(data_root / "sf0.01")


def run_exact_query(sql, data_dir):
    return to_sorted_rows(run_sql(with_shared_views(sql), data_dir))


def test_approx_distinct_candles_is_within_five_percent(spark, data_dir):
    candles = run_exact_query(
        "SELECT stock_code, candle, ends_at FROM sound_messages", data_dir
    )
    candles += run_exact_query(
        "SELECT stock_code, candle, ends_at FROM checked_rows WHERE sound", data_dir
    )
    candles_by_period = defaultdict(list, all=candles)
    for candle in candles:
        candles_by_period[str((candle[2] + timedelta(hours=9)).date())].append(candle)
    actual = to_sorted_rows(estimates.approx_distinct_candles(spark, data_dir))
    assert {period: count for period, count, _ in actual} == {
        period: len(rows) for period, rows in candles_by_period.items()
    }
    for period, _, estimate in actual:
        exact_count = len(set(candles_by_period[period]))
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_finds_frequent_stocks_when_cardinality_exceeds_sketch_capacity(spark):
    codes = (
        ["hot"] * 20_000
        + ["busy"] * 1_250
        + ["quiet"] * 550
        + [str(code) for code in range(38_200)]
    )
    random.Random(1).shuffle(codes)
    codes_df = make_dataframe(
        spark, [(code,) for code in [*codes, None]], build_schema(stock_code=STRING)
    ).repartition(5)
    actual = to_sorted_rows(sketches.find_frequent_stocks(codes_df))
    exact_counts = Counter(codes)
    assert [code for code, _, _ in actual] == ["busy", "hot"]
    assert all(
        total == len(codes) and abs(count - exact_counts[code]) <= 0.005 * total
        for code, count, total in actual
    )


def test_range_forecasts_match_least_squares_on_holdout(spark, tmp_path):
    rng, cutoff = np.random.default_rng(1), 20
    ranges = {
        f"{stock:06d}": rng.uniform(0.01, 0.05) * rng.lognormal(0, 0.3, 30)
        for stock in range(12)
    }
    returns = {
        code: np.kron(daily_ranges, [1] + [np.nan] * (SLOTS_PER_DAY - 1))
        for code, daily_ranges in ranges.items()
    }
    bars = make_bars(spark, make_rows_with_returns(returns | {"young": [0.01]}))
    examples = {
        (code, day): [1, daily_ranges[day - 1], daily_ranges[day - 5 : day].mean()]
        for code, daily_ranges in ranges.items()
        for day in range(5, 30)
    }
    train_keys = [key for key in examples if key[1] < cutoff]
    weights = np.linalg.lstsq(
        [examples[key] for key in train_keys],
        [ranges[code][day] for code, day in train_keys],
    )[0]
    expected = [
        (
            code,
            session_time(days=day).date(),
            float(ranges[code][day]),
            float(weights @ features),
        )
        for (code, day), features in examples.items()
        if day >= cutoff
    ]

    model_path = str(tmp_path / "model")
    assert_rows_equal(
        forecasts.forecast_ranges(bars, session_time(days=cutoff).date(), model_path),
        expected,
    )
    holdout_df = forecasts.build_range_examples(bars).filter(
        f"trade_date >= '{session_time(days=cutoff).date()}'"
    )
    assert_rows_equal(
        forecasts.score_ranges(PipelineModel.load(model_path), holdout_df), expected
    )
    assert forecasts.forecast_ranges(
        bars, session_time(days=5).date(), str(tmp_path / "none")
    ).isEmpty()


def test_direction_forecasts_match_newtons_method_log_loss_on_holdout(spark, tmp_path):
    rng = np.random.default_rng(2)
    length = CHUNK_ROWS + 200
    cutoff = 10
    # Returns are negatively autocorrelated, and about 10% of bars have a zero return.
    returns = {
        code: np.convolve(rng.normal(0, 0.01, length), [1, -0.6])[:length]
        * (rng.random(length) < 0.9)
        for code in "abc"
    }
    examples = {
        (code, index): [1, *values[index - 3 : index]]
        for code, values in returns.items()
        for index in range(3, length)
        if values[index]
    }
    x = np.array(list(examples.values()))
    is_up = np.array([returns[code][index] > 0 for code, index in examples])
    is_holdout = np.array([index >= cutoff * SLOTS_PER_DAY for _, index in examples])
    weights = np.zeros(4)
    for _ in range(20):
        train_probs = 1 / (1 + np.exp(-x[~is_holdout] @ weights))
        hessian = (x[~is_holdout].T * train_probs * (1 - train_probs)) @ x[~is_holdout]
        weights += np.linalg.solve(
            hessian, x[~is_holdout].T @ (is_up[~is_holdout] - train_probs)
        )

    def log_loss(probs):
        return -np.log(np.where(is_up[is_holdout], probs, 1 - probs)).mean()

    bars = make_bars(spark, make_rows_with_returns(returns))
    model_path = str(tmp_path / "model")
    actual = to_sorted_rows(
        forecasts.forecast_directions(
            bars, session_time(days=cutoff).date(), model_path
        )
    )
    expected = [
        (code, slot_end(index), returns[code][index] > 0)
        for code, index in itertools.compress(examples, is_holdout)
    ]
    assert [row[:3] for row in actual] == expected
    reference_loss = log_loss(1 / (1 + np.exp(-x[is_holdout] @ weights)))
    assert log_loss(np.array([row[3] for row in actual])) <= min(
        0.66, reference_loss + 0.0005
    )
    assert PipelineModel.load(model_path).stages[-1].numFeatures == 3


def test_direction_forecasts_are_empty_for_single_class_training_data(spark, tmp_path):
    bars = make_bars(
        spark, make_rows_with_returns({"a": [0.01] * SLOTS_PER_DAY + [-0.01] * 5})
    )
    assert forecasts.forecast_directions(
        bars, session_time(days=1).date(), str(tmp_path / "model")
    ).isEmpty()


@pytest.mark.parametrize("stocks", [2, 45])
def test_clustering_converges_with_inertia_at_most_quartile_baseline(spark, stocks):
    rng = np.random.default_rng(3)
    # The second and third intraday periods start with the bars ending at 11:00 and 13:30 KST (slots 23 and 53).
    period_ids = np.searchsorted([23, 53], np.arange(SLOTS_PER_DAY), side="right")
    returns = {
        f"{stock:06d}": rng.dirichlet([1, 1, 1])[period_ids] * 0.01
        for stock in range(stocks)
    }
    bars = make_bars(
        spark,
        make_rows_with_returns(
            returns | {"flat": np.zeros(40), "brief": np.full(29, 0.01)}
        ),
    )
    actual = to_sorted_rows(
        segments.cluster_profiles(segments.build_activity_profiles(bars))
    )
    points = np.array([row[1:4] for row in actual])
    clusters = np.array([row[4] for row in actual])
    assert [row[0] for row in actual] == list(returns) and set(clusters) <= {0, 1, 2, 3}
    assert np.allclose(
        points,
        [np.bincount(period_ids, values) / values.sum() for values in returns.values()],
    )

    def compute_inertia(groups):
        return sum(
            ((points[group] - points[group].mean(axis=0)) ** 2).sum()
            for group in groups
            if len(group)
        )

    groups = [np.flatnonzero(clusters == cluster) for cluster in np.unique(clusters)]
    assert compute_inertia(groups) <= compute_inertia(
        np.array_split(points[:, 0].argsort(), 4)
    )
    centroids = np.array([points[group].mean(axis=0) for group in groups])
    assert (
        np.unique(clusters)[
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        ]
        == clusters
    ).all()


FACTOR_CASES = {
    "factors and noise": lambda rng: rng.normal(size=(60, 5))
    @ rng.normal(size=(5, 150))
    + rng.normal(size=(60, 150)),
    "only noise": lambda rng: rng.normal(size=(90, 100)),
    "one factor exactly": lambda rng: np.outer(
        rng.normal(size=30), rng.normal(size=40)
    ),
    "nothing moves": lambda rng: np.zeros((5, 40)),
    "two stocks": lambda rng: rng.normal(size=(2, 40)),
}


@pytest.mark.parametrize("case", FACTOR_CASES)
def test_factor_explained_variance_matches_full_svd(spark, side_by_side, request, case):
    def check(case):
        matrix = 0.002 * FACTOR_CASES[case](np.random.default_rng(4))
        matrix[0, :5] = np.nan
        returns = {f"{stock:06d}": values for stock, values in enumerate(matrix)} | {
            "brief": np.full(29, 0.5)
        }
        actual = to_sorted_rows(
            factors.fit_return_factors(
                make_bars(spark, make_rows_with_returns(returns))
            )
        )
        num_factors, matrix = min(3, len(matrix)), np.nan_to_num(matrix)
        assert [row[:2] for row in actual] == list(
            itertools.product(list(returns)[:-1], range(1, num_factors + 1))
        )
        loadings = np.array([row[2] for row in actual]).reshape(-1, num_factors)
        explained_sum_squares = ((matrix.T @ loadings) ** 2).sum(axis=0)
        assert np.allclose(
            loadings.T @ loadings, np.eye(num_factors), rtol=0, atol=1e-8
        )
        assert (np.diff(explained_sum_squares) <= 1e-15).all()
        assert (
            explained_sum_squares.sum()
            >= 0.99 * (np.linalg.svd(matrix, compute_uv=False)[:num_factors] ** 2).sum()
        )

    side_by_side(request.node, check)


def test_models_raise_convergence_error_at_iteration_limit(spark):
    noise = 0.002 * FACTOR_CASES["only noise"](np.random.default_rng(4))
    bars = make_bars(
        spark,
        make_rows_with_returns(
            {f"{stock:06d}": values for stock, values in enumerate(noise)}
        ),
    )
    with pytest.raises(ConvergenceError):
        factors.fit_return_factors(bars, max_passes=2)
    rows = [
        (f"{stock:06d}", 0.3 + stock * 1e-6, 0.35 * (stock % 3), 0.35 * (2 - stock % 3))
        for stock in range(41)
    ]
    profiles_df = make_dataframe(
        spark,
        rows,
        build_schema(
            stock_code=STRING, **dict.fromkeys(segments.SHARE_COLUMNS, DOUBLE)
        ),
    )
    with pytest.raises(ConvergenceError):
        segments.cluster_profiles(profiles_df, max_passes=1)


def test_factor_fit_cleans_up_old_iterations_and_matches_with_salted_joins(
    spark, monkeypatch
):
    matrix = 0.002 * FACTOR_CASES["factors and noise"](np.random.default_rng(4))
    bars = make_bars(
        spark,
        make_rows_with_returns(
            {f"{stock:06d}": values for stock, values in enumerate(matrix)}
        ),
    )
    expected = np.abs(
        [row[2] for row in to_sorted_rows(factors.fit_return_factors(bars))]
    )
    staged_counts = []
    original_stage = RunFolder.stage

    def stage_and_count(run, df):
        staged = original_stage(run, df)
        staged_counts.append(
            (
                Path(urlparse(run.root).path),
                len(list(Path(urlparse(run.root).path).iterdir())),
            )
        )
        return staged

    monkeypatch.setattr(RunFolder, "stage", stage_and_count)
    monkeypatch.setattr(factors, "_MAX_BROADCAST_VECTORS", 0)
    assert np.allclose(
        np.abs([row[2] for row in to_sorted_rows(factors.fit_return_factors(bars))]),
        expected,
        atol=1e-9,
    )
    assert (
        len(staged_counts) > 6
        and max(num_tables for _, num_tables in staged_counts) == 4
    )
    assert [
        num_tables for run_dir, num_tables in staged_counts if run_dir.exists()
    ] == [1]


def test_garch_matches_reference_grid_search(spark):
    rng = np.random.default_rng(5)
    returns = {"brief": np.full(49, 0.01), "flat": np.zeros(60)}
    for code, length in {
        "long": 2 * CHUNK_ROWS + 3,
        "exact": CHUNK_ROWS,
        "short": 50,
    }.items():
        variance, returns[code] = 1e-4, np.zeros(length)
        for index in range(length):
            returns[code][index] = rng.normal(0, math.sqrt(variance))
            variance = 0.05e-4 + 0.15 * returns[code][index] ** 2 + 0.8 * variance

    def fit_reference_garch(values):
        alpha, beta = np.array(
            [(a / 20, b / 20) for a in range(20) for b in range(20 - a)]
        ).T
        mean_square = (values**2).mean()
        variance, log_likelihood = np.full(len(alpha), mean_square), 0
        for value in values:
            log_likelihood -= (np.log(variance) + value**2 / variance) / 2
            variance = (
                mean_square * (1 - alpha - beta) + alpha * value**2 + beta * variance
            )
        # All pairs with alpha = 0 define the same model, so break ties by taking the first.
        best_index = np.isclose(
            log_likelihood, log_likelihood.max(), rtol=1e-13, atol=0
        ).argmax()
        return [
            float(x)
            for x in (
                mean_square,
                alpha[best_index],
                beta[best_index],
                variance[best_index],
            )
        ]

    result_df = garch.fit_garch(make_bars(spark, make_rows_with_returns(returns)))
    assert_rows_equal(
        result_df,
        [
            (code, *fit_reference_garch(returns[code]))
            for code in ("long", "exact", "short")
        ],
    )


def test_injected_anomalies_rank_highest_with_expected_reasons(spark, tmp_path):
    rng, archive_rows, log = random.Random(6), [], []
    anomalies = {
        ("calm", 170): "range",
        ("calm", 180): "delay",
        ("wild", 190): "repeats",
        ("newcomer", 200): "delay",
    }
    for code, range_scale, first_slot in [
        ("calm", 0.2, 0),
        ("wild", 20, 0),
        ("newcomer", 0.2, 2 * SLOTS_PER_DAY),
    ]:
        for index in range(first_slot, 3 * SLOTS_PER_DAY):
            anomaly = anomalies.get((code, index))
            end = slot_end(index)
            # This range is anomalous for the low-volatility stock but normal for the high-volatility one.
            price_range = (
                10.0 if anomaly == "range" else rng.uniform(0.5, 1) * range_scale
            )
            close = 100.0 + price_range if anomaly == "range" else 100.0
            prices = {
                "open": 100.0,
                "high": 100 + price_range,
                "low": 100.0,
                "close": close,
            }
            sent_at = end + timedelta(
                seconds=40_000 if anomaly == "delay" else rng.uniform(1, 3)
            )
            log += messages(
                [payload(code, end, **prices)] * (30 if anomaly == "repeats" else 1),
                len(log),
                time=sent_at,
            )
            if index < 2 * SLOTS_PER_DAY:
                row = archive_row(code, end)
                archive_rows.append((row[0], *prices.values(), *row[5:]))
    log += messages(
        [None, payload(None), payload(label=None), payload(low=0)], len(log)
    )

    scores_df = estimates.candle_anomaly_scores(
        spark, write_data_folder(tmp_path, candle_log=log, candle_archive=archive_rows)
    )
    rows = to_sorted_rows(
        scores_df.filter("rank IS NOT NULL").select(
            "rank", "stock_code", "bar_end", "reason", "score"
        )
    )
    assert scores_df.count() == 3 * SLOTS_PER_DAY and [row[0] for row in rows] == list(
        range(1, len(rows) + 1)
    )
    assert [row[4] for row in rows] == sorted((row[4] for row in rows), reverse=True)
    # The range anomaly also causes a price gap between its close and the next candle's open.
    anomalies["calm", 171] = "jump"
    expected = {
        (code, slot_end(index), reason) for (code, index), reason in anomalies.items()
    }
    assert {row[1:4] for row in rows[:5]} == expected
