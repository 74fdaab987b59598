"""Tests for the forecast ensemble's numerical routines, using reference implementations and generated series."""

from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.operators.forecast import ForecastSpec
from matinee.operators.forecast.members import arima, trees
from matinee.operators.forecast.members.points import (
    DAY,
    Points,
    clock_features,
    feature_levels,
)
from matinee.operators.forecast.tasks import fit_in_batches, predict_points

OBSERVATIONS = st.dictionaries(
    st.integers(-5_000, 5_000), st.floats(-1e150, 1e150), min_size=2, max_size=40
)


@given(st.datetimes())
def test_clock_features_match_standard_library(timestamp):
    micros = (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    one_based = [
        timestamp.isoweekday(),
        timestamp.isocalendar().week,
        timestamp.month,
        timestamp.hour + 1,
        timestamp.day,
    ]
    one_based += [
        timestamp.timetuple().tm_yday,
        timestamp.minute + 1,
        (timestamp - datetime(1970, 1, 1)).days + 1,
    ]
    assert (clock_features(np.array([micros]))[:, 0] + 1).tolist() == one_based


@settings(deadline=None, max_examples=150, derandomize=True)
@given(OBSERVATIONS, st.sampled_from(["fast", "best"]))
def test_forecast_is_finite_and_near_observed_range(observations, method):
    spec = ForecastSpec("ts", "value", features=(), categories=(), method=method)
    values = np.array(list(observations.values()))
    (state,) = fit_in_batches(
        spec, [({"ts": np.array(list(observations)) * DAY, "value": values}, DAY)]
    )
    predicted = predict_points(
        spec, state, {"ts": np.array([-(10**5), 0, 5_001, 10**6]) * DAY}
    )
    assert (
        all(np.isfinite(column).all() for column in predicted.values())
        and (predicted["std_error"] >= 0).all()
    )
    if not state["drift"]:
        assert (predicted["forecast"] <= 2 * values.max() - values.min()).all()
        assert (predicted["forecast"] >= 2 * values.min() - values.max()).all()


def forecasts(series, n_days, method):
    """Train on the first ``n_days`` of each series and return predictions for the next 60 days."""
    spec = ForecastSpec("ts", "value", features=(), categories=(), method=method)
    timestamps = np.arange(n_days + 60) * DAY
    states = fit_in_batches(
        spec,
        [
            ({"ts": timestamps[:n_days], "value": values[:n_days]}, DAY)
            for values in series
        ],
    )
    return [
        predict_points(spec, state, {"ts": timestamps[n_days:]}) for state in states
    ]


@pytest.mark.parametrize("method", ["fast", "best"])
def test_extrapolates_linear_trend(method):
    day = np.arange(150.0)
    trends = [100 + 5 * day, 1_000 - 5 * day, 100 + 5 * day + 40 * (day % 7 == 3)]
    assert [
        pred["forecast"][-1] for pred in forecasts(trends, 90, method)
    ] == pytest.approx([845, 255, 845], rel=0.02)


@pytest.mark.parametrize("method", ["fast", "best"])
def test_prediction_intervals_maintain_coverage_on_random_walks(method):
    walks = 100 + np.random.default_rng(5).normal(size=(200, 260)).cumsum(axis=1)
    results = zip(forecasts(walks, 200, method), walks)
    coverage = np.mean(
        [
            abs(pred["forecast"] - walk[200:]) <= 1.96 * pred["std_error"]
            for pred, walk in results
        ],
        axis=0,
    )
    assert coverage[[0, 29, 59]].min() >= 0.88 and coverage[59] <= 0.99


def test_categorical_split_matches_exhaustive_search():
    rng = np.random.default_rng(3)
    bins = np.arange(1, 8).repeat(30)
    gradient = rng.normal(size=8)[bins] + 0.1 * rng.normal(size=len(bins))

    def score_split(subset):
        masks = (np.isin(bins, subset), ~np.isin(bins, subset))
        return sum(
            gradient[mask].sum() ** 2 / (mask.sum() + trees.LEAF_PRIOR)
            for mask in masks
        )

    series_ids = np.zeros(len(bins), int)
    leaf, feature, goes_right, _ = trees.grow_trees(
        series_ids, bins[None], (True,), gradient + 1j, np.array([0.01]), 64
    )
    best_score = max(
        score_split(subset)
        for size in range(1, 7)
        for subset in combinations(range(1, 8), size)
    )
    assert score_split(np.flatnonzero(goes_right[0, 0])) == pytest.approx(best_score)
    assert (
        trees.find_leaves(bins[None], feature, trees.to_masks(goes_right)) == leaf
    ).all()


@pytest.mark.parametrize("method", ["fast", "best"])
def test_learns_every_level_of_high_cardinality_feature(method):
    rng = np.random.default_rng(6)
    timestamps = np.arange(3_200) * DAY
    means = rng.uniform(20, 200, 200)
    film_ids = np.append(rng.integers(200, size=3_000), np.arange(200))
    spec = ForecastSpec(
        "ts", "value", features=["film"], categories=["film"], method=method
    )
    (state,) = fit_in_batches(
        spec,
        [
            (
                {
                    "ts": timestamps[:3_000],
                    "value": means[film_ids[:3_000]],
                    "feature_0": film_ids[:3_000],
                },
                DAY,
            )
        ],
    )
    predicted = predict_points(
        spec, state, {"ts": timestamps[3_000:], "feature_0": film_ids[3_000:]}
    )
    assert predicted["forecast"] == pytest.approx(means, abs=0.03 * np.ptp(means))


def test_feature_levels_bins_numeric_values_by_quantile_and_keeps_all_categories():
    values = np.concatenate([np.arange(1_000.0), np.full(50, 777.0), [np.nan, np.inf]])
    assert len(feature_levels(values, True)) == 1_000
    assert np.diff(feature_levels(values, False)).max() < 20
    assert len(feature_levels(np.array([np.nan]), False)) == 0


def test_arima_recovers_data_generating_process():
    shocks = np.random.default_rng(4).normal(size=20_000)
    diffs = [0.0]
    for prev_shock, shock in zip(shocks, shocks[1:]):
        diffs.append(0.6 * diffs[-1] + shock + 0.3 * prev_shock)
    (state,) = arima.fit(
        [Points(None, None, (), 0, 0, DAY, (), value=np.cumsum(diffs))]
    )
    assert state["ar"] == pytest.approx(0.6, abs=0.03)
    assert state["next_change"] == pytest.approx(
        0.6 * diffs[-1] + 0.3 * shocks[-1], abs=0.1
    )


@pytest.mark.parametrize("days", [366, 367, 368])
def test_fits_random_walk_with_history_at_one_year_boundary(days):
    spec = ForecastSpec("ts", "value", features=(), categories=(), method="best")
    walks = 1_000 + np.random.default_rng(0).normal(0, 5, (10, days)).cumsum(axis=1)
    states = list(
        fit_in_batches(
            spec,
            [({"ts": np.arange(days) * DAY, "value": walk}, DAY) for walk in walks],
        )
    )
    nonstationary = [
        (state, walk) for state, walk in zip(states, walks) if state["wander"] > 0.5
    ]
    assert nonstationary
    for state, walk in nonstationary:
        assert predict_points(spec, state, {"ts": np.array([days * DAY])})[
            "forecast"
        ] == pytest.approx(walk[-1], 0.03)
