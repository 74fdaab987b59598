"""Exponential smoothing with a level and additive seasonality (Winters 1960), tuned on one-step-ahead error."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np

from matinee.operators.forecast.members.points import Points

STATE = "struct<level: double, season: array<double>>"

_PARAM_GRID = tuple(product((0.02, 0.05, 0.1, 0.25, 0.6), (0.01, 0.1)))
_START_POINTS = 14


def smooth(
    values: Sequence[np.ndarray],
    phases: Sequence[np.ndarray],
    n_phases: int,
    param_grid: Sequence[tuple],
):
    """Smooth every series with every ``(alpha, gamma)`` pair in ``param_grid``, vectorized across both.

    The level starts at a series' first value and the seasonal component at 0. Returns the sum of squared one-step
    errors and the final levels, both indexed by (series, pair), and the final seasonal components indexed by
    (series, phase, pair).
    """
    alpha, gamma = np.array(param_grid).T
    sizes = np.array([len(series_values) for series_values in values])
    longest_first = np.argsort(-sizes, kind="stable")
    starts = (sizes.cumsum() - sizes)[longest_first]
    value = np.concatenate(values)[:, None]
    phase = np.concatenate(phases)
    level = value[starts].repeat(len(param_grid), axis=1)
    season = np.zeros((len(sizes), n_phases, len(param_grid)))
    sse = np.zeros_like(level)
    series = np.arange(len(sizes))
    for step, n_active in enumerate(
        len(sizes) - np.bincount(sizes).cumsum()[1:-1], start=1
    ):
        point_idx = starts[:n_active] + step
        season_idx = series[:n_active], phase[point_idx]
        error = value[point_idx] - level[:n_active] - season[season_idx]
        level[:n_active] += alpha * error
        season[season_idx] += gamma * error
        sse[:n_active] += error * error
    input_order = np.argsort(longest_first)
    return sse[input_order], level[input_order], season[input_order]


def fit(batch: list[Points]) -> list[dict]:
    """Grid-search the smoothing parameters and return the state with the lowest error for each series."""
    phases, phase_counts = zip(*(points.phase() for points in batch))
    # Initialize from a mean so that a noisy first point does not favour large smoothing parameters.
    values = [
        np.append(points.value[:_START_POINTS].mean(), points.value[1:])
        for points in batch
    ]
    sse, level, season = smooth(values, phases, max(phase_counts), _PARAM_GRID)
    return [
        {"level": level[i, best], "season": season[i, : phase_counts[i], best]}
        for i, best in enumerate(sse.argmin(axis=1))
    ]


def predict(state: dict, points: Points) -> np.ndarray:
    """Predict each point as the final level plus its seasonal component."""
    return state["level"] + state["season"][points.phase()[0]]
