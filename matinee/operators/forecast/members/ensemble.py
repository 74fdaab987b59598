"""Forecasting methods: ``fast`` uses the boosted model, and ``best`` uses a weighted ensemble of four models.

Linear drift is removed from the target before fitting and added back to the forecasts. Models are trained on
``asinh(detrended / scale)``. Like a log transform, this makes multiplicative demand effects additive and dampens
outliers, but it is also defined for zeros and negative values such as refunds. Weights and standard errors are
estimated on the most recent points, which are held out of an initial validation fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np

from matinee.operators.forecast.members import (
    arima,
    boosting,
    motion,
    regression,
    smoothing,
)
from matinee.operators.forecast.members.points import Points

MEMBERS = {"fast": ("boosted",), "best": ("trend", "arima", "smoothing", "boosted")}

STATE = (
    "struct<first: bigint, last: bigint, step: double, levels: array<array<double>>, scale: double, "
    "drift: double, floor: double, ceiling: double, least: double, std_error: double, wander: double, "
    "weights: array<double>, offsets: array<double>, "
    f"trend: {regression.STATE}, arima: {arima.STATE_SCHEMA}, smoothing: {smoothing.STATE}, boosted: {boosting.STATE}>"
)

_SCALE_FRACTION = 0.5
_STABLE_LIMIT = 50
_HOLDOUT_POINTS = 56
_SKILL_POWER = 4
_OUTLIER_DEVIATIONS = 4.0


def _remove_effects(batch: Sequence[Points], model, states: list[dict]) -> list[Points]:
    """Subtract a model's seasonal and feature effects from each series and clip outliers."""
    adjusted = []
    for points, state in zip(batch, states):
        value = points.value - state["in_sample"]
        trend = model.trend(state, points)
        limit = _OUTLIER_DEVIATIONS * np.abs(value - trend).mean()
        adjusted.append(replace(points, value=value.clip(trend - limit, trend + limit)))
    return adjusted


def _fit_members(batch: Sequence[Points], method: str) -> list[dict]:
    states = {"boosted": boosting.fit(batch)}
    if method == "best":
        states["trend"] = regression.fit(batch)
        # ARIMA and smoothing do not use features, so each is fitted after removing another member's effects.
        states["arima"] = arima.fit(_remove_effects(batch, regression, states["trend"]))
        states["smoothing"] = smoothing.fit(
            _remove_effects(batch, boosting, states["boosted"])
        )
    return [dict(zip(states, member_states)) for member_states in zip(*states.values())]


def _predict_members(state: dict, points: Points, method: str) -> np.ndarray:
    tree_effects = boosting.effects(state["boosted"], points)
    predictions = {"boosted": tree_effects + boosting.trend(state["boosted"], points)}
    if method == "best":
        regression_effects = regression.effects(state["trend"], points)
        predictions["trend"] = regression_effects + regression.trend(
            state["trend"], points
        )
        predictions["arima"] = regression_effects + arima.predict(
            state["arima"], points
        )
        predictions["smoothing"] = tree_effects + smoothing.predict(
            state["smoothing"], points
        )
    return np.array([predictions[name] for name in MEMBERS[method]])


def _holdout_size(n_points: int) -> int:
    return max(min(n_points // 4, _HOLDOUT_POINTS), n_points // 12, 1)


def _calibrate(errors: np.ndarray, points: Points, holdout: Points) -> dict:
    """Estimate the ensemble weights and standard error from each member's holdout errors."""
    skill = (np.abs(errors).mean(axis=1) + 1e-9) ** -_SKILL_POWER
    weights = skill / skill.sum()
    # Count the series' standard deviation as one extra error, which stabilizes the estimate for small holdouts.
    deviations = np.append(
        motion.SD_PER_MEAN_DEVIATION * np.abs(weights @ errors), points.value.std()
    )
    uncertainty = motion.estimate_uncertainty(
        motion.change_sums(points), deviations.mean(), holdout.lead().mean()
    )
    return {"weights": weights} | uncertainty


def _add_level_offsets(state: dict, points: Points, method: str) -> dict:
    """Add ``offsets`` that shift each member toward the last observation, to the extent the series is a random walk."""
    last_point = points.split(len(points) - 1)[1]
    residuals = (
        last_point.value - _predict_members(state, last_point, method)[:, 0]
        if state["wander"]
        else 0 * state["weights"]
    )
    return state | {"offsets": state["wander"] * residuals}


def compute_scale(mean_abs_value: float) -> float:
    """Return the scale for the asinh transform, given the mean absolute value."""
    return _SCALE_FRACTION * mean_abs_value or 1.0


def compute_forecast_limits(low: float, high: float, min_observed: float) -> dict:
    """Return the limits for detrended forecasts: the training range, extended by its width on each side.

    ``least`` is the lower bound on the final forecast, which is 0 if the series has no negative observations.
    """
    min_forecast = 0.0 if min_observed >= 0 else np.finfo(float).min
    return {"floor": 2 * low - high, "ceiling": 2 * high - low, "least": min_forecast}


def get_series_metadata(points: Points) -> dict:
    """Return the training series metadata that is stored in the model state."""
    return {
        "first": points.first,
        "last": points.last,
        "step": points.step,
        "levels": points.levels,
    }


def _stabilize(points: Points) -> tuple[Points, dict]:
    """Return the detrended, asinh-transformed points and the state needed to invert the transform."""
    drift = motion.drift(motion.drift_sums(points))
    detrended = points.value - drift * points.lead()
    scale = compute_scale(np.abs(detrended).mean())
    state = (
        get_series_metadata(points)
        | {"drift": drift, "scale": scale}
        | compute_forecast_limits(detrended.min(), detrended.max(), points.value.min())
    )
    return replace(points, value=np.arcsinh(detrended / scale)), state


def fit(batch: Sequence[Points], method: str) -> list[dict]:
    """Fit the ensemble and return one ``STATE`` per series. Each series must have at least two points."""
    transformed, states = zip(*map(_stabilize, batch))
    train_sets, holdouts = zip(
        *(
            points.split(len(points) - _holdout_size(len(points)))
            for points in transformed
        )
    )
    validation_fits = _fit_members(train_sets, method)
    final_fits = _fit_members(transformed, method)
    calibrated = [
        state
        | final_fit
        | _calibrate(
            _predict_members(validation_fit, holdout, method) - holdout.value,
            points,
            holdout,
        )
        for state, final_fit, validation_fit, holdout, points in zip(
            states, final_fits, validation_fits, holdouts, transformed
        )
    ]
    return [
        _add_level_offsets(state, points, method)
        for state, points in zip(calibrated, transformed)
    ]


def predict(state: dict, points: Points, method: str) -> dict[str, np.ndarray]:
    """Return the forecasts, standard errors, ``least`` bound and per-member forecasts on the original scale."""
    transformed = (
        _predict_members(state, points, method) + state["offsets"][:, None]
    ).clip(-_STABLE_LIMIT, _STABLE_LIMIT)
    detrended = (state["scale"] * np.sinh(transformed)).clip(
        state["floor"], state["ceiling"]
    )
    member_forecasts = np.maximum(
        detrended + state["drift"] * points.lead(), state["least"]
    )
    forecast = sum(state["weights"][:, None] * member_forecasts).clip(
        member_forecasts.min(axis=0), member_forecasts.max(axis=0)
    )
    std_error = state["std_error"] * motion.std_error_multiplier(
        state["wander"], points.lead()
    )
    return {
        "forecast": forecast,
        "std_error": std_error * np.hypot(state["scale"], forecast),
        "least": np.full(len(points), state["least"]),
        **{
            f"{name}_forecast": values
            for name, values in zip(MEMBERS[method], member_forecasts)
        },
    }
