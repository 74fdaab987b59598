"""ARIMA(1,1,1), estimated by two least-squares regressions (Hannan and Rissanen 1982)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from matinee.operators.forecast.members.points import Points

STATE_SCHEMA = "struct<last: double, next_change: double, ar: double>"

_LONG_AR_ORDER = 24
_MAX_LAGS = 200


def _regress(regressors: np.ndarray, target: np.ndarray) -> np.ndarray:
    gram = regressors.T @ regressors
    return np.linalg.solve(
        gram + (1e-6 * gram.trace() + 1e-18) * np.eye(len(gram)), regressors.T @ target
    )


def _fit_series(values: np.ndarray) -> dict:
    diffs = np.diff(values)
    order = min(_LONG_AR_ORDER, len(diffs) // 4)
    if order < 3:
        return {"last": values.mean(), "next_change": 0.0, "ar": 0.0}
    # Estimate the innovations with a high-order autoregression, then use them as regressors in the ARMA(1,1) fit.
    lags = sliding_window_view(diffs[:-1], order)
    innovations = diffs[order:] - lags @ _regress(lags, diffs[order:])
    ar, ma = _regress(
        np.column_stack([diffs[order:-1], innovations[:-1]]), diffs[order + 1 :]
    ).clip(-0.95, 0.95)
    ar_residuals = (diffs[1:] - ar * diffs[:-1])[::-1][:_MAX_LAGS]
    last_innovation = ar_residuals @ (-ma) ** np.arange(len(ar_residuals))
    return {
        "last": values[-1],
        "next_change": ar * diffs[-1] + ma * last_innovation,
        "ar": ar,
    }


def fit(batch: list[Points]) -> list[dict]:
    """Fit each series, treating its observations as consecutive and ignoring gaps."""
    return [_fit_series(points.value) for points in batch]


def predict(state: dict, points: Points) -> np.ndarray:
    """Return the last value plus the cumulative expected differences, which decay by a factor of ``ar`` per step."""
    steps = np.maximum(np.rint((points.time - points.last) / points.step), 1)
    return state["last"] + state["next_change"] * (1 - state["ar"] ** steps) / (
        1 - state["ar"]
    )
