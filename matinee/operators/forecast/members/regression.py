"""A piecewise-linear trend with yearly Fourier seasonality and feature effects (Taylor and Letham 2018)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from matinee.operators.forecast.members.points import YEAR, Points

STATE = "struct<trend: array<double>, lift: array<double>, effects: array<double>, interaction: array<double>>"

_KNOTS = np.array([0.0, 0.2, 0.4, 0.6, 0.8])
_HARMONICS = np.arange(1, 3)
_TREND_PENALTY = (1e-9, 0.5, 10.0, 10.0, 10.0, 10.0)
_EFFECT_PENALTY = 0.6
_OUTLIER_DEVIATIONS = 3.0


def _trend_terms(points: Points) -> np.ndarray:
    return np.vstack(
        [np.ones(len(points)), np.maximum(points.position() - _KNOTS[:, None], 0)]
    )


def _effect_terms(
    points: Points, n_fitted: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seasonal and feature terms, one per row, and separately the seasonal phase indicators.

    Training includes yearly seasonality if the points span a year. At prediction time this is inferred from
    ``n_fitted``, the number of fitted terms.
    """
    phase, n_phases = points.phase()
    terms = [phase == np.arange(n_phases)[:, None]]
    for values, levels, is_category in zip(
        points.features, points.levels, points.is_category
    ):
        if len(levels) > 1 and is_category:
            terms.append(values == levels[:, None])
        elif len(levels) > 1:
            terms.append(
                np.where(
                    np.isnan(values),
                    0.0,
                    np.interp(values, levels[[0, -1]], [-1.0, 1.0]),
                )
            )
    n_base_terms = sum(len(np.atleast_2d(term)) for term in terms)
    has_yearly_terms = (
        points.last - points.first >= YEAR
        if n_fitted is None
        else n_fitted > n_base_terms
    )
    if has_yearly_terms:
        angle = 2 * np.pi / YEAR * _HARMONICS[:, None] * (points.time % YEAR)
        terms[1:1] = [np.sin(angle), np.cos(angle)]
    stacked = np.vstack(terms, dtype=float)
    return stacked, stacked[:n_phases]


def _solve_ridge(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve the ridge normal equations. The trend terms must come first."""
    penalty = np.append(
        _TREND_PENALTY, np.full(len(gram) - len(_TREND_PENALTY), _EFFECT_PENALTY)
    )
    return np.linalg.solve(gram + np.diag(penalty), moments)


def _fit_series(points: Points) -> dict:
    """Fit one series in two passes.

    The first identifies outliers and estimates ``lift``, the combined seasonal and feature effect. The second
    refits with outliers clipped and a phase-by-lift interaction, so that a holiday can have a larger effect on
    a Tuesday than on a Saturday.
    """
    trend_terms, (effect_terms, phase_terms) = _trend_terms(points), _effect_terms(
        points
    )
    design = np.vstack([trend_terms, effect_terms])
    gram = design @ design.T
    initial_coefs = _solve_ridge(gram, design @ points.value)
    fitted = initial_coefs @ design
    lift = initial_coefs[len(trend_terms) :]
    max_residual = _OUTLIER_DEVIATIONS * np.abs(points.value - fitted).mean()
    clipped = points.value.clip(fitted - max_residual, fitted + max_residual)
    lift_terms = phase_terms * (lift @ effect_terms)
    cross = lift_terms @ design.T
    coefs = _solve_ridge(
        np.block([[gram, cross.T], [cross, lift_terms @ lift_terms.T]]),
        np.append(design @ clipped, lift_terms @ clipped),
    )
    slopes, weights, interaction = np.split(coefs, [len(trend_terms), len(design)])
    in_sample = weights @ effect_terms + interaction @ lift_terms
    return {
        "trend": slopes,
        "lift": lift,
        "effects": weights,
        "interaction": interaction,
        "in_sample": in_sample,
    }


def fit(batch: Sequence[Points]) -> list[dict]:
    """Fit one ridge regression per series."""
    return [_fit_series(points) for points in batch]


def trend(state: dict, points: Points) -> np.ndarray:
    """Return the trend component."""
    return state["trend"] @ _trend_terms(points)


def effects(state: dict, points: Points) -> np.ndarray:
    """Return the seasonal and feature effects to add to the trend."""
    effect_terms, phase_terms = _effect_terms(points, len(state["effects"]))
    return state["effects"] @ effect_terms + (state["interaction"] @ phase_terms) * (
        state["lift"] @ effect_terms
    )
