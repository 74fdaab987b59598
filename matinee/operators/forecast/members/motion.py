"""Estimate the long-run behaviour of a series: linear drift and random-walk variance.

Both use additive statistics, which can be computed per partition of a series and then summed.
"""

from __future__ import annotations

import numpy as np

from matinee.operators.forecast.members.points import DAY, WEEK, YEAR, Points

SD_PER_MEAN_DEVIATION = np.sqrt(np.pi / 2)

_BLOCKS = 8
_DRIFT_SHRINKAGE = 16.0
# Number of steps by which a fitted level lags a random walk.
_LEVEL_LAG = 3


def drift_sums(points: Points) -> np.ndarray:
    """Return the count, lead sum and value sum for each of eight or more time blocks spanning whole seasons."""
    span = points.last - points.first + points.step
    width = span / _BLOCKS
    width -= width % next(
        (cycle for cycle in (YEAR, WEEK, DAY) if points.step < cycle <= width), width
    )
    block = ((points.last - points.time) // width).astype(np.int64)
    in_full_block = block < span // width
    terms = (1.0, points.lead(), points.value)
    return np.array(
        [np.bincount(block, in_full_block * term, 2 * _BLOCKS + 1) for term in terms]
    )


def drift(sums: np.ndarray) -> float:
    """Estimate the drift per step as the mean slope between blocks, shrunk towards 0 as the slopes vary."""
    count, leads, values = sums[:, sums[0] > 0]
    if len(count) < _BLOCKS - 1:
        return 0.0
    slopes = np.diff(values / count) / np.diff(leads / count)
    scale = np.abs(slopes).max() or 1.0
    mean = (slopes / scale).mean()
    penalty = _DRIFT_SHRINKAGE * (slopes / scale).var(ddof=1) / len(slopes)
    return scale * (mean - penalty / mean) if mean * mean > penalty else 0.0


def change_sums(points: Points) -> np.ndarray:
    """Return additive statistics of the seasonally adjusted first differences.

    These are the count and the sums of absolute values, squares and lag-1 products.
    """
    diffs = np.diff(points.value)
    phase = points.phase()[0][1:]
    diffs -= np.bincount(phase, diffs)[phase] / (np.bincount(phase)[phase] + 1)
    return np.array(
        [len(diffs), np.abs(diffs).sum(), diffs @ diffs, diffs[1:] @ diffs[:-1]]
    )


def estimate_uncertainty(
    diff_stats: np.ndarray, holdout_error: float, mean_lead: float
) -> dict:
    """Estimate the one-step ``std_error`` and ``wander``, the fraction of its variance added by each further step.

    ``holdout_error`` is the standard error on held-out points. A series is treated as a random walk to the extent
    that its first differences do not revert and the holdout error exceeds their standard deviation.
    """
    count, sum_abs, sum_squares, sum_products = diff_stats
    if count < 2 * _BLOCKS or sum_squares == 0:
        return {"std_error": holdout_error, "wander": 0.0}
    diff_std = SD_PER_MEAN_DEVIATION * sum_abs / count
    autocorr = np.clip(sum_products / sum_squares, -0.5, 0)
    weight = np.clip(2 * (holdout_error / diff_std - 1), 0, 1)
    var_growth = weight * (1 + 2 * autocorr) / (1 + autocorr)
    return {
        "std_error": max(
            holdout_error / std_error_multiplier(var_growth, mean_lead),
            weight * diff_std,
        ),
        "wander": var_growth,
    }


def std_error_multiplier(
    var_growth: float, lead: np.ndarray | float
) -> np.ndarray | float:
    """Return the standard error ``lead`` steps ahead as a multiple of ``std_error``."""
    return np.sqrt(1 + var_growth * (np.maximum(lead - 1, 0) + _LEVEL_LAG))
