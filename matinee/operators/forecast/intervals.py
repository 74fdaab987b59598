"""Prediction intervals, with coverage chosen at prediction time rather than at training time."""

from __future__ import annotations

from collections.abc import Callable
from statistics import NormalDist
from typing import TypeVar

DEFAULT_INTERVAL = 0.95

Values = TypeVar("Values")


def z_score(interval: float) -> float:
    """Return the two-sided z-score for a prediction interval with coverage ``interval``."""
    if not 0 < interval < 1:
        raise ValueError(
            f"A prediction interval must lie strictly between 0 and 1, not at {interval}."
        )
    return NormalDist().inv_cdf((1 + interval) / 2)


def bounds(
    get_field: Callable[[str], Values],
    z: Values | float,
    greatest: Callable[[Values, Values], Values],
) -> dict[str, Values]:
    """Return ``lower_bound`` and ``upper_bound``, each ``z`` standard errors from the forecast.

    The lower bound is floored at ``least``. ``get_field`` returns a prediction field by name, as a Spark column or
    a NumPy array.
    """
    forecast = get_field("forecast")
    margin = get_field("std_error") * z
    return {
        "lower_bound": greatest(forecast - margin, get_field("least")),
        "upper_bound": forecast + margin,
    }
