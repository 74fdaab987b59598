"""One series as a task sees it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
YEAR = int(365.2425 * DAY)

TIME_FEATURES = (
    "weekday",
    "week",
    "month",
    "hour",
    "day_of_month",
    "day_of_year",
    "minute",
    "day",
)
TIME_FEATURE_IS_CATEGORICAL = tuple(
    name in ("weekday", "week", "month", "hour") for name in TIME_FEATURES
)

NUMERIC_LEVELS = 62
_MAX_PHASES = 24
_TREND_EXTRAPOLATION_LIMIT = 0.25


@dataclass(frozen=True)
class Points:
    """Times in microseconds with one row of values for each feature.

    ``first``, ``last``, ``step`` and the features' ``levels`` describe the series' training data. Training
    points are in time order and also have a ``value``.
    """

    time: np.ndarray
    features: np.ndarray
    is_category: tuple[bool, ...]
    first: int
    last: int
    step: float
    levels: Sequence[np.ndarray]
    value: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.time)

    def split(self, size: int) -> tuple[Points, Points]:
        """The first ``size`` points as a series of their own, and the rest as its future."""
        head, tail = (
            replace(
                self,
                time=self.time[part],
                features=self.features[:, part],
                value=self.value[part],
                last=int(self.time[size - 1]),
            )
            for part in (slice(size), slice(size, None))
        )
        return head, tail

    def lead(self) -> np.ndarray:
        """The steps from the last training point."""
        return (self.time - self.last) / self.step

    def position(self) -> np.ndarray:
        """0 at the first training point and 1 at the last. It levels off outside, so that trends die away."""
        raw = (self.time - self.first) / max(self.last - self.first, 1)
        inside = raw.clip(0, 1)
        return inside + _TREND_EXTRAPOLATION_LIMIT * np.tanh(
            (raw - inside) / _TREND_EXTRAPOLATION_LIMIT
        )

    def phase(self) -> tuple[np.ndarray, int]:
        """Each point's place in the shortest of day, week and year that has several steps, and their number."""
        cycle = next((cycle for cycle in (DAY, WEEK) if cycle >= 2 * self.step), YEAR)
        count = min(max(round(cycle / self.step), 1), _MAX_PHASES)
        return (
            np.floor((self.time - self.last) / cycle * count + 0.5).astype(np.int64)
            % count,
            count,
        )


def clock_features(time: np.ndarray) -> np.ndarray:
    """The ``CLOCK_FEATURES``, which a timestamp gives by itself, one row each and counted from 0.

    The last is the day since 1970, on which a tree can split to follow a change of level.
    """

    def start_of(unit: str, day: np.ndarray) -> np.ndarray:
        return day.astype("datetime64[D]").astype(f"datetime64[{unit}]")

    def days_into(unit: str, day: np.ndarray) -> np.ndarray:
        return day - start_of(unit, day).astype("datetime64[D]").astype(np.int64)

    day = time // DAY
    weekday = (day + 3) % 7
    week = days_into("Y", day - weekday + 3) // 7
    month = start_of("M", day).astype(np.int64) % 12
    hour = time // HOUR % 24
    minute = time // MINUTE % 60
    return np.array(
        [
            weekday,
            week,
            month,
            hour,
            days_into("M", day),
            days_into("Y", day),
            minute,
            day,
        ],
        float,
    )


def feature_levels(values: np.ndarray, is_category: bool) -> np.ndarray:
    """A feature's sorted distinct values: all of a category's, and even quantiles for a number that has many."""
    ordered = np.sort(values[np.isfinite(values)])
    starts = np.flatnonzero(
        np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)]
    )
    if is_category or len(starts) <= NUMERIC_LEVELS:
        return ordered[starts]
    return np.unique(
        ordered[np.arange(NUMERIC_LEVELS) * len(ordered) // NUMERIC_LEVELS]
    )
