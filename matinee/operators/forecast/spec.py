"""Forecast model configuration and validation."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_FREQUENCY_PATTERN = re.compile(
    r"\s*([1-9]\d*)\s*(second|minute|hour|day|week|month|quarter|year)s?\s*",
    re.IGNORECASE,
)
_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
MEAN_MONTH = timedelta(days=365.2425 / 12)

SPEC_KEY = "forecast_spec"
"""Metadata key on the ``state`` column that holds the spec of a model table trained in SQL."""


class Step(NamedTuple):
    """The interval between points. If ``months`` is set, it is calendar-based and ``length`` is its average."""

    length: timedelta
    months: int = 0

    @classmethod
    def parse(cls, frequency: str) -> Step:
        """Parse a frequency such as ``1 day`` or ``15 minutes``."""
        match = _FREQUENCY_PATTERN.fullmatch(frequency)
        if not match:
            raise ValueError(
                f"Expected a frequency such as '1 day', not {frequency!r}."
            )
        count, unit = int(match[1]), match[2].lower()
        if unit in _MONTHS_PER_UNIT:
            return cls(
                count * _MONTHS_PER_UNIT[unit] * MEAN_MONTH,
                count * _MONTHS_PER_UNIT[unit],
            )
        return cls(timedelta(**{f"{unit}s": count}))


@dataclass(frozen=True)
class Evaluation:
    """A rolling-origin backtest (Tashman 2000): retrain at each cutoff and predict ``horizon`` steps ahead.

    If ``cutoffs`` is empty, each series gets ``folds`` cutoffs, one horizon apart, with the last fold ending at
    the series' last observation.
    """

    horizon: int = 30
    folds: int = 3
    cutoffs: Sequence[date | str] = ()

    def __post_init__(self):
        if self.horizon < 1 or self.folds < 1:
            raise ValueError(
                "An evaluation needs a horizon and a number of folds of at least 1."
            )
        iso_cutoffs = {
            datetime.fromisoformat(str(cutoff)).isoformat() for cutoff in self.cutoffs
        }
        object.__setattr__(self, "cutoffs", tuple(sorted(iso_cutoffs)))


@dataclass(frozen=True)
class ForecastSpec:
    """The columns and options of a model.

    Attributes:
        timestamp: A date or timestamp column.
        target: The numeric column to forecast. Null and non-finite values are treated as missing.
        series: The key columns that identify a series; empty for a single series.
        features: Columns known in advance; by default all other columns.
        categories: Numeric features to treat as categorical. String features are always categorical.
        clock_features: Whether to derive time features, such as weekday, week, month and hour, from the timestamp.
        method: ``fast`` for gradient boosting, or ``best`` for an ensemble of four model types.
        frequency: The time step, such as ``1 day``; by default each series' most common one.
        on_duplicate: How to handle duplicate timestamps: ``error`` fails the series, ``sum`` adds up the values.
        on_error: How to handle a series that cannot be trained: ``abort`` fails the job, ``skip`` omits the series.
        evaluation: The backtest to run during training, if any.
        distributed: Whether to partition a single series across the cluster, when it is too large for one task.
            Takes about forty passes and requires the method ``fast``. Otherwise each series is fitted in one task,
            regardless of its length.
    """

    timestamp: str
    target: str
    series: Sequence[str] = ()
    features: Sequence[str] | None = None
    categories: Sequence[str] | None = None
    clock_features: bool = True
    method: str = "fast"
    frequency: str | None = None
    on_duplicate: str = "error"
    on_error: str = "abort"
    evaluation: Evaluation | None = None
    distributed: bool = False

    def __post_init__(self):
        options = {
            "method": ("fast", "best"),
            "on_duplicate": ("error", "sum"),
            "on_error": ("abort", "skip"),
        }
        for option, allowed in options.items():
            choice = getattr(self, option).lower()
            if choice not in allowed:
                raise ValueError(f"{option} must be one of {allowed}, not {choice!r}.")
            object.__setattr__(self, option, choice)
        for option in ("series", "features", "categories"):
            if (names := getattr(self, option)) is not None:
                object.__setattr__(
                    self, option, (names,) if isinstance(names, str) else tuple(names)
                )
        if self.frequency is not None:
            Step.parse(self.frequency)
        if self.distributed and (self.series or self.method != "fast"):
            raise ValueError(
                "A distributed fit is for a single series and the method 'fast'."
            )

    def resolved(self, schema: StructType) -> ForecastSpec:
        """Validate the columns against the training schema, and fill in the default features and categories."""
        base_cols = (*self.series, self.timestamp, self.target)
        features = (
            [name for name in schema.names if name not in base_cols]
            if self.features is None
            else self.features
        )
        if missing := [
            name for name in (*base_cols, *features) if name not in schema.names
        ]:
            raise ValueError(f"The training data lacks the columns {missing}.")
        if not features and not self.clock_features:
            raise ValueError(
                "Without clock features, a model needs at least one feature column."
            )
        if self.target in features:
            raise ValueError(f"The target {self.target} cannot be a feature too.")
        if not isinstance(
            schema[self.timestamp].dataType, (DateType, TimestampNTZType, TimestampType)
        ):
            raise ValueError(
                f"The column {self.timestamp} is neither a date nor a timestamp."
            )
        if not isinstance(schema[self.target].dataType, NumericType):
            raise ValueError(f"The target {self.target} is not numeric.")
        categories = [
            name
            for name in features
            if name in (self.categories or ())
            or not isinstance(schema[name].dataType, (NumericType, BooleanType))
        ]
        return replace(self, features=features, categories=categories)

    def check_rows_to_predict(self, columns: Sequence[str]) -> None:
        """Raise ``ValueError`` if a column required for prediction is missing. The spec must be resolved."""
        if missing := [
            name
            for name in (*self.series, self.timestamp, *self.features)
            if name not in columns
        ]:
            raise ValueError(f"The rows to predict lack the columns {missing}.")

    def to_json(self) -> dict:
        """Serialize the spec to a JSON-compatible dict for storage with a model."""
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict) -> ForecastSpec:
        """Deserialize a spec from the output of ``to_json``."""
        return cls(
            **data
            | {"evaluation": data["evaluation"] and Evaluation(**data["evaluation"])}
        )
