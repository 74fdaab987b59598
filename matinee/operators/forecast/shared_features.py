"""Features shared by all series, such as calendar features.

If joined to the input rows, they would be shuffled and packed once per series and dominate the data volume.
Instead, a small calendar is sent to each task once and used as a lookup table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from matinee.functions.sql import quoted
from matinee.operators.distribution import lookup_join
from matinee.operators.forecast.history import encoded_features
from matinee.operators.forecast.members.points import DAY
from matinee.operators.forecast.spec import ForecastSpec

MAX_DAYS = 20_000
DAY_COLUMN = "date_value"


@dataclass(frozen=True)
class SharedFeatures:
    """Encoded features indexed by ``days``, a sorted array of days since the Unix epoch."""

    days: np.ndarray
    values: Mapping[str, np.ndarray]

    def at(self, time: np.ndarray) -> dict[str, np.ndarray]:
        """Look up the features for each timestamp's date, returning NaN for dates missing from the calendar."""
        day_idx = self.days.searchsorted(time // DAY).clip(max=len(self.days) - 1)
        is_match = self.days[day_idx] == time // DAY
        return {
            name: np.where(is_match, values[day_idx], np.nan)
            for name, values in self.values.items()
        }

    def fingerprint(self, points: str) -> Column:
        """Hash the features for the dates in the ``points`` array column. Other dates do not affect the hash."""

        def hash_series(times: np.ndarray) -> int:
            features = np.array(list(self.at(np.sort(times)).values()))
            return int.from_bytes(hashlib.sha256(features.tobytes()).digest()[:7])

        def hash_batch(arrays: pa.Array) -> pa.Array:
            times = arrays.flatten().field("ts").cast(pa.int64()).to_numpy()
            sizes = arrays.value_lengths()
            return pa.array(
                map(hash_series, np.split(times, np.cumsum(sizes))[:-1]), pa.int64()
            )

        return arrow_udf(hash_batch, "bigint")(points)


def attach_calendar(
    rows: DataFrame, calendar: DataFrame | None, spec: ForecastSpec
) -> tuple[DataFrame, SharedFeatures | None]:
    """Return the rows, and the calendar collected as ``SharedFeatures``.

    If the fit is distributed, or the calendar is empty or exceeds ``MAX_DAYS``, return the rows joined to the
    calendar and ``None`` instead.
    """
    if calendar is None:
        return rows, None
    features = (
        f"{value} as {name}"
        for name, value in encoded_features(spec, calendar.columns).items()
    )
    table = (
        calendar.selectExpr(f"unix_date({DAY_COLUMN}) as day", *features)
        .limit(MAX_DAYS + 1)
        .toArrow()
    )
    if spec.distributed or not 0 < len(table) <= MAX_DAYS:
        dated_rows = rows.withColumn("_day", expr(f"date({quoted(spec.timestamp)})"))
        return (
            lookup_join(
                dated_rows, calendar.withColumnRenamed(DAY_COLUMN, "_day"), ["_day"]
            ).drop("_day"),
            None,
        )
    days, *values = (column.to_numpy() for column in table.sort_by("day").columns)
    if (np.diff(days) == 0).any():
        raise ValueError("The calendar has more than one row for a day.")
    return rows, SharedFeatures(days, dict(zip(table.column_names[1:], values)))
