"""Grid search for exponential smoothing weights with weekly seasonality."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from matinee.operators.forecast.history import pack_histories
from matinee.operators.forecast.members.points import DAY
from matinee.operators.forecast.members.smoothing import smooth
from matinee.operators.forecast.spec import ForecastSpec
from matinee.operators.forecast.tasks import pack_struct_arrays, unpack_struct_arrays

WEIGHTS = (0.05, 0.1, 0.2, 0.4)
_TIE_TOLERANCE = 1e-9
_TRIAL_FIELDS = ("alpha", "gamma", "sse", "next_forecast")


def search_smoothing_weights(
    observations: DataFrame,
    keys: Sequence[str],
    date_column: str,
    target_column: str,
    weights: Sequence[float] = WEIGHTS,
) -> DataFrame:
    """Find the weights that minimize one-step-ahead error for each daily series with at least two observations.

    ``alpha`` smooths the level and ``gamma`` the day-of-week component; ties go to the smallest weights. ``sse`` is
    their sum of squared errors, and ``next_forecast`` is their forecast for the day after the last observation.
    """
    param_grid = list(product(sorted(weights), repeat=2))
    alpha, gamma = np.array(param_grid, float).T

    def evaluate_weights(histories: pa.Array) -> pa.Array:
        series = [
            (fields, np.argsort(fields["ts"]))
            for fields in unpack_struct_arrays(histories)
        ]
        weekdays = [fields["ts"][order] // DAY % 7 for fields, order in series]
        results = smooth(
            [fields["value"][order] for fields, order in series],
            weekdays,
            7,
            param_grid,
        )
        trials = [
            [
                {
                    "alpha": alpha,
                    "gamma": gamma,
                    "sse": sse,
                    "next_forecast": level + season[(days[-1] + 1) % 7],
                }
            ]
            for days, sse, level, season in zip(weekdays, *results)
        ]
        return pack_struct_arrays(
            trials, pa.struct(dict.fromkeys(_TRIAL_FIELDS, pa.float64()))
        )

    evaluate_udf = arrow_udf(
        evaluate_weights,
        f"array<struct<{', '.join(f'{name}: double' for name in _TRIAL_FIELDS)}>>",
    )
    spec = ForecastSpec(
        date_column,
        target_column,
        keys,
        features=(),
        frequency="1 day",
        on_duplicate="sum",
    )
    return (
        pack_histories(
            observations, spec.resolved(observations.schema), is_reduced=True
        )
        .filter("message is null")
        .select("series", evaluate_udf("points").alias("trials"))
        .selectExpr(
            "series",
            f"filter(trials, one -> one.sse <= {1 + _TIE_TOLERANCE}d * array_min(trials.sse))[0] as best",
        )
        .select("series.*", "best.*")
    )
