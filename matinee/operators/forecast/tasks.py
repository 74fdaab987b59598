"""Arrow UDFs and conversion helpers that turn arrays of points into model states or predictions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from matinee.operators.forecast.history import MIN_OBSERVATIONS, feature_names
from matinee.operators.forecast.intervals import DEFAULT_INTERVAL, bounds, z_score
from matinee.operators.forecast.members import ensemble
from matinee.operators.forecast.members.points import (
    TIME_FEATURE_IS_CATEGORICAL,
    Points,
    clock_features,
    feature_levels,
)
from matinee.operators.forecast.shared_features import SharedFeatures
from matinee.operators.forecast.spec import ForecastSpec

# Large enough to amortize NumPy's per-call overhead, and small enough to fit in the CPU cache.
POINTS_PER_BATCH = 32_000
SERIES_PER_BATCH = 128

Fields = Mapping[str, np.ndarray]
"""The points of one series in columnar form, with timestamps in microseconds."""

_BACKTEST_RESULT_TYPE = (
    "struct<cutoff: timestamp_ntz, ts: timestamp_ntz, actual: double, forecast: double, lower_bound: double, "
    "upper_bound: double>"
)
FIT_RESULT_TYPE = (
    f"struct<state: {ensemble.STATE}, backtest: array<{_BACKTEST_RESULT_TYPE}>>"
)


def member_columns(spec: ForecastSpec) -> list[str]:
    """Return each ensemble member's forecast column name, or an empty list for a single-member method."""
    members = ensemble.MEMBERS[spec.method]
    return [f"{name}_forecast" for name in members if len(members) > 1]


def extract_features(
    spec: ForecastSpec, fields: Fields
) -> tuple[np.ndarray, tuple[bool, ...]]:
    """Return the feature matrix (one row per feature) and flags marking the categorical features."""
    rows = [fields[name] for name in feature_names(spec)]
    is_categorical = tuple(name in spec.categories for name in spec.features)
    if spec.clock_features:
        return (
            np.vstack([*rows, clock_features(fields["ts"])]),
            is_categorical + TIME_FEATURE_IS_CATEGORICAL,
        )
    return np.vstack(rows), is_categorical


def _slice_by_time(fields: Fields, start: float, end: float) -> Fields:
    """Return the points with ``start < ts <= end``, sorted by timestamp."""
    indices = np.flatnonzero((fields["ts"] > start) & (fields["ts"] <= end))
    sorted_indices = indices[np.argsort(fields["ts"][indices])]
    return {name: values[sorted_indices] for name, values in fields.items()}


def _build_training_points(spec: ForecastSpec, fields: Fields, step: int) -> Points:
    fields = _slice_by_time(fields, -math.inf, math.inf)
    timestamps, (features, is_categorical) = fields["ts"], extract_features(
        spec, fields
    )
    return Points(
        timestamps,
        features,
        is_categorical,
        first=int(timestamps[0]),
        last=int(timestamps[-1]),
        step=float(step),
        levels=list(map(feature_levels, features, is_categorical)),
        value=fields["value"],
    )


def fit_in_batches(
    spec: ForecastSpec, histories: Iterable[tuple[Fields, int]]
) -> Iterator[dict]:
    """Fit the series in batches and yield a model state for each (points, step) pair."""
    batch = []
    for fields, step in histories:
        batch.append(_build_training_points(spec, fields, step))
        if len(batch) == SERIES_PER_BATCH or sum(map(len, batch)) >= POINTS_PER_BATCH:
            yield from ensemble.fit(batch, spec.method)
            batch = []
    if batch:
        yield from ensemble.fit(batch, spec.method)


def predict_points(spec: ForecastSpec, state: dict, fields: Fields) -> Fields:
    """Predict each point from a fitted model state."""
    training_metadata = (state[name] for name in ("first", "last", "step", "levels"))
    return ensemble.predict(
        state,
        Points(fields["ts"], *extract_features(spec, fields), *training_metadata),
        spec.method,
    )


def outcomes(spec: ForecastSpec, state: dict, cutoff: int, holdout: Fields) -> Fields:
    """Return actuals and predictions for the holdout points, using a state fitted up to ``cutoff``."""
    predicted = predict_points(spec, state, holdout)
    actuals = {
        "cutoff": np.full(len(holdout["ts"]), cutoff),
        "ts": holdout["ts"],
        "actual": holdout["value"],
    }
    return (
        actuals
        | predicted
        | bounds(predicted.get, z_score(DEFAULT_INTERVAL), np.maximum)
    )


def _backtest_series(
    spec: ForecastSpec, histories: Sequence[tuple[Fields, int]], folds: Sequence[Fields]
) -> list[list[Fields]]:
    """Backtest each series, skipping folds with too few training points or an empty holdout."""
    splits = [
        (index, cutoff, _slice_by_time(fields, cutoff, end))
        for index, (fields, _) in enumerate(histories)
        for cutoff, end in zip(folds[index]["cutoff"], folds[index]["end"])
        if (fields["ts"] <= cutoff).sum() >= MIN_OBSERVATIONS
    ]
    splits = [
        (index, cutoff, holdout)
        for index, cutoff, holdout in splits
        if len(holdout["ts"])
    ]
    training_sets = (
        (_slice_by_time(histories[index][0], -math.inf, cutoff), histories[index][1])
        for index, cutoff, _ in splits
    )
    results_by_series = [[] for _ in histories]
    for state, (index, cutoff, holdout) in zip(
        fit_in_batches(spec, training_sets), splits
    ):
        results_by_series[index].append(outcomes(spec, state, cutoff, holdout))
    return results_by_series


def fields_of(points: pa.RecordBatch | pa.Table) -> Fields:
    """Convert Arrow columns to NumPy arrays, casting temporal columns to int64."""
    return {
        name: (
            values.cast(pa.int64()) if pa.types.is_temporal(values.type) else values
        ).to_numpy(zero_copy_only=False)
        for name, values in zip(points.column_names, points.columns)
    }


def unpack_struct_arrays(arrays: pa.Array) -> Iterator[Fields]:
    """Yield each array of structs as NumPy views keyed by field name."""
    columns = fields_of(pa.RecordBatch.from_struct_array(arrays.flatten()))
    sizes = arrays.value_lengths().to_numpy()
    for end, size in zip(sizes.cumsum(), sizes):
        yield {name: values[end - size : end] for name, values in columns.items()}


def pack_struct_arrays(
    rows: Sequence[Sequence[Fields]], struct_type: pa.StructType
) -> pa.Array:
    """Concatenate each row's chunks into one array of structs per row."""
    chunks = [chunk for row in rows for chunk in row]
    first_field = struct_type.names[0]
    columns = [
        pa.array(
            np.concatenate([chunk[field.name] for chunk in chunks]) if chunks else [],
            field.type,
        )
        for field in struct_type
    ]
    offsets = np.cumsum(
        [0, *(sum(len(chunk[first_field]) for chunk in row) for row in rows)],
        dtype=np.int32,
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, struct_type.names)
    )


def records(array: pa.Array):
    """Like ``to_pylist``, but lists become NumPy arrays."""
    if not pa.types.is_struct(array.type):
        return array.to_numpy(zero_copy_only=False)
    return [
        dict(zip(array.type.names, row)) for row in zip(*map(records, array.flatten()))
    ]


def build_fit_results(
    states: Sequence[dict],
    backtests: Sequence[Sequence[Fields]],
    arrow_type: pa.StructType,
) -> pa.StructArray:
    """Combine states and backtest results into an array of ``arrow_type``, the Arrow form of ``FIT_RESULT_TYPE``."""
    state_field, backtest_field = arrow_type
    columns = [
        pa.array(states, state_field.type),
        pack_struct_arrays(backtests, backtest_field.type.value_type),
    ]
    return pa.StructArray.from_arrays(columns, arrow_type.names)


def fitted(
    spec: ForecastSpec,
    points: Column,
    step: Column,
    folds: Column,
    shared_features: SharedFeatures | None,
) -> Column:
    """Return a struct column with the ``state`` fitted to ``points`` and the ``backtest`` from refitting per fold.

    Each fold is a struct of ``cutoff`` and ``end``. The result is null where ``points`` is null.
    """
    result_type = DataType.fromDDL(FIT_RESULT_TYPE)
    arrow_type = to_arrow_type(result_type)

    def fit_batch(series: Sequence[tuple[Fields, int, Fields]]) -> pa.Array:
        histories = [
            (
                fields | (shared_features.at(fields["ts"]) if shared_features else {}),
                step,
            )
            for fields, step, _ in series
        ]
        backtests = _backtest_series(
            spec, histories, [series_folds for *_, series_folds in series]
        )
        return build_fit_results(
            list(fit_in_batches(spec, histories)), backtests, arrow_type
        )

    def fit_series(
        all_points: pa.Array, steps: pa.Array, all_folds: pa.Array
    ) -> pa.Array:
        is_valid = all_points.is_valid().to_numpy(zero_copy_only=False)
        step_micros = steps.filter(is_valid).cast(pa.int64()).to_pylist()
        series = list(
            zip(
                unpack_struct_arrays(all_points.drop_null()),
                step_micros,
                unpack_struct_arrays(all_folds.filter(is_valid)),
            )
        )
        results = pa.concat_arrays(
            [fit_batch(batch) for batch in batched(series, SERIES_PER_BATCH)]
            or [fit_batch([])]
        )
        return results.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    return arrow_udf(fit_series, result_type)(points, step, folds)


def make_predict_udf(spec: ForecastSpec) -> Callable[[Column, Column], Column]:
    """Create an Arrow UDF that maps a model state and an array of points to an array of predictions."""
    fields_ddl = ", ".join(
        f"{name}: double"
        for name in ("forecast", "std_error", "least", *member_columns(spec))
    )
    result_type = DataType.fromDDL(f"array<struct<{fields_ddl}>>")
    prediction_type = to_arrow_type(result_type).value_type

    def predict_series(states: pa.Array, future_points: pa.Array) -> pa.Array:
        return pack_struct_arrays(
            [
                [predict_points(spec, *pair)]
                for pair in zip(records(states), unpack_struct_arrays(future_points))
            ],
            prediction_type,
        )

    return arrow_udf(predict_series, result_type)
