"""SQL table functions (UDTFs) for forecasting.

    select * from forecast(
        input_data => table(daily_takings), series_column => 'cinema_id', timestamp_column => 'ticket_date',
        target_column => 'takings', periods => 60, prediction_interval => 0.95)

    select * from forecast_train(
        input_data => table(history), series_column => array('cinema_id', 'ticket_type'),
        timestamp_column => 'day', target_column => 'qty')

``forecast`` trains without feature columns and predicts in the same call. ``forecast_train`` uses all other columns
as features and returns a model table for ``ModelStore.save``. Both also accept ``frequency``, ``method`` and
``on_error``, and ``series_column`` is optional for a single series. Results match the DataFrame API.

Spark shuffles all rows of a series to the same task and passes them to the UDTF in Arrow batches.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from dateutil.relativedelta import relativedelta
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructField, StructType
from pyspark.sql.udtf import (
    AnalyzeArgument,
    AnalyzeResult,
    SelectedColumn,
    UserDefinedTableFunction,
)
from pyspark.util import PythonEvalType

from matinee.functions.sql import quoted
from matinee.operators.forecast import history, tasks
from matinee.operators.forecast.intervals import DEFAULT_INTERVAL, bounds, z_score
from matinee.operators.forecast.members.ensemble import STATE
from matinee.operators.forecast.spec import MEAN_MONTH, SPEC_KEY, ForecastSpec, Step

_ROWS_PER_OUTPUT_BATCH = 200_000
_TIME, _COUNT = pa.timestamp("us"), pa.int64()
_PREDICTION_SCHEMA = pa.schema(
    {"ts": _TIME}
    | dict.fromkeys(("forecast", "lower_bound", "upper_bound"), pa.float64())
)
_PROFILE_SCHEMA = pa.schema(
    dict.fromkeys(("n_rows", "n_unusable_rows", "n_observations"), _COUNT)
    | {
        "first_ts": _TIME,
        "last_ts": _TIME,
        "step": pa.duration("us"),
        "step_months": pa.int32(),
    }
    | {"is_month_end": pa.bool_(), "fingerprint": _COUNT, "message": pa.string()}
)


@dataclass
class _CallContext(AnalyzeResult):
    """Analyze result that gives tasks the callback for converting a batch of packed series to output columns."""

    answer: Callable[[pa.RecordBatch], list[pa.Array]] | None = None


class _GroupPacker:
    """Buffers ``_select_grouped_columns`` rows across a task's batches and packs each group into one row."""

    def __init__(self):
        self._open = defaultdict(list)
        self._arrived = Counter()
        self._whole, self._ends = [], [0]

    def add(self, rows: pa.StructArray) -> Iterator[pa.RecordBatch]:
        """Buffer a batch and yield the completed groups once they reach the row or group threshold."""
        group_ids = rows.field("group_id").to_numpy()
        group_sizes = rows.field("group_size").to_numpy()
        boundaries = np.flatnonzero(group_ids[1:] != group_ids[:-1]) + 1
        for start, end in pairwise([0, *boundaries, len(rows)] if len(rows) else []):
            group_id = group_ids[start]
            self._open[group_id].append(rows[start:end])
            self._arrived[group_id] += end - start
            if self._arrived[group_id] == group_sizes[start]:
                self._whole += self._open.pop(group_id)
                self._ends.append(self._ends[-1] + self._arrived.pop(group_id))
        if (
            self._ends[-1] >= _ROWS_PER_OUTPUT_BATCH
            or len(self._ends) > 8 * tasks.SERIES_PER_BATCH
        ):
            yield self._pack()

    def finish(self) -> Iterator[pa.RecordBatch]:
        """Flush the remaining groups, raising an error if any is incomplete."""
        if self._open:
            raise RuntimeError("The rows of a series did not all reach one task.")
        if self._whole:
            yield self._pack()

    def _pack(self) -> pa.RecordBatch:
        rows = pa.concat_arrays(self._whole)
        offsets = self._ends
        self._whole, self._ends = [], [0]
        n_points = np.append(
            0, rows.field("point").is_valid().to_numpy(zero_copy_only=False).cumsum()
        )
        points = pa.ListArray.from_arrays(
            pa.array(n_points[offsets], pa.int32()), rows.field("point").drop_null()
        )
        return pa.RecordBatch.from_struct_array(
            rows.field("head").drop_null()
        ).append_column("points", points)


def _register_udtf(
    spark: SparkSession, name: str, plan_fn: Callable[..., _CallContext]
) -> None:
    """Register an Arrow UDTF. ``plan_fn`` receives the ``input_data`` schema and the other arguments' values."""

    class ForecastUDTF:
        def __init__(self, context: _CallContext):
            self._call, self._packer = context, _GroupPacker()

        @staticmethod
        def analyze(
            input_data: AnalyzeArgument, **arguments: AnalyzeArgument
        ) -> _CallContext:
            return plan_fn(
                input_data.dataType,
                **{key: argument.value for key, argument in arguments.items()},
            )

        def eval(self, input_data: pa.RecordBatch, **_) -> Iterator[pa.RecordBatch]:
            yield from map(self._answer, self._packer.add(input_data[0]))

        def terminate(self) -> Iterator[pa.RecordBatch]:
            yield from map(self._answer, self._packer.finish())

        def _answer(self, batch: pa.RecordBatch) -> pa.RecordBatch:
            return pa.record_batch(
                self._call.answer(batch), schema=to_arrow_schema(self._call.schema)
            )

    # In PySpark 4.1 `arrow_udtf` requires a fixed return type (SPARK-53286), but the key columns depend on the input.
    spark.udtf.register(
        name,
        UserDefinedTableFunction(
            ForecastUDTF, None, name, PythonEvalType.SQL_ARROW_UDTF, True
        ),
    )


def _select_grouped_columns(
    group_keys: Sequence[str], point_sql: str, **fields: str
) -> list[SelectedColumn]:
    """Select each row's point, group ID and group size, plus ``fields`` on one row per group.

    ``{group}`` in a field expression is replaced with the group's window spec.
    Points are not collected over the window, as that would copy the full array to every row in the group.
    """
    window = f"partition by {', '.join(group_keys)} order by 0"
    unbounded_window = (
        f"({window} rows between unbounded preceding and unbounded following)"
    )
    fields_sql = ", ".join(
        f"{sql.replace('{group}', unbounded_window)} as {name}"
        for name, sql in fields.items()
    )
    # xxhash64 skips nulls, so also hash a null indicator for each key.
    key_hash = f"xxhash64({', '.join(f'{key}, {key} is null' for key in group_keys)})"
    row_sql = f"""struct(
        max({key_hash}) over {unbounded_window} as group_id,
        count(*) over {unbounded_window} as group_size,
        if(row_number() over ({window}) = 1, struct({fields_sql}), null) as head,
        {point_sql} as point
    )"""
    return [SelectedColumn(row_sql, "grouped")]


def _keys(spec: ForecastSpec, columns: StructType) -> list[StructField]:
    return [StructField(name, columns[name].dataType) for name in spec.series]


def _to_spark_fields(schema: pa.Schema) -> list[StructField]:
    return from_arrow_schema(schema, prefer_timestamp_ntz=True).fields


def _build_training_input(
    columns: StructType,
    features: Sequence[str] | None,
    timestamp_column: str,
    target_column: str,
    series_column: str | Sequence[str] | None = None,
    frequency: str | None = None,
    method: str = "fast",
    on_error: str = "abort",
) -> tuple[ForecastSpec, list[SelectedColumn]]:
    options = {
        "features": features,
        "frequency": frequency,
        "method": method,
        "on_error": on_error,
    }
    spec = ForecastSpec(
        timestamp_column, target_column, series_column or (), **options
    ).resolved(columns)
    target_sql = f"double({quoted(spec.target)})"
    point_sql = history.point(spec, columns.names, f"{target_sql} as value")
    is_usable = (
        f"{quoted(spec.timestamp)} is not null and abs({target_sql}) < double('inf')"
    )
    return spec, _select_grouped_columns(
        history.key_fields(spec).values(),
        f"if({is_usable}, {point_sql}, null)",
        series=history.series_struct(spec),
        n_rows="count(*) over {group}",
        fingerprint=f"bit_xor(if({is_usable}, xxhash64({point_sql}), null)) over {{group}}",
    )


def _build_series_profile(
    spec: ForecastSpec,
    fields: tasks.Fields,
    series: dict,
    n_rows: int,
    fingerprint: int | None,
) -> dict:
    """What ``history.pack_histories`` notes of a series."""
    timestamps = np.unique(fields["ts"]).astype("datetime64[us]")
    checks = {
        history.DUPLICATE_TIMESTAMPS: len(timestamps) < len(fields["ts"]),
        history.TOO_FEW_OBSERVATIONS: len(timestamps) < history.MIN_OBSERVATIONS,
        history.VALUES_TOO_LARGE: (
            np.abs(fields["value"]) > history.MAX_MAGNITUDE
        ).any(),
    }
    message = next((error for error, failed in checks.items() if failed), None)
    if message and spec.on_error == "abort":
        raise ValueError(f"Cannot train the series {series}: {message}")
    days = timestamps.astype("datetime64[D]")
    months = timestamps.astype("datetime64[M]")
    is_month_end = bool((days + 1 == months + 1).all())
    step = Step.parse(spec.frequency) if spec.frequency else Step(None)
    if not spec.frequency and len(timestamps) > 1:
        gaps, counts = np.unique(np.diff(timestamps), return_counts=True)
        modal_gap = gaps[counts.argmax()].item()
        step = Step(
            modal_gap,
            (
                round(modal_gap / MEAN_MONTH)
                if is_month_end or len(set(days - months)) == 1
                else 0
            ),
        )
    time_range = timestamps[[0, -1]].tolist() if len(timestamps) else [None, None]
    values = (
        n_rows,
        n_rows - len(fields["ts"]),
        len(timestamps),
        *time_range,
        *step,
        is_month_end,
        fingerprint,
        message,
    )
    return dict(zip(_PROFILE_SCHEMA.names, values))


def _train(
    spec: ForecastSpec, batch: pa.RecordBatch
) -> tuple[list[dict], list[dict | None]]:
    """Return the profile and model state of each packed series. The state is None if validation failed."""
    histories = list(tasks.unpack_struct_arrays(batch["points"]))
    profiles = [
        _build_series_profile(spec, fields, **row)
        for fields, row in zip(histories, batch.drop_columns("points").to_pylist())
    ]
    trainable = [
        (fields, profile["step"] // timedelta.resolution)
        for fields, profile in zip(histories, profiles)
        if not profile["message"]
    ]
    states = tasks.fit_in_batches(spec, trainable)
    return profiles, [
        None if profile["message"] else next(states) for profile in profiles
    ]


def _predictions(
    spec: ForecastSpec,
    series: pa.StructArray,
    model_inputs: Sequence[tuple | None],
    z: float,
) -> list[pa.Array]:
    """Return the key and ``_PREDICTION_SCHEMA`` columns for each series that has a (state, points) input."""
    rows = []
    for model_input in model_inputs:
        predicted = model_input and tasks.predict_points(spec, *model_input)
        rows.append(
            [model_input[1] | predicted | bounds(predicted.get, z, np.maximum)]
            if model_input
            else []
        )
    list_array = tasks.pack_struct_arrays(rows, pa.struct(_PREDICTION_SCHEMA))
    return [
        *series.take(list_array.value_parent_indices()).flatten()[: len(spec.series)],
        *list_array.flatten().flatten(),
    ]


def _future_timestamps(profile: dict, periods: int) -> tasks.Fields:
    def add_steps(n_steps: int) -> datetime:
        month_offset = relativedelta(
            months=profile["step_months"] * n_steps,
            day=31 if profile["is_month_end"] else None,
        )
        return profile["last_ts"] + (
            month_offset if profile["step_months"] else profile["step"] * n_steps
        )

    return {
        "ts": np.array(
            [add_steps(index + 1) for index in range(periods)], "datetime64[us]"
        ).astype(np.int64)
    }


def _plan_forecast(
    columns: StructType,
    periods: int,
    prediction_interval: float = DEFAULT_INTERVAL,
    **options,
) -> _CallContext:
    if periods < 1:
        raise ValueError(f"Expected at least one period, not {periods}.")
    (spec, select), z = _build_training_input(columns, (), **options), z_score(
        float(prediction_interval)
    )

    def forecast_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        model_inputs = [
            state and (state, _future_timestamps(profile, periods))
            for profile, state in zip(*_train(spec, batch))
        ]
        return _predictions(spec, batch["series"], model_inputs, z)

    return _CallContext(
        StructType(_keys(spec, columns) + _to_spark_fields(_PREDICTION_SCHEMA)),
        select=select,
        answer=forecast_batch,
    )


def _plan_training(
    state: StructField, single: StructField, columns: StructType, **options
) -> _CallContext:
    spec, select = _build_training_input(columns, None, **options)
    series = StructField("series", StructType(_keys(spec, columns) or [single]))
    state_field = StructField(
        state.name, state.dataType, metadata={SPEC_KEY: json.dumps(spec.to_json())}
    )
    [state_type] = to_arrow_schema(StructType([state])).types

    def train_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        profiles, states = _train(spec, batch)
        return [
            batch["series"],
            *pa.RecordBatch.from_pylist(profiles, _PROFILE_SCHEMA).columns,
            pa.array(states, state_type),
        ]

    return _CallContext(
        StructType([series, *_to_spark_fields(_PROFILE_SCHEMA), state_field]),
        select=select,
        answer=train_batch,
    )


def _plan_scoring(
    spec: ForecastSpec,
    model_view: str,
    columns: StructType,
    prediction_interval: float = DEFAULT_INTERVAL,
) -> _CallContext:
    spec.check_rows_to_predict(columns.names)
    z = z_score(float(prediction_interval))
    timestamp_sql = quoted(spec.timestamp)
    states_sql = (
        f"(select series as _series, state as _state from {quoted(model_view)})"
    )
    # Pack each series by month so that array size does not grow with the total number of rows to score.
    select = _select_grouped_columns(
        [*map(quoted, spec.series), f"trunc({timestamp_sql}, 'month')"],
        f"if({timestamp_sql} is null, null, {history.point(spec, columns.names)})",
        series=history.series_struct(spec),
        state=f"(select any_value(_state) from {states_sql} where _series = {history.series_struct(spec)})",
    )

    def score_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        has_model = batch["state"].is_valid().to_pylist()
        if spec.on_error == "abort" and not all(has_model):
            raise ValueError(
                f"There is no model for the series {batch['series'][has_model.index(False)].as_py()}"
            )
        matched = batch.filter(has_model)
        model_inputs = zip(
            tasks.records(matched["state"]),
            tasks.unpack_struct_arrays(matched["points"]),
        )
        return _predictions(spec, matched["series"], list(model_inputs), z)

    return _CallContext(
        StructType(_keys(spec, columns) + _to_spark_fields(_PREDICTION_SCHEMA)),
        select=select,
        answer=score_batch,
    )


def register_forecast_function(spark: SparkSession, name: str = "forecast") -> None:
    """Register the ``<name>`` and ``<name>_train`` table functions in this session."""
    _register_udtf(spark, name, _plan_forecast)
    _register_udtf(
        spark,
        f"{name}_train",
        partial(_plan_training, *StructType.fromDDL(f"state {STATE}, single int")),
    )


def register_scoring_function(
    spark: SparkSession, name: str, spec: ForecastSpec, model_view: str
) -> None:
    """Register ``<name>(input_data, prediction_interval)``, which scores rows using the models in ``model_view``."""
    _register_udtf(spark, name, partial(_plan_scoring, spec, model_view))
