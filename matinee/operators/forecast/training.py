"""Train, backtest and refresh model tables. All steps reuse the single shuffle that packs the series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from matinee.functions.errors import array_error_metrics
from matinee.operators.distribution import reading_in_parts
from matinee.operators.forecast import long_series
from matinee.operators.forecast.history import (
    aggregate_by_timestamp,
    pack_histories,
    profile_long_series,
    add_steps_sql,
)
from matinee.operators.forecast.shared_features import SharedFeatures, attach_calendar
from matinee.operators.forecast.spec import Evaluation, ForecastSpec
from matinee.operators.forecast.tasks import FIT_RESULT_TYPE, build_fit_results, fitted
from matinee.session import checkpoint


def train(
    rows: DataFrame, spec: ForecastSpec, calendar: DataFrame | None = None
) -> DataFrame:
    """Fit each series and return the model table: the packed histories with ``state`` replacing ``points``.

    If ``spec.evaluation`` is set, each series also gets ``backtest`` predictions and their ``metrics``.
    """
    rows, shared_features = attach_calendar(rows, calendar, spec)
    if spec.distributed:
        return _fit_distributed(rows, spec)
    return _fit(
        spec,
        _with_shared_fingerprint(pack_histories(rows, spec), shared_features),
        shared_features,
    )


def train_methods(
    rows: DataFrame, spec: ForecastSpec, methods: Sequence[str]
) -> list[DataFrame]:
    """Train a model table per method, reading and packing the input only once unless ``spec.distributed`` is set."""
    if spec.distributed:
        return [train(rows, replace(spec, method=method)) for method in methods]
    packed = pack_histories(rows, spec)
    with reading_in_parts(packed):
        histories = checkpoint(packed)
    return [_fit(replace(spec, method=method), histories, None) for method in methods]


def retrain_changed(
    stored_models: DataFrame,
    rows: DataFrame,
    spec: ForecastSpec,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Return the same model table as ``train``, refitting only new and changed series."""
    if spec.distributed:
        return train(rows, spec, calendar)
    rows, shared_features = attach_calendar(rows, calendar, spec)
    data_signature = struct("fingerprint", "n_rows", "n_unusable_rows")
    model = struct(*stored_models.drop("series").columns)
    model_lookup = stored_models.select(
        "series", data_signature.alias("known"), model.alias("kept")
    ).hint("merge")
    # Join before fitting: after a Python UDF, Spark would reshuffle the histories out of their size-bounded partitions.
    joined = _with_shared_fingerprint(
        pack_histories(rows, spec).join(model_lookup, "series", "left"), shared_features
    )
    is_unchanged = data_signature.eqNullSafe(col("known"))
    fit_input = joined.withColumns(
        {
            "kept": when(is_unchanged, col("kept")),
            "points": when(~is_unchanged, col("points")),
        }
    )
    merged = _fit(spec, fit_input.drop("known"), shared_features).select(
        "series", coalesce("kept", model).alias("model")
    )
    return merged.select("series", "model.*")


def _with_shared_fingerprint(
    histories: DataFrame, shared_features: SharedFeatures | None
) -> DataFrame:
    if shared_features:
        return histories.withColumn(
            "fingerprint",
            col("fingerprint").bitwiseXOR(shared_features.fingerprint("points")),
        )
    return histories


def _guard_trainable(spec: ForecastSpec, value: Column) -> Column:
    """Return ``value`` for series with no error ``message``; otherwise return null or raise, per ``spec.on_error``."""
    series_label = (
        "to_json(series, map('ignoreNullFields', 'false'))"
        if spec.series
        else "'of this model'"
    )
    error_expr = expr(
        f"raise_error('Cannot train the series ' || {series_label} || ': ' || message)"
    )
    return when(col("message").isNull(), value).otherwise(
        error_expr if spec.on_error == "abort" else None
    )


def _fit(
    spec: ForecastSpec, histories: DataFrame, shared_features: SharedFeatures | None
) -> DataFrame:
    result = fitted(
        spec,
        _guard_trainable(spec, col("points")),
        col("step"),
        _folds(spec.evaluation),
        shared_features,
    )
    return _build_model_table(
        spec, histories.withColumn("fitted", result).drop("points")
    )


def _fit_distributed(rows: DataFrame, spec: ForecastSpec) -> DataFrame:
    points = checkpoint(aggregate_by_timestamp(rows, spec))
    profile = profile_long_series(points, spec)
    profile_table = profile.withColumn(
        "folds", _guard_trainable(spec, _folds(spec.evaluation))
    ).toArrow()
    result_field = StructField("fitted", DataType.fromDDL(FIT_RESULT_TYPE))
    fit_results = pa.nulls(len(profile_table), to_arrow_type(result_field.dataType))
    if profile_table["message"].null_count:
        state, backtest = long_series.fit(
            points, spec, profile_table.combine_chunks().to_batches()[0]
        )
        fit_results = build_fit_results([state], [backtest], fit_results.type)
    table = profile_table.drop_columns("folds").append_column(
        result_field.name, fit_results
    )
    return _build_model_table(
        spec,
        rows.sparkSession.createDataFrame(
            table, StructType([*profile.schema, result_field])
        ),
    )


def _build_model_table(spec: ForecastSpec, results: DataFrame) -> DataFrame:
    models = results.selectExpr("* except (fitted)", "fitted.*")
    return (
        models.withColumn("metrics", array_error_metrics("backtest"))
        if spec.evaluation
        else models.drop("backtest")
    )


def _folds(evaluation: Evaluation | None) -> Column:
    """Build a series' array of backtest folds, each with a cutoff and the end of its horizon."""
    if evaluation is None:
        return expr(
            "cast(array() as array<struct<cutoff: timestamp_ntz, end: timestamp_ntz>>)"
        )
    if evaluation.cutoffs:
        cutoffs = f"cast(array({', '.join(map(repr, evaluation.cutoffs))}) as array<timestamp_ntz>)"
    else:
        fold_cutoff = add_steps_sql("last_ts", f"(-{evaluation.horizon} * fold)")
        cutoffs = f"transform(sequence({evaluation.folds}, 1), fold -> {fold_cutoff})"
    end = add_steps_sql("cutoff", str(evaluation.horizon))
    return expr(
        f"transform({cutoffs}, cutoff -> struct(cutoff as cutoff, {end} as end))"
    )
