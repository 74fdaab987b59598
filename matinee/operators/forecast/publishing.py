"""Expose a stored model as SQL views and table functions. After ``publish_model(model, "shops")``:

    select * from shops_forecast(periods => 60, prediction_interval => 0.25)
    select * from shops_predict(input_data => table(coming_days), prediction_interval => 0.95)
    select * from shops_training_log
    select * from shops_feature_importance
    select * from shops_evaluation_metrics
    select * from shops_backtest

The first function requires a model without feature columns. The last two views require an evaluated model.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from matinee.functions.sql import quoted
from matinee.operators.forecast.history import future_points_sql
from matinee.operators.forecast.intervals import DEFAULT_INTERVAL, z_score
from matinee.operators.forecast.model import ForecastModel
from matinee.operators.forecast.table_function import register_scoring_function
from matinee.operators.forecast.tasks import make_predict_udf


def _z_scores(intervals: pa.Array) -> pa.Array:
    return pa.array(map(z_score, intervals.to_pylist()), pa.float64())


def publish_model(model: ForecastModel, name: str) -> None:
    """Register the model's temporary views and table functions in this session. Querying them does not retrain."""
    reports = [model.training_log, model.feature_importance]
    if model.spec.evaluation:
        reports += [model.evaluation_metrics, model.backtest]
    for report in reports:
        report().createOrReplaceTempView(quoted(f"{name}_{report.__name__}"))
    model.table.createOrReplaceTempView(quoted(f"{name}_model"))
    register_scoring_function(
        model.table.sparkSession, f"{name}_predict", model.spec, f"{name}_model"
    )
    if not model.spec.features:
        _register_forecast_function(model, name)


def _register_forecast_function(model: ForecastModel, name: str) -> None:
    spark = model.table.sparkSession
    spark.udf.register(f"{name}_predictions", make_predict_udf(model.spec))
    spark.udf.register(f"{name}_z_score", arrow_udf(_z_scores, "double"))
    spark.sql(f"""
        create or replace temporary function {quoted(f"{name}_forecast")}(
            periods int, prediction_interval double default {DEFAULT_INTERVAL}
        )
        returns table
        return select
            {"series.*, " if model.spec.series else ""}
            points.ts,
            predicted.forecast,
            greatest(predicted.forecast - predicted.std_error * z, predicted.least) as lower_bound,
            predicted.forecast + predicted.std_error * z as upper_bound
        from (
            select series, z, inline(arrays_zip(points, {quoted(f"{name}_predictions")}(state, points)))
                as (points, predicted)
            from (
                select
                    series,
                    state,
                    {future_points_sql("if(periods > 0, periods, raise_error('Expected at least one period.'))")} as points,
                    {quoted(f"{name}_z_score")}(prediction_interval) as z
                from {quoted(f"{name}_model")}
                where message is null
            )
        )
    """)
