"""Jobs that report on and maintain stored predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from matinee.functions.dates import start_of_day
from matinee.functions.errors import error_metrics
from matinee.operators import accuracy
from matinee.operators.calendar import Period, filter_recent
from matinee.operators.series import densify, quantiles
from matinee.plans.chain import SERIES_KEYS, Workspace
from matinee.sources.tables import partition_by_month


def _load_predictions_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    return accuracy.with_actuals(
        workspace.input("past_predictions"), workspace.input("ticket_sales")
    )


def stored_predictions_overlay(
    spark: SparkSession,
    data_dir: str,
    today: date | None = date(2024, 6, 15),
    model_name: str = "spring_fast",
) -> DataFrame:
    """Return chart data: each series' year-to-date actuals and the model's latest forecast run, starting a week ago."""
    today = today or date.today()
    workspace = Workspace(spark, data_dir)
    year_to_date = Period(today.replace(month=1, day=1), today)
    actuals = densify(
        workspace.observations(year_to_date),
        workspace.all_series(),
        "ticket_date",
        year_to_date,
    )
    runs = workspace.input("past_predictions").filter(col("model_name") == model_name)
    latest_run = filter_recent(runs, "ts", 7, today).filter(
        col("issued_on") == runs.agg(F.max("issued_on")).scalar()
    )
    return accuracy.union_actuals_and_forecasts(
        actuals.select(
            *SERIES_KEYS,
            start_of_day("ticket_date").alias("date_value"),
            col("qty").alias("actual"),
        ),
        accuracy.with_sales_day(latest_run.distinct()).selectExpr(
            *SERIES_KEYS, "ts as date_value", "forecast", "lower_bound", "upper_bound"
        ),
    )


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and prediction interval coverage per model and series."""
    metrics = error_metrics("n_points", "mae", "rmse", "mape", "n_over", "coverage")
    return (
        _load_predictions_with_actuals(spark, data_dir)
        .groupBy("model_name", *SERIES_KEYS)
        .agg(*metrics)
    )


def prediction_skill_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's error with a weekly seasonal naive baseline, by ticket type and lead time."""
    workspace = Workspace(spark, data_dir)
    return accuracy.compute_skill_by_lead_time(
        workspace.input("past_predictions"), workspace.input("ticket_sales")
    )


def best_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most accurate model per series, comparing only the runs and days that the models share."""
    return accuracy.select_best_models(_load_predictions_with_actuals(spark, data_dir))


def prediction_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residual quantiles for empirical 25% and 95% prediction intervals, per model and ticket type."""
    residuals = _load_predictions_with_actuals(spark, data_dir).withColumn(
        "residual", expr("actual - forecast")
    )
    quantile_levels = {
        "low_95": 0.025,
        "low_25": 0.375,
        "high_25": 0.625,
        "high_95": 0.975,
    }
    return quantiles(
        residuals,
        ["model_name", "ticket_type"],
        "residual",
        "n_points",
        **quantile_levels,
    )


def current_predictions_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batches: int = 3,
) -> DataFrame:
    """Upsert forecast runs into ``current_predictions``, keeping the latest valid prediction for each key.

    Runs are processed in up to ``max_batches`` issue date ranges. The merge is idempotent, so an interrupted
    job can safely be rerun.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    runs = accuracy.get_valid_runs(workspace.input("past_predictions"))
    target_table = workspace.table(
        "current_predictions", partition_by_month("ts")
    ).create_if_absent(runs.limit(0))
    min_issue_date, max_issue_date = runs.agg(
        F.min("issued_on"), F.max("issued_on")
    ).first()
    for batch_period in (
        Period(min_issue_date, max_issue_date).cut(max_batches)
        if min_issue_date
        else ()
    ):
        target_table.merge(
            runs.filter(batch_period.holds("issued_on")), accuracy.merge_newest
        )
    return target_table.read().selectExpr(
        "* except (runs)", "bigint(size(runs)) as n_runs"
    )
