"""Chain-wide forecast jobs that turn sales data into forecast vs. actuals reports."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, window

from matinee.functions.dates import start_of_day
from matinee.operators.accuracy import union_actuals_and_forecasts
from matinee.operators.calendar import (
    DATE_FEATURES,
    Period,
    TimeSplit,
    calendar,
    filter_recent,
    with_date_features,
)
from matinee.operators.forecast import Evaluation, ForecastSpec
from matinee.operators.series import to_series
from matinee.plans.chain import (
    CALENDAR,
    REPORT_DAY,
    Workspace,
    publish_view,
    roll_up_regions,
)
from matinee.session import checkpoint

# Daily model specs: one uses only the dates, the other uses calendar features instead.
DATE_ONLY_SPEC = ForecastSpec(
    "ticket_date", "qty", features=(), frequency="1 day", on_error="skip"
)
CALENDAR_SPEC = replace(DATE_ONLY_SPEC, features=DATE_FEATURES, clock_features=False)


def senior_series(sales: DataFrame, period: Period = CALENDAR) -> DataFrame:
    """Return chain-wide daily totals of Senior tickets."""
    return to_series(
        sales.filter("ticket_type = 'Senior'").filter(period.holds("ticket_date")),
        [],
        "ticket_date",
        "qty",
    )


def build_senior_report(
    workspace: Workspace, sales: DataFrame, start_date: date = date(2024, 1, 1)
) -> DataFrame:
    """Train and evaluate the ``seniors`` model, and append its 60-day forecast to the actuals since ``start_date``."""
    series = publish_view(checkpoint(senior_series(sales)), "senior_tickets")
    model = workspace.models.train(
        "seniors", series, replace(DATE_ONLY_SPEC, evaluation=Evaluation())
    )
    actuals = series.filter(col("ticket_date") >= start_date).selectExpr(
        "ticket_date as report_date", "qty as quantity"
    )
    forecasts = model.forecast(periods=60, interval=0.25).selectExpr(
        "date(ts) as report_date", "* except (ts)"
    )
    return union_actuals_and_forecasts(actuals, forecasts, label="actual_or_forecast")


def senior_forecast_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the single-series report: chain-wide daily Senior tickets and a 60-day forecast with a 25% interval."""
    workspace = Workspace(spark, data_dir, output_dir)
    return build_senior_report(workspace, workspace.input("ticket_sales"))


def senior_method_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare both methods' out-of-sample errors on chain-wide Senior tickets for model selection."""
    workspace = Workspace(spark, data_dir, output_dir)
    series = checkpoint(senior_series(workspace.input("ticket_sales")))
    return compare_methods(
        workspace, "seniors", series, replace(DATE_ONLY_SPEC, evaluation=Evaluation())
    )


def compare_methods(
    workspace: Workspace, prefix: str, training_df: DataFrame, spec: ForecastSpec
) -> DataFrame:
    """Train and evaluate ``<prefix>_fast`` and ``<prefix>_best``, and return their metrics from the model store."""
    models = workspace.models.train_methods(
        {f"{prefix}_{method}": method for method in ("fast", "best")}, training_df, spec
    )
    metrics = (
        model.evaluation_metrics().select(lit(model.spec.method).alias("method"), "*")
        for model in models
    )
    return reduce(DataFrame.union, metrics)


def build_ticket_type_report(
    workspace: Workspace, sales: DataFrame, calendar_df: DataFrame, today: date | None
) -> DataFrame:
    """Train ``by_type`` on calendar features, save its predictions, and combine them with year-to-date actuals."""
    today = today or date.today()
    split = TimeSplit.at(today)
    join_keys = ["ticket_type", "date_value"]
    period_sales = sales.withColumnRenamed("ticket_date", "date_value").filter(
        split.whole.holds("date_value")
    )
    daily_sales = to_series(period_sales, ["ticket_type"], "date_value", "qty")
    calendar_sales = checkpoint(
        calendar_df.filter(split.whole.holds("date_value")).join(
            daily_sales, join_keys, "left"
        )
    )
    training_df = publish_view(
        calendar_sales.filter(split.train.holds("date_value")), "ticket_type_training"
    )
    scoring_df = publish_view(
        calendar_sales.filter(split.score.holds("date_value")), "ticket_type_scoring"
    )
    spec = replace(CALENDAR_SPEC, timestamp="date_value", series=["ticket_type"])
    model = workspace.models.train("by_type", training_df, spec)
    predictions = workspace.table("ticket_sales_predictions").replace(
        model.predict(scoring_df, interval=0.95)
    )
    actuals = calendar_sales.filter(
        Period(today.replace(month=1, day=1), today).holds("date_value")
    )
    return union_actuals_and_forecasts(
        actuals.select(
            "ticket_type",
            start_of_day("date_value").alias("date_value"),
            col("qty").alias("actual"),
        ),
        filter_recent(
            predictions.withColumnRenamed("ts", "date_value"), "date_value", 7, today
        ),
    )


def ticket_type_forecast_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = REPORT_DAY,
) -> DataFrame:
    """Build the multi-series report: each ticket type's year-to-date actuals and its forecast starting a week ago."""
    workspace = Workspace(spark, data_dir, output_dir)
    calendar_df = calendar(workspace.ticket_types(), TimeSplit.at(today).whole)
    return build_ticket_type_report(
        workspace, workspace.input("ticket_sales"), calendar_df, today
    )


def region_revenue_outlook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = REPORT_DAY,
) -> DataFrame:
    """Forecast daily revenue per region, and sum it bottom-up to chain level so that both levels reconcile."""
    workspace = Workspace(spark, data_dir, output_dir)
    split = TimeSplit.at(today)
    sales = workspace.input("ticket_sales").filter(split.whole.holds("ticket_date"))
    regional_sales = workspace.with_region(
        sales.select("cinema_id", "ticket_date", "total_amount")
    )
    daily_revenue = checkpoint(
        to_series(regional_sales, ["region_name"], "ticket_date", "total_amount")
    )
    training_df = with_date_features(
        daily_revenue.filter(split.train.holds("ticket_date")), "ticket_date"
    )
    spec = replace(CALENDAR_SPEC, target="total_amount", series=["region_name"])
    model = workspace.models.train("by_region", training_df, spec)
    scoring_df = calendar(model.trained_series(), split.score).withColumnRenamed(
        "date_value", "ticket_date"
    )
    predictions = model.predict(scoring_df).withColumn("date_value", expr("date(ts)"))
    return roll_up_regions(
        predictions.join(
            daily_revenue.withColumnRenamed("ticket_date", "date_value"),
            ["region_name", "date_value"],
            "left",
        ),
        ["date_value"],
        actual="cast(sum(total_amount) as decimal(20,2))",
        forecast="sum(forecast)",
    )


def long_series_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = REPORT_DAY,
) -> DataFrame:
    """Train on chain-wide tickets posted per second, and predict the observations after the training period.

    Training is distributed across the cluster and uses every observation.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    is_training = col("posted_at") < TimeSplit.at(today).score.first
    sales = workspace.input("ticket_sales").withColumn(
        "second", window("posted_at", "1 second").start
    )
    training_df, scoring_df = (
        to_series(sales.filter(predicate), [], "second", "qty")
        for predicate in (is_training, ~is_training)
    )
    spec = ForecastSpec(
        "second", "qty", frequency="1 second", on_error="skip", distributed=True
    )
    model = workspace.models.train("per_second", training_df, spec)
    return model.predict(scoring_df, keep=["qty"]).selectExpr(
        "ts", "qty as actual", "forecast"
    )
