"""Forecast accuracy: compare stored predictions with actual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    date_from_unix_date,
    datediff,
    expr,
    lit,
    size,
    try_divide,
)

from matinee.functions.errors import error_metrics
from matinee.functions.numbers import is_finite
from matinee.functions.strings import unquote
from matinee.operators.series import to_series
from matinee.operators.updates import latest_per_key

SALES_DAY_KEY = ["cinema_id", "ticket_type", "ticket_date"]
PREDICTION_KEY = ["model_name", "cinema_id", "series", "ts"]
_TIE_TOLERANCE = 1e-9


def with_sales_day(predictions: DataFrame) -> DataFrame:
    """Add the ``ticket_type`` and ``ticket_date`` join keys to stored predictions."""
    return predictions.withColumns(
        {"ticket_type": unquote("series"), "ticket_date": expr("date(ts)")}
    )


def _get_daily_actuals(
    sales: DataFrame, predictions: DataFrame, start_date_sql: str
) -> DataFrame:
    """Return daily ticket sales within the date range of the predictions.

    The range bounds are collected to the driver because only literals can be pushed down to the scan.
    """
    date_range = predictions.selectExpr(
        f"unix_date(min({start_date_sql}))", "unix_date(max(date(ts)))"
    ).first()
    in_range = sales.filter(
        col("ticket_date").between(
            *(date_from_unix_date(lit(day)) for day in date_range)
        )
    )
    return to_series(
        in_range, SALES_DAY_KEY[:2], "ticket_date", "qty"
    ).withColumnRenamed("qty", "actual")


def _get_valid_predictions(predictions: DataFrame) -> DataFrame:
    return with_sales_day(predictions.filter(is_finite("forecast")).distinct())


def with_actuals(predictions: DataFrame, sales: DataFrame) -> DataFrame:
    """Join distinct predictions with a finite forecast to their daily ``actual``, dropping days without one."""
    return _get_valid_predictions(predictions).join(
        _get_daily_actuals(sales, predictions, "date(ts)"), SALES_DAY_KEY
    )


def compute_skill_by_lead_time(predictions: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare each model's MAE by lead time with a seasonal naive baseline repeating the run's last observed week."""
    actuals = _get_daily_actuals(sales, predictions, "date_sub(issued_on, 6)")
    baseline = actuals.withColumnsRenamed(
        {"ticket_date": "naive_day", "actual": "naive"}
    )
    return (
        _get_valid_predictions(predictions)
        .withColumn("lead_days", datediff("ticket_date", "issued_on"))
        .filter("lead_days >= 1")
        .withColumn("naive_day", expr("date_sub(issued_on, pmod(-lead_days, 7))"))
        .join(actuals, SALES_DAY_KEY)
        .join(baseline, ["cinema_id", "ticket_type", "naive_day"])
        .groupBy("model_name", "ticket_type", "lead_days")
        .agg(
            expr("count(*) as n_points"),
            expr("avg(abs(forecast - actual)) as model_mae"),
            expr("avg(abs(naive - actual)) as naive_mae"),
        )
        .withColumn("error_ratio", try_divide("model_mae", "naive_mae"))
    )


def select_best_models(scored: DataFrame) -> DataFrame:
    """Compute each model's MAE on the runs and days common to all models of a series, and flag the best model.

    Errors are aggregated by the number of models covering each point, which avoids a self-join.
    """
    point_window = Window.partitionBy(*SALES_DAY_KEY, "series", "issued_on", "ts")
    series_window = Window.partitionBy("cinema_id", "series")
    metrics = (
        scored.withColumn("n_models", count("*").over(point_window))
        .groupBy("cinema_id", "series", "model_name", "n_models")
        .agg(*error_metrics("n_points", "mae"))
        .withColumn("n_candidates", size(collect_set("model_name").over(series_window)))
        .filter("n_models = n_candidates")
        .withColumn(
            "is_least", col("mae") <= F.min("mae").over(series_window) + _TIE_TOLERANCE
        )
    )
    is_best = col("model_name") == F.min(expr("if(is_least, model_name, null)")).over(
        series_window
    )
    return metrics.select(
        "cinema_id", "series", "model_name", "n_points", "mae", is_best.alias("is_best")
    )


def get_valid_runs(predictions: DataFrame) -> DataFrame:
    """Return the predictions with a finite forecast, in the schema that ``merge_newest`` expects."""
    return predictions.filter(is_finite("forecast")).select(
        *PREDICTION_KEY,
        "issued_on",
        "forecast",
        "lower_bound",
        "upper_bound",
        array("issued_on").alias("runs"),
    )


def merge_newest(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep the latest run's prediction per key. ``runs`` is a set, so the merge is idempotent and order-independent."""
    runs = expr("sort_array(array_distinct(flatten(collect_set(runs))))")
    return latest_per_key(
        stored.unionByName(changes), PREDICTION_KEY, ["issued_on"], runs=runs
    )


def union_actuals_and_forecasts(
    actuals: DataFrame, forecasts: DataFrame, label: str = "row_kind"
) -> DataFrame:
    """Union actuals and forecasts for charting, labelling rows by source and filling missing columns with nulls."""
    actual_rows = actuals.select(lit("Actual").alias(label), "*")
    return actual_rows.unionByName(
        forecasts.withColumn(label, lit("Forecast")), allowMissingColumns=True
    )
