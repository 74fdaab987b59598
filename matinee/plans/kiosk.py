"""Kiosk snack demand forecasting with cinema-specific features."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import first

from matinee.operators.calendar import (
    Period,
    TimeSplit,
    calendar_days,
    with_date_features,
)
from matinee.operators.distribution import (
    copartition_for_grouping,
    reading_in_parts,
    reduce_groups,
)
from matinee.operators.series import to_series
from matinee.plans.chain import REPORT_DAY, Workspace
from matinee.plans.forecast_reports import CALENDAR_SPEC

_SERIES_KEYS = ["cinema_id", "product"]
_DAILY_KEYS = [*_SERIES_KEYS, "sale_date"]


def _load_sales_and_plan(
    workspace: Workspace, period: Period
) -> tuple[DataFrame, DataFrame]:
    """Return each series' daily sales and plan for ``period``, co-partitioned into partitions of bounded size."""
    sales = workspace.input("kiosk_sales").dropna(subset=_SERIES_KEYS)
    plan = workspace.input("kiosk_plan").withColumnRenamed("plan_date", "sale_date")
    sales, plan = copartition_for_grouping(
        [df.filter(period.holds("sale_date")) for df in (sales, plan)], _DAILY_KEYS
    )
    plan = reduce_groups(
        plan,
        _DAILY_KEYS,
        first=[first(column).alias(column) for column in ("price", "promotion")],
    )
    # Hint a sort-merge join: the files compress so well that Spark would otherwise broadcast millions of rows.
    return to_series(sales, _SERIES_KEYS, "sale_date", "qty"), plan.hint("merge")


def kiosk_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = REPORT_DAY,
) -> DataFrame:
    """Forecast each cinema's snack sales from its planned prices and promotions, alongside actuals to date.

    The ``kiosks`` model is trained on calendar features and each series' plan; days without a plan have null plan
    features. Predictions for every planned day in the scoring period are written to ``kiosk_predictions``. When a
    plan changes, the saved model can ``predict`` the new rows without retraining.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    split = TimeSplit.at(today)
    daily_sales, plan = _load_sales_and_plan(workspace, split.train)
    training_df = daily_sales.join(plan, _DAILY_KEYS, "left")
    spec = replace(
        CALENDAR_SPEC, timestamp="sale_date", series=_SERIES_KEYS, features=None
    )
    model = workspace.models.train(
        "kiosks", training_df, spec, calendar_days(spark, split.train)
    )
    daily_sales, plan = _load_sales_and_plan(workspace, split.score)
    scoring_df = with_date_features(
        plan.join(daily_sales, _DAILY_KEYS, "left"), "sale_date"
    )
    with reading_in_parts(scoring_df):
        predictions = model.predict(
            scoring_df.withColumnRenamed("qty", "actual"),
            keep=["price", "promotion", "actual"],
        )
        return workspace.table("kiosk_predictions").replace(predictions)
