"""Jobs that prepare and profile the daily time series for each cinema and ticket type."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc, unix_date, when

from matinee.functions.dates import iso_weekday, start_of_day, weekend_flag
from matinee.operators.calendar import (
    DATE_FEATURES,
    TimeSplit,
    holiday_flag,
    with_date_features,
)
from matinee.operators.day_factors import day_factors
from matinee.operators.series import densify, find_gaps, infer_step, quantiles, uplift
from matinee.operators.totals import sales_totals
from matinee.plans.chain import (
    CALENDAR,
    REPORT_DAY,
    SERIES_KEYS,
    Workspace,
    publish_view,
    roll_up_regions,
)

_DAYS_IN_52_WEEKS = 364


def cinema_series_densify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cinema, ticket type and calendar date, with null totals for dates without sales."""
    workspace = Workspace(spark, data_dir)
    totals_df = (
        workspace.listed_sales(CALENDAR)
        .groupBy(*SERIES_KEYS, expr("ticket_date as date_value"))
        .agg(*sales_totals())
    )
    return densify(totals_df, workspace.all_series(), "date_value", CALENDAR).fillna(
        0, ["n_rows"]
    )


def train_score_split(
    spark: SparkSession, data_dir: str, today: date | None = REPORT_DAY
) -> DataFrame:
    """Publish the views ``cinema_training`` and ``cinema_scoring``, and return both with their ``split_name``."""
    workspace = Workspace(spark, data_dir)
    split = TimeSplit.at(today)
    dense_df = densify(
        workspace.observations(split.whole),
        workspace.all_series(),
        "ticket_date",
        split.whole,
    )
    features_df = with_date_features(dense_df, "ticket_date").select(
        *SERIES_KEYS,
        start_of_day("ticket_date").alias("ml_date_point"),
        when(split.train.holds("ticket_date"), "train")
        .otherwise("score")
        .alias("split_name"),
        "qty",
        *DATE_FEATURES,
    )
    publish_view(
        features_df.filter("split_name = 'train'").drop("split_name"), "cinema_training"
    )
    publish_view(
        features_df.filter("split_name = 'score'").drop("split_name"), "cinema_scoring"
    )
    return features_df


def latest_training_rows(
    spark: SparkSession,
    data_dir: str,
    today: date | None = REPORT_DAY,
    n_rows: int = 10,
) -> DataFrame:
    """Preview the latest ``n_rows`` observations in the training set."""
    observations_df = Workspace(spark, data_dir).observations(TimeSplit.at(today).train)
    return (
        observations_df.selectExpr(
            "-unix_date(ticket_date) as age",
            "ticket_type",
            "cinema_id",
            "qty",
            "ticket_date",
        )
        .orderBy("age", "ticket_type", "cinema_id")
        .limit(n_rows)
        .selectExpr("posexplode(sort_array(collect_list(struct(*))))")
        .selectExpr("pos + 1 as row_rank", "col.*")
        .select(
            "row_rank",
            start_of_day("ticket_date").alias("ml_date_point"),
            "ticket_type",
            "cinema_id",
            "qty",
        )
    )


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ranges of consecutive missing dates within each series."""
    return find_gaps(
        Workspace(spark, data_dir).observations(CALENDAR),
        SERIES_KEYS,
        "ticket_date",
        "qty",
    )


def forecast_frequency_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the frequency in days and the forecast start date of each series."""
    return infer_step(
        Workspace(spark, data_dir).observations(CALENDAR), SERIES_KEYS, "ticket_date"
    )


def weekend_holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekend and holiday uplift relative to regular weekdays for each series."""
    flags = {
        "is_school_holiday_week": holiday_flag("ticket_date"),
        "is_weekend": weekend_flag("ticket_date"),
    }
    return uplift(
        Workspace(spark, data_dir).observations(CALENDAR), SERIES_KEYS, "qty", **flags
    )


def daily_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 of tickets sold per cinema-day, by ticket type, weekday and holiday flag."""
    date_features = {
        "iso_weekday": iso_weekday("ticket_date"),
        "is_school_holiday_week": holiday_flag("ticket_date"),
    }
    observations_df = (
        Workspace(spark, data_dir).observations(CALENDAR).withColumns(date_features)
    )
    return quantiles(
        observations_df,
        ["ticket_type", *date_features],
        "qty",
        "n_observations",
        p50=0.5,
        p90=0.9,
        p99=0.99,
    )


def sales_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly quantity and revenue by region and chain-wide, with the quantity from 52 weeks earlier."""
    workspace = Workspace(spark, data_dir)
    # Each cinema belongs to one region, so after this pre-aggregation a plain count of cinemas is a distinct count.
    cinema_totals_df = (
        workspace.listed_sales(CALENDAR)
        .groupBy(*SERIES_KEYS, trunc("ticket_date", "week").alias("week_start"))
        .agg(*sales_totals())
    )
    rollup_df = roll_up_regions(
        workspace.with_region(cinema_totals_df),
        ["ticket_type", "week_start"],
        qty="sum(qty)",
        total_amount="cast(sum(total_amount) as decimal(20,2))",
        n_cinemas="count(cinema_id)",
    )
    prior_year_window = (
        Window.partitionBy("level_name", "region_name", "ticket_type")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-_DAYS_IN_52_WEEKS, -_DAYS_IN_52_WEEKS)
    )
    return rollup_df.withColumn("qty_year_before", F.max("qty").over(prior_year_window))


def demand_level_day_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-wide daily demand index per ticket type, adjusted for cinema openings, closures and gaps."""
    observations_df = Workspace(spark, data_dir).observations(CALENDAR)
    factors_df = day_factors(
        observations_df, "ticket_type", "cinema_id", "ticket_date", "qty"
    )
    return factors_df.withColumnsRenamed(
        {"ticket_date": "date_value", "n_sites": "n_cinemas"}
    )
