"""Jobs that train one model per cinema and ticket type.

Each job saves its model by name and then uses the saved model. Series with fewer than two observations are skipped
and reported in the model's training log.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from matinee.functions.dates import iso_weekday, start_of_day
from matinee.operators.calendar import (
    Period,
    TimeSplit,
    calendar,
    calendar_days,
    holiday_flag,
)
from matinee.operators.distribution import min_tasks_for_memory
from matinee.operators.forecast import (
    Evaluation,
    ForecastModel,
    publish_model,
    register_forecast_function,
)
from matinee.operators.forecast.intervals import z_score
from matinee.operators.forecast.short_series import forecast_short_series
from matinee.operators.forecast.weight_search import search_smoothing_weights
from matinee.operators.mood import build_sentiment_features
from matinee.operators.series import to_partitioned_series, to_series
from matinee.plans.chain import (
    CALENDAR,
    REPORT_DAY,
    SERIES_KEYS,
    Workspace,
    publish_view,
)
from matinee.plans.forecast_reports import (
    CALENDAR_SPEC,
    DATE_ONLY_SPEC,
    compare_methods,
    senior_series,
)
from matinee.plans.series import train_score_split

BACKTEST_DAYS = 30
BACKTEST_FOLDS = 3

_CINEMA_DATE_SPEC = replace(DATE_ONLY_SPEC, series=SERIES_KEYS)
_CINEMA_CALENDAR_SPEC = replace(CALENDAR_SPEC, series=SERIES_KEYS)


def _train_on_calendar(
    workspace: Workspace, model_name: str, period: Period, **overrides
) -> ForecastModel:
    calendar_df = calendar_days(workspace.spark, period)
    return workspace.models.train(
        model_name,
        workspace.observations(period),
        replace(_CINEMA_CALENDAR_SPEC, **overrides),
        calendar_df,
    )


def _feature_rows(model: ForecastModel, period: Period) -> DataFrame:
    return calendar(model.trained_series(), period).withColumnRenamed(
        "date_value", "ticket_date"
    )


def _plan_backtest(today: date | None) -> tuple[Period, Evaluation]:
    """Return the history period and the cutoffs shared by all series. The history and last horizon end yesterday."""
    yesterday = (today or date.today()) - timedelta(1)
    cutoffs = [
        yesterday - timedelta(BACKTEST_DAYS * fold)
        for fold in range(1, BACKTEST_FOLDS + 1)
    ]
    return Period(TimeSplit.at(today).train.first, yesterday), Evaluation(
        BACKTEST_DAYS, cutoffs=cutoffs
    )


def _forecast_cinemas(
    workspace: Workspace, method: str, today: date | None
) -> DataFrame:
    split = TimeSplit.at(today)
    model = _train_on_calendar(
        workspace, f"cinemas_{method}", split.train, method=method
    )
    return workspace.table(f"cinema_predictions_{method}").replace(
        model.predict(_feature_rows(model, split.score))
    )


def cinema_forecast_fast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = REPORT_DAY,
) -> DataFrame:
    """Train ``cinemas_fast`` with gradient boosting on calendar features, and save 60 days of predictions."""
    return _forecast_cinemas(Workspace(spark, data_dir, output_dir), "fast", today)


def cinema_forecast_best(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = REPORT_DAY,
) -> DataFrame:
    """Train the ``cinemas_best`` ensemble, and save 60 days of predictions from it and its four base models."""
    return _forecast_cinemas(Workspace(spark, data_dir, output_dir), "best", today)


def forecast_horizon_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = REPORT_DAY,
    interval_percents: Sequence[int] = (25, 95),
) -> DataFrame:
    """Train a date-only model once, then forecast each series 60 days ahead at several prediction interval levels."""
    workspace = Workspace(spark, data_dir, output_dir)
    intervals = [percent / 100 for percent in interval_percents]
    # Validate the interval levels before training any series.
    for interval in intervals:
        z_score(interval)
    workspace.models.train(
        "cinemas_by_date",
        workspace.observations(TimeSplit.at(today).train),
        _CINEMA_DATE_SPEC,
    )
    model = workspace.models.load("cinemas_by_date")
    forecasts = model.forecast(periods=60, interval=intervals)
    with_percent_df = forecasts.withColumn(
        "interval", expr("int(round(100 * interval))")
    )
    return with_percent_df.withColumnRenamed("interval", "interval_percent")


def forecast_at_own_step(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, periods: int = 14
) -> DataFrame:
    """Forecast each series at its inferred frequency, so a weekly series gets weekly rather than daily forecasts."""
    workspace = Workspace(spark, data_dir, output_dir)
    spec = replace(_CINEMA_DATE_SPEC, frequency=None)
    return workspace.models.train(
        "cinemas_at_own_step", workspace.observations(CALENDAR), spec
    ).forecast(periods)


def forecast_training_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = REPORT_DAY,
    on_error: str = "skip",
) -> DataFrame:
    """Train on unaggregated sales records, and return each series' input statistics and training status."""
    workspace = Workspace(spark, data_dir, output_dir)
    sales = workspace.listed_sales(TimeSplit.at(today).train).filter(
        "cinema_id is not null"
    )
    model = workspace.models.train(
        "cinemas_by_date",
        sales,
        replace(_CINEMA_DATE_SPEC, on_duplicate="sum", on_error=on_error),
    )
    return model.training_log().selectExpr(
        *SERIES_KEYS,
        "n_rows",
        "n_unusable_rows as n_null_qty",
        "n_observations",
        "date(first_ts) as first_day",
        "date(last_ts) as last_day",
        "datediff(last_day, first_day) + 1 - n_observations as n_missing_days",
        "status",
        "message",
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = REPORT_DAY,
) -> DataFrame:
    """Retrain every series at three cutoffs, and return its predictions for the 30 days after each."""
    history_period, evaluation = _plan_backtest(today)
    workspace = Workspace(spark, data_dir, output_dir)
    model = _train_on_calendar(
        workspace, "cinemas_backtested", history_period, evaluation=evaluation
    )
    backtest_df = model.backtest().withColumns(
        {"cutoff": expr("date(cutoff)"), "actual": expr("bigint(actual)")}
    )
    return backtest_df.withColumnRenamed("cutoff", "cutoff_date")


def forecast_evaluation_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = REPORT_DAY,
) -> DataFrame:
    """Compute out-of-sample error metrics per series for both methods, using date-only models."""
    workspace, (history_period, evaluation) = Workspace(
        spark, data_dir, output_dir
    ), _plan_backtest(today)
    spec = replace(_CINEMA_DATE_SPEC, evaluation=evaluation)
    metrics = compare_methods(
        workspace, "cinemas_evaluated", workspace.observations(history_period), spec
    )
    return metrics.select(
        *SERIES_KEYS, "method", "n_points", "n_nonzero", "mape", "mae", "rmse"
    )


def forecast_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = REPORT_DAY,
) -> DataFrame:
    """Rank the calendar features by their importance in each series' model."""
    workspace = Workspace(spark, data_dir, output_dir)
    return _train_on_calendar(
        workspace, "cinemas_fast", TimeSplit.at(today).train
    ).feature_importance()


def review_mood_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = REPORT_DAY,
) -> DataFrame:
    """Model each cinema's daily ticket sales on its review sentiment and the calendar, and rank feature importance."""
    workspace = Workspace(spark, data_dir, output_dir)
    train_period = TimeSplit.at(today).train
    sales = workspace.input("ticket_sales").filter(train_period.holds("ticket_date"))
    training_df = build_sentiment_features(sales, workspace.input("review_archive"))
    spec = replace(CALENDAR_SPEC, series=["cinema_id"], features=None)
    return workspace.models.train(
        "cinemas_by_mood", training_df, spec, calendar_days(spark, train_period)
    ).feature_importance()


def forecast_holiday_scenario(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = REPORT_DAY,
) -> DataFrame:
    """Predict the next 30 days with one model under two scenarios: school term and school holiday."""
    split = TimeSplit.at(today)
    model = _train_on_calendar(
        Workspace(spark, data_dir, output_dir), "cinemas_fast", split.train
    )
    forecast_period = Period((today or date.today()) + timedelta(1), split.score.last)
    holiday_col = "is_school_holiday_week"
    scenarios = _feature_rows(model, forecast_period).withColumn(
        holiday_col, expr("explode(array(0, 1))")
    )
    predictions = model.predict(scenarios, keep=[holiday_col])
    return (
        predictions.repartition(min_tasks_for_memory(predictions), *SERIES_KEYS)
        .groupBy(*SERIES_KEYS, "ts")
        .agg(
            expr(f"max(forecast) filter (where {holiday_col} = 0) as term_forecast"),
            expr(f"max(forecast) filter (where {holiday_col} = 1) as holiday_forecast"),
        )
    )


def forecast_retrain_changed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = REPORT_DAY,
    first_run_date: date = date(2025, 2, 1),
) -> DataFrame:
    """Train on sales posted before ``first_run_date``, then retrain the series changed by late-arriving records.

    Returns each series' change status and both models' forecasts for the first day after the training period.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    split = TimeSplit.at(today)
    sales = workspace.listed_sales(split.train).filter("cinema_id is not null")
    initial_series = to_partitioned_series(
        sales.filter(col("posted_at") < first_run_date),
        SERIES_KEYS,
        "ticket_date",
        "qty",
    )
    calendar_df = calendar_days(spark, split.train)
    initial_model = workspace.models.train(
        "cinemas_fast", initial_series, _CINEMA_CALENDAR_SPEC, calendar_df
    )
    refreshed_model = workspace.models.refresh(
        "cinemas_fast", workspace.observations(split.train), calendar_df
    )
    report = refreshed_model.changes_since(initial_model)
    for model, forecast_col in (
        (initial_model, "forecast_before"),
        (refreshed_model, "forecast_after"),
    ):
        predictions = model.predict(
            _feature_rows(model, Period.starting(split.score.first, 1))
        )
        report = report.join(
            predictions.select(*SERIES_KEYS, col("forecast").alias(forecast_col)),
            SERIES_KEYS,
            "left",
        )
    return report


def forecast_model_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = REPORT_DAY,
) -> DataFrame:
    """Train a model at each granularity, retrain ``seniors`` on the full calendar, and return the model catalog."""
    workspace = Workspace(spark, data_dir, output_dir)
    train_period = TimeSplit.at(today).train
    sales_by_type = to_series(
        workspace.listed_sales(train_period), ["ticket_type"], "ticket_date", "qty"
    )
    workspace.models.train(
        "seniors",
        senior_series(workspace.input("ticket_sales"), train_period),
        DATE_ONLY_SPEC,
    )
    workspace.models.train(
        "by_type", sales_by_type, replace(DATE_ONLY_SPEC, series=["ticket_type"])
    )
    workspace.models.train(
        "by_cinema", workspace.observations(train_period), _CINEMA_DATE_SPEC
    )
    workspace.models.train(
        "seniors",
        senior_series(workspace.input("ticket_sales"), CALENDAR),
        DATE_ONLY_SPEC,
    )
    return workspace.models.catalog()


def sql_forecast_table_function(
    spark: SparkSession, data_dir: str, today: date | None = REPORT_DAY
) -> DataFrame:
    """Forecast each cinema's daily revenue in SQL by passing a view to the ``forecast`` table function."""
    sales = (
        Workspace(spark, data_dir).input("ticket_sales").filter("cinema_id is not null")
    )
    training_df = sales.filter(TimeSplit.at(today).train.holds("ticket_date"))
    publish_view(
        to_partitioned_series(
            training_df, ["cinema_id"], "ticket_date", "total_amount"
        ),
        "daily_takings",
    )
    register_forecast_function(spark)
    return spark.sql("""
        select * from forecast(
            input_data => table(daily_takings),
            series_column => 'cinema_id',
            timestamp_column => 'ticket_date',
            target_column => 'total_amount',
            frequency => '1 day',
            periods => 60,
            prediction_interval => 0.95,
            on_error => 'skip'
        )
    """)


def sql_forecast_train_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = REPORT_DAY,
) -> DataFrame:
    """Use SQL to train ``cinemas_sql`` on the training view and predict on the scoring view, then save the result.

    No frequency is specified, so ``step_days`` shows the time step inferred for each series during training.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    train_score_split(spark, data_dir, today)
    register_forecast_function(spark)
    model_df = spark.sql("""
        select * from forecast_train(
            input_data => table(cinema_training),
            series_column => array('cinema_id', 'ticket_type'),
            timestamp_column => 'ml_date_point',
            target_column => 'qty',
            method => 'fast',
            on_error => 'skip'
        )
    """)
    publish_model(workspace.models.save("cinemas_sql", model_df), "cinemas_sql")
    predictions = spark.sql("""
        select cinema_id, ticket_type, ts, extract(day from step) as step_days, forecast, lower_bound, upper_bound
        from cinemas_sql_predict(input_data => table(cinema_scoring), prediction_interval => 0.95)
        join cinemas_sql_training_log using (cinema_id, ticket_type)
    """)
    return workspace.table("cinema_predictions_sql").replace(predictions)


def forecast_new_cinemas(
    spark: SparkSession, data_dir: str, today: date | None = REPORT_DAY
) -> DataFrame:
    """Forecast series under four weeks long, starting a week ago, from their ticket type's weekday and holiday pattern."""
    split = TimeSplit.at(today)
    week_ago = (today or date.today()) - timedelta(7)
    forecasts = forecast_short_series(
        Workspace(spark, data_dir).observations(
            Period(split.train.first, week_ago - timedelta(1))
        ),
        keys=SERIES_KEYS,
        peers=["ticket_type"],
        day="ticket_date",
        target="qty",
        kind_of_day=iso_weekday("ticket_date") + 7 * holiday_flag("ticket_date"),
        period=Period(week_ago, split.score.last),
    )
    return forecasts.select(
        *SERIES_KEYS,
        start_of_day("ticket_date").alias("ts"),
        "n_observations",
        "forecast",
    )


def smoothing_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the two weights of exponential smoothing with weekly seasonality for each series."""
    return search_smoothing_weights(
        Workspace(spark, data_dir).observations(CALENDAR),
        SERIES_KEYS,
        "ticket_date",
        "qty",
    )
