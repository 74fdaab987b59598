"""Test that forecast jobs return the expected rows on each dataset and beat a mean baseline on held-out days."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee.operators.forecast import ForecastSpec, ModelStore
from matinee.plans import cinema_forecasts as cinemas
from matinee.plans import equivalent_sql
from matinee.plans import forecast_reports as reports
from matinee.plans.chain import Workspace
from matinee.plans.kiosk import kiosk_demand_forecast
from tests.awkward_tables import write_tables
from tests.helpers import assert_same_keys, connect_duckdb, scalar, to_sorted_tuples

TRAINING_FILTER = "ticket_date between '2023-03-01' and '2025-01-30'"
TRAINED_SERIES_SQL = f"""(
    select cinema_id, ticket_type, avg(qty) as mean, max(ticket_date) as last_day, count(*) as n
    from observations where {TRAINING_FILTER} group by all having count(*) > 1)"""
SCORING_DAYS_SQL = f"select cinema_id, ticket_type, timestamp '2025-01-31' + to_days(unnest(range(60))::int) from {TRAINED_SERIES_SQL}"
FORECAST_ACTUALS_SQL = f"""(
    from (select *, ts::date as ticket_date from result)
    join observations using (cinema_id, ticket_type, ticket_date) join {TRAINED_SERIES_SQL} using (cinema_id, ticket_type))"""
FOLDS_SQL = """(
    select later.*, cutoff, mean
    from (
        select cinema_id, ticket_type, cutoff, avg(qty) as mean
        from (select *, unnest(['2024-11-30', '2024-12-30', '2025-01-29']::date[]) as cutoff from observations)
        where ticket_date between '2023-03-01' and cutoff group by all having count(*) > 1
    ) join observations as later using (cinema_id, ticket_type)
    where ticket_date between cutoff + 1 and cutoff + 30)"""
ERROR_RATIO_SQL = "sum(abs(forecast - qty)) / sum(abs(mean - qty))"
COVERAGE_SQL = "avg((qty between lower_bound and upper_bound)::int)"


def assert_ordered_bounds(db, row_filter="true"):
    has_valid_bounds = "isfinite(lower_bound) and isfinite(upper_bound) and forecast between lower_bound and upper_bound"
    assert (
        scalar(
            db,
            f"select count(*) from result where {row_filter} and ({has_valid_bounds}) is not true",
        )
        == 0
    )


@pytest.mark.parametrize(
    "job", [cinemas.cinema_forecast_fast, cinemas.cinema_forecast_best]
)
def test_every_trainable_series_has_sixty_day_forecast(spark, awkward_dir, job):
    db = connect_duckdb(awkward_dir, result=job(spark, awkward_dir))
    assert_same_keys(
        db, "select cinema_id, ticket_type, ts from result", SCORING_DAYS_SQL
    )
    assert_ordered_bounds(db)


def test_fast_forecast_is_accurate_and_matches_holiday_scenarios(spark, small_dir):
    db = connect_duckdb(
        small_dir,
        result=cinemas.cinema_forecast_fast(spark, small_dir),
        scenarios=cinemas.forecast_holiday_scenario(spark, small_dir),
    )
    assert scalar(db, f"select {ERROR_RATIO_SQL} from {FORECAST_ACTUALS_SQL}") < 0.45
    assert scalar(
        db, f"select {COVERAGE_SQL} from {FORECAST_ACTUALS_SQL}"
    ) == pytest.approx(0.95, abs=0.03)
    calendar_scenario_sql = """
        select cinema_id, ticket_type, ts, if(is_school_holiday_week = 1, holiday_forecast, term_forecast)
        from scenarios join calendar_days on date_value = ts"""
    assert_same_keys(
        db,
        calendar_scenario_sql,
        "select #1, #2, ts, forecast from result where ts > '2025-03-01'",
    )
    has_holiday_uplift = db.execute(
        "select ticket_type, sum(holiday_forecast - term_forecast) > 0 from scenarios group by 1"
    )
    assert dict(has_holiday_uplift.fetchall()) == {
        "Adult": True,
        "Child": True,
        "Senior": False,
    }


def test_ensemble_is_accurate_and_bounded_by_four_distinct_members(spark, small_dir):
    db = connect_duckdb(
        small_dir, result=cinemas.cinema_forecast_best(spark, small_dir)
    )
    members = "[trend_forecast, arima_forecast, smoothing_forecast, boosted_forecast]"
    assert scalar(db, f"select {ERROR_RATIO_SQL} from {FORECAST_ACTUALS_SQL}") < 0.45
    assert scalar(
        db, f"select {COVERAGE_SQL} from {FORECAST_ACTUALS_SQL}"
    ) == pytest.approx(0.95, abs=0.03)
    assert scalar(
        db,
        f"select bool_and(forecast between list_min({members}) and list_max({members})) from result",
    )
    assert (
        scalar(db, f"select avg((list_unique({members}) = 4)::int) from result") > 0.8
    )


def test_prediction_intervals_are_nested_and_match_nominal_coverage(spark, small_dir):
    db = connect_duckdb(
        small_dir, result=cinemas.forecast_horizon_intervals(spark, small_dir)
    )
    expected_sql = f"""select *, unnest([25, 95]) from (
        select cinema_id, ticket_type, (last_day + unnest(range(1, 61))::int)::timestamp from {TRAINED_SERIES_SQL})"""
    assert_same_keys(
        db,
        "select cinema_id, ticket_type, ts, interval_percent from result",
        expected_sql,
    )
    assert_ordered_bounds(db)
    nesting_check_sql = """
        select bool_and(a.forecast = b.forecast and a.lower_bound >= b.lower_bound and a.upper_bound <= b.upper_bound)
        from result as a join result as b using (cinema_id, ticket_type, ts)
        where a.interval_percent < b.interval_percent"""
    assert scalar(db, nesting_check_sql)
    for percent, coverage in db.execute(
        f"select interval_percent, {COVERAGE_SQL} from {FORECAST_ACTUALS_SQL} group by 1"
    ).fetchall():
        assert coverage == pytest.approx(percent / 100, abs=0.07)
    assert scalar(db, f"select {ERROR_RATIO_SQL} from {FORECAST_ACTUALS_SQL}") < 0.5


def test_backtest_and_metrics_cover_observed_days_after_each_cutoff(
    spark, data_dir, tiny_dir
):
    db = connect_duckdb(
        data_dir,
        result=cinemas.forecast_backtest(spark, data_dir),
        metrics=cinemas.forecast_evaluation_metrics(spark, data_dir),
    )
    assert_same_keys(
        db,
        "select cinema_id, ticket_type, cutoff_date, ts::date, actual from result",
        f"select cinema_id, ticket_type, cutoff, ticket_date, qty from {FOLDS_SQL}",
    )
    assert_same_keys(
        db,
        "select cinema_id, ticket_type, n_points, n_nonzero, method from metrics",
        f"select #1, #2, count(*), count(*) filter (qty != 0), unnest(['fast', 'best']) from {FOLDS_SQL} group by 1, 2",
    )
    assert_ordered_bounds(db)
    assert scalar(
        db, "select bool_and(mae between 0 and rmse * (1 + 1e-12)) from metrics"
    )
    if data_dir == tiny_dir:
        joined_sql = f"result join {FOLDS_SQL} using (cinema_id, ticket_type) where cutoff = cutoff_date and ts = ticket_date"
        assert scalar(db, f"select {ERROR_RATIO_SQL} from {joined_sql}") < 0.6
        median_mape_sql = "select median(mape) as mape from metrics group by method"
        assert scalar(
            db, f"select bool_and(mape between 0.05 and 0.4) from ({median_mape_sql})"
        )


def test_feature_importance_sums_to_one_and_identifies_child_ticket_drivers(
    spark, small_dir
):
    db = connect_duckdb(
        small_dir, result=cinemas.forecast_feature_importance(spark, small_dir)
    )
    rank_sql = "row_number() over (partition by cinema_id, ticket_type order by score desc, feature)"
    expected_ranks_sql = (
        f"select cinema_id, ticket_type, unnest(range(1, 10)) from {TRAINED_SERIES_SQL}"
    )
    assert_same_keys(
        db,
        "select cinema_id, ticket_type, feature_rank from result",
        expected_ranks_sql,
    )
    assert (
        scalar(
            db, f"select count(*) from (from result qualify feature_rank != {rank_sql})"
        )
        == 0
    )
    totals = db.execute(
        "select distinct round(sum(score), 9) from result group by cinema_id, ticket_type"
    )
    assert sorted(totals.fetchall()) == [(0,), (1,)]
    top_feature_match_rate_sql = f"""select avg((feature in ('is_school_holiday_week', 'day_of_week', 'day_name'))::int)
        from result join {TRAINED_SERIES_SQL} using (cinema_id, ticket_type)
        where ticket_type = 'Child' and n >= 600 and feature_rank = 1"""
    assert scalar(db, top_feature_match_rate_sql) > 0.8


def test_feature_importance_includes_sentiment_and_calendar_features(spark, tiny_dir):
    scores = (
        cinemas.review_mood_importance(spark, tiny_dir).groupBy("feature").avg("score")
    )
    scores = dict(scores.collect())
    assert len(scores) == 13 and sum(scores.values()) == pytest.approx(1)
    assert scores["is_school_holiday_week"] > 10 * scores["unhappy_share_28d"]


def test_synthetic_sentiment_effect_ranks_first(spark, tmp_path):
    rng = random.Random(8)
    days = [datetime(2023, 2, 1) + timedelta(n) for n in range(700)]
    sentiments = [rng.choice([-0.9, 0.9]) for _ in days]
    review_rows = [
        (n, 1, day, *[None] * 5, sentiment, None, None)
        for n, (day, sentiment) in enumerate(zip(days, sentiments))
    ]
    qty_by_day = {
        day: 300 + int(20 * sum(sentiments[n : n + 28]))
        for n, day in enumerate(days[28:])
    }
    sales_rows = [
        (1, day.date(), "Adult", qty, None, day) for day, qty in qty_by_day.items()
    ]
    input_dir = write_tables(
        tmp_path, {"review_archive": review_rows, "ticket_sales": sales_rows}
    )
    top_feature = (
        cinemas.review_mood_importance(spark, input_dir)
        .filter("feature_rank = 1")
        .first()
    )
    assert top_feature.feature.endswith("_28d") and top_feature.score > 0.5


def test_kiosk_forecast_covers_planned_products_and_dates(spark, data_dir, tiny_dir):
    db = connect_duckdb(data_dir, result=kiosk_demand_forecast(spark, data_dir))
    db.execute(
        """create view sold as select cinema_id, product, sale_date as ticket_date, sum(qty) as qty
        from kiosk_sales where qty is not null group by all"""
    )
    trained_products_sql = f"(select #1, #2, avg(qty) as mean from sold where {TRAINING_FILTER} group by 1, 2 having count(*) > 1)"
    expected_sql = f"""
        select distinct cinema_id, product, ticket_date::timestamp, price, promotion, qty
        from (select *, plan_date as ticket_date from kiosk_plan) join {trained_products_sql} using (cinema_id, product)
        left join sold using (cinema_id, product, ticket_date)
        where ticket_date between '2025-01-31' and '2025-03-31'"""
    assert_same_keys(
        db,
        "select * exclude (forecast, lower_bound, upper_bound) from result",
        expected_sql,
    )
    assert_ordered_bounds(db)
    if data_dir == tiny_dir:
        evaluation_sql = f"(select *, actual as qty from result) join {trained_products_sql} using (cinema_id, product)"
        assert scalar(
            db,
            f"select {ERROR_RATIO_SQL} < 0.5 and {COVERAGE_SQL} > 0.85 from {evaluation_sql}",
        )


def test_sql_training_and_scoring_match_model_store(spark, data_dir, tmp_path):
    sql_result_df = cinemas.sql_forecast_train_and_score(spark, data_dir)
    spec = ForecastSpec(
        "ml_date_point", "qty", ["cinema_id", "ticket_type"], on_error="skip"
    )
    model = ModelStore(spark, str(tmp_path)).train(
        "direct", spark.table("cinema_training"), spec
    )
    assert (
        to_sorted_tuples(sql_result_df.drop("step_days"))
        == to_sorted_tuples(model.predict(spark.table("cinema_scoring")))
        != []
    )
    expected_steps = {
        (*row[:2], row.step.days)
        for row in model.training_log().filter("status = 'trained'").collect()
    }
    assert (
        set(
            to_sorted_tuples(
                sql_result_df.select("cinema_id", "ticket_type", "step_days")
            )
        )
        == expected_steps
    )


def test_forecast_dates_follow_inferred_frequency(spark, small_dir):
    db = connect_duckdb(
        small_dir, result=cinemas.forecast_at_own_step(spark, small_dir, periods=2)
    )
    expected_sql = f"""select cinema_id, ticket_type, unnest([next_day, next_day + step_days])
        from ({equivalent_sql("forecast_frequency_infer")}) where n_observations > 1"""
    assert_same_keys(
        db, "select cinema_id, ticket_type, ts::date from result", expected_sql
    )
    assert_ordered_bounds(db)


def test_retraining_reports_changes_from_late_arriving_sales(spark, data_dir):
    db = connect_duckdb(
        data_dir, result=cinemas.forecast_retrain_changed(spark, data_dir)
    )
    expected_sql = f"""
        select cinema_id, ticket_type, count(early), count(qty), case
            when count(qty) < 2 then 'skipped' when count(early) < 2 then 'new'
            when bool_and(early is not distinct from qty) then 'kept' else 'retrained' end
        from (
            select cinema_id, ticket_type, sum(qty) as qty, sum(qty) filter (posted_at < '2025-02-01') as early
            from ticket_sales semi join ticket_types using (ticket_type)
            where {TRAINING_FILTER} and cinema_id is not null and qty is not null group by 1, 2, ticket_date
        ) group by 1, 2"""
    assert_same_keys(
        db,
        "select * exclude (forecast_before, forecast_after) from result",
        expected_sql,
    )
    is_consistent = """(forecast_before is null) = (n_before < 2) and (forecast_after is null) = (n_after < 2)
        and (refresh_action != 'kept' or forecast_before = forecast_after)"""
    assert scalar(db, f"select bool_and({is_consistent}) from result")


def test_aborted_training_reports_failing_series_and_saves_no_model(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(
        Exception, match=r'Cannot train the series \{"cinema_id":5.*fewer than two'
    ):
        cinemas.forecast_training_log(
            spark, awkward_dir, str(tmp_path), on_error="abort"
        )
    assert Workspace(spark, awkward_dir, str(tmp_path)).models.names() == []


def test_table_function_matches_model_store(spark, data_dir, tmp_path):
    sql_result_df = cinemas.sql_forecast_table_function(spark, data_dir)
    spec = ForecastSpec(
        "ticket_date", "total_amount", "cinema_id", frequency="1 day", on_error="skip"
    )
    model = ModelStore(spark, str(tmp_path)).train(
        "takings", spark.table("daily_takings"), spec
    )
    assert to_sorted_tuples(sql_result_df) == to_sorted_tuples(model.forecast(60)) != []


def test_new_cinema_forecasts_use_shared_weekly_seasonality(spark, small_dir):
    db = connect_duckdb(
        small_dir, result=cinemas.forecast_new_cinemas(spark, small_dir)
    )
    short_series_sql = """(select cinema_id, ticket_type, count(*) as n, avg(qty) as mean, min(qty) as least from observations
        where ticket_date between '2023-03-01' and '2025-02-21' group by all having n <= 27)"""
    expected_sql = f"select #1, #2, timestamp '2025-02-22' + to_days(unnest(range(38))::int), n from {short_series_sql}"
    assert_same_keys(db, "select * exclude (forecast) from result", expected_sql)
    assert (
        scalar(
            db,
            "select count(*) from result where (forecast between 0 and 1e9) is not true",
        )
        == 0
    )
    forecasts_sql = f"(select *, ts::date as ticket_date from result) join {short_series_sql} using (cinema_id, ticket_type)"
    saturday_uplift_sql = f"""select sum(forecast * ((ts = '2025-03-15')::int - (ts = '2025-03-11')::int)) as gain
        from {forecasts_sql} where ticket_type = 'Child' and least > 0 group by cinema_id"""
    assert scalar(db, f"select min(gain) from ({saturday_uplift_sql})") > 0
    evaluation_sql = f"{forecasts_sql} join observations using (cinema_id, ticket_type, ticket_date) where n >= 7"
    assert scalar(db, f"select {ERROR_RATIO_SQL} from {evaluation_sql}") < 0.8


def test_smoothing_grid_search_matches_python_reference(spark, data_dir):
    def fit_exponential_smoothing(days, values, alpha, gamma):
        level = values[0]
        seasonal_offsets = [0.0] * 7
        sse = 0.0
        for day, value in zip(days[1:], values[1:]):
            error = value - level - seasonal_offsets[day.weekday()]
            level = level + alpha * error
            sse = sse + error * error
            seasonal_offsets[day.weekday()] += gamma * error
        return alpha, gamma, sse, level + seasonal_offsets[(days[-1].weekday() + 1) % 7]

    list_aggs_sql = (
        "list(ticket_date order by ticket_date), list(qty order by ticket_date)"
    )
    series = connect_duckdb(data_dir).execute(
        f"select #1, #2, {list_aggs_sql} from observations group by 1, 2 having count(*) > 1"
    )
    expected, weights = [], (0.05, 0.1, 0.2, 0.4)
    for *key, days, values in series.fetchall():
        trials = [
            fit_exponential_smoothing(days, values, alpha, gamma)
            for alpha in weights
            for gamma in weights
        ]
        min_sse = min(trial[2] for trial in trials)
        expected.append(
            (*key, *next(trial for trial in trials if trial[2] <= min_sse * (1 + 1e-9)))
        )
    assert to_sorted_tuples(cinemas.smoothing_weight_search(spark, data_dir)) == sorted(
        expected
    )


def test_senior_report(spark, data_dir, tiny_dir, tmp_path):
    db = connect_duckdb(
        data_dir, result=reports.senior_forecast_report(spark, data_dir, str(tmp_path))
    )
    db.execute(
        """create view seniors as select ticket_date, sum(qty) as qty from ticket_sales
        where ticket_type = 'Senior' and qty is not null and ticket_date between '2020-01-01' and '2026-12-29'
        group by 1"""
    )
    expected_sql = """select 'Actual', * from seniors where ticket_date >= '2024-01-01' union all
        select 'Forecast', max(ticket_date) + unnest(range(1, 61))::int, null from seniors"""
    assert_same_keys(db, "select #1, #2, #3 from result", expected_sql)
    assert_ordered_bounds(db, "actual_or_forecast = 'Forecast'")
    if data_dir == tiny_dir:
        mean_by_weekday = dict(
            db.execute(
                "select dayname(report_date), avg(forecast) from result group by 1"
            ).fetchall()
        )
        last_year_mean = scalar(
            db, "select avg(qty) from (from seniors order by 1 desc limit 365)"
        )
        assert mean_by_weekday["Friday"] > mean_by_weekday["Sunday"]
        assert np.mean(list(mean_by_weekday.values())) == pytest.approx(
            last_year_mean, rel=0.3
        )
        metrics = (
            Workspace(spark, data_dir, str(tmp_path))
            .models.load("seniors")
            .evaluation_metrics()
            .first()
        )
        assert metrics.n_points == 90 and metrics.mape < 0.3


def test_both_methods_meet_mape_threshold_on_senior_series(spark, small_dir):
    metrics = reports.senior_method_comparison(spark, small_dir).collect()
    assert {row.method: row.mape < 0.16 for row in metrics} == {
        "fast": True,
        "best": True,
    }


def test_ticket_type_report(spark, data_dir, tiny_dir):
    db = connect_duckdb(
        data_dir, result=reports.ticket_type_forecast_report(spark, data_dir)
    )
    expected_sql = """
        select 'Actual', ticket_type, ticket_date::timestamp, sum(qty)
        from (select ticket_type, date '2025-01-01' + unnest(range(60))::int as ticket_date from ticket_types)
        left join ticket_sales using (ticket_type, ticket_date) group by all
        union all
        select 'Forecast', ticket_type, timestamp '2025-02-22' + to_days(unnest(range(38))::int), null
        from ticket_types"""
    assert_same_keys(db, "select #1, #2, #3, #4 from result", expected_sql)
    assert_ordered_bounds(db, "row_kind = 'Forecast'")
    assert spark.table("ticket_type_training").agg(F.max("date_value")).first()[
        0
    ] == date(2025, 1, 30)
    assert spark.table("ticket_type_scoring").agg(F.min("date_value")).first()[
        0
    ] == date(2025, 1, 31)
    if data_dir == tiny_dir:
        relative_errors_sql = "select abs(max(forecast) / max(actual) - 1) as error from result group by ticket_type, date_value"
        assert scalar(db, f"select median(error) from ({relative_errors_sql})") < 0.2


def test_regional_revenue_sums_to_chain_total(spark, data_dir, tiny_dir):
    db = connect_duckdb(
        data_dir, result=reports.region_revenue_outlook(spark, data_dir)
    )
    db.execute(
        """create view takings as
        select coalesce(region_name, 'unknown') as region_name, ticket_date, sum(total_amount) as amount
        from ticket_sales left join cinemas using (cinema_id) where total_amount is not null group by all"""
    )
    trained_regions_sql = f"(select region_name, avg(amount) as mean from takings where {TRAINING_FILTER} group by 1 having count(*) > 1)"
    region_days_sql = f"(select region_name, date '2025-01-31' + unnest(range(60))::int as ticket_date from {trained_regions_sql})"
    region_results_sql = (
        "(select *, actual as qty from result where level_name = 'region')"
    )
    expected_sql = (
        f"from {region_days_sql} left join takings using (region_name, ticket_date)"
    )
    assert_same_keys(
        db,
        f"select region_name, date_value, actual from {region_results_sql}",
        expected_sql,
    )
    daily_totals_sql = f"select date_value, sum(actual) as sold, sum(forecast) as expected from {region_results_sql} group by 1"
    totals_match = "actual is not distinct from sold and abs(forecast - expected) <= 1e-12 * abs(expected)"
    chain_totals_sql = f"result join ({daily_totals_sql}) using (date_value) where level_name = 'chain' and region_name = 'all'"
    assert scalar(db, f"select count_if({totals_match}) from {chain_totals_sql}") == 60
    if data_dir == tiny_dir:
        assert (
            scalar(
                db,
                f"select {ERROR_RATIO_SQL} from {region_results_sql} join {trained_regions_sql} using (region_name)",
            )
            < 0.6
        )


def test_tickets_per_second_forecast(spark, data_dir, tiny_dir):
    db = connect_duckdb(data_dir, result=reports.long_series_forecast(spark, data_dir))
    per_second_sql = """(select date_trunc('second', posted_at) as ts, sum(qty) as qty
        from ticket_sales where qty is not null group by 1)"""
    holdout_sql = f"from {per_second_sql} where ts >= '2025-01-31'"
    assert_same_keys(
        db, "select ts, actual from result where isfinite(forecast)", holdout_sql
    )
    if data_dir == tiny_dir:
        training_mean = scalar(
            db, f"select avg(qty) from {per_second_sql} where ts < '2025-01-31'"
        )
        assert (
            scalar(
                db,
                f"select {ERROR_RATIO_SQL} from (select *, actual as qty, {training_mean} as mean from result)",
            )
            < 0.9
        )
