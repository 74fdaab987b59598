"""Test forecaster properties on synthetic time series."""

import math
import random
from dataclasses import replace
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from matinee.operators.calendar import Period, calendar_days
from matinee.operators.forecast import (
    Evaluation,
    ForecastSpec,
    ModelStore,
    history,
    model,
    publish_model,
    register_forecast_function,
    shared_features,
)
from matinee.operators.forecast.training import retrain_changed
from matinee.sources.inputs import create_literal_df
from tests.helpers import physical_plan, to_sorted_tuples

START = date(2024, 1, 1)
WEEKLY_PATTERN = (10, 10, 12, 15, 30, 50, 40)
SPEC = ForecastSpec("day", "sold", "site", frequency="1 day", on_error="skip")


def make_daily_series(site, values):
    return [(site, START + timedelta(n), value) for n, value in enumerate(values)]


def make_noisy_weekly_series(site, days=140, level=1.0):
    rng = random.Random(site)
    return make_daily_series(
        site,
        [level * WEEKLY_PATTERN[n % 7] * rng.uniform(0.95, 1.05) for n in range(days)],
    )


EDGE_CASE_SERIES = [
    *make_daily_series("constant", [1e15 + 0.125] * 30),
    *make_daily_series("zero", [0.0] * 30),
    *make_daily_series("negative", [-5.0, -7.0, 3.0, -6.0] * 8),
    *make_daily_series("two", [1.0, None, math.nan, math.inf, 9.0]),
    *make_daily_series(None, [4.0, 5.0, 6.0]),
    ("far apart", date(1, 1, 1), 1.0),
    ("far apart", date(9000, 1, 1), 1e9),
    *make_daily_series("one", [3.0, None]),
    ("undated", None, 1.0),
    ("undated", None, 2.0),
    *make_daily_series("repeated", [1.0, 2.0, 3.0]) * 2,
    *make_daily_series("vast", [1.0, 1e300]),
]


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path))


@pytest.fixture
def table(spark):
    return lambda rows: create_literal_df(
        spark, rows, "site string, day date, sold double"
    )


@pytest.mark.parametrize("method", ["fast", "BEST"])
def test_edge_case_series_are_trained_or_skipped_with_reason(store, table, method):
    trained_model = store.train(
        "odd",
        table(EDGE_CASE_SERIES),
        replace(SPEC, method=method, evaluation=Evaluation(horizon=3)),
    )
    assert {
        row.site: row.message
        for row in trained_model.training_log().where("status = 'skipped'").collect()
    } == {
        "one": history.TOO_FEW_OBSERVATIONS,
        "undated": history.TOO_FEW_OBSERVATIONS,
        "repeated": history.DUPLICATE_TIMESTAMPS,
        "vast": history.VALUES_TOO_LARGE,
    }
    rows = trained_model.forecast(400).collect()
    assert {row.site for row in rows} == {
        "constant",
        "zero",
        "negative",
        "two",
        None,
        "far apart",
    }
    assert all(
        -math.inf < row.lower_bound <= row.forecast <= row.upper_bound < math.inf
        for row in rows
    )
    assert {row.site for row in rows if row.lower_bound < 0} == {"negative"}
    assert {row.forecast for row in rows if row.site in ("constant", "zero")} == {
        1e15 + 0.125,
        0.0,
    }
    assert {
        row.score
        for row in trained_model.feature_importance()
        .where("site = 'constant'")
        .collect()
    } == {0.0}


@pytest.mark.parametrize("method", ["fast", "best"])
def test_forecast_is_independent_of_row_order_and_other_series(
    spark, store, table, monkeypatch, method
):
    monkeypatch.setattr(history, "task_count", lambda _: 1)
    spec = replace(SPEC, method=method)
    series_rows = make_noisy_weekly_series("own")
    all_rows = [
        *series_rows,
        *EDGE_CASE_SERIES,
        *(
            row
            for n in range(20)
            for row in make_noisy_weekly_series(f"other {n}", 30 + 40 * n)
        ),
    ]
    random.Random(1).shuffle(all_rows)
    baseline_df = store.train("alone", table(series_rows), spec).forecast(14)
    assert to_sorted_tuples(baseline_df) == to_sorted_tuples(
        store.train("crowd", table(all_rows), spec).forecast(14).where("site = 'own'")
    )
    assert [row[2] for row in to_sorted_tuples(baseline_df)] == pytest.approx(
        WEEKLY_PATTERN * 2, rel=0.08
    )


@pytest.mark.parametrize("method", ["fast", "best"])
def test_forecast_extrapolates_trend_and_recent_level_shift(store, table, method):
    rows = make_daily_series(
        "rising", [100.0 + n for n in range(200)]
    ) + make_daily_series("doubled", [50.0] * 350 + [100.0] * 50)
    forecast_df = store.train("m", table(rows), replace(SPEC, method=method)).forecast(
        14
    )
    means = dict(forecast_df.groupBy("site").avg("forecast").collect())
    assert means == pytest.approx({"rising": 306.5, "doubled": 100}, rel=0.06)


def test_predict_uses_features_and_ignores_supplied_target(spark, store):
    rng = random.Random(2)
    schema = "day date, sold double, weather string, price double"
    rows = []
    for n in range(300):
        weather = rng.choice(["rain", "sun", None])
        price = rng.uniform(5, 15)
        rows.append(
            (
                START + timedelta(n),
                (2_000 if weather == "rain" else 1_000) / price,
                weather,
                price,
            )
        )
    trained_model = store.train(
        "m", create_literal_df(spark, rows, schema), ForecastSpec("day", "sold")
    )
    cases = [("rain", 6.0), ("sun", 6.0), ("sun", 14.0), ("hail", None)]

    def predict(target):
        future_rows = [
            (date(2024, 11, 1 + n), target, *case) for n, case in enumerate(cases)
        ]
        return [
            row[1]
            for row in to_sorted_tuples(
                trained_model.predict(create_literal_df(spark, future_rows, schema))
            )
        ]

    assert predict(None) == predict(1e9)
    assert predict(None)[:3] == pytest.approx(
        [2_000 / 6, 1_000 / 6, 1_000 / 14], rel=0.1
    )
    assert 60 < predict(None)[3] < 400
    top_features_df = trained_model.feature_importance().where("feature_rank <= 2")
    assert {row.feature for row in top_features_df.collect()} == {"weather", "price"}
    with pytest.raises(ValueError, match="needs future values"):
        trained_model.forecast(3)
    with pytest.raises(ValueError, match="lack the columns"):
        trained_model.predict(create_literal_df(spark, rows, schema).drop("price"))


def test_shared_calendar_matches_prejoined_features(spark, store, table, monkeypatch):
    train_df = table(make_noisy_weekly_series("a") + make_noisy_weekly_series("b", 30))
    spec = replace(SPEC, method="best", evaluation=Evaluation())
    calendar_df = calendar_days(spark, Period.starting(START + timedelta(3), 130))
    joined_df = train_df.join(
        calendar_df.withColumnRenamed("date_value", "day"), "day", "left"
    )
    expected = to_sorted_tuples(store.train("joined", joined_df, spec).backtest())
    assert (
        to_sorted_tuples(store.train("shared", train_df, spec, calendar_df).backtest())
        == expected
    )
    monkeypatch.setattr(shared_features, "MAX_DAYS", 100)
    assert (
        to_sorted_tuples(store.train("long", train_df, spec, calendar_df).backtest())
        == expected
    )


def test_calendar_change_retrains_series_only_if_its_dates_are_affected(
    spark, store, table
):
    train_df = table(make_noisy_weekly_series("a"))
    period = Period.starting(START, 140)
    initial_model = store.train("m", train_df, SPEC, calendar_days(spark, period))
    extended_model = store.refresh(
        "m", train_df, calendar_days(spark, Period.starting(START, 141))
    )
    assert extended_model.changes_since(initial_model).first().refresh_action == "kept"
    holiday_model = store.refresh(
        "m", train_df, calendar_days(spark, period, holidays=[2])
    )
    assert (
        holiday_model.changes_since(initial_model).first().refresh_action == "retrained"
    )
    with pytest.raises(ValueError, match="lacks the columns"):
        store.refresh("m", train_df)


def test_predict_respects_on_error_for_unknown_series(store, table):
    train_df = table(make_noisy_weekly_series("known"))
    scoring_df = table([("known", START, None), ("unknown", START, None)])
    assert [
        row.site
        for row in store.train("m", train_df, SPEC).predict(scoring_df).collect()
    ] == ["known"]
    with pytest.raises(Exception, match='no model for the series {"site":"unknown"}'):
        store.train("m", train_df, replace(SPEC, on_error="abort")).predict(
            scoring_df
        ).collect()


def test_frequency_is_inferred_per_series_from_most_common_step(spark, store):
    origin = datetime(2024, 3, 9, 20)
    timestamps_by_site = {
        "hourly": [origin + timedelta(hours=n) for n in (0, 1, 2, 4, 5)],
        "tied": [origin + timedelta(n) for n in (0, 14, 21)],
        "monthly": [datetime(2023, month, 15) for month in (9, 10, 11, 12)],
        "ends": [datetime(2023, 9, 30), datetime(2023, 10, 31), datetime(2023, 11, 30)],
    }
    rows = [
        (site, ts, 1)
        for site, timestamps in timestamps_by_site.items()
        for ts in timestamps
    ] + [("tied", origin + timedelta(1), None)]
    rows = create_literal_df(spark, rows, "site string, ts timestamp_ntz, n int")
    trained_model = store.train("m", rows, ForecastSpec("ts", "n", "site"))
    assert [row[:2] for row in to_sorted_tuples(trained_model.forecast(2))] == [
        ("ends", datetime(2023, 12, 31)),
        ("ends", datetime(2024, 1, 31)),
        ("hourly", datetime(2024, 3, 10, 2)),
        ("hourly", datetime(2024, 3, 10, 3)),
        ("monthly", datetime(2024, 1, 15)),
        ("monthly", datetime(2024, 2, 15)),
        ("tied", datetime(2024, 4, 6, 20)),
        ("tied", datetime(2024, 4, 13, 20)),
    ]
    register_forecast_function(spark)
    sql_args = "input_data => table({rows}), series_column => 'site', timestamp_column => 'ts', target_column => 'n'"
    sql_forecast_df = spark.sql(
        f"select * from forecast({sql_args}, periods => 2)", rows=rows
    )
    assert to_sorted_tuples(sql_forecast_df) == to_sorted_tuples(
        trained_model.forecast(2)
    )
    saved_model = store.save(
        "s", spark.sql(f"select * from forecast_train({sql_args})", rows=rows)
    )
    assert saved_model.spec == trained_model.spec and sorted(
        saved_model.table.collect()
    ) == sorted(trained_model.table.collect())


@pytest.mark.parametrize("distributed", [False, True])
def test_long_series_is_trained_on_all_observations(
    spark, store, monkeypatch, distributed
):
    monkeypatch.setattr(model, "ROWS_PER_ARRAY", 500)
    per_second_df = spark.range(102_001).selectExpr(
        "timestamp_ntz'1969-12-31' + interval '1' second * id as ts",
        "pmod(hash(id), 2) as promo",
        "string(pmod(hash(-id), 100)) as till",
        "10d + 90 * promo + int(till) / 10 as n",
    )
    is_training = expr("ts <= timestamp_ntz'1969-12-31' + interval '100000' second")
    store.train(
        "m",
        per_second_df.where(is_training),
        ForecastSpec("ts", "n", evaluation=Evaluation(), distributed=distributed),
    )
    trained_model = store.load("m")
    log = trained_model.training_log().first()
    assert (log.n_observations, log.step) == (100_001, timedelta(seconds=1))
    predictions_df = trained_model.predict(
        per_second_df.where(~is_training), keep=["n"]
    )
    count, mae, coverage = predictions_df.selectExpr(
        "count(*)",
        "avg(abs(forecast - n))",
        "avg(int(n between lower_bound and upper_bound))",
    ).first()
    assert count == 2_000 and mae < 0.5 and coverage > 0.9
    assert (
        trained_model.backtest().join(per_second_df, "ts").where("actual = n").count()
        == 90
    )
    assert trained_model.evaluation_metrics().first().mae == pytest.approx(mae, rel=0.5)
    assert (
        trained_model.feature_importance().where("feature_rank = 1").first().feature
        == "promo"
    )


def test_backtest_matches_model_trained_at_cutoff(store, table):
    history_df = table(
        make_noisy_weekly_series("a") + make_noisy_weekly_series("ended", 50)
    )
    cutoff = START + timedelta(99)
    evaluated_model = store.train(
        "m",
        history_df,
        replace(SPEC, evaluation=Evaluation(horizon=10, cutoffs=[cutoff])),
    )
    expected_df = (
        store.train("p", history_df.where(col("day") <= cutoff), SPEC)
        .forecast(10)
        .where("site = 'a'")
    )
    assert to_sorted_tuples(
        evaluated_model.backtest().drop("cutoff", "actual")
    ) == to_sorted_tuples(expected_df)
    backtest_pdf, (metrics,) = (
        evaluated_model.backtest().toPandas(),
        evaluated_model.evaluation_metrics().collect(),
    )
    assert metrics.n_points == 10
    assert metrics.mape == pytest.approx(
        np.mean(abs(backtest_pdf.forecast / backtest_pdf.actual - 1))
    )
    with pytest.raises(ValueError, match="without an evaluation"):
        store.load("p").backtest()


def test_refresh_fits_only_changed_series_and_matches_full_retrain(store, table):
    initial_rows = (
        make_noisy_weekly_series("same")
        + make_noisy_weekly_series("late", 100)
        + make_daily_series("new", [1.0])
        + make_noisy_weekly_series("gone")
    )
    updated_rows = (
        make_noisy_weekly_series("same")
        + make_noisy_weekly_series("late", 101)
        + make_daily_series("new", [1.0, 2.0])
        + make_daily_series("tiny", [1.0])
    )
    initial_model = store.train("m", table(initial_rows), SPEC)
    refreshed_model = store.refresh("m", table(updated_rows))
    assert to_sorted_tuples(refreshed_model.forecast(5)) == to_sorted_tuples(
        store.train("afresh", table(updated_rows), SPEC).forecast(5)
    )
    actions = {
        row.site: row.refresh_action
        for row in refreshed_model.changes_since(initial_model).collect()
    }
    assert actions == {
        "same": "kept",
        "late": "retrained",
        "new": "new",
        "tiny": "skipped",
        "gone": "dropped",
    }
    sentinel_df = initial_model.table.withColumn(
        "n_observations", lit(-1).cast("bigint")
    )
    merged_df = retrain_changed(sentinel_df, table(updated_rows), initial_model.spec)
    assert [
        row.series.site for row in merged_df.where("n_observations = -1").collect()
    ] == ["same"]


def test_store_overwrites_only_named_model_and_persists_across_sessions(
    spark, store, table, tmp_path
):
    expected = to_sorted_tuples(
        store.train("kept", table(make_noisy_weekly_series("a")), SPEC).forecast(3)
    )
    store.train("replaced", table(make_noisy_weekly_series("old")), SPEC)
    store.train(
        "replaced",
        table(make_noisy_weekly_series("new", 20) + make_daily_series("one", [1.0])),
        replace(SPEC, method="best"),
    )
    with pytest.raises(Exception, match="Cannot train"):
        store.train(
            "kept",
            table(make_daily_series("one", [1.0])),
            replace(SPEC, on_error="abort"),
        )
    reopened_store = ModelStore(spark.newSession(), str(tmp_path))
    assert to_sorted_tuples(reopened_store.load("kept").forecast(3)) == expected
    assert to_sorted_tuples(reopened_store.catalog()) == [
        ("kept", "fast", 1, 0, 140, START, START + timedelta(139)),
        ("replaced", "best", 1, 1, 20, START, START + timedelta(19)),
    ]


def test_table_function_accepts_single_series_and_bound_parameters(spark, store):
    monthly_df = create_literal_df(
        spark,
        [(date(2023, month, 1), month**2) for month in range(1, 13)],
        "`the month` date, n int",
    )
    monthly_df.createOrReplaceTempView("monthly")
    register_forecast_function(spark, "outlook")
    query_template = """select * from outlook(input_data => table({}), timestamp_column => 'the month', target_column => 'n',
        frequency => '1 month', periods => :periods, prediction_interval => 0.5, method => 'best')"""
    expected_df = store.train(
        "m",
        monthly_df,
        ForecastSpec("the month", "n", frequency="1 month", method="best"),
    ).forecast(3, 0.5)
    assert to_sorted_tuples(
        spark.sql(query_template.format("monthly"), {"periods": 3})
    ) == [row[:4] for row in to_sorted_tuples(expected_df)]
    with pytest.raises(Exception, match="fewer than two"):
        spark.sql(
            query_template.format("select * from monthly where n = 1"), {"periods": 3}
        ).collect()


@pytest.mark.parametrize("series", [["site"], []])
def test_published_model_is_queryable_from_sql(spark, store, table, series):
    spec = replace(SPEC, series=series, features=[], evaluation=Evaluation(horizon=7))
    trained_model = store.train("shops", table(make_noisy_weekly_series("a")), spec)
    publish_model(trained_model, "shops")
    narrow_interval_df = spark.sql(
        "select * from shops_forecast(prediction_interval => :width, periods => 3)",
        {"width": 0.25},
    )
    assert to_sorted_tuples(narrow_interval_df) == to_sorted_tuples(
        trained_model.forecast(3, 0.25)
    )
    assert "NestedLoop" not in physical_plan(narrow_interval_df)
    assert to_sorted_tuples(
        spark.sql("select * from shops_forecast(2)")
    ) == to_sorted_tuples(trained_model.forecast(2))
    scoring_df = table(
        [*make_noisy_weekly_series("a", 200), ("a", None, 1.0), ("b", START, None)]
    )
    predictions_df = spark.sql(
        "select * from shops_predict(input_data => table({asked}))", asked=scoring_df
    )
    assert to_sorted_tuples(predictions_df) == to_sorted_tuples(
        trained_model.predict(scoring_df)
    )
    assert spark.sql("select n_points from shops_evaluation_metrics").first()[0] == 21


@pytest.mark.parametrize("interval", [0, 1, 95, -0.5, math.nan])
def test_prediction_interval_must_be_strictly_between_0_and_1(table, interval):
    with pytest.raises(ValueError, match="strictly between"):
        model.z_score(interval)


@pytest.mark.parametrize(
    "change",
    [
        {"method": "quick"},
        {"frequency": "0 days"},
        {"on_error": "ignore"},
        {"target": "site"},
        {"timestamp": "sold"},
        {"features": ["sold"]},
        {"features": ["absent"]},
        {"clock_features": False},
        {"distributed": True},
    ],
)
def test_invalid_spec_is_rejected_before_training(store, table, change):
    with pytest.raises(ValueError):
        store.train("m", table([]), replace(SPEC, **change))


def test_store_rejects_path_traversal_in_model_name(store):
    with pytest.raises(ValueError, match="model name"):
        store.load("../elsewhere")


def test_sql_trains_and_scores_across_arrow_batches_without_collect_list(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    series_keys = [
        ("a", None),
        (None, "a"),
        (None, None),
        *((f"site {n}", "main") for n in range(20)),
    ]
    sales_rows = [
        (*key, *row[1:])
        for key in series_keys
        for row in [*make_noisy_weekly_series(str(key), 70), (None, None, 1.0)]
    ]
    sales_df = create_literal_df(
        session, sales_rows, "site string, hall string, day date, sold double"
    )
    sales_df.createOrReplaceTempView("halls")
    register_forecast_function(session)
    model_df = session.sql(
        """select * from forecast_train(input_data => table(halls),
        series_column => array('site', 'hall'), timestamp_column => 'day', target_column => 'sold')"""
    )
    store = ModelStore(session, str(tmp_path))
    publish_model(store.save("in_sql", model_df), "in_sql")
    predictions_df = session.sql(
        "select * from in_sql_predict(input_data => table(halls))"
    )
    reference_model = store.train(
        "direct", sales_df, ForecastSpec("day", "sold", ["site", "hall"])
    )
    assert to_sorted_tuples(predictions_df) == to_sorted_tuples(
        reference_model.predict(sales_df)
    )
    assert "collect_list" not in physical_plan(model_df) + physical_plan(predictions_df)
