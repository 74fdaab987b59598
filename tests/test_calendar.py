"""Test periods, time windows and time series densification."""

from datetime import date, timedelta

import pytest

from matinee.operators.calendar import Period, TimeSplit, filter_recent
from matinee.operators.series import densify
from matinee.plans import sales, series
from matinee.sources.inputs import create_literal_df
from tests.helpers import to_sorted_tuples


def test_time_split_on_leap_day_has_no_gap_or_overlap():
    assert TimeSplit.at(date(2024, 2, 29)) == (
        (date(2022, 2, 28), date(2024, 1, 30)),
        (date(2024, 1, 31), date(2024, 3, 30)),
    )


@pytest.mark.parametrize(
    ("days", "parts", "lengths"), [(10, 3, [3, 3, 4]), (2, 5, [1, 1]), (1, 1, [1])]
)
def test_splitting_period_preserves_all_days(days, parts, lengths):
    periods = Period.starting(date(2024, 1, 1), days).cut(parts)
    assert [(period.last - period.first).days + 1 for period in periods] == lengths
    assert periods[-1].last == date(2024, 1, days)


def test_period_supports_minimum_date(spark):
    period = Period(date(1, 1, 1), date(1, 1, 2))
    assert to_sorted_tuples(
        spark.range(1)
        .select(period.each_day().alias("day"))
        .filter(period.holds("day"))
    ) == list(zip(period))


def test_filter_recent_defaults_to_current_date(spark):
    df = create_literal_df(
        spark,
        [(n, date.today() + timedelta(n)) for n in (-70, -50, 400)],
        "n int, day date",
    )
    assert [n for n, _ in to_sorted_tuples(filter_recent(df, "day", 60))] == [-50, 400]


def test_densify_keeps_listed_keys_and_leaves_gaps_null(spark):
    days = [date(2024, 1, n) for n in range(1, 6)]
    observed = [
        ("a", days[0], 9),
        ("a", days[2], 0),
        ("a", days[4], 9),
        ("unlisted", days[1], 1),
        (None, days[3], 2),
    ]
    keys = create_literal_df(spark, [("a",), ("idle",), (None,)], "key string")
    dense_df = densify(
        create_literal_df(spark, observed, "key string, day date, n int"),
        keys,
        "day",
        Period(days[1], days[3]),
    )
    assert [row[2] for row in to_sorted_tuples(dense_df)] == [
        None,
        0,
        None,
        None,
        None,
        None,
        None,
        None,
        2,
    ]


def test_calendar_dimension_uses_given_range_and_overwrites_existing_table(
    spark, tiny_dir, tmp_path
):
    sales.calendar_dimension_build(spark, tiny_dir, str(tmp_path))
    calendar_df = sales.calendar_dimension_build(
        spark, tiny_dir, str(tmp_path), start=date(2021, 1, 3), days=1
    )
    assert to_sorted_tuples(calendar_df)[0] == (
        date(2021, 1, 3),
        2021,
        1,
        "Jan",
        3,
        "7",
        "Sun",
        53,
        3,
        1,
        "Adult",
    )
    assert calendar_df.count() == 3


def test_split_registers_training_and_scoring_views(spark, tiny_dir):
    n_series = series.train_score_split(spark, tiny_dir).count() // 762
    assert spark.table("cinema_training").count() == 702 * n_series
    assert spark.table("cinema_scoring").count() == 60 * n_series


def test_query_parameters_prevent_sql_injection(spark, awkward_dir):
    assert (
        sales.sql_views_with_parameters(
            spark, awkward_dir, "Senior' or 'a' = 'a"
        ).count()
        == 0
    )
    assert sales.sql_views_with_parameters(spark, awkward_dir, "O'Pass").count() > 0
