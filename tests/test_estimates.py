"""Check jobs that use approximation, random sampling or iterative fitting against exact results."""

from datetime import date, timedelta

import numpy as np
import pytest

from matinee.operators.day_factors import day_factors
from matinee.plans import predictions, reviews, sales, series
from matinee.sources.inputs import create_literal_df
from tests.helpers import assert_same_keys, connect_duckdb, scalar, to_sorted_tuples


def assert_quantiles(rows, exact_rows, probabilities):
    """Assert that counts match and approximate quantiles are within the rank error tolerance.

    ``rows`` holds ``(*keys, count, *estimates)`` and ``exact_rows`` holds ``(*keys, sorted_values)``.
    """
    values_by_key = {row[:-1]: np.array(row[-1]) for row in exact_rows}
    assert len(rows) == len(values_by_key) > 0
    for row in rows:
        values = values_by_key[row[: -len(probabilities) - 1]]
        assert row[-len(probabilities) - 1] == len(values)
        for probability, estimate in zip(probabilities, row[-len(probabilities) :]):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - probability * len(values)).min()
                <= 0.001 * len(values) + 1
            )


def test_demand_quantiles(spark, data_dir):
    exact = connect_duckdb(data_dir).execute(
        """
        select ticket_type, isodow(ticket_date), is_school_holiday_week, list(qty order by qty)
        from observations join calendar_days on date_value = ticket_date group by all"""
    )
    assert_quantiles(
        to_sorted_tuples(series.daily_demand_quantiles(spark, data_dir)),
        exact.fetchall(),
        [0.5, 0.9, 0.99],
    )


def test_error_quantiles(spark, data_dir):
    exact = connect_duckdb(data_dir).execute(
        "select model_name, ticket_type, list_sort(list(actual - forecast)) from scored_predictions group by all"
    )
    rows = to_sorted_tuples(predictions.prediction_error_quantiles(spark, data_dir))
    assert_quantiles(rows, exact.fetchall(), [0.025, 0.375, 0.625, 0.975])


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_approximate_distinct_customer_counts(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    exact = connect_duckdb(input_dir).sql(
        """
        select if(grouping(cinema_id) = 1, 'chain', 'cinema'), cinema_id, count(*),
            count(distinct customer), count(distinct customer) filter (sentiment <= 0)
        from (select *, nullif(lower(trim(email, ' ')), '') as customer from review_archive)
        group by rollup (cinema_id) having grouping(cinema_id) = 1 or cinema_id is not null"""
    )
    estimated_rows = to_sorted_tuples(
        reviews.distinct_customers_estimate(spark, input_dir)
    )
    for actual, expected in zip(
        estimated_rows, to_sorted_tuples(exact.to_arrow_table()), strict=True
    ):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=0.03
        )


def test_random_draws_are_uniform_and_deterministic_per_seed(spark, small_dir):
    runs = {
        f"run_{n}": sales.series_random_draw(spark, small_dir, seed)
        for n, seed in enumerate([0, 0, 1])
    }
    db = connect_duckdb(small_dir, **runs)
    keys_sql = "select distinct cinema_id, ticket_date, ticket_type from ticket_sales"
    assert_same_keys(
        db,
        "select #1, #2, #3 from run_0",
        f"from ({keys_sql}) where columns(*) is not null",
    )
    assert_same_keys(db, "from run_0", "from run_1")
    assert scalar(db, "select count(*) from run_0 natural join run_2") < 0.02 * scalar(
        db, "select count(*) from run_0"
    )
    draws_by_type = db.execute(
        "select ticket_type, low, high, list(draw) from run_0 group by all"
    )
    for ticket_type, low, high, draws in draws_by_type.fetchall():
        assert (low, high) == sales.BASE_TAKINGS.get(ticket_type, (None, None))
        assert set(draws) == ({None} if low is None else set(range(low, high + 1)))
        if low is not None:
            ecdf = np.bincount(np.array(draws) - low).cumsum() / len(draws)
            assert ecdf == pytest.approx(
                np.arange(1, len(ecdf) + 1) / len(ecdf), abs=2 / len(draws) ** 0.5
            )


def assert_reproduces_totals(observations, factors):
    """Assert that the factors reproduce daily totals when each site's level is fitted to its own total."""
    observations = observations.merge(factors[["kind", "day", "day_factor"]])
    by_site = observations.groupby(["kind", "site"])
    observations["fitted"] = (
        observations.day_factor
        * by_site.qty.transform("sum")
        / by_site.day_factor.transform("sum")
    )
    daily_totals = observations.groupby(["kind", "day"]).agg(
        fitted=("fitted", "sum"), qty=("qty", "sum"), n=("qty", "size")
    )
    factors = factors.set_index(["kind", "day"]).sort_index()
    assert daily_totals.fitted.tolist() == pytest.approx(
        daily_totals.qty.tolist(), rel=1e-10
    )
    assert (daily_totals.qty.tolist(), daily_totals.n.tolist()) == (
        factors.qty.tolist(),
        factors.n_sites.tolist(),
    )


def test_day_factors_reproduce_daily_totals(spark, data_dir):
    factors = series.demand_level_day_factors(spark, data_dir).toPandas()
    factors.columns = ["kind", "day", "n_sites", "qty", "day_factor"]
    observations = (
        connect_duckdb(data_dir)
        .sql("from observations as cells(site, kind, day, qty) where qty > 0")
        .to_arrow_table()
    )
    assert_reproduces_totals(observations.to_pandas(), factors)
    assert np.allclose(factors.groupby("kind").day_factor.mean(), 1)


def test_day_factors_are_exact_for_sparsely_connected_and_disconnected_sites(spark):
    rng = np.random.default_rng(5)
    start = date(2024, 1, 1)
    true_factors = rng.integers(1, 1_000, 130)
    connected_pairs = [
        (site, day) for site in range(30) for day in range(4 * site, 4 * site + 5)
    ]
    disconnected_pairs = [(site, day) for site in (40, 41) for day in range(125, 130)]
    rows = [
        (
            "a",
            site,
            start + timedelta(day),
            int(true_factors[day]) * (1 + site % 7) ** 3,
        )
        for site, day in connected_pairs + disconnected_pairs
    ]
    observations_df = create_literal_df(
        spark, rows, "kind string, site int, day date, qty bigint"
    )
    factors = (
        day_factors(observations_df, "kind", "site", "day", "qty")
        .toPandas()
        .sort_values("day")
    )
    expected = [
        *(true_factors[:121] / true_factors[:121].mean()),
        *(true_factors[125:] / true_factors[125:].mean()),
    ]
    assert factors.day_factor.tolist() == pytest.approx(expected, rel=1e-8)
    assert_reproduces_totals(observations_df.toPandas(), factors)


def test_day_factors_are_unchanged_when_groups_are_batched(spark, monkeypatch):
    observations_df = spark.range(360).selectExpr(
        "id % 12 as kind",
        "id div 120 as site",
        "date_from_unix_date(int(id div 12 % 10)) as day",
        "1 + id % 7 as qty",
    )
    unbatched = (
        day_factors(observations_df, "kind", "site", "day", "qty")
        .toPandas()
        .sort_values(["kind", "day"])
    )
    monkeypatch.setattr("matinee.operators.day_factors.MAX_DAY_ROWS", 50)
    batched = (
        day_factors(observations_df, "kind", "site", "day", "qty")
        .toPandas()
        .sort_values(["kind", "day"])
    )
    assert len(unbatched) == 120 and list(batched.day_factor) == pytest.approx(
        list(unbatched.day_factor)
    )
