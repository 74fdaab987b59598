"""Test that forecast jobs scale by adding tasks instead of growing task size. All sales data is synthetic."""

import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from matinee.operators import distribution
from matinee.operators.calendar import Period, calendar_days
from matinee.operators.forecast import ForecastSpec, ModelStore, model, training
from matinee.operators.forecast.history import pack_histories
from matinee.operators.series import to_partitioned_series
from matinee.plans import jobs
from matinee.plans.chain import CALENDAR, Workspace
from matinee.sources.tables import StoredTable
from tests.awkward_tables import write_tables
from tests.helpers import physical_plan, to_sorted_tuples

CINEMA_DAYS = [
    (cinema, date(2025, 1, 1) + timedelta(n))
    for cinema in range(100)
    for n in range(30)
]
SKEWED_CINEMA_DAYS = CINEMA_DAYS + CINEMA_DAYS[:1] * 1_000
ROWS_PER_TASK = 20
MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def write_sales(output_dir, cinema_days):
    price = Decimal("8.00")
    tables = {
        "ticket_types": [("Adult", price)],
        "ticket_sales": [
            (*key, "Adult", 1, price, datetime(2025, 1, 31)) for key in cinema_days
        ],
        "kiosk_sales": [(*key, "Nachos", 1) for key in cinema_days],
        "kiosk_plan": [(*key, "Nachos", price, "none") for key in cinema_days],
    }
    return write_tables(output_dir, tables)


@pytest.fixture(scope="module")
def sales_dir(tmp_path_factory):
    return write_sales(tmp_path_factory.mktemp("sales"), CINEMA_DAYS)


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    return write_sales(tmp_path_factory.mktemp("busy"), SKEWED_CINEMA_DAYS)


def shuffle_partition_counts(plan):
    return [
        int(count)
        for count in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
    ]


def make_site_days(spark, n_sites, n_days):
    columns = (
        f"nullif(id % {n_sites}, 0) as site",
        f"date_from_unix_date(int(id div {n_sites})) as day",
        "id as sold",
    )
    return spark.range(n_sites * n_days).selectExpr(*columns)


def make_skewed_site_days(spark, *measures):
    """Create 3,000 rows where every other row has the same hot key: a null site on a single day."""
    keys = "if(id % 2 = 0, null, id) as site", "date_from_unix_date(int(id % 2)) as day"
    return spark.range(0, 3_000, 1, 10).selectExpr(*keys, *measures)


@pytest.fixture
def packing_plan(spark, sales_dir, monkeypatch):
    """Lower ROWS_PER_TASK and return a function that captures the plan when a job first packs cinema histories."""

    def raise_with_plan(df, spec):
        packed_df = pack_histories(df, spec)
        if "cinema_id" in spec.series:
            raise InterruptedError(physical_plan(packed_df))
        return packed_df

    def get_packing_plan(job, data_dir=sales_dir):
        with pytest.raises(InterruptedError) as exc_info:
            jobs()[job](spark, data_dir)
        return str(exc_info.value)

    monkeypatch.setattr(distribution, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(training, "pack_histories", raise_with_plan)
    return get_packing_plan


@pytest.mark.parametrize(
    "job",
    [
        "cinema_forecast_fast",
        "forecast_training_log",
        "forecast_feature_importance",
        "forecast_holiday_scenario",
        "forecast_horizon_intervals",
        "forecast_model_catalog",
        "forecast_retrain_changed",
        "forecast_backtest",
        "forecast_at_own_step",
    ],
)
def test_daily_aggregation_and_packing_partitions_scale_with_row_count(
    packing_plan, job
):
    plan = packing_plan(job)
    assert shuffle_partition_counts(plan) == [len(CINEMA_DAYS) // ROWS_PER_TASK] * 2
    assert "Aggregate" not in plan.rpartition("Exchange hashpartitioning")[2]


def test_daily_sums_are_independent_of_task_size(spark, awkward_dir, monkeypatch):
    expected = to_sorted_tuples(Workspace(spark, awkward_dir).observations(CALENDAR))
    monkeypatch.setattr(distribution, "ROWS_PER_TASK", len(expected) // 4)
    observations_df = Workspace(spark, awkward_dir).observations(CALENDAR)
    assert (
        "REPARTITION_BY_NUM" in physical_plan(observations_df)
        and to_sorted_tuples(observations_df) == expected
    )


def test_low_cardinality_grouping_skips_repartition(spark, monkeypatch):
    monkeypatch.setattr(distribution, "ROWS_PER_TASK", 100)
    df = spark.range(3_000).selectExpr("id % 100 as key")
    assert distribution.repartition_for_grouping(df, ["key"]) is df


def test_high_cardinality_grouping_splits_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(distribution, "ROWS_PER_TASK", 100)
    df = spark.range(0, 3_000, 1, 30).selectExpr("if(id % 2 = 0, null, id) as key")
    repartitioned_df = distribution.repartition_for_grouping(df, ["key"])
    assert (
        max(
            row["count"]
            for row in repartitioned_df.groupBy(spark_partition_id()).count().collect()
        )
        < 500
    )
    assert to_sorted_tuples(
        repartitioned_df.groupBy("key").count()
    ) == to_sorted_tuples(df.groupBy("key").count())


@pytest.mark.parametrize(
    "job",
    [
        "forecast_training_log",
        "forecast_horizon_intervals",
        "forecast_model_catalog",
        "forecast_backtest",
        "forecast_at_own_step",
    ],
)
def test_shuffle_partitions_scale_with_row_count_under_skew(
    packing_plan, busy_dir, job
):
    assert (
        shuffle_partition_counts(packing_plan(job, busy_dir))
        == [len(SKEWED_CINEMA_DAYS) // ROWS_PER_TASK] * 3
    )


def test_kiosk_shuffle_partitions_scale_with_both_inputs_under_skew(
    packing_plan, busy_dir
):
    assert (
        shuffle_partition_counts(packing_plan("kiosk_demand_forecast", busy_dir))
        == [2 * len(SKEWED_CINEMA_DAYS) // ROWS_PER_TASK] * 5
    )


@pytest.mark.parametrize("kind", ["bigint", "decimal(10, 2)"])
def test_merging_partial_sums_preserves_values_and_schema(spark, monkeypatch, kind):
    monkeypatch.setattr(distribution, "ROWS_PER_TASK", 300)
    df = make_skewed_site_days(spark, f"cast(nullif(id % 7, 0) / 3 as {kind}) as sold")
    expected_df = (
        df.dropna(subset="sold").groupBy("site", "day").agg(F.sum("sold").alias("sold"))
    )
    actual_df = to_partitioned_series(df, ["site"], "day", "sold")
    assert shuffle_partition_counts(physical_plan(actual_df)) == [10, 10]
    assert actual_df.schema == expected_df.schema and to_sorted_tuples(
        actual_df
    ) == to_sorted_tuples(expected_df)


def test_merging_partial_histories_preserves_counts_and_features(spark, monkeypatch):
    df = make_skewed_site_days(spark, "nullif(id % 7, 0) as sold", "id as price")
    spec = ForecastSpec("day", "sold", "site", on_duplicate="sum").resolved(df.schema)
    flatten_exprs = "series.site", "* except (series)"
    expected = to_sorted_tuples(pack_histories(df, spec).selectExpr(*flatten_exprs))
    monkeypatch.setattr(distribution, "ROWS_PER_TASK", 300)
    assert (
        list(spec.features) == ["price"]
        and to_sorted_tuples(pack_histories(df, spec).selectExpr(*flatten_exprs))
        == expected
    )


def test_kiosk_forecasts_are_independent_of_hot_key_splitting(
    spark, busy_dir, monkeypatch
):
    expected = to_sorted_tuples(
        jobs()["kiosk_demand_forecast"](spark, busy_dir, today=date(2025, 2, 14))
    )
    monkeypatch.setattr(distribution, "ROWS_PER_TASK", 500)
    assert (
        expected
        and to_sorted_tuples(
            jobs()["kiosk_demand_forecast"](spark, busy_dir, today=date(2025, 2, 14))
        )
        == expected
    )


@pytest.mark.parametrize("rows_per_array", [1_000, 30])
def test_prediction_partitions_scale_with_request_count(
    spark, tmp_path, monkeypatch, rows_per_array
):
    trained_model = ModelStore(spark, str(tmp_path)).train(
        "m", make_site_days(spark, 3, 20), ForecastSpec("day", "sold", "site")
    )
    n_tasks = distribution.max_parallelism(spark) + 5
    requests_df = make_site_days(spark, 3, 4 * n_tasks)
    expected = to_sorted_tuples(trained_model.predict(requests_df))
    monkeypatch.setattr(distribution, "ROWS_PER_TASK", 12)
    monkeypatch.setattr(model, "ROWS_PER_ARRAY", rows_per_array)
    predictions_df = trained_model.predict(requests_df)
    assert shuffle_partition_counts(physical_plan(predictions_df)) == [n_tasks] * 2
    assert (
        to_sorted_tuples(predictions_df) == expected and len(expected) == 12 * n_tasks
    )


def test_retraining_changed_series_preserves_partition_count(spark, tmp_path):
    n_tasks = distribution.max_parallelism(spark) + 5
    calendar_df = calendar_days(spark, Period.starting(date(1970, 1, 1), 30))
    spec = ForecastSpec("day", "sold", "site")
    stored_model = ModelStore(spark, str(tmp_path)).train(
        "m", make_site_days(spark, 3, 20), spec, calendar_df
    )
    df = make_site_days(spark, 3, 21).repartition(n_tasks, "site", "day")
    plan = physical_plan(
        training.retrain_changed(stored_model.table, df, stored_model.spec, calendar_df)
    )
    assert set(shuffle_partition_counts(plan)) == {n_tasks} and "Broadcast" not in plan


def test_scenarios_are_not_broadcast(spark, sales_dir):
    assert "Broadcast" not in physical_plan(
        jobs()["forecast_holiday_scenario"](spark, sales_dir)
    )


def test_kiosk_aggregation_and_join_partitions_scale_with_both_inputs(packing_plan):
    plan = packing_plan("kiosk_demand_forecast")
    assert (
        shuffle_partition_counts(plan) == [2 * len(CINEMA_DAYS) // ROWS_PER_TASK] * 3
        and "Broadcast" not in plan
    )


def test_kiosk_forecasts_are_independent_of_task_size(spark, awkward_dir, monkeypatch):
    expected = to_sorted_tuples(jobs()["kiosk_demand_forecast"](spark, awkward_dir))
    monkeypatch.setattr(distribution, "ROWS_PER_TASK", 15)
    assert (
        expected
        and to_sorted_tuples(jobs()["kiosk_demand_forecast"](spark, awkward_dir))
        == expected
    )


@pytest.fixture
def tiny_splits(spark):
    """Lower the file open cost so Spark can split even very small files."""
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    yield
    spark.conf.unset("spark.sql.files.openCostInBytes")
    spark.conf.unset(MIN_PARTITIONS_CONF)


@pytest.fixture
def reading_tasks(spark, sales_dir, tiny_splits, monkeypatch):
    """Return a function that counts an input table's scan partitions when a job saves its cinema model."""
    original_replace = StoredTable.replace

    def count_scan_partitions(job, table):
        def raise_with_partition_count(stored_table, df, spec):
            if "cinema_id" in spec["series"]:
                raise InterruptedError(
                    Workspace(spark, sales_dir).input(table).rdd.getNumPartitions()
                )
            return original_replace(stored_table, df, spec)

        monkeypatch.setattr(StoredTable, "replace", raise_with_partition_count)
        with pytest.raises(InterruptedError) as exc_info:
            jobs()[job](spark, sales_dir)
        return exc_info.value.args[0]

    monkeypatch.setattr(distribution, "ROWS_PER_TASK", ROWS_PER_TASK)
    return count_scan_partitions


@pytest.mark.parametrize(
    "job",
    [
        "forecast_feature_importance",
        "forecast_holiday_scenario",
        "forecast_horizon_intervals",
        "forecast_model_catalog",
        "forecast_backtest",
        "forecast_at_own_step",
    ],
)
def test_sales_scan_partitions_scale_with_row_count(reading_tasks, job):
    assert reading_tasks(job, "ticket_sales") >= len(CINEMA_DAYS) // ROWS_PER_TASK


@pytest.mark.parametrize(
    ("own", "within"), [(None, "500"), ("3", "500"), ("900", "900")]
)
def test_min_partitions_conf_is_restored_after_failure(spark, tiny_splits, own, within):
    if own:
        spark.conf.set(MIN_PARTITIONS_CONF, own)
    with pytest.raises(InterruptedError), distribution.reading_in_parts(
        spark.range(9).repartition(500, "id")
    ):
        assert spark.conf.get(MIN_PARTITIONS_CONF) == within
        raise InterruptedError
    assert spark.conf.get(MIN_PARTITIONS_CONF, None) == own


def test_scenario_join_uses_prediction_partition_count(spark, sales_dir, monkeypatch):
    n_tasks = distribution.max_parallelism(spark) + 5
    monkeypatch.setattr(model, "tasks_for_rows", lambda n_rows: n_tasks)
    plan = physical_plan(jobs()["forecast_holiday_scenario"](spark, sales_dir))
    assert shuffle_partition_counts(plan) == [n_tasks] * 3


def test_kiosk_plan_scan_partitions_scale_for_training_and_scoring(
    spark, sales_dir, tiny_splits, monkeypatch
):
    original_replace = StoredTable.replace
    partition_counts = []

    def replace_spy(*args):
        partition_counts.append(
            Workspace(spark, sales_dir).input("kiosk_plan").rdd.getNumPartitions()
        )
        return original_replace(*args)

    n_tasks = distribution.max_parallelism(spark) + 5
    monkeypatch.setattr(distribution, "tasks_for_rows", lambda n_rows: n_tasks)
    monkeypatch.setattr(distribution, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(StoredTable, "replace", replace_spy)
    predictions_df = jobs()["kiosk_demand_forecast"](
        spark, sales_dir, today=date(2025, 2, 14)
    )
    assert (
        len(partition_counts) == 2
        and min(partition_counts) >= n_tasks
        and predictions_df.count() == len(CINEMA_DAYS) // 2
    )
