"""Tests for the physical plan properties that jobs need in order to scale to large tables."""

import re

import pytest

from matinee.operators import distribution
from matinee.operators.forecast import Evaluation, ForecastSpec
from matinee.operators.forecast.history import pack_histories
from matinee.operators.forecast.training import train
from matinee.plans import jobs
from matinee.plans.chain import CALENDAR, SERIES_KEYS, Workspace
from tests.helpers import physical_plan


def get_job_plan(spark, input_dir, job):
    return physical_plan(jobs()[job](spark, input_dir))


def extract_shuffle_keys(plan):
    return re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan)
    )


@pytest.mark.parametrize(
    "job",
    [
        "sales_scale_by_rules",
        "sales_amount_to_units",
        "review_titles",
        "offer_prompts",
        "offer_audit",
    ],
)
def test_row_wise_jobs_do_not_shuffle(spark, tiny_dir, job):
    assert not re.search(r"\bExchange", get_job_plan(spark, tiny_dir, job))


@pytest.mark.parametrize(
    "job",
    [
        "text_sentiment",
        "text_translate",
        "text_summarize",
        "text_extract_answer",
        "text_answer_yes_no",
    ],
)
def test_builtin_text_functions_avoid_python_udfs_and_joins(spark, tiny_dir, job):
    assert not re.search("Python|Join", get_job_plan(spark, tiny_dir, job))


@pytest.mark.parametrize(
    "job",
    [
        "cinema_series_densify",
        "offer_model_comparison",
        "long_series_forecast",
        "sales_review_features",
    ],
)
def test_grid_single_series_and_time_range_jobs_avoid_nested_loop_joins(
    spark, tiny_dir, job
):
    assert not re.search("NestedLoop|Cartesian", get_job_plan(spark, tiny_dir, job))


def test_calendar_join_uses_broadcast_and_pushes_down_date_filter(spark, tiny_dir):
    plan = get_job_plan(spark, tiny_dir, "recent_sales_explore")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "ticket_date" in line
    ]
    assert len(scans) == 2 and all(
        ">= 2024-12-31" in scan and "posted_at" not in scan for scan in scans
    )


@pytest.mark.parametrize(
    "job",
    [
        "prediction_accuracy",
        "prediction_skill_by_lead",
        "best_model_per_series",
        "prediction_error_quantiles",
    ],
)
def test_prediction_date_bounds_are_pushed_down_to_sales_scan(
    spark, tiny_dir, job, capsys
):
    jobs()[job](spark, tiny_dir).explain("formatted")
    pushed_filters = re.findall(
        r"PushedFilters: (.*ticket_date.*)", capsys.readouterr().out
    )
    assert pushed_filters and all(
        f"{op}ThanOrEqual(ticket_date" in filters
        for filters in pushed_filters
        for op in ("Greater", "Less")
    )


def test_sql_forecast_udtf_uses_arrow(spark, tiny_dir):
    plan = get_job_plan(spark, tiny_dir, "sql_forecast_table_function")
    assert "ArrowEvalPythonUDTF" in plan and "BatchEvalPython" not in plan


def test_training_with_backtest_and_inferred_step_uses_two_shuffles_and_one_python_stage(
    spark, tiny_dir
):
    df = Workspace(spark, tiny_dir).observations(CALENDAR)
    spec = ForecastSpec(
        "ticket_date", "qty", SERIES_KEYS, evaluation=Evaluation()
    ).resolved(df.schema)
    plan = physical_plan(train(df, spec))
    assert extract_shuffle_keys(plan) == [
        "series",
        "cinema_id, ticket_type, ticket_date",
    ]
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("job", ["review_semantic_search", "glossary_gaps"])
def test_top_k_jobs_use_partial_window_group_limit(spark, tiny_dir, job):
    assert re.search("WindowGroupLimit .* Partial", get_job_plan(spark, tiny_dir, job))


def test_text_functions_are_evaluated_once_in_nested_query(spark, tiny_dir):
    plan = get_job_plan(spark, tiny_dir, "sql_text_functions")
    assert plan.count("zip_with(split(") == 1 and plan.count("ArrowEvalPython") == 1


def test_pack_histories_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    sales_df = spark.range(5_000).selectExpr(
        "id % 50 as site", "date_from_unix_date(int(id div 50)) as day", "id as sold"
    )
    sales_df.write.parquet(str(tmp_path / "sold"))
    df = spark.read.parquet(str(tmp_path / "sold"))
    monkeypatch.setattr(distribution, "_BYTES_PER_HOLDING_TASK", 10)
    packed_df = pack_histories(
        df, ForecastSpec("day", "sold", "site").resolved(df.schema)
    )
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", physical_plan(packed_df)
    )
    assert partition_counts == [str(distribution.estimated_bytes(df) // 10)]


@pytest.mark.parametrize(
    "job",
    [
        "cinema_forecast_best",
        "cinema_forecast_fast",
        "forecast_feature_importance",
        "forecast_holiday_scenario",
        "forecast_horizon_intervals",
        "forecast_model_catalog",
        "forecast_retrain_changed",
        "forecast_backtest",
        "forecast_at_own_step",
        "smoothing_weight_search",
        "kiosk_demand_forecast",
    ],
)
def test_daily_totals_are_not_reaggregated_before_series_shuffle(
    spark, awkward_dir, job, monkeypatch
):
    def raise_with_plan(df, spec, **options):
        packed_df = pack_histories(df, spec, **options)
        if "cinema_id" in spec.series:
            raise InterruptedError(physical_plan(packed_df))
        return packed_df

    for module in ("training", "weight_search"):
        monkeypatch.setattr(
            f"matinee.operators.forecast.{module}.pack_histories", raise_with_plan
        )
    with pytest.raises(InterruptedError) as exc_info:
        jobs()[job](spark, awkward_dir)
    after_shuffle, before_shuffle = str(exc_info.value).split(
        "Exchange hashpartitioning(series"
    )
    assert (
        "count(1)" in after_shuffle
        and "count(1)" not in before_shuffle
        and "Exchange" not in after_shuffle
    )
