"""Entry point for the full daily pipeline: setup, both forecast reports and review enrichment."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from matinee.plans.chain import REPORT_DAY, Workspace
from matinee.plans.forecast_reports import build_senior_report, build_ticket_type_report
from matinee.plans.reviews import enrich_stored_reviews, reviews_load
from matinee.plans.sales import calendar_dimension_build
from matinee.sources.inputs import create_literal_df
from matinee.sources.journal import Journal
from matinee.sources.schemas import INPUT_SCHEMAS

_INPUT_TABLES = (
    "ticket_types",
    "ticket_sales",
    "customer_reviews",
    "glossary",
    "sentiment_terms",
)
_ROW_COUNT_TABLES = (
    "date_dim",
    "language_models",
    "ticket_sales",
    "customer_reviews",
    "ticket_sales_predictions",
)


def full_run_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = REPORT_DAY,
    model_list: Sequence[tuple[str, str]] | None = None,
    after_stage: Callable[[str], None] = lambda stage: None,
) -> DataFrame:
    """Run every stage and return row counts for the main output tables.

    If the last run in ``output_dir`` had the same ``data_dir`` and date and did not finish, resume with its remaining
    stages. ``model_list`` overrides the ``language_models`` input table with (name, function) pairs.
    ``after_stage`` is called with each stage's name once its completion is recorded in the journal.
    """
    workspace, today = Workspace(spark, data_dir, output_dir), today or date.today()
    # Fail fast on a missing table or column, before any output is overwritten.
    for table_name in _INPUT_TABLES:
        workspace.input(table_name)
    if model_list is None:
        models = workspace.input("language_models")
    else:
        models = create_literal_df(spark, model_list, INPUT_SCHEMAS["language_models"])

    def read_table(table_name: str) -> DataFrame:
        return workspace.table(table_name).read()

    stages = {
        "calendar": lambda: calendar_dimension_build(
            spark, data_dir, workspace.output_dir
        ),
        "model_list": lambda: workspace.table("language_models").replace(models),
        "sales": lambda: workspace.table("ticket_sales").replace(
            workspace.input("ticket_sales")
        ),
        "reviews": lambda: reviews_load(spark, data_dir, workspace.output_dir),
        "senior_report": lambda: workspace.table("senior_report").replace(
            build_senior_report(workspace, read_table("ticket_sales"))
        ),
        "ticket_type_report": lambda: workspace.table("ticket_type_report").replace(
            build_ticket_type_report(
                workspace, read_table("ticket_sales"), read_table("date_dim"), today
            )
        ),
        "enrichment": lambda: enrich_stored_reviews(workspace),
    }
    journal = Journal(spark, f"{workspace.output_dir}/progress")
    run_key = [str(data_dir), today.isoformat()]
    version, last_entry = journal.latest()
    completed = (
        last_entry["done"]
        if last_entry
        and last_entry["run"] == run_key
        and set(last_entry["done"]) != set(stages)
        else []
    )
    for stage in [stage for stage in stages if stage not in completed]:
        stages[stage]()
        version, completed = version + 1, [*completed, stage]
        journal.write(version, {"run": run_key, "done": completed})
        after_stage(stage)
    row_counts = (
        read_table(name).agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name in _ROW_COUNT_TABLES
    )
    return reduce(DataFrame.union, row_counts)
