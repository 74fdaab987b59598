"""Recovery and idempotency tests: restarted or rerun jobs must produce the same tables as one clean run."""

from datetime import datetime
from itertools import permutations

import pytest

from matinee.__main__ import main
from matinee.operators.totals import merge_postings
from matinee.plans import equivalent_sql, jobs
from matinee.plans.chain import Workspace
from matinee.plans.full_run import full_run_with_restart
from matinee.plans.reviews import reviews_merge_into_archive
from matinee.plans.streams import stream_reviews_enrich
from matinee.sources.inputs import read_input
from matinee.sources.tables import Batch, StoredTable
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.helpers import (
    assert_same_keys,
    assert_same_rows,
    connect_duckdb,
    scalar,
    stopping_at_commit,
    to_sorted_tuples,
)


@pytest.mark.parametrize(
    ("job", "commits"),
    [
        ("daily_totals_incremental_merge", [2, 1]),
        ("current_predictions_upsert", [2, 2]),
        ("sales_fill_missing_amounts", [1, 1]),
        ("offer_update_by_name", [1, 1]),
        ("ticket_sales_load", [1, 2]),
        ("stream_daily_sales", [4, 3]),
        ("stream_interval_breaches", [5, 3]),
        ("stream_offer_edits_upsert", [4, 2]),
        ("stream_sentiment_windows", [3, 1]),
    ],
)
def test_job_interrupted_twice_recovers_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, job, commits
):
    for commit_number, after in zip(commits, (True, False)):
        with stopping_at_commit(commit_number, after):
            jobs()[job](spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        jobs()[job](spark, awkward_dir, str(tmp_path)),
        connect_duckdb(awkward_dir),
        equivalent_sql(job),
    )


@pytest.mark.parametrize("order", list(permutations(range(3))))
def test_merge_postings_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path, order
):
    sales_df = read_input(spark, awkward_dir, "ticket_sales")
    totals = StoredTable(spark, str(tmp_path))
    for batch_id in (*order, order[0]):
        postings_df = sales_df.filter(
            f"int(posted_at >= '2025-01-01') + int(posted_at >= '2025-02-01') = {batch_id}"
        )
        merge_postings(totals, postings_df, Batch(f"delivery {batch_id}"))
    assert_same_rows(
        totals.read(),
        connect_duckdb(awkward_dir),
        equivalent_sql("daily_totals_incremental_merge"),
    )


def test_incremental_merge_adds_only_new_postings(
    spark, awkward_dir, tmp_path_factory, tmp_path
):
    early_rows = [
        row
        for row in make_edge_case_tables()["ticket_sales"]
        if row[-1] < datetime(2024, 6, 1)
    ]
    early_dir = write_tables(
        tmp_path_factory.mktemp("early"), {"ticket_sales": early_rows}
    )
    merge = jobs()["daily_totals_incremental_merge"]
    merge(spark, early_dir, str(tmp_path))
    expected_sql = f"select * exclude (n_batches) from ({equivalent_sql('daily_totals_incremental_merge')})"
    assert_same_rows(
        merge(spark, awkward_dir, str(tmp_path)).drop("n_batches"),
        connect_duckdb(awkward_dir),
        expected_sql,
    )


def test_incremental_merge_includes_late_arriving_postings(
    spark, awkward_dir, tmp_path_factory, tmp_path
):
    newest_first = sorted(
        make_edge_case_tables()["ticket_sales"], key=lambda row: row[-1], reverse=True
    )
    partial_dir = write_tables(
        tmp_path_factory.mktemp("partial"), {"ticket_sales": newest_first[::2]}
    )
    merge = jobs()["daily_totals_incremental_merge"]
    merge(spark, partial_dir, str(tmp_path))
    backfilled_df, rerun_df = (
        merge(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    expected_sql = f"select * exclude (n_batches) from ({equivalent_sql('daily_totals_incremental_merge')})"
    assert_same_rows(
        backfilled_df.drop("n_batches"), connect_duckdb(awkward_dir), expected_sql
    )
    assert sorted(rerun_df.inputFiles()) == sorted(backfilled_df.inputFiles())


def test_semantic_search_is_idempotent(spark, awkward_dir, tmp_path):
    first, second = (
        to_sorted_tuples(
            jobs()["review_semantic_search"](spark, awkward_dir, str(tmp_path))
        )
        for _ in range(2)
    )
    assert first == second


def test_interrupted_review_stream_writes_each_review_exactly_once(
    spark, awkward_dir, tmp_path
):
    with stopping_at_commit(3, after=True):
        stream_reviews_enrich(spark, awkward_dir, str(tmp_path))
    db = connect_duckdb(
        awkward_dir, result=stream_reviews_enrich(spark, awkward_dir, str(tmp_path))
    )
    assert_same_keys(
        db,
        "select review_id from result",
        "select distinct review_id from customer_reviews",
    )


def test_archive_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_df, second_df = (
        reviews_merge_into_archive(spark, awkward_dir, str(tmp_path)).drop(
            "merge_action"
        )
        for _ in range(2)
    )
    assert_same_keys(
        connect_duckdb(awkward_dir, once=first_df, twice=second_df),
        "from once",
        "from twice",
    )


def test_full_run_skips_completed_stages_on_restart(spark, tiny_dir, tmp_path):
    completed_stages = []

    def interrupt_after_stage(stage):
        completed_stages.append(stage)
        if stage != "enrichment":
            raise InterruptedError

    for _ in range(6):
        with pytest.raises(InterruptedError):
            full_run_with_restart(
                spark, tiny_dir, str(tmp_path), after_stage=interrupt_after_stage
            )
    resumed_counts = dict(
        to_sorted_tuples(
            full_run_with_restart(
                spark, tiny_dir, str(tmp_path), after_stage=interrupt_after_stage
            )
        )
    )
    assert len(completed_stages) == len(set(completed_stages)) == 7
    db = connect_duckdb(tiny_dir)
    input_counts = {
        name: scalar(db, f"select count(*) from {name}")
        for name in ("ticket_sales", "customer_reviews")
    }
    assert resumed_counts == input_counts | {
        "date_dim": 7_665,
        "language_models": 8,
        "ticket_sales_predictions": 180,
    }
    workspace = Workspace(spark, tiny_dir, str(tmp_path))
    assert workspace.models.names() == ["by_type", "seniors"]
    assert [
        workspace.table(name).read().count()
        for name in ("senior_report", "ticket_type_report")
    ] == [485, 294]
    assert (
        workspace.table("customer_reviews")
        .read()
        .filter("sentiment is not null")
        .count()
        > 0
    )
    rerun_df = full_run_with_restart(
        spark, tiny_dir, str(tmp_path), model_list=[("own", "COMPLETE")]
    )
    assert dict(to_sorted_tuples(rerun_df)) == resumed_counts | {"language_models": 1}


def test_cli_runs_job_and_saves_result(spark, tiny_dir, tmp_path, capsys):
    main(
        [
            "latest_training_rows",
            tiny_dir,
            "--today",
            "2024-03-01",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert (
        "2024-01-31" in capsys.readouterr().out
        and spark.read.parquet(str(tmp_path / "result")).count() == 10
    )
    with pytest.raises(SystemExit):
        main(["review_titles", tiny_dir, "--today", "2024-03-01"])
