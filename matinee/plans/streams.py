"""Jobs that backfill a streaming query from an input table and return its target table.

To stream from a live directory instead, pass the same handler to ``streaming.runner.start`` with ``read_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_divide

from matinee.operators.review_desk import enrich_pending_reviews
from matinee.operators.reviews import DERIVED_COLUMNS, Enricher
from matinee.plans.chain import Workspace
from matinee.sources.inputs import input_path
from matinee.sources.tables import partition_by_month
from matinee.streaming import reviews, sales
from matinee.streaming.runner import BatchHandler, replay_as_stream, start

BACKFILL_BATCHES = 3


def _backfill(
    workspace: Workspace, job_name: str, source_name: str, batch_handler: BatchHandler
) -> None:
    source_path = input_path(workspace.data_dir, source_name)
    stream_dir = f"{workspace.output_dir}/streams/{job_name}"
    stream_df = replay_as_stream(
        workspace.spark,
        source_path,
        workspace.input(source_name).schema,
        BACKFILL_BATCHES,
        f"{stream_dir}/landing",
    )
    start(stream_df, batch_handler, f"{stream_dir}/checkpoint").awaitTermination()


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``live_daily_totals`` from the till postings, deduplicating redelivered postings."""
    workspace = Workspace(spark, data_dir, output_dir)
    totals_table = workspace.table(
        "live_daily_totals", partition_by_month("ticket_date")
    )
    seen_postings_table = workspace.table(
        "seen_postings", partition_by_month("posted_at")
    )
    _backfill(
        workspace,
        "daily_sales",
        "ticket_sales",
        sales.update_daily_totals(totals_table, seen_postings_table),
    )
    return totals_table.read()


def stream_interval_breaches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``interval_alerts``: days when ticket sales fall outside a model's latest prediction interval."""
    workspace = Workspace(spark, data_dir, output_dir)
    intervals_table = workspace.table(
        "watched_intervals", partition_by_month("ticket_date")
    )
    intervals_table.create_if_absent(
        sales.latest_intervals(workspace.input("past_predictions"))
    )
    actuals_table = workspace.table(
        "watched_actuals", partition_by_month("ticket_date")
    )
    alerts_table = workspace.table("interval_alerts", partition_by_month("ts"))
    _backfill(
        workspace,
        "interval_breaches",
        "ticket_sales",
        sales.update_interval_alerts(intervals_table, actuals_table, alerts_table),
    )
    return alerts_table.read()


def stream_reviews_enrich(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enricher: Enricher | None = None,
) -> DataFrame:
    """Translate, score and summarize each review once on arrival, and write the results to ``live_reviews``.

    Failed model calls are logged to ``model_failures`` and retried at the start of the next run.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    reviews_table = workspace.table("live_reviews", partition_by_month("review_date"))
    failures_table = workspace.failures()
    resolved_enricher = workspace.enricher(enricher)
    if reviews_table.exists() and failures_table.exists():
        enrich_pending_reviews(
            reviews_table,
            failures_table,
            resolved_enricher,
            among=failures_table.read(),
        )
    _backfill(
        workspace,
        "reviews_enrich",
        "customer_reviews",
        reviews.enrich_new_reviews(reviews_table, failures_table, resolved_enricher),
    )
    raw_cols = ("review_id", "review_date", "name", "lang", "review")
    return reviews_table.read().selectExpr(
        *raw_cols, "review_en is not null as is_enriched", *DERIVED_COLUMNS
    )


def stream_offer_edits_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply offer edits by ``review_id`` to ``edited_reviews``, a stored copy of the archive."""
    workspace = Workspace(spark, data_dir, output_dir)
    reviews_table = workspace.table_by_review("edited_reviews")
    reviews_table.create_if_absent(
        reviews.init_edit_columns(workspace.input("review_archive"))
    )
    seen_edits_table = workspace.table("seen_edits", partition_by_month("edited_at"))
    _backfill(
        workspace,
        "offer_edits",
        "offer_edits",
        reviews.apply_offer_edits(reviews_table, seen_edits_table),
    )
    return reviews_table.read().select(
        "review_id", "offer", "edit_id", "edited_at", "n_edits"
    )


def stream_sentiment_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``sentiment_windows``: review sentiment per cinema over seven-day sliding windows."""
    workspace = Workspace(spark, data_dir, output_dir)
    windows_table = workspace.table(
        "sentiment_windows", partition_by_month("window_start")
    )
    _backfill(
        workspace,
        "sentiment_windows",
        "review_archive",
        reviews.update_sentiment_windows(windows_table),
    )
    return windows_table.read().withColumn(
        "unhappy_share", try_divide("n_unhappy", "n_scored")
    )
