"""Micro-batch handlers for the review and offer edit streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, least, struct

from matinee.operators.distribution import repartition_for_parallelism
from matinee.operators.mood import count_reviews_by_window
from matinee.operators.review_desk import record_failures
from matinee.operators.reviews import Enricher
from matinee.operators.updates import additive_merge, latest_per_key, update_where
from matinee.session import checkpoint
from matinee.sources.schemas import (
    REVIEW_TABLE_SCHEMA,
    RAW_REVIEW_COLUMNS,
    bind_by_name,
)
from matinee.sources.tables import Batch, StoredTable
from matinee.streaming.runner import BatchHandler, with_deduplication

_EDIT_COLUMNS = ("offer", "edit_id", "edited_at")


def enrich_new_reviews(
    reviews: StoredTable, failures: StoredTable, enrich: Enricher
) -> BatchHandler:
    """Return a handler that enriches and appends reviews not already in the table.

    Duplicates share a review date, so only the batch's month partitions are checked for them. A review whose
    model call fails is stored unenriched, for ``review_desk.enrich_pending_reviews`` to retry.
    """

    def enrich_and_append(batch_df: DataFrame, batch: Batch) -> None:
        new_df = batch_df.select(*RAW_REVIEW_COLUMNS).distinct()
        if reviews.exists():
            new_df = new_df.join(reviews.read(near=batch_df), "review_id", "left_anti")
        enriched_df = checkpoint(
            enrich(
                bind_by_name(repartition_for_parallelism(new_df), REVIEW_TABLE_SCHEMA)
            )
        )
        record_failures(failures, enriched_df, batch)
        reviews.append(enriched_df.drop("failure"), batch)

    return enrich_and_append


def init_edit_columns(reviews_df: DataFrame) -> DataFrame:
    """Add the columns that ``apply_offer_edits`` uses to track the latest edit and the edit count."""
    default_exprs = (
        "bigint(null) as edit_id",
        "cast(null as timestamp_ntz) as edited_at",
        "0L as n_edits",
    )
    return reviews_df.selectExpr("*", *default_exprs)


def apply_offer_edits(reviews: StoredTable, seen: StoredTable) -> BatchHandler:
    """Return a handler that applies each review's latest offer edit, regardless of arrival order.

    Ties are broken by the highest ``edit_id``. ``reviews`` uses ``partition_by_hash`` on ``review_id``, so the
    edits alone determine which partitions to read.
    """

    def merge_edits(target_df: DataFrame, edits_df: DataFrame) -> DataFrame:
        joined_df = target_df.join(
            edits_df.select(
                "review_id", struct(*_EDIT_COLUMNS, "n_edits").alias("new")
            ),
            "review_id",
            "left",
        )
        is_newer = expr(
            "if(edit_id is null, new is not null, (new.edited_at, new.edit_id) > (edited_at, edit_id))"
        )
        updated_df = update_where(
            joined_df, is_newer, {name: col(f"new.{name}") for name in _EDIT_COLUMNS}
        )
        return updated_df.withColumn(
            "n_edits", expr("n_edits + coalesce(new.n_edits, 0)")
        ).select(*target_df.columns)

    def apply_edits(edits_df: DataFrame, batch: Batch) -> None:
        latest_edits_df = latest_per_key(
            edits_df, ["review_id"], ["edited_at", "edit_id"], n_edits=count("*")
        )
        reviews.merge(latest_edits_df, merge_edits, batch)

    return with_deduplication(seen, "edited_at", apply_edits, ["edited_at", "edit_id"])


def update_sentiment_windows(
    windows: StoredTable, window_days: int = 7
) -> BatchHandler:
    """Return a handler that merges each batch's ``count_reviews_by_window`` into the per-cinema window totals."""
    merge_counts = additive_merge(["cinema_id", "window_start"], lowest_sentiment=least)
    return lambda df, batch: windows.merge(
        count_reviews_by_window(df, window_days), merge_counts, batch
    )
