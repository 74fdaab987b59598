"""Incremental daily aggregation of point-of-sale postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, greatest, lit

from matinee.operators.updates import additive_merge, latest_per_key
from matinee.session import checkpoint
from matinee.sources.tables import Batch, StoredTable

SALE_KEY = ["cinema_id", "ticket_date", "ticket_type"]


def sales_totals() -> list[Column]:
    """Return the ``n_rows``, ``qty`` and ``total_amount`` aggregates. A sum is null if all its inputs are null."""
    return [
        count("*").alias("n_rows"),
        F.sum("qty").alias("qty"),
        F.sum("total_amount").alias("total_amount"),
    ]


def _daily_totals(postings: DataFrame, n_batches: Column) -> DataFrame:
    last_posted_at = F.max("posted_at").alias("last_posted_at")
    grouped = postings.dropna(subset=SALE_KEY).groupBy(*SALE_KEY)
    return grouped.agg(
        *sales_totals(), last_posted_at, n_batches.cast("int").alias("n_batches")
    )


def merge_postings(totals: StoredTable, postings: DataFrame, batch: Batch) -> None:
    """Merge a batch of postings into the daily totals, however late they arrive. Skip a batch already merged.

    Batches are identified by name only, as in ``Batch("2025-01")``, so they can arrive out of order or be replayed.
    Only the affected date partitions are rewritten.
    """
    totals.merge(
        _daily_totals(postings, lit(1)),
        additive_merge(SALE_KEY, last_posted_at=greatest),
        batch,
    )


def recompute_incomplete_days(
    totals: StoredTable, postings: DataFrame, batch_id: Column
) -> None:
    """Recompute each day that has more rows in ``postings`` (the full history) than the totals account for.

    This backfills rows added to a batch after it was merged; ``batch_id`` identifies each posting's batch.
    Detecting these days reads only the keys and shuffles only counts. Nothing is written if all days are complete.
    """
    posted_df = postings.dropna(subset=SALE_KEY).selectExpr(
        "ticket_date", "1L as n_rows"
    )
    deltas_df = posted_df.union(totals.read().selectExpr("ticket_date", "-n_rows"))
    incomplete_df = checkpoint(
        deltas_df.groupBy("ticket_date")
        .agg(F.sum("n_rows").alias("missing"))
        .filter("missing > 0")
    )
    if not incomplete_df.isEmpty():
        recomputed_df = _daily_totals(
            postings.join(incomplete_df, "ticket_date", "left_semi"),
            count_distinct(batch_id),
        )
        totals.merge(
            recomputed_df,
            lambda old, new: latest_per_key(old.unionByName(new), SALE_KEY, ["n_rows"]),
        )
