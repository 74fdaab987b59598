"""Micro-batch handlers for the stream of till postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from matinee.functions.numbers import is_finite
from matinee.operators.accuracy import PREDICTION_KEY, SALES_DAY_KEY, with_sales_day
from matinee.operators.distribution import cached
from matinee.operators.series import to_series
from matinee.operators.updates import (
    additive_merge,
    range_partitioned_additive_merge,
    latest_per_key,
)
from matinee.session import checkpoint
from matinee.sources.tables import Batch, StoredTable
from matinee.streaming.runner import BatchHandler, with_deduplication

LATE_AFTER_DAYS = 2
_DATE_FIRST_KEYS = ["ticket_date", "cinema_id", "ticket_type"]


def update_daily_totals(totals: StoredTable, seen: StoredTable) -> BatchHandler:
    """Return a handler that deduplicates postings and updates totals and late counts by cinema, day and ticket type."""

    def merge_totals(postings_df: DataFrame, batch: Batch) -> None:
        batch_totals_df = (
            postings_df.dropna(subset=SALES_DAY_KEY)
            .groupBy("cinema_id", "ticket_date", "ticket_type")
            .agg(
                expr("count(*) as n_postings"),
                expr("sum(qty) as qty"),
                expr("sum(total_amount) as total_amount"),
                expr(
                    f"count_if(datediff(date(posted_at), ticket_date) >= {LATE_AFTER_DAYS}) as n_late"
                ),
            )
        )
        totals.merge(
            batch_totals_df,
            range_partitioned_additive_merge(_DATE_FIRST_KEYS),
            batch,
            rebalance=False,
        )

    return with_deduplication(seen, "posted_at", merge_totals, _DATE_FIRST_KEYS)


def latest_intervals(predictions_df: DataFrame) -> DataFrame:
    """Return the latest prediction interval with finite bounds for each model, series and day."""
    finite_df = predictions_df.filter(
        is_finite("lower_bound") & is_finite("upper_bound")
    ).drop("forecast")
    return with_sales_day(latest_per_key(finite_df, PREDICTION_KEY, ["issued_on"]))


def update_interval_alerts(
    intervals: StoredTable, actuals: StoredTable, alerts: StoredTable
) -> BatchHandler:
    """Return a handler that maintains ``alerts`` for days whose running ``actuals`` fall outside ``intervals``.

    ``intervals`` stores the output of ``latest_intervals``. Every day in a batch is re-evaluated, so late sales can
    insert, update or delete alerts. Postings and intervals are shuffled only for dates present in both.
    """
    direction_sql = "case when actual < lower_bound then 'below' when actual > upper_bound then 'above' end as direction"

    def merge_alerts(target_df: DataFrame, status_df: DataFrame) -> DataFrame:
        return target_df.join(status_df, PREDICTION_KEY, "left_anti").unionByName(
            status_df.filter("direction is not null")
        )

    def refresh_alerts(postings_df: DataFrame, batch: Batch) -> None:
        intervals_df = intervals.read(near=postings_df)
        posting_dates_df, interval_dates_df = (
            df.select("ticket_date").distinct() for df in (postings_df, intervals_df)
        )
        dates_df = broadcast(
            checkpoint(
                posting_dates_df.join(interval_dates_df, "ticket_date", "left_semi")
            )
        )
        matched_intervals_df = intervals_df.join(dates_df, "ticket_date", "left_semi")
        daily_df = to_series(
            postings_df.join(dates_df, "ticket_date", "left_semi"),
            SALES_DAY_KEY[:2],
            "ticket_date",
            "qty",
        )
        with cached(
            daily_df.join(matched_intervals_df, SALES_DAY_KEY, "left_semi")
        ) as sales_df:
            actuals.merge(
                sales_df.withColumnRenamed("qty", "actual"),
                additive_merge(SALES_DAY_KEY),
                batch,
            )
            running_totals_df = actuals.read(near=sales_df).join(
                sales_df, SALES_DAY_KEY, "left_semi"
            )
            status_df = matched_intervals_df.join(
                running_totals_df, SALES_DAY_KEY
            ).selectExpr(
                *PREDICTION_KEY,
                "issued_on",
                "actual",
                "lower_bound",
                "upper_bound",
                direction_sql,
            )
            with cached(status_df) as cached_status_df:
                alerts.merge(cached_status_df, merge_alerts, batch)

    return refresh_alerts
