"""Jobs that load, enrich, label and report on customer reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matinee.operators import mood, review_desk, reviews
from matinee.operators.digest import build_monthly_digest, aggregate_topic_sentiment
from matinee.operators.distribution import lookup_join, repartition_for_parallelism
from matinee.operators.reviews import DERIVED_COLUMNS, Enricher
from matinee.operators.text import TextModel
from matinee.operators.text.completion import choose_model_name
from matinee.plans.chain import Workspace
from matinee.sources.schemas import (
    REVIEW_TABLE_SCHEMA,
    RAW_REVIEW_COLUMNS,
    bind_by_name,
)
from matinee.sources.tables import partition_by_month

WATCHED_PATTERNS = (
    "%cramped%",
    "%waited __ minutes%",
    "%wasn't%",
    "%ÉCRAN%",
    "the %popcorn%stale%",
)


def reviews_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``customer_reviews`` table with the feed. Columns populated by downstream jobs start as null."""
    workspace = Workspace(spark, data_dir, output_dir)
    raw_df = workspace.input("customer_reviews").select(*RAW_REVIEW_COLUMNS)
    return workspace.table(
        "customer_reviews", partition_by_month("review_date")
    ).replace(bind_by_name(raw_df, REVIEW_TABLE_SCHEMA))


def enrich_stored_reviews(
    workspace: Workspace, enricher: Enricher | None = None
) -> DataFrame:
    """Update pending reviews in ``customer_reviews`` with their English translation, sentiment and summary."""
    reviews_table = workspace.table("customer_reviews")
    review_desk.enrich_pending_reviews(
        reviews_table, workspace.failures(), workspace.enricher(enricher)
    )
    return reviews_table.read()


def reviews_enrich(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enricher: Enricher | None = None,
) -> DataFrame:
    """Translate, score and summarize each stored review with a customer name, loading the table first if missing.

    If a model call fails, the review is left unchanged for the next run and the error is logged to ``model_failures``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    if not workspace.table("customer_reviews").exists():
        reviews_load(spark, data_dir, workspace.output_dir)
    enriched_df = enrich_stored_reviews(workspace, enricher)
    return enriched_df.selectExpr(
        *RAW_REVIEW_COLUMNS,
        "review_en is not null as is_enriched",
        *DERIVED_COLUMNS,
        "offer",
    )


def reviews_merge_into_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into ``review_archive`` and return the table with each review's ``merge_action``."""
    workspace = Workspace(spark, data_dir, output_dir)
    archive_table = workspace.archive()
    actions_df = review_desk.ingest_feed(
        archive_table, workspace.input("customer_reviews")
    )
    return _with_merge_actions(archive_table.read(), actions_df)


def _with_merge_actions(archive_df: DataFrame, actions_df: DataFrame) -> DataFrame:
    return actions_df.join(archive_df, "review_id", "right").fillna(
        "kept", ["merge_action"]
    )


def review_desk_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enricher: Enricher | None = None,
    model_name: str | None = None,
    model: TextModel | None = None,
) -> DataFrame:
    """Merge the raw feed into the archive, enrich new and changed reviews, and generate missing offers.

    New and changed reviews are added to ``enrichment_queue`` before the merge, because afterwards they cannot be
    distinguished from existing ones. This lets the next run recover from an interruption or a failed model call
    (logged to ``model_failures``). ``is_enriched`` and ``is_new_offer`` reflect the current run only.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    resolved_model_name = choose_model_name(
        workspace.input("language_models"), model_name
    )
    archive_table = workspace.archive()
    queue_table = workspace.table("enrichment_queue")
    actions_df = review_desk.ingest_feed(
        archive_table, workspace.input("customer_reviews"), queue_table
    )
    enriched_df = review_desk.enrich_pending_reviews(
        archive_table,
        workspace.failures(),
        workspace.enricher(enricher),
        among=queue_table.read(),
    )
    new_offers_df = review_desk.write_missing_offers(
        archive_table,
        workspace.table("offer_drafts"),
        workspace.failures(),
        resolved_model_name,
        model,
    )
    report_df = _with_merge_actions(archive_table.read(), actions_df)
    for flag_col, processed_df in {
        "is_enriched": enriched_df,
        "is_new_offer": new_offers_df,
    }.items():
        flagged_df = processed_df.select("review_id", lit(True).alias(flag_col))
        report_df = report_df.join(flagged_df, "review_id", "left").fillna(
            False, [flag_col]
        )
    return report_df.select(
        "review_id",
        "merge_action",
        "review_date",
        "is_enriched",
        *DERIVED_COLUMNS,
        "is_new_offer",
        "offer",
    )


def review_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a one-line title for each archived review."""
    titled_df = reviews.with_title(Workspace(spark, data_dir).input("review_archive"))
    return titled_df.select("review_id", "band", "badge", "title")


def review_details(
    spark: SparkSession, data_dir: str, review_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the detail view for the given ``review_ids``, or for all archived reviews by default."""
    return reviews.get_review_details(
        Workspace(spark, data_dir).input("review_archive"), review_ids
    )


def review_search_pattern(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = WATCHED_PATTERNS
) -> DataFrame:
    """Find the new reviews that match each case-insensitive wildcard pattern."""
    columns = ("review_id", "cinema_id", "review_date")
    feed_df = repartition_for_parallelism(
        Workspace(spark, data_dir).input("customer_reviews").select(*columns, "review")
    )
    return (
        reviews.search_patterns(feed_df, "review", patterns)
        .select("pattern_no", *columns)
        .distinct()
    )


def cinema_sentiment_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly scorecard of ticket sales, review sentiment and offers for each cinema."""
    workspace = Workspace(spark, data_dir)
    scorecard_df = mood.monthly_scorecard(
        workspace.input("review_archive"), workspace.input("ticket_sales")
    )
    joined_df = lookup_join(
        scorecard_df,
        workspace.input("cinemas").select("cinema_id", "cinema_name"),
        ["cinema_id"],
    )
    return joined_df.select(
        *scorecard_df.columns[:2], "cinema_name", *scorecard_df.columns[2:]
    )


def sales_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ticket sales per cinema with point-in-time features from reviews available before each day."""
    workspace = Workspace(spark, data_dir)
    return mood.build_sentiment_features(
        workspace.input("ticket_sales"), workspace.input("review_archive")
    )


def complaint_words_by_cinema(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the most frequent complaint words in each cinema's negative reviews."""
    workspace = Workspace(spark, data_dir)
    return mood.top_complaint_words(
        workspace.input("review_archive"), workspace.input("sentiment_terms"), top_n
    )


def distinct_customers_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers, total and unhappy, per cinema and chain-wide."""
    return mood.count_customers(Workspace(spark, data_dir).input("review_archive"))


def cinema_review_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a short monthly review digest for each cinema's manager."""
    workspace = Workspace(spark, data_dir)
    return build_monthly_digest(
        workspace.input("review_archive"), workspace.input("cinemas")
    )


def region_topic_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative reviews by region and topic (seats, screens, food, staff, prices, buildings)."""
    workspace = Workspace(spark, data_dir)
    reviews_df = workspace.with_region(
        workspace.input("review_archive").select("cinema_id", "review_en")
    )
    return aggregate_topic_sentiment(reviews_df, ["region_name"])
