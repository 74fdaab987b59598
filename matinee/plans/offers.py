"""Jobs that generate, compare, apply and audit personalized offers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.operators import offers, review_desk
from matinee.operators.distribution import lookup_join
from matinee.operators.text import TextModel
from matinee.operators.text.completion import choose_model_name, completion_models
from matinee.operators.text.models import with_raise_on_error
from matinee.operators.updates import latest_per_key, update_by_key
from matinee.plans.chain import Workspace


def offer_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prompt for each archived review that has no offer yet."""
    pending_reviews = offers.filter_missing_offers(
        Workspace(spark, data_dir).input("review_archive")
    )
    return offers.with_offer_prompt(pending_reviews).select(
        "review_id", "date_text", "review_block", "prompt"
    )


def offer_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numbered worklist of reviews without an offer, ordered by lowest sentiment, then oldest first."""
    return offers.build_worklist(Workspace(spark, data_dir).input("review_archive"))


def offers_generate_missing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str | None = None,
    model: TextModel | None = None,
) -> DataFrame:
    """Generate missing offers with a language model, and merge them into ``review_archive`` by review ID.

    Responses are staged in ``offer_drafts`` so a restart does not repeat calls. Existing offers are never overwritten.
    Failed calls are logged to ``model_failures`` and retried on the next run.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    resolved_name = choose_model_name(workspace.input("language_models"), model_name)
    archive = workspace.archive()
    new_offers = review_desk.write_missing_offers(
        archive,
        workspace.table("offer_drafts"),
        workspace.failures(),
        resolved_name,
        model,
    )
    offer_cols = ["discount_percent", "code_epoch"]
    updated_reviews = archive.read().join(
        new_offers.select("review_id", *offer_cols), "review_id", "left"
    )
    return updated_reviews.selectExpr(
        "review_id", "code_epoch is not null as is_new", *offer_cols, "offer"
    )


def offer_model_comparison(
    spark: SparkSession,
    data_dir: str,
    authors: Sequence[str] | None = None,
    model: TextModel | None = None,
) -> DataFrame:
    """Generate a draft offer from every completion model for each review by ``authors`` (all authors by default).

    Nothing is persisted, so a failed model call fails the job.
    """
    workspace = Workspace(spark, data_dir)
    reviews = workspace.input("review_archive")
    selected_reviews = (
        reviews if authors is None else reviews.filter(col("name").isin(*authors))
    )
    drafts = offers.compare_models(
        selected_reviews,
        completion_models(workspace.input("language_models")),
        with_raise_on_error(model),
    )
    completion_exprs = (
        "review_en is not null as has_completion",
        "prompt",
        "completion",
    )
    return drafts.selectExpr(
        "review_id", "model_name", "name", "email", "sentiment", *completion_exprs
    )


def offer_update_by_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the latest offer edit for each author to all their reviews in the stored ``review_archive``."""
    workspace = Workspace(spark, data_dir, output_dir)
    edits = workspace.input("offer_edits").drop("review_id")
    latest_edits = latest_per_key(edits, ["name"], ["edited_at", "edit_id"]).drop(
        "edited_at"
    )
    archive = workspace.archive()
    offer_updates = latest_edits.select("name", "offer")
    reviews_with_edits = lookup_join(
        archive.read(), latest_edits.withColumnRenamed("offer", "saved"), ["name"]
    )
    reviews_to_update = reviews_with_edits.filter(
        "edit_id is not null and not offer <=> saved"
    )
    archive.merge(
        reviews_to_update,
        lambda target_df, _: update_by_key(target_df, offer_updates, ["name"]),
    )
    updated_reviews = lookup_join(archive.read(), latest_edits.drop("offer"), ["name"])
    return updated_reviews.select("review_id", "name", "offer", "edit_id")


def offer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archived offer contains exactly one valid discount and one well-formed code."""
    return offers.audit_offers(Workspace(spark, data_dir).input("review_archive"))
