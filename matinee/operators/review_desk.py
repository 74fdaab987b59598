"""Incremental, idempotent operations on a stored reviews table that can be resumed or backfilled.

Each step processes only pending rows and rewrites only the partitions that changed. A step with no pending rows
makes no model calls and writes nothing. Failed calls are logged to a table of ``review_id``, ``stage`` and
``error``, and their reviews remain pending. Merged reviews are written without rebalancing, since the review text
would make up most of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2

from matinee.operators import offers
from matinee.operators.distribution import repartition_for_parallelism
from matinee.operators.reviews import DERIVED_COLUMNS, Enricher, merge_feed
from matinee.operators.text import TextModel
from matinee.operators.updates import update_by_key
from matinee.session import checkpoint
from matinee.sources.tables import Batch, StoredTable


def record_failures(
    failures: StoredTable, results: DataFrame, batch: Batch | None = None
) -> None:
    """Append each review's non-null ``failure`` to the failures table."""
    if not (failed := results.filter("failure is not null")).isEmpty():
        failures.append(failed.select("review_id", "failure.*"), batch)


def update_by_review_id(
    reviews: StoredTable, changed: DataFrame, *columns: str
) -> None:
    """Update ``columns`` in the table from ``changed``, whose other columns identify the affected partitions."""
    updates = changed.select("review_id", *columns)
    reviews.merge(
        changed,
        lambda stored, _: update_by_key(stored, updates, ["review_id"]),
        rebalance=False,
    )


def ingest_feed(
    archive: StoredTable, feed: DataFrame, queue: StoredTable | None = None
) -> DataFrame:
    """Upsert the feed using ``merge_feed`` and return the ``review_id`` and ``merge_action`` of its reviews.

    If a ``queue`` is given, the ids of inserted and rewritten reviews are appended to it first.
    """
    existing = checkpoint(archive.read().join(feed, "review_id", "left_semi"))
    merged = checkpoint(merge_feed(existing, feed))
    inserted = merged.filter("merge_action = 'inserted'").select(*existing.columns)
    updated = checkpoint(
        merged.filter("merge_action != 'inserted'")
        .select(*existing.columns)
        .subtract(existing)
    )
    upserts = inserted.union(updated)
    ids_to_enqueue = merged.filter("merge_action in ('inserted', 'rewritten')").select(
        "review_id"
    )
    if queue and not (queue.exists() and ids_to_enqueue.isEmpty()):
        queue.append(ids_to_enqueue)

    def apply_upserts(stored: DataFrame, _: DataFrame) -> DataFrame:
        return stored.join(updated, "review_id", "left_anti").unionByName(upserts)

    # Include the old rows: a date change moves a review between partitions, so both must be rewritten.
    archive.merge(
        upserts.unionByName(existing.join(updated, "review_id", "left_semi")),
        apply_upserts,
        rebalance=False,
    )
    return merged.select("review_id", "merge_action")


def enrich_pending_reviews(
    reviews: StoredTable,
    failures: StoredTable,
    enricher: Enricher,
    among: DataFrame | None = None,
) -> DataFrame:
    """Enrich pending reviews, optionally limited to the ids in ``among``, and return those that succeeded."""
    pending = reviews.read().filter(enricher.is_due())
    pending = (
        pending if among is None else pending.join(among, "review_id", "left_semi")
    )
    results = checkpoint(enricher(repartition_for_parallelism(pending.distinct())))
    record_failures(failures, results)
    enriched = results.dropna(subset=list(DERIVED_COLUMNS))
    update_by_review_id(reviews, enriched, *DERIVED_COLUMNS)
    return enriched


def write_missing_offers(
    reviews: StoredTable,
    drafts: StoredTable,
    failures: StoredTable,
    model_name: str | None,
    model: TextModel | None,
) -> DataFrame:
    """Generate an offer for each review that is missing one, and return those reviews with their offer terms.

    Responses are first cached in ``drafts``, keyed by review id and prompt hash. If a run stops before updating the
    reviews, the next run reuses them instead of calling the model again.
    """
    join_keys = ["review_id", "prompt_digest"]
    with_prompts = offers.with_offer_prompt(
        offers.filter_missing_offers(reviews.read())
    )
    pending = uncached = with_prompts.drop("offer").withColumn(
        "prompt_digest", sha2("prompt", 256)
    )
    if drafts.exists():
        uncached = pending.join(drafts.read(), join_keys, "left_anti")
    results = checkpoint(
        offers.draft_offers(uncached, model_name or "", model).select(
            *join_keys, "offer", "failure"
        )
    )
    new_drafts = results.filter("failure is null").drop("failure")
    if not (drafts.exists() and new_drafts.isEmpty()):
        drafts.append(new_drafts)
    record_failures(failures, results)
    update_columns = dict.fromkeys(["review_id", "offer", *reviews.placing_columns()])
    updates = checkpoint(pending.join(drafts.read(), join_keys).select(*update_columns))
    update_by_review_id(reviews, updates, "offer")
    with_offers = with_prompts.drop("offer").join(
        updates.select("review_id", "offer"), "review_id"
    )
    return with_offers.select(*reviews.read().columns, "discount_percent", "code_epoch")
