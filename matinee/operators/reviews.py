"""Row-level review operations: enrichment, review desk labels, search and upserts into the archive."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
    substring,
    when,
)

from matinee.functions.dates import format_timestamp
from matinee.functions.numbers import format_two_decimals
from matinee.functions.strings import (
    fill_template,
    map_to_label,
    matches_pattern,
    replace_text,
)
from matinee.operators.distribution import repartition_for_parallelism
from matinee.operators.text import (
    TextModel,
    with_sentiment,
    with_summary,
    with_translation,
)
from matinee.operators.text.sentiment import build_lexicon
from matinee.operators.text.translation import glossary_table
from matinee.operators.text.word_tables import WordTable
from matinee.operators.updates import update_where

DERIVED_COLUMNS = ("review_en", "sentiment", "review_en_summary")

# Title labels: an emoji for sentiment above each threshold and a flag for each language, both with a fallback.
SENTIMENT_BANDS = {0.5: " 😊 ", 0.0: " 🤨 "}
LOWEST_BAND = " 🤬 "
LANGUAGE_BADGES = {"en": " 🇬🇧 ", "fr": " 🇫🇷 "}
DEFAULT_BADGE = " 🏴 "
TITLE_SNIPPET_LENGTH = 40


def deduplicate_reviews(feed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate ``review_id`` and ``columns``, then repartition. Assumes rows with the same id are identical."""
    return repartition_for_parallelism(feed.select("review_id", *columns).distinct())


@dataclass(frozen=True)
class Enricher:
    """Translates reviews into English, then scores and summarizes the translation.

    ``languages`` restricts which source languages are sent to the translator; the default is all of them.
    """

    translator: WordTable | TextModel
    scorer: WordTable | TextModel
    summarizer: TextModel | None = None
    languages: Collection[str] | None = None

    @classmethod
    def built_in(cls, glossary: DataFrame, sentiment_terms: DataFrame) -> Enricher:
        """Create an enricher that uses a glossary and a sentiment lexicon instead of models."""
        return cls(glossary_table(glossary), build_lexicon(sentiment_terms))

    def is_due(self) -> Column:
        """Match reviews with a name, text in a supported language, and a null in any of the ``DERIVED_COLUMNS``."""
        is_incomplete = " or ".join(f"{name} is null" for name in DERIVED_COLUMNS)
        is_pending = expr(
            f"name is not null and review is not null and ({is_incomplete})"
        )
        return (
            is_pending
            if self.languages is None
            else is_pending & col("lang").isin("en", *self.languages)
        )

    def __call__(self, reviews: DataFrame) -> DataFrame:
        """Populate either all or none of the ``DERIVED_COLUMNS`` for each pending review.

        Adds a ``failure`` struct with the ``stage`` and ``error`` of a model call that failed or returned null.
        Already enriched reviews keep their values and trigger no model calls, so the operation is idempotent.
        """
        df = reviews.withColumn("_due", when(self.is_due(), col("review")))
        df = with_translation(
            df, "_due", col("lang"), lit("en"), self.translator, "_translation"
        )
        df = with_sentiment(df, "_translation", self.scorer, "_sentiment")
        df = with_summary(df, "_translation", self.summarizer, "_summary")
        stages = ("translation", "sentiment", "summary")
        failures = [
            when(
                isnotnull("_translation") | isnotnull(f"_{stage}_error"),
                failure(stage, f"_{stage}"),
            )
            for stage in stages
            if f"_{stage}_error" in df.columns
        ]
        no_failure = lit(None).cast("struct<stage: string, error: string>")
        df = df.withColumn("failure", coalesce(*failures, no_failure))
        results = {
            name: col(f"_{stage}") for name, stage in zip(DERIVED_COLUMNS, stages)
        }
        is_complete = expr("_translation is not null and failure is null")
        return update_where(df, is_complete, results).select(
            *reviews.columns, "failure"
        )


def failure(stage: str, output: str) -> Column:
    """Build a struct of ``stage`` and ``error`` for rows where the model's ``output`` column is null."""
    error = coalesce(f"{output}_error", lit("The model gave no result."))
    return when(isnull(output), struct(lit(stage).alias("stage"), error.alias("error")))


def sentiment_band(
    score: str,
    bands: Mapping[float, str] = SENTIMENT_BANDS,
    lowest: str = LOWEST_BAND,
    unscored: str = LOWEST_BAND,
) -> Column:
    """Return the label of the highest threshold exceeded, ``lowest`` if none is, or ``unscored`` for null and NaN."""
    label = when(isnull(score) | isnan(score), unscored)
    for threshold in sorted(bands, reverse=True):
        label = label.when(col(score) > threshold, bands[threshold])
    return label.otherwise(lowest)


def language_badge(
    lang: str, badges: Mapping[str, str] = LANGUAGE_BADGES, default: str = DEFAULT_BADGE
) -> Column:
    """Look up the badge for a language code by exact match."""
    return map_to_label(col(lang), badges, default)


def with_title(reviews: DataFrame) -> DataFrame:
    """Add a one-line ``title`` made of the review's timestamp, opening text, ``band`` and ``badge``."""
    title = fill_template(
        "{time} | {opening} ... {band}{badge}",
        time=format_timestamp("review_date"),
        opening=substring("review", 1, TITLE_SNIPPET_LENGTH),
    )
    labelled = reviews.withColumns(
        {"band": sentiment_band("sentiment"), "badge": language_badge("lang")}
    )
    return labelled.withColumn("title", title)


def get_review_details(
    reviews: DataFrame, review_ids: Sequence[int] | None = None
) -> DataFrame:
    """Select the review desk's display columns for the given ``review_ids``, or for all reviews by default."""
    selected = (
        reviews
        if review_ids is None
        else reviews.filter(col("review_id").isin(list(review_ids)))
    )
    return selected.select(
        "review_id",
        fill_template("{name} ({email})").alias("author_line"),
        format_two_decimals("sentiment").alias("score_text"),
        "review_en_summary",
        "review_en",
        "review",
        replace_text("review", "'", "''").alias("quoted_review"),
        col("offer").isNotNull().alias("has_offer"),
    )


def search_patterns(df: DataFrame, text: str, patterns: Sequence[str]) -> DataFrame:
    """Return each row once per wildcard pattern that its text matches, with a 1-based ``pattern_no``."""
    matches = (
        when(matches_pattern(text, pattern), i)
        for i, pattern in enumerate(patterns, start=1)
    )
    return df.withColumn(
        "pattern_no", explode(array(*matches).cast("array<int>"))
    ).filter("pattern_no is not null")


def merge_feed(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed into the archive, recording each review's ``merge_action``.

    The action is ``kept``, ``inserted``, ``updated`` or, if the text or language changed, ``rewritten``.
    Rewritten reviews have their derived columns reset to null but keep any offer that was already sent.
    """
    feed_columns = [
        name for name in archive.columns if name in feed.columns and name != "review_id"
    ]
    incoming = (
        feed.select("review_id", *feed_columns)
        .distinct()
        .select("review_id", struct(*feed_columns).alias("new"))
    )
    action = """case
        when new is null then 'kept'
        when is_archived is null then 'inserted'
        when lang <=> new.lang and review <=> new.review then 'updated'
        else 'rewritten'
    end"""
    merged = (
        archive.withColumn("is_archived", lit(True))
        .join(incoming, "review_id", "full")
        .withColumn("merge_action", expr(action))
    )
    merged = update_where(
        merged,
        expr("new is not null"),
        {name: col(f"new.{name}") for name in feed_columns},
    )
    merged = update_where(
        merged,
        expr("merge_action = 'rewritten'"),
        dict.fromkeys(DERIVED_COLUMNS, lit(None)),
    )
    return merged.select(
        "review_id", "merge_action", *archive.drop("review_id", "merge_action").columns
    )
