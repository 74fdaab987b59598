"""Build LLM prompts for personalized food offers and validate the generated text."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, conv, lit, regexp_extract_all, when

from matinee.functions.dates import epoch_seconds, format_timestamp
from matinee.functions.numbers import finite_or_null, is_above, uniform_integer
from matinee.functions.strings import fill_template, replace_text
from matinee.operators.distribution import (
    add_row_positions,
    repartition_for_parallelism,
    cross_join_values,
)
from matinee.operators.reviews import failure, with_title
from matinee.operators.text import TextModel, with_completion

# Food discount percentages, and the maximum length of the prefix before an offer code's epoch seconds.
HAPPY_DISCOUNT_PERCENT = 10
UNHAPPY_DISCOUNT_PERCENT = 25
CODE_PREFIX_LENGTH = 4

_BASE_PROMPT = (
    "You write for our cinema. Send the author of the review below one cheerful email, emoji welcome, with a "
    f"single food discount: {HAPPY_DISCOUNT_PERCENT}% if the review is happy, {UNHAPPY_DISCOUNT_PERCENT}% if it is unhappy. "
    "Ask them to show the email at reception."
)
# LLMs are unreliable at arithmetic, so the prompt also includes the precomputed discount and code.
OFFER_PROMPT = (
    _BASE_PROMPT
    + " Give one code in angle brackets: up to four letters or digits, then the review's date, "
    "{date_text}, in epoch seconds. Do not quote the review or make up facts. For this review that means:\n"
    "Discount: {discount_percent}%\n"
    "Code: <{code}{code_epoch}>\n"
    "{review_block}"
)
COMPARISON_PROMPT = _BASE_PROMPT + "\n<review>{review_en}</review>"

_CODE_PATTERN = "<([A-Za-z0-9]++)>"
_DISCOUNT_PATTERN = "(?<![0-9])([0-9]++)%"


def discount_percent() -> Column:
    """Return the discount percentage for a review's sentiment. An unscored review counts as unhappy."""
    return when(is_above("sentiment", 0), HAPPY_DISCOUNT_PERCENT).otherwise(
        UNHAPPY_DISCOUNT_PERCENT
    )


def filter_missing_offers(reviews: DataFrame) -> DataFrame:
    """Return reviews without an offer that have the text and date required for a prompt."""
    return reviews.filter(
        "offer is null and review_en is not null and review_date is not null"
    )


def build_worklist(reviews: DataFrame) -> DataFrame:
    """List the titles of reviews without an offer, numbered by ascending sentiment and date, with unscored last."""
    pending = with_title(filter_missing_offers(reviews)).select(
        "review_id", "review_date", "sentiment", "title"
    )
    scored = pending.withColumn(
        "score", coalesce(finite_or_null("sentiment"), lit(math.inf))
    )
    ranked, _ = add_row_positions(scored, "score", "review_date", "review_id")
    return ranked.selectExpr(
        "position + 1 as list_no", "review_id", "sentiment", "title"
    )


def with_offer_prompt(reviews: DataFrame) -> DataFrame:
    """Add ``prompt`` and its inputs: ``date_text``, ``review_block``, ``discount_percent`` and ``code_epoch``."""
    prompt_columns = {
        "date_text": format_timestamp("review_date"),
        "review_block": fill_template(
            "<review>{text}</review>", text=replace_text("review_en", "'", "")
        ),
        "discount_percent": discount_percent(),
        "code_epoch": epoch_seconds("review_date"),
    }
    prefix_value = uniform_integer(
        lit(36 ** (CODE_PREFIX_LENGTH - 1)),
        lit(36**CODE_PREFIX_LENGTH - 1),
        "review_id",
    )
    prompt = fill_template(OFFER_PROMPT, code=conv(prefix_value.cast("string"), 10, 36))
    return reviews.withColumns(prompt_columns).withColumn("prompt", prompt)


def draft_offers(
    prompts: DataFrame, model_name: str, text_model: TextModel | None = None
) -> DataFrame:
    """Generate an ``offer`` for each ``prompt``, recording model call errors in ``failure``."""
    completions = with_completion(
        repartition_for_parallelism(prompts),
        lit(model_name),
        "prompt",
        text_model,
        "offer",
    )
    return completions.withColumn("failure", failure("offer", "offer")).drop(
        "offer_error"
    )


def compare_models(
    reviews: DataFrame, models: DataFrame, text_model: TextModel | None = None
) -> DataFrame:
    """Cross join reviews with every ``model_name`` and add each model's ``completion`` for the same ``prompt``."""
    prompts = repartition_for_parallelism(reviews).withColumn(
        "prompt", fill_template(COMPARISON_PROMPT)
    )
    return with_completion(
        cross_join_values(prompts, models, "model_name"),
        "model_name",
        "prompt",
        text_model,
        "completion",
    )


def audit_offers(reviews: DataFrame) -> DataFrame:
    """Check that each offer has exactly one well-formed code and exactly one discount, at the expected percentage."""
    extracted = reviews.filter("offer is not null").select(
        "review_id",
        regexp_extract_all("offer", lit(_CODE_PATTERN)).alias("codes"),
        regexp_extract_all("offer", lit(_DISCOUNT_PATTERN)).alias("discounts"),
        epoch_seconds("review_date").cast("string").alias("epoch"),
        discount_percent().alias("expected_percent"),
    )
    code = "get(codes, 0)"
    well_formed = f"endswith({code}, epoch) and length({code}) - length(epoch) between 1 and {CODE_PREFIX_LENGTH}"
    return extracted.selectExpr(
        "review_id",
        "size(codes) as n_codes",
        "get(codes, 0) as offer_code",
        f"coalesce(size(codes) = 1 and {well_formed}, false) as code_ok",
        "size(discounts) as n_discounts",
        "expected_percent",
        "discounts = array(string(expected_percent)) as discount_ok",
    )
