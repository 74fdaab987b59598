"""Topic-level sentiment analysis of reviews, and a monthly digest built from it.

A cinema's reviews are never collected into a single partition. Each review is reduced to a score and a quote
per topic it mentions, so the aggregation shuffles only counts and the strongest quotes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, struct

from matinee.functions.dates import month_start
from matinee.functions.numbers import finite_or_null
from matinee.functions.sql import let
from matinee.functions.words import LETTER
from matinee.operators.distribution import lookup_join, repartition_for_parallelism
from matinee.operators.text.sentiment import BUILT_IN_LOOKUP, valence
from matinee.operators.text.word_tables import literal_lookup

# Review topics and the English nouns used to detect them.
TOPICS = {
    "seats": "seat armrest cushion balcony legroom recliner",
    "picture and sound": "screen picture projector sound dialogue volume subtitle",
    "food": "food popcorn sandwich dessert coffee drink snack",
    "staff": "staff team cashier usher waiter manager service",
    "prices": "price ticket membership surcharge fee",
    "the building": "foyer corridor staircase lift toilet entrance parking",
}
_TOPIC_LOOKUP = literal_lookup(
    {
        form: topic
        for topic, nouns in TOPICS.items()
        for noun in nouns.split()
        for form in (noun, f"{noun}s")
    },
    "string",
)
# Clauses end at a sentence boundary or at "but", and are capped at about 160 characters.
_CLAUSE_PATTERN = (
    r"(?siU)(?=\S)(?:but )?(.{0,160}?(?:[.!?](?!\S)|,(?= but ))|.{0,160}\S{1,40}+)"
)

_CINEMA_MONTH_KEY = ["cinema_id", "month_start"]
# A sentence with a null input evaluates to null, so concat_ws omits it.
_BRIEFING_SQL = """concat_ws(' ',
    coalesce(cinema_name, 'Cinema ' || cinema_id) || ', ' || monthname(month_start) || ' ' || year(month_start)
        || ': ' || n_reviews || if(n_reviews = 1, ' review.', ' reviews.'),
    'Unhappy: ' || int(round(100 * unhappy_share)) || '%'
        || coalesce(' (the month before: ' || int(round(100 * share_before)) || '%)', '') || '.',
    'Most praised: ' || praise.topic || ', in ' || praise.n || ' of them: "' || praise.quote || '"',
    'Most blamed: ' || blame.topic || ', in ' || blame.n || ' of them: "' || blame.quote || '"'
)"""


def _topic_sentiment_sql(text: str) -> str:
    """Build SQL for one struct per topic mentioned in a text: the ``topic``, its total ``score`` and a ``quote``."""
    topics = f"transform(regexp_extract_all(lower(_clause), r'{LETTER}++', 0), _word -> {_TOPIC_LOOKUP('_word')})"
    score = f"if(size(_named) > 0, {valence('_clause', BUILT_IN_LOOKUP)}, 0d)"
    scored_clause = let(
        f"struct({score} as score, _clause as quote, _named as topics)",
        _named=f"array_compact({topics})",
    )
    topic_summary = let(
        "struct(_topic as topic, _score as score, if(_score > 0, array_max(_about), array_min(_about)).quote as quote)",
        _about="filter(_judged, _one -> array_contains(_one.topics, _topic))",
        _score="aggregate(_about, 0d, (_sum, _one) -> _sum + _one.score)",
    )
    return let(
        f"transform(array_distinct(flatten(_judged.topics)), _topic -> {topic_summary})",
        _judged=f"transform(regexp_extract_all({text}, r'{_CLAUSE_PATTERN}'), _clause -> {scored_clause})",
    )


def aggregate_topic_sentiment(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count positive and negative reviews per group and topic, with the strongest quote for each polarity."""
    clean_quote_sql = r"trim(trailing ',' from regexp_replace({}, r'(?U)\s+', ' '))"
    return (
        repartition_for_parallelism(reviews.select(*keys, "review_en"))
        .selectExpr(*keys, f"inline({_topic_sentiment_sql('review_en')})")
        .filter("score != 0")
        .groupBy(*keys, "topic")
        .agg(
            expr("count_if(score > 0) as n_praising"),
            expr("count_if(score < 0) as n_blaming"),
            expr(
                clean_quote_sql.format(
                    "max(if(score > 0, struct(score, quote), null)).quote"
                )
            ).alias("praise_quote"),
            expr(
                clean_quote_sql.format(
                    "min(if(score < 0, struct(score, quote), null)).quote"
                )
            ).alias("blame_quote"),
        )
    )


def _get_top_topics(reviews: DataFrame) -> DataFrame:
    """Return the topics with the highest positive and negative review counts for each cinema and month."""
    top_topic_sql = (
        "max(struct({0} as n, topic, {1}_quote as quote)) filter (where {0} > 0) as {1}"
    )
    return (
        aggregate_topic_sentiment(reviews, _CINEMA_MONTH_KEY)
        .groupBy(*_CINEMA_MONTH_KEY)
        .agg(
            expr(top_topic_sql.format("n_praising", "praise")),
            expr(top_topic_sql.format("n_blaming", "blame")),
        )
    )


def _aggregate_monthly_sentiment(reviews: DataFrame) -> DataFrame:
    """Compute the review count and ``unhappy_share`` per cinema and month, plus the previous month's share."""
    previous_row = lag(struct("month_start", "unhappy_share"))
    is_consecutive = "add_months(earlier.month_start, 1) = month_start"
    return (
        reviews.groupBy(*_CINEMA_MONTH_KEY)
        .agg(
            expr("count(*) as n_reviews"), expr("avg(int(score <= 0)) as unhappy_share")
        )
        .withColumn(
            "earlier",
            previous_row.over(Window.partitionBy("cinema_id").orderBy("month_start")),
        )
        .withColumn(
            "share_before", expr(f"if({is_consecutive}, earlier.unhappy_share, null)")
        )
    )


def build_monthly_digest(reviews: DataFrame, cinemas: DataFrame) -> DataFrame:
    """Build a ``briefing`` for each cinema and month with reviews: sentiment, its monthly change and top topics."""
    valid_reviews = reviews.filter(
        "cinema_id is not null and review_date is not null"
    ).withColumns(
        {
            "month_start": month_start("review_date"),
            "score": finite_or_null("sentiment"),
        }
    )
    summary = _aggregate_monthly_sentiment(valid_reviews).join(
        _get_top_topics(valid_reviews), _CINEMA_MONTH_KEY, "left"
    )
    return lookup_join(
        summary, cinemas.select("cinema_id", "cinema_name"), ["cinema_id"]
    ).selectExpr(
        *_CINEMA_MONTH_KEY,
        "cinema_name",
        "n_reviews",
        "unhappy_share",
        "praise.topic as most_praised",
        "blame.topic as most_blamed",
        f"{_BRIEFING_SQL} as briefing",
    )
