"""Review sentiment aggregations by cinema.

Each operator pre-aggregates before the shuffle and ranks or joins only the aggregates. This avoids data skew,
even when one cinema has a third of all reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    desc,
    explode,
    last,
    lit,
    row_number,
    sequence,
    unix_date,
)

from matinee.functions.dates import start_of_day, month_start
from matinee.functions.numbers import finite_or_null, is_finite
from matinee.functions.words import words
from matinee.operators.distribution import (
    broadcast_if_small,
    repartition_for_parallelism,
)

_SKETCH_BITS = 14


def monthly_scorecard(reviews: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate tickets, review sentiment and offers for each cinema and month with a sale or a review."""
    keys = ["cinema_id", "month_start"]
    count_exprs = {
        "n_reviews": "count(*)",
        "n_happy": "count_if(score > 0.5)",
        "n_mixed": "count_if(score > 0 and score <= 0.5)",
        "n_unhappy": "count_if(score <= 0)",
        "n_offers": "count(offer)",
    }
    monthly_reviews = (
        reviews.withColumns(
            {
                "month_start": month_start("review_date"),
                "score": finite_or_null("sentiment"),
            }
        )
        .filter("cinema_id is not null and review_date is not null")
        .groupBy(*keys)
        .agg(*(F.expr(f"{expr} as {name}") for name, expr in count_exprs.items()))
    )
    monthly_sales = (
        sales.filter("cinema_id is not null and ticket_date is not null")
        .groupBy("cinema_id", month_start("ticket_date").alias("month_start"))
        .agg(F.expr("sum(qty) as qty"))
    )
    joined = monthly_sales.join(monthly_reviews, keys, "full").fillna(
        0, list(count_exprs)
    )
    return joined.withColumn(
        "unhappy_per_1000", F.expr("if(qty > 0, 1000 * n_unhappy / qty, null)")
    )


def build_sentiment_features(
    sales: DataFrame, reviews: DataFrame, days: int = 28
) -> DataFrame:
    """Return daily tickets per cinema, with review metrics for the preceding ``days`` and the latest prior score.

    The range join and the as-of join are both implemented as windows over a union of daily aggregates per cinema.
    """
    daily_sales = (
        sales.filter("cinema_id is not null and ticket_date is not null")
        .groupBy("cinema_id", "ticket_date")
        .agg(F.expr("sum(qty) as qty"))
    )
    daily_reviews = (
        reviews.filter("cinema_id is not null and review_date is not null")
        .filter(is_finite("sentiment"))
        .groupBy("cinema_id", F.expr("date(review_date) as ticket_date"))
        .agg(
            F.expr("count(*) as n"),
            F.expr("count_if(sentiment <= 0) as n_unhappy"),
            F.expr("max_by(sentiment, struct(review_date, review_id)) as latest"),
        )
    )
    window = Window.partitionBy("cinema_id").orderBy("day")
    rolling_window = window.rangeBetween(-days, -1)
    expanding_window = window.rangeBetween(Window.unboundedPreceding, -1)
    features = {
        f"n_reviews_{days}d": coalesce(F.sum("n").over(rolling_window), lit(0)),
        f"unhappy_share_{days}d": F.sum("n_unhappy").over(rolling_window)
        / F.sum("n").over(rolling_window),
        "last_sentiment": last("latest", ignorenulls=True).over(expanding_window),
        "days_since_review": col("day")
        - F.max(F.expr("if(n > 0, day, null)")).over(expanding_window),
    }
    return (
        daily_sales.unionByName(daily_reviews, allowMissingColumns=True)
        .withColumn("day", unix_date("ticket_date"))
        .withColumns(features)
        .filter("n is null")
        .select(*daily_sales.columns, *features)
    )


def count_reviews_by_window(reviews: DataFrame, days: int = 7) -> DataFrame:
    """Return review counts and the lowest score per cinema in sliding windows of ``days``, starting each midnight."""
    return (
        reviews.filter("cinema_id is not null and review_date is not null")
        .withColumns(
            {"score": finite_or_null("sentiment"), "day": F.expr("date(review_date)")}
        )
        .withColumn("start", explode(sequence(date_sub("day", days - 1), "day")))
        .groupBy("cinema_id", start_of_day("start").alias("window_start"))
        .agg(
            F.expr("count(*) as n_reviews"),
            F.expr("count(score) as n_scored"),
            F.expr("count_if(score <= 0) as n_unhappy"),
            F.expr("min(score) as lowest_sentiment"),
        )
    )


def top_complaint_words(
    reviews: DataFrame, sentiment_terms: DataFrame, top_n: int
) -> DataFrame:
    """Return each cinema's ``top_n`` negative terms, with the count and share of unhappy reviews containing them."""
    unhappy_reviews = reviews.filter(
        "cinema_id is not null and review_en is not null and sentiment <= 0"
    )
    negative_terms = sentiment_terms.filter("weight < 0").selectExpr("term as word")
    rank_window = Window.partitionBy("cinema_id").orderBy(desc("n_reviews"), "word")
    return (
        repartition_for_parallelism(unhappy_reviews.select("cinema_id", "review_en"))
        .selectExpr(
            "cinema_id", f"explode(array_distinct({words('review_en')})) as word"
        )
        .join(broadcast_if_small(negative_terms), "word", "left_semi")
        .groupBy("cinema_id", "word")
        .agg(F.expr("count(*) as n_reviews"))
        .withColumn("word_rank", row_number().over(rank_window))
        .filter(col("word_rank") <= top_n)
        .join(unhappy_reviews.groupBy("cinema_id").count(), "cinema_id")
        .selectExpr(
            "cinema_id",
            "word_rank",
            "word",
            "n_reviews",
            "n_reviews / count as review_share",
        )
    )


def count_customers(reviews: DataFrame) -> DataFrame:
    """Estimate distinct counts of all customers and unhappy customers, per cinema and chain-wide, to about 1%.

    Customers are identified by trimmed, lowercased email address. The chain's HyperLogLog sketch is the
    union of the per-cinema sketches, so email addresses are never shuffled.
    """
    sketches = (
        reviews.withColumn("customer", F.expr("nullif(lower(trim(email)), '')"))
        .groupBy("cinema_id")
        .agg(
            F.expr("count(*) as n_reviews"),
            F.expr(f"hll_sketch_agg(customer, {_SKETCH_BITS}) as everyone"),
            F.expr(
                f"hll_sketch_agg(if(sentiment <= 0, customer, null), {_SKETCH_BITS}) as unhappy"
            ),
        )
    )
    chain_totals = sketches.selectExpr(
        "'chain'",
        "null",
        "coalesce(sum(n_reviews), 0)",
        "hll_union_agg(everyone)",
        "hll_union_agg(unhappy)",
    )
    return (
        sketches.filter("cinema_id is not null")
        .selectExpr("'cinema' as level_name", "*")
        .union(chain_totals)
        .selectExpr(
            "level_name",
            "cinema_id",
            "n_reviews",
            "hll_sketch_estimate(everyone) as n_customers",
            "hll_sketch_estimate(unhappy) as n_unhappy_customers",
        )
    )
