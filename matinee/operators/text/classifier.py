"""A naive Bayes sentiment scorer trained on unigrams and bigrams from labelled texts in any language.

The scorer is a table with one weight per feature. It grows with the vocabulary, so it is joined, never collected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    expr,
    greatest,
    lit,
    log,
    signum,
    sqrt,
    when,
)

from matinee.functions.sql import let, quoted
from matinee.functions.words import words
from matinee.operators.distribution import lookup_join
from matinee.session import checkpoint

# Every text includes the empty feature, so its counts are the class totals. Its weight is the prior log-odds.
_CLASS_TOTALS_FEATURE = "''"
_SMOOTHING = 2
# Store weights as fixed-point integers so that their sum does not depend on row order.
_FIXED_POINT_SCALE = 1_000_000
# Overlapping features are highly correlated, so unscaled log-odds would be overconfident.
_TEMPERATURE = 8


def _explode_features(
    df: DataFrame, text: str, *passthrough_cols: Column | str
) -> DataFrame:
    """Explode each text into one row per distinct ``feature``, keeping ``passthrough_cols``."""
    bigrams = (
        "transform(_words, (_word, _at) -> concat_ws(' ', get(_words, _at - 1), _word))"
    )
    features = let(
        f"array_distinct(array({_CLASS_TOTALS_FEATURE}) || _words || {bigrams})",
        _words=words(quoted(text)),
    )
    return df.select(*passthrough_cols, expr(f"{features} as feature")).withColumn(
        "feature", explode_outer("feature")
    )


def _count_features(labelled: DataFrame, text: str, is_positive: Column) -> DataFrame:
    """Count the positive and negative texts that contain each feature."""
    return (
        _explode_features(labelled, text, is_positive.alias("is_positive"))
        .groupBy("feature")
        .agg(
            expr("count_if(is_positive) as n_positive"),
            expr("count_if(not is_positive) as n_negative"),
        )
    )


def _class_sizes(counts: DataFrame) -> tuple[int, int]:
    return counts.filter(f"feature = {_CLASS_TOTALS_FEATURE}").select(
        "n_positive", "n_negative"
    ).first() or (0, 0)


def train_scorer(labelled: DataFrame, text: str, is_positive: Column) -> DataFrame:
    """Return feature counts with a ``weight``: the log-odds shrunk by its standard error to downweight rare features.

    If either class has no examples, every weight is 0.
    """
    counts = checkpoint(_count_features(labelled, text, is_positive))
    n_pos, n_neg = _class_sizes(counts)
    if not (n_pos and n_neg):
        return counts.withColumn("weight", lit(0).cast("bigint"))
    alpha = _SMOOTHING / (n_pos + n_neg)
    smoothed_pos = col("n_positive") + alpha * n_pos
    smoothed_neg = col("n_negative") + alpha * n_neg
    prior = math.log(n_pos / n_neg)
    log_odds = log(smoothed_pos / smoothed_neg) - prior
    std_error = sqrt(1 / smoothed_pos + 1 / smoothed_neg)
    shrunk_log_odds = signum(log_odds) * greatest(F.abs(log_odds) - std_error, lit(0))
    weight = when(expr(f"feature = {_CLASS_TOTALS_FEATURE}"), prior).otherwise(
        shrunk_log_odds
    )
    return counts.withColumn(
        "weight", F.round(_FIXED_POINT_SCALE * weight).cast("bigint")
    )


def training_size(scorer: DataFrame) -> int:
    """Return the number of texts that the scorer was trained on."""
    return sum(_class_sizes(scorer))


def score_texts(df: DataFrame, text: str, scorer: DataFrame) -> DataFrame:
    """Replace each non-null text with its ``sentiment`` from -1 to 1. The other columns must form a unique key."""
    keys = [name for name in df.columns if name != text]
    weighted = lookup_join(
        _explode_features(df, text, *keys),
        scorer.select("feature", "weight"),
        ["feature"],
    )
    return weighted.groupBy(*keys).agg(
        expr(
            f"tanh(coalesce(sum(weight), 0) / {_FIXED_POINT_SCALE * _TEMPERATURE}) as sentiment"
        )
    )
