"""Tests for column expressions, using the standard library as a reference."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import array, col, expr, lit

from matinee.functions import dates, numbers, sql, strings, words
from tests.helpers import evaluate

TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30, 15, 999_999),
    datetime(2024, 11, 3, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59, 1),
    datetime(1, 1, 1),
]


def test_timestamps_ignore_time_zone_and_floor_to_seconds(spark):
    expected_seconds = [
        (ts - datetime(1970, 1, 1)) // timedelta(seconds=1) for ts in TIMESTAMPS
    ]
    assert evaluate(
        spark, [*TIMESTAMPS, None], "timestamp_ntz", dates.epoch_seconds("value")
    ) == [*expected_seconds, None]
    expected_strings = [ts.isoformat(" ", "seconds") for ts in TIMESTAMPS]
    assert (
        evaluate(spark, TIMESTAMPS, "timestamp_ntz", dates.format_timestamp("value"))
        == expected_strings
    )


def test_weeks_and_weekdays_use_iso_numbering(spark):
    days = [date(2021, 1, 3), date(2021, 1, 4), None]
    fields = array(
        dates.iso_weekday("value"),
        dates.weekend_flag("value"),
        dates.week_flag("value", [53]),
    )
    assert evaluate(spark, days, "date", fields) == [
        [7, 1, 1],
        [1, 0, 0],
        [None, None, None],
    ]


def test_is_finite_and_is_above_return_false_for_nan(spark):
    values = [math.nan, math.inf, -math.inf, None, 0.0, 0.1]
    assert evaluate(spark, values, "double", numbers.is_finite("value")) == [
        False,
        False,
        False,
        None,
        True,
        True,
    ]
    assert evaluate(spark, values, "double", numbers.is_above("value", 0)) == [
        False,
        True,
        False,
        False,
        False,
        True,
    ]


def test_format_two_decimals_matches_python(spark):
    values = [n / 2_000 for n in range(-2_000, 2_001)] + [-0.0, 1_234_567.125]
    assert evaluate(spark, values, "double", numbers.format_two_decimals("value")) == [
        f"{value:,.2f}" for value in values
    ]


def test_rounded_quotient_rounds_down_just_below_half(spark):
    amounts = [Decimal(text) for text in ("49999999.99", "50000000.00", "-50000000.00")]
    price = lit(Decimal("99999999.99"))
    assert evaluate(
        spark, amounts, "decimal(10,2)", numbers.rounded_quotient("value", price)
    ) == [0, 1, -1]


def test_matches_pattern_supports_like_wildcards_without_escaping(spark):
    texts = ["A\\É\nz", "a\\é🍿", "aé.", "a\\é", None]
    matches = strings.matches_pattern("value", "a\\é_%")
    assert evaluate(spark, texts, "string", matches) == [True, True, False, False, None]


def test_templates_and_labels_treat_values_as_literals(spark):
    rendered = strings.fill_template("{{{value}}} is {n}%", n=lit(5))
    assert evaluate(spark, ["{n}", None], "string", rendered) == ["{{n}} is 5%", None]
    labelled = strings.map_to_label(col("value"), {"a": "value", None: "none"}, "other")
    assert evaluate(spark, ["a", "A", None], "string", labelled) == [
        "value",
        "other",
        "none",
    ]


def test_words_tokenizes_unicode_letters_and_combining_marks(spark):
    word_counts = expr(sql.value_counts(words.words("value")))
    assert evaluate(spark, ["Café, B2B 𝒜", "", None], "string", word_counts) == [
        [{"n": 2, "item": "b"}, {"n": 1, "item": "café"}, {"n": 1, "item": "𝒜"}],
        [],
        None,
    ]
