"""The calendar dimension, date features and time windows."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, timedelta
from itertools import pairwise
from typing import NamedTuple

from dateutil.relativedelta import relativedelta
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    date_sub,
    dayname,
    dayofmonth,
    dayofyear,
    month,
    monthname,
    weekofyear,
    year,
)

from matinee.functions.dates import (
    date_literal,
    each_day,
    iso_weekday,
    today_or_current,
    week_flag,
)
from matinee.operators.distribution import BROADCAST_ROWS

# ISO week numbers of school holidays.
SCHOOL_HOLIDAY_WEEKS = (
    8,
    9,
    14,
    15,
    16,
    17,
    22,
    23,
    31,
    32,
    33,
    34,
    35,
    36,
    44,
    45,
    51,
    52,
    53,
)

DATE_FEATURES = (
    "year",
    "month",
    "month_name",
    "day_of_month",
    "day_of_week",
    "day_name",
    "week_of_year",
    "day_of_year",
    "is_school_holiday_week",
)


class Period(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date

    @classmethod
    def starting(cls, first: date, days: int) -> Period:
        """Create a period of ``days`` days starting on ``first``."""
        if days < 1:
            raise ValueError(f"A period needs at least one day, not {days}.")
        return cls(first, first + timedelta(days - 1))

    def cut(self, n_parts: int) -> list[Period]:
        """Split this period into at most ``n_parts`` periods of roughly equal length."""
        n_days = (self.last - self.first).days + 1
        offsets = sorted({n_days * part // n_parts for part in range(n_parts + 1)})
        return [
            Period.starting(self.first + timedelta(start), end - start)
            for start, end in pairwise(offsets)
        ]

    def holds(self, date_column: str) -> Column:
        """Return a predicate that checks whether ``date_column`` falls within the period."""
        return col(date_column).between(
            date_literal(self.first), date_literal(self.last)
        )

    def each_day(self) -> Column:
        """Return a generator column that produces one row per day."""
        return each_day(self.first, self.last)


class TimeSplit(NamedTuple):
    """A training period and the scoring period that directly follows it."""

    train: Period
    score: Period

    @classmethod
    def at(
        cls,
        today: date | None = None,
        years: int = 2,
        holdout: int = 30,
        horizon: int = 30,
    ) -> TimeSplit:
        """Create a split relative to ``today``.

        Training runs from ``years`` years ago to ``holdout`` days ago. Scoring starts the next day and ends
        ``horizon`` days after today.
        """
        today = today or date.today()
        return cls(
            Period(today - relativedelta(years=years), today - timedelta(holdout)),
            Period(today - timedelta(holdout - 1), today + timedelta(horizon)),
        )

    @property
    def whole(self) -> Period:
        """The period spanning both training and scoring."""
        return Period(self.train.first, self.score.last)


def holiday_flag(date_column: Column | str) -> Column:
    """Return 1 for dates in a school holiday week, otherwise 0."""
    return week_flag(date_column, SCHOOL_HOLIDAY_WEEKS)


def with_date_features(
    df: DataFrame, date_column: str, holidays: Collection[int] = SCHOOL_HOLIDAY_WEEKS
) -> DataFrame:
    """Add the ``DATE_FEATURES`` of a date column. The weekday is a string so that models treat it as categorical."""
    return df.withColumns(
        {
            "year": year(date_column),
            "month": month(date_column),
            "month_name": monthname(date_column),
            "day_of_month": dayofmonth(date_column),
            "day_of_week": iso_weekday(date_column).cast("string"),
            "day_name": dayname(date_column),
            "week_of_year": weekofyear(date_column),
            "day_of_year": dayofyear(date_column),
            "is_school_holiday_week": week_flag(date_column, holidays),
        }
    )


def calendar(
    keys: DataFrame, period: Period, holidays: Collection[int] = SCHOOL_HOLIDAY_WEEKS
) -> DataFrame:
    """Build a calendar with one row per ``keys`` row and day: ``date_value``, the date features, then the keys."""
    days = keys.withColumn("date_value", period.each_day())
    return with_date_features(days, "date_value", holidays).select(
        "date_value", *DATE_FEATURES, *keys.columns
    )


def calendar_days(
    spark: SparkSession,
    period: Period,
    holidays: Collection[int] = SCHOOL_HOLIDAY_WEEKS,
) -> DataFrame:
    """Build a calendar with one row per day and no key columns."""
    return calendar(spark.range(0, 1, 1, 1).drop("id"), period, holidays)


def join_to_calendar(
    facts: DataFrame, calendar_df: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Right-join facts to a calendar; ``on`` maps each join key in ``facts`` to its calendar column.

    Unmatched calendar rows appear once, with null measures. Spark cannot broadcast the preserved side of
    an outer join and would shuffle all facts on low-cardinality keys. Instead, matched rows come from an
    inner join, and unmatched rows from an anti join against the distinct fact keys.
    """
    join_keys = list(on.values())
    facts = facts.withColumnsRenamed(dict(on))
    lookup = (
        broadcast(calendar_df) if calendar_df.count() <= BROADCAST_ROWS else calendar_df
    )
    matched = facts.join(lookup, join_keys)
    unmatched = calendar_df.join(
        facts.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    measures = [name for name in facts.columns if name not in join_keys]
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        *measures, *calendar_df.columns
    )


def filter_recent(
    df: DataFrame, date_column: str, lookback_days: int, today: date | None = None
) -> DataFrame:
    """Keep rows dated at most ``lookback_days`` before ``today`` (default: current date), including future rows."""
    return df.filter(
        col(date_column) >= date_sub(today_or_current(today), lookback_days)
    )
