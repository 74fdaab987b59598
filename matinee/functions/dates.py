"""Calendar fields and timestamp conversions that are independent of time zone and locale.

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert a ``timestamp_ntz`` using the
session time zone, which shifts times that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    current_date,
    explode,
    expr,
    sequence,
    substring_index,
    trunc,
    unix_date,
    weekday,
    weekofyear,
)

SECONDS_PER_DAY = 86_400


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike ``lit``, this supports years before 1000."""
    return expr(f"date'{day.isoformat()}'")


def today_or_current(today: date | None) -> Column:
    """Return the reference date for relative windows: ``today`` if given, otherwise the current date."""
    return current_date() if today is None else date_literal(today)


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def weekend_flag(day: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (weekday(day) >= 5).cast("int")


def week_flag(day: Column | str, weeks: Collection[int]) -> Column:
    """Return 1 if the date's ISO week is in ``weeks``, otherwise 0."""
    return weekofyear(day).isin(*weeks).cast("int")


def each_day(start_date: date, end_date: date) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The last day, {end_date}, is before the first, {start_date}."
        )
    return explode(sequence(date_literal(start_date), date_literal(end_date)))


def start_of_day(day: Column | str) -> Column:
    """Return midnight on the given date as a ``timestamp_ntz``."""
    return _to_column(day).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(_to_column(timestamp).cast("date"), "month")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the Unix epoch, rounding down even before 1970."""
    timestamp = _to_column(timestamp)
    day = timestamp.cast("date")
    return unix_date(day).cast("bigint") * SECONDS_PER_DAY + (
        timestamp - start_of_day(day)
    ).cast("bigint")


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(_to_column(timestamp).cast("string"), ".", 1)
