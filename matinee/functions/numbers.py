"""Numeric expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_number,
    isnan,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite, propagating nulls. NaN is false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(column_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(column_name), col(column_name))


def is_above(column_name: str, threshold: float) -> Column:
    """Check whether the column exceeds ``threshold``. Unlike ``>``, this returns false for NaN and null."""
    return coalesce((col(column_name) > threshold) & ~isnan(column_name), lit(False))


def uniform_integer(
    low: Column, high: Column, *key_columns: Column | str, seed: int = 0
) -> Column:
    """Return a pseudorandom integer from ``low`` to ``high``, inclusive.

    The value is a hash of the seed and the row's key. Unlike ``rand``, it is deterministic regardless of row
    order, partitioning and task retries.
    """
    return low + pmod(xxhash64(lit(seed), *key_columns), high - low + 1)


def rounded_quotient(amount: Column | str, price: Column | str) -> Column:
    """Round ``amount / price`` to the nearest integer, with ties away from zero. Return null if the price is 0.

    Spark divides two ``decimal(10,2)`` values to 13 decimal places, enough to distinguish exact ties from near ties.
    """
    return F.round(try_divide(amount, price)).cast("bigint")


def format_two_decimals(column_name: str) -> Column:
    """Format a number like ``1,234.12``, rounding exact ties to even. Return null for non-finite values.

    As with any shortest representation of a double, the result has at most 17 significant digits.
    """
    return format_number(finite_or_null(column_name), 2)
