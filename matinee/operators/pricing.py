"""Exact decimal calculations on sales, using small lookup tables of prices or rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from matinee.functions.numbers import rounded_quotient
from matinee.operators.distribution import lookup_join
from matinee.operators.updates import update_where


def scale_by_rules(df: DataFrame, amount_column: str, rules: DataFrame) -> DataFrame:
    """Add ``factor`` and ``scaled_amount``, both null where no rule matches.

    ``rules`` must contain ``factor``; its other columns are the join keys.
    """
    join_keys = [name for name in rules.columns if name != "factor"]
    return lookup_join(df, rules, join_keys).withColumn(
        "scaled_amount", col(amount_column) * col("factor")
    )


def amount_to_units(
    df: DataFrame, amount_column: str, prices: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add ``units``: the amount divided by ``price`` and rounded to a whole number, or null if there is no price."""
    return lookup_join(df, prices, join_keys).select(
        *df.columns, rounded_quotient(amount_column, "price").alias("units")
    )


def fill_missing_amounts(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Impute null ``total_amount`` values from the list price where tickets were sold, and set ``was_filled``.

    Rows whose computed amount would overflow the column are left unchanged. Flags from earlier runs are preserved.
    """
    if "was_filled" not in sales.columns:
        sales = sales.withColumn("was_filled", lit(False))
    imputed_amount = expr("try_cast(qty * price as decimal(10,2))")
    return update_where(
        lookup_join(sales, prices, ["ticket_type"]),
        expr("total_amount is null and qty > 0") & imputed_amount.isNotNull(),
        {"total_amount": imputed_amount, "was_filled": lit(True)},
    ).select(*sales.columns)
