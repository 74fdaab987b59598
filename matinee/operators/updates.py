"""``UPDATE`` and ``MERGE`` as DataFrame transforms, for ``StoredTable.rewrite`` and ``StoredTable.merge``."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    first,
    lit,
    max_by,
    raise_error,
    struct,
    to_json,
    when,
)

from matinee.operators.distribution import range_partition, lookup_join
from matinee.session import checkpoint


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Set columns where the condition is true (not false or null). All expressions see the pre-update values."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def update_by_key(df: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Write the non-key columns of ``updates``, including nulls, to every row with a matching key.

    Columns missing from ``df`` are added. Null keys never match. Duplicate keys in ``updates`` are ambiguous
    and fail the job; deduplicate them first with ``latest_per_key``.
    """
    update_cols = [name for name in updates.columns if name not in keys]
    duplicate_key_error = raise_error(
        concat(lit("Two updates have the key "), to_json(struct(*keys)))
    )
    new_values = when(count("*") == 1, first(struct(*update_cols))).otherwise(
        duplicate_key_error
    )
    joined_df = lookup_join(
        df,
        updates.dropna(subset=list(keys)).groupBy(*keys).agg(new_values.alias("_new")),
        keys,
    )
    added_cols = {name: lit(None) for name in update_cols if name not in df.columns}
    assignments = {name: col("_new")[name] for name in update_cols}
    updated_df = update_where(
        joined_df.withColumns(added_cols), col("_new").isNotNull(), assignments
    )
    return updated_df.select(*df.columns, *added_cols)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``. ``aggregates`` sets columns computed over all rows of the key.

    Unlike a ranking window, this partially aggregates a hot key within each task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *aggregates)]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    aggregated_df = df.groupBy(*keys).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return aggregated_df.select(*keys, "_latest.*", *aggregates)


def additive_merge(
    keys: Sequence[str], **combiners: Callable
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Build a function that upserts changes into a table of totals. Both sides must have unique, non-null keys.

    Non-key columns are summed unless ``combiners`` specifies another function, as in
    ``last_seen=F.greatest``. As with SQL ``SUM``, the result is null only if both values are null.
    """

    def upsert(stored: DataFrame, changes: DataFrame) -> DataFrame:
        def merge_column(name: str, dtype: str) -> Column:
            old = col(f"old.{name}")
            new = col(f"new.{name}")
            return coalesce(
                combiners.get(name, operator.add)(old, new).cast(dtype), old, new
            ).alias(name)

        joined_df = stored.alias("old").join(changes.alias("new"), list(keys), "full")
        return joined_df.select(
            *(
                name if name in keys else merge_column(name, dtype)
                for name, dtype in changes.dtypes
            )
        )

    return upsert


def range_partitioned_additive_merge(
    keys: Sequence[str],
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Build an ``additive_merge`` for changes already partitioned on the keys by ``range_partition``.

    The result is also range-partitioned. The first key must have low cardinality, such as a date. Changes whose
    first key is not in the stored table are not shuffled.
    """

    def upsert(stored: DataFrame, changes: DataFrame) -> DataFrame:
        stored_keys_df = broadcast(checkpoint(stored.select(keys[0]).distinct()))
        candidates_df, inserts_df = (
            changes.join(stored_keys_df, keys[0], how)
            for how in ("left_semi", "left_anti")
        )
        sums = (
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in changes.dtypes
            if name not in keys
        )
        merged_df = (
            range_partition(stored.unionByName(candidates_df), keys)
            .groupBy(*keys)
            .agg(*sums)
        )
        return inserts_df.unionByName(merged_df).select(*changes.columns)

    return upsert
