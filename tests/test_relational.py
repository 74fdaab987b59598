"""Tests for update operators, and for joins and row numbering under key skew."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from matinee.operators import distribution
from matinee.operators.distribution import (
    lookup_join,
    add_row_positions,
    find_skewed_keys,
    cross_join_values,
    with_salt,
)
from matinee.operators.updates import latest_per_key, update_by_key, update_where
from matinee.sources.inputs import create_literal_df
from tests.helpers import physical_plan, to_sorted_tuples


@pytest.fixture
def skewed(spark):
    return spark.range(3_000).selectExpr(
        "case id % 3 when 0 then 7 when 1 then null else id end as key", "id"
    )


def test_update_where_reads_original_values_and_skips_null_condition(spark):
    df = create_literal_df(spark, [(1, 2), (4, 3), (None, 5)], "a int, b int")
    swapped_df = update_where(df, expr("a < b"), {"a": col("b"), "b": col("a")})
    assert to_sorted_tuples(swapped_df) == [(2, 1), (4, 3), (None, 5)]


def test_update_by_key_updates_all_matches_and_rejects_duplicate_source_keys(spark):
    df = create_literal_df(
        spark, [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)], "key string, n int"
    )
    updates_df = create_literal_df(
        spark,
        [("a", 9), ("b", None), (None, 8), (None, 7), ("z", 6)],
        "key string, n int",
    )
    assert to_sorted_tuples(update_by_key(df, updates_df, ["key"])) == [
        ("a", 9),
        ("a", 9),
        ("b", None),
        ("c", 4),
        (None, 5),
    ]
    with pytest.raises(Exception, match='Two updates have the key {"key":"a"}'):
        update_by_key(df, df, ["key"]).collect()


def test_latest_per_key_takes_all_columns_from_latest_row(spark):
    versions = [(1, 5, 1, "x"), (1, 5, 2, None), (1, 4, 3, "y")]
    df = create_literal_df(spark, versions, "key int, at int, id int, text string")
    assert to_sorted_tuples(
        latest_per_key(df, ["key"], ["at", "id"], n=F.count("*"))
    ) == [(1, 5, 2, None, 3)]


def test_salting_distributes_skewed_and_null_keys_evenly(skewed):
    keyed_df = skewed.withColumn("key", struct("key"))
    assert find_skewed_keys(keyed_df, "key", 1_000) is None
    salt_counts_df = (
        with_salt(keyed_df, find_skewed_keys(keyed_df, "key", 100), "key", ["id"])
        .groupBy("key", "share_no")
        .count()
    )
    total_count, max_count = salt_counts_df.agg(F.sum("count"), F.max("count")).first()
    assert total_count == 3_000 and max_count < 130


def test_salting_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(0, 1_000, 1, 20).selectExpr("id % 1 as key")
    salted_df = with_salt(
        duplicates_df, find_skewed_keys(duplicates_df, "key", 250), "key", ["key"]
    )
    assert salted_df.select("share_no").distinct().count() == 4


@pytest.mark.parametrize(
    ("rows_per_task", "broadcast_rows"), [(100, 10), (100, 1), (5_000, 10)]
)
def test_lookup_join_above_broadcast_threshold_matches_left_join(
    spark, skewed, monkeypatch, rows_per_task, broadcast_rows
):
    monkeypatch.setattr(distribution, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(distribution, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(distribution, "BROADCAST_ROWS", broadcast_rows)
    lookup_df = spark.range(100).selectExpr("id as key", "-id as found")
    joined_df = lookup_join(skewed, lookup_df, ["key"])
    assert ("share_no" in physical_plan(joined_df)) == (rows_per_task < 1_000)
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        skewed.join(lookup_df, "key", "left")
    )


def test_row_positions_are_ordered_and_contiguous(skewed):
    numbered_df, count = add_row_positions(
        skewed.withColumn("rank", -col("id")), "rank"
    )
    assert count == 3_000 and to_sorted_tuples(
        numbered_df.select("position", "id")
    ) == [(n, 2_999 - n) for n in range(3_000)]


@pytest.mark.parametrize("count", [3, 1_001])
def test_cross_join_values_handles_small_and_large_value_sets(spark, count):
    values_df = spark.range(-1, 2 * count).selectExpr(
        f"if(id < 0, null, string(id % {count})) as name"
    )
    expected = sorted((n, str(i)) for n in (0, 1) for i in range(count))
    assert (
        to_sorted_tuples(cross_join_values(spark.range(2), values_df, "name"))
        == expected
    )
