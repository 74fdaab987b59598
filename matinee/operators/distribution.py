"""Partitioning and join utilities: size-checked broadcasts, skew handling and inlining of small value lists."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from matinee.functions.sql import quoted
from matinee.session import checkpoint

BROADCAST_BYTES = 10 * 2**20
BROADCAST_ROWS = 100_000
MAX_INLINE_VALUES = 1_000
ROWS_PER_TASK = 1_000_000
_MIN_ROWS_PER_RANGE = 20_000
_MOST_ROWS_PER_RANGE = 500_000
_BYTES_PER_SCAN_TASK = 128 * 2**20
_BYTES_PER_COMPUTE_TASK = 4 * 2**20
_BYTES_PER_HOLDING_TASK = 8 * 2**20
_UNKNOWN_BYTES = 2**63 - 1
_KEY_BUCKETS = 64
_SAMPLES_PER_TASK = 1_000
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_GROUP_SALT_COLUMN = "_part_of_group"


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is within ``BROADCAST_BYTES``; larger inputs are shuffled."""
    return broadcast(rows) if estimated_bytes(rows) <= BROADCAST_BYTES else rows


def max_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def task_count(rows: DataFrame) -> int:
    """Return the task count for a CPU-bound stage, whose cost adaptive query execution (AQE) cannot estimate."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return min(
        max(estimated_bytes(rows) // _BYTES_PER_COMPUTE_TASK, cores),
        max_parallelism(rows.sparkSession),
    )


def min_tasks_for_memory(rows: DataFrame) -> int:
    """Return the minimum number of tasks needed to fit ``rows`` in memory, based on source file sizes.

    The DataFrame's own size estimate is unusable without a cap, because a join multiplies its inputs' estimates.
    Compressed files may use only a byte per row, so any larger upstream repartition count is preserved.
    """
    nodes = list(_iter_plan_nodes(rows._jdf.queryExecution().optimizedPlan()))
    sizes = (
        int(node.stats().sizeInBytes())
        for node in nodes
        if node.nodeName() == "LogicalRelation"
    )
    upstream_counts = (
        node.numPartitions()
        for node in nodes
        if node.nodeName() == "RepartitionByExpression"
    )
    return max(
        sum(size for size in sizes if size < _UNKNOWN_BYTES) // _BYTES_PER_HOLDING_TASK,
        1,
        *upstream_counts,
    )


def _iter_plan_nodes(plan) -> Iterator:
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _iter_plan_nodes(children.apply(i))


def tasks_for_rows(n_rows: int) -> int:
    """Return the number of tasks needed for ``n_rows``, with at most ``ROWS_PER_TASK`` rows per task."""
    return math.ceil(n_rows / ROWS_PER_TASK)


def repartition_for_grouping(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition so that grouping by ``keys`` gives each task at most roughly ``ROWS_PER_TASK`` groups.

    Spark keeps all groups of a file split in memory, which can be millions for high-cardinality keys. One pass
    estimates the group count. If it is high, the rows are shuffled up front, replacing the aggregation's shuffle.
    Aggregate the result with ``reduce_groups``, which preserves the bound when skew requires salting.
    """
    return copartition_for_grouping([rows], keys)[0]


def copartition_for_grouping(
    dfs: Sequence[DataFrame], keys: Sequence[str]
) -> list[DataFrame]:
    """Co-partition DataFrames as in ``repartition_for_grouping``, so the same tasks can group and join on ``keys``."""
    hashes_df = reduce(
        DataFrame.union, (df.select(xxhash64(*keys).alias("key")) for df in dfs)
    )
    groups_per_sample = math.ceil(ROWS_PER_TASK / _SAMPLES_PER_TASK)
    sample_count = F.expr(
        f"count(distinct if(key % {groups_per_sample} = 0, key, null)) as n_probes"
    )
    buckets = (
        hashes_df.groupBy(pmod("key", _KEY_BUCKETS))
        .agg(F.count("*").alias("n_rows"), sample_count)
        .collect()
    )
    if groups_per_sample * sum(bucket.n_probes for bucket in buckets) <= ROWS_PER_TASK:
        return list(dfs)
    sizes = [bucket.n_rows for bucket in buckets]
    n_tasks = max(
        tasks_for_rows(sum(sizes)),
        hashes_df.sparkSession.sparkContext.defaultParallelism,
    )
    # An oversized bucket indicates a skewed key. Add a salt column so that groups are aggregated in two stages.
    if max(sizes) > 1.25 * sum(sizes) / _KEY_BUCKETS + ROWS_PER_TASK:
        return [
            df.withColumn(_GROUP_SALT_COLUMN, spark_partition_id()).repartition(
                n_tasks, *keys, _GROUP_SALT_COLUMN
            )
            for df in dfs
        ]
    return [df.repartition(n_tasks, *keys) for df in dfs]


def reduce_groups(
    rows: DataFrame, keys: Sequence[str], **aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate by ``keys``. Pass each aggregate under the name of its merge function, e.g. counts under ``sum``.

    If ``repartition_for_grouping`` salted the input, the final aggregation uses as many tasks as the partial one.
    Spark would otherwise use the session's shuffle partition count, regardless of the number of groups.
    """
    agg_exprs = [expr for exprs in aggregates.values() for expr in exprs]
    aggregated_df = rows.groupBy(*keys).agg(*agg_exprs)
    if _GROUP_SALT_COLUMN not in rows.columns:
        return aggregated_df
    merge_functions = (
        function for function, exprs in aggregates.items() for _ in exprs
    )
    # Cast so that summing partial decimal sums does not widen the precision twice.
    merge_exprs = (
        call_function(function, quoted(field.name))
        .cast(field.dataType)
        .alias(field.name)
        for function, field in zip(merge_functions, aggregated_df.schema[len(keys) :])
    )
    partial_df = rows.groupBy(*keys, _GROUP_SALT_COLUMN).agg(*agg_exprs)
    return (
        partial_df.repartition(min_tasks_for_memory(rows), *keys)
        .groupBy(*keys)
        .agg(*merge_exprs)
    )


@contextmanager
def reading_in_parts(rows: DataFrame) -> Iterator[None]:
    """Temporarily raise the minimum number of file scan partitions so that ``rows`` fits in task memory.

    A task that writes to hundreds of shuffle partitions buffers every row it reads. Spark splits files by size,
    so highly compressed files can leave a single task with tens of millions of rows.
    """
    spark = rows.sparkSession
    previous = spark.conf.get(_MIN_PARTITIONS_CONF, None)
    spark.conf.set(
        _MIN_PARTITIONS_CONF,
        max(
            min_tasks_for_memory(rows),
            int(previous or spark.sparkContext.defaultParallelism),
        ),
    )
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_MIN_PARTITIONS_CONF)
        else:
            spark.conf.set(_MIN_PARTITIONS_CONF, previous)


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Spread expensive per-row work across all cores, skipping the shuffle if the input is large enough to use them."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if estimated_bytes(rows) < cores * _BYTES_PER_SCAN_TASK
        else rows
    )


def range_partition(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by``, using enough partitions for each to fit in task memory.

    This avoids another shuffle for any grouping that includes these columns, or a write partitioned by the first.
    """
    count = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(count / _MOST_ROWS_PER_RANGE),
        min(count // _MIN_ROWS_PER_RANGE, cores),
        1,
    )
    return rows.repartitionByRange(n_partitions, *order_by)


@contextmanager
def cached(rows: DataFrame, as_partitioned: bool = False) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Partitions on a lost executor are recomputed.

    With ``as_partitioned``, the cache is materialized eagerly so that Spark knows its partitioning.
    """
    # AQE does not coalesce the small partitions of a cached plan. Large inputs keep their existing partitions.
    n_scan_tasks = min(estimated_bytes(rows) // _BYTES_PER_COMPUTE_TASK, 2**31 - 1)
    cached_df = (
        rows if as_partitioned else rows.coalesce(max(task_count(rows), n_scan_tasks))
    ).persist()
    try:
        if as_partitioned:
            cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def cross_join_values(
    rows: DataFrame, settings_df: DataFrame, column: str
) -> DataFrame:
    """Cross-join ``rows`` with the distinct strings in a settings table column, such as the ticket types.

    Up to ``MAX_INLINE_VALUES`` values are inlined as literals. Longer lists are indexed and joined on the index.
    """
    values_df = settings_df.select(column).dropna()
    if len(collected := values_df.take(MAX_INLINE_VALUES + 1)) <= MAX_INLINE_VALUES:
        return rows.withColumn(
            column, explode_literals(sorted({row[0] for row in collected}))
        )
    indexed_df, count = add_row_positions(values_df.distinct(), column)
    exploded_df = rows.withColumn(
        "_place", F.expr(f"explode(sequence(0L, {count - 1}))")
    )
    return lookup_join(
        exploded_df, indexed_df.withColumnRenamed("position", "_place"), ["_place"]
    ).drop("_place")


def explode_literals(values: Sequence[str]) -> Column:
    """Return an expression that explodes a small list of strings into one row per value."""
    return explode(lit(list(values)).cast("array<string>"))


def find_skewed_keys(
    rows: DataFrame, key: str, max_rows: int, *extra_aggs: Column
) -> DataFrame | None:
    """Return the keys with more than ``max_rows`` rows, ready to join to ``rows``, or ``None`` if there are none.

    ``n_shares`` is the number of salt buckets each key needs. Up to ``BROADCAST_ROWS`` keys are collected and
    broadcast; larger results stay distributed. Use a struct column for composite or nullable keys.
    """
    salt_count = ceil(F.count("*") / max_rows).alias("n_shares")
    skewed_keys_df = (
        rows.groupBy(key).agg(salt_count, *extra_aggs).filter("n_shares > 1")
    )
    collected = skewed_keys_df.limit(BROADCAST_ROWS + 1).toArrow()
    if len(collected) > BROADCAST_ROWS:
        return skewed_keys_df
    return (
        broadcast(rows.sparkSession.createDataFrame(collected, skewed_keys_df.schema))
        if len(collected)
        else None
    )


def with_salt(
    rows: DataFrame, skewed_keys_df: DataFrame, key: str, hash_columns: Sequence[str]
) -> DataFrame:
    """Add the salt column ``share_no``, which splits each key from ``find_skewed_keys`` into its salt buckets.

    The salt is a hash of ``hash_columns`` and the input partition ID, so duplicate rows can be spread out too.
    Unlike a random salt, it assigns each row to the same bucket when a task is retried.
    """
    hashed_df = rows.withColumn(
        "share_no", xxhash64(spark_partition_id(), *hash_columns)
    )
    salt = F.expr("pmod(share_no, coalesce(n_shares, 1))")
    return (
        hashed_df.join(skewed_keys_df, key, "left")
        .withColumn("share_no", salt)
        .drop("n_shares")
    )


def replicate_for_salts(
    lookup_df: DataFrame, skewed_keys_df: DataFrame, key: str
) -> DataFrame:
    """Replicate each lookup row for every ``share_no`` that ``with_salt`` can assign to its key."""
    salts = F.expr("explode(sequence(0, coalesce(n_shares, 1) - 1)) as share_no")
    return lookup_df.join(skewed_keys_df, key, "left").select(*lookup_df.columns, salts)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join potentially skewed ``rows`` to a lookup table with one row per key.

    A small lookup table is broadcast. Otherwise, skewed keys are salted and only their lookup rows are
    replicated. AQE's skew join optimization does not apply when the lookup is an aggregate.
    """
    if estimated_bytes(lookup_df) <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), list(keys), "left")
    keyed_df = rows.withColumn("join_key", struct(*keys))
    skewed_keys_df = find_skewed_keys(keyed_df, "join_key", ROWS_PER_TASK)
    if skewed_keys_df is None:
        return rows.join(lookup_df, list(keys), "left")
    salted_df = with_salt(keyed_df, skewed_keys_df, "join_key", rows.columns).drop(
        "join_key"
    )
    replicated_df = replicate_for_salts(
        lookup_df.withColumn("join_key", struct(*keys)), skewed_keys_df, "join_key"
    ).drop("join_key")
    return salted_df.join(replicated_df, [*keys, "share_no"], "left").drop("share_no")


def add_row_positions(rows: DataFrame, *order_by: str) -> tuple[DataFrame, int]:
    """Add a zero-based ``position`` column ordered by ``order_by``, and return the result with its row count.

    A global ``row_number`` would run in a single task. Instead, each task numbers one range partition, and only
    per-partition statistics are collected.
    """
    n_partitions = task_count(rows)
    id_columns = {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
    # Cache the input because sampling the range boundaries takes an extra pass.
    with cached(rows) as cached_df:
        sorted_df = checkpoint(
            cached_df.repartitionByRange(n_partitions, *order_by)
            .sortWithinPartitions(*order_by)
            .withColumns(id_columns)
        )
    partition_stats = {
        row[0]: row[1:]
        for row in sorted_df.groupBy("_range").agg(F.count("*"), F.min("_id")).collect()
    }
    sizes, first_ids = zip(
        *(
            partition_stats.get(partition_id, (0, 0))
            for partition_id in range(n_partitions)
        )
    )
    offsets = ", ".join(
        f"{start - first_id}L"
        for start, first_id in zip(accumulate(sizes, initial=0), first_ids)
    )
    return sorted_df.select(
        *rows.columns, F.expr(f"_id + array({offsets})[_range] as position")
    ), sum(sizes)
