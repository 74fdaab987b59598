"""Read Parquet files as a stream and process each micro-batch with a handler."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matinee.operators.distribution import cached, range_partition
from matinee.sources.tables import Batch, StoredTable

BatchHandler = Callable[[DataFrame, Batch], None]

MAX_FILES_PER_BATCH = 2_000
_FILES_PER_COPIED_BATCH = 4


def read_stream(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_as_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    n_batches: int,
    landing_path: str,
) -> DataFrame:
    """Replay a static table as a stream for a backfill, in about ``n_batches`` batches (more for a large table).

    A table with too few files is first copied unchanged to ``landing_path``. The copy is made only once, so a
    restart sees the same files.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < n_batches or StoredTable(spark, landing_path).exists():
        rows_per_file = math.ceil(df.count() / n_batches / _FILES_PER_COPIED_BATCH)
        landing_table = StoredTable(
            spark, landing_path, rows_per_file=rows_per_file
        ).create_if_absent(df)
        df, (path,) = landing_table.read(), landing_table.folders()
    files_per_batch = min(
        max(math.ceil(len(df.inputFiles()) / n_batches), 1), MAX_FILES_PER_BATCH
    )
    return read_stream(spark, path, schema, files_per_batch)


def start(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``handler``.

    The query triggers every ``interval``, such as ``1 minute``; without one, it processes the available data and stops.
    Batch IDs include the query ID, which is stored in ``checkpoint_path``, so they are stable across restarts.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, Batch(query_id, batch_id))

    writer = stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint_path
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def with_deduplication(
    seen: StoredTable,
    time_col: str,
    handler: BatchHandler,
    range_cols: Sequence[str] = (),
) -> BatchHandler:
    """Wrap ``handler`` to deduplicate rows across all batches, with no time limit. Comparison is null-safe.

    Duplicates share the same ``time_col``, which must be non-null, so only the batch's time range is scanned.
    ``seen`` is committed last, so a batch retried after a partial failure yields the same new rows.
    Rows are shuffled once, range-partitioned by ``range_cols``, whose first column should increase roughly
    with ``time_col``.
    """

    def handle_new_rows(df: DataFrame, batch: Batch) -> None:
        if seen.holds(batch):
            return
        flagged_df = df.withColumn("_is_new", lit(True))
        if seen.exists():
            bounds = df.selectExpr(
                f"string(min({time_col}))", f"string(max({time_col}))"
            ).first()
            in_range = col(time_col).between(
                *(lit(bound).cast(df.schema[time_col].dataType) for bound in bounds)
            )
            flagged_df = flagged_df.union(
                seen.read(near=df).filter(in_range).withColumn("_is_new", lit(False))
            )
        deduped_df = (
            range_partition(flagged_df, range_cols or [time_col])
            .groupBy(*df.columns)
            .agg(every("_is_new").alias("_is_new"))
        )
        with cached(
            deduped_df.filter("_is_new").drop("_is_new"), as_partitioned=True
        ) as new_df:
            handler(new_df, batch)
            seen.append(new_df, batch, rebalance=False)

    return handle_new_rows
