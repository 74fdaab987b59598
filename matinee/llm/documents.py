"""DataFrame helpers for keying documents, processing text in Arrow batches and adding result columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.llm.words import iter_slices
from matinee.sources.inputs import create_literal_df

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    # Fast path: on pure ASCII text, `lower` gives the same result and is many times faster.
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def text_or_empty(column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def _key(id_column: str, text_column: str) -> Column:
    """Build a join key from the id and text hash. Using a struct keeps the join null-safe for null ids."""
    return struct(
        col(id_column).alias("id"), xxhash64(text_column).alias("text_hash")
    ).alias("key")


def to_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the join ``key`` and ``text`` of each row. The id is available as ``key.id``."""
    return docs.select(_key(id_column, text_column), col(text_column).alias("text"))


def to_keyed_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the join ``key`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(_key(id_column, text_column), struct("*").alias("row"))


def unpack_rows(df: DataFrame, new_columns: dict[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_columns``, replacing existing columns of the same name."""
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already configures a limit.

    Spark's 64 MB default uses hundreds of MB per core in JVM and Python buffers, with no benefit.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_texts(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    slice_bytes: int,
) -> DataFrame:
    """Apply ``transform`` to batch slices with about ``slice_bytes`` of ``text``. Its output must match ``schema``."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], slice_bytes):
                yield from transform(batch[row_slice])
            pa.default_memory_pool().release_unused()

    _set_default_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(transform_batches, schema)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    text_column: str,
    *other_columns: str,
) -> DataFrame:
    """Add the columns in ``schema``. ``compute`` maps slices of the input columns to one array per output column."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_udf(*columns: pa.Array) -> pa.Array:
        outputs = (
            compute(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(columns[0])
        )
        return pa.concat_arrays(
            [
                pa.record_batch(list(arrays), schema=arrow_schema).to_struct_array()
                for arrays in outputs
            ]
        )

    _set_default_arrow_batch_size(df.sparkSession)
    # Wrap the UDF in `explode` so that it is evaluated only once, even if a filter references its result.
    result = explode(array(compute_udf(text_column, *other_columns))).alias("result")
    result_df = df.select(struct("*").alias("row"), result)
    return unpack_rows(
        result_df, {f"`{name}`": col("result")[name] for name in spark_schema.names}
    )


def sample_training_texts(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct, untruncated ``text`` values by hash, totalling at most ``max_bytes``.

    All other columns are treated as labels. If duplicate texts have conflicting labels, the maximum is used.
    """
    hashed_df = df.withColumn("text", text_or_empty("text")).withColumn(
        "text_hash", xxhash64("text")
    )
    sizes = (
        hashed_df.select("text_hash", octet_length("text"))
        .distinct()
        .orderBy("text_hash")
        .take(max_rows)
    )
    sampled_hashes, remaining_bytes = [], max_bytes
    for text_hash, size in sizes:
        if size <= remaining_bytes:
            sampled_hashes.append([text_hash])
            remaining_bytes -= size
    sample_keys_df = broadcast(
        create_literal_df(df.sparkSession, sampled_hashes, "text_hash long")
    )
    label_aggs = [F.max(name).alias(name) for name in df.columns if name != "text"]
    return (
        hashed_df.join(sample_keys_df, "text_hash", "left_semi")
        .groupBy("text_hash", "text")
        .agg(*label_aggs)
    )
