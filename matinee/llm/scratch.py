"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from matinee.session import new_shared_folder

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_INPUT_BYTES_PER_FILE = 4 * 2**20


def _estimate_file_count(df: DataFrame) -> int:
    """Estimate a maximum output file count from the source table sizes, to avoid writing many small files."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )
    return min(
        max(
            n_bytes // _INPUT_BYTES_PER_FILE,
            df.sparkSession.sparkContext.defaultParallelism,
        ),
        2**31 - 1,
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Spark removes its shuffle files as soon as the write completes."""
    spark = df.sparkSession
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.coalesce(_estimate_file_count(df)).write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Unlike a checkpoint, this gives the optimizer accurate size statistics."""
    return _write_and_reload(df, new_shared_folder(df.sparkSession))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` that writes to a temporary directory, which is deleted on exit."""
    scratch_dir = new_shared_folder(spark)
    table_ids = count()
    try:
        yield lambda df: _write_and_reload(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)
