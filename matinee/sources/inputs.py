"""Readers for the input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.sources.schemas import INPUT_SCHEMAS


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema. Missing columns raise ``ValueError`` instead of reading as null."""
    path = input_path(data_dir, table_name)
    df = spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)
    actual_cols = {name.lower() for name in spark.read.parquet(path).columns}
    if missing_cols := [name for name in df.columns if name not in actual_cols]:
        raise ValueError(
            f"The table {table_name} at {path} lacks the columns {missing_cols}."
        )
    return df


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. The data is embedded in the plan, so Spark knows its exact size."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
