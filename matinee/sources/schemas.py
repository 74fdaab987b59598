"""Table schemas for the cinema chain, and helpers to conform a DataFrame to a schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

SALE_SCHEMA = "cinema_id bigint, ticket_date date, ticket_type string, qty bigint, total_amount decimal(10,2)"
_RAW_REVIEW_SCHEMA = (
    "review_date timestamp_ntz, name string, email string, lang string, review string"
)
_DERIVED_REVIEW_SCHEMA = (
    "review_en string, sentiment double, review_en_summary string, offer string"
)

INPUT_SCHEMAS = {
    "ticket_sales": f"{SALE_SCHEMA}, posted_at timestamp_ntz",
    "till_exports": "line_id bigint, file_name string, raw_line string",
    "cinemas": "cinema_id bigint, cinema_name string, region_name string",
    "ticket_types": "ticket_type string, price decimal(10,2)",
    "past_predictions": (
        "cinema_id bigint, series string, ts timestamp_ntz, forecast double, lower_bound double, "
        "upper_bound double, model_name string, issued_on date"
    ),
    "customer_reviews": f"review_id bigint, cinema_id bigint, {_RAW_REVIEW_SCHEMA}, stars int",
    "review_archive": f"review_id bigint, cinema_id bigint, {_RAW_REVIEW_SCHEMA}, {_DERIVED_REVIEW_SCHEMA}",
    "offer_edits": "edit_id bigint, review_id bigint, name string, offer string, edited_at timestamp_ntz",
    "language_models": "model_name string, model_function string",
    "glossary": "source_lang string, target_lang string, source_term string, target_term string",
    "sentiment_terms": "term string, weight double",
    "kiosk_plan": "cinema_id bigint, plan_date date, product string, price decimal(10,2), promotion string",
    "kiosk_sales": "cinema_id bigint, sale_date date, product string, qty bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "documents": "doc_id bigint, text string",
}

REVIEW_TABLE_SCHEMA = (
    f"review_id bigint, {_RAW_REVIEW_SCHEMA}, {_DERIVED_REVIEW_SCHEMA}"
)
RAW_REVIEW_COLUMNS = ("review_id", "review_date", "name", "email", "lang", "review")

CALENDAR_TABLE_SCHEMA = (
    "date_value date not null, year int not null, month int not null, month_name string not null, "
    "day_of_month int not null, day_of_week string not null, day_name string not null, "
    "week_of_year int not null, day_of_year int not null, is_school_holiday_week int not null, "
    "ticket_type string not null"
)


def bind_by_position(df: DataFrame, schema: str) -> DataFrame:
    """Rename and cast columns to match the schema's fields by position."""
    fields = StructType.fromDDL(schema).fields
    if len(df.columns) != len(fields):
        raise ValueError(
            f"The schema declares {len(fields)} columns, but the rows have {len(df.columns)}."
        )
    return bind_by_name(df.toDF(*(field.name for field in fields)), schema)


def bind_by_name(df: DataFrame, schema: str) -> DataFrame:
    """Reorder and cast columns to match the schema by name, filling missing columns with nulls.

    A null in a ``not null`` field fails the job that evaluates the result, since Parquet would store it silently.
    """
    target_schema = StructType.fromDDL(schema)
    source_types = {field.name: field.dataType for field in df.schema}
    if extra_columns := [
        name for name in source_types if name not in target_schema.names
    ]:
        raise ValueError(f"The schema does not declare the columns {extra_columns}.")
    return df.select(
        *(
            _conform_to_field(field, source_types.get(field.name))
            for field in target_schema
        )
    )


def _conform_to_field(field: StructField, source_type: DataType | None) -> Column:
    value = lit(None) if source_type is None else col(field.name)
    if isinstance(source_type, FractionalType) and isinstance(
        field.dataType, IntegralType
    ):
        value = F.round(value)
    if source_type != field.dataType:
        value = value.cast(field.dataType)
    if not field.nullable:
        value = coalesce(
            value, raise_error(f"Column {field.name} is declared not null.")
        )
    return value.alias(field.name)
