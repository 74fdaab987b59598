"""Parse till exports into typed sales records. Each line has five comma-separated fields with no quoting."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size, split, when


class _Field(NamedTuple):
    name: str
    pattern: str
    value: str


# Capture group 1 holds the text to parse. Numeric patterns capture one more decimal place than the target type,
# which is enough for half-up rounding and keeps arbitrarily long fractions parseable.
_FIELDS = (
    _Field("cinema_id", r"([0-9]{1,18})", "try_cast({} as bigint)"),
    _Field(
        "ticket_date", r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})", "try_cast({} as date)"
    ),
    _Field("ticket_type", r"((?s).+)", "{}"),
    _Field(
        "qty",
        r"(-?[0-9]++(?:\.[0-9])?)[0-9]*",
        "try_cast(round(try_cast({} as decimal(30,1))) as bigint)",
    ),
    _Field(
        "total_amount",
        r"(-?[0-9]++(?:\.[0-9]{1,3})?)[0-9]*",
        "try_cast(try_cast({} as decimal(18,3)) as decimal(10,2))",
    ),
)
SALE_FIELDS = tuple(field.name for field in _FIELDS)


def parse_till_lines(df: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Add the five typed sale columns and a rejection ``reason``, which is null for valid lines.

    Fields are matched by position and trimmed of spaces; an empty field is a valid null. Numbers are rounded
    half away from zero. A rejected line has all five columns set to null and never fails the job.
    """
    split_df = df.withColumn("_texts", split(line_col, ",", len(_FIELDS) + 1))
    text_exprs, value_exprs = {}, {}
    reason = when(col(line_col).isNull(), "no line").when(
        size("_texts") != len(_FIELDS), "wrong field count"
    )
    for position, field in enumerate(_FIELDS):
        text_col = f"_{field.name}_text"
        text_exprs[text_col] = expr(f"trim(get(_texts, {position}))")
        extract_sql = rf"nullif(regexp_extract({text_col}, r'\A{field.pattern}\z'), '')"
        value_exprs[field.name] = expr(field.value.format(extract_sql))
        reason = reason.when(
            expr(f"{text_col} != '' and {field.name} is null"), f"bad {field.name}"
        )
    parsed_df = (
        split_df.withColumns(text_exprs)
        .withColumns(value_exprs)
        .withColumn("reason", reason)
    )
    output_exprs = (
        f"if(reason is null, {name}, null) as {name}" for name in SALE_FIELDS
    )
    return parsed_df.select(*df.columns, "reason", *map(expr, output_exprs))
