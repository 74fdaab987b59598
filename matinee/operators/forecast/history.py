"""Convert a long-format table to one validated row per series, with its observations in an array of points.

Rows are aggregated by series and timestamp before being collected into arrays, so array size depends on the number
of observations rather than the number of input rows.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lag, lit, struct
from pyspark.sql.types import DoubleType, FloatType

from matinee.functions.sql import quoted
from matinee.operators.distribution import (
    repartition_for_grouping,
    min_tasks_for_memory,
    reduce_groups,
    task_count,
)
from matinee.operators.forecast.spec import MEAN_MONTH, ForecastSpec, Step

MAX_MAGNITUDE = 1e150
MIN_OBSERVATIONS = 2
TOO_FEW_OBSERVATIONS = "fewer than two observations"
DUPLICATE_TIMESTAMPS = "repeated timestamps"
VALUES_TOO_LARGE = "values too large to model"

_OBSERVED_FILTER = "filter (where value is not null)"


def key_fields(spec: ForecastSpec) -> dict[str, str]:
    """Map each field of the series key to its SQL expression."""
    # Use a computed constant for a single series: Spark would constant-fold a literal and plan a nested loop join.
    return {name: quoted(name) for name in spec.series} or {
        "single": f"pmod(hash({quoted(spec.timestamp)}), 1)"
    }


def series_struct(spec: ForecastSpec) -> str:
    """Return SQL that combines the series columns into a struct, which serves as a null-safe key."""
    return f"struct({', '.join(f'{sql} as {quoted(name)}' for name, sql in key_fields(spec).items())})"


def series_key(spec: ForecastSpec) -> Column:
    """Return ``series_struct`` as a column named ``series``."""
    return expr(f"{series_struct(spec)} as series")


def feature_names(spec: ForecastSpec) -> list[str]:
    """Return the feature field names used in the point struct."""
    return [f"feature_{i}" for i in range(len(spec.features))]


def encoded_features(spec: ForecastSpec, columns: Collection[str]) -> dict[str, str]:
    """Return SQL that encodes each feature present in ``columns`` as a double, keyed by field name.

    Categorical features are hashed to avoid collecting a vocabulary.
    """
    category_template = (
        "if({0} is null, null, double(shiftright(xxhash64(string({0})), 11)))"
    )
    return {
        field: (category_template if name in spec.categories else "double({0})").format(
            quoted(name)
        )
        for field, name in zip(feature_names(spec), spec.features)
        if name in columns
    }


def point(spec: ForecastSpec, columns: Collection[str], *extra_fields: str) -> str:
    """Return SQL for a point struct containing the timestamp, any ``extra_fields`` and the features."""
    features = (
        f"{sql} as {name}" for name, sql in encoded_features(spec, columns).items()
    )
    return f"struct({', '.join([f'cast({quoted(spec.timestamp)} as timestamp_ntz) as ts', *extra_fields, *features])})"


def aggregate_by_timestamp(
    rows: DataFrame, spec: ForecastSpec, n_tasks: int | None = None
) -> DataFrame:
    """Return one row per ``series`` and ``ts``, with ``value``, features, and counts of input rows and valid values.

    If ``n_tasks`` is set, the input is repartitioned by series into that many partitions before aggregating.
    """
    timestamp = quoted(spec.timestamp)
    target = quoted(spec.target)
    is_valid = f"{timestamp} is not null"
    if isinstance(rows.schema[spec.target].dataType, (DoubleType, FloatType)):
        is_valid += f" and abs({target}) < double('inf')"
    features = encoded_features(spec, rows.columns)
    keys = map(quoted, spec.series)
    series = series_key(spec)
    if n_tasks:
        partitioned_df = rows.select(series, struct("*").alias("row")).repartition(
            n_tasks, "series"
        )
        rows = partitioned_df.selectExpr("series as _series", "row.*")
        keys = ["_series"]
        series = expr("_series as series")
    sum_aggs = [
        expr("count(*) as _rows"),
        expr(f"count({target}) filter (where {is_valid}) as _values"),
        expr(f"sum({target}) filter (where {is_valid}) as _sum"),
    ]
    max_aggs = [expr(f"max({sql}) as {name}") for name, sql in features.items()]
    return reduce_groups(rows, [*keys, timestamp], sum=sum_aggs, max=max_aggs).select(
        series,
        expr(f"cast({timestamp} as timestamp_ntz) as ts"),
        expr("double(_sum) as value"),
        expr("_rows as n_rows"),
        expr("_values as n_values"),
        *features,
    )


def _resolve_step(frequency: str | None) -> list[Column]:
    """Return the step columns from ``frequency``, or infer them from the most common gap (the smallest on a tie).

    Gaps are measured in calendar months if all observations fall on the same day of the month, or all at month end.
    """
    is_month_end = f"every(date(ts) = last_day(date(ts))) {_OBSERVED_FILTER}"
    if frequency is None:
        is_monthly = f"{is_month_end} or min(day(ts)) {_OBSERVED_FILTER} = max(day(ts)) {_OBSERVED_FILTER}"
        gap_months = (
            f"int(round(bigint(mode(gap, true)) / {MEAN_MONTH.total_seconds()}))"
        )
        duration = expr("mode(gap, true)")
        months = expr(f"if({is_monthly}, {gap_months}, 0)")
    else:
        duration, months = map(lit, Step.parse(frequency))
    return [
        duration.alias("step"),
        months.alias("step_months"),
        expr(f"{is_month_end} as is_month_end"),
    ]


def _point_struct_sql(points: DataFrame) -> str:
    return f"struct({', '.join(points.drop('series', 'n_rows', 'n_values', 'gap').columns)})"


def _profile_aggregates(points: DataFrame, spec: ForecastSpec) -> list[Column]:
    validation_error = f"""case
        when {spec.on_duplicate == "error"} and sum(n_values) > count(value) then '{DUPLICATE_TIMESTAMPS}'
        when count(value) < {MIN_OBSERVATIONS} then '{TOO_FEW_OBSERVATIONS}'
        when max(abs(value)) > {MAX_MAGNITUDE} then '{VALUES_TOO_LARGE}'
    end"""
    return [
        expr("sum(n_rows) as n_rows"),
        expr("sum(n_rows - n_values) as n_unusable_rows"),
        expr("count(value) as n_observations"),
        expr(f"min(ts) {_OBSERVED_FILTER} as first_ts"),
        expr(f"max(ts) {_OBSERVED_FILTER} as last_ts"),
        *_resolve_step(spec.frequency),
        expr(
            f"bit_xor(xxhash64({_point_struct_sql(points)})) {_OBSERVED_FILTER} as fingerprint"
        ),
        expr(f"{validation_error} as message"),
    ]


def pack_histories(
    rows: DataFrame, spec: ForecastSpec, is_reduced: bool = False
) -> DataFrame:
    """Return one row per series with its ``points``, counts and step, plus a ``message`` if it cannot be trained.

    ``fingerprint`` is an order-independent hash of the points. ``spec`` must be resolved.

    When duplicates are summed, rows are aggregated before the shuffle, unless ``is_reduced`` indicates that
    duplicates are rare. In other cases, pre-aggregation would only add memory pressure to the large upstream tasks.
    """
    if pre_aggregate := spec.on_duplicate == "sum" and not is_reduced:
        rows = repartition_for_grouping(
            rows, [*map(quoted, spec.series), quoted(spec.timestamp)]
        )
    n_tasks = max(task_count(rows), min_tasks_for_memory(rows))
    if pre_aggregate:
        points = aggregate_by_timestamp(rows, spec).repartition(n_tasks, "series")
    else:
        points = aggregate_by_timestamp(rows, spec, n_tasks)
    if spec.frequency is None:
        nulls_first_window = Window.partitionBy("series").orderBy(
            isnotnull("value"), "ts"
        )
        points = points.withColumn(
            "gap",
            col("ts")
            - lag(expr("if(value is null, null, ts)")).over(nulls_first_window),
        )
    points_array = expr(
        f"collect_list({_point_struct_sql(points)}) {_OBSERVED_FILTER} as points"
    )
    return points.groupBy("series").agg(
        *_profile_aggregates(points, spec), points_array
    )


def profile_long_series(points: DataFrame, spec: ForecastSpec) -> DataFrame:
    """Profile a series that is too long for a single task.

    Takes the output of ``aggregate_by_timestamp`` and returns the ``pack_histories`` row without ``points``.
    """
    if spec.frequency is None:
        observed_df = points.filter("value is not null").withColumn(
            "hour", expr("struct(date(ts), hour(ts))")
        )
        hour_bounds_df = observed_df.groupBy("series", "hour").agg(
            F.min("ts").alias("opens"), F.max("ts").alias("closes")
        )
        intra_hour_gaps_df = observed_df.selectExpr(
            "series", "ts - lag(ts) over (partition by hour order by ts) as gap"
        )
        inter_hour_gaps_df = hour_bounds_df.selectExpr(
            "series", "opens - lag(closes) over (partition by series order by opens)"
        )
        points = points.unionByName(
            intra_hour_gaps_df.union(inter_hour_gaps_df), allowMissingColumns=True
        )
    return points.groupBy("series").agg(*_profile_aggregates(points, spec))


def add_steps_sql(start: str, count: str) -> str:
    """Return SQL for the timestamp ``count`` series steps after ``start``."""
    shifted = f"{start} + make_ym_interval(0, step_months * {count})"
    month_end_offset = f"make_dt_interval(if(is_month_end, datediff(last_day(date({shifted})), date({shifted})), 0))"
    return (
        f"if(step_months > 0, {shifted} + {month_end_offset}, {start} + step * {count})"
    )


def future_points_sql(count: str) -> str:
    """Return SQL for an array of the next ``count`` points after a series' last observation."""
    return f"transform(sequence(1, {count}), ahead -> struct({add_steps_sql('last_ts', 'ahead')} as ts))"
