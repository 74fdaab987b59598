"""Aggregation, densification and profiling of daily time series in long format.

``to_series`` partially aggregates raw rows before the shuffle. The other operators take its output, which has
at most one row per series per day, so window partitions stay small even when the raw data has hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    first,
    lag,
    lead,
    lit,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from matinee.operators.calendar import Period
from matinee.operators.distribution import (
    repartition_for_grouping,
    min_tasks_for_memory,
    reduce_groups,
    task_count,
)


def to_series(
    rows: DataFrame, keys: Sequence[str], time_col: str, target: str
) -> DataFrame:
    """Sum the target by series and time. Groups with only null values become gaps rather than zeros."""
    return reduce_groups(
        rows.filter(col(target).isNotNull()),
        [*keys, time_col],
        sum=[F.sum(target).alias(target)],
    )


def to_partitioned_series(
    rows: DataFrame, keys: Sequence[str], time_col: str, target: str
) -> DataFrame:
    """Run ``to_series`` on bounded partitions, for keys whose cardinality grows with the data. Scans the keys twice."""
    return to_series(
        repartition_for_grouping(rows, [*keys, time_col]), keys, time_col, target
    )


def densify(
    observed: DataFrame, series: DataFrame, date_col: str, period: Period
) -> DataFrame:
    """Return one row for each of the distinct ``series`` on each day of the period; missing measures are null.

    Only observed rows are shuffled. Each is then exploded to fill the gap that follows it, and a sentinel row
    dated the day before the period fills any leading gap.
    """
    keys = series.columns
    measures = [name for name in observed.columns if name not in (*keys, date_col)]
    sentinel_date = period.first - timedelta(1)
    window = Window.partitionBy(*keys).orderBy(date_col)
    exploded = (
        observed.filter(period.holds(date_col))
        .unionByName(
            series.withColumn(date_col, lit(sentinel_date)), allowMissingColumns=True
        )
        # Repartition explicitly: AQE would size partitions by the observed rows, not the exploded output.
        .repartition(max(task_count(observed), min_tasks_for_memory(observed)), *keys)
        .withColumn(
            "_is_listed",
            first(date_col).over(window.rowsBetween(Window.unboundedPreceding, 0))
            == sentinel_date,
        )
        .withColumn(
            "_run_end",
            coalesce(date_sub(lead(date_col).over(window), 1), lit(period.last)),
        )
        .filter("_is_listed")
        .withColumn(
            "_offset", explode(sequence(lit(0), datediff("_run_end", date_col)))
        )
    )
    is_observed = col("_offset") == 0
    return exploded.select(
        *keys,
        date_add(date_col, "_offset").alias(date_col),
        *(when(is_observed, col(name)).alias(name) for name in measures),
    ).filter(col(date_col) > sentinel_date)


def find_gaps(
    observed: DataFrame, keys: Sequence[str], date_col: str, target: str
) -> DataFrame:
    """Return one row per run of missing days within a series, with the values observed before and after it."""
    window = Window.partitionBy(*keys).orderBy(date_col)
    previous_day = lag(date_col).over(window)
    return observed.select(
        *keys,
        date_add(previous_day, 1).alias("gap_start"),
        date_sub(date_col, 1).alias("gap_end"),
        (datediff(date_col, previous_day) - 1).alias("n_days"),
        lag(target).over(window).alias(f"{target}_before"),
        col(target).alias(f"{target}_after"),
    ).filter("n_days > 0")


def infer_step(observed: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Infer each series' most common observation interval (the smallest on a tie) and its next expected date."""
    steps = observed.withColumn(
        "step",
        datediff(
            date_col, lag(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
        ),
    )
    return (
        steps.groupBy(*keys, "step")
        .agg(F.count("*").alias("n"), F.max(date_col).alias("last_day"))
        .groupBy(*keys)
        .agg(
            expr("sum(n) as n_observations"),
            expr(
                "max_by(step, struct(n, -step)) filter (where step is not null) as step_days"
            ),
            expr("max(if(step is null, 0, n)) as n_regular"),
            expr("max(last_day) as last_day"),
        )
        .withColumn("next_day", date_add("last_day", "step_days"))
    )


def uplift(
    observed: DataFrame, keys: Sequence[str], target: str, **flags: Column
) -> DataFrame:
    """Compute each series' mean per combination of 0/1 flags, and its ratio to the baseline mean (all flags 0)."""
    mean_col = f"mean_{target}"
    means = (
        observed.withColumns(flags)
        .groupBy(*keys, *flags)
        .agg(
            F.count("*").alias("n_days"), (F.sum(target) / F.count("*")).alias(mean_col)
        )
    )
    is_baseline = array_max(array(*flags)) == 0
    baseline_mean = F.max(when(is_baseline, col(mean_col))).over(
        Window.partitionBy(*keys)
    )
    return means.withColumn("uplift", try_divide(mean_col, baseline_mean))


def quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, count: str, **levels: float
) -> DataFrame:
    """Compute each group's exact ``count`` and named quantiles, using a mergeable sketch with 1/5,000 rank error."""
    sketch = percentile_approx(value, list(levels.values()), 5_000)
    aggregated = rows.groupBy(*keys).agg(
        F.count("*").alias(count), sketch.alias("_quantiles")
    )
    return aggregated.select(
        *keys,
        count,
        *(col("_quantiles")[i].alias(name) for i, name in enumerate(levels)),
    )
