"""Cold-start forecasts for series with too little history to train a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    sort_array,
    try_element_at,
)

from matinee.operators.calendar import Period

SHORT_HISTORY = 27
_PATTERN_PRIOR = 5


def forecast_short_series(
    observations: DataFrame,
    keys: Sequence[str],
    peers: Sequence[str],
    day: str,
    target: str,
    kind_of_day: Column,
    period: Period,
    max_observations: int = SHORT_HISTORY,
) -> DataFrame:
    """Forecast each series with at most ``max_observations`` as its level times its peer group's seasonal factor.

    Series with the same ``peers`` values share one factor per ``kind_of_day``, an expression over ``day``. The
    factor is the ratio of actual sales on those days to the sales expected from the series means, shrunk towards
    1 when data is sparse. A series' level is the median of its sales divided by those factors, which is robust
    to outliers.
    """
    series_window = Window.partitionBy(*keys)
    day_type_stats = (
        observations.groupBy(*keys, kind_of_day.alias("kind"))
        .agg(count("*").alias("n"), F.sum(greatest(target, lit(0))).alias("sold"))
        .withColumn("n_observations", F.sum("n").over(series_window))
        .withColumn("mean", F.sum("sold").over(series_window) / col("n_observations"))
    )
    # Sum as decimals so that the result does not depend on row order.
    expected = "double(sum(cast(n * mean as decimal(28,6))))"
    peer_factors = day_type_stats.groupBy(*peers, "kind").agg(
        expr(
            f"(sum(sold) + {_PATTERN_PRIOR}) / ({expected} + {_PATTERN_PRIOR}) as factor"
        )
    )
    # One row per peer group. Adaptive query execution broadcasts this table if its runtime size is small.
    factor_maps = peer_factors.groupBy(*peers).agg(
        expr("map_from_entries(collect_list(struct(kind, factor))) as factors")
    )
    ratios = "flatten(transform(cells, c -> array_repeat(c.sold / c.n / factors[c.kind], int(c.n))))"
    return (
        day_type_stats.filter(col("n_observations") <= max_observations)
        .groupBy(*keys, "n_observations")
        .agg(expr("collect_list(struct(kind, n, sold)) as cells"))
        .join(factor_maps, list(peers))
        .withColumn("ratios", sort_array(expr(ratios)))
        .withColumn(
            "level",
            expr(
                "(ratios[(n_observations - 1) div 2] + ratios[n_observations div 2]) / 2"
            ),
        )
        .select(
            *keys, "n_observations", "level", "factors", period.each_day().alias(day)
        )
        .withColumn(
            "forecast",
            col("level") * coalesce(try_element_at("factors", kind_of_day), lit(1.0)),
        )
        .select(*keys, day, "n_observations", "forecast")
    )
