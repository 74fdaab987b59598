"""A like-for-like index of daily demand: observation = site level x day factor.

Iterative proportional fitting (Deming and Stephan 1940) finds the factors that reproduce every site's total
and every day's total. The site data is large and stays distributed. Only a per-day table is kept on the driver
between iterations, with groups processed in batches sized by ``MAX_DAY_ROWS``. If sites overlap on so few days
that convergence is slow, the solver switches to Newton's method.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    date_from_unix_date,
    expr,
    struct,
    unix_date,
)

from matinee.session import checkpoint
from matinee.sources.inputs import create_literal_df

MAX_DAY_ROWS = 1_000_000
# A Newton step needs a dense days x days matrix.
_MAX_NEWTON_DAYS = 4_096
_MAX_ITERATIONS = 200
_SCALING_TOLERANCE = 1e-12
_NEWTON_TOLERANCE = 1e-8
_FLOAT_NOISE = 1e-14
_PROGRESS_THRESHOLD = 0.25
_SITES_PER_SHARD = 5_000
_MAX_SHARDS = 1_024


def day_factors(
    observations: DataFrame, group: str, site: str, day: str, target: str
) -> DataFrame:
    """Compute ``n_sites``, the target sum and ``day_factor`` for each group and day with a positive observation.

    Factors are normalised to a mean of 1 within each connected component (days linked by shared sites), and
    therefore within each group.
    """
    day_value = struct(unix_date(day).alias("day"), col(target).alias("value"))
    sites = checkpoint(
        observations.where(col(target) > 0)
        .dropna(subset=[group, day])
        .groupBy(col(group).alias("grp"), col(site).alias("site"))
        .agg(
            F.sum(target).cast("double").alias("total"),
            collect_list(day_value).alias("cells"),
        )
        .selectExpr(
            "grp", "site", "total", "cells.day as days", "cells.value as amounts"
        )
    )
    dtypes = dict(observations.groupBy(group).agg(F.sum(target).alias(target)).dtypes)
    schema = f"{group} {dtypes[group]}, {day} int, n_sites bigint, {target} {dtypes[target]}, day_factor double"
    spans = sites.groupBy("grp").agg(
        expr("max(array_max(days)) - min(array_min(days)) + 1 as n_days")
    )
    n_batches = math.ceil((spans.agg(F.sum("n_days")).first()[0] or 1) / MAX_DAY_ROWS)
    batches = (
        _compute_factors(sites.where(f"pmod(xxhash64(grp), {n_batches}) = {i}"), schema)
        for i in range(n_batches)
    )
    return reduce(DataFrame.union, batches).withColumn(day, date_from_unix_date(day))


def _compute_factors(sites: DataFrame, schema: str) -> DataFrame:
    days = _build_day_table(sites)
    factor = _fit_until_converged(sites, days) if len(days) else np.empty(0)
    factor /= (
        pd.Series(factor)
        .groupby(_label_connected_days(days))
        .transform("mean")
        .to_numpy()
    )
    rows = zip(days["grp"], days["day"], days["n_sites"], days["total"], factor)
    return checkpoint(create_literal_df(sites.sparkSession, rows, schema))


def _build_day_table(sites: DataFrame) -> pd.DataFrame:
    """Collect one row per group and day, sorted, with its totals and the first days of the sites open that day."""
    days = (
        sites.selectExpr("grp", "array_min(days) as first_day", "days", "amounts")
        .selectExpr(
            "grp", "first_day", "inline(arrays_zip(days, amounts)) as (day, amount)"
        )
        .groupBy("grp", "day")
        .agg(
            expr("count(*) as n_sites"),
            expr("sum(amount) as total"),
            expr("collect_set(first_day) as links"),
        )
        .toArrow()
        .to_pandas()
    )
    return days.sort_values(["grp", "day"], ignore_index=True)


def _label_connected_days(days: pd.DataFrame) -> np.ndarray:
    """Label each day with its connected component, where days that share a site are connected."""
    labels = np.arange(len(days))
    for _, group_days in days.groupby("grp"):
        group_labels = labels[group_days.index[0] : group_days.index[-1] + 1]
        for position, linked_days in enumerate(group_days["links"]):
            labels_to_merge = group_labels[
                [position, *group_days["day"].values.searchsorted(linked_days)]
            ]
            group_labels[np.isin(group_labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def _fit_until_converged(sites: DataFrame, days: pd.DataFrame) -> np.ndarray:
    factor = (days["total"].astype(float) / days["n_sites"]).to_numpy()
    step_fn = _scaling_step
    tolerance = _SCALING_TOLERANCE
    previous_size = math.inf
    for _ in range(_MAX_ITERATIONS):
        step = step_fn(sites, days.assign(factor=factor))
        factor = factor * np.exp(step)
        step_size = np.abs(step).max()
        if step_size < tolerance:
            return factor
        if (
            step_size > _PROGRESS_THRESHOLD * previous_size
            and days["grp"].value_counts().max() <= _MAX_NEWTON_DAYS
        ):
            step_fn = _newton_step
            tolerance = _NEWTON_TOLERANCE
        previous_size = step_size
    raise RuntimeError(f"The day factors did not settle in {_MAX_ITERATIONS} passes.")


def _scaling_step(sites: DataFrame, days: pd.DataFrame) -> np.ndarray:
    """Fit site levels to the current factors and return the log-factor update that matches each day's total."""
    group_factors = []
    for key, group_days in days.groupby("grp"):
        offsets = group_days["day"] - group_days["day"].iloc[0]
        group_factors.append(
            (key, group_days["day"].iloc[0], np.bincount(offsets, group_days["factor"]))
        )
    schema = f"grp {dict(sites.dtypes)['grp']}, first_day int, factors array<double>"
    levels = (
        sites.join(
            broadcast(create_literal_df(sites.sparkSession, group_factors, schema)),
            "grp",
        )
        .selectExpr(
            "grp",
            "days",
            "total / aggregate(days, 0d, (sum, day) -> sum + factors[day - first_day]) as level",
        )
        .selectExpr("grp", "explode(days) as day", "level")
        .groupBy("grp", "day")
        .agg(expr("sum(level) as level"))
    )
    fitted = days.merge(levels.toArrow().to_pandas(), on=["grp", "day"], how="left")
    return np.log(
        fitted["total"].astype(float) / (fitted["factor"] * fitted["level"])
    ).to_numpy()


def _newton_step(sites: DataFrame, days: pd.DataFrame) -> np.ndarray:
    """Compute a damped Newton step, aggregating each group's days x days Hessian terms across site shards."""
    group_arrays = {
        key: pdf[["day", "total", "factor"]].to_numpy(float).T
        for key, pdf in days.groupby("grp")
    }

    def accumulate_overlap(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        day, _, factor = group_arrays[key[0].as_py()]
        overlap = np.zeros((len(day), len(day)))
        for batch in batches:
            share = np.zeros((len(batch), len(day)))
            columns = day.searchsorted(batch["days"].flatten())
            share[
                np.arange(len(batch)).repeat(batch["days"].value_lengths()), columns
            ] = factor[columns]
            share /= share.sum(axis=1, keepdims=True)
            overlap += (share.T * batch["total"].to_numpy()) @ share
        yield pa.record_batch({"grp": pa.array([key[0]]), "numbers": [overlap.ravel()]})

    def solve_step(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        day, total, _ = group_arrays[key[0].as_py()]
        overlap = sum(
            batch["numbers"].flatten().to_numpy().reshape(-1, len(day), len(day)).sum(0)
            for batch in batches
        )
        fitted = overlap.sum(axis=1)
        residual = total / fitted - 1
        residual *= np.abs(residual).max() > _FLOAT_NOISE
        # Rescaling a connected component leaves the fit unchanged, so the system is singular; use the minimum-norm solution.
        step = np.linalg.lstsq(
            np.eye(len(day)) - overlap / fitted[:, None], residual, rcond=1e-13
        )[0]
        step_range = np.ptp(step) or 1e-300
        yield pa.record_batch(
            {
                "grp": pa.array([key[0]]),
                "numbers": [step * (math.log1p(step_range) / step_range)],
            }
        )

    n_shards = min(math.ceil(days["n_sites"].max() / _SITES_PER_SHARD), _MAX_SHARDS)
    schema = f"grp {dict(sites.dtypes)['grp']}, numbers array<double>"
    sharded = sites.selectExpr(
        "grp", f"pmod(xxhash64(site), {n_shards}) as shard", "total", "days"
    )
    overlaps = sharded.groupBy("grp", "shard").applyInArrow(accumulate_overlap, schema)
    steps = dict(overlaps.groupBy("grp").applyInArrow(solve_step, schema).collect())
    return np.concatenate([steps[key] for key in group_arrays])
