"""Distributed gradient boosting for a single long series.

Observations stay in blocks on the executors, and each training step is an aggregation over them. One pass sums the
histograms for a tree level, and only those are collected to choose the splits. The final model, the validation model
that estimates its error and the backtest models share these passes. The result is a regular ``fast`` model state.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, percentile_approx, when

from matinee.operators.distribution import max_parallelism
from matinee.operators.forecast import tasks
from matinee.operators.forecast.history import MIN_OBSERVATIONS, feature_names
from matinee.operators.forecast.members import boosting, ensemble, motion, trees
from matinee.operators.forecast.members.points import (
    TIME_FEATURE_IS_CATEGORICAL,
    NUMERIC_LEVELS,
    Points,
    clock_features,
    feature_levels,
)
from matinee.operators.forecast.spec import ForecastSpec
from matinee.session import checkpoint

POINTS_PER_TASK = 50_000
_HOLDOUT_FRACTION = 1 / 12
_TIME_FEATURE_SAMPLES = 50_000


@dataclass
class _FitState:
    """Training state for the points up to ``frame.last``. Validation models are then evaluated up to ``tested``."""

    frame: Points
    tested: int | None = None
    state: dict = field(default_factory=lambda: {"drift": 0.0})
    limit: float = math.inf
    layers: list[tuple] = field(default_factory=list)

    def stable(self, points: Points) -> np.ndarray:
        return np.arcsinh(self.steady(points) / self.state["scale"])

    def steady(self, points: Points) -> np.ndarray:
        return points.value - self.state["drift"] * points.lead()

    def residuals(self, points: Points) -> np.ndarray:
        boosted = self.state["boosted"]
        effects = (
            boosting.binned_effects(boosted, points.features)
            if len(boosted["leaves"])
            else 0.0
        )
        return self.stable(points) - boosting.trend(boosted, points) - effects

    def moments(self, points: Points) -> np.ndarray:
        terms = np.array([np.ones(len(points)), points.position(), self.stable(points)])
        return terms @ terms.T

    def histograms(self, points: Points) -> np.ndarray:
        """Return the sums of absolute residuals and squared gradients, followed by each feature's histogram."""
        residuals, bins, node = (
            self.residuals(points),
            points.features,
            np.zeros(len(points), np.int64),
        )
        gradient = residuals.clip(-self.limit, self.limit)
        width = trees.flag_count(points.levels)
        for feature, right, _ in self.layers:
            node = trees.descend(node, bins, feature, right)
        feature_histograms = (
            trees.histogram(
                node * width + feature_bins, gradient + 1j, width << len(self.layers)
            )
            for feature_bins in bins
        )
        return np.concatenate(
            [[np.abs(residuals).sum(), gradient @ gradient], *feature_histograms]
        )

    def add_layer(self, histograms: np.ndarray) -> None:
        """Choose the splits for the next tree level. At full depth, compute the leaf values and append the tree."""
        sums = histograms[2:].reshape(len(self.frame.levels), 1 << len(self.layers), -1)
        mean_abs_residual, noise = histograms[:2].real / sums[0].imag.sum()
        noise = np.full(sums.shape[1], noise + 1e-18)
        self.layers.append(
            trees.find_best_splits(
                enumerate(sums), self.frame.is_category, noise, sums.shape[2]
            )
        )
        if len(self.layers) < trees.DEPTH:
            return
        feature, right, _ = self.layers[-1]
        leaf_sums = (
            sums[feature, np.arange(len(feature)), None]
            * np.stack([~right, right], axis=1)
        ).sum(axis=2)
        feature, right, gain = map(np.concatenate, zip(*self.layers))
        tree = {
            "split_feature": feature,
            "split_mask": trees.to_masks(right),
            "split_gain": gain,
        }
        for name, values in (
            tree | {"leaves": boosting.leaf_values(leaf_sums.ravel())}
        ).items():
            self.state["boosted"][name] = np.append(self.state["boosted"][name], values)
        self.limit, self.layers = boosting.HUBER_DEVIATIONS * mean_abs_residual, []

    def change_sums(self, points: Points) -> np.ndarray:
        """Return ``motion.change_sums`` followed by the residual of the last point."""
        last_residual = self.residuals(points)[points.time == points.last].sum()
        return np.append(
            motion.change_sums(replace(points, value=self.stable(points))),
            last_residual,
        )

    def test_sums(self, points: Points) -> np.ndarray:
        return np.array(
            [len(points), np.abs(self.residuals(points)).sum(), points.lead().sum()]
        )


class _ObservationBlocks:
    """Time-ordered observations with binned features, stored in blocks of a few thousand per row."""

    def __init__(
        self, points: DataFrame, spec: ForecastSpec, metadata: Points, n_points: int
    ):
        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for fields in map(tasks.fields_of, batches):
                bins = trees.to_bins(
                    replace(metadata, features=tasks.extract_features(spec, fields)[0])
                )
                arrays = {"time": fields["ts"], "value": fields["value"], "bins": bins}
                yield pa.record_batch(
                    {name: [values.tobytes()] for name, values in arrays.items()}
                )

        n_tasks = min(
            math.ceil(n_points / POINTS_PER_TASK), max_parallelism(points.sparkSession)
        )
        sorted_df = points.repartitionByRange(n_tasks, "ts").sortWithinPartitions("ts")
        self._rows = checkpoint(
            sorted_df.mapInArrow(to_blocks, "time binary, value binary, bins binary")
        )

    def gather(
        self,
        fits: Sequence[_FitState],
        compute_stats: Callable[[_FitState, Points], np.ndarray],
        merge=np.add,
        held_out: bool = False,
    ) -> Iterator[tuple[_FitState, np.ndarray]]:
        """Pair each fit with ``compute_stats`` of its training (or ``held_out``) points, merged across all blocks."""

        def aggregate_block(block: dict) -> np.ndarray:
            time = np.frombuffer(block["time"], np.int64)
            value = np.frombuffer(block["value"])
            bins = np.frombuffer(block["bins"], np.int32).reshape(-1, len(time))
            stats = []
            for fit in fits:
                time_range = (
                    (fit.frame.last, fit.tested)
                    if held_out
                    else (fit.frame.first - 1, fit.frame.last)
                )
                window = slice(*time.searchsorted(time_range, "right"))
                points = replace(
                    fit.frame,
                    time=time[window],
                    value=value[window],
                    features=bins[:, window].copy(),
                )
                stats.append(compute_stats(fit, points))
            return np.array(stats)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_stats = (
                aggregate_block(block)
                for batch in batches
                for block in batch.to_pylist()
            )
            if (first := next(block_stats, None)) is not None:
                yield pa.record_batch(
                    {"found": [pickle.dumps(reduce(merge, block_stats, first))]}
                )

        partition_stats = self._rows.mapInArrow(
            aggregate_partition, "found binary"
        ).collect()
        return zip(
            fits, reduce(merge, (pickle.loads(row.found) for row in partition_stats))
        )


def _build_series_metadata(
    points: DataFrame, spec: ForecastSpec, first_ts: int, last_ts: int, step: int
) -> Points:
    """Return an empty ``Points`` carrying the series' time range, step and feature levels."""
    percentiles = np.linspace(0, 1, NUMERIC_LEVELS).tolist()
    is_category = tuple(name in spec.categories for name in spec.features)
    finite_features = (
        when(F.abs(name) < math.inf, col(name)) for name in feature_names(spec)
    )
    level_aggs = [
        collect_set(x) if categorical else percentile_approx(x, percentiles)
        for x, categorical in zip(finite_features, is_category)
    ]
    levels = [
        np.unique(np.array(values or [], float))
        for values in (points.agg(*level_aggs).first() if level_aggs else ())
    ]
    if spec.clock_features:
        time_features = clock_features(
            np.linspace(first_ts, last_ts, _TIME_FEATURE_SAMPLES).astype(np.int64)
        )
        levels, is_category = [
            *levels,
            *map(feature_levels, time_features, TIME_FEATURE_IS_CATEGORICAL),
        ], is_category + TIME_FEATURE_IS_CATEGORICAL
    return Points(
        np.empty(0), np.empty(0), is_category, first_ts, last_ts, float(step), levels
    )


def _initialize_fits(blocks: _ObservationBlocks, fits: Sequence[_FitState]) -> None:
    """Initialize each fit's drift, scale and forecast limits, and the linear trend that boosting starts from."""

    def compute_scale_stats(fit: _FitState, points: Points) -> np.ndarray:
        return np.array([len(points), np.abs(fit.steady(points)).sum()])

    def compute_extrema(fit: _FitState, points: Points) -> np.ndarray:
        return np.min(
            [fit.steady(points), -fit.steady(points), points.value],
            axis=1,
            initial=math.inf,
        )

    for fit, sums in blocks.gather(fits, lambda _, points: motion.drift_sums(points)):
        fit.state["drift"] = motion.drift(sums)
    for fit, (count, abs_sum) in blocks.gather(fits, compute_scale_stats):
        fit.state |= {"count": count, "scale": ensemble.compute_scale(abs_sum / count)}
    for fit, (low, negated_high, min_observed) in blocks.gather(
        fits, compute_extrema, np.minimum
    ):
        fit.state |= ensemble.compute_forecast_limits(low, -negated_high, min_observed)
    for fit, moments in blocks.gather(fits, _FitState.moments):
        intercept, slope = np.linalg.solve(
            moments[:2, :2] + np.diag([0, boosting.SLOPE_PRIOR]), moments[:2, 2]
        )
        empty_trees = dict.fromkeys(
            ("split_feature", "split_mask", "split_gain", "leaves"),
            np.empty(0, np.int64),
        )
        fit.state["boosted"] = {"intercept": intercept, "slope": slope, **empty_trees}


def fit(
    points: DataFrame, spec: ForecastSpec, profile: pa.RecordBatch
) -> tuple[dict, list[tasks.Fields]]:
    """Fit the series and return its model state and backtest outcomes. ``profile`` must include ``folds``."""
    points = points.filter("value is not null").select(
        "ts", "value", *feature_names(spec)
    )
    profile_fields = tasks.fields_of(
        profile.select(["first_ts", "last_ts", "step", "n_observations"])
    )
    first_ts, last_ts, step, n_points = (
        int(column[0]) for column in profile_fields.values()
    )
    [folds] = tasks.unpack_struct_arrays(profile["folds"])
    folds = [
        (int(cutoff), int(end))
        for cutoff, end in zip(folds["cutoff"], folds["end"])
        if first_ts < cutoff < last_ts
    ]
    metadata = _build_series_metadata(points, spec, first_ts, last_ts, step)
    blocks = _ObservationBlocks(points, spec, metadata, n_points)
    train_ends = [last_ts, *(cutoff for cutoff, _ in folds)]
    final_fits = [_FitState(replace(metadata, last=end)) for end in train_ends]
    validation_fits = [
        _FitState(
            replace(
                metadata, last=end - math.ceil((end - first_ts) * _HOLDOUT_FRACTION)
            ),
            end,
        )
        for end in train_ends
    ]
    _initialize_fits(blocks, final_fits + validation_fits)
    for _ in range(boosting.TREES * trees.DEPTH):
        for fit_state, histograms in blocks.gather(
            final_fits + validation_fits, _FitState.histograms
        ):
            fit_state.add_layer(histograms)
    change_stats = blocks.gather(final_fits, _FitState.change_sums)
    holdout_stats = blocks.gather(validation_fits, _FitState.test_sums, held_out=True)
    for (final_fit, (*sums, last_residual)), (
        _,
        (count, abs_error_sum, lead_sum),
    ) in zip(change_stats, holdout_stats):
        deviation = motion.SD_PER_MEAN_DEVIATION * (
            abs_error_sum / count if count else sums[1] / max(sums[0], 1)
        )
        final_fit.state |= ensemble.get_series_metadata(
            final_fit.frame
        ) | motion.estimate_uncertainty(sums, deviation, lead_sum / max(count, 1))
        final_fit.state |= {
            "weights": np.ones(1),
            "offsets": np.array([final_fit.state["wander"] * last_residual]),
        }
    outcomes = []
    for (cutoff, end), final_fit in zip(folds, final_fits[1:]):
        cutoff_ts, end_ts = (
            lit(str(np.datetime64(time, "us"))).cast("timestamp_ntz")
            for time in (cutoff, end)
        )
        test_points = (
            points.filter((col("ts") > cutoff_ts) & (col("ts") <= end_ts))
            .toArrow()
            .sort_by("ts")
        )
        if len(test_points) and final_fit.state["count"] >= MIN_OBSERVATIONS:
            outcomes.append(
                tasks.outcomes(
                    spec, final_fit.state, cutoff, tasks.fields_of(test_points)
                )
            )
    return final_fits[0].state, outcomes
