"""Gradient-boosted trees with a Huber loss (Friedman 2001), combined with a linear trend."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from matinee.operators.forecast.members import trees
from matinee.operators.forecast.members.points import Points

STATE = (
    "struct<intercept: double, slope: double, split_feature: array<bigint>, split_mask: array<bigint>, "
    "split_gain: array<double>, leaves: array<double>>"
)

TREES = 12
LEARNING_RATE = 0.4
HUBER_DEVIATIONS = 2.5
SLOPE_PRIOR = 1.0
_RECENT_HALF_LIFE = 10
_RECENT_SHRINKAGE = 16.0


def leaf_values(leaf_sums: np.ndarray) -> np.ndarray:
    """Compute each leaf's contribution to the prediction from the leaf histogram."""
    return LEARNING_RATE * leaf_sums.real / (leaf_sums.imag + trees.LEAF_PRIOR)


def fit(batch: Sequence[Points]) -> list[dict]:
    """Fit a boosted model to each series. The trend is refitted after each tree, as trees cannot extrapolate."""
    sizes = np.array([len(points) for points in batch])
    n_flags = [trees.flag_count(points.levels) for points in batch]
    series_idx = np.arange(len(batch)).repeat(sizes)
    starts = sizes.cumsum() - sizes
    bins = np.hstack([trees.to_bins(points) for points in batch])
    position = np.concatenate([points.position() for points in batch])
    residual = np.concatenate([points.value for points in batch])

    def sum_by_series(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts)

    mean_position = sum_by_series(position) / sizes
    intercept = sum_by_series(residual) / sizes
    slope = np.zeros(len(batch))
    position -= mean_position[series_idx]
    residual -= intercept[series_idx]
    slope_hessian = sum_by_series(position**2) + SLOPE_PRIOR
    fitted_trees = []
    in_sample = np.zeros(len(series_idx))
    for _ in range(TREES):
        huber_delta = (HUBER_DEVIATIONS * sum_by_series(np.abs(residual)) / sizes)[
            series_idx
        ]
        gradient = residual.clip(-huber_delta, huber_delta)
        noise = sum_by_series(gradient**2) / sizes + 1e-18
        leaf_idx, *splits = trees.grow_trees(
            series_idx, bins, batch[0].is_category, gradient + 1j, noise, max(n_flags)
        )
        # Downweight clipped points so that a leaf with only large residuals still gets a large enough update.
        huber_weights = np.divide(
            gradient, residual, out=np.ones(len(series_idx)), where=residual != 0
        )
        leaves = leaf_values(
            trees.histogram(
                leaf_idx, gradient + 1j * huber_weights, len(batch) * trees.LEAVES
            )
        )
        tree_update = leaves[leaf_idx]
        in_sample += tree_update
        residual -= tree_update
        slope_update = (
            sum_by_series(position * residual.clip(-huber_delta, huber_delta))
            - SLOPE_PRIOR * slope
        ) / slope_hessian
        residual -= slope_update[series_idx] * position
        slope += slope_update
        fitted_trees.append([*splits, leaves.reshape(len(batch), -1)])
    # Add the recency-weighted mean residual to the intercept, shrunk toward zero when it is small relative to noise.
    recency_weights = 0.5 ** (
        (sizes.cumsum()[series_idx] - 1 - np.arange(len(series_idx)))
        / _RECENT_HALF_LIFE
    )
    recency_weights /= sum_by_series(recency_weights)[series_idx]
    offset = sum_by_series(recency_weights * residual)
    variance_penalty = (
        _RECENT_SHRINKAGE
        * sum_by_series(recency_weights**2)
        * sum_by_series(recency_weights * (residual - offset[series_idx]) ** 2)
    )
    intercept += offset**3 / (offset**2 + variance_penalty + 1e-18)
    feature, right, gain, leaves = map(np.hstack, zip(*fitted_trees))
    masks = [trees.to_masks(flags[:, :count]) for flags, count in zip(right, n_flags)]
    fields = {
        "intercept": intercept - slope * mean_position,
        "slope": slope,
        "in_sample": np.split(in_sample, starts[1:]),
    }
    fields |= {
        "split_feature": feature,
        "split_mask": masks,
        "split_gain": gain,
        "leaves": leaves,
    }
    return [dict(zip(fields, field_values)) for field_values in zip(*fields.values())]


def trend(state: dict, points: Points) -> np.ndarray:
    """Return the linear trend component."""
    return state["intercept"] + state["slope"] * points.position()


def effects(state: dict, points: Points) -> np.ndarray:
    """Return the trees' contribution to the prediction, excluding the trend."""
    return binned_effects(state, trees.to_bins(points))


def binned_effects(state: dict, bins: np.ndarray) -> np.ndarray:
    """Compute ``effects`` from features that are already binned."""
    return sum(
        state["leaves"][
            trees.find_leaves(bins, state["split_feature"], state["split_mask"])
        ]
    )
