"""Shallow regression trees on binned features, one per series, vectorized across a batch.

A node index encodes both the series and the position in its tree, so one pass builds the histograms of all trees.
A split is a feature and a flag per bin, set if the bin goes right. A tree's splits are stored in heap order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

from matinee.operators.forecast.members.points import Points

DEPTH = 3
LEAVES = 1 << DEPTH
SPLITS = LEAVES - 1
LEAF_PRIOR = 2.0


def to_bins(points: Points) -> np.ndarray:
    """Map feature values to bin indices. Bin 0 holds missing values and categories unseen in training."""
    bins = np.zeros(points.features.shape, np.int32)
    for row, values, levels, is_category in zip(
        bins, points.features, points.levels, points.is_category
    ):
        if len(levels):
            bin_idx = np.maximum(levels.searchsorted(values, "right"), 1)
            row[:] = bin_idx * (
                levels[bin_idx - 1] == values if is_category else ~np.isnan(values)
            )
    return bins


def flag_count(levels: Sequence[np.ndarray]) -> int:
    """Return the number of flags per split: the largest bin count, rounded up to a multiple of 64."""
    return 64 * (max(map(len, levels)) // 64 + 1)


def to_masks(goes_right: np.ndarray) -> np.ndarray:
    """Pack split flags into 64-bit masks for storage."""
    return np.packbits(goes_right, bitorder="little").view(np.int64)


def histogram(cell: np.ndarray, grad_counts: np.ndarray, size: int) -> np.ndarray:
    """Sum gradients and counts by cell. Each pair is packed into a complex number so that one pass sums both."""
    sums = np.zeros(size, complex)
    np.add.at(sums, cell, grad_counts)
    return sums


def descend(
    node: np.ndarray, bins: np.ndarray, feature: np.ndarray, goes_right: np.ndarray
) -> np.ndarray:
    """Route each point to its child node using the current layer's splits."""
    bin_idx = bins.take(feature.take(node) * bins.shape[1] + np.arange(bins.shape[1]))
    return 2 * node + goes_right.take(node * goes_right.shape[-1] + bin_idx)


def find_leaves(bins: np.ndarray, feature: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Return each point's leaf index in each of a series' stored trees. Leaves are numbered across all trees."""
    feature = feature.reshape(-1, SPLITS)
    goes_right = np.unpackbits(masks.view(np.uint8), bitorder="little").reshape(
        *feature.shape, -1
    )
    node = np.arange(len(feature))[:, None]
    for depth in range(DEPTH):
        layer = slice((1 << depth) - 1, (2 << depth) - 1)
        node = descend(node, bins, feature[:, layer], goes_right[:, layer])
    return node


def _find_best_split(
    sums: np.ndarray, is_category: bool, noise: np.ndarray, n_flags: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gain and flags of each node's best split on one feature, given its histogram.

    Sorting categories by their means finds the optimal subset (Fisher 1958). The gain expected from pure noise
    is subtracted, since high-cardinality features would otherwise always be chosen.
    """
    nodes = np.arange(len(sums))
    n_levels = np.count_nonzero(sums.imag, axis=1)
    if is_category:
        order = np.argsort(sums.real / (sums.imag + LEAF_PRIOR), axis=1, kind="stable")
        sums = sums[nodes[:, None], order]
    left = sums.cumsum(axis=1)
    right = left[:, -1:] - left
    score = left.real**2 / (left.imag + LEAF_PRIOR) + right.real**2 / (
        right.imag + LEAF_PRIOR
    )
    threshold = score.argmax(axis=1)
    penalty = (
        2 / np.pi * np.maximum(n_levels - 2, 0)
        if is_category
        else np.log(np.maximum(n_levels - 1, 1))
    )
    gain = score[nodes, threshold] - score[:, -1] - noise * (1 + penalty)
    is_upper = np.arange(n_flags) > threshold[:, None]
    if not is_category:
        return gain, is_upper
    # Send the smaller side right so that categories unseen at this node default to the larger child.
    lower_is_smaller = left[nodes, threshold].imag < right[nodes, threshold].imag
    flags = np.zeros_like(is_upper)
    flags[nodes[:, None], order] = (
        is_upper[:, : order.shape[1]] != lower_is_smaller[:, None]
    ) & (sums.imag > 0)
    return gain, flags


def find_best_splits(
    histograms: Iterable[tuple[int, np.ndarray]],
    is_category: Sequence[bool],
    noise: np.ndarray,
    n_flags: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best feature, flags and gain for each node of a layer, given (feature index, histogram) pairs."""
    feature = np.zeros(len(noise), np.int64)
    flags = np.zeros((len(noise), n_flags), bool)
    gain = np.zeros(len(noise))
    for index, sums in histograms:
        split_gain, split_flags = _find_best_split(
            sums.reshape(len(noise), -1), is_category[index], noise, n_flags
        )
        # The tolerance breaks ties in favour of the first feature, regardless of floating-point error.
        is_better = split_gain > gain * (1 + 1e-9)
        feature[is_better], flags[is_better], gain[is_better] = (
            index,
            split_flags[is_better],
            split_gain[is_better],
        )
    return feature, flags, gain


def grow_trees(
    series: np.ndarray,
    bins: np.ndarray,
    is_category: Sequence[bool],
    grad_counts: np.ndarray,
    noise: np.ndarray,
    n_flags: int,
):
    """Grow the trees and return each point's leaf, then the split features, flags and gains with one row per series."""
    node, layers = series, []
    n_bins = bins.max(axis=1).astype(np.int64) + 1
    varying = np.flatnonzero(bins.min(axis=1) + 1 < n_bins)
    for depth in range(DEPTH):
        n_nodes = len(noise) << depth
        histograms = [
            (i, histogram(node * n_bins[i] + bins[i], grad_counts, n_nodes * n_bins[i]))
            for i in varying
        ]
        splits = find_best_splits(
            histograms, is_category, noise.repeat(1 << depth), n_flags
        )
        node = descend(node, bins, *splits[:2])
        layers.append(
            [part.reshape(len(noise), -1, *part.shape[1:]) for part in splits]
        )
    return node, *map(np.hstack, zip(*layers))
