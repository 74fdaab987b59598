"""Toxicity classification with a chain of linear classifiers (Read et al. 2011).

Each category has a logistic regression model whose inputs are the words, word stems and punctuation in a text, plus
the probabilities of the preceding categories. Training uses out-of-fold probabilities, so a later model relies on
an earlier one only to the extent that it generalises to unseen text.

Features are binary (present or absent), so an insult has the same weight in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, isnotnull, struct, xxhash64

from matinee.functions.sql import quoted
from matinee.llm.documents import sample_training_texts, with_computed_columns
from matinee.llm.words import Words, counts_to_offsets, hash_ranges

_STEM_BYTES = (4, 6)
_COORDINATE_DESCENT_PASSES = 20
_L1, _L2 = 0.2, 0.02


@dataclass(frozen=True)
class ChainSettings:
    """Training settings for a classifier chain."""

    max_rows: int = 20_000
    max_bytes: int = 40 * 2**20
    """The training sample is limited to ``max_rows`` labelled documents and ``max_bytes`` of text."""
    n_folds: int = 5
    n_features: int = 1_000
    """Maximum number of features per model, ranked by positive association with its category."""


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 32-bit hash of each word, stem and punctuation sequence."""
    words = Words.normalised(texts)
    text_indices = words.owners()
    lengths = words.ends - words.starts
    parts = [(text_indices, words.hashes())]
    for size in _STEM_BYTES:
        long = np.flatnonzero(lengths > size)
        parts.append(
            (
                text_indices[long],
                ~hash_ranges(words.data, words.starts[long], words.starts[long] + size),
            )
        )
    gaps = np.flatnonzero(
        (words.starts[1:] - words.ends[:-1] > 2)
        & (text_indices[1:] == text_indices[:-1])
    )
    parts.append(
        (
            text_indices[gaps],
            hash_ranges(words.data, words.ends[gaps], words.starts[gaps + 1]),
        )
    )
    text_indices, hashes = map(np.concatenate, zip(*parts))
    return text_indices, hashes.astype(np.uint32)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs of 32-bit integers."""
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 2**32)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


@dataclass(frozen=True)
class _CategoryClassifier:
    """Logistic regression model for a single category."""

    features: pd.Index
    weights: np.ndarray
    earlier_weights: np.ndarray
    intercept: float

    def predict(
        self, rows: np.ndarray, features: np.ndarray, earlier_probs: np.ndarray
    ) -> np.ndarray:
        feature_indices = self.features.get_indexer(features)
        rows, feature_indices = _distinct_pairs(
            rows[feature_indices >= 0], feature_indices[feature_indices >= 0]
        )
        feature_scores = np.bincount(
            rows, self.weights[feature_indices], len(earlier_probs)
        )
        return _sigmoid(
            self.intercept + earlier_probs @ self.earlier_weights + feature_scores
        )


def _fit_logistic_regression(
    columns: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray
) -> np.ndarray:
    """Fit elastic-net logistic regression by coordinate descent. Each column is a (row indices, values) pair."""
    weights = np.zeros(len(columns))
    logits = np.zeros(len(targets))
    for iteration in range(_COORDINATE_DESCENT_PASSES):
        for j in np.flatnonzero(weights) if iteration % 5 else range(len(columns)):
            rows, values = columns[j]
            probs = _sigmoid(logits[rows])
            hessian = (values * values) @ (probs * (1 - probs)) + _L2
            candidate = (
                weights[j]
                - (values @ (probs - targets[rows]) + _L2 * weights[j]) / hessian
            )
            step = min(
                max(
                    np.sign(candidate) * max(abs(candidate) - _L1 / hessian, 0)
                    - weights[j],
                    -2,
                ),
                2,
            )
            weights[j] += step
            logits[rows] += step * values
    return weights


class _FeatureMatrix:
    """Sparse binary feature matrix of the training texts, stored as row indices per feature."""

    def __init__(self, features: pa.ChunkedArray):
        self.n_rows = len(features)
        feature_lists = features.combine_chunks()
        pairs = np.empty((len(feature_lists.flatten()), 2), "<u4")
        pairs[:, 0] = np.repeat(
            np.arange(self.n_rows, dtype=np.uint32), feature_lists.value_lengths()
        )
        pairs[:, 1] = feature_lists.flatten().to_numpy()
        pairs.view("<u8").ravel().sort()
        self._rows, hashes = pairs.T
        starts = np.flatnonzero(np.append(len(hashes) > 0, hashes[1:] != hashes[:-1]))
        self._features = hashes[starts]
        self._bounds = np.append(starts, len(hashes))

    def _holders(self, row_mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(row_mask[self._rows], self._bounds[:-1], dtype=np.int32)

    def _strongest(
        self, positive: np.ndarray, negative: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Select the top features seen in at least two positive rows, by log odds ratio lower confidence bound."""
        pos_counts = self._holders(positive) + 0.5
        neg_counts = self._holders(negative) + 0.5
        odds_ratio = (
            pos_counts
            * (negative.sum() + 1 - neg_counts)
            / (neg_counts * (positive.sum() + 1 - pos_counts))
        )
        lower_bound = np.log(odds_ratio) - np.sqrt(1 / pos_counts + 1 / neg_counts)
        eligible = np.flatnonzero((pos_counts > 2) & (lower_bound > 1))
        return eligible[np.argsort(-lower_bound[eligible], kind="stable")[:n_features]]

    def fit(
        self, labels: np.ndarray, earlier_probs: np.ndarray, n_features: int
    ) -> tuple[_CategoryClassifier, np.ndarray]:
        """Fit a classifier on the rows with non-NaN labels and return it with its probabilities for all rows."""
        is_labelled = ~np.isnan(labels)
        labelled_rows = np.flatnonzero(is_labelled)
        selected = self._strongest(labels == 1, labels == 0, n_features)
        feature_rows = [
            self._rows[self._bounds[feature] : self._bounds[feature + 1]]
            for feature in selected
        ]
        dense = [
            (labelled_rows, values)
            for values in (np.ones(len(labelled_rows)), *earlier_probs[labelled_rows].T)
        ]
        sparse = [
            (indices := rows[is_labelled[rows]].astype(np.intp), np.ones(len(indices)))
            for rows in feature_rows
        ]
        [intercept], earlier_weights, weights = np.split(
            _fit_logistic_regression(dense + sparse, labels), [1, len(dense)]
        )
        intercept = intercept if (labels == 1).any() else -np.inf
        logits = intercept + earlier_probs @ earlier_weights
        for rows, weight in zip(feature_rows, weights):
            logits[rows] += weight
        active = weights != 0
        model = _CategoryClassifier(
            pd.Index(self._features[selected[active]]),
            weights[active],
            earlier_weights,
            intercept,
        )
        return model, _sigmoid(logits)


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category classifiers, in the order they are applied."""

    categories: tuple[str, ...]
    links: tuple[_CategoryClassifier, ...]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        rows, features = _features(texts)
        probs = np.empty((len(texts), 0))
        for model in self.links:
            probs = np.column_stack([probs, model.predict(rows, features, probs)])
        return probs


def _extract_feature_sets(texts: pa.Array) -> list:
    rows, features = _distinct_pairs(*_features(texts))
    return [
        pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(rows, minlength=len(texts))),
            features.astype(np.int32),
        )
    ]


def _fit_classifiers(
    features: pa.ChunkedArray, labels: Sequence[np.ndarray], settings: ChainSettings
) -> tuple[_CategoryClassifier, ...]:
    matrix = _FeatureMatrix(features)
    folds = np.arange(matrix.n_rows) % settings.n_folds
    earlier_probs = np.empty((matrix.n_rows, 0))
    models = [matrix.fit(labels[0], earlier_probs, settings.n_features)[0]]
    for previous_labels, current_labels in pairwise(labels):
        out_of_fold = np.empty(matrix.n_rows)
        for is_held_out in (folds == fold for fold in range(settings.n_folds)):
            _, probs = matrix.fit(
                np.where(is_held_out, np.nan, previous_labels),
                earlier_probs,
                settings.n_features,
            )
            out_of_fold[is_held_out] = probs[is_held_out]
        earlier_probs = np.column_stack([earlier_probs, out_of_fold])
        models.append(matrix.fit(current_labels, earlier_probs, settings.n_features)[0])
    return tuple(models)


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ClassifierChain:
    """Train a classifier chain on ``labels``, which has the id column and a 0/1 or boolean column per category.

    A null label excludes the row from that category, and a null or unknown id excludes it entirely. If a text has
    conflicting labels, the positive one takes precedence. A category with no positive examples gets a near-zero
    probability.
    """
    if not categories:
        raise ValueError("A chain needs at least one category.")
    label_cols = {
        f"label_{i}": F.col(name).cast("boolean").cast("double")
        for i, name in enumerate(categories)
    }
    numeric_labels = labels.select(
        F.col(id_column).alias("id"),
        *(col.alias(name) for name, col in label_cols.items()),
    )
    valid_labels = numeric_labels.where(
        isnotnull("id") & coalesce(*label_cols).isNotNull()
    ).distinct()
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("id"), *label_cols).limit(settings.max_rows)
    )
    labelled = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .join(sampled_labels, "id")
        .drop("id")
    )
    sample = sample_training_texts(labelled, settings.max_rows, settings.max_bytes)
    table = (
        with_computed_columns(
            sample, _extract_feature_sets, "features array<int>", "text"
        )
        .drop("text")
        .toArrow()
    )
    table = table.sort_by("text_hash")
    models = _fit_classifiers(
        table["features"], [table[name].to_numpy() for name in label_cols], settings
    )
    return ClassifierChain(tuple(categories), models)


def with_probabilities(
    docs: DataFrame, chain: ClassifierChain, text_column: str = "text"
) -> DataFrame:
    """Add ``<category>_probability`` for each category. Null or empty texts are scored with no text features."""
    schema = ", ".join(
        f"{quoted(f'{name}_probability')} double" for name in chain.categories
    )
    return with_computed_columns(
        docs, lambda texts: chain.predict(texts).T.copy(), schema, text_column
    )


def filter_below_threshold(
    docs: DataFrame,
    chain: ClassifierChain,
    category: str,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose probability for ``category`` is below ``threshold``, with their original columns."""
    scored = with_probabilities(
        docs.select(struct("*").alias("row")), chain, f"row.{text_column}"
    )
    return scored.where(F.col(quoted(f"{category}_probability")) < threshold).select(
        "row.*"
    )
