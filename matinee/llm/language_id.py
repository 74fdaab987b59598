"""Language identification with a small byte-level convolutional network (based on Kim 2014).

Filters of several widths are applied to a fixed-length window of UTF-8 bytes, followed by max pooling and a softmax
layer over languages. Each text is split into windows covering its full length, and their probabilities are
averaged. The input is one-hot, so a convolution reduces to a sum of table lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from matinee.llm.documents import sample_training_texts, with_computed_columns
from matinee.llm.words import counts_to_offsets, expand_counts, to_utf8_buffer

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters."""

    window: int = 128
    widths: tuple[int, ...] = (2, 3, 5)
    n_filters: int = 16
    """Filters per width. Sixteen is enough for a few languages; increase it for dozens."""
    n_steps: int = 800
    batch_size: int = 64
    learning_rate: float = 0.01
    max_rows: int = 10_000
    max_bytes: int = 24 * 2**20
    """The labelled training sample is limited to ``max_rows`` documents and ``max_bytes`` of text."""
    seed: int = 0


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int
) -> np.ndarray:
    """Return one column of ``size`` bytes per start offset, padded with spaces beyond its length."""
    positions = np.arange(size)[:, None]
    return np.where(
        positions < lengths, data.take(starts + positions, mode="clip"), ord(" ")
    ).astype(np.intp)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class ByteNetwork:
    """Byte-level CNN. ``weights`` holds an (offset, byte, filter) kernel per width, biases and the softmax layer."""

    def __init__(
        self, languages: list[str], settings: NetworkSettings, rng: np.random.Generator
    ):
        self.languages = languages
        self.window = settings.window
        n_pooled = len(settings.widths) * settings.n_filters
        shapes = [(width, 256, settings.n_filters) for width in settings.widths]
        shapes += [(n_pooled,), (n_pooled, len(languages)), (len(languages),)]
        self.weights = [
            0.1 * rng.standard_normal(shape, np.float32) for shape in shapes
        ]

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Compute one feature map per kernel width, with axes (position, window, filter)."""
        feature_maps = []
        for kernel in self.weights[:-3]:
            n_positions = len(windows) - len(kernel) + 1
            feature_map = kernel[0].take(windows[:n_positions], axis=0)
            for offset in range(1, len(kernel)):
                feature_map += kernel[offset].take(
                    windows[offset : offset + n_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def _head(self, feature_maps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled activations and the language probabilities."""
        conv_bias, dense_weights, dense_bias = self.weights[-3:]
        pooled = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
            + conv_bias,
            0,
        )
        return pooled, _softmax(pooled @ dense_weights + dense_bias)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of language probabilities per column of ``windows``."""
        return self._head(self._responses(windows))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each array in ``weights``."""
        feature_maps = self._responses(windows)
        batch_indices = np.arange(len(labels))
        pooled, grad_logits = self._head(feature_maps)
        grad_logits[batch_indices, labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.weights[-2].T * (pooled > 0)
        grad_kernels = []
        for kernel, feature_map, grad_filters in zip(
            self.weights, feature_maps, np.hsplit(grad_pooled, len(feature_maps))
        ):
            # With max pooling, only the bytes under a filter's maximum activation contribute to the gradient.
            offsets = np.arange(len(kernel))[:, None, None]
            argmax_bytes = windows[
                feature_map.argmax(axis=0) + offsets, batch_indices[:, None]
            ]
            grad_kernels.append(np.zeros_like(kernel))
            np.add.at(
                grad_kernels[-1],
                (offsets, argmax_bytes, np.arange(kernel.shape[2])),
                grad_filters,
            )
        return [
            *grad_kernels,
            grad_pooled.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER).fill_null(False)
        )
        if not (len(valid_indices) and self.languages):
            return languages, scores
        data, offsets = to_utf8_buffer(texts.take(valid_indices))
        # Overlap the windows just enough for the widest filter to cover every byte n-gram.
        overlap = max(map(len, self.weights[:-3])) - 1
        window_counts = np.maximum(
            -((overlap - np.diff(offsets)) // (self.window - overlap)), 1
        )
        text_indices, window_indices = expand_counts(window_counts)
        starts = offsets[text_indices] + window_indices * (self.window - overlap)
        lengths = np.minimum(offsets[text_indices + 1] - starts, self.window)
        batches = (
            slice(start, start + _WINDOWS_PER_BATCH)
            for start in range(0, len(starts), _WINDOWS_PER_BATCH)
        )
        probs = np.vstack(
            [
                self.probabilities(
                    _extract_windows(data, starts[batch], lengths[batch], self.window)
                )
                for batch in batches
            ]
        )
        weighted_sums = np.add.reduceat(
            probs * lengths[:, None], counts_to_offsets(window_counts)[:-1]
        )
        languages[valid_indices] = np.array(self.languages, object)[
            weighted_sums.argmax(axis=1)
        ]
        scores[valid_indices] = weighted_sums.max(axis=1) / weighted_sums.sum(axis=1)
        return languages, scores


def _fit(
    texts: pa.Array, label_names: list[str], settings: NetworkSettings
) -> ByteNetwork:
    """Train with Adam on random windows, including some short ones. Languages are sampled uniformly."""
    rng = np.random.default_rng(settings.seed)
    languages, labels, n_texts = np.unique(
        np.array(label_names, object), return_inverse=True, return_counts=True
    )
    network = ByteNetwork(languages.tolist(), settings, rng)
    data, offsets = to_utf8_buffer(texts)
    rows_by_language = np.argsort(labels, kind="stable")
    language_offsets = counts_to_offsets(n_texts)
    moments = [np.zeros((2, *weights.shape), np.float32) for weights in network.weights]
    for step in range(1, settings.n_steps + 1 if len(languages) > 1 else 0):
        batch_labels = rng.integers(len(languages), size=settings.batch_size)
        rows = rows_by_language[
            language_offsets[batch_labels] + rng.integers(n_texts[batch_labels])
        ]
        sizes = offsets[rows + 1] - offsets[rows]
        lengths = np.minimum(
            rng.integers(8, 2 * settings.window, len(rows)),
            np.minimum(sizes, settings.window),
        )
        windows = _extract_windows(
            data,
            offsets[rows] + rng.integers(sizes - lengths + 1),
            lengths,
            settings.window,
        )
        step_size = (
            settings.learning_rate
            * (1 - (step - 1) / settings.n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, (first_moment, second_moment), gradient in zip(
            network.weights, moments, network.gradients(windows, batch_labels)
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def train_network(
    docs: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    text_column: str = "text",
    label_column: str = "lang",
) -> ByteNetwork:
    """Train on labelled rows whose text contains a letter. If there are none, the network always predicts ``und``."""
    labelled_df = docs.select(
        col(text_column).alias("text"), col(label_column).cast("string").alias("label")
    )
    valid_df = labelled_df.filter(isnotnull("label") & col("text").rlike(_LETTER))
    sample = (
        sample_training_texts(valid_df, settings.max_rows, settings.max_bytes)
        .toArrow()
        .sort_by("text_hash")
    )
    return _fit(sample["text"].combine_chunks(), sample["label"].to_pylist(), settings)


def with_language(
    docs: DataFrame, network: ByteNetwork, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only the text column.

    Text that is null or has no letters gets ``und`` with score 0. Ties are broken by language name.
    """
    return with_computed_columns(
        docs, network.identify, "lang_pred string, score double", text_column
    )
