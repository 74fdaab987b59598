"""Benchmark decontamination: find documents that contain an exact or near-exact copy of a test item.

1. Compute a 64-bit SimHash (Charikar 2002) of the words in sliding windows over each document, with windows about the
   size of an item. Item sizes are rounded down to a few window sizes. Each item is fingerprinted at every offset, so
   wherever it occurs in a document, one of the document's windows aligns exactly with one of the item's.
2. Find every item window within a Hamming radius using multi-index hashing over four fingerprint blocks (Norouzi et
   al. 2012). Exact copies are always found, and edited copies almost always.
3. Verify each candidate by computing the exact weighted fraction of the item's shingles present at that position.

Only the benchmark is indexed, and documents are searched within their existing partitions, without a shuffle. Word
comparison ignores case and punctuation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from matinee.llm.documents import (
    to_keyed_rows,
    to_keyed_texts,
    map_texts,
    unpack_rows,
    with_computed_columns,
)
from matinee.llm.scratch import scratch_tables, materialize
from matinee.llm.words import (
    Words,
    counts_to_offsets,
    expand_counts,
    mix64,
    shingle_hashes,
    shingle_sets,
)
from matinee.operators.distribution import broadcast_if_small
from matinee.sources.inputs import create_literal_df

_BLOCKS, _BLOCK_VALUES = 4, 2**16
_PAIRS_PER_BATCH = 2**21
_SLICE_BYTES = 2**18
# Shorter words are mostly high-frequency ones, which would give unrelated windows similar fingerprints.
_MIN_SIMHASH_WORD_BYTES = 4


@dataclass(frozen=True)
class LeakSettings:
    """Match criteria and search parameters for benchmark leak detection."""

    threshold: float = 0.8
    """Minimum weighted fraction of an item's shingles that must match. Each shingle is weighted by 1 / the number of
    items containing it, so boilerplate shared by many items contributes little."""
    shingle_words: int = 5
    radius: int = 11
    """Maximum Hamming distance for a window to be verified. A radius of 7 shrinks the index to an eighth."""
    index_bytes: int = 64 * 2**20
    """Target size of the index held by each task. Larger benchmarks are searched in multiple passes."""


def _bit_flip_masks(radius: int) -> np.ndarray:
    """Return the XOR masks to probe per block. Any match has a block within ``radius // _BLOCKS`` bits of the query."""
    masks = np.arange(_BLOCK_VALUES, dtype=np.uint16)
    return masks[np.bitwise_count(masks) <= radius // _BLOCKS]


class HammingIndex:
    """Index for finding all 64-bit fingerprints within a Hamming radius of a query."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        masks = _bit_flip_masks(radius)
        for block in fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T:
            neighbours = (block[:, None] ^ masks).ravel()
            counts = np.bincount(neighbours, minlength=_BLOCK_VALUES).astype(np.int32)
            entries = (np.argsort(neighbours, kind="stable") // len(masks)).astype(
                np.int32
            )
            self._tables.append((counts, np.cumsum(counts, dtype=np.int32), entries))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of pairs within the radius. A pair may appear once per block."""
        matches = [np.empty((2, 0), np.int64)]
        for block, (counts, ends, entries) in zip(
            queries.view(np.uint16).reshape(-1, _BLOCKS).T, self._tables
        ):
            hits = np.flatnonzero(counts.take(block) > 0)
            for batch in np.array_split(
                hits, counts[block[hits]].sum() // _PAIRS_PER_BATCH + 1
            ):
                values = block[batch]
                sizes = counts.take(values)
                query_idx = np.repeat(batch, sizes)
                match_idx = entries[
                    np.repeat(ends.take(values) - np.cumsum(sizes), sizes)
                    + np.arange(len(query_idx))
                ]
                in_radius = (
                    np.bitwise_count(
                        queries[query_idx] ^ self._fingerprints.take(match_idx)
                    )
                    <= self._radius
                )
                matches.append(np.stack([query_idx[in_radius], match_idx[in_radius]]))
        return tuple(np.hstack(matches))


class SimHasher:
    """Computes SimHashes of windows of up to ``max_window`` words from prefix sums of the included words' hash bits."""

    def __init__(self, hashes: np.ndarray, include_mask: np.ndarray, max_window: int):
        self._counter = np.min_scalar_type(max_window)
        self._voters_before = counts_to_offsets(include_mask)
        bits = np.unpackbits(
            np.insert(hashes[include_mask], 0, 0).view(np.uint8)
        ).reshape(-1, 64)
        # Counters are packed into uint64 values and summed together. Overflow cancels out when two rows are subtracted.
        self._running = np.cumsum(
            bits.astype(self._counter, copy=False).view(np.uint64), axis=0
        )

    def of(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        first = self._voters_before[starts]
        stop = self._voters_before[starts + sizes]
        bit_counts = self._running.take(stop, axis=0)
        thresholds = ((stop - first) >> 1).astype(self._counter)
        bit_counts -= self._running.take(first, axis=0)
        return np.packbits(bit_counts.view(self._counter) > thresholds[:, None]).view(
            np.uint64
        )


def _stride(window: int) -> int:
    return max(window // 6, 1)


def _choose_window_size(n_words: int) -> int:
    """Return the largest size in a geometric progression that gives the item a window at every offset in a stride."""
    window = 1
    while (next_window := window + max(window // 4, 1)) + _stride(
        next_window
    ) - 1 <= n_words:
        window = next_window
    return window


def _is_simhash_word(words: Words) -> np.ndarray:
    return words.ends - words.starts >= _MIN_SIMHASH_WORD_BYTES


def _pair_keys(item_idx: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    return mix64(item_idx.view(np.uint64)) ^ shingles.view(np.uint64)


class _BenchmarkIndex:
    """Index of window fingerprints and weighted shingles for a shard of benchmark items."""

    def __init__(self, items: pa.Table, settings: LeakSettings):
        self.settings = settings
        self.item_ids = items["item_id"].combine_chunks()
        words = Words.normalised(items["text"].combine_chunks())
        self.n_words = np.diff(words.bounds)
        windows = np.array([_choose_window_size(n) for n in self.n_words.tolist()])
        hasher = SimHasher(words.hashes(), _is_simhash_word(words), windows.max())
        self.by_window = {}
        for window in np.unique(windows).tolist():
            item_idx, offsets = expand_counts(
                (self.n_words - window + 1) * (windows == window)
            )
            fingerprints = hasher.of(words.bounds[item_idx] + offsets, window)
            self.by_window[window] = (
                HammingIndex(fingerprints, settings.radius),
                item_idx,
                offsets,
            )
        weighted_shingles = items["weighted"].combine_chunks()
        item_idx = weighted_shingles.value_parent_indices().to_numpy()
        shingles, weights = (
            values.to_numpy() for values in weighted_shingles.flatten().flatten()
        )
        self.shingles = pd.Index(_pair_keys(item_idx, shingles))
        self.shares = weights / np.bincount(item_idx, weights)[item_idx]

    def _candidates(self, hasher: SimHasher, bounds: np.ndarray) -> np.ndarray:
        """Return distinct candidates as rows of (text index, item index, word offset of the item in the text)."""
        lengths, candidates = np.diff(bounds), []
        for window, (index, item_idx, offsets) in self.by_window.items():
            text_idx, steps = expand_counts(
                (np.maximum(lengths - window, 0) // _stride(window) + 1) * (lengths > 0)
            )
            starts = steps * _stride(window)
            query_idx, match_idx = index.search(
                hasher.of(
                    bounds[text_idx] + starts, np.minimum(lengths, window)[text_idx]
                )
            )
            candidates.append(
                np.column_stack(
                    [
                        text_idx[query_idx],
                        item_idx[match_idx],
                        starts[query_idx] - offsets[match_idx],
                    ]
                )
            )
        return np.unique(np.vstack(candidates), axis=0)

    def _verify(
        self, candidates: np.ndarray, shingles: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each candidate's weighted shingle containment and the offset of its first matching shingle.

        The search range is padded on each side by an eighth of the item's length to allow for inserted words.
        """
        text_idx, item_idx, starts = candidates.T
        padding = self.n_words[item_idx] // 8
        lengths = np.diff(bounds)[text_idx]
        ends = starts + np.maximum(
            self.n_words[item_idx] - self.settings.shingle_words + 1, 1
        )
        lows = np.clip(starts - padding, 0, lengths)
        highs = np.clip(ends + padding, 0, lengths)
        candidate_idx, offsets = expand_counts(highs - lows)
        match_idx = self.shingles.get_indexer(
            _pair_keys(
                item_idx[candidate_idx],
                shingles[(bounds[text_idx] + lows)[candidate_idx] + offsets],
            )
        )
        candidate_idx = candidate_idx[match_idx >= 0]
        offsets = offsets[match_idx >= 0]
        match_idx = match_idx[match_idx >= 0]
        match_starts = highs.copy()
        np.minimum.at(match_starts, candidate_idx, lows[candidate_idx] + offsets)
        candidate_idx, match_idx = np.divmod(
            np.unique(candidate_idx * len(self.shares) + match_idx), len(self.shares)
        )
        return (
            np.bincount(candidate_idx, self.shares[match_idx], len(candidates))
            .astype(float)
            .round(9),
            match_starts,
        )

    def leaks(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Words.normalised(docs["text"])
        hashes = words.hashes()
        candidates = self._candidates(
            SimHasher(hashes, _is_simhash_word(words), max(self.by_window)),
            words.bounds,
        )
        shingles, bounds = shingle_hashes(
            hashes, words.bounds, self.settings.shingle_words
        )
        for batch in np.array_split(
            candidates, self.n_words[candidates[:, 1]].sum() // _PAIRS_PER_BATCH + 1
        ):
            similarities, starts = self._verify(batch, shingles, bounds)
            if (verified := similarities >= self.settings.threshold).any():
                text_idx, item_idx, _ = batch[verified].T.copy()
                id_columns = {
                    "key": docs["key"].take(text_idx),
                    "item_id": self.item_ids.take(item_idx),
                }
                yield pa.record_batch(
                    id_columns
                    | {"similarity": similarities[verified], "start": starts[verified]}
                )


def _find_leaks(
    texts: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return the ``key``, ``item_id``, ``similarity`` and ``start`` of every benchmark item match."""

    def compute_item_features(batch: pa.Array) -> list:
        words = Words.normalised(batch)
        n_windows = [
            n - _choose_window_size(n) + 1 for n in np.diff(words.bounds).tolist()
        ]
        return [shingle_sets(words, settings.shingle_words), n_windows]

    spark = texts.sparkSession
    unique_items = (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("item", monotonically_increasing_id())
    )
    schema = f"key {texts.dtypes[0][1]}, item_id {unique_items.dtypes[0][1]}, similarity double, start long"
    results = [create_literal_df(spark, [], schema)]
    with scratch_tables(spark) as store:
        items = store(
            with_computed_columns(
                unique_items,
                compute_item_features,
                "shingles array<long>, n_windows long",
                "text",
            )
        )
        shingles = items.select("item", explode("shingles").alias("shingle"))
        weights = store(
            shingles.groupBy("shingle").agg((1 / count("*")).alias("weight"))
        )
        by_item = (
            shingles.join(weights, "shingle")
            .groupBy("item")
            .agg(collect_list(struct("shingle", "weight")))
        )
        weighted_items = items.join(by_item.toDF("item", "weighted"), "item")
        item_bytes = col("n_windows") * (
            4 * _BLOCKS * len(_bit_flip_masks(settings.radius))
        ) + 64 * size("shingles")
        n_passes = math.ceil(
            (items.agg(F.sum(item_bytes)).first()[0] or 0) / settings.index_bytes
        )
        for pass_idx in range(n_passes):
            shard = weighted_items.where(
                pmod(xxhash64("item"), lit(n_passes)) == pass_idx
            )
            if len(
                shard_table := shard.select("item_id", "text", "weighted").toArrow()
            ):
                results.append(
                    materialize(
                        map_texts(
                            texts,
                            _BenchmarkIndex(shard_table, settings).leaks,
                            schema,
                            _SLICE_BYTES,
                        )
                    )
                )
    return reduce(DataFrame.union, results)


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``contaminated`` and ``leaks`` columns, given a ``benchmark`` with ``item_id`` and ``text``.

    ``leaks`` lists the matched items by descending similarity, each with its ``similarity``, ``item_id`` and ``start``
    (a 0-based word offset; the earliest if several positions tie). Documents and items without words never match.
    An item shorter than one shingle is too short to detect in longer text, so it only matches a document with exactly
    the same words. Duplicate items count once, and duplicate documents each receive the result.
    """
    matches = _find_leaks(
        to_keyed_texts(docs, id_column, text_column), benchmark, settings
    ).groupBy("key", "item_id")
    best = matches.agg(
        F.max("similarity").alias("similarity"),
        expr("max_by(start, (similarity, -start)) as start"),
    )
    sorted_leaks = sort_array(
        collect_list(struct("similarity", "item_id", "start")), asc=False
    )
    leaks = materialize(best.groupBy("key").agg(sorted_leaks.alias("leaks")))
    joined = to_keyed_rows(docs, id_column, text_column).join(
        broadcast_if_small(leaks), "key", "left"
    )
    return unpack_rows(
        joined,
        {"contaminated": isnotnull("leaks"), "leaks": coalesce("leaks", array())},
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``with_leaks`` would flag as contaminated, leaving the rest unchanged."""
    keys = _find_leaks(
        to_keyed_texts(docs, id_column, text_column), benchmark, settings
    ).select("key")
    return (
        to_keyed_rows(docs, id_column, text_column)
        .join(broadcast_if_small(keys), "key", "left_anti")
        .select("row.*")
    )
