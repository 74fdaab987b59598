"""Exact substring deduplication using prefix-partitioned, word-level suffix trees.

1. Suffixes are grouped by their shortest prefix that is not hot (high-frequency). A rare word is a prefix by itself,
   while a common one is extended with the following words, so every group fits in memory (Mansour et al. 2011).
2. The trees are sparse. Each window of ``min_words`` words selects a minimizer: the suffix starting in the window
   whose prefix has the lowest hash. Identical windows select the same offset, so no repeat is missed. Adjacent
   windows usually share a minimizer, so each word is shuffled about three times instead of ``min_words`` times.
3. Each task builds the subtrees for its prefixes from the actual words. Suffixes under an internal node share a
   forward match, and a second tree gives the backward match length. A repeat occurs where the two depths sum to
   ``min_words``. Overlapping repeats are merged into maximal spans.

A window in which every prefix is hot is itself a hot prefix. It is a known repeat and needs no tree, so even a
passage shared by a third of the corpus does not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    octet_length,
    sort_array,
)

from matinee.llm.compression import compress, decompress
from matinee.llm.documents import (
    to_keyed_rows,
    to_keyed_texts,
    map_texts,
    unpack_rows,
    with_computed_columns,
)
from matinee.llm.scratch import materialize
from matinee.llm.words import (
    Words,
    counts_to_offsets,
    extend_hashes,
    hash_ranges,
    mix64,
)
from matinee.operators.distribution import max_parallelism

MAX_HOT_PREFIXES = 4_000_000
"""Size limit for the hot-prefix table sent to every task. A corpus that would exceed it gets larger groups instead."""

_BYTES_PER_WORD = 6
_SAMPLES_PER_GROUP = 8
_BUCKETS_PER_TASK = 4
_BLOCK_SLICE_BYTES = 4 * 2**20
_NO_PREFIX = np.iinfo(np.uint32).max


class SuffixTree:
    """Compact trie over rows of symbols, stored as sorted leaves and a longest common prefix (LCP) array."""

    def __init__(self, paths: np.ndarray):
        self._leaves = np.argsort(
            paths.view(f"S{paths.itemsize * paths.shape[1]}").ravel()
        )
        sorted_paths = paths[self._leaves]
        matches = sorted_paths[1:] == sorted_paths[:-1]
        self._partings = np.zeros(len(paths) + 1, np.int64)
        self._partings[1:-1] = np.where(
            matches.all(axis=1), paths.shape[1], matches.argmin(axis=1)
        )

    def _by_row(self, leaf_values: np.ndarray) -> np.ndarray:
        row_values = np.empty_like(leaf_values)
        row_values[self._leaves] = leaf_values
        return row_values

    def branch_depths(self) -> np.ndarray:
        """Return the depth of each row's deepest internal ancestor."""
        return self._by_row(np.maximum(self._partings[:-1], self._partings[1:]))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return a node id per row. Rows share an id if and only if their first ``depth`` symbols match."""
        return self._by_row(np.cumsum(self._partings[:-1] < depth))


def _find_hot_prefixes(texts: DataFrame, min_words: int, group_size: int) -> np.ndarray:
    """Return the hashes of prefixes shared by more than about ``group_size`` suffixes.

    As in range partitioning, frequencies are estimated by sampling across the whole input. The estimates only affect
    how suffixes are partitioned: every returned prefix is a true repeat, and every window is still checked.
    """
    stride = max(group_size // _SAMPLES_PER_GROUP, 1)

    def sample_prefixes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Words.between_spaces(batch["text"])
        remaining = words.remaining()
        sample = np.random.default_rng(len(words.data)).choice(
            len(remaining), len(remaining) // stride, replace=False
        )
        prefixes = np.zeros(len(sample), np.uint64)
        for offset in range(min_words):
            in_bounds = remaining[sample] > offset
            sample = sample[in_bounds]
            word_hashes = hash_ranges(
                words.data, words.starts[sample + offset], words.ends[sample + offset]
            )
            prefixes = extend_hashes(prefixes[in_bounds], word_hashes)
            yield pa.record_batch({"prefix": prefixes.view(np.int64)})

    counts = (
        map_texts(
            texts.select("text"), sample_prefixes, "prefix long", _BLOCK_SLICE_BYTES
        )
        .groupBy("prefix")
        .count()
    )
    hot_prefixes = materialize(counts.where(col("count") >= _SAMPLES_PER_GROUP))
    top_prefixes = hot_prefixes.orderBy(desc("count"), "prefix").limit(
        min(hot_prefixes.count(), MAX_HOT_PREFIXES)
    )
    return top_prefixes.toArrow()["prefix"].to_numpy().view(np.uint64)


def _compute_prefixes(
    words: Words, hot_prefixes: pd.Index, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's prefix hash and length. The length exceeds ``min_words`` if the prefix fits no window."""
    hashes = words.hashes()
    remaining = words.remaining()
    prefixes = hashes.copy()
    lengths = np.ones(len(hashes), np.int32)
    hot_idx = np.flatnonzero(hot_prefixes.get_indexer(prefixes) >= 0)
    for length in range(1, min_words):
        lengths[hot_idx] = min_words + 1
        hot_idx = hot_idx[remaining[hot_idx] > length]
        prefixes[hot_idx], lengths[hot_idx] = (
            extend_hashes(prefixes[hot_idx], hashes[hot_idx + length]),
            length + 1,
        )
        hot_idx = hot_idx[hot_prefixes.get_indexer(prefixes[hot_idx]) >= 0]
    lengths[hot_idx] = min_words + 1
    return mix64(prefixes), lengths


def _select_minimizers(
    prefixes: np.ndarray, lengths: np.ndarray, windows: np.ndarray, min_words: int
) -> np.ndarray:
    """Return each window's leftmost minimum-hash suffix among those whose prefix fits in the window, or -1 if none."""
    offset_bits = min_words.bit_length()
    n_starts = max(len(prefixes) - min_words + 1, 0)
    ranks = (prefixes >> 32).astype(np.uint32) >> offset_bits << offset_bits
    min_ranks = np.full(n_starts, _NO_PREFIX, np.uint32)
    for offset in range(min_words):
        ranks[lengths == min_words - offset + 1] = _NO_PREFIX
        np.minimum(min_ranks, ranks[offset : offset + n_starts] | offset, out=min_ranks)
    min_ranks = min_ranks[windows]
    return np.where(min_ranks == _NO_PREFIX, -1, windows + min_ranks % 2**offset_bits)


def _build_suffix_blocks(
    docs: pa.RecordBatch, hot_prefixes: pd.Index, min_words: int, n_buckets: int
) -> pa.RecordBatch:
    """Group a batch's minimizer suffixes by bucket, each with the passage covering all windows that selected it.

    ``firsts`` and ``sizes`` locate each passage in its document, and ``leads`` counts the words before the suffix. A
    run of windows that is a known repeat has a lead of -1 and is shuffled without its text.
    """
    words = Words.between_spaces(docs["text"])
    prefixes, lengths = _compute_prefixes(words, hot_prefixes, min_words)
    windows = np.flatnonzero(words.remaining() >= min_words)
    minimizers = _select_minimizers(prefixes, lengths, windows, min_words)
    runs = np.flatnonzero(
        (np.diff(minimizers, prepend=-2) != 0) | (np.diff(windows, prepend=-2) != 1)
    )
    positions = windows[runs]
    suffixes = minimizers[runs]
    sizes = np.diff(runs, append=len(windows)) + min_words - 1
    partition_hashes = np.where(
        suffixes < 0, mix64(positions.view(np.uint64)), prefixes[suffixes]
    )
    buckets = (partition_hashes % 2**32 % n_buckets).view(np.int64)
    order = np.argsort(buckets, kind="stable")
    positions = positions[order]
    suffixes = suffixes[order]
    sizes = sizes[order]
    doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
    starts = words.starts[positions]
    ends = np.where(suffixes < 0, starts, words.ends[positions + sizes - 1])
    passages = [
        words.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    bucket_ids, counts = np.unique(buckets, return_counts=True)
    offsets = counts_to_offsets(counts)
    flat_columns = {
        "keys": docs["key"].take(doc_indices),
        "firsts": (positions - words.bounds[doc_indices]).astype(np.int32),
        "sizes": sizes.astype(np.int32),
        "leads": np.where(suffixes < 0, -1, suffixes - positions).astype(np.int16),
    }
    compressed = pa.array(
        [
            compress(b" ".join(passages[start:stop]))
            for start, stop in pairwise(offsets)
        ],
        pa.binary(),
    )
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in flat_columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids, **list_columns, "passages": compressed}
    )


def _paths(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Build one row of symbols per start position, padded past its length with a sentinel unique to that row."""
    rows = symbols.take(starts[:, None] + steps, mode="clip")
    return np.where(
        np.abs(steps) < lengths[:, None],
        rows,
        ~np.arange(len(starts), dtype=np.int32)[:, None],
    )


def _repeat_extents(
    forward: np.ndarray, backward: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return how many words the repeated windows containing each suffix start cover before it and from it onward."""
    left, right = np.zeros((2, len(forward)), np.int32)
    candidates = np.flatnonzero(
        SuffixTree(forward).branch_depths() + SuffixTree(backward).branch_depths()
        >= min_words
    )
    forward_tree = SuffixTree(forward[candidates])
    backward_tree = SuffixTree(backward[candidates])
    for depth in range(1, min_words + 1):
        nodes = forward_tree.nodes_at(depth) * (
            len(candidates) + 1
        ) + backward_tree.nodes_at(min_words - depth)
        repeated = candidates[pd.Index(nodes).duplicated(keep=False)]
        left[repeated], right[repeated] = (
            np.maximum(left[repeated], min_words - depth),
            depth,
        )
    return left, right


def _find_bucket_repeats(blocks: pa.Table, min_words: int) -> pa.Table:
    """Return the repeated word ranges around the suffixes in one bucket."""
    positions, sizes, leads = (
        pc.list_flatten(blocks[name]).to_numpy()
        for name in ("firsts", "sizes", "leads")
    )
    starts = positions.copy()
    ends = positions + sizes
    pending = np.flatnonzero(leads >= 0)
    if len(pending):
        passages = filter(
            None, (decompress(block.as_py()).strip() for block in blocks["passages"])
        )
        words = pc.ascii_split_whitespace(
            pa.array(passages, pa.large_binary()).view(pa.large_string())
        ).flatten()
        symbols = words.dictionary_encode().indices.to_numpy()
        sizes = sizes[pending]
        leads = leads[pending]
        steps = np.arange(min_words)
        suffixes = counts_to_offsets(sizes)[:-1] + leads
        forward = _paths(symbols, suffixes, sizes - leads, steps)
        backward = _paths(symbols, suffixes - 1, leads, -steps)
        left, right = _repeat_extents(forward, backward, min_words)
        starts[pending], ends[pending] = (
            positions[pending] + leads - left,
            positions[pending] + leads + right,
        )
    return pa.table(
        {"key": pc.list_flatten(blocks["keys"]), "start": starts, "end": ends}
    ).filter(starts < ends)


def _find_repeated_ranges(
    texts: DataFrame, min_words: int, group_size: int, bucket_bytes: int
) -> DataFrame:
    """Return the sorted, possibly overlapping ``ranges`` of repeated words for each ``key`` that has repeats."""
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        math.ceil(n_bytes / bucket_bytes),
        _BUCKETS_PER_TASK * max_parallelism(texts.sparkSession),
    )
    hot_prefixes = _find_hot_prefixes(
        texts,
        min_words,
        max(group_size, n_bytes // _BYTES_PER_WORD // MAX_HOT_PREFIXES),
    )
    hot_prefix_index = pd.Index(hot_prefixes)

    def build_blocks(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        return [_build_suffix_blocks(batch, hot_prefix_index, min_words, n_buckets)]

    def find_repeats(blocks: pa.Table) -> pa.Table:
        return _find_bucket_repeats(blocks, min_words)

    key_type = dict(texts.dtypes)["key"]
    array_fields = f"keys array<{key_type}>, firsts array<int>, sizes array<int>, leads array<short>"
    blocks = map_texts(
        texts,
        build_blocks,
        f"bucket long, {array_fields}, passages binary",
        _BLOCK_SLICE_BYTES,
    )
    repeats = blocks.groupBy("bucket").applyInArrow(
        find_repeats, f"key {key_type}, start int, end int"
    )
    return materialize(
        repeats.groupBy("key").agg(
            sort_array(collect_set(array("start", "end"))).alias("ranges")
        )
    )


def _remove_ranges(texts: pa.Array, ranges: pa.Array) -> list:
    """Remove the word ranges and return the cleaned texts, total and removed word counts, and merged ranges."""
    words = Words.between_spaces(texts)
    cleaned_texts = []
    n_removed = []
    removed_spans = []
    for doc_idx, doc_ranges in enumerate(ranges.to_pylist()):
        merged = []
        for start, end in doc_ranges or ():
            if merged and start <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(end, merged[-1][1])
            else:
                merged.append((start, end))
        first, stop = words.bounds[doc_idx : doc_idx + 2]
        offsets = np.append(
            words.starts[first:stop], words.text_starts[doc_idx + 1] - 1
        )
        splits = [
            words.text_starts[doc_idx],
            *(offsets[word] for span in merged for word in span),
            offsets[-1],
        ]
        cleaned_texts.append(
            b"".join(
                words.data[low:high] for low, high in zip(splits[::2], splits[1::2])
            )
        )
        n_removed.append(sum(end - start for start, end in merged))
        removed_spans.append(merged)
    return [
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        np.diff(words.bounds),
        n_removed,
        removed_spans,
    ]


def remove_repeated_substrings(
    docs: DataFrame,
    min_words: int = 35,
    group_size: int = 4096,
    bucket_bytes: int = 4 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including
    repeats within one text, along with each word's trailing whitespace. Every row is returned with ``n_words``,
    ``n_removed`` and ``removed_spans``, whose ``start`` and exclusive ``end`` are zero-based word offsets into the
    original text.

    Null text becomes an empty string. A duplicate row counts as another occurrence of its text. ``group_size`` limits
    the number of suffixes per prefix. ``bucket_bytes`` is the amount of corpus text a task processes at a time, which
    requires about 40 times as much memory. Neither setting affects the result.
    """
    if not 2 <= min_words <= 1000:
        raise ValueError("min_words must be from 2 to 1000.")
    ranges = _find_repeated_ranges(
        to_keyed_texts(docs, id_column, text_column),
        min_words,
        group_size,
        bucket_bytes,
    )
    docs_with_ranges = to_keyed_rows(docs, id_column, text_column).join(
        ranges, "key", "left"
    )
    schema = "kept string, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"
    deduplicated = with_computed_columns(
        docs_with_ranges, _remove_ranges, schema, f"row.{text_column}", "ranges"
    )
    stats_columns = {
        name: col(name) for name in ("n_words", "n_removed", "removed_spans")
    }
    return unpack_rows(deduplicated, {text_column: col("kept"), **stats_columns})
