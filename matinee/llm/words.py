"""Vectorised tokenisation, word hashing and shingling of text batches with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**19
PADDING = b" " * 8

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
# UTF-8 prefixes of Latin-1 symbols, general punctuation and CJK punctuation: (first byte, maximum second
# byte, sequence length).
_MULTIBYTE_PUNCTUATION = ((0xC2, 0xBF, 2), (0xE2, 0x81, 3), (0xE3, 0x80, 3))
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
# The constants of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``size`` bytes each, to keep intermediate arrays small."""
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0))[:-1]
    split_points = np.flatnonzero(np.diff(starts // size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each element's group index and position within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    mixed = (values ^ (values >> 30)) * _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    return mixed ^ (mixed >> 31)


def extend_hashes(hashes: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    """Extend the rolling hash of each word sequence by one word. The empty sequence hashes to 0."""
    return hashes * _GOLDEN + next_words


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Reads 8-byte blocks, so ``data`` must end with ``PADDING``."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * _GOLDEN
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    group_indices, block_indices = expand_counts((lengths[long_ranges] - 1) // 8)
    ranges = long_ranges[group_indices]
    block_offsets = 8 * block_indices + 8
    np.add.at(
        hashes,
        ranges,
        hash_blocks(starts[ranges] + block_offsets, lengths[ranges] - block_offsets),
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """Tokenised texts, stored as byte ranges of ``data``. A space precedes each text and follows the last one."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    """The index of each text's first word, followed by the total word count."""

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Tokenise on ASCII whitespace, without normalisation."""
        return cls._split(texts, _NOT_SPACE, ())

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Lowercase the texts and tokenise on whitespace and punctuation."""
        return cls._split(pc.utf8_lower(texts), _ALPHANUMERIC, _MULTIBYTE_PUNCTUATION)

    @classmethod
    def _split(cls, texts: pa.Array, word_bytes: bytes, separators: tuple) -> Words:
        buffer, offsets = to_utf8_buffer(texts)
        data = np.insert(buffer, offsets[:-1], ord(" ")).tobytes() + PADDING
        codes = np.frombuffer(data, np.uint8)
        in_word = np.frombuffer(bytearray(data.translate(word_bytes)), bool)
        for first_byte, max_second_byte, length in separators:
            matches = np.flatnonzero(codes == first_byte)
            in_word[
                matches[codes[matches + 1] <= max_second_byte, None] + np.arange(length)
            ] = False
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        text_starts = offsets + np.arange(1, len(offsets) + 1)
        starts = boundaries[::2].copy()
        return cls(
            data,
            text_starts,
            starts,
            boundaries[1::2].copy(),
            np.searchsorted(starts, text_starts),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def remaining(self) -> np.ndarray:
        """Count the words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)


def shingle_hashes(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signed hashes of all ``size``-word shingles in order, and each text's offsets into them.

    A text with fewer than ``size`` words yields one shingle of all its words. A text with no words yields none.
    """
    counts = np.diff(offsets)
    padded = np.insert(
        hashes,
        np.repeat(offsets[1:], np.where(counts > 0, np.maximum(size - counts, 0), 0)),
        0,
    )
    n_windows = max(len(padded) - size + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for position in range(size):
        window_hashes = extend_hashes(
            window_hashes, padded[position : position + n_windows]
        )
    padded_counts = np.where(counts > 0, np.maximum(counts, size), 0)
    cross_text_windows = (
        np.cumsum(padded_counts)[counts > 0, None] - np.arange(1, size)
    ).ravel()
    shingles = mix64(
        np.delete(window_hashes, cross_text_windows[cross_text_windows < n_windows])
    )
    return shingles.view(np.int64), counts_to_offsets(
        np.maximum(padded_counts - size + 1, 0)
    )


def shingle_sets(words: Words, size: int) -> pa.ListArray:
    """Return the sorted, deduplicated shingle hashes of each text."""
    shingles, offsets = shingle_hashes(words.hashes(), words.bounds, size)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    duplicates = np.flatnonzero(~is_first)
    return pa.ListArray.from_arrays(
        offsets - np.searchsorted(duplicates, offsets), shingles[is_first[:-1]]
    )
