"""Cached tokenization using a ``tokenizers`` file, many times faster than encoding each text directly.

Texts are split into pre-tokens at boundaries that no token crosses. Pre-tokens repeat heavily across a corpus, so
each worker encodes a pre-token once and caches its token ids, keyed by a 64-bit hash.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from matinee.llm.words import PADDING, counts_to_offsets, hash_ranges, to_utf8_buffer

BATCH_BYTES = 2 * 2**20
"""Bytes of text to encode per call. Duplicate pre-tokens within a call are looked up once."""

_MAX_CACHE_BYTES = 64 * 2**20
_WORDS_PER_CALL = 4096
_SPACE, _LETTER, _STOP = 1, 2, 3
# Non-ASCII bytes are provisionally classified as letters until the full character is checked.
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if char.isspace()
        else (
            _LETTER
            if char.isalpha() or not char.isascii()
            else _STOP * (char in b".,!?;:")
        )
    )
    for char in (bytes([byte]) for byte in range(256))
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_VALIDATION_TEXT = "It's  a Test, isn't it?\n\n  Über 1,234.5 Dinge  \tgesagt... Café; END!\r\n(x) 中文 "


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory given by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of pre-tokens and each text's offsets into it.

    Texts are split where ASCII whitespace follows non-whitespace, and between a letter and a punctuation mark.
    """
    data, offsets = to_utf8_buffer(texts)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_split = np.zeros(len(data) + 1, bool)
    before, after = classes[:-1], classes[1:]
    is_split[1:-1] = ((after == _SPACE) & (before != _SPACE)) | (
        (after == _STOP) & (before == _LETTER)
    )
    multibyte_ends = np.flatnonzero(is_split[1:] & (data >= 0x80)) + 1
    lead = data[multibyte_ends - 2]
    last = data[multibyte_ends - 1]
    is_latin_letter = (lead == 0xC3) & (last != 0x97) & (last != 0xB7)
    is_split[multibyte_ends] = np.where(
        classes[multibyte_ends] == _SPACE,
        ~np.isin(lead, _MULTIBYTE_SPACE_BYTES),
        is_latin_letter,
    )
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    pre_tokens = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return pre_tokens, np.searchsorted(splits, offsets)


class Encoder:
    """Caching encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``.

    Raises ``ValueError`` if the tokenizer's tokens cross ``pre_tokenize`` boundaries on a validation sample.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        sample_text = " ".join(
            [_VALIDATION_TEXT, *added_tokens, *map(str.upper, added_tokens)]
        )
        pre_tokens = pre_tokenize(pa.array([sample_text]))[0]
        expected_ids = self.ids_of([sample_text])[0]

        def matches_expected(candidate: pa.Array) -> bool:
            return list(chain(*self._ids_of_pieces(candidate))) == expected_ids

        self._spelling = {
            code: self._as_the_model_sees(chr(code)) for code in range(256)
        }
        if not matches_expected(pre_tokens):
            self._spelling = None
        if not matches_expected(pre_tokens):
            raise ValueError(
                "This tokenizer's tokens cross white space or punctuation."
            )
        self._ignores_case = matches_expected(self._folded(pre_tokens))
        self._forget()

    def _as_the_model_sees(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _forget(self) -> None:
        """Clear the cache: each pre-token's ids in insertion order, and the sorted hash index into them."""
        self._known_ids = pa.array([], pa.large_binary())
        self._hashes, self._numbers = np.empty(0, np.uint64), np.empty(0, np.int32)

    @staticmethod
    def _folded(pre_tokens: pa.Array) -> pa.Array:
        """Left-trim and ASCII-lowercase alphabetic pre-tokens to improve the cache hit rate."""
        trimmed = pc.ascii_ltrim_whitespace(pre_tokens)
        return pc.if_else(
            pc.utf8_is_alpha(trimmed), pc.ascii_lower(trimmed), pre_tokens
        )

    def ids_of(self, texts: Sequence[str]) -> list[list[int]]:
        """Return the token ids for a small batch of texts, bypassing the cache."""
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _ids_of_pieces(self, pre_tokens: pa.Array) -> list[list[int]]:
        """Encode pre-tokens. Plain words need no splitting, so they go directly to the model for a 3x speedup."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        is_plain_word = _PLAIN_WORD.fullmatch
        return [
            (
                [token.id for token in tokenize(pre_token.translate(char_map))]
                if char_map and is_plain_word(pre_token)
                else self.ids_of([pre_token])[0]
            )
            for pre_token in pre_tokens.to_numpy(zero_copy_only=False)
        ]

    def _learn(self, pre_tokens: pa.Array) -> None:
        arrays = [self._known_ids]
        for start in range(0, len(pre_tokens), _WORDS_PER_CALL):
            ids = self._ids_of_pieces(pre_tokens[start : start + _WORDS_PER_CALL])
            buffers = 4 * counts_to_offsets(list(map(len, ids))), np.fromiter(
                chain.from_iterable(ids), "<u4"
            )
            arrays.append(
                pa.Array.from_buffers(
                    pa.large_binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
                )
            )
        self._known_ids = pa.concat_arrays(arrays)

    def _recall(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the cache index of each pre-token, encoding and caching any misses first."""
        data, offsets = to_utf8_buffer(pre_tokens)
        hashes = hash_ranges(data.tobytes() + PADDING, offsets[:-1], offsets[1:])
        hashes, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        positions = self._hashes.searchsorted(hashes)
        misses = np.flatnonzero(positions == self._hashes.searchsorted(hashes, "right"))
        self._numbers = np.insert(
            self._numbers,
            positions[misses],
            len(self._numbers) + np.arange(len(misses)),
        )
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._learn(pre_tokens.take(first_indices[misses]))
        return self._numbers[self._hashes.searchsorted(hashes)][inverse]

    def encode_pieces(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens from ``pre_tokenize`` and return a flat token id array and each pre-token's offsets."""
        if (
            self._known_ids.nbytes + self._hashes.nbytes + self._numbers.nbytes
            > _MAX_CACHE_BYTES
        ):
            self._forget()
        dict_array = pre_tokens.dictionary_encode()
        cache_idx = self._recall(
            self._folded(dict_array.dictionary)
            if self._ignores_case
            else dict_array.dictionary
        )
        ids, offsets = to_utf8_buffer(
            self._known_ids.take(cache_idx).take(dict_array.indices)
        )
        return ids.view("<u4"), offsets // 4

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return a flat token id array and each text's offsets."""
        pre_tokens, text_offsets = pre_tokenize(texts)
        ids, pre_token_offsets = self.encode_pieces(pre_tokens)
        return ids, pre_token_offsets[text_offsets]


def make_encoder_factory(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Return a function that lazily creates one ``Encoder`` per worker. Only the driver needs the tokenizer file."""
    definition = Path(tokenizer_path).read_text("utf-8")
    Encoder(definition)
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        if "encoder" not in broadcast.value:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder
