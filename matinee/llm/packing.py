"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

Documents are split into chunks only when they exceed the sequence capacity. Chunks are hash-partitioned into groups,
sorted by descending length within each group, and assigned to sequences in a streaming pass. A task's only state is
a tournament tree holding the remaining capacity of the current group's sequences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from matinee.llm.documents import map_texts
from matinee.llm.tokenization import BATCH_BYTES, Encoder, make_encoder_factory
from matinee.llm.words import counts_to_offsets, expand_counts

_SEQUENCES_PER_GROUP = 2**32


class BinPacker:
    """First-fit bin packer that adds bins on demand. Each tree node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._room = [0, capacity]
        self._n_whole = 0

    def _double(self) -> None:
        n_leaves = len(self._room) // 2
        self._room = (
            [0] * (2 * n_leaves) + self._room[n_leaves:] + [self._capacity] * n_leaves
        )
        for node in range(2 * n_leaves - 1, 0, -1):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits and return (bin index, offset). Sizes must be non-increasing."""
        if size == self._capacity:
            self._n_whole += 1
            return self._n_whole - 1, 0
        if self._room[1] < size:
            self._double()
        free_space = self._room
        n_leaves = len(self._room) // 2
        leaf = 1
        while leaf < n_leaves:
            leaf = 2 * leaf + (free_space[2 * leaf] < size)
        offset = self._capacity - free_space[leaf]
        free_space[leaf] -= size
        node = leaf
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return self._n_whole + leaf - n_leaves, offset


def _tokenize_into_chunks(
    docs: pa.RecordBatch, encoder: Encoder, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(docs["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    doc_tokens = np.diff(offsets) + 1
    doc_indices, chunk_indices = expand_counts(-(-doc_tokens // capacity))
    lengths = np.minimum(doc_tokens[doc_indices] - chunk_indices * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer((4 * counts_to_offsets(lengths)).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": chunk_indices * capacity,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "token_ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


def _assign_to_bins(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    current_group, packer = None, None
    for batch in batches:
        slots = np.empty((2, len(batch)), np.int64)
        for row_idx, (group, length) in enumerate(
            zip(batch["group"].to_pylist(), batch["length"].to_pylist())
        ):
            if group != current_group:
                current_group, packer = group, BinPacker(capacity)
            bin_idx, offset = packer.place(length)
            slots[:, row_idx] = group * _SEQUENCES_PER_GROUP + bin_idx, offset
        yield batch.drop_columns("group").append_column(
            "sequence_id", slots[0]
        ).append_column("offset", slots[1])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    docs_per_group: int = 2048,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``, for a total of ``doc_tokens`` tokens. A chunk
    has ``doc_id``, its ``start`` and ``length`` within the document, ``token_ids`` as little-endian 32-bit integers,
    ``sequence_id`` and ``offset``. Chunks are contiguous from offset 0; sequence ids are unique but not consecutive.

    Null or empty text is encoded as just ``end_id``. All rows are packed, including duplicates and rows with a null
    id. Ties in chunk length are broken by id and start, so the result is independent of input partitioning.
    """
    texts = docs.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))
    get_encoder = make_encoder_factory(docs.sparkSession, tokenizer_path)
    n_groups = max(math.ceil(texts.count() / docs_per_group), 1)
    schema = f"doc_id {texts.dtypes[0][1]}, start long, length long, doc_tokens long, token_ids binary"
    chunks = map_texts(
        texts,
        lambda batch: [_tokenize_into_chunks(batch, get_encoder(), capacity, end_id)],
        schema,
        BATCH_BYTES,
    )
    group = pmod(xxhash64(lit(seed), "doc_id", "start", "token_ids"), lit(n_groups))
    return (
        chunks.withColumn("group", group)
        .repartition("group")
        .sortWithinPartitions(
            "group", desc("length"), "doc_id", "start", "doc_tokens", "token_ids"
        )
        .mapInArrow(
            lambda batches: _assign_to_bins(batches, capacity),
            f"{schema}, sequence_id long, offset long",
        )
    )


def build_sequences(chunks: DataFrame, pad_id: int, capacity: int = 2048) -> DataFrame:
    """Concatenate the chunks from ``pack_documents`` into one row per sequence.

    The output columns are ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``token_ids``. Each sequence is padded
    to ``capacity`` unless its length is a power of two.
    """
    grouped = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(struct("offset", "token_ids"))).alias("parts"),
    )
    ids = aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    token_ids = (
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("token_ids")
    )
    return grouped.select(
        "sequence_id", "n_tokens", col("parts.offset").alias("piece_offsets"), token_ids
    )
