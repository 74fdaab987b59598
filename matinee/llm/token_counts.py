"""Update token counts incrementally after edits, without re-encoding entire documents.

Each document is stored with a segment tree. A leaf covers a few pre-tokens, and each node stores the character and
token counts of its subtree. An edit locates the affected leaves by character count, re-encodes only those leaves,
and propagates the changes up to the root.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby, pairwise, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.llm.compression import compress, decompress
from matinee.llm.documents import map_texts, text_or_empty
from matinee.llm.tokenization import (
    BATCH_BYTES,
    Encoder,
    pre_tokenize,
    make_encoder_factory,
)
from matinee.llm.words import counts_to_offsets, expand_counts

PRE_TOKENS_PER_LEAF = 8

_BEFORE_SPACE = re.compile(r"(?<=\S)(?=[ \t-\r])")
_ROWS_PER_BATCH = 256


class TokenCountTree:
    """A text and its segment tree. Node 1 is the root, and node ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, text: str, sums: np.ndarray):
        self.text = text
        self._chars, self._tokens = self._sums = sums

    @staticmethod
    def summed(leaves: np.ndarray) -> np.ndarray:
        """Build all node sums from ``leaves``, given as a row of character counts and a row of token counts."""
        width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
        sums = np.zeros((2, 2 * width), "<i4")
        sums[:, width : width + leaves.shape[1]] = leaves
        while width := width // 2:
            children = sums[:, 2 * width : 4 * width]
            np.add(children[:, ::2], children[:, 1::2], out=sums[:, width : 2 * width])
        return sums

    @classmethod
    def from_bytes(cls, serialized: bytes) -> TokenCountTree:
        data = decompress(serialized)
        n_values = int.from_bytes(data[:4], "little")
        return cls(
            data[4 + 4 * n_values :].decode(),
            np.frombuffer(data, "<i4", n_values, 4).reshape(2, -1).copy(),
        )

    def to_bytes(self) -> bytes:
        return compress(
            self._sums.size.to_bytes(4, "little")
            + self._sums.tobytes()
            + self.text.encode()
        )

    @property
    def n_tokens(self) -> int:
        return int(self._tokens[1])

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` (clamped to the text) and that leaf's starting character offset."""
        position = max(min(position, len(self.text) - 1), 0)
        char_count, node, start = self._chars.item, 1, 0
        for _ in range(len(self._chars).bit_length() - 2):
            node *= 2
            if start + char_count(node) <= position:
                start += char_count(node)
                node += 1
        return node, start

    def _replace_leaves(
        self, first: int, last: int, leaves: Sequence[tuple[int, int]]
    ) -> None:
        if len(leaves) > last - first + 1:
            parts = (
                self._sums[:, len(self._chars) // 2 : first],
                np.transpose(leaves),
                self._sums[:, last + 1 :],
            )
            self._chars, self._tokens = self._sums = self.summed(np.hstack(parts))
            return
        for leaf, (n_chars, n_tokens) in zip_longest(
            range(first, last + 1), leaves, fillvalue=(0, 0)
        ):
            path_to_root = leaf >> np.arange(leaf.bit_length())
            self._chars[path_to_root] += n_chars - self._chars[leaf]
            self._tokens[path_to_root] += n_tokens - self._tokens[leaf]

    def edit(self, start: int, length: int, replacement: str, encoder: Encoder) -> int:
        """Replace ``length`` characters at ``start`` and return the number of characters re-encoded."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        # Include one character of context on each side so the region's pre-token boundaries stay valid after the edit.
        (first, first_start), (last, last_start) = self._leaf_at(
            start - 1
        ), self._leaf_at(end)
        region = (
            self.text[first_start:start]
            + replacement
            + self.text[end : last_start + self._chars.item(last)]
        )
        self.text = self.text[:start] + replacement + self.text[end:]
        words = _BEFORE_SPACE.split(region)
        # Reuse the existing leaves unless they would exceed twice the target leaf size.
        per_leaf = -(-len(words) // (last - first + 1))
        per_leaf = (
            PRE_TOKENS_PER_LEAF
            if per_leaf > 2 * PRE_TOKENS_PER_LEAF
            else max(per_leaf, PRE_TOKENS_PER_LEAF)
        )
        leaf_texts = ["".join(leaf_words) for leaf_words in batched(words, per_leaf)]
        self._replace_leaves(
            first,
            last,
            list(zip(map(len, leaf_texts), map(len, encoder.ids_of(leaf_texts)))),
        )
        return len(region)


def _build_batch_trees(texts: pa.Array, encoder: Encoder) -> list[TokenCountTree]:
    pre_tokens, offsets = pre_tokenize(texts)
    cumsums = np.stack(
        [
            counts_to_offsets(pc.utf8_length(pre_tokens).to_numpy()),
            encoder.encode_pieces(pre_tokens)[1],
        ]
    )
    n_leaves = -(-np.diff(offsets) // PRE_TOKENS_PER_LEAF)
    doc_indices, leaf_indices = expand_counts(n_leaves)
    leaves = np.diff(
        cumsums[
            :,
            np.append(
                offsets[doc_indices] + leaf_indices * PRE_TOKENS_PER_LEAF,
                len(pre_tokens),
            ),
        ]
    )
    return [
        TokenCountTree(text or "", TokenCountTree.summed(leaves[:, first:stop]))
        for text, (first, stop) in zip(
            texts.to_pylist(), pairwise(counts_to_offsets(n_leaves))
        )
    ]


def build_count_trees(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each row once and return its ``doc_id``, ``n_tokens`` and serialized ``tree``, which includes the text.

    Null or empty text has zero tokens. Rows with null or duplicate ids each get their own tree.
    """
    texts = docs.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))
    get_encoder = make_encoder_factory(docs.sparkSession, tokenizer_path)

    def build_trees(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        trees = _build_batch_trees(batch["text"], get_encoder())
        n_tokens = pa.array([tree.n_tokens for tree in trees], pa.int64())
        serialized = pa.array([tree.to_bytes() for tree in trees], pa.binary())
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "tree": serialized}
        )

    return map_texts(
        texts,
        build_trees,
        f"doc_id {texts.dtypes[0][1]}, n_tokens long, tree binary",
        BATCH_BYTES,
    )


@dataclass
class _DocumentEditor:
    """Mutable state and metrics for a document being edited."""

    tree: TokenCountTree
    tokens_before: int
    n_edits: int = 0
    chars_encoded: int = 0

    def result(self, doc_id: object) -> dict:
        state = {
            "doc_id": doc_id,
            "n_tokens": self.tree.n_tokens,
            "tree": self.tree.to_bytes(),
            "text": self.tree.text,
        }
        return vars(self) | state


def _apply_sorted_edits(rows: Iterable[dict], encoder: Encoder) -> Iterator[dict]:
    """Apply edits and yield one result per tree. Rows must be sorted by document: trees first, then edits in order."""
    for doc_id, doc_rows in groupby(rows, lambda row: row["doc_id"]):
        editors, previous_edit = [], None
        for row in doc_rows:
            if row["tree"] is not None:
                editors.append(
                    _DocumentEditor(
                        TokenCountTree.from_bytes(row["tree"]), row["n_tokens"]
                    )
                )
                if doc_id is None:
                    yield editors.pop().result(None)
            elif row != previous_edit:
                previous_edit = row
                for editor in editors:
                    editor.n_edits += 1
                    editor.chars_encoded += editor.tree.edit(
                        row["start"], row["length"], row["new"], encoder
                    )
        yield from (editor.result(doc_id) for editor in editors)


def apply_edits(trees: DataFrame, edits: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply edits to the output of ``build_count_trees`` or of a previous ``apply_edits`` call.

    An edit has ``doc_id``, ``edit_no``, ``start``, ``length`` and ``replacement``. It replaces ``length`` code points
    at ``start``, a zero-based offset into the text after all preceding edits. The result has one row per tree, with
    the ``build_count_trees`` columns, the updated ``text``, ``tokens_before``, ``n_edits`` and ``chars_encoded``.

    Ranges are clamped to the text. A null start or length is treated as 0 and a null replacement as empty, and a null
    ``edit_no`` sorts first. Ties in ``edit_no`` are broken by start, length and replacement; exact duplicates are
    applied once. An edit applies to every tree with a matching id and is ignored if its id is null or unmatched.
    Edits are streamed, so there is no limit on the number per document.
    """
    get_encoder = make_encoder_factory(trees.sparkSession, tokenizer_path)
    trees = trees.select("doc_id", "n_tokens", "tree").where("tree is not null")
    id_type = trees.dtypes[0][1]
    normalized_edits = edits.where("doc_id is not null").select(
        col("doc_id").cast(id_type),
        "edit_no",
        *(
            coalesce(col(name).cast("long"), lit(0)).alias(name)
            for name in ("start", "length")
        ),
        text_or_empty("replacement").alias("new"),
    )
    extra_fields = "text string, tokens_before long, n_edits long, chars_encoded long"
    output_schema = StructType.fromDDL(
        f"doc_id {id_type}, n_tokens long, tree binary, {extra_fields}"
    )
    arrow_schema = to_arrow_schema(output_schema)

    def apply_partition_edits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for results in batched(
            _apply_sorted_edits(rows, get_encoder()), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    null_id_salt = when(isnull("doc_id"), xxhash64("tree"))
    return (
        trees.unionByName(normalized_edits, allowMissingColumns=True)
        .repartition("doc_id", null_id_salt)
        .sortWithinPartitions(
            "doc_id", isnull("tree"), "edit_no", "start", "length", "new"
        )
        .mapInArrow(apply_partition_edits, output_schema)
    )
