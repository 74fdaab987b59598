"""Approximate nearest neighbours by cosine similarity of word counts, without an all-pairs comparison.

Texts are sorted several times, each time by a weighted MinHash of their words (Cohen 1997), which places similar
texts close together. Each ordering is split into fixed-size blocks, and exact similarities are computed per block.
Frequent words and duplicates therefore cannot cause skew, and every text has the same number of candidates. The
number of orderings is doubled until the results converge, so a larger or more varied corpus gets more of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, inline, lit, posexplode

from matinee.functions.sql import quoted, value_counts
from matinee.functions.words import words
from matinee.operators.distribution import add_row_positions, task_count
from matinee.operators.text.clustering import MIN_WORD_LENGTH
from matinee.session import checkpoint

BLOCK_SIZE = 512
CONVERGENCE_THRESHOLD = 0.02
_ORDERINGS_PER_ROUND = 4
_SIGNATURE_WORDS = 6
_WORDS_PER_CHUNK = 4_096


def _cosine_similarities(vectors: pa.Array) -> np.ndarray:
    """Compute pairwise cosine similarities within a block. Counts are integers, so the dot products are exact."""
    counts, word_hashes = (field.to_numpy() for field in vectors.flatten().flatten())
    row_idx = np.arange(len(vectors)).repeat(vectors.value_lengths())
    squared_norms = np.bincount(row_idx, counts.astype(float) ** 2)
    _, word_idx, doc_freq = np.unique(
        word_hashes, return_inverse=True, return_counts=True
    )
    col_idx = np.where(doc_freq > 1, (doc_freq > 1).cumsum() - 1, -1)[word_idx]
    dot_products = np.zeros((len(vectors), len(vectors)))
    for start in range(0, col_idx.max() + 1, _WORDS_PER_CHUNK):
        in_chunk = (col_idx >= start) & (col_idx < start + _WORDS_PER_CHUNK)
        dense = np.zeros((len(vectors), col_idx[in_chunk].max() + 1 - start))
        dense[row_idx[in_chunk], col_idx[in_chunk] - start] = counts[in_chunk]
        dot_products += dense @ dense.T
    return dot_products / np.sqrt(np.outer(squared_norms, squared_norms))


def _nearest_in_block(block: pa.Table, k: int) -> pa.Table:
    """Return each text's top ``k`` neighbours in the block as ``near`` structs, sortable by negated cosine, then id."""
    block = block.sort_by("id")
    ids = block["id"].combine_chunks()
    distance = -_cosine_similarities(block["vector"].combine_chunks())
    np.fill_diagonal(distance, np.inf)
    n_neighbours = min(k, len(block) - 1)
    nearest_idx = np.argpartition(distance, n_neighbours, axis=1)[:, :n_neighbours]
    fields = [
        np.take_along_axis(distance, nearest_idx, axis=1).ravel(),
        ids.take(nearest_idx.ravel()),
    ]
    offsets = np.arange(len(block) + 1, dtype=np.int32) * n_neighbours
    neighbours = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["minus_cosine", "id"])
    )
    return pa.table({"id": ids, "near": neighbours})


def _candidates(
    vectors: DataFrame, n_texts: int, orderings: range, k: int, block_size: int
) -> DataFrame:
    """Return candidate neighbours in a ``near`` column, with one row per text and ordering."""
    # Draw an exponential variate per word; words that contribute more to the vector's norm tend to sort first.
    draw = "-ln((pmod(xxhash64(word.item, ordering), 1000000000) + 0.5d) / 1e9) / word.n / word.n"
    draws = f"sort_array(transform(vector, word -> struct({draw} as draw, hash(word.item, ordering) as mark)))"
    replicated_df = vectors.withColumn("ordering", explode(lit(list(orderings))))
    signatures_df = replicated_df.withColumn(
        "signature", expr(f"slice({draws}.mark, 1, {_SIGNATURE_WORDS})")
    )
    indexed_df, _ = add_row_positions(signatures_df, "ordering", "signature", "id")
    # Merge the remainder into the last block, so that every block has enough rows to supply k neighbours.
    block_sql = f"least((position % {max(n_texts, 1)}) div {block_size}, {max(n_texts // block_size - 1, 0)}) as block"
    id_type = dict(vectors.dtypes)["id"]
    schema = f"id {id_type}, near array<struct<minus_cosine: double, id: {id_type}>>"
    return (
        indexed_df.selectExpr("ordering", block_sql, "id", "vector")
        .repartition(task_count(vectors), "ordering", "block")
        .groupBy("ordering", "block")
        .applyInArrow(lambda block: _nearest_in_block(block, k), schema)
    )


def nearest_neighbours(
    df: DataFrame,
    key: str,
    text: str,
    k: int,
    tolerance: float = CONVERGENCE_THRESHOLD,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find up to ``k`` nearest neighbours for each text that has a word of four or more characters.

    Every ``similarity`` is exact. The search is exact for fewer than ``2 * block_size`` texts. Otherwise it stops
    when doubling the number of orderings improves the total similarity by a fraction of at most ``tolerance``.
    """
    if not 0 < k < block_size or tolerance <= 0:
        raise ValueError(
            f"Expected 1 to {block_size - 1} neighbours and a gain above 0."
        )
    vector_sql = value_counts(
        f"transform({words(quoted(text), MIN_WORD_LENGTH)}, _word -> xxhash64(_word))"
    )
    vectors = checkpoint(
        df.selectExpr(f"{quoted(key)} as id", f"{vector_sql} as vector")
    ).filter("size(vector) > 0")
    top_k = expr(
        f"slice(sort_array(array_distinct(flatten(collect_list(near)))), 1, {int(k)}) as near"
    )
    n_texts = vectors.count()
    n_orderings = 0
    best_df = None
    total = 0.0
    while True:
        for start in range(
            n_orderings,
            n_orderings := max(2 * n_orderings, _ORDERINGS_PER_ROUND),
            _ORDERINGS_PER_ROUND,
        ):
            candidates_df = _candidates(
                vectors,
                n_texts,
                range(start, start + _ORDERINGS_PER_ROUND),
                k,
                block_size,
            )
            best_df = checkpoint(
                (candidates_df if best_df is None else best_df.union(candidates_df))
                .groupBy("id")
                .agg(top_k)
            )
        prev_total = total
        total = -(
            best_df.select(inline("near")).agg(F.sum("minus_cosine")).first()[0] or 0.0
        )
        if n_texts < 2 * block_size or total <= prev_total * (1 + tolerance):
            output_cols = (
                "pos + 1 as neighbour_rank",
                "col.id as neighbour_id",
                "abs(col.minus_cosine) as similarity",
            )
            return best_df.select("id", posexplode("near")).selectExpr(
                f"id as {quoted(key)}", *output_cols
            )
