"""Text embeddings using signed feature hashing (Weinberger et al. 2009), and vector similarity search.

The built-in embeddings are lexical rather than semantic: similarity reflects shared words, not shared meaning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    posexplode,
    row_number,
    xxhash64,
)

from matinee.functions.sql import is_one_of, quoted
from matinee.functions.words import STOP_WORDS, has_letter, stem, words
from matinee.operators.distribution import (
    MAX_INLINE_VALUES,
    repartition_for_parallelism,
)
from matinee.operators.text.models import TextModel, with_model_result
from matinee.session import checkpoint
from matinee.sources.inputs import create_literal_df
from matinee.sources.tables import StoredTable

# Hash each word into several buckets so that a collision counts as only a fraction of a word match.
_HASHES_PER_WORD = 3
_BITS_PER_HASH = 21
_STOP_WORD_WEIGHT = 0.25
_TEXTS_PER_BATCH = 128


def _null_if_no_letters(text: str) -> str:
    return f"if({has_letter(text)}, {text}, null)"


def hashed_words(text: str) -> str:
    """Build SQL for a 64-bit hash of each word's stem, negated for stop words; null if the text has no letters."""
    stem_hash = f"shiftrightunsigned(xxhash64({stem('_word')}), 1)"
    return f"transform({words(_null_if_no_letters(text))}, _word -> if({is_one_of('_word', STOP_WORDS)}, -1, 1) * {stem_hash})"


def _to_arrow_list_array(
    matrix: np.ndarray, null_mask: pa.Array | None = None
) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=null_mask)


def _unit_vectors(hashes: pa.Array, n_dims: int) -> np.ndarray:
    """Build a unit vector from each text's word hashes, weighting words by the square root of their frequency."""
    text_idx = np.arange(len(hashes)).repeat(hashes.value_lengths().fill_null(0))
    encoded = hashes.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    pairs, counts = np.unique(
        text_idx * len(vocabulary) + encoded.indices.to_numpy(), return_counts=True
    )
    text_idx, word_idx = np.divmod(pairs, max(len(vocabulary), 1))
    weights = np.sqrt(counts) * np.where(
        vocabulary[word_idx] < 0, _STOP_WORD_WEIGHT, 1.0
    )
    shifts = _BITS_PER_HASH * np.arange(_HASHES_PER_WORD)[:, None]
    bits = np.abs(vocabulary[word_idx]) >> shifts & (1 << _BITS_PER_HASH) - 1
    # Round to integers so that the result is independent of summation order, which varies with the batch contents.
    signed_weights = np.rint(1_024 * weights) * (1 - 2 * (bits & 1))
    buckets = text_idx * n_dims + (bits >> 1) % n_dims
    vectors = (
        np.bincount(buckets.ravel(), signed_weights.ravel(), len(hashes) * n_dims)
        .reshape(-1, n_dims)
        .astype(float)
    )
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    vectors[norms == 0, 0], norms[norms == 0] = 1, 1
    return vectors / norms[:, None]


def with_embedding(
    df: DataFrame,
    text: str,
    n_dims: int,
    model: TextModel | None = None,
    output: str = "embedding",
) -> DataFrame:
    """Add a unit vector of ``n_dims`` floats that embeds the whole text, or null if the text has no letters.

    A custom model takes texts and returns vectors of the same form.
    """
    if model is not None:
        return with_model_result(
            df, model, [expr(_null_if_no_letters(quoted(text)))], output, "array<float>"
        )
    return df.withColumn(
        output, make_embedding_udf(n_dims)(expr(hashed_words(quoted(text))))
    )


def make_embedding_udf(n_dims: int) -> Callable[[Column], Column]:
    """Create an Arrow UDF that converts the output of ``hashed_words`` into built-in embeddings."""

    def embed_hashes(hashes: pa.Array) -> pa.Array:
        vectors = np.empty((len(hashes), n_dims), np.float32)
        for start in range(0, len(hashes), _TEXTS_PER_BATCH):
            batch = slice(start, start + _TEXTS_PER_BATCH)
            vectors[batch] = _unit_vectors(hashes[batch], n_dims)
        return _to_arrow_list_array(vectors, hashes.is_null())

    return arrow_udf(embed_hashes, "array<float>")


def refresh_embeddings(
    vectors: StoredTable,
    df: DataFrame,
    key: str,
    text: str,
    n_dims: int,
    model: TextModel | None,
) -> None:
    """Incrementally sync a table of ``key`` and ``embedding`` with ``df``, computing only missing or stale vectors.

    Each vector is stored with a hash of its text and model. It is recomputed if either changes and deleted if its
    source row is removed. Failed calls are recorded in ``embedding_error`` and retried on the next refresh.
    """
    fingerprint = xxhash64(
        text, lit(n_dims), lit(model.identity() if model else "built-in")
    ).alias("origin")
    pending = current = df.filter(isnotnull(text)).select(key, text, fingerprint)
    if vectors.exists():
        pending = current.join(
            vectors.read().filter("embedding_error is null"),
            [key, "origin"],
            "left_anti",
        )
        deleted_keys = vectors.read().select(key).join(current, key, "left_anti")
        pending = pending.unionByName(deleted_keys, allowMissingColumns=True)
    to_embed = repartition_for_parallelism(pending).withColumn(
        "embedding_error", lit(None).cast("string")
    )
    changes = checkpoint(with_embedding(to_embed, text, n_dims, model).drop(text))
    vectors.merge(
        changes,
        lambda old, new: old.join(new, key, "left_anti").union(
            new.filter("origin is not null")
        ),
    )


def search(
    vectors: DataFrame,
    key: str,
    phrases: Sequence[str],
    n_dims: int,
    top_k: int,
    model: TextModel | None = None,
) -> DataFrame:
    """Return the ``top_k`` rows by ``embedding`` cosine similarity for each phrase. Phrases are numbered from 1.

    The search is exact and uses a single scan. Each task shuffles only its local top-k, and ties go to the lower key.
    """
    if not (0 < len(phrases) <= MAX_INLINE_VALUES and 0 < top_k <= MAX_INLINE_VALUES):
        raise ValueError(
            f"Expected 1 to {MAX_INLINE_VALUES} phrases and hits, not {len(phrases)} and {top_k}."
        )
    phrases_df = create_literal_df(
        vectors.sparkSession, enumerate(phrases), "number int, phrase string"
    )
    embedded = sorted(
        with_embedding(phrases_df, "phrase", n_dims, model)
        .select("number", "embedding")
        .collect()
    )
    if failed_phrases := [phrases[i] for i, vector in embedded if vector is None]:
        raise ValueError(f"The phrases {failed_phrases} could not be embedded.")
    query_vectors = np.array([vector for _, vector in embedded])

    def compute_similarities(embeddings: pa.Array) -> pa.Array:
        matrix = embeddings.flatten().to_numpy().reshape(-1, n_dims)
        # Unlike matrix multiplication, a row-wise sum gives identical vectors exactly the same similarity.
        return _to_arrow_list_array(
            np.column_stack(
                [(matrix[:, q != 0] * q[q != 0]).sum(axis=1) for q in query_vectors]
            )
        )

    rank_window = Window.partitionBy("pos").orderBy(desc("col"), key)
    return (
        vectors.filter("embedding is not null")
        .select(
            key,
            posexplode(arrow_udf(compute_similarities, "array<double>")("embedding")),
        )
        .withColumn("hit_rank", row_number().over(rank_window))
        .filter(col("hit_rank") <= top_k)
        .selectExpr(
            "pos + 1 as phrase_no", "hit_rank", quoted(key), "col as similarity"
        )
    )
