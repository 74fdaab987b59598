"""Topic clustering of texts using k-means on term frequency vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from matinee.functions.sql import quoted
from matinee.functions.words import words

MIN_WORD_LENGTH = 4
# Centroids are broadcast to every task, so cap their size regardless of the vocabulary.
MAX_DIMENSIONS = 2**20
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.01


def cluster_texts(
    df: DataFrame, key: str, text: str, n_clusters: int, seed: int = 0
) -> DataFrame:
    """Return a 1-based ``cluster_no`` and ``n_words`` for each text that has a word of four or more characters.

    Features are L2-normalized counts of those words. K-means converges once no centroid moves by more than 0.01. Each
    word gets its own dimension unless the vocabulary exceeds ``MAX_DIMENSIONS``, in which case feature hashing is used.
    """
    tokenized = df.select(
        key, expr(words(quoted(text), MIN_WORD_LENGTH)).alias("words")
    ).filter("size(words) > 0")
    vocab_size = tokenized.select(explode("words")).distinct().count()
    if vocab_size == 0:
        predictions = tokenized.withColumn("prediction", lit(0))
    else:
        vectorizer = HashingTF(
            inputCol="words", outputCol="counts", numFeatures=MAX_DIMENSIONS
        )
        if vocab_size <= MAX_DIMENSIONS:
            vectorizer = CountVectorizer(
                inputCol="words", outputCol="counts", vocabSize=vocab_size
            ).fit(tokenized)
        vectors = Normalizer(inputCol="counts", outputCol="features").transform(
            vectorizer.transform(tokenized)
        )
        kmeans = KMeans(
            k=n_clusters,
            maxIter=_MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
            seed=seed,
            solver="row",
        )
        predictions = kmeans.fit(vectors.select("features")).transform(vectors)
    return predictions.selectExpr(
        quoted(key), "size(words) as n_words", "prediction + 1 as cluster_no"
    )
