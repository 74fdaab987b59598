"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. Each incoming batch is deduplicated by digest, shuffled into
the same buckets and anti-joined against the index, and the new digests are appended. The index itself is never
shuffled or rewritten.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    count,
    max_by,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from matinee.llm.documents import ascii_lower, text_or_empty
from matinee.llm.scratch import scratch_tables, materialize
from matinee.operators.distribution import max_parallelism
from matinee.sources.inputs import create_literal_df


def text_digest(text_column: str) -> Column:
    """Return the SHA-256 digest of the ASCII-lowercased text. Null is treated as an empty string."""
    return unhex(sha2(ascii_lower(text_or_empty(text_column)), 256))


def compute_digests(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the ``doc_id`` and ``digest`` of each row, the only columns the index needs."""
    return docs.select(
        col(id_column).cast("long").alias("doc_id"),
        text_digest(text_column).alias("digest"),
    )


class DigestIndex:
    """Persistent index mapping the ``digest`` of each ingested text to its canonical document, ``keep_id``.

    The canonical document is the one with the largest id in the first batch that contains the text. Null ids rank
    lowest. Adding a batch is idempotent, so an interrupted job can safely be rerun. Concurrent writers are not
    supported.

    ``n_buckets`` applies only when the index is first created. It limits the parallelism of the merge join, so
    choose it for the expected final size: a bucket should not grow far beyond ten million digests.
    """

    def __init__(
        self, spark: SparkSession, index_dir: str, n_buckets: int | None = None
    ):
        self.spark = spark
        self.n_buckets = self._settled_buckets(
            f"{index_dir}/layout", n_buckets or max_parallelism(spark)
        )
        self._table = (
            f"digest_index_{hashlib.sha256(index_dir.encode()).hexdigest()[:24]}"
        )
        location = f"{index_dir}/digests".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"create table if not exists {self._table} (digest binary, keep_id bigint) using parquet "
            f"clustered by (digest) sorted by (digest) into {self.n_buckets} buckets location '{location}'"
        )
        spark.catalog.refreshTable(self._table)

    def _settled_buckets(self, path: str, requested_buckets: int) -> int:
        """Get or initialize the bucket count. It is stored with the index, as the catalog may be session-scoped."""
        create_literal_df(
            self.spark, [[requested_buckets]], "n_buckets int"
        ).write.mode("ignore").parquet(path)
        return self.spark.read.parquet(path).first().n_buckets

    def entries(self) -> DataFrame:
        """Return the index table, with columns ``digest`` and ``keep_id``."""
        return self.spark.table(self._table)

    def unseen(self, digests_df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return digests_df.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, digests_df: DataFrame) -> None:
        """Append the new digests in a batch of ``compute_digests`` rows, writing one sorted file per bucket."""
        with scratch_tables(self.spark) as store:
            # Map-side aggregation prevents hot keys. Materialize the result, or Spark runs the join first.
            deduped_df = store(
                digests_df.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
            )
            self.unseen(deduped_df).repartition(
                self.n_buckets, "digest"
            ).write.insertInto(self._table)

    def resolve(self, digests_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each already indexed input row.

        ``group_size`` counts the input rows with the same digest. Rows with the same id and text get the same result.
        """
        sizes_df = digests_df.groupBy("digest").agg(count("*").alias("group_size"))
        groups_df = materialize(sizes_df.join(self.entries().hint("merge"), "digest"))
        is_canonical = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
        # Both sides are plain tables, so Spark can split partitions skewed by heavily duplicated texts.
        resolved_df = digests_df.join(groups_df.hint("merge"), "digest")
        return resolved_df.select(
            "doc_id", "keep_id", "group_size", is_canonical, "digest"
        )

    def deduplicate(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Index a batch and return one full row per text, excluding texts first seen in another batch.

        Ties on the largest id are broken by a hash of the row content.
        """
        self.add(compute_digests(docs, id_column, text_column))
        metadata_json = to_json(struct("*").dropFields(text_column))
        rank = struct(
            col(id_column).cast("long").alias("id"),
            xxhash64(text_column, metadata_json),
        )
        ranked_df = docs.select(
            text_digest(text_column).alias("digest"),
            rank.alias("rank"),
            struct("*").alias("row"),
        )
        deduped_df = ranked_df.groupBy("digest").agg(
            max_by("row", "rank").alias("row"), F.max("rank.id").alias("id")
        )
        # A plain equality on the ids would become a second join key and prevent a bucketed join with the index.
        is_canonical = array_size(array_distinct(array("id", "keep_id"))) == 1
        return (
            deduped_df.join(self.entries().hint("merge"), "digest")
            .filter(is_canonical)
            .select("row.*")
        )
