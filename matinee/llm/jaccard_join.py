"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

Documents with identical shingle sets form an equivalence class, represented in the join by a single set. All edges
(similar pairs) are found by ``metric_join``. However, unrelated texts are at distance 1 from every pivot, so the
triangle inequality cannot prune them. The initial regions therefore come from prefix filtering (Chaudhuri et al.
2006): two similar sets must share a shingle that is among the rarest of each, so no edge crosses a region boundary.

Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size yields one shingle.
Null or blank text yields none and never matches. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from matinee.llm.components import connected_components
from matinee.llm.documents import to_keyed_rows, to_keyed_texts, with_computed_columns
from matinee.llm.metric_join import JoinSettings, join_regions
from matinee.llm.scratch import Store, scratch_tables, materialize
from matinee.llm.words import Words, shingle_sets
from matinee.operators.distribution import broadcast_if_small


def _with_shingles(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    """Add each text's sorted ``shingles``, their count ``n_shingles`` and their ``digest``."""

    def compute_shingles(texts: pa.Array) -> list:
        sets = shingle_sets(Words.between_spaces(pc.ascii_lower(texts)), shingle_words)
        values = sets.values.to_numpy()
        bounds = pairwise(sets.offsets.to_pylist())
        return [
            sets,
            sets.value_lengths(),
            [hashlib.sha256(values[start:end]).digest()[:16] for start, end in bounds],
        ]

    return with_computed_columns(
        texts_df,
        compute_shingles,
        "shingles array<long>, n_shingles long, digest binary",
        "text",
    )


class _JaccardJoin:
    """Stages of a Jaccard self-join. ``documents`` has one row per input row, and ``classes`` one per distinct set.

    Each class is a ``node`` in the similarity graph. Its representative, ``leader``, is the row with the smallest id
    (nulls last).
    """

    def __init__(
        self,
        texts_df: DataFrame,
        shingle_words: int,
        settings: JoinSettings,
        store: Store,
    ):
        self.texts = texts_df
        self.shingle_words = shingle_words
        self.settings = settings
        self.store = store
        numerator, denominator = settings.ratio
        # Maximum number of a set's shingles that can be missing from a matching set.
        self.spare = expr(f"n_shingles * {denominator - numerator} div {denominator}")
        probe_fraction = min(max(1.5 * (1 - settings.threshold), 0.1), 0.99)
        probes = F.filter(
            "shingles", lambda shingle: shingle < int((probe_fraction - 0.5) * 2**64)
        ).alias("probes")
        node = monotonically_increasing_id().alias("node")
        representative = F.min(
            struct(isnull("key.id").alias("is_unnamed"), "key")
        ).alias("leader")
        with scratch_tables(texts_df.sparkSession) as temp_store:
            probed_df = temp_store(
                _with_shingles(texts_df, shingle_words).select(
                    "key", "digest", "n_shingles", probes, node
                )
            )
            self.documents = store(probed_df.drop("probes"))
            non_empty_df = self.documents.filter("n_shingles > 0")
            self.classes = store(
                non_empty_df.groupBy("digest").agg(
                    F.min("node").alias("node"), representative
                )
            )
            excluded_df = temp_store(
                self.documents.select("node").join(
                    self.classes.hint("merge"), "node", "left_anti"
                )
            )
            self._suspects = store(
                self._unproven(
                    probed_df.join(broadcast_if_small(excluded_df), "node", "left_anti")
                )
            )

    def _unproven(self, classes_df: DataFrame) -> DataFrame:
        """Return the ``key`` and ``node`` of candidate classes that may have a match, given one row per class.

        A set with more than ``spare`` shingles unique to it cannot match any other. Counting only the probes (the
        shingles in one part of the hash range) is enough to prune most sets. The rest remain candidates.
        """
        probes_df = classes_df.select("node", explode("probes").alias("shingle"))
        frequencies_df = probes_df.groupBy("shingle").agg(
            F.min("node").alias("node"), count("*").alias("n_holders")
        )
        unshared_df = (
            frequencies_df.filter("n_holders = 1")
            .groupBy("node")
            .agg(count("*").alias("n_unshared"))
        )
        candidates_df = classes_df.join(unshared_df, "node", "left").filter(
            coalesce("n_unshared", lit(0)) <= self.spare
        )
        return candidates_df.select("key", "node")

    def _sets(self) -> DataFrame:
        """Return the ``node`` and full ``shingles`` set of each candidate class."""
        sets_df = _with_shingles(
            self.texts.join(broadcast_if_small(self._suspects), "key"),
            self.shingle_words,
        )
        return self.store(
            sets_df.select("node", "n_shingles", "shingles").dropDuplicates(["node"])
        )

    def _islands(self, sets_df: DataFrame) -> DataFrame:
        """Partition the sets by prefix filtering, adding ``region`` and ``n_shared`` for ``join_regions``.

        Shingles are ordered by frequency, then by the smallest node that contains them. Shingles that tie on both
        share a blocking key, so a set's prefix (its ``spare + 1`` rarest shingles) reduces to a few shared keys.
        """
        postings_df = sets_df.select(
            "node", "n_shingles", explode("shingles").alias("shingle")
        )
        frequencies_df = postings_df.groupBy("shingle").agg(
            count("*").alias("n_holders"), F.min("node").alias("first_holder")
        )
        shared_df = postings_df.join(
            self.store(frequencies_df.filter("n_holders > 1")), "shingle"
        )
        counts_df = shared_df.groupBy(
            "node", "n_shingles", "n_holders", "first_holder"
        ).count()
        node_window = Window.partitionBy("node")
        frequency_window = node_window.orderBy(desc("n_holders"), desc("first_holder"))
        n_rarer = col("n_shingles") - F.sum("count").over(frequency_window)
        # Node ids are never negative, so setting the sign bit lets blocking keys be nodes in the same graph.
        blocking_key = xxhash64("n_holders", "first_holder").bitwiseOR(-(2**63))
        ranked_df = counts_df.withColumns(
            {
                "n_shared": F.sum("count").over(node_window),
                "n_rarer": n_rarer,
                "tie": blocking_key,
            }
        )
        prefixes_df = self.store(
            ranked_df.filter(col("n_rarer") <= self.spare).select(
                "node", "tie", "n_shared"
            )
        )
        regions_df = connected_components(
            prefixes_df.select("node", "tie"), self.store
        ).withColumnRenamed("root", "region")
        return sets_df.join(
            prefixes_df.select("node", "n_shared").distinct(), "node"
        ).join(regions_df, "node")

    def links(self, every_link: bool) -> DataFrame:
        """Return edges (``node``, ``other``, ``similarity``): all of them, or enough to preserve connectivity."""
        return join_regions(
            self._islands(self._sets()), self.settings, every_link, self.store
        )

    def components(self) -> DataFrame:
        """Return ``key``, ``n_shingles``, ``class_id`` and the component's ``leader_key`` for each input row."""
        roots_df = connected_components(
            self.links(every_link=False).select("node", "other"), self.store
        )
        class_roots_df = self.classes.join(roots_df, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        representatives_df = self.store(
            class_roots_df.groupBy("root").agg(
                F.min("leader")["key"].alias("leader_key")
            )
        )
        lookup_df = self.store(
            class_roots_df.join(representatives_df, "root").select(
                "digest", "leader", "leader_key"
            )
        )
        return self.documents.join(lookup_df, "digest", "left").selectExpr(
            "key",
            "n_shingles",
            "coalesce(leader.key, key).id as class_id",
            "coalesce(leader_key, key) as leader_key",
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each row, including duplicate rows.

    ``component_id`` is the smallest id in the connected component, and ``class_id`` the smallest id with an identical
    shingle set. Rows with null ids match normally, but a non-null id always takes precedence as the group id.
    """
    with scratch_tables(docs.sparkSession) as store:
        components_df = _JaccardJoin(
            to_keyed_texts(docs, id_column, text_column), shingle_words, settings, store
        ).components()
        return materialize(
            components_df.selectExpr(
                "key.id as doc_id",
                "n_shingles",
                "leader_key.id as component_id",
                "class_id",
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each similar pair of distinct sets once: ``class_id``, the larger ``other_class_id`` and ``similarity``.

    Use ``find_near_duplicate_groups`` to get the members of each class. The number of pairs is quadratic in the size
    of a near-duplicate cluster, so prefer groups unless you need individual pairs.
    """
    with scratch_tables(docs.sparkSession) as store:
        join = _JaccardJoin(
            to_keyed_texts(docs, id_column, text_column), shingle_words, settings, store
        )
        edges_df = join.links(every_link=True)
        pairs_df = store(
            edges_df.selectExpr(
                "least(node, other) a", "greatest(node, other) b", "similarity"
            ).distinct()
        )
        ids_df = join.classes.select("node", "leader.key.id")
        id_pairs_df = pairs_df.join(ids_df.toDF("a", "id_a"), "a").join(
            ids_df.toDF("b", "id_b"), "b"
        )
        sorted_ids = array_sort(array("id_a", "id_b"))
        return materialize(
            id_pairs_df.select(
                sorted_ids[0].alias("class_id"),
                sorted_ids[1].alias("other_class_id"),
                "similarity",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id in each connected component, breaking ties by text hash.

    Rows with null or blank text never match, so all of them are kept.
    """
    with scratch_tables(docs.sparkSession) as store:
        components_df = _JaccardJoin(
            to_keyed_texts(docs, id_column, text_column), shingle_words, settings, store
        ).components()
        key_counts_df = (
            components_df.filter("n_shingles > 0")
            .groupBy("key", expr("key = leader_key as leads"))
            .count()
        )
        duplicate_keys_df = materialize(
            key_counts_df.filter("not leads or count > 1").drop("count")
        )
    keyed_df = to_keyed_rows(docs, id_column, text_column)
    deduped_df = keyed_df.join(
        broadcast_if_small(duplicate_keys_df), "key", "left_anti"
    )
    if not (representative_keys_df := duplicate_keys_df.filter("leads")).isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(
                broadcast_if_small(representative_keys_df), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduped_df.select("row.*")
