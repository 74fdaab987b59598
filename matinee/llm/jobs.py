"""Corpus processing jobs. Each takes a SparkSession and the corpus data directory, and returns a DataFrame.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html). Jobs expressible in SQL have an equivalent DuckDB query in ``sql/<job>.sql``.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    least,
    lit,
    lower,
    regexp_replace,
    sha2,
    trim,
    width_bucket,
)

from matinee.llm.decontamination import with_leaks
from matinee.llm.exact_dedup import DigestIndex, compute_digests
from matinee.llm.jaccard_join import find_near_duplicate_groups
from matinee.llm.language_id import train_network, with_language
from matinee.llm.packing import pack_documents
from matinee.llm.scratch import materialize
from matinee.llm.substring_dedup import remove_repeated_substrings
from matinee.llm.tokenization import get_tokenizer_path
from matinee.llm.toxicity import ClassifierChain, train_chain, with_probabilities
from matinee.llm.url_filter import Rule, classify_urls
from matinee.session import new_shared_folder
from matinee.sources.inputs import input_path

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
# Gambling, pharmaceutical and ad network keywords used to label a fetched page as spam.
SPAM_WORDS = ("casino", "bets", "poker", "pills", "viagra", "ads")
TOXICITY_THRESHOLD = 0.5
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(input_path(data_dir, table))


def get_equivalent_sql(job: str) -> str:
    """Return the equivalent DuckDB query for a job. It expects each corpus table as a view of the same name."""
    return (files(__package__) / "sql" / f"{job}.sql").read_text("utf-8")


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train a classifier chain on the labelled documents to predict ``junk``, then ``toxic``."""
    labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 as junk", "toxic"
    )
    return train_chain(
        read_table(spark, data_dir, "documents"), labels_df, ["junk", "toxic"]
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count, and closest item with its similarity."""
    flagged_df = with_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) as n_items",
        "coalesce(get(leaks, 0).similarity, 0) as similarity",
        "get(leaks, 0).item_id as closest_item",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each URL as allowed or blocked by rule, falling back to the spam rate of its URL template."""
    is_spam = col("html").rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b")
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages"), is_spam, URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a classifier chain trained on the labelled documents."""
    scored_df = with_probabilities(
        read_table(spark, data_dir, "documents"), train_toxicity_chain(spark, data_dir)
    )
    is_toxic = (col("toxic_probability") >= TOXICITY_THRESHOLD).alias("toxic")
    return scored_df.select("doc_id", is_toxic, "toxic_probability", "junk_probability")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word spans, and return word counts and a digest of the remaining text."""
    cleaned_df = remove_repeated_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def exact_duplicates(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    n_deliveries: int = 2,
) -> DataFrame:
    """Map each document to its canonical document, and persist an index in ``index_dir`` for incremental loads.

    The corpus is indexed in ``n_deliveries`` batches by id range, so an interruption loses at most one batch. The
    highest range is indexed first, so the largest id is kept among duplicates.
    """
    digests_df = materialize(compute_digests(read_table(spark, data_dir, "documents")))
    index = DigestIndex(spark, index_dir or new_shared_folder(spark))
    min_id, max_id = digests_df.agg(F.min("doc_id"), F.max("doc_id")).first()
    id_bucket = width_bucket("doc_id", lit(max_id), lit(min_id), lit(n_deliveries))
    for batch_number in range(1, n_deliveries + 1):
        index.add(
            digests_df.filter(least(id_bucket, lit(n_deliveries)) == batch_number)
        )
    resolved_df = index.resolve(digests_df)
    return resolved_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 20% from training to measure accuracy."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out
    )
    network = train_network(docs.filter("not held_out"))
    return with_language(docs.drop("lang"), network).drop("text")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, and return each chunk with a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    chunks_df = pack_documents(
        docs, tokenizer_path or get_tokenizer_path(TOKENIZER), END_OF_DOCUMENT
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents")).drop(
        "class_id"
    )
