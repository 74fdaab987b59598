"""Pipeline that turns raw documents into packed training sequences.

The stages are toxicity filtering, exact deduplication, near-duplicate removal, benchmark decontamination and sequence
packing. Each stage writes its output to shared storage, where the next stage reads it.

``python corpus_pipeline.py DATA_DIR OUTPUT_DIR`` persists every stage's table and can resume an interrupted run.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matinee.llm import jobs
from matinee.llm.decontamination import decontaminate
from matinee.llm.exact_dedup import DigestIndex
from matinee.llm.jaccard_join import drop_near_duplicates
from matinee.llm.packing import pack_documents
from matinee.llm.scratch import scratch_tables, materialize
from matinee.llm.tokenization import get_tokenizer_path
from matinee.llm.toxicity import filter_below_threshold
from matinee.session import build_session, new_shared_folder
from matinee.sources.tables import StoredTable


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled corpus. Null and empty texts are kept."""
    return filter_below_threshold(
        docs, jobs.train_toxicity_chain(spark, sf_dir), "toxic", jobs.TOXICITY_THRESHOLD
    )


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return DigestIndex(spark, new_shared_folder(spark)).deduplicate(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are kept."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Texts without words are kept."""
    return decontaminate(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed document segments with token ids and positions. Null or empty text yields only the end token."""
    return pack_documents(
        docs, get_tokenizer_path(jobs.TOKENIZER), jobs.END_OF_DOCUMENT
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("ngram_jaccard_join", without_near_copies),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the materialized final result."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as store:
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def resume_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, StoredTable]:
    """Run the stages that have no output in ``output_dir`` yet, and return all stage tables keyed by stage name.

    A stage is complete once its table is fully written. An output directory is tied to one corpus, so use a new
    directory if the corpus changes.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    tables = {}
    for name, stage in STAGES:
        table = tables[name] = StoredTable(spark, f"{output_dir}/{name}")
        docs = (
            table.read()
            if table.exists()
            else table.replace(stage(spark, docs, sf_dir))
        )
    return tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, then print each stage's row count and output paths."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="where the table of each stage is kept")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, table in resume_pipeline(spark, args.data_dir, args.output_dir).items():
        print(f"{name}: {table.read().count():,} rows in", *table.folders())


if __name__ == "__main__":
    main()
