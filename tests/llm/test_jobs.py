"""Test the corpus jobs and pipeline on sample and empty tables."""

import os

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from matinee.llm import jobs
from matinee.llm.scratch import scratch_tables, materialize
from tests.helpers import assert_same_keys, assert_same_rows, connect_duckdb, scalar
from tests.llm.samples import (
    documents,
    replace_random_words,
    sort_null_safe,
    edge_case_rows,
    random_words,
)

JOBS = [
    jobs.benchmark_contamination,
    jobs.url_verdicts,
    jobs.toxicity_scores,
    jobs.repeated_passages,
    jobs.exact_duplicates,
    jobs.document_languages,
    jobs.packed_pieces,
    jobs.near_duplicates,
    corpus_pipeline.run,
]


@pytest.mark.parametrize(
    "job", [jobs.repeated_passages, jobs.exact_duplicates, jobs.near_duplicates]
)
def test_job_matches_equivalent_sql(spark, small_dir, job):
    assert_same_rows(
        job(spark, small_dir),
        connect_duckdb(small_dir),
        jobs.get_equivalent_sql(job.__name__),
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_runs_on_empty_tables(spark, tiny_dir, tmp_path, job):
    for name in ("documents", "labels", "benchmark", "pages"):
        pq.write_table(
            pq.read_schema(f"{tiny_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert job(spark, str(tmp_path)).collect() == []


def test_flags_exactly_the_documents_containing_benchmark_items(spark, small_dir):
    db = connect_duckdb(
        small_dir, result=jobs.benchmark_contamination(spark, small_dir)
    )
    expected_sql = "select doc_id, exists (from benchmark where contains(documents.text, benchmark.text)) from documents"
    assert_same_keys(db, "select doc_id, contaminated from result", expected_sql)


def test_language_id_accuracy_on_held_out_documents(spark, small_dir):
    db = connect_duckdb(small_dir, result=jobs.document_languages(spark, small_dir))
    assert scalar(db, "select avg(held_out::int) from result") == pytest.approx(
        0.2, abs=0.03
    )
    held_out_sql = "result join documents using (doc_id) where held_out"
    assert scalar(db, f"select avg((lang = lang_pred)::int) from {held_out_sql}") > 0.97


def test_only_spam_hosts_are_blocked_without_a_rule(spark, small_dir):
    data_dir = small_dir.replace("sf0.01", "sf0.1")
    db = connect_duckdb(data_dir, result=jobs.url_verdicts(spark, data_dir))
    block_rate_sql = "select regexp_matches(host, 'casino|bets|pills|ads'), avg((verdict = 'block')::int) from result"
    block_rates = dict(
        db.execute(f"{block_rate_sql} where rule is null group by 1").fetchall()
    )
    assert block_rates[False] == 0 and block_rates[True] > 0.5


def test_each_pipeline_stage_drops_expected_rows(spark, small_dir):
    item = jobs.read_table(spark, small_dir, "benchmark").first().text
    words = random_words("planted", 200)
    # The insults are synthetic test data, built from words in the labelled sample documents.
    injected_rows = [
        (1, "you stupid idiot, you worthless moron, scum"),
        (2, words),
        (3, words),
        (4, replace_random_words(words, 0, 2)),
    ]
    docs = documents(
        spark,
        [*injected_rows, (5, [*random_words(5, 50), item]), *edge_case_rows()],
        clashing=True,
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [[1], [2, 901, 907, None], [4], [5]], strict=True
    ):
        filtered_df = materialize(stage(spark, docs, small_dir))
        assert (
            filtered_df.columns == docs.columns
            and filtered_df.exceptAll(docs).isEmpty()
        )
        assert sort_null_safe(
            row[:1] for row in docs.exceptAll(filtered_df).collect()
        ) == sort_null_safe(zip(dropped_ids))
        docs = filtered_df
    first_pieces = packing_stage(spark, docs, small_dir).filter("start = 0")
    assert sort_null_safe(first_pieces.select("doc_id").collect()) == sort_null_safe(
        docs.select("doc_id").collect()
    )


def test_pipeline_resumes_after_failed_write(
    spark, tiny_dir, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs, data_dir):
        return docs.filter("assert_true(doc_id is null, 'stopped') is null")

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, failing_stage) for name, _ in corpus_pipeline.STAGES]
    expected = sort_null_safe(corpus_pipeline.run(spark, tiny_dir).collect())
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.resume_pipeline(spark, tiny_dir, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.main([tiny_dir, str(tmp_path)])
    assert f"packing: {len(expected):,} rows" in capsys.readouterr().out
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert (
        sort_null_safe(
            corpus_pipeline.resume_pipeline(spark, tiny_dir, str(tmp_path))["packing"]
            .read()
            .collect()
        )
        == expected
    )


def test_scratch_tables_are_deleted_on_exit_and_materialized_tables_remain(spark):
    with scratch_tables(spark) as store:
        scratch_df = store(spark.range(1).coalesce(1))
        materialized_df = materialize(scratch_df)
        files = [
            df.inputFiles()[0].removeprefix("file:")
            for df in (scratch_df, materialized_df)
        ]
    assert list(map(os.path.exists, files)) == [False, True]
