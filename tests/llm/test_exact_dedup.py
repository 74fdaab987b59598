"""Test the digest index across multiple batches and Spark sessions."""

import hashlib

from matinee.llm.exact_dedup import DigestIndex, compute_digests
from tests.helpers import physical_plan, to_sorted_tuples
from tests.llm.samples import documents, sort_null_safe, edge_case_rows


def deduplicated_ids(spark, index, rows):
    return sort_null_safe(
        index.deduplicate(documents(spark, rows)).select("doc_id").collect()
    )


def test_incremental_dedup_prefers_earlier_batches_and_is_idempotent(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), n_buckets=4)
    first_batch = [(1, "Same"), (2, "sAME"), (3, "Été"), (4, "été")]
    second_batch = [(9, "same"), (8, "new"), (7, "NEW")]
    assert deduplicated_ids(spark, index, first_batch) == [(2,), (3,), (4,)]
    spark.sql(f"drop table {index._table}")
    reopened = DigestIndex(spark.newSession(), str(tmp_path), n_buckets=64)
    assert reopened.n_buckets == 4
    assert [
        deduplicated_ids(reopened.spark, reopened, second_batch) for _ in range(2)
    ] == [[(8,)]] * 2
    assert reopened.entries().count() == 4


def test_index_joins_without_shuffle_and_writes_sorted_files(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), n_buckets=3)
    digests = compute_digests(
        spark.range(300).selectExpr("id as doc_id", "string(id) as text")
    )
    index.add(digests)
    plan = physical_plan(index.unseen(digests))
    index_side = plan[plan.rindex("+- Sort") :]
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Python" not in plan
    assert "Bucketed: true" in index_side and "Exchange" not in index_side
    rows_by_file = [
        spark.read.parquet(path).collect() for path in index.entries().inputFiles()
    ]
    assert len(rows_by_file) == 3 and all(rows == sorted(rows) for rows in rows_by_file)


def test_deduplicate_handles_edge_case_rows(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    docs = documents(spark, edge_case_rows(), clashing=True)
    deduped_df = index.deduplicate(docs)
    assert deduped_df.columns == docs.columns
    assert sort_null_safe(deduped_df.select("doc_id").collect()) == sort_null_safe(
        zip([*range(902, 908), 907, None])
    )
    empty_text_rows = [
        row[:4]
        for row in to_sorted_tuples(index.resolve(compute_digests(docs)))
        if row[4] == hashlib.sha256().digest()
    ]
    assert empty_text_rows == [
        (901, 902, 3, False),
        (902, 902, 3, True),
        (None, 902, 3, False),
    ]
