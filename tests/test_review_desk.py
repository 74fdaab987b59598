"""Tests that failed model calls are recorded and retried, and completed results are not recomputed or rewritten."""

from pathlib import Path

import pytest

from matinee.operators.review_desk import ingest_feed
from matinee.operators.reviews import Enricher
from matinee.plans import equivalent_sql, offers, reviews, streams, text
from matinee.plans.chain import Workspace
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.helpers import (
    assert_same_keys,
    read_logged_calls,
    connect_duckdb,
    make_row_model,
    scalar,
    count_shuffled_rows,
    stopping_at_commit,
    to_sorted_tuples,
)

DERIVED_PRESENCE_SQL = "list_distinct([review_en is not null, sentiment is not null, review_en_summary is not null])"


def enricher(scorer=lambda _: 0.5, log=None):
    return Enricher(
        make_row_model(lambda review, *_: review, log),
        make_row_model(scorer, log),
        make_row_model(lambda review: review[:9], log),
    )


def picky(review):
    return 1 / 0 if "seat" in review else 0.5


def files(directory):
    return sorted(Path(directory).rglob("*.parquet"))


def test_refresh_merges_enriches_and_generates_offers(spark, data_dir):
    result_df, enriched_df = (
        job(spark, data_dir)
        for job in (reviews.review_desk_refresh, reviews.reviews_enrich)
    )
    db = connect_duckdb(data_dir, result=result_df, alone=enriched_df)
    expected_sql = f"""
        select review_id, merge_action, merged.review_date,
            merge_action in ('inserted', 'rewritten') and alone.is_enriched as is_due,
            if(is_due, alone.review_en, merged.review_en) as english,
            if(is_due, alone.sentiment, merged.sentiment),
            if(is_due, alone.review_en_summary, merged.review_en_summary),
            merged.offer is null and english is not null and merged.review_date is not null,
            merged.offer
        from ({equivalent_sql("reviews_merge_into_archive")}) as merged
        left join (select distinct * from alone) as alone using (review_id)"""
    assert_same_keys(
        db,
        "select * replace (if(is_new_offer, null, offer) as offer) from result",
        expected_sql,
    )
    discount_sql = "if(sentiment > 0 and not isnan(sentiment), '10%', '25%')"
    assert scalar(
        db,
        f"select bool_and(contains(offer, {discount_sql})) from result where is_new_offer",
    )


def test_refresh_recovers_from_interruptions_and_failures_then_is_noop(
    spark, awkward_dir, tmp_path
):
    def refresh(subdir, *models, **options):
        result_df = reviews.review_desk_refresh(
            spark, awkward_dir, str(tmp_path / subdir), *models, **options
        )
        return result_df.drop("merge_action", "is_enriched", "is_new_offer")

    with stopping_at_commit(3, after=True):
        refresh("troubled", enricher())
    refresh("troubled", enricher(picky), model=make_row_model(lambda *_: 1 / 0))
    failures = (
        Workspace(spark, awkward_dir, str(tmp_path / "troubled"))
        .failures()
        .read()
        .collect()
    )
    assert {
        row.stage for row in failures if row.error.startswith("ZeroDivisionError")
    } == {"sentiment", "offer"}
    db = connect_duckdb(
        awkward_dir,
        made_up=refresh("troubled", enricher()),
        clean=refresh("clean", enricher()),
    )
    assert_same_keys(db, "from made_up", "from clean")
    files_before = files(tmp_path)
    refresh(
        "troubled",
        enricher(log=str(tmp_path)),
        model=make_row_model(lambda *_: "again", str(tmp_path)),
    )
    assert read_logged_calls(tmp_path) == [] and files(tmp_path) == files_before


@pytest.mark.parametrize("job", [reviews.reviews_enrich, streams.stream_reviews_enrich])
def test_enrichment_is_atomic_per_review_and_retries_failures(
    spark, awkward_dir, tmp_path, job
):
    first_df = job(spark, awkward_dir, str(tmp_path), enricher(picky))
    second_df = job(spark, awkward_dir, str(tmp_path), enricher())
    failed_df = Workspace(spark, awkward_dir, str(tmp_path)).failures().read()
    db = connect_duckdb(awkward_dir, first=first_df, second=second_df, failed=failed_df)
    assert scalar(
        db, f"select bool_and({DERIVED_PRESENCE_SQL} = [is_enriched]) from first"
    )
    recovered_sql = "select review_id from second where is_enriched except select review_id from first where is_enriched"
    assert_same_keys(db, "select review_id from failed", recovered_sql)
    files_before = files(tmp_path)
    job(spark, awkward_dir, str(tmp_path), enricher())
    assert (
        scalar(db, "select count(*) from failed") > 0
        and files(tmp_path) == files_before
    )


def test_restart_reuses_stored_offer_drafts(spark, awkward_dir, tmp_path):
    with stopping_at_commit(2, after=True):
        offers.offers_generate_missing(
            spark,
            awkward_dir,
            str(tmp_path),
            model=make_row_model(lambda *_: "drafted"),
        )
    rerun_df = offers.offers_generate_missing(
        spark, awkward_dir, str(tmp_path), model=make_row_model(str, str(tmp_path))
    )
    assert {row.offer for row in rerun_df.collect() if row.is_new} == {
        "drafted"
    } and read_logged_calls(tmp_path) == []


@pytest.mark.parametrize(
    "job",
    [
        text.text_translate,
        text.text_complete_conversation,
        text.sql_offer_follow_up,
        offers.offer_model_comparison,
    ],
)
def test_stateless_job_propagates_model_errors(spark, awkward_dir, job):
    with pytest.raises(Exception, match="ZeroDivisionError"):
        job(spark, awkward_dir, model=make_row_model(lambda *_: 1 / 0)).collect()


def test_semantic_search_reflects_review_updates_deletes_and_model_changes(
    spark, tmp_path_factory, tmp_path
):
    def search(review_texts, model=None):
        archive_rows = [
            (*row[:7], review_text, *row[8:])
            for row, review_text in zip(
                make_edge_case_tables()["review_archive"], review_texts
            )
        ]
        input_dir = write_tables(
            tmp_path_factory.mktemp("archive"), {"review_archive": archive_rows}
        )
        hits_df = text.review_semantic_search(
            spark, input_dir, str(tmp_path), ["stale"], 2, model
        )
        return [row[2] for row in to_sorted_tuples(hits_df)]

    assert search(
        ["Stale!", "Stale popcorn.", "Stale popcorn and flat cola.", "So stale."]
    ) == [0, 3]
    updated_texts = ["Lovely foyer.", "Stale popcorn.", "Stale popcorn and flat cola."]
    assert search(updated_texts) == [1, 2]
    assert search(
        updated_texts,
        make_row_model(
            lambda input_text: [float("cola" not in input_text)] + [0.0] * 767
        ),
    ) == [0, 1]


def test_ingest_feed_compares_and_writes_new_reviews_without_extra_shuffles(
    spark, awkward_dir, tmp_path
):
    workspace = Workspace(spark, awkward_dir, str(tmp_path))
    template_df = workspace.input("customer_reviews").limit(1).drop("review_id")
    template_df.selectExpr(
        "explode(sequence(1000001L, 1002000L)) as review_id", "*"
    ).write.parquet(str(tmp_path / "feed"))
    archive = workspace.archive()
    feed_df = spark.read.parquet(str(tmp_path / "feed"))
    count_before = archive.read().count()
    assert (
        0
        < count_shuffled_rows(spark, lambda: ingest_feed(archive, feed_df))
        < 2 * 2_000 + 100
    )
    assert archive.read().count() == count_before + 2_000
