"""Test the text and offer jobs for invariants that hold on any input and for quality on the sample reviews."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
import regex
from pyspark.sql.functions import expr, lit, replace

from matinee.operators import text as operators
from matinee.operators.text.completion import choose_model_name
from matinee.operators.text.neighbours import nearest_neighbours
from matinee.operators.text.sentiment import build_lexicon
from matinee.plans import offers, reviews, streams, text
from matinee.sources.inputs import read_input
from tests.helpers import (
    assert_same_keys,
    connect_duckdb,
    scalar,
    to_sorted_tuples,
    tokenize_words,
)

SIGN_ACCURACY_SQL = (
    "avg((sentiment * (stars - 3) > 0)::int) filter (stars in (1, 2, 4, 5))"
)


def read_rows_by_id(spark, data_dir, table):
    return {row[0]: row for row in read_input(spark, data_dir, table).collect()}


def build_word_count_vectors(texts):
    """Return counts and L2-normalized count vectors for words of 4+ characters, skipping texts that have none."""
    counts = {
        key: Counter(word for word in tokenize_words(content or "") if len(word) >= 4)
        for key, content in texts.items()
    }
    counts = {key: word_counts for key, word_counts in counts.items() if word_counts}
    vocabulary = {
        word: index for index, word in enumerate(set().union(*counts.values()))
    }
    matrix = np.zeros((len(counts), len(vocabulary)))
    for row, word_counts in zip(matrix, counts.values()):
        row[[vocabulary[word] for word in word_counts]] = list(word_counts.values())
    return counts, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_sentiment_is_in_range_and_depends_only_on_text(spark, data_dir):
    reviews_by_id = read_rows_by_id(spark, data_dir, "customer_reviews")
    scores_by_text = defaultdict(set)
    rows = text.text_sentiment(spark, data_dir).collect()
    assert sorted(row.review_id for row in rows) == sorted(reviews_by_id)
    for row in rows:
        review = reviews_by_id[row.review_id].review
        assert row.has_text == (review is not None) == (row.sentiment is not None)
        if row.has_text:
            assert -1 <= row.sentiment <= 1 and (review.strip() or row.sentiment == 0)
            scores_by_text[review.strip()].add(row.sentiment)
    assert all(len(scores) == 1 for scores in scores_by_text.values())


def test_sentiment_scores_agree_with_star_ratings(spark, small_dir):
    db = connect_duckdb(
        small_dir,
        built_in=text.text_sentiment(spark, small_dir),
        translated=reviews.reviews_enrich(spark, small_dir).select(
            "review_id", "sentiment"
        ),
        learnt=text.sentiment_model_train(spark, small_dir).drop("stars"),
    )
    join_sql = "join customer_reviews using (review_id) where sentiment is not null"
    assert (
        scalar(
            db, f"select {SIGN_ACCURACY_SQL} from built_in {join_sql} and lang = 'en'"
        )
        > 0.82
    )
    for lang in ("fr", "de", "es"):
        assert (
            scalar(
                db,
                f"select {SIGN_ACCURACY_SQL} from built_in {join_sql} and lang = '{lang}'",
            )
            > 0.78
        )
    assert scalar(db, f"select {SIGN_ACCURACY_SQL} from translated {join_sql}") > 0.8
    assert scalar(db, f"select {SIGN_ACCURACY_SQL} from learnt {join_sql}") > 0.8


def test_sentiment_model_uses_disjoint_training_and_scoring_sets(spark, data_dir):
    db = connect_duckdb(data_dir, result=text.sentiment_model_train(spark, data_dir))
    before_cutoff_sql = "coalesce(review_date < '2025-02-01', false)"
    non_null_reviews_sql = "customer_reviews where review is not null"
    training_size_sql = f"select count(distinct review_id) from {non_null_reviews_sql} and {before_cutoff_sql} and stars in (1, 2, 4, 5)"
    expected_sql = f"select distinct review_id, stars, ({training_size_sql}) from {non_null_reviews_sql} and not {before_cutoff_sql}"
    assert_same_keys(
        db,
        "select #1, #2, #3 from result where sentiment between -1 and 1",
        expected_sql,
    )


def test_translation_applies_all_glossary_terms_and_preserves_digits(spark, data_dir):
    reviews_by_id = read_rows_by_id(spark, data_dir, "customer_reviews")
    glossary = defaultdict(dict)
    for source_lang, target_lang, source_term, target_term in read_input(
        spark, data_dir, "glossary"
    ).collect():
        glossary[source_lang, target_lang][source_term] = target_term
    rows = text.text_translate(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (key, target_lang)
        for key in sorted(reviews_by_id)
        for target_lang in ("en", "fr")
    ]
    for key, target_lang, status, result in rows:
        review, terms = reviews_by_id[key].review, glossary.get(
            (reviews_by_id[key].lang, target_lang)
        )
        if review is None:
            assert (status, result) == ("no_text", None)
        elif reviews_by_id[key].lang == target_lang:
            assert (status, result) == ("same", review)
        elif terms is None:
            assert (status, result) == ("unsupported", None)
        else:
            assert status == "translated"
            assert tokenize_words(result) == [
                terms.get(word, word) for word in tokenize_words(review)
            ]
            assert re.findall(r"\d+", result) == re.findall(r"\d+", review)


def test_summaries_are_short_and_extractive(spark, data_dir):
    reviews_by_id = read_rows_by_id(spark, data_dir, "customer_reviews")
    rows = text.text_summarize(spark, data_dir).collect()
    assert sorted(row.review_id for row in rows) == sorted(reviews_by_id)
    for key, review_length, summary, summary_length in rows:
        if (review := reviews_by_id[key].review) is None:
            assert (review_length, summary, summary_length) == (None, None, None)
            continue
        assert len(summary) == summary_length <= review_length == len(review)
        assert len(tokenize_words(summary)) >= min(3, len(tokenize_words(review)))
        assert set(tokenize_words(summary)) <= set(tokenize_words(review))
        assert review_length <= 1_000 or summary_length <= review_length / 2
    assert (
        np.mean(
            [
                row.summary_length < row.review_length
                for row in rows
                if (row.review_length or 0) > 200
            ]
        )
        > 0.95
    )


def test_extracted_answers_are_verbatim_and_accurate(spark, data_dir):
    archive_by_id = read_rows_by_id(spark, data_dir, "review_archive")
    answer_patterns = {
        1: r"film was called (\w+)",
        2: r"(\d+) minutes",
        3: r"sat in row (\d+)",
    }
    rows = text.text_extract_answer(spark, data_dir).collect()
    outcomes = defaultdict(list)
    assert sorted(row[:2] for row in rows) == [
        (key, question_no)
        for key in sorted(archive_by_id)
        for question_no in answer_patterns
    ]
    for key, question_no, answer, score in rows:
        review = archive_by_id[key].review_en or ""
        assert (answer is None) == (score is None)
        if answer is not None:
            assert answer and 0 <= score <= 1
            assert any(
                answer in sentence for sentence in re.split(r"(?<=[.!?])\s+", review)
            )
        expected_answers = re.findall(answer_patterns[question_no], review.lower())
        is_correct = (
            any(expected in (answer or "").lower() for expected in expected_answers)
            if expected_answers
            else not answer
        )
        outcomes[question_no, bool(expected_answers)].append(is_correct)
    assert len(outcomes) == 6 and min(map(np.mean, outcomes.values())) > 0.95


def test_yes_no_agrees_with_archived_sentiment(spark, small_dir):
    db = connect_duckdb(small_dir, result=text.text_answer_yes_no(spark, small_dir))
    join_sql = "result full join review_archive using (review_id)"
    assert scalar(
        db, f"select bool_and((answer is null) = (review_en is null)) from {join_sql}"
    )
    assert scalar(
        db,
        f"select bool_and(contains(review_en, evidence) and confidence between 0 and 1) from {join_sql}",
    )
    matches_sentiment_sql = "answer = if(sentiment > 0, 'yes', 'no')"
    assert (
        scalar(
            db,
            f"select avg(({matches_sentiment_sql})::int) from {join_sql} where abs(sentiment) > 0.3",
        )
        > 0.85
    )


def test_completion_answers_every_prompt(spark, data_dir):
    conversations_df = text.text_complete_conversation(spark, data_dir)
    db = connect_duckdb(
        data_dir, result=text.text_complete(spark, data_dir), talks=conversations_df
    )
    model_name_sql = "(select min(model_name) from language_models where model_function = 'COMPLETE')"
    prompt_sql = "'List the strong and weak points of this review: <review>' || review || '</review>'"
    assert_same_keys(
        db,
        "select * replace (coalesce(response != '', false) as response) from result",
        f"select distinct review_id, {model_name_sql}, {prompt_sql}, review is not null, review is not null from customer_reviews",
    )
    line_sql = "if(turn is not null, role || ': ' || text, null)"
    order_by_sql = "order by turn, role, text"
    assert_same_keys(
        db,
        "select * replace (coalesce(response != '', false) as response) from talks",
        f"""select conv_id, count(line), last(role {order_by_sql}) filter (line is not null),
            string_agg(line, chr(10) {order_by_sql}), {model_name_sql}, count(line) > 0
        from (select distinct *, {line_sql} as line from conversations) group by 1""",
    )


@pytest.mark.parametrize(
    ("job", "table", "column", "n_dims"),
    [
        (text.text_embed_768, "customer_reviews", "review", 768),
        (text.text_embed_1024, "documents", "text", 1024),
    ],
)
def test_embeddings_are_unit_vectors_and_depend_only_on_text(
    spark, data_dir, job, table, column, n_dims
):
    source_by_id = read_rows_by_id(spark, data_dir, table)
    vectors_by_text = defaultdict(set)
    rows = job(spark, data_dir).collect()
    assert sorted(row[0] for row in rows) == sorted(source_by_id)
    for key, size, vector in rows:
        if regex.search(r"\p{L}", source_by_id[key][column] or ""):
            assert size == len(vector) == n_dims and np.linalg.norm(
                vector
            ) == pytest.approx(1, abs=1e-5)
            vectors_by_text[source_by_id[key][column].strip()].add(tuple(vector))
        else:
            assert (size, vector) == (None, None)
    assert all(len(vectors) == 1 for vectors in vectors_by_text.values())
    assert len(set().union(*vectors_by_text.values())) > 0.9 * len(vectors_by_text)


def test_embeddings_are_more_similar_within_topic_or_language(spark, tiny_dir):
    def is_more_similar_within_group(vectors, group_mask):
        similarities = vectors @ vectors.T
        group_mask = np.array(group_mask)
        group_similarities = similarities[
            np.outer(group_mask, group_mask) & ~np.eye(len(group_mask), dtype=bool)
        ]
        return (
            group_similarities.mean() > similarities[group_mask][:, ~group_mask].mean()
        )

    db = connect_duckdb(
        tiny_dir,
        short=text.text_embed_768(spark, tiny_dir),
        long=text.text_embed_1024(spark, tiny_dir),
    )
    english_reviews_sql = "short join (select distinct * from customer_reviews) using (review_id) where lang = 'en' and n_dims > 0"
    vectors, texts = zip(
        *db.execute(f"select embedding, review from {english_reviews_sql}").fetchall()
    )
    for word in ("popcorn", "armrest", "projector"):
        assert is_more_similar_within_group(
            np.array(vectors), [word in review for review in texts]
        )
    documents_sql = "long join documents using (doc_id) where n_dims > 0"
    vectors, languages = zip(
        *db.execute(f"select embedding, lang from {documents_sql}").fetchall()
    )
    assert all(
        is_more_similar_within_group(
            np.array(vectors), [doc_lang == lang for doc_lang in languages]
        )
        for lang in set(languages)
    )


def test_semantic_search_returns_exact_top_ten_with_matching_terms(spark, small_dir):
    archive_df = read_input(spark, small_dir, "review_archive").select(
        "review_id", "review_en"
    )
    query_rows = [
        (-query_no, phrase) for query_no, phrase in enumerate(text.SEARCH_PHRASES, 1)
    ]
    queries_df = spark.createDataFrame(query_rows, archive_df.schema)
    embedded_rows = operators.with_embedding(
        archive_df.union(queries_df), "review_en", 768
    ).collect()
    vectors = {key: np.array(vector) for key, _, vector in embedded_rows if vector}
    tokens_by_id = {
        key: tokenize_words(content) for key, content, vector in embedded_rows if vector
    }
    hits = to_sorted_tuples(text.review_semantic_search(spark, small_dir))
    for query_no in range(1, 5):
        expected_ranking = sorted(
            (-round(vector @ vectors[-query_no], 12), key)
            for key, vector in vectors.items()
            if key >= 0
        )
        assert [hit[2] for hit in hits if hit[0] == query_no] == [
            key for _, key in expected_ranking[:10]
        ]
    assert all(
        set(tokens_by_id[key]) & set(tokens_by_id[-query_no])
        for query_no, _, key, _ in hits
    )


@pytest.mark.parametrize(
    ("tables", "block_size", "share"),
    [("awkward_dir", 512, 1 - 1e-9), ("small_dir", 32, 0.95)],
)
def test_nearest_neighbours_approximate_brute_force(
    spark, request, tables, block_size, share
):
    archive_df = read_input(spark, request.getfixturevalue(tables), "review_archive")
    counts, vectors = build_word_count_vectors(
        {row.review_id: row.review_en for row in archive_df.collect()}
    )
    index_by_id = {key: index for index, key in enumerate(counts)}
    similarities = vectors @ vectors.T
    rows = to_sorted_tuples(
        nearest_neighbours(
            archive_df, "review_id", "review_en", 5, block_size=block_size
        )
    )
    assert [row[:2] for row in rows] == [
        (key, rank) for key in sorted(counts) for rank in range(1, 6)
    ]
    assert len(
        {
            (key, neighbour_key)
            for key, _, neighbour_key, _ in rows
            if key != neighbour_key
        }
    ) == len(rows)
    actual_similarities = np.array([row[3] for row in rows])
    assert actual_similarities == pytest.approx(
        [
            similarities[index_by_id[key], index_by_id[neighbour_key]]
            for key, _, neighbour_key, _ in rows
        ],
        abs=1e-9,
    )
    assert (np.diff(actual_similarities.reshape(-1, 5)) <= 0).all()
    np.fill_diagonal(similarities, -1)
    assert actual_similarities.sum() >= share * np.sort(similarities)[:, -5:].sum()
    repartitioned_df = archive_df.repartition(3)
    assert rows == to_sorted_tuples(
        nearest_neighbours(
            repartitioned_df, "review_id", "review_en", 5, block_size=block_size
        )
    )


def test_topic_clusters_converge(spark, data_dir, tiny_dir):
    archive_by_id = read_rows_by_id(spark, data_dir, "review_archive")
    counts, vectors = build_word_count_vectors(
        {key: row.review_en for key, row in archive_by_id.items()}
    )
    rows = {
        key: rest
        for key, *rest in text.review_topic_clusters(spark, data_dir).collect()
    }
    assert {key: n_words for key, (n_words, _) in rows.items()} == {
        key: word_counts.total() for key, word_counts in counts.items()
    }
    cluster_ids, labels = np.unique(
        [rows[key][1] for key in counts], return_inverse=True
    )
    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in range(len(cluster_ids))]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        set(cluster_ids) <= set(range(1, 13))
        and np.mean(distances.argmin(axis=1) == labels) > 0.97
    )
    if data_dir == tiny_dir:
        assert (
            len(cluster_ids) == 12
            and distances.min(axis=1).sum()
            < 0.85 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
        )


def test_sql_functions_match_dataframe_operators(spark, data_dir):
    actual_df = text.sql_text_functions(spark, data_dir)
    df = text.text_translate(spark, data_dir, targets=["en"]).selectExpr(
        "review_id", "translated_text as english"
    )
    df = operators.with_sentiment(
        df, "english", build_lexicon(read_input(spark, data_dir, "sentiment_terms"))
    )
    df = operators.with_answer(
        operators.with_summary(df, "english"), "english", lit(text.QUESTIONS[0])
    )
    df = df.withColumn(
        "prompt", replace(lit(text.CRITIQUE_PROMPT), lit("{review}"), "english")
    )
    expected_df = operators.with_completion(df, lit("any"), "prompt").selectExpr(
        "review_id",
        "english is not null",
        "english",
        "sentiment",
        "summary",
        "length(summary)",
        "answer.answer",
        "response",
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_df)


def test_sql_offer_follow_up_matches_dataframe_operators(spark, data_dir):
    offers_df = read_input(spark, data_dir, "review_archive").dropna(
        subset=["review_en", "offer"]
    )
    turns_expr = "stack(3, 0, 'user', review_en, 1, 'assistant', offer, 2, 'user', 'What happens next?')"
    model_name = choose_model_name(read_input(spark, data_dir, "language_models"))
    turns_df = offers_df.selectExpr("review_id", turns_expr).toDF(
        "conv_id", "turn", "role", "text"
    )
    conversations_df = operators.complete_conversations(turns_df, model_name)
    verdict_df = operators.with_yes_no(
        offers_df, "review_en", lit("Do they want a refund?")
    )
    joined_df = verdict_df.join(conversations_df, expr("review_id = conv_id"))
    expected_df = joined_df.select(
        "review_id", "verdict.answer", "transcript", "model_name", "response"
    )
    assert (
        to_sorted_tuples(text.sql_offer_follow_up(spark, data_dir))
        == to_sorted_tuples(expected_df)
        != []
    )


def test_sql_embeddings_match_dataframe_operator(spark, awkward_dir):
    def collect_embeddings(table, n_dims):
        embedded_df = operators.with_embedding(
            read_input(spark, awkward_dir, table), "review", n_dims
        )
        return dict(embedded_df.select("review_id", "embedding").collect())

    expected = []
    for n_dims in (768, 1024):
        old_vectors = collect_embeddings("review_archive", n_dims)
        new_vectors = collect_embeddings("customer_reviews", n_dims)
        for key in old_vectors.keys() & new_vectors.keys():
            similarity = (
                pytest.approx(np.dot(old_vectors[key], new_vectors[key]))
                if old_vectors[key] and new_vectors[key]
                else None
            )
            expected.append(
                (
                    key,
                    n_dims,
                    similarity is not None,
                    old_vectors[key],
                    new_vectors[key],
                    similarity,
                )
            )
    assert (
        to_sorted_tuples(text.sql_rewrite_similarity(spark, awkward_dir))
        == sorted(expected)
        != []
    )


def test_review_details_filters_by_review_id(spark, awkward_dir):
    all_rows = to_sorted_tuples(reviews.review_details(spark, awkward_dir))
    assert to_sorted_tuples(
        reviews.review_details(spark, awkward_dir, [7, 3, 7, -1])
    ) == [all_rows[3], all_rows[7]]
    assert to_sorted_tuples(reviews.review_details(spark, awkward_dir, [])) == []


def test_batch_enrichment_is_idempotent_and_matches_streaming(
    spark, data_dir, tmp_path
):
    enriched_df = reviews.reviews_enrich(spark, data_dir, str(tmp_path))
    assert to_sorted_tuples(
        reviews.reviews_enrich(spark, data_dir, str(tmp_path))
    ) == to_sorted_tuples(enriched_df)
    db = connect_duckdb(
        data_dir,
        result=enriched_df,
        streamed=streams.stream_reviews_enrich(spark, data_dir),
    )
    is_eligible_sql = """coalesce(name is not null and review is not null
        and (lang = 'en' or lang in (select source_lang from glossary where target_lang = 'en')), false)"""
    assert_same_keys(
        db,
        "select * exclude (review_en, sentiment, review_en_summary) from result",
        f"select * exclude (cinema_id, stars), {is_eligible_sql}, null from customer_reviews",
    )
    non_null_flags_sql = (
        "[review_en is not null, sentiment is not null, review_en_summary is not null]"
    )
    assert scalar(
        db,
        f"select bool_and(list_distinct({non_null_flags_sql}) = [is_enriched]) from result",
    )
    assert_same_keys(
        db, "from streamed", "select distinct * exclude (email, offer) from result"
    )


def test_prompts_and_offers_follow_business_rules(spark, data_dir):
    archive_by_id = read_rows_by_id(spark, data_dir, "review_archive")
    prompts = {
        row.review_id: row for row in offers.offer_prompts(spark, data_dir).collect()
    }
    rows = offers.offers_generate_missing(spark, data_dir).collect()
    assert sorted(row.review_id for row in rows) == sorted(archive_by_id)
    for key, is_new, discount_percent, epoch_seconds, offer in rows:
        review = archive_by_id[key]
        is_eligible = review.offer is None and None not in (
            review.review_en,
            review.review_date,
        )
        assert is_new == (key in prompts) == is_eligible
        if not is_new:
            assert (discount_percent, epoch_seconds, offer) == (
                None,
                None,
                review.offer,
            )
            continue
        _, date_text, review_block, prompt = prompts[key]
        assert (
            date_text == f"{review.review_date:%Y-%m-%d %H:%M:%S}"
            and date_text in prompt
        )
        assert (
            review_block == "<review>" + review.review_en.replace("'", "") + "</review>"
            and review_block in prompt
        )
        assert discount_percent == (10 if (review.sentiment or 0) > 0 else 25)
        assert epoch_seconds == (
            review.review_date - datetime(1970, 1, 1)
        ) // timedelta(seconds=1)
        assert (
            re.findall(r"\d+%", offer) == [f"{discount_percent}%"]
            and "reception" in offer
        )
        assert re.findall(r"<[A-Za-z0-9]{4}(.*?)>", offer) == [str(epoch_seconds)]


def test_model_comparison_covers_every_completion_model_and_review(spark, data_dir):
    db = connect_duckdb(data_dir, result=offers.offer_model_comparison(spark, data_dir))
    model_names_sql = "unnest((select list(model_name) from language_models where model_function = 'COMPLETE'))"
    assert_same_keys(
        db,
        "select * replace (prompt[instr(prompt, '<review>'):] as prompt, completion != '' as completion) from result",
        f"""select review_id, {model_names_sql}, name, email, sentiment, review_en is not null,
            '<review>' || review_en || '</review>', review_en = review_en from review_archive""",
    )


def test_digest_has_one_short_briefing_per_cinema_and_month(spark, data_dir):
    db = connect_duckdb(data_dir, result=reviews.cinema_review_digest(spark, data_dir))
    assert_same_keys(
        db,
        "select cinema_id, month_start, n_reviews from result where length(briefing) between 10 and 700",
        """select cinema_id, date_trunc('month', review_date)::date, count(*) from review_archive
            where cinema_id is not null and review_date is not null group by all""",
    )
