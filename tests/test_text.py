"""Test the text operators on individual texts and with custom models. All text data is synthetic."""

import uuid
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, reverse

from matinee.operators import text
from matinee.operators.digest import build_monthly_digest, aggregate_topic_sentiment
from matinee.operators.text import TextModel, classifier, word_tables
from matinee.operators.text.clustering import cluster_texts
from matinee.operators.text.completion import route_by_model_name, choose_model_name
from matinee.operators.text.neighbours import nearest_neighbours
from matinee.operators.text.sentiment import build_lexicon
from matinee.operators.text.translation import glossary_table
from matinee.plans import offers, reviews
from matinee.plans import text as jobs
from matinee.plans.chain import Workspace
from matinee.sources.inputs import create_literal_df, read_input
from tests.helpers import (
    read_logged_calls,
    apply_to_values,
    make_row_model,
    to_sorted_tuples,
)

PASSAGE = (
    "I am in my first year at the academy. I saw Harbour Lights during the autumn of my last year at school. "
    "Nobody else chose it, and I'm glad that I did. We paid 18.50 for the seats."
)


def test_sentiment_handles_negation_intensifiers_and_custom_terms(spark):
    lexicon = build_lexicon(
        create_literal_df(
            spark, [("cold", 3.0), ("meh", -1.0)], "term string, weight double"
        )
    )
    texts_by_score = [
        "I loved their last film, but I really hate this one: a depressing, awful story.",
        "It wasn’t very good",
        "meh",
        "Row seven",
        "rather good",
        "Not now. Good.",
        "very GOOD",
        "cold",
        "I loved it, what a wonderful, happy evening!",
    ]
    scores = apply_to_values(
        spark,
        texts_by_score,
        "string",
        lambda df: text.with_sentiment(df, "value", lexicon, "result"),
    )
    assert (
        scores == sorted(set(scores))
        and scores[0] < -0.5
        and scores[3] == 0
        and scores[-1] > 0.5
    )


def test_translation_preserves_case_whitespace_and_unknown_words(spark, awkward_dir):
    glossary = glossary_table(read_input(spark, awkward_dir, "glossary"))

    def translate(df):
        return text.with_translation(
            df, "value", lit("fr"), lit("en"), glossary, "result"
        )

    assert apply_to_values(
        spark, ["L'écran était  SALE !\nAujourd'hui, 2bon"], "string", translate
    ) == ["The screen was  DIRTY !\nAujourd'hui, 2good"]


def test_large_word_table_join_matches_literal_lookup(spark, awkward_dir, monkeypatch):
    jobs_under_test = (
        reviews.reviews_enrich,
        jobs.text_translate,
        jobs.sql_text_functions,
    )
    expected = [to_sorted_tuples(job(spark, awkward_dir)) for job in jobs_under_test]
    monkeypatch.setattr(word_tables, "MAX_LITERAL_ENTRIES", 3)
    assert [
        to_sorted_tuples(job(spark, awkward_dir)) for job in jobs_under_test
    ] == expected


def test_sql_translation_supports_large_glossary(spark):
    term_expr = "translate(string(id), '0123456789', 'abcdefghij')"
    glossary_df = spark.range(60_000).selectExpr(
        "'xx' source_lang", "'en' target_lang", f"{term_expr} source_term"
    )
    text.register_text_functions(
        spark,
        glossary_table(glossary_df.withColumn("target_term", reverse("source_term"))),
    )
    assert to_sorted_tuples(
        spark.sql("select text_translate('Fjjjj, bc or gaaaa', 'xx', 'en')")
    ) == [("Jjjjf, cb or gaaaa",)]


def test_summary_covers_distinct_points_from_entire_text(spark):
    review = (
        "Hello. "
        + "The seat was broken. " * 200
        + "We left. "
        + "The popcorn was stale! " * 100
    )
    (summary,) = apply_to_values(
        spark,
        [review],
        "string",
        lambda df: text.with_summary(df, "value", output="result"),
    )
    assert summary.count("The seat was broken.") == 1 and summary.endswith(
        "The popcorn was stale!"
    )


def test_summary_prefers_opinions_to_neutral_sentences(spark):
    review = "My colleague chose a late showing for Thursday. The coffee was good. Is room 22 open on Saturday?"
    summaries = apply_to_values(
        spark,
        [review],
        "string",
        lambda df: text.with_summary(df, "value", output="result"),
    )
    assert summaries == ["The coffee was good."]


def test_default_completion_lists_strong_and_weak_points(spark):
    prompts = [
        "Give the weak points: <review>It wasn't clean, but the usher was kind.</review>"
    ]

    def complete(df):
        return text.with_completion(df, lit("any"), "value", output="result")

    assert apply_to_values(spark, prompts, "string", complete) == [
        "- Strong points: kind\n- Weak points: not clean"
    ]


def test_answer_extraction_accepts_question_column(spark):
    expected_answers = {
        "How much did they pay for the seats?": "18.50",
        "What did they see in the autumn?": "Harbour Lights",
        "Who directed the film?": None,
        "What is it?": None,
        "(*[?": None,
        None: None,
    }

    def extract_answers(df):
        return text.with_answer(
            df.withColumn("text", lit(PASSAGE)), "text", col("value"), output="result"
        )

    assert [
        result and result["answer"]
        for result in apply_to_values(
            spark, expected_answers, "string", extract_answers
        )
    ] == list(expected_answers.values())


def test_paraphrased_question_is_matched_by_key_noun(spark):
    cases = [
        ("Our seats were in row 7.", "Which row did they sit in?", "7"),
        (
            "The line took 25 minutes.",
            "How many minutes did they wait in the queue?",
            "25",
        ),
        (PASSAGE, "What year at school were they in?", "last"),
        (
            "I finished Paper Moons last week. It is a fine novel.",
            "What is the book called?",
            "Paper Moons",
        ),
        ("We sat down. The seat was soft.", "Which row did they sit in?", None),
    ]
    df = create_literal_df(spark, cases, "text string, question string, fact string")
    for row in text.with_answer(df, "text", col("question")).collect():
        assert row.fact in row.answer.answer if row.fact else row.answer is None
    verdict_df = text.with_yes_no(
        df.filter("fact = 'last'"), "text", lit("Were they glad they picked the film?")
    )
    assert verdict_df.first().verdict.answer == "yes"


def test_yes_no_answer_depends_on_question_topic(spark):
    review = "The seats were awful, but the staff were kind. We didn't want a refund. Is the bar open? We loved it!"
    expected_answers = {
        "Was the seat comfortable?": "no",
        "Were the staff rude?": "no",
        "Were the staff friendly?": "yes",
        "Did they want a refund?": "no",
        "Was the bar open?": "unknown",
        "Was the author glad to have come?": "yes",
        None: None,
    }

    def answer_yes_no(df):
        return text.with_yes_no(
            df.withColumn("text", lit(review)), "text", col("value"), output="result"
        )

    assert [
        result and result["answer"]
        for result in apply_to_values(spark, expected_answers, "string", answer_yes_no)
    ] == list(expected_answers.values())


def test_model_inputs_are_deduplicated_and_exclude_nulls(spark, tmp_path):
    model = make_row_model(lambda name, prompt: f"{name}:{prompt}", str(tmp_path))

    def complete(df):
        return text.with_completion(
            df.coalesce(1), lit("m"), "value", model, "result"
        ).filter("result != 'm:b'")

    assert apply_to_values(
        spark, ["a", None, "b", "a", "'; --"], "string", complete
    ) == ["m:a", "m:a", "m:'; --"]
    assert read_logged_calls(tmp_path) == [["m", "'; --"], ["m", "a"], ["m", "b"]]


def test_model_error_is_recorded_only_for_failing_row(spark):
    df = spark.range(40).selectExpr("id", "string(id) as prompt").coalesce(1)
    model = make_row_model(
        lambda _, prompt: 17 if prompt == "17" else str(100 // (int(prompt) - 5))
    )
    results = to_sorted_tuples(
        text.with_completion(df, lit("m"), "prompt", model).drop("prompt")
    )
    assert [key for key, response, error in results if response is None and error] == [
        5,
        17,
    ]
    assert results[5][2].startswith("ZeroDivisionError") and results[6] == (
        6,
        "100",
        None,
    )


def test_connection_errors_are_retried_and_not_treated_as_bad_rows(spark, tmp_path):
    def raise_connection_error(*_):
        raise ConnectionError("no route")

    def load_flaky_model():
        failures = iter([raise_connection_error, raise_connection_error])
        return lambda names, prompts: next(failures, lambda *_: prompts)(names, prompts)

    def collect_errors(model):
        df = spark.range(40).selectExpr("string(id) as prompt").coalesce(1)
        result_df = text.with_completion(
            df, lit("m"), "prompt", replace(model, retry_delays=(0.01, 0.01))
        )
        return {row.response_error for row in result_df.collect()}

    assert collect_errors(TextModel(load_flaky_model)) == {None}
    assert collect_errors(make_row_model(raise_connection_error, str(tmp_path))) == {
        "ConnectionError: no route"
    }
    assert len(list(tmp_path.iterdir())) == 40 // 8 + 2


def test_prompts_are_routed_by_model_name(spark, awkward_dir):
    router = route_by_model_name(
        {
            "Alpha": make_row_model(lambda *_: "from Alpha"),
            "b'eta": make_row_model(lambda *_: "from b'eta"),
        }
    )
    drafts_df = offers.offer_model_comparison(
        spark, awkward_dir, authors=["O'Tarn"], model=router
    ).filter("has_completion")
    assert to_sorted_tuples(
        drafts_df.select("name", "model_name", "completion").distinct()
    ) == [
        ("O'Tarn", "Alpha", "from Alpha"),
        ("O'Tarn", "b'eta", "from b'eta"),
    ]
    with pytest.raises(ValueError, match="not among the completion models"):
        choose_model_name(read_input(spark, awkward_dir, "language_models"), "A")


def test_conversation_turns_are_passed_to_model_in_order(spark):
    # The chat turns are synthetic test data.
    turns = [
        (1, 2, "user", "And Friday?"),
        (1, 0, "user", "Open today?"),
        (1, 1, "assistant", "Yes."),
    ]
    turns.append((1, 3, None, "?"))
    df = create_literal_df(
        spark, turns * 2, "conv_id int, turn int, role string, text string"
    )
    echo_model = make_row_model(
        lambda _, prompt: " ".join(turn["text"] for turn in prompt)
    )
    assert (
        text.complete_conversations(df, "m", echo_model).first().response
        == "Open today? Yes. And Friday?"
    )


def test_offer_generation_skips_existing_offers_and_retries_failures(
    spark, awkward_dir, tmp_path
):
    def generate_offers(predict_fn):
        log_dir = tmp_path / uuid.uuid4().hex
        log_dir.mkdir()
        result_df = offers.offers_generate_missing(
            spark,
            awkward_dir,
            str(tmp_path),
            "b'eta",
            make_row_model(predict_fn, str(log_dir)),
        )
        return {
            row.review_id: row.offer for row in result_df.collect() if row.is_new
        }, read_logged_calls(log_dir)

    prompts = {
        row.review_id: row.prompt
        for row in offers.offer_prompts(spark, awkward_dir).collect()
    }
    first_offers, calls = generate_offers(
        lambda _, prompt: prompt if "Discount: 10%" in prompt else 1 / 0
    )
    assert {prompt for _, prompt in calls} == set(prompts.values()) and 0 < len(
        first_offers
    ) < len(prompts)
    retried_offers, calls = generate_offers(lambda _, prompt: prompt)
    assert (
        len(calls) == len(retried_offers) == len(prompts) - len(first_offers)
        and first_offers | retried_offers == prompts
    )
    assert generate_offers(lambda *_: "again") == ({}, [])
    stored_df = (
        Workspace(spark, awkward_dir, str(tmp_path)).table("review_archive").read()
    )
    assert stored_df.columns == read_input(spark, awkward_dir, "review_archive").columns


def test_custom_models_override_built_in_methods(spark, awkward_dir, tmp_path):
    def collect_results(job, column, predict_fn, log_dir=None):
        return {
            row[0]
            for row in job(
                spark, awkward_dir, model=make_row_model(predict_fn, log_dir)
            )
            .selectExpr(column)
            .collect()
        }

    assert collect_results(jobs.text_sentiment, "sentiment", lambda _: 0.25) == {
        0.25,
        None,
    }
    assert collect_results(jobs.text_summarize, "summary", lambda _: "gist") == {
        "gist",
        None,
    }
    answers = collect_results(
        jobs.text_extract_answer, "answer", lambda _, question: {"answer": question[:3]}
    )
    assert answers == {"Wha", "How", "Whi", None}
    assert collect_results(
        jobs.text_answer_yes_no, "answer", lambda *_: {"answer": "yes"}
    ) == {"yes", None}
    assert collect_results(
        jobs.text_embed_768, "embedding[767]", lambda _: [0.0] * 767 + [1.0]
    ) == {1.0, None}
    statuses = collect_results(
        jobs.text_translate,
        "status",
        lambda _, source, __: {"de": "!"}.get(source),
        str(tmp_path),
    )
    assert statuses == {"no_text", "same", "translated", "unsupported"}
    assert all(source != target for _, source, target in read_logged_calls(tmp_path))


def test_built_in_methods_and_custom_models_can_be_chained(spark):
    def with_summary_length(df):
        return text.with_sentiment(
            text.with_summary(df.coalesce(1), "value"),
            "summary",
            make_row_model(len),
            "result",
        )

    assert apply_to_values(
        spark, ["One seat was fine. Bye."], "string", with_summary_length
    ) == [18.0]


def test_sql_functions_accept_literals_parameters_and_custom_models(spark, awkward_dir):
    text.register_text_functions(
        spark,
        glossary_table(read_input(spark, awkward_dir, "glossary")),
        make_row_model(len),
    )
    query = "select text_sentiment(text_translate('bon', :source, 'en')), text_summarize(null)"
    assert to_sorted_tuples(spark.sql(query, {"source": "fr"})) == [(4.0, None)]


def test_sql_embedding_yes_no_and_conversation_functions_use_custom_models(
    spark, tmp_path
):
    models = {
        "embedder_768": make_row_model(
            lambda input_text: [float(len(input_text))], str(tmp_path)
        ),
        "decider": make_row_model(lambda *_: {"answer": "no"}),
        "completer": make_row_model(
            lambda name, turns: f"{name} read {len(turns)}", str(tmp_path)
        ),
    }
    text.register_text_functions(spark, **models)
    # The chat turn is synthetic test data.
    query = """select text_embed_768(:said), text_embed_768('42'), text_answer_yes_no(:said, 'Late?').answer,
        text_complete_conversation('m', array(named_struct('role', 'user', 'text', :said))),
        text_complete_conversation('m', array()), size(text_embed_1024(text_summarize(:said)))"""
    assert to_sorted_tuples(spark.sql(query, {"said": "Hello"})) == [
        ([5.0], None, "no", "m read 1", None, 1024)
    ]
    assert len(list(tmp_path.iterdir())) == 2


def test_scorer_trained_on_single_class_is_neutral(spark):
    df = create_literal_df(spark, [(1, "lovely"), (2, "")], "id int, text string")
    scorer = classifier.train_scorer(df, "text", lit(True))
    assert classifier.training_size(scorer) == 2
    assert to_sorted_tuples(classifier.score_texts(df, "text", scorer)) == [
        (1, 0.0),
        (2, 0.0),
    ]


@pytest.mark.parametrize("count", [1, 3])
def test_fewer_texts_than_neighbours_or_clusters(spark, count):
    df = spark.range(count).withColumn("text", lit("same words"))
    neighbours = nearest_neighbours(df, "id", "text", 5).collect()
    assert [row.similarity for row in neighbours] == [1.0] * count * (count - 1)
    assert [
        row.cluster_no for row in cluster_texts(df, "id", "text", 12).collect()
    ] == [1] * count


def test_topic_sentiment_is_counted_once_per_review(spark):
    rows = [
        (
            "north",
            "The seat was awful, but the coffee was good. The armrest was broken.",
        ),
        ("north", "The seat was comfortable. The popcorn was superb!"),
        ("north", "We sat in a seat."),
        ("south", "The usher wasn't friendly."),
        ("south", None),
    ]
    counts_df = aggregate_topic_sentiment(
        create_literal_df(spark, rows, "region string, review_en string"), ["region"]
    )
    assert to_sorted_tuples(
        counts_df.select("region", "topic", "n_praising", "n_blaming")
    ) == [
        ("north", "food", 2, 0),
        ("north", "seats", 1, 1),
        ("south", "staff", 0, 1),
    ]


def test_monthly_digest_reports_sentiment_and_top_topics(spark):
    rows = [
        (1, "2024-01-09", 0.5, "Fine."),
        (1, "2024-02-01", -0.5, "The seat was awful, but the coffee was good."),
        (1, "2024-02-02", -0.5, "The armrest wasn't soft. The usher was rude."),
        (1, "2024-02-03", 0.5, "The popcorn was\nsuperb!"),
        (1, "2024-02-04", None, None),
    ]
    reviews_df = create_literal_df(
        spark,
        rows,
        "cinema_id int, review_date string, sentiment double, review_en string",
    )
    digest_df = build_monthly_digest(
        reviews_df,
        create_literal_df(spark, [(1, "Lantern")], "cinema_id int, cinema_name string"),
    )
    assert [row[-1] for row in to_sorted_tuples(digest_df)] == [
        "Lantern, Jan 2024: 1 review. Unhappy: 0%.",
        "Lantern, Feb 2024: 4 reviews. Unhappy: 67% (the month before: 0%). "
        'Most praised: food, in 2 of them: "The popcorn was superb!" '
        'Most blamed: seats, in 2 of them: "The seat was awful"',
    ]
