"""Jobs that apply a text function to an entire table. Pass a ``model`` to override the built-in implementation.

Jobs that persist their results store model call errors alongside them. In all other jobs, a failed call fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode

from matinee.functions.strings import fill_template
from matinee.operators import text
from matinee.operators.distribution import explode_literals, repartition_for_parallelism
from matinee.operators.reviews import deduplicate_reviews
from matinee.operators.text import TextModel, classifier, embedding
from matinee.operators.text.clustering import cluster_texts
from matinee.operators.text.completion import choose_model_name, transcript
from matinee.operators.text.models import with_raise_on_error
from matinee.operators.text.neighbours import nearest_neighbours
from matinee.operators.text.sentiment import build_lexicon
from matinee.operators.text.translation import glossary_table, missing_terms
from matinee.plans.chain import Workspace, publish_view

QUESTIONS = (
    "What was the film called?",
    "How many minutes did they wait in the queue?",
    "Which row did they sit in?",
)
SEARCH_PHRASES = (
    "cramped broken seat",
    "stale popcorn",
    "rude cashier",
    "expensive membership",
)
CRITIQUE_PROMPT = (
    "List the strong and weak points of this review: <review>{review}</review>"
)
REVIEW_DIMENSIONS = 768
DOCUMENT_DIMENSIONS = 1024


def _english_texts(workspace: Workspace) -> DataFrame:
    return repartition_for_parallelism(
        workspace.input("review_archive").select("review_id", "review_en")
    )


def text_sentiment(
    spark: SparkSession, data_dir: str, model: TextModel | None = None
) -> DataFrame:
    """Score the sentiment of each new review from -1 to 1."""
    workspace = Workspace(spark, data_dir)
    reviews_df = deduplicate_reviews(workspace.input("customer_reviews"), "review")
    scored_df = text.with_sentiment(
        reviews_df,
        "review",
        with_raise_on_error(model) or build_lexicon(workspace.input("sentiment_terms")),
    )
    return scored_df.selectExpr(
        "review_id", "review is not null as has_text", "sentiment"
    )


def text_translate(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[str] = ("en", "fr"),
    model: TextModel | None = None,
) -> DataFrame:
    """Translate each new review from its source language into every language in ``targets``."""
    workspace = Workspace(spark, data_dir)
    reviews_df = deduplicate_reviews(
        workspace.input("customer_reviews"), "lang", "review"
    )
    translated_df = text.with_translation(
        reviews_df.withColumn("target_lang", explode_literals(targets)),
        "review",
        col("lang"),
        col("target_lang"),
        with_raise_on_error(model) or glossary_table(workspace.input("glossary")),
    )
    output_exprs = ("translation_status as status", "translation as translated_text")
    return translated_df.selectExpr("review_id", "target_lang", *output_exprs)


def glossary_gaps(spark: SparkSession, data_dir: str, top_n: int = 25) -> DataFrame:
    """Return the top words per language that have no English glossary entry, ranked by review count."""
    workspace = Workspace(spark, data_dir)
    reviews_df = deduplicate_reviews(
        workspace.input("customer_reviews"), "lang", "review"
    )
    return missing_terms(
        reviews_df,
        "review",
        "lang",
        workspace.input("glossary").filter("target_lang = 'en'"),
        top_n,
    )


def text_summarize(
    spark: SparkSession, data_dir: str, model: TextModel | None = None
) -> DataFrame:
    """Summarize each new review and report the original and summary lengths."""
    reviews_df = deduplicate_reviews(
        Workspace(spark, data_dir).input("customer_reviews"), "review"
    )
    return text.with_summary(
        reviews_df, "review", with_raise_on_error(model)
    ).selectExpr(
        "review_id",
        "length(review) as review_length",
        "summary",
        "length(summary) as summary_length",
    )


def text_extract_answer(
    spark: SparkSession,
    data_dir: str,
    questions: Sequence[str] = QUESTIONS,
    model: TextModel | None = None,
) -> DataFrame:
    """Extract answers to the ``questions`` (numbered from 1) from the English text of each archived review."""
    reviews_df = _english_texts(Workspace(spark, data_dir))
    answer_cols = []
    for index, question in enumerate(questions):
        answer_cols.append(f"answer_{index}")
        reviews_df = text.with_answer(
            reviews_df,
            "review_en",
            lit(question),
            with_raise_on_error(model),
            answer_cols[-1],
        )
    answers_df = reviews_df.select("review_id", posexplode(array(*answer_cols)))
    return answers_df.selectExpr(
        "review_id", "pos + 1 as question_no", "col.answer", "col.score"
    )


def text_answer_yes_no(
    spark: SparkSession,
    data_dir: str,
    question: str = "Was the author glad to have come?",
    model: TextModel | None = None,
) -> DataFrame:
    """Answer a question about each archived review with ``yes``, ``no`` or ``unknown``, plus supporting evidence."""
    reviews_df = _english_texts(Workspace(spark, data_dir))
    answers_df = text.with_yes_no(
        reviews_df, "review_en", lit(question), with_raise_on_error(model)
    )
    return answers_df.select("review_id", lit(question).alias("question"), "verdict.*")


def text_complete(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str | None = None,
    model: TextModel | None = None,
) -> DataFrame:
    """Generate a critique of each new review and write the responses and per-row errors to ``review_critiques``."""
    workspace = Workspace(spark, data_dir, output_dir)
    prompts_df = deduplicate_reviews(
        workspace.input("customer_reviews"), "review"
    ).select(
        "review_id",
        lit(choose_model_name(workspace.input("language_models"), model_name))
        .cast("string")
        .alias("model_name"),
        fill_template(CRITIQUE_PROMPT).alias("prompt"),
    )
    critiques_df = workspace.table("review_critiques").replace(
        text.with_completion(prompts_df, "model_name", "prompt", model)
    )
    return critiques_df.selectExpr(
        *prompts_df.columns, "response is not null as has_response", "response"
    )


def text_complete_conversation(
    spark: SparkSession,
    data_dir: str,
    model_name: str | None = None,
    model: TextModel | None = None,
) -> DataFrame:
    """Generate the next response in each conversation."""
    workspace = Workspace(spark, data_dir)
    resolved_model_name = choose_model_name(
        workspace.input("language_models"), model_name
    )
    return text.complete_conversations(
        workspace.input("conversations"),
        resolved_model_name,
        with_raise_on_error(model),
    ).drop("response_error")


def text_embed_768(
    spark: SparkSession, data_dir: str, model: TextModel | None = None
) -> DataFrame:
    """Compute a 768-dimensional embedding for each new review."""
    reviews_df = deduplicate_reviews(
        Workspace(spark, data_dir).input("customer_reviews"), "review"
    )
    embeddings_df = text.with_embedding(
        reviews_df, "review", REVIEW_DIMENSIONS, with_raise_on_error(model)
    )
    return embeddings_df.selectExpr(
        "review_id", "array_size(embedding) as n_dims", "embedding"
    )


def text_embed_1024(
    spark: SparkSession, data_dir: str, model: TextModel | None = None
) -> DataFrame:
    """Compute a 1024-dimensional embedding for each document, regardless of its length."""
    documents_df = repartition_for_parallelism(
        Workspace(spark, data_dir).input("documents")
    )
    embeddings_df = text.with_embedding(
        documents_df, "text", DOCUMENT_DIMENSIONS, with_raise_on_error(model)
    )
    return embeddings_df.selectExpr(
        "doc_id", "array_size(embedding) as n_dims", "embedding"
    )


def sql_text_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate, score, summarize, extract an answer from and critique each new review in one SQL query."""
    workspace = Workspace(spark, data_dir)
    enricher = workspace.enricher()
    text.register_text_functions(spark, enricher.translator, enricher.scorer)
    publish_view(
        deduplicate_reviews(workspace.input("customer_reviews"), "lang", "review"),
        "new_reviews",
    )
    prompt_prefix, prompt_suffix = CRITIQUE_PROMPT.split("{review}")
    query = """
        with english as (select review_id, text_translate(review, lang, 'en') as review_en from new_reviews)
        select
            review_id,
            review_en is not null as has_english,
            review_en,
            text_sentiment(review_en) as sentiment,
            text_summarize(review_en) as summary,
            length(summary) as summary_length,
            text_extract_answer(review_en, :question).answer as answer,
            text_complete(:model_name, :opening || review_en || :closing) as response
        from english
    """
    model_name = choose_model_name(workspace.input("language_models"))
    params = {
        "question": QUESTIONS[0],
        "model_name": model_name,
        "opening": prompt_prefix,
        "closing": prompt_suffix,
    }
    return spark.sql(query, params)


def sql_offer_follow_up(
    spark: SparkSession,
    data_dir: str,
    follow_up: str = "What happens next?",
    model: TextModel | None = None,
) -> DataFrame:
    """For each review with an offer, detect refund intent and generate a reply to ``follow_up`` in one SQL query."""
    workspace = Workspace(spark, data_dir)
    text.register_text_functions(spark, completer=model)
    offers_df = (
        workspace.input("review_archive")
        .select("review_id", "review_en", "offer")
        .dropna()
    )
    publish_view(repartition_for_parallelism(offers_df), "offered_reviews")
    query = f"""
        with talks as (
            select review_id, review_en, array(
                named_struct('role', 'user', 'text', review_en),
                named_struct('role', 'assistant', 'text', offer),
                named_struct('role', 'user', 'text', :follow_up)
            ) as turns
            from offered_reviews
        )
        select
            review_id,
            text_answer_yes_no(review_en, 'Do they want a refund?').answer as wants_refund,
            {transcript("turns")} as transcript,
            string(:model_name) as model_name,
            text_complete_conversation(:model_name, turns) as response
        from talks
    """
    model_name = choose_model_name(workspace.input("language_models"))
    return spark.sql(query, {"follow_up": follow_up, "model_name": model_name})


def sql_rewrite_similarity(
    spark: SparkSession,
    data_dir: str,
    model_768: TextModel | None = None,
    model_1024: TextModel | None = None,
) -> DataFrame:
    """Compute the similarity between each resubmitted review and its archived text in SQL, at both embedding sizes."""
    workspace = Workspace(spark, data_dir)
    text.register_text_functions(
        spark, embedder_768=model_768, embedder_1024=model_1024
    )
    old_df = workspace.input("review_archive").selectExpr(
        "review_id", "review as old_text"
    )
    new_df = (
        workspace.input("customer_reviews")
        .selectExpr("review_id", "review as new_text")
        .distinct()
    )
    publish_view(old_df.join(new_df, "review_id"), "resubmitted_reviews")
    return spark.sql("""
        with vectors as (
            select
                review_id,
                text_embed_768(old_text) as old_768,
                text_embed_768(new_text) as new_768,
                text_embed_1024(old_text) as old_1024,
                text_embed_1024(new_text) as new_1024
            from resubmitted_reviews
        ), embedded as (
            select
                review_id,
                stack(2, 768, old_768, new_768, 1024, old_1024, new_1024) as (n_dims, old_embedding, new_embedding)
            from vectors
        )
        select
            review_id,
            n_dims,
            old_embedding is not null and new_embedding is not null as is_comparable,
            old_embedding,
            new_embedding,
            aggregate(zip_with(old_embedding, new_embedding, (a, b) -> double(a) * b), 0d, (sum, ab) -> sum + ab)
                as similarity
        from embedded
    """)


def review_semantic_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    phrases: Sequence[str] = SEARCH_PHRASES,
    top_n: int = 10,
    model: TextModel | None = None,
) -> DataFrame:
    """Find the archived reviews most similar to each phrase.

    Embeddings are stored in ``review_vectors`` and computed only for new and changed texts.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    vectors_table = workspace.table_by_review("review_vectors")
    archive_df = workspace.input("review_archive")
    embedding.refresh_embeddings(
        vectors_table, archive_df, "review_id", "review_en", REVIEW_DIMENSIONS, model
    )
    return embedding.search(
        vectors_table.read(),
        "review_id",
        phrases,
        REVIEW_DIMENSIONS,
        top_n,
        with_raise_on_error(model),
    )


def similar_reviews(
    spark: SparkSession, data_dir: str, n_neighbours: int = 5
) -> DataFrame:
    """Find the nearest neighbours of each archived review by text similarity."""
    return nearest_neighbours(
        _english_texts(Workspace(spark, data_dir)),
        "review_id",
        "review_en",
        n_neighbours,
    )


def review_topic_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 12
) -> DataFrame:
    """Cluster the archived reviews into topics based on the words they contain."""
    return cluster_texts(
        _english_texts(Workspace(spark, data_dir)), "review_id", "review_en", n_clusters
    )


def sentiment_model_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_date: date = date(2025, 2, 1),
) -> DataFrame:
    """Train ``sentiment_scorer`` on star ratings before ``cutoff_date``, then score newer and undated reviews."""
    workspace = Workspace(spark, data_dir, output_dir)
    feed_df = workspace.input("customer_reviews").filter("review is not null")
    is_before_cutoff = col("review_date") < cutoff_date
    training_df = deduplicate_reviews(
        feed_df.filter(is_before_cutoff & col("stars").isin(1, 2, 4, 5)),
        "review",
        "stars",
    )
    scorer_df = workspace.table("sentiment_scorer").replace(
        classifier.train_scorer(training_df, "review", col("stars") > 3)
    )
    scoring_df = deduplicate_reviews(
        feed_df.filter(~is_before_cutoff | col("review_date").isNull()),
        "review",
        "stars",
    )
    n_training = (
        lit(classifier.training_size(scorer_df)).cast("bigint").alias("n_training")
    )
    return classifier.score_texts(scoring_df, "review", scorer_df).select(
        "review_id", "stars", n_training, "sentiment"
    )
