"""Registration of the text functions for use in Spark SQL.

    text_translate(text, source_lang, target_lang)    string
    text_sentiment(text)                              double
    text_summarize(text)                              string
    text_extract_answer(text, question)               struct<answer, score>
    text_answer_yes_no(text, question)                struct<answer, confidence, evidence>
    text_complete(model_name, prompt)                 string
    text_complete_conversation(model_name, turns)     string, for an array of struct<role, text>
    text_embed_768(text), text_embed_1024(text)       array<float>

The built-in methods are SQL UDFs, which Spark inlines. Only embeddings and models need Python. A failed model call
fails the query; use ``<function>_outcome(struct(...))`` to get a struct of ``value`` and ``error`` instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from matinee.functions.words import has_letter
from matinee.operators.text import embedding, sentiment, translation
from matinee.operators.text.answers import ANSWER_TYPE, YES_NO_TYPE, answer, yes_no
from matinee.operators.text.models import (
    TextModel,
    all_not_null,
    model_function,
    with_raise_on_error,
)
from matinee.operators.text.stand_in import STUB_MODEL
from matinee.operators.text.summary import summary
from matinee.operators.text.word_tables import WordTable

_PARAMETER_TYPES = {
    "turns": "array<struct<role: string, text: string>>",
    "keys": "array<string>",
}


def register_text_functions(
    spark: SparkSession,
    translator: WordTable | TextModel | None = None,
    scorer: WordTable | TextModel | None = None,
    summarizer: TextModel | None = None,
    answerer: TextModel | None = None,
    completer: TextModel | None = None,
    decider: TextModel | None = None,
    embedder_768: TextModel | None = None,
    embedder_1024: TextModel | None = None,
) -> None:
    """Register the functions in this session. Translation and sentiment are skipped without a word table or model."""
    if translator:
        parameters = ["text", "source_lang", "target_lang"]
        _register_lookup_function(
            spark,
            "text_translate",
            parameters,
            "string",
            translator,
            translation.translation,
            translation.keys,
        )
    if scorer:
        _register_lookup_function(
            spark,
            "text_sentiment",
            ["text"],
            "double",
            scorer,
            sentiment.sentiment,
            sentiment.tokens,
        )
    for name, parameters, return_type, model, build_sql in (
        ("text_summarize", ["text"], "string", summarizer, summary),
        ("text_extract_answer", ["text", "question"], ANSWER_TYPE, answerer, answer),
        ("text_answer_yes_no", ["text", "question"], YES_NO_TYPE, decider, yes_no),
    ):
        if model:
            _register_model_function(spark, name, parameters, return_type, model)
        else:
            _create_sql_function(spark, name, parameters, build_sql(*parameters))
    completer = completer or STUB_MODEL
    _register_model_function(
        spark, "text_complete", ["model_name", "prompt"], "string", completer
    )
    _register_model_function(
        spark,
        "text_complete_conversation",
        ["model_name", "turns"],
        "string",
        completer,
        "size(turns) > 0",
    )
    for n_dims, model in ((768, embedder_768), (1024, embedder_1024)):
        _register_embedding_function(spark, f"text_embed_{n_dims}", n_dims, model)


def _create_sql_function(
    spark: SparkSession, name: str, parameters: Sequence[str], body: str, **types: str
) -> None:
    signature = ", ".join(
        f"{param} {(_PARAMETER_TYPES | types).get(param, 'string')}"
        for param in parameters
    )
    spark.sql(f"create or replace temporary function {name}({signature}) return {body}")


def _register_model_function(
    spark: SparkSession,
    name: str,
    parameters: Sequence[str],
    return_type: str,
    model: TextModel,
    condition: str = "true",
) -> None:
    spark.udf.register(f"{name}_outcome", model_function(model, return_type))
    spark.udf.register(
        f"{name}_call", model_function(with_raise_on_error(model), return_type)
    )
    # Spark evaluates a Python UDF for every row, even inside a conditional; only a null input skips the model call.
    inputs = ", ".join([f"if({condition}, {parameters[0]}, null)", *parameters[1:]])
    _create_sql_function(
        spark,
        name,
        parameters,
        f"if({all_not_null(parameters)}, {name}_call(struct({inputs})).value, null)",
    )


def _register_lookup_function(
    spark: SparkSession,
    name: str,
    parameters: Sequence[str],
    return_type: str,
    using: WordTable | TextModel,
    build_sql: Callable[..., str],
    build_keys: Callable[..., str],
) -> None:
    """Register a function backed by a word table or a model.

    A word table too large for a literal is registered as a temp view, and a subquery fetches each text's entries.
    """
    if isinstance(using, TextModel):
        _register_model_function(spark, name, parameters, return_type, using)
    elif using.literal:
        _create_sql_function(
            spark, name, parameters, build_sql(*parameters, using.literal)
        )
    else:
        using.entries.distinct().createOrReplaceTempView(f"{name}_words")
        keys_sql = (
            "(select explode(own) as key from (select array_distinct(keys) as own))"
        )
        entries_sql = f"(select map_from_entries(collect_list((key, value))) from {keys_sql} join {name}_words using (key))"
        _create_sql_function(spark, f"{name}_entries", ["keys"], entries_sql)
        body = build_sql(*parameters, lambda key: f"entries[{key}]")
        _create_sql_function(
            spark,
            f"{name}_with",
            [*parameters, "entries"],
            body,
            entries=f"map<string, {return_type}>",
        )
        _create_sql_function(
            spark,
            name,
            parameters,
            f"{name}_with({', '.join(parameters)}, {name}_entries({build_keys(*parameters)}))",
        )


def _register_embedding_function(
    spark: SparkSession, name: str, n_dims: int, model: TextModel | None
) -> None:
    if model:
        _register_model_function(
            spark, name, ["text"], "array<float>", model, has_letter("text")
        )
    else:
        spark.udf.register(f"{name}_scatter", embedding.make_embedding_udf(n_dims))
        _create_sql_function(
            spark, name, ["text"], f"{name}_scatter({embedding.hashed_words('text')})"
        )
