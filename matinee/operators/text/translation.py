"""Word-for-word translation using a glossary. Grammar is ignored, and unknown words are left unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, isnotnull, row_number, when

from matinee.functions.sql import let, quoted
from matinee.functions.words import APOSTROPHE, LETTER, words
from matinee.operators.distribution import broadcast_if_small
from matinee.operators.text.models import TextModel, with_model_result
from matinee.operators.text.word_tables import Lookup, WordTable

_ELIDING_LANGUAGES = ("fr", "it", "ca")


def _pair(source: str, target: str) -> str:
    """Return SQL for a language pair's key prefix. The prefix alone is a sentinel key marking the pair as supported."""
    return f"concat({source}, char(31), {target}, char(31))"


def glossary_table(glossary: DataFrame) -> WordTable:
    """Build a lookup table from ``source_lang``, ``target_lang``, ``source_term`` and ``target_term`` columns."""
    pair_key = _pair("source_lang", "target_lang")
    terms_df = glossary.selectExpr(
        f"{pair_key} || source_term as key", "target_term as value"
    )
    return WordTable(terms_df.union(glossary.selectExpr(pair_key, "''").distinct()))


def _status(text: str, source: str, target: str, is_supported: str) -> str:
    return f"""case
        when {text} is null then 'no_text'
        when {source} = {target} then 'same'
        when {is_supported} then 'translated'
        else 'unsupported'
    end"""


def _extract_raw_words(text: str) -> str:
    return f"regexp_extract_all({text}, r'{LETTER}++', 0)"


def keys(text: str, source: str, target: str) -> str:
    """Return SQL for the array of keys that ``translation`` looks up."""
    return f"transform(array('') || {_extract_raw_words(text)}, _word -> {_pair(source, target)} || lower(_word))"


def translation(text: str, source: str, target: str, term_for: Lookup) -> str:
    """Return SQL for the translation: the original text if the languages match, or null for an unsupported pair."""
    # Preserve capitalization unless uppercasing changes the spelling, as with the German sharp s.
    capitalized = let(
        """case
            when lower(_capitals) != _term then _term
            when _word = upper(_word) and length(_word) > 1 then _capitals
            else left(_capitals, 1) || substring(_term, 2)
        end""",
        _capitals="upper(_term)",
    )
    cased = f"if(_term is null, coalesce(_word, ''), if(_word = lower(_word), _term, {capitalized}))"
    translated_word = let(cased, _key="_pair || lower(_word)", _term=term_for("_key"))
    # Split elisions such as "l'écran" by replacing the apostrophe with a space.
    unelided = f"regexp_replace({text}, r'{APOSTROPHE}(?<=(?<!{LETTER})(?:{LETTER}|qu).)(?={LETTER})', ' ')"
    separators = f"split(_text, r'{LETTER}++')"
    segments = f"zip_with({separators}, {_extract_raw_words('_text')}, (_gap, _word) -> _gap || {translated_word})"
    translated_text = let(
        f"array_join({segments}, '')",
        _text=f"if({source} in {_ELIDING_LANGUAGES}, {unelided}, {text})",
    )
    translated_or_null = let(
        f"if({term_for('_pair')} is null, null, {translated_text})",
        _pair=_pair(source, target),
    )
    return f"if({source} = {target}, {text}, {translated_or_null})"


def with_translation(
    df: DataFrame,
    text: str,
    source: Column,
    target: Column,
    using: WordTable | TextModel,
    output: str = "translation",
) -> DataFrame:
    """Add the translation, and ``<output>_status``: ``no_text``, ``same``, ``translated`` or ``unsupported``.

    ``using`` is a ``glossary_table``, or a model that takes texts, source languages and target languages and
    returns ``None`` for an unsupported pair. Texts already in the target language are not sent to the model.
    If a model call fails, the status is ``failed`` and ``<output>_error`` holds the error message.
    """
    prepared_df = df.withColumns({"_source": source, "_target": target})
    args = (quoted(text), "_source", "_target")
    status_col = f"{output}_status"
    if isinstance(using, TextModel):
        text_to_translate = expr(f"if(_source != _target, {quoted(text)}, null)")
        translated_df = with_model_result(
            prepared_df,
            using,
            [text_to_translate, "_source", "_target"],
            output,
            "string",
        )
        default_status = expr(_status(*args, f"{quoted(output)} is not null"))
        output_cols = {
            output: expr(f"if(_source = _target, {quoted(text)}, {quoted(output)})"),
            status_col: when(isnotnull(quoted(f"{output}_error")), "failed").otherwise(
                default_status
            ),
        }
        return translated_df.withColumns(output_cols).drop("_source", "_target")
    pair_key = _pair("_source", "_target")

    def build_columns(term_for: Lookup) -> dict[str, str]:
        return {
            output: translation(*args, term_for),
            status_col: _status(*args, f"{term_for(pair_key)} is not null"),
        }

    return using.evaluate(prepared_df, keys(*args), build_columns).drop(
        "_source", "_target"
    )


def missing_terms(
    df: DataFrame, text: str, lang: str, glossary: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` missing words for each source language in the glossary, ranked by document frequency."""
    known_terms_df = glossary.selectExpr("source_lang", "source_term as word")
    frequency_window = Window.partitionBy("source_lang").orderBy(
        desc("n_texts"), "word"
    )
    return (
        df.withColumn("source_lang", col(lang))
        .join(
            broadcast_if_small(known_terms_df.select("source_lang")),
            "source_lang",
            "left_semi",
        )
        .selectExpr(
            "source_lang", f"explode(array_distinct({words(quoted(text))})) as word"
        )
        .groupBy("source_lang", "word")
        .agg(expr("count(*) as n_texts"))
        .join(known_terms_df, ["source_lang", "word"], "left_anti")
        .select(
            "source_lang",
            row_number().over(frequency_window).alias("word_rank"),
            "word",
            "n_texts",
        )
        .filter(col("word_rank") <= top_n)
    )
