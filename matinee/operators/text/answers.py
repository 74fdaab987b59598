"""English question answering based on term overlap between the question and each sentence of a text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from matinee.functions.sql import is_one_of, let, quoted
from matinee.functions.words import (
    LETTER,
    SENTENCE_BREAK,
    STOP_WORDS,
    content_words,
    split_sentences,
    stem,
    words,
)
from matinee.operators.text import sentiment
from matinee.operators.text.models import TextModel, with_model_result
from matinee.operators.text.word_tables import literal_lookup

ANSWER_TYPE = "struct<answer: string, score: double>"
YES_NO_TYPE = "struct<answer: string, confidence: double, evidence: string>"

# Irregular verb forms and common synonyms, which often differ between a question and its answer.
_WORD_FORMS = """
    bring|brought buy|bought choose|chose|chosen|pick|select come|came drink|drank eat|ate feel|felt find|found get|got
    give|gave|given go|went|gone hear|heard leave|left make|made meet|met pay|paid see|saw|seen|watch sell|sold
    sit|sat spend|spent stand|stood take|took|taken tell|told think|thought write|wrote|written
    book|novel film|movie queue|line
""".split()
_WORD_FORMS_LOOKUP = literal_lookup(
    {form: forms for forms in _WORD_FORMS for form in forms.split("|")}, "string"
)

# Question terms that refer to the author or the overall visit rather than a specific topic in the text.
_GENERIC_VISIT_TERMS = """
    author writer customer guest visitor person review overall visit visited experience come came go gone went
""".split()

_MIN_OVERLAP = 0.5
# A factual statement has the same weight as two sentiment words.
_STATEMENT_WEIGHT = 4
_NUMBER_QUESTION_PATTERN = r"(?i)\bhow (many|much|long|old|often)\b"
_NAME_QUESTION_PATTERN = r"(?i)\b(called|named?|titled?)\b"
# Capitalized words in the middle of an English sentence.
_NAME_PATTERN = r"(?<=[a-z] )\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){0,8}"
# The noun that the question asks about, as in "which row" or "how many minutes".
_KEY_NOUN_PATTERN = rf"\b(?:which|what|whose|how many|how much) ({LETTER}++)"
# Whitespace, punctuation and lowercase stop words to trim from both ends of an answer.
_FILLER_PATTERN = rf"(?:[\s.,;:!?]{{1,8}}+|\b(?:{'|'.join(sorted(word for word in STOP_WORDS if len(word) > 1))})\b){{1,8}}"


def _mentions(terms: str) -> str:
    """Build SQL for a regex that matches any form of the terms and captures the stem as group 1."""
    term_forms = let(
        f"coalesce({_WORD_FORMS_LOOKUP('_term')}, {_WORD_FORMS_LOOKUP('_stem')}, _stem)",
        _stem=stem("_term"),
    )
    forms = f"transform({terms}, _term -> {term_forms})"
    return f"r'(?iu)(?<!{LETTER})(' || array_join({forms}, '|') || r')(?:e|e?s|e?d|.?ing)?(?!{LETTER})'"


def _term_overlap(passage: str, terms: str, terms_pattern: str) -> str:
    """Build SQL for the fraction of the terms that appear in a passage."""
    matched_terms = (
        f"array_distinct(regexp_extract_all(lower({passage}), {terms_pattern}, 1))"
    )
    return f"least(size({matched_terms}) / greatest(size({terms}), 1), 1d)"


def _extract_answer_span(sentence: str, question: str, terms_pattern: str) -> str:
    """Build SQL for the span that adds information not in the question, falling back to the whole sentence."""
    has_number = "_piece rlike '[0-9]'"
    sort_key = f"""struct(
        {has_number} or size({content_words("_piece")}) > 0 as informs,
        {has_number} and {question} rlike r'{_NUMBER_QUESTION_PATTERN}' as fits,
        _at > 0 and _at < size(_pieces) - 1 as is_enclosed,
        _at as place,
        _piece as piece)"""
    return let(
        f"if(_chosen.informs, regexp_replace(_chosen.piece, r'(?U)^{_FILLER_PATTERN}|{_FILLER_PATTERN}\\z', ''), {sentence})",
        _pieces=f"split({sentence}, {terms_pattern})",
        _chosen=f"array_max(transform(_pieces, (_piece, _at) -> {sort_key}))",
    )


def answer(text: str, question: str) -> str:
    """Build SQL to extract an answer from the first sentence with the highest term overlap; null unless over 0.5.

    The question's key noun, if any, has the same weight as all terms combined. If the question asks for a name and no
    sentence qualifies, but the text mentions the subject, fall back to the first name in the text with a score of 0.5.
    """
    overlap = _term_overlap("_sentence", "_asked", "_mentions")
    score = f"if(_key is null, {overlap}, ({overlap} + int(_sentence rlike _key)) / 2)"
    key_nouns = content_words(
        f"regexp_extract(lower({question}), r'{_KEY_NOUN_PATTERN}')"
    )
    candidate = f"struct({score} as score, -_at as earliness, _sentence as sentence)"
    best_answer = f"struct({_extract_answer_span('_best.sentence', question, '_mentions')} as answer, _best.score as score)"
    subject_terms = (
        f"filter(_asked, _term -> not _term rlike r'{_NAME_QUESTION_PATTERN}')"
    )
    is_name_question = "size(_things) > 0 and size(_things) < size(_asked)"
    has_name_answer = f"{is_name_question} and _name != '' and {text} rlike _thing and not _name rlike _thing"
    name_fallback = let(
        f"if({has_name_answer}, struct(_name as answer, {_MIN_OVERLAP}d as score), null)",
        _things=subject_terms,
        _thing=_mentions("_things"),
        _name=f"regexp_extract({text}, r'{_NAME_PATTERN}', 0)",
    )
    from_best_sentence = let(
        f"cast(if(_best.score > {_MIN_OVERLAP}, {best_answer}, {name_fallback}) as {ANSWER_TYPE})",
        _key=let(
            f"if(size(_nouns) > 0, {_mentions('_nouns')}, null)", _nouns=key_nouns
        ),
        _best=f"array_max(transform({split_sentences(text)}, (_sentence, _at) -> {candidate}))",
    )
    return let(
        f"if(size(_asked) > 0 and {text} rlike _mentions, {from_best_sentence}, null)",
        _asked=content_words(question),
        _mentions=_mentions("_asked"),
    )


def yes_no(text: str, question: str) -> str:
    """Build SQL that answers ``yes``, ``no`` or ``unknown`` from the clauses that mention the question's topic.

    If the question has a sentiment word ("Was the seat comfortable?"), the answer depends on whether the clauses
    have the same polarity. Otherwise ("Did they want a refund?"), it depends on whether they are negated.
    """
    lookup_weight = sentiment.BUILT_IN_LOOKUP
    is_topic = f"{lookup_weight('_term')} is null and not {is_one_of('_term', _GENERIC_VISIT_TERMS)}"
    clauses = rf"split({text}, r'{SENTENCE_BREAK}|(?i),? but ')"
    overlap = _term_overlap("_clause", "_asked", "_mentions")
    # Any topic overlap is enough if the clause contains one of the question's sentiment words.
    min_overlap = (
        f"if(arrays_overlap({words('_clause')}, _opinions), 0, {_MIN_OVERLAP})"
    )
    is_relevant = f"not endswith(_clause, '?') and (size(_asked) = 0 or {overlap} > {min_overlap})"
    is_negated = f"exists({sentiment.tokens('_clause')}, _token -> {is_one_of('_token', sentiment.NEGATIONS)})"
    factual_support = f"if({is_negated}, -1, 1) * {_STATEMENT_WEIGHT}d"
    support = f"if(_slant = 0, {factual_support}, _slant * {sentiment.valence('_clause', lookup_weight)})"
    agreement = "struct(_one * _balance as agreement, _clause as clause)"
    best_evidence = (
        f"array_max(zip_with(_support, _clauses, (_one, _clause) -> {agreement}))"
    )
    verdict = f"""struct(
        case when _balance > 0 then 'yes' when _balance < 0 then 'no' else 'unknown' end as answer,
        abs(_balance) as confidence,
        if(_balance = 0, null, {best_evidence}.clause) as evidence)"""
    return let(
        f"if(_balance is null or _slant is null, null, cast({verdict} as {YES_NO_TYPE}))",
        _slant=f"sign({sentiment.valence(question, lookup_weight)})",
        _opinions=f"filter({content_words(question)}, _term -> {lookup_weight('_term')} is not null)",
        _asked=f"filter({content_words(question)}, _term -> {is_topic})",
        _mentions=_mentions("_asked"),
        _clauses=f"filter({clauses}, _clause -> {is_relevant})",
        _support=f"transform(_clauses, _clause -> {support})",
        _balance=sentiment.normalize_valence(
            "aggregate(_support, 0d, (_sum, _one) -> _sum + _one)"
        ),
    )


def with_answer(
    df: DataFrame,
    text: str,
    question: Column,
    model: TextModel | None = None,
    output: str = "answer",
) -> DataFrame:
    """Add a struct of a verbatim ``answer`` and its ``score`` from 0 to 1, or null if no answer is found.

    A custom model takes texts and questions and returns these structs as dicts, or ``None``.
    """
    if model is not None:
        return with_model_result(df, model, [text, question], output, ANSWER_TYPE)
    with_question = df.withColumn("_question", question)
    return with_question.withColumn(
        output, expr(answer(quoted(text), "_question"))
    ).drop("_question")


def with_yes_no(
    df: DataFrame,
    text: str,
    question: Column,
    model: TextModel | None = None,
    output: str = "verdict",
) -> DataFrame:
    """Add a struct of the ``answer``, its ``confidence`` from 0 to 1, and the best supporting clause as ``evidence``.

    A custom model takes texts and questions and returns these structs as dicts.
    """
    if model is not None:
        return with_model_result(df, model, [text, question], output, YES_NO_TYPE)
    with_question = df.withColumn("_question", question)
    return with_question.withColumn(
        output, expr(yes_no(quoted(text), "_question"))
    ).drop("_question")
