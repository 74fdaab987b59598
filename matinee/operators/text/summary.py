"""Extractive summarization that selects the sentences with the best keyword coverage.

Keywords are weighted by sentence frequency (Luhn 1958), with a boost for opinion words (Edmundson 1969).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matinee.functions.sql import let, quoted, value_counts
from matinee.functions.words import content_words, words
from matinee.operators.text.models import TextModel, with_model_result
from matinee.operators.text.sentiment import BUILT_IN_LOOKUP

MAX_SENTENCES = 3
_SENTENCES_PER_PICK = 3
_MAX_KEYWORDS = 12
_MIN_WORDS = 3
# Subtracted from every keyword's weight, so that neutral words occurring only once do little more than break ties.
_FIRST_MENTION = 0.875

# Matches a sentence, or about 200 characters of text with no sentence-ending punctuation.
_PASSAGE_PATTERN = r"(?sU)(?=\S)(?:.{0,200}?[.!?](?!\S)|.{0,200}\S++)"


def summary(text: str, max_sentences: int = MAX_SENTENCES) -> str:
    """Return SQL that selects about a third of the sentences, up to ``max_sentences``, in their original order.

    Sentences are selected greedily by the total weight of their uncovered keywords, to avoid redundancy.
    Falls back to the full text if the summary would have fewer than three words.
    """
    # The accumulator, _so_far, holds the selected sentence indices (picked) and the uncovered keywords (open).
    score = "aggregate(_so_far.open, 0d, (_sum, _key) -> _sum + if(array_contains(_own, _key.item), _key.weight, 0))"
    select_next = let(
        "struct(_so_far.picked || array(_best) as picked, "
        "filter(_so_far.open, _key -> not array_contains(_terms[_best], _key.item)) as open)",
        _best=f"-array_max(transform(_terms, (_own, _at) -> struct({score} as worth, -_at as earliness))).earliness",
    )
    n_selected = (
        f"least({int(max_sentences)}, ceil(size(_passages) / {_SENTENCES_PER_PICK}))"
    )
    weight = f"_term.n * (1 + coalesce(abs({BUILT_IN_LOOKUP('_term.item')}), 0)) - {_FIRST_MENTION}d"
    weighted = f"transform({value_counts('flatten(_terms)')}, _term -> struct({weight} as weight, _term.item as item))"
    keywords = f"slice(sort_array({weighted}, false), 1, {_MAX_KEYWORDS})"
    initial_state = f"struct(cast(array() as array<int>) as picked, {keywords} as open)"
    summary_sql = let(
        f"if(size({words('_extract')}) < {_MIN_WORDS}, array_join(_passages, ' '), _extract)",
        _terms=f"transform(_passages, _passage -> {content_words('_passage')})",
        _picked=f"aggregate(sequence(1, {n_selected}), {initial_state}, (_so_far, _turn) -> {select_next}).picked",
        _extract="array_join(filter(_passages, (_passage, _at) -> array_contains(_picked, _at)), ' ')",
    )
    return let(
        f"if(size(_passages) > 1, {summary_sql}, array_join(_passages, ' '))",
        _passages=f"regexp_extract_all({text}, r'{_PASSAGE_PATTERN}', 0)",
    )


def with_summary(
    df: DataFrame, text: str, using: TextModel | None = None, output: str = "summary"
) -> DataFrame:
    """Add a summary of the full text, or null if the text is null. A model must take texts and return summaries."""
    if using is not None:
        return with_model_result(df, using, [text], output, "string")
    return df.withColumn(output, expr(summary(quoted(text))))
