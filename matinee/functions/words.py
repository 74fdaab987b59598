"""SQL expressions for word and sentence tokenization."""

from __future__ import annotations

from matinee.functions.sql import is_one_of

LETTER = r"[\p{L}\p{M}]"
APOSTROPHE = r"[\x27’]"
SENTENCE_BREAK = r"(?U)(?<=[.!?])\s+"
_SUFFIXES = ("ing", "ed", "es", "e", "s")

# English, French, German and Spanish stop words. Single letters come from splitting words at apostrophes.
STOP_WORDS = frozenset("""
    a about after again all also am an and any are as at be been before but by can could d did didn do does don
    during for from had has have he her here him his honestly how i if in into is isn it its just ll m many me
    more most much my no not of on only or our out over quite rather re really s say she simply so some t than
    that the their them then there these they this those through to too until up us ve very was wasn we were
    what when where which while who whom whose why will with would you your
    à ai au aux avec avons ce dans de des du elle en est et étaient était il j je l la le les ma mais mon n ne
    nous pas plutôt pour qu que qui se sur très un une vraiment
    aber auf das dem den der die ein eine es für ich im ist mein mit nicht sehr und von war waren wir wirklich zu
    al con del el era fue las lo los mi muy para pero por realmente una y yo
    """.split())


def words(text: str, min_length: int = 1) -> str:
    """Extract lowercase words in order. A word is a maximal run of letters and combining marks."""
    return f"regexp_extract_all(lower({text}), r'{LETTER}{{{min_length},}}+', 0)"


def content_words(text: str) -> str:
    """Extract the distinct words, excluding stop words."""
    return f"array_distinct(filter({words(text)}, _word -> not {is_one_of('_word', STOP_WORDS)}))"


def stem(word: str) -> str:
    """Strip a common English suffix from a lowercase word: "seats", "seated" and "seating" all become "seat"."""
    cases = (
        f"when endswith({word}, '{suffix}') then left({word}, length({word}) - {len(suffix)})"
        for suffix in _SUFFIXES
    )
    skip_stemming = f"length({word}) < 5 or endswith({word}, 'ss')"
    return f"case when {skip_stemming} then {word} {' '.join(cases)} else {word} end"


def has_letter(text: str) -> str:
    """Check whether the text contains a letter in any script."""
    return rf"{text} rlike r'\p{{L}}'"


def split_sentences(text: str) -> str:
    """Split the text on whitespace that follows a full stop, exclamation mark or question mark."""
    return f"split({text}, r'{SENTENCE_BREAK}')"
