"""Builders for small test corpora. All texts are synthetic."""

import random

from matinee.sources.inputs import create_literal_df

# Internal and output column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "digest",
    "node",
    "result",
    "rank",
    "group",
    "count",
    "score",
    "`a.b`",
    "`the end`",
)


def random_words(seed, n_words, vocab_size=5_000):
    """Generate a seeded list of random words."""
    randrange = random.Random(seed).randrange
    return [f"w{randrange(vocab_size)}" for _ in range(n_words)]


def replace_random_words(words, seed, n_edits):
    """Return a copy of ``words`` with new words at ``n_edits`` random positions."""
    edit_indices = random.Random(seed).sample(range(len(words)), n_edits)
    return [
        f"x{seed}y{index}" if index in edit_indices else word
        for index, word in enumerate(words)
    ]


def documents(spark, rows, clashing=False):
    """Build a DataFrame of ``doc_id`` and ``text``, joining word lists with spaces."""
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    docs_df = create_literal_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs_df.selectExpr(
        "*", *(f"'other' as {name}" for name in CONFLICTING_COLUMN_NAMES if clashing)
    )


def edge_case_rows():
    """Return rows with null, empty, blank, very long and duplicate texts, including null and duplicate IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n"),
        (904, "?!"),
        (905, random_words("long", 60_000)),
        (906, "y" * 20_000),
        (907, random_words("twice", 50)),
        (907, random_words("twice", 50)),
        (907, random_words("same id", 50)),
        (None, random_words("unnamed", 50)),
        (None, None),
    ]


def as_text(text):
    return " ".join(text) if isinstance(text, list) else text or ""


def sort_null_safe(rows):
    """Return the rows as tuples, sorted by ``repr`` so that nulls do not break comparisons."""
    return sorted(map(tuple, rows), key=repr)
