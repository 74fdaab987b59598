"""Helpers for composing SQL expression strings.

Text functions are written as SQL so that one definition serves both the DataFrame API and ``create function``.
Variables bound inside an expression start with an underscore to avoid collisions with the caller's columns.
"""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def let(body: str, **bindings: str) -> str:
    """Evaluate each binding once, in order, and then ``body``. SQL expressions have no other way to bind variables."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def is_one_of(word: str, choices: Iterable[str]) -> str:
    """Build an ``in`` predicate over a fixed list of plain words. Spark optimizes the list into a hash set."""
    return f"{word} in ({', '.join(map(repr, sorted(choices)))})"


def value_counts(items: str) -> str:
    """Return a struct of each distinct ``item`` in an array and its count ``n``. Sorting keeps large arrays fast."""
    run_struct = (
        "struct(get(_starts, _run + 1) - _start as n, get(_sorted, _start) as item)"
    )
    return let(
        f"filter(transform(_starts, (_start, _run) -> {run_struct}), _one -> _one.n > 0)",
        _sorted=f"sort_array({items})",
        _starts="filter(sequence(0, size(_sorted)), _at -> not get(_sorted, _at) <=> get(_sorted, _at - 1))",
    )
