"""String expressions."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, ilike, lit, replace, when


def replace_text(text: Column | str, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old``."""
    return replace(text, lit(old), lit(new))


def unquote(key: Column | str) -> Column:
    """Remove the double quotes from a stored series key."""
    return replace_text(key, '"', "")


def matches_pattern(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches a case-insensitive LIKE pattern.

    ``%`` matches zero or more characters and ``_`` matches one. Everything else is literal, including backslashes.
    """
    return ilike(text, lit(pattern.replace("\\", "\\\\")))


def map_to_label(
    value: Column, labels: Mapping[object, object], default: object = None
) -> Column:
    """Look up ``value`` in ``labels``, falling back to ``default``. A key of ``None`` matches null."""
    result = lit(default)
    for key, label in reversed(labels.items()):
        result = when(value.eqNullSafe(key), lit(label)).otherwise(result)
    return result


def fill_template(template: str, **fields: Column) -> Column:
    """Replace each ``{name}`` with the given expression or the column of that name. Return null if any is null.

    The parts are concatenated, so braces and percent signs in the data are never interpreted as placeholders.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is not None:
            parts.append((fields[name] if name in fields else col(name)).cast("string"))
    return concat(*parts)
