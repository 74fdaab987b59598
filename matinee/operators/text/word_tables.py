"""Word lookup tables, such as glossaries, for use inside SQL expressions."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matinee.operators.distribution import lookup_join

MAX_LITERAL_ENTRIES = 50_000

Lookup = Callable[[str], str]
"""Maps a SQL expression for a key to a SQL expression for its value, which is null for an unknown key."""


def literal_lookup(entries: Mapping[str, object], value_type: str) -> Lookup:
    """Build a lookup that is embedded in the query plan as a literal.

    Spark map lookups are linear scans, so the entries are hash-bucketed into many small maps. They are
    encoded as a binary literal, so the data can never be interpreted as SQL.
    """
    buckets = [{} for _ in range(len(entries) // 2 + 1)]
    for key, value in sorted(entries.items()):
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    table = f"from_json(string(x'{json.dumps(buckets).encode().hex()}'), 'array<map<string, {value_type}>>')"
    return lambda key: f"{table}[crc32(binary({key})) % {len(buckets)}][{key}]"


class WordTable:
    """A lookup table with ``key`` and ``value`` columns. Rows that share a key must be exact duplicates."""

    def __init__(self, entries: DataFrame):
        self.entries = entries

    @cached_property
    def literal(self) -> Lookup | None:
        """A literal lookup that avoids a join, or ``None`` if the table has more than ``MAX_LITERAL_ENTRIES`` rows."""
        collected = (
            self.entries.select("key", "value").limit(MAX_LITERAL_ENTRIES + 1).toArrow()
        )
        if len(collected) > MAX_LITERAL_ENTRIES:
            return None
        return literal_lookup(
            dict(zip(*collected.to_pydict().values())),
            dict(self.entries.dtypes)["value"],
        )

    def evaluate(
        self,
        rows: DataFrame,
        keys: str,
        build_columns: Callable[[Lookup], Mapping[str, str]],
    ) -> DataFrame:
        """Add the columns defined by ``build_columns``, which takes a lookup and returns SQL by column name.

        ``keys`` is SQL for the array of all keys that a row looks up. A table too large for a literal is joined
        on those keys to build a per-row map.
        """
        lookup = self.literal or (lambda key: f"_entries[{key}]")
        prepared_df = rows if self.literal else self._with_own_entries(rows, keys)
        return prepared_df.withColumns(
            {name: expr(sql) for name, sql in build_columns(lookup).items()}
        ).drop("_entries")

    def _with_own_entries(self, rows: DataFrame, keys: str) -> DataFrame:
        hashed_df = rows.withColumn("_digest", expr(f"sha2(to_json({keys}), 256)"))
        keys_df = hashed_df.selectExpr("_digest", f"explode({keys}) as key").distinct()
        matched_df = lookup_join(keys_df, self.entries.distinct(), ["key"]).filter(
            "value is not null"
        )
        maps_df = matched_df.groupBy("_digest").agg(
            expr("map_from_entries(collect_list(struct(key, value))) as _entries")
        )
        return lookup_join(hashed_df, maps_df, ["_digest"]).select(
            *rows.columns, "_entries"
        )
