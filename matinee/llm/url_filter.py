"""URL filtering with static rules and a learnt tree of path templates.

Each host has a tree with one level per path segment. Variable segments become wildcards, sibling branches with
similar label distributions are merged, and a template is rejected if almost all its labelled pages are bad. This
lets labels from fetched pages classify unfetched URLs. The trees for all hosts are built together, one level at a
time, from aggregated counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    format_string,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    try_divide,
    when,
)

from matinee.llm.documents import ascii_lower, text_or_empty, unpack_rows
from matinee.llm.scratch import Store, scratch_tables, materialize
from matinee.operators.distribution import lookup_join

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_NUMBER_OR_HEX_ID = "[0-9a-f]{8}[-0-9a-f]*|[0-9]+"
_COUNT_COLUMNS = ("n_pages", "n_labelled", "n_bad")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule that matches URLs by host (including subdomains) and path prefix."""

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is allow or block, not {self.verdict!r}.")

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring path templates."""

    min_pages: int = 3
    """A segment with fewer pages than this at its position in the tree becomes a wildcard."""
    max_depth: int = 8
    """Segments beyond this depth are collapsed into the wildcard ``**``."""
    chi_square: float = 3.84
    """Critical value above which a branch is not merged with its siblings. 3.84 is the 5% significance level."""
    prior_pages: float = 2.0
    """Pseudo-count used to smooth purity towards the bad-page rate of all labelled pages."""
    reject_from: float = 0.8
    """Smoothed bad-page rate at or above which a template is rejected."""


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule. Ties go to the first rule listed."""
    matches = [
        when(
            rule.fits(col("host"), col("path")),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _assign_branch_names(
    level_paths: DataFrame, settings: TreeSettings, store: Store
) -> DataFrame:
    """Assign each static segment its branch ``name``: the segment itself, or ``{first,...}`` if merged.

    Mostly bad and mostly good siblings are pooled separately. A branch is merged unless a chi-square test shows it
    differs from the rest of its pool. Unlabelled branches cannot be tested and are left unmerged.
    """
    segment_counts = (
        level_paths.filter("segment != '*'")
        .groupBy("host", "template", "segment")
        .agg(*_sums())
    )
    is_mostly_bad = when(col("n_labelled") > 0, 2 * col("n_bad") > col("n_labelled"))
    branches = store(
        segment_counts.filter(col("n_pages") >= settings.min_pages).withColumn(
            "side", is_mostly_bad
        )
    )
    pools = branches.groupBy("host", "template", "side").agg(
        F.sum("n_labelled").alias("pool_size"),
        try_divide(F.sum("n_bad"), F.sum("n_labelled")).alias("rate"),
        F.min("segment").alias("first"),
    )
    variance = expr(
        "n_labelled * rate * (1 - rate) * (1 - try_divide(n_labelled, pool_size))"
    )
    is_similar = (
        expr("pow(n_bad - n_labelled * rate, 2)") <= settings.chi_square * variance
    )
    merged_name = when(
        is_similar & expr("pool_size > n_labelled"), format_string("{%s,...}", "first")
    )
    joined = branches.join(store(pools), ["host", "template", "side"], "left")
    return store(
        joined.select(
            "host",
            "template",
            "segment",
            merged_name.otherwise(col("segment")).alias("name"),
        )
    )


def _build_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Compute ``template``, ``purity`` and ``rejected`` for each ``host`` and normalised path (``shape``)."""
    segments = split("shape", "/")
    with scratch_tables(shapes.sparkSession) as store:
        paths = store(shapes.withColumn("template", lit("")))
        depth, prior = paths.agg(
            F.max(size(segments) - 1), try_divide(F.sum("n_bad"), F.sum("n_labelled"))
        ).first()
        for level in range(1, min(depth or 0, settings.max_depth) + 1):
            level_paths = paths.withColumn("segment", get(segments, level))
            joined = level_paths.join(
                _assign_branch_names(level_paths, settings, store),
                ["host", "template", "segment"],
                "left",
            )
            extended_template = expr(
                "if(segment is null, template, template || '/' || coalesce(name, '*'))"
            )
            paths = store(
                joined.withColumn("template", extended_template).drop("segment", "name")
            )
        suffix = when(size(segments) - 1 > settings.max_depth, "/**").otherwise("")
        paths = paths.withColumn("template", concat("template", suffix))
        purity = (col("n_bad") + settings.prior_pages * (prior or 0.0)) / (
            col("n_labelled") + settings.prior_pages
        )
        rejected = (col("n_labelled") > 0) & (purity >= settings.reject_from)
        totals = store(paths.groupBy("host", "template").agg(*_sums()))
        with_totals = paths.drop(*_COUNT_COLUMNS).join(totals, ["host", "template"])
        return materialize(
            with_totals.select(
                "host",
                "shape",
                "template",
                purity.alias("purity"),
                rejected.alias("rejected"),
            )
        )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` to every row.

    ``is_bad`` is the page label, or null for unlabelled pages. The longest matching rule determines the verdict.
    If no rule matches, the verdict is block for a rejected template and allow otherwise; unlabelled templates are
    never rejected. A URL that is null or has no ``://`` gets an empty host and path. Rows are not deduplicated.
    """
    host, path = (
        regexp_extract(text_or_empty(url_column), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    urls = pages.select(
        struct("*").alias("row"),
        ascii_lower(host).alias("host"),
        path.alias("path"),
        is_bad.alias("is_bad"),
    ).withColumn("shape", regexp_replace("path", _NUMBER_OR_HEX_ID, "*"))
    shapes = urls.groupBy("host", "shape").agg(
        count("*").alias("n_pages"),
        count("is_bad").alias("n_labelled"),
        count_if("is_bad").alias("n_bad"),
    )
    matched_rule = _match_longest_rule(rules)
    new_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": matched_rule["rule"],
        "verdict": coalesce(
            matched_rule["verdict"], when(col("rejected"), "block").otherwise("allow")
        ),
        "template": col("template"),
        "purity": col("purity"),
    }
    return unpack_rows(
        lookup_join(urls, _build_templates(shapes, settings), ["host", "shape"]),
        new_columns,
    )
