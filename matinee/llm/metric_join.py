"""Exact metric-space similarity join of sets under Jaccard distance (Jacox and Samet 2008).

Each region is joined by selecting pivots and comparing every member with them. This finds all edges (similar pairs)
of the pivots, which are then removed. Each remaining member is assigned to the Voronoi cell of its nearest pivot, or
to an outer cell if no pivot is close. It is also replicated to any earlier cell that the triangle inequality cannot
rule out, and each cell is joined recursively. Regions too large for one task are split across tasks; the rest are
joined within a task.

When only connected components are needed, members known to be connected share a ``label``. Pivots are selected from
outside the most frequent label, and a region with a single label is finished. A near-duplicate cluster therefore
costs about one comparison with the pivots per member. If pivoting does not shrink a large region, it falls back to
an exact block nested loop join over tiles of two blocks each, at a cost of non-core blocks times total blocks.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from matinee.llm.scratch import Store
from matinee.llm.words import counts_to_offsets

_CELL_RADIUS = 0.5
_ROUNDING_TOLERANCE = 1e-9
_EDGE_SCHEMA = "node long, other long, similarity double"


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold and partitioning settings. Only ``threshold`` affects the connected components."""

    threshold: float = 0.8
    n_pivots: int = 32
    block_sets: int = 128
    block_shingles: int = 2**18
    """A task processes about two blocks at a time, each up to ``block_sets`` sets and ``block_shingles`` shingles."""

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 1 <= self.n_pivots <= 64):
            raise ValueError(
                "The threshold must be above 0 and at most 1, with 1 to 64 pivots."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


def _intersection_sizes(sets: pa.ListArray, pivots: pa.ListArray) -> np.ndarray:
    """Compute the intersection size of each set with each pivot. Requires non-empty sets and at most 64 pivots."""
    vocabulary, inverse_indices = np.unique(
        pivots.flatten().to_numpy(), return_inverse=True
    )
    pivot_bitmasks = np.zeros(len(vocabulary), "<u8")
    np.add.at(
        pivot_bitmasks,
        inverse_indices,
        np.repeat(1 << np.arange(len(pivots), dtype=np.uint64), pivots.value_lengths()),
    )
    shingles = sets.flatten().to_numpy()
    vocab_indices = np.minimum(
        np.searchsorted(vocabulary, shingles), len(vocabulary) - 1
    )
    bitmasks = pivot_bitmasks[vocab_indices] * (vocabulary[vocab_indices] == shingles)
    starts = counts_to_offsets(sets.value_lengths())[:-1]
    return np.stack(
        [np.add.reduceat(bitmasks >> bit & 1, starts) for bit in range(len(pivots))],
        axis=1,
    ).astype(np.int64)


def assign_voronoi_cells(
    distances: np.ndarray, pivot_distances: np.ndarray, max_distance: float
) -> np.ndarray:
    """Return a boolean (member, cell) matrix in which any two members within ``max_distance`` share a cell.

    Only well-separated pivots get a cell, so that dense clusters are not split. If x is in the cell of p and y is
    within ``max_distance`` of x, then y is within the cell radius plus ``max_distance`` of p, and at most
    ``2 * max_distance`` further from p than from its own nearest pivot. These bounds define the cell's replication
    window.
    """
    centres = []
    for pivot, row in enumerate(pivot_distances):
        if (row[centres] > _CELL_RADIUS).all():
            centres.append(pivot)
    distances = distances[:, centres]
    nearest_distance = distances.min(axis=1, keepdims=True)
    primary_cell = np.where(
        nearest_distance <= _CELL_RADIUS,
        distances.argmin(axis=1, keepdims=True),
        len(centres),
    )
    in_window = (
        distances
        <= np.minimum(nearest_distance + 2 * max_distance, _CELL_RADIUS + max_distance)
        + _ROUNDING_TOLERANCE
    )
    cells = primary_cell == np.arange(len(centres) + 1)
    cells[:, :-1] |= in_window & (primary_cell > np.arange(len(centres)))
    return cells


class _Region:
    """In-memory join state for one task: sets in pivot priority order, their labels and the edges found so far."""

    def __init__(self, rows: pa.Table, settings: JoinSettings, every_link: bool):
        self.settings = settings
        self.every_link = every_link
        self.sets = rows["shingles"].combine_chunks()
        self.sizes = self.sets.value_lengths().to_numpy().astype(np.int64)
        self.nodes = rows["node"].to_numpy()
        self.labels = rows["label"].to_numpy().copy()
        self.links: list[tuple[int, int, float]] = []

    def _link(
        self,
        pivot: int,
        pivots: np.ndarray,
        matches: np.ndarray,
        similarities: np.ndarray,
    ) -> None:
        """Add one edge from the pivot to each other label in ``matches``, and merge labels unless ``every_link``."""
        labels, first_indices = np.unique(self.labels[matches], return_index=True)
        for index in first_indices[labels != self.labels[pivot]]:
            self.links.append((matches[index], pivot, similarities[index]))
        if not self.every_link:
            merge_mask = np.isin(self.labels, labels)
            self.labels[merge_mask] = self.labels[pivots[merge_mask[pivots]][0]]

    def split(self, members: np.ndarray, is_pivot: np.ndarray) -> np.ndarray:
        """Record the pivots' edges and return the ``assign_voronoi_cells`` matrix, with pivots in no cell."""
        pivots = members[is_pivot]
        intersections = _intersection_sizes(
            self.sets.take(members), self.sets.take(pivots)
        )
        unions = self.sizes[members, None] + self.sizes[pivots] - intersections
        numerator, denominator = self.settings.ratio
        similarities = intersections / unions
        match_matrix = denominator * intersections >= numerator * unions
        for pivot, is_match, pivot_similarities in zip(
            pivots, match_matrix.T, similarities.T
        ):
            self._link(pivot, pivots, members[is_match], pivot_similarities[is_match])
        return (
            assign_voronoi_cells(
                1 - similarities,
                1 - similarities[is_pivot],
                1 - numerator / denominator,
            )
            & ~is_pivot[:, None]
        )

    def join(self) -> None:
        """Partition the region repeatedly until every cell has a single label."""
        pending = [np.arange(len(self.nodes))]
        while pending:
            members = pending.pop()
            labels, counts = np.unique(self.labels[members], return_counts=True)
            if len(labels) < 2:
                continue
            is_candidate = (self.labels[members] != labels[counts.argmax()]) | (
                counts.max() == 1
            )
            is_pivot = is_candidate & (
                np.cumsum(is_candidate) <= self.settings.n_pivots
            )
            cells = self.split(members, is_pivot)
            reduces_cost = (cells.sum(axis=0) ** 2).sum() < (~is_pivot).sum() ** 2
            pending += [
                members[cell] for cell in (cells.T if reduces_cost else [~is_pivot])
            ]


def _plan_regions(rows: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each unfinished region's most frequent (``core``) label, block counts and whether to split it."""
    size = col("n_shingles")
    block_fraction = greatest(
        size / settings.block_shingles, lit(1 / settings.block_sets)
    )
    label_stats_df = rows.groupBy("region", "label").agg(
        count("*").alias("n_sets"),
        F.sum(least(block_fraction, lit(1.0))).alias("blocks"),
        F.min(size).alias("smallest"),
        F.max(size).alias("largest"),
        F.min("work_before").alias("work_before"),
    )
    core_stats = F.max(when(col("n_sets") > 1, struct("n_sets", "label", "blocks")))
    region_stats_df = label_stats_df.groupBy("region").agg(
        count("*").alias("n_labels"),
        core_stats["label"].alias("core"),
        ceil(coalesce(core_stats["blocks"], lit(0))).alias("core_blocks"),
        ceil(F.sum("blocks") - coalesce(core_stats["blocks"], lit(0))).alias(
            "loose_blocks"
        ),
        F.min("smallest").alias("smallest"),
        ceil(settings.block_shingles / F.max("largest")).alias("pivots_that_fit"),
        F.min("work_before").alias("work_before"),
    )
    return region_stats_df.filter("n_labels > 1").selectExpr(
        "* except (n_labels, work_before)",
        "core_blocks + loose_blocks as n_blocks",
        "double(n_blocks) * loose_blocks as work",
        "n_blocks > 2 and 2 * work <= work_before as is_split",
    )


def _node_block_id(n_blocks_column: str) -> Column:
    return pmod(xxhash64("region", "node"), col(n_blocks_column))


def _join_tiles(rows: DataFrame, settings: JoinSettings, every_link: bool) -> DataFrame:
    """Find edges in regions that are not split further. Each non-core block is paired with every block in one tile."""
    is_core = col("label").eqNullSafe(col("core"))
    block = when(
        is_core, col("loose_blocks") + _node_block_id("core_blocks")
    ).otherwise(_node_block_id("loose_blocks"))
    n_tiles = when(is_core, col("loose_blocks")).otherwise(col("n_blocks"))
    tiles = transform(
        sequence(lit(0), n_tiles - 1),
        lambda other: least(block, other) * col("n_blocks") + greatest(block, other),
    )
    tile = explode(when(col("n_blocks") > 2, tiles).otherwise(array(lit(0)))).alias(
        "tile"
    )

    def join_tile(members: pa.Table) -> pa.Table:
        region = _Region(
            members.sort_by([("oddness", "ascending"), ("node", "ascending")]),
            settings,
            every_link,
        )
        region.join()
        edges = np.array(region.links, "i8, i8, f8")
        endpoints = {
            "node": region.nodes[edges["f0"]],
            "other": region.nodes[edges["f1"]],
        }
        return pa.table({**endpoints, "similarity": edges["f2"].copy()})

    tiled_df = rows.select("region", tile, "node", "label", "oddness", "shingles")
    return tiled_df.groupBy("region", "tile").applyInArrow(join_tile, _EDGE_SCHEMA)


def _split_regions(
    rows: DataFrame, settings: JoinSettings, every_link: bool
) -> DataFrame:
    """Split regions too large for a task once, returning each member with its new ``label``, ``cells`` and ``links``."""
    pivot_window = Window.partitionBy("region").orderBy(
        col("label").eqNullSafe(col("core")), "oddness", "node"
    )
    ranked_df = rows.withColumn("rank", row_number().over(pivot_window)).filter(
        col("rank") <= settings.n_pivots
    )
    projected_df = rows.select(
        "region", "node", "label", "n_shingles", "n_shared", "shingles", "work"
    )
    pivots_df = ranked_df.filter("rank <= pivots_that_fit").select(
        *projected_df.columns,
        "rank",
        expr("explode(sequence(0, n_blocks - 1)) as block"),
    )
    members_df = rows.select(
        *projected_df.columns,
        lit(None).cast("int").alias("rank"),
        _node_block_id("n_blocks"),
    )
    column_names = projected_df.columns
    edge_list_type = pa.list_(
        pa.struct({"other": pa.int64(), "similarity": pa.float64()})
    )

    def split_block(block: pa.Table) -> pa.Table:
        # Sorting by rank puts pivots first. Each pivot is also a regular member of one block, so drop that duplicate.
        block = block.sort_by([("rank", "ascending"), ("node", "ascending")])
        block = block.take(np.sort(np.unique(block["node"], return_index=True)[1]))
        region = _Region(block, settings, every_link)
        cells = region.split(np.arange(len(block)), block["rank"].is_valid().to_numpy())
        edges = [[] for _ in range(len(block))]
        for member, pivot, similarity in region.links:
            edges[member].append((region.nodes[pivot], similarity))
        new_columns = {
            "label": region.labels,
            "cells": pa.ListArray.from_arrays(
                counts_to_offsets(cells.sum(axis=1)), np.nonzero(cells)[1].copy()
            ),
            "links": pa.array(edges, edge_list_type),
        }
        return pa.table({name: block[name] for name in column_names} | new_columns)

    fields = ", ".join(f"{name} {dtype}" for name, dtype in projected_df.dtypes)
    schema = f"{fields}, cells array<long>, links array<struct<other: long, similarity: double>>"
    return (
        pivots_df.union(members_df)
        .groupBy("region", "block")
        .applyInArrow(split_block, schema)
    )


def join_regions(
    sets_df: DataFrame, settings: JoinSettings, every_link: bool, store: Store
) -> DataFrame:
    """Return edges (``node``, ``other``, ``similarity``) within each region. The result may contain duplicates.

    ``sets_df`` must have ``region``, ``node``, sorted ``shingles`` and ``n_shared``, the number of shingles that also
    occur in another set. Unless ``every_link`` is set, edges between already connected sets are skipped.
    """
    numerator, denominator = settings.ratio
    # Two sets match only if their overlap is at least numerator / (numerator + denominator) of their summed sizes.
    can_match = (numerator + denominator) * col("n_shared") >= numerator * (
        col("n_shingles") + col("smallest")
    )
    # Sets with few unshared shingles, such as the original of many near duplicates, make the best pivots.
    unshared_fraction = 1 - col("n_shared") / col("n_shingles")
    initial_columns = {
        "label": col("node"),
        "n_shingles": F.size("shingles").cast("long"),
        "work_before": lit(float("inf")),
    }
    members_df = store(sets_df.withColumns(initial_columns))
    edge_dfs = []
    while True:
        plans_df = store(_plan_regions(members_df, settings))
        planned_df = (
            members_df.join(plans_df, "region")
            .filter(can_match)
            .withColumn("oddness", unshared_fraction)
        )
        edge_dfs.append(
            _join_tiles(planned_df.filter("not is_split"), settings, every_link)
        )
        if plans_df.filter("is_split").isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs)
        split_df = store(
            _split_regions(planned_df.filter("is_split"), settings, every_link)
        )
        edge_dfs.append(split_df.select("node", inline("links")))
        members_df = split_df.withColumn("cell", explode("cells")).selectExpr(
            "xxhash64(region, cell) as region",
            "work as work_before",
            "* except (region, work, cell, cells, links)",
        )
