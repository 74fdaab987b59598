"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from matinee.llm.scratch import Store


def connected_components(input_edges: DataFrame, store: Store) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has two node columns. In each iteration, a node keeps only the edge to its smallest neighbour,
    reconnects its other smaller neighbours to that one, and shortcuts to its grandparent (Liu and Tarjan 2019). This
    halves path lengths. Only partial aggregations and joins of two materialized tables are used, so Spark can split
    the skewed partitions caused by high-degree nodes.
    """
    endpoints = input_edges.columns
    edges = store(
        input_edges.select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
        ).filter("node != root")
    )
    while True:
        min_neighbours = store(edges.groupBy("node").agg(F.min("root").alias("lowest")))
        rewired_edges = edges.join(min_neighbours, "node").selectExpr(
            "if(root = lowest, node, root) as node",
            "lowest as root",
            "root != lowest as moved",
        )
        shortcut_edges = rewired_edges.join(
            min_neighbours.toDF("root", "beyond"), "root", "left"
        ).selectExpr(
            "node",
            "coalesce(beyond, root) as root",
            "moved or beyond is not null as moved",
        )
        edges = store(
            shortcut_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
