"""Connected components: a distributed algorithm, and an in-memory union-find for a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upkeep.sources.scratch import Materializer


def find_connected_components(pairs: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    ``pairs`` has the columns ``low`` and ``high``, with low < high. Each iteration connects a
    node's other neighbours to its smallest one, then applies pointer jumping. This halves long
    chains, so the number of iterations is logarithmic in the component size.

    Each iteration is written out with ``materialize`` to truncate lineage. This also makes both
    sides of each join plain scans, so AQE can split partitions skewed by high-degree nodes.
    """
    edges = materialize(pairs.selectExpr("high AS node", "low AS root").distinct())
    while True:
        min_neighbours = materialize(
            edges.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        rewired_edges = (
            edges.join(min_neighbours, "node")
            .join(min_neighbours.toDF("lowest", "beyond"), "lowest", "left")
            .selectExpr(
                "if(root = lowest, node, root) AS node",
                "coalesce(beyond, lowest) AS root",
                "root != lowest OR beyond IS NOT NULL AS moved",
            )
        )
        next_edges = materialize(
            rewired_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
        )
        edges = next_edges.drop("moved")
        if next_edges.filter("moved").isEmpty():
            return edges


class DisjointSets:
    """Vectorized union-find over the integers in ``range(size)``."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return the root (smallest member) of each node's set."""
        parent = self._parent
        while (parent[nodes] != nodes).any():
            parent[nodes] = parent[parent[nodes]]
            nodes = parent[nodes]
        return nodes

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for each i."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )
