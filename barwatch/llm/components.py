"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.llm.tables import keep


def _star(edges: DataFrame) -> DataFrame:
    """Link each node's neighbours to the smallest node around it."""
    smallest = edges.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    return edges.join(smallest, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for each node that has an edge.

    ``edges`` has two long columns; direction, repeats and loops do not matter.
    Rounds alternate between linking larger and smaller neighbours to the local
    minimum until every component is a star. The number of rounds grows with the
    logarithm of a component's size, and each is written to the shared folder.
    """
    a, b = edges.columns
    both = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    tree = keep(both.filter("node > other").distinct(), "components")
    before = None
    while True:
        state = tree.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before or not state[0]:
            return tree.select("node", F.col("other").alias("component")).union(tree.select("other", "other").distinct())
        before = state
        around = tree.union(tree.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _star(around).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        large = large.filter("node > other").distinct()
        small = _star(large)
        small = small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        tree = keep(small.filter("node > other").distinct(), "components")
