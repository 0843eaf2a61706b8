"""Connected components of a graph that is too large for one machine.

Alternating star operations: every node links its larger neighbours to the least
node it knows, then itself and its smaller neighbours to the least of those. Each
step roughly squares the distance that a component's least node has travelled, so
long chains need few rounds, and there is no limit on their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """edges (a, b): link every neighbour above a node to the node's least one."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """edges (a, b), b below a: link a and its neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).unionByName(others)


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (node, component) per node of the edges (a, b), of any sortable type.

    The component is its least node. Loops, repeated edges and both directions are
    allowed; rows with a null end are ignored. A node without an edge to another
    one is left out unless it has a loop.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b").distinct().checkpoint()
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    known = None
    while True:
        stars = _small_star(_large_star(stars)).distinct().checkpoint()
        # an order-free digest of the edge set; it repeats once nothing changes
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == known:
            break
        known = state
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    linked = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
