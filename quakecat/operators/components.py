"""Connected components of an undirected graph held as a DataFrame of edges.

The alternating large-star / small-star method (Kiveris et al., "Connected Components in MapReduce
and Beyond", SoCC 2014) needs O(log^2 n) rounds, each made of ordinary aggregates and equi-joins.
Long chains therefore do not cost one round per link, as plain min-label propagation would. A node
with a huge number of neighbours is a hot key only in `groupBy(...).min`, which combines map-side, and
in joins against a one-row-per-node table, which adaptive execution splits when skewed. Each round's
edges are checkpointed to the shared checkpoint folder, so lineage stays short and lost executors
recompute at most one round.

An edge is stored once, as (u, v) with u > v. That is all both steps need, and it keeps the plan of a
round, which Spark's driver holds and compiles, down to three joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakecat.session import reliable_checkpoint

# Fail loudly instead of looping forever if the edge set ever stops converging.
MAX_ROUNDS = 200


def _lowest(d: DataFrame) -> DataFrame:
    """The smallest neighbour `low` below each node that has any."""
    return d.groupBy("u").agg(F.min("v").alias("low"))


def _large_star(d: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest member of the node's neighbourhood."""
    return d.join(_lowest(d).withColumnRenamed("u", "v"), "v", "left").select("u", F.coalesce("low", "v").alias("v")).distinct()


def _small_star(d: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    ends = F.explode(F.array("u", "v")).alias("u")
    return d.join(_lowest(d), "u").select(ends, F.col("low").alias("v")).where("u <> v").distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node that appears in `edges`.

    `component` is the smallest node of the node's component in the column type's natural order
    (for strings, binary order). Nodes must be non-null; duplicate and self edges are allowed.
    """
    ends = F.col(src), F.col(dst)
    given = edges.where(ends[0].isNotNull() & ends[1].isNotNull()).select(F.greatest(*ends).alias("u"), F.least(*ends).alias("v"))
    given = reliable_checkpoint(given.distinct())
    d = given.where("u <> v")
    size = d.count()
    for _ in range(MAX_ROUNDS):
        nxt = reliable_checkpoint(_small_star(_large_star(d)))
        nxt_size = nxt.count()
        if nxt_size == size and nxt.join(d, ["u", "v"], "left_anti").limit(1).count() == 0:
            # A fixed point is a forest of stars, each centred on its smallest node.
            star = d.select(F.explode(F.array("u", "v")).alias("node"), F.col("v").alias("component")).distinct()
            # Nodes that have nothing but a self loop keep a component.
            loops = given.where("u = v").select(F.col("u").alias("node"))
            alone = loops.join(star, "node", "left_anti").select("node", F.col("node").alias("component"))
            return star.unionByName(alone)
        d, size = nxt, nxt_size
    raise RuntimeError(f"connected components did not converge in {MAX_ROUNDS} rounds")
