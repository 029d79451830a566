"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.llm.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (two long columns) the smallest node it can reach.

    Returns ``node, component`` for nodes that have an edge to another node.
    Null ends, loops and repeated edges are ignored.  Edges are contracted
    towards smaller neighbours until each component is a star, which takes few
    rounds even for long chains.  Every round is written to the shared folder,
    so a lost executor costs one round at most.
    """
    a, b = edges.columns[:2]
    state = stored(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct()
    )
    before = None
    while True:
        both = state.unionByName(state.select(F.col("component").alias("node"), F.col("node").alias("component")))
        state = stored(_pull(_pull(both, F.col("component") > F.col("node")), F.lit(True)))
        now = state.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == before:
            return state
        before = now


def _pull(links: DataFrame, kept: F.Column) -> DataFrame:
    """Link the kept neighbours of each node, and the node itself, to its smallest neighbour."""
    least = links.groupBy("node").agg(F.min("component").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = links.where(kept).join(least, "node").select(F.col("component").alias("node"), F.col("least"))
    return (
        moved.unionByName(least).where("node > least")
        .select("node", F.col("least").alias("component")).distinct()
    )
