"""Correlation chains: follow correlation ids from message to message to the root.

The parent of a message is the message whose id equals its correlation id
(if that message exists and is not itself).  Every message has at most one
parent, so the links form trees, except that a walk may enter a cycle; a
cycle's root is its smallest messageId.

Roots and depths are found by *pointer jumping*: each round every linked
message replaces its pointer by its pointer's pointer, so walks of any
length finish in O(log depth) joins.  A walk that reaches a root keeps its
answer and then serves as a shortcut for the walks still running.  When a
round finishes no walk, every remaining message leads into a cycle (a walk
to a root always has a message that finishes in each round); for those, a
second jumping pass tracks the smallest id seen along the path to find each
cycle's root, the root's own pointer is cut, and the first pass runs again
on that subgraph.

Each round's state is checkpointed to the shared checkpoint folder, so the
lineage stays short and lost executors only cost one round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.session import checkpoint_root


def parent_links(messages: DataFrame) -> DataFrame:
    """``(node, parent)`` for every message whose correlation id names another logged message."""
    ids = messages.select(F.col("messageId").alias("parent")).distinct()
    refs = messages.where(
        F.col("correlationId").isNotNull() & (F.col("correlationId") != F.col("messageId"))
    ).select(F.col("messageId").alias("node"), F.col("correlationId").alias("parent"))
    return refs.join(ids, "parent").select("node", "parent")


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def chains(messages: DataFrame) -> DataFrame:
    """``(messageId, rootId, depth)`` for every message with a parent or a child.

    ``messages`` has one row per message with ``messageId`` and
    ``correlationId``.
    """
    links = _checkpoint(parent_links(messages))

    # Pass 1: walks that reach a root.
    results, cyclic = _walk(links)

    # Pass 2: walks that enter a cycle.
    if not cyclic.isEmpty():
        cyc_links = links.join(cyclic.select("node").distinct(), "node")
        n = max(2, cyc_links.count())
        rounds = math.ceil(math.log2(n)) + 1
        state = cyc_links.select("node", F.col("parent").alias("ptr"), F.least("node", "parent").alias("low"))
        state = _checkpoint(state)
        for _ in range(rounds):
            lookup = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("next"), F.col("low").alias("low2"))
            state = _checkpoint(
                state.join(lookup, "ptr").select("node", F.col("next").alias("ptr"), F.least("low", "low2").alias("low"))
            )
        # After 2^rounds >= n steps every walk is on its cycle; the nodes it
        # lands on are the cycle members, and their smallest id is the root.
        on_cycle = state.select(F.col("ptr").alias("node")).distinct()
        cycle_root = state.join(on_cycle, "node").select("node", F.col("low").alias("root"))
        cycle_roots = cycle_root.select("root").distinct()
        cut = cyc_links.join(cycle_roots.select(F.col("root").alias("node")), "node", "left_anti")
        more, left = _walk(cut)
        if not left.isEmpty():
            raise RuntimeError("correlation chains did not resolve; cycle cutting failed")
        results = results.unionByName(more)
        roots_from_cycles = cycle_roots.select(F.col("root").alias("messageId"))
    else:
        roots_from_cycles = None

    out = results.select(F.col("node").alias("messageId"), F.col("root").alias("rootId"),
                         F.col("depth").cast("int").alias("depth"))
    # Roots: parents that have no parent of their own (including cut cycle roots).
    parents = links.select(F.col("parent").alias("messageId")).distinct()
    tree_roots = parents.join(links.select(F.col("node").alias("messageId")), "messageId", "left_anti")
    roots = tree_roots if roots_from_cycles is None else tree_roots.unionByName(roots_from_cycles)
    roots = roots.select("messageId", F.col("messageId").alias("rootId"), F.lit(0).cast("int").alias("depth"))
    return out.unionByName(roots)


def _walk(links: DataFrame):
    """Pointer jumping over ``links`` (node -> parent).

    Only running walks are advanced each round; finished walks (node, root,
    depth) are kept apart and used as lookup entries, so the side that is
    joined and rewritten shrinks as walks finish.  Returns ``(finished,
    stuck)``: ``finished`` is ``(node, root, depth)`` for walks that reached
    a root, ``stuck`` lists the nodes whose walks enter a cycle.
    """
    running = _checkpoint(links.select("node", F.col("parent").alias("ptr"), F.lit(1).alias("dist")))
    finished_parts: list[DataFrame] = []
    while True:
        entries = running.select(F.col("node").alias("ptr"), F.col("ptr").alias("nptr"),
                                 F.col("dist").alias("ndist"), F.lit(False).alias("ndone"))
        for part in finished_parts:
            entries = entries.unionByName(part.select(F.col("node").alias("ptr"), F.col("root").alias("nptr"),
                                                      F.col("depth").alias("ndist"), F.lit(True).alias("ndone")))
        stepped = _checkpoint(running.join(entries, "ptr", "left"))
        # A pointer with no entry is a root; an entry that is finished ends the walk too.
        ends = stepped.where(F.col("nptr").isNull() | F.col("ndone")).select(
            "node",
            F.coalesce("nptr", "ptr").alias("root"),
            (F.col("dist") + F.coalesce("ndist", F.lit(0))).alias("depth"),
        )
        ends = _checkpoint(ends)
        if ends.isEmpty():
            break
        finished_parts.append(ends)
        running = _checkpoint(
            stepped.where(F.col("nptr").isNotNull() & ~F.col("ndone")).select(
                "node", F.col("nptr").alias("ptr"), (F.col("dist") + F.col("ndist")).alias("dist")
            )
        )
        if running.isEmpty():
            break
    finished = None
    for part in finished_parts:
        finished = part if finished is None else finished.unionByName(part)
    if finished is None:
        finished = running.sparkSession.createDataFrame([], "node string, root string, depth int")
    return finished, running.select("node")
