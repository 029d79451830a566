"""Place rows in shards by descending a weighted hash tree.

The tree has regions, racks in regions and shards in racks.  At each level a
row draws a number for every child from a hash of its key and the child's name,
divided by the child's weight, and goes to the lowest draw.  A child whose
weight grows only wins rows, and the draws of the others stay as they were, so
rows move only into or out of subtrees whose weight has changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers within a shard, about.
CHUNK_ROWS = 1_000_000

#: A node is a shard number with its weight, or a name with child nodes.
Tree = dict


def weight(node: Tree | float) -> float:
    """A shard's own weight, or the sum of all shards below a node."""
    return sum(map(weight, node.values())) if isinstance(node, dict) else float(node)


def even_tree(shards: int, racks: int = 2, per_rack: int = 2, whole: int | None = None) -> Tree:
    """Regions of ``racks`` racks with ``per_rack`` shards each, all shards of weight 1.

    Shards from number ``whole`` on were added one by one and have a region each,
    so that adding one leaves every other region as it was.
    """
    whole = shards if whole is None else min(whole, shards)
    tree: Tree = {}
    for shard in range(whole):
        region, rack = shard // (racks * per_rack), shard // per_rack
        tree.setdefault(f"region {region}", {}).setdefault(f"rack {rack}", {})[shard] = 1.0
    for shard in range(whole, shards):
        tree[f"added region {shard}"] = {f"added rack {shard}": {shard: 1.0}}
    return tree


def _draw(key: Column, name: object, weight: float) -> Column:
    """An exponential draw with the given rate: the lowest of several wins in proportion to its rate."""
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(str(name)), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(drawn) / F.lit(weight)


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` descends to.  Null keys share one shard; nodes without weight get no rows."""
    open_ = [(name, node) for name, node in tree.items() if weight(node) > 0]
    if not open_:
        raise ValueError("the tree has no shard with a weight")
    below = [shard_of(key, node) if isinstance(node, dict) else F.lit(int(name)) for name, node in open_]
    if len(open_) == 1:
        return below[0]
    draws = [_draw(key, name, weight(node)) for name, node in open_]
    lowest = F.least(*draws)
    chosen = F.when(draws[0] == lowest, below[0])
    for draw, shard in zip(draws[1:], below[1:]):
        chosen = chosen.when(draw == lowest, shard)
    return chosen


def numbered(rows: DataFrame, shard: str, key: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``slot``, which numbers the rows of each shard from 0 without gaps.

    A shard is cut into chunks by a hash of the key.  Chunks are counted first,
    and each then numbers its own rows from where the chunks before it end, so no
    task holds a whole shard.  ``key`` should be unique; rows with equal keys get
    different slots in no fixed order.
    """
    chunks = max(1, -(-rows.count() // chunk_rows)) * 4
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64(key), F.lit(chunks)).cast("int"))
    before = Window.partitionBy(shard).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(shard, "chunk").agg(F.count("*").alias("held")).select(
        shard, "chunk", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start")
    )
    own = F.row_number().over(Window.partitionBy(shard, "chunk").orderBy(key))
    placed = dealt.withColumn("own", own).join(starts, [shard, "chunk"])
    return placed.withColumn("slot", F.col("start") + F.col("own") - 1).drop("chunk", "own", "start")


def place_documents(docs: DataFrame, shards: int, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Deal documents out to ``shards`` shards by their id alone.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``size`` (the text's
    UTF-8 bytes plus 1), ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``, where
    the row would be with one more shard: there or where it is now.  Null texts
    count as empty.  Texts are measured where they are read and never shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), even_tree(shards)).alias("shard"),
        shard_of(F.col("doc_id"), even_tree(shards + 1, whole=shards)).alias("grown_shard"),
    )
    return numbered(rows, "shard", "doc_id", chunk_rows).select(
        "doc_id", "size", "text_crc32", "shard", "slot", "grown_shard"
    )
