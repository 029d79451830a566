"""Near-duplicate texts by the Jaccard similarity of their word shingles.

The join follows the idea of a token-group matrix.  Documents are first
partitioned into families of possibly similar texts.  Within a family, similar
documents form groups, and each group keeps the union of its members'
shingles.  A document shares at most as many shingles with any member as with
that union, so only groups whose union reaches the needed overlap are opened
and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgflow.llm.arrow import runs
from msgflow.llm.components import connected_components
from msgflow.llm.hashing import mix, shingle_hashes, slices, word_hashes
from msgflow.llm.scratch import stored

#: Families come from BANDS keys of ROWS minimum hashes each: two texts with a
#: similarity of 0.8 share no key with a chance of 5 in a million.
BANDS, ROWS = 40, 6
#: Members of a group that shares one shingle union.
GROUP = 32
#: A family beyond these sizes is compared in pairs of blocks, each in a task of its own.
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 2_000_000

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_WEIGHTS = _RANDOM.integers(0, 1 << 63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, in ascending order."""
    shingles, bounds = shingle_hashes(*word_hashes(column), size)
    sets = []
    for i in range(len(bounds) - 1):
        values = np.sort(shingles[bounds[i]:bounds[i + 1]])
        sets.append(values[np.append(True, values[1:] != values[:-1])] if len(values) else values)
    return sets


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key for each band: texts with equal keys in any band may be similar."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(short), 128):
        part = short[start:start + 128, None] * _FACTORS
        part ^= _MASKS
        np.minimum(lowest, part.min(axis=0), out=lowest)
    rows = mix(lowest.astype(np.uint64).reshape(BANDS, ROWS)) * _WEIGHTS
    return mix(rows.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def profile_texts(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles``, a 128-bit fingerprint of the shingle set and its band keys."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_a": pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                    "set_b": pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                    "bands": pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                })

    return docs.select("doc_id", "text").mapInArrow(profile, _PROFILE)


def similar_pairs(sets: list[np.ndarray], first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join up all sets connected by a similarity of ``percent`` or more.

    ``first`` marks the sets of the first block.  When sets of both blocks are
    present only pairs across the blocks are compared.
    """
    across = bool(first.any() and not first.all())
    start = np.array([s[0] for s in sets], dtype=np.uint64)
    order = np.lexsort((start, first))
    sizes = np.array([len(sets[i]) for i in order], dtype=np.int64)
    tokens, ids = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    n, others = len(order), int((~first).sum()) if across else len(order)
    firsts = np.arange(0, others, GROUP)  # groups hold the other block's sets, which come first
    lasts = np.minimum(firsts + GROUP, others)
    union = np.zeros((len(firsts), len(tokens)), dtype=bool)
    union[np.repeat(np.arange(others) // GROUP, sizes[:others]), ids[:bounds[others]]] = True
    smallest = np.minimum.reduceat(sizes[:others], firsts)
    largest = np.maximum.reduceat(sizes[:others], firsts)
    root, links = np.arange(n), []
    mark = np.zeros(len(tokens), dtype=bool)
    for q in range(others if across else 0, n):
        own, size = ids[bounds[q]:bounds[q + 1]], sizes[q]
        upto = len(firsts) if across else q // GROUP + 1
        least = np.maximum(smallest[:upto], -(-percent * size // 100))
        needed = -(-percent * (size + least) // (100 + percent))
        open_ = (largest[:upto] * 100 >= percent * size) & (smallest[:upto] * percent <= 100 * size)
        open_[open_] = union[:upto][open_][:, own].sum(axis=1) >= needed[open_]
        if not open_.any():
            continue
        mark[own] = True
        for g in np.flatnonzero(open_):
            low, high = firsts[g], lasts[g] if across else min(lasts[g], q)
            if low >= high or (root[low:high] == root[q]).all():
                continue
            shared = np.add.reduceat(mark[ids[bounds[low]:bounds[high]]], bounds[low:high] - bounds[low], dtype=np.int64)
            alike = 100 * shared >= percent * (size + sizes[low:high] - shared)
            for m in low + np.flatnonzero(alike):
                if root[m] != root[q]:
                    links.append((int(order[q]), int(order[m])))
                    root[root == root[m]] = root[q]
        mark[own] = False
    return links


def _family_links(size: int, percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for family in runs(batches, ["family", "block_a", "block_b"]):
            if family.num_rows < 2:
                continue
            sets = [s for part in slices(family, "text") for s in shingle_sets(part.column("text"), size)]
            first = np.asarray(family.column("first").to_numpy(zero_copy_only=False), dtype=bool)
            ids = family.column("doc_id")
            if links := similar_pairs(sets, first, percent):
                a, b = zip(*links, strict=True)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], ["a", "b"])

    return link


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by shingle sets with a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (unique, long) and ``text``; other columns are
    ignored.  Returns one row per document: ``doc_id``, ``n_shingles`` (distinct
    shingles of ``size`` words) and ``component_id``, the smallest ``doc_id``
    reachable by links, itself included.  A text with fewer words has its whole
    sequence as its one shingle.  Null texts and texts without words have none
    and are linked with nothing.  An empty table gives an empty result.

    Texts with equal sets are one until the end, so copies cost one row each.
    """
    profiles = stored(profile_texts(docs, size))
    key = ["set_a", "set_b", "n_shingles"]
    sets = profiles.where("n_shingles > 0").groupBy(*key).agg(
        F.min("doc_id").alias("sample"), F.min_by("bands", "doc_id").alias("bands")
    )
    links = _links(docs, sets.select("sample", "n_shingles", "bands"), size, percent)
    joined = connected_components(links)
    samples = profiles.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("sample"))
    # Stored, so that the join below can split the rows of a set with very many copies.
    classes = stored(samples.join(joined, F.col("sample") == F.col("node"), "left").select(
        *key, F.coalesce("component", "sample").alias("component_id")
    ))
    return profiles.select("doc_id", *key).join(classes, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _links(docs: DataFrame, samples: DataFrame, size: int, percent: int) -> DataFrame:
    keyed = samples.select("sample", F.explode("bands").alias("band"))
    pivot = F.first("sample").over(Window.partitionBy("band").orderBy("sample"))
    maybe = keyed.select("sample", pivot.alias("pivot")).where("sample != pivot")
    members = connected_components(maybe)
    members = members.unionByName(
        members.select(F.col("component").alias("node"), "component").distinct()
    )
    blocks = members.join(samples.select(F.col("sample").alias("node"), "n_shingles"), "node").groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    members = members.join(blocks, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("family"), "blocks")
    # Texts are too large to send everywhere or to sort, so each task looks its own rows up.
    return _compare(docs.select("doc_id", "text").join(members.hint("shuffle_hash"), "doc_id"), size, percent)


def _compare(texts: DataFrame, size: int, percent: int) -> DataFrame:
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = texts.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(
        "doc_id", "text", "family", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"),
        ((F.col("own") <= F.col("other"))).alias("first"),
    )
    task = ["family", "block_a", "block_b"]
    return dealt.repartition(*task).sortWithinPartitions(*task).mapInArrow(_family_links(size, percent), "a long, b long")
