"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Every vector has a home cell, that of its nearest centre, and also visits cells
whose border it lies close to, so that similar vectors on either side of a
border meet.  Cells are cut into blocks, and each pair of blocks is multiplied
in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.llm.arrow import runs
from msgflow.llm.components import connected_components
from msgflow.llm.samples import about
from msgflow.llm.scratch import stored

#: Vectors that the centres are fitted to, at most about this many.
SAMPLE = 20_000
#: Vectors of a cell, about, and centres at most; larger tables get larger cells.
CELL, CENTRES = 1000, 2048
#: Vectors of a block.
BLOCK = 1024
#: What rounding can add to a vector's distance from a border.
ROUNDING = 1e-7


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of length 1 in double precision; shorter ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def fit_centres(rows: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means: centres of length 1 that maximise the cosine to their vectors."""
    random = np.random.default_rng(3)
    centres = rows[random.choice(len(rows), min(cells, len(rows)), replace=False)]
    for _ in range(rounds):
        home = (rows @ centres.T).argmax(axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, home, rows)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, total / np.maximum(length, 1e-9), centres)
    return centres


def visited(rows: np.ndarray, centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's home cell and which cells it visits, its home included.

    Vectors with a cosine of ``least`` are ``sqrt(2 - 2 * least)`` apart.  Where a
    border runs between them, one of the two is at most half of that away from it,
    so of every such pair at least one vector visits the other's home.
    """
    cosine = rows @ centres.T
    home = cosine.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    near = np.sqrt(2 - 2 * least) / 2
    return home, cosine[np.arange(len(rows)), home][:, None] - cosine <= near * apart[home] + ROUNDING


def tied(links: np.ndarray) -> list[tuple[int, int]]:
    """Join the rows and columns of a link matrix to one row of their component."""
    rows, columns = links.any(axis=1), links.any(axis=0)
    out: list[tuple[int, int]] = []
    while rows.any():
        root = int(rows.argmax())
        rows[root] = False
        front = np.array([root])
        while len(front):
            reached = np.flatnonzero(links[front].any(axis=0) & columns)
            columns[reached] = False
            out += [(root, len(links) + int(c)) for c in reached]
            front = np.flatnonzero(links[:, reached].any(axis=1) & rows)
            rows[front] = False
            out += [(root, int(r)) for r in front]
    return out


def _usable(vector: F.Column) -> F.Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def link_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Group vectors linked by a cosine of ``least`` or more and keep one of each group.

    ``vectors`` needs ``vec_id`` (unique, long) and ``embedding``; other columns are
    ignored.  Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable) and ``kept``.  Vectors that
    are null, empty or zero, or hold null or non-finite components, are linked with
    nothing and kept.  Equal vectors are compared once and counted in full.
    """
    keyed = vectors.select(
        "vec_id", "embedding", _usable(F.col("embedding")).alias("usable"),
        F.xxhash64(F.lit(1), "embedding").alias("key_a"), F.xxhash64(F.lit(2), "embedding").alias("key_b"),
    )
    usable, key = keyed.where("usable"), ["key_a", "key_b"]
    distinct = usable.groupBy(*key).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    rows = distinct.select("vec_id", "copies").join(usable.select("vec_id", "embedding"), "vec_id")
    total, width = usable.agg(F.count("*"), F.max(F.size("embedding"))).first()
    groups = distinct.select(*key, F.col("vec_id").alias("sample"), "copies")
    if total:
        found = stored(_compare(rows, total, width, least))
        counts = found.where("other is null").groupBy(F.col("vec_id").alias("sample")).agg(F.sum("n").alias("n"))
        joined = connected_components(found.where("other is not null").select("vec_id", "other"))
        groups = groups.join(counts, "sample", "left").join(joined, F.col("sample") == F.col("node"), "left")
    else:
        groups = groups.withColumns({"n": F.lit(0), "component": F.lit(None).cast("long")})
    groups = groups.select(
        *key, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "sample").alias("component_id"), F.lit(True).alias("usable"),
    )
    out = keyed.select("vec_id", "usable", *key).join(groups, [*key, "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _compare(rows: DataFrame, total: int, width: int, least: float) -> DataFrame:
    sample = about(rows.select("vec_id", "embedding"), SAMPLE, "vec_id").toArrow().column("embedding").combine_chunks()
    centres = fit_centres(unit_rows(sample, width), min(max(total // CELL, 1), CENTRES))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home, visits = visited(unit_rows(batch.column("embedding"), width), centres, least)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(home.astype(np.int32)), pa.array([np.flatnonzero(v).astype(np.int32) for v in visits])],
                [*batch.schema.names, "home", "cells"],
            )

    placed = stored(rows.select("vec_id", "copies", "embedding").mapInArrow(
        place, "vec_id long, copies long, embedding array<float>, home int, cells array<int>"
    ))
    members = placed.select("*", F.explode("cells").alias("cell"))
    blocks = members.groupBy("cell").agg(
        F.ceil(F.count_if(F.col("home") == F.col("cell")) / BLOCK).cast("int").alias("homes"),
        F.ceil(F.count("*") / BLOCK).cast("int").alias("guests"),
    )
    sized = members.join(F.broadcast(blocks), "cell")  # one row for each of CENTRES cells at most
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["vec_id", "copies", "embedding", "home", "cells", "cell"]
    own = sized.where("home = cell").select(*columns, part("homes").alias("i"), every("guests").alias("j"), F.lit(1).alias("own"))
    met = sized.where("homes > 0").select(*columns, every("homes").alias("i"), part("guests").alias("j"), F.lit(0).alias("own"))
    task = ["cell", "i", "j"]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, task):
            unit = unit_rows(run.column("embedding"), width)
            side = run.column("own").to_numpy() == 1
            ids, copies, home = (run.column(c).to_numpy() for c in ("vec_id", "copies", "home"))
            cell = run.column("cell")[0].as_py()
            links = unit[side] @ unit[~side].T >= least
            links &= ids[side][:, None] != ids[~side]
            if not links.any():
                continue
            guest = home[~side]
            away = np.unique(guest[(guest != cell) & links.any(axis=0)])
            cells = run.column("cells").to_pylist() if len(away) else []
            for other in away[away < cell]:  # a pair that also meets in the other home counts there
                both = np.array([other in c for c, s in zip(cells, side, strict=True) if s])
                links[np.ix_(both, guest == other)] = False
            counts = links @ copies[~side]
            back = np.where(guest != cell, copies[side] @ links, 0)
            n = np.concatenate([counts, back])
            both_ids = np.concatenate([ids[side], ids[~side]])
            some = np.flatnonzero(n)
            pairs = np.array(tied(links), dtype=np.int64).reshape(-1, 2)
            pairs = pairs[both_ids[pairs[:, 0]] != both_ids[pairs[:, 1]]]
            yield pa.RecordBatch.from_pydict({
                "vec_id": pa.array(np.concatenate([both_ids[some], both_ids[pairs[:, 0]]])),
                "other": pa.array([None] * len(some) + both_ids[pairs[:, 1]].tolist(), pa.int64()),
                "n": pa.array(np.concatenate([n[some], np.zeros(len(pairs), np.int64)])),
            })

    dealt = own.unionByName(met).repartition(*task).sortWithinPartitions(*task)
    return dealt.mapInArrow(multiply, "vec_id long, other long, n long")
