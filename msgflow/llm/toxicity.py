"""Toxic text by a linear classifier over character n-grams.

Each n-gram's presence is scaled by its naive Bayes log-count ratio, the log of
how much more often toxic texts hold it than others, before a logistic
regression weighs it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgflow.llm.hashing import mix
from msgflow.llm.samples import about_each

#: Labelled texts of each class that training reads, at most about this many.
SAMPLE = 20_000
#: Characters of an n-gram, and the cells its hash can fall into.
LENGTH, CELLS = 5, 1 << 20
#: N-grams that the classifier weighs: those that tell the classes apart best.
FEATURES = 2000
#: Tasks that count n-grams, each with a table of its own.
COUNTERS = 8


def gram_cells(text: str) -> np.ndarray:
    """The cell of each run of ``LENGTH`` characters, lower-cased, with a blank at both ends."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    chars[(chars >= 9) & (chars <= 13)] = 32
    if len(chars) < LENGTH:
        return np.zeros(0, np.int64)
    value = np.zeros(len(chars) - LENGTH + 1, dtype=np.uint64)
    for k in range(LENGTH):
        value = value * np.uint64(0x9E3779B97F4A7C15) + chars[k:k + len(value)]
    return (mix(value) >> np.uint64(44)).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each cell that the classifier uses, in order of cells."""

    cells: np.ndarray
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        """Each cell's place among the weights, or -1."""
        table = np.full(CELLS, -1, dtype=np.int16)
        table[self.cells] = np.arange(len(self.cells))
        return table


def _present(table: np.ndarray, text: str | None) -> np.ndarray:
    place = table[gram_cells(text or "")]
    return np.unique(place[place >= 0])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel | None:
    """Train on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most about ``sample`` labelled texts of each class are read, picked by a hash
    of their id, each of them whole, and all of a class that has fewer.  Each then
    counts for as many as it was picked from.  The driver gets ``COUNTERS`` tables of counts and
    the chosen n-grams of each sampled text.  Returns None unless both classes
    are there.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    # The sample is bounded, so its ids fit in every task and texts are never shuffled to meet them.
    known = docs.select("doc_id", "text").join(F.broadcast(about_each(known, "toxic", sample)), "doc_id").select("text", "toxic", "share")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros((2, CELLS), dtype=np.int32), np.zeros(2, dtype=np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                counts[toxic][np.unique(gram_cells(text or ""))] += 1
                texts[toxic] += 1
        for toxic in (0, 1):
            used = np.flatnonzero(counts[toxic])
            yield pa.RecordBatch.from_pydict({
                "toxic": [toxic], "texts": [int(texts[toxic])],
                "cells": [used.astype(np.int32).tobytes()], "counts": [counts[toxic][used].tobytes()],
            })

    counts, texts = np.zeros((2, CELLS)), np.zeros(2)
    tables = known.repartition(COUNTERS).mapInArrow(count, "toxic long, texts long, cells binary, counts binary")
    for row in tables.toLocalIterator():
        counts[row["toxic"]][np.frombuffer(row["cells"], np.int32)] += np.frombuffer(row["counts"], np.int32)
        texts[row["toxic"]] += row["texts"]
    if not texts.all():
        return None
    shares = (counts + 1) / (texts[:, None] + 2)
    ratio = np.log(shares[1] / shares[0])
    expected = counts.sum(axis=0) * texts[1] / texts.sum()
    telling = (counts[1] - expected) ** 2 / np.maximum(expected, 1)
    cells = np.sort(np.argsort(-telling, kind="stable")[:FEATURES])
    ratio = ratio[cells]
    table = ToxicityModel(cells, ratio, 0.0).table()

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_present(table, text).astype(np.int16).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "share": batch.column("share"), "found": found})

    rows = known.mapInArrow(look, "toxic long, share double, found binary").collect()
    held = [np.frombuffer(r["found"], np.int16).astype(np.int64) for r in rows]
    toxic, share = (np.array([r[c] for r in rows], dtype=float) for c in ("toxic", "share"))
    weights, bias = _regress(held, toxic, 1 / share, ratio)
    return ToxicityModel(cells, weights * ratio, bias)


def _regress(
    held: list[np.ndarray], toxic: np.ndarray, counts_for: np.ndarray, ratio: np.ndarray, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Logistic regression over the scaled presence of n-grams, with Adam steps; a text can count for several."""
    part = counts_for / counts_for.sum()
    row = np.repeat(np.arange(len(held)), [len(h) for h in held])
    cell = np.concatenate([*held, np.zeros(0, np.int64)])
    value = ratio[cell]
    theta, first, second = np.zeros(len(ratio) + 1), np.zeros(len(ratio) + 1), np.zeros(len(ratio) + 1)
    for step in range(1, steps + 1):
        g = np.bincount(row, weights=theta[cell] * value, minlength=len(held)) + theta[-1]
        error = (1 / (1 + np.exp(-np.clip(g, -30, 30))) - toxic) * part
        slope = np.append(np.bincount(cell, weights=error[row] * value, minlength=len(ratio)), error.sum())
        slope[:-1] += 1e-5 * theta[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        theta = theta - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def toxicity_of(text: Column, model: ToxicityModel | None) -> Column:
    """How likely a whole text is toxic, from 0 to 1.

    Null texts count as empty, and empty texts get the score of a text without
    any telling n-gram.  Without a model every score is 0.
    """

    @F.arrow_udf("double")
    def rate(column: pa.Array) -> pa.Array:
        if model is None:
            return pa.array(np.zeros(len(column)))
        table = model.table()
        g = np.array([model.weights[_present(table, text.as_py())].sum() for text in column])
        return pa.array(1 / (1 + np.exp(-(g + model.bias))))

    return rate(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, score`` for every document; see ``toxicity_of``."""
    return docs.select("doc_id", toxicity_of(F.col("text"), model).alias("score"))
