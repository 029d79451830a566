"""Text quality learnt from trusted good texts and unlabelled ones.

Positive-unlabelled learning: texts known to be good and a sample of all texts,
good and bad, are enough.  The share of good texts among the latter, the class
prior, is estimated from the two as well.  Training minimises the non-negative
unbiased risk

    prior * E+[loss(g)] + max(0, E?[loss(-g)] - prior * E+[loss(-g)])

where E+ runs over the trusted texts and E? over the unlabelled ones.  When the
second term goes below zero, which only overfitting can cause, it is pushed up
again instead of down.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgflow.llm.hashing import cut, text_buffer, word_hashes
from msgflow.llm.samples import about

#: Trusted and unlabelled texts that training reads, at most about this many of each.
SAMPLE = 20_000
#: Each measure is cut into this many ranges, each with a weight of its own.
RANGES = 16

MEASURES = [
    "log_words", "distinct_words", "commonest_word", "repeated_next", "word_length", "bytes_per_line",
    "lower", "upper", "digits", "stops", "marks", "symbols", "other_bytes", "upper_of_letters", "longest_run",
]


def _classes() -> np.ndarray:
    kind = np.full(256, 6, dtype=np.int64)  # bytes beyond ASCII
    kind[:128] = 5  # symbols and control characters
    kind[[9, 10, 11, 12, 13, 32]] = 7
    kind[ord("a"):ord("z") + 1] = 0
    kind[ord("A"):ord("Z") + 1] = 1
    kind[ord("0"):ord("9") + 1] = 2
    kind[[ord(c) for c in ".,"]] = 3
    kind[[ord(c) for c in "!?;:'\"()-"]] = 4
    return kind


_CLASS = _classes()


def measure(column: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` for every text; null counts as empty."""
    raw, ends = text_buffer(column)
    words, bounds = word_hashes(column)
    out = np.zeros((len(column), len(MEASURES)))
    for i in range(len(column)):
        data, own = raw[ends[i]:ends[i + 1]], words[bounds[i]:bounds[i + 1]]
        if not len(own):
            continue
        kinds = np.bincount(_CLASS[data], minlength=8)
        again = own[1:] == own[:-1]
        ordered = np.sort(own)
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        counts = np.diff(np.append(starts, len(own)))
        breaks = np.flatnonzero(np.concatenate([[True], ~again, [True]]))
        ink = len(data) - kinds[7]
        out[i] = [
            np.log(len(own)), np.log(len(starts)) / np.log(len(own) + 1), counts.max() / len(own), again.mean() if len(again) else 0,
            ink / len(own), np.log(len(data) / (1 + np.count_nonzero(data == 10))), *(kinds[:7] / ink),
            kinds[1] / max(kinds[0] + kinds[1], 1), np.diff(breaks).max(),
        ]
    return out


@dataclass(frozen=True)
class QualityModel:
    """An additive model: a weight for each range of each measure."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float

    def places(self, values: np.ndarray) -> np.ndarray:
        """The weight that each value picks, as an index into all weights."""
        ranges = [np.searchsorted(e, v, side="right") for e, v in zip(self.edges, values.T, strict=True)]
        return np.stack(ranges, axis=1) + np.arange(len(self.edges)) * RANGES

    def score(self, values: np.ndarray) -> np.ndarray:
        """How likely each text is good, from 0 to 1."""
        return 1 / (1 + np.exp(-(self.weights[self.places(values)].sum(axis=1) + self.bias)))


def train(good: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 1500) -> QualityModel:
    """Minimise the non-negative risk over measured texts with Adam steps.

    Without a prior the model learns to tell trusted texts from unlabelled ones.
    """
    spread = np.quantile(np.concatenate([good, unlabelled]), np.linspace(0, 1, RANGES + 1)[1:-1], axis=0).T
    model = QualityModel(spread, np.zeros(len(MEASURES) * RANGES), 0.0)
    p, u = model.places(good), model.places(unlabelled)
    size = len(model.weights)
    theta, first, second = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    def gradient(places: np.ndarray, slope: np.ndarray) -> np.ndarray:
        slope = slope / len(places)
        by_weight = np.bincount(places.ravel(), weights=np.repeat(slope, places.shape[1]), minlength=size)
        return np.append(by_weight, slope.sum())

    for step in range(1, steps + 1):
        gp, gu = theta[p].sum(axis=1) + theta[-1], theta[u].sum(axis=1) + theta[-1]
        if prior is None:
            slope = gradient(p, sigmoid(gp) - 1) + gradient(u, sigmoid(gu))
        else:
            negative = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
            pull = gradient(u, sigmoid(gu)) - prior * gradient(p, sigmoid(gp))
            slope = prior * gradient(p, sigmoid(gp) - 1) + pull if negative >= 0 else -pull
        slope = slope + 1e-5 * np.append(theta[:-1], 0)
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        theta = theta - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return QualityModel(spread, theta[:-1], float(theta[-1]))


def share_of_good(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the class prior: which share of the unlabelled texts is like the trusted ones.

    One half of the texts teaches a model to tell the two apart, the other half
    is scored.  Above any score lie at least as many unlabelled texts as good
    ones among them, so the unlabelled share above it divided by the trusted
    share is never below the prior, and meets it where no bad text scores as
    high.  The least ratio counts, with a margin for chance that keeps scores
    which few texts reach from deciding.  Fewer than 20 texts of a kind say nothing: 0.5.
    """
    if min(len(good), len(unlabelled)) < 20:
        return 0.5
    model = train(good[::2], unlabelled[::2], None, steps=400)
    trusted, others = np.sort(model.score(good[1::2])), np.sort(model.score(unlabelled[1::2]))
    level = np.unique(trusted)
    above = 1 - np.searchsorted(trusted, level) / len(trusted)
    others_above = 1 - np.searchsorted(others, level) / len(others)
    chance = np.sqrt(np.log(40) / 2 / len(trusted)) + np.sqrt(np.log(40) / 2 / len(others))
    best = np.argmin((others_above + chance) / above)
    return float(np.clip(others_above[best] / above[best], 0.01, 0.99))


def _measured(docs: DataFrame) -> np.ndarray:
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in cut(batch.column(0)):
                yield pa.RecordBatch.from_arrays(list(measure(part).T), MEASURES)

    rows = docs.select("text").mapInArrow(take, ", ".join(f"{m} double" for m in MEASURES))
    return rows.toPandas().to_numpy(dtype=float).reshape(-1, len(MEASURES))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Train on ``docs`` (``doc_id``, ``text``) and trusted ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Texts labelled 1 are the trusted ones; the unlabelled ones are a sample of
    all ``docs``.  Other labels are not used, so that trusted texts alone are
    enough.  At most about ``sample`` texts of each kind are read, picked by a
    hash of their id; only their measures reach the driver.  Returns None if no
    text is labelled 1.
    """
    # The sample is bounded, so its ids fit in every task and texts are never shuffled to meet them.
    trusted = about(labels.where("quality = 1").select("doc_id").distinct(), sample)
    good = _measured(docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id"))
    if not len(good):
        return None
    unlabelled = _measured(about(docs, sample, seed=8))
    return train(good, unlabelled, share_of_good(good, unlabelled))


def quality_of(text: Column, model: QualityModel | None) -> Column:
    """How likely a whole text is good, from 0 to 1.

    Null and empty texts are measured as all zeros.  Without a model every
    score is 0.5.
    """

    @F.arrow_udf("double")
    def rate(column: pa.Array) -> pa.Array:
        if model is None:
            return pa.array(np.full(len(column), 0.5))
        return pa.array(np.concatenate([np.zeros(0), *(model.score(measure(part)) for part in cut(column))]))

    return rate(text)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id, score`` for every document; see ``quality_of``."""
    return docs.select("doc_id", quality_of(F.col("text"), model).alias("score"))
