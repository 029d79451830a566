"""Language identification by rank-order profiles of character n-grams.

Each language has a profile: its most frequent n-grams of one to three letters,
in order of frequency.  A document's own n-grams are ranked the same way and
compared with every profile by the out-of-place distance, the sum of how far
each n-gram's rank is from its rank in the profile.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgflow.llm.samples import about_each

#: N-grams of a profile, and so the largest distance of one n-gram.
RANKS = 400
#: Documents that each language's profile is learnt from, at most about this many.
SAMPLE = 20_000
UNDETERMINED = "und"


@cache
def _folded() -> np.ndarray:
    """Each code point's lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, dtype=np.int64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def ranked_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text and their counts, most frequent first.

    Words are runs of letters with a blank at either end.  Equal counts are
    ordered by the n-gram's code.
    """
    letters = _folded()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    letters = np.concatenate([[0], letters, [0]])
    kept = letters != 0
    kept[1:] |= letters[:-1] != 0
    kept[0] = True
    letters = letters[kept]
    if len(letters) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = (letters[:-1] << 21) | letters[1:]
    triples = (pairs[:-1] << 21) | letters[2:]
    grams = np.concatenate([letters[letters != 0], pairs, triples[letters[1:-1] != 0]])
    grams.sort()
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    counts = np.diff(np.append(starts, len(grams)))
    order = np.argsort(-counts, kind="stable")
    return grams[starts][order], counts[order]


def learn_profiles(docs: DataFrame, sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams, from documents with ``text`` and ``lang``.

    At most about ``sample`` documents of each language are read, picked by a hash
    of their id, and all of a language that has fewer.
    Rows without a language or text are left out.  What reaches the driver is
    ``RANKS`` n-grams for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, list] = defaultdict(list)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                total[lang].append(ranked_grams(text))
                if len(total[lang]) >= 200:
                    total[lang] = [_added(total[lang])]
        for lang, parts in total.items():
            grams, counts = _added(parts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": counts})

    known = about_each(docs.where("lang is not null and text is not null").select("doc_id", "lang", "text"), "lang", sample)
    counts = known.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", rank).where(F.col("rank") <= RANKS)
    profiles: dict[str, list[int]] = defaultdict(list)
    for row in top.orderBy("lang", "rank").collect():
        profiles[row["lang"]].append(row["gram"])
    return {lang: np.array(grams, dtype=np.int64) for lang, grams in profiles.items()}


def _added(parts: list) -> tuple[np.ndarray, np.ndarray]:
    grams, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    counts = np.bincount(place, weights=np.concatenate([p[1] for p in parts]), minlength=len(grams))
    return grams, counts.astype(np.int64)


def language_of(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """The language of a whole text as a struct of ``lang_pred`` and ``score``.

    ``score`` runs from 0, nothing in common with the nearest profile, to 1, the
    same order; equal distances go to the language that sorts first.  Texts that
    are null or hold no letter, and all texts when there is no profile, are ``und``
    with score 0.
    """
    names = sorted(profiles)
    grams = np.unique(np.concatenate([profiles[n] for n in names])) if names else np.zeros(0, np.int64)
    ranks = np.full((len(names), len(grams) + 1), -1, dtype=np.int64)
    for i, name in enumerate(names):
        ranks[i, np.searchsorted(grams, profiles[name])] = np.arange(len(profiles[name]))

    def nearest(text: str | None) -> tuple[str, float]:
        own = ranked_grams(text)[0][:RANKS] if text else ()
        if not len(own) or not names:
            return UNDETERMINED, 0.0
        place = np.searchsorted(grams, own)
        place[grams[np.minimum(place, len(grams) - 1)] != own] = len(grams)
        found = ranks[:, place]
        apart = np.where(found < 0, RANKS, np.abs(found - np.arange(len(own)))).sum(axis=1)
        best = int(apart.argmin())
        return names[best], 1 - float(apart[best]) / (RANKS * len(own))

    @F.arrow_udf("lang_pred string, score double")
    def predict(column: pa.Array) -> pa.Array:
        said = [nearest(text.as_py()) for text in column]
        return pa.StructArray.from_arrays(
            [pa.array([s[0] for s in said], pa.string()), pa.array([s[1] for s in said], pa.float64())], ["lang_pred", "score"]
        )

    return predict(text)


def has_letters(text: Column) -> Column:
    """Whether a text holds a letter of any script; false for null."""

    @F.arrow_udf("boolean")
    def look(column: pa.Array) -> pa.Array:
        return pa.array([any(map(str.isalpha, text.as_py() or "")) for text in column], pa.bool_())

    return look(text)


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document; see ``language_of``."""
    return docs.select("doc_id", language_of(F.col("text"), profiles).alias("found")).select("doc_id", "found.*")
