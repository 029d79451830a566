"""Find the phrases of a corpus whose words belong together.

Phrases are counted in a trie of word ids: a shallow upper part picks a
container by the first word (and by the second, once a container has burst), and
the container counts what follows.  When a task holds too many phrases it writes
out its largest containers whole, each as a sorted run, and Spark merges the runs
by phrase, so a phrase or first word that fills a third of the corpus costs one
row per run.

A phrase cannot be frequent unless its words are, nor one of three or four words
unless its pairs are.  Words are therefore counted first, then pairs of frequent
words, then longer phrases of frequent pairs.  What is frequent travels to the
tasks as a bit set of fixed size.  Two phrases can share a bit, so it lets some
rare phrases through to be counted, but it never loses a frequent one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgflow.llm.bitsets import is_set, shared_bits
from msgflow.llm.hashing import slices, text_buffer
from msgflow.llm.scratch import stored

LONGEST = 4
#: Phrases that a task counts before it writes some out.
HELD_PHRASES = 300_000
#: Bytes of text whose words a task handles at once, unless one text is longer.
SLICE_BYTES = 1 << 20
#: Entries beyond which a container bursts into one for each second word.
CONTAINER_PHRASES = 4096
#: Bits of the set of frequent phrases (16 MB).
MARK_BITS = 1 << 27

_ID_BITS = 21  # three words fit one 63-bit number
_IDS = (1 << _ID_BITS) - 1
_STEP = 1_000_003

#: What a byte is to a text: 0 part of a word, 1 a blank between words, 2 the end of a piece.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class PhraseTrie:
    """Counts of phrases of word ids, in containers that burst and leave whole.

    The trie lies flat in three columns sorted by phrase, so a container is a run of rows.
    """

    def __init__(self) -> None:
        self._ids: dict[str, int] = {}
        self._langs: dict[str, int] = {}
        self._first = self._rest = self._counts = np.zeros(0, dtype=np.int64)

    def add(self, langs: list[str], lang: np.ndarray, words: pa.Array, phrases: np.ndarray) -> None:
        """Count phrases (rows of positions in ``words``) of the languages at ``lang`` in ``langs``."""
        held = np.zeros(len(words), dtype=bool)
        held[phrases] = True
        used = np.flatnonzero(held)
        if len(self._ids) + len(used) > _IDS:
            raise ValueError("one text holds too many different frequent words to number them")
        ids = np.zeros(len(words), dtype=np.int64)
        ids[used] = [self._ids.setdefault(w, len(self._ids)) for w in words.take(pa.array(used)).to_pylist()]
        own = np.array([self._langs.setdefault(x, len(self._langs)) for x in langs], dtype=np.int64)
        first = (own[lang] << _ID_BITS) | ids[phrases[:, 0]]
        rest = np.zeros(len(phrases), dtype=np.int64)
        for k in range(1, LONGEST):
            rest <<= _ID_BITS
            if k < phrases.shape[1]:
                rest |= ids[phrases[:, k]] + 1
        first, rest = np.concatenate([self._first, first]), np.concatenate([self._rest, rest])
        counts = np.concatenate([self._counts, np.ones(len(phrases), dtype=np.int64)])
        order = _phrase_order(first, rest)
        first, rest = first[order], rest[order]
        at = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (rest[1:] != rest[:-1])]))
        self._first, self._rest, self._counts = first[at], rest[at], np.add.reduceat(counts[order], at)

    def crowded(self) -> bool:
        return len(self._first) > HELD_PHRASES or len(self._ids) > _IDS // 2

    def spill(self) -> Iterator[pa.RecordBatch]:
        """Write out containers, the largest first, until at most half of the phrases are left."""
        if len(self._ids) > _IDS // 2:
            yield from self.finish()
            self.__init__()
            return
        sizes = self._container_sizes()
        largest = np.argsort(-sizes, kind="stable")
        enough = np.searchsorted(np.cumsum(sizes[largest]), len(self._first) - len(self._first) // 2) + 1
        leaves = np.zeros(len(sizes), dtype=bool)
        leaves[largest[:enough]] = True
        leaves = np.repeat(leaves, sizes)
        yield from self._written(np.flatnonzero(leaves))
        self._first, self._rest, self._counts = self._first[~leaves], self._rest[~leaves], self._counts[~leaves]

    def finish(self) -> Iterator[pa.RecordBatch]:
        """Write out all that is left."""
        yield from self._written(np.arange(len(self._first)))

    def _container_sizes(self) -> np.ndarray:
        """Phrases in each container: those of one first word, or of its second words once it has burst."""
        other = self._first[1:] != self._first[:-1]
        sizes = np.diff(np.flatnonzero(np.concatenate([[True], other, [True]])))
        second = self._rest >> 2 * _ID_BITS
        burst = np.repeat(sizes > CONTAINER_PHRASES, sizes)
        other |= burst[1:] & (second[1:] != second[:-1])
        return np.diff(np.flatnonzero(np.concatenate([[True], other, [True]])))

    def _written(self, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        words, langs = pa.array(list(self._ids), pa.string()), pa.array(list(self._langs), pa.string())
        for k in range(0, len(rows), 50_000):
            some = rows[k:k + 50_000]
            yield _rows(words, langs, self._first[some], self._rest[some], self._counts[some])


def _phrase_order(first: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The order of phrases by their words; single numbers sort much faster than two columns."""
    if len(rest) > _IDS:
        return np.lexsort((rest, first))
    if (rest & ((1 << 2 * _ID_BITS) - 1)).any():
        order = np.argsort(rest)
        rank = np.empty_like(order)
        rank[order[1:]] = np.cumsum(rest[order[1:]] != rest[order[:-1]])
        rank[order[0]] = 0
    else:
        rank = rest >> 2 * _ID_BITS  # of a pair, this is all
    return np.argsort(first << _ID_BITS | rank)


def _rows(words: pa.Array, langs: pa.Array, head: np.ndarray, tail: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    parts = [words.take(pa.array(head & _IDS))]
    for k in range(LONGEST - 2, -1, -1):
        word = ((tail >> k * _ID_BITS) & _IDS) - 1
        parts.append(words.take(pa.array(word, mask=word < 0)))
    phrase = pc.binary_join_element_wise(*parts, " ", null_handling="skip")
    return pa.record_batch([langs.take(pa.array(head >> _ID_BITS)), phrase, pa.array(counts)], ["lang", "phrase", "n"])


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, the word at each place, the piece it is in and the text it is from."""
    raw, bounds = text_buffer(texts)
    kind = _KIND[raw]
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = kind == 0
    fresh = np.zeros(len(raw) + 1, dtype=bool)
    fresh[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | fresh))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | fresh))
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return pa.array([], pa.string()), none, none, none
    edges = np.empty(2 * len(starts), dtype=np.int32)
    edges[0::2], edges[1::2] = starts, ends
    both = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(_LOWER[raw]))
    found = both.take(pa.array(np.arange(0, len(edges) - 1, 2))).dictionary_encode()
    text = np.searchsorted(bounds, starts, side="right") - 1
    piece = np.cumsum(kind == 2)[starts] + text
    return found.dictionary, found.indices.to_numpy().astype(np.int64), piece, text


def _marks(codes: list) -> object:
    """The bit of a phrase, from the checksums of its language and words (numbers, arrays or columns)."""
    return reduce(lambda slot, code: (slot * _STEP + code) % MARK_BITS, codes[1:], codes[0] % MARK_BITS)


def _counter(sizes: tuple[int, ...], span: int, marks: Broadcast):
    """Count phrases of the given sizes of which every run of ``span`` words is marked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words, word, piece, text = _split_words(part.column("text"))
                if not len(word):
                    continue
                langs = part.column("lang").dictionary_encode()
                lang = langs.indices.to_numpy().astype(np.int64)[text]
                names = langs.dictionary.to_pylist()
                code = np.array([zlib.crc32(w.encode()) for w in words.to_pylist()], dtype=np.int64)[word]
                own = np.array([zlib.crc32(x.encode()) for x in names], dtype=np.int64)[lang]
                runs = len(word) - span + 1
                known = is_set(marks, _marks([own[:max(runs, 0)], *(code[k:k + max(runs, 0)] for k in range(span))]))
                for size in sizes:
                    places = len(word) - size + 1
                    if places <= 0:
                        continue
                    good = piece[:places] == piece[size - 1:]
                    for k in range(size - span + 1):
                        good &= known[k:k + places]
                    at = np.flatnonzero(good)
                    if len(at):
                        trie.add(names, lang[at], words, word[at[:, None] + np.arange(size)])
                if trie.crowded():
                    yield from trie.spill()
        yield from trie.finish()

    return count


def _frequent(docs: DataFrame, known: DataFrame, sizes: tuple[int, ...], span: int, least: int) -> DataFrame:
    """Phrases of the given sizes with at least ``least`` occurrences, from known ones of ``span`` words."""
    words = F.split("phrase", " ")
    codes = [F.crc32(F.col("lang").cast("binary")), *(F.crc32(words[k].cast("binary")) for k in range(span))]
    slots = known.select(_marks(codes).alias("slot"))
    marks = shared_bits(slots, MARK_BITS)
    counted = docs.mapInArrow(_counter(sizes, span, marks), "lang string, phrase string, n long")
    return stored(counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def count_phrases(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Count the phrases of up to four words in whole texts, per language.

    ``docs`` needs ``text`` and ``lang``.  A-Z are lower-cased.  Texts are cut into pieces at
    ``.,;:!?`` and line ends, and pieces into words at blanks and tabs; a phrase lies within a
    piece.  Null texts count as empty, a null language as ``und``.  Returns the phrases
    (``lang``, ``phrase``, ``n``) with at least ``least`` occurrences, and each language's
    number of words (``lang``, ``n``).  Without words, both are empty.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select("lang", F.explode(F.split(lower, r"[ \t.,;:!?\n\x0B\f\r]+")).alias("phrase"))
    words = stored(words.where("phrase != ''").groupBy("lang", "phrase").agg(F.count("*").alias("n")))
    single = words.where(F.col("n") >= least)
    pairs = _frequent(docs, single, (2,), 1, least)
    longer = _frequent(docs, pairs, (3, 4), 2, least)
    return single.unionByName(pairs).unionByName(longer), words.groupBy("lang").agg(F.sum("n").alias("n"))


def _words(first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, top: int = 2000, least: int = 30, within: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words per language whose parts belong together most.

    A phrase that occurs ``a`` times is cut after each of its words into parts that occur ``l``
    and ``r`` times; the cut with the lowest ``2000000 * a / (l + r)``, rounded down, is its score
    (ties: the first cut).  Phrases inside a longer one that occurs at least ``within`` percent
    as often are left out.  Ties in the ranking go to the more frequent phrase, then to the
    smaller text.  Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``.  See ``count_phrases`` for words, nulls and empty tables.
    """
    counts, totals = count_phrases(docs, least)
    candidates = counts.withColumn("words", F.split("phrase", " ")).where("size(words) > 1").withColumnRenamed("n", "a")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "k", _words(1, F.col("k")).alias("left"), _words(F.col("k") + 1, F.size("words")).alias("right")
    )
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("cast(2000000 * cast(a as decimal(30, 0)) div (cast(l as decimal(30, 0)) + r) as bigint)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    spans = F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("words") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: _words(at, size)),
    ))
    inside = candidates.where("size(words) > 2").select("lang", F.explode(spans).alias("phrase"), "a")
    inside = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.expr(f"100 * cast(longer as decimal(30, 0)) >= {int(within)} * cast(a as decimal(30, 0))")
    left = scored.join(inside, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
