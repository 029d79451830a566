"""Find benchmark items that training documents contain, whole or nearly whole.

A document's windows are as long as the item they may hold, and each gets a
256-bit SimHash of its words.  A multi-index finds every item of that length
whose fingerprint lies within the radius: of 16 blocks, two such fingerprints
have one that differs in three bits or fewer.  Blocks are stored with up to one
bit changed and looked up with up to two.  What is found is then compared
exactly, by the weighted similarity of five-word shingles.

Windows that hold too few of the benchmark's shingles to be similar to any item
get no fingerprint.  This loses nothing and passes over nearly all text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.llm.hashing import mix, shingle_hashes, slices, word_hashes

#: Words of a shingle, and the least weighted similarity of a window to its item, in percent.
SHINGLE, PERCENT = 5, 80
#: Blocks of 16 bits in a fingerprint, and the bits in which fingerprints of similar passages may differ.
#: Passages at the least similarity differ in 38 of the 256 bits on average, unrelated ones in 128.
BLOCKS, RADIUS = 16, 63
#: Characters of benchmark text that one pass over the documents looks for.
PASS_CHARS = 8 << 20
#: Words of a text in which windows that are looked up together start.
STRETCH = 512

_SEEN = 1 << 22
_SEEDS = np.arange(1, BLOCKS // 4 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _changes(most: int) -> np.ndarray:
    """All ways to change up to ``most`` bits of a block."""
    return np.array([bits for bits in range(1 << 16) if bits.bit_count() <= most], dtype=np.uint64)


STORED, LOOKED_UP = _changes(1), _changes(2)


def simhash(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The fingerprint of each window of ``size`` words, as blocks: the majority of every bit.

    ``starts`` must rise.
    """
    first = starts[0]
    words = words[first:starts[-1] + size]
    before = np.zeros((len(words) + 1, 16 * BLOCKS), dtype=np.int32)
    np.cumsum(np.unpackbits(mix(words[:, None] + _SEEDS).view(np.uint8), axis=1), axis=0, out=before[1:])
    votes = before[starts - first + size] - before[starts - first]
    return np.packbits(2 * votes > size, axis=1).view(np.uint16)


def _block_keys(prints: np.ndarray, sizes: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """A number for every fingerprint, block and change: the words it covers, the block's place and its bits."""
    places = sizes.astype(np.uint64)[:, None] << np.uint64(20) | np.arange(BLOCKS, dtype=np.uint64) << np.uint64(16)
    return (places | prints)[:, :, None] ^ changes


class ItemIndex:
    """The items of a benchmark by the blocks of their fingerprints."""

    def __init__(self, ids: list[int | None], texts: pa.Array):
        words, bounds = word_hashes(texts)
        self.ids, self.sizes = ids, np.diff(bounds)
        self.prints = np.zeros((len(ids), BLOCKS), dtype=np.uint16)
        self.words = [words[first:last] for first, last in zip(bounds, bounds[1:])]
        self.shingles: list[Counter] = [Counter()] * len(ids)
        #: Item lengths in rising order, and all shingles, for each number of words in a shingle.
        self.lengths: dict[int, list[int]] = {}
        self.known: dict[int, np.ndarray] = {}
        self.seen: dict[int, np.ndarray] = {}
        for width in range(1, SHINGLE + 1):
            own = np.flatnonzero(self.sizes >= width if width == SHINGLE else self.sizes == width)
            if not len(own):
                continue
            shingles, ends = shingle_hashes(words, bounds, width)
            for i in own:
                self.prints[i] = simhash(words, bounds[i:i + 1], self.sizes[i])[0]
                self.shingles[i] = Counter(shingles[ends[i]:ends[i + 1]].tolist())
            self.lengths[width] = np.unique(self.sizes[own]).tolist()
            self.known[width] = np.unique(np.concatenate([shingles[ends[i]:ends[i + 1]] for i in own]))
            self.seen[width] = np.zeros(_SEEN, dtype=bool)
            self.seen[width][self.known[width] >> np.uint64(42)] = True
        filled = np.flatnonzero(self.sizes)
        keys = _block_keys(self.prints[filled], self.sizes[filled], STORED).reshape(len(filled), -1)
        order = np.argsort(keys, axis=None)
        self.keys, self.items = keys.ravel()[order], filled[order // max(keys.shape[1], 1)]
        self.marked = np.zeros(BLOCKS << 16, dtype=bool)

    def holds(self, width: int, shingles: np.ndarray) -> np.ndarray:
        """Whether each shingle occurs in an item."""
        found = self.seen[width][shingles >> np.uint64(42)]
        maybe = np.flatnonzero(found)
        place = np.searchsorted(self.known[width], shingles[maybe])
        found[maybe] = self.known[width][np.minimum(place, len(self.known[width]) - 1)] == shingles[maybe]
        return found

    def near(self, prints: np.ndarray, size: int) -> np.ndarray:
        """Pairs of a fingerprint's row and an item of this length within the radius."""
        keys = _block_keys(prints, np.zeros(1, dtype=np.int64), LOOKED_UP).reshape(-1)
        first, last = np.searchsorted(self.keys, np.array([size, size + 1], dtype=np.uint64) << np.uint64(20))
        stored = self.keys[first:last] & np.uint64(len(self.marked) - 1)
        self.marked[stored.view(np.int64)] = True
        hits = np.flatnonzero(self.marked[keys.view(np.int64)])
        self.marked[stored.view(np.int64)] = False
        low = first + np.searchsorted(stored, keys[hits])
        many = first + np.searchsorted(stored, keys[hits], side="right") - low
        items = self.items[np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())]
        rows = np.repeat(hits // (BLOCKS * len(LOOKED_UP)), many)
        rows, items = np.divmod(np.unique(rows * len(self.ids) + items), len(self.ids))
        near = np.bitwise_count(prints[rows] ^ self.prints[items]).sum(axis=1) <= RADIUS
        return np.stack([rows[near], items[near]], axis=1)

    def search(self, width: int, words: np.ndarray, shingles: np.ndarray, held: np.ndarray) -> dict[int, tuple[float, int]]:
        """Each item that a text contains, with the best similarity and where that window starts."""
        best: dict[int, tuple[float, int, int]] = {}
        before = np.append(0, np.cumsum(held))
        for size in self.lengths[width]:
            full = size - width + 1
            own = min(full, len(shingles))
            # A similar window shares at least this many shingles with its item, times 100 + PERCENT.
            least = PERCENT * (own + full)
            if (100 + PERCENT) * before[-1] < least:
                break
            windows = np.flatnonzero((100 + PERCENT) * (before[own:] - before[:len(before) - own]) >= least)
            while len(windows):
                starts, windows = np.split(windows, np.searchsorted(windows, windows[:1] + STRETCH))
                prints = simhash(words, starts, min(size, len(words)))
                for row, item in self.near(prints, size).tolist():
                    start = int(starts[row])
                    there, wanted = Counter(shingles[start:start + own].tolist()), self.shingles[item]
                    shared = (there & wanted).total()
                    alike = shared / (own + full - shared)
                    if 100 * shared >= PERCENT * (own + full - shared):
                        window = words[start:start + size]
                        in_place = int((window == self.words[item][:len(window)]).sum())
                        best[item] = max(best.get(item, (0.0, 0, 0)), (alike, in_place, -start))
        return {item: (alike, -start) for item, (alike, _, start) in best.items()}


@lru_cache(maxsize=1)
def _index(sent: Broadcast) -> ItemIndex:
    """The index of the items sent, built once in each Python worker."""
    ids, texts = sent.value
    return ItemIndex(ids, pa.array(texts, pa.string()))


def _passes(benchmark: DataFrame) -> list[tuple[int, int]]:
    """Cut the benchmark into ranges of hash values that hold about PASS_CHARS characters each."""
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    return [(i, n) for n in [chars // PASS_CHARS + 1] for i in range(n)]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item that a document contains.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id, item_id, start_word,
    n_words, similarity, doc_words``: for each document and item the most similar
    window, the item's length and the document's, in words.  Of equally similar windows
    the one with most words in the item's places counts, then the first.
    Case does not matter.  Shingles weigh as much as they occur.  An item of fewer
    than five words is one shingle of its own length, so it is found only word for
    word.  Null texts and texts without words hold nothing and are found nowhere;
    an empty table on either side gives an empty result.

    The tasks hold PASS_CHARS characters of the benchmark at once; a larger one is
    looked for in several passes over the documents.
    """
    docs = docs.select("doc_id", F.lower("text").alias("text"))
    items = benchmark.where("text is not null").select("item_id", F.lower("text").alias("text")).distinct()
    found = []
    for part, parts in _passes(items):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found.append(_scan(docs, [r["item_id"] for r in rows], [r["text"] for r in rows]))
    return reduce(DataFrame.unionByName, found)


def _scan(docs: DataFrame, ids: list[int], texts: list[str]) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast((ids, texts))
    names = ["doc_id", "item_id", "start_word", "n_words", "similarity", "doc_words"]
    types = [pa.int64()] * 4 + [pa.float64(), pa.int64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(sent)
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds = word_hashes(part.column("text"))
                rows = []
                for width in index.lengths:
                    shingles, ends = shingle_hashes(words, bounds, width)
                    held = index.holds(width, shingles)
                    for i in np.unique(np.searchsorted(ends, np.flatnonzero(held), side="right") - 1):
                        text, own = words[bounds[i]:bounds[i + 1]], slice(ends[i], ends[i + 1])
                        doc = part.column("doc_id")[int(i)].as_py()
                        for k, (alike, start) in index.search(width, text, shingles[own], held[own]).items():
                            rows.append((doc, index.ids[k], start, int(index.sizes[k]), alike, len(text)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = "doc_id long, item_id long, start_word long, n_words long, similarity double, doc_words long"
    return docs.mapInArrow(scan, schema)
