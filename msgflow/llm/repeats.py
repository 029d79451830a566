"""Remove passages that an earlier text, or the same text further up, already holds.

Suffixes of texts are sorted, and the lengths of the prefixes that neighbours
share form a tree of intervals: each interval holds all places at which one
string goes on in different ways.  Places whose text also differs to the left
of that string end a repeat on both sides, so an interval split by what stands
to the left gives the longest repeats with all their places.

Only suffixes at *anchors* are sorted.  An anchor is where the lowest hash of 32
bytes lies among those of any 100 bytes.  It depends on these 100 bytes alone, so
two copies of a passage have the same anchors, and an anchor's text up to 68
bytes to the left and 100 to the right covers every 100 bytes it stands for.
Anchors whose 32 bytes occur once in the corpus are left out first, by a bit set
of fixed size (when it is crowded, more anchors pass, never fewer).  Places with
equal surroundings are compared as one.  Where very many different surroundings
share an anchor, no task could sort them all; each 100 bytes around such an anchor
are then hashed, and Spark finds where each hash comes first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.llm.bitsets import is_set, shared_bits
from msgflow.llm.hashing import mix, slices, text_buffer
from msgflow.llm.scratch import settled, stored

#: Bytes of the shortest passage that counts as a repeat.
LEAST = 100
#: Bytes that an anchor's hash covers.
GRAM = 32
#: Text kept to the left and right of an anchor.
LEFT, RIGHT = LEAST - GRAM, LEAST
#: Surroundings of one anchor that a task compares at once.
GROUP = 10_000
#: Bits of the set of repeated anchors (32 MB).
MARK_BITS = 1 << 28
#: Bytes of text hashed at once, so that the work arrays stay in the processor's cache.
BLOCK = 1 << 15

_BASE = 0x9E3779B97F4A7C15
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_WEIGHTS = mix(np.arange(1000, 1000 + LEFT + RIGHT + 2, dtype=np.uint64)) | np.uint64(1)


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The minimum or maximum of every ``width`` neighbouring values."""
    have = 1
    while 2 * have <= width:
        values = pick(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return pick(values[:-rest], values[rest:]) if rest else values


def _grams(raw: np.ndarray) -> np.ndarray:
    """The hash of every 32 neighbouring bytes, never 0."""
    values, have = _CODES[raw], 1
    while have < GRAM:
        values = values[:-have] * np.uint64(pow(_BASE, have, 1 << 64)) + values[have:]
        have *= 2
    return mix(values) | np.uint64(1)


def find_anchors(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all texts in a buffer."""
    width = LEAST - GRAM + 1
    chosen = np.zeros(len(raw), dtype=bool)
    hashes = np.zeros(len(raw), dtype=np.uint64)
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(raw)) >= LEAST
    for low in range(0, len(raw) - LEAST + 1, BLOCK):
        high = min(low + BLOCK, len(raw) - LEAST + 1)
        grams = _grams(raw[low:high + LEAST - 1])
        lowest = np.where(room[low:high], _slide(grams, width, np.minimum), np.uint64(0))
        edge = np.zeros(width - 1, dtype=np.uint64)
        chosen[low:low + len(grams)] |= _slide(np.concatenate([edge, lowest, edge]), width, np.maximum) == grams
        hashes[low:low + len(grams)] = grams
    at = np.flatnonzero(chosen)
    return at, hashes[at]


def _surroundings(raw: np.ndarray, at: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """The bytes left of each anchor, nearest first, those from it on, and how many of either lie in its text."""
    left, right = np.minimum(at - start, LEFT), np.minimum(end - at, RIGHT)
    before = raw[np.maximum(at[:, None] - 1 - np.arange(LEFT), 0)]
    after = raw[np.minimum(at[:, None] + np.arange(RIGHT), len(raw) - 1)]
    before[np.arange(LEFT) >= left[:, None]] = 0
    after[np.arange(RIGHT) >= right[:, None]] = 0
    return before, after, left, right


def _binary(rows: np.ndarray) -> pa.Array:
    offsets = (np.arange(len(rows) + 1) * rows.shape[1]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _bytes(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(column.buffers()[2], dtype=np.uint8)[column.offset * width:(column.offset + len(column)) * width].reshape(-1, width)


def _slot(hashes: np.ndarray) -> np.ndarray:
    """A hash's bit.  Anchors have low hashes, so it comes from the lower half."""
    return ((hashes >> np.uint64(1)) % np.uint64(MARK_BITS)).astype(np.int64)


def _anchor_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            slots = _slot(find_anchors(*text_buffer(part.column("text")))[1])
            yield pa.record_batch([pa.array(slots)], ["slot"])


def _anchors(marks: Broadcast, whole: bool):
    """Places of anchors whose hash is marked, with a hash of their surroundings.

    ``whole`` adds the surroundings themselves, once for all equal ones of a slice of the texts.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                raw, bounds = text_buffer(part.column("text"))
                at, hashes = find_anchors(raw, bounds)
                good = is_set(marks, _slot(hashes))
                at, hashes = at[good], hashes[good]
                text = np.searchsorted(bounds, at, side="right") - 1
                ids, seen = part.column("doc_id").to_numpy()[text], np.zeros(0, dtype=np.int64)
                for low in range(0, len(at), 20_000):
                    some = slice(low, low + 20_000)
                    start, end = bounds[text[some]], bounds[text[some] + 1]
                    before, after, left, right = _surroundings(raw, at[some], start, end)
                    near = np.concatenate([before, after, left[:, None], right[:, None]], axis=1).astype(np.uint64) @ _WEIGHTS
                    near = mix(near).view(np.int64)
                    rows = pa.record_batch({
                        "key": hashes[some].view(np.int64), "near": near, "doc_id": ids[some], "at": at[some] - start,
                        **({"before": _binary(before), "after": _binary(after), "left": left, "right": right} if whole else {}),
                    })
                    if whole:
                        order = np.lexsort((at[some] - start, ids[some], near))
                        first = order[np.concatenate([[True], np.diff(near[order]) != 0])]
                        rows = rows.take(pa.array(first[~np.isin(near[first], seen)]))
                        seen = np.union1d(seen, near[first])
                    yield rows

    return find


def _shared(rows: np.ndarray, a: np.ndarray, b: np.ndarray, have: np.ndarray) -> np.ndarray:
    """How many first bytes the rows ``a`` and ``b`` share, of those that each has."""
    differ = rows[a] != rows[b]
    lengths = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return np.minimum(lengths, np.minimum(have[a], have[b]))


def prefix_intervals(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tree of common prefixes of sorted rows, as intervals: length shared, first and last row.

    ``shared[i]`` is what rows ``i`` and ``i + 1`` share; 0 belongs to no interval.  One scan with a
    stack opens an interval where more is shared than before and closes it where less is.
    """
    found: list[tuple[int, int, int]] = []
    stack: list[tuple[int, int]] = []
    for row, length in enumerate([*shared.tolist(), 0]):
        start = row
        while stack and stack[-1][0] > length:
            top, start = stack.pop()
            found.append((top, start, row))
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, start))
    length, first, last = np.array(found, dtype=np.int64).reshape(-1, 3).T
    return length, first, last


def _members(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows of all intervals one after another, the interval of each, and where each interval begins."""
    sizes = last - first + 1
    starts = np.cumsum(sizes) - sizes
    interval = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(interval)) - starts[interval] + first[interval], interval, starts


def earlier_matches(
    key: np.ndarray, order: np.ndarray, before: np.ndarray, after: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """How far the text around each anchor repeats an earlier one, to the left and right; 0 and 0 if nowhere.

    Rows are sorted by key and ``after``.  ``order`` numbers them from the earliest place to the latest.
    """
    back, on = np.zeros(len(key), dtype=np.int64), np.zeros(len(key), dtype=np.int64)
    rows = np.arange(len(key))
    shared = _shared(after, rows[:-1], rows[1:], right)
    length, first, last = prefix_intervals(np.where((key[1:] == key[:-1]) & (shared >= GRAM), shared, 0))
    if not len(length):
        return back, on
    # Within each interval, sort the places by what stands to their left.  Where that begins to
    # differ, a repeat ends on both sides.  Lengths are one too high here, as a repeat may begin at its anchor.
    row, interval, _ = _members(first, last)
    rank = np.empty(len(key), dtype=np.int64)
    rank[np.lexsort((left, np.ascontiguousarray(before).view(f"S{LEFT}").ravel()))] = rows
    row = row[np.lexsort((rank[row], interval))]
    length = length[interval]
    shared = _shared(before, row[:-1], row[1:], left)
    longer, first, last = prefix_intervals(
        np.where((interval[1:] == interval[:-1]) & (shared + length[:-1] >= LEAST), shared + 1, 0)
    )
    if len(longer):
        place, repeat, starts = _members(first, last)
        time = order[row[place]]
        late = time > np.minimum.reduceat(time, starts)[repeat]
        np.maximum.at(back, row[place[late]], longer[repeat[late]] - 1)
        np.maximum.at(on, row[place[late]], length[place[late]])
    return back, on


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by key, in batches that hold whole groups."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        keys = held["key"].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield held.slice(0, cut)
            held = held.slice(cut)
    if held is not None and held.num_rows:
        yield held


def _scan_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _whole_groups(batches):
        column = {name: batch[name].to_numpy() for name in ("key", "near", "doc_id", "at", "left", "right")}
        order = np.empty(batch.num_rows, dtype=np.int64)
        order[np.lexsort((column["at"], column["doc_id"]))] = np.arange(batch.num_rows)
        back, on = earlier_matches(
            column["key"], order, _bytes(batch["before"], LEFT), _bytes(batch["after"], RIGHT), column["left"], column["right"]
        )
        some = on > 0
        yield pa.record_batch({"near": column["near"][some], "back": back[some], "on": on[some]})


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each 100 bytes around an anchor that hold its 32 bytes, and tell where they start."""
    width, starts = LEFT + RIGHT, np.arange(LEFT + 1)
    powers = np.array([pow(_BASE, k, 1 << 64) for k in range(width)], dtype=np.uint64)
    inverse = np.array([pow(_BASE, -k, 1 << 64) for k in range(LEFT + 1)], dtype=np.uint64)
    for batch in batches:
        left, right = batch["left"].to_numpy(), batch["right"].to_numpy()
        text = np.concatenate([_bytes(batch["before"], LEFT)[:, ::-1], _bytes(batch["after"], RIGHT)], axis=1)
        total = np.zeros((len(text), width + 1), dtype=np.uint64)
        np.cumsum(_CODES[text] * powers, axis=1, out=total[:, 1:])
        passage = mix((total[:, LEAST:LEAST + LEFT + 1] - total[:, :LEFT + 1]) * inverse).view(np.int64)
        row, start = np.nonzero((starts >= LEFT - left[:, None]) & (starts + LEAST <= LEFT + right[:, None]))
        yield pa.record_batch({
            "passage": passage[row, start], "near": batch["near"].to_numpy()[row], "doc_id": batch["doc_id"].to_numpy()[row],
            "start": batch["at"].to_numpy()[row] - LEFT + start, "back": LEFT - start,
        })


_PLACE = "key long, near long, doc_id long, at long"
_AROUND = f"{_PLACE}, before binary, after binary, left long, right long"


def _matches(around: DataFrame) -> DataFrame:
    """How far the surroundings of anchors repeat earlier ones: ``near``, ``back``, ``on``."""
    crowded = stored(around.groupBy("key").count().where(F.col("count") > GROUP).select("key"))
    groups = around.join(crowded, "key", "left_anti").repartition("key").sortWithinPartitions("key", "after", "right")
    matches = groups.mapInArrow(_scan_groups, "near long, back long, on long")
    # A passage in very many texts costs one row per task here, whatever surrounds it.
    passages = around.join(crowded, "key").mapInArrow(_passages, "passage long, near long, doc_id long, start long, back long")
    place = F.struct("doc_id", "start")
    first = passages.groupBy("passage").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = passages.join(first, "passage").where(place != F.col("first"))
    return matches.unionByName(later.select("near", "back", (LEAST - F.col("back")).alias("on")))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the repeats out of each text and describe what is left."""
    for batch in batches:
        out = []
        for number, doc_id in enumerate(batch["doc_id"].to_pylist()):
            text = batch["text"][number].as_buffer()
            raw = memoryview(text) if text is not None else memoryview(b"")
            cuts, digest, kept, removed = batch["cuts"][number], hashlib.sha256(), 0, 0
            spans = 0
            if cuts.is_valid:
                start, end = (cuts.values.field(k).to_numpy() for k in (0, 1))
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.maximum.accumulate(np.minimum(end[order], len(raw)))
                new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
                spans = len(new)
                for low, high in zip(start[new].tolist(), end[np.append(new[1:] - 1, len(end) - 1)].tolist()):
                    digest.update(raw[kept:low])
                    removed += high - low
                    kept = high
            digest.update(raw[kept:])
            out.append((doc_id, len(raw), removed, spans, digest.hexdigest()))
        columns = zip(*out) if out else [[]] * 5
        types = [pa.int64()] * 4 + [pa.string()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove each byte that lies in 100 bytes of text which also start earlier.

    ``docs`` needs ``doc_id`` (a number) and ``text``; other columns are ignored.  Earlier means in a
    text with a smaller id, or further up in the same text.  Texts count as UTF-8 bytes and are judged
    as they came.  Returns for each row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of bytes
    removed) and ``kept_sha256`` of the bytes left.  Null texts count as empty.  Rows that are repeated
    whole count as one text, and rows without an id lose nothing and take nothing from others.  An empty
    table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = docs.where("doc_id is not null")
    slots = texts.select("text").mapInArrow(_anchor_slots, "slot long").groupBy("slot").count().where("count > 1")
    places = settled(texts.mapInArrow(_anchors(shared_bits(slots, MARK_BITS), False), _PLACE))
    # Anchors with more than one kind of surroundings need a closer look.
    varied = places.groupBy("key").agg(F.min("near").alias("least"), F.max("near").alias("most")).where("least != most")
    varied = shared_bits(varied.select((F.shiftrightunsigned("key", 1) % MARK_BITS).alias("slot")), MARK_BITS)
    around = texts.mapInArrow(_anchors(varied, True), _AROUND)
    rest = [F.first(name).alias(name) for name in ("key", "before", "after", "left", "right")]
    around = around.groupBy("near").agg(F.min(F.struct("doc_id", "at")).alias("place"), *rest).select("place.*", "near", "*").drop("place")
    around = settled(around.select("key", "near", "doc_id", "at", "before", "after", "left", "right"))
    known = places.select("near", F.struct("doc_id", "at").alias("place"), F.lit(None).cast("long").alias("back"), F.lit(None).cast("long").alias("on"))
    known = known.unionByName(settled(_matches(around)).select("near", F.lit(None).cast(known.schema["place"].dataType).alias("place"), "back", "on"))
    known = known.groupBy("near").agg(
        F.min("place").alias("first"), F.count("place").alias("places"), F.max("back").alias("back"), F.max("on").alias("on")
    ).where("places > 1 or on is not null")
    # All places with equal surroundings but the first repeat that one as far as they reach.
    again = F.struct("doc_id", "at") != F.col("first")
    spans = places.join(known, "near").where(again | F.col("on").isNotNull()).select(
        "doc_id",
        F.greatest(F.col("at") - F.when(again, LEFT).otherwise(F.col("back")), F.lit(0)).alias("start"),
        (F.col("at") + F.when(again, RIGHT).otherwise(F.col("on"))).alias("end"),
    )
    cuts = settled(spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("cuts")))
    return docs.join(cuts, "doc_id", "left").mapInArrow(
        _digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
