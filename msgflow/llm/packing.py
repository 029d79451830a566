"""Pack tokenised documents into training sequences of fixed length.

Full-length pieces of a document are sequences of their own.  The rest of each
document waits in a pool from which windows are filled by minimum bin slack: a
bitset holds every total that some of the waiting lengths add up to, and the
lengths behind the total closest to the window's capacity are read back from
the steps that built it.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from msgflow.llm.hashing import slices

#: Rests that wait in a task at once; their ids take about 8 KB each at most.
POOL = 4096
#: Words whose ids a task remembers.
KNOWN_WORDS = 800_000

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Blanks next to other white space.
BLANKS = ["  ", " \n", "\n ", " \t", "\t ", " \r", "\r "]
#: A character outside those that all Unicode versions sort alike; its text goes to the tokenizer whole.
UNUSUAL = re.compile(r"[^\t\n\r\x20-\x7e¡«»¿À-ɏΑ-Ρα-ωА-я‐-‧一-龥]")

_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _byte_ranks(model: dict) -> dict[bytes, int] | None:
    """Each token's bytes and id, if ids rise in the order of merges; else None.

    A byte-level vocabulary writes printable bytes as themselves and the others
    as the characters from code 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    ids = [model["vocab"][m] for m in merged]
    if ids != list(range(256, 256 + len(ids))):
        return None
    tokens = [*value, *merged]
    return {bytes(map(value.__getitem__, token)): model["vocab"][token] for token in tokens}


class WordIds(dict):
    """The ids of each word after a blank as little-endian 32-bit integers, encoded when first met.

    No token holds a blank after another character, so a text whose blanks all
    stand alone falls apart into words that are encoded one by one.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        parts = json.loads(vocabulary)
        #: Tokens that stand for themselves wherever a text holds them, such as a mark of its end.
        self.added = [token["content"] for token in parts.get("added_tokens", ())]
        ranks = _byte_ranks(parts["model"])
        self.merge = self.encode
        if ranks:
            merger = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
            self.merge = lambda text: array("I", merger.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = ids = self.merge(" " + word)
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of a whole text."""
        if UNUSUAL.search(text) or any(token in text for token in self.added):
            return self.encode(text)
        if text.endswith(" ") or any(pair in text for pair in BLANKS):
            return self.merge(text)
        first, *words = text.split(" ")
        return self.merge(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _words(vocabulary: str) -> WordIds:
    return WordIds(vocabulary)


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``capacity``.

    ``counts`` says how many of each length (1 or more) there are.  The longest
    lengths are tried first, and the search ends once the window can be full.
    """
    reach, steps, full = 1, [], 1 << capacity
    within = (full << 1) - 1
    for length in sorted((x for x in counts if x <= capacity), reverse=True):
        left, times = min(counts[length], capacity // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= (reach << (length * times)) & within
            left -= times
            times *= 2
        if reach & full:
            break
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += times
            total -= length * times
    return dict(taken)


def _windows(waiting: list[tuple], capacity: int, least: int) -> Iterator[list[tuple]]:
    """Fill windows from the pool until it holds fewer than ``least`` pieces.

    A window that no choice of lengths fills gets the beginning of a waiting piece.
    """
    by_length = defaultdict(list)
    for piece in waiting:
        by_length[len(piece[2]) // 4].append(piece)
    left = len(waiting)
    while left > least:
        window, room = [], capacity
        for length, times in fullest({n: len(p) for n, p in by_length.items()}, capacity).items():
            for _ in range(times):
                window.append(by_length[length].pop())
            room -= length * times
            left -= times
            if not by_length[length]:
                del by_length[length]
        if room and by_length:
            length = max(by_length)
            doc, start, ids, tokens = by_length[length].pop()
            if not by_length[length]:
                del by_length[length]
            window.append((doc, start, ids[:4 * room], tokens))
            by_length[length - room].append((doc, start + room, ids[4 * room:], tokens))
        yield window
    waiting[:] = [piece for pieces in by_length.values() for piece in pieces]


def pack(docs: DataFrame, vocabulary: str, capacity: int = 2048, end: int = 1) -> DataFrame:
    """Tokenise whole texts and pack them into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``.  ``vocabulary`` is the path of a
    byte-level ``tokenizers`` file, read once here and sent to the tasks.  The id
    ``end`` closes each document; a null or empty text is that id alone.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Each task packs its own
    documents, so nothing is shuffled, and leaves one sequence at most unfilled.
    """
    with open(vocabulary, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    closing = int(end).to_bytes(4, "little")

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(sent.value)
        sequence = TaskContext.get().partitionId() << 32
        waiting: list[tuple] = []
        out: list[tuple] = []

        def place(window: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, tokens in window:
                length = len(ids) // 4
                out.append((doc, start, length, ids, tokens, sequence, offset))
                offset += length
            sequence += 1

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _SCHEMA)], schema=_SCHEMA)
            out.clear()
            return batch

        for batch in batches:
            for part in slices(batch, "text"):
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = words.ids(text or "") + closing
                    tokens = len(ids) // 4
                    rest = tokens - tokens % capacity
                    for start in range(0, rest, capacity):
                        place([(doc, start, ids[4 * start:4 * (start + capacity)], tokens)])
                        if len(out) >= 1000:
                            yield flush()
                    if rest < tokens:
                        waiting.append((doc, rest, ids[4 * rest:], tokens))
                if len(waiting) >= POOL:
                    for window in _windows(waiting, capacity, POOL // 4):
                        place(window)
                        if len(out) >= 1000:
                            yield flush()
        for window in _windows(waiting, capacity, 0):
            place(window)
            if len(out) >= 1000:
                yield flush()
        if out:
            yield flush()

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(assemble, schema)
