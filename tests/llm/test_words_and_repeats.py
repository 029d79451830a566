"""Collocations, spelling variants and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from msgflow.llm import phrases, repeats, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Made-up rows with nulls, empty and very long texts, repeated rows and clashing columns.
ODD = [
    (1, None, None), (2, "", "en"), (3, " \n\t.", "en"), (4, "Whatever, whatever; WHATEVER", None), (4, "Whatever, whatever; WHATEVER", None),
    (5, "letters " * 40_000, "en"), (6, "x" * 300_000, "de"), (7, "é\x0bß ÀÉ\x1c 中文", ""), (None, "letters letters", "en"),
]


def odd(spark):
    rows = spark.createDataFrame(ODD, "doc_id long, text string, lang string")
    return rows.withColumns({name: F.lit(name) for name in ("word", "n", "phrase", "key", "at", "rank", "cuts", "slot")})


def best_phrases(rows, top, least):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, count in counts.items():
        known = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inside = {
            p[i:i + size] for p, n in known.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
            if 100 * n >= 80 * known[p[i:i + size]]
        }
        ranked = []
        for p, a in known.items():
            if p not in inside:
                score, k = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("held", [1_000_000, 40])
def test_collocations_match_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(phrases, "HELD_PHRASES", held)  # few phrases held: containers are written out and merged
    monkeypatch.setattr(phrases, "CONTAINER_PHRASES", 6)
    draw = random.Random(3)
    words = ["a", "B", "new", "York", "city", "é", "rain", "a-b", "$"]
    rows = []
    for i in range(300):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", ", ", "\n", "  "]) for _ in range(draw.randrange(30)))
        rows.append((i, text + "new york city" * (i % 3 == 0), draw.choice(["en", "de", None])))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = sorted(tuple(r) for r in phrases.collocations(docs, top=50, least=5).collect())
    assert found == best_phrases(rows, 50, 5) and len(found) > 50


def test_spelling_variants_match_brute_force(spark):
    draw = random.Random(4)
    words = {"aaaa": 500, "aaa": 50, "aaab": 5}
    for _ in range(700):
        words["".join(draw.choice("abé") for _ in range(draw.randrange(1, 8)))] = draw.choice([2, 3, 20, 30, 300, 4000])

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    expected, form = {}, {}
    for word, n in words.items():
        others = sorted((o for o in words if near(word, o)), key=lambda o: (-words[o], o))
        form[word] = others[0] if others and words[others[0]] >= 10 * n else None
        expected[word] = len(others)
    found = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(found) == len(words)
    for row in found:
        root = row["word"]
        while form[root]:
            root = form[root]
        last = form[row["word"]]
        assert tuple(row) == (row["word"], last, root, words[row["word"]], expected[row["word"]], words[last] if last else None)


def test_words_lose_the_letter_that_their_checksum_names(spark):
    rows = [(i, "Übermut Kartoffel kartoffeln, KARTOFFEL ÀBCDEFG") for i in range(100)]
    count = Counter()
    for i, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text):
            word = word.translate(LOWER)
            draw = zlib.crc32(f"{i}:{word}".encode())
            at = draw % len(word)
            count[word if draw % 31 else word[:at] + word[at + 1:]] += 1
    found = spelling.noisy_words(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["word"]: r["n"] for r in found.collect()} == {w: n for w, n in count.items() if len(w) >= 7 and n >= 2}


def without_repeats(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        cut = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                cut[at:at + 100] = b"\1" * 100
            seen.add(raw[at:at + 100])
        spans = sum(cut[i] and not (i and cut[i - 1]) for i in range(len(raw)))
        kept = bytes(byte for byte, gone in zip(raw, cut) if not gone)
        out[doc_id] = (doc_id, len(raw), sum(cut), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("group", [10_000, 3])
@pytest.mark.parametrize("letters", ["ab", "abcdefgh ijk é"])
def test_repeats_match_brute_force(spark, monkeypatch, group, letters):
    monkeypatch.setattr(repeats, "GROUP", group)  # small groups: crowded anchors go by hashes
    draw = random.Random(6)

    def some(least, most):  # made-up text
        return "".join(draw.choice(letters) for _ in range(draw.randrange(least, most)))

    passages = [some(30, 260) for _ in range(12)]
    rows = [(i * 3, "".join(draw.choice([draw.choice(passages), some(0, 60)]) for _ in range(draw.randrange(8)))) for i in range(60)]
    rows += [(500, "x" * 777), (501, "x" * 99), (502, None), (503, ""), (504, "ab" * 300), (505, "x" * 100 + "y" + "x" * 150)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {r["doc_id"]: tuple(r) for r in found.collect()} == without_repeats(rows)


def test_odd_and_empty_tables(spark):
    docs = odd(spark)
    assert [r["phrase"] for r in phrases.collocations(docs).collect()] == ["letters letters letters letters"]
    assert {r["word"]: r["n"] for r in spelling.noisy_words(docs.where("doc_id = 4")).collect()} == {"whatever": 6}
    kept = {(r["doc_id"], r["n_bytes"], r["n_removed"]) for r in repeats.remove_repeats(docs).collect()}
    assert kept == {
        (1, 0, 0), (2, 0, 0), (3, 4, 0), (4, 28, 0), (5, 320_000, 319_992), (6, 300_000, 299_999), (7, 18, 0), (None, 15, 0)
    }
    none = docs.limit(0)
    assert phrases.collocations(none).isEmpty() and repeats.remove_repeats(none).isEmpty()
    assert spelling.group_variants(spelling.noisy_words(none)).isEmpty()


def test_a_trie_counts_many_phrases_in_little_memory():
    vocabulary = pa.array([f"w{i}" for i in range(1000)])
    pairs = np.arange(300_000)
    pairs = np.stack([pairs // 1000, pairs % 1000], axis=1)
    trie = phrases.PhraseTrie()
    tracemalloc.start()
    try:
        for _ in range(2):
            trie.add(["en"], np.zeros(len(pairs), dtype=np.int64), vocabulary, pairs)
        assert tracemalloc.get_traced_memory()[0] < 10_000_000
    finally:
        tracemalloc.stop()
    found = pa.Table.from_batches([*trie.spill(), *trie.finish()])
    assert found["n"].to_pylist() == [2] * 300_000 and len(set(found["phrase"].to_pylist())) == 300_000
