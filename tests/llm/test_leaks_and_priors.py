"""Benchmark leaks against brute force, the class prior without bad labels, foreign archives and special tokens."""

from __future__ import annotations

import gzip
import os
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from msgflow.llm import decontamination, packing, quality, warc


def _shingles(words: list[str]) -> Counter:
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def test_leaks_match_brute_force(spark):
    draw = random.Random(11)
    items = [[f"w{draw.randrange(400)}" for _ in range(draw.choice([5, 12, 14, 30, 30, 59]))] for _ in range(40)]
    docs = []
    for i in range(160):  # passages with edits at any place, many close to the least similarity
        passage = list(items[i % 40])
        for _ in range(draw.randrange(3)):
            passage[draw.choice([0, -1, draw.randrange(len(passage))])] = f"x{draw.randrange(10**6)}"
        docs.append([f"w{draw.randrange(400)}" for _ in range(draw.randrange(40))] + passage + ["end"] * draw.randrange(9))
    want = {}
    for d, words in enumerate(docs):
        for k, item in enumerate(items):
            wanted = _shingles(item)
            for start in range(max(1, len(words) - len(item) + 1)):
                own = _shingles(words[start:start + len(item)])
                shared = (own & wanted).total()
                alike = shared / (own.total() + wanted.total() - shared)
                in_place = sum(a == b for a, b in zip(words[start:], item))
                if alike >= 0.8:
                    want[d, k] = max(want.get((d, k), (0, 0, 0)), (alike, in_place, -start))
    found = decontamination.find_leaks(
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"),
    ).collect()
    assert len(want) > 80
    got = {(r["doc_id"], r["item_id"]): (r["similarity"], r["start_word"]) for r in found}
    assert got == {pair: (alike, -start) for pair, (alike, _, start) in want.items()}


def test_unrelated_fingerprints_are_hardly_ever_near():
    draw = np.random.default_rng(3)
    words = draw.integers(0, 1 << 63, size=40_000, dtype=np.uint64)
    prints = decontamination.simhash(words, np.arange(0, 40_000, 20), 20)
    apart = np.bitwise_count(prints[:1000, None] ^ prints[None, 1000:]).sum(axis=2)
    assert apart.min() > decontamination.RADIUS


def test_short_items_are_found_inside_documents(spark):
    docs = [(1, "a text that says Forty Two Apples in its middle"), (2, "forty two pears and apples"), (3, "forty two apples"), (4, "two")]
    items = [(1, "forty two apples"), (2, "two pears"), (3, "a text that says forty")]
    found = decontamination.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r["doc_id"], r["item_id"], r["start_word"], r["doc_words"]) for r in found.collect()} == {
        (1, 1, 4, 10), (3, 1, 0, 3), (2, 2, 1, 5), (1, 3, 0, 10)
    }


def test_trusted_texts_alone_teach_to_reject_poor_ones(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    trusted = labels.where("quality = 1 and doc_id % 2 = 0")
    scores = quality.score_quality(docs, quality.learn_quality(docs, trusted))
    rated = scores.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    passed = rated.score >= 0.3
    assert passed[rated.quality == 0].mean() < 0.15 and passed[rated.quality == 1].mean() > 0.99


def test_the_share_of_good_texts_is_estimated_from_a_mixture():
    draw = np.random.default_rng(4)
    width = len(quality.MEASURES)
    good = draw.normal(size=(4000, width))
    for share in (0.3, 0.6, 0.9):
        bad = draw.normal(size=(round(4000 * (1 - share)), width)) + 1.5
        mixed = np.concatenate([draw.normal(size=(round(4000 * share), width)), bad])
        assert abs(quality.share_of_good(good, draw.permutation(mixed)) - share) < 0.07


def test_records_named_by_their_response_join_its_capture(spark, tmp_path):
    def record(kind, name, concurrent=None):
        link = f"WARC-Concurrent-To: <{concurrent}>\r\n" if concurrent else ""
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\n{link}Content-Length: 2\r\n\r\nab\r\n\r\n".encode()

    records = [
        record("request", "q1"), record("response", "r1", "q1"), record("metadata", "m1", "q1"),  # named by the response
        record("response", "r2"), record("request", "q2", "r2"), record("metadata", "m2", "r2"),  # name the response
        record("request", "q3", "r3"), record("response", "r3", "q3"), record("request", "alone"), record("response", "r4", "lost"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path))).collect()
    name = lambda body: body and body["record_id"]
    assert {(r["record_id"], name(r["response"]), name(r["request"]), name(r["metadata"])) for r in captures} == {
        ("<r1>", "<r1>", "<q1>", "<m1>"), ("<r2>", "<r2>", "<q2>", "<m2>"), ("<r3>", "<r3>", "<q3>", None), ("<r4>", "<r4>", None, None)
    }


def test_tokens_that_stand_for_themselves_keep_their_id(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["one<|endoftext|>two", "a <|endoftext|> b", "<|endoftext|>", "<|endoftext|", "中<|endoftext|>"]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    for row in rows:
        assert np.frombuffer(row["ids"], dtype="<u4").tolist() == [*tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids, 1]
