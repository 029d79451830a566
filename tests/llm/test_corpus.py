"""Corpus operators against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from base64 import b32encode
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from msgflow.llm import decontamination, jaccard, language, licences, packing, quality, queries, sharding, toxicity, vectors, warc
from msgflow.llm.components import connected_components

#: Made-up rows with clashing extra columns, nulls, repeated and very long texts.
ODD = [
    (1, None, None, 1.0), (2, "", "en", None), (3, " \n\t", "en", 2.0), (4, "!!! 123 ???", None, 0.0), (5, "one two", "en", 1.0),
    (6, "One  TWO", "en", 1.0), (7, "word " * 300_000, "en", 1.0), (8, "x" * 1_500_000, None, 1.0), (9, "é \x0b ß\x1cz 中文 文字", "de", 1.0),
    (10, "one two", None, 5.0), (None, "one two three four five six", "en", 1.0),
]
ODD_SCHEMA = "doc_id long, text string, lang string, score double"


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    """Odd and empty documents, labels and benchmark items."""
    labels = spark.createDataFrame([(5, 1, 0), (2, 0, 1), (7, None, None), (99, 1, 1)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, None), (2, ""), (3, "one two"), (None, "a b c d e f g")], "item_id long, text string")
    odd = spark.createDataFrame(ODD, ODD_SCHEMA).withColumns({"family": F.lit(1), "n": F.lit(None), "component_id": F.lit("x")})
    return {"odd": odd, "empty": odd.limit(0)}, labels, items


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_every_operator_takes_odd_and_empty_tables(spark, tables, kind):
    docs, labels, items = tables[0][kind], tables[1], tables[2]
    n = docs.count()
    found = {r["doc_id"]: r for r in jaccard.near_duplicates(docs).collect()}
    assert len(found) == n
    assert quality.score_quality(docs, quality.learn_quality(docs, labels)).where("score between 0 and 1").count() == n
    assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).where("score between 0 and 1").count() == n
    spoken = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(docs, language.learn_profiles(docs)).collect()}
    leaks = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, items).collect()}
    assert packing.pack(docs, vocabulary()).select("doc_id").distinct().count() == n
    assert licences.scan_licences(docs).count() == n
    assert sharding.place_documents(docs, 8).count() == n
    if n:
        assert [found[i]["component_id"] for i in (1, 2, 3, 5, 6, 10)] == [1, 2, 3, 5, 5, 5]
        assert [found[i]["n_shingles"] for i in (1, 2, 3, 4, 5, 7)] == [0, 0, 0, 1, 1, 1]
        assert [spoken[i] for i in (1, 2, 3, 4)] == ["und"] * 4 and spoken[5] == "en"
        assert leaks == {(5, 3), (6, 3), (10, 3), (None, 3)}


def test_pipeline_stages_take_odd_and_empty_documents(spark, tables, tmp_path):
    docs, labels, items = tables
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    for kind in ("odd", "empty"):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs[kind].drop("n"), str(tmp_path))
            assert out.columns == docs[kind].drop("n").columns and out.count() <= docs[kind].count()


def test_documents_stay_when_none_names_its_language(spark):
    texts = ["A clean text.", "Ein sauberer Text.", "чистый текст", "中文", "12 + 3", " ", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 1, 2, 3}


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(5)
    texts = []
    for _ in range(40):  # families of edited copies around the threshold, some with a shared passage
        base = [f"w{draw.randrange(900)}" for _ in range(draw.randrange(3, 160))]
        for _ in range(draw.randrange(1, 9)):
            copy = list(base)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(10**6)}"
            texts.append(" ".join(copy + ["the same last words in many texts"] * (draw.random() < 0.3)))
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))})
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 8)
    base = [f"w{i}" for i in range(100)]
    docs = [(i, " ".join(base[:i] + [f"x{i}"] + base[i + 1:])) for i in range(60)]
    found = jaccard.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 140)}


def test_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(1)
    base = random_.normal(size=(60, 16))
    rows = np.concatenate([base, base[:20] + random_.normal(size=(20, 16)) * 0.2, base[:5], base[:5] * 3]).astype(np.float32)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15]
    table = [(i, v.tolist()) for i, v in enumerate(rows)] + [(100 + i, v) for i, v in enumerate(odd)]
    found = vectors.link_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>")).collect()
    got = {r["vec_id"]: r for r in found}
    assert [got[i]["n_links"] for i in range(len(rows))] == links.tolist()
    assert all(got[100 + i]["n_links"] == 0 and got[100 + i]["kept"] for i in range(5)) and got[80]["component_id"] == 0
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_of_uneven_spread_match_brute_force_across_cells(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 60)
    random_ = np.random.default_rng(2)
    spread = np.where(np.arange(128) < 3, 1, 0.02)
    rows = (random_.normal(size=(900, 128)) * spread).astype(np.float32)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    table = [(i, v.tolist()) for i, v in enumerate(rows)]
    found = vectors.link_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>")).collect()
    assert {r["vec_id"]: r["n_links"] for r in found} == dict(enumerate(links.tolist()))


def test_leaks_are_found_in_any_place_and_clean_texts_left_alone(spark):
    draw = random.Random(3)
    words = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    items = [words(draw.randrange(20, 60)) for _ in range(30)]
    docs, want = [], set()
    for i in range(90):
        text = words(200)
        if i % 3:
            item = list(items[i % 30])
            if i % 3 == 2:
                item[-1] = "edited"
            text[50:50] = item
            want.add((i, i % 30))
        docs.append((i, " ".join(text).upper()))
    found = decontamination.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"),
    ).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want and {r["start_word"] for r in found} == {50}


def test_packing_gives_back_every_token(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    tokenizer = Tokenizer.from_file(vocabulary())
    pieces = packing.pack(docs, vocabulary()).toPandas()
    for doc, text in docs.select("doc_id", "text").collect():
        own = pieces[pieces.doc_id == doc].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    filled = pieces.groupby("sequence_id").length.sum()
    assert filled.max() <= 2048 and filled.sum() >= 0.99 * 2048 * len(filled)


def test_fullest_window_matches_brute_force():
    draw = random.Random(4)
    for _ in range(200):
        counts = Counter(draw.randrange(1, 30) for _ in range(8))
        taken = packing.fullest(counts, 50)
        sums = {0}
        for length in counts.elements():
            sums |= {s + length for s in sums}
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= 50)
        assert all(k <= counts[n] for n, k in taken.items())


def test_pages_survive_an_archive(spark, tmp_path):
    tricky = "a\r\n\r\n\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n\n"  # made up: a page that quotes a record
    pages = [(1, "http://a.b/c?d", tricky), (2, None, None), (3, "x", ""), (4, "http://a.b", tricky), (5, "http://é", "é\r中\n" * 9)]
    warc.write_captures(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path / "w")))
    got = {r["page_id"]: r for r in warc.page_payloads(captures).collect()}
    kept = {r["response"]["record_type"] for r in captures.collect() if r["request"] and r["metadata"]}
    assert len(got) == 5 and kept == {"response", "revisit"}
    for page, _, html in pages:
        body = (html or "").encode()
        assert got[page]["payload_bytes"] == len(body)
        assert got[page]["payload_digest"] == b32encode(hashlib.sha1(body).digest()).decode()
    assert [got[i]["refers_to"] for i in range(1, 6)] == [None, None, 2, 1, None]


def test_one_more_shard_takes_rows_only_into_itself(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = sharding.numbered(sharding.place_documents(docs, 8).drop("slot"), "shard", "doc_id", chunk_rows=50).toPandas()
    assert set(rows[rows.shard != rows.grown_shard].grown_shard) == {8}
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    text = {r["doc_id"]: r["text"].encode() for r in docs.collect()}
    assert all(zlib.crc32(text[r.doc_id]) == r.text_crc32 and len(text[r.doc_id]) + 1 == r.size for r in rows.itertuples())


def test_a_changed_weight_moves_rows_only_into_or_out_of_its_subtree(spark):
    tree = sharding.even_tree(8)
    heavier = {name: dict(node) for name, node in tree.items()}
    heavier["region 0"]["rack 0"] = {0: 3.0, 1: 1.0}
    key = F.col("id")
    rows = spark.range(4000).select(sharding.shard_of(key, tree).alias("a"), sharding.shard_of(key, heavier).alias("b")).collect()
    moved = [(r["a"], r["b"]) for r in rows if r["a"] != r["b"]]
    assert moved and all(b in (0, 1, 2, 3) for _, b in moved) and all(a not in (0,) for a, _ in moved)


def test_licences_are_recognised_by_their_sentences(spark):
    texts = [
        "some | junk\nReleased under the MIT License.\nmore", "Released under the MIT License of 1999.", "All rights reserved.",
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following "
        "conditions are met:\n# 1. Redistributions of source code must retain the above copyright\n# notice, this list of conditions and "
        "the following disclaimer.\n# 2. Redistributions in binary form must reproduce the above copyright\n# notice, this list of "
        "conditions and the following disclaimer in the\n# documentation and/or other materials provided with the distribution.\n",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed "
        "with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.\nLicensed under CC BY-NC 4.0.",
    ]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    assert [r["licences"] for r in found.collect()] == [["MIT"], [], [], ["BSD-2-Clause"], ["MPL-2.0", "CC-BY-NC-4.0"]]


def test_licences_with_names_and_notices_of_further_licences(spark):
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met:\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution.\n3. Neither the name of {} nor the names of "
        "its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
    )
    gnu = (
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} General Public\nLicense as "
        "published by the Free Software Foundation{} either\nversion {} of the License, or (at your option) any later version.\n"
    )
    eclipse = (
        "This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0 which is available "
        "at\nhttps://www.eclipse.org/legal/epl-2.0/\n"
    )
    texts = {  # holders are made up
        bsd.format("Example Corp"): "BSD-3-Clause", bsd.format("Example, Inc."): "BSD-3-Clause",
        bsd.format("the copyright holder"): "BSD-3-Clause",
        gnu.format("Lesser", ";", "2.1"): "LGPL-2.1-or-later", gnu.format("Lesser", ",", "3"): "LGPL-3.0-or-later",
        gnu.format("Affero", ",", "3"): "AGPL-3.0-or-later", eclipse: "EPL-2.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)": "BSL-1.0",
        "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and "
        "redistribute it\nfreely, subject to the following restrictions:": "Zlib",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
    }
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    assert [r["licences"] for r in found.collect()] == [[licence] for licence in texts.values()]


def test_rare_languages_and_labels_are_learnt_from_large_tables(spark):
    # Made-up texts: four of 2,000 are German, and the same four are labelled toxic.
    rare = ["du bist ein dummer esel und bleibst es", "so ein dummer esel bist du", "ein esel bleibt ein dummer esel", "dummer esel du"]
    draw = random.Random(6)
    words = "the cat that sat with this thing on that mat then went there with them".split()
    texts = [" ".join(draw.choices(words, k=12)) for _ in range(1996)] + rare
    rows = [(i, t, "de" if t in rare else "en", int(t in rare)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic long")
    profiles = language.learn_profiles(docs, sample=100)
    alone = language.learn_profiles(docs.where("lang = 'de'"))
    assert set(profiles) == {"de", "en"} and profiles["de"].tolist() == alone["de"].tolist()
    model = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), sample=100)
    scores = toxicity.score_toxicity(docs, model).where("score >= 0.7")
    assert {r["doc_id"] for r in scores.collect()} == {1996, 1997, 1998, 1999}


def test_classifiers_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels, docs = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("labels", "documents"))
    good = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (good.predicted == good.quality).mean() > 0.95
    bad = queries.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (bad.predicted == bad.toxic).mean() > 0.94 and bad[bad.toxic == 0].predicted.mean() < 0.02
    said = queries.document_language(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert (said.lang_pred == said.lang).mean() > 0.99
