"""The corpus pipeline from raw documents to training sequences."""

from __future__ import annotations

import base64
import random

import corpus_pipeline


def test_encoded_data_is_no_language(spark, data_dir):
    draw = random.Random(2)
    made_up = [base64.b64encode(draw.randbytes(n)).decode() for n in (300, 3000)] + [draw.randbytes(900).hex()]
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    junk = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(made_up)], "doc_id long, text string")
    kept = corpus_pipeline.known_language(spark, docs.unionByName(junk, allowMissingColumns=True), "")
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() == docs.where("text rlike '[A-Za-z]'").count()


def test_run_packs_one_clean_copy_and_no_leak(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    good = docs.join(labels.where("quality = 1"), "doc_id", "left_semi").where("length(text) > 400").orderBy("doc_id").limit(2).collect()
    clean, other = (" ".join(f"{word} fresh{i}" for i, word in enumerate(row["text"].split())) for row in good)
    item = " ".join(f"{word} asked{i}" for i, word in enumerate(other.split()[:20]))
    # Made up for the test: a text, its near copy, and a text that holds a benchmark item.
    planted = spark.createDataFrame([(-3, clean), (-2, clean + " end"), (-1, f"{other} {item} {other[:50]}")], "doc_id long, text string")
    docs.unionByName(planted, allowMissingColumns=True).write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(pieces.doc_id[pieces.doc_id < 0]) == {-3}
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first()).all()
