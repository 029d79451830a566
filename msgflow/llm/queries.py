"""Ready-made corpus jobs: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds the tables ``documents``, ``labels``, ``benchmark``,
``embeddings`` and ``pages`` as ``<table>.parquet``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm import (
    decontamination, jaccard, language, licences, packing, phrases, quality, repeats, sharding, spelling, toxicity, vectors, warc,
)
from msgflow.llm.samples import fold
from msgflow.session import checkpoint_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates of every document: five-word shingles, similarity of 0.8 or more."""
    return jaccard.near_duplicates(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt without the labels of the held-out fifth."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.learn_quality(docs, labels.where(fold("doc_id", 5) != 0))
    scores = quality.score_quality(docs, model)
    return scores.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt without the labels of the held-out third."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(fold("doc_id", 3) != 1))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with profiles learnt without the held-out third."""
    docs = table(spark, folder, "documents")
    profiles = language.learn_profiles(docs.where(fold("doc_id", 3) != 1))
    found = language.identify_language(docs, profiles)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in training sequences of 2048 tokens, with a checksum of each piece's ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(table(spark, folder, "documents"), vocabulary)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in eight shards, and its shard among nine."""
    placed = sharding.place_documents(table(spark, folder, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains, whole or nearly whole."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return vectors.link_vectors(table(spark, folder, "embeddings"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return licences.scan_licences(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC files and read back, with its payload's size, digest and first copy."""
    archive = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_captures(table(spark, folder, "pages"), archive)
    records = warc.read_records(spark, archive)
    # Payloads are measured as they are read; only metadata is still needed after that.
    records = records.withColumn("payload", F.when(F.col("record_type") == "metadata", F.col("payload")))
    return warc.page_payloads(warc.assemble_captures(records))


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, folder, "documents"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every longer word with its near words and the form that it is probably a variant of."""
    return spelling.group_variants(spelling.noisy_words(table(spark, folder, "documents")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that start earlier."""
    return repeats.remove_repeats(table(spark, folder, "documents"))
