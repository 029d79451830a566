"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)``, works on all documents that the one
before it kept, and returns them with their columns as they were.  The last
returns the pieces of the training sequences.  ``folder`` holds the tables
``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm import decontamination, jaccard, language, packing, quality
from msgflow.session import checkpoint_root

#: Documents less like every language's profile go.  Held-out texts of known languages, down to
#: single words, score 0.35 or more, long runs of encoded data less than 0.18.
LEAST_LIKENESS = 0.2
#: Documents with a lower quality score go.
LEAST_QUALITY = 0.3


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in a known language.

    Those that are null or hold no letter go, and so do those far from the profile
    of every language that documents name, such as encoded data.  When no document
    names its language there is no profile to compare with, and all with letters stay.
    """
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs.where(language.has_letters(F.col("text")))
    found = language.language_of(F.col("text"), profiles)
    return docs.where(found["score"] >= LEAST_LIKENESS)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.quality_of(F.col("text"), model) >= LEAST_QUALITY)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    classes = jaccard.near_duplicates(docs)
    return docs.join(classes.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item.

    Items of fewer than five words are everyday phrases, so they count only where
    they are the whole document.
    """
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaks = leaks.where(f"n_words >= {decontamination.SHINGLE} or n_words = doc_words")
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of training sequences of 2048 tokens, with their token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark leaks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, writing what each keeps to the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return STAGES[-1][1](spark, docs, folder)
