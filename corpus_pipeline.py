"""Turns raw documents into token ids for training, in five stages.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is written before
the next stage reads it. All but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm import decontaminate, langid, pieces, simhash, substrings
from wardstar.sources.layers import job_dir


def with_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents in no language: those without a text or a letter.

    A missing lang is filled in, and stays NULL where no document has one to learn from.
    """
    known = F.col("lang_pred") != langid.UNKNOWN
    found = langid.identify(docs, langid.learn_languages(docs)).where(known | F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", F.when(known, F.col("lang_pred")))).select(docs.columns)


def one_per_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group: 4-word shingles, at most 4 differing bits."""
    return simhash.keep_one_per_group(docs, shingle=4, max_bits=4)


def without_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts passages of 13 or more words that an earlier document has, and drops documents with nothing left."""
    left = substrings.remove_repeats(docs, 13).where("n_removed = 0 OR n_removed < n_words")
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold 10 consecutive words of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def as_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encodes every text; `text` is what the ids decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    return pieces.encode(docs, model, decoded=True)


STAGES = [
    ("language", with_language),
    ("near duplicates", one_per_group),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmarks),
    ("token ids", as_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of `source_dir`, each written under the session's shared folder."""
    docs, folder = spark.read.parquet(f"{source_dir}/documents.parquet"), job_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/stage={k}")
        docs = spark.read.parquet(f"{folder}/stage={k}")
    return docs
