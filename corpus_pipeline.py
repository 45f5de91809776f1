"""Prepare a folder's documents for training: a chain of stages, each stored before the next one reads it.

Language identification drops documents in no known language, near-duplicate detection leaves one document of
each group, decontamination drops documents with benchmark passages, credentials are masked, and what remains
is packed into training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import decontaminate, language, neardup, packing, secrets
from staylens.llm.support import remove_stored, stored, stored_paths, without


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those far from all languages that the labels name."""
    return language.identify(docs, language.learn(docs)).where("accepted").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once; rows without an id stay."""
    kept = neardup.near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.where("doc_id is not null")
    repeated = named.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    # Only ids that occur more than once are brought together to drop their repeats.
    single = named.join(kept, "doc_id", "left_semi").join(repeated, "doc_id", "left_anti")
    first = (named.join(repeated, "doc_id", "left_semi").join(kept, "doc_id", "left_semi")
             .dropDuplicates(["doc_id"]))
    return single.union(first).union(docs.where("doc_id is null")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a 10-word passage of a benchmark item.

    A row is known by the hash of its id and text, so rows that share an id are judged on their own.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    numbered = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = decontaminate.find_passages(decontaminate.build_index(numbered, id_col="_row"), benchmark)
    leaks = stored(found.where("contaminated").select(F.col("doc_id").alias("_row")).distinct(), "leaks")
    return without(numbered, leaks, "_row").select(*docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts and bring their lengths up to date."""
    masked = secrets.mask_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars"))
                                   .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into pieces of 2048-token sequences that mix the sources evenly."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the last one's result is stored too.

    Once a stage's result is stored, the tables that it and the stages before it left are removed.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before = set(stored_paths())
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
        remove_stored(spark, [p for p in stored_paths()[:-1] if p not in before])
    return docs
