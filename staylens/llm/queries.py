"""The corpus operators applied to the tables of a folder: ``documents``, ``benchmark`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    decontaminate, language, linktrust, neardup, packing, pseudonyms, quality, repetition, secrets, unigram,
    warc,
)


#: Hosts and paths whose pages are always taken or left.
URL_RULES = [linktrust.Rule.parse(verdict, rule) for verdict, rule in (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
    ("block", "net/fr/"))]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of every document and whether it passes the quality rules."""
    return repetition.repetition_rules(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their 4-word shingles."""
    return neardup.near_duplicates(_table(spark, folder, "documents"), width=4, threshold=0.8)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones and marked for the rest."""
    docs = _table(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    models = language.learn(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), models).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold 10-word passages of benchmark items."""
    index = decontaminate.build_index(_table(spark, folder, "documents"))
    return decontaminate.find_passages(index, _table(spark, folder, "benchmark"), window=10)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by pattern and by the names they are assigned to."""
    return secrets.find_secrets(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a digest of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer, length=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "source")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read the archives back and report each page's record."""
    records = warc.read_archives(warc.write_archives(_table(spark, folder, "pages")))
    header = F.col("headers")
    revisit = F.col("type") == "revisit"
    return records.select(
        header["Page-ID"].cast("long").alias("page_id"),
        F.when(revisit, header["Payload-Length"].cast("long")).otherwise(F.length("payload").cast("long"))
        .alias("payload_bytes"), "payload_digest", F.col("type").alias("record_type"),
        header["Refers-To-Page-ID"].cast("long").alias("refers_to"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return unigram.count_tokens(_table(spark, folder, "documents"),
                                os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each page, by URL rules and by the trust that links pass on."""
    return linktrust.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal values replaced.

    The key is PSEUDONYM_KEY, which links values across runs; without it, each run has a random key of its own.
    """
    return pseudonyms.pseudonymize_texts(_table(spark, folder, "documents"),
                                         os.environ.get("PSEUDONYM_KEY") or os.urandom(24).hex())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones and marked for the rest."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", "text", F.floor(F.log2("n_chars")).alias("size_class"),
        F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)).alias("held_out"))
    model = quality.learn(docs.where("not held_out"), _table(spark, folder, "labels"), "quality", ("size_class",))
    scored = quality.score_texts(docs, model)
    return scored.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
