"""Ready-made corpus jobs over the tables of a data folder, each ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from validtime.llm import filter_audit, licenses, minhash, mixing, packing, quality, simhash, toxicity, url_rules, warc
from validtime.llm.frames import read_table, stage

#: Hosts and paths that the crawl may or may not use.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list every capture in the order of url and time.

    Page ids were given in crawl order, so they stand for the time of capture.
    """
    captured = F.timestamp_seconds(F.coalesce("page_id", F.lit(0)))
    return warc.archive_and_index(read_table(spark, data_dir, "pages").select(
        "page_id", "url", captured.alias("captured"), F.col("html").alias("payload")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words does the weighted mix take from every document?"""
    return mixing.mix_report(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences does every document carry notices of?"""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where in the training sequences does every piece of every document lie?"""
    return packing.packed_documents(read_table(spark, data_dir, "documents"), tokenizer_file())


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rule decides on every page's url, and how?"""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), rules)


def held_out(doc_id):
    """One fifth of the documents, never used for learning."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is every document toxic, learnt from labels outside the held-out fifth?"""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies, by fingerprints of three-word shingles at most two bits apart?"""
    prints = stage(simhash.fingerprints(read_table(spark, data_dir, "documents"), shingle_words=3), "prints")
    return simhash.near_duplicate_groups(prints, max_distance=2).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules?"""
    docs = read_table(spark, data_dir, "documents")
    return quality.judge(docs, quality.fit_rules(docs, read_table(spark, data_dir, "labels")))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What does each of five text filters remove, in every order they could run in?"""
    return filter_audit.filter_audit(*(read_table(spark, data_dir, name) for name in ("documents", "labels")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents share at least four fifths of their four-word shingles?"""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, percent=80)
