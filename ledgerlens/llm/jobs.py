"""Ready-made corpus jobs: each takes the session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    bpe, decontamination, exact_dedup, html_text, language_id, language_model, lexical_search, license_scan, resampling, simhash,
    url_filter, vector_dedup)
from ledgerlens.sources.tables import read_table

#: Host, start of the path, verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and decoded text."""
    return bpe.round_trip_digests(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stands for its text and the number of equal texts."""
    return exact_dedup.equal_texts(read_table(spark, data_dir, "documents"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the verdict of the URL rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark passages found in it."""
    return decontamination.contamination(read_table(spark, data_dir, "documents"),
                                         read_table(spark, data_dir, "benchmark"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_groups(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its predicted language, learned from three quarters of them."""
    return language_id.languages_of(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.main_text(read_table(spark, data_dir, "pages"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all documents, learned from those outside a fixed seventh."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(docs.select("doc_id", "text", held_out.alias("held_out")))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the license notices found in it."""
    return license_scan.scan(read_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the group it belongs to."""
    return vector_dedup.near_vectors(read_table(spark, data_dir, "embeddings"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its likeness to the benchmark texts, and its rank if it is drawn."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each benchmark item the fifty documents that share most of its words."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
