"""The operators applied to whole tables: one function of ``(spark, tables_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm import benchmark_overlap, order_minhash, piece_counts, repeated_lines, secret_network, source_divergence, toxic_passages, url_rules, window_packing
from tagloom.session import read_table

ADDRESS_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a quarter of all, by checksum of its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxic_passages.ToxicityModel:
    """A toxicity model from the labelled documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    return toxic_passages.fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity and passage count; predicted toxic from 0.3 up."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxic_passages.score_texts(docs, toxicity_model(spark, docs, tables_dir))
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"),
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines an earlier one has, up to one word."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_lines.drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near copies."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return order_minhash.near_duplicates(docs)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items each document contains."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return benchmark_overlap.benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of up to 2,048 tokens."""
    return window_packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def token_counts(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = piece_counts.count_pieces(docs, tokenizer_path("piece_bpe_32k.model"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts and digest of the base findings, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    network = secret_network.settle(secret_network.train(*secret_network.labelled_findings(docs)), docs)
    rows = secret_network.find_secrets(docs, network).select("doc_id", "secrets")
    spelled = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "model")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(spelled(base), 256).alias("base_sha256"), spelled(F.col("secrets")).alias("spans"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host and path, the rule that decides on it, and the verdict."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(ADDRESS_RULES, "rule string, verdict string")
    return url_rules.judge_addresses(pages, rules).select("page_id", "judgement.*")


def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and their typical terms."""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents").select("lang", "source", "text"))
