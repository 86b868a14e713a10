"""The training corpus in five stages: toxic documents, repeated lines, near copies and leaked
benchmark passages go, and what stays is packed into training sequences.

A stage takes ``(spark, docs, tables_dir)`` and returns a table that is written and read again
before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm import benchmark_overlap, jobs, order_minhash, repeated_lines, toxic_passages, window_packing
from tagloom.session import materialize, read_table


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but ``used`` in one called ``rest``, so that no other name can clash with theirs."""
    return docs.select(*used, F.struct(*[docs[f"`{c}`"] for c in docs.columns if c not in used]).alias("rest"))


def _together(apart: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    column = lambda c: apart[c] if c in apart.columns and c != "rest" else apart["rest"][c]
    return apart.select([column(c).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is under 0.3, by a model of the labelled ones."""
    scored = toxic_passages.score_texts(_apart(docs, "text"), jobs.toxicity_model(spark, docs, tables_dir))
    return _together(scored.where("toxicity < 0.3").select("text", "rest"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines an earlier one has; those with nothing else left go."""
    cleaned = repeated_lines.drop_repeated_lines(_apart(docs, "doc_id", "text", "n_chars"))
    kept = cleaned.where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    length = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return _together(kept.withColumn("n_chars", length).select("doc_id", "text", "n_chars", "rest"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return order_minhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return benchmark_overlap.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The places of all remaining documents in training sequences."""
    return window_packing.pack_documents(docs, jobs.tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
