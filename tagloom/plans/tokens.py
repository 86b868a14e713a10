"""Jobs that encode post texts into word-piece ids and profile the encoding."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.text import clean_text, raw_text, strip_ws
from tagloom.operators import labels, sampling
from tagloom.operators.tokenize import load_vocab, token_profile, tokenize
from tagloom.session import fresh_output_dir, materialize, read_table
from tagloom.sources.posts import distinct_posts


def _clean_posts(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    p = distinct_posts(read_table(spark, tables_dir, "posts"), "content", "text", *cols)
    p = p.filter(raw_text("content", "text").isNotNull())
    return p.select("post_id", clean_text(raw_text("content", "text")).alias("text"), *cols)


def encoded_posts(spark: SparkSession, tables_dir: str, max_tokens: int = 128) -> DataFrame:
    """Each distinct post's cleaned text as ``max_tokens`` word-piece ids, mask and type ids."""
    posts = _clean_posts(spark, tables_dir)
    return tokenize(posts, read_table(spark, tables_dir, "vocab"), max_tokens=max_tokens)


def token_stats(spark: SparkSession, tables_dir: str, max_tokens: int = 128) -> DataFrame:
    """Per trimmed raw label (null its own group): texts, characters, tokens, unknown share, truncations."""
    posts = _clean_posts(spark, tables_dir, "label")
    posts = posts.select("post_id", "text", strip_ws("label").alias("label"), F.length("text").alias("chars"))
    vocab = read_table(spark, tables_dir, "vocab")
    unk_id = load_vocab(vocab.filter(F.col("token") == "[UNK]"))["[UNK]"]
    enc = tokenize(posts, vocab, key_cols=("post_id", "label", "chars"), max_tokens=max_tokens, with_counts=True)
    return token_profile(enc, "label", unk_id, max_tokens)


def encoded_training_splits(
    spark: SparkSession, tables_dir: str, max_tokens: int = 256, test_size: float = 0.2, limit: int | None = None, seed=42,
    out_dir: str | None = None,
) -> DataFrame:
    """Labelled posts outside the released test files, split by label share, with label ids and word-piece ids.

    Each split is written to a folder of its own below ``out_dir``, the label
    dictionary beside them. ``limit`` cuts each split to so many rows and keeps
    its label shares. The ids are not padded. Posts are split by id and label
    alone; their texts join only to be encoded.
    """
    base = out_dir or fresh_output_dir(spark, "encoded-splits")
    raw = raw_text("content", "text")
    posts = read_table(spark, tables_dir, "posts").filter(~F.col("source").contains("_test_labeled-") & raw.isNotNull())
    rows = labels.normalize_labels(posts.select("post_id", "label"), read_table(spark, tables_dir, "label_aliases"))
    rows = materialize(distinct_posts(rows, "label"), "labelled-posts")
    dictionary = materialize(labels.label_dictionary(rows), "label-dictionary")
    dictionary.coalesce(1).write.mode("error").json(os.path.join(base, "labels"))
    rows = sampling.stratified_split(rows, ["post_id"], test_size=test_size, seed=seed)
    if limit:
        rows = materialize(rows, "split-posts")
        sides = [sampling.stratified_limit(rows.filter(F.col("split") == s), ["post_id"], n=limit, seed=seed) for s in ("train", "validation")]
        rows = sides[0].unionByName(sides[1])
    rows = labels.encode_labels(rows, dictionary)
    texts = distinct_posts(posts.select("post_id", raw.alias("raw")), "raw").select("post_id", clean_text("raw").alias("text"))
    keys = ("post_id", "split", "label", "label_id")
    encoded = tokenize(rows.join(texts, "post_id"), read_table(spark, tables_dir, "vocab"), key_cols=keys, max_tokens=max_tokens)
    mask = F.filter("attention_mask", lambda m: m == 1)
    encoded = encoded.select(*keys, F.slice("input_ids", F.lit(1), F.size(mask)).alias("input_ids"), mask.alias("attention_mask"))
    path = os.path.join(base, "splits")
    encoded.write.mode("error").partitionBy("split").parquet(path)
    return spark.read.schema(encoded.schema).parquet(path).select(encoded.columns)
