"""Jobs over model scores: export parity and hard-example mining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.scoring import predict
from tagloom.functions.text import clean_text
from tagloom.operators import labels, parity
from tagloom.operators.joins import broadcast_checked
from tagloom.session import read_table
from tagloom.sources.posts import add_raw_text, distinct_posts

# Models of the released export: the fp32 source and its int8 quantisation.
FP32_EXPORT = 9301
INT8_EXPORT = 9302


def export_parity(
    spark: SparkSession, tables_dir: str, source: int = FP32_EXPORT, candidate: int = INT8_EXPORT, tol: float = 1e-4
) -> DataFrame:
    """Top-1 agreement and largest logit and probability gaps of an export against its source."""
    return parity.score_parity(read_table(spark, tables_dir, "scores"), source, candidate, tol=tol)


def scored_posts(spark: SparkSession, tables_dir: str, model_id: int = FP32_EXPORT) -> DataFrame:
    """Labelled posts scored by one model, with predictions and uncertainty.

    Only posts whose normalised label the model knows are kept, logits must
    have the model's width; the model's label list is a one-row broadcast.
    """
    models = read_table(spark, tables_dir, "models").filter(F.col("model_id") == model_id)
    model = broadcast_checked(models.select("model_id", F.col("labels").alias("_labels")), max_rows=1)
    scores = read_table(spark, tables_dir, "scores").filter(F.col("model_id") == model_id)
    scores = scores.filter(F.col("logits").isNotNull()).select("model_id", "post_id", "logits")
    posts = read_table(spark, tables_dir, "posts").select("post_id", "label")
    posts = distinct_posts(labels.normalize_labels(posts, read_table(spark, tables_dir, "label_aliases")), "label")
    j = posts.join(scores, "post_id", "inner").join(model, "model_id", "inner")
    j = j.filter(F.size("logits") == F.size("_labels"))
    j = j.filter(F.array_contains("_labels", F.col("label")))
    return predict(j, "logits", "_labels")


def mine_hard_examples(
    spark: SparkSession, tables_dir: str, model_id: int = FP32_EXPORT, margin: float = 0.2, k: int = 2000
) -> DataFrame:
    """Which labelled posts should a person re-check first?

    Rows the model gets wrong or separates by less than ``margin``, ranked by
    ``(1 - margin) + entropy`` (rounded to 9 places, ties by post_id); the top
    ``k`` are kept. Each task keeps only its own top ``k`` before the merge.
    """
    s = scored_posts(spark, tables_dir, model_id)
    hard = s.filter((F.col("pred_label") != F.col("label")) | (F.col("margin") < margin))
    hard = hard.withColumn("score", F.round((1 - F.col("margin")) + F.col("entropy"), 9))
    ranked = [F.desc("score"), F.asc("post_id")]
    top = hard.select("post_id", "label", "pred_label", "conf", "margin", "entropy", "score").orderBy(*ranked).limit(k)
    top = add_raw_text(top, read_table(spark, tables_dir, "posts")).withColumn("text", clean_text("raw"))
    return top.select("post_id", "text", "label", "pred_label", "conf", "margin", "entropy", "score").orderBy(*ranked)
