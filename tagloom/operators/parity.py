"""Comparing two models' scores over the same posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.scoring import argmax, softmax


def score_parity(scores: DataFrame, source_model: int, candidate_model: int, tol: float = 1e-4) -> DataFrame:
    """One row checking a candidate model against its source model over the posts the candidate scored.

    A post is matched when both logits are present with equal length;
    everything else counts as unmatched. Gaps are the largest absolute
    element differences of logits and of softmax probabilities; the checks
    pass when the gap is strictly below ``tol`` and nothing is unmatched.
    One global aggregate, combined map-side.
    """
    b = scores.filter(F.col("model_id") == candidate_model).select("post_id", F.col("logits").alias("zb"))
    a = scores.filter(F.col("model_id") == source_model).select("post_id", F.col("logits").alias("za"))
    j = b.join(a, "post_id", "left")
    matched = F.col("za").isNotNull() & F.col("zb").isNotNull() & (F.size("za") == F.size("zb"))
    j = j.withColumn("_m", matched)
    j = j.withColumn("za", F.when(F.col("_m"), F.col("za"))).withColumn("zb", F.when(F.col("_m"), F.col("zb")))
    j = softmax(softmax(j, "za", "pa"), "zb", "pb")

    def gap(x, y):
        return F.abs(x - y)

    j = j.withColumn("_lg", F.array_max(F.zip_with("za", "zb", gap)))
    j = j.withColumn("_pg", F.array_max(F.zip_with("pa", "pb", gap)))
    j = j.withColumn("_same", argmax("za") == argmax("zb"))
    agg = j.agg(
        F.count_if("_m").alias("matched"),
        F.count_if(~F.col("_m")).alias("unmatched"),
        F.coalesce(F.bool_and(F.when(F.col("_m"), F.col("_same"))), F.lit(True)).alias("_all_same"),
        F.max("_lg").alias("max_logit_gap"),
        F.max("_pg").alias("max_prob_gap"),
    )
    none_unmatched = F.col("unmatched") == 0
    return agg.select(
        "matched",
        "unmatched",
        (F.col("_all_same") & none_unmatched).alias("top1_match"),
        "max_logit_gap",
        "max_prob_gap",
        (F.coalesce(F.col("max_logit_gap") < tol, F.lit(True)) & none_unmatched).alias("logit_ok"),
        (F.coalesce(F.col("max_prob_gap") < tol, F.lit(True)) & none_unmatched).alias("prob_ok"),
    )
