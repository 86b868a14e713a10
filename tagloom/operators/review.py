"""Human-in-the-loop labelling: auto-labels, the review queue, and merging answers back.

The queue is bounded by its ``k`` (a top-k report), so numbering it uses one
small window. Merging answers is a join keyed on the row id, after each row's
answers are reduced to its latest one by an aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.text import strip_ws
from tagloom.operators.joins import broadcast_checked

# Answers a reviewer may give besides a label name.
SKIP, UNCERTAIN = "skip", "uncertain"

REVIEW_COLUMNS = ("id", "post_id", "text", "label", "pred_label", "conf", "margin", "entropy", "new_label")


def auto_label(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rows whose confidence is at least ``threshold``, labelled with their prediction.

    Any existing label is overwritten; ``auto_labeled`` marks the rows.
    """
    kept = scored.filter(F.col("conf") >= threshold)
    return kept.withColumn("label", F.col("pred_label")).withColumn("auto_labeled", F.lit(True))


def review_queue(hard: DataFrame, score_col: str = "score", row_col: str = "post_id") -> DataFrame:
    """A review sheet: ``id`` from 1 in rank order, fixed columns, an empty ``new_label``.

    ``hard`` is already bounded (top-k), so the numbering window is small.
    Missing columns are filled with nulls.
    """
    w = Window.orderBy(F.desc(score_col), F.asc(row_col))
    out = hard.withColumn("id", F.row_number().over(w).cast("long")).withColumn("new_label", F.lit(""))
    for c in REVIEW_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    return out.select(*REVIEW_COLUMNS)


def review_label_options(labels: Sequence[str] | DataFrame, review: DataFrame | None = None) -> DataFrame:
    """``position, option``: the known labels (or, failing those, the sorted union of the
    queue's ``label`` and ``pred_label``), then ``skip`` and ``uncertain``."""
    if isinstance(labels, DataFrame):
        names = labels.select(F.col(labels.columns[0]).alias("option"))
    elif labels:
        spark = review.sparkSession if review is not None else None
        if spark is None:
            raise ValueError("give the review queue when labels are a list")
        names = spark.createDataFrame([(x,) for x in labels], "option string")
    else:
        names = review.select(F.col("label").alias("option")).union(review.select(F.col("pred_label").alias("option")))
    names = names.where(F.col("option").isNotNull()).distinct()
    extra = names.sparkSession.createDataFrame([(SKIP,), (UNCERTAIN,)], "option string")
    ordered = names.withColumn("_g", F.lit(0)).unionByName(extra.withColumn("_g", F.lit(1)))
    w = Window.orderBy("_g", F.when(F.col("_g") == 0, F.col("option").cast("binary")),
                       F.when(F.col("option") == SKIP, 0).otherwise(1))
    return ordered.select(F.row_number().over(w).cast("int").alias("position"), "option")


def latest_answers(reviews: DataFrame, key: str = "post_id") -> DataFrame:
    """Each row's latest answer (by ``reviewed_at``, then ``review_id``), trimmed: ``key, answer``."""
    latest = reviews.groupBy(key).agg(
        F.max_by(F.col("new_label"), F.struct("reviewed_at", "review_id")).alias("answer")
    )
    return latest.select(key, strip_ws("answer").alias("answer"))


def apply_review(df: DataFrame, reviews: DataFrame, known: DataFrame, key: str = "post_id") -> DataFrame:
    """Rows with reviewer answers merged: ``key, label, status``.

    A known label replaces the row's label (``relabelled``, or ``confirmed``
    when unchanged); a blank answer or ``skip`` keeps it (``kept``);
    ``uncertain`` holds the row out (``held_out``); anything else is
    ``rejected`` and keeps the old label. Rows without answers are
    ``unreviewed``. Matching is exact after trimming. ``known`` is a
    one-column table of label names.
    """
    names = broadcast_checked(known.select(F.col(known.columns[0]).alias("_known")).distinct())
    ans = latest_answers(reviews, key).withColumn("_reviewed", F.lit(True))
    ans = ans.join(names, F.col("answer") == F.col("_known"), "left")
    j = df.join(ans, key, "left")
    a = F.col("answer")
    status = (
        F.when(F.col("_reviewed").isNull(), "unreviewed")
        .when(F.col("_known").isNotNull() & (F.col("_known") == F.col("label")), "confirmed")
        .when(F.col("_known").isNotNull(), "relabelled")
        .when(a.isNull() | (a == "") | (a == SKIP), "kept")
        .when(a == UNCERTAIN, "held_out")
        .otherwise("rejected")
    )
    j = j.withColumn("status", status)
    label = F.when(F.col("status") == "relabelled", F.col("_known")).otherwise(F.col("label"))
    return j.select(key, label.alias("label"), "status")
