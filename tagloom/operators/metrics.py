"""Classification metrics from one (label, pred_label) count table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(df: DataFrame, label_col: str = "label", pred_col: str = "pred_label") -> DataFrame:
    """``label, pred_label, n``: the confusion counts, one hash aggregate."""
    return df.groupBy(F.col(label_col).alias("label"), F.col(pred_col).alias("pred_label")).agg(
        F.count(F.lit(1)).alias("n")
    )


def per_label_report(df: DataFrame, labels: DataFrame | None = None, label_col="label", pred_col="pred_label") -> DataFrame:
    """``label, support, precision, recall, f1`` per label (0 where undefined).

    Labels are those of ``labels`` (a one-column table) when given, otherwise
    the union of true and predicted labels.
    """
    c = pair_counts(df, label_col, pred_col)
    true_tot = c.groupBy("label").agg(F.sum("n").alias("support"))
    pred_tot = c.groupBy(F.col("pred_label").alias("label")).agg(F.sum("n").alias("predicted"))
    tp = c.filter(F.col("label") == F.col("pred_label")).groupBy("label").agg(F.sum("n").alias("tp"))
    if labels is None:
        names = true_tot.select("label").union(pred_tot.select("label")).distinct()
    else:
        names = labels.select(F.col(labels.columns[0]).alias("label")).distinct()
    r = names.join(true_tot, "label", "left").join(pred_tot, "label", "left").join(tp, "label", "left")
    r = r.fillna(0, ["support", "predicted", "tp"])
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    r = r.withColumn("precision", precision.cast("double")).withColumn("recall", recall.cast("double"))
    f1 = F.coalesce(
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)
    )
    return r.select("label", F.col("support").cast("long").alias("support"), "precision", "recall", f1.alias("f1"))


def summary(report: DataFrame) -> DataFrame:
    """Accuracy, macro-F1 and support-weighted F1 from a per-label report."""
    total = F.sum("support")
    return report.agg(
        (F.sum(F.col("recall") * F.col("support")) / total).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("weighted_f1"),
    )
