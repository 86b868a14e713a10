"""Classifier evaluation from one confusion-count table.

Every metric here starts from ``confusion_counts``: a hash aggregate of the
scored rows into ``(group..., label, pred_label) -> n`` that combines
map-side, so its output has at most K^2 rows per group however large the
corpus. Reports, matrices, top confusions and model selection then work on
that tiny table. Row-level losses are array expressions in the JVM followed
by one global aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.scoring import cross_entropy, focal_loss


def confusion_counts(
    df: DataFrame, by: Sequence[str] = (), label_col: str = "label", pred_col: str = "pred_label", row_col: str = "post_id"
) -> DataFrame:
    """``by..., label, pred_label, n, first_row``: rows per (true, predicted) pair and the lowest row key."""
    return df.groupBy(*by, F.col(label_col).alias("label"), F.col(pred_col).alias("pred_label")).agg(
        F.count(F.lit(1)).alias("n"), F.min(row_col).alias("first_row")
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def class_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., label, support, predicted, tp, precision, recall, f1`` per label.

    Labels are the union of true and predicted labels of the group; an
    undefined ratio (0/0) counts as 0.
    """
    by = list(by)
    true_tot = counts.groupBy(*by, "label").agg(F.sum("n").alias("support"))
    pred_tot = counts.groupBy(*by, F.col("pred_label").alias("label")).agg(F.sum("n").alias("predicted"))
    tp = counts.filter(F.col("label") == F.col("pred_label")).groupBy(*by, "label").agg(F.sum("n").alias("tp"))
    r = true_tot.join(pred_tot, [*by, "label"], "full").join(tp, [*by, "label"], "left")
    r = r.fillna(0, ["support", "predicted", "tp"])
    precision = _ratio(F.col("tp"), F.col("predicted"))
    recall = _ratio(F.col("tp"), F.col("support"))
    r = r.withColumn("precision", precision).withColumn("recall", recall)
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return r.select(
        *by,
        "label",
        F.col("support").cast("long").alias("support"),
        F.col("predicted").cast("long").alias("predicted"),
        F.col("tp").cast("long").alias("tp"),
        "precision",
        "recall",
        f1.alias("f1"),
    )


def summary_metrics(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., n, errors, accuracy, macro_f1, weighted_f1`` from a class report."""
    n = F.sum("support")
    return report.groupBy(*by).agg(
        n.cast("long").alias("n"),
        (n - F.sum("tp")).cast("long").alias("errors"),
        _ratio(F.sum("tp"), n).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
        _ratio(F.sum(F.col("f1") * F.col("support")), n).alias("weighted_f1"),
    )


def report_with_averages(report: DataFrame, digits: int = 4) -> DataFrame:
    """Per-label rows plus ``accuracy``, ``macro avg`` and ``weighted avg`` rows, rounded to ``digits``.

    Columns ``label, precision, recall, f1, support``; the accuracy row holds
    the accuracy in ``f1`` and leaves precision and recall null.
    """
    n = F.sum("support")
    per = report.select("label", "precision", "recall", "f1", "support")
    acc = report.agg(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                     F.lit(None).cast("double").alias("recall"), _ratio(F.sum("tp"), n).alias("f1"),
                     n.cast("long").alias("support"))
    macro = report.agg(F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
                       F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), n.cast("long").alias("support"))
    weighted = report.agg(
        F.lit("weighted avg").alias("label"),
        *[_ratio(F.sum(F.col(c) * F.col("support")), n).alias(c) for c in ("precision", "recall", "f1")],
        n.cast("long").alias("support"),
    )
    out = per.unionByName(acc).unionByName(macro).unionByName(weighted)
    return out.select("label", *[F.round(c, digits).alias(c) for c in ("precision", "recall", "f1")], "support")


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., label, pred_label, n`` for every pair of the group's labels, zeros included.

    The group's label set (at most the classes seen) is gathered into one
    sorted array and expanded twice, which yields the K x K cells without
    joining data rows to each other.
    """
    by = list(by)
    names = counts.select(*by, F.col("label").alias("_l")).unionByName(
        counts.select(*by, F.col("pred_label").alias("_l"))
    )
    sets = names.groupBy(*by).agg(F.sort_array(F.collect_set("_l")).alias("_labels"))
    cells = sets.select(*by, F.explode("_labels").alias("label"), "_labels").select(
        *by, "label", F.explode("_labels").alias("pred_label")
    )
    out = cells.join(counts.select(*by, "label", "pred_label", "n"), [*by, "label", "pred_label"], "left")
    return out.select(*by, "label", "pred_label", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def top_confusions(counts: DataFrame, k: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` commonest (true, predicted) error pairs with the group's total errors.

    Ties go to the pair seen first (lowest row key). ``rank`` counts from 1.
    """
    by = list(by)
    errors = counts.filter(F.col("label") != F.col("pred_label"))
    w_all = Window.partitionBy(*by)
    order = Window.partitionBy(*by).orderBy(F.desc("n"), "first_row")
    ranked = errors.withColumn("total_errors", F.sum("n").over(w_all)).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(
        *by, F.col("rank").cast("int").alias("rank"), "label", "pred_label", "n",
        F.col("total_errors").cast("long").alias("total_errors"),
    )


def mean_cross_entropy(
    df: DataFrame, logits: str = "logits", y: str = "y", weight: Column | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """``by..., n, cross_entropy``: ``sum(w ce) / sum(w)`` with ``ce = logsumexp(z) - z[y]`` (w = 1 by default)."""
    w = weight if weight is not None else F.lit(1.0)
    rows = df.select(*by, cross_entropy(logits, y).alias("_ce"), w.cast("double").alias("_w"))
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), (F.sum(F.col("_w") * F.col("_ce")) / F.sum("_w")).alias("cross_entropy")
    )


def mean_focal_loss(
    df: DataFrame, probs: str, y: str, alpha: Column, gamma: float = 2.0, reduction: str = "mean", by: Sequence[str] = ()
) -> DataFrame:
    """``by..., n, focal_loss``: the mean (or sum) of ``alpha (1 - pt)^gamma * -ln(pt)`` over rows."""
    if reduction not in ("mean", "sum"):
        raise ValueError("reduction must be 'mean' or 'sum'")
    agg = F.avg if reduction == "mean" else F.sum
    rows = df.select(*by, focal_loss(probs, y, alpha, gamma).alias("_fl"))
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), agg("_fl").alias("focal_loss"))


def prediction_examples(df: DataFrame, n: int = 10, row_col: str = "post_id", text_col: str = "text") -> DataFrame:
    """The first ``n`` rows by row key: a 50-character snippet, both labels and whether they agree."""
    top = df.orderBy(row_col).limit(n)
    return top.select(
        row_col,
        F.substring(text_col, 1, 50).alias("snippet"),
        "label",
        "pred_label",
        (F.col("label") == F.col("pred_label")).alias("correct"),
    )


def compare_predictions(a: DataFrame, b: DataFrame, key: str = "post_id") -> DataFrame:
    """Two models' predictions side by side on the rows both scored.

    ``agree`` when the predicted labels match; ``conf_gap`` is the absolute
    confidence difference when they do not, else null.
    """
    left = a.select(key, F.col("pred_label").alias("pred_a"), F.col("conf").alias("conf_a"))
    right = b.select(key, F.col("pred_label").alias("pred_b"), F.col("conf").alias("conf_b"))
    j = left.join(right, key, "inner")
    agree = F.col("pred_a") == F.col("pred_b")
    return j.select(key, "pred_a", "conf_a", "pred_b", "conf_b", agree.alias("agree"),
                    F.when(~agree, F.abs(F.col("conf_a") - F.col("conf_b"))).alias("conf_gap"))


def select_best(metrics: DataFrame, by: Sequence[str], order_col: str = "epoch", metric: str = "macro_f1") -> DataFrame:
    """Per group, the row with the highest ``metric``; the earliest ``order_col`` wins ties."""
    w = Window.partitionBy(*by).orderBy(F.desc(metric), F.asc(order_col))
    return metrics.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def confusion_matrix_wide(counts: DataFrame, labels: Sequence[str]) -> DataFrame:
    """The confusion matrix for display: one row per true label, one column per predicted label.

    ``labels`` are given (a model's label list), so the pivot needs no extra
    pass to find its columns; cells without rows are 0.
    """
    cells = confusion_matrix(counts)
    wide = cells.groupBy("label").pivot("pred_label", list(labels)).agg(F.sum("n"))
    return wide.fillna(0, subset=list(labels)).orderBy("label")
