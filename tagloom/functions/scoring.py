"""Array expressions over logits: softmax, predictions, uncertainty and losses.

Logits live on the row as ``array<double>``; every quantity here is a JVM
higher-order function over that array, so scoring never leaves the JVM.
Intermediate arrays get their own columns so lambdas do not recompute them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_sum(a: Column | str) -> Column:
    return F.aggregate(_c(a), F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def softmax(df: DataFrame, logits: str, out: str) -> DataFrame:
    """``exp(z - max z) / sum`` (always shifted, so large logits do not overflow)."""
    m, e = f"_{out}_max", f"_{out}_exp"
    df = df.withColumn(m, F.array_max(logits))
    df = df.withColumn(e, F.transform(logits, lambda x: F.exp(x - F.col(m))))
    df = df.withColumn(out, F.transform(e, lambda x: x / array_sum(e)))
    return df.drop(m, e)


def argmax(a: Column | str) -> Column:
    """0-based position of the first maximum."""
    a = _c(a)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def top_two_gap(p: Column | str) -> Column:
    """Largest minus second-largest value (the margin); needs two or more values."""
    s = F.sort_array(_c(p), asc=False)
    return F.try_element_at(s, F.lit(1)) - F.try_element_at(s, F.lit(2))


def entropy(p: Column | str, eps: float = 1e-8) -> Column:
    """``-sum(q ln q)`` with ``q = clip(p, eps, 1)``, not renormalised."""
    clipped = F.transform(_c(p), lambda x: F.least(F.greatest(x, F.lit(eps)), F.lit(1.0)))
    return -F.aggregate(clipped, F.lit(0.0).cast("double"), lambda acc, q: acc + q * F.log(q))


def add_bias(z: Column | str, bias: Column | str) -> Column:
    """Element-wise ``z + bias``."""
    return F.zip_with(_c(z), _c(bias), lambda x, b: x + b)


def linear_logits(x: Column | str, weights: Column | str, intercept: Column | str) -> Column:
    """``x W^T + b`` for a K x D weight matrix stored as an array of K rows."""
    return F.zip_with(
        _c(weights),
        _c(intercept),
        lambda w, b: F.aggregate(F.zip_with(w, _c(x), lambda wi, xi: wi * xi), b, lambda acc, v: acc + v),
    )


def confidence_band(conf: Column | str) -> Column:
    """``very high`` from 0.8, ``high`` from 0.6, ``medium`` from 0.4, else ``low``."""
    c = _c(conf)
    return (
        F.when(c >= 0.8, "very high").when(c >= 0.6, "high").when(c >= 0.4, "medium").otherwise("low")
    )


def predict(df: DataFrame, logits: str, labels: Column | str, prefix: str = "") -> DataFrame:
    """Append ``probs, pred_id, pred_label, conf, margin, entropy, probs_by_label`` (label -> probability)."""
    p = f"{prefix}probs"
    df = softmax(df, logits, p)
    df = df.withColumn(f"{prefix}pred_id", argmax(logits))
    df = df.withColumn(f"{prefix}pred_label", F.try_element_at(_c(labels), F.col(f"{prefix}pred_id") + 1))
    df = df.withColumn(f"{prefix}conf", F.array_max(p))
    df = df.withColumn(f"{prefix}margin", top_two_gap(p))
    df = df.withColumn(f"{prefix}entropy", entropy(p))
    return df.withColumn(f"{prefix}probs_by_label", F.map_from_arrays(_c(labels), F.col(p)))


def log_sum_exp(z: Column | str) -> Column:
    m = F.array_max(_c(z))
    return m + F.log(array_sum(F.transform(_c(z), lambda x: F.exp(x - m))))


def cross_entropy(z: Column | str, y: Column | str) -> Column:
    """``logsumexp(z) - z[y]`` for a 0-based class index ``y``."""
    return log_sum_exp(z) - F.try_element_at(_c(z), _c(y) + 1)


def focal_loss(p: Column | str, y: Column | str, alpha: Column | str, gamma: float = 2.0) -> Column:
    """``alpha * (1 - pt)^gamma * -ln(p[y])`` with ``pt = clip(p[y], 1e-6, 1)``.

    Only the focusing factor is clipped; the cross-entropy keeps growing for ever smaller ``p[y]``.
    """
    own = F.try_element_at(_c(p), _c(y) + 1)
    pt = F.least(F.greatest(own, F.lit(1e-6)), F.lit(1.0))
    return _c(alpha) * F.pow(1 - pt, gamma) * -F.log(F.least(F.greatest(own, F.lit(1e-300)), F.lit(1.0)))
