"""Label normalisation, dictionaries, distributions and per-class statistics.

Per-class tables have one row per label (K rows), so the windows over them are
tiny; everything that touches corpus rows is a hash aggregate with map-side
partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.text import finite_number, strip_ws
from tagloom.operators.joins import broadcast_checked, broadcast_derived

# Codes of the four-class upload scheme, in code order 0..3.
CODE_LABELS = ("joy", "anger", "disgust", "depress")

# The six label names of the emotion scheme.
EMOTION_LABELS = ("angry", "fear", "happy", "neutral", "sad", "surprise")


def normalize_labels(df: DataFrame, aliases: DataFrame, label_col: str = "label") -> DataFrame:
    """Map a raw label, trimmed of whitespace, through ``aliases`` (alias -> label).

    Matching is exact and case-sensitive; rows whose label does not map are
    dropped, as are null labels.
    """
    amap = broadcast_checked(
        aliases.select(F.col("alias").alias("_alias"), F.col("label").alias("_canon"))
    )
    keyed = df.withColumn("_alias", strip_ws(label_col))
    return (
        keyed.join(amap, on="_alias", how="inner")
        .withColumn(label_col, F.col("_canon"))
        .drop("_alias", "_canon")
    )


def code_of(c: Column) -> Column:
    """The class code of a cell: trimmed, parsed as a finite decimal, truncated toward zero.

    Null when the cell is not a finite number ('nan', blanks and words are not).
    """
    d = finite_number(c)
    return F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))


def decode_code(c: Column, names: Sequence[str] = CODE_LABELS) -> Column:
    """Name of a whole-number code in ``0 .. len(names)-1``; null for anything else.

    ``try_element_at`` rather than ``element_at``: in generated code the latter
    returns the last element of a literal array for a null index.
    """
    d = finite_number(c)
    valid = d.isNotNull() & (d == F.floor(d)) & (d >= 0) & (d < len(names))
    idx = F.when(valid, d.cast("int") + 1)
    return F.try_element_at(F.array(*[F.lit(n) for n in names]), idx)


def label_dictionary(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Distinct labels sorted by their UTF-8 bytes, numbered from 0: ``(label_id, label)``."""
    labels = df.select(F.col(label_col).alias("label")).where(F.col("label").isNotNull()).distinct()
    w = Window.orderBy(F.col("label").cast("binary"))
    return labels.select((F.row_number().over(w) - 1).cast("int").alias("label_id"), "label")


def encode_labels(df: DataFrame, dictionary: DataFrame, label_col: str = "label") -> DataFrame:
    """Append ``label_id`` from a ``(label_id, label)`` dictionary; a label it lacks fails the job."""
    d = broadcast_derived(dictionary.select(F.col("label").alias("_dl"), F.col("label_id").alias("_id")), "dictionary")
    j = df.join(d, F.col(label_col) == F.col("_dl"), "left")
    miss = F.raise_error(F.concat(F.lit("label not in dictionary: "), F.coalesce(F.col(label_col), F.lit("null"))))
    return j.withColumn("label_id", F.when(F.col("_id").isNotNull(), F.col("_id")).otherwise(miss)).drop("_dl", "_id")


def label_distribution(df: DataFrame, split_col: str = "split", label_col: str = "label") -> DataFrame:
    """Rows per (split, label), plus one row per label with split null for the total."""
    return (
        df.rollup(label_col, split_col)
        .agg(F.count(F.lit(1)).alias("n"), F.grouping(label_col).alias("_gl"))
        .where(F.col("_gl") == 0)
        .select(F.col(split_col).alias("split"), F.col(label_col).alias("label"), "n")
    )


def class_counts(df: DataFrame, label_col: str = "label") -> DataFrame:
    """``(label, n)`` per class, plus the corpus size ``_total`` and class count ``_k`` on every row."""
    counts = df.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()
    return counts.withColumn("_total", F.sum("n").over(w)).withColumn("_k", F.count(F.lit(1)).over(w))


def class_weights_balanced(df: DataFrame, label_col: str = "label") -> DataFrame:
    """``weight = N / (K n_c)`` per label."""
    c = class_counts(df, label_col)
    return c.select("label", "n", (F.col("_total") / (F.col("_k") * F.col("n"))).alias("weight"))


def class_weights_focal(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Balanced weights rescaled to mean one over the labels: ``alpha``."""
    c = class_weights_balanced(df, label_col)
    return c.select("label", "n", (F.col("weight") / F.avg("weight").over(Window.partitionBy())).alias("alpha"))


def class_weights_smoothed(df: DataFrame, a: float = 0.05, label_col: str = "label") -> DataFrame:
    """``(N + aK) / (n_c + a)`` rescaled to mean one over the labels."""
    c = class_counts(df, label_col)
    w = (F.col("_total") + F.lit(a) * F.col("_k")) / (F.col("n") + F.lit(a))
    c = c.withColumn("_w", w)
    return c.select("label", "n", (F.col("_w") / F.avg("_w").over(Window.partitionBy())).alias("weight"))


def class_prior_bias(df: DataFrame, tau: float = 1.0, label_col: str = "label") -> DataFrame:
    """``-tau * ln(clip(n_c / N, 1e-12, 1))`` per label."""
    c = class_counts(df, label_col)
    p = F.least(F.greatest(F.col("n") / F.col("_total"), F.lit(1e-12)), F.lit(1.0))
    return c.select("label", "n", (F.lit(-tau) * F.log(p)).alias("bias"))


def label_set_diff(df: DataFrame, expected: Sequence[str], label_col: str = "label") -> DataFrame:
    """Classes missing from the data and classes the data has but ``expected`` lacks.

    ``(label, status)`` with status ``missing`` or ``unexpected``.
    """
    spark = df.sparkSession
    exp = spark.createDataFrame([(x,) for x in expected], "label string")
    have = df.select(F.col(label_col).alias("label")).where(F.col("label").isNotNull()).distinct()
    missing = exp.subtract(have).withColumn("status", F.lit("missing"))
    unexpected = have.subtract(exp).withColumn("status", F.lit("unexpected"))
    return missing.unionByName(unexpected)


def filter_known_labels(df: DataFrame, known: DataFrame, label_col: str = "label", known_col: str = "known") -> DataFrame:
    """Appends whether a row's label is in ``known.label``; a null label is not."""
    names = broadcast_checked(known.select(F.col("label").alias("_known")).distinct())
    found = df.join(names, F.col(label_col) == F.col("_known"), "left")
    return found.withColumn(known_col, F.col("_known").isNotNull()).drop("_known")
