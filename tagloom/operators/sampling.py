"""Exact, seeded splits, caps, resamples and samples.

The single-machine way is to shuffle a list and slice it. Here every row gets
a seeded uniform number; a "shuffle position" is the bucketed rank from
``ranking``; quotas come from K-row per-class tables, written once and
broadcast after their written size is checked, so no join ever shuffles the
corpus by label (a hot label would land in one task). Sizes are exact and the
same rows are chosen however the data is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.augment import augment_text
from tagloom.functions.hashing import unit_hash
from tagloom.operators.joins import broadcast_derived
from tagloom.operators.ranking import expand_slots, seeded_rank

# Samples up to this size are taken with a top-k: each task keeps only its best
# n rows, and one task merges n rows per partition. Larger samples use the
# bucketed rank, which never gathers more than a bucket in one task.
TOP_K_MAX = 10_000


def _class_sizes(df: DataFrame, label_col: str) -> DataFrame:
    return df.groupBy(F.col(label_col).alias("_label")).agg(F.count(F.lit(1)).alias("_nc"))


def _largest_remainder_quotas(sizes: DataFrame, total) -> DataFrame:
    """Share ``total`` rows among classes in proportion to ``_nc``.

    Class c gets ``floor(total * n_c / N)``; the rows still missing go one each
    to the largest remainders, ties by label. Integer arithmetic throughout.
    ``total`` is a Column over the K-row table.
    """
    w_all = Window.partitionBy()
    s = sizes.withColumn("_N", F.sum("_nc").over(w_all)).withColumn("_T", total)
    prod = F.col("_T").cast("long") * F.col("_nc")
    s = s.withColumn("_base", F.floor(prod / F.col("_N")).cast("long"))
    s = s.withColumn("_rem", prod - F.col("_base") * F.col("_N"))
    s = s.withColumn("_left", F.col("_T") - F.sum("_base").over(w_all))
    order = Window.orderBy(F.desc("_rem"), F.col("_label").cast("binary"))
    s = s.withColumn("_extra", F.when(F.row_number().over(order) <= F.col("_left"), 1).otherwise(0))
    return s.withColumn("_quota", F.col("_base") + F.col("_extra"))


def random_split(
    df: DataFrame, key_cols: Sequence[str], train_ratio: float = 0.8, seed=42, salt: str = "split"
) -> DataFrame:
    """Exactly ``floor(N * train_ratio)`` rows get split ``train``, the rest ``dev``."""
    r = seeded_rank(df, key_cols, seed, salt, rank_col="_rank", group_size_col="_N")
    n_train = F.floor(F.col("_N") * F.lit(train_ratio))
    return r.withColumn("split", F.when(F.col("_rank") <= n_train, "train").otherwise("dev")).drop(
        "_rank", "_N", "_u"
    )


def stratified_split(
    df: DataFrame,
    key_cols: Sequence[str],
    label_col: str = "label",
    test_size: float = 0.2,
    seed=42,
    salt: str = "stratify",
    checked: bool = True,
) -> DataFrame:
    """Train/validation split keeping class proportions with exact sizes.

    ``T = ceil(N * test_size)`` rows go to ``validation``, shared by largest
    remainders. A class with fewer than 2 rows, or a side with fewer than K
    rows, raises an error when the job runs, unless ``checked`` is off.
    """
    sizes = _class_sizes(df, label_col)
    w_all = Window.partitionBy()
    sizes = sizes.withColumn("_Ntot", F.sum("_nc").over(w_all))
    q = _largest_remainder_quotas(sizes, F.ceil(F.col("_Ntot") * F.lit(test_size)).cast("long"))
    q = q.withColumn("_K", F.count(F.lit(1)).over(w_all)).withColumn("_minc", F.min("_nc").over(w_all))
    bad_small = F.lit(checked) & (F.col("_minc") < 2)
    bad_side = F.lit(checked) & ((F.col("_T") < F.col("_K")) | ((F.col("_N") - F.col("_T")) < F.col("_K")))
    q = q.withColumn(
        "_quota",
        F.when(bad_small, F.raise_error(F.lit("stratified split: a class has fewer than 2 rows")))
        .when(bad_side, F.raise_error(F.lit("stratified split: a side has fewer rows than classes")))
        .otherwise(F.col("_quota")),
    ).select(F.col("_label").alias(label_col), "_quota")
    r = seeded_rank(df, key_cols, seed, salt, by=[label_col], rank_col="_rank")
    r = r.join(broadcast_derived(q, "split-quotas"), on=label_col, how="inner")
    r = r.withColumn("split", F.when(F.col("_rank") <= F.col("_quota"), "validation").otherwise("train"))
    return r.select(*df.columns, "split")


def stratified_limit(
    df: DataFrame,
    key_cols: Sequence[str],
    n: int | None = 20_000,
    label_col: str = "label",
    seed=42,
    salt: str = "limit",
) -> DataFrame:
    """At most ``n`` rows in exact class proportion; ``None`` or 0 keeps everything."""
    if not n:
        return df
    sizes = _class_sizes(df, label_col)
    q = _largest_remainder_quotas(sizes, F.lit(n).cast("long"))
    q = q.withColumn("_quota", F.when(F.col("_N") <= n, F.col("_nc")).otherwise(F.col("_quota")))
    q = q.select(F.col("_label").alias(label_col), "_quota")
    r = seeded_rank(df, key_cols, seed, salt, by=[label_col], rank_col="_rank")
    r = r.join(broadcast_derived(q, "limit-quotas"), on=label_col, how="inner")
    return r.filter(F.col("_rank") <= F.col("_quota")).select(*df.columns)


def cap_per_class(
    df: DataFrame, key_cols: Sequence[str], target: int = 4000, label_col: str = "label", seed=42, salt="cap"
) -> DataFrame:
    """At most ``target`` seeded-uniform rows per class."""
    r = seeded_rank(df, key_cols, seed, salt, by=[label_col], rank_col="_rank")
    return r.filter(F.col("_rank") <= target).drop("_rank", "_u")


def _shuffled(df: DataFrame, key_cols, label_col, seed, salt) -> DataFrame:
    """Rows with their 0-based position ``_pos`` in a seeded shuffle of their class."""
    r = seeded_rank(df, key_cols, seed, salt, by=[label_col], rank_col="_rank", group_size_col="_nc")
    return r.withColumn("_pos", F.col("_rank") - 1).drop("_rank", "_u")


def oversample_minority(
    df: DataFrame,
    key_cols: Sequence[str],
    target: int = 4000,
    label_col: str = "label",
    seed=42,
    salt: str = "oversample",
    augmented_cap: int = 0,
) -> DataFrame:
    """Copies that fill each class short of ``target``.

    A class of n_c rows needs ``target - n_c - a_c`` copies, where
    ``a_c = min(augmented_cap, target - n_c)`` variants were already added by
    ``augment_minority``; for j from need down to 1 the copy is the class's
    row at shuffle position ``j mod n_c``. Output rows carry ``slot`` (0 for
    j = need, counting up) and the copied columns.
    """
    rows = _shuffled(df, key_cols, label_col, seed, salt)
    gap = F.lit(target) - F.col("_nc")
    sizes = _class_sizes(df, label_col).withColumn("_need", gap - F.least(F.lit(augmented_cap), gap))
    sizes = sizes.filter((F.col("_nc") > 0) & (F.col("_need") > 0))
    slots = expand_slots(sizes, "_need", "slot")
    slots = slots.withColumn("_pos", F.pmod(F.col("_need") - F.col("slot"), F.col("_nc"))).select(
        F.col("_label").alias(label_col), "slot", "_pos"
    )
    out = slots.join(rows.drop("_nc"), on=[label_col, "_pos"], how="inner")
    return out.withColumn("slot", F.col("slot").cast("int")).drop("_pos")


def augment_minority(
    df: DataFrame,
    key_cols: Sequence[str],
    text_col: str = "text",
    target: int = 4000,
    max_per_class: int = 1000,
    label_col: str = "label",
    seed=42,
    salt: str = "augment",
    **augment_options,
) -> DataFrame:
    """Augmented variants for classes short of ``target``.

    A class of n_c rows gets ``min(max_per_class, target - n_c)`` new rows;
    slot i is a variant of the row at shuffle position ``i mod n_c``. Each
    slot draws its own edits, keyed by (label, slot).
    """
    rows = _shuffled(df, key_cols, label_col, seed, salt)
    sizes = _class_sizes(df, label_col)
    sizes = sizes.filter((F.col("_nc") > 0) & (F.col("_nc") < target)).withColumn(
        "_a", F.least(F.lit(max_per_class), F.lit(target) - F.col("_nc"))
    )
    slots = expand_slots(sizes, "_a", "slot")
    slots = slots.withColumn("_pos", F.pmod(F.col("slot"), F.col("_nc"))).select(
        F.col("_label").alias(label_col), "slot", "_pos"
    )
    out = slots.join(rows.drop("_nc"), on=[label_col, "_pos"], how="inner").drop("_pos")
    out = out.withColumn("slot", F.col("slot").cast("int"))
    return augment_text(out, text_col, text_col, [label_col, "slot"], seed, **augment_options)


def balanced_resample(
    df: DataFrame,
    key_cols: Sequence[str],
    label_col: str = "label",
    seed=42,
    epoch: int = 0,
) -> DataFrame:
    """N draws with replacement: a uniform class, then a uniform row of it.

    Returns ``draw``, from 0, and the drawn row's columns. The N rows are only
    counted, by class.
    """
    salt = f"resample:{epoch}"
    classes = _class_sizes(df, label_col)
    classes = classes.withColumn(
        "_ci", (F.row_number().over(Window.orderBy(F.col("_label").cast("binary"))) - 1).cast("long")
    )
    classes = broadcast_derived(classes, "resample-classes")
    n, n_classes = classes.agg(F.coalesce(F.sum("_nc"), F.lit(0)), F.count(F.lit(1))).first()
    draws = df.sparkSession.range(n).withColumnRenamed("id", "draw")
    draws = draws.withColumn("_ci", F.floor(unit_hash(seed, salt + ":class", "draw") * n_classes).cast("long"))
    draws = draws.join(classes, on="_ci", how="inner")
    draws = draws.withColumn("_pos", F.floor(unit_hash(seed, salt + ":row", "draw") * F.col("_nc")).cast("long"))
    draws = draws.select("draw", F.col("_label").alias(label_col), "_pos")
    rows = _shuffled(df, key_cols, label_col, seed, salt + ":order").drop("_nc")
    return draws.join(rows, on=[label_col, "_pos"], how="inner").drop("_pos")


def bootstrap_sample(df: DataFrame, key_cols: Sequence[str], n: int | None = None, seed=42) -> DataFrame:
    """``n`` uniform draws with replacement (default: as many as rows), numbered 0..n-1."""
    ranked = seeded_rank(df, key_cols, seed, "bootstrap:order", rank_col="_pos").drop("_u")
    size = df.count()
    draws = df.sparkSession.range(size if n is None else n if size else 0).select(F.col("id").alias("draw"), F.lit(size).alias("_N"))
    draws = draws.withColumn(
        "_pos", (F.floor(unit_hash(seed, "bootstrap:draw", "draw") * F.col("_N")) + 1).cast("long")
    ).drop("_N")
    return draws.join(ranked, on="_pos", how="inner").drop("_pos")


def sample_n(df: DataFrame, key_cols: Sequence[str], n: int = 1000, seed=42, salt: str = "sample") -> DataFrame:
    """``min(n, N)`` rows without replacement, a seeded uniform choice."""
    if n <= TOP_K_MAX:
        u = unit_hash(seed, salt, *key_cols)
        return df.withColumn("_u", u).orderBy("_u", *key_cols).limit(n).drop("_u")
    r = seeded_rank(df, key_cols, seed, salt, rank_col="_rank")
    return r.filter(F.col("_rank") <= n).drop("_rank", "_u")


def head_per_split(df: DataFrame, n: int = 3, split_col: str = "split", order_col: str = "post_id") -> DataFrame:
    """First ``n`` rows of each split by ``order_col``, with their ``rank``.

    Spark plans this as a per-group limit, so each task keeps only n rows per
    split before the shuffle.
    """
    w = Window.partitionBy(split_col).orderBy(order_col)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
