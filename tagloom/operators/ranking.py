"""Exact, seeded ranks and slot expansion that never put a whole group on one task.

A plain ``row_number().over(Window.partitionBy(label).orderBy(u))`` sorts each
class in a single task; with a handful of classes and one of them holding a
third of the data that task becomes the job. Here each group is cut into hash
buckets, rows are numbered inside a bucket, and the bucket offsets come from a
small table of per-bucket counts. The result equals the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.hashing import unit_hash
from tagloom.session import default_buckets


def seeded_rank(
    df: DataFrame,
    key_cols: Sequence[str],
    seed,
    salt: str,
    by: Sequence[str] = (),
    rank_col: str = "rank",
    u_col: str = "_u",
    buckets: int | None = None,
    group_size_col: str | None = None,
) -> DataFrame:
    """Append ``rank_col`` (1-based) ordering rows by (u(seed, salt, keys), keys) within ``by``.

    ``key_cols`` must identify a row within its group; the rank is then the
    same for the same input and seed however the data is partitioned. With
    ``group_size_col`` the size of each row's group is appended as well.
    """
    df = df.withColumn(u_col, unit_hash(seed, salt, *key_cols))
    return rank_by(
        df,
        [u_col, *key_cols],
        by=by,
        rank_col=rank_col,
        bucket_of=u_col,
        buckets=buckets,
        group_size_col=group_size_col,
    )


def rank_by(
    df: DataFrame,
    order_cols: Sequence[str],
    by: Sequence[str] = (),
    rank_col: str = "rank",
    bucket_of: str | None = None,
    buckets: int | None = None,
    group_size_col: str | None = None,
) -> DataFrame:
    """Row number by ``order_cols`` within ``by``, computed bucket by bucket.

    ``bucket_of`` names a column in [0, 1) that is the leading sort key; rows
    are bucketed by ``floor(value * buckets)``, which keeps the global order.
    """
    spark = df.sparkSession
    nb = buckets or default_buckets(spark)
    by = list(by)
    b = "_bucket"
    df = df.withColumn(b, F.floor(F.col(bucket_of) * nb).cast("int"))
    counts = df.groupBy(*by, b).agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*by).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("_n").over(Window.partitionBy(*by)).alias(group_size_col)] if group_size_col else []
    offsets = counts.select(*by, b, F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off"), *extra)
    joined = df.join(offsets, on=[*by, b], how="inner")
    w = Window.partitionBy(*by, b).orderBy(*order_cols)
    return joined.withColumn(rank_col, (F.col("_off") + F.row_number().over(w)).cast("long")).drop(
        "_off", b
    )


def expand_slots(
    df: DataFrame,
    count_col: str,
    slot_col: str = "slot",
    chunk: int = 8192,
) -> DataFrame:
    """One output row per slot ``0 .. count-1`` of each input row.

    Rows asking for more than ``chunk`` slots are first cut into chunks that
    are hash-spread over the cluster, so a single row asking for millions of
    slots is expanded by many tasks rather than one. Rows with small counts
    are expanded where they are, without a shuffle.
    """
    c = F.col(count_col).cast("long")
    small = df.filter((c > 0) & (c <= chunk)).withColumn(
        slot_col, F.explode(F.sequence(F.lit(0).cast("long"), c - 1))
    )
    starts = df.filter(c > chunk).withColumn(
        "_start", F.explode(F.sequence(F.lit(0).cast("long"), c - 1, F.lit(chunk).cast("long")))
    )
    spread = starts.repartition(F.xxhash64(*[F.col(x) for x in df.columns], F.col("_start")))
    end = F.least(F.col("_start") + chunk, c) - 1
    big = spread.withColumn(slot_col, F.explode(F.sequence(F.col("_start"), end))).drop("_start")
    return small.unionByName(big)


def running_total(df: DataFrame, value: str, by: Sequence[str], order: str, total_col: str, block: int = 4096) -> DataFrame:
    """Append the sum of ``value`` over the earlier rows of each group.

    ``order`` numbers a group's rows from 0 or 1. Sums run inside blocks of
    ``block`` rows; what the blocks before add comes from a table of their sums.
    """
    df = df.withColumn("_block", F.floor(F.col(order) / block))
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*by, "_block").agg(F.sum(value).alias("_sum"))
    sums = sums.select(*by, "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*by, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return df.join(sums, [*by, "_block"]).withColumn(total_col, total).drop("_block", "_before")
