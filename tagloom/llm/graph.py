"""Connected components and pre-filters of link tables, as joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.session import materialize

RESIDUES = 1 << 20  # most rows of a broadcast pre-filter, whatever the input's size


def only_near(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` with most keys absent from ``wanted`` left out, without a shuffle.

    Keys are compared by their residue, of which there are RESIDUES at most, so
    an exact join must follow. It spares that join the rows it would not use.
    """
    residue = F.pmod(F.hash(key), F.lit(RESIDUES))
    few = F.broadcast(wanted.select(residue.alias("_residue")).distinct())
    return rows.withColumn("_residue", residue).join(few, "_residue", "left_semi").drop("_residue")


def components(links: DataFrame) -> DataFrame:
    """``id, component`` of every linked id; a component is named by its smallest id.

    ``links`` has ``a, b``. Each round points an id's neighbours at the smallest
    id among them (large star), then every id at its smallest neighbour below
    it (small star), until nothing changes. Only minima are gathered, so a hub
    with any number of links is no problem.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))
        small = small.union(least.select("a", "least")).where("a > b").distinct()
        edges = materialize(small, "links")
        state = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
