"""Deduplication of cleaned texts.

Both are hash aggregates keyed on the text. ``min_by`` and ``min`` combine
map-side, so a text repeated millions of times ships one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_text(df: DataFrame, scope: str = "source") -> DataFrame:
    """One row per cleaned text within each source (or over all rows for ``global``).

    The lowest ``post_id`` represents the group and its label wins.
    Input: ``post_id, source, text, label``; output ``source, text, post_id, label``.
    """
    if scope not in ("source", "global"):
        raise ValueError("scope must be 'source' or 'global'")
    winner = F.min_by(F.struct("post_id", "source", "label"), "post_id").alias("_w")
    if scope == "source":
        g = df.groupBy("source", "text").agg(winner)
        return g.select("source", "text", "_w.post_id", "_w.label")
    g = df.groupBy("text").agg(winner)
    return g.select("_w.source", "text", "_w.post_id", "_w.label")


def dedup_label_text(df: DataFrame) -> DataFrame:
    """One row per (label, text); the lowest ``post_id`` is kept. A text under two labels stays twice."""
    return df.groupBy("label", "text").agg(F.min("post_id").alias("post_id"))
