"""JSON corpus records (``posts``): reading them as text and label rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.text import raw_text
from tagloom.operators.joins import broadcast_checked
from tagloom.session import materialize


def distinct_posts(posts: DataFrame, *cols: str) -> DataFrame:
    """One row per ``post_id``.

    Rows sharing a post_id are whole re-delivered copies, so keeping any one
    of them is exact. Only the requested columns travel through the shuffle.
    """
    keep = ["post_id", *[c for c in cols if c != "post_id"]]
    return posts.select(*keep).dropDuplicates(["post_id"])


def whole_posts(posts: DataFrame, most: int = 1_000_000) -> DataFrame:
    """One row per ``post_id`` with all columns.

    Only posts that were delivered again are shuffled, unless there are more than ``most``.
    """
    again = materialize(posts.groupBy("post_id").agg(F.count("*").alias("n")).where("n > 1").select("post_id"), "repeated-posts")
    if again.count() > most:
        return posts.dropDuplicates(["post_id"])
    again = F.broadcast(again)
    return posts.join(again, "post_id", "left_anti").union(posts.join(again, "post_id", "left_semi").dropDuplicates(["post_id"]))


def add_raw_text(rows: DataFrame, posts: DataFrame) -> DataFrame:
    """``rows``, a few chosen posts, with each one's raw text as ``raw`` (null where it has none).

    The rows are written once, so choosing them moves no texts, and only the
    texts of their own posts are shuffled.
    """
    rows = materialize(rows, "chosen-posts")
    own = posts.join(broadcast_checked(rows.select("post_id")), "post_id", "left_semi")
    texts = distinct_posts(with_raw_text(own), "raw")
    return rows.join(texts, "post_id")


def with_raw_text(posts: DataFrame, out: str = "raw") -> DataFrame:
    """Append the record's text: ``content`` when not null, else ``text``."""
    return posts.withColumn(out, raw_text("content", "text"))


def read_json_corpus(posts: DataFrame, require_label: bool = False) -> DataFrame:
    """Text and label rows of a JSON corpus, repeats included.

    The text is ``content`` or else ``text``; rows with neither are skipped.
    Labels are copied as they are; with ``require_label`` rows without one are
    left out. Text is not cleaned or trimmed.
    """
    out = posts.select("post_id", "source", raw_text("content", "text").alias("text"), "label").filter(
        F.col("text").isNotNull()
    )
    if require_label:
        out = out.filter(F.col("label").isNotNull())
    return out


def split_of(source_col: str = "source"):
    """Release split named in the file path: train, dev or test; else null."""
    s = F.col(source_col)
    return (
        F.when(s.contains("_train-"), F.lit("train"))
        .when(s.contains("_dev-"), F.lit("dev"))
        .when(s.contains("_test_labeled-"), F.lit("test"))
    )
