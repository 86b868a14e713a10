"""Jobs over the JSON corpus table ``posts``.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame. Posts re-delivered under the same ``post_id`` are whole copies;
jobs that report one row per post drop them with a key-only dedup, and jobs
whose aggregation is unaffected by exact copies skip that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.augment import augment_text
from tagloom.functions.hashing import seeded_uuid
from tagloom.functions.text import clean_text, has_visible_char, raw_text, strip_ws, truncate_text
from tagloom.operators import dedup, labels, sampling
from tagloom.session import fresh_output_dir, materialize, read_table
from tagloom.sources import files
from tagloom.sources.posts import add_raw_text, distinct_posts, read_json_corpus, split_of

SEED = 42


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def _aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "label_aliases")


def posts_with_text(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Distinct posts that have a raw text, as ``post_id, raw, *cols``."""
    p = _posts(spark, tables_dir).select("post_id", raw_text("content", "text").alias("raw"), *cols)
    return distinct_posts(p.filter(F.col("raw").isNotNull()), "raw", *cols)


def cleaned_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct post with a raw text: ``post_id, text`` after clean_text."""
    return posts_with_text(spark, tables_dir).select("post_id", clean_text("raw").alias("text"))


def blank_free_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose raw text has a visible character, with the ends stripped."""
    p = posts_with_text(spark, tables_dir)
    return p.filter(has_visible_char("raw")).select("post_id", strip_ws("raw").alias("text"))


def min_length_posts(spark: SparkSession, tables_dir: str, min_len: int = 2) -> DataFrame:
    """Cleaned posts with at least ``min_len`` code points."""
    return cleaned_posts(spark, tables_dir).filter(F.length("text") >= min_len)


def truncated_posts(spark: SparkSession, tables_dir: str, max_chars: int = 256) -> DataFrame:
    """Cleaned posts cut to ``max_chars`` code points."""
    return cleaned_posts(spark, tables_dir).select("post_id", truncate_text("text", max_chars).alias("text"))


def labelled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts whose label is not null and not exactly ``None`` (decoys)."""
    p = _posts(spark, tables_dir)
    return distinct_posts(p.filter(F.col("label").isNotNull() & (F.col("label") != "None")), "label")


def json_corpus_rows(spark: SparkSession, tables_dir: str, require_label: bool = False) -> DataFrame:
    """Text and label rows of the JSON corpus, repeats included."""
    return read_json_corpus(_posts(spark, tables_dir), require_label=require_label)


def record_ids(spark: SparkSession, tables_dir: str, seed=SEED) -> DataFrame:
    """``(id, content, label)`` per corpus row, repeats included, with a seeded unique UUID.

    Copies of a post are counted by a map-side-combined aggregate and
    regenerated with an occurrence number, so the ids depend only on the input
    and the seed, and a heavily repeated post is expanded by many tasks.
    """
    from tagloom.operators.ranking import expand_slots

    p = _posts(spark, tables_dir).select("post_id", raw_text("content", "text").alias("content"), "label")
    p = p.filter(F.col("content").isNotNull())
    copies = p.groupBy("post_id").agg(
        F.first("content").alias("content"), F.first("label").alias("label"), F.count(F.lit(1)).alias("_copies")
    )
    rows = expand_slots(copies, "_copies", "_occ")
    return rows.select(seeded_uuid(seed, "record-id", "post_id", "_occ").alias("id"), "content", "label")


def augmented_posts(spark: SparkSession, tables_dir: str, seed=SEED, max_chars: int = 256) -> DataFrame:
    """A seeded augmentation of each distinct post's cleaned text."""
    c = cleaned_posts(spark, tables_dir)
    return augment_text(c, "text", "text", ["post_id"], seed, max_chars=max_chars)


def normalized_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts whose trimmed label maps through the alias table: ``post_id, label``."""
    p = _posts(spark, tables_dir).select("post_id", "label")
    return distinct_posts(labels.normalize_labels(p, _aliases(spark, tables_dir)), "label")


def deduplicated_texts(spark: SparkSession, tables_dir: str, scope: str = "source") -> DataFrame:
    """One post per non-empty cleaned text within each source file (or overall).

    Re-delivered copies share post_id, source, text and label, so they fall
    into the same group with the same winner; no separate dedup is needed.
    """
    p = _posts(spark, tables_dir).select(
        "post_id", "source", clean_text(raw_text("content", "text")).alias("text"), "label"
    )
    p = p.filter(F.col("text").isNotNull() & (F.col("text") != ""))
    return dedup.dedup_text(p, scope=scope)


def label_text_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (normalised label, non-empty cleaned text) with the lowest post_id."""
    p = _posts(spark, tables_dir).select(
        "post_id", clean_text(raw_text("content", "text")).alias("text"), "label"
    )
    p = p.filter(F.col("text").isNotNull() & (F.col("text") != ""))
    p = labels.normalize_labels(p, _aliases(spark, tables_dir))
    return dedup.dedup_label_text(p).select("label", "text", "post_id")


def label_dictionary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sorted label dictionary of the normalised corpus, saved as two maps and a list."""
    d = labels.label_dictionary(normalized_posts(spark, tables_dir))
    files.save_label_dictionary(d, out_dir or fresh_output_dir(spark, "label-dictionary"))
    return d


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts from training files whose label normalises: ``post_id, label``."""
    p = _posts(spark, tables_dir).filter(F.col("source").contains("_train-")).select("post_id", "label")
    return distinct_posts(labels.normalize_labels(p, _aliases(spark, tables_dir)), "label")


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``N / (K n_c)`` per label over the training rows."""
    return labels.class_weights_balanced(training_rows(spark, tables_dir))


def focal_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced weights rescaled to mean one."""
    return labels.class_weights_focal(training_rows(spark, tables_dir))


def smoothed_weights(spark: SparkSession, tables_dir: str, a: float = 0.05) -> DataFrame:
    """Smoothed inverse-frequency weights rescaled to mean one."""
    return labels.class_weights_smoothed(training_rows(spark, tables_dir), a=a)


def prior_bias(spark: SparkSession, tables_dir: str, tau: float = 1.0) -> DataFrame:
    """Per-class logit bias ``-tau ln(n_c / N)``."""
    return labels.class_prior_bias(training_rows(spark, tables_dir), tau=tau)


def _pair_rows(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """The (label, text) rows written once, since ranking reads them several times."""
    return materialize(label_text_pairs(spark, tables_dir).select("post_id", "label", *cols), "label-text-pairs")


def random_split(spark: SparkSession, tables_dir: str, train_ratio: float = 0.8, seed=SEED) -> DataFrame:
    """Exact seeded train/dev split of the (label, text) rows."""
    rows = _pair_rows(spark, tables_dir)
    return sampling.random_split(rows, ["post_id"], train_ratio=train_ratio, seed=seed)


def stratified_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed=SEED) -> DataFrame:
    """Stratified train/validation split of the (label, text) rows."""
    rows = _pair_rows(spark, tables_dir)
    return sampling.stratified_split(rows, ["post_id"], test_size=test_size, seed=seed)


def stratified_limit(spark: SparkSession, tables_dir: str, n: int | None = 20_000, seed=SEED) -> DataFrame:
    """The train side of the stratified split, shrunk to ``n`` rows in class proportion."""
    train = stratified_split(spark, tables_dir, seed=seed).filter(F.col("split") == "train").drop("split")
    train = materialize(train, "train-rows")
    return sampling.stratified_limit(train, ["post_id"], n=n, seed=seed)


def capped_rows(spark: SparkSession, tables_dir: str, target: int = 4000, seed=SEED) -> DataFrame:
    """At most ``target`` random (label, text) rows per label, with their text."""
    rows = _pair_rows(spark, tables_dir, "text")
    return sampling.cap_per_class(rows, ["post_id"], target=target, seed=seed)


def cap_per_class(spark: SparkSession, tables_dir: str, target: int = 4000, seed=SEED) -> DataFrame:
    """``post_id, label`` of the capped rows."""
    return capped_rows(spark, tables_dir, target=target, seed=seed).select("post_id", "label")


def oversample_minority(spark: SparkSession, tables_dir: str, target: int = 4000, seed=SEED) -> DataFrame:
    """Copies that fill each short class of the capped rows up to ``target``."""
    capped = materialize(capped_rows(spark, tables_dir, target=target, seed=seed), "capped-rows")
    out = sampling.oversample_minority(capped, ["post_id"], target=target, seed=seed)
    return out.select("label", "slot", "post_id", "text")


def augment_minority(
    spark: SparkSession, tables_dir: str, target: int = 4000, max_per_class: int = 1000, seed=SEED
) -> DataFrame:
    """Augmented variants for each short class of the capped rows."""
    capped = materialize(capped_rows(spark, tables_dir, target=target, seed=seed), "capped-rows")
    out = sampling.augment_minority(capped, ["post_id"], target=target, max_per_class=max_per_class, seed=seed)
    return out.select("label", "slot", "post_id", "text")


def balanced_resample(spark: SparkSession, tables_dir: str, seed=SEED, epoch: int = 0) -> DataFrame:
    """One epoch of class-balanced draws over the train side of the stratified split."""
    train = stratified_split(spark, tables_dir, seed=seed).filter(F.col("split") == "train").drop("split")
    train = materialize(train, "train-rows")
    return sampling.balanced_resample(train, ["post_id"], seed=seed, epoch=epoch).select("draw", "post_id", "label")


def bootstrap_sample(spark: SparkSession, tables_dir: str, n: int | None = None, seed=SEED) -> DataFrame:
    """``n`` uniform draws with replacement from the distinct posts (default n = their count)."""
    p = distinct_posts(_posts(spark, tables_dir), "label")
    return sampling.bootstrap_sample(p, ["post_id"], n=n, seed=seed).select("draw", "post_id", "label")


def sample_n(spark: SparkSession, tables_dir: str, n: int = 1000, seed=SEED) -> DataFrame:
    """A seeded sample of ``n`` labelled, non-decoy posts."""
    return sampling.sample_n(labelled_posts(spark, tables_dir), ["post_id"], n=n, seed=seed)


def _split_heads(spark: SparkSession, tables_dir: str, n: int) -> DataFrame:
    p = _posts(spark, tables_dir).withColumn("split", split_of("source")).filter(F.col("split").isNotNull())
    return sampling.head_per_split(distinct_posts(p, "split", "label"), n=n)


def head_per_split(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` posts (lowest post_id) of each released split."""
    head = add_raw_text(_split_heads(spark, tables_dir, n), _posts(spark, tables_dir))
    return head.select("split", "rank", "post_id", "label", F.col("raw").alias("text"))


def text_lines_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct post's raw text written as one stripped line and read back."""
    path = out_dir or fresh_output_dir(spark, "post-lines")
    files.write_text_lines(posts_with_text(spark, tables_dir).select(F.col("raw").alias("value")), path)
    return files.read_text_lines(spark, path)


def json_records_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct posts written as JSON array files of ``id, content, label`` and read back."""
    path = out_dir or fresh_output_dir(spark, "post-records")
    rows = posts_with_text(spark, tables_dir, "label").select(
        F.col("post_id").cast("string").alias("id"), F.col("raw").alias("content"), "label"
    )
    files.write_json_records(rows, path)
    return files.read_json_records(spark, path)


def calibration_set(
    spark: SparkSession, tables_dir: str, n: int = 300, seed=SEED, out_dir: str | None = None
) -> DataFrame:
    """A seeded sample of ``n`` raw post texts written one per line for quantisation calibration."""
    path = out_dir or fresh_output_dir(spark, "calibration")
    ids = posts_with_text(spark, tables_dir).select("post_id")
    picked = sampling.sample_n(ids, ["post_id"], n=n, seed=seed, salt="calibration")
    picked = add_raw_text(picked, _posts(spark, tables_dir))
    files.write_text_lines(picked.select(F.col("raw").alias("value")), path)
    return files.read_text_lines(spark, path)


def head_label_counts(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Label counts among the first ``n`` posts (lowest post_id) of each released split.

    A quick look at whether a split's head is representative; the per-split
    limit is applied before the count, so each task keeps at most ``n`` rows
    per split.
    """
    head = _split_heads(spark, tables_dir, n)
    return head.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
