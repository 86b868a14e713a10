"""Curating a class-balanced training set from the JSON corpus, with its run statistics.

The chain: corpus rows -> clean -> one row per cleaned text within each source
file -> minimum length -> labels normalised and kept only if the model knows
them -> at most ``target`` rows per class -> augmented variants and copies for
short classes -> cut to ``max_chars`` -> one row per (label, text), originals
winning over variants and copies -> seeded ids -> JSON array files.

Capping, augmenting and copying share one seeded shuffle per class, so the
variants and copies come from the capped rows in shuffle order. The final
dedup removes copies and unchanged variants, so short classes can stay
short; ``final_dedup=False`` keeps every copy for an exactly balanced set.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.hashing import seeded_uuid
from tagloom.functions.text import clean_text, strip_ws, truncate_text
from tagloom.operators import dedup, sampling
from tagloom.operators.joins import broadcast_checked
from tagloom.operators.labels import EMOTION_LABELS
from tagloom.plans import uploads
from tagloom.functions.scoring import predict
from tagloom.plans.evaluation import model_scores
from tagloom.plans.reports import usable_logits
from tagloom.plans.scoring import FP32_EXPORT
from tagloom.session import fresh_output_dir, materialize, materialize_counted, read_table
from tagloom.sources import files
from tagloom.sources.posts import read_json_corpus

SEED = 42
ORIGINAL, VARIANT, COPY = 0, 1, 2


def candidate_rows(spark: SparkSession, tables_dir: str, min_len: int = 2) -> DataFrame:
    """Corpus rows cleaned, deduplicated by text within each source, at least ``min_len`` long.

    ``post_id, source, text, label`` with the label normalised through the
    alias table (null when it does not map).
    """
    rows = read_json_corpus(read_table(spark, tables_dir, "posts"))
    rows = rows.select("post_id", "source", clean_text("text").alias("text"), "label")
    rows = dedup.dedup_text(rows.filter(F.length("text") >= min_len))
    aliases = read_table(spark, tables_dir, "label_aliases")
    amap = broadcast_checked(aliases.select(F.col("alias").alias("_a"), F.col("label").alias("_canon")))
    rows = rows.join(amap, strip_ws("label") == F.col("_a"), "left")
    return rows.select("post_id", "source", "text", F.col("_canon").alias("label"))


def _known(spark: SparkSession, tables_dir: str, model_id: int) -> list[str]:
    """The labels a model knows."""
    models = read_table(spark, tables_dir, "models").filter(F.col("model_id") == model_id)
    return sorted({label for row in models.select("labels").collect() for label in row["labels"]})


def _by_label(labels: list[str]) -> dict[str, Column]:
    """A count for each label, to be taken while rows are written."""
    return {label: F.count_if(F.col("label") == label) for label in labels}


def curate(
    spark: SparkSession,
    tables_dir: str,
    model_id: int = FP32_EXPORT,
    target: int = 4000,
    augment: bool = True,
    augment_max_per_class: int = 1000,
    min_len: int = 2,
    max_chars: int = 256,
    final_dedup: bool = True,
    seed=SEED,
    auto_label: bool = False,
    conf_threshold: float = 0.5,
) -> tuple[DataFrame, DataFrame]:
    """The curated ``id, content, label`` rows and a one-row statistics table.

    Labelled mode keeps rows whose normalised label the model knows. Auto
    mode (``auto_label``, or when no row has a label) labels every row the
    model scored with its prediction and keeps those with confidence at
    least ``conf_threshold``; rows the model did not score are counted apart.

    Every count is taken while its rows are written; none reads them again.
    """
    names = _known(spark, tables_dir, model_id)
    total = {"total_in": F.count("*"), "labelled": F.count("label"), "known": F.count_if(F.col("label").isin(names))}
    pool, seen = materialize_counted(candidate_rows(spark, tables_dir, min_len), "curation-pool", total)
    auto = auto_label or not seen["labelled"]
    if auto:
        preds = predict(model_scores(spark, tables_dir, model_id), "logits", "_labels")
        scored = pool.drop("label").join(preds.select("post_id", "pred_label", "conf"), "post_id", "left")
        sure = {"sure": F.count_if(F.col("conf") >= conf_threshold), "scored": F.count("conf")}
        scored, confident = materialize_counted(scored, "curation-scored", sure)
        kept = scored.filter(F.col("conf") >= conf_threshold).select(
            "post_id", "source", "text", F.col("pred_label").alias("label")
        )
    else:
        kept = pool.filter(F.col("label").isin(names))

    capped = sampling.cap_per_class(kept, ["post_id"], target=target, seed=seed, salt="balance")
    capped, sizes = materialize_counted(capped, "curation-capped", _by_label(names))
    parts = [capped.select("post_id", "label", "text", F.lit(ORIGINAL).alias("origin"), F.lit(0).alias("slot"))]
    if augment:
        variants = sampling.augment_minority(
            capped, ["post_id"], target=target, max_per_class=augment_max_per_class, seed=seed, salt="balance",
            max_chars=max_chars,
        )
        parts.append(variants.select("post_id", "label", "text", F.lit(VARIANT).alias("origin"), "slot"))
    copies = sampling.oversample_minority(
        capped, ["post_id"], target=target, seed=seed, salt="balance",
        augmented_cap=augment_max_per_class if augment else 0,
    ).select("post_id", "label", "text", F.lit(COPY).alias("origin"), "slot")
    parts.append(copies)

    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.withColumn("content", truncate_text("text", max_chars))
    if final_dedup:
        winner = F.min_by(F.struct("post_id", "origin", "slot"), F.struct("origin", "post_id", "slot"))
        rows = rows.groupBy("label", "content").agg(winner.alias("_w")).select(
            "label", "content", "_w.post_id", "_w.origin", "_w.slot"
        )
    out = rows.select(
        seeded_uuid(seed, "curated-id", "post_id", "origin", "slot").alias("id"), "content", "label"
    )

    out, after = materialize_counted(out, "curated-rows", _by_label(names))

    stats = {"total_in": seen["total_in"], "auto_label": auto}
    schema = "total_in long, auto_label boolean"
    if auto:
        stats |= {
            "auto_conf_thres": conf_threshold, "auto_labeled": confident["sure"],
            "auto_dropped_low_conf": confident["scored"] - confident["sure"], "auto_unscored": seen["total_in"] - confident["scored"],
        }
        schema += ", auto_conf_thres double, auto_labeled long, auto_dropped_low_conf long, auto_unscored long"
    else:
        stats["dropped_unknown_label"] = seen["total_in"] - seen["known"]
        schema += ", dropped_unknown_label long"
    # augment_minority makes this many variants of a class of n rows.
    variants = {label: min(augment_max_per_class, target - n) for label, n in sizes.items() if augment and 0 < n < target}
    stats |= {
        "after_total": sum(after.values()), "class_dist": {label: n for label, n in after.items() if n},
        "target_per_class": target, "augment_used": augment, "augment_count": variants,
    }
    schema += ", after_total long, class_dist map<string,long>, target_per_class int, augment_used boolean, augment_count map<string,long>"
    return out, spark.createDataFrame([stats], schema)


def curated_training_set(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    """The curated set written as JSON array files of ``id, content, label`` and read back."""
    rows, _ = curate(spark, tables_dir, **options)
    path = out_dir or fresh_output_dir(spark, "curated")
    files.write_json_records(rows, path)
    return files.read_json_records(spark, path)


def curation_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    """Run statistics of the curation, also saved as one JSON object."""
    _, stats = curate(spark, tables_dir, **options)
    path = out_dir or fresh_output_dir(spark, "curation-stats")
    stats.coalesce(1).write.mode("error").json(path)
    return spark.read.schema(stats.schema).json(path)


def curate_all_sources(
    spark: SparkSession, tables_dir: str, model_id: int = FP32_EXPORT, target: int = 4000, min_len: int = 2, max_chars: int = 256,
    margin: float = 0.2, hard_examples: int = 2000, seed=SEED, out_dir: str | None = None,
) -> DataFrame:
    """JSON corpora and uploads as one training set of at most ``target`` rows a label: ``id, content, label``.

    Released test files stay out. Below ``out_dir``, ``rows`` holds the set as
    JSON arrays, ``hard_examples`` the posts the model gets wrong or nearly so,
    for review, and ``stats`` the rows in, those of unknown label and the rows by label.
    """
    base = out_dir or fresh_output_dir(spark, "curated-sources")
    rows = uploads.source_rows(spark, tables_dir).filter(~F.col("source").contains("_test_labeled-"))
    rows = rows.select(F.col("row").alias("post_id"), F.col("file").alias("source"), clean_text("text").alias("text"), "label")
    known = F.count_if(F.col("label").isin(*EMOTION_LABELS))
    pool, seen = materialize_counted(dedup.dedup_text(rows.filter(F.length("text") >= min_len)), "source-pool", {"rows_in": F.count("*"), "known": known})
    known = pool.filter(F.col("label").isin(*EMOTION_LABELS))

    capped = sampling.cap_per_class(known, ["source", "post_id"], target=target, seed=seed, salt="all-sources")
    first = F.min(F.struct("source", "post_id")).alias("_first")
    out = capped.groupBy("label", truncate_text("text", max_chars).alias("content")).agg(first)
    out = out.select(seeded_uuid(seed, "source-row", "_first.source", "_first.post_id").alias("id"), "content", "label")
    out, after = materialize_counted(out, "curated-rows", _by_label(EMOTION_LABELS))
    files.write_json_records(out, os.path.join(base, "rows"))

    posts = known.filter(F.col("source").startswith("posts ")).select("post_id", "label")
    scored = predict(posts.join(usable_logits(spark, tables_dir, model_id), "post_id"), "logits", F.array(*map(F.lit, EMOTION_LABELS)))
    hard = scored.filter((F.col("pred_label") != F.col("label")) | (F.col("margin") < margin))
    hard = hard.withColumn("score", F.round((1 - F.col("margin")) + F.col("entropy"), 9)).orderBy(F.desc("score"), "post_id").limit(hard_examples)
    hard = materialize(hard.select("post_id", "pred_label", "conf", "margin", "entropy", "score"), "hard-posts")
    texts = known.filter(F.col("source").startswith("posts ")).select("post_id", "text", "label")
    texts.join(broadcast_checked(hard), "post_id").write.mode("error").json(os.path.join(base, "hard_examples"))

    stats = {"rows_in": seen["rows_in"], "unknown_label": seen["rows_in"] - seen["known"], "rows_by_label": {label: n for label, n in after.items() if n}}
    stats = spark.createDataFrame([stats], "rows_in long, unknown_label long, rows_by_label map<string,long>")
    stats.coalesce(1).write.mode("error").json(os.path.join(base, "stats"))
    return out
