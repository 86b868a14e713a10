"""Jobs that evaluate stored model scores: predictions, metrics, losses, comparisons, review.

A model's scores are its rows in ``scores`` with logits of the model's width;
its label order comes from ``models``. The one-row model table is broadcast.
Posts are deduplicated on ``post_id`` and their raw labels normalised through
``label_aliases`` before they meet the scores.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.scoring import add_bias, linear_logits, predict
from tagloom.functions.scoring import confidence_band as band_of
from tagloom.functions.text import clean_text, strip_ws
from tagloom.operators import evaluation as E
from tagloom.operators import labels as L
from tagloom.operators import review as R
from tagloom.operators import sampling
from tagloom.operators.joins import broadcast_checked, broadcast_derived
from tagloom.plans.posts import training_rows
from tagloom.plans.scoring import FP32_EXPORT, INT8_EXPORT, mine_hard_examples
from tagloom.session import fresh_output_dir, materialize, read_table
from tagloom.sources.posts import add_raw_text, distinct_posts, split_of

SEED = 42
LINEAR_HEAD = 9401
ENCODER = 9601
LEGACY_MODEL = 9501


def _model(spark: SparkSession, tables_dir: str, model_id: int | None = None, kinds=None) -> DataFrame:
    m = read_table(spark, tables_dir, "models")
    if model_id is not None:
        m = m.filter(F.col("model_id") == model_id)
    if kinds is not None:
        m = m.filter(F.col("kind").isin(*kinds))
    return broadcast_checked(m.select("model_id", "run_id", "epoch", F.col("labels").alias("_labels")), max_rows=10_000)


def model_scores(spark: SparkSession, tables_dir: str, model_id: int | None = None, kinds=None) -> DataFrame:
    """``model_id, run_id, epoch, post_id, logits, _labels`` for scores of the model's width."""
    s = read_table(spark, tables_dir, "scores").filter(F.col("logits").isNotNull())
    if model_id is not None:
        s = s.filter(F.col("model_id") == model_id)
    m = _model(spark, tables_dir, model_id, kinds)
    j = s.select("model_id", "post_id", "logits").join(m, "model_id", "inner")
    return j.filter(F.size("logits") == F.size("_labels"))


def normalized_labels(spark: SparkSession, tables_dir: str, split: str | None = None) -> DataFrame:
    """Distinct posts, of one released split if given, with their normalised label (others are dropped)."""
    p = read_table(spark, tables_dir, "posts")
    p = p.filter(split_of("source") == split) if split else p
    return distinct_posts(L.normalize_labels(p.select("post_id", "label"), read_table(spark, tables_dir, "label_aliases")), "label")


def _examples(spark: SparkSession, tables_dir: str, predictions: DataFrame, n: int) -> DataFrame:
    """``prediction_examples`` of the first ``n`` predictions, with their posts' cleaned texts."""
    first = predictions.select("post_id", "label", "pred_label").orderBy("post_id").limit(n)
    texts = add_raw_text(first, read_table(spark, tables_dir, "posts"))
    return E.prediction_examples(texts.withColumn("text", clean_text("raw")), n=n)


def labelled_predictions(spark: SparkSession, tables_dir: str, model_id: int | None = None, kinds=None) -> DataFrame:
    """Scored posts whose normalised label the model knows, with ``y`` and predictions."""
    posts = normalized_labels(spark, tables_dir)
    j = model_scores(spark, tables_dir, model_id, kinds).join(posts, "post_id", "inner")
    j = j.filter(F.array_contains("_labels", F.col("label")))
    j = j.withColumn("y", (F.array_position("_labels", F.col("label")) - 1).cast("int"))
    return predict(j, "logits", "_labels")


def predicted_labels(spark: SparkSession, tables_dir: str, model_id: int = FP32_EXPORT) -> DataFrame:
    """Every post the model scored: first-maximum prediction, confidence, margin, entropy, band, and
    each label's probability."""
    p = predict(model_scores(spark, tables_dir, model_id), "logits", "_labels")
    return p.select(
        "post_id", "pred_id", "pred_label", "conf", "margin", "entropy", band_of("conf").alias("band"), "probs_by_label"
    )


def linear_scores(spark: SparkSession, tables_dir: str, head_id: int = LINEAR_HEAD, encoder_id: int = ENCODER) -> DataFrame:
    """Sentence vectors scored by the stored linear head: ``post_id, logits, pred_label, conf``."""
    m = read_table(spark, tables_dir, "models").filter(F.col("model_id") == head_id)
    rows = m.select("head_weights", "head_bias", "labels").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"model {head_id} is not one stored linear head")
    w, b, names = rows[0]["head_weights"], rows[0]["head_bias"], rows[0]["labels"]
    lit_w = F.array(*[F.array(*[F.lit(float(x)) for x in r]) for r in w])
    lit_b = F.array(*[F.lit(float(x)) for x in b])
    v = read_table(spark, tables_dir, "sentence_vectors").filter(F.col("model_id") == encoder_id)
    v = v.select("post_id", F.col("vec").cast("array<double>").alias("x")).filter(F.size("x") == len(w[0]))
    v = v.withColumn("logits", linear_logits("x", lit_w, lit_b))
    return predict(v, "logits", F.array(*[F.lit(x) for x in names])).select("post_id", "logits", "pred_label", "conf")


def checkpoint_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, macro-F1 and weighted F1 of every training checkpoint on the posts it scored."""
    p = labelled_predictions(spark, tables_dir, kinds=("checkpoint",))
    by = ["model_id", "run_id", "epoch"]
    report = E.class_report(E.confusion_counts(p, by=by), by=by)
    return E.summary_metrics(report, by=by)


def best_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training run, the checkpoint with the best macro-F1; the earliest epoch wins ties."""
    m = checkpoint_metrics(spark, tables_dir).filter(F.col("epoch").isNotNull())
    return E.select_best(m, ["run_id"], "epoch", "macro_f1").select(
        "run_id", "model_id", "epoch", "n", "accuracy", "macro_f1"
    )


def export_report(spark: SparkSession, tables_dir: str, model_id: int = FP32_EXPORT) -> DataFrame:
    """Per-label precision, recall, F1 and support, with accuracy and averages, 4 digits."""
    p = labelled_predictions(spark, tables_dir, model_id)
    return E.report_with_averages(E.class_report(E.confusion_counts(p)))


def export_confusion_matrix(spark: SparkSession, tables_dir: str, model_id: int = FP32_EXPORT) -> DataFrame:
    """True label by predicted label counts, zeros included."""
    return E.confusion_matrix(E.confusion_counts(labelled_predictions(spark, tables_dir, model_id)))


def export_top_confusions(spark: SparkSession, tables_dir: str, model_id: int = FP32_EXPORT, k: int = 5) -> DataFrame:
    """The ``k`` commonest error pairs and the total error count."""
    return E.top_confusions(E.confusion_counts(labelled_predictions(spark, tables_dir, model_id)), k=k)


def model_cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cross-entropy of every model on the labelled posts it scored: ``model_id, n, cross_entropy``."""
    p = labelled_predictions(spark, tables_dir)
    return E.mean_cross_entropy(p, "logits", "y", by=["model_id"])


def model_focal_loss(spark: SparkSession, tables_dir: str, gamma: float = 2.0) -> DataFrame:
    """Mean focal loss of every model, alpha = focal weights of the training rows: ``model_id, n, focal_loss``."""
    alpha = L.class_weights_focal(training_rows(spark, tables_dir)).select("label", F.col("alpha").alias("_alpha"))
    p = labelled_predictions(spark, tables_dir).join(broadcast_derived(alpha, "focal-alpha"), "label", "inner")
    return E.mean_focal_loss(p, "probs", "y", F.col("_alpha"), gamma, by=["model_id"])


def export_examples(spark: SparkSession, tables_dir: str, model_id: int = FP32_EXPORT, n: int = 10) -> DataFrame:
    """The first ``n`` labelled, scored posts: snippet of the cleaned text, both labels, correct or not."""
    return _examples(spark, tables_dir, labelled_predictions(spark, tables_dir, model_id), n)


def export_agreement(spark: SparkSession, tables_dir: str, a: int = FP32_EXPORT, b: int = INT8_EXPORT) -> DataFrame:
    """Per post both exports scored: each prediction and confidence, agreement and confidence gap."""
    pa = predict(model_scores(spark, tables_dir, a), "logits", "_labels")
    pb = predict(model_scores(spark, tables_dir, b), "logits", "_labels")
    return E.compare_predictions(pa, pb)


def adjusted_predictions(spark: SparkSession, tables_dir: str, model_id: int = FP32_EXPORT, tau: float = 1.0) -> DataFrame:
    """Predictions before and after adding the training rows' prior bias to the logits."""
    bias = L.class_prior_bias(training_rows(spark, tables_dir), tau=tau).select("label", "bias")
    s = model_scores(spark, tables_dir, model_id)
    vec = s.select("_labels").distinct().select("_labels", F.posexplode("_labels").alias("_pos", "label"))
    vec = vec.join(broadcast_derived(bias, "prior-bias"), "label", "left").groupBy("_labels").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_pos", F.coalesce("bias", F.lit(0.0)).alias("b")))),
                    lambda x: x["b"]).alias("_bias")
    )
    s = s.join(broadcast_derived(vec, "logit-bias"), "_labels", "inner").withColumn("_adj", add_bias("logits", "_bias"))
    plain = F.try_element_at("_labels", F.array_position("logits", F.array_max("logits")).cast("int"))
    adjusted = F.try_element_at("_labels", F.array_position("_adj", F.array_max("_adj")).cast("int"))
    return s.select("post_id", plain.alias("pred_label"), adjusted.alias("adjusted_pred_label"))


def auto_labelled(spark: SparkSession, tables_dir: str, model_id: int = FP32_EXPORT, threshold: float = 0.5) -> DataFrame:
    """Unlabelled crawl posts the model scored with confidence at least ``threshold``, labelled by it."""
    posts = distinct_posts(read_table(spark, tables_dir, "posts"), "source", "label")
    crawl = posts.filter(F.col("source").startswith("crawl/")).select("post_id", "label")
    scored = predict(model_scores(spark, tables_dir, model_id), "logits", "_labels").join(crawl, "post_id", "inner")
    return R.auto_label(scored, threshold).select("post_id", "label", "conf")


def review_sheet(spark: SparkSession, tables_dir: str, model_id: int = FP32_EXPORT) -> DataFrame:
    """The hard examples as a numbered review sheet with an empty ``new_label`` column."""
    return R.review_queue(mine_hard_examples(spark, tables_dir, model_id))


def review_options(spark: SparkSession, tables_dir: str, model_id: int = FP32_EXPORT) -> DataFrame:
    """Answer choices for the review sheet: its sorted labels and predictions, then skip and uncertain."""
    return R.review_label_options([], review_sheet(spark, tables_dir, model_id))


def reviewed_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct post's normalised label after merging reviewers' latest answers."""
    posts = distinct_posts(read_table(spark, tables_dir, "posts"), "label")
    aliases = read_table(spark, tables_dir, "label_aliases")
    amap = broadcast_checked(aliases.select(F.col("alias").alias("_a"), F.col("label").alias("_canon")))
    posts = posts.join(amap, strip_ws("label") == F.col("_a"), "left").select("post_id", F.col("_canon").alias("label"))
    known = spark.createDataFrame([(x,) for x in L.EMOTION_LABELS], "label string")
    return R.apply_review(posts, read_table(spark, tables_dir, "reviews"), known)


def legacy_label_diff(spark: SparkSession, tables_dir: str, model_id: int = LEGACY_MODEL) -> DataFrame:
    """Classes of the training rows the model lacks, and model classes the rows lack."""
    labels = read_table(spark, tables_dir, "models").filter(F.col("model_id") == model_id)
    expected = labels.select(F.explode("labels").alias("label"))
    have = training_rows(spark, tables_dir).select("label").distinct()
    missing = expected.subtract(have).withColumn("status", F.lit("missing"))
    unexpected = have.subtract(expected).withColumn("status", F.lit("unexpected"))
    return missing.unionByName(unexpected)


def known_label_rows(spark: SparkSession, tables_dir: str, model_id: int = FP32_EXPORT) -> DataFrame:
    """Distinct posts with their trimmed raw label and whether the model knows it (nulls do not)."""
    posts = distinct_posts(read_table(spark, tables_dir, "posts"), "label").select("post_id", strip_ws("label").alias("label"))
    names = _model(spark, tables_dir, model_id).select(F.explode("_labels").alias("label"))
    return L.filter_known_labels(posts, names)


def encoded_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with the id of their label in the corpus's sorted label dictionary."""
    rows = training_rows(spark, tables_dir)
    return L.encode_labels(rows, L.label_dictionary(rows)).select("post_id", "label", "label_id")


def evaluation_summary(
    spark: SparkSession, tables_dir: str, model_id: int = FP32_EXPORT, n: int = 1000, seed=SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Held-out evaluation of a model on a seeded sample of released test posts.

    Decoy and unlabelled rows go first, labels are normalised, ``n`` scored
    posts are drawn, and accuracy, macro-F1, weighted F1 and the error count
    are returned. The per-class report, the confusion matrix, the commonest
    confusions and the first examples are written beside it as JSON under
    ``out_dir`` (the sample is bounded by ``n``, so it is kept in memory
    while they are computed).
    """
    posts = normalized_labels(spark, tables_dir, split="test")
    scored = model_scores(spark, tables_dir, model_id).join(posts, "post_id", "inner")
    scored = scored.filter(F.array_contains("_labels", F.col("label")))
    picked = sampling.sample_n(scored, ["post_id"], n=n, seed=seed, salt="evaluate")
    p = predict(picked, "logits", "_labels").persist()
    counts = E.confusion_counts(p)
    report = E.class_report(counts)
    base = out_dir or fresh_output_dir(spark, "evaluation")
    outputs = {
        "report": E.report_with_averages(report),
        "confusion_matrix": E.confusion_matrix(counts),
        "top_confusions": E.top_confusions(counts, k=5),
        "examples": _examples(spark, tables_dir, p, n=10),
    }
    for name, df in outputs.items():
        df.coalesce(1).write.mode("error").json(os.path.join(base, name))
    summary = materialize(E.summary_metrics(report), "evaluation-summary")
    p.unpersist()
    return summary.select("n", "errors", "accuracy", "macro_f1", "weighted_f1")
