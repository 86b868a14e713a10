"""Training jobs: a linear emotion classifier over sentence vectors.

Rows are distinct posts with an encoder vector whose label, trimmed, is one of
the six emotion names. A fifth of them is held out, each label by its share.
Every job saves its model (coefficients with the label dictionary) and returns a
per-label report on the held-out rows.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.scoring import predict
from tagloom.functions.text import strip_ws
from tagloom.operators import labels as L
from tagloom.operators import metrics, sampling, training
from tagloom.operators.joins import broadcast_checked
from tagloom.operators.review import apply_review
from tagloom.plans.reports import usable_logits
from tagloom.plans.scoring import FP32_EXPORT
from tagloom.session import fresh_output_dir, materialize, read_table
from tagloom.sources.posts import distinct_posts

SEED = 42


def labelled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``post_id, label, x`` for distinct posts with a vector and an emotion label."""
    # Repeated posts are whole copies, so the filter can run before they are gathered.
    posts = read_table(spark, tables_dir, "posts").filter(strip_ws("label").isin(*L.EMOTION_LABELS))
    posts = distinct_posts(posts, "label").select("post_id", strip_ws("label").alias("label"))
    # Vectors of different encoders don't share a space.
    encoder = read_table(spark, tables_dir, "models").where("kind = 'encoder'").agg(F.min("model_id")).first()[0]
    vecs = read_table(spark, tables_dir, "sentence_vectors").where(F.col("model_id") == encoder).select(
        "post_id", F.col("vec").cast("array<double>").alias("x")
    )
    vecs = vecs.dropDuplicates(["post_id"])
    return posts.join(vecs, "post_id", "inner")


def _indexed(rows: DataFrame, label_names: list[str]) -> DataFrame:
    d = rows.sparkSession.createDataFrame([(n, i) for i, n in enumerate(label_names)], "label string, y int")
    return rows.join(F.broadcast(d), "label", "inner")


def _prepare(spark: SparkSession, tables_dir: str, held_out: Column | None = None):
    """Rows with ``held_out``, the training rows, and their label names; ``held_out`` may be given as a condition."""
    rows = materialize(labelled_vectors(spark, tables_dir), "labelled-vectors")
    if held_out is None:
        split = sampling.stratified_split(rows.select("post_id", "label"), ["post_id"], seed=SEED, checked=False)
        rows = rows.join(split.select("post_id", (F.col("split") == "validation").alias("held_out")), "post_id")
        rows = materialize(rows, "split-vectors")
    else:
        rows = rows.withColumn("held_out", held_out)
    train = rows.filter(~F.col("held_out"))
    names = [r["label"] for r in L.label_dictionary(train).orderBy("label_id").collect()]
    return rows, train, names


def _class_table(train: DataFrame, names: list[str]) -> dict[str, dict]:
    """Per-class ``n``, balanced weight, focal alpha and prior bias (K rows to the driver)."""
    c = L.class_counts(train).collect()
    n = {r["label"]: r["n"] for r in c}
    total = sum(n.values())
    k = len(names)
    counts = np.array([n.get(x, 0) for x in names], dtype=float)
    weight = total / (k * counts)
    alpha = weight / weight.mean()
    bias = -np.log(np.clip(counts / total, 1e-12, 1.0))
    return {"n": counts, "weight": weight, "alpha": alpha, "bias": bias}


def _report(model: training.LinearModel, rows: DataFrame, with_bias: bool = True) -> DataFrame:
    held = rows.filter(F.col("held_out"))
    pred = model.predict(held, "x", "pred_label", with_bias=with_bias)
    names = rows.sparkSession.createDataFrame([(x,) for x in model.labels], "label string")
    return metrics.per_label_report(pred, names)


def _save(spark, model: training.LinearModel, base: str, name: str) -> None:
    model.save(spark, os.path.join(base, name))


def train_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Multinomial logistic regression under mean cross-entropy."""
    rows, train, names = _prepare(spark, tables_dir)
    t = _indexed(train, names).withColumn("w", F.lit(1.0))
    W, b = training.fit_mllib(t, len(names))
    model = training.LinearModel(names, W, b, info={"loss": "cross_entropy"})
    _save(spark, model, out_dir or fresh_output_dir(spark, "classifier"), "model")
    return _report(model, rows)


def train_weighted(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cross-entropy with each row weighted by its class's ``N / (K n_c)``: ``sum(w ce) / sum(w)``."""
    rows, train, names = _prepare(spark, tables_dir)
    ct = _class_table(train, names)
    wt = spark.createDataFrame([(x, float(w)) for x, w in zip(names, ct["weight"])], "label string, w double")
    t = _indexed(train, names).join(broadcast_checked(wt), "label", "inner")
    W, b = training.fit_mllib(t, len(names), weight_col="w")
    info = {"loss": "weighted_cross_entropy", "class_weights": dict(zip(names, ct["weight"].tolist()))}
    model = training.LinearModel(names, W, b, info=info)
    _save(spark, model, out_dir or fresh_output_dir(spark, "weighted"), "model")
    return _report(model, rows)


def _focal_fit(train, names, ct, seed, epochs, steps):
    """Coefficients after ``steps`` steps on each epoch's resample, and the losses on the way."""
    indexed = _indexed(train, names).withColumn("w", F.lit(1.0))
    W, b, history = np.zeros((len(names), len(_dim(indexed)))), np.zeros(len(names)), []
    for epoch in range(epochs):
        drawn = sampling.balanced_resample(indexed, ["post_id"], seed=seed, epoch=epoch).select("x", "y", "w")
        W, b, losses = training.fit_lbfgs(drawn, (W, b), max_iter=steps, loss="focal", alpha=ct["alpha"].tolist(), gamma=2.0)
        history += losses
    return W, b, history


def _dim(df: DataFrame) -> list:
    r = df.select("x").first()
    return list(r["x"]) if r else []


def train_focal(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, seed=SEED, epochs: int = 6, steps: int = 10
) -> DataFrame:
    """Focal loss (gamma 2, alpha = focal class weights) on class-balanced resamples, one per epoch."""
    rows, train, names = _prepare(spark, tables_dir)
    ct = _class_table(train, names)
    W, b, hist = _focal_fit(train, names, ct, seed, epochs, steps)
    info = {"loss": "focal", "gamma": 2.0, "alpha": dict(zip(names, ct["alpha"].tolist())), "loss_history": hist}
    model = training.LinearModel(names, W, b, info=info)
    _save(spark, model, out_dir or fresh_output_dir(spark, "focal"), "model")
    return _report(model, rows)


def train_logit_adjusted(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cross-entropy of ``logits + bias`` with ``bias = -ln(n_c / N)``; the bias is saved and used.

    With a free intercept, minimising CE(xW + b + bias) over (W, b) is the
    plain problem in ``b' = b + bias``; so MLlib fits the plain model and the
    intercept is shifted by ``-bias``. Predictions add the bias back.
    """
    rows, train, names = _prepare(spark, tables_dir)
    ct = _class_table(train, names)
    t = _indexed(train, names).withColumn("w", F.lit(1.0))
    W, b_plain = training.fit_mllib(t, len(names))
    info = {"loss": "logit_adjusted_cross_entropy", "tau": 1.0}
    model = training.LinearModel(names, W, b_plain - ct["bias"], bias=ct["bias"], info=info)
    _save(spark, model, out_dir or fresh_output_dir(spark, "logit-adjusted"), "model")
    return _report(model, rows, with_bias=True)


def train_two_stage(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    seed=SEED,
    epochs: int = 6,
    steps: int = 10,
    stage2_steps: int = 20,
) -> DataFrame:
    """Stage 1: focal loss on balanced resamples. Stage 2: from stage 1, CE of logits + prior bias.

    Posts whose id is divisible by 5 are held out. The stage 1 model is saved
    before stage 2 starts; the final model is saved with its label dictionary
    and bias.
    """
    rows, train, names = _prepare(spark, tables_dir, F.col("post_id") % 5 == 0)
    ct = _class_table(train, names)
    base = out_dir or fresh_output_dir(spark, "two-stage")
    W1, b1, h1 = _focal_fit(train, names, ct, seed, epochs, steps)
    stage1 = training.LinearModel(names, W1, b1, info={"stage": 1, "loss": "focal", "loss_history": h1})
    _save(spark, stage1, base, "stage1")
    indexed = _indexed(train, names).withColumn("w", F.lit(1.0)).select("x", "y", "w")
    W2, b2, h2 = training.fit_lbfgs(indexed, (W1, b1), max_iter=stage2_steps, loss="cross_entropy", shift=ct["bias"].tolist())
    final = training.LinearModel(
        names, W2, b2, bias=ct["bias"], info={"stage": 2, "loss": "logit_adjusted_cross_entropy", "loss_history": h2}
    )
    _save(spark, final, base, "model")
    return _report(final, rows, with_bias=True)


def _align_head(model: training.LinearModel, names: list[str], dim: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """The saved coefficients when the label sets agree, else a fresh zero head for ``names``."""
    if set(model.labels) == set(names) and model.weights.shape[1] == dim:
        order = [model.labels.index(n) for n in names]
        return model.weights[order].copy(), model.intercept[order].copy(), False
    return np.zeros((len(names), dim)), np.zeros(len(names)), True


def continue_training(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    start_model: str | None = None,
    epochs: int = 4,
    patience: int = 2,
    steps: int = 5,
    smoothing: float = 0.05,
) -> DataFrame:
    """Warm-start a saved model and train on under smoothed class-weighted cross-entropy.

    ``start_model`` is a folder saved by these jobs; without one, the plain
    classifier is trained first and saved as the start. If the training rows'
    label set differs from the model's, the head is rebuilt for the sorted new
    labels. Each epoch is ``steps`` L-BFGS steps over all training rows, then
    held-out macro-F1; training stops after ``patience`` epochs without a gain, and the best
    epoch's model is saved as ``best``. Returns one row per epoch run.
    """
    rows, train, names = _prepare(spark, tables_dir)
    base = out_dir or fresh_output_dir(spark, "continued")
    if start_model is None:
        train_classifier(spark, tables_dir, out_dir=os.path.join(base, "start"))
        start_model = os.path.join(base, "start", "model")
    start = training.LinearModel.load(spark, start_model)
    counts = _class_table(train, names)["n"]
    k = len(names)
    freq = (counts + smoothing) / (counts.sum() + smoothing * k)
    weights = (1.0 / freq) / (1.0 / freq).mean()
    wt = spark.createDataFrame([(x, float(w)) for x, w in zip(names, weights)], "label string, w double")
    data = _indexed(train, names).join(broadcast_checked(wt), "label", "inner").select("x", "y", "w")
    W, b, rebuilt = _align_head(start, names, len(_dim(data)))
    history, best_f1, best_epoch, since_best = [], -1.0, 0, 0
    for epoch in range(1, epochs + 1):
        W, b, losses = training.fit_lbfgs(data, (W, b), max_iter=steps, loss="cross_entropy")
        model = training.LinearModel(names, W, b, info={"epoch": epoch, "rebuilt_head": rebuilt})
        f1 = metrics.summary(_report(model, rows)).first()
        improved = f1["macro_f1"] > best_f1
        if improved:
            best_f1, best_epoch, since_best = f1["macro_f1"], epoch, 0
            best = model
        else:
            since_best += 1
        history.append((epoch, float(losses[-1]), float(f1["accuracy"]), float(f1["macro_f1"]), rebuilt))
        if since_best >= patience:
            break
    best.info.update({"loss": "smoothed_weighted_cross_entropy", "class_weights": dict(zip(names, weights.tolist()))})
    _save(spark, best, base, "best")
    schema = "epoch int, train_loss double, accuracy double, macro_f1 double, rebuilt_head boolean"
    out = spark.createDataFrame(history, schema)
    return out.withColumn("best", out["epoch"] == best_epoch)


def retrain_from_reviews(spark: SparkSession, tables_dir: str, encoder_id: int = 9601, out_dir: str | None = None) -> DataFrame:
    """Per label, the F1 on the released test files of a classifier trained before and one trained after human review.

    The retrained ``model`` and the posts whose training label the review
    changed (``changed``) are written below ``out_dir``.
    """
    base = out_dir or fresh_output_dir(spark, "retrained")
    aliases = read_table(spark, tables_dir, "label_aliases").select(F.col("alias").alias("_alias"), F.col("label").alias("_canon"))
    posts = distinct_posts(read_table(spark, tables_dir, "posts"), "source", "label").withColumn("_alias", strip_ws("label"))
    posts = posts.join(broadcast_checked(aliases), "_alias", "left")
    posts = posts.select("post_id", F.col("_canon").alias("label"), F.coalesce(F.col("source").contains("_test_labeled-"), F.lit(False)).alias("held_out"))
    known = spark.createDataFrame([(x,) for x in L.EMOTION_LABELS], "label string")
    answered = apply_review(posts.filter(~F.col("held_out")).select("post_id", "label"), read_table(spark, tables_dir, "reviews"), known)
    answered = answered.select("post_id", F.when(F.col("status") != "held_out", F.col("label")).alias("reviewed"))
    vectors = read_table(spark, tables_dir, "sentence_vectors").filter(F.col("model_id") == encoder_id)
    vectors = vectors.select("post_id", F.col("vec").cast("array<double>").alias("x"))
    rows = materialize(posts.join(answered, "post_id", "left").join(vectors, "post_id"), "reviewed-vectors")
    changed = rows.filter(~F.col("held_out") & ~F.col("label").eqNullSafe(F.col("reviewed")))
    changed.select("post_id", "label", "reviewed").write.mode("error").option("ignoreNullFields", "false").json(os.path.join(base, "changed"))

    test = rows.filter(F.col("held_out") & F.col("label").isNotNull())
    sides = [rows.filter(~F.col("held_out")).select(F.col(c).alias("label"), "x") for c in ("label", "reviewed")]
    return _compare(sides, test, base).select("label", "support", "f1_before", "f1_after")


def _compare(sides: list[DataFrame], test: DataFrame, base: str) -> DataFrame:
    """Per label of ``test``, its ``support`` there and the F1 of a classifier trained on each of two sets of rows.

    Rows without a label don't train. The second classifier is saved as ``model``.
    """
    reports = []
    for side, column in zip(sides, ("f1_before", "f1_after")):
        train = side.filter(F.col("label").isNotNull())
        names = [r["label"] for r in L.label_dictionary(train).orderBy("label_id").collect()]
        W, b = training.fit_mllib(_indexed(train, names).withColumn("w", F.lit(1.0)), len(names))
        model = training.LinearModel(names, W, b, info={"loss": "cross_entropy"})
        report = metrics.per_label_report(model.predict(test, "x", "pred_label"), test.select("label"))
        reports.append(report.select("label", "support", F.col("f1").alias(column)))
    _save(test.sparkSession, model, base, "model")
    before, after = reports
    return before.join(after.drop("support"), "label")


def retrain_with_auto_labels(
    spark: SparkSession, tables_dir: str, encoder_id: int = 9601, model_id: int = FP32_EXPORT, threshold: float = 0.5, out_dir: str | None = None
) -> DataFrame:
    """Per label, the F1 on the released test files of a classifier trained without and one trained with auto-labelled posts.

    Unlabelled posts of other files get the model's prediction where its
    confidence is at least ``threshold``. They are written below ``out_dir`` as
    ``added``, the retrained classifier as ``model``.
    """
    base = out_dir or fresh_output_dir(spark, "retrained")
    aliases = read_table(spark, tables_dir, "label_aliases").select(F.col("alias").alias("_alias"), F.col("label").alias("_canon"))
    posts = distinct_posts(read_table(spark, tables_dir, "posts"), "source", "label").withColumn("_alias", strip_ws("label"))
    posts = posts.join(broadcast_checked(aliases), "_alias", "left").withColumn("held_out", F.col("source").contains("_test_labeled-"))
    vectors = read_table(spark, tables_dir, "sentence_vectors").filter(F.col("model_id") == encoder_id)
    rows = posts.join(vectors.select("post_id", F.col("vec").cast("array<double>").alias("x")), "post_id")
    rows = materialize(rows.select("post_id", "held_out", F.col("label").isNull().alias("unlabelled"), F.col("_canon").alias("label"), "x"), "vectors")

    scored = predict(usable_logits(spark, tables_dir, model_id), "logits", F.array(*map(F.lit, L.EMOTION_LABELS)))
    added = rows.filter("unlabelled and not held_out").join(scored.filter(F.col("conf") >= threshold), "post_id")
    added = materialize(added.select("post_id", F.col("pred_label").alias("label"), "conf", "x"), "auto-labelled")
    added.drop("x").write.mode("error").json(os.path.join(base, "added"))

    test = rows.filter("held_out and label is not null")
    labelled = rows.filter("not held_out and label is not null").select("label", "x")
    reports = _compare([labelled, labelled.union(added.select("label", "x"))], test, base)
    counts = added.groupBy("label").agg(F.count("*").alias("added"))
    return reports.join(counts, "label", "full").na.fill(0).select("label", "support", "added", "f1_before", "f1_after")
