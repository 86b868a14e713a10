"""Training: gradients against finite differences, head rebuilding, held-out quality."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.functions.scoring import focal_loss
from tagloom.operators import labels as L
from tagloom.operators import training
from tagloom.plans import training as jobs
from tagloom.session import read_table

from .conftest import tables_dir


def _rows(spark, n=40, d=3, k=3, seed=0):
    rng = np.random.RandomState(seed)
    x = rng.randn(n, d)
    y = rng.randint(0, k, n)
    w = rng.uniform(0.5, 2.0, n)
    data = [(x[i].tolist(), int(y[i]), float(w[i])) for i in range(n)]
    return spark.createDataFrame(data, "x array<double>, y int, w double").repartition(3)


@pytest.mark.parametrize(
    "loss",
    [
        {"loss": "ce"},
        {"loss": "ce", "shift": [0.3, -0.2, 0.1]},
        {"loss": "focal", "alpha": [0.5, 1.0, 1.5], "gamma": 2.0},
    ],
)
def test_gradient_matches_finite_differences(spark, loss):
    df = _rows(spark).persist()
    rng = np.random.RandomState(1)
    W, b = rng.randn(3, 3) * 0.3, rng.randn(3) * 0.3
    _, gW, gb = training.loss_and_gradient(df, W, b, **loss)
    eps = 1e-5
    for i, j in [(0, 0), (1, 2), (2, 1)]:
        Wp, Wm = W.copy(), W.copy()
        Wp[i, j] += eps
        Wm[i, j] -= eps
        num = (training.loss_and_gradient(df, Wp, b, **loss)[0] - training.loss_and_gradient(df, Wm, b, **loss)[0]) / (2 * eps)
        assert gW[i, j] == pytest.approx(num, rel=1e-4, abs=1e-6)
    bp, bm = b.copy(), b.copy()
    bp[1] += eps
    bm[1] -= eps
    num = (training.loss_and_gradient(df, W, bp, **loss)[0] - training.loss_and_gradient(df, W, bm, **loss)[0]) / (2 * eps)
    assert gb[1] == pytest.approx(num, rel=1e-4, abs=1e-6)


def test_rows_far_from_their_class_still_teach(spark):
    # Two classes 20.7233 apart: the true one has probability 1e-9, so its loss is alpha * 20.7233.
    df = spark.createDataFrame([([1.0], 0, 1.0)], "x array<double>, y int, w double")
    W, b = np.array([[0.0], [20.72326583694641]]), np.zeros(2)
    loss, gW, _ = training.loss_and_gradient(df, W, b, loss="focal", alpha=[0.5, 1.0], gamma=2.0)
    assert loss == pytest.approx(0.5 * 20.72326583694641, rel=1e-4)
    assert gW[0, 0] == pytest.approx(-0.5, rel=1e-4)
    row = spark.sql("SELECT array(1e-9D, 1 - 1e-9D) AS p, 0 AS y").select(focal_loss("p", "y", F.lit(0.5)).alias("l")).first()
    assert row["l"] == pytest.approx(0.5 * 20.72326583694641, rel=1e-4)


def test_head_is_kept_reordered_or_rebuilt():
    m = training.LinearModel(["a", "b"], np.array([[1.0, 2.0], [3.0, 4.0]]), np.array([0.1, 0.2]))
    W, b, rebuilt = jobs._align_head(m, ["b", "a"], 2)
    assert not rebuilt and W.tolist() == [[3.0, 4.0], [1.0, 2.0]] and b.tolist() == [0.2, 0.1]
    W, b, rebuilt = jobs._align_head(m, ["a", "b", "c"], 2)
    assert rebuilt and W.shape == (3, 2) and not W.any() and not b.any()


def test_continued_training_picks_its_best_epoch(spark):
    out = jobs.continue_training(spark, tables_dir("sf0.01"), epochs=3, patience=1).collect()
    assert 1 <= len(out) <= 3
    best = [r for r in out if r["best"]]
    assert len(best) == 1
    assert best[0]["macro_f1"] == max(r["macro_f1"] for r in out)
    assert best[0]["epoch"] == min(r["epoch"] for r in out if r["macro_f1"] == best[0]["macro_f1"])


def test_lbfgs_reaches_the_minimum(spark):
    df = _rows(spark, n=60)
    loss = {"loss": "cross_entropy", "shift": [0.1, 0.0, -0.1]}
    W, b, history = training.fit_lbfgs(df, (np.zeros((3, 3)), np.zeros(3)), max_iter=60, tol=1e-12, **loss)
    assert all(a >= c for a, c in zip(history, history[1:]))
    _, gW, gb = training.loss_and_gradient(df, W, b, **loss)
    assert max(np.abs(gW).max(), np.abs(gb).max()) < 1e-4
    again = training.fit_lbfgs(df, (W, b), max_iter=5, **loss)
    assert again[2][0] == pytest.approx(history[-1]) and len(again[2]) <= 3


def test_long_vectors_train_on_one_gradient_a_pass(spark, monkeypatch):
    rng = np.random.RandomState(3)
    centres = rng.randn(6, 768)
    data = [((centres[i % 6] + rng.randn(768)).tolist(), i % 6, 1.0) for i in range(600)]
    df = spark.createDataFrame(data, "x array<double>, y int, w double").repartition(12)
    received, collect = [], type(df).toPandas

    def counted(frame):
        out = collect(frame)
        received.append(len(out))
        return out

    monkeypatch.setattr(type(df), "toPandas", counted)
    W, b, history = training.fit_lbfgs(df, (np.zeros((6, 768)), np.zeros(6)), max_iter=10, loss="focal", alpha=[1.0] * 6, gamma=2.0)
    assert set(received) == {6 * 769 + 2}  # not one for each of the 12 tasks
    x, y = np.array([r[0] for r in data]), np.array([r[1] for r in data])
    assert history[-1] < 0.05 * history[0] and ((x @ W.T + b).argmax(axis=1) == y).mean() > 0.98


@pytest.fixture(scope="module")
def reports(spark):
    trained = (jobs.train_classifier, jobs.train_weighted, jobs.train_logit_adjusted, jobs.train_focal)
    return {job.__name__: {r["label"]: r for r in job(spark, tables_dir("sf0.01")).collect()} for job in trained}


def test_each_label_is_held_out_by_its_share(spark, reports):
    posts = read_table(spark, tables_dir("sf0.01"), "posts").select("post_id", "label").distinct().collect()
    labels = {r["post_id"]: (r["label"] or "").strip() for r in posts}
    vectors = {r["post_id"] for r in read_table(spark, tables_dir("sf0.01"), "sentence_vectors").select("post_id").collect()}
    n = Counter(label for post, label in labels.items() if post in vectors and label in L.EMOTION_LABELS)
    total = -(-sum(n.values()) // 5)
    want = {label: total * count // sum(n.values()) for label, count in n.items()}
    short = sorted(n, key=lambda label: (-(total * n[label] % sum(n.values())), label))[: total - sum(want.values())]
    want = {label: count + (label in short) for label, count in want.items()}
    for report in reports.values():
        assert {label: r["support"] for label, r in report.items()} == want


def test_class_weights_help_the_rarest_labels(reports):
    plain = reports["train_classifier"]
    rarest = sorted(plain, key=lambda label: plain[label]["support"])[:2]
    recall = lambda job: sum(reports[job][label]["recall"] for label in rarest) / 2
    assert recall("train_weighted") >= recall("train_classifier") - 0.02


def test_held_out_macro_f1_clears_the_bar(spark, reports):
    two_stage = {r["label"]: r for r in jobs.train_two_stage(spark, tables_dir("sf0.01")).collect()}
    for report in [*reports.values(), two_stage]:
        assert len(report) == 6 and sum(r["f1"] for r in report.values()) / 6 > 1 / 6 + 0.2
