"""Label quality jobs against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os
import random
import tempfile
from collections import Counter, defaultdict

import pytest

from tagloom.operators.labels import EMOTION_LABELS
from tagloom.plans import streams, training
from tagloom.streaming import posts as stream_posts
from tagloom.streaming import trends
from tests.conftest import tables_dir
from tests.test_reports import labels_of, logits_of, prediction, rows_of

SCALES = ["sf0.01", "odd"]


def softmax(z: list[float], temperature: float = 1.0) -> list[float]:
    e = [math.exp((x - max(z)) / temperature) for x in z]
    return [x / sum(e) for x in e]


def json_rows(base: str, name: str) -> list[dict]:
    return [json.loads(line) for path in glob.glob(f"{base}/{name}/*.json") for line in open(path, encoding="utf-8")]


def jaccard(a: str, b: str) -> tuple[int, int]:
    a, b = ({t[i : i + 3] for i in range(max(len(t) - 2, 1))} for t in (a, b))
    return len(a & b), len(a | b)


def test_retraining_with_auto_labels(spark):
    base = tempfile.mkdtemp(prefix="retrained-")
    rows = {r["label"]: r for r in training.retrain_with_auto_labels(spark, tables_dir("sf0.01"), out_dir=base).collect()}
    posts = {r["post_id"]: r for r in rows_of("sf0.01", "posts")}
    vectors = {r["post_id"] for r in rows_of("sf0.01", "sentence_vectors") if r["model_id"] == 9601}
    labels, logits = labels_of("sf0.01"), logits_of("sf0.01")
    test = Counter(labels[i] for i, r in posts.items() if i in vectors and i in labels and "_test_labeled-" in r["source"])
    free = [i for i, r in posts.items() if i in vectors and i in logits and r["label"] is None and "_test_labeled-" not in r["source"]]
    added = {i: prediction(logits[i]) for i in free if max(softmax(logits[i])) >= 0.5}
    assert {x: (r["support"], r["added"]) for x, r in rows.items()} == {x: (test[x], Counter(added.values())[x]) for x in EMOTION_LABELS}
    assert {r["post_id"]: r["label"] for r in json_rows(base, "added")} == added
    for side in ("f1_before", "f1_after"):
        assert sum(r[side] for r in rows.values()) / 6 > 1 / 6 + 0.2
    assert training.training.LinearModel.load(spark, os.path.join(base, "model")).labels == list(EMOTION_LABELS)


def daily_moods(posts: dict[int, dt.datetime], logits: dict[int, list[float]]) -> dict:
    n = Counter((posts[i].date(), prediction(z)) for i, z in logits.items() if i in posts)
    days = Counter()
    for (day, _), count in n.items():
        days[day] += count
    return {key: (count, pytest.approx(count / days[key[0]])) for key, count in n.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_trends_of_arriving_posts(spark, scale):
    got = {(r["day"], r["label"]): (r["n"], r["share"]) for r in streams.stream_emotion_trends(spark, tables_dir(scale)).collect()}
    assert got == daily_moods({r["post_id"]: r["posted_at"] for r in rows_of(scale, "posts")}, logits_of(scale)) and got


def test_trends_resume_whatever_arrives_first(spark):
    # Made-up posts and scores in three deliveries; some scores come first, some posts come twice.
    day = lambda i: dt.datetime(2026, 1, 1 + i % 3, 12)
    score = lambda i: (9301, i, [float((i * k) % 7) for k in range(1, 7)])
    posts = [range(0, 20), range(10, 40), range(0, 50, 7)]
    scores = [range(30, 45), range(0, 10), range(10, 30)]
    d = tempfile.mkdtemp(prefix="arrivals-")
    table, checkpoint = stream_posts.stream_dirs(d)
    for n in range(3):
        spark.createDataFrame([(i, day(i)) for i in posts[n]], "post_id long, posted_at timestamp").coalesce(1).write.mode("append").parquet(f"{d}/posts")
        spark.createDataFrame([score(i) for i in scores[n]], "model_id long, post_id long, logits array<double>").coalesce(1).write.mode("append").parquet(f"{d}/scores")
        arriving = [stream_posts.post_stream(spark, f"{d}/{name}") for name in ("posts", "scores")]
        stream_posts.run_to_end(trends.start_emotion_trends(*arriving, 9301, table, checkpoint))
    got = {(r["day"], r["label"]): (r["n"], r["share"]) for r in trends.emotion_trends_table(spark, table).collect()}
    known = {i for part in posts for i in part}
    assert got == daily_moods({i: day(i) for i in known}, {i: score(i)[2] for part in scores for i in part})
