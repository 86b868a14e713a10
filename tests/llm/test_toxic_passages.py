"""Segment search against brute force, and a model on made-up labelled texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from tagloom.llm import jobs
from tagloom.llm import toxic_passages as tp
from tagloom.session import read_table
from tests.conftest import tables_dir


def _best(values: list[float]) -> float:
    return max(sum(values[a:b]) for a in range(len(values)) for b in range(a + 1, len(values) + 1))


def _segments(values: list[float], at: int = 0) -> list[tuple[int, int]]:
    """The definition: the best run, then the same left and right of it."""
    if not any(v > 0 for v in values):
        return []
    a, b = min(
        ((a, b) for a in range(len(values)) for b in range(a + 1, len(values) + 1)),
        key=lambda x: (-round(sum(values[x[0] : x[1]]), 9), x[1] - x[0]),
    )
    return _segments(values[:a], at) + [(at + a, at + b - 1)] + _segments(values[b:], at + b)


def test_maximal_segments_match_the_definition():
    rng = random.Random(7)
    for _ in range(300):
        n = rng.randint(1, 14)
        hits = [(i, rng.uniform(0.1, 3)) for i in range(n) if rng.random() < 0.4]
        values = [dict(hits).get(i, -0.71) for i in range(n)]
        got = tp.maximal_segments(hits, 0.71)
        assert [(a, b) for a, b, _ in got] == _segments(values)
        if got:
            assert abs(max(s for _, _, s in got) - _best(values)) < 1e-9


def _rows():
    # Made-up texts; "zorgy" stands for an insult, and two rows hold nothing.
    rng, words = random.Random(1), [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)]
    rows = []
    for i in range(300):
        text = [rng.choice(words) for _ in range(60)]
        if i % 5 == 0:
            text[10] = text[12] = "zorgy"
        rows.append((i, " ".join(text), int(i % 5 == 0), "x"))
    return [*rows, (1000, None, 0, None), (1001, "", None, None)]


def test_scores_separate_the_classes_and_passages_are_located(spark):
    docs = spark.createDataFrame(_rows(), "doc_id long, text string, toxic int, toxicity string")
    model = tp.fit_toxicity(docs)
    rows = {r["doc_id"]: r for r in tp.score_texts(docs, model).collect()}
    assert len(rows) == 302
    assert all((r["toxicity"] >= 0.3) == (r["toxic"] == 1) for r in rows.values())
    assert rows[1000]["toxicity"] == rows[1001]["toxicity"] < 0.1 and rows[1000]["toxic_passages"] == []
    p = rows[0]["toxic_passages"][0]
    assert rows[0]["text"][p["start"] : p["end"]].startswith("zorgy") and rows[0]["text"][: p["end"]].endswith("zorgy")


def test_no_labels_or_one_class_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (2, None, 0)], "doc_id long, text string, toxic int")
    for rows in (docs, docs.limit(0)):
        model = tp.fit_toxicity(rows)
        assert all(r["toxic_passages"] == [] for r in tp.score_texts(docs, model).collect())
    assert tp.score_texts(docs.limit(0), tp.fit_toxicity(docs)).count() == 0


def test_each_training_text_is_made_once_and_repeated_rows_count(spark):
    rows = [(i, text, toxic) for i, text, toxic, _ in _rows()]
    rows += [*rows[:40], rows[0], (None, "zorgy without an id", 1), (7, None, 1), (2000, "zorgy", None)]
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        made.add(1)
        return text

    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = tp.fit_toxicity(df.withColumn("text", counted("text")))
    assert 0 < made.value <= len(rows)

    used = [(text or "", toxic) for i, text, toxic in rows if toxic is not None and i is not None]
    found = {0: Counter(), 1: Counter()}
    for text, toxic in used:
        words = set(re.findall(r"[^\W\d_]+", text.lower()))
        found[toxic].update(words | {f"{w[: tp.STEM]}*" for w in words if len(w) > tp.STEM})
    n = Counter(toxic for _, toxic in used)
    strong = [(t, found[1][t], found[0][t]) for t in sorted(found[1]) if found[1][t] >= 3 and found[1][t] * n[0] > 2 * found[0][t] * n[1]]
    assert model.terms == tp.term_scores(pd.DataFrame(strong, columns=["term", "toxic", "clean"]), n[1], n[0]) != {}


def test_every_language_is_learned(spark):
    d = tables_dir("sf0.1")
    labels = read_table(spark, d, "labels").select("doc_id", "toxic").where(jobs.held_out())
    docs = read_table(spark, d, "documents").select("doc_id", "lang")
    found = jobs.toxicity_scores(spark, d).select("doc_id", "predicted").join(labels, "doc_id").join(docs, "doc_id")
    for r in found.groupBy("lang", "toxic").agg(F.avg("predicted").alias("share")).collect():
        assert r["share"] >= 0.9 if r["toxic"] else r["share"] <= 0.05, r
