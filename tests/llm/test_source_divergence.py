"""Source divergence against SQL over tables and over small odd rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.ml.feature import CountVectorizer

from tagloom.llm import jobs, jobs_sql, source_divergence
from tests.conftest import duck, rows_of_spark, tables_dir


def by_sql(con):
    return sorted((tuple(r) for r in con.execute(jobs_sql.SOURCE_DIVERGENCE_SQL).fetchall()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables_equal_sql(spark, scale):
    con = duck(scale)
    con.execute(f"create view documents as select * from '{tables_dir(scale)}/documents.parquet'")
    got = rows_of_spark(jobs.source_divergences(spark, tables_dir(scale)))
    assert got == by_sql(con) and len(got) > 100


@pytest.mark.parametrize("sizes", [(1 << 20, 1 << 17), (30, 40)])
def test_odd_rows_equal_sql(spark, monkeypatch, sizes):
    monkeypatch.setattr(source_divergence, "VOCABULARY", sizes[0])
    monkeypatch.setattr(source_divergence, "ENTRIES", sizes[1])
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("wört", "WORD", "x", "漢字", "É") for b in "abcdefghijklmnopqrst"]
    rows = [(i, rng.choice(["en", "de fr", "", None]), rng.choice(["a", "b", None, "ç"]), " ".join(rng.choices(words, k=rng.randint(0, 60))), "x") for i in range(400)]
    rows += [(1, "rare", "a", "seldom said", "x"), (1, "rare", "b", None, "x"), (2, "lone", "a", "one " * 20, "x"), (3, "en", "empty", None, "x"), (3, "en", "long", "worda1-wordb\x00 " * 20_000, "x")]
    df = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, terms string")
    con = duck()
    con.register("documents", df.toPandas())
    got = rows_of_spark(source_divergence.source_divergence(df))
    assert got == by_sql(con)
    assert {(r[0], r[1], r[3], r[4]) for r in got if r[0] == "rare"} == {("rare", "a", "b", 0), ("rare", "b", "a", 0)}


def test_no_documents(spark):
    df = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.source_divergence(df).count() == 0


def test_vectors_are_fitted_to_frequent_terms_only(spark, monkeypatch):
    """Words of too few documents, mostly nine in ten, never reach the vectorizer's own count."""
    fitted = []

    class Recording(CountVectorizer):
        def fit(self, rows):
            fitted.extend(term for r in rows.collect() for term in r["terms"])
            return super().fit(rows)

    monkeypatch.setattr(source_divergence, "CountVectorizer", Recording)
    rows = [("en", "ab"[i % 2], f"the the cat{i} dog{i // 10}") for i in range(25)]
    got = source_divergence.term_counts(spark.createDataFrame(rows, "lang string, source string, words string"))
    assert sorted((r["term"], sorted(map(tuple, r["counts"]))) for r in got.collect()) == [
        ("dog0", [("a", 5), ("b", 5)]), ("dog1", [("a", 5), ("b", 5)]), ("the", [("a", 26), ("b", 24)]),
    ]
    assert sorted(fitted) == ["dog0", "dog1", "the"]


def test_terms_are_cut_at_all_but_letters(spark):
    texts = ["".join(map(chr, range(0x180))), "", "É\x00A-z\x7fß  漢字K1", "x", "😀Don't"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0].split(" ") for r in df.select(source_divergence._spaced("text")).collect()]
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in texts]
    assert [[w for w in words if w] for words in got] == [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t) for t in lower]
