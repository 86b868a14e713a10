"""All stages of the corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import os
import random
import tempfile

import corpus_pipeline


def test_each_stage_takes_out_what_it_should(spark):
    # Made-up documents; "zorgy" stands for an insult.
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(3000)]
    text = lambda n=70: " ".join(rng.choices(vocabulary, k=n))
    docs = {i: text() for i in range(200)}
    labels = [(i, 0, int(i % 4 == 0)) for i in range(160)]
    for i in range(0, 160, 4):
        docs[i] = f"{text(30)} zorgy zorgy {text(30)}"
    item = text(40)
    docs[201] = f"{text(9)} zorgy {text(3)} zorgy {text(9)}"
    docs[202] = f"{docs[1]}\n"  # the line of document 1
    docs[203] = f"{text()}\n{docs[3]}\n{text()}"  # one line of three is document 3's
    words = docs[5].split()
    docs[204] = " ".join([*words[:35], "changed", *words[36:]]) + " at the very end"  # nearly document 5
    docs[205] = f"{text()} {item} {text()}"
    docs |= {206: None, 207: ""}
    d = tempfile.mkdtemp(prefix="pipeline-")
    rows = [(i, t, "en", "s", None if t is None else len(t), 7, 8, "own") for i, t in docs.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, toxicity int, lines_removed int, rest string"
    spark.createDataFrame(rows, schema).write.parquet(f"{d}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{d}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{d}/benchmark.parquet")

    clean = {i for i in docs if i >= 160 or i % 4} - {201}
    gone = {"toxicity": docs.keys() - clean, "line dedup": {202}, "near duplicates": {204, 207}, "benchmark decontamination": {205}}
    table = spark.read.parquet(os.path.join(d, "documents.parquet"))
    left = set(docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, table, d)
        assert after.columns == table.columns
        table = corpus_pipeline.materialize(after, "stage")
        found = {r["doc_id"]: r for r in table.collect()}
        assert left - found.keys() == gone[name], name
        left = set(found)
        assert all((r["toxicity"], r["lines_removed"], r["rest"]) == (7, 8, "own") for r in found.values())
    assert docs[3] not in found[203]["text"] and found[203]["n_chars"] == len(found[203]["text"])
    packed = corpus_pipeline.run(spark, d).collect()
    assert {r["doc_id"] for r in packed} == left
