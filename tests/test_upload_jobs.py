"""Upload jobs on made-up uploads, with every expected row written out."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest

from tagloom.plans import uploads

# Made-up uploads: a named one with a header and texts that need quoting, a coded one,
# one that is nearly coded, and one without a label column.
UPLOADS = {
    1: ["Tag;Content", "happy;hello", 'anger;"a ""b""; c', 'd, 漢\té"', " sad ; x ", "unheard;of", "happy;", "joy;hello"],
    2: ["0,so,good", "1,nan,bad", "2.0,,ugh", "3,NaN,", "0,so,good", "1,no,,way", "2, yes,hm", "3,low,down", "0,b,est", "1,of,f"],
    3: ["0\tone", "1\ttwo", "7\tthree", "2\tfour"],
    4: ["some,plain words", "and,more"],
}
ALIASES = {"happy": "happy", "joy": "happy", "anger": "angry", "sad": "sad", "disgust": "angry"}


@pytest.fixture(scope="module")
def tables(spark):
    d = tempfile.mkdtemp(prefix="uploads-")
    lines = [(f, n, line) for f, found in UPLOADS.items() for n, line in enumerate(found, 1)]
    spark.createDataFrame(lines, "file_id long, line_no int, line string").write.parquet(f"{d}/csv_lines.parquet")
    spark.createDataFrame(list(ALIASES.items()), "alias string, label string").write.parquet(f"{d}/label_aliases.parquet")
    return d


# The corpus: file 1 by its header, the others by their first two columns.
CORPUS = sorted([
    ("happy", "hello"), ("angry", 'a "b"; c\nd, 漢\té'), ("sad", "x"), ("happy", "hello"),
    ("happy", "so"), ("angry", "nan"), ("happy", "so"), ("angry", "no"), ("angry", "yes"), ("happy", "b"), ("angry", "of"),
    ("happy", "one"), ("angry", "two"), ("angry", "four"),
])


def test_corpus_names_codes_and_aliases(spark, tables):
    rows = uploads.prepare_corpus(spark, tables).collect()
    assert sorted((r["label"], r["text"]) for r in rows) == CORPUS
    assert sum(r["split"] == "train" for r in rows) == len(CORPUS) * 8 // 10


def test_json_lines_hold_the_corpus_unescaped(spark, tables):
    out = os.path.join(tempfile.mkdtemp(prefix="jsonl-"), "corpus")
    rows = uploads.jsonl_round_trip(spark, tables, out).collect()
    assert sorted((r["label"], r["text"]) for r in rows) == CORPUS
    written = {"train": [], "dev": []}
    for split, found in written.items():
        for path in glob.glob(f"{out}/split={split}/*.json"):
            with open(path, encoding="utf-8") as f:
                found += f.read().splitlines()
    assert sorted((r["split"], r["text"]) for r in rows) == sorted((split, json.loads(line)["text"]) for split, found in written.items() for line in found)
    assert '{"text":"a \\"b\\"; c\\nd, 漢\\té","label":"angry"}' in written["train"] + written["dev"]


def test_csv_quotes_what_needs_it(spark, tables):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "corpus")
    assert sorted(tuple(r) for r in uploads.csv_round_trip(spark, tables, out).collect()) == CORPUS
    texts = [open(path, encoding="utf-8", newline="").read() for path in glob.glob(f"{out}/*.csv")]
    assert all(text.startswith("label,text\n") for text in texts if text)
    assert any('\nangry,"a ""b""; c\nd, 漢\té"\n' in text for text in texts)


def test_other_cells_make_the_text(spark, tables):
    rows = {(r["file_id"], r["line_no"]): r["text"] for r in uploads.record_texts(spark, tables).collect()}
    assert rows == {(2, n): text for n, text in enumerate(["so good", "bad", "ugh", "", "so good", "no way", " yes hm", "low down", "b est", "of f"], 1)}


def test_training_splits_number_the_labels(spark, tables):
    with pytest.raises(Exception, match="a class has fewer than 2 rows"):
        uploads.build_training_splits(spark, tables)
    lines = [f"{n % 3 + 1},{word}" for n, word in enumerate("aa bb cc dd ee ff gg hh ii jj kk ll mm nn oo".split())]
    lines += ["3,cc", "2,x", "", "9x,yy"]  # a repeat, a short text, a blank line and no code
    d = tempfile.mkdtemp(prefix="uploads-")
    spark.createDataFrame([(1, n, line) for n, line in enumerate(lines, 1)], "file_id long, line_no int, line string").write.parquet(f"{d}/csv_lines.parquet")
    base = os.path.join(d, "out")
    rows = uploads.build_training_splits(spark, d, base).collect()
    names = {1: ("anger", 0), 2: ("disgust", 2), 3: ("depress", 1)}
    assert sorted((r["text"], r["label"], r["label_id"]) for r in rows) == [(line[2:], *names[int(line[0])]) for line in lines[:15]]
    assert sorted(r["label"] for r in rows if r["split"] == "validation") == ["anger", "depress", "disgust"]
    assert spark.read.json(f"{base}/label_dictionary").first()["labels"] == ["anger", "depress", "disgust"]
