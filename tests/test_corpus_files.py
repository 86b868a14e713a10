"""File readers on files written here: JSON arrays and lines, gzip uploads, suffix dispatch."""

from __future__ import annotations

import gzip
import json
import os
import random
import tempfile

import pytest

from tagloom.sources.corpus_files import parse_corpus_files, read_corpus_files, read_many_files, read_upload_lines


def _folder() -> str:
    d = tempfile.mkdtemp(prefix="corpus-files-")
    # Made-up records: a JSON array, JSON lines saved under a .json name (with a
    # blank line), and a gzip CSV whose quoted text spans lines.
    with open(os.path.join(d, "a.json"), "w", encoding="utf-8") as f:
        f.write(' \n[{"id": 1, "content": "开心的一天", "label": 0},\n {"id": 2, "content": null, "text": "备用", "label": "sad"},'
                '\n {"id": 3, "label": "happy"}]')
    with open(os.path.join(d, "b.json"), "w", encoding="utf-8") as f:
        f.write('{"text": "line one", "label": "happy"}\n\n{"content": "line two", "label": null}\n')
    with gzip.open(os.path.join(d, "c.csv.gz"), "wt", encoding="utf-8") as f:
        f.write('label,text\nhappy,"a, b\nc"\nsad,plain\nangry, x \n')
    return d


def test_json_arrays_and_lines(spark):
    d = _folder()
    rows = read_corpus_files(spark, [os.path.join(d, "a.json"), os.path.join(d, "b.json")]).collect()
    got = sorted((os.path.basename(r["source"]), r["record"], r["text"], r["label"]) for r in rows)
    assert got == [
        ("a.json", 1, "开心的一天", "0"),
        ("a.json", 2, "备用", "sad"),
        ("b.json", 1, "line one", "happy"),
        ("b.json", 3, "line two", None),
    ]
    labelled = read_corpus_files(spark, [os.path.join(d, "b.json")], require_label=True).collect()
    assert [r["text"] for r in labelled] == ["line one"]


def test_many_files_by_suffix(spark):
    d = _folder()
    rows = read_many_files(spark, [os.path.join(d, "*")]).collect()
    got = sorted((os.path.basename(r["source"]), r["text"], r["label"]) for r in rows)
    uploads = [g for g in got if g[0] == "c.csv.gz"]
    assert uploads == sorted([
        ("c.csv.gz", "text", "label"),
        ("c.csv.gz", "a, b\nc", "happy"),
        ("c.csv.gz", "plain", "sad"),
        ("c.csv.gz", " x ", "angry"),
    ])
    assert len(got) == 4 + 4
    with pytest.raises(FileNotFoundError):
        read_many_files(spark, [os.path.join(d, "*.nothing")])


def test_broken_json_is_an_error_and_can_be_listed(spark):
    d = tempfile.mkdtemp(prefix="corpus files-")
    # Made-up files: a whole array behind a byte-order mark, an array cut off in its
    # second object, and lines of which one is damaged on purpose.
    files = {
        "marked.json": '\ufeff[{"text": "one"},\n{"text": "two"}]',
        "cut.json": '[{"text": "one"},\n{"text": "tw',
        "lines.jsonl": '\ufeff{"text": "a"}\n{"text": "b"\n{"text": "c"}\n',
    }
    for name, text in files.items():
        with open(os.path.join(d, name), "w", encoding="utf-8") as f:
            f.write(text)
    paths = [os.path.join(d, name) for name in files]
    got = sorted((os.path.basename(r["source"]), r["record"], r["text"], r["broken"]) for r in parse_corpus_files(spark, paths).collect())
    assert got == [
        ("cut.json", 1, "one", None),
        ("cut.json", 2, None, ',\n{"text": "tw'),
        ("lines.jsonl", 1, "a", None),
        ("lines.jsonl", 2, None, '{"text": "b"'),
        ("lines.jsonl", 3, "c", None),
        ("marked.json", 1, "one", None),
        ("marked.json", 2, "two", None),
    ]
    assert read_corpus_files(spark, paths[:1]).count() == 2
    for path in paths[1:]:
        with pytest.raises(Exception, match="not valid JSON"):
            read_corpus_files(spark, [path]).collect()


def test_lines_keep_their_numbers_over_many_splits(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="corpus-files-"), "long.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        f.writelines(f'{{"text": "t{i}"}}\n' for i in range(1, 3001))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_corpus_files(spark, [path]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((r["record"], r["text"]) for r in rows) == [(i, f"t{i}") for i in range(1, 3001)]


def test_uploads_are_read_in_splits_and_parts(spark):
    d = tempfile.mkdtemp(prefix="corpus-files-")
    lines = ["\ufefflabel,text", *(f"happy,\rt{i}" if i % 9 else "" for i in range(3000))]
    os.mkdir(os.path.join(d, "parted"))
    for name, part in (("whole.csv", lines), ("parted/part-0.txt", lines[:1700]), ("parted/part-1.txt", lines[1700:])):
        with open(os.path.join(d, name), "w", encoding="utf-8", newline="") as f:
            f.writelines(f"{line}\r\n" for line in part)
    want = [(i, line.removeprefix("\ufeff")) for i, line in enumerate(lines, 1)]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        for name, folders in (("whole.csv", False), ("parted", True)):
            rows = read_upload_lines(spark, [os.path.join(d, name)], folders)
            assert rows.rdd.getNumPartitions() > 4
            assert sorted((r["line_no"], r["line"]) for r in rows.collect()) == want
            assert {r["source"].rsplit("/", 1)[-1] for r in rows.select("source").distinct().collect()} == {name}
        both = read_many_files(spark, uploads=[os.path.join(d, "*")]).groupBy("source").count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [r["count"] for r in both] == [sum(line != "" for line in lines)] * 2


def _values(text: str) -> list | None:
    """The objects of a JSON array, or None if it is not one of objects alone."""
    try:
        found = json.loads(text)
    except ValueError:
        return None
    return found if isinstance(found, list) and all(isinstance(v, dict) for v in found) else None


def test_arrays_are_read_in_splits(spark):
    # Made-up texts full of brackets, quotes and backslashes, some files damaged on purpose.
    rng = random.Random(7)
    bits = ["{", "}", "[", "]", '"', "\\", ",", "}]", '{"text":', "é", "\n", "a"]
    text = lambda n: "".join(rng.choices(bits, k=rng.randint(0, n)))
    d = tempfile.mkdtemp(prefix="corpus-arrays-")
    files = {"long.json": json.dumps([{"text": text(40), "more": {"deep": [{}, {"x": text(3)}]}} for _ in range(9000)], ensure_ascii=False)}
    for i in range(30):
        whole = json.dumps([{"id": n, "text": text(9)} for n in range(rng.randint(0, 5))], indent=rng.choice([None, 1]), ensure_ascii=False)
        at = rng.randint(1, len(whole))
        damage = [whole, whole + " \n", whole + text(4), whole[:at], whole[:at] + text(2) + whole[at:], whole + "\n" + whole]
        files[f"array-{i}.json"] = damage[i % len(damage)]
    for name, content in files.items():
        with open(os.path.join(d, name), "w", encoding="utf-8") as f:
            f.write(content)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = parse_corpus_files(spark, [os.path.join(d, name) for name in files]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    got = {name: sorted((r for r in rows if r["source"].endswith("/" + name)), key=lambda r: r["record"]) for name in files}
    intact = 0
    for name, content in files.items():
        want = _values(content)
        if want is None:
            assert any(r["broken"] is not None for r in got[name]), content
        else:
            intact += 1
            assert [(r["record"], r["text"], r["broken"]) for r in got[name]] == [(n, v["text"], None) for n, v in enumerate(want, 1)], content
    assert intact > 10
