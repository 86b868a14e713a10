"""Reports, encoded splits, retraining and curation of all sources against plain Python over the same rows."""

from __future__ import annotations

import glob
import json
import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tagloom.functions.text import WS
from tagloom.operators.labels import EMOTION_LABELS
from tagloom.plans import curation, tokens, training
from tests.conftest import tables_dir

SCALES = ["sf0.001", "sf0.01", "odd"]
SPACES = re.sub(r"\\x\{(\w+)\}", lambda m: chr(int(m[1], 16)), WS)  # Java's spelling of code points
SPACE = re.compile(f"^{SPACES}+|{SPACES}+$")


def rows_of(scale: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir(scale), f"{name}.parquet")).to_pylist()


def logits_of(scale: str) -> dict[int, list[float]]:
    found = {r["post_id"]: r["logits"] for r in rows_of(scale, "scores") if r["model_id"] == 9301}
    return {k: z for k, z in found.items() if z and len(z) == 6 and all(x is not None and math.isfinite(x) for x in z)}


def labels_of(scale: str) -> dict[int, str]:
    names = {r["alias"]: r["label"] for r in rows_of(scale, "label_aliases")}
    found = {r["post_id"]: names.get(SPACE.sub("", r["label"] or "")) for r in rows_of(scale, "posts")}
    return {k: v for k, v in found.items() if v is not None}


def prediction(z: list[float]) -> str:
    return EMOTION_LABELS[z.index(max(z))]


def test_encoded_splits_keep_label_shares(spark, tmp_path):
    labels = labels_of("sf0.01")
    posts = {r["post_id"]: r for r in rows_of("sf0.01", "posts")}
    want = {k: v for k, v in labels.items() if "_test_labeled-" not in posts[k]["source"] and (posts[k]["content"], posts[k]["text"]) != (None, None)}
    got = tokens.encoded_training_splits(spark, tables_dir(), out_dir=str(tmp_path / "out")).collect()
    assert {r["post_id"]: r["label"] for r in got} == want and len(got) == len(want)
    assert {r["label"]: r["label_id"] for r in got} == {x: i for i, x in enumerate(sorted(set(want.values())))}
    held = Counter(r["label"] for r in got if r["split"] == "validation")
    assert held.total() == math.ceil(0.2 * len(want))
    assert all(abs(held[x] - n * held.total() / len(want)) < 1 for x, n in Counter(want.values()).items())
    assert all(2 <= len(r["input_ids"]) <= 256 and r["attention_mask"] == [1] * len(r["input_ids"]) for r in got)
    short = tokens.encoded_training_splits(spark, tables_dir(), limit=100).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in short} == {"train": 100, "validation": 100}


def test_retraining_is_measured_on_released_tests(spark, tmp_path):
    labels, source = labels_of("sf0.01"), {r["post_id"]: r["source"] for r in rows_of("sf0.01", "posts")}
    vectors = {r["post_id"] for r in rows_of("sf0.01", "sentence_vectors") if r["model_id"] == 9601}
    got = training.retrain_from_reviews(spark, tables_dir(), out_dir=str(tmp_path / "out")).collect()
    assert {r["label"]: r["support"] for r in got} == Counter(x for k, x in labels.items() if k in vectors and "_test_labeled-" in source[k])
    assert min(sum(r[f] for r in got) / len(got) for f in ("f1_before", "f1_after")) > 1 / 6 + 0.2
    changed = [json.loads(line) for f in glob.glob(str(tmp_path / "out/changed/*.json")) for line in open(f)]
    assert changed and all(r["label"] != r["reviewed"] and "_test_labeled-" not in source[r["post_id"]] for r in changed)


def test_all_sources_are_curated_together(spark, tmp_path):
    base = str(tmp_path / "out")
    got = curation.curate_all_sources(spark, tables_dir(), target=200, out_dir=base).collect()
    assert len({r["id"] for r in got}) == len({(r["label"], r["content"]) for r in got}) == len(got)
    sizes = Counter(r["label"] for r in got)
    assert set(sizes) == set(EMOTION_LABELS) and max(sizes.values()) <= 200
    read = lambda name: [json.loads(line) for f in glob.glob(f"{base}/{name}/*.json") for line in open(f)]
    (stats,) = read("stats")
    assert stats["rows_by_label"] == dict(sizes) and stats["rows_in"] > stats["unknown_label"] > 0
    hard = read("hard_examples")
    assert hard and all(r["pred_label"] != r["label"] or r["margin"] < 0.2 for r in hard)
