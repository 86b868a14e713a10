"""Near duplicates against all pairs by brute force; distance against plain dynamic programming."""

from __future__ import annotations

import random

import numpy as np

from tagloom.llm import order_minhash as om
from tagloom.llm.alignment import banded_distance


def _table(a, b, free: bool) -> int:
    row = [0] * (len(b) + 1) if free else list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return min(row) if free else row[-1]


def test_banded_distance_matches_dynamic_programming():
    rng = random.Random(5)
    for _ in range(500):
        a, b = (np.array([rng.randrange(3) for _ in range(rng.randint(0, 12))], int) for _ in "ab")
        whole, part = _table(a, b, False), _table(a, b, True)
        for budget in (0, 2, 12):
            assert banded_distance(a, b, budget) == (whole if whole <= budget else None)
            got = banded_distance(a, b, budget, range(-len(a), len(b) + 1))
            assert got == (part if part <= budget else None)


def _jaccard(a: str, b: str) -> float:
    x, y = ({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in (a.lower().split(), b.lower().split()))
    return len(x & y) / len(x | y)


def test_classes_match_brute_force(spark):
    # Made-up texts: groups of copies with a few edited words, some too different.
    rng, rows = random.Random(2), []
    words = [f"w{i}" for i in range(400)]
    for size in (8, 20, 33, 45, 200, 600):
        for _ in range(6):
            base = [rng.choice(words) for _ in range(size)]
            for _ in range(4):
                text = list(base)
                for _ in range(rng.choice([0, 1, size // 100 + 1, size // 20])):
                    text[rng.randrange(size)] = rng.choice(words)
                rows.append((len(rows), " ".join(text)))
    rows += [(len(rows) + i, t) for i, t in enumerate(["", None, "  ", "one", "One", "two"])]
    rows.append((0, rows[0][1]))
    got = {r["doc_id"]: r["class_id"] for r in om.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = {i: i for i, _ in rows}
    for i, a in rows:
        for j, b in rows:
            if j < i and _jaccard(a or "", b or "") >= 0.8 and want[i] != want[j]:
                low, high = sorted((want[i], want[j]))
                want = {k: low if v == high else v for k, v in want.items()}
    assert got == want


def test_near_copies_on_a_shared_template_are_found(spark):
    # Made-up texts: 24 words of a template and 4 of their own; every other text has a copy with 2 of the 4.
    rng, rows = random.Random(7), []
    template = " ".join(f"t{i}" for i in range(24))
    for i in range(600):
        own = [f"w{rng.randrange(10**9)}" for _ in range(4)]
        rows.append((i, f"{template} {' '.join(own)}"))
        if i % 2:
            rows.append((1000 + i, f"{template} {' '.join(own[:2])} x{i} y{i}"))
    rng.shuffle(rows)
    near = om.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["class_id"] for r in near.collect()} == {i: i % 1000 for i, _ in rows}


def test_empty_table_and_extra_columns(spark):
    df = spark.createDataFrame([(1, "a b c d e f", 1), (2, "a b c d e f", 2), (None, "a b c d e f", 3)], "doc_id long, text string, class_id int")
    assert sorted(r["class_id"] for r in om.drop_near_duplicates(df).collect()) == [1, 3]
    assert om.drop_near_duplicates(df.limit(0)).count() == 0
    assert om.near_duplicates(df).columns == ["doc_id", "class_id"]
