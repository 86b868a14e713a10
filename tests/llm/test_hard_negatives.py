"""Hard negatives against full scores, on small vectors with ties, gaps and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from tagloom.llm import hard_negatives as hn


def plain(rows, every):
    """The same by sorting all scores of every anchor."""
    known = {}
    for i, label, v in rows:
        if i is None or label is None or v is None or any(x is None or not np.isfinite(x) for x in v):
            continue
        row = (label, [float(np.floor(256 * float(np.float32(x)))) for x in v])
        known[i] = min(known.get(i, row), row)
    out = set()
    for a, (label, x) in known.items():
        if a % every:
            continue
        scores = sorted((-int(sum(p * q for p, q in zip(x, y))), i, other) for i, (other, y) in known.items() if i != a)
        for p, i, _ in [s for s in scores if s[2] == label][:5]:
            near = [s for s in scores if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p]
            out |= {(a, i, r + 1, s[1], -p, -s[0]) for r, s in enumerate(near[:5])}
    return out


def mined(spark, rows, every):
    df = spark.createDataFrame(rows, "vec_id long, label int, v array<float>").withColumnRenamed("vec_id", "key")
    got = [tuple(r) for r in hn.mine_hard_negatives(df, lambda id: id % every == 0, "key", "label", "v").collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("sizes", [(8192, 16_384), (50, 7)])
def test_equals_full_scores(spark, monkeypatch, sizes):
    monkeypatch.setattr(hn, "BUCKET", sizes[0])
    monkeypatch.setattr(hn, "BLOCK", sizes[1])
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    rows = []
    for i in range(700):
        v = centres[i % 6] + rng.normal(size=12) * rng.choice([0.02, 0.3, 2])
        rows.append((i, int(rng.integers(4)) if i % 3 else i % 6, (v * rng.choice([0.01, 1, 1, 30])).astype(np.float32).tolist()))
    rows += [(1000 + i, i % 3, rows[10][2]) for i in range(60)]  # equal vectors
    rows += [(2000, None, [1.0] * 12), (2010, 1, None), (2020, 1, [float("nan")] * 12), (2030, 1, [1.0, None]), (2040, 1, [float("inf")]), (2050, 2, [])]
    rows += [(2060, 1, [0.0] * 12), (2070, 1, [0.5, 0.5]), (2080, 9, [-1.0] * 12), (2090, 2, [900.0] * 14), (2100, 2, [-900.0] * 12), rows[20], (30, 3, [2.0] * 12)]
    got, want = mined(spark, rows, 10), plain(rows, 10)
    assert got == want and len(want) > 500


def test_few_rows(spark):
    assert mined(spark, [], 10) == set()
    assert mined(spark, [(0, 1, [1.0])], 10) == set()
    assert mined(spark, [(0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.9])], 10) == {(0, 1, 1, 2, 65536, 58880)}


def test_lists_spare_most_scores():
    rng = np.random.default_rng(2)
    x = np.floor(256 * rng.normal(size=(4000, 16)))
    bucket = hn.Bucket(np.arange(4000), np.zeros(4000, int), x)
    length = np.sqrt((x * x).sum(axis=1))
    least = 0.998 * length[:50] * bucket.longest
    found = bucket.candidates(x[:50], length[:50], least)
    assert len(found) == 50 and np.mean([len(rows) for rows in found.values()]) < 40
    scores = x[:50] @ x.T
    assert all(set(np.flatnonzero(scores[a] >= least[a])) <= set(rows) for a, rows in found.items())
