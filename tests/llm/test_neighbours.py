"""The next row by number, against a sorted list."""

from __future__ import annotations

import random

import pytest

from tagloom.llm import neighbours


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_next_rows_equal_a_sorted_list(spark, size):
    rng = random.Random(size)
    for n in (0, 1, 2, 300):
        rows = [(rng.choice([i, i, 5 * n]), f"t{i}", i) for i in rng.sample(range(3 * n), n)]
        df = spark.createDataFrame([*rows, (None, "none", 0)], "id long, text string, range int").repartition(3)
        got = neighbours.with_next(df, "id", ["text"], size).collect()
        order = sorted(rows)
        want = [(*row, after[1]) for row, after in zip(order, order[1:] + order[:1])]
        assert sorted(tuple(r) for r in got) == want
