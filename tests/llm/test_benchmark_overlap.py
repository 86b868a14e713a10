"""Planted passages are found, edited ones included, and nothing else is."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from tagloom.llm import benchmark_overlap as bo


def _text(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghé") for _ in range(rng.randint(2, 8))) for _ in range(n))


def _part_distance(a, b) -> int:
    """Edits between ``a`` and the best part of ``b``."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return min(row)


def test_planted_passages(spark):
    # Made-up items and documents; every third document holds an item, some with typing errors.
    rng = random.Random(4)
    items = [(i, _text(rng, rng.choice([9, 30, 60]))) for i in range(30)] + [(90, None), (91, ""), (92, "too short"), (1, None)]
    docs, want = [], set()
    for i in range(90):
        text = _text(rng, 80)
        if i % 3 == 0:
            item, passage = items[i // 3]
            edits = rng.choice([0, 0, len(passage) // 40])
            for k in range(edits):
                at = k * 40 + rng.randrange(5, 30)
                passage = passage[:at] + rng.choice(["", "x", "xy"]) + passage[at + 1 :]
            text = f"{text[:100]} {passage.upper().replace(' ', '\n', 2)}. {text[100:]}"
            want.add((i, item))
        docs.append((i, text, 7))
    docs += [(200, None, 7), (201, "", 7), (None, items[0][1], 7)]
    df = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = bo.benchmark_matches(df, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want and len(found) == len(want)
    assert bo.drop_contaminated(df, benchmark).count() == len(docs) - 30
    assert bo.benchmark_matches(df.limit(0), benchmark).count() == 0
    assert bo.drop_contaminated(df, benchmark.limit(0)).count() == len(docs)


def test_part_of_a_long_item_is_found():
    rng = random.Random(6)
    item = _text(rng, 200)
    index = bo.BenchmarkIndex([(5, item)])
    part = item[300 : 300 + bo.WINDOW * 2]
    assert index.find(f"{_text(rng, 50)} {part} {_text(rng, 50)}") == [(5, 0)]
    assert index.find(f"{_text(rng, 50)} {item[300:350]} {_text(rng, 50)}") == []


def test_any_passage_of_a_long_item_is_found():
    rng = random.Random(8)
    item = _text(rng, 120)
    index = bo.BenchmarkIndex([(5, item)])
    plain = "".join(map(chr, bo._codes(item)))
    for start in range(0, len(plain) - bo.WINDOW, 7):
        part = plain[start : start + bo.WINDOW]
        assert index.find(f"{_text(rng, 50)} {part} {_text(rng, 50)}") == [(5, 0)]
        # Made-up typing errors, as many as are allowed.
        for k in range(6):
            at = k * 20 + rng.randrange(2, 18)
            part = part[:at] + ["", "z", "z" + part[at]][k % 3] + part[at + 1 :]
        found = index.find(f"{_text(rng, 50)} {part} {_text(rng, 50)}")
        assert [i for i, _ in found] == [5] and found[0][1] <= 6


def test_least_edits_match_dynamic_programming():
    rng = random.Random(9)
    for _ in range(200):
        item, text = (np.array([rng.randrange(3) for _ in range(n)], np.uint32) for n in (rng.randint(8, 14), rng.randint(1, 20)))
        want = min(_part_distance(item[s : s + 8], text) for s in range(len(item) - 7))
        got = bo._least_edits(item, text, 8, range(len(item) - 7), range(-len(item) - 8, len(text) + 8), 3)
        assert got == (want if want <= 3 else None)


def test_short_items_match_exactly():
    index = bo.BenchmarkIndex([(1, "What is 7 x 8?"), (2, "Paris"), (3, "?!"), (4, "paris"), (5, "What is 7 x 8, then")])
    assert index.find("so: what is 7 x 8") == [(1, 0)]
    assert index.find("Paris. What is 7, x 8, they") == [(1, 0), (2, 0), (4, 0)]
    assert index.find("comparison what is 7 x 88") == index.find("") == index.find("?!") == []


def test_hashes_are_those_of_equal_parts():
    rng = random.Random(2)
    codes = np.array([rng.randrange(2) for _ in range(400)], np.uint32)
    for n in (1, 2, 7, 12, 31, 128):
        parts, hashes = {}, bo._hashes(codes, n)
        for i, h in enumerate(hashes.tolist()):
            assert parts.setdefault(tuple(codes[i : i + n].tolist()), h) == h
        assert len(hashes) == 401 - n and len(set(parts.values())) == len(parts)


def test_repetitive_texts_take_little_memory():
    rng = random.Random(3)
    item = _text(rng, 40)
    index = bo.BenchmarkIndex([(1, "0 " * 20_000), (2, "ab c " * 9_000), (3, item)])
    tracemalloc.start()
    assert index.find("0 " * 500_000) == [(1, 0)]
    assert index.find(f"{'ab c ' * 100_000}{item} {'ab c ' * 100_000}") == [(2, 0), (3, 0)]
    assert tracemalloc.get_traced_memory()[1] < 500_000_000
    tracemalloc.stop()
