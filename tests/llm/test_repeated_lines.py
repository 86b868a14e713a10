"""Repeated lines against a brute-force comparison of all line pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tagloom.llm import repeated_lines as rl


def _distance(a: list[str] | str, b: list[str] | str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _repeats(a: str, b: str) -> bool:
    """Whether two lines are equal, or one edit apart that suits their length."""
    long = [len(x.split()) >= 8 for x in (a, b)]
    if all(long):
        return _distance(a.split(), b.split()) <= 1
    return a == b or (not any(long) and min(len(a), len(b)) >= 8 and abs(len(a) - len(b)) < 2 and _distance(a, b) <= 1)


def _documents() -> list[tuple]:
    """Made-up lines, many of them copies with zero to two words changed."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(60)]
    pool = [[rng.choice(words) for _ in range(rng.choice([6, 7, 8, 15, 40]))] for _ in range(12)]
    docs = []
    for i in range(40):
        lines = []
        for _ in range(rng.randint(1, 5)):
            line = list(rng.choice(pool)) if rng.random() < 0.7 else [rng.choice(words) for _ in range(9)]
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at = rng.randrange(len(line))
                line[at : at + rng.choice([0, 1])] = rng.choice([[], [rng.choice(words)]])
            lines.append(" ".join(line))
        docs.append((i, "\n".join(lines), "kept"))
    return docs


def test_matches_brute_force(spark):
    docs = _documents()
    lines = [((i, n), x.strip().lower()) for i, text, _ in docs for n, x in enumerate(text.split("\n")) if len(x) >= 20]
    want = {p for p, a in lines if any(q < p and _repeats(a, b) for q, b in lines)}
    df = spark.createDataFrame(docs, "doc_id long, text string, version string")
    got = rl.repeated_lines(df, min_chars=20).collect()
    assert {(r["doc_id"], r["line_no"]) for r in got} == want and len(got) == len(want) > 20
    texts = {r["doc_id"]: r for r in rl.drop_repeated_lines(df, min_chars=20).collect()}
    for i, text, _ in docs:
        assert texts[i]["text"] == "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in want)
        assert texts[i]["version"] == "kept"


def test_odd_rows(spark):
    long = "one line that is long enough to be compared with others"
    rows = [(1, long), (1, long), (1, "x\n" + long), (2, None), (None, long), (3, ""), (4, f"short\n{long.upper()} \nshort"), (5, "short")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["text"] or "", r["lines_removed"]) for r in rl.drop_repeated_lines(df).collect())
    versions = [x for x in got if x[0] == 1]
    assert [x for x in got if x[0] != 1] == [(0, long, 0), (2, "", 0), (3, "", 0), (4, "short", 2), (5, "", 1)]
    assert len(versions) == 3 and sum(long in x[1] for x in versions) in (1, 2)
    assert rl.drop_repeated_lines(df.limit(0)).count() == 0


def test_short_lines_repeat_too(spark):
    rows = [
        (1, "All rights reserved.\n\nfirst\nab c\n \n一二三四五六七八九"),
        (2, "all rights reserved\n\nsecond\nab d\n \n一二三四五六七八十"),
        (3, "all rights deserve\nab c\n\t\r\n\t\r"),
        (4, "a b c d e f g h\nabcdefgh"),
    ]
    got = {r["doc_id"]: r["text"] for r in rl.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "\nsecond\nab d\n ", 3: "all rights deserve\n\t\r\n\t\r", 4: rows[3][1]}


def test_no_python_runs_and_no_pairs_form(spark):
    df = spark.range(5).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"))
    plan = rl.drop_repeated_lines(df)._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in ("Python", "Pandas", "NestedLoop", "Cartesian") if n in plan]
