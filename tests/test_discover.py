"""Label-column discovery on records built here, including dirty cells."""

from __future__ import annotations


def _records(spark, rows):
    return spark.createDataFrame(rows, "file_id long, line_no int, cells array<string>")


def test_decode_code_keeps_only_whole_codes(spark):
    from pyspark.sql import functions as F

    from tagloom.operators.labels import decode_code

    cells = ["0", " 2.0", "3.5", "4", "1d", "NaN", "Infinity", "nan", "", "-0", "1e0", ".0", None, "3", "-1"]
    want = ["joy", "disgust", None, None, None, None, None, None, None, "joy", "anger", "joy", None, "depress", None]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = [r[0] for r in df.orderBy("i").select(decode_code(F.col("c"))).collect()]
    assert got == want


def test_label_distribution_counts_per_split_and_total(spark):
    from tagloom.operators.labels import label_distribution

    rows = [("train", "a"), ("train", "a"), ("dev", "a"), ("train", "b"), ("dev", "B"), ("dev", "B")]
    df = spark.createDataFrame(rows, "split string, label string")
    got = sorted((r["split"] or "", r["label"], r["n"]) for r in label_distribution(df).collect())
    want = sorted([("train", "a", 2), ("dev", "a", 1), ("train", "b", 1), ("dev", "B", 2),
                   ("", "a", 3), ("", "b", 1), ("", "B", 2)])
    assert got == want
