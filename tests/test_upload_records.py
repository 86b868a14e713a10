"""Record assembly from physical lines against a line-by-line reading, across block edges."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from tagloom.sources.uploads import assemble_records, read_fixed, read_sniffed, split_cells

from .conftest import tables_dir


def naive_records(lines: list[str]) -> list[tuple[int, int, str]]:
    """(first line_no, start offset, record) by walking the lines and tracking quote parity."""
    out, cur, first, start, quotes, offset = [], None, 0, 0, 0, 0
    for no, line in enumerate(lines, start=1):
        if quotes % 2 == 0:
            if cur is not None and cur != "":
                out.append((first, start, cur))
            cur, first, start = line, no, offset
        else:
            cur = cur + "\n" + line
        quotes += line.count('"')
        offset += len(line) + 1
    if cur is not None and cur != "":
        out.append((first, start, cur))
    return out


# Made-up upload lines: quoted fields that hold commas, doubled quotes and
# line breaks (some spanning several lines), blank lines inside and outside
# quotes, and a stray undecodable-byte mark.
FILE_A = [
    "label,text",
    'happy,"a, b"',
    'sad,"line one',
    "line two",
    "",
    'line three"',
    "",
    'angry,"say ""hi"""',
    'fear,"x',
    '""',
    'y"',
    "neutral,plain�",
    "",
]
FILE_B = ['"open', "still", "open", 'closed",1', "2,3", '"', '"', "4,5"]


@pytest.mark.parametrize("block_lines", [1, 2, 3, 5, 4096])
def test_records_match_line_walk_for_any_block_size(spark, block_lines):
    rows = [(1, i, s) for i, s in enumerate(FILE_A, start=1)] + [(2, i, s) for i, s in enumerate(FILE_B, start=1)]
    lines = spark.createDataFrame(rows, "file_id long, line_no int, line string").repartition(3)
    got = sorted(
        (r["file_id"], r["line_no"], r["offset"], r["record"])
        for r in assemble_records(lines, block_lines=block_lines).collect()
    )
    want = sorted(
        [(1, *t) for t in naive_records([s.replace("�", "") for s in FILE_A])]
        + [(2, *t) for t in naive_records(FILE_B)]
    )
    assert got == want


def test_small_blocks_change_nothing_on_uploads(spark):
    lines = spark.read.parquet(f"{tables_dir('sf0.01')}/csv_lines.parquet")
    sniffed = read_sniffed(lines)
    lines = lines.join(sniffed.select("file_id", "delimiter").distinct(), "file_id")
    a = assemble_records(lines, F.col("delimiter"), block_lines=7).collect()
    b = assemble_records(lines, F.col("delimiter")).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sniffed.count() == len(b)


def _lines(spark, files: list[list[str]]):
    rows = [(f, i, s) for f, lines in enumerate(files) for i, s in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_id long, line_no int, line string").repartition(3)


@pytest.mark.parametrize("block_lines", [1, 3, 4096])
@pytest.mark.parametrize("delimiter", [",", "\t", "|"])
def test_any_quotes_read_as_the_csv_module_does(spark, block_lines, delimiter):
    # Made-up files of random characters, so quotes stand at the start of cells, inside them,
    # after closing quotes, alone on lines, and unclosed at the end of a file.
    rng = random.Random(7)
    files = [["".join(rng.choices('ab"' + delimiter, k=rng.randrange(7))) for _ in range(rng.randrange(1, 9))] for _ in range(400)]
    recs = assemble_records(_lines(spark, files), delimiter, block_lines=block_lines)
    got = {f: [] for f in range(len(files))}
    for r in recs.select("file_id", split_cells(F.col("record"), delimiter).alias("cells")).orderBy("file_id", "line_no").collect():
        got[r["file_id"]].append(r["cells"])
    for f, lines in enumerate(files):
        want = [r for r in csv.reader(io.StringIO("\n".join(lines), newline=""), delimiter=delimiter) if r]
        assert got[f] == want, lines


def test_inch_mark_in_a_plain_cell_ends_with_its_record(spark):
    # Made-up upload whose second line holds one stray quote.
    lines = _lines(spark, [["label,text", 'happy,a 5" screen', "sad,rain", 'angry,"no, not ""again"""', "fear,dark"]])
    texts = ["text", 'a 5" screen', "rain", 'no, not "again"', "dark"]
    assert [r["text"] for r in read_fixed(lines).orderBy("line_no").collect()] == texts
    assert [r["cells"][1] for r in read_sniffed(lines).orderBy("line_no").collect()] == texts
    assert [r["text"] for r in read_fixed(lines, header=True).orderBy("line_no").collect()] == texts[1:]
