"""Parsed uploads against Python's csv module and a direct reading of the sniffing rule."""

from __future__ import annotations

import collections
import csv
import io

import duckdb
import pytest

from tagloom.plans import uploads

from .conftest import tables_dir

CANDIDATES = (",", ";", "\t")


def _files(d: str) -> dict[int, list[str]]:
    rows = duckdb.connect().execute(
        f"SELECT file_id, line FROM read_parquet('{d}/csv_lines.parquet') ORDER BY file_id, line_no"
    ).fetchall()
    out: dict[int, list[str]] = collections.defaultdict(list)
    for fid, line in rows:
        out[fid].append(line.replace("�", ""))
    return out


def _records(text: str, delimiter: str) -> list[list[str]]:
    return [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter, quotechar='"') if r]


def sniff(text: str) -> str:
    best, best_score = CANDIDATES[0], 0
    for d in CANDIDATES:
        sizes = collections.Counter(len(r) for r in _records(text[:4096], d) if len(r) >= 2)
        score = max(sizes.values(), default=0)
        if score > best_score:
            best, best_score = d, score
    return best


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sniffed_records_match_csv_module(spark, scale):
    d = tables_dir(scale)
    got = collections.defaultdict(list)
    delims = {}
    for r in uploads.sniffed_records(spark, d).orderBy("file_id", "line_no").collect():
        got[r["file_id"]].append(list(r["cells"]))
        delims[r["file_id"]] = r["delimiter"]
    for fid, lines in _files(d).items():
        text = "\n".join(lines)
        want_d = sniff(text)
        assert delims[fid] == want_d, fid
        assert got[fid] == _records(text, want_d), fid


WS = "".join(chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
CODES = {f"{i}{end}": name for i, name in enumerate(("joy", "anger", "disgust", "depress")) for end in ("", ".0")}
LABEL_NAMES = ("label", "labels", "y", "tag")
TEXT_NAMES = ("text", "content", "sentence", "review")


def _unit(seed, salt, *keys) -> float:
    import hashlib

    h = hashlib.md5(":".join([str(seed), salt, *map(str, keys)]).encode()).hexdigest()
    return int(h[:13], 16) / float(1 << 52)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_prepared_corpus_matches_a_direct_reading(spark, scale):
    d = tables_dir(scale)
    aliases = dict(duckdb.connect().execute(f"SELECT alias, label FROM read_parquet('{d}/label_aliases.parquet')").fetchall())
    lines_by_file = collections.defaultdict(list)
    for fid, no, line in duckdb.connect().execute(
        f"SELECT file_id, line_no, line FROM read_parquet('{d}/csv_lines.parquet') ORDER BY file_id, line_no"
    ).fetchall():
        lines_by_file[fid].append((no, line.replace("�", "")))
    rows = []
    for fid, lines in lines_by_file.items():
        # Record start lines: a line starts a record when the quotes before it are even.
        starts, quotes = [], 0
        for no, line in lines:
            if quotes % 2 == 0:
                starts.append(no)
            quotes += line.count('"')
        text = "\n".join(line for _, line in lines)
        delim = sniff(text)
        recs = list(csv.reader(io.StringIO(text, newline=""), delimiter=delim, quotechar='"'))
        recs = [(no, r) for no, r in zip(starts, recs) if r]
        names = [c.strip(WS).lower() for c in recs[0][1]]
        lc = max((i for i, n in enumerate(names) if n in LABEL_NAMES), default=None)
        tc = max((i for i, n in enumerate(names) if n in TEXT_NAMES), default=None)
        header = lc is not None and tc is not None
        if not header:
            lc, tc = 0, 1
        for no, cells in recs[1:] if header else recs:
            if len(cells) < max(lc, tc) + 1:
                continue
            label = cells[lc].strip(WS)
            label = aliases.get(CODES.get(label, label))
            text_cell = cells[tc].strip(WS)
            if label is not None and text_cell != "":
                rows.append((fid, no, label, text_cell))
    order = sorted(rows, key=lambda r: (_unit(42, "split", r[0], r[1]), r[0], r[1]))
    n_train = int(len(order) * 0.8)
    want = sorted((*r, "train" if i < n_train else "dev") for i, r in enumerate(order))
    got = sorted(tuple(r) for r in uploads.prepare_corpus(spark, d).collect())
    assert got == want


KNOWN = set("angry anger happy joy sad depress fear neutral surprise disgust".split()) | set(
    "生气 愤怒 高兴 开心 快乐 伤心 难过 恐惧 中性 惊讶 厌恶".split()
)


def _code(cell: str):
    import math
    import re

    t = cell.strip(WS)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return None if math.isinf(v) or math.isnan(v) else int(v)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_layout_and_label_columns_match_a_direct_reading(spark, scale):
    d = tables_dir(scale)
    recs = collections.defaultdict(list)
    for r in uploads.sniffed_records(spark, d).orderBy("file_id", "line_no").collect():
        recs[r["file_id"]].append(list(r["cells"]))
    layouts = {r["file_id"]: r for r in uploads.header_layouts(spark, d).collect()}
    by_code = {r["file_id"]: r for r in uploads.label_columns_by_code(spark, d).collect()}
    by_name = {r["file_id"]: r for r in uploads.label_columns_by_name(spark, d).collect()}
    for fid, rows in recs.items():
        names = [c.strip(WS).lower() for c in rows[0]]
        lc = max((i for i, n in enumerate(names) if n in LABEL_NAMES), default=None)
        tc = max((i for i, n in enumerate(names) if n in TEXT_NAMES), default=None)
        header = lc is not None and tc is not None
        lc, tc = (lc, tc) if header else (0, 1)
        data = rows[1:] if header else rows
        n = sum(1 for r in data if len(r) >= max(lc, tc) + 1)
        got = layouts[fid]
        assert (got["has_header"], got["label_col"], got["text_col"], got["records"]) == (header, lc, tc, n), fid
        width = max(len(r) for r in rows)
        code_ok, name_hit, number_hit = [], None, None
        for j in range(width):
            cells = [r[j] for r in rows if len(r) > j]
            codes = [c for c in map(_code, cells) if c is not None]
            if codes and set(codes) <= {0, 1, 2, 3} and len(set(codes)) >= 3:
                code_ok.append((len(codes) / len(cells), -j))
            if name_hit is None and len({c.strip(WS) for c in cells} & KNOWN) >= 3:
                name_hit = j
            if number_hit is None and 2 <= len(set(codes)) <= 20:
                number_hit = j
        want_code = -max(code_ok)[1] if code_ok else None
        assert by_code[fid]["label_col"] == want_code, fid
        want_name = (name_hit, "name") if name_hit is not None else ((number_hit, "number") if number_hit is not None else (None, None))
        assert (by_name[fid]["label_col"], by_name[fid]["rule"]) == want_name, fid
