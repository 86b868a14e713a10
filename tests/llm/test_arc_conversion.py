"""Made-up archives of both versions come back byte for byte."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from tagloom.llm import arc_conversion as ac
from tagloom.session import fresh_output_dir


def _arc(version: str, pages: list[tuple[int, bytes]]) -> bytes:
    head = f"{version} 0 maker\nfields\n".encode()
    out = f"filedesc://x.arc 0.0.0.0 20010203 text/plain {len(head)}\n".encode() + head
    more = " 200 - - 0 x.arc" if version == "2" else ""
    for key, payload in pages:
        body = f"HTTP/1.1 200 OK\r\nX-Source-Key: {key}\r\n\r\n".encode() + payload
        out += f"\nhttp://a b/{key} 1.2.3.4 20010203040506 text/html{more} {len(body)}\n".encode() + body
    return out


def test_round_trip(spark):
    long = b"x\r\n\r\nWARC/1.1\r\n" * 9
    pages = {5: long, 2: long, 3: b"", 4: b"tiny", 9: b"tiny", 7: b"\xff\xfe" * 60, 8: long + b"!"}
    files = [(_arc("1", [(k, pages[k]) for k in (5, 3, 4)]), "x"), (_arc("2", [(k, pages[k]) for k in (2, 9, 7, 8)]), "y"), (None, "z"), (b"", "z")]
    df = spark.createDataFrame(files, "content binary, url string")
    path = fresh_output_dir(spark, "warc-test")
    ac.write_warc(ac.parse_archives(df), path)
    rows = {r["source_key"]: r for r in ac.read_warc(spark, path).collect()}
    assert {k: (r["payload_bytes"], r["payload_digest"]) for k, r in rows.items()} == {k: (len(p), hashlib.sha256(p).hexdigest()) for k, p in pages.items()}
    assert {k: r["refers_to"] for k, r in rows.items() if r["record_type"] == "revisit"} == {5: 2}


def test_repeated_records_have_one_response(spark):
    pages = [(3, b"y" * 200)] * 3 + [(4, b"y" * 200), (4, b"short")] + [(4, b"short")]
    df = spark.createDataFrame([(_arc("1", pages),), (_arc("2", pages),)], "content binary")
    records = ac.parse_archives(df)
    assert records.select("record_id").distinct().count() == 12
    path = fresh_output_dir(spark, "warc-test")
    ac.write_warc(records, path)
    found = Counter((r["source_key"], r["record_type"], r["refers_to"]) for r in ac.read_warc(spark, path).collect())
    assert found == {(3, "response", None): 1, (3, "revisit", 3): 5, (4, "revisit", 3): 2, (4, "response", None): 4}


def test_broken_archives_are_errors():
    whole = _arc("1", [(1, b"abc")])
    for content in (whole[:-1], b"no header\n", whole.replace(b"\n1 0", b"\n7 0", 1)):
        with pytest.raises(ValueError):
            list(ac.read_arc(content))
