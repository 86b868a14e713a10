"""Every token lies in one piece, sequences are full, and ids equal the tokenizer's."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tagloom.llm import window_packing as wp


def _file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts() -> list[str | None]:
    # Made-up texts with odd white space and special strings.
    rng = random.Random(8)
    bits = ["ab", "  ", " ", "\n", " \n", " ", "it's", " 's", "<|endoftext|>", "été", "12.5", "\t", "日本", "...", "\x1c", ""]
    return [None, "", " ", *("".join(rng.choice(bits) for _ in range(rng.choice([3, 9, 40, 700, 5000]))) for _ in range(80))]


def test_ids_equal_the_tokenizer():
    tokenizer, coder = Tokenizer.from_file(_file()), wp.TextIds(open(_file(), encoding="utf-8").read(), most=5)
    texts = [t or "" for t in _texts()]
    for _ in range(2):
        for text, got in zip(texts, coder.encode(texts), strict=True):
            assert np.frombuffer(got, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:80]


def test_pieces_rebuild_documents_and_fill_windows(spark):
    rows = [(i, t, "x") for i, t in enumerate(_texts())]
    df = spark.createDataFrame(rows, "doc_id long, text string, window string").repartition(3)
    pieces = wp.pack_documents(df, _file()).collect()
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(_file()), defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for i, text, _ in rows:
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, wp.END], "<u4"), 0
        for p in sorted(by_doc[i], key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids)
            at += p["length"]
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"] : at].tobytes())
        assert at == len(ids)
    steps, short = defaultdict(set), 0
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        short += at < parts[0]["window"]
        assert at <= parts[0]["window"]
        steps[parts[0]["step_id"]].add((parts[0]["sequence_id"], parts[0]["window"]))
    assert short <= 3
    assert all(len({w for _, w in s}) == 1 and sum(w for _, w in s) <= wp.STEP_TOKENS for s in steps.values())
    assert wp.pack_documents(df.limit(0), _file()).count() == 0
