"""Packing documents into windows of several lengths, with next to no padding.

Every document is routed to the shortest window that takes it, long ones after
their full longest windows are cut off. A window's gap is filled from documents
of shorter tiers, the best fit first, and the last of these is cut to end it
exactly. Windows of one length are dealt to steps of equal token counts.

Each task packs the documents it reads, so nothing is shuffled; what its last
window lacks is the only padding.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from bisect import bisect_right, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

WINDOWS = (256, 512, 1024, 2048)
STEP_TOKENS = 16_384
END = 1  # the id after each document
PIECE_TYPE = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, window int, step_id long"
)


#: How a byte-level tokenizer parts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACES = re.compile(r"\s\s")


def _byte_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """The vocabulary by its bytes. A file spells printable bytes as themselves, the others from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    spelled = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    model, added = (json.loads(tokenizer_json)[k] for k in ("model", "added_tokens"))
    special = {t["content"] for t in added}
    return {bytes(spelled[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


class TextIds:
    """Token ids of texts as little-endian unsigned 32-bit numbers.

    Tokens never span a space between two words, so texts are cut there and
    each distinct word is encoded once. Texts where white space touches a space
    are encoded whole, as such runs are tokens of their own.
    """

    def __init__(self, tokenizer_json: str, most: int = 600_000):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Merges new words several times faster; special strings are left to the tokenizer itself.
        self.merger = Encoding("words", pat_str=SPLIT, mergeable_ranks=_byte_ranks(tokenizer_json), special_tokens={})
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.words: dict[str, bytes | None] = {}
        self.most = most

    def _encoded(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, one a line: a single line break is a token of its own, also within a word."""
        self.words.update(dict.fromkeys(words))
        closed = [w for w in words if w and w.strip() == w]
        joined = " ".join(closed)
        said = [x for x in self.special if x in joined]
        odd = [w for w in closed if ("\n" in w and SPACES.search(w)) or (said and any(x in w for x in said))]
        plain = list(set(closed).difference(odd)) if odd else closed
        ids = np.array(self.merger.encode_ordinary("".join(f" {w}\n" for w in plain)), "<u4")
        breaks = np.cumsum([w.count("\n") + 1 for w in plain], dtype=np.int64)
        ends = np.flatnonzero(ids == self.line_break)[breaks - 1].tolist()
        raw, start = ids.tobytes(), 0
        for word, end in zip(plain, ends, strict=True):
            self.words[word] = raw[4 * start : 4 * end]
            start = end + 1
        self.words.update(zip(odd, self._encoded([f" {w}" for w in odd]), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = [t.split(" ") for t in texts]
        if len(self.words) > self.most:
            self.words.clear()
        known = self.words
        self._learn(list(set().union(*(p[1:] for p in parts)).difference(known)))
        tails = [list(map(known.__getitem__, p[1:])) for p in parts]
        whole = [None in t or p[0][-1:].isspace() for t, p in zip(tails, parts, strict=True)]
        heads = self._encoded([t if w else p[0] for t, w, p in zip(texts, whole, parts, strict=True)])
        return [h if w else h + b"".join(t) for h, w, t in zip(heads, whole, tails, strict=True)]


class Packer:
    """Pieces ``(length, serial, document, start)`` waiting for a window, shortest first."""

    def __init__(self, windows: tuple[int, ...], step_tokens: int, task: int):
        self.windows, self.step_tokens = sorted(windows), step_tokens
        self.pool: list[tuple] = []
        self.next_id = self.next_step = task << 33
        self.serial = 0
        self.steps: dict[int, list[int]] = {}  # by window: step and tokens so far
        self.rows: list[tuple] = []

    def _wait(self, document: tuple, start: int, length: int) -> None:
        self.serial += 1
        insort(self.pool, (length, self.serial, document, start))

    def _emit(self, pieces: list[tuple], window: int) -> None:
        step = self.steps.get(window)
        if step is None or step[1] + window > self.step_tokens:
            step = self.steps[window] = [self.next_step, 0]
            self.next_step += 1
        step[1] += window
        offset = 0
        for length, _, (doc_id, ids), start in pieces:
            crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)])
            self.rows.append((doc_id, start, length, crc, len(ids) // 4, self.next_id, offset, window, step[0]))
            offset += length
        self.next_id += 1

    def add(self, doc_id: int, ids: bytes) -> None:
        longest, tokens, document = self.windows[-1], len(ids) // 4, (doc_id, ids)
        for start in range(0, tokens - longest + 1, longest):
            self._emit([(longest, 0, document, start)], longest)
        if tokens % longest:
            self._wait(document, tokens - tokens % longest, tokens % longest)

    def _fill(self, pieces: list[tuple], gap: int) -> int:
        """Best fits into the gap, then a cut one; what stays open is returned."""
        while gap and self.pool:
            at = bisect_right(self.pool, gap, key=lambda p: p[0]) - 1
            length, serial, document, start = self.pool.pop(max(at, 0))
            if length > gap:
                self._wait(document, start + gap, length - gap)
                length = gap
            pieces.append((length, serial, document, start))
            gap -= length
        return gap

    def pack(self) -> None:
        """Full windows from what waits, the longest documents first; the rest waits on."""
        while self.pool:
            pieces = [self.pool.pop()]
            window = next(w for w in self.windows if w >= pieces[0][0])
            if self._fill(pieces, window - pieces[0][0]):
                for length, _, document, start in pieces:
                    self._wait(document, start, length)
                break
            self._emit(pieces, window)

    def finish(self) -> None:
        """The rest in full shorter windows, and one that isn't full."""
        self.pack()
        for window in reversed(self.windows):
            while sum(p[0] for p in self.pool) >= window:
                pieces: list[tuple] = []
                self._fill(pieces, window)
                self._emit(pieces, window)
        if self.pool:
            self._emit(self.pool, self.windows[0])
            self.pool = []


def pack_documents(
    docs: DataFrame, tokenizer_file: str, text: str = "text", windows: tuple[int, ...] = WINDOWS, step_tokens: int = STEP_TOKENS
) -> DataFrame:
    """The pieces of all documents and their places: one row a piece.

    ``start`` and ``length`` are in tokens of the document, ``offset`` in those of
    the sequence, which is ``window`` long. A null text is empty and still has
    its closing id; a null ``doc_id`` stays null, and repeated rows are packed
    as often as they occur. Other columns are not read.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, packer = TextIds(tokenizer_json), Packer(windows, step_tokens, TaskContext.get().partitionId())

        def rows() -> pd.DataFrame:
            out = pd.DataFrame(packer.rows, columns=[c.split()[0] for c in PIECE_TYPE.split(", ")])
            packer.rows = []
            return out.astype({"doc_id": "Int64"})

        for batch in batches:
            for at in range(0, len(batch), 500):  # the ids of 500 documents are held at once, besides those that wait
                part = batch.iloc[at : at + 500]
                ids = coder.encode([t or "" for t in part["text"]])
                for doc_id, found in zip(part["doc_id"], ids, strict=True):
                    packer.add(None if pd.isna(doc_id) else int(doc_id), found + END.to_bytes(4, "little"))
                packer.pack()
                yield rows()
        packer.finish()
        yield rows()

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs[text].alias("text")).mapInPandas(pack, PIECE_TYPE)
