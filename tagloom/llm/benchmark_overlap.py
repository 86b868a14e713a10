"""Benchmark passages in documents, by the q-gram lemma.

Two texts within e edits over n characters share at least n + 1 - q(e + 1)
q-grams, all on diagonals at most e apart. Each document's q-grams are looked
up among the benchmark's, the hits are counted in overlapping bands of
diagonals, and only where a passage's length of an item reaches the lemma's
count are all passages there aligned.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 12  # characters of a q-gram
EDITS = 0.05  # edits allowed for each character of a window
WINDOW = 120  # characters a passage must share; shorter items must be there whole
LEAST = 40  # shorter items must be there as they are, between spaces
REACH = 128  # characters within which any passage lies, edits included
STARTS = 4_096  # passages of an item aligned at once
BLOCK_CHARS = 4_000_000  # benchmark characters compared in one pass over the documents
_BASE = 0x100000001B3
_MIX = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def _plain() -> np.ndarray:
    """What becomes of each code point below 65,536: letters in lower case, digits, else a space."""
    chars = (chr(i) for i in range(1 << 16))
    return np.array([ord(c.lower()[0]) if c.isalnum() else 32 for c in chars], np.uint32)


def _codes(text: str) -> np.ndarray:
    """A text's letters and digits as code points, with every other run as one space."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 1 << 16, _plain()[codes & 0xFFFF], codes)
    blank = codes == 32
    keep = ~blank
    keep[1:] |= ~blank[:-1]  # the first of a run of spaces
    kept = codes[keep]
    return kept[int(kept[:1].tolist() == [32]) : len(kept) - int(len(kept) > 1 and kept[-1] == 32)]


def _hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` characters, put together from runs of doubling length."""
    if len(codes) < n:
        return np.zeros(0, np.uint64)
    power = lambda k: np.uint64(pow(_BASE, k, 1 << 64))
    part, size, out, done = codes.astype(np.uint64), 1, np.zeros(len(codes) + 1, np.uint64), 0
    while True:
        if n & size:
            out, done = out[: len(part) - done] * power(size) + part[done:], done + size
        if done == n:
            out = out * _MIX
            return out ^ (out >> np.uint64(32))
        part, size = part[:-size] * power(size) + part[size:], 2 * size


def _new_places(codes: np.ndarray) -> np.ndarray:
    """Which q-grams lie in a part of REACH characters that the text has not had before.

    A passage found anywhere is found there too, so the rest of a text that
    repeats itself need not be looked at.
    """
    parts = _hashes(codes, REACH)
    count = max(len(codes) - Q + 1, 0)
    if not len(parts):
        return np.ones(count, bool)
    first = np.append(np.unique(parts, return_index=True)[1], len(parts) - 1)
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, first + REACH - Q + 1, -1)
    return np.cumsum(steps)[:count] > 0


def _least_edits(item: np.ndarray, text: np.ndarray, size: int, starts: range, diagonals: range, budget: int) -> int | None:
    """Fewest edits between any ``size`` characters of an item and a part of a text, or None beyond ``budget``.

    The characters begin at one of ``starts``, and are aligned on ``diagonals``
    only. All starts are followed at once: for each number of edits, the
    furthest place each reaches on each diagonal.
    """
    low, high = starts[0], starts[-1] + size
    places, shifts = np.arange(low, high), np.arange(diagonals.start, diagonals.stop)
    at = places[:, None] + shifts
    inside = (at >= 0) & (at < len(text))
    differs = ~inside | (text[np.where(inside, at, 0)] != item[low:high, None])
    # The first mismatch at or after each place, for each diagonal.
    stops = np.full((len(places) + 2, len(shifts)), len(places))
    stops[:-2] = np.where(differs, np.arange(len(places))[:, None], len(places))
    stops = np.minimum.accumulate(stops[::-1])[::-1]
    column = np.arange(len(shifts))
    first = np.arange(len(starts))[:, None]
    reach = stops[first, column]
    for edits in range(budget + 1):
        if (reach >= first + size).any():
            return edits
        further = reach + 1
        further[:, 1:] = np.maximum(further[:, 1:], reach[:, :-1])
        further[:, :-1] = np.maximum(further[:, :-1], reach[:, 1:] + 1)
        reach = stops[np.minimum(further, len(places)), column]
    return None


def _between_spaces(codes: np.ndarray) -> np.ndarray:
    return np.concatenate([[32], codes, [32]])


class BenchmarkIndex:
    """One block of items and the places of their q-grams."""

    def __init__(self, items: list[tuple[int, str]]):
        plain = [(item, _codes(text or "")) for item, text in items]
        self.parts = [(item, codes) for item, codes in plain if len(codes) >= LEAST]
        self.short: dict[int, dict[int, list[int]]] = {}
        for item, codes in plain:
            if 0 < len(codes) < LEAST:
                word = _between_spaces(codes)
                self.short.setdefault(len(word), {}).setdefault(int(_hashes(word, len(word))[0]), []).append(item)
        places = [np.flatnonzero(_new_places(c)) for _, c in self.parts]
        part = np.repeat(np.arange(len(places)), [len(p) for p in places])
        place = np.concatenate(places) if places else part
        hashes = np.concatenate([_hashes(c, Q)[p] for (_, c), p in zip(self.parts, places)]) if places else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.grams, self.part, self.place = hashes[order], part[order], place[order]
        # Characters that must be shared, the edits allowed in them, and the q-grams these leave.
        self.size = np.array([min(WINDOW, len(c)) for _, c in self.parts], np.int64)
        self.budget = (EDITS * self.size).astype(np.int64)
        self.needed = self.size + 1 - Q * (self.budget + 1)
        # A first look by 22 bits settles most q-grams.
        self.seen = np.zeros(1 << 22, bool)
        self.seen[(self.grams >> np.uint64(42)).astype(np.int64)] = True

    def find(self, text: str) -> list[tuple[int, int]]:
        """``(item, edits)`` of each item with a passage in the text, at its best passage."""
        codes = _codes(text)
        best: dict[int, int] = {}
        for n, items in self.short.items():
            for found in np.intersect1d(_hashes(_between_spaces(codes), n), np.fromiter(items, np.uint64, len(items))):
                best.update(dict.fromkeys(items[int(found)], 0))
        grams = _hashes(codes, Q)
        at = np.flatnonzero(self.seen[(grams >> np.uint64(42)).astype(np.int64)])
        low, high = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        times = high - low
        if times.sum() > len(codes):
            times = np.where(_new_places(codes)[at], times, 0)
        total = int(times.sum())
        if not total:
            return sorted(best.items())
        source = np.repeat(at, times)
        entry = np.arange(total) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        part, place = self.part[entry], self.place[entry]
        diagonal = source - place
        width = 2 * int(EDITS * WINDOW) + 2
        for shift in (0, width // 2):  # any e + 1 neighbouring diagonals lie in one of the two sets of bands
            band = (diagonal + shift) // width
            order = np.lexsort((place, band, part))
            p, b, i = part[order], band[order], place[order]
            # The q-grams a passage needs lie within its length: look that many hits ahead.
            ahead = np.arange(total) + self.needed[p] - 1
            last = np.minimum(ahead, total - 1)
            dense = np.flatnonzero((ahead < total) & (p[last] == p) & (b[last] == b) & (i[last] - i <= self.size[p] - Q))
            if not len(dense):
                continue
            # Passages that hold such a run of hits start in a range; ranges that touch are one.
            p, b, begin, end = p[dense], b[dense], np.maximum(i[last[dense]] + Q - self.size[p[dense]], 0), i[dense]
            new = np.r_[True, (p[1:] != p[:-1]) | (b[1:] != b[:-1]) | (begin[1:] > end[:-1] + 1)]
            firsts = np.flatnonzero(new)
            for f, g in zip(firsts, np.r_[firsts[1:], len(new)] - 1, strict=True):
                item, chars = self.parts[p[f]]
                size, low_diagonal = int(self.size[p[f]]), int(b[f]) * width - shift
                stop = min(int(end[g]), len(chars) - size) + 1
                for start in range(int(begin[f]), stop, STARTS):
                    budget = min(int(self.budget[p[f]]), best.get(item, WINDOW) - 1)
                    if budget < 0:
                        break
                    edits = _least_edits(chars, codes, size, range(start, min(start + STARTS, stop)), range(low_diagonal, low_diagonal + width), budget)
                    if edits is not None:
                        best[item] = edits
        return sorted(best.items())


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id, item_id, edits`` of each document and each item it contains.

    An item is contained if any WINDOW of its characters in a row, or all of a shorter one,
    occur with at most EDITS edits a character; case, punctuation and line
    breaks don't count. Items under LEAST characters must occur without edits, as
    whole words. Rows without an id, or without a letter or digit, match nothing. The benchmark is a query set: it is gone through in
    blocks of BLOCK_CHARS, each against all documents.
    """
    out, block, size = None, [], 0
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct().orderBy("item_id", "text")
    for row in items.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            part = _block_matches(docs, block, text)
            out, block, size = part if out is None else out.union(part), [], 0
    if block or out is None:
        part = _block_matches(docs, block, text)
        out = part if out is None else out.union(part)
    return out


def _block_matches(docs: DataFrame, items: list[tuple[int, str]], text: str) -> DataFrame:
    @F.pandas_udf("array<struct<item_id:long,edits:int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = BenchmarkIndex(items)
        for texts in batches:
            yield pd.Series([[{"item_id": i, "edits": e} for i, e in index.find(t)] for t in texts])

    rows = docs.where(F.col("doc_id").isNotNull() & F.col(text).isNotNull()).select("doc_id", find(F.col(text)).alias("found"))
    return rows.select("doc_id", F.explode("found").alias("found")).select("doc_id", "found.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark passage."""
    found = benchmark_matches(docs, benchmark, text).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
