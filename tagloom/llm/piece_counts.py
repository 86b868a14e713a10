"""Token counts of a sentencepiece BPE vocabulary, merged in ragged numpy arrays.

No piece spans the start of a word, so texts are cut before their spaces and
each distinct word is counted once. New words of a batch lie one after another
in one array of symbols; in each round every word merges its lowest-ranked pair
at once, until no word has a pair left. Very long words, as in writing without
spaces, would need as many rounds as they have merges; theirs come from a queue.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space inside pieces
_RUNS = re.compile(" +[^ ]*")
LONG = 300  # characters of a word that gets a queue
_NONE = np.iinfo(np.int64).max


class PieceVocabulary:
    """Characters and mergeable pairs of a model file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        normal = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        # Symbols are numbered by falling score, which is the order of merging.
        pieces = [sp.id_to_piece(i) for i in sorted(normal, key=lambda i: (-sp.get_score(i), i))]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the vocabulary has pieces that span words")
        self.ids = {p: i for i, p in enumerate(pieces)}
        self.size = len(pieces)
        pairs = {(self.ids[p[:k]], self.ids[p[k:]]): i for i, p in enumerate(pieces) for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids}
        keys = np.array([a * self.size + b for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pairs = dict(zip(keys.tolist(), pairs.values()))
        self.keys, self.merged = np.append(keys[order], _NONE), np.append(np.array(list(pairs.values()), np.int64)[order], _NONE)

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; a character without a piece counts its UTF-8 bytes."""
        text = "".join(words)
        chars = sorted(set(text))
        known = np.array([self.ids.get(c, -1) for c in chars], np.int64)
        extra = np.array([len(c.encode()) - 1 for c in chars], np.int64)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        which = np.searchsorted(np.array([ord(c) for c in chars], np.uint32), points)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbols = known[which]
        total = np.bincount(word, np.where(symbols < 0, extra[which], 0), len(words)).astype(np.int64)
        sizes = np.bincount(word, minlength=len(words))
        ends = np.cumsum(sizes)
        for w in np.flatnonzero(sizes > LONG):
            total[w] += self._count_long(symbols[ends[w] - sizes[w] : ends[w]])
        short = (sizes <= LONG)[word]
        symbols, word = symbols[short], word[short]
        while len(symbols):
            merged = np.append(np.where(word[:-1] == word[1:], self._merge(symbols), _NONE), _NONE)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.append(starts, len(word)))
            best = np.repeat(np.minimum.reduceat(merged, starts), lengths)
            done = best == _NONE
            total += np.bincount(word[done], minlength=len(words))
            hits = np.flatnonzero((merged == best) & ~done)
            hits = hits[np.r_[True, word[hits][1:] != word[hits][:-1]]] if len(hits) else hits  # the leftmost of a word
            symbols[hits] = merged[hits]
            keep = ~done
            keep[hits + 1] = False
            symbols, word = symbols[keep], word[keep]
        return total

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """What each symbol and the next one merge into, if anything."""
        pair = np.where((symbols[:-1] >= 0) & (symbols[1:] >= 0), symbols[:-1] * self.size + symbols[1:], -1)
        at = np.searchsorted(self.keys, pair)
        return np.where(self.keys[at] == pair, self.merged[at], _NONE)

    def _count_long(self, symbols: np.ndarray) -> int:
        """Tokens of one word, its pairs merged one by one: the lowest rank first, then the leftmost."""
        merged = self._merge(symbols)
        queue = [(int(merged[i]), int(i)) for i in np.flatnonzero(merged != _NONE)]
        heapq.heapify(queue)
        left, right = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        symbols, left_over = [*symbols.tolist(), -1], len(symbols)
        after = lambda i: self.pairs.get(symbols[i] * self.size + symbols[right[i]]) if symbols[i] >= 0 and symbols[right[i]] >= 0 else None
        while queue:
            into, i = heapq.heappop(queue)
            if symbols[i] < 0 or after(i) != into:
                continue  # one of the two has merged otherwise since
            gone = right[i]
            symbols[i], symbols[gone], right[i] = into, -1, right[gone]
            left_over -= 1
            if right[i] < len(left):
                left[right[i]] = i
            for j in (left[i], i):
                if j >= 0 and (new := after(j)) is not None:
                    heapq.heappush(queue, (new, j))
        return left_over


class WordCounts(dict):
    """Tokens of the words seen so far; forgets them beyond ``most``."""

    def __init__(self, vocabulary: PieceVocabulary, most: int = 1_000_000):
        self.vocabulary, self.most = vocabulary, most

    def of_texts(self, texts: list[str]) -> list[int]:
        if len(self) > self.most:
            self.clear()
        # A word keeps the spaces before it when there are several.
        parts = [_RUNS.findall(f" {t}") if "  " in f" {t}" else t.split(" ") if t else [] for t in (t.replace(SPACE, " ") for t in texts)]
        new = list(set().union(*parts).difference(self))
        if new:
            spelled = [(w if w[:1] == " " else f" {w}").replace(" ", SPACE) for w in new]
            self.update(zip(new, self.vocabulary.count(spelled).tolist(), strict=True))
        return [sum(map(self.__getitem__, p)) for p in parts]


def count_pieces(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, without begin and end tokens; null and empty texts have none.

    A column of that name is replaced. Special strings inside texts are plain text.
    """
    model = Path(model_file).read_bytes()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = WordCounts(PieceVocabulary(model))
        for texts in batches:
            rows = [t or "" for t in texts]
            yield pd.Series([n for i in range(0, len(rows), 500) for n in counts.of_texts(rows[i : i + 500])], dtype="int64")

    return docs.withColumn("n_tokens", count(F.col(text)))
