"""Word-piece encoding of batches of texts: the helper behind ``operators.tokenize``.

A text is lower-cased and split at whitespace; every CJK ideograph and every
punctuation character is a word of its own. Each word is cut into pieces by
greedy longest match from the left against the vocabulary, pieces after the
first carrying the ``##`` prefix. A word with no full match is a single unknown
token.

The pieces lie in a trie whose nodes also say what to do when a word leaves them:
which pieces are then certain, and at which node to go on. So no character is
read twice. All words of a batch move through the trie together, a character at
a time.
"""

from __future__ import annotations

import functools
import re
import sys
import unicodedata
from itertools import chain

import numpy as np
import pandas as pd

# Special tokens looked up by name in the vocabulary.
PAD, UNK, CLS, SEP = "[PAD]", "[UNK]", "[CLS]", "[SEP]"
CONTINUATION = "##"

# CJK ideograph blocks: unified ideographs, extensions A to E, and the two
# compatibility blocks.
CJK_RANGES = (
    (0x4E00, 0x9FFF),
    (0x3400, 0x4DBF),
    (0x20000, 0x2A6DF),
    (0x2A700, 0x2B73F),
    (0x2B740, 0x2B81F),
    (0x2B820, 0x2CEAF),
    (0xF900, 0xFAFF),
    (0x2F800, 0x2FA1F),
)
ASCII_SYMBOLS = "$+<=>^`|~"

_CHAR_BITS = 21
_END = (1 << _CHAR_BITS) - 1  # beyond all characters
_FIRST, _LATER = 0, 1  # the trie's roots for a word's first piece and for later ones


@functools.cache
def word_pattern() -> re.Pattern:
    """Matches CJK ideographs and punctuation one by one, and runs of other visible characters."""
    marks = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)).startswith("P")]
    single = "".join(map(re.escape, [*marks, *ASCII_SYMBOLS])) + "".join(f"{chr(a)}-{chr(b)}" for a, b in CJK_RANGES)
    return re.compile(rf"[{single}]|[^\s{single}]+")


def _ragged(values: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of ``rows``, one after the other, and how many each has; row i of ``values`` ends at ``ends[i]``."""
    starts = np.concatenate([[0], ends[:-1]])[rows]
    counts = ends[rows] - starts
    shift = starts - (np.cumsum(counts) - counts)
    return values[np.repeat(shift, counts) + np.arange(counts.sum())], counts


class WordPiece:
    """Greedy longest-match word-piece encoder over a ``token -> id`` vocabulary."""

    def __init__(self, vocab: dict[str, int]):
        missing = [t for t in (PAD, UNK, CLS, SEP) if t not in vocab]
        if missing:
            raise ValueError(f"vocabulary lacks special tokens {missing}")
        self.pad, self.unk = vocab[PAD], vocab[UNK]
        self.cls, self.sep = vocab[CLS], vocab[SEP]

        children: list[dict[str, int]] = [{}, {}]
        piece_at = {}
        for piece, token in vocab.items():
            node, text = (_LATER, piece[len(CONTINUATION) :]) if piece.startswith(CONTINUATION) else (_FIRST, piece)
            for char in text:
                node = children[node].setdefault(char, len(children))
                if node == len(children):
                    children.append({})
            if text:
                piece_at[node] = token

        # Breadth first, so that the nodes to go on at are known before they are needed.
        resume = [-1] * len(children)
        certain: list[tuple[int, ...]] = [()] * len(children)
        nodes = [_FIRST, _LATER]
        for node in nodes:
            for char, child in children[node].items():
                nodes.append(child)
                if child in piece_at:
                    resume[child], certain[child] = _LATER, (piece_at[child],)
                    continue
                at, pieces = resume[node], certain[node]
                while at >= 0 and char not in children[at]:
                    at, pieces = resume[at], pieces + certain[at]
                if at >= 0:
                    resume[child], certain[child] = children[at][char], pieces
        certain.append((self.unk,))  # what an unknown word gives

        edges = sorted(((node << _CHAR_BITS) + ord(char), child) for node, below in enumerate(children) for char, child in below.items())
        self._edges, self._targets = np.array([*edges, (np.iinfo(np.int64).max, 0)]).T
        self._resume = np.array(resume)
        self._certain = np.array(list(chain.from_iterable(certain)), np.int32)
        self._certain_ends = np.cumsum([len(pieces) for pieces in certain])

    def _match(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and how many each has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer(("".join(words) + " ").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        node = np.full(len(words), _FIRST)
        left, passed = [], []  # words and the nodes they left for want of a next character
        open_words = np.arange(len(words))
        place = 0
        while len(open_words):
            moving = open_words
            char = np.where(sizes[moving] == place, _END, codes[starts[moving] + place])
            done = [moving[char == _END]]
            while len(moving):
                key = (node[moving] << _CHAR_BITS) + char
                edge = np.searchsorted(self._edges, key)
                found = self._edges[edge] == key
                node[moving[found]] = self._targets[edge[found]]
                moving, char = moving[~found], char[~found]
                ended = self._resume[node[moving]] < 0
                unknown = moving[ended & ~((node[moving] == _LATER) & (char == _END))]
                done.append(unknown)
                left.append(unknown)
                passed.append(np.full(len(unknown), len(self._resume)))
                moving, char = moving[~ended], char[~ended]
                left.append(moving)
                passed.append(node[moving])
                node[moving] = self._resume[node[moving]]
            open_words = np.setdiff1d(open_words, np.concatenate(done), assume_unique=True)
            place += 1
        left, passed = np.concatenate([*left, []]).astype(int), np.concatenate([*passed, []]).astype(int)
        unknown = np.zeros(len(words), bool)
        unknown[left[passed == len(self._resume)]] = True
        kept = ~unknown[left] | (passed == len(self._resume))
        left, passed = left[kept], passed[kept]
        order = np.argsort(left, kind="stable")
        ids, counts = _ragged(self._certain, self._certain_ends, passed[order])
        return ids, np.bincount(left[order], counts, len(words)).astype(int)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All piece ids of the texts, one text after the other, and how many each has."""
        words = [word_pattern().findall(text.lower()) for text in texts]
        which, distinct = pd.factorize(np.array(list(chain.from_iterable(words)), dtype=object))
        ids, counts = self._match(list(distinct))
        ids, counts = _ragged(ids, np.cumsum(counts), which) if len(which) else (ids, counts)
        text = np.repeat(np.arange(len(texts)), [len(w) for w in words])
        return ids, np.bincount(text, counts, len(texts)).astype(int)
