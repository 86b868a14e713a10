"""Secrets in texts: patterns, and a small character network for what they miss.

Fixed patterns give the base findings. Every other token of 16 characters or more
is a candidate too; a convolutional network in numpy slides over all its
characters and those around it. It learns from the values of base findings, without the keyword
or prefix that gave them away, and from tokens made of plain words and numbers;
other candidates may be secrets and teach nothing. Its scores are calibrated on
all findings of all documents but those it was trained on, and the threshold is
the highest one that still finds the wanted share of them.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.session import materialize

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # a shorter run holds no longer one
KEYWORDS = ("passw", "secret", "token", "api")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
HARMLESS = re.compile(r"[-+/_=]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[-+/_=]+|\Z))+")  # words and numbers, also as in the paths of URLs
BEFORE, WIDTH = 24, 64  # characters seen before a candidate's start, and in all
CODES, DIMS, SPAN, FILTERS = 200, 8, 5, 24  # codes: 100 for a candidate's characters, 100 for those before it
STEPS = 256  # steps of a raw score that are told apart in calibration
TRAIN_DOCUMENTS, TRAIN_FINDINGS = 4_000, 20_000  # most documents and findings the network is fitted on
IN_WORDS = np.char.isalnum(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))  # whether a code point is part of words
IN_WORDS[ord("_")] = True


def base_spans(text: str, tokens: list[tuple[int, int]] | None = None) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of what the fixed patterns find, in order.

    ``tokens`` are the spans of the text's long tokens, where these are known: no run of hexadecimal digits lies outside them.
    """
    found, low = [], text.lower()
    if any(k in low for k in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    for a, b in [(0, len(text))] if tokens is None else tokens:
        if b - a >= 24:
            found += [(m.start(), 2, m.end()) for m in HEX.finditer(text, a, b)]
    return sorted(found)


def candidates(text: str, base: list[tuple[int, int, int]], tokens: list[tuple[int, int]] | None = None) -> list[tuple[int, int]]:
    """Long tokens that no base finding touches; ``tokens`` are the spans of all long ones, where these are known."""
    spans = [m.span() for m in CANDIDATE.finditer(text)] if tokens is None else tokens
    return [(a, b) for a, b in spans if not any(s < b and a < e for s, _, e in base)] if base else spans


def examples(text: str, kinds: tuple[str, ...] = KINDS[:3]) -> list[tuple[int, int]]:
    """``start, label`` of all windows on the values of base findings of some kinds, and on harmless tokens outside all base findings."""
    tokens = [m.span() for m in TOKEN.finditer(text)]
    base = base_spans(text, tokens)
    value = lambda s, k, _: ASSIGN.match(text, s).start(2) if k == 0 else s + 4 * (k == 1)
    found = {(p, 1) for b in base if KINDS[b[1]] in kinds for p in places(value(*b), b[2])}
    plain = [(a, b) for a, b in tokens if HARMLESS.fullmatch(text, a, b)]
    if base:
        plain = [(a, b) for a, b in plain if not any(s < b and a < e for s, _, e in base)]
    harmless = [(p, 0) for span in plain for p in places(*span)]  # in order
    return sorted(found.union(harmless)) if found else harmless


def places(start: int, end: int) -> list[int]:
    """Where windows on a candidate begin: one sees its start, the last one its end and as much of what follows as others of what precedes."""
    last = end + BEFORE - (WIDTH - BEFORE)
    return [*range(start, last, WIDTH - BEFORE), last] if last > start else [start]


def windows(text: str, starts: list[int]) -> np.ndarray:
    """Character codes around each start: ASCII from the space on, others as one.

    The word right before a start is blank, so that no keyword or prefix counts.
    """
    at = np.array(starts, np.int64)
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    padded = np.zeros(len(letters) + BEFORE + WIDTH, np.uint8)
    padded[BEFORE : BEFORE + len(letters)] = np.where((letters >= 32) & (letters < 127), letters - 30, 1)
    rows = padded[at[:, None] + np.arange(WIDTH)]
    # Where the last word before each place begins: a run of word characters, with or without a run of others after it.
    word = IN_WORDS[letters]
    runs = np.append(0, np.flatnonzero(word[1:] != word[:-1]) + 1)
    last = np.searchsorted(runs, at) - 1
    lead = runs[np.maximum(last - ~word[at - 1], 0)]
    before = rows[:, :BEFORE]
    before[np.arange(BEFORE) >= (lead - at + BEFORE)[:, None]] = 0
    before += 100
    return rows


@dataclass
class SecretNetwork:
    """Embedding, one convolution, maximum over places, and a logistic output."""

    letters: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0
    known: frozenset[bytes] = frozenset()  # the windows it was trained on

    def _places(self, codes: np.ndarray) -> np.ndarray:
        seen = self.letters[codes]
        return np.concatenate([seen[:, j : WIDTH - SPAN + 1 + j] for j in range(SPAN)], axis=2)

    @cached_property
    def _adds(self) -> np.ndarray:
        """What each character adds to each filter at each place of its span, once training is over."""
        return np.einsum("cd,jdf->jcf", self.letters, self.filters.reshape(SPAN, DIMS, -1)).astype(np.float32)

    def raw(self, codes: np.ndarray) -> np.ndarray:
        """Uncalibrated scores."""
        size, parts = WIDTH - SPAN + 1, []
        for some in np.array_split(codes, len(codes) // 64 + 1):
            c = np.ascontiguousarray(some.T, np.intp)
            seen = self._adds[0].take(c[:size], axis=0)
            for j in range(1, SPAN):
                seen += self._adds[j].take(c[j : size + j], axis=0)
            parts.append(np.maximum(seen.max(axis=0) + self.bias, 0) @ self.weights)
        return np.concatenate(parts) + self.offset

    def probability(self, codes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.raw(codes) + self.shift, -30, 30)))

    def finds(self, text: str, spans: list[tuple[int, int]]) -> np.ndarray:
        """Which candidates reach the threshold anywhere along their length."""
        starts = [places(*span) for span in spans]
        likely = self.probability(windows(text, [s for some in starts for s in some]))
        return np.maximum.reduceat(likely, np.cumsum([0, *map(len, starts[:-1])])) >= self.threshold


def _spellings(codes: np.ndarray) -> np.ndarray:
    """Windows as they are, in lower case and in upper case: the case of a secret is a matter of its format."""
    own = np.arange(WIDTH) >= BEFORE
    lower = np.where(own & (codes >= 35) & (codes <= 60), codes + 32, codes)
    upper = np.where(own & (codes >= 67) & (codes <= 92), codes - 32, codes)
    return np.stack([codes, lower, upper], axis=1).reshape(-1, WIDTH)


def _joined(codes: np.ndarray) -> np.ndarray:
    """Windows as they are, and with ``-``, ``_`` or ``/`` for the spaces after their start: joined words are as harmless."""
    marks = np.array([ord(c) - 30 for c in "-_/"])[np.arange(len(codes)) % 3, None]
    own = np.arange(WIDTH) >= BEFORE
    return np.stack([codes, np.where(own & (codes == ord(" ") - 30), marks, codes)], axis=1).reshape(-1, WIDTH)


def train(codes: np.ndarray, labels: np.ndarray, recall: float = 0.95, epochs: int = 25, seed: int = 0) -> SecretNetwork:
    """Fit, calibrate and set the threshold; a fifth of the findings is kept for the last two.

    Both labels count the same, however many findings they have. Without both
    nothing can be learned, and the threshold is never met.
    """
    rng = np.random.default_rng(seed)
    net = SecretNetwork(rng.normal(0, 0.5, (CODES, DIMS)), rng.normal(0, 0.2, (DIMS * SPAN, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.2, FILTERS), threshold=2.0)
    order = rng.permutation(len(labels))
    held, used = order[::5], np.setdiff1d(order, order[::5])
    if len(set(labels[held].tolist())) < 2 or len(set(labels[used].tolist())) < 2:
        return net
    held_codes, held_labels, known = codes[held], labels[held], frozenset(_keys(codes[used]))
    true, false = _spellings(codes[used[labels[used] == 1]]), _joined(codes[used[labels[used] != 1]])
    size = max(len(true), len(false))
    codes = np.concatenate([np.resize(true, (size, WIDTH)), np.resize(false, (size, WIDTH))])
    labels, used = np.repeat([1.0, 0.0], size), np.arange(2 * size)
    state = {k: [np.zeros_like(getattr(net, k)) for _ in "mv"] for k in ("letters", "filters", "bias", "weights")}
    step = 0
    for _ in range(epochs):
        for at in np.array_split(rng.permutation(used), len(used) // 128 + 1):
            c, y = codes[at], labels[at]
            places = net._places(c)
            out = places @ net.filters
            top = out.argmax(axis=1)
            peak = np.take_along_axis(out, top[:, None], 1)[:, 0] + net.bias
            hidden = np.maximum(peak, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ net.weights + net.offset, -30, 30))) - y) / len(y)
            back = error[:, None] * net.weights * (peak > 0)
            into = (back[:, :, None] * net.filters.T[None]).reshape(len(y), FILTERS, SPAN, DIMS)
            seen = np.stack([np.take_along_axis(c, top + j, 1) for j in range(SPAN)])  # place in the span, row, filter
            chosen = net.letters[seen.transpose(1, 2, 0)].reshape(len(y), FILTERS, -1)  # row, filter, input
            inputs = seen[..., None] * DIMS + np.arange(DIMS)
            letters = np.bincount(inputs.ravel(), into.transpose(2, 0, 1, 3).ravel(), CODES * DIMS).reshape(CODES, DIMS)
            slopes = {"letters": letters, "filters": np.einsum("nfi,nf->if", chosen, back), "bias": back.sum(0), "weights": hidden.T @ error}
            step += 1
            for k, g in slopes.items():
                m, v = state[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                setattr(net, k, getattr(net, k) - 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8))
            net.offset -= 0.1 * error.sum()
    net.known = known
    return _settled(net, net.raw(held_codes), held_labels, np.ones(len(held)), recall)


def _settled(network: SecretNetwork, raw: np.ndarray, labels: np.ndarray, counts: np.ndarray, recall: float) -> SecretNetwork:
    """``network`` with calibration and threshold from raw scores that occur ``counts`` times; both labels weigh the same."""
    net = replace(network, slope=1.0, shift=0.0)
    true = labels == 1
    weights = np.where(true, 0.5 / counts[true].sum(), 0.5 / counts[~true].sum()) * counts
    for _ in range(300):  # logistic calibration of the raw scores
        gap = 1 / (1 + np.exp(-np.clip(net.slope * raw + net.shift, -30, 30))) - labels
        gap *= weights
        net.slope -= 0.1 * float((gap * raw).sum())
        net.shift -= 0.1 * float(gap.sum())
    likely = 1 / (1 + np.exp(-np.clip(net.slope * raw[true] + net.shift, -30, 30)))
    order = np.argsort(likely)
    up_to = np.cumsum(counts[true][order])
    net.threshold = max(0.5, float(likely[order][np.searchsorted(up_to, int((1 - recall) * up_to[-1]), side="right")]))
    return net


def settle(network: SecretNetwork, docs: DataFrame, text: str = "text", recall: float = 0.95, kinds: tuple[str, ...] = KINDS[:3]) -> SecretNetwork:
    """``network`` with calibration and threshold from the ``examples`` of all documents.

    Those it was trained on don't count. Scores are rounded down to 1/STEPS, so
    that only their counts leave the tasks. A network that has learned nothing,
    or finds no other examples of both labels, stays as it is.
    """
    if not network.known:
        return network

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for at in range(0, len(batch), 100):
                parts, labels = [], []
                for t in batch["text"].iloc[at : at + 100]:
                    found = examples(t, kinds) if t else []
                    if found:
                        parts.append(windows(t, [s for s, _ in found]))
                        labels += [y for _, y in found]
                if parts:
                    codes = np.concatenate(parts)
                    new = np.array([w not in network.known for w in _keys(codes)])
                    steps = np.floor(network.raw(codes[new]) * STEPS).astype(np.int64)
                    total.update(zip(np.array(labels)[new].tolist(), steps.tolist()))
        yield pd.DataFrame([(y, step, n) for (y, step), n in total.items()], columns=["label", "step", "n"])

    found = docs.select(F.col(text).alias("text")).mapInPandas(score, "label int, step long, n long")
    found = found.groupBy("label", "step").agg(F.sum("n").alias("n")).toPandas().sort_values(["label", "step"])
    if found["label"].nunique() < 2:
        return network
    return _settled(network, found["step"].to_numpy(float) / STEPS, found["label"].to_numpy(float), found["n"].to_numpy(float), recall)


def _keys(codes: np.ndarray) -> list[bytes]:
    """Windows as bytes."""
    raw = codes.astype(np.uint8).tobytes()
    return [raw[i : i + WIDTH] for i in range(0, len(raw), WIDTH)]


def labelled_findings(docs: DataFrame, text: str = "text", most_documents: int = TRAIN_DOCUMENTS, kinds: tuple[str, ...] = KINDS[:3]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``examples`` in a bounded set of documents, those with the smallest hash of their text.

    At most half of TRAIN_FINDINGS are of either label.
    """
    keys = docs.select(F.xxhash64(text).alias("key")).distinct().orderBy(F.xxhash64("key")).limit(most_documents)
    chosen = docs.withColumn("key", F.xxhash64(text)).join(F.broadcast(keys), "key", "left_semi").select(F.col(text).alias("text"), "key").dropDuplicates(["key"])

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, t in zip(batch["key"], batch["text"], strict=True):
                starts = examples(t or "", kinds)
                codes = windows(t or "", [s for s, _ in starts])
                rows += [(key, s, y, c.tolist()) for (s, y), c in zip(starts, codes, strict=True)]
            yield pd.DataFrame(rows, columns=["key", "start", "label", "codes"])

    found = chosen.mapInPandas(find, "key long, start int, label int, codes array<int>")
    found = materialize(found, "secret-examples")
    order = (F.xxhash64("key", "start"), "key", "start")
    rows = pd.concat([found.where(F.col("label") == y).orderBy(*order).limit(TRAIN_FINDINGS // 2).toPandas() for y in (0, 1)], ignore_index=True)
    rows = rows.sample(frac=1, random_state=0)
    return np.array(rows["codes"].tolist(), np.int64).reshape(-1, WIDTH), rows["label"].to_numpy(float)


def find_secrets(docs: DataFrame, network: SecretNetwork, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end of each finding, in code points.

    Base findings always stay, and the network adds candidates of kind ``model``.
    Null texts are empty. A column of that name is replaced.
    """

    network = replace(network, known=frozenset())  # not needed here

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = []
            for t in texts:
                tokens = [m.span() for m in CANDIDATE.finditer(t or "")]
                found.append(spans := base_spans(t or "", tokens))
                more = candidates(t or "", spans, tokens)
                if more:
                    spans += [(a, 3, b) for (a, b), y in zip(more, network.finds(t, more), strict=True) if y]
                    spans.sort()
            yield pd.Series([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans] for spans in found])

    return docs.withColumn("secrets", find(F.col(text)))
