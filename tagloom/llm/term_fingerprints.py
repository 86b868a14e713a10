"""Document fingerprints after I-Match, over many randomised lexicons.

Terms within a band of document frequency are sorted and hashed, once for each
of several random parts of the lexicon. The parts come in halving sizes, so that
for a text of any length some hold only one or two of its terms: the more terms
two texts share, the more parts they agree on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.session import materialize

BITS = 16  # places in the lexicon's bit map for each of its terms
BAND = (2, 0.1)  # fewest documents, and largest share of them, with a term
LEVELS, SEEDS = 12, 8
_TERM = re.compile(r"\w+")
_MIX = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Hashes(dict):
    """Term to 64-bit hash, remembered for a while."""

    def __missing__(self, term: str) -> int:
        from xxhash import xxh64_intdigest

        if len(self) > 500_000:
            self.clear()
        self[term] = value = xxh64_intdigest(term.encode())
        return value


def _terms(text: str, hashes: _Hashes) -> np.ndarray:
    """Sorted hashes of the distinct terms of a text."""
    words = set(_TERM.findall(text.lower()))
    return np.unique(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))


def build_lexicon(docs: DataFrame, text: str = "text", band: tuple[int, float] = BAND) -> np.ndarray:
    """A bit map of the terms within the band, by counts of each term over all documents.

    It grows with the number of these terms, so that for a corpus of any size
    about one in BITS of the terms outside the band is taken for one inside.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _Hashes()
        for batch in batches:
            found = [_terms(t or "", hashes) for t in batch["text"]]
            terms, n = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"term": terms.view(np.int64), "n": n})

    rows = docs.count()
    counts = docs.select(F.col(text).alias("text")).mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    kept = materialize(counts.where(F.col("n").between(min(band[0], rows), max(band[1] * rows, band[0]))).select("term"), "lexicon-terms")
    places = 1 << max(6, (BITS * kept.count() - 1).bit_length())
    place = F.col("term").bitwiseAND(places - 1)
    words = kept.select(F.floor(place / 64).alias("word"), F.expr("shiftleft(1L, cast(term & 63 as int))").alias("bit"))
    words = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    lexicon = np.zeros(places // 64, np.int64)
    lexicon[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return lexicon.view(np.uint64)


def in_lexicon(terms: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Which of the hashed terms the bit map holds."""
    place = terms & np.uint64(64 * len(lexicon) - 1)
    return (lexicon[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def fingerprint_terms(terms: np.ndarray) -> str:
    """Four hexadecimal digits for each part of the lexicon; 0000 where it has no term of the text."""
    seeds = np.arange(1, SEEDS + 1, dtype=np.uint64)[:, None]
    drawn = _mixed(terms[None, :] + seeds * np.uint64(_MIX))
    # A term is in the parts up to the number of leading zeros drawn for it.
    level = (64 - np.frexp(drawn.astype(float))[1]).clip(0, LEVELS - 1)
    out = np.zeros(SEEDS * LEVELS, np.uint64)
    np.add.at(out, (level + np.arange(SEEDS)[:, None] * LEVELS).ravel(), (_mixed(drawn) | np.uint64(1)).ravel())
    sums = np.cumsum(out.reshape(SEEDS, LEVELS)[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
    return np.where(sums == 0, 0, _mixed(sums) % np.uint64(65_535) + np.uint64(1)).astype(">u2").tobytes().hex()


def add_fingerprint(docs: DataFrame, lexicon: np.ndarray, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of a text column; a null text is empty, and ``name`` is replaced.

    Texts with the same terms within the band, and so equal texts, have equal fingerprints.
    """

    @F.pandas_udf("string")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = _Hashes()
        for texts in batches:
            rows = (_terms(t or "", hashes) for t in texts)
            yield pd.Series([fingerprint_terms(t[in_lexicon(t, lexicon)]) for t in rows], dtype=object)

    return docs.withColumn(name, fingerprint(F.col(text)))


def likeness(a: str, b: str) -> float:
    """About the share of terms two texts have in common, 0 to 1, from their fingerprints.

    That is the share of lexicon parts on which they agree, of those where either
    has a term. Sizes whose parts are nearly all filled are left out, if others
    have terms: a part with many terms differs as soon as one of them does.
    """
    x, y = (np.frombuffer(s.encode(), "S4").reshape(SEEDS, LEVELS) for s in (a, b))
    used = (x != b"0000") | (y != b"0000")
    small = used & (used.mean(axis=0) <= 0.75)
    used = small if small.any() else used
    return float((x == y)[used].mean()) if used.any() else 1.0


@F.pandas_udf(T.DoubleType())
def likeness_column(left: pd.Series, right: pd.Series) -> pd.Series:
    """``likeness`` of two columns."""
    return pd.Series([likeness(a, b) for a, b in zip(left, right, strict=True)], dtype=float)
