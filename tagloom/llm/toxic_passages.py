"""Toxic passages: maximum-scoring segments over token log-odds.

Words are scored by how much likelier they are in toxic than in clean
documents (log-odds with an informative Dirichlet prior). A linear-time scan
then finds every maximal-scoring run of words in a text, and extreme-value
statistics say which runs are too good to arise by chance in a text of that
length. A document's score is the calibrated sum of its significant runs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.session import materialize

WORD = re.compile(r"[^\W\d_]+")
STEM = 5  # characters of a word's stem, which scores inflected forms never seen in training
MAX_DOCUMENTS = 20_000  # labelled documents a model is fitted on, chosen by hash
PASSAGE_TYPE = "array<struct<start:int,end:int,score:double>>"


@dataclass
class ToxicityModel:
    """Term scores, the score of every other word, and the calibration."""

    terms: dict[str, float]
    drift: float = 0.05
    rate: float = 1.0  # lambda of the extreme-value distribution
    scale: float = 1.0  # its K
    slope: float = 1.0
    offset: float = -3.0


def term_scores(counts: pd.DataFrame, toxic_total: float, clean_total: float, prior: float = 0.1, caution: float = 2.5, least: float = 0.5) -> dict[str, float]:
    """Lower confidence bounds of the terms' log-odds, where at least ``least``.

    Weaker terms are left out: they mark a topic or language, and add up in long texts.

    ``counts`` has ``term, toxic, clean`` document counts. The Dirichlet prior
    of a term is ``prior`` times its count in all documents, so rare terms are
    pulled to no difference.
    """
    toxic, clean = counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float)
    alpha = prior * (toxic + clean)
    total = prior * (toxic_total + clean_total)
    odds = np.log((toxic + alpha) / (toxic_total + total - toxic - alpha)) - np.log((clean + alpha) / (clean_total + total - clean - alpha))
    bound = odds - caution * np.sqrt(1 / (toxic + alpha) + 1 / (clean + alpha))
    return {t: float(b) for t, b in zip(counts["term"], bound, strict=True) if b >= least}


def maximal_segments(hits: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first, last, score)``, in one pass.

    ``hits`` are ``(position, score > 0)`` in order; every other position
    scores ``-drift``. Each segment on the stack holds the running sum before
    and after it; a new hit absorbs earlier segments while that raises its sum.
    """
    stack: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, nearest lower start
    total, at = 0.0, 0
    for position, score in hits:
        before = total - drift * (position - at)
        total, at = before + score, position + 1
        first, low, k = position, before, len(stack) - 1
        while True:
            while k >= 0 and stack[k][2] >= low:  # the links skip what starts higher still
                k = stack[k][4]
            if k < 0 or stack[k][3] >= total:
                break
            first, low, link = stack[k][0], stack[k][2], stack[k][4]
            del stack[k:]
            k = link
        stack.append((first, position, low, total, k))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


class _Scores(dict):
    """Word to score; a word without its own takes that of its stem. Forgets when large."""

    def __init__(self, terms: dict[str, float]):
        self.terms = terms

    def __missing__(self, word: str) -> float:
        score = self.terms.get(word, 0.0) or (self.terms.get(f"{word[:STEM]}*", 0.0) if len(word) > STEM else 0.0)
        if len(self) > 500_000:
            self.clear()
        self[word] = score
        return score


def scan_text(text: str, model: ToxicityModel, scores: dict[str, float]) -> tuple[float, list[tuple[int, int, float]]]:
    """Evidence of a text and its significant passages in character offsets.

    A passage's score is its normalised one, ``rate * S - ln(scale * words)``;
    those above 0 count, and the evidence is their sum.
    """
    words = WORD.findall(text.lower())
    hits = [(i, s) for i, w in enumerate(words) if (s := scores[w])]
    if not hits:
        return 0.0, []
    base = math.log(max(model.scale * len(words), 1e-9))
    found = [(a, b, model.rate * s - base) for a, b, s in maximal_segments(hits, model.drift)]
    found = [x for x in found if x[2] > 0]
    if not found:
        return 0.0, []
    spans = [m.span() for m in WORD.finditer(text)]
    if len(spans) != len(words):  # lower-casing changed the word count of a few scripts
        spans = [m.span() for m in WORD.finditer(text.lower())]
    return sum(x[2] for x in found), [(spans[a][0], spans[b][1], s) for a, b, s in found]


def _probability(evidence: float, model: ToxicityModel) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, model.slope * math.log1p(evidence) + model.offset))))


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1), ``toxic_evidence`` and ``toxic_passages``.

    Null and empty texts have no passages and the lowest score. Columns of
    these names are replaced; all others stay as they are.
    """

    @F.pandas_udf(f"toxicity double, toxic_evidence double, toxic_passages {PASSAGE_TYPE}")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = _Scores(model.terms)
        for texts in batches:
            rows = [scan_text(t or "", model, scores) for t in texts]
            yield pd.DataFrame(
                {
                    "toxicity": [_probability(e, model) for e, _ in rows],
                    "toxic_evidence": [e for e, _ in rows],
                    "toxic_passages": [[{"start": a, "end": b, "score": s} for a, b, s in p] for _, p in rows],
                }
            )

    columns = ("toxicity", "toxic_evidence", "toxic_passages")
    found = docs.drop(*columns).withColumn("_scan", scan(F.col(text)))
    return found.select("*", *(F.col(f"_scan.{c}") for c in columns)).drop("_scan")


def _best_runs(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """``words, best`` of each text: its length and the score of its best run, before calibration."""

    @F.pandas_udf("words long, best double")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = _Scores(model.terms)
        for texts in batches:
            found = []
            for t in texts:
                words = WORD.findall((t or "").lower())
                hits = [(i, s) for i, w in enumerate(words) if (s := scores[w])]
                found.append((len(words), max((s for _, _, s in maximal_segments(hits, model.drift)), default=0.0)))
            yield pd.DataFrame(found, columns=["words", "best"])

    return rows.select(scan("text").alias("run")).select("run.*")


def _extreme_value_rate(terms: dict[str, float], shares: dict[str, float], drift: float) -> float:
    """Positive root of ``sum p exp(rate * s) = 1`` over clean words."""
    s = np.array([terms[t] for t in terms])
    p = np.array([shares[t] for t in terms])
    rest = max(0.0, 1 - p.sum())
    low, high = 1e-3, 50.0
    for _ in range(60):
        mid = (low + high) / 2
        if (p * np.exp(np.minimum(mid * s, 500))).sum() + rest * math.exp(-mid * drift) > 1:
            high = mid
        else:
            low = mid
    return low


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Slope and offset of a one-feature logistic regression, by Newton steps."""
    design, w = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2), design.T @ (y - p) - ridge * w)
        w += np.clip(step, -2, 2)
    return max(0.0, float(w[0])), float(w[1])


def fit_toxicity(labelled: DataFrame, max_documents: int = MAX_DOCUMENTS) -> ToxicityModel:
    """A model from ``doc_id, text, toxic`` rows; other columns are not read.

    At most ``max_documents`` rows are used, those with the smallest hash of
    ``doc_id``. Without both classes the model finds nothing, and every score
    is the share of toxic rows.
    """
    ids = labelled.where("toxic in (0, 1)").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    chosen = F.broadcast(ids.distinct())  # max_documents ids at most
    rows = labelled.where("toxic in (0, 1)").join(chosen, "doc_id", "left_semi").select("text", "toxic")
    rows = materialize(rows, "toxicity-training")  # read four times below; the joins run once
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"\p{L}+"), F.lit(0)))
    stems = F.array_distinct(F.transform(F.filter(words, lambda w: F.length(w) > STEM), lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*"))))
    terms = rows.select("toxic", F.explode(F.concat(words, stems)).alias("term"))
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    size = rows.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    n_toxic, n_clean = float(size["toxic"] or 0), float(size["clean"] or 0)
    share = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    if not n_toxic or not n_clean:
        return ToxicityModel({}, offset=math.log(share / (1 - share)))
    # Only terms over-represented in toxic documents can score, and three documents are the least evidence.
    strong = counts.where((F.col("toxic") >= 3) & (F.col("toxic") * n_clean > 2 * F.col("clean") * n_toxic))
    table = strong.orderBy("term").toPandas()  # max_documents documents hold no more of them
    scored = term_scores(table, n_toxic, n_clean) if len(table) else {}
    if not scored:
        return ToxicityModel({}, offset=math.log(share / (1 - share)))
    clean = dict(zip(table["term"], table["clean"].astype(float), strict=True))
    model = ToxicityModel(scored)
    runs = _best_runs(rows.where("toxic = 0"), model).toPandas()  # max_documents rows at most
    words, best = runs["words"].to_numpy(float), runs["best"].to_numpy(float)
    # Half a sighting stands for none.
    model.rate = _extreme_value_rate(scored, {t: (clean[t] + 0.5 / len(scored)) / max(words.sum(), 1) for t in scored}, model.drift)
    # The best run of n clean words stays under x with probability exp(-K n exp(-rate x)); this K is the likeliest.
    model.scale = max((words > 0).sum(), 1) / max((words * np.exp(-model.rate * best)).sum(), 1e-9)
    sample = score_texts(rows, model).select("toxic", "toxic_evidence").toPandas()  # max_documents rows at most
    model.slope, model.offset = _logistic(np.log1p(sample["toxic_evidence"].to_numpy(float)), sample["toxic"].to_numpy(float))
    return model
