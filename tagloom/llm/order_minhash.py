"""Near-duplicate documents by order MinHash.

A text's five-word shingles are labelled with their occurrence number. Each
sketch takes the few smallest under one hash function and keeps them in text
order, so two texts share it when they have the same shingles in the same
order, which follows their edit similarity. Texts that share a sketch are
candidates; their shingles are compared and their words aligned in a band.

Texts on a shared template share sketches without being alike. Where that
happens, the texts are matched again by their rarest shingles: two sets as
similar as wanted have one in common among the first few of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.llm.alignment import banded_distance
from tagloom.llm.graph import components, only_near
from tagloom.session import materialize

SHINGLE = 5
SKETCHES, ORDER = 32, 5  # at similarity 0.8, all 32 sketches of 5 differ once in 300,000 pairs
SHORT, SHORT_SKETCHES, SHORT_ORDER = 40, 12, 2  # texts of few shingles also get sketches of 2
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x100000001B3)


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the runs of SHINGLE words, or of the whole text if it is shorter."""
    n = min(SHINGLE, len(words))
    if not n:
        return np.zeros(0, np.uint64)
    w = words.astype(np.int64).view(np.uint64) * _MIX
    out = np.zeros(len(words) - n + 1, np.uint64)
    for j in range(n):
        out = (out * _BASE) ^ (w[j : len(w) - n + 1 + j])
        out *= _MIX
        out ^= out >> np.uint64(29)
    return out


def labelled(grams: np.ndarray) -> np.ndarray:
    """Shingles made distinct by their occurrence number."""
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    if new.all():
        return grams
    at = np.arange(len(grams))
    number = np.empty(len(grams), np.uint64)
    number[order] = (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64)
    return grams ^ (number * _BASE * _MIX)


def order_sketches(grams: np.ndarray, count: int, order: int) -> np.ndarray:
    """One key a hash function: its ``order`` smallest shingles, in text order."""
    seeds = (np.arange(1, count + 1, dtype=np.uint64) * _MIX) ^ np.uint64(order)
    mixed = grams[None, :] ^ seeds[:, None]
    mixed *= _MIX
    mixed ^= mixed >> np.uint64(32)
    mixed *= _BASE
    least = np.sort(np.argpartition(mixed, order - 1, axis=1)[:, :order], axis=1) if len(grams) > order else np.tile(np.arange(len(grams)), (count, 1))
    keys = seeds.copy()
    for j in range(least.shape[1]):
        keys = (keys ^ grams[least[:, j]]) * _MIX
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def sketch_words(words: np.ndarray) -> np.ndarray:
    """All keys of a text. Texts of one shingle have none: only equal texts are alike."""
    grams = shingles(words)
    if len(grams) < 2:
        return np.zeros(0, np.int64)
    grams, parts = labelled(grams), []
    if len(grams) >= SHORT * 3 // 4:  # lengths of similar texts differ by a quarter at most, so the ranges overlap
        parts.append(order_sketches(grams, SKETCHES, ORDER))
    if len(grams) <= SHORT:
        parts.append(order_sketches(grams, SHORT_SKETCHES, SHORT_ORDER))
    return np.concatenate(parts)


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shared shingles over all, or 0 where the words align worse than ``least``."""
    x, y = np.unique(shingles(a)), np.unique(shingles(b))
    if min(len(x), len(y)) < least * max(len(x), len(y)):
        return 0.0
    shared = len(np.intersect1d(x, y, assume_unique=True))
    found = shared / (len(x) + len(y) - shared)
    if found < least or banded_distance(a, b, int((1 - least) * max(len(a), len(b)) + 1e-9)) is None:
        return 0.0
    return found


@F.pandas_udf(T.ArrayType(T.LongType()))
def _sketch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for words in batches:
        yield pd.Series([sketch_words(np.asarray(w)) for w in words])


@F.pandas_udf(T.ArrayType(T.LongType()))
def _distinct_shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for words in batches:
        yield pd.Series([np.unique(shingles(np.asarray(w))).view(np.int64) for w in words])


def rare_shingle_pairs(texts: DataFrame, least: float) -> DataFrame:
    """Pairs ``a, b`` of different groups that may be similar, all similar ones among them.

    ``texts`` has ``id, component, words``. Shingles are ordered by the number
    of texts that have them. The first one that two similar texts share stands
    so early in both that enough others can follow, and what many unlike texts
    share comes late. Texts of a shingle's largest group only meet the others.
    """
    rows = texts.select("id", "component", _distinct_shingles("words").alias("grams"))
    rows = materialize(rows.select("id", "component", F.size("grams").alias("n"), F.explode("grams").alias("gram")), "shingles")
    held = rows.groupBy("gram", "component").agg(F.count("*").alias("texts")).groupBy("gram")
    held = held.agg(F.sum("texts").alias("texts"), F.count("*").alias("groups"), F.max_by("component", F.struct("texts", "component")).alias("main")).where("texts > 1")
    # Shingles of one text alone are the rarest; they only count as places.
    known = F.sort_array(F.collect_list(F.struct("texts", "gram", "groups", "main")))
    ranked = rows.join(held, "gram").groupBy("id", "component", "n").agg(known.alias("known"))
    ranked = ranked.select("id", "component", "n", (F.col("n") - F.size("known")).alias("alone"), F.posexplode("known").alias("place", "known"))
    left = F.col("n") - F.col("alone") - F.col("place")  # shingles from this one on
    early = ranked.select("id", "component", "n", left.alias("left"), "known.*").where((F.col("groups") > 1) & (F.col("left") >= least * F.col("n") - 1e-6))
    early = materialize(early.select("id", "component", "n", "left", "gram", "main"), "rare-shingles")
    x, y = early.where("component != main").alias("x"), early.alias("y")
    enough = F.least("x.left", "y.left") >= least / (1 + least) * (F.col("x.n") + F.col("y.n")) - 1e-6
    met = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") != F.col("y.component")) & enough)
    return met.select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct()


def _words(text: str, hashed):
    """The words of a text as hashes: lower case, parted by white space."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+", " "))
    return F.transform(F.filter(F.split(plain, " "), lambda w: w != ""), hashed)


def near_duplicates(docs: DataFrame, text: str = "text", least: float = 0.8) -> DataFrame:
    """``doc_id, class_id`` of every document with an id.

    Documents linked directly or through others share a class, named by its
    smallest id. Equal texts are one class from the start, empty and null ones among them.

    In each sketch's bucket every text meets the smallest id and one drawn by
    hash, first the one it shares most sketches with, then those of other
    classes. Buckets whose texts are not one class after that are gone through
    again by ``rare_shingle_pairs``.
    """
    ids = docs.where("doc_id is not null").select("doc_id", _words(text, lambda w: F.xxhash64(w)).alias("words"))
    sketched = ids.select("doc_id", F.xxhash64("words").alias("h1"), F.hash("words").alias("h2"), _sketch("words").alias("keys"))
    sketched = materialize(sketched, "sketches")
    texts = sketched.groupBy("h1", "h2").agg(F.min("doc_id").alias("id"), F.any_value("keys").alias("keys"))
    keyed = texts.select("id", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first"), F.min_by("id", F.xxhash64("id", "key")).alias("drawn"))
    met = keyed.join(hubs.where("n > 1"), "key").select("id", F.explode(F.array_distinct(F.array("first", "drawn"))).alias("hub"))
    pairs = met.where("id != hub").groupBy(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).agg(F.count("*").alias("shared"))
    pairs = materialize(pairs, "candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    words = docs.select("doc_id", _words(text, lambda w: F.hash(w)).alias("words"))
    words = only_near(words, wanted, "doc_id").join(wanted, "doc_id", "left_semi")
    # A repeated id keeps one of its texts here, the same for all its pairs.
    words = materialize(words.groupBy("doc_id").agg(F.min("words").alias("words")), "candidate-words")

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([similarity(np.asarray(a), np.asarray(b), least) for a, b in zip(left, right, strict=True)], dtype=float)

    def linked(rows: DataFrame) -> DataFrame:
        sides = rows.select("a", "b").join(words.select(F.col("doc_id").alias("a"), F.col("words").alias("left")), "a")
        sides = sides.join(words.select(F.col("doc_id").alias("b"), F.col("words").alias("right")), "b")
        return materialize(sides.select("a", "b", compare("left", "right").alias("similarity")).where(F.col("similarity") >= least), "near-links")

    best = pairs.groupBy("a").agg(F.max_by("b", F.struct("shared", -F.col("b"))).alias("b"))
    first = linked(best)
    label = first.select("a", F.col("b").alias("label"))
    others = pairs.join(best, ["a", "b"], "left_anti").join(label, "a", "left")
    others = others.join(label.select(F.col("a").alias("b"), F.col("label").alias("other")), "b", "left")
    others = others.where(F.coalesce("label", "a") != F.coalesce("other", "b"))
    links = first.union(linked(others)).select("a", "b")
    groups = materialize(components(links), "near-groups")
    # Every text of a bucket met its smallest id, so a bucket of several classes shows in a pair with that.
    side = lambda name: groups.select(F.col("id").alias(name), F.col("component").alias(f"{name}_group"))
    apart = pairs.join(side("a"), "a", "left").join(side("b"), "b", "left").where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b"))
    hub = apart.select("b").distinct()
    mixed = only_near(pairs, hub, "b").select(F.explode(F.array("a", "b")).alias("id")).distinct()
    mixed = mixed.join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    missed = rare_shingle_pairs(mixed.join(words.withColumnRenamed("doc_id", "id"), "id"), least)
    missed = linked(missed.join(pairs, ["a", "b"], "left_anti")).select("a", "b")
    ends = missed.join(side("a"), "a", "left").join(side("b"), "b", "left")
    joined = components(ends.select(F.coalesce("a_group", "a").alias("a"), F.coalesce("b_group", "b").alias("b")))
    joined = joined.select(F.col("id").alias("group"), F.col("component").alias("whole"))
    named = texts.select("h1", "h2", "id").join(groups, "id", "left")
    named = named.withColumn("group", F.coalesce("component", "id")).join(joined, "group", "left")
    named = named.select("h1", "h2", F.coalesce("whole", "group").alias("class_id"))
    return sketched.select("doc_id", "h1", "h2").join(named, ["h1", "h2"]).select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", least: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class, that with its smallest id.

    Rows without an id stay, and so do all rows that share the smallest id.
    """
    gone = near_duplicates(docs, text, least).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
