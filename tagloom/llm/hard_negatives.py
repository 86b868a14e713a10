"""Hard negatives: rows of another label that are nearly as close to an anchor as the best of its own label.

Exact maximum inner products in the manner of LEMP. Rows are sorted by length and searched a bucket
at a time. A bucket whose longest row cannot reach an anchor's least useful score is passed over.
Elsewhere the score bounds the angle, and so the range in which each coordinate must lie: the lists
of rows sorted by the anchor's largest coordinates give the candidates, and only those get a score.
Where the ranges hold too many rows to spare any work, all rows of the bucket get one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.session import fresh_output_dir, materialize

BUCKET = 8192  # most rows searched at a time
BLOCK = 16_384  # anchors sent to the tasks at a time, about
CHUNK = 512  # anchors scored at a time
FOCUS = 4  # coordinates whose ranges an anchor's candidates must lie in
FEW = 0.1  # share of a bucket up to which candidates are scored one by one
LONGEST = 2.0**28
NEVER = 2**62  # above any score
_FOUND = "anchor_id long, slot int, id long, score long"
_FOUND_ARROW = pa.schema([("anchor_id", pa.int64()), ("slot", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])


def whole_vectors(rows: DataFrame, id: str, label: str, vector: str, scale: int = 256) -> DataFrame:
    """``id, label, x, length``: vectors in whole numbers, ``floor(scale * component)``.

    Rows with a null id or label, or a null, infinite or missing component,
    take no part, nor do vectors longer than LONGEST, whose scores may not fit
    a long. Of rows with the same id, the least by label and vector counts.
    """
    whole = F.transform(F.col(vector), lambda v: F.floor(v.cast("double") * scale).cast("double"))
    bad = F.exists(F.col(vector), lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    good = rows.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~bad)
    one = good.groupBy(F.col(id).cast("long").alias("id")).agg(F.min(F.struct(F.col(label).cast("long").alias("label"), whole.alias("x"))).alias("row"))
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v))
    return one.select("id", "row.label", "row.x").withColumn("length", length).where(F.col("length") <= LONGEST)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), sizes.max(initial=0)), vectors.type.value_type.to_pandas_dtype())
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _scores(a: np.ndarray, b: np.ndarray, bound: float) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b`` as whole numbers; none exceeds ``bound``."""
    n = min(a.shape[1], b.shape[1])
    a, b = a[:, :n], b[:, :n]
    if bound < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _unit(x: np.ndarray, length: np.ndarray) -> np.ndarray:
    return x / np.where(length > 0, length, 1.0)[:, None]


class Bucket:
    """Rows of similar length, with the order of the rows by each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        self.ids, self.labels, self.x = ids, labels, x
        lengths = np.sqrt((x * x).sum(axis=1))
        self.longest = lengths.max(initial=0.0)
        self.unit = _unit(x, lengths)
        self.order = np.argsort(self.unit, axis=0).T

    def candidates(self, anchors: np.ndarray, length: np.ndarray, least: np.ndarray) -> dict[int, np.ndarray]:
        """For those anchors that few rows can score ``least`` with: these rows, and perhaps some more."""
        if not self.x.shape[1] or not anchors.shape[1]:
            return {}
        unit = _unit(anchors, length)[:, : self.x.shape[1]]
        focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
        centre = np.arccos(np.take_along_axis(unit, focus, 1).clip(-1, 1))
        spread = np.arccos((least / np.maximum(length * self.longest, 1e-300)).clip(-1, 1))[:, None]
        low = np.cos(np.minimum(centre + spread, np.pi)) - 1e-9
        high = np.cos(np.maximum(centre - spread, 0)) + 1e-9
        start, stop = np.zeros(focus.shape, int), np.zeros(focus.shape, int)
        for f in np.unique(focus):
            at, values = focus == f, self.unit[self.order[f], f]
            start[at], stop[at] = np.searchsorted(values, low[at]), np.searchsorted(values, high[at], "right")
        found = {}
        # A score of zero or less says nothing of the angle to shorter rows.
        for a in np.flatnonzero(((stop - start).min(axis=1) <= FEW * len(self.ids)) & (least > 0)):
            first = np.argmin(stop[a] - start[a])
            rows = self.order[focus[a, first]][start[a, first] : stop[a, first]]
            for f, lo, hi in zip(focus[a], low[a], high[a]):
                rows = rows[(self.unit[rows, f] >= lo) & (self.unit[rows, f] <= hi)]
            found[a] = rows
        return found


@dataclass
class Anchors:
    """Anchors with windows of scores, and the best rows found so far in each window."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    low: np.ndarray  # anchors by windows
    high: np.ndarray
    top: int  # rows wanted in each window
    same: bool  # whether rows must have the anchor's label, or another

    def __post_init__(self):
        self.length = np.sqrt((self.x * self.x).sum(axis=1))
        self.least = self.low.min(axis=1, initial=NEVER)
        self.found = np.zeros((3, 0), np.int64)  # window, score, id

    def search(self, bucket: Bucket) -> None:
        near = np.flatnonzero(self.least <= self.length * bucket.longest * (1 + 1e-12))
        for at in range(0, len(near), CHUNK):
            self._search(bucket, near[at : at + CHUNK])

    def _search(self, bucket: Bucket, some: np.ndarray) -> None:
        bound = self.length[some].max() * bucket.longest
        few = bucket.candidates(self.x[some], self.length[some], self.least[some])
        pairs = [(np.full(len(rows), some[a]), rows, _scores(self.x[some[a]][None], bucket.x[rows], bound)[0]) for a, rows in few.items()]
        rest = np.delete(some, list(few))
        if len(rest):
            scores = _scores(self.x[rest], bucket.x, bound)
            a, rows = np.nonzero((scores >= self.least[rest][:, None]) & ((self.labels[rest][:, None] == bucket.labels) == self.same))
            pairs.append((rest[a], rows, scores[a, rows]))
        a, rows, score = map(np.concatenate, zip(*pairs))
        fit = ((self.labels[a] == bucket.labels[rows]) == self.same) & (self.ids[a] != bucket.ids[rows])
        a, rows, score = a[fit], rows[fit], score[fit]
        found, n = [self.found], self.low.shape[1]
        for i in range(n):
            fit = (self.low[a, i] <= score) & (score <= self.high[a, i])
            found.append(np.stack([a[fit] * n + i, score[fit], bucket.ids[rows[fit]]]))
        self._keep_best(np.concatenate(found, axis=1))

    def _keep_best(self, found: np.ndarray) -> None:
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, place < self.top]
        full = found[:, place == self.top - 1]
        least = self.low.copy()
        least.ravel()[full[0]] = full[1]
        self.least = least.min(axis=1, initial=NEVER)


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Bucket]:
    """The rows in buckets; the first are small, so that useful scores are known early."""
    size = 64
    for batch in batches:
        ids, labels, x = batch.column("id").to_numpy(), batch.column("label").to_numpy(), _matrix(batch.column("x"))
        at = 0
        while at < len(ids):
            part = slice(at, at + size)
            yield Bucket(ids[part], labels[part], x[part])
            at, size = at + size, min(8 * size, BUCKET)


def best_in_windows(rows: DataFrame, anchors: DataFrame, top: int, same: bool) -> DataFrame:
    """``anchor_id, slot, id, score, rank``: the ``top`` rows for each of the anchors' ``windows`` of scores.

    ``rows`` and ``anchors`` come from `whole_vectors`; ``windows`` is an array
    of ``low, high``, as long for every anchor. Ties go to the smaller id. Every
    task searches its rows for one block of anchors at a time.
    """
    path = fresh_output_dir(rows.sparkSession, "best-in-windows")
    blocks = 1 + anchors.count() // BLOCK
    for i in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).select("id", "label", "x", "windows.low", "windows.high").toArrow().combine_chunks()
        if i and not block.num_rows:
            continue
        columns = {c: block.column(c).combine_chunks() for c in block.column_names}
        ids, labels = columns["id"].to_numpy(), columns["label"].to_numpy()
        x, low, high = _matrix(columns["x"]), _matrix(columns["low"]), _matrix(columns["high"])

        def search(batches, ids=ids, labels=labels, x=x, low=low, high=high):
            known = Anchors(ids, labels, x, low, high, top, same)
            for bucket in _buckets(batches):
                known.search(bucket)
            slot, score, id = known.found
            width = max(low.shape[1], 1)
            anchor, slot = slot // width, slot % width
            yield pa.RecordBatch.from_arrays([pa.array(ids[anchor]), pa.array(slot.astype(np.int32)), pa.array(id), pa.array(score)], schema=_FOUND_ARROW)

        rows.select("id", "label", "x").mapInArrow(search, _FOUND).write.mode("append").parquet(path)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))
    return rows.sparkSession.read.schema(_FOUND).parquet(path).withColumn("rank", rank).where(F.col("rank") <= top)


def mine_hard_negatives(rows: DataFrame, anchor: Callable[[Column], Column], id: str, label: str, vector: str, positives: int = 5, negatives: int = 5, share: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    For each row whose id meets the condition ``anchor``, its
    ``positives`` best rows of the same label; for each of those, the best
    ``negatives`` rows of other labels that score at least ``share`` percent of
    the positive and no more than it. `whole_vectors` says which rows take part.
    """
    prepared = materialize(whole_vectors(rows, id, label, vector), "whole-vectors")
    parts = 1 + prepared.count() // BUCKET
    prepared = materialize(prepared.repartitionByRange(parts, F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id"), "vectors-by-length")
    anchors = materialize(prepared.where(anchor(F.col("id"))), "anchors")

    window = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    any_score = anchors.withColumn("windows", F.array(window(F.lit(-NEVER), F.lit(NEVER))))
    best = materialize(best_in_windows(prepared, any_score, positives, same=True).select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # No score lies between a negative one and a share of it.
    least = F.when(F.col("positive_score") >= 0, F.expr(f"(positive_score * {share} + 99) div 100")).otherwise(NEVER)
    below = best.select("anchor_id", F.struct("slot", window(least, F.col("positive_score")).alias("window")).alias("positive"))
    below = below.groupBy("anchor_id").agg(F.transform(F.sort_array(F.collect_list("positive")), lambda p: p["window"]).alias("windows"))
    # Anchors with fewer positives get empty windows instead.
    empty = F.array_repeat(window(F.lit(NEVER), F.lit(-NEVER)), F.lit(positives) - F.size("windows"))
    ranged = anchors.join(below.select(F.col("anchor_id").alias("id"), F.concat("windows", empty).alias("windows")), "id")
    found = best_in_windows(prepared, materialize(ranged, "anchors-with-positives"), negatives, same=False)
    return found.join(best, ["anchor_id", "slot"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
