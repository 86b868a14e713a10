"""Linear softmax classifiers over a vector column, trained on Spark.

Plain and class-weighted cross-entropy use MLlib's multinomial logistic
regression. Losses MLlib lacks (focal loss, cross-entropy of logits plus a
fixed bias) and warm starts use a gradient job: every pass, each partition sums
its loss and gradient with numpy over Arrow batches (no per-row conversion), and
the executors add these sums up. Spark's driver receives one gradient per pass,
however many tasks there were, and takes the L-BFGS step.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


MODEL_SCHEMA = (
    "labels array<string>, label2id map<string,int>, weights array<array<double>>, "
    "intercept array<double>, bias array<double>, info string"
)


@dataclass
class LinearModel:
    """Coefficients of a K-class linear softmax model over D features."""

    labels: list[str]
    weights: np.ndarray  # K x D
    intercept: np.ndarray  # K
    bias: np.ndarray | None = None  # K, added to the logits at prediction time
    info: dict = field(default_factory=dict)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        row = {
            "labels": list(self.labels),
            "label2id": {lab: i for i, lab in enumerate(self.labels)},
            "weights": [[float(v) for v in r] for r in self.weights],
            "intercept": [float(v) for v in self.intercept],
            "bias": None if self.bias is None else [float(v) for v in self.bias],
            "info": json.dumps(self.info, sort_keys=True),
        }
        return spark.createDataFrame([row], MODEL_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """One JSON row: label list and map, weights, intercept, bias and training info."""
        self.to_frame(spark).coalesce(1).write.mode("error").option("ignoreNullFields", "false").json(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> LinearModel:
        r = spark.read.schema(MODEL_SCHEMA).json(path).first()
        return LinearModel(
            labels=list(r["labels"]),
            weights=np.array(r["weights"], dtype=float),
            intercept=np.array(r["intercept"], dtype=float),
            bias=None if r["bias"] is None else np.array(r["bias"], dtype=float),
            info=json.loads(r["info"]),
        )

    def logits(self, df: DataFrame, x: str = "x", out: str = "logits", with_bias: bool = True) -> DataFrame:
        """Append ``x W^T + b (+ bias)`` as an array column, computed in the JVM."""
        w = F.array(*[F.array(*[F.lit(float(v)) for v in r]) for r in self.weights])
        b = self.intercept + (self.bias if (with_bias and self.bias is not None) else 0.0)
        bb = F.array(*[F.lit(float(v)) for v in b])
        z = F.zip_with(
            w, bb, lambda wr, bk: F.aggregate(F.zip_with(wr, F.col(x), lambda a, c: a * c), bk, lambda s, v: s + v)
        )
        return df.withColumn(out, z)

    def predict(self, df: DataFrame, x: str = "x", out: str = "pred_label", with_bias: bool = True) -> DataFrame:
        z = self.logits(df, x, "_z", with_bias)
        idx = F.array_position(F.col("_z"), F.array_max("_z"))
        names = F.array(*[F.lit(lab) for lab in self.labels])
        return z.withColumn(out, F.try_element_at(names, idx.cast("int"))).drop("_z")


def _softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def _partial_gradient(params: dict):
    """Per-partition sums for the current coefficients: the gradient by place, then loss and weight."""
    W = np.asarray(params["W"])
    b = np.asarray(params["b"])
    loss_kind = params["loss"]
    alpha = np.asarray(params["alpha"]) if params.get("alpha") is not None else None
    gamma = float(params.get("gamma", 2.0))
    shift = np.asarray(params["shift"]) if params.get("shift") is not None else 0.0
    K, D = W.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gW = np.zeros((K, D))
        gb = np.zeros(K)
        loss = 0.0
        wsum = 0.0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            X = batch.column("x").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(n, D)
            y = batch.column("y").to_numpy(zero_copy_only=False).astype(int)
            w = batch.column("w").to_numpy(zero_copy_only=False).astype(float)
            z = X @ W.T + b + shift
            p = _softmax(z)
            onehot = np.zeros_like(p)
            onehot[np.arange(n), y] = 1.0
            py = p[np.arange(n), y]
            ce = -np.log(np.clip(py, 1e-300, None))
            if loss_kind == "focal":
                pt = np.clip(py, 1e-6, 1.0)
                a = alpha[y]
                row_loss = a * (1 - pt) ** gamma * ce
                # Below the clip the focusing factor is constant, and the cross-entropy still teaches.
                focus = np.where(py < 1e-6, 0.0, gamma * (1 - pt) ** (gamma - 1) * pt * ce)
                scale = a * (focus + (1 - pt) ** gamma)
                g = (p - onehot) * scale[:, None]
            else:
                row_loss = ce
                g = p - onehot
            g = g * w[:, None]
            gW += g.T @ X
            gb += g.sum(axis=0)
            loss += float((row_loss * w).sum())
            wsum += float(w.sum())
        sums = np.concatenate([np.column_stack([gW, gb]).ravel(), [loss, wsum]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["place", "total"])

    return run


def loss_and_gradient(train: DataFrame, W: np.ndarray, b: np.ndarray, **loss) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean loss and its gradient over ``train`` (columns ``x, y, w``); one distributed pass.

    The sums of all tasks are added place by place on the executors.
    """
    params = {"W": W.tolist(), "b": b.tolist(), **loss}
    if params.get("alpha") is not None:
        params["alpha"] = list(params["alpha"])
    if params.get("shift") is not None:
        params["shift"] = list(params["shift"])
    rows = train.select(F.col("x").cast("array<double>").alias("x"), F.col("y").cast("int").alias("y"),
                        F.col("w").cast("double").alias("w"))
    parts = rows.mapInArrow(_partial_gradient(params), "place long, total double")
    sums = parts.groupBy("place").agg(F.sum("total").alias("total")).toPandas().sort_values("place")["total"].to_numpy()
    K, D = W.shape
    if not len(sums):
        return 0.0, np.zeros((K, D)), np.zeros(K)
    gradient, (loss_sum, wsum) = sums[:-2].reshape(K, D + 1), sums[-2:]
    wsum = max(wsum, 1e-12)
    return loss_sum / wsum, gradient[:, :D] / wsum, gradient[:, D] / wsum


def _downhill(slope: np.ndarray, moves: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The L-BFGS step from the last moves and what each did to the slope; without any, one of length 1."""
    if not moves:
        return slope / max(np.linalg.norm(slope), 1e-12)
    step, shares = slope.copy(), []
    for move, change in reversed(moves):
        shares.append((move * step).sum() / (move * change).sum())
        step -= shares[-1] * change
    move, change = moves[-1]
    step *= (move * change).sum() / (change * change).sum()
    for (move, change), share in zip(moves, reversed(shares)):
        step += (share - (change * step).sum() / (move * change).sum()) * move
    return step


def fit_lbfgs(
    rows: DataFrame, init: tuple[np.ndarray, np.ndarray], max_iter: int = 20, tol: float = 1e-7, memory: int = 10, **loss
) -> tuple[np.ndarray, np.ndarray, list[float]]:
    """Lowers the mean ``loss`` from the coefficients ``init``; also returns its value after each step.

    ``rows`` holds ``x, y, w`` and is kept in memory meanwhile, as every pass
    reads it. A step is halved until it lowers the loss enough. Stops after
    ``max_iter`` steps, or when one gains less than ``tol``.
    """

    def look(at: np.ndarray) -> tuple[float, np.ndarray]:
        value, gW, gb = loss_and_gradient(rows, at[:, :-1], at[:, -1], **loss)
        return value, np.column_stack([gW, gb])

    rows = rows.persist()
    at = np.column_stack(init)
    value, slope = look(at)
    history, moves = [value], []
    for _ in range(max_iter):
        step, rate = _downhill(slope, moves), 1.0
        gain = (slope * step).sum()
        new_value, new_slope = look(at - step)
        while new_value > value - 1e-4 * rate * gain and rate > 1e-6:
            rate /= 2
            new_value, new_slope = look(at - rate * step)
        if new_value >= value:
            break
        move, change = -rate * step, new_slope - slope
        if (move * change).sum() > 1e-12:  # focal loss is not convex everywhere
            moves = [*moves, (move, change)][-memory:]
        gained, at, value, slope = value - new_value, at + move, new_value, new_slope
        history.append(value)
        if gained < tol:
            break
    rows.unpersist()
    return at[:, :-1], at[:, -1], history


def fit_mllib(train: DataFrame, K: int, weight_col: str | None = None, max_iter: int = 100):
    """Multinomial logistic regression (L-BFGS, no penalty) on ``x`` (array) and ``y`` (index)."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    data = train.select(array_to_vector("x").alias("features"), F.col("y").cast("double").alias("label"), "w")
    lr = LogisticRegression(
        family="multinomial", maxIter=max_iter, regParam=0.0, standardization=True, tol=1e-6
    )
    if weight_col:
        lr = lr.setWeightCol(weight_col)
    model = lr.fit(data)
    W = model.coefficientMatrix.toArray()
    b = model.interceptVector.toArray()
    if W.shape[0] != K:
        raise ValueError(f"expected {K} classes, fitted {W.shape[0]}")
    return W, b
