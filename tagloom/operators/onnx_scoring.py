"""Running a user's exported ONNX model over an encoded corpus, and pooling its outputs.

The model file is shipped to every executor with ``addFile``; each task opens
one inference session (one intra-op thread, since tasks already fill the
cores) and feeds its Arrow batches through it in slices. Only the inputs the
model declares are fed, in the integer width it declares. Each slice is cut
to its longest attention span (dynamic padding) unless the model has a fixed
sequence length; a model with a fixed batch dimension is fed one row at a
time. The work is narrow: no shuffle, and nothing passes through the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENCODED_INPUTS = ("input_ids", "attention_mask", "token_type_ids")

_NUMPY_OF_ONNX = {"tensor(int64)": np.int64, "tensor(int32)": np.int32}


def _matrix(col: pa.Array, n: int) -> np.ndarray:
    flat = col.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(n, -1) if n else flat.reshape(0, 0)


def _list_of_vectors(m: np.ndarray) -> pa.Array:
    n, d = m.shape
    offsets = pa.array(np.arange(0, (n + 1) * d, d, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(m.astype(np.float64).ravel()))


def _list_of_matrices(ms: list[np.ndarray]) -> pa.Array:
    outer = np.zeros(len(ms) + 1, dtype=np.int32)
    inner_sizes, values = [], []
    for i, m in enumerate(ms):
        outer[i + 1] = outer[i] + m.shape[0]
        inner_sizes.extend([m.shape[1]] * m.shape[0])
        values.append(m.astype(np.float64).ravel())
    inner_offsets = np.concatenate([[0], np.cumsum(inner_sizes)]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0)
    inner = pa.ListArray.from_arrays(pa.array(inner_offsets), pa.array(flat))
    return pa.ListArray.from_arrays(pa.array(outer), inner)


def score_onnx(
    encoded: DataFrame,
    model_path: str,
    key_cols: Sequence[str] = ("post_id",),
    output: str = "logits",
    out_col: str | None = None,
    batch_size: int = 64,
    providers: Sequence[str] = ("CPUExecutionProvider",),
) -> DataFrame:
    """Append the model's output to each encoded row: ``key_cols, <out_col>``.

    ``encoded`` holds ``input_ids`` and ``attention_mask`` (and optionally
    ``token_type_ids``) as fixed-length int arrays, as ``tokenize`` makes them.
    The file travels by ``addFile``, which names files by their base name:
    within one session, two different models need different file names.
    ``output`` chooses what is kept of the model's first output:

    - ``logits``: a rank-2 output ``[batch, K]`` as ``array<double>``.
    - ``first_token``: the first position of a rank-3 output
      ``[batch, tokens, D]`` (a sentence vector from a bare encoder), or a
      rank-2 output as it is.
    - ``hidden``: the rank-3 output cut to each row's attention span, as
      ``array<array<double>>`` (one vector per token).
    """
    if output not in ("logits", "first_token", "hidden"):
        raise ValueError("output must be 'logits', 'first_token' or 'hidden'")
    out_col = out_col or {"logits": "logits", "first_token": "vec", "hidden": "hidden"}[output]
    spark = encoded.sparkSession
    spark.sparkContext.addFile(model_path)
    file_name = os.path.basename(model_path)
    keys = list(key_cols)
    present = [c for c in ENCODED_INPUTS if c in encoded.columns]
    src = encoded.select(*keys, *present)
    key_fields = [f"{f.name} {f.dataType.simpleString()}" for f in src.schema.fields if f.name in keys]
    out_type = "array<array<double>>" if output == "hidden" else "array<double>"
    schema = ", ".join([*key_fields, f"{out_col} {out_type}"])
    prov = list(providers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import onnxruntime as ort

        opts = ort.SessionOptions()
        opts.intra_op_num_threads = 1
        opts.inter_op_num_threads = 1
        sess = ort.InferenceSession(SparkFiles.get(file_name), opts, providers=prov)
        declared = sess.get_inputs()
        unknown = [i.name for i in declared if i.name not in ENCODED_INPUTS]
        if unknown:
            raise ValueError(f"model expects inputs this operator cannot supply: {unknown}")
        fixed_batch = isinstance(declared[0].shape[0], int)
        fixed_len = len(declared[0].shape) > 1 and isinstance(declared[0].shape[1], int)
        step = 1 if fixed_batch else batch_size
        for batch in batches:
            n = batch.num_rows
            cols = {c: _matrix(batch.column(c), n) for c in present}
            mask = cols["attention_mask"]
            spans = mask.sum(axis=1).astype(int)
            results = []
            for lo in range(0, n, step):
                hi = min(n, lo + step)
                width = mask.shape[1] if fixed_len else max(1, int(spans[lo:hi].max()))
                feed = {}
                for inp in declared:
                    src_m = cols.get(inp.name)
                    if src_m is None:
                        src_m = np.zeros_like(cols["input_ids"])
                    feed[inp.name] = src_m[lo:hi, :width].astype(_NUMPY_OF_ONNX.get(inp.type, np.int64))
                out = np.asarray(sess.run(None, feed)[0])
                if output == "logits":
                    if out.ndim != 2:
                        raise ValueError(f"expected logits of rank 2, got shape {out.shape}")
                    results.append(out)
                elif output == "first_token":
                    results.append(out[:, 0, :] if out.ndim == 3 else out)
                else:
                    if out.ndim != 3:
                        raise ValueError(f"expected hidden states of rank 3, got shape {out.shape}")
                    results.extend(out[i, : max(1, spans[lo + i])] for i in range(hi - lo))
            if output == "hidden":
                scored = _list_of_matrices(results)
            else:
                scored = _list_of_vectors(np.concatenate(results) if results else np.zeros((0, 0)))
            arrays = [batch.column(k) for k in keys] + [scored]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keys, out_col])

    return src.mapInArrow(run, schema)


def first_token(hidden: Column | str) -> Column:
    """The first token's vector of a per-token hidden-state column."""
    h = F.col(hidden) if isinstance(hidden, str) else hidden
    return F.try_element_at(h, F.lit(1))


def segment_means(vec: Column | str, bounds: Sequence[int] = (100, 200)) -> Column:
    """Means of a vector over the slices ``[0, b1), [b1, b2), ..., [bn, end)``.

    An empty slice gives null. All in JVM array functions.
    """
    v = F.col(vec) if isinstance(vec, str) else vec
    edges = [0, *bounds]
    parts = []
    for i, lo in enumerate(edges):
        length = (F.lit(edges[i + 1] - lo) if i + 1 < len(edges) else F.size(v) - lo)
        piece = F.slice(v, F.lit(lo + 1), F.greatest(length, F.lit(0)))
        total = F.aggregate(piece, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
        parts.append(F.when(F.size(piece) > 0, total / F.size(piece)))
    return F.array(*parts)


def pool_segments(df: DataFrame, hidden_col: str = "hidden", bounds: Sequence[int] = (100, 200)) -> DataFrame:
    """Append ``first_token`` (the first position's vector) and ``segments`` (its slice means)."""
    out = df.withColumn("first_token", first_token(hidden_col))
    return out.withColumn("segments", segment_means("first_token", bounds))
