"""Encoding a text column into fixed-length word-piece ids on the executors.

The vocabulary is a model artifact of bounded size: it is collected once,
checked against a size limit and broadcast. Each task encodes its Arrow
batches with the word-piece helper and emits the id, mask and type-id arrays
as Arrow list columns; there is no shuffle, so the work grows linearly with
the corpus and spreads over every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.wordpiece import WordPiece

# Vocabularies above this many entries are refused rather than broadcast.
VOCAB_MAX_ROWS = 2_000_000


def load_vocab(vocab: DataFrame, token_col: str = "token", id_col: str = "token_id") -> dict[str, int]:
    """The ``token -> id`` map of a vocabulary table, after a size check."""
    rows = vocab.select(token_col, id_col).limit(VOCAB_MAX_ROWS + 1).collect()
    if len(rows) > VOCAB_MAX_ROWS:
        raise ValueError(f"vocabulary has more than {VOCAB_MAX_ROWS} entries")
    return {r[0]: int(r[1]) for r in rows}


def _list_column(matrix: np.ndarray) -> pa.Array:
    n, width = matrix.shape
    offsets = pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), type=pa.int32()))


def tokenize(
    df: DataFrame,
    vocab: DataFrame,
    text_col: str = "text",
    key_cols: tuple[str, ...] = ("post_id",),
    max_tokens: int = 128,
    with_counts: bool = False,
) -> DataFrame:
    """``key_cols, input_ids, attention_mask, token_type_ids`` (and ``n_pieces`` on request).

    Every array has ``max_tokens`` entries: ``[CLS]``, the text's pieces cut
    to ``max_tokens - 2``, ``[SEP]``, then ``[PAD]``. ``attention_mask`` is 1
    on non-padding positions; ``token_type_ids`` are 0. A null text encodes
    like an empty one. ``n_pieces`` counts the pieces before the cut, so
    ``n_pieces > max_tokens - 2`` marks a truncated text.
    """
    if max_tokens < 2:
        raise ValueError("max_tokens must leave room for [CLS] and [SEP]")
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(load_vocab(vocab))
    keys = list(key_cols)
    src = df.select(*keys, F.col(text_col).alias("_text"))
    key_fields = [f for f in src.schema.fields if f.name in keys]
    out_fields = [f"{f.name} {f.dataType.simpleString()}" for f in key_fields]
    out_fields += ["input_ids array<int>", "attention_mask array<int>", "token_type_ids array<int>"]
    if with_counts:
        out_fields.append("n_pieces int")
    schema = ", ".join(out_fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wp = WordPiece(shared.value)
        for batch in batches:
            texts = batch.column("_text").to_pylist()
            pieces, counts = wp.encode([t or "" for t in texts])
            row = np.repeat(np.arange(len(texts)), counts)
            place = np.arange(len(pieces)) - np.repeat(np.cumsum(counts) - counts, counts)
            kept = place < max_tokens - 2
            used = np.minimum(counts, max_tokens - 2) + 2
            ids = np.full((len(texts), max_tokens), wp.pad, dtype=np.int32)
            ids[:, 0] = wp.cls
            ids[row[kept], place[kept] + 1] = pieces[kept]
            ids[np.arange(len(texts)), used - 1] = wp.sep
            mask = (np.arange(max_tokens) < used[:, None]).astype(np.int32)
            cols = [batch.column(k) for k in keys]
            cols += [_list_column(ids), _list_column(mask), _list_column(np.zeros_like(ids))]
            names = [*keys, "input_ids", "attention_mask", "token_type_ids"]
            if with_counts:
                cols.append(pa.array(counts.astype(np.int32)))
                names.append("n_pieces")
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return src.mapInArrow(encode, schema)


def token_profile(encoded: DataFrame, by: str, unk_id: int, max_tokens: int, chars_col: str = "chars") -> DataFrame:
    """Per group of ``by``: ``posts, chars, tokens, unk, unk_share, truncated``.

    ``encoded`` is ``tokenize`` output with ``n_pieces`` and a per-text
    character count ``chars_col``. Tokens are attention-mask ones (special
    tokens included), ``unk`` counts unknown ids. One hash aggregate,
    combined map-side.
    """
    unk = F.size(F.filter("input_ids", lambda x: x == F.lit(unk_id)))
    tokens = F.aggregate("attention_mask", F.lit(0).cast("long"), lambda acc, m: acc + m)
    agg = encoded.groupBy(by).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(chars_col).cast("long").alias("chars"),
        F.sum(tokens).cast("long").alias("tokens"),
        F.sum(unk).cast("long").alias("unk"),
        F.count_if(F.col("n_pieces") > max_tokens - 2).alias("truncated"),
    )
    share = F.coalesce(F.try_divide(F.col("unk"), F.col("tokens")), F.lit(0.0)).cast("double")
    return agg.select(by, "posts", "chars", "tokens", "unk", share.alias("unk_share"), "truncated")
