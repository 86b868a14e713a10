"""Counts equal the library's on real words and on made-up odd texts."""

from __future__ import annotations

import os
import random

from sentencepiece import SentencePieceProcessor

from tagloom.llm import piece_counts as pc


def test_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng, library = random.Random(9), SentencePieceProcessor(model_file=path)
    bits = [" ", "  ", "\n", "\t", "the", "ing", "aa", "</s>", "<unk>", "▁", "é", "日本", "🙂", "　", "0", "=====", "ab.", "\x00", "ation"]
    texts = ["", " ", "   ", "a" * 3000, " ab  " * 50, *("".join(rng.choice(bits) for _ in range(rng.choice([1, 4, 30, 600]))) for _ in range(300))]
    df = spark.createDataFrame([(t, "x") for t in [None, *texts]], "text string, n_tokens string")
    got = pc.count_pieces(df, path).collect()
    assert [r["n_tokens"] for r in got] == [len(library.encode(r["text"] or "")) for r in got]
    assert pc.count_pieces(df.limit(0), path).count() == 0


def test_texts_without_spaces():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng, library = random.Random(4), SentencePieceProcessor(model_file=path)
    vocabulary = pc.PieceVocabulary(open(path, "rb").read())
    alphabets = ["ab", "etaoinshrdlu", "日本語の人はいる大国", "ACGT", "0123456789abcdef", "aé🙂=\n"]
    words = ["".join(rng.choices(a, k=n)) for a in alphabets for n in (pc.LONG - 1, pc.LONG, pc.LONG + 1, 20_000)]
    words += ["a" * 100_000, "".join(rng.choices(alphabets[1], k=300_000))]
    assert pc.WordCounts(vocabulary).of_texts(words) == [len(library.encode(w)) for w in words]
