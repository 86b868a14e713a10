"""Word-piece encoding against a naive encoder, on rows built here, and the token profile."""

from __future__ import annotations

import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from tagloom.functions.wordpiece import CJK_RANGES, WordPiece, word_pattern
from tagloom.operators.tokenize import token_profile, tokenize
from tagloom.plans import tokens

from .conftest import tables_dir

VOCAB = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]", "the", "好", "un", "##aff", "##able", "aff", "!", "##s", "a"]


def naive_encode(text: str, vocab: list[str], max_tokens: int) -> list[int]:
    """Straightforward reading of the rules: try every prefix from the longest down."""
    ids = {t: i for i, t in enumerate(vocab)}

    def cjk(c):
        return "一" <= c <= "鿿" or "㐀" <= c <= "䶿"

    def punct(c):
        return (not c.isalnum() and c.isascii() and c.isprintable() and c != " ") or unicodedata.category(c)[0] == "P"

    words = []
    for chunk in text.lower().split():
        cur = ""
        for c in chunk:
            if cjk(c) or punct(c):
                words += [cur] if cur else []
                words.append(c)
                cur = ""
            else:
                cur += c
        words += [cur] if cur else []
    pieces = []
    for w in words:
        out, rest, first = [], w, True
        while rest:
            for end in range(len(rest), 0, -1):
                cand = rest[:end] if first else "##" + rest[:end]
                if cand in ids:
                    out.append(ids[cand])
                    rest, first = rest[end:], False
                    break
            else:
                out = [ids["[UNK]"]]
                break
        pieces += out
    body = [ids["[CLS]"], *pieces[: max_tokens - 2], ids["[SEP]"]]
    return body + [ids["[PAD]"]] * (max_tokens - len(body))


def test_worked_example():
    wp = WordPiece({"[PAD]": 0, "[UNK]": 1, "[CLS]": 2, "[SEP]": 3, "the": 4, "好": 5})
    ids, counts = wp.encode(["好好 the zz", "", "the"])
    assert ids.tolist() == [5, 5, 4, 1, 4] and counts.tolist() == [4, 0, 1]


def test_random_vocabularies_match_naive():
    # Made-up pieces over three letters, so that long matches often fail late.
    rng = random.Random(1)
    word = lambda n: "".join(rng.choices("abc", weights=(6, 2, 1), k=rng.randint(1, n)))
    for _ in range(60):
        pieces = {rng.choice(["", "##"]) + word(6) for _ in range(rng.randint(1, 25))}
        vocab = [*VOCAB[:5], *sorted(pieces)]
        texts = [" ".join(word(14) for _ in range(rng.randint(0, 12))) for _ in range(20)]
        ids, counts = WordPiece({t: i for i, t in enumerate(vocab)}).encode(texts)
        want = [[i for i in naive_encode(t, vocab, 400) if i not in (0, 2, 3)] for t in texts]
        assert counts.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])


def test_every_character_splits_as_the_rules_say():
    text = " ".join(f"a{chr(c)}b" for c in range(0x30000) if not 0xD800 <= c < 0xE000)
    want = []
    for chunk in text.lower().split():
        word = ""
        for c in chunk:
            symbol = c.isascii() and c.isprintable() and not c.isalnum()
            if symbol or unicodedata.category(c)[0] == "P" or any(a <= ord(c) <= b for a, b in CJK_RANGES):
                want += [word, c]
                word = ""
            else:
                word += c
        want.append(word)
    assert word_pattern().findall(text.lower()) == [w for w in want if w]


# Made-up texts for the test; they cover case, punctuation, CJK, unknown
# words, emoji, a zero-width space, empty and null texts, and truncation.
TEXTS = [
    (1, "The unaffable THE!"),
    (2, "好好 the zz"),
    (3, "unaffs!!a"),
    (4, ""),
    (5, None),
    (6, "a " * 40),
    (7, "the​the 😀 好。"),
    (8, "affable unaff"),
    (9, "   "),
]


def test_spark_encoding_matches_naive(spark):
    vocab = spark.createDataFrame(list(enumerate(VOCAB)), "token_id int, token string")
    df = spark.createDataFrame(TEXTS, "post_id long, text string")
    got = {
        r["post_id"]: r for r in tokenize(df.repartition(3), vocab, max_tokens=16, with_counts=True).collect()
    }
    assert set(got) == {k for k, _ in TEXTS}
    for k, t in TEXTS:
        want = naive_encode(t or "", VOCAB, 16)
        r = got[k]
        assert r["input_ids"] == want, (k, t)
        assert r["attention_mask"] == [1 if i < sum(x != 0 for x in want) else 0 for i in range(16)]
        assert r["token_type_ids"] == [0] * 16
    assert got[6]["n_pieces"] == 40 and got[1]["n_pieces"] == 6


def test_token_profile_on_built_rows(spark):
    vocab = spark.createDataFrame(list(enumerate(VOCAB)), "token_id int, token string")
    rows = [(k, t or "", "x" if k % 2 else None, len(t or "")) for k, t in TEXTS]
    df = spark.createDataFrame(rows, "post_id long, text string, label string, chars int")
    enc = tokenize(df, vocab, key_cols=("post_id", "label", "chars"), max_tokens=16, with_counts=True)
    got = {r["label"]: r.asDict() for r in token_profile(enc, "label", 1, 16).collect()}
    for lab in ("x", None):
        mine = [(k, t or "") for k, t in TEXTS if (k % 2 == 1) == (lab == "x")]
        ids = [naive_encode(t, VOCAB, 16) for _, t in mine]
        toks = sum(sum(1 for x in i if x != 0) for i in ids)
        unk = sum(i.count(1) for i in ids)
        assert got[lab]["posts"] == len(mine)
        assert got[lab]["chars"] == sum(len(t) for _, t in mine)
        assert got[lab]["tokens"] == toks and got[lab]["unk"] == unk
        assert got[lab]["unk_share"] == pytest.approx(unk / toks)
    assert got["x"]["truncated"] == 0 and got[None]["truncated"] == 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_posts_encoding_is_complete(spark, scale):
    d = tables_dir(scale)
    enc = tokens.encoded_posts(spark, d)
    p = spark.read.parquet(f"{d}/posts.parquet")
    n = p.filter(F.coalesce("content", "text").isNotNull()).select("post_id").distinct().count()
    assert enc.count() == n
    assert enc.filter(F.size("input_ids") != 128).count() == 0
    stats = tokens.token_stats(spark, d).collect()
    assert sum(r["posts"] for r in stats) == n
    assert all(0.0 <= r["unk_share"] <= 1.0 for r in stats)
