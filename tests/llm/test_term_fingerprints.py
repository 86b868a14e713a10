"""Fingerprints agree with a plain computation of shared terms."""

from __future__ import annotations

import random
from collections import Counter

from tagloom.llm import term_fingerprints as tf


def test_likeness_follows_shared_terms(spark):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(3000)]
    rows = [(i, " ".join(rng.sample(words, n)), "x") for i, n in enumerate([5, 40, 400] * 20)]
    rows += [(90, None, "x"), (91, "", "x"), (92, rows[1][1].upper(), "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    lexicon = tf.build_lexicon(df, band=(1, 0.9))
    found = {r["doc_id"]: r["fingerprint"] for r in tf.add_fingerprint(df, lexicon).collect()}
    assert found[90] == found[91] and found[92] == found[1] and len(set(found.values())) == 61
    assert tf.likeness(found[90], found[91]) == tf.likeness(found[1], found[92]) == 1.0
    for i in (1, 2, 4, 5):  # the same text with ever more other terms
        parts = rows[i][1].split()
        grades = []
        for share in (0.95, 0.5, 0.0):
            cut = int(len(parts) * share)
            other = " ".join(parts[:cut] + rng.sample(words, len(parts) - cut))
            got = tf.add_fingerprint(spark.createDataFrame([(other,)], "text string"), lexicon).first()["fingerprint"]
            grades.append(tf.likeness(found[i], got))
        assert grades[0] > grades[1] > grades[2] and grades[2] < 0.2
    assert not tf.build_lexicon(df.limit(0)).any()


def test_lexicon_holds_the_band_at_any_size(spark):
    rng = random.Random(5)
    for n in (60, 3000):  # with ever more terms that only one document has
        docs = [{f"own{i}x{k}" for k in range(20)} | {f"some{rng.randrange(2 * n)}" for _ in range(20)} | {"everywhere"} for i in range(n)]
        lexicon = tf.build_lexicon(spark.createDataFrame([(" ".join(d),) for d in docs], "text string"))
        counts = Counter(t for d in docs for t in d)
        hold = lambda terms: tf.in_lexicon(tf._terms(" ".join(terms), tf._Hashes()), lexicon)
        assert hold([t for t, c in counts.items() if 2 <= c <= 0.1 * n]).all()
        assert hold([t for t, c in counts.items() if not 2 <= c <= 0.1 * n]).mean() < 2 / tf.BITS
