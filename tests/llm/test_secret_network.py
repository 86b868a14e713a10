"""Base findings against the plain rules, and held-out accuracy of the network."""

from __future__ import annotations

import random
import re

import numpy as np

from tagloom.llm import secret_network as sn

ALNUM = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


def _plain(text: str) -> list[tuple[int, int, int]]:
    rules = [
        (sn.ASSIGN, lambda m: len(m[2]) >= 6),
        (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    ]
    return sorted((m.start(), k, m.end()) for k, (rule, ok) in enumerate(rules) for m in rule.finditer(text) if ok(m))


def _documents(n: int) -> list[tuple]:
    """Invented texts with made-up credentials and harmless long codes."""
    rng = random.Random(12)
    code = lambda size, letters=ALNUM: "".join(rng.choice(letters) for _ in range(size))
    makers = [
        lambda: f"password = '{code(12)}'",
        lambda: f"Token:{code(5)}",
        lambda: f"token=token:{code(9)}",
        lambda: f"AKIA{code(16, ALNUM[26:])}",
        lambda: code(32, "0123456789abcdef"),
        lambda: f"order-2024-{code(9, '0123456789')}",
        lambda: f"see part_number_{code(4, '0123456789')} é",
    ]
    return [(i, " ".join(rng.choice(makers)() if rng.random() < 0.2 else code(6, "aeioust") for _ in range(60)), "x") for i in range(n)]


def test_findings(spark):
    rows = [*_documents(250), (900, None, "x"), (901, "", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    codes, labels = sn.labelled_findings(df)
    half = len(labels) // 2
    net = sn.train(codes[:half], labels[:half])
    assert np.mean((net.probability(codes[half:]) >= 0.5) == (labels[half:] == 1)) > 0.95
    for r in sn.find_secrets(df, net).collect():
        got = [(s["start"], sn.KINDS.index(s["kind"]), s["end"]) for s in r["secrets"]]
        assert got == sorted(got) and [s for s in got if s[1] < 3] == _plain(r["text"] or "")
    nothing = sn.train(*sn.labelled_findings(df.limit(0)))
    assert nothing.threshold > 1 and sn.find_secrets(df.limit(0), nothing).count() == 0


def test_secrets_unlike_the_base_findings_are_found(spark):
    # Invented texts and made-up credentials; runs of hexadecimal digits are kept from training.
    rows = _documents(400)
    df = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    net = sn.train(*sn.labelled_findings(df, kinds=("assign", "access")))
    rng = random.Random(3)
    code = lambda size, letters: "".join(rng.choice(letters) for _ in range(size))

    def share(tokens: list[str]) -> float:
        return float(np.mean([net.finds(f"it said {t} there", [(8, 8 + len(t))])[0] for t in tokens]))

    assert share([code(32, "0123456789abcdef") for _ in range(200)]) > 0.9
    assert share([code(40, "0123456789ABCDEF") for _ in range(200)]) > 0.9
    assert share([f"xkey_{code(36, ALNUM)}" for _ in range(200)]) > 0.9
    # Anywhere in a long token, and without any digit.
    words = "-".join(["plain", "words"] * 30)
    long = [(f"{words}-{code(40, ALNUM)}", True), (f"{words}-{code(40, ALNUM)}-{words}", True), (code(30, ALNUM[:52]), True), (words, False), ("internationalisation", False)]
    assert [bool(net.finds(f"it said {t} there", [(8, 8 + len(t))])[0]) for t, _ in long] == [found for _, found in long]
    assert share([f"order-2023-{code(9, '0123456789')}" for _ in range(200)]) < 0.1


def test_threshold_follows_from_all_documents(spark):
    # Invented texts and made-up credentials.
    rows = _documents(300)
    df = spark.createDataFrame(rows, "doc_id long, text string, secrets string").repartition(3)
    net = sn.train(*sn.labelled_findings(df, most_documents=60))
    settled = sn.settle(net, df, recall=0.6)
    scores = []
    for _, text, _ in rows:
        found = sn.examples(text)
        codes = sn.windows(text, [s for s, _ in found])
        scores += [p for p, (_, y), w in zip(settled.probability(codes), found, sn._keys(codes)) if y == 1 and w not in net.known]
    scores.sort()
    assert len(scores) > 1000 and settled.threshold > 0.5
    assert abs(np.mean(np.array(scores) >= settled.threshold) - 0.6) < 0.02
    nothing = sn.train(*sn.labelled_findings(df.limit(0)))
    assert sn.settle(nothing, df) is nothing


def test_windows_cover_a_candidate_and_what_follows():
    for size in (16, 17, 40, 41, 200):
        starts = sn.places(5, 5 + size)
        seen = {i for s in starts for i in range(s, s + sn.WIDTH - sn.BEFORE)}
        assert seen >= set(range(5, 5 + size + sn.BEFORE)) and starts[0] == 5 and starts[-1] < 5 + size


def _window(text: str, start: int) -> list[int]:
    """The definition: 64 characters from 24 before ``start`` on, without the last word before it and what follows that word."""
    lead = re.search(r"(\w*|\w+\W+|\W+)\Z", text[:start]).start()
    code = lambda i: 0 if not 0 <= i < len(text) or lead <= i < start else ord(text[i]) - 30 if " " <= text[i] <= "~" else 1
    return [code(i) + 100 * (i < start) for i in range(start - sn.BEFORE, start - sn.BEFORE + sn.WIDTH)]


def test_windows_and_findings_in_odd_texts():
    # Invented texts with made-up credentials, odd characters and a lone surrogate.
    rng = random.Random(4)
    parts = ["password=", "Token: ", "AKIA", "deadbeef" * 3, "plainwords-", "key_", " ", "  ", "\n", "\x00", "é", "漢字", "\ud800", "😀", "٣", "İ", "-", "x" * 70]
    for text in ["", " ", "x", *("".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(300))]:
        starts = [*range(len(text))]
        assert sn.windows(text, starts).tolist() == [_window(text, s) for s in starts]
        tokens = [m.span() for m in sn.CANDIDATE.finditer(text)]
        base = sn.base_spans(text, tokens)
        assert base == sn.base_spans(text) == _plain(text)
        assert sn.candidates(text, base, tokens) == sn.candidates(text, base)
        found = sn.examples(text)
        assert found == sorted(set(found))
