"""Address rules against a plain loop over all rules, and against SQL."""

from __future__ import annotations

import random
import re

import pytest

from tagloom.llm import jobs, jobs_sql, url_rules
from tests.conftest import duck, rows_of_spark, tables_dir


def plain(url, rules):
    """Host, path, rule and verdict of one address by trying every rule."""
    _, found, rest = (url or "").partition("://")
    host = re.match(r"[^/?#]*", rest)[0] if found else ""
    path = re.match(r"[^?#]*", rest[len(host) :])[0] if found else ""
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = []
    for rule, verdict in rules:
        if rule is None:
            continue
        at, slash, begin = rule.partition("/")
        at, begin = at.lower(), slash + begin
        if ("." + host).endswith("." + at) and path.startswith(begin):
            fits.append((len(at + begin), len(at), at + begin, verdict))
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_addresses_equal_a_plain_loop(spark):
    rng = random.Random(5)
    labels, steps = ["com", "org", "a", "b", "example", ""], ["", "/", "/e", "/en", "/en/", "/en/1", "/en/12", "/e/n", "/é"]
    host = lambda n: ".".join(rng.choice(labels) for _ in range(rng.randint(1, n)))
    rules = [(host(3) + rng.choice(steps), rng.choice(["allow", "block"])) for _ in range(80)] + [(None, "block"), ("COM/en", "block")]
    urls = ["http://" + host(5) + rng.choice(steps) + rng.choice(["", "x", "?/en/", "#top", "\n/x"]) for _ in range(600)]
    urls += [None, "", "no address", "://", "HTTP://A.Example.COM", "http://x.com:80/en", "http://ÉXAMPLE.com/en/", "a://b://com/", "http://" + "b." * 3000 + "com/" + "en/" * 9000]
    urls += ["http://www.example.com/en/1"] * 300
    df = spark.createDataFrame([(i, u, "kept", "old") for i, u in enumerate(urls)], "id long, url string, host string, judgement string")
    got = url_rules.judge_addresses(df, spark.createDataFrame(rules, "rule string, verdict string"))
    assert got.columns == ["id", "url", "host", "judgement"]
    found = {r["id"]: (r["host"], tuple(r["judgement"])) for r in got.collect()}
    assert len(found) == len(urls) == got.count()
    for i, u in enumerate(urls):
        assert found[i] == ("kept", plain(u, rules)), u


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x")], "id long, url string")
    none = spark.createDataFrame([], "rule string, verdict string")
    assert url_rules.judge_addresses(pages, none, default="block").first()["judgement"].asDict() == {"host": "a.org", "path": "/x", "rule": None, "verdict": "block"}
    rules = spark.createDataFrame([("org/", "allow")], "rule string, verdict string")
    assert url_rules.judge_addresses(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_judged_pages_equal_sql(spark, scale):
    con = duck(scale)
    con.execute(f"create view pages as select * from '{tables_dir(scale)}/pages.parquet'")
    want = sorted((tuple(r) for r in con.execute(jobs_sql.JUDGED_PAGES_SQL).fetchall()), key=repr)
    assert rows_of_spark(jobs.judged_pages(spark, tables_dir(scale))) == want
