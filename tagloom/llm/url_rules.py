"""Allow and block rules for web addresses, matched by one sorted sweep.

A rule such as ``example.org/en/`` fits its host and all subdomains where the address's path
starts with the rule's. Hosts are written from the right (``org.example``), so that the rules of a
site that share a beginning nest like intervals of sorted paths. Each address is placed in its own
site and in every parent site with rules. A sweep over the sorted places then carries the stack of
rules that the last rule passed lies in, and drops those that have ended.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.operators.joins import broadcast_checked
from tagloom.session import materialize

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _site(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def rule_stacks(rules: DataFrame) -> DataFrame:
    """``site, path, labels, stack`` of each rule: the rules its paths lie in, itself last.

    ``rules`` has ``rule, verdict``. Rules without text are left out; of equal
    ones the greatest verdict counts, so ``block`` wins over ``allow``.
    """
    host = F.substring_index("rule", "/", 1)
    split = rules.where("rule is not null").select(_lower(host).alias("host"), F.expr("substr(rule, length(substring_index(rule, '/', 1)) + 1)").alias("path"), "verdict")
    labels = F.split("host", r"\.")
    known = split.groupBy(_site(labels).alias("site"), "path", F.size(labels).alias("labels"), F.concat("host", "path").alias("rule")).agg(F.max("verdict").alias("verdict"))
    lengths = known.groupBy("site").agg(F.collect_set(F.length("path")).alias("lengths"))
    # A rule lies in those rules of its site that are a beginning of its path.
    shorter = F.filter("lengths", lambda n: n <= F.length("path"))
    begins = known.join(lengths, "site").select("site", "path", "labels", F.explode(shorter).alias("n"))
    begins = begins.select("site", "path", "labels", F.expr("left(path, n)").alias("outer_path"))
    outer = known.select("site", F.col("path").alias("outer_path"), F.struct("path", "rule", "verdict").alias("outer"))
    return begins.join(outer, ["site", "outer_path"]).groupBy("site", "path", "labels").agg(F.sort_array(F.collect_list("outer")).alias("stack"))


def match_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, verdict`` of the distinct ``host, path`` rows that a rule fits; the longest rule wins.

    Of equally long rules the one with the longer host wins.
    """
    stacks = materialize(rule_stacks(rules), "rule-stacks")
    most = stacks.agg(F.max("labels")).first()[0] or 0
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(most, 1)))), lambda n: _site(F.slice(labels, F.size(labels) - n + 1, n)))
    placed = places.select("host", "path", F.explode(parents).alias("site"))
    placed = materialize(placed.join(broadcast_checked(stacks.select("site").distinct()), "site", "left_semi"), "placed-addresses")

    # A site with more places than an even share is swept in several parts, each with all its rules.
    # At most `shares` sites can have that many.
    shares = 4 * int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    even = max(1, placed.count() // shares)
    large = F.broadcast(placed.groupBy("site").count().where(F.col("count") > even).select("site", F.ceil(F.col("count") / even).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    events = placed.join(large, "site", "left").select("site", F.pmod(F.xxhash64("host", "path"), parts).alias("part"), "path", "host", F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"))
    starts = stacks.join(large, "site", "left").select("site", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), "path", F.lit(None).cast("string").alias("host"), "stack")

    sweep = Window.partitionBy("site", "part").orderBy("path", F.col("host").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = events.union(starts).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("host is not null")
    inner = F.try_element_at(F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(-1))
    fits = swept.select("host", "path", F.length("site").alias("size"), inner.alias("fit")).where("fit is not null")
    best = fits.groupBy("host", "path").agg(F.max(F.struct(F.length("fit.rule").alias("length"), "size", "fit.rule", "fit.verdict")).alias("best"))
    return best.select("host", "path", "best.rule", "best.verdict")


def judge_addresses(pages: DataFrame, rules: DataFrame, url: str = "url", out: str = "judgement", default: str = "allow") -> DataFrame:
    """``pages`` with a struct ``out`` of ``host, path, rule, verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, in
    lower case (A to Z only); the path from there to ``?`` or ``#``. Null
    addresses and those without ``://`` have neither. Where no rule fits,
    ``rule`` is null and the verdict is ``default``. Repeated rows are all kept,
    and a column that is already called ``out`` is replaced.
    """
    part = lambda n: F.regexp_extract(F.coalesce(F.col(url), F.lit("")), _ADDRESS, n)
    rows = pages.select(F.struct(*[pages[f"`{c}`"] for c in pages.columns if c != out]).alias("row"), _lower(part(1)).alias("host"), part(2).alias("path"))
    found = match_rules(rows.select("host", "path").distinct(), rules)
    judged = F.struct("host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
    return rows.join(found, ["host", "path"], "left").select("row.*", judged.alias(out))
