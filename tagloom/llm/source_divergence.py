"""How the sources of a language differ in their words.

Documents become exact sparse count vectors over the terms that enough documents of their language
have. The vectors are summed by source. A source's share of a term, in billionths and smoothed, is
then compared with that of every other source, and with the language's as a whole. All arithmetic
is on whole numbers, so results do not depend on the order of addition.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.operators.joins import broadcast_checked
from tagloom.session import fresh_output_dir, materialize

# Terms are runs of ASCII letters, in lower case, and of all beyond ASCII, whose bytes stay as they are.
SPACED = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else ord(" ") for c in range(256))
UNIT = 1_000_000_000
VOCABULARY = 1 << 20  # terms of a language counted at a time
ENTRIES = 1 << 17  # source counts compared in one go


@F.arrow_udf(T.StringType())
def _spaced(text: pa.Array) -> pa.Array:
    """Each text's terms with spaces between them, A to Z in lower case."""
    valid, ends, data = text.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(SPACED)) if data else data
    return pa.Array.from_buffers(text.type, len(text), [valid, ends, data], offset=text.offset)


def term_counts(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``lang, term, counts`` of the terms in at least ``min_docs`` documents of their language.

    ``docs`` has ``lang, source, words``, the words with spaces between them;
    ``counts`` lists ``source, n``. Spark finds each language's terms first, so
    that count vectors are made for these alone. Each language is counted by
    itself, and one with very many terms in parts, so that no vocabulary
    outgrows Spark's driver, whatever the size of the corpus.
    """
    spark = docs.sparkSession
    words = F.split("words", " ")
    kept = docs.select("lang", F.explode(F.array_distinct(words)).alias("term")).where("term <> ''").groupBy("lang", "term").agg(F.count("*").alias("docs"))
    kept = materialize(kept.where(F.col("docs") >= min_docs).select("lang", "term"), "frequent-terms")
    found = spark.createDataFrame([], "lang string, term string, counts array<struct<source:string,n:long>>")
    for lang, size in kept.groupBy("lang").count().collect():
        rows = docs.where(F.col("lang") == lang).select("source", words.alias("terms"))
        parts = 1 + size // VOCABULARY
        for part in range(parts):
            own = kept.where((F.col("lang") == lang) & (F.pmod(F.xxhash64("term"), F.lit(parts)) == part))
            if parts > 1 and own.isEmpty():
                continue
            model = CountVectorizer(inputCol="terms", outputCol="vector", vocabSize=2**31 - 1).fit(own.select(F.array("term").alias("terms")))
            vector = F.unwrap_udt("vector")
            entries = model.transform(rows).select("source", F.inline(F.arrays_zip(vector["indices"].alias("id"), vector["values"].alias("n"))))
            sums = entries.groupBy("source", "id").agg(F.sum("n").cast("long").alias("n")).groupBy("id").agg(F.collect_list(F.struct("source", "n")).alias("counts"))
            names = pd.DataFrame({"id": np.arange(len(model.vocabulary), dtype=np.int32), "term": np.array(model.vocabulary, dtype=object)})
            names = spark.createDataFrame(names, "id int, term string")
            found = found.union(sums.join(names, "id").select(F.lit(lang), "term", "counts"))
    return found


def _by_lang(docs: DataFrame) -> DataFrame:
    """``docs`` written with a folder for each language, so that one can be read without the others."""
    path = fresh_output_dir(docs.sparkSession, "document-terms")
    docs.write.partitionBy("lang").parquet(path)
    # An empty value comes back as null.
    return docs.sparkSession.read.schema(docs.schema).parquet(path).withColumn("lang", F.coalesce("lang", F.lit("")))


def _share(n: str, total: str, terms: str) -> Column:
    """The smoothed share of a term in billionths, from 1; exact for counts of any size."""
    return F.expr(f"1 + (cast({UNIT} as decimal(10)) * cast({n} + 2 as decimal(19))) div greatest({total} + 2 * {terms}, 1)")


def _distance(p, q):
    return (p - q) * (p - q) // (p + q)


def _pair_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """The summed distances of every two sources over one block of terms.

    Rows without a term hold a source's usual share: that of the terms it lacks.
    """
    source, names = pd.factorize(rows["source"])
    share, lacking = rows["p"].to_numpy(), rows["term"].isna().to_numpy()
    usual = np.zeros(len(names), np.int64)
    usual[source[lacking]] = share[lacking]
    source, share = source[~lacking], share[~lacking]
    term, terms = pd.factorize(rows["term"][~lacking])
    out = []
    for i in range(len(names)):
        own = np.full(len(terms), usual[i])
        own[term[source == i]] = share[source == i]
        values, counts = np.unique(own, return_counts=True)
        total = (_distance(usual[:, None], values) * counts).sum(axis=1)
        np.add.at(total, source, _distance(share, own[term]) - _distance(usual[source], own[term]))
        out.append(pd.DataFrame({"lang": rows["lang"].iloc[0], "source": names[i], "item": names, "value": total}).drop(index=i))
    return pd.concat(out)


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` compares a source with each other one: ``value`` is the sum
    over all terms of ``(p - q)^2 / (p + q)``, rounded down, of their shares ``p``
    and ``q``. Part ``term`` lists the ``top`` terms that the source has more of
    than its language. Null texts, languages and sources count as empty.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    docs = _by_lang(docs.select(empty(lang).alias("lang"), empty(source).alias("source"), _spaced(empty(text)).alias("words")))
    counts = materialize(term_counts(docs, min_docs), "source-terms")
    counts = counts.withColumn("lang_n", F.aggregate("counts", F.lit(0).cast("long"), lambda n, c: n + c["n"]))

    langs = counts.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    entries = counts.select("lang", "term", "lang_n", F.inline("counts"))
    sizes = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("entries"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    blocks = 1 + F.floor(F.sum("entries").over(Window.partitionBy("lang")) / ENTRIES)
    groups = materialize(groups.withColumn("blocks", blocks), "source-groups")

    known = entries.join(broadcast_checked(groups), ["lang", "source"])
    shares = known.select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", _share("n", "total", "terms").alias("p"))
    usual = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), _share("0", "total", "terms").alias("p"))
    pairs = shares.union(usual).groupBy("lang", "block").applyInPandas(_pair_sums, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    both = known.select("lang", "source", F.col("term").alias("item"), _share("n", "total", "terms").alias("p"), _share("lang_n", "lang_total", "terms").alias("q"))
    typical = both.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return pairs.withColumn("rank", rank).select(columns("pair")).union(typical.withColumn("rank", rank).where(F.col("rank") <= top).select(columns("term")))
