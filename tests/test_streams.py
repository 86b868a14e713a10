"""Streaming jobs: final tables against SQL, and a stop-and-resume over arriving files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tagloom.plans import streams
from tagloom.plans import streams_sql as S
from tagloom.streaming import posts as ST

from .conftest import assert_same_rows, rows_of_spark, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_sql(spark, scale):
    assert_same_rows(streams.ingest_posts_stream(spark, tables_dir(scale)), S.INGESTED_CORPUS_SQL, scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_label_counts_match_sql(spark, scale):
    assert_same_rows(streams.stream_label_counts(spark, tables_dir(scale)), S.STREAM_LABEL_COUNTS_SQL, scale)


def _arrivals(spark, d: str, parts: int):
    """The odd posts cut into ``parts`` delivery files, every post re-delivered in a later file too."""
    posts = spark.read.parquet(os.path.join(d, "posts.parquet"))
    ordered = posts.withColumn("_part", F.pmod(F.xxhash64("post_id"), F.lit(parts)))
    late = posts.withColumn("_part", F.lit(parts))
    return ordered.unionByName(late)


def test_stop_and_resume_loses_nothing_and_repeats_nothing(spark):
    d = tables_dir("odd")
    src = tempfile.mkdtemp(prefix="arrivals-")
    base = tempfile.mkdtemp(prefix="stream-")
    table, ck = ST.stream_dirs(os.path.join(base, "ingest"))
    ctable, cck = ST.stream_dirs(os.path.join(base, "counts"))
    aliases = spark.read.parquet(os.path.join(d, "label_aliases.parquet"))
    rows = _arrivals(spark, d, 3).persist()
    schema = spark.read.parquet(os.path.join(d, "posts.parquet")).schema
    for part in range(4):
        batch = rows.filter(F.col("_part") == part).drop("_part").coalesce(1)
        batch.write.parquet(os.path.join(src, f"delivery-{part}"))
        for f in os.listdir(os.path.join(src, f"delivery-{part}")):
            if f.endswith(".parquet"):
                os.rename(os.path.join(src, f"delivery-{part}", f), os.path.join(src, f"part-{part}.parquet"))
        # A new run per delivery: each one resumes from the checkpoint of the last.
        stream = spark.readStream.schema(schema).option("pathGlobFilter", "part-*.parquet").parquet(src)
        ST.ingest_posts(spark, stream, table, ck)
        ST.label_counts(spark, stream, aliases, ctable, cck)
    corpus = ST.corpus_table(spark, table)
    assert corpus.count() == corpus.select("post_id").distinct().count()
    quarantine = ST.quarantine_table(spark, table)
    assert quarantine.count() == quarantine.select("post_id").distinct().count()
    assert corpus.join(quarantine, "post_id").count() == 0
    assert_same_rows(corpus, S.INGESTED_CORPUS_SQL, "odd")
    assert_same_rows(ST.label_counts_table(spark, ctable), S.STREAM_LABEL_COUNTS_SQL, "odd")
    total = spark.read.parquet(os.path.join(d, "posts.parquet")).select("post_id").distinct().count()
    assert corpus.count() + quarantine.count() == total
    assert rows_of_spark(corpus)


def test_table_stream_reads_a_folder_table_too(spark):
    d = tables_dir("odd")
    folder = os.path.join(tempfile.mkdtemp(prefix="posts-folder-"), "posts.parquet")
    spark.read.parquet(os.path.join(d, "posts.parquet")).repartition(3).write.parquet(folder)
    base = tempfile.mkdtemp(prefix="stream-")
    table, ck = ST.stream_dirs(base)
    corpus = ST.ingest_posts(spark, ST.table_stream(spark, folder), table, ck)
    assert_same_rows(corpus, S.INGESTED_CORPUS_SQL, "odd")
