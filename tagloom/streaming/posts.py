"""Structured Streaming over arriving post records.

Both jobs deduplicate on ``post_id`` with Spark's streaming ``dropDuplicates``
and no watermark: a re-delivered post is recognised however late it comes,
so the state holds one key per distinct post. Sessions built by
``tagloom.session.build_session`` keep that state in RocksDB, which spills to
local disk and checkpoints to the shared folder, so it is not bounded by
executor memory.

Outputs are written by ``foreachBatch`` into partitions named by the batch id,
with dynamic partition overwrite. A batch that is replayed after a failure
rewrites exactly its own partitions, so the tables never hold a row twice,
and a restart from the checkpoint loses nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagloom.functions.text import has_visible_char, raw_text, strip_ws
from tagloom.operators.joins import broadcast_checked

CORPUS_COLUMNS = ("post_id", "source", "record_id", "text", "label", "posted_at", "loaded_at")


def post_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming read of the parquet files named by ``pattern`` arriving in ``folder``.

    The schema is taken once from the files already there, so later files
    must share it.
    """
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a parquet table stored either as one file or as a folder of files.

    The path is inspected through Hadoop's FileSystem, so it works the same
    on local disk and on cluster storage.
    """
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return post_stream(spark, path, "*.parquet", max_files_per_trigger)
    return post_stream(spark, jpath.getParent().toString(), jpath.getName(), max_files_per_trigger)


def _batch_writer(table_dir: str, partition_cols: tuple[str, ...] = ()):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols, "batch_id")
            .parquet(table_dir)
        )

    return write


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a query has consumed its current input, and raise what it failed with."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_ingest(
    posts: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start the corpus ingest of a post stream; see ``ingest_posts``.

    Rows are split into zone ``corpus`` (usable text) and zone
    ``quarantine`` under ``table_dir`` in one write per batch.
    """
    raw = raw_text("content", "text")
    usable = raw.isNotNull() & has_visible_char(raw)
    label = strip_ws("label")
    rows = posts.dropDuplicates(["post_id"]).select(
        "post_id",
        "source",
        "record_id",
        raw.alias("text"),
        F.when(label != "", label).alias("label"),
        "posted_at",
        "loaded_at",
        F.when(usable, F.lit("corpus")).otherwise(F.lit("quarantine")).alias("zone"),
        F.when(raw.isNull(), F.lit("no text")).when(~usable, F.lit("blank text")).alias("reason"),
    )
    writer = rows.writeStream.foreachBatch(_batch_writer(table_dir, ("zone",))).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def corpus_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested corpus: one row per distinct post with usable text."""
    t = spark.read.parquet(table_dir).where(F.col("zone") == "corpus")
    return t.select(*CORPUS_COLUMNS)


def quarantine_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Posts set aside because their text is missing or blank, with the reason."""
    t = spark.read.parquet(table_dir).where(F.col("zone") == "quarantine")
    return t.select("post_id", "source", "record_id", "reason", "loaded_at")


def ingest_posts(spark: SparkSession, posts: DataFrame, table_dir: str, checkpoint: str) -> DataFrame:
    """Run the ingest until the stream's current input is consumed; return the corpus table.

    Running it again with the same ``checkpoint`` continues where the last
    run stopped.
    """
    run_to_end(start_ingest(posts, table_dir, checkpoint))
    return corpus_table(spark, table_dir)


def start_label_counts(
    posts: DataFrame,
    aliases: DataFrame,
    table_dir: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start running counts of distinct posts per ``(source, label)``.

    The label is the raw label trimmed and mapped through ``aliases``, null
    when it does not map. Each batch appends only the groups it changed, with
    their new totals (update mode); ``label_counts_table`` reads the latest.
    """
    amap = broadcast_checked(aliases.select(F.col("alias").alias("_alias"), F.col("label").alias("_canon")))
    distinct = posts.dropDuplicates(["post_id"]).select("source", strip_ws("label").alias("_alias"))
    labelled = distinct.join(amap, "_alias", "left").select("source", F.col("_canon").alias("label"))
    counts = labelled.groupBy("source", "label").agg(F.count(F.lit(1)).alias("n"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(table_dir))
        .option("checkpointLocation", checkpoint)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def label_counts_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current ``source, label, n``: each group's row from the latest batch that changed it."""
    t = spark.read.parquet(table_dir)
    latest = t.groupBy("source", "label").agg(F.max_by("n", "batch_id").alias("n"))
    return latest.select("source", "label", F.col("n").cast("long").alias("n"))


def label_counts(spark: SparkSession, posts: DataFrame, aliases: DataFrame, table_dir: str, checkpoint: str) -> DataFrame:
    """Run the counts until the stream's current input is consumed; return the result table."""
    run_to_end(start_label_counts(posts, aliases, table_dir, checkpoint))
    return label_counts_table(spark, table_dir)


def stream_dirs(base: str) -> tuple[str, str]:
    """The table folder and checkpoint folder a streaming job keeps under ``base``."""
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")
