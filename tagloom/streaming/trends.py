"""The mood of arriving posts: two streams, posts and model scores, joined into daily counts of each emotion.

A post and its score may arrive in either order and any time apart, so both
streams keep all their posts in state. A re-delivered post is recognised and
counted once. Every batch adds its own counts to the result table, in a partition
named by the batch, so that a batch replayed after a failure replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagloom.functions.scoring import argmax
from tagloom.operators.labels import EMOTION_LABELS
from tagloom.plans.reports import whole_logits


def start_emotion_trends(
    posts: DataFrame, scores: DataFrame, model_id: int, table_dir: str, checkpoint: str, processing_time: str | None = None
) -> StreamingQuery:
    """Start counting predicted emotions by day; without ``processing_time`` the query ends with the current input."""
    days = posts.select("post_id", F.to_date("posted_at").alias("day")).dropDuplicates(["post_id"])
    label = F.try_element_at(F.array(*map(F.lit, EMOTION_LABELS)), argmax("logits") + 1)
    moods = whole_logits(scores.filter(F.col("model_id") == model_id)).select("post_id", label.alias("label"))

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("day", "label").agg(F.count("*").alias("n")).withColumn("batch_id", F.lit(batch_id).cast("long"))
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table_dir)

    writer = days.join(moods, "post_id").writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime=processing_time).start() if processing_time else writer.trigger(availableNow=True).start()


def emotion_trends_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The counts so far: ``day, label, n, share``, the share being that of the day's posts."""
    schema = "day date, label string, n long, batch_id long"
    totals = spark.read.schema(schema).parquet(table_dir).groupBy("day", "label").agg(F.sum("n").alias("n"))
    return totals.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("day")))
