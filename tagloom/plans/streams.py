"""Streaming jobs over the posts table, run until its current content is consumed.

Each call starts a fresh job in a new folder below the shared checkpoint
folder. To keep a job running, or to resume one, use ``tagloom.streaming.posts``
with a folder of your own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tagloom.plans.scoring import FP32_EXPORT
from tagloom.session import fresh_output_dir, read_table
from tagloom.streaming import posts as S
from tagloom.streaming import trends


def ingest_posts_stream(spark: SparkSession, tables_dir: str, base_dir: str | None = None) -> DataFrame:
    """Posts read as a stream into a deduplicated corpus table; unusable rows quarantined."""
    table, checkpoint = S.stream_dirs(base_dir or fresh_output_dir(spark, "ingest-posts"))
    stream = S.table_stream(spark, os.path.join(tables_dir, "posts.parquet"))
    return S.ingest_posts(spark, stream, table, checkpoint)


def stream_label_counts(spark: SparkSession, tables_dir: str, base_dir: str | None = None) -> DataFrame:
    """Running counts of distinct posts per source and normalised label."""
    table, checkpoint = S.stream_dirs(base_dir or fresh_output_dir(spark, "label-counts"))
    stream = S.table_stream(spark, os.path.join(tables_dir, "posts.parquet"))
    return S.label_counts(spark, stream, read_table(spark, tables_dir, "label_aliases"), table, checkpoint)


def stream_emotion_trends(spark: SparkSession, tables_dir: str, model_id: int = FP32_EXPORT, base_dir: str | None = None) -> DataFrame:
    """Posts and scores read as two streams into daily counts and shares of each predicted emotion."""
    table, checkpoint = S.stream_dirs(base_dir or fresh_output_dir(spark, "emotion-trends"))
    posts, scores = (S.table_stream(spark, os.path.join(tables_dir, f"{name}.parquet")) for name in ("posts", "scores"))
    S.run_to_end(trends.start_emotion_trends(posts, scores, model_id, table, checkpoint))
    return trends.emotion_trends_table(spark, table)
