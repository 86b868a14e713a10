"""Session and table helpers shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def build_session(master: str = "local[*]", app_name: str = "tagloom", **conf) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE stays on so joins against small per-class tables become broadcasts
    only after their real size is known, and skewed shuffle partitions are split.
    Streaming state lives in RocksDB, so deduplication state over every post
    id spills to disk instead of filling executor memory.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for k, v in conf.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or write their outputs without
    an explicit path work below it. On a cluster the setting must be given;
    only a local-mode session without it gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagloom-"))
    return sc.getCheckpointDir()


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint folder for one job's output."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def default_buckets(spark: SparkSession) -> int:
    """How many hash buckets a ranked group is cut into.

    Tied to the shuffle partition count, which a cluster sizes to its data, so
    a class holding a large share of all rows is still ranked by many tasks.
    """
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(64, 4 * n)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a parquet table below the checkpoint folder and read it back.

    Used where an intermediate result feeds several branches of a plan (a
    table, its per-class counts and its bucket offsets): the branches then
    scan a finished table instead of each recomputing the lineage, and the
    lineage is cut, so a lost executor costs a re-read, not a re-run.
    """
    path = fresh_output_dir(df.sparkSession, name)
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_counted(df: DataFrame, name: str, counts: dict[str, Column]) -> tuple[DataFrame, dict]:
    """``materialize``, and the values of the aggregates ``counts``, taken as the rows are written."""
    seen = Observation(name)
    names = [f"count_{i}" for i in range(len(counts))]
    written = materialize(df.observe(seen, *[c.alias(n) for c, n in zip(counts.values(), names)]), name)
    return written, dict(zip(counts, map(seen.get.get, names)))
