"""Jobs over delimited uploads (``csv_files`` + ``csv_lines``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.text import clean_text, has_visible_char, strip_ws
from tagloom.operators import discover, labels, sampling
from tagloom.operators.joins import broadcast_checked, broadcast_derived
from tagloom.session import fresh_output_dir, materialize, read_table
from tagloom.sources import files, uploads
from tagloom.sources.posts import read_json_corpus

SEED = 42


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_lines")


def sniffed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every upload with its sniffed delimiter and cells, as a written table."""
    return materialize(uploads.read_sniffed(_lines(spark, tables_dir)), "upload-records")


def fixed_records(spark: SparkSession, tables_dir: str, header: bool = False) -> DataFrame:
    """Uploads read as comma-separated ``label, text`` records."""
    return uploads.read_fixed(_lines(spark, tables_dir), header=header)


def header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: header or not, label and text columns, usable records."""
    return discover.header_summary(sniffed_records(spark, tables_dir))


def label_columns_by_code(spark: SparkSession, tables_dir: str, pick: str = "best") -> DataFrame:
    """Per upload, the column holding class codes 0..3."""
    return discover.detect_label_by_code(sniffed_records(spark, tables_dir), pick=pick)


def label_columns_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload, the label column found by names or by a few integers."""
    return discover.detect_label_by_name(sniffed_records(spark, tables_dir))


def record_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's text: the non-label cells joined by a space."""
    recs = sniffed_records(spark, tables_dir)
    return discover.concat_text_columns(recs, discover.detect_label_by_code(recs))


def decoded_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label codes of coded uploads turned into names; invalid codes dropped."""
    recs = sniffed_records(spark, tables_dir)
    cols = discover.detect_label_by_code(recs).filter(F.col("label_col").isNotNull())
    r = recs.join(broadcast_derived(cols.select("file_id", "label_col"), "label-columns"), "file_id", "inner")
    cell = F.try_element_at("cells", F.col("label_col") + 1)
    out = r.select("file_id", "line_no", labels.decode_code(cell).alias("label"))
    return out.filter(F.col("label").isNotNull())


def corpus_rows(spark: SparkSession, tables_dir: str, seed=SEED, train_ratio: float = 0.8) -> DataFrame:
    """Label-normalised ``file_id, line_no, label, text, split`` rows of all uploads.

    Headers are resolved per file. Labels are trimmed, those written as codes
    (``2`` or ``2.0``) named, and all mapped through the alias table. Texts are
    trimmed and must not be empty. Exactly
    ``floor(0.8 N)`` rows, chosen by a seeded hash, are ``train``.
    """
    recs = sniffed_records(spark, tables_dir)
    layout = discover.resolve_header(recs)
    data = discover.data_records(recs, layout)
    label = strip_ws(F.try_element_at("cells", F.col("label_col") + 1))
    named = F.when(F.regexp(label, F.lit(r"^[0-3](\.0)?\z")), labels.decode_code(label)).otherwise(label)
    rows = data.select(
        "file_id",
        "line_no",
        named.alias("label"),
        strip_ws(F.try_element_at("cells", F.col("text_col") + 1)).alias("text"),
    )
    rows = labels.normalize_labels(rows, read_table(spark, tables_dir, "label_aliases"))
    rows = materialize(rows.filter(F.col("text") != ""), "corpus-rows")
    out = sampling.random_split(rows, ["file_id", "line_no"], train_ratio=train_ratio, seed=seed)
    return out.select("file_id", "line_no", "label", "text", "split")


def prepare_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None, seed=SEED) -> DataFrame:
    """Normalised train and dev rows, also written as JSON lines, one folder per split."""
    rows = corpus_rows(spark, tables_dir, seed=seed)
    files.write_jsonl(rows, out_dir or fresh_output_dir(spark, "corpus-jsonl"))
    return rows


def jsonl_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The corpus written as JSON lines and read back: ``split, label, text``."""
    path = out_dir or fresh_output_dir(spark, "corpus-jsonl")
    files.write_jsonl(corpus_rows(spark, tables_dir), path)
    return files.read_jsonl(spark, path).select("split", "label", "text")


def csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The corpus's label and text written as CSV with a header and read back."""
    path = out_dir or fresh_output_dir(spark, "corpus-csv")
    files.write_csv(corpus_rows(spark, tables_dir), path)
    return files.read_csv_with_header(spark, path)


def corpus_label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (split, label) of the corpus and per label over both splits."""
    return labels.label_distribution(corpus_rows(spark, tables_dir))


def source_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON corpus rows and upload records: ``file, row, source, text, label``.

    ``file`` and ``row`` say where a row stands: the posts' file and post id, or
    the upload and its line. Uploads take the path as source; where a label
    column is found by names or integers its trimmed cell is the label and the
    other cells the text, otherwise the label is null and all cells form the text.
    """
    posts = read_json_corpus(read_table(spark, tables_dir, "posts"))
    posts = posts.select(F.concat(F.lit("posts "), "source").alias("file"), F.col("post_id").alias("row"), "source", "text", "label")
    recs = sniffed_records(spark, tables_dir)
    cols = discover.detect_label_by_name(recs).select("file_id", "label_col")
    paths = read_table(spark, tables_dir, "csv_files").select("file_id", F.col("path").alias("source"))
    r = recs.join(broadcast_derived(cols, "label-columns"), "file_id", "left").join(broadcast_checked(paths), "file_id", "inner")
    label = F.when(
        F.col("label_col").isNotNull(), strip_ws(F.try_element_at("cells", F.col("label_col") + 1))
    )
    text = discover.join_other_cells(F.col("cells"), F.col("label_col"))
    file = F.concat(F.lit("upload "), F.col("file_id").cast("string"))
    row = F.col("line_no").cast("long")
    return posts.unionByName(r.select(file.alias("file"), row.alias("row"), "source", text.alias("text"), label.alias("label")))


def all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON corpus rows and upload records in one ``source, text, label`` table."""
    return source_rows(spark, tables_dir).select("source", "text", "label")


def coded_pairs(spark: SparkSession, tables_dir: str, tolerance: float = 0.0) -> DataFrame:
    """Distinct (label, cleaned text) pairs of the coded uploads.

    ``tolerance`` lets a label column hold that share of out-of-range codes.
    """
    recs = sniffed_records(spark, tables_dir)
    recs = recs.filter(F.exists("cells", has_visible_char))
    cols = discover.detect_label_by_code(recs, tolerance=tolerance).filter(F.col("label_col").isNotNull())
    r = recs.join(broadcast_derived(cols.select("file_id", "label_col"), "label-columns"), "file_id", "inner")
    r = r.select(
        labels.decode_code(F.try_element_at("cells", F.col("label_col") + 1)).alias("label"),
        clean_text(discover.join_other_cells(F.col("cells"), F.col("label_col"))).alias("text"),
    )
    r = r.filter(F.col("label").isNotNull() & (F.length("text") >= 2))
    return materialize(r.distinct(), "coded-pairs")


def build_training_splits(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    test_size: float = 0.2,
    seed=SEED,
    tolerance: float = 0.0,
) -> DataFrame:
    """Deduplicated code-labelled corpus split into stratified train and validation sets.

    The splits (parquet) and the label dictionary (JSON) are saved together
    under ``out_dir``.
    """
    pairs = coded_pairs(spark, tables_dir, tolerance)
    split = sampling.stratified_split(pairs, ["label", "text"], test_size=test_size, seed=seed)
    dictionary = broadcast_derived(labels.label_dictionary(pairs), "label-dictionary")
    out = split.join(dictionary, "label", "inner").select("text", "label", "label_id", "split")
    base = out_dir or fresh_output_dir(spark, "training-splits")
    out.write.mode("error").partitionBy("split").parquet(os.path.join(base, "splits"))
    files.save_label_dictionary(dictionary, os.path.join(base, "label_dictionary"))
    schema = "text string, label string, label_id int, split string"
    return spark.read.schema(schema).parquet(os.path.join(base, "splits")).select("text", "label", "label_id", "split")
