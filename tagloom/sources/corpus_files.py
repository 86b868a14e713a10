"""Reading corpus files directly: JSON arrays or JSON lines, and delimited uploads.

All of them are read in splits, so one file may be of any size; only a gzip file
is unpacked by one task. An upload may also be a folder of part files. Everything
after that is the same distributed pipeline as for the
tables. The kind of a JSON file is decided per file by its first non-blank
character, since JSON lines are often saved under ``.json`` names. A leading
byte-order mark is ignored, and JSON that does not parse is an error unless it
is asked for. Files are listed through Hadoop's FileSystem, so local and
cluster paths behave alike; a pattern that matches nothing is an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.functions.text import has_visible_char, raw_text, strip_ws
from tagloom.operators import discover
from tagloom.operators.joins import broadcast_derived
from tagloom.operators.ranking import running_total
from tagloom.session import materialize
from tagloom.sources.uploads import read_sniffed

RECORD_TYPE = "struct<id:string,content:string,text:string,label:string,_corrupt_record:string>"

# File suffixes (after an optional .gz) read as JSON corpora and as delimited uploads.
JSON_SUFFIXES = (".json", ".jsonl", ".txt")
UPLOAD_SUFFIXES = (".csv", ".tsv")


def expand_paths(spark: SparkSession, patterns: Sequence[str], folders: bool = False, needed: bool = True) -> list[str]:
    """Sorted files, or instead ``folders``, matching the glob patterns; no match at all is an error if one is ``needed``."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    found = set()
    for p in patterns:
        path = jvm.org.apache.hadoop.fs.Path(p)
        statuses = path.getFileSystem(conf).globStatus(path) or []
        found.update(s.getPath().toString() for s in statuses if s.isDirectory() == folders)
    if not found and needed:
        raise FileNotFoundError(f"no input file matches {list(patterns)}")
    return sorted(found)


def _without_mark(text: Column) -> Column:
    """A file's first characters without a byte-order mark."""
    return F.regexp_replace(text, "^\ufeff", "")


def _numbered_lines(spark: SparkSession, paths: Sequence[str], separator: str | None = None, folders: bool = False) -> tuple[DataFrame, dict[str, str]]:
    """Lines ``source, record, line`` with their numbers, and the first visible character of each file that has one.

    A line's number is its place in its split, which Spark's row ids give,
    after the lines of the file's earlier splits, counted in a first pass. With
    ``folders`` the files of a folder count as one, in the order of their names.
    """
    path = F.col("_metadata.file_path")
    lines = spark.read.text(list(paths), lineSep=separator).select(
        (F.regexp_replace(path, "/[^/]*$", "") if folders else path).alias("source"),
        path.alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    first_char = F.substring(strip_ws(_without_mark(F.col("line"))), 1, 1)
    splits = lines.groupBy("source", "file", "start").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("row").alias("first_row"),
        F.min_by(first_char, F.when(first_char != "", F.col("row"))).alias("opening"),
    )
    splits = materialize(splits, "corpus-file-splits")
    openings = splits.where("opening IS NOT NULL").groupBy("source").agg(F.min_by("opening", F.struct("file", "start")).alias("opening"))
    earlier = Window.partitionBy("source").orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select("file", "start", "first_row", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = lines.join(broadcast_derived(before, "corpus-file-lines"), ["file", "start"])
    return numbered.select("source", (F.col("before") + F.col("row") - F.col("first_row") + 1).alias("record"), "line"), {r["source"]: r["opening"] for r in openings.collect()}


def _outside_strings(text: Column) -> Column:
    return F.regexp_replace(text, r'"[^"]*+(?:"|\z)', "")


def _depth_change(text: Column) -> Column:
    """Brackets opened less those closed, where ``text`` begins outside a string and has no escapes."""
    outside = _outside_strings(text)
    return F.regexp_count(outside, F.lit(r"[\[{]")) - F.regexp_count(outside, F.lit(r"\]"))


def _array_elements(pieces: DataFrame) -> DataFrame:
    """``source, record, raw, body`` of the elements of JSON arrays, from the text between closing braces.

    ``pieces`` has ``source, record, line``. Whether a piece begins in a string
    follows from the quotes before it, and its depth from the brackets outside
    strings before it, so both are running totals over the file. A brace that
    leads back to the array itself ends an element. ``body`` is its object; it
    is null where the text is no object in an array, such as anything after the
    array's end or in place of it.
    """
    plain = F.regexp_replace("line", r"(?s)\\.", "")
    marks = pieces.select(
        "source",
        "record",
        F.regexp_count(plain, F.lit('"')).alias("quotes"),
        _depth_change(plain).alias("plain"),
        _depth_change(F.concat(F.lit('"'), plain)).alias("quoted"),
    )
    marks = running_total(materialize(marks, "json-marks"), "quotes", ["source"], "record", "before")
    ends_quoted = (F.col("before") + F.col("quotes")) % 2 == 1
    deeper = F.when(F.col("before") % 2 == 1, F.col("quoted")).otherwise(F.col("plain")) - F.when(ends_quoted, 0).otherwise(1)
    marks = materialize(marks.select("source", "record", deeper.alias("deeper"), ends_quoted.alias("ends_quoted")), "json-strings")
    marks = running_total(marks, "deeper", ["source"], "record", "before")
    # No brace follows a file's last piece.
    last = broadcast_derived(marks.groupBy("source").agg(F.max("record").alias("last")), "json-last-pieces")
    ends = ~F.col("ends_quoted") & (F.col("before") + F.col("deeper") == 1) & (F.col("record") < F.col("last"))
    marks = materialize(marks.join(last, "source").select("source", "record", "last", ends.cast("int").alias("ends")), "json-depths")
    marks = materialize(running_total(marks, "ends", ["source"], "record", "element"), "json-elements")

    # What follows the last element should be the array's end alone. Of anything longer, one piece tells enough.
    rests = marks.groupBy("source").agg(F.sum("ends").alias("element"), F.coalesce(F.max(F.when(F.col("ends") == 1, F.col("record"))), F.lit(0)).alias("whole"))
    rests = broadcast_derived(rests.select("source", "whole"), "json-rests")
    marks = marks.join(rests, "source").where(F.col("record") <= F.col("whole") + 1)
    joined = marks.join(pieces, ["source", "record"]).groupBy("source", "element").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("record", "line")))["line"], "}").alias("text"),
        F.max("ends").alias("ends"),
        F.max(F.col("record") == F.col("last")).alias("last"),
    )
    before = F.when(F.col("element") == 0, r"^\s*\[\s*").otherwise(r"^\s*,\s*")
    closing = F.when(F.col("element") == 0, r"^\s*\[\s*\]\s*\z").otherwise(r"^\s*\]\s*\z")
    elements = joined.where(~(F.col("last") & F.regexp("text", closing)))
    raw = F.concat("text", F.when(F.col("ends") == 1, "}").otherwise(""))
    body = F.when((F.col("ends") == 1) & F.regexp("text", F.concat(before, F.lit(r"\{"))), F.regexp_replace(raw, before, F.lit("")))
    return elements.select("source", (F.col("element") + 1).alias("record"), raw.alias("raw"), body.alias("body"))


def parse_corpus_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``source, record, id, text, label, broken`` of every object in JSON array or JSON lines files.

    ``record`` is the object's position in a JSON array (from 1), or its line
    number in a JSON lines file. The text is ``content``, else ``text``, else
    null. ``broken`` holds the text of a line or array element that does not
    parse, or of what stands where an array should end; it is null for all
    other rows.
    """
    # Closing braces cut arrays of any layout into short pieces; a line may be as long as its file.
    pieces, openings = _numbered_lines(spark, paths, "}")
    arrays = [source for source, opening in openings.items() if opening == "["]
    others = [unquote(source) for source, opening in openings.items() if opening != "["]
    parsed = lambda text: F.from_json(text, RECORD_TYPE).alias("r")
    found = []
    if others or not arrays:
        lines = _numbered_lines(spark, others or paths)[0].withColumn("line", _without_mark(F.col("line"))).where(has_visible_char("line"))
        found.append(lines.select("source", "record", parsed("line"), F.col("line").alias("raw")))
    if arrays:
        pieces = pieces.where(F.col("source").isin(arrays)).withColumn("line", _without_mark(F.col("line")))
        found.append(_array_elements(pieces).select("source", "record", parsed("body"), "raw"))
    recs = found[0] if len(found) == 1 else found[0].union(found[1])
    broken = F.when(F.col("r").isNull() | F.col("r._corrupt_record").isNotNull(), F.col("raw"))
    return recs.select(
        "source", "record", F.col("r.id").alias("id"), raw_text("r.content", "r.text").alias("text"), F.col("r.label").alias("label"), broken.alias("broken")
    )


def read_corpus_files(spark: SparkSession, paths: Sequence[str], require_label: bool = False) -> DataFrame:
    """``source, record, id, text, label`` of the objects with a text, as ``parse_corpus_files`` reads them.

    JSON that does not parse ends the job with an error that names its file
    and record. Labels are read as strings (a JSON 0 reads as "0").
    """
    recs = parse_corpus_files(spark, paths)
    where = F.concat(F.lit("not valid JSON: "), "source", F.lit(", record "), F.col("record").cast("string"))
    text = F.when(F.col("broken").isNotNull(), F.raise_error(where).cast("string")).otherwise(F.col("text"))
    out = recs.select("source", "record", "id", text.alias("text"), "label").where(F.col("text").isNotNull())
    return out.where(F.col("label").isNotNull()) if require_label else out


def read_upload_lines(spark: SparkSession, paths: Sequence[str], folders: bool = False) -> DataFrame:
    """Physical lines of delimited files (gzip unpacked): ``file_id, source, line_no, line``.

    With ``folders`` each path is a folder that holds one upload in part files,
    in the order of their names; its path is the source.
    """
    lines, _ = _numbered_lines(spark, paths, "\n", folders)
    line = F.when(F.col("record") == 1, _without_mark(F.col("line"))).otherwise(F.col("line"))
    return lines.select(F.xxhash64("source").alias("file_id"), "source", F.col("record").alias("line_no"), F.regexp_replace(line, r"\r\z", "").alias("line"))


def read_many_files(spark: SparkSession, patterns: Sequence[str] = (), uploads: Sequence[str] = ()) -> DataFrame:
    """JSON corpora and delimited uploads together: ``source, text, label``.

    Files matching ``patterns`` are dispatched by suffix (``.gz`` is looked
    through); files matching ``uploads`` are read as delimited uploads
    whatever their names, and a folder matching them as one upload in parts. For uploads the label column is found by label
    names or a few integers; its trimmed cell is the label and the other
    cells, joined by a space, the text; without one the label is null and all
    cells form the text. Repeats stay.
    """
    files = expand_paths(spark, patterns) if patterns else []
    parted = expand_paths(spark, uploads, folders=True, needed=False) if uploads else []
    forced = expand_paths(spark, uploads, needed=not parted) if uploads else []

    def suffix(p: str) -> str:
        base = p[:-3] if p.lower().endswith(".gz") else p
        return base[base.rfind("."):].lower() if "." in base.rsplit("/", 1)[-1] else ""

    json_files = [p for p in files if suffix(p) in JSON_SUFFIXES and p not in forced]
    upload_files = sorted({*forced, *(p for p in files if suffix(p) in UPLOAD_SUFFIXES)})
    other = [p for p in files if p not in json_files and p not in upload_files]
    if other:
        raise ValueError(f"no reader for {other[:5]}")
    parts = []
    if json_files:
        parts.append(read_corpus_files(spark, json_files).select("source", "text", "label"))
    if upload_files or parted:
        found = [read_upload_lines(spark, p, folders) for p, folders in ((upload_files, False), (parted, True)) if p]
        lines = found[0].union(found[1]) if len(found) > 1 else found[0]
        names = broadcast_derived(lines.select("file_id", "source").distinct(), "upload-paths")
        recs = materialize(read_sniffed(lines.select("file_id", "line_no", "line")), "upload-records")
        cols = discover.detect_label_by_name(recs).select("file_id", "label_col")
        r = recs.join(broadcast_derived(cols, "label-columns"), "file_id", "left").join(names, "file_id", "inner")
        label = F.when(F.col("label_col").isNotNull(), strip_ws(F.try_element_at("cells", F.col("label_col") + 1)))
        text = discover.join_other_cells(F.col("cells"), F.col("label_col"))
        parts.append(r.select("source", text.alias("text"), label.alias("label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
