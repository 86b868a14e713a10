"""Delimited uploads held as physical lines (``csv_lines``) turned into records.

Files are never read whole into one task. As in any CSV reader, a double quote
opens a quoted cell only where a cell starts, and only a line that ends inside
such a cell continues on the next one. Whether a line does depends on how it
begins, so each line is judged for both cases, and the answers are chained
block by block; even one huge upload is spread over the cluster. Cells are cut
with one regular expression per record, entirely inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tagloom.functions.text import strip_replacement_chars
from tagloom.operators.joins import broadcast_derived

# Candidate delimiters, in tie-breaking order.
DELIMITERS = (",", ";", "\t")

# How many leading characters of a file the delimiter is judged on.
SNIFF_CHARS = 4096

# The inside of a quoted cell. Possessive loops keep the regex engine from
# recursing per character on long fields.
_INNER = '[^"]*+(?:""[^"]*+)*+'


def _pattern(template: str, delimiter: Column | str) -> Column:
    """``template`` with each ``<d>`` replaced by the delimiter, taken literally."""
    d = F.concat(F.lit("\\Q"), F.lit(delimiter), F.lit("\\E"))
    return F.replace(F.lit(template), F.lit("<d>"), d)


def split_cells(record: Column, delimiter: Column | str) -> Column:
    """All cells of one record, unquoted, untrimmed.

    A cell that starts with a double quote may hold the delimiter, line breaks
    and doubled quotes up to its closing quote, and keeps what follows that
    quote; without a closing quote it takes the rest of the record. Quotes
    inside other cells are plain characters.
    """
    pattern = _pattern(f'<d>("{_INNER}(?:"[^<d>]*+)?+|[^<d>]*+)', delimiter)
    raw = F.regexp_extract_all(F.concat(F.lit(delimiter), record), pattern, F.lit(1))
    return F.transform(raw, _unquote)


def _unquote(c: Column) -> Column:
    inner = F.regexp_extract(c, f'^"({_INNER})', 1)
    after = F.substring(c, F.length(inner) + 3, F.length(c))
    return F.when(c.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)).otherwise(c)


def _ends_quoted(line: Column, delimiter: Column | str) -> Column:
    """Whether a line that begins a record ends inside a quoted cell."""
    whole_cells = f'(?:(?:"{_INNER}"[^<d>]*+|(?!")[^<d>]*+)<d>)*+'
    return F.regexp(line, _pattern(f'^{whole_cells}"{_INNER}\\z', delimiter))


def _chain(units: DataFrame, earlier: WindowSpec) -> DataFrame:
    """Adds what the ``earlier`` units do to the quoting state, as ``_set`` and ``_flips``.

    A unit (a line or a block of lines) leaves a fixed state (``_fixed`` 0 or
    1), or turns the one it is given (``_flip`` 1) or keeps it (0). A unit
    begins in state ``_state(entry)``.
    """
    units = units.withColumn("_flips", F.coalesce(F.sum("_flip").over(earlier), F.lit(0)))
    return units.withColumn("_set", F.last(F.col("_fixed") + F.col("_flips"), ignorenulls=True).over(earlier))


def _state(entry: Column) -> Column:
    """1 inside a quoted cell, else 0, where the first unit was entered with ``entry``."""
    return (F.coalesce(F.col("_set"), entry) + F.col("_flips")) % 2


# Lines per block of the record-boundary pass; each block is sorted by one task.
BLOCK_LINES = 4096


def assemble_records(
    lines: DataFrame, delimiter: Column | str = ",", strip_undecodable: bool = True, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Physical lines -> records ``(file_id, delimiter, line_no, offset, record)``.

    ``line_no`` is the record's first line and ``offset`` the character
    position where it starts in its file (each line counts one extra
    character for its line break); lines of one record are joined with LF.
    Empty records (blank lines) are dropped. With ``strip_undecodable`` the
    U+FFFD marks of undecodable bytes are removed first. ``delimiter`` may be
    a column; a file is then assembled once for each of its delimiters.

    One pass over blocks of ``block_lines`` lines finds the lines that start a
    record: inside a block by a bounded window; per block the starts are
    counted for both states it can be entered in; a window over the small
    block table then fixes each block's state, the records before it and its
    character offset. No file is ever sorted in one task.
    """
    line = strip_replacement_chars("line") if strip_undecodable else F.col("line")
    file = ["file_id", "delimiter"]
    ls = lines.select("file_id", F.lit(delimiter).alias("delimiter"), "line_no", line.alias("line"))
    ls = ls.withColumn("_blk", F.floor(F.col("line_no") / block_lines).cast("long"))
    has_quote = F.contains("line", F.lit('"'))
    ls = ls.withColumn("_plain", has_quote & _ends_quoted(F.col("line"), F.col("delimiter")))
    ls = ls.withColumn("_quoted", ~has_quote | _ends_quoted(F.concat(F.lit('"'), "line"), F.col("delimiter")))
    ls = ls.withColumn("_fixed", F.when(F.col("_plain") == F.col("_quoted"), F.col("_plain").cast("int")))
    ls = ls.withColumn("_flip", (F.col("_plain") & ~F.col("_quoted")).cast("int")).drop("_plain", "_quoted")
    ls = ls.withColumn("_len", F.length("line") + 1)
    w_in = Window.partitionBy(*file, "_blk").orderBy("line_no")
    before = w_in.rowsBetween(Window.unboundedPreceding, -1)
    ls = _chain(ls, before).withColumn("_lb", F.coalesce(F.sum("_len").over(before), F.lit(0)))

    blocks = ls.groupBy(*file, "_blk").agg(
        F.max_by(F.col("_fixed") + F.col("_flips"), F.when(F.col("_fixed").isNotNull(), F.col("line_no"))).alias("_last_set"),
        F.sum("_flip").alias("_turns"),
        F.sum("_len").alias("_blk_chars"),
        F.count_if(_state(F.lit(0)) == 0).alias("_starts_plain"),
        F.count_if(_state(F.lit(1)) == 0).alias("_starts_quoted"),
    )
    blocks = blocks.withColumn("_fixed", (F.col("_last_set") + F.col("_turns")) % 2)
    blocks = blocks.withColumn("_flip", F.when(F.col("_last_set").isNull(), F.col("_turns") % 2).otherwise(0))
    w_blk = Window.partitionBy(*file).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = _chain(blocks, w_blk).withColumn("_entry", _state(F.lit(0)))
    starts = F.when(F.col("_entry") == 0, F.col("_starts_plain")).otherwise(F.col("_starts_quoted"))
    blocks = blocks.withColumn("_blk_starts", starts).select(
        *file,
        "_blk",
        "_entry",
        F.coalesce(F.sum("_blk_chars").over(w_blk), F.lit(0)).alias("_chars_before"),
        F.coalesce(F.sum("_blk_starts").over(w_blk), F.lit(0)).alias("_recs_before"),
    )

    j = ls.join(blocks, [*file, "_blk"], "inner")
    j = j.withColumn("_start", (_state(F.col("_entry")) == 0).cast("int"))
    j = j.withColumn("_rec", F.col("_recs_before") + F.sum("_start").over(w_in.rowsBetween(Window.unboundedPreceding, 0)))
    j = j.withColumn("_off", F.col("_chars_before") + F.col("_lb"))
    recs = j.groupBy(*file, "_rec").agg(
        F.min("line_no").alias("line_no"),
        F.min("_off").alias("offset"),
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_parts"),
    )
    recs = recs.select(*file, "line_no", "offset", F.array_join(F.col("_parts.line"), "\n").alias("record"))
    return recs.filter(F.col("record") != "")


def sniff_delimiters(lines: DataFrame, candidates: Sequence[str] = DELIMITERS) -> DataFrame:
    """``(file_id, delimiter)``: the candidate that gives the most consistent cell count.

    Each candidate cuts a file's first 4,096 characters into records and scores
    the number of records sharing its most common cell count of two or more; the
    highest score wins, ties in candidate order. A file no candidate splits is
    left out.
    """
    line = F.substring(strip_replacement_chars("line"), 1, SNIFF_CHARS)
    # Every line counts at least one character, so later lines start beyond the boundary.
    head = lines.filter(F.col("line_no") <= SNIFF_CHARS).select("file_id", "line_no", line.alias("line"))
    before = Window.partitionBy("file_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    head = head.withColumn("offset", F.coalesce(F.sum(F.length("line") + 1).over(before), F.lit(0))).filter(F.col("offset") < SNIFF_CHARS)
    head = head.groupBy("file_id").agg(F.array_join(F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n").alias("head"))
    head = head.select("file_id", F.substring("head", 1, SNIFF_CHARS).alias("head"))
    scores = [F.struct(_most_alike(F.col("head"), d).alias("score"), F.lit(-i), F.lit(d).alias("delimiter")) for i, d in enumerate(candidates)]
    best = head.select("file_id", F.array_max(F.array(*scores)).alias("best"))
    return best.filter(F.col("best.score") > 0).select("file_id", "best.delimiter")


def _most_alike(text: Column, delimiter: str) -> Column:
    """How many records of ``text`` share the commonest number of cells, of two or more."""
    cell = f'(?:"{_INNER}(?:"[^<d>\n]*+|\\z)|(?!")[^<d>\n]*+)'
    records = F.regexp_extract_all(F.concat(F.lit("\n"), text), _pattern(f"\n({cell}(?:<d>{cell})*+)", delimiter), F.lit(1))
    sizes = F.filter(F.transform(records, lambda r: F.size(split_cells(r, delimiter))), lambda n: n >= 2)
    return F.array_max(F.transform(F.array_distinct(sizes), lambda n: F.size(F.filter(sizes, lambda m: m == n))))


def read_sniffed(lines: DataFrame, candidates: Sequence[str] = DELIMITERS) -> DataFrame:
    """Every record of every upload: ``file_id, line_no, delimiter, cells``.

    The delimiter is sniffed first, as it decides where cells and so quoted
    cells start; a file without one takes the first candidate.
    """
    delims = broadcast_derived(sniff_delimiters(lines, candidates), "upload-delimiters")
    sniffed = lines.join(delims, "file_id", "left")
    recs = assemble_records(sniffed, F.coalesce("delimiter", F.lit(candidates[0])))
    return recs.select("file_id", "line_no", "delimiter", split_cells(F.col("record"), F.col("delimiter")).alias("cells"))


def read_fixed(lines: DataFrame, header: bool = False) -> DataFrame:
    """Comma-separated ``label, text`` records; extra cells ignored.

    Records with fewer than two cells or an empty label or text are dropped.
    With ``header`` the first record of each file is skipped.
    """
    recs = assemble_records(lines, strip_undecodable=False)
    recs = recs.withColumn("cells", split_cells(F.col("record"), ","))
    if header:
        first = recs.groupBy("file_id").agg(F.min("line_no").alias("_first"))
        recs = recs.join(broadcast_derived(first, "upload-first-records"), "file_id").filter(F.col("line_no") != F.col("_first")).drop("_first")
    out = recs.select(
        "file_id",
        "line_no",
        F.try_element_at("cells", F.lit(1)).alias("label"),
        F.try_element_at("cells", F.lit(2)).alias("text"),
    )
    return out.filter((F.col("label") != "") & F.col("text").isNotNull() & (F.col("text") != ""))


def first_records(records: DataFrame) -> DataFrame:
    """The first record of each file: ``file_id, line_no, cells``."""
    first = records.groupBy("file_id").agg(F.min_by(F.struct("line_no", "cells"), "line_no").alias("_f"))
    return first.select("file_id", "_f.line_no", "_f.cells")
