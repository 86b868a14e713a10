"""Repeated lines across documents, up to one edited word, by a deletion-neighbourhood join.

Two lines are within one word edit (a word replaced, inserted or deleted) just
when they become equal after deleting at most one word at the same place. Every
line therefore emits one hashed key per place and the lines of a key are all
within one edit of each other, so each only has to meet the earliest of them:
no pairs are formed, however common a line is.

Lines of few words are compared the same way by their characters.

Most lines have no neighbour. A first round deletes whole blocks of words, a few
keys a line, and only lines that share such a key enter the full neighbourhood.
Everything is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.llm.graph import only_near
from tagloom.session import materialize

def _plain(line: Column) -> Column:
    return F.lower(F.trim(line))


def _count(line: Column) -> Column:
    """How many parts single spaces make of a line."""
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def units(line: Column, edit_words: int) -> Column:
    """What one edit may change, parted by spaces: the words, or the characters if there are under ``edit_words`` words.

    Characters are marked, so that none equals a word.
    """
    characters = F.regexp_replace(F.replace(line, F.lit(" "), F.lit("\u0002")), "(?s)(.)", "$1\u0001 ")
    return F.when(_count(line) >= edit_words, line).otherwise(F.rtrim(characters))


def _lines(docs: DataFrame, text: str, min_chars: int) -> DataFrame:
    """Lines to compare, none of them blank, with their document, position and 96-bit hash."""
    body = F.col(text)
    rows = docs.where(F.col("doc_id").isNotNull() & body.isNotNull())
    # Both are made before the lines are, once a document.
    rows = rows.select("doc_id", F.xxhash64(body).alias("version"), F.split(body, "\n").alias("lines"))
    rows = rows.select("doc_id", "version", F.posexplode("lines").alias("line_no", "line")).where((F.length("line") >= min_chars) & F.rlike("line", F.lit(r"\S")))
    rows = rows.select(F.struct("doc_id", "version", "line_no").alias("place"), _plain(F.col("line")).alias("line"))
    return rows.select("place", "line", F.xxhash64("line").alias("h1"), F.hash("line").alias("h2"))


def block_keys(line: Column, words: Column, blocks: int) -> Column:
    """Keys of a line with one of ``blocks`` stretches of its words deleted.

    They are made twice: for partners of at most the same length, and for
    partners one word longer, where this line is the one that lacks a word.
    What follows the stretch is counted from the end, so that a missing word
    shifts nothing.
    """

    def key(size: Column, i: int) -> Column:
        step = F.ceil(size / blocks).cast("int")
        before, after = step * i, F.greatest(size - step * (i + 1), F.lit(0))
        return F.xxhash64(size, F.lit(i), F.call_function("substring_index", line, F.lit(" "), before), F.call_function("substring_index", line, F.lit(" "), -after))

    return F.array(*(key(size, i) for size in (words, words + 1) for i in range(blocks)))


def word_keys(texts: DataFrame, blocks: int) -> DataFrame:
    """``h1, h2, first, key`` of each line with any one word deleted or one gap opened.

    Only places inside the stretches in ``shared`` count, numbered as in
    ``block_keys``. The words on either side are hashed with their distance from
    their end of the line and xored in running sums, so a line costs as much as
    its words.
    """
    # One more place after the last word, for a gap at the end.
    places = F.posexplode(F.concat(F.split("line", " "), F.array(F.lit(None).cast("string"))))
    rows = texts.repartition("h1", "h2").select("h1", "h2", "first", "words", "shared", places.alias("i", "word"))
    known = F.col("word").isNotNull()
    rows = rows.withColumn("left", F.when(known, F.xxhash64("word", "i")).otherwise(0))
    rows = rows.withColumn("right", F.when(known, F.xxhash64("word", F.col("i") - F.col("words"))).otherwise(0))
    line = Window.partitionBy("h1", "h2")
    before = line.orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.bit_xor("left").over(before), F.lit(0)))
    rows = rows.withColumn("since", F.bit_xor("right").over(line).bitwiseXOR(F.coalesce(F.bit_xor("right").over(before), F.lit(0))))

    def inside(size: Column, more: int) -> Column:
        return F.array_contains("shared", (F.floor(F.col("i") / F.ceil(size / blocks)) + more * blocks).cast("int"))

    longer = F.col("words") + 1
    deleted = F.when(known & inside(F.col("words"), 0), F.xxhash64("words", "i", "before", F.col("since").bitwiseXOR(F.col("right"))))
    opened = F.when(inside(longer, 1), F.xxhash64(longer, "i", "before", "since"))
    return rows.select("h1", "h2", "first", F.explode(F.array(deleted, opened)).alias("key")).where("key is not null")


def within_one_word(a: Column, b: Column) -> Column:
    """Whether two word arrays are at most one replaced, inserted or deleted word apart."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    back = F.zip_with(F.reverse(a), F.reverse(b), lambda x, y: x.eqNullSafe(y))
    longer = F.greatest(F.size(a), F.size(b))
    run = lambda flags: F.coalesce(F.nullif(F.array_position(flags, False), F.lit(0)) - 1, longer)
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (run(same) + run(back) >= longer - 1)


def repeated_lines(docs: DataFrame, text: str = "text", min_chars: int = 1, edit_words: int = 8, blocks: int = 2) -> DataFrame:
    """Lines that an earlier line repeats, exactly or up to one edit: ``doc_id, version, line_no, first``.

    Earlier means a smaller ``doc_id``, then a smaller position. Case and outer
    blanks don't count. An edit changes one word, or one character in lines under
    ``edit_words`` words; lines under as many characters repeat only exactly.
    Blank lines and those under ``min_chars`` characters never repeat, and rows
    without an id or text have no lines. Words are what single spaces part. ``version`` tells rows that share
    an id apart; whole copies of a row share their lines and repeat nothing.
    """
    lines = _lines(docs, text, min_chars)
    parted = lines.withColumn("line", units(F.col("line"), edit_words)).withColumn("words", _count(F.col("line")))
    firsts = materialize(
        parted.withColumn("keys", F.when(F.col("words") >= edit_words, block_keys(F.col("line"), F.col("words"), blocks))).groupBy("h1", "h2").agg(F.min("place").alias("first"), F.count("*").alias("times"), F.any_value("keys").alias("keys")),
        "line-firsts",
    )
    keyed = firsts.select("h1", "h2", F.posexplode("keys").alias("stretch", "key"))
    shared = materialize(keyed.groupBy("key").count().where("count > 1").select("key"), "line-keys")
    near = only_near(keyed, shared, "key").join(shared, "key").groupBy("h1", "h2").agg(F.collect_set("stretch").alias("shared"))
    near = materialize(near, "line-candidates")
    texts = only_near(lines.select("h1", "h2", "line"), near, "h1").groupBy("h1", "h2").agg(F.any_value("line").alias("line"))
    texts = texts.join(near, ["h1", "h2"])
    texts = texts.withColumn("line", units(F.col("line"), edit_words)).withColumn("words", _count(F.col("line")))
    texts = materialize(texts.join(firsts.select("h1", "h2", "first"), ["h1", "h2"]), "line-texts")
    variants = word_keys(texts, blocks)
    earliest = variants.groupBy("key").agg(F.min("first").alias("other"), F.count("*").alias("lines")).where("lines > 1").drop("lines")
    met = variants.select("key", "h1", "h2").join(earliest, "key").groupBy("h1", "h2").agg(F.min("other").alias("other"))
    pairs = met.join(texts.select("h1", "h2", "first", "line"), ["h1", "h2"]).where("other < first")
    pairs = pairs.join(texts.select(F.col("first").alias("other"), F.col("line").alias("other_line")), "other")
    edited = pairs.where(within_one_word(F.split("line", " "), F.split("other_line", " "))).select("h1", "h2", F.col("other").alias("earlier"))
    known = firsts.select("h1", "h2", "first", "times").join(edited, ["h1", "h2"], "left").where("times > 1 or earlier is not null")
    known = materialize(known.select("h1", "h2", F.coalesce("earlier", "first").alias("first")), "line-repeats")
    found = only_near(lines.select("place", "h1", "h2"), known, "h1").join(known, ["h1", "h2"]).where("first < place")
    return found.select("place.*", "first")


def drop_repeated_lines(docs: DataFrame, text: str = "text", min_chars: int = 1) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds, and with ``lines_removed``.

    The remaining lines keep their order and spelling; all other columns and
    rows stay, also rows whose every line went (their text is then empty).
    """
    gone = repeated_lines(docs, text, min_chars).groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(F.collect_set("line_no").alias("_gone"))
    rows = docs.drop("lines_removed").withColumn("_hash", F.xxhash64(text))
    rows = rows.join(gone, (F.col("doc_id") == F.col("_id")) & (F.col("_hash") == F.col("_version")), "left")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_gone", i)), "\n")
    rows = rows.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(kept))
    return rows.withColumn("lines_removed", F.coalesce(F.size("_gone"), F.lit(0))).drop("_hash", "_id", "_version", "_gone")
