"""Chat formatting of typed content parts, as column expressions.

A visitor turns each part of a message into text: text itself with its control
strings escaped, everything else into a placeholder whose attachment and token
count are recorded in order. Turns are joined into one string with the spans
that a loss counts, and ``read_turns`` reads everything back from it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
OTHER = "<|other|>"  # stands for parts of unknown type
#: Strings that mean something to this template or to common model vocabularies.
CONTROLS = (TURN, SAYS, END, *PLACEHOLDERS.values(), OTHER, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
PART_TYPE = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
PATCH, AUDIO_RATE, PAGE_TOKENS = 28, 12.5, 256  # pixels of a patch's side, tokens a second, tokens a page


def _first_characters() -> str:
    """A pattern for a control string's first character, before any backslashes and its rest."""
    rests: dict[str, list[str]] = {}
    for c in CONTROLS:
        rests.setdefault(c[0], []).append(re.sub(r"([^\w<>/])", r"\\\1", c[1:]))
    return "|".join(f"(?<={re.escape(a)})(?=\\\\*(?:{'|'.join(r)}))" for a, r in rests.items())


def escape(text: Column) -> Column:
    """Put one backslash more after the first character of each control string."""
    return F.regexp_replace(text, _first_characters(), r"\\")


def unescape(text: Column) -> Column:
    """Take that backslash away again."""
    rests = _first_characters().replace(r"(?=\\*", r"\\(?=\\*")
    return F.regexp_replace(text, rests, "")


def text_parts(text: Column) -> Column:
    """One text part: what a message without attachments consists of."""
    return F.array(F.named_struct(F.lit("type"), F.lit("text"), F.lit("text"), text).cast("struct<type:string,text:string>"))


def _visit(part: Column, fields: set[str]) -> Column:
    """``text`` of a text part; ``mark, kind, ref, tokens`` of any other."""
    get = lambda name, kind: part[name] if name in fields else F.lit(None).cast(kind)
    sizes = {
        "image": F.ceil(F.coalesce(get("width", "int"), F.lit(1)) / PATCH) * F.ceil(F.coalesce(get("height", "int"), F.lit(1)) / PATCH),
        "audio": F.ceil(F.coalesce(get("seconds", "double"), F.lit(0.0)) * AUDIO_RATE),
        "document": F.coalesce(get("pages", "int"), F.lit(1)) * PAGE_TOKENS,
    }
    kind, mark, tokens = part["type"], F.lit(OTHER), F.lit(0).cast("long")
    for name, own in PLACEHOLDERS.items():
        mark, tokens = F.when(kind == name, own).otherwise(mark), F.when(kind == name, sizes[name].cast("long")).otherwise(tokens)
    is_text = F.coalesce(kind == "text", F.lit(False))
    return F.struct(
        F.when(is_text, F.coalesce(get("text", "string"), F.lit(""))).alias("text"),
        F.when(~is_text, mark).alias("mark"),
        kind.alias("kind"),
        get("ref", "string").alias("ref"),
        tokens.alias("tokens"),
    )


def _body(seen: str) -> Column:
    """A message's text, with placeholders.

    Neighbouring text parts are joined before their control strings are escaped,
    as such a string may be spread over several parts.
    """
    places = F.filter(F.transform(seen, lambda s, i: F.when(s["mark"].isNotNull(), i)), lambda i: i.isNotNull())
    starts = F.concat(F.array(F.lit(0)), F.transform(places, lambda i: i + 1))
    ends = F.concat(places, F.array(F.size(seen)))
    text = lambda start, end: escape(F.array_join(F.slice(F.col(seen)["text"], start + 1, end - start), ""))
    mark = lambda end: F.coalesce(F.get(F.col(seen)["mark"], end), F.lit(""))
    return F.array_join(F.zip_with(starts, ends, lambda start, end: F.concat(text(start, end), mark(end))), "")


def format_conversations(messages: DataFrame, parts: str = "parts") -> DataFrame:
    """``conv_id, formatted, loss_spans, attachments`` of each conversation.

    Messages are ordered by turn, then role and content; repeated rows are all
    kept, null roles are empty, and null turns come first. ``loss_spans`` are
    the code points of assistant texts within ``formatted``; ``attachments`` lists
    references, kinds and expanded token counts in the order of placeholders.
    Parts of unknown type have a placeholder too, and no tokens.
    """
    element = messages.schema[parts].dataType.elementType
    seen = F.transform(F.coalesce(F.col(parts), F.array().cast(messages.schema[parts].dataType)), lambda p: _visit(p, set(element.names)))
    rows = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), seen.alias("seen"))
    rows = rows.withColumn("head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))).withColumn("body", _body("seen"))
    rows = rows.withColumn("text", F.concat("head", "body", F.lit(END)))
    attached = F.transform(F.filter("seen", lambda s: s["mark"].isNotNull()), lambda s: F.struct(s["kind"].alias("kind"), s["ref"].alias("ref"), s["tokens"].alias("tokens")))
    rows = rows.select("conv_id", "turn", "role", "text", F.length("head").alias("before"), F.length("body").alias("size"), attached.alias("attached"))

    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "attached")
    start = F.coalesce(F.sum(F.length("text")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("int") + F.col("before")
    span = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), (start + F.col("size")).alias("end")))
    rows = rows.select("conv_id", F.struct(F.row_number().over(in_order).alias("place"), "text", span.alias("span"), "attached").alias("turn"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return talks.select(
        "conv_id",
        F.array_join("turns.text", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        F.flatten("turns.attached").alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """``role, text`` of each turn of a formatted conversation, unescaped."""
    turns = F.filter(F.split(formatted, re.escape(TURN)), lambda t: t != "")
    inner = lambda t: F.substring_index(t, END, 1)
    return F.transform(
        turns,
        lambda t: F.struct(unescape(F.substring_index(t, SAYS, 1)).alias("role"), unescape(F.substring_index(inner(t), SAYS, -1)).alias("text")),
    )


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text that the loss counts, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turn counts, lengths and SHA-256 digests, all read back from the formatted text."""
    rows = formatted.withColumn("turns", read_turns(F.col("formatted"))).withColumn("loss", read_loss_text(F.col("formatted"), F.col("loss_spans")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").alias("n_attachments"),
    )
