"""Column expressions for post text: whitespace handling, cleaning, cutting.

Everything here is a plain ``Column -> Column`` function built from Spark's
JVM-side string functions, so it stays inside whole-stage codegen and works on
batch and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters treated as whitespace: U+0009-000D, U+001C-0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# Spelled out because Java's \s, (?U)\s and RE2's \s each match a different set.
WS_CHARS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WS = f"[{WS_CHARS}]"
NON_WS = f"[^{WS_CHARS}]"

# Default stop phrases removed by clean_text: the repost marker, then the
# "sent from" client phrase.
DEFAULT_STOP_PHRASES = ("转发微博", "来自")

URL_PATTERN = f"https?://{NON_WS}+|www\\.{NON_WS}+"
MENTION_PATTERN = f"@{NON_WS}+"
TOPIC_PATTERN = "#([^#]+)#"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_text(content: Column | str = "content", text: Column | str = "text") -> Column:
    """A record's text: ``content`` when it is not null, otherwise ``text``."""
    return F.coalesce(_col(content), _col(text))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing characters of the 29-character whitespace class."""
    return F.regexp_replace(_col(c), f"^{WS}+|{WS}+$", "")


def has_visible_char(c: Column | str) -> Column:
    """True when the text holds at least one character outside the whitespace class."""
    return _col(c).rlike(NON_WS)


def clean_text(c: Column | str, stop_phrases: Sequence[str] = DEFAULT_STOP_PHRASES) -> Column:
    """Remove URLs, mentions, ``#topic#`` markers and stop phrases; collapse whitespace.

    The steps run in a fixed order and each replaces every match:
    URLs and mentions become a space, a ``#...#`` pair becomes its inner text
    (line breaks allowed), each stop phrase becomes a space, then every run of
    whitespace becomes one space and the ends are trimmed. Not idempotent:
    ``##a##`` gives ``#a#``.
    """
    s = _col(c)
    s = F.regexp_replace(s, URL_PATTERN, " ")
    s = F.regexp_replace(s, MENTION_PATTERN, " ")
    s = F.regexp_replace(s, TOPIC_PATTERN, "$1")
    for phrase in stop_phrases:
        s = F.replace(s, F.lit(phrase), F.lit(" "))
    s = F.regexp_replace(s, f"{WS}+", " ")
    return F.trim(s)


def truncate_text(c: Column | str, max_chars: int = 256) -> Column:
    """First ``max_chars`` code points (Spark counts code points, so pairs stay whole)."""
    return F.substring(_col(c), 1, max_chars)


def one_line(c: Column | str) -> Column:
    """Strip whitespace at both ends, then turn each LF and CR into one space."""
    return F.translate(strip_ws(c), "\n\r", "  ")


def strip_replacement_chars(c: Column | str) -> Column:
    """Drop U+FFFD, which marks bytes that could not be decoded."""
    return F.replace(_col(c), F.lit("\ufffd"), F.lit(""))


# A finite decimal number as written in a cell: optional sign, digits with an
# optional point (or a point and digits), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def finite_number(c: Column | str) -> Column:
    """The cell's value when, stripped of whitespace, it is a finite decimal number; else null.

    Stricter than a cast, which would also accept forms such as ``1d``,
    ``NaN`` or ``Infinity``.
    """
    t = strip_ws(c)
    d = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)
