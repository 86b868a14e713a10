"""Label-preserving text variants, as seeded column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.hashing import uniform_choice, unit_hash

# Intensifier rules: a key word and the words that may replace its first
# occurrence (the key itself included), tried in this order.
DEFAULT_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("很", ("很", "特别", "格外", "相当")),
    ("非常", ("非常", "十分", "极其")),
    ("有点", ("有点", "有些", "略微")),
)

# Emphatic endings that may be appended.
DEFAULT_TAILS = ("！", "!!", "！！！", "~", "～～", "~!", "!~")

# Interjection characters whose first occurrence may be stretched.
DEFAULT_INTERJECTIONS = ("哈", "啊", "哦", "呀", "呜", "啦")

# A text already ending in one of these gets no extra tail.
SENTENCE_ENDINGS = ("。", "？", "！", "!", "~")


def augment_text(
    df: DataFrame,
    text_col: str,
    out_col: str,
    key_cols: Sequence[str],
    seed,
    rules=DEFAULT_RULES,
    tails=DEFAULT_TAILS,
    interjections=DEFAULT_INTERJECTIONS,
    max_chars: int = 256,
    p_rule: float = 0.5,
    p_tail: float = 0.4,
    p_stretch: float = 0.3,
) -> DataFrame:
    """Append ``out_col``, a seeded variant of ``text_col``.

    1. For each rule in order, if its key occurs, with probability ``p_rule``
       its first occurrence becomes a uniformly chosen replacement.
    2. If the text is at most ``max_chars`` long and does not already end in
       sentence-final punctuation, with probability ``p_tail`` a uniform tail
       is appended.
    3. With probability ``p_stretch`` the first interjection character is
       written two or three times.
    4. The result is cut to ``max_chars`` code points.

    Every draw hashes (seed, its own salt, ``key_cols``), so variants are
    repeatable and independent of partitioning. Each step is its own column so
    the expression is not re-evaluated per later step.
    """

    def u(salt: str) -> Column:
        return unit_hash(seed, f"augment:{salt}", *key_cols)

    s = "_aug"
    df = df.withColumn(s, F.col(text_col))
    for i, (key, choices) in enumerate(rules):
        pos = F.instr(F.col(s), key)
        fire = (pos > 0) & (u(f"rule{i}") < p_rule)
        pick = uniform_choice(list(choices), u(f"rule{i}:pick"))
        df = df.withColumn(
            s, F.when(fire, F.overlay(F.col(s), pick, pos, F.lit(len(key)))).otherwise(F.col(s))
        )

    ends = F.lit(False)
    for e in SENTENCE_ENDINGS:
        ends = ends | F.col(s).endswith(e)
    add_tail = (F.length(F.col(s)) <= max_chars) & ~ends & (u("tail") < p_tail)
    df = df.withColumn(
        s, F.when(add_tail, F.concat(F.col(s), uniform_choice(list(tails), u("tail:pick")))).otherwise(F.col(s))
    )

    chars = "".join(interjections)
    pattern = f"(?s)^(.*?)([{chars}])(.*)$"
    times = F.lit(2) + F.least(F.floor(u("stretch:times") * 2), F.lit(1)).cast("int")
    stretched = F.concat(
        F.regexp_extract(F.col(s), pattern, 1),
        F.repeat(F.regexp_extract(F.col(s), pattern, 2), times),
        F.regexp_extract(F.col(s), pattern, 3),
    )
    has_interjection = F.col(s).rlike(f"[{chars}]")
    df = df.withColumn(s, F.when(has_interjection & (u("stretch") < p_stretch), stretched).otherwise(F.col(s)))
    return df.withColumn(out_col, F.substring(F.col(s), 1, max_chars)).drop(s)
