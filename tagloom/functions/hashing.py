"""Seeded, partition-independent randomness.

Spark has no row order and ``rand()`` depends on partitioning, so every random
choice in this library comes from a hash of (seed, salt, row key). The same
input and seed give the same result on any cluster layout, and each
independent draw gets its own salt.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_52 = float(1 << 52)


def _key_parts(seed, salt: str, keys) -> list[Column]:
    parts = [F.lit(str(seed)), F.lit(salt)]
    for k in keys:
        parts.append((F.col(k) if isinstance(k, str) else k).cast("string"))
    return parts


def seeded_hex(seed, salt: str, *keys) -> Column:
    """MD5 hex digest of ``seed:salt:key...``."""
    return F.md5(F.concat_ws(":", *_key_parts(seed, salt, keys)))


def unit_hash(seed, salt: str, *keys) -> Column:
    """A uniform double in [0, 1): the first 13 hex digits of the digest over 2^52."""
    h = seeded_hex(seed, salt, *keys)
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("long") / F.lit(_TWO_POW_52)


def seeded_uuid(seed, salt: str, *keys) -> Column:
    """A lower-case 8-4-4-4-12 identifier derived from the digest."""
    h = seeded_hex(seed, salt, *keys)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def uniform_choice(options: list[str], u: Column) -> Column:
    """Pick one of ``options`` with the uniform draw ``u``."""
    n = len(options)
    idx = F.least(F.floor(u * n).cast("int"), F.lit(n - 1)) + 1
    return F.try_element_at(F.array(*[F.lit(o) for o in options]), idx)
