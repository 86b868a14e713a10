"""Join helpers with an explicit size check on the broadcast side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.session import materialize

# Dimension tables at or under this many rows are shipped to every task;
# larger ones are joined by shuffle.
BROADCAST_MAX_ROWS = 200_000


def broadcast_checked(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(small)`` when it has at most ``max_rows`` rows, else ``small``.

    For stored dimension tables: the count scans the small table only.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def broadcast_derived(small: DataFrame, name: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast_checked`` for a small table computed from the corpus (per-class counts, quotas).

    The table is written once and the size check counts the written rows, so
    the corpus is not read again for the check, and the join reads the
    finished table. Above ``max_rows`` it is joined by shuffle instead.
    """
    return broadcast_checked(materialize(small, name), max_rows)
