"""Rows joined with the next one by number, without sorting all rows in one place."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_RANGES = 4096


def with_next(rows: DataFrame, id: str, columns: Sequence[str], size: int = 1000) -> DataFrame:
    """``rows`` with ``next_<column>`` of the row that follows by ``id``; the first row follows the last.

    Rows with the same id follow each other in the order of ``columns``; rows
    without one are left out. The ids are cut into ranges of about ``size`` rows,
    or MOST_RANGES larger ones. Each range is sorted by itself; the first row of
    each also goes to the range before.
    """
    n = rows.select(id).count()
    ranges = min(max(1, n // size), MOST_RANGES)
    found = rows.select(F.min(id).alias("least"), F.percentile_approx(id, [i / ranges for i in range(ranges)], 100_000).alias("starts")).first()
    starts = np.unique([found["least"], *(found["starts"] or [])]) if found["least"] is not None else np.zeros(1)

    @F.pandas_udf("own int, before int")
    def place(ids: pd.Series) -> pd.DataFrame:
        own = np.searchsorted(starts, ids, "right") - 1
        before = np.where(starts[own] == ids, (own - 1) % len(starts), -1)
        return pd.DataFrame({"own": own.astype(np.int32), "before": before.astype(np.int32)})

    placed = rows.where(F.col(id).isNotNull()).withColumn("_at", place(F.col(id)))
    copies = F.array(*[F.struct(F.col(f"_at.{c}").alias("range"), F.lit(c == "before").alias("copy")) for c in ("own", "before")])
    placed = placed.select(*rows.columns, F.inline(copies).alias("_range", "_copy")).where("_range >= 0")
    in_order = Window.partitionBy("_range").orderBy("_copy", id, *columns)
    following = {f"next_{c}": F.lead(c).over(in_order) for c in columns}
    return placed.withColumns(following).where("not _copy").drop("_range", "_copy")
