"""Edit distance within a budget, over a band of diagonals."""

from __future__ import annotations

import numpy as np


def banded_distance(a: np.ndarray, b: np.ndarray, budget: int, shifts: range | None = None) -> int | None:
    """Edits between two arrays of symbols, or None beyond ``budget``.

    For each number of edits, the furthest place reached on each diagonal of
    the band is extended to the next mismatch. With ``shifts``, ``a`` may start
    anywhere in ``b`` from those offsets and end anywhere: the distance of ``a``
    to the best part of ``b``.
    """
    if shifts is None:
        if abs(len(a) - len(b)) > budget:
            return None
        n = min(len(a), len(b))
        differs = np.flatnonzero(a[:n] != b[:n])
        start = int(differs[0]) if len(differs) else n
        a, b = a[start:], b[start:]
        n = min(len(a), len(b))
        differs = np.flatnonzero(a[::-1][:n] != b[::-1][:n])
        end = int(differs[0]) if len(differs) else n
        a, b = a[: len(a) - end], b[: len(b) - end]
        if not len(a) or not len(b):
            return max(len(a), len(b))
    size, other, stops = len(a), len(b), {}

    def slide(d: int, i: int) -> int:
        """The first mismatch at or after ``i`` on diagonal ``d``."""
        if d not in stops:
            low, high = max(0, -d), min(size, other - d)
            part = a[low:high] != b[low + d : high + d] if high > low else np.zeros(0, bool)
            stops[d] = np.append(np.flatnonzero(part) + low, max(high, low))
        ends = stops[d]
        return i if i >= ends[-1] else int(ends[np.searchsorted(ends, i)])

    reach = {d: slide(d, 0) for d in (shifts if shifts is not None else (0,)) if 0 <= d <= other}
    goal = other - size
    for edits in range(budget + 1):
        if reach.get(goal, -1) >= size if shifts is None else any(i >= size for i in reach.values()):
            return edits
        if edits == budget or not reach:
            break
        further: dict[int, int] = {}
        for d, i in reach.items():
            for e, j in ((d, i + 1), (d + 1, i), (d - 1, i + 1)):
                if j <= size and 0 <= j + e <= other and j > further.get(e, -1):
                    further[e] = j
        reach = {d: slide(d, i) for d, i in further.items()}
    return None
