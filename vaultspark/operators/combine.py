"""Combining many DataFrames of the same columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, as a balanced tree.

    Chaining ``a.union(b).union(c)...`` makes each step analyze a plan one
    level deeper, which costs quadratic driver time for many parts; a
    balanced tree keeps every intermediate plan shallow.  The executed plan
    is the same flat union.
    """
    if not parts:
        raise ValueError("union_all needs at least one DataFrame")
    level = list(parts)
    while len(level) > 1:
        nxt = [level[i].unionByName(level[i + 1]) for i in range(0, len(level) - 1, 2)]
        if len(level) % 2:
            nxt.append(level[-1])
        level = nxt
    return level[0]
