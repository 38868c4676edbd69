"""Newest row per key, computed as an aggregate rather than a window.

A window ``row_number() over (partition by key order by ts desc)`` sends every
row of a key to one task, so one hot key (a comic re-polled on every run) makes
one straggler task.  ``max(struct(...))`` is an ordinary aggregate: Spark
combines it map-side before the shuffle, so each task ships at most one row per
key and the hot key costs no more than any other.

Struct comparison is field by field with NULL lowest, which gives the
tie rules directly: order column first (a NULL order value can be made the
newest by a leading ``is null`` flag), then tie-break columns descending.
Strings compare by their UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_struct(order_col: str, tiebreak: Sequence[str] = (), carry: Sequence[str] = (),
                  nulls_newest: bool = True) -> Column:
    """Struct whose maximum is the newest row.

    Fields: ``_n`` (order value is NULL, only when NULLs count as newest), the
    order value, the tie-break columns, then ``carry`` columns (ties on all of
    them are identical rows).
    """
    fields = []
    if nulls_newest:
        fields.append(F.col(order_col).isNull().alias("_n"))
    fields.append(F.col(order_col).alias(order_col))
    seen = {order_col}
    for c in list(tiebreak) + list(carry):
        if c not in seen:
            fields.append(F.col(c).alias(c))
            seen.add(c)
    return F.struct(*fields)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                   tiebreak: Sequence[str] = (), nulls_newest: bool = True) -> DataFrame:
    """Keep the newest row per key, with all of its columns.

    The newest row has the greatest ``order_col`` (a NULL counts as newer than
    any value when ``nulls_newest``); ties go to the row greatest in
    ``tiebreak`` order, NULL lowest, then in the remaining columns.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    best = newest_struct(order_col, tiebreak, rest, nulls_newest)
    agg = df.groupBy(*keys).agg(F.max(best).alias("_best"))
    return agg.select(*keys, *[F.col("_best")[c].alias(c) for c in rest]).select(*df.columns)


def last_seen(col: str) -> Column:
    """Greatest value of ``col``, or NULL when any value is NULL."""
    return F.when(F.max(F.col(col).isNull()), F.lit(None)).otherwise(F.max(col))
