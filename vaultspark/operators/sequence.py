"""Per-key sequences that stay balanced when one key is hot.

``lag`` over ``Window.partitionBy(key)`` puts every row of a key in one task.
A key that holds a large share of the rows (a comic polled on every run)
then makes one task do that share of the work.  ``previous_in_sequence``
splits each key's sequence into time buckets: the lag is taken inside each
(key, bucket) group, and only the first row of a bucket looks up the last
row of the key's previous non-empty bucket, which comes from a
one-row-per-bucket aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str], carry: Sequence[str]) -> Column:
    names = list(dict.fromkeys([*order, *carry]))
    return F.struct(*[F.col(c).alias(c) for c in names])


def previous_in_sequence(df: DataFrame, key: Sequence[str], order: Sequence[str], carry: Sequence[str],
                         time_col: str, bucket: str = "hour", prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for every ``c`` in ``carry``: its value in the key's previous row.

    Rows are ordered by ``order`` ascending with NULL first; ``order`` must
    start with ``time_col`` (non-NULL) and must not repeat within a key.  The
    first row of a key gets NULLs.  Work per task is bounded by the rows of
    one key in one ``bucket`` of ``time_col``.
    """
    key = list(key)
    b = F.date_trunc(bucket, F.col(time_col)).alias("_bucket")
    rows = df.select("*", b)
    inner = Window.partitionBy(*key, "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    with_lag = rows.select(
        "*",
        F.row_number().over(inner).alias("_pos"),
        *[F.lag(F.col(c)).over(inner).alias(f"_lag_{c}") for c in carry],
    )
    # Last row of every (key, bucket), then the previous bucket's last row per key.
    last = rows.groupBy(*key, "_bucket").agg(F.max(_order_struct(order, carry)).alias("_last"))
    per_key = Window.partitionBy(*key).orderBy("_bucket")
    before = last.select(*key, "_bucket", F.lag("_last").over(per_key).alias("_before"))
    joined = with_lag.join(before, on=[*key, "_bucket"], how="left")
    first = F.col("_pos") == 1
    return joined.select(
        *df.columns,
        *[F.when(first, F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"{prefix}{c}")
          for c in carry],
        F.when(first, F.col("_before").isNotNull()).otherwise(F.lit(True)).alias(f"{prefix}exists"),
    )
