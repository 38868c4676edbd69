"""A file layout in which a filter on any one of several columns skips most files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _number(df: DataFrame, name: str) -> Column:
    """A number in the order of the column: texts count by their first four bytes."""
    if isinstance(df.schema[name].dataType, T.StringType):
        head = F.substring(F.rpad(F.hex(F.encode(F.substring(name, 1, 4), "UTF-8")), 8, "0"), 1, 8)
        return F.conv(head, 16, 10).cast("double")
    return F.col(name).cast("double")


def along_curve(df: DataFrame, columns: Sequence[str], files: int, bits: int = 4) -> DataFrame:
    """Deal the rows to ``files`` partitions along a Z-shaped curve through the columns.

    Each column is cut into 2**``bits`` ranges with about as many rows, NULLs
    being in the first.  The curve takes one bit of each column in turn, so rows close in any column tend to share a file, and the
    least and greatest values that Parquet keeps per file are close together
    for every column.  Written as it is, a lookup by any one of the
    columns then opens few files.
    """
    steps = [i / 2**bits for i in range(1, 2**bits)]
    edges = df.agg(*[F.percentile_approx(_number(df, c), steps, 1000).alias(c) for c in columns]).first()
    place = F.lit(0).cast("long")
    for i, name in enumerate(columns):
        number = _number(df, name)
        rank = F.lit(0)
        for edge in edges[name] or []:
            rank = rank + F.when(number > edge, 1).otherwise(0)
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(rank, bit).bitwiseAND(1).cast("long"), bit * len(columns) + len(columns) - 1 - i)
    return df.withColumn("_place", place).repartitionByRange(files, "_place").drop("_place")
