"""Projections and row filters used by every load step."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultspark.functions import ntz_literal


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select ``mapping``'s keys, renamed to its values, in mapping order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def tag_record_source(df: DataFrame, name: str, column: str = "source_nm") -> DataFrame:
    """Add the constant record source that is part of every hub and link hash."""
    return df.withColumn(column, F.lit(name))


def not_null(cols: Iterable[str]) -> Column:
    """True when none of the columns is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def non_empty(cols: Iterable[str]) -> Column:
    """True when none of the columns is NULL or exactly '' (no trimming)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != F.lit(""))
    return cond


def filter_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any of the key columns is NULL."""
    return df.where(not_null(cols))


def filter_non_empty(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any of the key columns is NULL or ''; ' ' is kept."""
    return df.where(non_empty(cols))


def filter_after_watermark(df: DataFrame, col: str, hwm: dt.datetime) -> DataFrame:
    """Keep rows strictly newer than the high-water mark; NULL is never newer."""
    return df.where(F.col(col) > ntz_literal(hwm))


def prefilter_for_watermark(df: DataFrame, col: str, hwm: dt.datetime) -> DataFrame:
    """Rows that can still matter to a keyed load above ``hwm``.

    A key's last-seen time is above the mark only if one of its rows is, and a
    NULL time hides the key, so rows at or below the mark can be dropped
    before the deduplication.  This lets the filter reach the Parquet scan.
    """
    return df.where((F.col(col) > ntz_literal(hwm)) | F.col(col).isNull())
