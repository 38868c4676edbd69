"""Compare a job's result with a reference query run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame

# Tables a reference query may read, registered as DuckDB views over Parquet files.
SOURCE_TABLES = ("comic_feed", "load_runs", "api_payloads", "comic_versions", "events", "lineitem", "documents")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def duckdb_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the source tables of ``base`` as views."""
    import duckdb

    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def compare(df: DataFrame, sql: str, base: str) -> tuple[bool, str]:
    """Multiset comparison of a DataFrame with the reference query's rows.

    Columns are matched by name; floats are compared to 9 decimals.
    """
    cols, expected = duckdb_rows(sql, base)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        return False, f"missing columns {missing}; have {df.columns}"
    actual = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    a = Counter(tuple(_norm(v) for v in r) for r in actual)
    e = Counter(tuple(_norm(v) for v in r) for r in expected)
    if a == e:
        return True, f"{sum(a.values())} rows match"
    only_a = list((a - e).elements())[:3]
    only_e = list((e - a).elements())[:3]
    return False, (f"rows: spark {sum(a.values())}, reference {sum(e.values())}; "
                   f"only in spark {only_a}; only in reference {only_e}")
