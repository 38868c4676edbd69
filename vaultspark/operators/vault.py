"""Hub, link and satellite-stage builders, independent of any one schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultspark.functions import hash_key
from vaultspark.operators.latest import last_seen, latest_per_key


def build_hub(rows: DataFrame, keys: Sequence[str], hash_col: str, source: str,
              business_key: Mapping[str, Column], load_col: str = "load_ts") -> DataFrame:
    """One row per distinct business key: hash key, stored key, source, last seen.

    ``rows`` is already filtered to usable keys.  The hash is taken after the
    deduplication, once per key.  ``load_ts`` is the key's greatest load time,
    or NULL when any of its rows has none.
    """
    agg = rows.groupBy(*keys).agg(last_seen(load_col).alias("load_ts"))
    return agg.select(
        hash_key(*[F.col(k) for k in keys], F.lit(source)).alias(hash_col),
        *[expr.alias(name) for name, expr in business_key.items()],
        F.lit(source).alias("source_nm"),
        F.col("load_ts").cast("timestamp_ntz").alias("load_ts"),
    )


def build_link(rows: DataFrame, keys: Sequence[tuple[str, str]], link_hash_col: str, source: str,
               load_col: str = "load_ts", natural: bool = False) -> DataFrame:
    """One row per distinct combination of natural keys ever seen together.

    ``keys`` pairs each natural key column with the name of its hub hash
    column.  The link hash is built from the natural keys and the source, not
    from the hub hashes.  No source column is output.  With ``natural`` the natural keys are, after the other columns.
    """
    names = [k for k, _ in keys]
    agg = rows.groupBy(*names).agg(last_seen(load_col).alias("load_ts"))
    return agg.select(
        hash_key(*[F.col(k) for k in names], F.lit(source)).alias(link_hash_col),
        *[hash_key(F.col(k), F.lit(source)).alias(h) for k, h in keys],
        F.col("load_ts").cast("timestamp_ntz").alias("load_ts"),
        *(names if natural else ()),
    )


def stage_satellite(rows: DataFrame, keys: Sequence[str], hash_col: str, hash_expr: Column,
                    payload: Mapping[str, str], tiebreak: Sequence[str] = (),
                    load_col: str = "load_ts") -> DataFrame:
    """Newest payload per business key, with the hub hash of the key.

    There is no high-water mark: every row takes part.  A NULL load time
    counts as newest; ties go to the greatest payload (``tiebreak`` order).
    """
    cols = list(dict.fromkeys([*keys, *payload.keys(), load_col]))
    newest = latest_per_key(rows.select(*cols), keys, load_col, tiebreak=tiebreak)
    return newest.select(
        hash_expr.alias(hash_col),
        *[F.col(src).alias(dst) for src, dst in payload.items()],
        F.col(load_col).alias("load_ts"),
    )
