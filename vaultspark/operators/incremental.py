"""Stateful load steps: high-water mark, keyed upsert and SCD2 snapshot.

Each step takes the previous state of its target as a DataFrame and returns
the next state, so it can be tested without storage and applied the same way
in a batch job or a streaming micro-batch.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultspark.functions import FLOOR_TS, floor_timestamp, open_end_timestamp, version_key

log = logging.getLogger(__name__)


def high_water_mark(target: DataFrame, col: str = "load_ts") -> DataFrame:
    """One row, ``hwm_ts``: the greatest ``col`` ignoring NULL, else 1900-01-01."""
    return target.agg(F.coalesce(F.max(col), floor_timestamp()).alias("hwm_ts"))


def high_water_mark_value(target: DataFrame, col: str = "load_ts", name: str = "") -> dt.datetime:
    """The high-water mark as a value on the driver, logged.

    Only this one value leaves the cluster.
    """
    row = high_water_mark(target, col).first()
    value = row["hwm_ts"] if row is not None and row["hwm_ts"] is not None else FLOOR_TS
    log.info("high-water mark of %s.%s: %s", name or "table", col, value)
    return value


def incremental_upsert(target: DataFrame, delta: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Delete target rows whose key occurs in ``delta``, then insert all of ``delta``.

    The delta is not deduplicated.  Applying the same delta twice gives the
    same result.  The anti join shuffles both sides on the key only.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(delta.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(delta.select(*target.columns))


@dataclass(frozen=True)
class SnapshotColumns:
    """Meta column names of one satellite (SCD2) table."""

    version: str  # version key, e.g. hsh_sat_comic
    valid_from: str
    valid_to: str
    updated: str = "source_ts"


def first_snapshot(staged: DataFrame, key: str, meta: SnapshotColumns,
                   updated_at: str = "load_ts") -> DataFrame:
    """Open one version per staged row of an empty history."""
    return staged.select(
        *staged.columns,
        version_key(F.col(key), F.col(updated_at)).alias(meta.version),
        F.col(updated_at).alias(meta.updated),
        F.col(updated_at).alias(meta.valid_from),
        open_end_timestamp().alias(meta.valid_to),
    )


def scd2_changes(history: DataFrame, staged: DataFrame, key: str, meta: SnapshotColumns,
                 updated_at: str = "load_ts") -> DataFrame:
    """The versions that one timestamp-strategy snapshot of ``staged`` closes and opens.

    Per staged row (one per key):

    - no open version: open one (a NULL time opens a version with NULL start);
    - time after the open version's start: close it at that time and open a
      new version, even when the payload is unchanged;
    - otherwise (equal, earlier or NULL): nothing.

    Keys missing from ``staged`` keep their open version.  Only the keys and
    start times of open versions are compared; payloads are fetched for those that close.
    """
    opened = first_snapshot(staged, key, meta, updated_at)
    open_now = history.where(F.col(meta.valid_to) == open_end_timestamp())
    current = open_now.select(F.col(key).alias("_k"), F.col(meta.version).alias("_v"), F.col(meta.valid_from).alias("_from"))
    compared = opened.join(current, opened[key] == current["_k"], "left")
    newer = F.col(updated_at) > F.col("_from")
    inserts = compared.where(F.col("_k").isNull() | newer).select(*history.columns)
    closes = compared.where(F.col("_k").isNotNull() & newer).select("_v", F.col(updated_at).alias("_to"))
    closed = open_now.join(closes, F.col(meta.version) == F.col("_v")).select(
        *[F.col("_to").alias(c) if c == meta.valid_to else F.col(c) for c in history.columns])
    return closed.unionByName(inserts)


def scd2_snapshot(history: DataFrame | None, staged: DataFrame, key: str, meta: SnapshotColumns,
                  updated_at: str = "load_ts") -> DataFrame:
    """The whole history after one snapshot of ``staged``; see ``scd2_changes``."""
    if history is None:
        return first_snapshot(staged, key, meta, updated_at)
    return incremental_upsert(history, scd2_changes(history, staged, key, meta, updated_at), meta.version)
