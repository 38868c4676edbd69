"""Joins that publish marts from the vault: current versions and newest pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultspark.functions import open_end_timestamp


def current_versions(sat: DataFrame, valid_to: str) -> DataFrame:
    """Open satellite versions: those whose end is 9999-12-31."""
    return sat.where(F.col(valid_to) == open_end_timestamp())


def join_hub_satellite(hub: DataFrame, sat: DataFrame, key: str, payload: Sequence[str],
                       valid_to: str | None = None) -> DataFrame:
    """Attach satellite attributes to every hub row; hub rows without any keep NULLs.

    With ``valid_to`` only the open version is joined (one row per hub key);
    without it every version is joined, which repeats a key that has history.
    The satellite's own ``load_ts`` is not carried, so the hub's stays.
    """
    side = current_versions(sat, valid_to) if valid_to else sat
    side = side.select(F.col(key), *[F.col(c) for c in payload])
    return hub.join(side, on=key, how="left")


def newest_pair(link: DataFrame, near_key: str, far_key: str, natural: DataFrame,
                natural_col: str, out_col: str) -> DataFrame:
    """The newest far-side natural key per near key of a link.

    ``natural`` maps ``far_key`` (a hub hash) to its natural key
    ``natural_col``.  The newest pair has the greatest load time, NULL
    counting as newest; ties go to the greatest natural key.  Pairs are chosen
    by their times alone, so natural keys, which may be long texts, are fetched
    only for the newest pairs.  If ``natural`` has a column ``_known``, a chosen key
    for which it is false becomes NULL.
    """
    time = F.struct(F.col("load_ts").isNull(), F.col("load_ts"))
    newest = link.groupBy(near_key).agg(F.max(time).alias("_newest"))
    chosen = link.join(newest, near_key).where(time.eqNullSafe(F.col("_newest"))).select(near_key, far_key)
    found = chosen.join(natural, far_key, "left").groupBy(near_key)
    if "_known" not in natural.columns:
        return found.agg(F.max(natural_col).alias(out_col))
    best = found.agg(F.max(F.struct(natural_col, "_known")).alias("_best"))
    return best.select(near_key, F.when(F.col("_best._known"), F.col("_best")[natural_col]).alias(out_col))


def key_at(key: str, time: str) -> Column:
    """A hash that a hub row and a version share if they have the same key and load time."""
    return F.xxhash64(key, F.col(time).isNull(), time)


def unmatched(hub: DataFrame, versions: DataFrame, key: str, valid_from: str) -> DataFrame:
    """``_at``, the ``key_at`` of hub rows and open versions that don't have exactly one of the other at their load time.

    Only these hashes are sent.
    """
    sides = (hub.select(key_at(key, "load_ts").alias("_at"), F.lit(1).alias("_in"))
             .unionAll(versions.select(key_at(key, valid_from), F.lit(-2))))
    return sides.groupBy("_at").agg(F.sum("_in").alias("_in"), F.count(F.lit(1)).alias("_n")).where("_in != -1 or _n != 2").select("_at")


def all_pairs(link: DataFrame, near_key: str, far_key: str, natural: DataFrame,
              natural_col: str, out_col: str) -> DataFrame:
    """Every pair of a link with its far-side natural key (one row per pair)."""
    return (link.select(near_key, far_key).join(natural, on=far_key, how="left")
            .select(F.col(near_key), F.col(natural_col).alias(out_col)))


def build_dimension(hub: DataFrame, sat: DataFrame, key: str, payload: Sequence[str],
                    valid_to: str, columns: Sequence[Column]) -> DataFrame:
    """Business key plus the open version's attributes; ``load_ts`` is the hub's."""
    return join_hub_satellite(hub, sat, key, payload, valid_to).select(*columns)
