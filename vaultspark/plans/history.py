"""Version histories: repairing a legacy satellite export, continuing it, as-of lookups.

A version is identified by (key, valid_from).  Every step here works per
key with windows over that key's versions only, so the cost grows with the
number of versions, not with their pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultspark.functions import ntz_literal, open_end_timestamp
from vaultspark.operators.latest import latest_per_key

LEGACY_KEY = "comic_nr"
LEGACY_PAYLOAD = ["title", "safe_title", "transcript", "alt"]
LEGACY_COLUMNS = [LEGACY_KEY, *LEGACY_PAYLOAD, "load_ts", "valid_from_ts", "valid_to_ts"]


def distinct_versions(history: DataFrame, key: str = LEGACY_KEY, valid_from: str = "valid_from_ts") -> DataFrame:
    """One row per version; rows sharing (key, valid_from) are exported copies."""
    return history.dropDuplicates([key, valid_from])


def open_conflicts(history: DataFrame, key: str = LEGACY_KEY, valid_from: str = "valid_from_ts",
                   valid_to: str = "valid_to_ts") -> DataFrame:
    """Keys with two or more open versions, with the latest open start."""
    opened = distinct_versions(history, key, valid_from).where(F.col(valid_to) == open_end_timestamp())
    per_key = opened.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("open_versions"),
                                      F.max(valid_from).alias("latest_open_from_ts"))
    return per_key.where(F.col("open_versions") >= 2)


def overlaps(history: DataFrame, key: str = LEGACY_KEY, valid_from: str = "valid_from_ts",
             valid_to: str = "valid_to_ts") -> DataFrame:
    """Pairs of one key's versions whose [from, to) intervals overlap.

    Versions are numbered by start within their key.  Version a overlaps
    exactly the versions numbered after it whose start is before a's end, so
    one running count over starts and ends gives, per version, the last
    number it reaches.  Only overlapping pairs are then generated; pairs that
    do not overlap are never formed.
    """
    v = distinct_versions(history, key, valid_from).select(key, valid_from, valid_to)
    by_start = Window.partitionBy(key).orderBy(valid_from)
    numbered = v.select("*", F.row_number().over(by_start).alias("_i"))
    # Events: each start counts 1; each end is a query placed before starts at the same time,
    # because a version that ends where another starts does not overlap it.
    starts = numbered.select(key, F.col(valid_from).alias("_t"), F.lit(1).alias("_kind"),
                             F.lit(None).cast("bigint").alias("_i"))
    ends = numbered.select(key, F.col(valid_to).alias("_t"), F.lit(0).alias("_kind"),
                           F.col("_i").cast("bigint"))
    running = Window.partitionBy(key).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    reach = (starts.unionByName(ends)
             .select(key, "_i", "_kind", F.sum("_kind").over(running).alias("_reach"))
             .where(F.col("_kind") == 0).select(key, "_i", "_reach"))
    first = numbered.join(reach, on=[key, "_i"]).where(F.col("_reach") > F.col("_i"))
    pairs = first.select(key, F.col(valid_from).alias("first_from_ts"), F.col(valid_to).alias("first_to_ts"),
                         F.explode(F.sequence(F.col("_i") + 1, F.col("_reach"))).alias("_j"))
    second = numbered.select(key, F.col("_i").alias("_j"), F.col(valid_from).alias("second_from_ts"))
    return pairs.join(second, on=[key, "_j"]).select(key, "first_from_ts", "first_to_ts", "second_from_ts")


def repair(history: DataFrame, key: str = LEGACY_KEY, valid_from: str = "valid_from_ts",
           valid_to: str = "valid_to_ts") -> DataFrame:
    """Chain one key's versions: each ends where the next starts, the last stays open."""
    v = distinct_versions(history, key, valid_from)
    nxt = F.lead(valid_from).over(Window.partitionBy(key).orderBy(valid_from))
    cols = [F.coalesce(nxt, open_end_timestamp()).alias(c) if c == valid_to else F.col(c) for c in v.columns]
    return v.select(*cols)


def scd2_apply(history: DataFrame, staged: DataFrame, key: str, updated_at: str = "load_ts",
               valid_from: str = "valid_from_ts", valid_to: str = "valid_to_ts") -> DataFrame:
    """One timestamp-strategy snapshot step on a history identified by (key, valid_from).

    ``staged`` has one row per key with the history's payload columns and
    ``updated_at``.  A key without an open version gets one; a staged time
    after the open version's start closes it and opens a new version (even
    with an unchanged payload); anything else changes nothing.
    """
    is_open = F.col(valid_to) == open_end_timestamp()
    current = history.where(is_open).select(F.col(key).alias("_k"), F.col(valid_from).alias("_from"))
    cmp = staged.join(current, staged[key] == current["_k"], "left")
    newer = F.col(updated_at) > F.col("_from")
    payload = [c for c in history.columns if c not in (valid_from, valid_to)]
    inserts = cmp.where(F.col("_k").isNull() | newer).select(
        *[F.col(c) for c in payload], F.col(updated_at).alias(valid_from), open_end_timestamp().alias(valid_to))
    closes = cmp.where(F.col("_k").isNotNull() & newer).select(
        F.col(key).alias("_ck"), F.col("_from").alias("_cf"), F.col(updated_at).alias("_to"))
    cond = (history[key] == closes["_ck"]) & history[valid_from].eqNullSafe(closes["_cf"]) & is_open
    closed = history.join(closes, cond, "left").select(
        *[F.coalesce(F.col("_to"), F.col(c)).alias(c) if c == valid_to else F.col(c) for c in history.columns])
    return closed.unionByName(inserts.select(*history.columns))


def feed_stage(feed: DataFrame) -> DataFrame:
    """Per comic, the newest delivery's payload (the comic satellite's staging rule)."""
    rows = feed.where(F.col("num").isNotNull()).select("num", *LEGACY_PAYLOAD, "load_ts")
    newest = latest_per_key(rows, ["num"], "load_ts", tiebreak=LEGACY_PAYLOAD)
    return newest.select(F.col("num").alias(LEGACY_KEY), *LEGACY_PAYLOAD, "load_ts")


def merge_feed(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Continue a (repaired) history with one snapshot of the feed's newest rows."""
    return scd2_apply(history.select(*LEGACY_COLUMNS), feed_stage(feed), LEGACY_KEY)


def as_of(history: DataFrame, moment: dt.datetime, key: str, valid_from: str, valid_to: str) -> DataFrame:
    """Versions in force at ``moment``: valid_from <= moment < valid_to (NULL starts never match)."""
    t = ntz_literal(moment)
    return history.where((F.col(valid_from) <= t) & (t < F.col(valid_to)))
