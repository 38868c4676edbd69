"""Loading the warehouse: full loads, incremental runs and the quality report.

One load applies, in this fixed order: hubs, links and satellites, then
dimensions and fact.  An incremental load writes only new and changed rows, and
nothing for tables without any.  Every rule skips what a table already has, so a
load that stops part way is simply run again; its run is noted as finished last.

Incremental rules, per table:

- hubs and links: rows of the raw table newer than the table's high-water
  mark replace the rows with the same key (a NULL load time is never newer);
- satellites: a timestamp-strategy snapshot of the newest staged rows;
- dimensions and fact: rebuilt for hub rows newer than the mart's own mark,
  from the vault as this load leaves it, replacing rows by key.

A full refresh rebuilds hubs, links and marts from the whole raw table and
leaves existing satellite history alone.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultspark.operators.incremental import scd2_changes
from vaultspark.operators.latest import last_seen
from vaultspark.operators.mart import current_versions, unmatched
from vaultspark.operators.quality import quality_report
from vaultspark.operators.select import filter_after_watermark, prefilter_for_watermark
from vaultspark.plans import relations as R
from vaultspark.plans.checks import MART_INPUTS, mart_checks, vault_checks
from vaultspark.plans.model import (
    COMIC,
    DIMENSIONS,
    ENTITIES,
    FACT,
    FACT_LAYOUT,
    HUBS,
    LINK_TABLES,
    LINKS_ALL,
    PRIMARY_KEYS,
    SATS,
    STORED_TABLES,
    Dimension,
    Entity,
    prepare,
)
from vaultspark.session import new_workspace
from vaultspark.sources.feed import FEED_SCHEMA
from vaultspark.sources.store import Warehouse, Written

log = logging.getLogger(__name__)

REPORT = "quality_report"
REPORT_SCHEMA = T.StructType([
    T.StructField("table_nm", T.StringType()),
    T.StructField("column_nm", T.StringType()),
    T.StructField("check_nm", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])

LAYERS: dict[str, str] = {
    **{t: "dwh" for t in HUBS + LINK_TABLES + SATS},
    **{d.name: "dm" for d in DIMENSIONS},
    FACT: "dm",
    REPORT: "report",
}


class TableRefused(ValueError):
    """Raised when a run's table has NULL or repeated keys: the run stays unfinished, so that it is loaded again."""


class LoadInterrupted(RuntimeError):
    """Raised by a stop hook to end a load part way (used to test restarts)."""


_SCHEMAS: dict[str, T.StructType] = {}

# Most hashes of hub rows and versions that go to all rows of a satellite when a full refresh rebuilds its dimension.
FEW_ROWS = 1_000_000


def table_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """Schemas of all stored tables, derived once from their definitions (no job runs)."""
    if not _SCHEMAS:
        empty = spark.createDataFrame([], FEED_SCHEMA)
        vault = R.full_vault(empty)
        marts = R.marts(vault)
        _SCHEMAS.update({name: df.schema for name, df in {**vault, **marts}.items()})
        _SCHEMAS[REPORT] = REPORT_SCHEMA
    return dict(_SCHEMAS)


def natural_keys(spark: SparkSession) -> dict[str, T.StructType]:
    """Natural keys that satellites and links have in their files besides their own columns."""
    found = prepare(R.stg_data(spark.createDataFrame([], FEED_SCHEMA))).schema
    keys = {**{e.sat: {e.key} - dict(e.payload).keys() for e in ENTITIES}, **{lk.name: [k for k, _ in lk.keys] for lk in LINKS_ALL}}
    return {name: T.StructType([found[k] for k in own]) for name, own in keys.items()}


def open_warehouse(spark: SparkSession, root: str, database: str | None = None) -> Warehouse:
    """Open (or start) the warehouse stored under ``root``, in a database named after its folder unless told otherwise."""
    return Warehouse(spark, root, table_schemas(spark), {**PRIMARY_KEYS, REPORT: ["table_nm", "column_nm", "check_nm"]},
                     layers=LAYERS, layouts={FACT: FACT_LAYOUT}, database=database, beside=natural_keys(spark))


@dataclass
class LoadResult:
    """What one load did."""

    run_id: int | None
    written: dict[str, Written] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)
    report: list[tuple] = field(default_factory=list)


def _write_wave(wh: Warehouse, tables: dict[str, Callable[[], DataFrame]], whole: bool, result: LoadResult,
                stop: Callable[[str], None] | None) -> None:
    """Write a wave of independent tables side by side and publish those that may be."""
    if stop is not None:
        for name in tables:
            stop(name)
    written = wh.write(R.LazyTables(tables), whole)
    result.written.update(written)
    refused = sorted(name for name, w in written.items() if not w.sound)
    if refused and result.run_id is not None:
        raise TableRefused(f"run {result.run_id}: NULL or repeated keys in {', '.join(refused)}")
    wh.publish(w for name, w in written.items() if name not in result.skipped)


def _null_time_keys(prepared_history: DataFrame, usable, keys: list[str]) -> DataFrame:
    """Keys that have a row with a NULL load time in the history.

    Such a key's last-seen time is NULL for good, so no later load changes
    its hub, link or satellite rows.  The scan filters on ``load_ts IS
    NULL``, which Parquet row-group statistics (null counts) prune.
    """
    return prepared_history.where(F.col("load_ts").isNull() & usable).select(*keys).distinct()


def _changed_keys(rows: DataFrame, history: DataFrame, e: Entity) -> DataFrame:
    """The keys of ``e`` whose newest load time would open a version; only keys and times are read."""
    newest = rows.where(e.usable()).groupBy(e.key).agg(last_seen("load_ts").alias("_ts")).withColumn("_hash", e.hub_hash_expr())
    current = current_versions(history, e.meta.valid_to).select(F.col(e.hub_hash).alias("_hash"), F.col(e.meta.valid_from).alias("_from"), F.lit(1).alias("_open"))
    return newest.join(current, "_hash", "left").where(F.col("_open").isNull() | (F.col("_ts") > F.col("_from"))).select(e.key)


def load(wh: Warehouse, raw: DataFrame, *, run_id: int | None = None, full_refresh: bool = False,
         batch: DataFrame | None = None, history: DataFrame | None = None, check: bool = False,
         label: str = "", stop: Callable[[str], None] | None = None) -> LoadResult:
    """Apply one load of the raw feed ``raw`` to the warehouse.

    Tables are written in two waves of independent tables — hubs, links and
    satellites, then dimensions and fact — each wave's writes running side
    by side.

    With ``batch`` (the rows new in this load) and ``history`` (the rows
    of all earlier loads, ``raw`` being their union) an incremental load
    reads only the batch, the current tables and the keys whose history
    holds a NULL load time.  This is exact because every earlier candidate
    time of a key is at or below the table's mark, and a satellite's open
    version starts at the key's newest earlier time; so only batch rows newer
    than the mark (or than the open version) can change anything.  Without
    them the load reads the whole raw table.

    If a table's keys don't hold, a run fails, its wave is not published and it stays unfinished.

    With ``check`` the declared checks run after the vault and after the
    marts, and the report is written as a table.  Marts downstream of a failed
    check are built, counted and checked too, but not published.  ``stop`` is called with each table name
    before its wave is written.
    """
    result = LoadResult(run_id)
    rows = prepare(R.stg_data(raw))
    by_batch = batch is not None and history is not None and not full_refresh
    if by_batch:
        rows, past = prepare(R.stg_data(batch)), prepare(R.stg_data(history))
    keyed = [(e.hub, [e.key], e.usable(), lambda rows, e=e: R.hub(rows, e)) for e in ENTITIES]
    keyed += [(lk.name, [k for k, _ in lk.keys], lk.usable(), lambda rows, lk=lk: R.link(rows, lk, natural=full_refresh)) for lk in LINKS_ALL]

    def without_null_times(usable: Column, keys: list[str]) -> DataFrame:
        return rows.join(_null_time_keys(past, usable, keys), on=keys, how="left_anti") if null_times else rows

    def newer_rows(name: str, keys: list[str], usable: Column, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Rows of a hub or link above the table's mark."""
        mark = wh.hwm(name)
        new = without_null_times(usable, keys) if by_batch else prefilter_for_watermark(rows, "load_ts", mark)
        return filter_after_watermark(build(new), "load_ts", mark)

    def new_versions(e: Entity) -> DataFrame:
        """Versions of a satellite that this load opens and closes."""
        if not wh.exists(e.sat):
            return R.satellite_first(R.stage(rows, e, natural=True), e)
        current = wh.read(e.sat, beside=True)
        new = without_null_times(e.usable(), [e.key]) if by_batch else rows.join(_changed_keys(rows, current, e), e.key, "left_semi")
        return scd2_changes(current, R.stage(new, e, natural=True), e.hub_hash, e.meta)

    def may_open_versions(e: Entity) -> bool:
        """False if no key has a newer row: then neither payloads nor the satellite's rows need to meet."""
        return by_batch or not wh.exists(e.sat) or not _changed_keys(rows, wh.read(e.sat), e).isEmpty()

    # Wave 1: hubs, links and satellites, which depend only on the feed and themselves.
    wave: dict[str, Callable[[], DataFrame]] = {}
    if full_refresh:
        wave = {name: lambda build=build: build(rows) for name, _, _, build in keyed}
        wave |= {e.sat: lambda e=e: R.satellite_first(R.stage(rows, e, natural=True), e) for e in ENTITIES if not wh.exists(e.sat)}  # history is kept
    else:
        newest = rows.agg(*[F.max(F.when(usable, F.col("load_ts"))).alias(name) for name, _, usable, _ in keyed],
                          *[F.max(e.usable()).alias(e.sat) for e in ENTITIES]).first()
        null_times = by_batch and not past.where(F.col("load_ts").isNull()).isEmpty()
        wave = {table[0]: lambda table=table: newer_rows(*table) for table in keyed
                if newest[table[0]] is not None and newest[table[0]] > wh.hwm(table[0])}
        wave |= {e.sat: lambda e=e: new_versions(e) for e in ENTITIES if newest[e.sat] and may_open_versions(e)}
    _write_wave(wh, wave, full_refresh, result, stop)

    failed: set[str] = set()
    if check:
        found = quality_report(_built(wh, result, HUBS + LINK_TABLES + SATS), vault_checks()).collect()
        result.report += [tuple(r) for r in found]
        failed = {r["table_nm"] for r in found if r["status"] == "fail"}
        failed |= {name for name, w in result.written.items() if not w.sound}
        result.skipped = [name for name, inputs in MART_INPUTS.items() if failed.intersection(inputs)]
        for name in result.skipped:
            log.warning("not publishing %s: an input failed its checks", name)

    # Wave 2: marts, from the vault as this load leaves it.
    vault = _built(wh, result, HUBS + LINK_TABLES + SATS)

    def dimension(hub_rows: DataFrame, d: Dimension) -> DataFrame:
        """A dimension's rows; where a full refresh keeps the satellite, few of its open versions have to meet their hub row."""
        e = d.entity
        if full_refresh and e.sat not in result.written:
            versions = wh.read(e.sat, beside=True)
            path = new_workspace(wh.spark, "unmatched")
            unmatched(hub_rows, current_versions(versions, e.meta.valid_to), e.hub_hash, e.meta.valid_from).write.parquet(path)
            apart = wh.spark.read.schema("_at long").parquet(path)
            if apart.count() <= FEW_ROWS:
                return R.dimension_in_place(hub_rows, versions, d, apart)
        return R.dimension(hub_rows, vault[e.sat], d)

    def mart_rows(name: str, hub_name: str) -> DataFrame:
        """A mart's rows for all hub rows, or for those above its mark."""
        hub_rows = vault[hub_name]
        if not full_refresh:
            hub_rows = filter_after_watermark(hub_rows, "load_ts", wh.hwm(name))
        if name != FACT:
            return dimension(hub_rows, _DIMENSION[name])
        if full_refresh:
            natural = _built(wh, result, [COMIC.sat, *LINK_TABLES], beside=True)
            return R.fact_by_number(hub_rows, natural[COMIC.sat], natural)
        links = {lk.name: vault[lk.name].join(hub_rows.select(COMIC.hub_hash), COMIC.hub_hash, "left_semi") for lk in LINKS_ALL}
        return R.fact(hub_rows, {e.sat: vault[e.sat] for e in ENTITIES}, links, vault)

    hub_of = {**{d.name: d.entity.hub for d in DIMENSIONS}, FACT: COMIC.hub}
    wave = {name: lambda name=name, hub=hub: mart_rows(name, hub) for name, hub in hub_of.items()
            if full_refresh or wh.hwm(hub) > wh.hwm(name)}
    _write_wave(wh, wave, full_refresh, result, stop)

    if check:
        found = quality_report(_built(wh, result, STORED_TABLES), mart_checks()).collect()
        result.report += [tuple(r) for r in found]
        wh.publish(wh.write({REPORT: wh.spark.createDataFrame(result.report, REPORT_SCHEMA)}, whole=True).values())
    wh.finish(run_id, label or ("full" if full_refresh else "incremental"))
    return result


_DIMENSION = {d.name: d for d in DIMENSIONS}


def _built(wh: Warehouse, result: LoadResult, names: Iterable[str], beside: bool = False) -> Mapping[str, DataFrame]:
    """Tables as this load leaves them; whole ones that were built but not published are read as built."""
    return R.LazyTables({n: (lambda n=n: wh.read_written(result.written[n], beside)) if n in result.written and result.written[n].whole
                         else (lambda n=n: wh.read(n, beside=beside)) for n in names})


def stored_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The twenty stored tables as currently published."""
    return {n: wh.read(n) for n in STORED_TABLES}


def row_counts(spark: SparkSession, wh: Warehouse, names: Iterable[str] = STORED_TABLES) -> DataFrame:
    """``table_nm, row_count`` per table."""
    return spark.createDataFrame(list(wh.row_counts(names).items()), "table_nm string, row_count bigint")


def load_runs_in_order(wh: Warehouse, feed: DataFrame, run_ids: Iterable[int], *,
                       stop: Callable[[int, str], None] | None = None) -> Warehouse:
    """Load run by run, in ascending run order, resuming after the last finished run.

    The raw table of run r is the feed rows with run_id at or below r; the
    rows of runs between the previous load and r are its new batch.
    """
    previous = None
    for r in sorted(set(map(int, run_ids))):
        if wh.last_run_id is None or r > wh.last_run_id:
            low = F.lit(True) if previous is None else (F.col("run_id") > previous)
            load(wh, feed.where(F.col("run_id") <= r), run_id=r, batch=feed.where(low & (F.col("run_id") <= r)),
                 history=feed.where(F.lit(False) if previous is None else (F.col("run_id") <= previous)),
                 stop=(lambda name, r=r: stop(r, name)) if stop is not None else None, label=f"run {r}")
        previous = r
    return wh
