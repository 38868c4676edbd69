"""Jobs over the warehouse that run-by-run incremental loads leave behind.

The state after a history of runs comes from ``backfill`` (one pass) and is
written to the tables at once; further loads, restarts and refreshes
continue from that stored state with the ordinary load job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark.operators.combine import union_all
from vaultspark.functions import floor_timestamp
from vaultspark.operators.quality import quality_report
from vaultspark.plans.backfill import Backfill, backfill
from vaultspark.plans.checks import all_checks
from vaultspark.plans.history import as_of
from vaultspark.plans.model import COMIC, ENTITIES, STORED_TABLES
from vaultspark.plans.warehouse import (
    LoadInterrupted,
    load,
    load_runs_in_order,
    open_warehouse,
    row_counts,
)
from vaultspark.session import new_workspace
from vaultspark.sources.store import Warehouse

# Default moment for as-of lookups of the comic satellite.
DEFAULT_MOMENT = dt.datetime(2025, 1, 1, 0, 0, 0)


def run_ids(runs: DataFrame) -> list[int]:
    """Load run ids in ascending order (one small value per run reaches the driver)."""
    return sorted(int(r[0]) for r in runs.select("run_id").distinct().collect())


def write_backfill(wh: Warehouse, bf: Backfill, run_id: int | None) -> Warehouse:
    """Store the backfilled tables as the state after ``run_id``; those whose rows are in files of their own are taken over."""
    written = wh.write({name: bf.tables[name] for name in STORED_TABLES if name not in bf.stored}, whole=True)
    wh.publish([*written.values(), *wh.take_over(bf.stored).values()])
    wh.finish(run_id, "backfill")
    return wh


def replay_into(spark: SparkSession, root: str, feed: DataFrame, runs: DataFrame,
                through: int | None = None, database: str | None = None) -> tuple[Warehouse, Backfill]:
    """A warehouse at ``root`` holding the state after every run up to ``through``."""
    ids = run_ids(runs)
    last = ids[-1] if through is None else max(r for r in ids if r <= through)
    bf = backfill(feed, runs, through, new_workspace(spark, "replay-parts"))
    wh = write_backfill(open_warehouse(spark, root, database), bf, last)
    return wh, bf


def counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """``table_nm, row_count`` of the twenty stored tables."""
    return row_counts(spark, wh, STORED_TABLES)


def high_water_marks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table, the greatest load_ts ignoring NULL, else 1900-01-01."""
    parts = [tables[t].agg(F.coalesce(F.max("load_ts"), floor_timestamp()).alias("hwm_ts"))
             .select(F.lit(t).alias("table_nm"), "hwm_ts") for t in STORED_TABLES]
    return union_all(parts)


def satellite_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per satellite, rows whose hub hash matches no hub row."""
    parts = []
    for e in ENTITIES:
        hub_keys = tables[e.hub].select(e.hub_hash)
        orphans = tables[e.sat].join(hub_keys, on=e.hub_hash, how="left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).cast("bigint").alias("orphan_rows"))
                     .select(F.lit(e.sat).alias("table_nm"), "orphan_rows"))
    return union_all(parts)


def version_churn(sats: Mapping[str, DataFrame]) -> DataFrame:
    """Per satellite: keys, versions, keys with more than one version, most versions of one key.

    Versions are counted per key first (one row per key), so a hot key
    costs one row.
    """
    parts = []
    for e in ENTITIES:
        per_key = sats[e.sat].groupBy(e.hub_hash).agg(F.count(F.lit(1)).alias("_v"))
        parts.append(per_key.agg(
            F.count(F.lit(1)).cast("bigint").alias("keys"),
            F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias("versions"),
            F.count(F.when(F.col("_v") > 1, 1)).cast("bigint").alias("changed_keys"),
            F.coalesce(F.max("_v"), F.lit(0)).cast("bigint").alias("max_versions"),
        ).select(F.lit(e.sat).alias("table_nm"), "*"))
    return union_all(parts)


def report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The 102 declared checks over the given tables."""
    return quality_report(tables, all_checks())


def title_as_of(sat_comic: DataFrame, moment: dt.datetime = DEFAULT_MOMENT) -> DataFrame:
    """Per comic hash, the safe title and start of the version in force at ``moment``."""
    m = COMIC.meta
    return as_of(sat_comic, moment, COMIC.hub_hash, m.valid_from, m.valid_to).select(
        COMIC.hub_hash, "comic_safe_title_txt", m.valid_from)


def hashes(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes, ``_h1`` and ``_h2``, which stand for these columns where only equality counts; NULLs in different columns differ."""
    values = [*map(F.col, columns), *[F.col(c).isNull() for c in columns]]
    return [F.xxhash64(*values).alias("_h1"), F.xxhash64(F.lit(1), *values).alias("_h2")]


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row, ``changed_rows``: rows present in only one of two tables, as multisets.

    Old rows count +1 and new rows -1 per distinct row; the absolute sums
    add up to |old - new| + |new - old| in one aggregation, to which rows send only their hashes.
    """
    row = hashes(old.columns)
    tagged = old.select(*row, F.lit(1).alias("_side")).unionAll(new.select(*row, F.lit(-1)))
    per_row = tagged.groupBy("_h1", "_h2").agg(F.sum("_side").alias("_d"))
    return per_row.agg(F.coalesce(F.sum(F.abs("_d")), F.lit(0)).cast("bigint").alias("changed_rows"))


def compare_states(left: Mapping[str, DataFrame], right: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Per table, how many keys two states have in common with equal rows, with different rows, and alone.

    A key has at most one row in each state.  Rows send only hashes of their key and content; the exclusive or of equal contents is 0.
    """
    parts = []
    for t, key in keys.items():
        columns = [*hashes([key]), hashes(left[t].columns)[0].alias("_row")]
        rows = left[t].select(*columns, F.lit(1).alias("_in")).unionAll(right[t].select(*columns, F.lit(2)))
        per_key = rows.groupBy("_h1", "_h2").agg(F.sum("_in").alias("_in"), (F.bit_xor("_row") == 0).alias("_same"))
        kinds = {"equal_rows": "_in = 3 and _same", "different_rows": "_in = 3 and not _same", "replay_only_rows": "_in = 1", "full_only_rows": "_in = 2"}
        parts.append(per_key.agg(*[F.count_if(F.expr(kind)).alias(name) for name, kind in kinds.items()])
                     .select(F.lit(t).alias("table_nm"), *kinds))
    return union_all(parts)


def reload_no_new_rows(spark: SparkSession, wh: Warehouse, feed: DataFrame) -> DataFrame:
    """Run one more incremental load over the same feed and compare every table.

    ``changed_rows`` counts rows present in only one of the two states,
    compared on all columns.  A table to which the load added nothing is still the same and isn't read.
    """
    before = {t: wh.loads(t) for t in STORED_TABLES}
    counts = wh.row_counts(STORED_TABLES)
    load(wh, feed, run_id=wh.last_run_id, label="reload")
    after = wh.row_counts(STORED_TABLES)
    changed = {t: changed_rows(wh.read(t, before[t]), wh.read(t)).first()[0] for t in STORED_TABLES if wh.loads(t) != before[t]}
    return spark.createDataFrame([(t, counts[t], after[t], changed.get(t, 0)) for t in STORED_TABLES],
                                 "table_nm string, rows_before bigint, rows_after bigint, changed_rows bigint")


def restart_after_stop(spark: SparkSession, root: str, feed: DataFrame, runs: DataFrame,
                       completed: int, stop_table: str) -> Warehouse:
    """Stop during the run after ``completed`` (before ``stop_table`` is written), then restart.

    The interrupted run has loaded some tables and is not noted as finished.  The restarted job
    reopens the warehouse and loads every run after the last finished one; tables that have its rows stay as they are.
    """
    ids = run_ids(runs)
    replay_into(spark, root, feed, runs, through=completed)

    def stop(run: int, table: str) -> None:
        if run > completed and table == stop_table:
            raise LoadInterrupted(f"stopped in run {run} before writing {table}")

    try:
        load_runs_in_order(open_warehouse(spark, root), feed, ids, stop=stop)
    except LoadInterrupted:
        pass
    restarted = open_warehouse(spark, root)
    return load_runs_in_order(restarted, feed, ids)


def full_refresh(wh: Warehouse, feed: DataFrame) -> Warehouse:
    """Rebuild hubs, links and marts from the whole feed; satellite history stays."""
    load(wh, feed, run_id=wh.last_run_id, full_refresh=True, label="full refresh")
    return wh


def withdraw_failed_runs(wh: Warehouse, feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Take back what failed runs delivered; per table, its rows before and after and how many differ.

    The raw feed becomes a catalog table with one partition per run, from which the failed
    ones are dropped.  The warehouse is then brought to the state that the rest leaves behind.
    """
    spark, table = wh.spark, f"`{wh.database}`.`raw_feed`"
    feed.select(*[c for c in feed.columns if c != "run_id"], "run_id").repartition("run_id").write.partitionBy("run_id").option("compression", "zstd").saveAsTable(table)
    landed = {r["run_id"] for r in feed.select("run_id").distinct().collect()}  # one row per run
    failed = sorted(landed.intersection(r["run_id"] for r in runs.where("state = 'failed'").select("run_id").collect()))
    before, counts = {t: wh.loads(t) for t in STORED_TABLES}, wh.row_counts(STORED_TABLES)
    if failed:
        spark.sql(f"ALTER TABLE {table} DROP " + ", ".join(f"PARTITION (run_id = {r})" for r in failed))
        write_backfill(wh, backfill(spark.table(table), runs, folder=new_workspace(spark, "replay-parts")), wh.last_run_id)
    after = wh.row_counts(STORED_TABLES)
    parts = [(changed_rows(wh.read(t, before[t]), wh.read(t)) if failed else spark.range(1).select(F.lit(0).cast("bigint").alias("changed_rows")))
             .select(F.lit(t).alias("table_nm"), F.lit(counts[t]).cast("bigint").alias("rows_before"),
                     F.lit(after[t]).cast("bigint").alias("rows_after"), "changed_rows") for t in STORED_TABLES]
    return union_all(parts)
