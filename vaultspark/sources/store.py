"""Warehouse tables in the session's catalog, to which each load adds only its new and changed rows.

Every table is a partitioned Parquet table, ``<table>_loads``, with one
partition per load.  A load writes its rows to a new folder, checks their
primary key there, and only then adds the folder as a partition, which is one
step in the catalog: readers see all of a load's rows of a table or none.  A
row with the key of an earlier one takes its place.  The view ``<table>``
shows the rows that count.

A *base* load (the first one, or a full refresh) starts a table afresh: readers
leave earlier partitions alone from then on.  Loads that stop part way can
simply be run again, because every loading rule skips what a table already has;
``finish`` notes a run once all of its tables are in place.

Tables live as long as the session's catalog: with a metastore they outlast
the session.  A warehouse has one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultspark.functions import FLOOR_TS
from vaultspark.operators.combine import union_all
from vaultspark.operators.incremental import high_water_mark_value

log = logging.getLogger(__name__)

FINISHED = "finished_runs"


@dataclass(frozen=True)
class Written:
    """Rows of one table that a load has written to a folder of their own, and what the check of their key found."""

    table: str
    path: str
    whole: bool  # the table's entire content, not only new and changed rows
    row_count: int
    null_keys: int
    repeated_keys: int
    hwm_ts: dt.datetime | None

    @property
    def sound(self) -> bool:
        return not self.null_keys and not self.repeated_keys


@dataclass(frozen=True)
class Loads:
    """The partitions of a table that readers see: those from load ``base`` to load ``last``."""

    base: int
    last: int


def clustered_write(df: DataFrame, path: str, keys: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet, each file sorted by ``keys``.

    Sorting within partitions needs no shuffle and gives tight min/max
    statistics per row group on the keys, so filters and joins on them skip
    data.
    """
    out = df.sortWithinPartitions(*keys) if keys else df
    out.write.mode("errorifexists").parquet(path, compression="zstd")


def _side_by_side(work, items: Iterable) -> list:
    """Run a function on several items at once; Spark works on jobs from several threads side by side.

    Each job's plan takes memory on the driver, so only a few are under way.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        return list(pool.map(work, items))


class Warehouse:
    """The tables of one database of the session's catalog, stored under ``root``.

    schemas, keys: columns and primary key of each table; layouts: columns by which its files are sorted;
    layers: the subfolder of each table; beside: columns that its files have besides its own, for jobs that ask for them.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, T.StructType], keys: Mapping[str, Sequence[str] | str],
                 layers: Mapping[str, str] | None = None, layouts: Mapping[str, Sequence[str]] | None = None, database: str | None = None,
                 beside: Mapping[str, T.StructType] | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.schemas, self.layers, self.layouts = schemas, layers or {}, layouts or {}
        self.beside = beside or {}
        self.keys = {name: [key] if isinstance(key, str) else list(key) for name, key in keys.items()}
        self.database = database or re.sub(r"\W+", "_", self.root.rsplit("/", 1)[-1]).lower()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
        self._loads: dict[str, Loads] = {}
        self._marks: dict[str, dt.datetime] = {}
        self._counts: dict[str, int] = {}
        self.last_run_id: int | None = None
        self._next = 1
        self._open()

    def _name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _open(self) -> None:
        """Find the tables and finished runs that the catalog knows."""
        present = {r["tableName"] for r in self.spark.sql(f"SHOW TABLES IN `{self.database}`").collect()}
        for name in self.schemas:
            if f"{name}_loads" in present:
                partitions = self.spark.sql(f"SHOW PARTITIONS {self._name(name + '_loads')}").collect()
                found = [tuple(map(int, re.findall(r"=(\d+)", r[0]))) for r in partitions]
                if found:
                    base, last = max(found)
                    self._loads[name] = Loads(base, last)
                    self._next = max(self._next, last + 1)
                    self._show(name)
        if FINISHED in present:
            self.last_run_id, last = self.spark.table(self._name(FINISHED)).agg(F.max("run_id"), F.max("load_nr")).first()
            self._next = max(self._next, (last or 0) + 1)

    # -- reading --------------------------------------------------------------------

    def exists(self, name: str) -> bool:
        return name in self._loads

    def loads(self, name: str) -> Loads | None:
        return self._loads.get(name)

    def _schema(self, name: str, beside: bool) -> T.StructType:
        return T.StructType([*self.schemas[name], *(self.beside.get(name, ()) if beside else ())])

    def _query(self, name: str, base: int, last: int | None, beside: bool = False) -> str:
        table, columns = self._name(f"{name}_loads"), ", ".join(f"`{f.name}`" for f in self._schema(name, beside))
        until = "" if last is None else f" AND {{0}}.load_nr <= {last}"
        query = f"SELECT {columns} FROM {table} AS own WHERE own.base_nr = {base}{until.format('own')}"
        if last != base:
            same = " AND ".join(f"later.`{k}` = own.`{k}`" for k in self.keys[name])
            query += (f" AND NOT EXISTS (SELECT 1 FROM {table} AS later WHERE later.base_nr = {base} AND later.load_nr > {base}"
                      f"{until.format('later')} AND {same} AND later.load_nr > own.load_nr)")
        return query

    def _show(self, name: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._name(name)} AS {self._query(name, self._loads[name].base, None)}")

    def read(self, name: str, loads: Loads | None = None, beside: bool = False) -> DataFrame:
        """The rows of a table as of its latest load (or of ``loads``); later loads don't change the result.

        Rows of the base load are only looked up among the keys of later loads, so they stay where they are
        while those are few.  A table that was never loaded is empty.  With ``beside`` the rows have the columns that
        the files hold besides the table's own.
        """
        loads = loads or self._loads.get(name)
        if loads is None:
            return self.spark.createDataFrame([], self._schema(name, beside))
        return self.spark.sql(self._query(name, loads.base, loads.last, beside))

    def read_written(self, written: Written, beside: bool = False) -> DataFrame:
        """The rows of a load, whether its table has them yet or not."""
        return self.spark.read.schema(self._schema(written.table, beside)).parquet(written.path)

    def hwm(self, name: str) -> dt.datetime:
        """High-water mark of a table: its greatest load_ts, else 1900-01-01.

        Known from the checks of the loads; only a reopened warehouse reads the column again.
        """
        if name not in self._marks:
            self._marks[name] = high_water_mark_value(self.read(name), name=name) if self.exists(name) else FLOOR_TS
        log.info("high-water mark of %s: %s", name, self._marks[name])
        return self._marks[name]

    def row_counts(self, names: Iterable[str]) -> dict[str, int]:
        """Rows of each table; those not known from a base load are counted in one job."""
        names = list(names)
        open_ = [n for n in names if n not in self._counts and self.exists(n)]
        if open_:
            parts = [self.read(n).agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("table_nm"), "n") for n in open_]
            self._counts |= {r["table_nm"]: int(r["n"]) for r in union_all(parts).collect()}
        return {n: self._counts.get(n, 0) for n in names}

    # -- writing --------------------------------------------------------------------

    def write(self, tables: Mapping[str, DataFrame], whole: bool = False) -> dict[str, Written]:
        """Write rows of several tables to new folders and check their keys, side by side.

        With ``whole`` they are the tables' entire content, otherwise new and
        changed rows.  Readers see none of them before ``publish``.
        """
        def one(name: str) -> Written:
            path = f"{self.root}/{self.layers.get(name, 'tables')}/{name}/load-{self._next:08d}-{uuid.uuid4().hex[:8]}"
            rows = tables[name]
            columns = [c for c in self._schema(name, True).names if c in self.schemas[name].names or c in rows.columns]
            clustered_write(rows.select(*columns), path, self.layouts.get(name, ()))
            return self._checked(name, path, whole or not self.exists(name))

        return {w.table: w for w in _side_by_side(one, tables)}

    def take_over(self, folders: Mapping[str, str]) -> dict[str, Written]:
        """Check the keys of tables whose entire content is in Parquet files already, which then serve as their load.

        The files stay where they are, and may have further columns, which readers of the table don't see.
        """
        return {w.table: w for w in _side_by_side(lambda name: self._checked(name, folders[name], True), folders)}

    def _checked(self, name: str, path: str, whole: bool) -> Written:
        """What a written folder holds: rows, those with a NULL key, keys that occur again, and the greatest load time."""
        schema, keys = self.schemas[name], self.keys[name]
        rows = self.spark.read.schema(schema).parquet(path)
        mark = F.max("load_ts") if "load_ts" in schema.names else F.lit(None).cast("timestamp_ntz")
        missing = F.array_contains(F.array(*[F.col(k).isNull() for k in keys]), True)
        # Equal keys have equal hashes, which are shorter to send; only where some hash repeats, the keys themselves are counted.
        hashes = rows.where(~missing).groupBy(F.xxhash64(*keys)).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        found = rows.agg(F.count(F.lit(1)), F.count_if(missing), mark).crossJoin(hashes.agg(F.count(F.lit(1)))).first()
        repeated = rows.where(~missing).groupBy(*keys).count().where("count > 1").count() if found[3] else 0
        return Written(name, path, whole, found[0], found[1], repeated, found[2])

    def publish(self, written: Iterable[Written]) -> None:
        """Let readers see written rows.  Refused ones, with NULL or repeated keys, leave their table as it was."""
        good = []
        for w in written:
            if w.sound:
                good.append(w)
            else:
                log.warning("refused to publish %s: %d NULL keys, %d repeated keys; the table stays as it was", w.table, w.null_keys, w.repeated_keys)
        good = [w for w in good if w.row_count or w.whole]
        if good:
            number, self._next = self._next, self._next + 1
            _side_by_side(lambda w: self._add(w, number), good)

    def _add(self, w: Written, number: int) -> None:
        loads = Loads(number, number) if w.whole else Loads(self._loads[w.table].base, number)
        table = self._name(f"{w.table}_loads")
        if not self.exists(w.table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self._schema(w.table, True))
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, base_nr INT, load_nr INT) USING parquet "
                           f"PARTITIONED BY (base_nr, load_nr) LOCATION '{self.root}/{self.layers.get(w.table, 'tables')}/{w.table}'")
        self.spark.sql(f"ALTER TABLE {table} ADD PARTITION (base_nr = {loads.base}, load_nr = {number}) LOCATION '{w.path}'")
        known = None if w.whole else self._marks.get(w.table)
        self._loads[w.table] = loads
        if w.whole or known is not None:
            self._marks[w.table] = max(known or FLOOR_TS, w.hwm_ts or FLOOR_TS)
        self._counts.pop(w.table, None)
        if w.whole:
            self._counts[w.table] = w.row_count
            self._show(w.table)

    def finish(self, run_id: int | None, label: str = "") -> None:
        """Note that a run has loaded all of its tables; a restarted job goes on with the next one."""
        rows = [(run_id, self._next - 1, label)]
        (self.spark.createDataFrame(rows, "run_id bigint, load_nr int, label string").coalesce(1)
         .write.mode("append").saveAsTable(self._name(FINISHED)))
        self.last_run_id = self.last_run_id if run_id is None else run_id
        log.info("finished run %s (%s)", run_id, label)

    def changes(self, names: Iterable[str]) -> DataFrame:
        """Rows that each finished run inserted and updated in each table: run_id, table_nm, inserted_rows, updated_rows.

        A row counts as inserted in the first load with its key since the table's base, and as updated in later ones.
        Runs without changes in a table have zeros.
        """
        runs = self.spark.table(self._name(FINISHED)).where("run_id is not null").groupBy("run_id").agg(F.min("load_nr").alias("until"))
        ends = sorted((r["until"], r["run_id"]) for r in runs.collect())  # one row per run
        of_run, at = [], 0
        for until, run_id in ends:
            of_run += [(number, run_id) for number in range(at + 1, until + 1)]
            at = max(at, until)
        numbers = F.broadcast(self.spark.createDataFrame(of_run, "load_nr int, run_id bigint"))
        names = list(names)
        every = runs.select("run_id", F.explode(F.array(*map(F.lit, names))).alias("table_nm"))
        parts = []
        for name in names:
            if self.exists(name):
                rows = self.spark.table(self._name(f"{name}_loads")).where(F.col("base_nr") == self._loads[name].base)
                first = rows.groupBy(*self.keys[name]).agg(F.min("load_nr").alias("load_nr")).groupBy("load_nr").agg(F.count(F.lit(1)).alias("inserted"))
                all_ = rows.groupBy("load_nr").agg(F.count(F.lit(1)).alias("n"))
                parts.append(all_.join(first, "load_nr", "left").select(F.lit(name).alias("table_nm"), "load_nr", "n", F.coalesce("inserted", F.lit(0)).alias("inserted")))
        found = union_all(parts).join(numbers, "load_nr").groupBy("run_id", "table_nm").agg(F.sum("inserted").alias("inserted"), F.sum("n").alias("n"))
        return every.join(found, ["run_id", "table_nm"], "left").select(
            "run_id", "table_nm", F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted_rows"),
            F.coalesce(F.col("n") - F.col("inserted"), F.lit(0)).cast("bigint").alias("updated_rows"))
