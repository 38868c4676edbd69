"""The table store: key gate, rows that replace others, and what readers see after a failed run."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import types as T

from tests.test_warehouse import FEED_ROWS
from vaultspark.operators.quality import PrimaryKeyViolation, enforce_primary_key, key_violations
from vaultspark.plans.model import STORED_TABLES
from vaultspark.plans.warehouse import TableRefused, load_runs_in_order, open_warehouse
from vaultspark.session import new_workspace
from vaultspark.sources.feed import FEED_SCHEMA
from vaultspark.sources.store import Warehouse

SCHEMA = T.StructType().add("k", "string").add("v", "integer").add("load_ts", T.TimestampNTZType())


def rows(spark, *pairs):
    return spark.createDataFrame([(k, v, dt.datetime(2024, 1, v)) for k, v in pairs], SCHEMA)


def new_table(spark, root=None) -> Warehouse:
    return Warehouse(spark, root or new_workspace(spark, "test-store"), {"t": SCHEMA}, {"t": "k"})


def add(wh: Warehouse, df, whole: bool = False):
    written = wh.write({"t": df}, whole)["t"]
    wh.publish([written])
    return written


def content(df) -> dict:
    return {r["k"]: r["v"] for r in df.collect()}


def test_later_rows_take_the_place_of_earlier_ones(spark):
    wh = new_table(spark)
    assert content(wh.read("t")) == {} and not wh.exists("t")
    add(wh, rows(spark, ("a", 1), ("b", 2)))
    first = wh.read("t")
    add(wh, rows(spark, ("b", 3), ("c", 4)))
    add(wh, rows(spark, ("b", 5)))
    assert content(wh.read("t")) == {"a": 1, "b": 5, "c": 4}
    assert content(spark.table(f"{wh.database}.t")) == {"a": 1, "b": 5, "c": 4}
    assert content(first) == {"a": 1, "b": 2}, "a table read earlier stays as it was"
    assert wh.row_counts(["t"]) == {"t": 3} and wh.hwm("t") == dt.datetime(2024, 1, 5)
    add(wh, rows(spark, ("z", 1)), whole=True)
    assert content(wh.read("t")) == content(spark.table(f"{wh.database}.t")) == {"z": 1}
    assert wh.hwm("t") == dt.datetime(2024, 1, 1)


def test_refused_rows_leave_the_table_as_it_was(spark):
    wh = new_table(spark)
    add(wh, rows(spark, ("a", 1), ("b", 2)))
    bad = add(wh, rows(spark, ("a", 1), ("a", 2), (None, 3)))
    assert not bad.sound and (bad.null_keys, bad.repeated_keys, bad.row_count) == (1, 1, 3)
    assert content(new_table(spark, wh.root).read("t")) == {"a": 1, "b": 2}


def test_reopened_warehouse_knows_its_tables_and_finished_runs(spark):
    wh = new_table(spark)
    add(wh, rows(spark, ("a", 1)))
    wh.finish(1)
    add(wh, rows(spark, ("b", 2)))
    wh.write({"t": rows(spark, ("c", 3))})  # written, but the job stops before readers may see it
    reopened = new_table(spark, wh.root)
    assert reopened.last_run_id == 1 and reopened.hwm("t") == dt.datetime(2024, 1, 2)
    assert content(reopened.read("t")) == {"a": 1, "b": 2}
    add(reopened, rows(spark, ("a", 4)))
    assert content(reopened.read("t")) == {"a": 4, "b": 2}


def test_rows_of_the_base_are_not_shuffled_for_a_few_later_ones(spark):
    wh = new_table(spark)
    add(wh, rows(spark, ("a", 1), ("b", 2)))
    assert "Exchange" not in wh.read("t")._jdf.queryExecution().executedPlan().toString()
    add(wh, rows(spark, ("b", 3)))
    plan = wh.read("t")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_enforce_primary_key(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    row = key_violations(df, "k").first()
    assert (row["null_keys"], row["repeated_keys"]) == (1, 1)
    with pytest.raises(PrimaryKeyViolation):
        enforce_primary_key(df, "k")
    enforce_primary_key(spark.createDataFrame([(1,), (2,)], "k int"), "k")


def test_changed_rows_counts_multiset_difference(spark):
    from vaultspark.plans.replay import changed_rows
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (2, None), (4, "d")], "k int, v string")
    expected = old.exceptAll(new).count() + new.exceptAll(old).count()
    assert changed_rows(old, new).first()["changed_rows"] == expected == 3


def test_refused_table_leaves_its_run_unfinished(spark, monkeypatch):
    feed = spark.createDataFrame(FEED_ROWS, FEED_SCHEMA)
    wh = open_warehouse(spark, new_workspace(spark, "test-refused"))
    good = Warehouse.write

    def refuse(self, tables, whole=False):
        return {name: replace(w, repeated_keys=int(name == "hub_comic")) for name, w in good(self, tables, whole).items()}

    monkeypatch.setattr(Warehouse, "write", refuse)
    with pytest.raises(TableRefused, match="hub_comic"):
        load_runs_in_order(wh, feed, [1])
    monkeypatch.undo()
    assert wh.last_run_id is None and not any(map(wh.exists, STORED_TABLES))
    assert load_runs_in_order(wh, feed, [1]).read("hub_comic").count() > 0
