"""Physical plans keep the properties the loads rely on at scale."""

from __future__ import annotations

import re

from vaultspark.operators.quality import Check, quality_report, quality_report_by_run
from vaultspark.plans import relations as R
from vaultspark.plans.backfill import RUN, _candidates, backfill
from vaultspark.plans.model import COMIC, DIM_COMIC
from vaultspark.plans.replay import changed_rows, compare_states
from vaultspark.session import new_workspace
from vaultspark.sources.feed import read_table


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_hub_prunes_columns_pushes_filter_and_combines_before_shuffle(spark, sample, capsys):
    hub = R.hub(R.prepare(R.stg_data(read_table(spark, sample, "comic_feed"))), COMIC)
    text = plan_text(hub, capsys)
    assert "ReadSchema: struct<num:int,load_ts:timestamp_ntz>" in text
    assert "PushedFilters: [IsNotNull(num)]" in text
    assert "partial_max" in text
    assert "Window" not in text


def test_newest_row_per_key_needs_no_window(spark, sample, capsys):
    staged = R.stage(R.prepare(R.stg_data(read_table(spark, sample, "comic_feed"))), COMIC)
    text = plan_text(staged, capsys)
    assert "Window" not in text
    assert "partial_max" in text


def test_replayed_comic_tables_are_written_without_another_shuffle(spark, sample, capsys):
    feed, runs = read_table(spark, sample, "comic_feed"), read_table(spark, sample, "load_runs")
    tables = backfill(feed, runs, folder=new_workspace(spark, "test-plans")).tables
    assert all("Exchange" not in plan_text(tables[name], capsys) for name in (COMIC.sat, DIM_COMIC.name))


def shuffled_columns(text: str) -> str:
    return " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]", text))


def test_changed_rows_sends_no_texts(spark, capsys):
    rows = spark.createDataFrame([(1, "a")], "k int, long_text string")
    columns = shuffled_columns(plan_text(changed_rows(rows, rows), capsys))
    assert columns and "long_text" not in columns


def test_compared_states_send_no_texts(spark, capsys):
    left = spark.createDataFrame([(1, "a", None), (2, "b", "b"), (3, "c", "c")], "k int, long_text string, other string")
    right = spark.createDataFrame([(1, None, "a"), (2, "b", "b"), (4, "c", "c"), (5, "c", "c")], left.schema)
    found = compare_states({"t": left}, {"t": right}, {"t": "k"})
    columns = shuffled_columns(plan_text(found, capsys))
    assert columns and "long_text" not in columns
    assert tuple(found.first()) == ("t", 1, 1, 1, 2)


def test_checks_by_run_shuffle_values_twice(spark, capsys):
    rows = spark.createDataFrame([("a", 1, None)], "k string, _from bigint, _until bigint")
    runs = spark.createDataFrame([(1,)], "run_id bigint")
    text = plan_text(quality_report_by_run({"t": rows}, [Check("t", "k", "unique")], runs), capsys)
    assert len(re.findall(r"hashpartitioning\([^\n]*value#", text)) == 2


def test_checks_shuffle_values_once(spark, capsys):
    rows = spark.createDataFrame([("a",)], "k string")
    checks = [Check("t", "k", "unique"), Check("t", "k", "relationships", parent="p", parent_field="k")]
    text = plan_text(quality_report({"t": rows, "p": rows}, checks), capsys)
    assert len(re.findall(r"hashpartitioning\([^\n]*value#", text)) == 1


def test_deliveries_of_a_comic_are_shuffled_once(spark, capsys):
    rows = spark.createDataFrame([(1, None, 1)], f"num int, load_ts timestamp_ntz, {RUN} bigint")
    assert len(re.findall(r"\) Exchange\n", plan_text(_candidates(rows, ["num"]), capsys))) == 1
