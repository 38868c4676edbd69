"""Reports on the replayed warehouse, on API responses and on stored facts, against plain versions over the sample."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from vaultspark.functions import OPEN_END
from vaultspark.operators.layout import along_curve
from vaultspark.operators.quality import Check, quality_report_by_run
from vaultspark.plans import queries as Q
from vaultspark.plans.backfill import backfill
from vaultspark.plans.model import FACT, FACT_KEY, FACT_LAYOUT, PRIMARY_KEYS, STORED_TABLES
from vaultspark.plans.replay import report, run_ids
from vaultspark.session import new_workspace
from vaultspark.sources.feed import read_table


@pytest.fixture(scope="module")
def sizes(spark, sample) -> dict[str, int]:
    return {r["table_nm"]: r["row_count"] for r in Q.replay_runs(spark, sample).collect()}


def test_changes_of_all_runs_add_up(spark, sample, sizes):
    inserted: Counter = Counter()
    rows = Q.load_changes_by_run(spark, sample).collect()
    for r in rows:
        inserted[r["table_nm"]] += r["inserted_rows"]
    assert inserted == sizes and len(rows) == len(STORED_TABLES) * read_table(spark, sample, "load_runs").count()


def test_change_feed_applied_in_order_gives_the_fact(spark, sample):
    state, seen = {}, set()
    for r in Q.fact_change_feed(spark, sample).orderBy("run_id").collect():
        assert (r["change_kind"] == "insert") == (r["comic_id"] not in seen) and state.get(r["comic_id"]) != r[2:]
        seen.add(r["comic_id"])
        state[r["comic_id"]] = r[2:]
    assert sorted(map(str, state.values())) == sorted(str(tuple(r)) for r in Q.fact_comic_replay(spark, sample).collect())


def test_failing_values_explain_the_report(spark, odd):
    values: Counter = Counter()
    for r in Q.failed_check_values(spark, odd).collect():
        values[r["table_nm"], r["column_nm"], r["check_nm"]] += 1 if r["check_nm"] in ("unique", "accepted_values") else r["row_count"]
    report = {tuple(r[:3]): r["failures"] for r in Q.quality_report_after_replay(spark, odd).collect() if r["failures"]}
    assert report and values == report


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_checks_by_run_equal_the_report_after_each_run(spark, tables, request):
    folder = request.getfixturevalue(tables)
    feed, runs = read_table(spark, folder, "comic_feed"), read_table(spark, folder, "load_runs")
    by_run: dict[int, dict] = {}
    for r in Q.quality_report_by_run(spark, folder).collect():
        by_run.setdefault(r["run_id"], {})[tuple(r)[1:4]] = tuple(r)[4:]
    ids = run_ids(runs)
    assert sorted(by_run) == ids and {len(found) for found in by_run.values()} == {102}
    fact_keys = [found[c] for found in by_run.values() for c in found if c[0] == FACT and c[2] == "relationships"]
    assert set(fact_keys) == {(0, "pass")}  # a key that its hub lacks is NULL
    for run in (ids[0], ids[len(ids) // 2], ids[-1]):
        expected = report(backfill(feed, runs, run, new_workspace(spark, "state")).tables).collect()
        assert by_run[run] == {tuple(r)[:3]: tuple(r)[3:] for r in expected}


def test_a_value_fails_a_check_only_while_it_does(spark):
    """Made-up rows: a key repeated in runs 2 and 3, an unknown source until run 3, and a child whose parent comes late and goes."""
    child = spark.createDataFrame([("a", "x", 1, None), ("a", "x", 2, 4), ("b", "y", 1, 3), (None, "x", 2, None), ("b", "x", 3, None)],
                                  "k string, source string, _from bigint, _until bigint")
    parent = spark.createDataFrame([("a", 2, 4), ("b", 1, None)], "k string, _from bigint, _until bigint")
    checks = [Check("child", "k", "unique"), Check("child", "k", "not_null"), Check("child", "source", "accepted_values", values=("x",)),
              Check("child", "k", "relationships", parent="parent", parent_field="k")]
    runs = spark.createDataFrame([(r,) for r in range(5)], "run_id bigint")
    found: dict[str, list[int]] = {}
    for r in quality_report_by_run({"child": child, "parent": parent}, checks, runs).orderBy("run_id").collect():
        found.setdefault(r["check_nm"], []).append(r["failures"])
        assert r["status"] == ("fail" if r["failures"] else "pass")
    assert found == {"unique": [0, 0, 1, 1, 0], "not_null": [0, 0, 1, 1, 1], "accepted_values": [0, 1, 1, 0, 0], "relationships": [0, 1, 0, 0, 1]}


def test_comparison_with_a_full_load_adds_up(spark, sample, sizes):
    full = {r["table_nm"]: r["row_count"] for r in Q.load_warehouse_full(spark, sample).collect()}
    found = Q.compare_replay_with_full_load(spark, sample).collect()
    assert {r["table_nm"] for r in found} == set(STORED_TABLES)
    for r in found:
        assert r["equal_rows"] + r["different_rows"] + r["replay_only_rows"] == sizes[r["table_nm"]]
        assert r["equal_rows"] + r["different_rows"] + r["full_only_rows"] == full[r["table_nm"]]


def test_withdrawn_runs_leave_no_trace(spark, sample, sizes, tmp_path):
    failed = {r["run_id"] for r in read_table(spark, sample, "load_runs").where("state = 'failed'").collect()}
    assert failed
    for name in ("load_runs", "comic_feed"):
        rows = read_table(spark, sample, name)
        (rows.where(~rows.run_id.isin(failed)) if name == "comic_feed" else rows).write.parquet(f"{tmp_path}/{name}.parquet")
    rest = {r["table_nm"]: r["row_count"] for r in Q.replay_runs(spark, str(tmp_path)).collect()}
    found = {r["table_nm"]: r for r in Q.withdraw_failed_runs(spark, sample).collect()}
    assert {t: r["rows_before"] for t, r in found.items()} == sizes and {t: r["rows_after"] for t, r in found.items()} == rest
    again = Q.withdraw_failed_runs(spark, str(tmp_path)).collect()
    assert all(r["changed_rows"] == 0 and r["rows_before"] == r["rows_after"] for r in again)


def test_catalogue_matches_plain_count(spark, sample):
    versions = Q.sat_comic_replay(spark, sample).where("comic_valid_from_ts is not null").collect()
    payload = ["comic_title_txt", "comic_safe_title_txt", "comic_transcript_txt", "comic_alt_txt"]
    starts = [v["comic_valid_from_ts"] for v in versions]
    month, before, expected = dt.datetime(min(starts).year, min(starts).month, 1), {}, []
    while month <= max(starts):
        end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
        now = {v["hsh_hub_comic"]: v for v in versions if v["comic_valid_from_ts"] < end <= v["comic_valid_to_ts"]}
        expected.append((month.date(), len(now), sum(5 * sum(c.isascii() and c.isalpha() for c in v["comic_safe_title_txt"] or "") for v in now.values()),
                         sum(bool(v["comic_transcript_txt"]) for v in now.values()), len(now.keys() - before.keys()),
                         sum(k in before and [v[p] for p in payload] != [before[k][p] for p in payload] for k, v in now.items())))
        month, before = end, now
    assert OPEN_END.year == 9999 and len(expected) > 20
    assert sorted(map(tuple, Q.catalogue_by_month(spark, sample).collect())) == expected


def test_ingested_responses_become_readable_rows(spark, sample):
    got = {r["comic_id"]: r for r in Q.ingest_api_to_marts(spark, sample).collect()}
    landed = {r["num"] for r in Q.land_api_payloads(spark, sample).collect()}
    assert got and got.keys() <= landed
    assert any(r["images_url"] for r in got.values()) and all(r["full_dt"] is None or r["full_dt"].year > 1990 for r in got.values())


def test_lookup_by_any_key_needs_few_files(spark, data_dir, tmp_path):
    keys = [FACT_KEY, *FACT_LAYOUT]
    fact = Q.fact_comic(spark, f"{data_dir}/sf0.01")
    path = str(tmp_path / "fact")
    along_curve(fact, keys, 64).write.parquet(path)
    files = [pq.ParquetFile(f) for f in Path(path).glob("*.parquet")]
    rows = fact.select(keys).collect()
    assert sum(f.metadata.num_rows for f in files) == len(rows)
    for i, key in enumerate(keys):
        values = sorted({r[key] for r in rows if r[key] is not None})[:: max(1, len(rows) // 40)]
        opened = 0
        for value in values:
            for f in files:
                s = f.metadata.row_group(0).column(f.schema_arrow.names.index(key)).statistics if f.metadata.num_row_groups else None
                opened += bool(s and s.has_min_max and s.min <= value <= s.max)
        assert opened <= 0.7 * len(files) * len(values), (i, key, opened / len(files) / len(values))


def test_found_comics_carry_the_value(spark, sample):
    fact = {r["comic_id"]: r for r in Q.fact_comic(spark, sample).collect()}
    got = Q.find_comics_by_key(spark, sample).collect()
    for key in {r["key_nm"] for r in got}:
        least = min(r[key] for r in fact.values() if r[key] is not None)
        assert {r["comic_id"] for r in got if r["key_nm"] == key} == {i for i, r in fact.items() if r[key] == least}
        assert {r["key_value"] for r in got if r["key_nm"] == key} == {str(least)}
    assert PRIMARY_KEYS["fact_comic"] in {r["key_nm"] for r in got}
