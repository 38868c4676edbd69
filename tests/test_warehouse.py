"""Loading behaviour on a small hand-built feed, run by run and in one pass.

The feed is made up for the test: each comic number exercises one rule.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaultspark.functions import FLOOR_TS, OPEN_END, hash_key, ntz_literal
from vaultspark.operators.incremental import high_water_mark_value
from vaultspark.plans import relations as R
from vaultspark.plans import warehouse
from vaultspark.plans.backfill import backfill, changes_by_run, growth_by_run
from vaultspark.plans.model import STORED_TABLES
from vaultspark.plans.replay import satellite_orphans, write_backfill
from vaultspark.plans.warehouse import LoadInterrupted, load, load_runs_in_order, open_warehouse, stored_tables
from vaultspark.session import new_workspace
from vaultspark.sources.feed import FEED_SCHEMA


def t(hours: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)


def row(num, run, ts, **kw):
    base = dict(num=num, day="1", month="1", year="2020", title="T", safe_title="T", transcript="", alt="a",
                link=None, news=None, img=f"i{num}.png" if num is not None else None, load_ts=ts, run_id=run)
    base.update(kw)
    return tuple(base[f.name] for f in FEED_SCHEMA.fields)


FEED_ROWS = [
    # run 1
    row(1, 1, t(1), title="A", safe_title="A"),
    row(2, 1, t(1), img="a.png"),
    row(3, 1, t(1), link="x"),
    row(5, 1, t(1), title="X"), row(5, 1, t(2), title="Y"),
    row(6, 1, t(1), title="P"),
    row(7, 1, t(1), title="A"), row(7, 1, t(1), title="B"),
    row(8, 1, t(1)), row(8, 1, None),
    row(9, 1, t(1), day="5", month="1", year="2019"), row(10, 1, t(1), day="5", month="01", year="2019"),
    row(11, 1, t(1), news=" "), row(12, 1, t(1), news=""), row(13, 1, t(1), news=None),
    row(None, 1, t(1), img="orphan.png"),
    # run 2
    row(1, 2, t(3), title="B", safe_title="B"),
    row(2, 2, t(3), img="b.png"),
    row(3, 2, t(3), link=""),
    row(20, 2, t(5)),
    # run 3
    row(2, 3, t(6), img="a.png"),
    row(6, 3, t(7), title="P"),
    row(21, 3, t(5)),
]
RUNS = [1, 2, 3]
S = "comics_api"


def comic_hash(num):
    return hash_key(F.lit(num), F.lit(S))


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(FEED_ROWS, FEED_SCHEMA)


@pytest.fixture(scope="module")
def replayed(spark, feed):
    wh = open_warehouse(spark, new_workspace(spark, "test-replay"))
    load_runs_in_order(wh, feed, RUNS)
    return {k: v.cache() for k, v in stored_tables(wh).items()}


@pytest.fixture(scope="module")
def runs_df(spark):
    return spark.createDataFrame([(r,) for r in RUNS], "run_id bigint")


def rows_of(df, num, cols):
    return df.where(F.col("hsh_hub_comic") == comic_hash(num)).select(*cols).collect()


def test_revision_opens_second_version_and_dimension_shows_it(replayed):
    versions = sorted(rows_of(replayed["sat_comic"], 1, ["comic_valid_from_ts", "comic_valid_to_ts",
                                                         "comic_title_txt"]))
    assert [tuple(v) for v in versions] == [(t(1), t(3), "A"), (t(3), OPEN_END, "B")]
    dim = replayed["dim_comic_details"].where("comic_id = 1").collect()
    assert len(dim) == 1 and dim[0]["title_txt"] == "B"


def test_changed_image_keeps_both_pairs_and_fact_points_to_newest(replayed, spark):
    pairs = replayed["lnk_comic_images"].where(F.col("hsh_hub_comic") == comic_hash(2)).count()
    assert pairs == 2
    fact = replayed["fact_comic"].where("comic_id = 2").first()
    assert fact["images_id"] == spark.range(1).select(hash_key(F.lit("a.png"))).first()[0]


def test_removed_url_stays_in_fact(replayed, spark):
    fact = replayed["fact_comic"].where("comic_id = 3").first()
    assert fact["external_links_id"] == spark.range(1).select(hash_key(F.lit("x"))).first()[0]


def test_key_on_the_mark_reaches_satellite_but_not_hub(replayed):
    assert replayed["hub_comic"].where("comic_nr = 21").count() == 0
    assert len(rows_of(replayed["sat_comic"], 21, ["load_ts"])) == 1


def test_change_superseded_within_one_run_leaves_no_version(replayed):
    versions = rows_of(replayed["sat_comic"], 5, ["comic_valid_from_ts", "comic_title_txt"])
    assert [tuple(v) for v in versions] == [(t(2), "Y")]


def test_unchanged_redelivery_adds_version_and_moves_hub_time(replayed):
    versions = rows_of(replayed["sat_comic"], 6, ["comic_valid_from_ts"])
    assert sorted(v[0] for v in versions) == [t(1), t(7)]
    assert replayed["hub_comic"].where("comic_nr = 6").first()["load_ts"] == t(7)


def test_tie_goes_to_greatest_payload_at_any_partition_count(feed):
    for n in (1, 3, 7):
        staged = R.stage(R.prepare(feed.repartition(n)), R.COMIC)
        title = staged.where(F.col("hsh_hub_comic") == comic_hash(7)).first()["comic_title_txt"]
        assert title == "B"


def test_null_time_wins_full_load_and_hides_key_from_incremental_hub(feed, replayed):
    vault = R.full_vault(feed)
    hub8 = vault["hub_comic"].where("comic_nr = 8").first()
    assert hub8 is not None and hub8["load_ts"] is None
    assert replayed["hub_comic"].where("comic_nr = 8").count() == 0


def test_padded_month_gives_one_date(replayed):
    assert replayed["hub_dates"].where("dates_id = 20190105").count() == 1


def test_blank_news_keys(replayed):
    news = [r["news_id"] for r in replayed["hub_news"].collect()]
    assert len(news) == 1


def test_missing_comic_number_gives_image_but_no_comic_or_link(replayed, spark):
    orphan_id = spark.range(1).select(hash_key(F.lit("orphan.png"))).first()[0]
    assert replayed["hub_images"].where(F.col("images_id") == orphan_id).count() == 1
    assert replayed["hub_comic"].where("comic_nr IS NULL").count() == 0
    orphan_hash = spark.range(1).select(hash_key(F.lit("orphan.png"), F.lit(S))).first()[0]
    assert replayed["lnk_comic_images"].where(F.col("hsh_hub_images") == orphan_hash).count() == 0


def test_every_key_has_one_open_version_and_chained_intervals(replayed):
    sat = replayed["sat_comic"]
    open_counts = sat.where(F.col("comic_valid_to_ts") == ntz_literal(OPEN_END)).groupBy("hsh_hub_comic").count()
    assert open_counts.where("count != 1").count() == 0
    keys = sat.select("hsh_hub_comic").distinct().count()
    assert open_counts.count() == keys


def test_backfill_equals_run_by_run_loads(feed, runs_df, replayed):
    bf = backfill(feed, runs_df)
    for name in STORED_TABLES:
        a = bf.tables[name]
        b = replayed[name].select(*a.columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_growth_counts_end_with_final_counts(feed, runs_df, replayed):
    growth = growth_by_run(backfill(feed, runs_df))
    last = {r["table_nm"]: r["row_count"] for r in growth.where("run_id = 3").collect()}
    for name in STORED_TABLES:
        assert last[name] == replayed[name].count(), name
    assert growth.count() == len(RUNS) * len(STORED_TABLES)


def test_orphans_are_the_late_and_null_time_keys(replayed):
    orphans = {r["table_nm"]: r["orphan_rows"] for r in satellite_orphans(replayed).collect()}
    assert orphans["sat_comic"] == 2  # comic 21 (on the mark) and comic 8 (NULL time)


def test_reload_writes_nothing(spark, feed, runs_df):
    wh = open_warehouse(spark, new_workspace(spark, "test-reload"))
    write_backfill(wh, backfill(feed, runs_df), 3)
    before = {n: wh.loads(n) for n in STORED_TABLES}
    load(wh, feed, run_id=3)
    assert {n: wh.loads(n) for n in STORED_TABLES} == before


def test_replayed_satellites_are_written_once(spark, feed, runs_df, replayed):
    bf = backfill(feed, runs_df, folder=new_workspace(spark, "test-parts"))
    wh = write_backfill(open_warehouse(spark, new_workspace(spark, "test-once")), bf, 3)
    for name in ("sat_comic", "sat_dates", "sat_images"):
        got = wh.read(name)
        assert got.inputFiles() and all(bf.stored[name] in file for file in got.inputFiles())
        assert sorted(map(str, got.collect())) == sorted(map(str, replayed[name].select(*got.columns).collect()))


def test_reload_leaves_satellites_without_newer_rows_alone(spark, feed, runs_df):
    wh = open_warehouse(spark, new_workspace(spark, "test-same-rows"))
    write_backfill(wh, backfill(feed, runs_df), 3)
    assert not [name for name in load(wh, feed, run_id=3).written if name.startswith("sat_")]


def test_run_writes_only_what_it_changes(spark, feed):
    wh = open_warehouse(spark, new_workspace(spark, "test-changes"))
    load_runs_in_order(wh, feed, [1])
    first = wh.read("sat_comic").cache()
    first.count()
    result = load(wh, feed.where("run_id <= 2"), run_id=2, batch=feed.where("run_id = 2"), history=feed.where("run_id = 1"))
    # Run 2 delivers comics 1, 2, 3 and 20: it closes three versions, opens four, and brings one new date, no link to a text.
    assert result.written["sat_comic"].row_count == 7 and result.written["hub_comic"].row_count == 4
    assert "hub_news" not in result.written and "dim_news_data" not in result.written
    changes = {(r["run_id"], r["table_nm"]): (r["inserted_rows"], r["updated_rows"]) for r in wh.changes(STORED_TABLES).collect()}
    assert len(changes) == 2 * len(STORED_TABLES)
    assert changes[2, "sat_comic"] == (4, 3) and changes[2, "hub_comic"] == (1, 3) and changes[2, "hub_news"] == (0, 0)
    assert changes[1, "sat_comic"] == (first.count(), 0)


def test_stopped_run_is_loaded_again(spark, feed, replayed):
    """A run stopped between its waves leaves readers with whole tables, and its repetition with the right ones."""
    wh = open_warehouse(spark, new_workspace(spark, "test-stopped"))

    def stop(run: int, table: str) -> None:
        if run == 2 and table == "dim_comic_details":
            raise LoadInterrupted

    with pytest.raises(LoadInterrupted):
        load_runs_in_order(wh, feed, RUNS, stop=stop)
    again = open_warehouse(spark, wh.root)
    assert again.last_run_id == 1 and again.hwm("hub_comic") > again.hwm("fact_comic")
    got = stored_tables(load_runs_in_order(again, feed, RUNS))
    for name in STORED_TABLES:
        assert sorted(map(str, got[name].collect())) == sorted(map(str, replayed[name].collect())), name
    # What the loads wrote, the stopped one included, is what the one-pass replay says of each run.
    columns = ["run_id", "table_nm", "inserted_rows", "updated_rows"]
    expected = changes_by_run(backfill(feed, spark.createDataFrame([(r,) for r in RUNS], "run_id bigint")))
    assert sorted(again.changes(STORED_TABLES).select(columns).collect()) == sorted(expected.select(columns).collect())


def test_marts_after_a_failed_check_stay_as_they_were(spark, feed):
    wh = open_warehouse(spark, new_workspace(spark, "test-blocked"))
    load(wh, feed, full_refresh=True)
    before = wh.read("dim_comic_details").count()
    bad = feed.withColumn("safe_title", F.when(F.col("num") != 1, F.col("safe_title")))
    other = open_warehouse(spark, new_workspace(spark, "test-blocked"))
    result = load(other, bad, full_refresh=True, check=True)
    assert {"dim_comic_details", "fact_comic"} <= set(result.skipped) and "dim_dates" not in result.skipped
    assert result.written["dim_comic_details"].row_count == before
    assert not other.exists("dim_comic_details") and other.exists("dim_dates")


@pytest.mark.parametrize("few", [100, 0])
def test_full_refresh_keeps_texts_in_place(spark, feed, runs_df, monkeypatch, few):
    """After a refresh the marts are those of the plain joins, and few keys have sent the texts of their versions."""
    monkeypatch.setattr(warehouse, "FEW_ROWS", few)
    joined = []
    monkeypatch.setattr(R, "dimension", lambda hub, sat, d, plain=R.dimension: joined.append((d.name, sat)) or plain(hub, sat, d))
    wh = write_backfill(open_warehouse(spark, new_workspace(spark, "test-refresh")), backfill(feed, runs_df, folder=new_workspace(spark, "test-parts")), RUNS[-1])
    late = spark.createDataFrame([row(1, 4, t(9), title="C"), row(30, 4, t(9), news="n"), row(31, 4, None), row(2, 4, None)], FEED_SCHEMA)
    load(wh, feed.unionAll(late), run_id=4)
    kept = sorted(map(str, wh.read("sat_comic").collect()))
    joined.clear()
    load(wh, feed.unionAll(late), run_id=4, full_refresh=True)
    sent = {name: sat.select("hsh_hub_comic").distinct().count() for name, sat in joined if name == "dim_comic_details"}
    assert sorted(map(str, wh.read("sat_comic").collect())) == kept
    # Only comic 2 has a hub row with another time than its version.
    assert sent["dim_comic_details"] == (1 if few else wh.read("hub_comic").count())
    for name, df in R.marts(stored_tables(wh)).items():
        assert sorted(map(str, wh.read(name).collect())) == sorted(map(str, df.select(*wh.read(name).columns).collect())), name


def test_empty_target_mark_is_floor(spark):
    empty = spark.createDataFrame([], "load_ts timestamp_ntz")
    assert high_water_mark_value(empty) == FLOOR_TS


def test_empty_date_part_fails_the_load(spark):
    bad = spark.createDataFrame([row(1, 1, t(1), day="")], FEED_SCHEMA)
    with pytest.raises(Exception):
        R.full_vault(bad)["hub_dates"].collect()


def test_impossible_date_enters_hub_and_fails_dimension(spark):
    feb30 = spark.createDataFrame([row(1, 1, t(1), day="30", month="2", year="2023")], FEED_SCHEMA)
    vault = R.full_vault(feb30)
    assert [r["dates_id"] for r in vault["hub_dates"].collect()] == [20230230]
    with pytest.raises(Exception):
        R.marts(vault)["dim_dates"].collect()


def test_version_churn_matches_satellite_rows(replayed):
    from vaultspark.plans.replay import version_churn
    churn = {r["table_nm"]: r for r in version_churn(replayed).collect()}
    sat = replayed["sat_comic"]
    per_key = [r["count"] for r in sat.groupBy("hsh_hub_comic").count().collect()]
    row = churn["sat_comic"]
    assert row["versions"] == sat.count() == sum(per_key)
    assert row["keys"] == len(per_key)
    assert row["changed_keys"] == sum(1 for n in per_key if n > 1)
    assert row["max_versions"] == max(per_key)


def test_high_water_marks_are_greatest_load_times(spark, feed, runs_df, replayed):
    from vaultspark.plans.replay import high_water_marks
    wh = open_warehouse(spark, new_workspace(spark, "test-marks"))
    write_backfill(wh, backfill(feed, runs_df), 3)
    marks = {r["table_nm"]: r["hwm_ts"] for r in high_water_marks(replayed).collect()}
    for name in STORED_TABLES:
        times = [r["load_ts"] for r in replayed[name].select("load_ts").collect() if r["load_ts"] is not None]
        expected = max(times) if times else FLOOR_TS
        assert marks[name] == expected == wh.hwm(name), name


def test_satellite_relationship_failures_equal_orphans(replayed):
    from vaultspark.plans.replay import report
    failures = {r["table_nm"]: r["failures"] for r in report(replayed).collect()
                if r["check_nm"] == "relationships" and r["table_nm"].startswith("sat_")}
    orphans = {r["table_nm"]: r["orphan_rows"] for r in satellite_orphans(replayed).collect()}
    assert failures == orphans
