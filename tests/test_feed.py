"""The raw feed stored by load date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vaultspark.functions import ntz_literal
from vaultspark.plans.queries import store_feed_by_load_date
from vaultspark.session import new_workspace
from vaultspark.sources.feed import read_table, rows_after, store_by_load_date


def test_feed_stored_by_date_keeps_all_rows_and_reads_only_recent_dates(spark, odd):
    feed = read_table(spark, odd, "comic_feed")
    stored = store_by_load_date(feed, f"{new_workspace(spark, 'test-dates')}/feed")
    back = stored.select(*feed.columns)
    assert back.exceptAll(feed).count() == 0 and feed.exceptAll(back).count() == 0
    mark = dt.datetime(2025, 6, 1, 12)
    recent = rows_after(stored, mark)
    assert recent.count() == feed.where(F.col("load_ts") > ntz_literal(mark)).count() > 0
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "load_dt" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_every_load_date_is_counted(spark, odd):
    feed = read_table(spark, odd, "comic_feed")
    found = {r["load_dt"]: r["row_count"] for r in store_feed_by_load_date(spark, odd).collect()}
    expected = feed.groupBy(F.to_date("load_ts").alias("d")).count().collect()
    assert found == {r["d"]: r["count"] for r in expected} and None in found
