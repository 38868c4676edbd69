"""Properties on random feeds: one-pass backfill equals loading run by run.

Feeds are generated for the test from a few keys, times and payloads so that
ties, repeats, late rows and NULL times are frequent.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vaultspark.functions import OPEN_END, ntz_literal
from vaultspark.plans.backfill import backfill
from vaultspark.plans.model import STORED_TABLES
from vaultspark.plans.warehouse import load_runs_in_order, open_warehouse, stored_tables
from vaultspark.session import new_workspace
from vaultspark.sources.feed import FEED_SCHEMA

RUNS = [1, 2, 3]

feed_row = st.tuples(
    st.sampled_from([1, 2, 3, None]),                      # num
    st.sampled_from(["1", "01", "2", None]),                # day
    st.sampled_from(["A", "B"]),                            # title
    st.sampled_from(["x", "", None]),                       # link
    st.sampled_from(["n1", "", None]),                      # news
    st.sampled_from(["a.png", "b.png", ""]),                # img
    st.one_of(st.none(), st.integers(min_value=0, max_value=6)),  # load time in hours
    st.sampled_from(RUNS),                                  # run
)


def to_feed_row(r):
    num, day, title, link, news, img, hours, run = r
    ts = None if hours is None else dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)
    return (num, day, "1", "2020", title, title, "", "alt", link, news, img, ts, run)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(feed_row, min_size=1, max_size=14))
def test_backfill_equals_run_by_run(spark, rows):
    feed = spark.createDataFrame([to_feed_row(r) for r in rows], FEED_SCHEMA)
    runs = spark.createDataFrame([(r,) for r in RUNS], "run_id bigint")
    wh = open_warehouse(spark, new_workspace(spark, "test-property"))
    load_runs_in_order(wh, feed, RUNS)
    got = stored_tables(wh)
    expected = backfill(feed, runs).tables
    for name in STORED_TABLES:
        a, b = sorted(map(tuple, expected[name].collect())), sorted(
            map(tuple, got[name].select(*expected[name].columns).collect()))
        assert a == b, name
    sat = got["sat_comic"]
    open_per_key = sat.where(F.col("comic_valid_to_ts") == ntz_literal(OPEN_END)).groupBy("hsh_hub_comic").count()
    assert open_per_key.where("count != 1").count() == 0
