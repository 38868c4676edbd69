"""Legacy version histories: overlaps against brute force, repair laws, snapshot continuation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vaultspark.functions import OPEN_END, ntz_literal
from vaultspark.plans import history
from vaultspark.sources.feed import COMIC_VERSIONS_SCHEMA, FEED_SCHEMA, read_table


def d(day):
    return dt.datetime(2023, 1, day)


def version(nr, start, end, title="t"):
    return (nr, title, title, None, "a", start, start, end)


def test_overlaps_match_brute_force_pairs(spark, sample):
    rows = [version(1, d(1), OPEN_END), version(1, d(3), OPEN_END), version(1, d(5), d(9)),
            version(1, d(9), OPEN_END), version(2, d(1), d(2)), version(2, d(2), OPEN_END),
            version(3, d(1), d(10)), version(3, d(2), d(3)), version(3, d(4), d(5))]
    df = spark.createDataFrame(rows, COMIC_VERSIONS_SCHEMA)
    for table in (df, read_table(spark, sample, "comic_versions")):
        v = history.distinct_versions(table)
        a, b = v.alias("a"), v.alias("b")
        brute = a.join(b, (F.col("a.comic_nr") == F.col("b.comic_nr"))
                       & (F.col("a.valid_from_ts") < F.col("b.valid_from_ts"))
                       & (F.col("a.valid_to_ts") > F.col("b.valid_from_ts"))).select(
            F.col("a.comic_nr"), F.col("a.valid_from_ts"), F.col("a.valid_to_ts"), F.col("b.valid_from_ts"))
        got = history.overlaps(table)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, brute.collect()))


def test_repair_chains_versions(spark, sample):
    repaired = history.repair(read_table(spark, sample, "comic_versions"))
    open_per = repaired.where(F.col("valid_to_ts") == ntz_literal(OPEN_END)).groupBy("comic_nr").count()
    assert open_per.where("count != 1").count() == 0
    assert open_per.count() == repaired.select("comic_nr").distinct().count()
    assert history.overlaps(repaired).count() == 0


def test_merge_is_idempotent(spark, sample):
    repaired = history.repair(read_table(spark, sample, "comic_versions")).select(*history.LEGACY_COLUMNS)
    feed = read_table(spark, sample, "comic_feed")
    once = history.merge_feed(repaired, feed).cache()
    twice = history.merge_feed(once, feed)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_merge_closes_and_opens(spark):
    hist = spark.createDataFrame([version(1, d(1), OPEN_END, "old")], COMIC_VERSIONS_SCHEMA)
    feed = spark.createDataFrame(
        [(1, "1", "1", "2020", "new", "new", "", "a", None, None, "i.png", d(5), 1),
         (2, "1", "1", "2020", "n2", "n2", "", "a", None, None, "j.png", None, 1)], FEED_SCHEMA)
    got = sorted(tuple(r) for r in history.merge_feed(hist, feed).select(
        "comic_nr", "title", "valid_from_ts", "valid_to_ts").collect())
    assert got == [(1, "new", d(5), OPEN_END), (1, "old", d(1), d(5)), (2, "n2", None, OPEN_END)]
