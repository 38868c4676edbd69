"""Approximate reports stay within their stated error, checked against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from vaultspark.plans import queries as Q
from vaultspark.plans import relations as R
from vaultspark.sources.feed import read_table


def test_distinct_comics_estimate_within_five_percent(spark, sample):
    est = {r["year_nr"]: r["distinct_comics_est"] for r in Q.approx_distinct_comics_per_year(spark, sample).collect()}
    feed = read_table(spark, sample, "comic_feed").where(F.col("num").isNotNull() & F.col("year").isNotNull())
    exact = {r["y"]: r["n"] for r in feed.groupBy(F.col("year").cast("int").alias("y"))
             .agg(F.count_distinct("num").alias("n")).collect()}
    assert set(est) == set(exact)
    for y, n in exact.items():
        assert abs(est[y] - n) <= 0.05 * n, (y, est[y], n)


def test_transcript_quantiles_within_rank_error(spark, sample):
    star = R.marts(R.full_vault(read_table(spark, sample, "comic_feed")))
    got = {r["year_nr"]: r for r in Q.transcript_length_quantiles(spark, sample).collect()}
    rows = (star["fact_comic"].join(star["dim_dates"].select(F.col("dates_id").alias("published_date_id"), "year_nr"),
                                    "published_date_id")
            .join(star["dim_comic_details"].select("comic_id", "transcript_txt"), "comic_id")
            .where(F.col("transcript_txt").isNotNull() & (F.col("transcript_txt") != ""))
            .select("year_nr", F.char_length("transcript_txt").alias("n")).collect())
    lengths: dict[int, list[int]] = {}
    for r in rows:
        lengths.setdefault(r["year_nr"], []).append(r["n"])
    assert set(got) == set(lengths)
    for y, values in lengths.items():
        values.sort()
        n = len(values)
        assert got[y]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[y][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (y, col, v)
            assert min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1, (y, col, v)
