"""Key, date and measure functions against fixed values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaultspark.functions import (
    date_from_parts,
    date_key,
    hash_key,
    hash_uniform,
    letter_cost,
    ntz_literal,
    parse_int,
    random_score,
    random_views,
    version_key,
)


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


# Expected values are MD5 digests of the joined texts, e.g. md5("1-comics_api").
@pytest.mark.parametrize("parts, expected", [
    ((1, "comics_api"), "143ce34fc780056203fd5ad61c62ad49"),
    ((20060101, "comics_api"), "ada5611482378412eeb4594302735fed"),
    (("a.png",), "32d3ca5e23f4ccf1e4c8660c40e75f33"),
    (("a.png", "comics_api"), "12546b1ce1773d71d469c646f602cf83"),
    ((1, 20060101, "comics_api"), "51fa229820f7cc5214193ddfdac8e9a9"),
    ((None, "comics_api"), "defa87cb9e61c511e2a69a72cfdff742"),
])
def test_hash_key_fixed_values(spark, parts, expected):
    cols = [F.lit(p) if p is not None else F.lit(None).cast("string") for p in parts]
    assert one(spark, hash_key(*cols)) == expected


def test_hash_key_null_and_empty_differ(spark):
    assert one(spark, hash_key(F.lit(None).cast("string"))) != one(spark, hash_key(F.lit("")))


@pytest.mark.parametrize("ts, expected", [
    (dt.datetime(2024, 1, 1), "c9a9157d86db924629b35b2ab85f14c6"),
    (dt.datetime(2024, 1, 2, 0, 0, 0, 120000), "bcc5f5b9ae579e1565b33a183fd9db7f"),
])
def test_version_key_fixed_values(spark, ts, expected):
    key = hash_key(F.lit(1), F.lit("comics_api"))
    assert one(spark, version_key(key, ntz_literal(ts))) == expected


def test_version_key_null_time_is_empty_text(spark):
    key = hash_key(F.lit(1), F.lit("comics_api"))
    got = one(spark, version_key(key, F.lit(None).cast("timestamp_ntz")))
    assert got == one(spark, F.md5(F.concat(key, F.lit("|"))))


@pytest.mark.parametrize("comic_id, views, score", [(1, 2263.0, "6.9"), (2, 2960.0, "5.5"), (3, 9730.0, "2.3")])
def test_hash_derived_measures(spark, comic_id, views, score):
    row = spark.range(1).select(
        random_views(hash_uniform("views", F.lit(comic_id))).alias("v"),
        random_score(hash_uniform("score", F.lit(comic_id))).alias("s")).first()
    assert row["v"] == views
    assert str(row["s"]) == score


@pytest.mark.parametrize("text, cost", [("Café #1", 15), ("1337", 0), ("", 0), (None, None),
                                        ("Zürich ЖЖ 日本 🎉 ab", 5 * 7)])
def test_letter_cost(spark, text, cost):
    assert one(spark, letter_cost(F.lit(text).cast("string"))) == cost


def test_date_key_and_padding(spark):
    row = spark.createDataFrame([("7", "07", "2024")], "d string, m string, y string").select(
        date_key(parse_int("y"), parse_int("m"), parse_int("d")).alias("k")).first()
    assert row["k"] == 20240707


def test_malformed_date_text_raises(spark):
    df = spark.createDataFrame([("", "1", "2024")], "d string, m string, y string")
    with pytest.raises(Exception):
        df.select(parse_int("d")).collect()


def test_impossible_date_raises(spark):
    df = spark.createDataFrame([(30, 2, 2023)], "d int, m int, y int")
    with pytest.raises(Exception):
        df.select(date_from_parts("y", "m", "d")).collect()
    ok = spark.createDataFrame([(29, 2, 2024)], "d int, m int, y int").select(
        date_from_parts("y", "m", "d").alias("x")).first()["x"]
    assert ok == dt.date(2024, 2, 29)


@pytest.mark.parametrize("text", [" 7", "+7", "-7", "7\n", "", "x"])
def test_dates_of_other_than_digits_fail(spark, text):
    with pytest.raises(Exception, match="not a text of digits"):
        spark.createDataFrame([(text,)], "d string").select(parse_int("d")).collect()
