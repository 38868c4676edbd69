"""Landing API responses.  Every payload below is made up for the test."""

from __future__ import annotations

import datetime as dt

from vaultspark.session import new_workspace
from vaultspark.sources.feed import API_PAYLOADS_SCHEMA
from vaultspark.streaming.jobs import land_once

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)
URL = "https://comics.example/api"

PAYLOADS = [
    (1, 10, URL, 200, T0, '{"num": 12, "title": "caf\\u00e9", "extra": {"x": 1}, "day": ""}'),
    (1, 10, URL, 200, T0, '{"num": 12, "title": "caf\\u00e9", "extra": {"x": 1}, "day": ""}'),
    (2, 10, URL, 200, T0, '{"num": "0042", "title": "café", "transcript": null}'),
    (3, 10, URL, 500, T0, "<html>error</html>"),
    (4, 10, URL, 200, T0, None),
    (5, 10, URL, 200, T0, ""),
    (6, 10, URL, 200, T0, '{"num": 7, "title": "trunc'),
    (7, 10, URL, 200, T0, '[1, 2]'),
    (8, 10, URL, 200, T0, '{"num": null}'),
    (9, 10, URL, 200, T0, '{"num": 1.5}'),
    (10, 10, URL, 200, T0, '{"num": 99999999999}'),
    (11, 10, URL, 404, T0, '{"num": 3}'),
    (12, 10, URL, 200, T0, '{"title": "no number"}'),
    (13, 10, URL, 200, T0, '{"num": "12a"}'),
    (14, 10, URL, 200, T0, '{"num": 5} x'),
    (15, 10, URL, 200, T0, '{"num": 5}, {"num": 6}'),
    (16, 10, URL, 200, T0, '{"num": 5}], [1'),
    (17, 10, URL, 200, T0, '{"num": "12\\n"}'),
]


def test_landing_again_adds_nothing(spark):
    root = new_workspace(spark, "test-land")
    df = spark.createDataFrame(PAYLOADS, API_PAYLOADS_SCHEMA)
    for _ in range(2):
        land_once(df, root)
    assert sorted(r[0] for r in spark.read.parquet(f"{root}/feed").select("fetch_id").collect()) == [1, 2]
    assert spark.read.parquet(f"{root}/quarantine").count() == 15
