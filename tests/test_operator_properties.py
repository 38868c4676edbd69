"""Operators against plain-Python brute force on random rows generated for the test."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vaultspark.operators.latest import latest_per_key
from vaultspark.operators.sequence import previous_in_sequence

TEXTS = st.sampled_from(["a", "B", "é", "z", "", "日本", "a b", None])
TIMES = st.one_of(st.none(), st.integers(min_value=0, max_value=5).map(
    lambda m: dt.datetime(2024, 1, 1, 0, 50) + dt.timedelta(minutes=7 * m)))


def _key_bytes(v):
    return (0,) if v is None else (1, v.encode("utf-8"))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(0, 3), TIMES, TEXTS, TEXTS), min_size=1, max_size=25),
       parts=st.integers(1, 5))
def test_latest_per_key_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, ts timestamp_ntz, a string, b string").repartition(parts)
    got = {r["k"]: tuple(r) for r in latest_per_key(df, ["k"], "ts", tiebreak=["a", "b"]).collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == k]
        # NULL time is newest; then greatest a, then b, NULL lowest, by UTF-8 bytes.
        best = max(mine, key=lambda r: (r[1] is None, r[1] or dt.datetime.min, _key_bytes(r[2]), _key_bytes(r[3])))
        expected[k] = best
    assert got == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(0, 2), st.integers(min_value=0, max_value=40), TEXTS),
                     min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1])))
def test_previous_in_sequence_matches_brute_force(spark, rows):
    # Times 17 minutes apart cross hour boundaries, so buckets hand over the previous row.
    data = [(k, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=17 * m), v) for k, m, v in rows]
    df = spark.createDataFrame(data, "k int, ts timestamp_ntz, v string")
    got = {(r["k"], r["ts"]): (r["prev_ts"], r["prev_v"], r["prev_exists"])
           for r in previous_in_sequence(df, ["k"], ["ts"], ["ts", "v"], "ts").collect()}
    expected = {}
    for k in {r[0] for r in data}:
        mine = sorted((r for r in data if r[0] == k), key=lambda r: r[1])
        prev = None
        for r in mine:
            expected[(k, r[1])] = (prev[1], prev[2], True) if prev else (None, None, False)
            prev = r
    assert got == expected
