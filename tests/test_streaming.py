"""Streaming jobs: restarts neither lose nor repeat work.

Inputs are written as one Parquet file per load run (or per slice), the way
a landing job appends them; the rows come from the hand-built feed of
``test_warehouse`` and from the sample tables.
"""

from __future__ import annotations

import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from vaultspark.plans import queries as Q
from vaultspark.plans.backfill import backfill
from vaultspark.plans.generic import events_user_hub
from vaultspark.plans.model import STORED_TABLES
from vaultspark.plans.warehouse import stored_tables
from vaultspark.session import new_workspace
from vaultspark.sources.feed import FEED_SCHEMA, read_table
from vaultspark.streaming import jobs

from tests.test_warehouse import FEED_ROWS


def _write_file(folder, name, rows, schema):
    arrow_schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    table = pa.Table.from_pylist([dict(zip(schema.fieldNames(), r)) for r in rows], schema=arrow_schema)
    pq.write_table(table, f"{folder}/{name}.parquet")
    time.sleep(0.05)  # distinct modification times keep the files in order


def _arrow_type(t):
    name = t.simpleString()
    return {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us"),
            "double": pa.float64()}[name]


def _feed_stream(spark, folder):
    return spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(folder))


def test_stream_load_feed_survives_restart(spark, tmp_path):
    src = tmp_path / "feed"
    src.mkdir()
    by_run = {}
    for r in FEED_ROWS:
        by_run.setdefault(r[-1], []).append(r)
    root = new_workspace(spark, "test-stream-feed")
    _write_file(src, "run-0001", by_run[1], FEED_SCHEMA)
    jobs.stream_load_feed(_feed_stream(spark, src), root)
    for run in (2, 3):
        _write_file(src, f"run-{run:04d}", by_run[run], FEED_SCHEMA)
    wh = jobs.stream_load_feed(_feed_stream(spark, src), root)  # restarted from the checkpoint
    assert wh.last_run_id == 3
    feed = spark.createDataFrame(FEED_ROWS, FEED_SCHEMA).where(F.col("load_ts").isNotNull())
    expected = backfill(feed, spark.createDataFrame([(1,), (2,), (3,)], "run_id bigint")).tables
    got = stored_tables(wh)
    for name in STORED_TABLES:
        a, b = expected[name], got[name].select(*expected[name].columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    quarantined = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/quarantine").count()
    assert quarantined == sum(1 for r in FEED_ROWS if r[11] is None)


def _same_as_backfill(spark, wh):
    feed = spark.createDataFrame(FEED_ROWS, FEED_SCHEMA).where(F.col("load_ts").isNotNull())
    expected = backfill(feed, spark.createDataFrame([(1,), (2,), (3,)], "run_id bigint")).tables
    got = stored_tables(wh)
    return [name for name in STORED_TABLES
            if expected[name].exceptAll(got[name].select(*expected[name].columns)).count()
            or got[name].select(*expected[name].columns).exceptAll(expected[name]).count()]


def test_run_split_over_files_and_restarts_is_loaded_whole(spark, tmp_path):
    src = tmp_path / "feed"
    src.mkdir()
    root = new_workspace(spark, "test-stream-split")
    pieces = [FEED_ROWS[0::3], FEED_ROWS[1::3], FEED_ROWS[2::3]]  # each file holds a part of every run
    for i, rows in enumerate(pieces[:2]):
        _write_file(src, f"part-{i}", rows, FEED_SCHEMA)
    jobs.stream_load_feed(_feed_stream(spark, src), root)
    _write_file(src, "part-2", pieces[2], FEED_SCHEMA)
    assert _same_as_backfill(spark, jobs.stream_load_feed(_feed_stream(spark, src), root)) == []


def test_stream_user_hub_matches_batch_hub(spark, sample, tmp_path):
    events = read_table(spark, sample, "events")
    schema = events.schema
    rows = [tuple(r) for r in events.orderBy(F.col("ts").asc_nulls_last()).collect()]
    src = tmp_path / "events"
    src.mkdir()
    third = len(rows) // 3 + 1
    for i in range(3):
        _write_file(src, f"slice-{i}", rows[i * third:(i + 1) * third], schema)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(src))
    got = jobs.stream_events_user_hub(stream, new_workspace(spark, "test-stream-events"))
    expected = events_user_hub(events.where(F.col("ts").isNotNull()))
    got = got.select(*expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_streamed_tables_may_be_folders_of_part_files(spark, sample, tmp_path):
    for name in ("comic_feed", "api_payloads", "events"):
        read_table(spark, sample, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (Q.stream_load_feed, Q.stream_land_api_payloads, Q.stream_events_user_hub):
        whole, parts = job(spark, sample), job(spark, str(tmp_path))
        assert whole.count() > 0 and whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0
