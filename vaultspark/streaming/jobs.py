"""Structured Streaming jobs: land API responses, load the warehouse, keep a hub.

Every job uses ``foreachBatch`` with a checkpoint in shared storage, and
every batch function is idempotent: a replayed micro-batch (after a crash
between the sink write and the checkpoint commit) finds its work already
done and changes nothing.  ``trigger(availableNow=True)`` processes
everything available and then stops, which suits scheduled runs.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultspark.functions import ntz_literal
from vaultspark.operators.quality import PrimaryKeyViolation
from vaultspark.operators.select import prefilter_for_watermark
from vaultspark.plans.generic import events_user_hub
from vaultspark.plans.replay import write_backfill
from vaultspark.plans.backfill import backfill
from vaultspark.plans.warehouse import load, open_warehouse
from vaultspark.session import new_workspace
from vaultspark.sources.api import LANDED_COLUMNS, land_batch
from vaultspark.sources.feed import FEED_SCHEMA
from vaultspark.sources.store import Warehouse

log = logging.getLogger(__name__)

#: The table that notes how many rows of each run are loaded.
LOADED_RUNS = "loaded_runs"


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolve now, so a missing path fails here
        return df
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _attempt_folder(root: str, epoch: int) -> str:
    """A new folder for one attempt at one micro-batch.

    Attempts never overwrite or delete earlier ones; a replayed batch adds a
    second copy of its rows, which no loading rule can tell from one copy
    (every rule takes a maximum over a key's rows).
    """
    return f"{root}/batch-{epoch:010d}-{uuid.uuid4().hex[:12]}"


def _read_parts(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(root)


def _run(query_writer, checkpoint: str) -> None:
    q = (query_writer.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# -- landing API responses ---------------------------------------------------------

def stream_land_api_payloads(stream: DataFrame, root: str) -> str:
    """Land a stream of fetches into ``<root>/feed`` and ``<root>/quarantine``.

    A fetch id already landed or quarantined is skipped, so a fetch that
    arrives again, in the same or a later micro-batch, adds nothing.
    Returns the path of the landed rows.
    """
    _run(stream.writeStream.foreachBatch(lambda df, epoch: land_once(df, root)), f"{root}/_checkpoint")
    return f"{root}/feed"


def land_once(payloads: DataFrame, root: str, valid_dates: bool = False) -> str:
    """Land fetches into ``<root>/feed`` and ``<root>/quarantine``, skipping those landed before; returns the feed's path.

    With ``valid_dates`` a fetch whose date parts form no real date is quarantined too.
    """
    spark, landed_path, quarantine_path = payloads.sparkSession, f"{root}/feed", f"{root}/quarantine"
    land_batch(payloads, _read_or_none(spark, landed_path), _read_or_none(spark, quarantine_path), landed_path, quarantine_path, valid_dates)
    return landed_path


def landed_rows(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*LANDED_COLUMNS)


# -- loading the warehouse from the raw feed ------------------------------------------

def stream_load_feed(stream: DataFrame, root: str) -> Warehouse:
    """Keep the warehouse under ``<root>/warehouse`` loaded from a stream of feed rows.

    Micro-batches only land their rows, in a new folder per attempt: those
    without a load time in quarantine, the rest in the raw table.  Once all that is available has
    landed, the runs that have new rows are loaded.  So a run may span any
    number of files and micro-batches.
    """
    spark = stream.sparkSession
    raw_path, quarantine_path = f"{root}/raw", f"{root}/quarantine"

    def batch(df: DataFrame, epoch: int) -> None:
        df.where(F.col("load_ts").isNull()).write.parquet(_attempt_folder(quarantine_path, epoch))
        df.where(F.col("load_ts").isNotNull()).write.parquet(_attempt_folder(raw_path, epoch), compression="zstd")

    _run(stream.writeStream.foreachBatch(batch), f"{root}/_checkpoint")
    wh = open_warehouse(spark, f"{root}/warehouse", f"{root.rsplit('/', 1)[-1]}_warehouse".replace("-", "_"))
    load_landed_runs(wh, _read_parts(spark, raw_path, FEED_SCHEMA).select(*FEED_SCHEMA.fieldNames()))
    return wh


def load_landed_runs(wh: Warehouse, raw: DataFrame) -> None:
    """Load the runs of the raw table that have rows the warehouse hasn't seen, in ascending order.

    A small table notes how many rows of each run have been loaded.  New runs are
    loaded one by one.  If more rows have landed for a run that is already
    loaded, or nothing is loaded yet, all runs are loaded in one pass by the
    backfill, which gives exactly the tables of loading them in order.
    """
    landed = raw.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    counts = {int(r["run_id"]): int(r["n"]) for r in landed.collect()}  # one row per load run
    notes = Warehouse(wh.spark, f"{wh.root}/{LOADED_RUNS}", {LOADED_RUNS: T.StructType.fromDDL("run_id bigint, n bigint")},
                      {LOADED_RUNS: "run_id"}, database=f"{wh.database}_{LOADED_RUNS}")
    seen = {int(r["run_id"]): int(r["n"]) for r in notes.read(LOADED_RUNS).collect()}
    pending = sorted(r for r, n in counts.items() if n != seen.get(r))

    def note(runs: list[int]) -> None:
        rows = wh.spark.createDataFrame([(r, counts[r]) for r in runs], "run_id bigint, n bigint")
        notes.publish(notes.write({LOADED_RUNS: rows}).values())

    if pending and (not seen or pending[0] <= max(seen)):
        runs = sorted(counts)
        every = wh.spark.createDataFrame([(r,) for r in runs], "run_id bigint")
        write_backfill(wh, backfill(raw, every, folder=new_workspace(wh.spark, "replay-parts")), runs[-1])
        note(runs)
        return
    for r in pending:
        load(wh, raw.where(F.col("run_id") <= r), run_id=r, batch=raw.where(F.col("run_id") == r),
             history=raw.where(F.col("run_id") < r), label=f"run {r}")
        note([r])


# -- the user hub from an event stream ------------------------------------------------

def stream_events_user_hub(stream: DataFrame, root: str) -> DataFrame:
    """Maintain the user hub under ``<root>/hub`` from a stream of events.

    Rows without a time are quarantined.  Each micro-batch appends its rows
    to the raw events table, builds hub rows for the batch's users over all
    rows received so far, keeps those newer than the hub's mark and upserts
    them by hash key.  Returns the hub.
    """
    spark = stream.sparkSession
    raw_path, quarantine_path = f"{root}/raw", f"{root}/quarantine"
    schema = events_user_hub(spark.createDataFrame([], stream.schema)).schema
    wh = Warehouse(spark, f"{root}/hub", {"hub_user": schema}, {"hub_user": "hsh_hub_user"}, database=f"{root.rsplit('/', 1)[-1]}_hub".replace("-", "_"))

    def batch(df: DataFrame, epoch: int) -> None:
        if wh.last_run_id is not None and epoch <= wh.last_run_id:
            return
        df.where(F.col("ts").isNull()).write.parquet(_attempt_folder(quarantine_path, epoch))
        part = _attempt_folder(raw_path, epoch)
        df.where(F.col("ts").isNotNull()).write.parquet(part)
        raw = _read_parts(spark, raw_path, df.schema)
        users = spark.read.schema(df.schema).parquet(part).select("user_id").distinct()
        mark = wh.hwm("hub_user")
        rows = prefilter_for_watermark(raw.withColumnRenamed("ts", "load_ts"), "load_ts", mark)
        rows = rows.join(users, on="user_id", how="left_semi").withColumnRenamed("load_ts", "ts")
        delta = events_user_hub(rows).where(F.col("load_ts") > ntz_literal(mark))
        written = wh.write({"hub_user": delta})["hub_user"]
        if not written.sound:
            raise PrimaryKeyViolation(f"hub_user: {written.null_keys} NULL keys, {written.repeated_keys} repeated keys")
        wh.publish([written])
        wh.finish(epoch, "events")

    _run(stream.writeStream.foreachBatch(batch), f"{root}/_checkpoint")
    return wh.read("hub_user")
