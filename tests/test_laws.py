"""Laws of the warehouse tables on the sample feed."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultspark.functions import OPEN_END, hash_key, ntz_literal
from vaultspark.plans import relations as R
from vaultspark.plans.audit import late_rows
from vaultspark.plans.backfill import backfill
from vaultspark.plans.model import ENTITIES, HUBS, LINK_TABLES
from vaultspark.plans.warehouse import table_schemas
from vaultspark.sources.feed import read_table


def test_stored_column_types(spark):
    schemas = table_schemas(spark)
    for name, schema in schemas.items():
        for f in schema.fields:
            if f.name.endswith("_ts"):
                assert isinstance(f.dataType, T.TimestampNTZType), (name, f.name)
    fact = {f.name: f.dataType for f in schemas["fact_comic"].fields}
    assert fact["comic_id"] == T.IntegerType() and fact["creator_cost_amt"] == T.IntegerType()
    assert fact["comic_views_nr"] == T.DoubleType() and fact["customer_review_score"] == T.DecimalType(3, 1)
    assert {f.name: f.dataType for f in schemas["dim_dates"].fields}["full_dt"] == T.DateType()


def test_key_separator_is_not_escaped(spark):
    # Documented limit: keep at most one free-text part per key.
    row = spark.range(1).select(hash_key(F.lit("a-b"), F.lit("c")).alias("x"),
                                hash_key(F.lit("a"), F.lit("b-c")).alias("y")).first()
    assert row["x"] == row["y"]


def test_replayed_versions_chain_without_gaps_or_overlaps(spark, sample):
    bf = backfill(read_table(spark, sample, "comic_feed"), read_table(spark, sample, "load_runs"))
    for e in ENTITIES:
        sat = bf.tables[e.sat]
        m = e.meta
        w = Window.partitionBy(e.hub_hash).orderBy(F.col(m.valid_from).asc_nulls_first())
        chained = sat.select(e.hub_hash, m.valid_from, m.valid_to,
                             F.lead(m.valid_from).over(w).alias("_next"))
        broken = chained.where(
            (F.col("_next").isNotNull() & (F.col(m.valid_to) != F.col("_next")))
            | (F.col("_next").isNull() & (F.col(m.valid_to) != ntz_literal(OPEN_END))))
        assert broken.count() == 0, e.sat


def test_on_time_incremental_equals_full_rebuild(spark, sample):
    feed = read_table(spark, sample, "comic_feed").where(F.col("load_ts").isNotNull())
    late = late_rows(feed).select("run_id", "load_ts", "num").distinct()
    on_time = feed.join(late, on=["run_id", "load_ts", "num"], how="left_anti")
    bf = backfill(on_time, read_table(spark, sample, "load_runs"))
    full = R.full_vault(on_time)
    for name in HUBS + LINK_TABLES:
        a, b = sorted(map(tuple, bf.tables[name].collect())), sorted(
            map(tuple, full[name].select(*bf.tables[name].columns).collect()))
        assert a == b, name
