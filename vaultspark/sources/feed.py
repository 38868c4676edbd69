"""Declared raw tables and how to read them: Parquet files or a database."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultspark.functions import ntz_literal

# The raw comic feed: one row per delivery of a comic.
FEED_SCHEMA = T.StructType([
    T.StructField("num", T.IntegerType()),
    T.StructField("day", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("safe_title", T.StringType()),
    T.StructField("transcript", T.StringType()),
    T.StructField("alt", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("news", T.StringType()),
    T.StructField("img", T.StringType()),
    T.StructField("load_ts", T.TimestampNTZType()),
    T.StructField("run_id", T.LongType()),
])

# The twelve raw columns that the staging relation exposes.
RAW_COLUMNS = [f.name for f in FEED_SCHEMA.fields if f.name != "run_id"]

# Landed API responses, one row per fetch.
API_PAYLOADS_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# The scheduler's run log.
LOAD_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("scheduled_ts", T.TimestampNTZType()),
    T.StructField("started_ts", T.TimestampNTZType()),
    T.StructField("finished_ts", T.TimestampNTZType()),
    T.StructField("state", T.StringType()),
    T.StructField("trigger_kind", T.StringType()),
])

# A comic satellite exported from an older warehouse.
COMIC_VERSIONS_SCHEMA = T.StructType([
    T.StructField("comic_nr", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("safe_title", T.StringType()),
    T.StructField("transcript", T.StringType()),
    T.StructField("alt", T.StringType()),
    T.StructField("load_ts", T.TimestampNTZType()),
    T.StructField("valid_from_ts", T.TimestampNTZType()),
    T.StructField("valid_to_ts", T.TimestampNTZType()),
])

DECLARED: Mapping[str, T.StructType] = {
    "comic_feed": FEED_SCHEMA,
    "api_payloads": API_PAYLOADS_SCHEMA,
    "load_runs": LOAD_RUNS_SCHEMA,
    "comic_versions": COMIC_VERSIONS_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a Parquet table, with its declared schema when it has one.

    An explicit schema avoids schema inference and fixes the types
    (timestamps are read as TIMESTAMP_NTZ).
    """
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, schema: T.StructType, files_per_batch: int = 1000) -> DataFrame:
    """Read a Parquet table as a stream, whether it is one file or a folder of part files.

    A stream takes a plain path for a folder; as a pattern it may also match a single file.
    """
    path = table_path(base, name)
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{path[:-1]}[{path[-1]}]"))


def store_by_load_date(feed: DataFrame, path: str) -> DataFrame:
    """Write the feed into a new folder divided by load date (``load_dt``), and return the stored table.

    Rows are dealt out by ranges of load time and number, so a date with many rows is written by several tasks.
    """
    dated = feed.withColumn("load_dt", F.to_date("load_ts"))
    dated.repartitionByRange("load_dt", "load_ts", "num").write.partitionBy("load_dt").parquet(path)
    return feed.sparkSession.read.schema(dated.schema).parquet(path)


def rows_after(stored: DataFrame, mark: dt.datetime) -> DataFrame:
    """Rows of a feed stored by load date above a high-water mark; earlier dates are not read."""
    return stored.where((F.col("load_dt") >= F.lit(mark.date())) & (F.col("load_ts") > ntz_literal(mark)))


def source_scan(spark: SparkSession, base: str, name: str = "comic_feed") -> DataFrame:
    """Read a declared raw table from landed Parquet files."""
    return read_table(spark, base, name)


def source_scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
                     lower_bound: int, upper_bound: int, num_partitions: int,
                     properties: Mapping[str, str] | None = None,
                     schema: T.StructType = FEED_SCHEMA) -> DataFrame:
    """Read a raw table straight from a relational database, in parallel.

    The table is split into ``num_partitions`` range queries over
    ``partition_column`` (Spark issues one query per partition, so readers
    scale with executors).  Timestamps are read without a time zone.  The
    result has the declared column names and types.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound))
              .option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions))
              .option("preferTimestampNTZ", "true")
              .option("fetchsize", "10000"))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[df[lower[f.name.lower()]].cast(f.dataType).alias(f.name)
                       for f in schema.fields if f.name.lower() in lower])


def publish_view(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Expose a relation without storing it, as ``<layer>_<name>``."""
    df.createOrReplaceTempView(f"{layer}_{name}")
    return df
