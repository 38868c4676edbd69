"""Audits of the raw feed, the run log and the landed API responses.

These answer operational questions before or after a load: is the feed
fit to load, which rows are repeats or late, what did each run deliver.
Every report aggregates on the cluster; per-key work is combined map-side.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultspark.functions import floor_timestamp, is_digits
from vaultspark.operators.sequence import previous_in_sequence
from vaultspark.sources.feed import FEED_SCHEMA

log = logging.getLogger(__name__)

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]
# Columns that make up a delivery's payload, for change detection.
CHANGE_PAYLOAD = ["title", "safe_title", "transcript", "alt", "link", "news", "img"]
# Columns that make up a delivery's payload, for revision counts and conflicts.
FULL_PAYLOAD = ["day", "month", "year", *CHANGE_PAYLOAD]

def valid_date_parts(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """True when three texts of ASCII digits form a real Gregorian date.

    Computed arithmetically (month length and leap years), so it never
    raises, whatever the text.
    """
    y = F.expr(f"try_cast({year} as bigint)")
    m = F.expr(f"try_cast({month} as bigint)")
    d = F.expr(f"try_cast({day} as bigint)")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    days = (F.when(m.isin(1, 3, 5, 7, 8, 10, 12), F.lit(31))
            .when(m.isin(4, 6, 9, 11), F.lit(30))
            .when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28))))
    ok = (is_digits(year) & is_digits(month) & is_digits(day)
          & y.between(1, 9999) & m.between(1, 12) & (d >= 1) & (d <= days))
    return F.coalesce(ok, F.lit(False))


def validate_feed(feed: DataFrame) -> DataFrame:
    """Rows breaking each validation rule; all seven rules always appear.

    Row-level rules share one scan.  Exact repeats and same-time conflicts
    aggregate first per distinct row and per (num, load_ts).
    """
    all_present = F.col("day").isNotNull() & F.col("month").isNotNull() & F.col("year").isNotNull()
    simple = feed.agg(
        F.count(F.when(F.col("num").isNull(), 1)).alias("num_null"),
        F.count(F.when(F.col("load_ts").isNull(), 1)).alias("load_ts_null"),
        F.count(F.when(~all_present, 1)).alias("date_part_null"),
        F.count(F.when(all_present & ~valid_date_parts(), 1)).alias("date_invalid"),
        F.count(F.when(F.col("safe_title").isNull(), 1)).alias("safe_title_null"),
    )
    simple_rows = simple.selectExpr(
        "stack(5, 'num_null', num_null, 'load_ts_null', load_ts_null, 'date_part_null', date_part_null, "
        "'date_invalid', date_invalid, 'safe_title_null', safe_title_null) as (rule_nm, failed_rows)")
    repeats = (feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
               .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("failed_rows"))
               .select(F.lit("exact_repeat").alias("rule_nm"), "failed_rows"))
    keyed = feed.where(F.col("num").isNotNull() & F.col("load_ts").isNotNull())
    per_payload = keyed.groupBy("num", "load_ts", *FULL_PAYLOAD).agg(F.count(F.lit(1)).alias("_n"))
    per_time = per_payload.groupBy("num", "load_ts").agg(
        F.count(F.lit(1)).alias("_payloads"), F.sum("_n").alias("_rows"))
    conflicts = (per_time.agg(F.coalesce(F.sum(F.when(F.col("_payloads") > 1, F.col("_rows"))), F.lit(0))
                              .alias("failed_rows"))
                 .select(F.lit("same_time_conflict").alias("rule_nm"), "failed_rows"))
    out = simple_rows.unionByName(repeats).unionByName(conflicts)
    return out.select("rule_nm", F.col("failed_rows").cast("bigint").alias("failed_rows"))


class InvalidFeed(ValueError):
    """Raised when the feed breaks a rule that must stop a load."""


def assert_loadable(feed: DataFrame) -> None:
    """Stop a warehouse load when date parts that are all present form no real date."""
    all_present = F.col("day").isNotNull() & F.col("month").isNotNull() & F.col("year").isNotNull()
    bad = feed.where(all_present & ~valid_date_parts()).limit(1).count()
    if bad:
        raise InvalidFeed("the feed has date parts that form no real date; the load is refused")


def feed_exact_repeats(feed: DataFrame) -> DataFrame:
    """Groups of two or more rows identical in all thirteen columns, with their size."""
    return (feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(*FEED_COLUMNS, F.col("copies").cast("bigint")))


def run_marks(feed: DataFrame) -> DataFrame:
    """Per run_id in the feed, the mark a load by high-water mark had before it.

    The mark of run r is the greatest non-NULL load_ts of rows with a
    smaller run_id, else 1900-01-01.  One row per run, so the window over
    runs is small.
    """
    per_run = feed.groupBy("run_id").agg(F.max("load_ts").alias("_mx"))
    before = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    return per_run.select("run_id", F.coalesce(F.max("_mx").over(before), floor_timestamp()).alias("hwm_ts"))


def late_rows(feed: DataFrame) -> DataFrame:
    """Rows whose load time is at or below the mark of their own run."""
    marks = run_marks(feed)
    rows = feed.where(F.col("load_ts").isNotNull()).select("num", "run_id", "load_ts")
    late = rows.join(marks, on="run_id").where(F.col("load_ts") <= F.col("hwm_ts"))
    return late.select(
        "num", "run_id", "load_ts", "hwm_ts",
        F.expr("timestampdiff(SECOND, load_ts, hwm_ts)").cast("bigint").alias("lag_seconds"))


def run_delivery_summary(runs: DataFrame, feed: DataFrame) -> DataFrame:
    """Per load run: rows landed, comics, new comics and rows lacking num or load_ts."""
    per_num = feed.groupBy("run_id", "num").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("load_ts").isNull(), 1)).alias("_nl"))
    per_run = per_num.groupBy("run_id").agg(
        F.sum("_n").alias("rows_landed"),
        F.count("num").alias("comics"),
        F.coalesce(F.sum(F.when(F.col("num").isNull(), F.col("_n"))), F.lit(0)).alias("null_num_rows"),
        F.sum("_nl").alias("null_load_ts_rows"))
    first = (feed.where(F.col("num").isNotNull()).groupBy("num").agg(F.min("run_id").alias("run_id"))
             .groupBy("run_id").agg(F.count(F.lit(1)).alias("new_comics")))
    out = runs.select("run_id", "state").join(per_run, "run_id", "left").join(first, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        F.col("run_id").cast("bigint"), "state",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
          for c in ("rows_landed", "comics", "new_comics", "null_num_rows", "null_load_ts_rows")])


def distinct_fetches(payloads: DataFrame) -> DataFrame:
    """One row per fetch_id (rows sharing a fetch_id are copies)."""
    return payloads.dropDuplicates(["fetch_id"])


def api_fetch_summary(runs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per load run, fetches by outcome and distinct URLs."""
    fetches = distinct_fetches(payloads)
    s = F.col("http_status")
    per_run = fetches.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(s == 200, 1)).alias("ok_fetches"),
        F.count(F.when(s == 404, 1)).alias("not_found_fetches"),
        F.count(F.when(s.between(500, 599), 1)).alias("server_error_fetches"),
        F.count_distinct("url").alias("urls"))
    out = runs.select("run_id").join(per_run, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(F.col("run_id").cast("bigint"),
                      *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
                        for c in ("fetches", "ok_fetches", "not_found_fetches", "server_error_fetches", "urls")])


def feed_high_water_mark(feed: DataFrame) -> DataFrame:
    """One row: the feed's mark (1900-01-01 without any load time) and its row count."""
    return feed.agg(F.coalesce(F.max("load_ts"), floor_timestamp()).alias("hwm_ts"),
                    F.count(F.lit(1)).cast("bigint").alias("feed_rows"))


def log_high_water_mark(mark: DataFrame) -> DataFrame:
    """Log the mark (one tiny action) and return it unchanged."""
    row = mark.first()
    log.info("feed high-water mark: %s over %s rows", row["hwm_ts"], row["feed_rows"])
    return mark


def comic_change_log(feed: DataFrame) -> DataFrame:
    """Deliveries whose payload differs from the same comic's previous delivery.

    Exact repeats count once.  The previous delivery is found per comic in
    hour buckets (see ``previous_in_sequence``), so a comic delivered on every
    run does not make one task do all of its work.
    """
    rows = (feed.where(F.col("num").isNotNull() & F.col("load_ts").isNotNull())
            .select("num", "load_ts", *CHANGE_PAYLOAD).distinct())
    order = ["load_ts", *CHANGE_PAYLOAD]
    seq = previous_in_sequence(rows, ["num"], order, ["load_ts", *CHANGE_PAYLOAD], "load_ts")
    changed = [F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in CHANGE_PAYLOAD]
    out = seq.where(F.col("prev_exists")).select(
        "num", "load_ts", F.col("prev_load_ts"), F.concat_ws(",", *changed).alias("changed_cols"))
    return out.where(F.col("changed_cols") != "")


def most_revised_comics(feed: DataFrame, top: int = 20) -> DataFrame:
    """The comics with the most distinct payloads (then most deliveries, then lowest num)."""
    per_payload = (feed.where(F.col("num").isNotNull()).groupBy("num", *FULL_PAYLOAD)
                   .agg(F.count(F.lit(1)).alias("_n")))
    per_num = per_payload.groupBy("num").agg(F.count(F.lit(1)).alias("payloads"), F.sum("_n").alias("deliveries"))
    order = [F.col("payloads").desc(), F.col("deliveries").desc(), F.col("num").asc()]
    best = per_num.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "num",
                       F.col("payloads").cast("bigint"), F.col("deliveries").cast("bigint"))


def feed_key_skew(feed: DataFrame, top: int = 10) -> DataFrame:
    """The heaviest comic numbers (NULL as one group) and their share of all rows."""
    per_num = feed.groupBy("num").agg(F.count(F.lit(1)).alias("rows"))
    total = feed.select(F.count(F.lit(1))).scalar()
    order = [F.col("rows").desc(), F.col("num").asc_nulls_last()]
    best = per_num.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "num",
                       F.col("rows").cast("bigint"),
                       (F.col("rows").cast("double") / total.cast("double")).alias("share"))


def approx_distinct_comics_per_year(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct comics per publication year (HyperLogLog++, relative error ``rsd``)."""
    rows = feed.where(F.col("num").isNotNull() & F.col("year").isNotNull())
    return rows.groupBy(F.col("year").cast("int").alias("year_nr")).agg(
        F.approx_count_distinct("num", rsd).cast("double").alias("distinct_comics_est"))
