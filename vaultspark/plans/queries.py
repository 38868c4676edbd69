"""Entry points: each job reads the source tables from a folder and returns its result.

Every function takes ``(spark, base)``, where ``base`` is a folder of
Parquet tables (``comic_feed``, ``load_runs``, ``api_payloads``,
``comic_versions``, ``events``, ``lineitem``, ``documents``).  Jobs that
write tables write them under the session's shared checkpoint folder, in a
fresh workspace per call.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark.operators.combine import union_all
from vaultspark.operators.layout import along_curve
from vaultspark.operators.quality import PrimaryKeyViolation, check_relationship, failing_values, key_checks
from vaultspark.operators.quality import quality_report_by_run as checks_by_run
from vaultspark.plans import audit, generic, history, replay, reports
from vaultspark.plans import relations as R
from vaultspark.plans.backfill import backfill, changes_by_run, fact_changes, growth_by_run, row_histories
from vaultspark.plans.checks import all_checks
from vaultspark.plans.model import (
    COMIC,
    DATES,
    DIM_COMIC,
    DIM_DATES,
    DIM_IMAGES,
    DIM_LINKS,
    DIM_NEWS,
    DIMENSIONS,
    ENTITIES,
    FACT,
    FACT_KEY,
    FACT_LAYOUT,
    IMAGES,
    LINKS,
    LNK_DATES,
    LNK_IMAGES,
    LNK_LINKS,
    LNK_NEWS,
    LINKS_ALL,
    NEWS,
    PRIMARY_KEYS,
    STORED_TABLES,
    Dimension,
    Entity,
    Link,
    prepare,
)
from vaultspark.plans.warehouse import REPORT, load, open_warehouse
from vaultspark.session import new_workspace
from vaultspark.sources.feed import (
    API_PAYLOADS_SCHEMA,
    FEED_SCHEMA,
    publish_view,
    read_table,
    store_by_load_date,
    stream_table,
)
from vaultspark.sources.store import Warehouse
from vaultspark.streaming import jobs as streams

log = logging.getLogger(__name__)

#: Rows of the fact in one file, once it has more than a few.
FACT_FILE_ROWS = 1_000_000


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "comic_feed")


def _prepared(spark: SparkSession, base: str) -> DataFrame:
    return prepare(R.stg_data(_feed(spark, base)))


def _publish(spark: SparkSession, name: str, df: DataFrame, workspace: str,
             validate: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Write one table through the primary-key gate and return the published version.

    ``validate`` (optional) inspects the written rows and raises to refuse
    them; only rows that pass are published.
    """
    wh = open_warehouse(spark, new_workspace(spark, workspace))
    written = wh.write({name: df}, whole=True)[name]
    if not written.sound:
        raise PrimaryKeyViolation(
            f"{name}: {written.null_keys} NULL keys, {written.repeated_keys} repeated keys; not published")
    if validate is not None:
        validate(wh.read_written(written))
    wh.publish([written])
    return wh.read(name)


# -- staging ----------------------------------------------------------------------------

def stg_data(spark: SparkSession, base: str) -> DataFrame:
    """The raw feed's twelve columns, unfiltered, published as a view."""
    return publish_view(R.stg_data(_feed(spark, base)), "staging", "stg_data")


def _stage(spark: SparkSession, base: str, e: Entity) -> DataFrame:
    return R.stage(_prepared(spark, base), e)


def stg_sat_comic(spark: SparkSession, base: str) -> DataFrame:
    return _stage(spark, base, COMIC)


def stg_sat_dates(spark: SparkSession, base: str) -> DataFrame:
    return _stage(spark, base, DATES)


def stg_sat_images(spark: SparkSession, base: str) -> DataFrame:
    return _stage(spark, base, IMAGES)


def stg_sat_links(spark: SparkSession, base: str) -> DataFrame:
    return _stage(spark, base, LINKS)


def stg_sat_news(spark: SparkSession, base: str) -> DataFrame:
    return _stage(spark, base, NEWS)


# -- hubs, links, satellites (full load into an empty warehouse) ------------------------

def _hub(spark: SparkSession, base: str, e: Entity) -> DataFrame:
    return _publish(spark, e.hub, R.hub(_prepared(spark, base), e), e.hub)


def hub_comic(spark: SparkSession, base: str) -> DataFrame:
    return _hub(spark, base, COMIC)


def hub_dates(spark: SparkSession, base: str) -> DataFrame:
    return _hub(spark, base, DATES)


def hub_images(spark: SparkSession, base: str) -> DataFrame:
    return _hub(spark, base, IMAGES)


def hub_links(spark: SparkSession, base: str) -> DataFrame:
    return _hub(spark, base, LINKS)


def hub_news(spark: SparkSession, base: str) -> DataFrame:
    return _hub(spark, base, NEWS)


def _link(spark: SparkSession, base: str, lk: Link) -> DataFrame:
    return _publish(spark, lk.name, R.link(_prepared(spark, base), lk), lk.name)


def lnk_comic_dates(spark: SparkSession, base: str) -> DataFrame:
    return _link(spark, base, LNK_DATES)


def lnk_comic_images(spark: SparkSession, base: str) -> DataFrame:
    return _link(spark, base, LNK_IMAGES)


def lnk_comic_links(spark: SparkSession, base: str) -> DataFrame:
    return _link(spark, base, LNK_LINKS)


def lnk_comic_news(spark: SparkSession, base: str) -> DataFrame:
    return _link(spark, base, LNK_NEWS)


def _sat(spark: SparkSession, base: str, e: Entity) -> DataFrame:
    return _publish(spark, e.sat, R.satellite_first(_stage(spark, base, e), e), e.sat)


def sat_comic(spark: SparkSession, base: str) -> DataFrame:
    return _sat(spark, base, COMIC)


def sat_dates(spark: SparkSession, base: str) -> DataFrame:
    return _sat(spark, base, DATES)


def sat_images(spark: SparkSession, base: str) -> DataFrame:
    return _sat(spark, base, IMAGES)


def sat_links(spark: SparkSession, base: str) -> DataFrame:
    return _sat(spark, base, LINKS)


def sat_news(spark: SparkSession, base: str) -> DataFrame:
    return _sat(spark, base, NEWS)


# -- marts (full load) --------------------------------------------------------------------

def _vault(spark: SparkSession, base: str) -> Mapping[str, DataFrame]:
    return R.full_vault(_feed(spark, base))


def _dim(spark: SparkSession, base: str, d: Dimension) -> DataFrame:
    v = _vault(spark, base)
    return _publish(spark, d.name, R.dimension(v[d.entity.hub], v[d.entity.sat], d), d.name)


def dim_comic_details(spark: SparkSession, base: str) -> DataFrame:
    return _dim(spark, base, DIM_COMIC)


def dim_dates(spark: SparkSession, base: str) -> DataFrame:
    return _dim(spark, base, DIM_DATES)


def dim_image_info(spark: SparkSession, base: str) -> DataFrame:
    return _dim(spark, base, DIM_IMAGES)


def dim_external_links(spark: SparkSession, base: str) -> DataFrame:
    return _dim(spark, base, DIM_LINKS)


def dim_news_data(spark: SparkSession, base: str) -> DataFrame:
    return _dim(spark, base, DIM_NEWS)


def _fact_inputs(v: Mapping[str, DataFrame]):
    return ({e.sat: v[e.sat] for e in ENTITIES}, {lk.name: v[lk.name] for lk in LINKS_ALL})


def _star(spark: SparkSession, base: str) -> Mapping[str, DataFrame]:
    """Dimensions and fact of a full load, computed without storage."""
    return R.marts(_vault(spark, base))


class DanglingDimensionKey(ValueError):
    """Raised when a fact row points to a dimension row that does not exist."""


def fact_comic(spark: SparkSession, base: str) -> DataFrame:
    """The fact, published through the key gate once every dimension key resolves.

    A dimension has a row for every row of its hub, so the keys are looked up in the hubs.
    """
    vault = _vault(spark, base)

    def keys_resolve(written: DataFrame) -> None:
        checks = [check_relationship(written.select(lk.fact_col).distinct(), lk.fact_col, vault[lk.far.hub], lk.far.bk_col)
                  .select(F.lit(lk.fact_col).alias("col")) for lk in LINKS_ALL]
        bad = union_all(checks).limit(1).collect()
        if bad:
            raise DanglingDimensionKey(f"fact_comic.{bad[0]['col']} has keys missing from its dimension")

    return _publish(spark, FACT, R.marts(vault)[FACT], FACT, validate=keys_resolve)


def fact_comic_all_versions(spark: SparkSession, base: str) -> DataFrame:
    """The fact joined over every version and pair; the key gate refuses to publish it."""
    v = _vault(spark, base)
    sats, links = _fact_inputs(v)
    candidate = R.fact_all_versions(v[COMIC.hub], sats, links)
    wh = open_warehouse(spark, new_workspace(spark, "fact_all_versions"))
    written = wh.write({FACT: candidate}, whole=True)[FACT]
    wh.publish([written])
    return wh.read_written(written)


def fact_comic_random_measures(spark: SparkSession, base: str) -> DataFrame:
    """The fact with views and score drawn at random on every evaluation."""
    v = _vault(spark, base)
    sats, links = _fact_inputs(v)
    return R.fact_random(v[COMIC.hub], sats, links)


def fact_fanout_keys(spark: SparkSession, base: str) -> DataFrame:
    """Comic ids the all-versions fact repeats; while any exist that candidate is not published."""
    v = _vault(spark, base)
    sats, links = _fact_inputs(v)
    return R.fanout_keys(v[COMIC.hub], sats, links)


# -- whole-warehouse loads ----------------------------------------------------------------

def _full_load(spark: SparkSession, base: str):
    feed = _feed(spark, base)
    audit.assert_loadable(feed)
    wh = open_warehouse(spark, new_workspace(spark, "warehouse"))
    return wh, load(wh, feed, full_refresh=True, check=True, label="full load")


def load_warehouse_full(spark: SparkSession, base: str) -> DataFrame:
    """Load an empty warehouse from the whole feed and report the rows built for each table, published or not."""
    _, result = _full_load(spark, base)
    return spark.createDataFrame([(t, result.written[t].row_count) for t in STORED_TABLES], "table_nm string, row_count bigint")


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """The 102 checks of a full load, as written by the load."""
    return _full_load(spark, base)[0].read(REPORT)


# -- the run-by-run incremental history ---------------------------------------------------

def _runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "load_runs")


def _replayed(spark: SparkSession, base: str):
    feed = _feed(spark, base)
    audit.assert_loadable(feed)
    return replay.replay_into(spark, new_workspace(spark, "replay"), feed, _runs(spark, base))


def replay_runs(spark: SparkSession, base: str) -> DataFrame:
    wh, _ = _replayed(spark, base)
    return replay.counts(spark, wh)


def _backfilled(spark: SparkSession, base: str):
    """The replayed tables as one-pass plans, for jobs that need only some of them."""
    feed = _feed(spark, base)
    audit.assert_loadable(feed)
    return backfill(feed, _runs(spark, base))


def sat_comic_replay(spark: SparkSession, base: str) -> DataFrame:
    """The comic satellite's version history after the run-by-run replay."""
    return _backfilled(spark, base).tables[COMIC.sat]


def fact_comic_replay(spark: SparkSession, base: str) -> DataFrame:
    """The comic fact as the run-by-run replay leaves it."""
    return _backfilled(spark, base).tables[FACT]


def table_growth_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Rows of every stored table right after every load run."""
    return growth_by_run(_backfilled(spark, base))


def high_water_marks_after_replay(spark: SparkSession, base: str) -> DataFrame:
    wh, _ = _replayed(spark, base)
    rows = [(t, wh.hwm(t)) for t in STORED_TABLES]
    return spark.createDataFrame(rows, "table_nm string, hwm_ts timestamp_ntz")


def satellite_orphans_after_replay(spark: SparkSession, base: str) -> DataFrame:
    wh, _ = _replayed(spark, base)
    return replay.satellite_orphans({t: wh.read(t) for t in STORED_TABLES})


def quality_report_after_replay(spark: SparkSession, base: str) -> DataFrame:
    wh, _ = _replayed(spark, base)
    return replay.report({t: wh.read(t) for t in STORED_TABLES})


def quality_report_by_run(spark: SparkSession, base: str) -> DataFrame:
    """The 102 checks right after every load run, to see in which run failures such as orphans first appear."""
    bf = backfill(_feed(spark, base), _runs(spark, base), folder=new_workspace(spark, "replay-parts"))
    return checks_by_run(row_histories(bf), all_checks(), bf.runs)


def load_changes_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Rows that each run's load inserts and updates in every stored table."""
    return changes_by_run(_backfilled(spark, base))


def fact_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """Every change of the fact by load run, kept in a table to which a run's changes are added once."""
    changes = fact_changes(_backfilled(spark, base))
    wh = Warehouse(spark, new_workspace(spark, "fact-changes"), {"fact_changes": changes.schema}, {"fact_changes": ["run_id", "comic_id"]})
    written = wh.write({"fact_changes": changes})["fact_changes"]
    if not written.sound:
        raise PrimaryKeyViolation(f"fact_changes: {written.null_keys} NULL keys, {written.repeated_keys} repeated keys")
    wh.publish([written])
    return wh.read("fact_changes")


def failed_check_values(spark: SparkSession, base: str) -> DataFrame:
    """The values that fail a declared check in the stored warehouse that the replay left."""
    wh, _ = _replayed(spark, base)
    return failing_values({t: wh.read(t) for t in STORED_TABLES}, all_checks())


def compare_replay_with_full_load(spark: SparkSession, base: str) -> DataFrame:
    """How the replayed warehouse differs from a fresh full load, table by table."""
    wh, _ = _replayed(spark, base)
    fresh = open_warehouse(spark, new_workspace(spark, "fresh"))
    load(fresh, _feed(spark, base), full_refresh=True)
    return replay.compare_states({t: wh.read(t) for t in STORED_TABLES}, {t: fresh.read(t) for t in STORED_TABLES},
                                 {t: PRIMARY_KEYS[t] for t in STORED_TABLES})


def withdraw_failed_runs(spark: SparkSession, base: str) -> DataFrame:
    """The replayed warehouse after everything that failed runs delivered is taken back."""
    wh, _ = _replayed(spark, base)
    return replay.withdraw_failed_runs(wh, _feed(spark, base), _runs(spark, base))


def catalogue_by_month(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue at the end of each month, from the comics' version history."""
    return reports.catalogue_by_month(_backfilled(spark, base).tables[COMIC.sat])


def ingest_api_to_marts(spark: SparkSession, base: str) -> DataFrame:
    """API responses landed, loaded as the runs' incremental loads leave them, and read back as one row per comic.

    Responses whose date parts form no real date are set aside with the others that can't be loaded.
    """
    root = new_workspace(spark, "ingest")
    landed = streams.landed_rows(spark, streams.land_once(_payloads(spark, base), root, valid_dates=True))
    feed = landed.select(*FEED_SCHEMA.fieldNames())
    wh, _ = replay.replay_into(spark, f"{root}/warehouse", feed, _runs(spark, base), database=root.rsplit("/", 1)[-1].replace("-", "_"))
    return reports.readable_fact(wh.read(FACT), {d.name: wh.read(d.name) for d in DIMENSIONS})


def find_comics_by_key(spark: SparkSession, base: str) -> DataFrame:
    """The stored fact's rows for the smallest value of each of its keys.

    The fact is stored along a curve through its keys, so a lookup by any of them reads few of its files.
    """
    keys = [FACT_KEY, *FACT_LAYOUT]
    fact = fact_comic(spark, base)
    wh = open_warehouse(spark, new_workspace(spark, "fact-by-key"))
    files = max(8, fact.count() // FACT_FILE_ROWS)
    wh.publish(wh.write({FACT: along_curve(fact, keys, files)}, whole=True).values())
    stored = wh.read(FACT)
    return reports.find_by_key(stored, reports.smallest_keys(stored, keys))


def comic_title_as_of(spark: SparkSession, base: str) -> DataFrame:
    """The comic version in force at the default moment, from the replayed history."""
    return replay.title_as_of(_backfilled(spark, base).tables[COMIC.sat])


def reload_no_new_rows(spark: SparkSession, base: str) -> DataFrame:
    wh, _ = _replayed(spark, base)
    return replay.reload_no_new_rows(spark, wh, _feed(spark, base))


def full_refresh_after_replay(spark: SparkSession, base: str) -> DataFrame:
    wh, _ = _replayed(spark, base)
    replay.full_refresh(wh, _feed(spark, base))
    return replay.counts(spark, wh)


def restart_after_stop(spark: SparkSession, base: str) -> DataFrame:
    """Stop during the last run that delivers rows (vault written, marts not), then restart."""
    feed, runs = _feed(spark, base), _runs(spark, base)
    ids = replay.run_ids(runs)
    last_with_rows = feed.agg(F.max("run_id")).first()[0]
    earlier = [r for r in ids if r < last_with_rows]
    completed = earlier[-1] if earlier else ids[0]
    wh = replay.restart_after_stop(spark, new_workspace(spark, "restart"), feed, runs, completed, FACT)
    return replay.counts(spark, wh)


def stream_load_feed(spark: SparkSession, base: str) -> DataFrame:
    """Load the warehouse from the feed read as a stream; report table sizes."""
    stream = stream_table(spark, base, "comic_feed", FEED_SCHEMA)
    wh = streams.stream_load_feed(stream, new_workspace(spark, "stream-feed"))
    return replay.counts(spark, wh)


# -- landing and auditing -----------------------------------------------------------------

def _payloads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_payloads")


def land_api_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Land all fetches into a feed table and a quarantine table; returns the feed table."""
    root = new_workspace(spark, "land")
    return streams.landed_rows(spark, streams.land_once(_payloads(spark, base), root))


def stream_land_api_payloads(spark: SparkSession, base: str) -> DataFrame:
    stream = stream_table(spark, base, "api_payloads", API_PAYLOADS_SCHEMA)
    path = streams.stream_land_api_payloads(stream, new_workspace(spark, "stream-land"))
    return streams.landed_rows(spark, path)


def validate_feed(spark: SparkSession, base: str) -> DataFrame:
    return audit.validate_feed(_feed(spark, base))


def store_feed_by_load_date(spark: SparkSession, base: str) -> DataFrame:
    """Store the feed divided by load date; returns each date's rows and load times."""
    stored = store_by_load_date(_feed(spark, base), f"{new_workspace(spark, 'feed-by-date')}/comic_feed")
    return stored.groupBy("load_dt").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("load_ts").alias("first_load_ts"), F.max("load_ts").alias("last_load_ts"))


def feed_exact_repeats(spark: SparkSession, base: str) -> DataFrame:
    return audit.feed_exact_repeats(_feed(spark, base))


def late_rows(spark: SparkSession, base: str) -> DataFrame:
    return audit.late_rows(_feed(spark, base))


def run_delivery_summary(spark: SparkSession, base: str) -> DataFrame:
    return audit.run_delivery_summary(_runs(spark, base), _feed(spark, base))


def api_fetch_summary(spark: SparkSession, base: str) -> DataFrame:
    return audit.api_fetch_summary(_runs(spark, base), _payloads(spark, base))


def feed_high_water_mark(spark: SparkSession, base: str) -> DataFrame:
    return audit.log_high_water_mark(audit.feed_high_water_mark(_feed(spark, base)))


def comic_change_log(spark: SparkSession, base: str) -> DataFrame:
    return audit.comic_change_log(_feed(spark, base))


def most_revised_comics(spark: SparkSession, base: str) -> DataFrame:
    return audit.most_revised_comics(_feed(spark, base))


def feed_key_skew(spark: SparkSession, base: str) -> DataFrame:
    return audit.feed_key_skew(_feed(spark, base))


def approx_distinct_comics_per_year(spark: SparkSession, base: str) -> DataFrame:
    return audit.approx_distinct_comics_per_year(_feed(spark, base))


def hub_key_checks_generic(spark: SparkSession, base: str) -> DataFrame:
    return key_checks(_feed(spark, base), "num").select("check_nm", "num", "occurrences")


# -- the legacy satellite export ------------------------------------------------------------

def _versions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "comic_versions")


def comic_versions_open_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return history.open_conflicts(_versions(spark, base))


def comic_versions_overlaps(spark: SparkSession, base: str) -> DataFrame:
    return history.overlaps(_versions(spark, base))


def repair_comic_versions(spark: SparkSession, base: str) -> DataFrame:
    """The repaired history, written as a new table beside the export."""
    repaired = history.repair(_versions(spark, base)).select(*history.LEGACY_COLUMNS)
    path = f"{new_workspace(spark, 'repaired-versions')}/comic_versions_repaired"
    repaired.write.parquet(path)
    return spark.read.schema(repaired.schema).parquet(path)


def merge_feed_into_comic_versions(spark: SparkSession, base: str) -> DataFrame:
    """The repaired history continued by one snapshot of the feed, written as a new table."""
    repaired = history.repair(_versions(spark, base)).select(*history.LEGACY_COLUMNS)
    merged = history.merge_feed(repaired, _feed(spark, base))
    path = f"{new_workspace(spark, 'merged-versions')}/comic_versions_merged"
    merged.write.parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


# -- reports over the star schema -----------------------------------------------------------

def cost_by_publication_year(spark: SparkSession, base: str) -> DataFrame:
    s = _star(spark, base)
    return reports.cost_by_publication_year(s[FACT], s[DIM_DATES.name])


def views_by_month(spark: SparkSession, base: str) -> DataFrame:
    s = _star(spark, base)
    return reports.views_by_month(s[FACT], s[DIM_DATES.name])


def top_viewed_comics(spark: SparkSession, base: str) -> DataFrame:
    s = _star(spark, base)
    return reports.top_viewed_comics(s[FACT], s[DIM_COMIC.name])


def news_reach(spark: SparkSession, base: str) -> DataFrame:
    v = _vault(spark, base)
    s = R.marts(v)
    return reports.news_reach(s[DIM_NEWS.name], v[LNK_NEWS.name], v[NEWS.hub], s[FACT])


def external_link_reach(spark: SparkSession, base: str) -> DataFrame:
    v = _vault(spark, base)
    s = R.marts(v)
    return reports.external_link_reach(s[DIM_LINKS.name], v[LNK_LINKS.name], v[LINKS.hub], s[FACT])


def busiest_publication_dates(spark: SparkSession, base: str) -> DataFrame:
    s = _star(spark, base)
    return reports.busiest_publication_dates(s[FACT], s[DIM_DATES.name])


def transcript_coverage_by_year(spark: SparkSession, base: str) -> DataFrame:
    s = _star(spark, base)
    return reports.transcript_coverage_by_year(s[FACT], s[DIM_DATES.name], s[DIM_COMIC.name])


def transcript_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    s = _star(spark, base)
    return reports.transcript_length_quantiles(s[FACT], s[DIM_DATES.name], s[DIM_COMIC.name])


def comic_cost_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.comic_cost_summary(_star(spark, base)[DIM_COMIC.name])


def fact_key_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per dimension key of the fact, how many fact rows carry it (after a full load)."""
    return reports.fact_key_coverage(_star(spark, base)[FACT])


def satellite_version_churn(spark: SparkSession, base: str) -> DataFrame:
    """Per satellite after the run-by-run replay: keys, versions and how many keys changed."""
    wh, _ = _replayed(spark, base)
    return replay.version_churn({e.sat: wh.read(e.sat) for e in ENTITIES})


# -- other sources -------------------------------------------------------------------------

def events_user_hub(spark: SparkSession, base: str) -> DataFrame:
    return generic.events_user_hub(read_table(spark, base, "events"))


def events_latest_per_user(spark: SparkSession, base: str) -> DataFrame:
    return generic.events_latest_per_user(read_table(spark, base, "events"))


def events_user_type_link(spark: SparkSession, base: str) -> DataFrame:
    return generic.events_user_type_link(read_table(spark, base, "events"))


def lineitem_three_key_link(spark: SparkSession, base: str) -> DataFrame:
    return generic.lineitem_three_key_link(read_table(spark, base, "lineitem"))


def lineitem_keyed_upsert(spark: SparkSession, base: str) -> DataFrame:
    return generic.lineitem_keyed_upsert(read_table(spark, base, "lineitem"))


def documents_hash_keys(spark: SparkSession, base: str) -> DataFrame:
    return generic.documents_hash_keys(read_table(spark, base, "documents"))


def documents_letter_cost(spark: SparkSession, base: str) -> DataFrame:
    return generic.documents_letter_cost(read_table(spark, base, "documents"))


def stream_events_user_hub(spark: SparkSession, base: str) -> DataFrame:
    events = read_table(spark, base, "events")
    stream = stream_table(spark, base, "events", events.schema)
    hub = streams.stream_events_user_hub(stream, new_workspace(spark, "stream-events"))
    return hub.select("hsh_hub_user", "user_id", "source_nm", "load_ts")
