"""The warehouse's relations as functions of DataFrames (no storage).

Staging views, hubs, links and first satellite snapshots are functions of
the prepared feed; dimensions and the fact are functions of the vault.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultspark.functions import (
    date_key,
    hash_key,
    hash_uniform,
    letter_cost,
    random_score,
    random_views,
)
from vaultspark.operators.incremental import first_snapshot
from vaultspark.operators.mart import all_pairs, build_dimension, current_versions, key_at, newest_pair
from vaultspark.operators.vault import build_hub, build_link, stage_satellite
from vaultspark.plans.model import (
    COMIC,
    DATES,
    DIMENSIONS,
    ENTITIES,
    FACT_COLUMNS,
    LINKS_ALL,
    SOURCE,
    Dimension,
    Entity,
    Link,
    prepare,
    staging_columns,
)


def stg_data(feed: DataFrame) -> DataFrame:
    """The staging relation: the twelve raw columns, unfiltered."""
    return feed.select(*staging_columns())


def entity_rows(prepared: DataFrame, entity: Entity) -> DataFrame:
    """Feed rows that carry a usable key of ``entity``."""
    return prepared.where(entity.usable())


def stage(prepared: DataFrame, entity: Entity, natural: bool = False) -> DataFrame:
    """Staged satellite rows: newest payload per key of ``entity``; with ``natural`` also the key, if the payload lacks it."""
    payload = dict(entity.payload)
    return stage_satellite(
        entity_rows(prepared, entity), [entity.key], entity.hub_hash, entity.hub_hash_expr(),
        {entity.key: entity.key, **payload} if natural else payload, tiebreak=entity.tiebreak)


def hub(prepared: DataFrame, entity: Entity) -> DataFrame:
    """Hub rows of ``entity`` over the given feed rows."""
    return build_hub(entity_rows(prepared, entity), [entity.key], entity.hub_hash, SOURCE,
                     {entity.bk_col: entity.business_key()})


def link(prepared: DataFrame, lk: Link, natural: bool = False) -> DataFrame:
    """Link rows over the given feed rows; with ``natural`` they have their natural keys too."""
    return build_link(prepared.where(lk.usable()), lk.keys, lk.link_hash, SOURCE, natural=natural)


def satellite_first(staged: DataFrame, entity: Entity) -> DataFrame:
    """First snapshot of a satellite: one open version per staged row."""
    return first_snapshot(staged, entity.hub_hash, entity.meta)


def dimension(hub_df: DataFrame, sat_df: DataFrame, dim: Dimension) -> DataFrame:
    """Dimension rows for the given hub rows, from the open satellite versions."""
    e = dim.entity
    return build_dimension(hub_df, sat_df, e.hub_hash, e.sat_payload, e.meta.valid_to, dim.columns())


def dimension_in_place(hub_df: DataFrame, sat_df: DataFrame, dim: Dimension, apart: DataFrame) -> DataFrame:
    """The same rows as ``dimension``, from a satellite with natural keys, whose texts stay where they are.

    An open version whose hub row has its load time needs nothing from the hub.  The rows for which that is not
    so are few: ``apart`` (see ``unmatched``) goes to all rows, and only those in it are joined.
    """
    e, apart = dim.entity, F.broadcast(apart)
    versions = current_versions(sat_df, e.meta.valid_to)
    in_version, in_hub = (key_at(e.hub_hash, time) == F.col("_at") for time in (e.meta.valid_from, "load_ts"))
    own = (versions.join(apart, in_version, "left_anti")
           .withColumns({e.key: F.col(dict(e.payload).get(e.key, e.key)), "load_ts": F.col(e.meta.valid_from)})
           .withColumn(e.bk_col, e.business_key()))
    rest = dimension(hub_df.join(apart, in_hub, "left_semi"), versions.join(apart, in_version, "left_semi"), dim)
    return own.select(*dim.columns()).unionAll(rest)


def natural_keys(sat_df: DataFrame, entity: Entity, out: str = "_nk") -> DataFrame:
    """Map a hub hash to its natural key, read from the satellite.

    Every key that ever reached a link was staged into its satellite, so
    the satellite knows every natural key, even one whose hub row an
    incremental load skipped.  The natural key of a hash never changes, so
    the open version suffices (one row per key).
    """
    sat_open = current_versions(sat_df, entity.meta.valid_to)
    if entity is DATES:
        nk = date_key("dates_year_nr", "dates_month_nr", "dates_day_nr")
    else:
        nk = F.col(entity.sat_payload[0])
    return sat_open.select(F.col(entity.hub_hash), nk.alias(out))


def _far_key(lk: Link, col: str):
    """Fact column of a link's far side: the date key itself, else H(text)."""
    if lk.far is DATES:
        return F.col(col)
    return F.when(F.col(col).isNotNull(), hash_key(F.col(col)))


def _measures(comic_id):
    return [
        random_views(hash_uniform("views", comic_id)).alias("comic_views_nr"),
        random_score(hash_uniform("score", comic_id)).alias("customer_review_score"),
    ]


def fact(hub_rows: DataFrame, sats: Mapping[str, DataFrame], links: Mapping[str, DataFrame],
         hubs: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Fact rows for the given hub_comic rows.

    Each comic gets its newest pair of every link (NULL without one), the
    letter cost of its open version's safe title and the hash-derived views
    and score.  All joins are on the comic hash key, so they share one
    partitioning.  After incremental loads a hub may lack a key that late rows brought, and so does its
    dimension: with ``hubs`` such a key is NULL.  After a full load hubs are complete and not needed here.
    """
    sat_open = current_versions(sats[COMIC.sat], COMIC.meta.valid_to).select(
        COMIC.hub_hash, "comic_safe_title_txt")
    out = hub_rows.select(COMIC.hub_hash, "comic_nr", "load_ts").join(sat_open, COMIC.hub_hash, "left")
    for lk in LINKS_ALL:
        nk = natural_keys(sats[lk.far.sat], lk.far)
        if hubs is not None:
            nk = nk.join(hubs[lk.far.hub].select(lk.far.hub_hash, F.lit(True).alias("_known")), lk.far.hub_hash, "left")
        newest = newest_pair(links[lk.name], COMIC.hub_hash, lk.far.hub_hash, nk, "_nk", f"_{lk.fact_col}")
        out = out.join(newest, COMIC.hub_hash, "left")
    return _fact_rows(out, letter_cost("comic_safe_title_txt"))


def _fact_rows(comics: DataFrame, cost: Column) -> DataFrame:
    comic_id = F.col("comic_nr")
    return comics.select(
        comic_id.alias("comic_id"),
        *[_far_key(lk, f"_{lk.fact_col}").alias(lk.fact_col) for lk in LINKS_ALL],
        cost.alias("creator_cost_amt"),
        *_measures(comic_id),
        F.col("load_ts"),
    ).select(*FACT_COLUMNS)


def fact_by_number(hub_rows: DataFrame, sat_comic: DataFrame, links: Mapping[str, DataFrame]) -> DataFrame:
    """The same rows as ``fact``, from complete hubs and a satellite and links that have natural keys.

    So everything meets on the comic's number, and no hash has to be looked up.
    """
    costs = current_versions(sat_comic, COMIC.meta.valid_to).select(
        F.col(COMIC.key).alias("comic_nr"), letter_cost("comic_safe_title_txt").alias("_cost"))
    out = hub_rows.select("comic_nr", "load_ts").join(costs, "comic_nr", "left")
    for lk in LINKS_ALL:
        newest = F.max(F.struct(F.col("load_ts").isNull(), "load_ts", F.col(lk.far.key).alias("_far")))
        out = out.join(links[lk.name].groupBy(F.col(COMIC.key).alias("comic_nr")).agg(newest["_far"].alias(f"_{lk.fact_col}")), "comic_nr", "left")
    return _fact_rows(out, F.col("_cost"))


def fact_random(hub_rows: DataFrame, sats: Mapping[str, DataFrame], links: Mapping[str, DataFrame],
                seed: int | None = None) -> DataFrame:
    """The fact with fresh random views and score on every evaluation."""
    base = fact(hub_rows, sats, links).drop("comic_views_nr", "customer_review_score")
    u1 = F.rand(seed) if seed is not None else F.rand()
    u2 = F.rand(seed + 1) if seed is not None else F.rand()
    return base.select(
        *[c for c in base.columns if c != "load_ts"],
        random_views(u1).alias("comic_views_nr"), random_score(u2).alias("customer_review_score"),
        "load_ts").select(*FACT_COLUMNS)


def fact_all_versions(hub_rows: DataFrame, sats: Mapping[str, DataFrame],
                      links: Mapping[str, DataFrame]) -> DataFrame:
    """The fact joined the original way: every satellite version times every pair.

    A comic with history or several pairs of one link repeats; this is the
    candidate that the primary-key gate must refuse.
    """
    versions = sats[COMIC.sat].select(COMIC.hub_hash, "comic_safe_title_txt")
    out = hub_rows.select(COMIC.hub_hash, "comic_nr", "load_ts").join(versions, COMIC.hub_hash, "left")
    for lk in LINKS_ALL:
        nk = natural_keys(sats[lk.far.sat], lk.far)
        pairs = all_pairs(links[lk.name], COMIC.hub_hash, lk.far.hub_hash, nk, "_nk", f"_{lk.fact_col}")
        out = out.join(pairs, COMIC.hub_hash, "left")
    comic_id = F.col("comic_nr")
    return out.select(
        comic_id.alias("comic_id"),
        *[_far_key(lk, f"_{lk.fact_col}").alias(lk.fact_col) for lk in LINKS_ALL],
        letter_cost("comic_safe_title_txt").alias("creator_cost_amt"),
        *_measures(comic_id),
        F.col("load_ts"),
    ).select(*FACT_COLUMNS)


def fanout_keys(hub_rows: DataFrame, sats: Mapping[str, DataFrame],
                links: Mapping[str, DataFrame]) -> DataFrame:
    """Comic ids that the all-versions fact repeats, with their row counts.

    The row count of a comic in the all-versions join is the product of its
    version count and its pair count per link (1 for an empty side), so it
    is computed from per-comic counts without building the product.
    """
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(COMIC.hub_hash).agg(F.count(F.lit(1)).alias(name))

    out = hub_rows.select(COMIC.hub_hash, "comic_nr").join(
        counts(sats[COMIC.sat], "_n_sat"), COMIC.hub_hash, "left")
    names = ["_n_sat"]
    for lk in LINKS_ALL:
        out = out.join(counts(links[lk.name], f"_n_{lk.name}"), COMIC.hub_hash, "left")
        names.append(f"_n_{lk.name}")
    rows = F.lit(1).cast("bigint")
    for n in names:
        rows = rows * F.coalesce(F.col(n), F.lit(1)).cast("bigint")
    per_id = out.groupBy(F.col("comic_nr").alias("comic_id")).agg(F.sum(rows).alias("row_count"))
    return per_id.where(F.col("row_count") > 1).select("comic_id", F.col("row_count").cast("bigint"))


class LazyTables(Mapping):
    """Tables built on first use, so a job plans only the tables it reads.

    Building a DataFrame makes Spark analyze its plan on the driver; a report
    that needs two tables should not pay for twenty.
    """

    def __init__(self, builders: Mapping[str, Callable[[], DataFrame]]):
        self._builders = dict(builders)
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def full_vault(feed: DataFrame) -> LazyTables:
    """All vault tables (hubs, links, first satellite snapshots) of one full load."""
    prepared = prepare(stg_data(feed))
    builders: dict[str, Callable[[], DataFrame]] = {}
    for e in ENTITIES:
        builders[e.hub] = lambda e=e: hub(prepared, e)
    for lk in LINKS_ALL:
        builders[lk.name] = lambda lk=lk: link(prepared, lk)
    for e in ENTITIES:
        builders[e.sat] = lambda e=e: satellite_first(stage(prepared, e), e)
    return LazyTables(builders)


def marts(vault: Mapping[str, DataFrame]) -> LazyTables:
    """Dimensions and fact over all hub rows of the vault."""
    builders: dict[str, Callable[[], DataFrame]] = {}
    for d in DIMENSIONS:
        builders[d.name] = lambda d=d: dimension(vault[d.entity.hub], vault[d.entity.sat], d)

    def build_fact() -> DataFrame:
        sats = {e.sat: vault[e.sat] for e in ENTITIES}
        links = {lk.name: vault[lk.name] for lk in LINKS_ALL}
        return fact(vault[COMIC.hub], sats, links)

    builders["fact_comic"] = build_fact
    return LazyTables(builders)
