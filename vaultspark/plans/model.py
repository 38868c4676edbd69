"""The comic warehouse as configuration of the generic operators.

Five entities (comic, dates, images, links, news) each give a hub, a staged
satellite and a satellite; four links join the comic to the other entities;
five dimensions and one fact are published from the vault.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultspark.functions import date_from_parts, date_key, hash_key, parse_int
from vaultspark.operators.incremental import SnapshotColumns
from vaultspark.operators.select import non_empty, not_null
from vaultspark.sources.feed import RAW_COLUMNS

# Record source of every hub and link built from the comic API.
SOURCE = "comics_api"


@dataclass(frozen=True)
class Entity:
    """A business entity: its natural key, hub, staged satellite and satellite."""

    name: str
    key: str  # natural key column of the prepared feed
    required: tuple[str, ...]  # feed columns that must not be NULL
    non_empty: tuple[str, ...]  # feed columns that must not be NULL or ''
    hub: str
    hub_hash: str
    bk_col: str  # stored business key
    bk_hashed: bool  # the stored business key is H(key), not the key itself
    stage: str
    sat: str
    payload: tuple[tuple[str, str], ...]  # prepared column -> satellite column
    tiebreak: tuple[str, ...]
    meta: SnapshotColumns

    def usable(self) -> Column:
        cond = not_null(self.required) if self.required else F.lit(True)
        if self.non_empty:
            cond = cond & non_empty(self.non_empty)
        return cond

    def business_key(self) -> Column:
        return hash_key(F.col(self.key)) if self.bk_hashed else F.col(self.key)

    def hub_hash_expr(self) -> Column:
        return hash_key(F.col(self.key), F.lit(SOURCE))

    @property
    def sat_payload(self) -> list[str]:
        return [dst for _, dst in self.payload]


def _meta(prefix: str, sat: str) -> SnapshotColumns:
    return SnapshotColumns(version=f"hsh_{sat}", valid_from=f"{prefix}_valid_from_ts",
                           valid_to=f"{prefix}_valid_to_ts")


COMIC = Entity(
    name="comic", key="num", required=("num",), non_empty=(),
    hub="hub_comic", hub_hash="hsh_hub_comic", bk_col="comic_nr", bk_hashed=False,
    stage="stg_sat_comic", sat="sat_comic",
    payload=(("title", "comic_title_txt"), ("safe_title", "comic_safe_title_txt"),
             ("transcript", "comic_transcript_txt"), ("alt", "comic_alt_txt")),
    tiebreak=("title", "safe_title", "transcript", "alt"),
    meta=_meta("comic", "sat_comic"),
)
DATES = Entity(
    name="dates", key="dates_id", required=("day", "month", "year"), non_empty=(),
    hub="hub_dates", hub_hash="hsh_hub_dates", bk_col="dates_id", bk_hashed=False,
    stage="stg_sat_dates", sat="sat_dates",
    payload=(("day_nr", "dates_day_nr"), ("month_nr", "dates_month_nr"), ("year_nr", "dates_year_nr")),
    tiebreak=("day_nr", "month_nr", "year_nr"),
    meta=_meta("dates", "sat_dates"),
)
# The image, link and news satellites name their validity columns dates_*.
IMAGES = Entity(
    name="images", key="img", required=(), non_empty=("img",),
    hub="hub_images", hub_hash="hsh_hub_images", bk_col="images_id", bk_hashed=True,
    stage="stg_sat_images", sat="sat_images",
    payload=(("img", "images_url"),), tiebreak=(), meta=_meta("dates", "sat_images"),
)
LINKS = Entity(
    name="links", key="link", required=(), non_empty=("link",),
    hub="hub_links", hub_hash="hsh_hub_links", bk_col="links_id", bk_hashed=True,
    stage="stg_sat_links", sat="sat_links",
    payload=(("link", "links_url"),), tiebreak=(), meta=_meta("dates", "sat_links"),
)
NEWS = Entity(
    name="news", key="news", required=(), non_empty=("news",),
    hub="hub_news", hub_hash="hsh_hub_news", bk_col="news_id", bk_hashed=True,
    stage="stg_sat_news", sat="sat_news",
    payload=(("news", "news_txt"),), tiebreak=(), meta=_meta("dates", "sat_news"),
)

ENTITIES: tuple[Entity, ...] = (COMIC, DATES, IMAGES, LINKS, NEWS)


@dataclass(frozen=True)
class Link:
    """A link from the comic to another entity."""

    name: str
    link_hash: str
    far: Entity
    fact_col: str  # fact column holding the far side's key

    @property
    def keys(self) -> list[tuple[str, str]]:
        return [(COMIC.key, COMIC.hub_hash), (self.far.key, self.far.hub_hash)]

    def usable(self) -> Column:
        return COMIC.usable() & self.far.usable()


LNK_DATES = Link("lnk_comic_dates", "hsh_lnk_comic_dates", DATES, "published_date_id")
LNK_IMAGES = Link("lnk_comic_images", "hsh_lnk_comic_images", IMAGES, "images_id")
LNK_LINKS = Link("lnk_comic_links", "hsh_lnk_comic_links", LINKS, "external_links_id")
LNK_NEWS = Link("lnk_comic_news", "hsh_lnk_comic_news", NEWS, "news_id")

LINKS_ALL: tuple[Link, ...] = (LNK_DATES, LNK_IMAGES, LNK_LINKS, LNK_NEWS)


@dataclass(frozen=True)
class Dimension:
    """A dimension: one row per hub row, with the open version's attributes."""

    name: str
    entity: Entity
    key: str

    def columns(self) -> list[Column]:
        e = self.entity
        if e is COMIC:
            return [F.col("comic_nr").alias("comic_id"), F.col("comic_title_txt").alias("title_txt"),
                    F.col("comic_safe_title_txt").alias("safe_title_txt"),
                    F.col("comic_transcript_txt").alias("transcript_txt"),
                    F.col("comic_alt_txt").alias("alt_txt"), F.col("load_ts")]
        if e is DATES:
            return [F.col("dates_id"), F.col("dates_day_nr").alias("day_nr"),
                    F.col("dates_month_nr").alias("month_nr"), F.col("dates_year_nr").alias("year_nr"),
                    date_from_parts("dates_year_nr", "dates_month_nr", "dates_day_nr").alias("full_dt"),
                    F.col("load_ts")]
        return [F.col(e.bk_col), F.col(e.sat_payload[0]), F.col("load_ts")]


DIM_COMIC = Dimension("dim_comic_details", COMIC, "comic_id")
DIM_DATES = Dimension("dim_dates", DATES, "dates_id")
DIM_IMAGES = Dimension("dim_image_info", IMAGES, "images_id")
DIM_LINKS = Dimension("dim_external_links", LINKS, "links_id")
DIM_NEWS = Dimension("dim_news_data", NEWS, "news_id")

DIMENSIONS: tuple[Dimension, ...] = (DIM_COMIC, DIM_DATES, DIM_IMAGES, DIM_LINKS, DIM_NEWS)

FACT = "fact_comic"
FACT_KEY = "comic_id"
FACT_COLUMNS = ["comic_id", "published_date_id", "images_id", "external_links_id", "news_id",
                "creator_cost_amt", "comic_views_nr", "customer_review_score", "load_ts"]
# The fact is laid out by its dimension keys, so scans filtered on them skip data.
FACT_LAYOUT = ["published_date_id", "images_id", "external_links_id", "news_id"]

HUBS = tuple(e.hub for e in ENTITIES)
LINK_TABLES = tuple(lk.name for lk in LINKS_ALL)
SATS = tuple(e.sat for e in ENTITIES)
DIMS = tuple(d.name for d in DIMENSIONS)
# Every stored table, in load order: hubs, links, satellites, marts.
STORED_TABLES: tuple[str, ...] = HUBS + LINK_TABLES + SATS + DIMS + (FACT,)

# Primary key of every stored table.
PRIMARY_KEYS: dict[str, str] = {
    **{e.hub: e.hub_hash for e in ENTITIES},
    **{lk.name: lk.link_hash for lk in LINKS_ALL},
    **{e.sat: e.meta.version for e in ENTITIES},
    **{d.name: d.key for d in DIMENSIONS},
    FACT: FACT_KEY,
}


def prepare(feed: DataFrame) -> DataFrame:
    """The feed with integer date parts and the integer date key.

    Date texts are cast only when all three are present; non-digit text
    raises under ANSI mode rather than being skipped.  '7' and '07' give the
    same key.
    """
    have = not_null(DATES.required)
    day = F.when(have, parse_int("day"))
    month = F.when(have, parse_int("month"))
    year = F.when(have, parse_int("year"))
    return feed.select(
        *feed.columns,
        day.alias("day_nr"), month.alias("month_nr"), year.alias("year_nr"),
        date_key(year, month, day).alias("dates_id"),
    )


def staging_columns() -> list[str]:
    """The twelve raw columns, in declared order."""
    return list(RAW_COLUMNS)
