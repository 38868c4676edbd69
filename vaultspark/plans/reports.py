"""Reports over the published star schema (dimensions and the fact).

Each side is aggregated to one row per join key before it is joined, so no
join fans out, and top-k lists take the k rows before anything is joined to
them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultspark.functions import letter_cost
from vaultspark.operators.combine import union_all


def _with_year(fact: DataFrame, dim_dates: DataFrame, how: str = "left") -> DataFrame:
    dates = dim_dates.select(F.col("dates_id").alias("published_date_id"), "year_nr", "month_nr", "full_dt")
    return fact.join(dates, on="published_date_id", how=how)


def cost_by_publication_year(fact: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Per publication year (NULL for comics without a date): comics, letter cost, mean score."""
    rows = _with_year(fact, dim_dates)
    return rows.groupBy("year_nr").agg(
        F.count(F.lit(1)).cast("bigint").alias("comics"),
        F.sum("creator_cost_amt").cast("bigint").alias("total_cost_amt"),
        F.avg(F.col("customer_review_score").cast("double")).alias("avg_review_score"))


def views_by_month(fact: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Per publication month with comics: comics, total views and mean score."""
    rows = _with_year(fact, dim_dates, how="inner")
    return rows.groupBy("year_nr", "month_nr").agg(
        F.count(F.lit(1)).cast("bigint").alias("comics"),
        F.sum("comic_views_nr").cast("double").alias("total_views"),
        F.avg(F.col("customer_review_score").cast("double")).alias("avg_review_score"))


def top_viewed_comics(fact: DataFrame, dim_comic: DataFrame, top: int = 10) -> DataFrame:
    """The most viewed comics (ties by lower comic_id) with their current safe title."""
    order = [F.col("comic_views_nr").desc(), F.col("comic_id").asc()]
    best = fact.select("comic_id", "comic_views_nr").orderBy(*order).limit(top)
    titled = best.join(dim_comic.select("comic_id", "safe_title_txt"), on="comic_id", how="left")
    return titled.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                         "comic_id", "safe_title_txt", "comic_views_nr")


def _reach(dim: DataFrame, id_col: str, text_col: str, link: DataFrame, hub: DataFrame, hub_hash: str,
           hub_id: str, fact: DataFrame, fact_col: str) -> DataFrame:
    ever = (link.groupBy(hub_hash).agg(F.count(F.lit(1)).alias("_n"))
            .join(hub.select(hub_hash, F.col(hub_id).alias(id_col)), on=hub_hash)
            .groupBy(id_col).agg(F.sum("_n").alias("comics")))
    now = (fact.where(F.col(fact_col).isNotNull()).groupBy(F.col(fact_col).alias(id_col))
           .agg(F.count(F.lit(1)).alias("current_comics")))
    out = dim.select(id_col, text_col).join(ever, id_col, "left").join(now, id_col, "left")
    zero = F.lit(0).cast("bigint")
    return out.select(id_col, text_col, F.coalesce(F.col("comics").cast("bigint"), zero).alias("comics"),
                      F.coalesce(F.col("current_comics").cast("bigint"), zero).alias("current_comics"))


def news_reach(dim_news: DataFrame, lnk_news: DataFrame, hub_news: DataFrame, fact: DataFrame) -> DataFrame:
    """Per news text: comics that ever carried it, and fact rows pointing to it now."""
    return _reach(dim_news, "news_id", "news_txt", lnk_news, hub_news, "hsh_hub_news", "news_id", fact, "news_id")


def external_link_reach(dim_links: DataFrame, lnk_links: DataFrame, hub_links: DataFrame,
                        fact: DataFrame) -> DataFrame:
    """Per external URL: comics that ever linked to it, and fact rows pointing to it now."""
    return _reach(dim_links, "links_id", "links_url", lnk_links, hub_links, "hsh_hub_links", "links_id",
                  fact, "external_links_id")


def busiest_publication_dates(fact: DataFrame, dim_dates: DataFrame, top: int = 20) -> DataFrame:
    """The publication dates shared by the most comics (ties by lower dates_id)."""
    per_date = (fact.where(F.col("published_date_id").isNotNull())
                .groupBy(F.col("published_date_id").alias("dates_id")).agg(F.count(F.lit(1)).alias("comics")))
    order = [F.col("comics").desc(), F.col("dates_id").asc()]
    best = per_date.orderBy(*order).limit(top)
    dated = best.join(dim_dates.select("dates_id", "full_dt"), on="dates_id", how="left")
    return dated.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                        "dates_id", "full_dt", F.col("comics").cast("bigint"))


def transcript_coverage_by_year(fact: DataFrame, dim_dates: DataFrame, dim_comic: DataFrame) -> DataFrame:
    """Per publication year: comics, comics with a transcript ('' and NULL are none), share."""
    rows = _with_year(fact.select("comic_id", "published_date_id"), dim_dates).join(
        dim_comic.select("comic_id", "transcript_txt"), on="comic_id", how="left")
    has = F.col("transcript_txt").isNotNull() & (F.col("transcript_txt") != "")
    agg = rows.groupBy("year_nr").agg(F.count(F.lit(1)).cast("bigint").alias("comics"),
                                      F.count(F.when(has, 1)).cast("bigint").alias("with_transcript"))
    return agg.select("year_nr", "comics", "with_transcript",
                      (F.col("with_transcript").cast("double") / F.col("comics").cast("double")).alias("share"))


def transcript_length_quantiles(fact: DataFrame, dim_dates: DataFrame, dim_comic: DataFrame,
                                accuracy: int = 10000) -> DataFrame:
    """Per publication year: count of transcripts and the approximate 50th, 90th, 99th length.

    ``percentile_approx`` returns lengths that occur in the data, with rank
    error at most n / ``accuracy``; it is a mergeable sketch, so the
    aggregation is partial before the shuffle.
    """
    rows = _with_year(fact.select("comic_id", "published_date_id"), dim_dates, how="inner").join(
        dim_comic.select("comic_id", "transcript_txt"), on="comic_id")
    rows = rows.where(F.col("year_nr").isNotNull() & F.col("transcript_txt").isNotNull()
                      & (F.col("transcript_txt") != ""))
    length = F.char_length("transcript_txt")
    agg = rows.groupBy("year_nr").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy).alias("_p"))
    return agg.select("year_nr", "n", *[F.col("_p")[i].cast("int").alias(n)
                                        for i, n in enumerate(("p50", "p90", "p99"))])


def comic_cost_summary(dim_comic: DataFrame) -> DataFrame:
    """Comics, total letter cost of their current safe titles, and comics without a title."""
    return dim_comic.agg(
        F.count(F.lit(1)).cast("bigint").alias("comics"),
        F.coalesce(F.sum(letter_cost("safe_title_txt")), F.lit(0)).cast("bigint").alias("total_cost_amt"),
        F.count(F.when(F.col("safe_title_txt").isNull(), 1)).cast("bigint").alias("comics_without_title"))


def fact_key_coverage(fact: DataFrame) -> DataFrame:
    """Per dimension key of the fact: rows, rows carrying the key, and that share.

    A falling share after a load points at a feed that stopped delivering
    dates, images, URLs or news.  One scan; the four counts are unpivoted.
    """
    keys = ["published_date_id", "images_id", "external_links_id", "news_id"]
    counts = fact.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(k).alias(k) for k in keys])
    stack = ", ".join(f"'{k}', {k}" for k in keys)
    long = counts.selectExpr("_rows", f"stack({len(keys)}, {stack}) as (key_nm, with_key)")
    return long.select("key_nm", F.col("_rows").cast("bigint").alias("fact_rows"),
                       F.col("with_key").cast("bigint").alias("with_key"),
                       (F.col("with_key").cast("double") / F.col("_rows").cast("double")).alias("share"))


def catalogue_by_month(sat_comic: DataFrame) -> DataFrame:
    """How the catalogue stood at the end of each month: comics, letter cost, transcripts, new and revised comics.

    A version stands at the ends of the months from its start to before its
    end.  So each version adds to the month it starts in and takes away in the month it ends in,
    and running sums over the months give their state: no version is repeated for every month it lasts.
    """
    month = lambda c: F.trunc(c, "month")
    payload = F.struct("comic_title_txt", "comic_safe_title_txt", "comic_transcript_txt", "comic_alt_txt")
    versions = sat_comic.where("comic_valid_from_ts is not null").select(
        "hsh_hub_comic", month("comic_valid_from_ts").alias("start"), month("comic_valid_to_ts").alias("end"), payload.alias("payload"),
        F.coalesce(letter_cost("comic_safe_title_txt"), F.lit(0)).cast("bigint").alias("cost"),
        (F.coalesce(F.length("comic_transcript_txt"), F.lit(0)) > 0).cast("bigint").alias("script"))
    before = Window.partitionBy("hsh_hub_comic").orderBy("start")
    standing = versions.where("start < end").withColumns({
        "new": F.lag("end").over(before).isNull() | (F.lag("end").over(before) < F.col("start")),
        "revised": ~F.lag("payload").over(before).eqNullSafe(F.col("payload"))})
    begun = standing.groupBy(F.col("start").alias("month_dt")).agg(
        F.count(F.lit(1)).alias("comics"), F.sum("cost").alias("cost"), F.sum("script").alias("scripts"),
        F.count_if("new").alias("new_comics"), F.count_if(~F.col("new") & F.col("revised")).alias("revised_comics"))
    ended = standing.groupBy(F.col("end").alias("month_dt")).agg(
        (-F.count(F.lit(1))).alias("comics"), (-F.sum("cost")).alias("cost"), (-F.sum("script")).alias("scripts"))
    months = versions.agg(F.min("start").alias("a"), F.max("start").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month_dt"))
    changes = begun.unionByName(ended, allowMissingColumns=True).groupBy("month_dt").agg(
        *[F.sum(c).alias(c) for c in ("comics", "cost", "scripts", "new_comics", "revised_comics")])
    upto = Window.orderBy("month_dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per month
    total = lambda c: F.coalesce(F.sum(c).over(upto), F.lit(0)).cast("bigint")
    return months.join(changes, "month_dt", "left").select(
        "month_dt", total("comics").alias("comics"), total("cost").alias("creator_cost_amt"), total("scripts").alias("transcript_comics"),
        F.coalesce("new_comics", F.lit(0)).cast("bigint").alias("new_comics"), F.coalesce("revised_comics", F.lit(0)).cast("bigint").alias("revised_comics"))


def smallest_keys(fact: DataFrame, columns: Sequence[str]) -> list[tuple[str, object]]:
    """Each column with its smallest value; columns without any are left out."""
    least = fact.agg(*[F.min(c).alias(c) for c in columns]).first()
    return [(c, least[c]) for c in columns if least[c] is not None]


def find_by_key(fact: DataFrame, lookups: Sequence[tuple[str, object]]) -> DataFrame:
    """The fact's rows for each lookup (a column and a value), with the lookup in front.

    Each lookup is a plain filter of its own, which Parquet answers from the statistics of its files.
    """
    found = [fact.where(F.col(name) == F.lit(value)).select(F.lit(name).alias("key_nm"), F.lit(str(value)).alias("key_value"), "*")
             for name, value in lookups]
    return union_all(found) if found else fact.where("false").select(F.lit("").alias("key_nm"), F.lit("").alias("key_value"), "*")


def readable_fact(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """One row per comic with the title, date and texts that its keys stand for, NULL where a key is NULL or unknown."""
    sides = [("dim_comic_details", "comic_id", "comic_id", "safe_title_txt"), ("dim_dates", "dates_id", "published_date_id", "full_dt"),
             ("dim_image_info", "images_id", "images_id", "images_url"), ("dim_external_links", "links_id", "external_links_id", "links_url"),
             ("dim_news_data", "news_id", "news_id", "news_txt")]
    out = fact
    for table, key, fact_key, text in sides:
        out = out.join(dimensions[table].select(F.col(key).alias(fact_key), text), fact_key, "left")
    return out.select("comic_id", *[text for *_, text in sides], "creator_cost_amt", "load_ts")
