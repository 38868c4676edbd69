"""Backfill: the warehouse as run-by-run incremental loads leave it, in one pass.

Loading N runs one after another costs N sequential jobs per table, each
rescanning the raw table.  The incremental rules are monotone, so the state
after every run can instead be derived with a few aggregations and windows
over (key, run) — one row per key and run in which the key was delivered,
however many rows that run delivered for it.  This is how a history of runs
is (re)built at scale; ``plans.warehouse.load_runs_in_order`` is the
run-by-run job it must agree with, and the tests check that they do.

Why the closed form holds, for a keyed table (hub or link):

- C(k, r), the key's candidate load time at run r, is the greatest load time
  of its rows up to r, or NULL once any of them is NULL.  It only changes in
  runs that deliver the key, and it never decreases while it is not NULL.
- The table's mark before run r is M(r-1) = max(1900-01-01, every non-NULL
  C(k, r') with r' < r): each such value was either inserted (and so raised
  the mark to at least itself) or was not above the mark of its run.
- Key k is (re)inserted at run r exactly when C(k, r) > M(r-1); its final row
  is the one of its last insertion, which has its greatest inserted C.

For a satellite, the staged row of key k at run r is the newest of its rows
up to r (NULL load time newest).  Its load time never decreases until it
turns NULL, after which nothing changes, so a version opens at the key's
first staged run and at every run whose staged load time exceeds the
previous one; each version ends where the next one starts.

Dimensions and the fact follow their hub: a mart's mark equals its hub's
mark after every run, so a mart row is rebuilt exactly in the runs that
(re)insert its hub row, from the vault as of that run (the satellite version
open then, and the link pairs inserted by then).

Windows are partitioned by key; the only unpartitioned window runs over one
row per run (the marks), whose size is the number of load runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultspark.operators.combine import union_all
from vaultspark.functions import (
    floor_timestamp,
    hash_key,
    hash_uniform,
    letter_cost,
    open_end_timestamp,
    random_score,
    random_views,
    version_key,
)
from vaultspark.operators.latest import newest_struct
from vaultspark.plans.model import (
    COMIC,
    DATES,
    DIMENSIONS,
    ENTITIES,
    FACT,
    FACT_COLUMNS,
    IMAGES,
    LINKS_ALL,
    SOURCE,
    STORED_TABLES,
    Dimension,
    Entity,
    Link,
    prepare,
    staging_columns,
)

RUN = "_run"
# What a version has besides its satellite's columns: the runs that open and close it, and those that write its key's hub row.
_HISTORY = (RUN, "_closed", "_in", "_first", "_last")


@dataclass
class Backfill:
    """The stored tables after the last run, and when their rows arrived.

    ``arrivals[table]`` has one row per stored row with ``_run``, the run
    that first created it; counts after any run follow from it.
    """

    tables: dict[str, DataFrame]
    arrivals: dict[str, DataFrame]
    runs: DataFrame  # run_id of every load run, ascending
    insertions: dict[str, DataFrame]  # per hub and link: key, ``_run`` and load time of every row that a run wrote
    versions: dict[str, DataFrame]  # per satellite: every version, with the runs that open and close it
    stored: dict[str, str] = field(default_factory=dict)  # folders whose files already have all rows and columns of a table


def run_lookup(feed: DataFrame, runs: DataFrame, through: int | None = None) -> DataFrame:
    """``run_id -> _run``: the first load run at or above each run id of the feed.

    Built over the distinct run ids only, so it has one row per run.
    """
    run_ids = runs.select(F.col("run_id").cast("bigint").alias("_id"))
    if through is not None:
        run_ids = run_ids.where(F.col("_id") <= F.lit(through))
    seen = feed.select(F.col("run_id").cast("bigint").alias("_id")).distinct()
    ids = (seen.select("_id", F.lit(False).alias("_is_run"))
           .unionByName(run_ids.select("_id", F.lit(True).alias("_is_run"))))
    # A run with the same id as a feed row sorts after it, inside the frame.
    w = Window.orderBy(F.col("_id"), F.col("_is_run").asc()).rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    return (ids.select("_id", "_is_run", F.min(F.when(F.col("_is_run"), F.col("_id"))).over(w).alias(RUN))
            .where(~F.col("_is_run") & F.col(RUN).isNotNull())
            .select(F.col("_id").alias("run_id"), RUN))


def assign_runs(feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Tag each feed row with the load run that first sees it.

    Run r loads the rows with run_id at or below r, so a row belongs to the
    first load run at or above its run_id (see ``run_lookup``).
    """
    return feed.join(lookup, on="run_id", how="inner")


def _candidates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """C(k, r) at every run that delivers key k.

    A run rarely delivers a comic or an image twice, so combining their rows by run first would spare nothing:
    they are sent once, to where their key's runs meet.  The other keys are few, and have many rows in a run.
    """
    if COMIC.key in keys or IMAGES.key in keys:
        rows = rows.repartition(*keys)
    per_run = rows.groupBy(*keys, RUN).agg(
        F.max("load_ts").alias("_mx"), F.max(F.col("load_ts").isNull()).alias("_nl"))
    w = Window.partitionBy(*keys).orderBy(RUN).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_run.select(
        *keys, RUN,
        F.when(F.max("_nl").over(w), F.lit(None)).otherwise(F.max("_mx").over(w)).alias("_c"))


def _with_insertions(cand: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The candidates with ``_in`` (their run writes the key's row) and, per key, ``_first`` and ``_last``, the runs that do so first and last."""
    per_run = cand.groupBy(RUN).agg(F.max("_c").alias("_g"))
    before = Window.orderBy(RUN).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_run.select(RUN, F.coalesce(F.max("_g").over(before), floor_timestamp()).alias("_mark"))
    inserted = F.coalesce(F.col("_c") > F.col("_mark"), F.lit(False))
    writes, key = F.when(F.col("_in"), F.col(RUN)), Window.partitionBy(*keys)
    # One row per run, so the marks go to the candidates, which stay where they are.
    return (cand.join(F.broadcast(marks), on=RUN).select(*keys, RUN, "_c", inserted.alias("_in"))
            .select("*", F.min(writes).over(key).alias("_first"), F.max(writes).over(key).alias("_last")))


def _insertions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(key, run, load time) of every (re)insertion into a keyed table, with the key's first and last such run."""
    return _with_insertions(_candidates(rows, keys), keys).where("_in").drop("_in")


def _versions(rows: DataFrame, e: Entity) -> DataFrame:
    """Every version of a satellite: key, payload, load time and opening run, and whether that run writes the hub row too.

    The staged load time of a key is its candidate load time, so keys and times alone tell which runs
    open a version.  Its payload is the newest of that run's rows, because earlier runs
    have older ones; so payloads are sent once, and not at all where the key is the payload.
    A run that writes a hub row always opens a version.
    """
    order = Window.partitionBy(e.key).orderBy(RUN)
    opens = F.lag(RUN).over(order).isNull() | (F.col("_c") > F.lag("_c").over(order))
    versions = (_with_insertions(_candidates(rows, [e.key]), [e.key]).select("*", opens.alias("_v")).where("_v")
                .select(e.key, RUN, F.col("_c").alias("load_ts"), "_in", "_first", "_last",
                        F.coalesce(F.lead("_c").over(order), open_end_timestamp()).alias("_to"), F.lead(RUN).over(order).alias("_closed")))
    payload = [src for src, _ in e.payload if src != e.key]
    if not payload:
        return versions
    best = newest_struct("load_ts", e.tiebreak, payload)
    newest = rows.groupBy(e.key, RUN).agg(F.max(best).alias("_b")).select(e.key, RUN, *[F.col(f"_b.{p}").alias(p) for p in payload])
    return versions.join(newest, [e.key, RUN])


def _hub_insertions(versions: DataFrame, e: Entity) -> DataFrame:
    """(key, run, load time) of every (re)insertion into a hub, with the key's first and last such run."""
    return versions.where("_in").select(e.key, RUN, F.col("load_ts").alias("_c"), "_first", "_last")


def _final(written: DataFrame) -> DataFrame:
    """The insertions whose rows are still there."""
    return written.where(F.col(RUN) == F.col("_last"))


def _hub_columns(e: Entity) -> list[Column]:
    return [e.hub_hash_expr().alias(e.hub_hash), e.business_key().alias(e.bk_col), F.lit(SOURCE).alias("source_nm")]


def _link_columns(lk: Link) -> list[Column]:
    return [hash_key(*[F.col(k) for k, _ in lk.keys], F.lit(SOURCE)).alias(lk.link_hash),
            *[hash_key(F.col(k), F.lit(SOURCE)).alias(h) for k, h in lk.keys]]


def _sat_table(versions: DataFrame, e: Entity, *more: str) -> DataFrame:
    return versions.select(
        *more,
        e.hub_hash_expr().alias(e.hub_hash),
        *[F.col(src).alias(dst) for src, dst in e.payload],
        F.col("load_ts"),
        version_key(e.hub_hash_expr(), F.col("load_ts")).alias(e.meta.version),
        F.col("load_ts").alias(e.meta.updated),
        F.col("load_ts").alias(e.meta.valid_from),
        F.col("_to").alias(e.meta.valid_to),
    )


def _stored_versions(found: DataFrame, e: Entity) -> DataFrame:
    """The versions of a satellite, from files that have them as rows of its table with ``_HISTORY`` beside."""
    return found.select(F.col(dict(e.payload).get(e.key, e.key)).alias(e.key), *[F.col(dst).alias(src) for src, dst in e.payload if src != e.key],
                        "load_ts", F.col(e.meta.valid_to).alias("_to"), *_HISTORY)


def _dimension_rows(versions: DataFrame, d: Dimension, *more: str) -> DataFrame:
    """Dimension rows that show the given versions."""
    e = d.entity
    return versions.select(e.business_key().alias(e.bk_col), *[F.col(src).alias(dst) for src, dst in e.payload], "load_ts", *more
                           ).select(*d.columns(), *more)


def _newest_pair_as_of(comics: DataFrame, ins: DataFrame, hub_ins: DataFrame, lk: Link, out: str) -> DataFrame:
    """Per comic, the far key of its newest link pair among those inserted by its last run; NULL if its hub lacked it then."""
    far = lk.far.key
    pairs = ins.select(F.col(COMIC.key), F.col(RUN).alias("_ins"), F.col("_c"), F.col(far).alias("_far"))
    joined = comics.select(COMIC.key, "_last").join(pairs, on=COMIC.key).where(F.col("_ins") <= F.col("_last"))
    best = F.max(F.struct(F.col("_c"), F.col("_far")))
    chosen = joined.groupBy(COMIC.key, "_last").agg(best.alias("_b")).select(COMIC.key, "_last", F.col("_b._far").alias(out))
    return _if_in_hub(chosen, hub_ins, far, out, "_last").drop("_last")


def _if_in_hub(rows: DataFrame, hub_ins: DataFrame, key: str, column: str, run: str) -> DataFrame:
    """The rows with NULL for each far key that its hub did not have yet at the row's run."""
    hub = _final(hub_ins).select(F.col(key).alias("_hub_key"), F.col("_first").alias("_since"))
    return (rows.join(hub, F.col(column) == F.col("_hub_key"), "left")
            .withColumn(column, F.when(F.col("_since") <= F.col(run), F.col(column))).drop("_hub_key", "_since"))


def _far_column(lk: Link, col: str) -> Column:
    if lk.far is DATES:
        return F.col(col)
    return F.when(F.col(col).isNotNull(), hash_key(F.col(col)))


def _fact_columns() -> list[Column]:
    """The fact's columns, from a comic's number, letter cost ``_cost``, far keys and load time ``_c``."""
    comic_id = F.col(COMIC.key)
    columns = {
        "comic_id": comic_id, **{lk.fact_col: _far_column(lk, f"_{lk.fact_col}") for lk in LINKS_ALL},
        "creator_cost_amt": F.col("_cost"), "comic_views_nr": random_views(hash_uniform("views", comic_id)),
        "customer_review_score": random_score(hash_uniform("score", comic_id)), "load_ts": F.col("_c")}
    return [columns[name].alias(name) for name in FACT_COLUMNS]


def _written(parts: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """The same rows, written to a folder of their own and read back, a few side by side."""
    def one(name: str) -> DataFrame:
        parts[name].write.parquet(f"{folder}/{name}", compression="zstd")
        return parts[name].sparkSession.read.schema(parts[name].schema).parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(zip(parts, pool.map(one, parts), strict=True))


def backfill(feed: DataFrame, runs: DataFrame, through: int | None = None, folder: str | None = None) -> Backfill:
    """The twenty stored tables after loading every run (up to ``through``) in order.

    Several tables come from the same rows per key and run.  With ``folder``, a new one in shared storage, these are
    computed once and written there, which also keeps the plans of the tables small; jobs that need few tables do without.
    Versions are written as rows of their satellite, so these files can serve as the table's own (``Backfill.stored``).
    """
    lookup = run_lookup(feed, runs, through)
    if folder is not None:
        lookup = _written({"lookup": lookup}, folder)["lookup"]
    tagged = assign_runs(feed, lookup)
    prepared = prepare(tagged.select(*staging_columns(), RUN))
    tables: dict[str, DataFrame] = {}
    arrivals: dict[str, DataFrame] = {}
    versions: dict[str, DataFrame] = {}
    link_ins: dict[str, DataFrame] = {}
    stored: dict[str, str] = {}

    for e in ENTITIES:
        payload = [src for src, _ in e.payload]
        versions[e.sat] = _versions(prepared.where(e.usable()).select(*dict.fromkeys([e.key, *payload, "load_ts", RUN])), e)

    for lk in LINKS_ALL:
        keys = [k for k, _ in lk.keys]
        link_ins[lk.name] = _insertions(prepared.where(lk.usable()).select(*keys, "load_ts", RUN), keys)

    if folder is not None:
        beside = {e.sat: [*_HISTORY, *({e.key} - dict(e.payload).keys())] for e in ENTITIES}
        sats = {e.sat: _sat_table(versions[e.sat], e, *beside[e.sat]) for e in ENTITIES}
        found = _written({**sats, **link_ins}, folder)
        link_ins = {name: found[name] for name in link_ins}
        versions = {e.sat: _stored_versions(found[e.sat], e) for e in ENTITIES}
        tables = {e.sat: found[e.sat].drop(*beside[e.sat]) for e in ENTITIES}
        stored = {name: f"{folder}/{name}" for name in tables}
    hub_ins = {e.hub: _hub_insertions(versions[e.sat], e) for e in ENTITIES}

    for e in ENTITIES:
        tables[e.hub] = _final(hub_ins[e.hub]).select(*_hub_columns(e), F.col("_c").alias("load_ts"))
        tables.setdefault(e.sat, _sat_table(versions[e.sat], e))
        arrivals[e.hub] = _final(hub_ins[e.hub]).select(F.col("_first").alias(RUN))
        arrivals[e.sat] = versions[e.sat].select(RUN)

    for lk in LINKS_ALL:
        tables[lk.name] = _final(link_ins[lk.name]).select(*_link_columns(lk), F.col("_c").alias("load_ts"))
        arrivals[lk.name] = _final(link_ins[lk.name]).select(F.col("_first").alias(RUN))

    for d in DIMENSIONS:
        # A mart row is as the run that last wrote its hub row left it, and that run opened the version it shows.
        tables[d.name] = _dimension_rows(_final(versions[d.entity.sat]), d)
        arrivals[d.name] = arrivals[d.entity.hub]

    out = _final(versions[COMIC.sat]).select(COMIC.key, letter_cost("safe_title").alias("_cost"), F.col("load_ts").alias("_c"))
    comics = _final(hub_ins[COMIC.hub])
    for lk in LINKS_ALL:
        out = out.join(_newest_pair_as_of(comics, link_ins[lk.name], hub_ins[lk.far.hub], lk, f"_{lk.fact_col}"),
                       on=COMIC.key, how="left")
    tables[FACT] = out.select(*_fact_columns())
    arrivals[FACT] = arrivals[COMIC.hub]

    run_ids = runs.select(F.col("run_id").cast("bigint").alias("run_id"))
    if through is not None:
        run_ids = run_ids.where(F.col("run_id") <= F.lit(through))
    return Backfill({t: tables[t] for t in STORED_TABLES}, arrivals, run_ids, {**hub_ins, **link_ins}, versions, stored)


def growth_by_run(bf: Backfill) -> DataFrame:
    """``run_id, table_nm, row_count`` right after every run, for every stored table.

    Rows are counted by arrival run per table, one zero row is added per run
    and table so that every run appears, and a running sum per table gives
    the counts.  No join multiplies runs by tables.
    """
    parts = []
    for t in STORED_TABLES:
        arrived = bf.arrivals[t].groupBy(F.col(RUN).alias("run_id")).agg(F.count(F.lit(1)).alias("_n"))
        zeros = bf.runs.select("run_id", F.lit(0).cast("bigint").alias("_n"))
        parts.append(arrived.unionByName(zeros).select(F.lit(t).alias("table_nm"), "run_id", "_n"))
    per = union_all(parts).groupBy("table_nm", "run_id").agg(F.sum("_n").alias("_n"))
    w = Window.partitionBy("table_nm").orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select("run_id", "table_nm", F.sum("_n").over(w).cast("bigint").alias("row_count"))


def changes_by_run(bf: Backfill) -> DataFrame:
    """``run_id, table_nm, inserted_rows, updated_rows``: what each run writes to each stored table, zeros included.

    A hub or link row counts as inserted in the first run that writes its key
    and as updated later, and marts are written along with their hub.  A satellite has a
    version inserted in the run that opens it and updated in the one that closes it.
    """
    source = {**{d.name: d.entity.hub for d in DIMENSIONS}, FACT: COMIC.hub}
    one, parts = F.lit(1).cast("bigint"), []
    for t in STORED_TABLES:
        if t in bf.versions:
            written = bf.versions[t].select(F.col(RUN).alias("run_id"), F.lit(0).alias("_old")).unionAll(
                bf.versions[t].where("_closed is not null").select("_closed", F.lit(1)))
            counts = written.groupBy("run_id").agg(F.count_if(F.col("_old") == 0).alias("_new"), F.count(one).alias("_n"))
        else:
            new = bf.arrivals[t].groupBy(RUN).agg(F.count(one).alias("_new"))
            counts = (bf.insertions[source.get(t, t)].groupBy(RUN).agg(F.count(one).alias("_n")).join(new, RUN, "left")
                      .select(F.col(RUN).alias("run_id"), F.coalesce("_new", F.lit(0)).alias("_new"), "_n"))
        zeros = bf.runs.select("run_id", F.lit(0).cast("bigint").alias("_new"), F.lit(0).cast("bigint").alias("_n"))
        parts.append(counts.unionByName(zeros).select(F.lit(t).alias("table_nm"), "run_id", "_new", "_n"))
    return union_all(parts).groupBy("run_id", "table_nm").agg(F.sum("_new").alias("inserted_rows"), F.sum(F.col("_n") - F.col("_new")).alias("updated_rows"))


def fact_changes(bf: Backfill) -> DataFrame:
    """Every fact row as each run writes it: run_id, change_kind (insert or update) and the fact's columns.

    A run that writes a comic's hub row also opens a version of the comic, so its
    title is that of this version.  The newest pair of each link is a running
    maximum over the comic's runs.
    """
    written = bf.insertions[COMIC.hub]
    out = bf.versions[COMIC.sat].where("_in").select(COMIC.key, RUN, F.col("load_ts").alias("_c"), "_first", letter_cost("safe_title").alias("_cost"))
    upto = Window.partitionBy(COMIC.key).orderBy(RUN).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for lk in LINKS_ALL:
        pairs = bf.insertions[lk.name].select(COMIC.key, RUN, F.struct("_c", F.col(lk.far.key).alias("_far")).alias("_pair"))
        runs = written.select(COMIC.key, RUN, F.lit(True).alias("_own")).unionByName(pairs, allowMissingColumns=True)
        newest = (runs.groupBy(COMIC.key, RUN).agg(F.max("_own").alias("_own"), F.max("_pair").alias("_pair"))
                  .select(COMIC.key, RUN, "_own", F.max("_pair").over(upto)["_far"].alias(f"_{lk.fact_col}")).where("_own").drop("_own"))
        newest = _if_in_hub(newest, bf.insertions[lk.far.hub], lk.far.key, f"_{lk.fact_col}", RUN)
        out = out.join(newest, [COMIC.key, RUN], "left")
    kind = F.when(F.col(RUN) == F.col("_first"), "insert").otherwise("update").alias("change_kind")
    return out.select(F.col(RUN).alias("run_id"), kind, *_fact_columns())


def row_histories(bf: Backfill) -> dict[str, DataFrame]:
    """Every row that each stored table ever held, with ``_from``, the run that wrote it, and ``_until``, the one that replaced it.

    ``_until`` is NULL for rows that are still there.  Hub and link rows count from their first run on, without
    ``load_ts``, the only column that later runs change.  A satellite version has one row while open and another once closed.
    """
    out: dict[str, DataFrame] = {}
    kept = F.lit(None).cast("bigint").alias("_until")

    def first_written(name: str, columns: Sequence[Column]) -> DataFrame:
        return _final(bf.insertions[name]).select(*columns, F.col("_first").alias("_from"), kept)

    for lk in LINKS_ALL:
        out[lk.name] = first_written(lk.name, _link_columns(lk))
    for e in ENTITIES:
        out[e.hub] = first_written(e.hub, _hub_columns(e))
        versions = bf.versions[e.sat]
        opened = versions.withColumns({"_to": open_end_timestamp(), "_from": F.col(RUN), "_until": F.col("_closed")})
        closed = versions.where("_closed is not null").withColumns({"_from": F.col("_closed"), "_until": kept})
        out[e.sat] = _sat_table(opened.unionByName(closed), e, "_from", "_until")
    for d in DIMENSIONS:
        # A run that writes a hub row also opens a version of its key, whose attributes the dimension takes.
        replaced = F.lead(RUN).over(Window.partitionBy(d.entity.key).orderBy(RUN))
        written = bf.versions[d.entity.sat].where("_in").withColumns({"_from": F.col(RUN), "_until": replaced})
        out[d.name] = _dimension_rows(written, d, "_from", "_until")
    replaced = F.lead("run_id").over(Window.partitionBy("comic_id").orderBy("run_id"))
    out[FACT] = fact_changes(bf).select(*FACT_COLUMNS, F.col("run_id").alias("_from"), replaced.alias("_until"))
    return out
