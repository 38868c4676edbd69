"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is named for the job it describes and reads the source tables
as views of the same name (``comic_feed``, ``load_runs``, ``api_payloads``,
``comic_versions``, ``events``, ``lineitem``, ``documents``).  The SQL is
written directly from the job's rules, independently of the Spark code, and
the tests compare the two.  Jobs whose result depends on the order of load
runs (the incremental replay) are tested against the run-by-run job instead.
"""

from __future__ import annotations

# Stand-in for a NULL hash-key part, and the record source of the comic feed.
_TOKEN = "'_dbt_utils_surrogate_key_null_'"
_SOURCE = "'comics_api'"
_OPEN = "TIMESTAMP '9999-12-31 00:00:00'"


def _part(x: str) -> str:
    return f"coalesce(CAST({x} AS VARCHAR), {_TOKEN})"


def _h(*parts: str) -> str:
    """Hash key of the given SQL expressions."""
    if len(parts) == 1:
        return f"md5({_part(parts[0])})"
    return "md5(concat_ws('-', " + ", ".join(_part(p) for p in parts) + "))"


def _last_seen(ts: str = "load_ts") -> str:
    return f"CASE WHEN bool_or({ts} IS NULL) THEN NULL ELSE max({ts}) END"


def _cost(text: str) -> str:
    return f"CAST(length(regexp_replace({text}, '[^A-Za-z]', '', 'g')) * 5 AS INTEGER)"


def _u(salt: str, key: str) -> str:
    return f"(('0x' || substr({_h(repr(salt), key)}, 1, 8))::BIGINT / 4294967296::DOUBLE)"


def _vkey(hsh: str, ts: str = "load_ts") -> str:
    return f"md5({hsh} || '|' || coalesce(CAST({ts} AS VARCHAR), ''))"


STG_DATA = ("SELECT num, day, month, year, title, safe_title, transcript, alt, link, news, img, load_ts "
            "FROM comic_feed")

_NEWEST_COMIC = """SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY num ORDER BY load_ts DESC NULLS FIRST, title DESC NULLS LAST,
    safe_title DESC NULLS LAST, transcript DESC NULLS LAST, alt DESC NULLS LAST) AS rn
  FROM comic_feed WHERE num IS NOT NULL) WHERE rn = 1"""

STG_SAT_COMIC = f"""SELECT {_h('num', _SOURCE)} AS hsh_hub_comic, title AS comic_title_txt,
  safe_title AS comic_safe_title_txt, transcript AS comic_transcript_txt, alt AS comic_alt_txt, load_ts
FROM ({_NEWEST_COMIC})"""

_DATE_ROWS = """(SELECT *, CAST(day AS INTEGER) AS d_nr, CAST(month AS INTEGER) AS m_nr,
  CAST(year AS INTEGER) AS y_nr,
  CAST(year AS INTEGER) * 10000 + CAST(month AS INTEGER) * 100 + CAST(day AS INTEGER) AS dates_id
  FROM comic_feed WHERE day IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL)"""

STG_SAT_DATES = f"""SELECT {_h('dates_id', _SOURCE)} AS hsh_hub_dates, d_nr AS dates_day_nr, m_nr AS dates_month_nr,
  y_nr AS dates_year_nr, {_last_seen()} AS load_ts
FROM {_DATE_ROWS} GROUP BY dates_id, d_nr, m_nr, y_nr"""


def _stg_text(col: str, hsh: str, out: str) -> str:
    return (f"SELECT {_h(col, _SOURCE)} AS {hsh}, {col} AS {out}, {_last_seen()} AS load_ts "
            f"FROM comic_feed WHERE {col} IS NOT NULL AND {col} <> '' GROUP BY {col}")


STG_SAT_IMAGES = _stg_text("img", "hsh_hub_images", "images_url")
STG_SAT_LINKS = _stg_text("link", "hsh_hub_links", "links_url")
STG_SAT_NEWS = _stg_text("news", "hsh_hub_news", "news_txt")

HUB_COMIC = f"""SELECT {_h('num', _SOURCE)} AS hsh_hub_comic, num AS comic_nr, {_SOURCE} AS source_nm,
  {_last_seen()} AS load_ts FROM comic_feed WHERE num IS NOT NULL GROUP BY num"""

HUB_DATES = f"""SELECT {_h('dates_id', _SOURCE)} AS hsh_hub_dates, dates_id, {_SOURCE} AS source_nm,
  {_last_seen()} AS load_ts FROM {_DATE_ROWS} GROUP BY dates_id"""


def _hub_text(col: str, hsh: str, bk: str) -> str:
    return (f"SELECT {_h(col, _SOURCE)} AS {hsh}, {_h(col)} AS {bk}, {_SOURCE} AS source_nm, "
            f"{_last_seen()} AS load_ts FROM comic_feed WHERE {col} IS NOT NULL AND {col} <> '' GROUP BY {col}")


HUB_IMAGES = _hub_text("img", "hsh_hub_images", "images_id")
HUB_LINKS = _hub_text("link", "hsh_hub_links", "links_id")
HUB_NEWS = _hub_text("news", "hsh_hub_news", "news_id")

LNK_COMIC_DATES = f"""SELECT {_h('num', 'dates_id', _SOURCE)} AS hsh_lnk_comic_dates, {_h('num', _SOURCE)} AS hsh_hub_comic,
  {_h('dates_id', _SOURCE)} AS hsh_hub_dates, {_last_seen()} AS load_ts
FROM {_DATE_ROWS} WHERE num IS NOT NULL GROUP BY num, dates_id"""


def _lnk_text(col: str, lnk: str, hsh: str) -> str:
    return (f"SELECT {_h('num', col, _SOURCE)} AS {lnk}, {_h('num', _SOURCE)} AS hsh_hub_comic, "
            f"{_h(col, _SOURCE)} AS {hsh}, {_last_seen()} AS load_ts FROM comic_feed "
            f"WHERE num IS NOT NULL AND {col} IS NOT NULL AND {col} <> '' GROUP BY num, {col}")


LNK_COMIC_IMAGES = _lnk_text("img", "hsh_lnk_comic_images", "hsh_hub_images")
LNK_COMIC_LINKS = _lnk_text("link", "hsh_lnk_comic_links", "hsh_hub_links")
LNK_COMIC_NEWS = _lnk_text("news", "hsh_lnk_comic_news", "hsh_hub_news")


def _sat(stage: str, hsh: str, ver: str, prefix: str) -> str:
    return (f"SELECT s.*, {_vkey(hsh)} AS {ver}, load_ts AS source_ts, load_ts AS {prefix}_valid_from_ts, "
            f"{_OPEN} AS {prefix}_valid_to_ts FROM ({stage}) s")


SAT_COMIC = _sat(STG_SAT_COMIC, "hsh_hub_comic", "hsh_sat_comic", "comic")
SAT_DATES = _sat(STG_SAT_DATES, "hsh_hub_dates", "hsh_sat_dates", "dates")
SAT_IMAGES = _sat(STG_SAT_IMAGES, "hsh_hub_images", "hsh_sat_images", "dates")
SAT_LINKS = _sat(STG_SAT_LINKS, "hsh_hub_links", "hsh_sat_links", "dates")
SAT_NEWS = _sat(STG_SAT_NEWS, "hsh_hub_news", "hsh_sat_news", "dates")

DIM_COMIC_DETAILS = f"""SELECT h.comic_nr AS comic_id, s.comic_title_txt AS title_txt, s.comic_safe_title_txt AS safe_title_txt,
  s.comic_transcript_txt AS transcript_txt, s.comic_alt_txt AS alt_txt, h.load_ts
FROM ({HUB_COMIC}) h LEFT JOIN ({STG_SAT_COMIC}) s USING (hsh_hub_comic)"""

DIM_DATES = f"""SELECT h.dates_id, s.dates_day_nr AS day_nr, s.dates_month_nr AS month_nr, s.dates_year_nr AS year_nr,
  make_date(s.dates_year_nr, s.dates_month_nr, s.dates_day_nr) AS full_dt, h.load_ts
FROM ({HUB_DATES}) h LEFT JOIN ({STG_SAT_DATES}) s USING (hsh_hub_dates)"""


def _dim_text(hub: str, stage: str, hsh: str, bk: str, text: str) -> str:
    return f"SELECT h.{bk}, s.{text}, h.load_ts FROM ({hub}) h LEFT JOIN ({stage}) s USING ({hsh})"


DIM_IMAGE_INFO = _dim_text(HUB_IMAGES, STG_SAT_IMAGES, "hsh_hub_images", "images_id", "images_url")
DIM_EXTERNAL_LINKS = _dim_text(HUB_LINKS, STG_SAT_LINKS, "hsh_hub_links", "links_id", "links_url")
DIM_NEWS_DATA = _dim_text(HUB_NEWS, STG_SAT_NEWS, "hsh_hub_news", "news_id", "news_txt")

_PAIRS = {
    "d": f"SELECT num, dates_id AS v, {_last_seen()} AS load_ts FROM {_DATE_ROWS} WHERE num IS NOT NULL GROUP BY num, dates_id",
    "i": f"SELECT num, img AS v, {_last_seen()} AS load_ts FROM comic_feed WHERE num IS NOT NULL AND img <> '' GROUP BY num, img",
    "l": f"SELECT num, link AS v, {_last_seen()} AS load_ts FROM comic_feed WHERE num IS NOT NULL AND link <> '' GROUP BY num, link",
    "n": f"SELECT num, news AS v, {_last_seen()} AS load_ts FROM comic_feed WHERE num IS NOT NULL AND news <> '' GROUP BY num, news",
}


def _newest(pairs: str) -> str:
    return (f"SELECT num, v FROM (SELECT *, row_number() OVER (PARTITION BY num ORDER BY load_ts DESC NULLS FIRST, "
            f"v DESC) AS rn FROM ({pairs})) WHERE rn = 1")


_FACT_SELECT = f"""SELECT hub.num AS comic_id, pd.v AS published_date_id,
  CASE WHEN pi.v IS NULL THEN NULL ELSE md5(pi.v) END AS images_id,
  CASE WHEN pl.v IS NULL THEN NULL ELSE md5(pl.v) END AS external_links_id,
  CASE WHEN pn.v IS NULL THEN NULL ELSE md5(pn.v) END AS news_id,
  {_cost('sat.safe_title')} AS creator_cost_amt,
  CAST(floor({_u('views', 'hub.num')} * 10000) AS DOUBLE) AS comic_views_nr,
  CAST({_u('score', 'hub.num')} * 9 + 1 AS DECIMAL(3, 1)) AS customer_review_score,
  hub.load_ts"""

_HUB_NUM = f"SELECT num, {_last_seen()} AS load_ts FROM comic_feed WHERE num IS NOT NULL GROUP BY num"

FACT_COMIC = f"""{_FACT_SELECT}
FROM ({_HUB_NUM}) hub
LEFT JOIN ({_NEWEST_COMIC}) sat USING (num)
LEFT JOIN ({_newest(_PAIRS['d'])}) pd USING (num)
LEFT JOIN ({_newest(_PAIRS['i'])}) pi USING (num)
LEFT JOIN ({_newest(_PAIRS['l'])}) pl USING (num)
LEFT JOIN ({_newest(_PAIRS['n'])}) pn USING (num)"""

FACT_COMIC_ALL_VERSIONS = f"""{_FACT_SELECT}
FROM ({_HUB_NUM}) hub
LEFT JOIN ({_NEWEST_COMIC}) sat USING (num)
LEFT JOIN ({_PAIRS['d']}) pd USING (num)
LEFT JOIN ({_PAIRS['i']}) pi USING (num)
LEFT JOIN ({_PAIRS['l']}) pl USING (num)
LEFT JOIN ({_PAIRS['n']}) pn USING (num)"""

FACT_FANOUT_KEYS = f"""SELECT comic_id, count(*) AS row_count FROM ({FACT_COMIC_ALL_VERSIONS})
GROUP BY comic_id HAVING count(*) > 1"""

_TABLES = {
    "hub_comic": HUB_COMIC, "hub_dates": HUB_DATES, "hub_images": HUB_IMAGES, "hub_links": HUB_LINKS,
    "hub_news": HUB_NEWS, "lnk_comic_dates": LNK_COMIC_DATES, "lnk_comic_images": LNK_COMIC_IMAGES,
    "lnk_comic_links": LNK_COMIC_LINKS, "lnk_comic_news": LNK_COMIC_NEWS, "sat_comic": SAT_COMIC,
    "sat_dates": SAT_DATES, "sat_images": SAT_IMAGES, "sat_links": SAT_LINKS, "sat_news": SAT_NEWS,
    "dim_comic_details": DIM_COMIC_DETAILS, "dim_dates": DIM_DATES, "dim_image_info": DIM_IMAGE_INFO,
    "dim_external_links": DIM_EXTERNAL_LINKS, "dim_news_data": DIM_NEWS_DATA, "fact_comic": FACT_COMIC,
}

LOAD_WAREHOUSE_FULL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_nm, count(*) AS row_count FROM ({sql})" for name, sql in _TABLES.items())

# -- audits of the feed --------------------------------------------------------------------

_VALID_DATE = """(regexp_full_match(year, '[0-9]+') AND regexp_full_match(month, '[0-9]+')
  AND regexp_full_match(day, '[0-9]+') AND TRY_CAST(year AS BIGINT) BETWEEN 1 AND 9999
  AND TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(year AS BIGINT), TRY_CAST(month AS BIGINT),
                      TRY_CAST(day AS BIGINT)) AS DATE) IS NOT NULL)"""

VALIDATE_FEED = f"""SELECT 'num_null' AS rule_nm, count(*) FILTER (WHERE num IS NULL) AS failed_rows FROM comic_feed
UNION ALL SELECT 'load_ts_null', count(*) FILTER (WHERE load_ts IS NULL) FROM comic_feed
UNION ALL SELECT 'date_part_null', count(*) FILTER (WHERE day IS NULL OR month IS NULL OR year IS NULL) FROM comic_feed
UNION ALL SELECT 'date_invalid', count(*) FILTER (WHERE day IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL
  AND NOT coalesce({_VALID_DATE}, false)) FROM comic_feed
UNION ALL SELECT 'safe_title_null', count(*) FILTER (WHERE safe_title IS NULL) FROM comic_feed
UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM comic_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM comic_feed))
UNION ALL SELECT 'same_time_conflict', coalesce(sum(n), 0) FROM (
  SELECT num, load_ts, sum(c) AS n, count(*) AS payloads FROM (
    SELECT num, load_ts, day, month, year, title, safe_title, transcript, alt, link, news, img, count(*) AS c
    FROM comic_feed WHERE num IS NOT NULL AND load_ts IS NOT NULL GROUP BY ALL)
  GROUP BY num, load_ts) WHERE payloads > 1"""

FEED_EXACT_REPEATS = """SELECT num, day, month, year, title, safe_title, transcript, alt, link, news, img, load_ts, run_id,
  count(*) AS copies FROM comic_feed GROUP BY ALL HAVING count(*) > 1"""

LATE_ROWS = """WITH per_run AS (SELECT run_id, max(load_ts) AS mx FROM comic_feed GROUP BY run_id),
marks AS (SELECT run_id, coalesce(max(mx) OVER (ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
  TIMESTAMP '1900-01-01 00:00:00') AS hwm_ts FROM per_run)
SELECT f.num, f.run_id, f.load_ts, m.hwm_ts, (epoch_us(m.hwm_ts) - epoch_us(f.load_ts)) // 1000000 AS lag_seconds
FROM comic_feed f JOIN marks m USING (run_id) WHERE f.load_ts IS NOT NULL AND f.load_ts <= m.hwm_ts"""

RUN_DELIVERY_SUMMARY = """SELECT r.run_id, r.state, coalesce(a.rows_landed, 0) AS rows_landed, coalesce(a.comics, 0) AS comics,
  coalesce(n.new_comics, 0) AS new_comics, coalesce(a.null_num_rows, 0) AS null_num_rows,
  coalesce(a.null_load_ts_rows, 0) AS null_load_ts_rows
FROM load_runs r
LEFT JOIN (SELECT run_id, count(*) AS rows_landed, count(DISTINCT num) AS comics,
  count(*) FILTER (WHERE num IS NULL) AS null_num_rows, count(*) FILTER (WHERE load_ts IS NULL) AS null_load_ts_rows
  FROM comic_feed GROUP BY run_id) a USING (run_id)
LEFT JOIN (SELECT first_run AS run_id, count(*) AS new_comics FROM (
  SELECT num, min(run_id) AS first_run FROM comic_feed WHERE num IS NOT NULL GROUP BY num) GROUP BY first_run) n
USING (run_id)"""

API_FETCH_SUMMARY = """WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM api_payloads)
SELECT r.run_id, coalesce(a.fetches, 0) AS fetches, coalesce(a.ok_fetches, 0) AS ok_fetches,
  coalesce(a.not_found_fetches, 0) AS not_found_fetches, coalesce(a.server_error_fetches, 0) AS server_error_fetches,
  coalesce(a.urls, 0) AS urls
FROM load_runs r LEFT JOIN (SELECT run_id, count(*) AS fetches, count(*) FILTER (WHERE http_status = 200) AS ok_fetches,
  count(*) FILTER (WHERE http_status = 404) AS not_found_fetches,
  count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS server_error_fetches, count(DISTINCT url) AS urls
  FROM f GROUP BY run_id) a USING (run_id)"""

FEED_HIGH_WATER_MARK = """SELECT coalesce(max(load_ts), TIMESTAMP '1900-01-01 00:00:00') AS hwm_ts, count(*) AS feed_rows
FROM comic_feed"""

_PAYLOAD7 = ["title", "safe_title", "transcript", "alt", "link", "news", "img"]

COMIC_CHANGE_LOG = f"""WITH d AS (SELECT DISTINCT num, load_ts, {', '.join(_PAYLOAD7)} FROM comic_feed
  WHERE num IS NOT NULL AND load_ts IS NOT NULL),
s AS (SELECT *, lag(load_ts) OVER w AS prev_load_ts, {', '.join(f'lag({c}) OVER w AS p_{c}' for c in _PAYLOAD7)},
  row_number() OVER w AS rn FROM d
  WINDOW w AS (PARTITION BY num ORDER BY load_ts, {', '.join(f'{c} ASC NULLS FIRST' for c in _PAYLOAD7)})),
c AS (SELECT num, load_ts, prev_load_ts, rn, concat_ws(',', {', '.join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in _PAYLOAD7)}) AS changed_cols FROM s)
SELECT num, load_ts, prev_load_ts, changed_cols FROM c WHERE rn > 1 AND changed_cols <> ''"""

MOST_REVISED_COMICS = """WITH p AS (SELECT num, count(*) AS n FROM comic_feed WHERE num IS NOT NULL
  GROUP BY num, day, month, year, title, safe_title, transcript, alt, link, news, img),
c AS (SELECT num, count(*) AS payloads, sum(n) AS deliveries FROM p GROUP BY num)
SELECT row_number() OVER (ORDER BY payloads DESC, deliveries DESC, num ASC) AS rank, num, payloads, deliveries
FROM c QUALIFY rank <= 20"""

FEED_KEY_SKEW = """WITH g AS (SELECT num, count(*) AS rows FROM comic_feed GROUP BY num)
SELECT row_number() OVER (ORDER BY rows DESC, num ASC NULLS LAST) AS rank, num, rows,
  rows / (SELECT count(*) FROM comic_feed)::DOUBLE AS share FROM g QUALIFY rank <= 10"""

HUB_KEY_CHECKS_GENERIC = """SELECT 'unique' AS check_nm, num, count(*) AS occurrences FROM comic_feed
WHERE num IS NOT NULL GROUP BY num HAVING count(*) > 1
UNION ALL SELECT 'not_null', NULL, count(*) FROM comic_feed WHERE num IS NULL HAVING count(*) > 0"""

# -- the legacy satellite export -----------------------------------------------------------

_VERSIONS = "(SELECT DISTINCT ON (comic_nr, valid_from_ts) * FROM comic_versions)"

COMIC_VERSIONS_OPEN_CONFLICTS = f"""SELECT comic_nr, count(*) AS open_versions, max(valid_from_ts) AS latest_open_from_ts
FROM {_VERSIONS} WHERE valid_to_ts = {_OPEN} GROUP BY comic_nr HAVING count(*) >= 2"""

COMIC_VERSIONS_OVERLAPS = f"""SELECT a.comic_nr, a.valid_from_ts AS first_from_ts, a.valid_to_ts AS first_to_ts,
  b.valid_from_ts AS second_from_ts
FROM {_VERSIONS} a JOIN {_VERSIONS} b ON a.comic_nr = b.comic_nr
  AND a.valid_from_ts < b.valid_from_ts AND a.valid_to_ts > b.valid_from_ts"""

REPAIR_COMIC_VERSIONS = f"""SELECT comic_nr, title, safe_title, transcript, alt, load_ts, valid_from_ts,
  coalesce(lead(valid_from_ts) OVER (PARTITION BY comic_nr ORDER BY valid_from_ts), {_OPEN}) AS valid_to_ts
FROM {_VERSIONS}"""

MERGE_FEED_INTO_COMIC_VERSIONS = f"""WITH r AS ({REPAIR_COMIC_VERSIONS}),
s AS (SELECT num, title, safe_title, transcript, alt, load_ts FROM ({_NEWEST_COMIC})),
o AS (SELECT comic_nr, valid_from_ts FROM r WHERE valid_to_ts = {_OPEN})
SELECT r.comic_nr, r.title, r.safe_title, r.transcript, r.alt, r.load_ts, r.valid_from_ts,
  CASE WHEN r.valid_to_ts = {_OPEN} AND s.load_ts > r.valid_from_ts THEN s.load_ts ELSE r.valid_to_ts END AS valid_to_ts
FROM r LEFT JOIN s ON s.num = r.comic_nr
UNION ALL
SELECT s.num, s.title, s.safe_title, s.transcript, s.alt, s.load_ts, s.load_ts, {_OPEN}
FROM s LEFT JOIN o ON o.comic_nr = s.num WHERE o.comic_nr IS NULL OR s.load_ts > o.valid_from_ts"""

# -- reports over the star schema ----------------------------------------------------------

COST_BY_PUBLICATION_YEAR = f"""SELECT d.year_nr, count(*) AS comics, sum(f.creator_cost_amt) AS total_cost_amt,
  avg(CAST(f.customer_review_score AS DOUBLE)) AS avg_review_score
FROM ({FACT_COMIC}) f LEFT JOIN ({DIM_DATES}) d ON f.published_date_id = d.dates_id GROUP BY d.year_nr"""

VIEWS_BY_MONTH = f"""SELECT d.year_nr, d.month_nr, count(*) AS comics, sum(f.comic_views_nr) AS total_views,
  avg(CAST(f.customer_review_score AS DOUBLE)) AS avg_review_score
FROM ({FACT_COMIC}) f JOIN ({DIM_DATES}) d ON f.published_date_id = d.dates_id GROUP BY d.year_nr, d.month_nr"""

TOP_VIEWED_COMICS = f"""SELECT row_number() OVER (ORDER BY f.comic_views_nr DESC, f.comic_id ASC) AS rank, f.comic_id,
  c.safe_title_txt, f.comic_views_nr
FROM ({FACT_COMIC}) f LEFT JOIN ({DIM_COMIC_DETAILS}) c USING (comic_id) QUALIFY rank <= 10"""

NEWS_REACH = f"""SELECT d.news_id, d.news_txt,
  (SELECT count(*) FROM ({LNK_COMIC_NEWS}) l JOIN ({HUB_NEWS}) h USING (hsh_hub_news) WHERE h.news_id = d.news_id) AS comics,
  (SELECT count(*) FROM ({FACT_COMIC}) f WHERE f.news_id = d.news_id) AS current_comics
FROM ({DIM_NEWS_DATA}) d"""

EXTERNAL_LINK_REACH = f"""SELECT d.links_id, d.links_url,
  (SELECT count(*) FROM ({LNK_COMIC_LINKS}) l JOIN ({HUB_LINKS}) h USING (hsh_hub_links) WHERE h.links_id = d.links_id) AS comics,
  (SELECT count(*) FROM ({FACT_COMIC}) f WHERE f.external_links_id = d.links_id) AS current_comics
FROM ({DIM_EXTERNAL_LINKS}) d"""

BUSIEST_PUBLICATION_DATES = f"""WITH c AS (SELECT published_date_id AS dates_id, count(*) AS comics FROM ({FACT_COMIC})
  WHERE published_date_id IS NOT NULL GROUP BY published_date_id)
SELECT row_number() OVER (ORDER BY c.comics DESC, c.dates_id ASC) AS rank, c.dates_id, d.full_dt, c.comics
FROM c LEFT JOIN ({DIM_DATES}) d USING (dates_id) QUALIFY rank <= 20"""

TRANSCRIPT_COVERAGE_BY_YEAR = f"""SELECT d.year_nr, count(*) AS comics,
  count(*) FILTER (WHERE c.transcript_txt IS NOT NULL AND c.transcript_txt <> '') AS with_transcript,
  (count(*) FILTER (WHERE c.transcript_txt IS NOT NULL AND c.transcript_txt <> ''))::DOUBLE / count(*) AS share
FROM ({FACT_COMIC}) f LEFT JOIN ({DIM_DATES}) d ON f.published_date_id = d.dates_id
LEFT JOIN ({DIM_COMIC_DETAILS}) c USING (comic_id) GROUP BY d.year_nr"""

COMIC_COST_SUMMARY = f"""SELECT count(*) AS comics, coalesce(sum({_cost('safe_title_txt')}), 0) AS total_cost_amt,
  count(*) FILTER (WHERE safe_title_txt IS NULL) AS comics_without_title FROM ({DIM_COMIC_DETAILS})"""

FACT_KEY_COVERAGE = f"""WITH f AS ({FACT_COMIC})
SELECT 'published_date_id' AS key_nm, count(*) AS fact_rows, count(published_date_id) AS with_key,
  count(published_date_id)::DOUBLE / count(*) AS share FROM f
UNION ALL SELECT 'images_id', count(*), count(images_id), count(images_id)::DOUBLE / count(*) FROM f
UNION ALL SELECT 'external_links_id', count(*), count(external_links_id), count(external_links_id)::DOUBLE / count(*) FROM f
UNION ALL SELECT 'news_id', count(*), count(news_id), count(news_id)::DOUBLE / count(*) FROM f"""

# -- other sources ----------------------------------------------------------------------------

EVENTS_USER_HUB = f"""SELECT {_h('user_id', "'events'")} AS hsh_hub_user, user_id, 'events' AS source_nm,
  {_last_seen('ts')} AS load_ts FROM events WHERE user_id IS NOT NULL GROUP BY user_id"""

EVENTS_LATEST_PER_USER = """SELECT event_id, ts, user_id, event_type, value, props FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS FIRST, event_type DESC NULLS LAST,
    value DESC NULLS LAST, props DESC NULLS LAST, event_id DESC NULLS LAST) AS rn
  FROM events WHERE user_id IS NOT NULL) WHERE rn = 1"""

EVENTS_USER_TYPE_LINK = f"""SELECT {_h('user_id', 'event_type', "'events'")} AS hsh_lnk_user_type,
  {_h('user_id', "'events'")} AS hsh_hub_user, {_h('event_type', "'events'")} AS hsh_hub_type,
  {_last_seen('ts')} AS load_ts
FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND event_type <> '' GROUP BY user_id, event_type"""

LINEITEM_THREE_KEY_LINK = f"""SELECT {_h('l_orderkey', 'l_partkey', 'l_suppkey', "'lineitem'")} AS hsh_lnk,
  {_h('l_orderkey', "'lineitem'")} AS hsh_hub_order, {_h('l_partkey', "'lineitem'")} AS hsh_hub_part,
  {_h('l_suppkey', "'lineitem'")} AS hsh_hub_supplier, {_last_seen('l_shipdate')} AS load_ts
FROM lineitem WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL AND l_suppkey IS NOT NULL
GROUP BY l_orderkey, l_partkey, l_suppkey"""

LINEITEM_KEYED_UPSERT = """WITH t AS (SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_shipdate
  FROM lineitem WHERE l_shipdate < TIMESTAMP '1996-01-01'),
d AS (SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_shipdate
  FROM lineitem WHERE l_shipdate >= TIMESTAMP '1996-01-01')
SELECT * FROM t WHERE l_orderkey NOT IN (SELECT l_orderkey FROM d) UNION ALL SELECT * FROM d"""

DOCUMENTS_HASH_KEYS = f"SELECT doc_id, {_h('text')} AS text_key FROM documents"

DOCUMENTS_LETTER_COST = ("SELECT doc_id, CAST(length(regexp_replace(text, '[^A-Za-z]', '', 'g')) AS BIGINT) * 5 "
                         "AS letter_cost FROM documents")

# -- landing API responses -------------------------------------------------------------------

_FETCHES = f"""WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM api_payloads),
p AS (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS body_type FROM f),
n AS (SELECT *,
  CASE WHEN body_type = 'OBJECT' THEN json_type(json_extract(body, '$.num')) END AS num_type,
  CASE WHEN body_type = 'OBJECT' THEN CAST(json_extract(body, '$.num') AS VARCHAR) END AS num_raw,
  CASE WHEN body_type = 'OBJECT' THEN json_extract_string(body, '$.num') END AS num_text FROM p),
v AS (SELECT *, CASE
  WHEN num_type IN ('BIGINT', 'UBIGINT') AND regexp_full_match(num_raw, '-?[0-9]+') THEN TRY_CAST(num_raw AS BIGINT)
  WHEN num_type = 'VARCHAR' AND regexp_full_match(num_text, '[0-9]+') THEN TRY_CAST(num_text AS BIGINT) END AS num_value
  FROM n),
c AS (SELECT *, CASE WHEN http_status <> 200 THEN 'http_status'
  WHEN body IS NULL OR body = '' THEN 'empty_body'
  WHEN body_type IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
  WHEN num_value IS NULL OR num_value NOT BETWEEN -2147483648 AND 2147483647 THEN 'no_num' END AS reason FROM v)"""

LAND_API_PAYLOADS = f"""{_FETCHES}
SELECT fetch_id, run_id, CAST(num_value AS INTEGER) AS num,
  {', '.join(f"json_extract_string(body, '$.{k}') AS {k}" for k in ['day', 'month', 'year', 'title', 'safe_title', 'transcript', 'alt', 'link', 'news', 'img'])},
  fetched_at AS load_ts
FROM c WHERE reason IS NULL"""

QUARANTINE_API_PAYLOADS = f"""{_FETCHES}
SELECT fetch_id, run_id, url, http_status, reason FROM c WHERE reason IS NOT NULL"""

STREAM_LAND_API_PAYLOADS = LAND_API_PAYLOADS

# Every job with a reference query, by job name.
REFERENCE_SQL: dict[str, str] = {
    "stg_data": STG_DATA,
    "stg_sat_comic": STG_SAT_COMIC,
    "stg_sat_dates": STG_SAT_DATES,
    "stg_sat_images": STG_SAT_IMAGES,
    "stg_sat_links": STG_SAT_LINKS,
    "stg_sat_news": STG_SAT_NEWS,
    **_TABLES,
    "fact_comic_all_versions": FACT_COMIC_ALL_VERSIONS,
    "fact_fanout_keys": FACT_FANOUT_KEYS,
    "load_warehouse_full": LOAD_WAREHOUSE_FULL,
    "validate_feed": VALIDATE_FEED,
    "feed_exact_repeats": FEED_EXACT_REPEATS,
    "late_rows": LATE_ROWS,
    "run_delivery_summary": RUN_DELIVERY_SUMMARY,
    "api_fetch_summary": API_FETCH_SUMMARY,
    "feed_high_water_mark": FEED_HIGH_WATER_MARK,
    "comic_change_log": COMIC_CHANGE_LOG,
    "most_revised_comics": MOST_REVISED_COMICS,
    "feed_key_skew": FEED_KEY_SKEW,
    "hub_key_checks_generic": HUB_KEY_CHECKS_GENERIC,
    "comic_versions_open_conflicts": COMIC_VERSIONS_OPEN_CONFLICTS,
    "comic_versions_overlaps": COMIC_VERSIONS_OVERLAPS,
    "repair_comic_versions": REPAIR_COMIC_VERSIONS,
    "merge_feed_into_comic_versions": MERGE_FEED_INTO_COMIC_VERSIONS,
    "cost_by_publication_year": COST_BY_PUBLICATION_YEAR,
    "views_by_month": VIEWS_BY_MONTH,
    "top_viewed_comics": TOP_VIEWED_COMICS,
    "news_reach": NEWS_REACH,
    "external_link_reach": EXTERNAL_LINK_REACH,
    "busiest_publication_dates": BUSIEST_PUBLICATION_DATES,
    "transcript_coverage_by_year": TRANSCRIPT_COVERAGE_BY_YEAR,
    "comic_cost_summary": COMIC_COST_SUMMARY,
    "fact_key_coverage": FACT_KEY_COVERAGE,
    "events_user_hub": EVENTS_USER_HUB,
    "events_latest_per_user": EVENTS_LATEST_PER_USER,
    "events_user_type_link": EVENTS_USER_TYPE_LINK,
    "lineitem_three_key_link": LINEITEM_THREE_KEY_LINK,
    "lineitem_keyed_upsert": LINEITEM_KEYED_UPSERT,
    "documents_hash_keys": DOCUMENTS_HASH_KEYS,
    "documents_letter_cost": DOCUMENTS_LETTER_COST,
    "land_api_payloads": LAND_API_PAYLOADS,
    "stream_land_api_payloads": STREAM_LAND_API_PAYLOADS,
}
