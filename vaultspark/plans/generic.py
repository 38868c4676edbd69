"""The vault builders applied to other sources: events, line items, documents.

These show that hubs, links, latest-row-per-key, keyed upserts and the key
and cost functions are independent of the comic schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultspark.functions import LETTER_RATE, hash_key, letter_count, ntz_literal
from vaultspark.operators.incremental import incremental_upsert
from vaultspark.operators.latest import latest_per_key
from vaultspark.operators.select import filter_non_empty, filter_not_null
from vaultspark.operators.vault import build_hub, build_link

EVENTS_SOURCE = "events"
LINEITEM_SOURCE = "lineitem"


def events_user_hub(events: DataFrame) -> DataFrame:
    """One row per user: hash key, user id, source and last-seen event time."""
    rows = filter_not_null(events, ["user_id"]).select("user_id", F.col("ts").alias("load_ts"))
    return build_hub(rows, ["user_id"], "hsh_hub_user", EVENTS_SOURCE, {"user_id": F.col("user_id")})


def events_latest_per_user(events: DataFrame) -> DataFrame:
    """The newest event per user (NULL time newest; ties by type, value, props, id, descending)."""
    rows = filter_not_null(events, ["user_id"])
    return latest_per_key(rows, ["user_id"], "ts", tiebreak=["event_type", "value", "props", "event_id"])


def events_user_type_link(events: DataFrame) -> DataFrame:
    """One row per (user, event type) ever seen together."""
    rows = filter_non_empty(filter_not_null(events, ["user_id"]), ["event_type"])
    rows = rows.select("user_id", "event_type", F.col("ts").alias("load_ts"))
    return build_link(rows, [("user_id", "hsh_hub_user"), ("event_type", "hsh_hub_type")],
                      "hsh_lnk_user_type", EVENTS_SOURCE)


def lineitem_three_key_link(lineitem: DataFrame) -> DataFrame:
    """One row per (order, part, supplier) with hash keys and the last ship date."""
    keys = ["l_orderkey", "l_partkey", "l_suppkey"]
    rows = filter_not_null(lineitem, keys).select(*keys, F.col("l_shipdate").cast("timestamp_ntz").alias("load_ts"))
    return build_link(rows, [("l_orderkey", "hsh_hub_order"), ("l_partkey", "hsh_hub_part"),
                             ("l_suppkey", "hsh_hub_supplier")], "hsh_lnk", LINEITEM_SOURCE)


UPSERT_COLUMNS = ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_shipdate"]


def lineitem_keyed_upsert(lineitem: DataFrame, split: dt.datetime = dt.datetime(1996, 1, 1)) -> DataFrame:
    """Older line items as the target, newer ones as the delta, upserted by order key."""
    rows = lineitem.select(*UPSERT_COLUMNS)
    cut = ntz_literal(split)
    target = rows.where(F.col("l_shipdate") < cut)
    delta = rows.where(F.col("l_shipdate") >= cut)
    return incremental_upsert(target, delta, "l_orderkey")


def documents_hash_keys(documents: DataFrame) -> DataFrame:
    """Surrogate hash key of every document's text."""
    return documents.select("doc_id", hash_key(F.col("text")).alias("text_key"))


def documents_letter_cost(documents: DataFrame) -> DataFrame:
    """Letter cost (five units per ASCII letter) of every document's text."""
    cost = letter_count(F.col("text")).cast("bigint") * F.lit(LETTER_RATE)
    return documents.select("doc_id", cost.alias("letter_cost"))
