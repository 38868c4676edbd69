"""Column functions: keys, date parts and measures."""

from vaultspark.functions.keys import NULL_TOKEN, hash_key, timestamp_text, version_key
from vaultspark.functions.values import (
    FLOOR_TS,
    LETTER_RATE,
    OPEN_END,
    date_from_parts,
    date_key,
    floor_timestamp,
    hash_uniform,
    letter_cost,
    letter_count,
    ntz_literal,
    open_end_timestamp,
    is_digits,
    parse_int,
    random_score,
    random_views,
)

__all__ = [
    "FLOOR_TS",
    "LETTER_RATE",
    "NULL_TOKEN",
    "OPEN_END",
    "date_from_parts",
    "date_key",
    "floor_timestamp",
    "hash_key",
    "hash_uniform",
    "letter_cost",
    "letter_count",
    "ntz_literal",
    "open_end_timestamp",
    "is_digits",
    "parse_int",
    "random_score",
    "random_views",
    "timestamp_text",
    "version_key",
]
