"""Scalar column functions: date parts, open-ended validity, measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultspark.functions.keys import hash_key

# End of validity of a version that is still current.
OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)
# High-water mark of a table with no load time at all.
FLOOR_TS = dt.datetime(1900, 1, 1, 0, 0, 0)
# Cost of one ASCII letter of a safe title.
LETTER_RATE = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal with exactly this wall-clock time.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def open_end_timestamp() -> Column:
    """The 9999-12-31 00:00:00 end that marks the current version."""
    return ntz_literal(OPEN_END)


def floor_timestamp() -> Column:
    """1900-01-01 00:00:00, the mark of an empty table."""
    return ntz_literal(FLOOR_TS)


def is_digits(c: Column | str) -> Column:
    """Whether a text is one or more ASCII digits and nothing else."""
    return _col(c).rlike(r"\A[0-9]+\z")


def parse_int(c: Column | str) -> Column:
    """Text of ASCII digits to INT; NULL stays NULL and any other text makes the job fail."""
    text = _col(c)
    bad = F.raise_error(F.concat(F.lit("not a text of digits: "), text)).cast("int")
    return F.when(text.isNull() | is_digits(text), text.cast("int")).otherwise(bad)


def date_key(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """year*10000 + month*100 + day over integers, with no calendar check."""
    return _col(year) * 10000 + _col(month) * 100 + _col(day)


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Calendar date; a NULL part gives NULL and an impossible date raises (ANSI)."""
    return F.make_date(_col(year), _col(month), _col(day))


def letter_count(text: Column | str) -> Column:
    """Number of ASCII letters A-Z and a-z; NULL stays NULL."""
    return F.length(F.regexp_replace(_col(text), "[^A-Za-z]", ""))


def letter_cost(text: Column | str, rate: int = LETTER_RATE) -> Column:
    """``rate`` units per ASCII letter of the text; NULL gives NULL, '' gives 0."""
    return (letter_count(text) * F.lit(rate)).cast("int")


def hash_uniform(salt: str, key: Column | str) -> Column:
    """A repeatable draw in [0, 1): first 8 hex digits of H(salt, key) over 2^32."""
    h = hash_key(F.lit(salt), _col(key))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def random_views(u: Column) -> Column:
    """floor(u * 10000): a whole number 0-9999, typed double."""
    return F.floor(u * F.lit(10000.0)).cast("double")


def random_score(u: Column) -> Column:
    """u * 9 + 1 rounded half up to one decimal: 1.0 to 10.0."""
    return (u * F.lit(9.0) + F.lit(1.0)).cast("decimal(3,1)")
