"""Surrogate keys: hub and link hash keys, and satellite version keys.

All keys are built from built-in Spark expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in for a NULL part of a hash key, so that NULL and '' hash differently.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"
# Separator between the parts of a hash key.
KEY_SEPARATOR = "-"
# Separator between the hub hash and the timestamp text of a version key.
VERSION_SEPARATOR = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(*parts: Column | str) -> Column:
    """Lowercase hex MD5 of the parts cast to text and joined by '-'.

    A NULL part becomes ``NULL_TOKEN``.  Order, case and white space all
    matter.  The separator is not escaped, so ('a-b', 'c') and ('a', 'b-c')
    collide; keep at most one free-text part per key.  Strings are hashed as
    their UTF-8 bytes.
    """
    if not parts:
        raise ValueError("hash_key needs at least one part")
    texts = [F.coalesce(_col(p).cast("string"), F.lit(NULL_TOKEN)) for p in parts]
    if len(texts) == 1:
        return F.md5(texts[0])
    return F.md5(F.concat_ws(KEY_SEPARATOR, *texts))


def timestamp_text(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' plus '.fraction' without trailing zeros when non-zero."""
    return _col(ts).cast("timestamp_ntz").cast("string")


def version_key(key: Column | str, updated_at: Column | str) -> Column:
    """Satellite row id: MD5 of the hub hash, '|' and the timestamp as text.

    A NULL part is written as ''.
    """
    return F.md5(
        F.concat(
            F.coalesce(_col(key).cast("string"), F.lit("")),
            F.lit(VERSION_SEPARATOR),
            F.coalesce(timestamp_text(updated_at), F.lit("")),
        )
    )
