"""Deterministic text-hash surrogate keys, reproducible in any SQL engine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL key part before hashing; other engines use the same marker.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def timestamp_text(ts) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` plus ``.fraction`` without trailing zeros when the fraction is non-zero."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts.cast("string")


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the parts' text joined by ``-``; a NULL part hashes as :data:`NULL_KEY_PART`."""
    parts = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(c.cast("string"), F.lit(NULL_KEY_PART)))
    return F.md5(F.concat_ws("-", *parts))
