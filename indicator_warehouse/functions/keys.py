"""Deterministic surrogate keys.

Keys are pure functions of the natural key, so every run, every partitioning
and every table that needs a key computes the same value independently. That
lets the fact and overview tables be built by projection instead of by joining
back to the dimensions, and a rerun after a failure reproduces the tables
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key of the time-dimension row that stands for a missing reference date.
NULL_DATE_KEY = -1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(date: Column | str) -> Column:
    """yyyymmdd of a date as a 64-bit integer; NULL for a NULL date."""
    d = _col(date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def encode_natural_key(*parts: Column | str) -> Column:
    """Unambiguous text of a tuple: each part as '<length>:<text>' or '~' for
    NULL, joined with '|'. ('a', NULL) and (NULL, 'a') encode differently."""
    encoded = [
        F.coalesce(F.concat(F.length(_col(p)).cast("string"), F.lit(":"), _col(p)), F.lit("~"))
        for p in parts
    ]
    return F.concat_ws("|", *encoded)


def natural_key_id(*parts: Column | str) -> Column:
    """64-bit id of a tuple: the first 15 hex digits of the MD5 of its encoding.

    Works for NULL parts too (a dimension row may hold them); lookups that must
    not match NULL parts use :func:`lookup_id`.
    """
    return F.conv(F.substring(F.md5(encode_natural_key(*parts)), 1, 15), 16, 10).cast("bigint")


def lookup_id(*parts: Column | str) -> Column:
    """The id a plain-equality lookup of the tuple would find: NULL as soon as
    any part is NULL, since NULL never equals a dimension value."""
    any_null = F.lit(False)
    for p in parts:
        any_null = any_null | _col(p).isNull()
    return F.when(~any_null, natural_key_id(*parts))
