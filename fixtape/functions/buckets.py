"""Time buckets for bars, aligned to the UTC epoch.

Intervals are written ``<n>s``, ``<n>m``, ``<n>h``, ``<n>d``, ``1w`` (weeks starting
Monday) or ``1M`` (calendar months). Buckets are half-open ``[start, next start)``.
Fixed-length buckets are computed from epoch microseconds, so they do not depend on
the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_MICROS = {"s": 1_000_000, "m": 60_000_000, "h": 3_600_000_000, "d": 86_400_000_000}
_WEEK_MICROS = 7 * 86_400_000_000
# 1970-01-05, the first Monday after the epoch, is 4 days after it.
_MONDAY_OFFSET_MICROS = 4 * 86_400_000_000
_FORM = re.compile(r"^([1-9][0-9]*)([smhd])$")


def interval_micros(interval: str) -> int | None:
    """Length of a fixed interval in microseconds; None for calendar months."""
    if interval == "1w":
        return _WEEK_MICROS
    if interval == "1M":
        return None
    m = _FORM.match(interval)
    if not m:
        raise ValueError(f"unsupported bar interval {interval!r}")
    return int(m.group(1)) * _UNIT_MICROS[m.group(2)]


def bucket_start(ts: Column, interval: str) -> Column:
    """Start of the bucket holding ``ts``."""
    if interval == "1M":
        return F.make_timestamp(F.year(ts), F.month(ts), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    step = interval_micros(interval)
    offset = _MONDAY_OFFSET_MICROS if interval == "1w" else 0
    us = F.unix_micros(ts) - F.lit(offset)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)) + F.lit(offset))


def bucket_index(ts: Column, interval: str) -> Column:
    """Integer number of the bucket holding ``ts`` (consecutive buckets differ by 1)."""
    if interval == "1M":
        return F.year(ts) * 12 + F.month(ts) - 1
    step = interval_micros(interval)
    offset = _MONDAY_OFFSET_MICROS if interval == "1w" else 0
    us = F.unix_micros(ts) - F.lit(offset)
    # us - pmod(us, step) is an exact multiple of step, so the quotient is exact.
    return ((us - F.pmod(us, F.lit(step))) / F.lit(step)).cast("long")


def index_start(index: Column, interval: str) -> Column:
    """Inverse of :func:`bucket_index`."""
    if interval == "1M":
        return F.make_timestamp(F.floor(index / 12).cast("int"), (F.pmod(index, F.lit(12)) + 1).cast("int"),
                                F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    step = interval_micros(interval)
    offset = _MONDAY_OFFSET_MICROS if interval == "1w" else 0
    return F.timestamp_micros(index * F.lit(step) + F.lit(offset))
