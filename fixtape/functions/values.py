"""Strict conversions of text fields into typed values.

Spark's own casts trim surrounding spaces; FIX and exchange fields are taken as
written, so a value converts only when its whole text has the expected form.
Anything else, including out-of-range numbers, becomes null instead of failing
the job (ANSI mode stays on for everything else).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE = T.DecimalType(18, 8)

# Whole-text forms accepted for integers, decimals and FIX UTC timestamps.
INTEGER_FORM = r"\A[+-]?[0-9]+\z"
DECIMAL_FORM = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
FIX_TIME_FORM = r"\A[0-9]{8}-[0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,6})?\z"


def digest(value: Column) -> Column:
    """The SHA-256 of a text or binary value: 32 bytes that stand for it in a shuffle."""
    return F.unhex(F.sha2(value, 256))


def to_bigint(text: Column) -> Column:
    """Text of an integer as BIGINT; null when not an untrimmed integer or too large."""
    return F.when(text.rlike(INTEGER_FORM), text.try_cast(T.LongType()))


def to_decimal(text: Column, dtype: T.DecimalType = PRICE) -> Column:
    """Text of a plain decimal number as ``dtype``; null when unreadable or out of range."""
    return F.when(text.rlike(DECIMAL_FORM), text.try_cast(dtype))


def fix_time(text: Column) -> Column:
    """FIX UTCTimestamp ``yyyyMMdd-HH:mm:ss[.f{1,6}]`` as a TIMESTAMP in UTC.

    The date and time parts are handed to ``try_make_timestamp`` with an explicit UTC
    zone, so the result does not depend on the session time zone. Impossible dates
    and times give null, and so does a leap second (60).
    """
    seconds = F.substring(text, 16, 9).try_cast(T.DecimalType(8, 6))
    parts = [F.substring(text, start, length).cast("int")
             for start, length in ((1, 4), (5, 2), (7, 2), (10, 2), (13, 2))]
    return F.when(
        text.rlike(FIX_TIME_FORM),
        F.try_make_timestamp(*parts, seconds, F.lit("UTC")),
    )
