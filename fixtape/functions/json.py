"""Checks on JSON response bodies, evaluated in the JVM with Spark's variant parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_END = "end of body"


def parse_json(body: Column) -> Column:
    """The body as a variant; null unless the whole of it is one JSON value.

    Spark's parser stops after the first value and ignores what follows. The body is
    therefore parsed as the first of two array elements: only if nothing but one value
    stands before the comma is the second element the marker.
    """
    both = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]'))), "$", "array<variant>")
    return F.when((F.size(both) == 2) & (F.try_variant_get(F.get(both, 1), "$", "string") == _END), F.get(both, 0))


def is_json(body: Column) -> Column:
    """True when ``body`` is non-null and parses completely as JSON."""
    return F.coalesce(parse_json(body).isNotNull(), F.lit(False))


def starts_object(body: Column) -> Column:
    """First non-blank character is ``{`` (an object, when the body is valid JSON)."""
    return F.coalesce(body.rlike(r"\A\s*\{"), F.lit(False))


def starts_array(body: Column) -> Column:
    """First non-blank character is ``[`` (an array, when the body is valid JSON)."""
    return F.coalesce(body.rlike(r"\A\s*\["), F.lit(False))


def has_code_member(body: Column) -> Column:
    """True when ``body`` is a JSON object with a top-level ``code`` member."""
    member = F.try_variant_get(parse_json(body), "$.code", "variant")
    return F.coalesce(starts_object(body) & member.isNotNull(), F.lit(False))
