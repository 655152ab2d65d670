"""Column expressions that parse FIX tag=value messages.

A FIX line is split on SOH (U+0001) only. A token is an accepted field when it has
the form ``tag=value`` under Java ``String.split("=")`` rules: trailing ``=`` are
ignored, the remaining text must split into exactly two parts and the value part
must be non-empty. That is the regular expression ``[^=]*=[^=]+=*`` over the whole
token. The tag is the text before the first ``=``, the value the text up to the
second. Nothing is trimmed, so a logger prefix stays glued to the first tag and an
empty tag is kept. When a tag repeats, the last accepted occurrence wins.

Every helper returns a Spark ``Column`` built from built-in functions, so parsing
runs in the JVM next to the scan and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SOH = "\u0001"
ACCEPTED_FIELD = r"\A[^=]*=[^=]+=*\z"
# The same acceptance rule applied to a whole line at once: a token starts at the
# line start or after SOH, has a tag without '=', one '=', a non-empty value without
# '=', any trailing '=', and ends at SOH or the line end. Group 1 is the tag, group
# 2 the value. One native regex pass replaces a split plus per-token tests.
LINE_FIELD = r"(?:\A|(?<=\x01))([^=\x01]*)=([^=\x01]+)=*(?=\x01|\z)"

# Tags used by the jobs (FIX 4.4 numbering).
MSG_TYPE = "35"
SEQ_NUM = "34"
SENDING_TIME = "52"
SENDER = "49"
TARGET = "56"
POSS_DUP = "43"
SYMBOL = "55"
ENTRY_ACTION = "279"
ENTRY_TYPE = "269"
ENTRY_PRICE = "270"
ENTRY_SIZE = "271"
ENTRY_TIME = "273"


def tokens(value: Column) -> Column:
    """All SOH-separated tokens of a line, empty ones and trailing ones included."""
    return F.split(value, SOH, -1)


def is_accepted(token: Column) -> Column:
    """True when ``token`` is a field the parser keeps."""
    return token.rlike(ACCEPTED_FIELD)


def field_tag(token: Column) -> Column:
    return F.substring_index(token, "=", 1)


def field_value(token: Column) -> Column:
    return F.substring_index(F.substring_index(token, "=", 2), "=", -1)


def positioned_fields(value: Column) -> Column:
    """Accepted fields of a line in line order: ``array<struct<pos, tag, val>>``.

    ``pos`` is the 0-based index of the token in the full SOH split.
    """
    positioned = F.transform(tokens(value), lambda t, i: F.struct(i.alias("pos"), t.alias("tok")))
    kept = F.filter(positioned, lambda x: is_accepted(x["tok"]))
    return F.transform(kept, lambda x: F.struct(
        x["pos"].alias("pos"), field_tag(x["tok"]).alias("tag"), field_value(x["tok"]).alias("val")))


def field_tags(value: Column) -> Column:
    """Tags of the accepted fields of a line, in line order."""
    return F.regexp_extract_all(value, F.lit(LINE_FIELD), 1)


def field_values(value: Column) -> Column:
    """Values of the accepted fields of a line, in line order."""
    return F.regexp_extract_all(value, F.lit(LINE_FIELD), 2)


def fields(value: Column) -> Column:
    """Accepted fields of a line in line order: ``array<struct<tag, val>>``."""
    return F.arrays_zip(field_tags(value).alias("tag"), field_values(value).alias("val"))


def rejected_tokens(value: Column) -> Column:
    """Non-empty tokens the parser drops: ``array<struct<pos, token, reason>>``.

    Reasons, first match wins: ``no_separator`` (no ``=``), ``empty_value`` (nothing
    after the first ``=`` once trailing ``=`` are removed), else ``extra_separator``.
    """
    positioned = F.transform(tokens(value), lambda t, i: F.struct(i.alias("pos"), t.alias("token")))
    dropped = F.filter(positioned, lambda x: (x["token"] != "") & ~is_accepted(x["token"]))

    def reason(tok: Column) -> Column:
        stripped = F.regexp_replace(tok, "=+$", "")
        return (F.when(~tok.contains("="), F.lit("no_separator"))
                .when(~stripped.contains("="), F.lit("empty_value"))
                .otherwise(F.lit("extra_separator")))

    return F.transform(dropped, lambda x: F.struct(
        x["pos"].alias("pos"), x["token"].alias("token"), reason(x["token"]).alias("reason")))


def message_map(value: Column) -> Column:
    """The whole line parsed into a tag-to-value map, last value winning.

    Built natively with ``map_from_arrays``; a repeated tag keeps its last value under
    ``spark.sql.mapKeyDedupPolicy=LAST_WIN``, which :func:`fixtape.configure` sets.
    """
    return F.map_from_arrays(field_tags(value), field_values(value))


def render_map(m: Column) -> Column:
    """``{tag=value, ...}`` text of a map, entries sorted by tag (binary order)."""
    entries_sorted = F.array_sort(F.map_entries(m))
    body = F.array_join(F.transform(entries_sorted, lambda e: F.concat(e["key"], F.lit("="), e["value"])), ", ")
    return F.concat(F.lit("{"), body, F.lit("}"))


def entries(field_array: Column, start_tag: str = ENTRY_ACTION,
            tags: Iterable[str] | None = None) -> Column:
    """Repeating-group entries of a line: ``array<struct<entry_pos, items>>``.

    Each accepted ``start_tag`` field opens an entry that runs to the next one or to
    the end of the line. ``items`` holds the entry's fields in line order, limited to
    ``start_tag`` and ``tags`` when ``tags`` is given. ``entry_pos`` is 1-based.
    """
    keep = None if tags is None else [start_tag, *tags]
    marks = F.transform(field_array, lambda x, i: F.when(x["tag"] == F.lit(start_tag), i).otherwise(F.lit(-1)))
    starts = F.filter(marks, lambda i: i >= 0)

    def build(acc: Column, st: Column) -> Column:
        def one(s: Column, k: Column) -> Column:
            end = F.coalesce(F.try_element_at(st, k + 2), F.size(acc))
            items = F.slice(acc, s + 1, end - s)
            if keep is not None:
                items = F.filter(items, lambda x: x["tag"].isin(*keep))
            return F.struct((k + 1).alias("entry_pos"), items.alias("items"))
        return F.transform(st, one)

    # Bind the field array and the start indices once.
    bound = F.struct(field_array.alias("acc"), starts.alias("st"))
    return F.get(F.transform(F.array(bound), lambda b: build(b["acc"], b["st"])), 0)


def header_fields(field_array: Column, start_tag: str = ENTRY_ACTION) -> Column:
    """Fields before the first ``start_tag`` field (all fields when there is none)."""
    first = F.array_position(F.transform(field_array, lambda x: x["tag"]), start_tag)
    return F.when(first == 0, field_array).otherwise(F.slice(field_array, 1, first - 1))
