"""Operators over FIX log lines.

Input is any DataFrame with a string column ``value`` holding one raw log line per
row; other columns (``line_id``, ``file``, ...) pass through. All parsing happens in
row-local expressions (see :mod:`fixtape.functions.fix`), so the parse stages add no
shuffle; only the reports that group lines by file or tag shuffle, and those use
partial (map-side) aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixtape.functions import fix
from fixtape.functions.buckets import bucket_index, bucket_start
from fixtape.functions.values import digest, fix_time, to_bigint, to_decimal
from fixtape.operators.quantiles import nearest_rank
from fixtape.operators.sequence import with_previous, with_running_max


def _keep(lines: DataFrame, exclude: Iterable[str] = ("value",)) -> list[str]:
    skip = set(exclude)
    return [c for c in lines.columns if c not in skip]


def parse_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` so that later filters on them cannot be moved below them.

    Catalyst pushes a filter on a derived column down to where the column is computed
    by copying the expression, so ``WHERE msg_type = 'X'`` over a parsed map would
    parse every line twice (once in the filter, once in the projection), and below a
    repartition the first parse would even run before the work is spread. Emitting
    the columns through a one-element ``inline`` keeps them behind a generator, which
    filters on its output do not cross: each line is parsed exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def parsed(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``_t`` and ``_v``: tags and values of the accepted fields
    in line order, from one native regex pass each (see :func:`parse_once`)."""
    return parse_once(lines, *[F.col(c) for c in keep], fix.field_tags(F.col("value")).alias("_t"),
                      fix.field_values(F.col("value")).alias("_v"))


def _map() -> Column:
    return F.map_from_arrays(F.col("_t"), F.col("_v"))


def _zip() -> Column:
    return F.arrays_zip(F.col("_t").alias("tag"), F.col("_v").alias("val"))


def header_value(m: Column, tag: str, kind: str = "string") -> Column:
    """Value of ``tag`` in a parsed message map, converted by ``kind``."""
    return _CONVERTERS[kind](F.try_element_at(m, F.lit(tag)))


# --- search -----------------------------------------------------------------------------

def log_filter(lines: DataFrame, needle: str | None) -> DataFrame:
    """Lines whose raw text contains ``needle`` as a literal, case-sensitive substring.

    An empty needle keeps every line and ``None`` keeps none. The test is on the raw
    line before any parsing, so ``35=A`` also matches ``135=A``; it may span SOH.
    The filter is a plain ``contains`` so it reaches Parquet scans as a pushed filter.
    """
    if needle is None:
        return lines.filter(F.lit(False))
    if needle == "":
        return lines
    return lines.filter(F.col("value").contains(F.lit(needle)))


def fix_messages(lines: DataFrame) -> DataFrame:
    """One row per line with ``fields`` (tag map, last value wins) and ``fields_text``
    (the map rendered as ``{tag=value, ...}`` sorted by tag). Blank and plain-text
    lines give an empty map."""
    keep = _keep(lines)
    m = parsed(lines, keep).select(*keep, _map().alias("fields"))
    return m.select(*keep, "fields", fix.render_map(F.col("fields")).alias("fields_text"))


def log_search(lines: DataFrame, needle: str | None) -> DataFrame:
    """Filter on the raw line, then parse each kept line into a rendered message."""
    kept = log_filter(lines, needle)
    keep = _keep(kept)
    return kept.select(*keep, fix.render_map(fix.message_map(F.col("value"))).alias("message"))


# --- fields -----------------------------------------------------------------------------

def fix_fields(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per accepted field: ``pos`` (0-based token index), ``tag``, ``val``."""
    return lines.select(*keep, F.inline(fix.positioned_fields(F.col("value"))))


def fix_rejects(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per non-empty token the parser drops, with ``token`` and ``reason``."""
    return lines.select(*keep, F.inline(fix.rejected_tokens(F.col("value"))))


# Default projection spec: (column, tag, kind).
DEFAULT_COLUMNS = (
    ("msg_type", fix.MSG_TYPE, "string"),
    ("sender", fix.SENDER, "string"),
    ("target", fix.TARGET, "string"),
    ("seq_num", fix.SEQ_NUM, "bigint"),
    ("sending_time", fix.SENDING_TIME, "fix_time"),
    ("symbol", fix.SYMBOL, "string"),
    ("poss_dup", fix.POSS_DUP, "flag"),
)

_CONVERTERS = {
    "string": lambda c: c,
    "bigint": to_bigint,
    "decimal": to_decimal,
    "fix_time": fix_time,
    "flag": lambda c: F.coalesce(c == F.lit("Y"), F.lit(False)),
}


def fix_columns(lines: DataFrame, spec: Sequence[tuple[str, str, str]] = DEFAULT_COLUMNS,
                keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Chosen tags as named, typed columns. ``spec`` lists (column, tag, kind) with kind
    one of string, bigint, decimal, fix_time or flag (true when exactly ``Y``)."""
    m = parsed(lines, keep).select(*keep, _map().alias("_m"))
    return m.select(*keep, *[header_value(F.col("_m"), tag, kind).alias(name) for name, tag, kind in spec])


def fix_entries(lines: DataFrame, start_tag: str = fix.ENTRY_ACTION,
                tags: Sequence[str] = ("269", "55", "270", "271", "273"),
                keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per repeating-group entry: ``entry_pos``, ``header`` map (fields before
    the first entry) and ``entry`` map (the start tag and ``tags``, last value wins)."""
    f = parsed(lines, keep).select(*keep, _zip().alias("_f"))
    # The header map is built per line before the explode (expressions next to a
    # generator run once per generated row).
    f = f.select(*keep, F.map_from_entries(fix.header_fields(F.col("_f"), start_tag)).alias("header"),
                 fix.entries(F.col("_f"), start_tag, tags).alias("_e"))
    exploded = f.select(*keep, "header", F.inline("_e"))
    return exploded.select(*keep, "entry_pos", "header", F.map_from_entries(F.col("items")).alias("entry"))


@dataclass(frozen=True)
class Group:
    """A repeating group: the tag that opens an entry, the entry's other tags and the name
    of the group in whose entries it lies."""

    opens: str
    members: tuple[str, ...] = ()
    parent: str | None = None


#: Order books as sets of quotes.
QUOTE_GROUPS = {"set": Group("302"), "quote": Group("299", ("270", "271"), "set")}


def _own_fields(entry: Column, name: str, groups: Mapping[str, Group]) -> Column:
    """The fields of an entry that belong to it and not to an open entry inside it."""
    group, taken = groups[name], []

    def open_at(i: Column, chain: Sequence[Group]) -> Column:
        # An entry is open if it was opened after the last opening of every group around it.
        before = F.slice(entry, 1, i + 1)
        last = [F.try_element_at(F.filter(before, lambda x: x["tag"].isin(a.opens, b.opens)), F.lit(-1))["tag"] == b.opens
                for a, b in zip(chain, chain[1:])]
        result = F.lit(True)
        for test in last:
            result = result & F.coalesce(test, F.lit(False))
        return result

    for inner, other in groups.items():
        chain = [other]
        while chain[0] is not group and chain[0].parent is not None:
            chain.insert(0, groups[chain[0].parent])
        shared = set(group.members) & {other.opens, *other.members}
        if shared and inner != name and chain[0] is group:
            taken.append((sorted(shared), chain))

    def mine(x: Column, i: Column) -> Column:
        keep = x["tag"].isin(group.opens, *group.members)
        for tags, chain in taken:
            keep = keep & ~(x["tag"].isin(*tags) & open_at(i, chain))
        return keep

    return F.filter(entry, mine)


def nested_entries(lines: DataFrame, groups: Mapping[str, Group], innermost: str, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per entry of the group ``innermost``, which may lie inside other groups.

    ``header`` maps the tags that no group lists. For the group and each one around it,
    ``<name>_pos`` is the entry's place in the entry around it, from 1, and ``<name>`` maps
    its tags to their last values. An opening tag ends the group's previous entry with all
    inside it, and opens nothing where no entry of the parent group is open. Any other field
    belongs to the innermost open entry whose group lists it. Entries are sliced inside the
    row, so nothing is shuffled."""
    path = [innermost]
    while (parent := groups[path[0]].parent) is not None:
        path.insert(0, parent)
    listed = {tag for g in groups.values() for tag in (g.opens, *g.members)}
    f = parsed(lines, keep).select(*keep, _zip().alias("_f"))
    f = f.select(*keep, F.map_from_entries(F.filter("_f", lambda x: ~x["tag"].isin(*listed))).alias("header"), "_f")
    columns = [*keep, "header"]
    for name in path:
        f = f.select(*columns, F.inline(fix.entries(F.col("_f"), groups[name].opens)))
        f = f.select(*columns, F.col("entry_pos").alias(f"{name}_pos"),
                     F.map_from_entries(_own_fields(F.col("items"), name, groups)).alias(name), F.col("items").alias("_f"))
        columns += [f"{name}_pos", name]
    return f.select(*columns)


def quote_entries(lines: DataFrame) -> DataFrame:
    """The quotes of order-book messages (see ``QUOTE_GROUPS``), typed: the message's id (117),
    the place of the set and of the quote in it, the set's side, price and size."""
    q = nested_entries(lines, QUOTE_GROUPS, "quote", keep=())
    return q.select(
        header_value(F.col("header"), "117", "bigint").alias("message_id"), "set_pos", "quote_pos",
        header_value(F.col("set"), "302").alias("side"), header_value(F.col("quote"), fix.ENTRY_PRICE, "decimal").alias("price"),
        header_value(F.col("quote"), fix.ENTRY_SIZE, "decimal").alias("qty"))


def _refresh_entries(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Entries of incremental-refresh (35=X) lines, with the line's 34 and 52."""
    p = parsed(lines, keep).select(*keep, _map().alias("_m"), _zip().alias("_f"))
    refresh = p.filter(F.try_element_at("_m", F.lit(fix.MSG_TYPE)) == F.lit("X"))
    tags = (fix.ENTRY_TYPE, fix.SYMBOL, fix.ENTRY_PRICE, fix.ENTRY_SIZE)
    head = refresh.select(
        *keep,
        header_value(F.col("_m"), fix.SEQ_NUM, "bigint").alias("seq_num"),
        header_value(F.col("_m"), fix.SENDING_TIME, "fix_time").alias("ts"),
        fix.entries(F.col("_f"), fix.ENTRY_ACTION, tags).alias("_e"),
    )
    out = head.select(*keep, "seq_num", "ts", F.inline("_e"))
    e = out.select(*keep, "seq_num", "ts", "entry_pos", F.map_from_entries("items").alias("_e"))
    return e.select(
        *keep, "seq_num", "ts", "entry_pos",
        header_value(F.col("_e"), fix.ENTRY_ACTION).alias("action"),
        header_value(F.col("_e"), fix.ENTRY_TYPE).alias("entry_type"),
        header_value(F.col("_e"), fix.SYMBOL).alias("symbol"),
        header_value(F.col("_e"), fix.ENTRY_PRICE, "decimal").alias("price"),
        header_value(F.col("_e"), fix.ENTRY_SIZE, "decimal").alias("qty"),
    )


def log_trades(lines: DataFrame, keep: Sequence[str] = ("line_id", "file")) -> DataFrame:
    """Trades (entries whose last 269 is ``2``) of incremental-refresh lines."""
    e = _refresh_entries(lines, keep)
    return (e.filter(F.col("entry_type") == "2")
            .select(*keep, "entry_pos", "seq_num", "ts", "symbol", "price", "qty"))


def log_book_updates(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Bid (269=0) and ask (269=1) entries of incremental refreshes as book updates.

    ``action`` is the entry's 279; a delete (``2``) sets the size to 0."""
    e = _refresh_entries(lines, keep)
    side = F.when(F.col("entry_type") == "0", "bid").when(F.col("entry_type") == "1", "ask")
    return (e.withColumn("side", side).filter(F.col("side").isNotNull())
            .select(*keep, "entry_pos", "ts", "symbol", "side", "action", "price",
                    F.when(F.col("action") == "2", F.lit(0).cast("decimal(18,8)"))
                    .otherwise(F.col("qty")).alias("qty")))


# --- reports ----------------------------------------------------------------------------

def message_type_counts(lines: DataFrame) -> DataFrame:
    """Lines per (file, msg_type); msg_type null for lines without an accepted 35."""
    typed = lines.select("file", F.try_element_at(fix.message_map(F.col("value")), F.lit(fix.MSG_TYPE)).alias("msg_type"))
    return typed.groupBy("file", "msg_type").agg(F.count(F.lit(1)).alias("lines"))


def tag_profile(lines: DataFrame) -> DataFrame:
    """Per tag: accepted occurrences, lines holding it, distinct values, longest value."""
    f = fix_fields(lines, keep=("line_id",))
    return f.groupBy("tag").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("line_id").alias("lines"),
        F.count_distinct("val").alias("distinct_values"),
        F.max(F.length("val")).cast("int").alias("max_value_length"),
    )


def session_summary(lines: DataFrame) -> DataFrame:
    """One row per log file: lines, messages, blank and text lines, heartbeats, the
    sending-time range and distinct senders."""
    p = parsed(lines, ["file", "value"]).select("file", "value", F.size("_t").alias("_n"), _map().alias("_m"))
    p = p.select(
        "file", F.col("value"), "_n",
        header_value(F.col("_m"), fix.MSG_TYPE).alias("_type"),
        header_value(F.col("_m"), fix.SENDING_TIME, "fix_time").alias("_time"),
        header_value(F.col("_m"), fix.SENDER).alias("_sender"),
    )
    return p.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("_type").alias("messages"),
        F.count_if(F.col("value") == "").alias("empty_lines"),
        F.count_if((F.col("value") != "") & (F.col("_n") == 0)).alias("text_lines"),
        F.count_if(F.col("_type") == "0").alias("heartbeats"),
        F.min("_time").alias("first_sending_time"),
        F.max("_time").alias("last_sending_time"),
        F.count_distinct("_sender").alias("senders"),
    )


LINE_CHUNK = 1 << 20


def sequence_gaps(lines: DataFrame, chunk_lines: int = LINE_CHUNK) -> DataFrame:
    """Gaps, resets and backward steps of tag 34 between consecutive lines of a file.

    Possible resends (43=Y) and verbatim repeats of an earlier line are skipped. The
    per-file scan is split into line-id chunks (see :mod:`fixtape.operators.sequence`).
    """
    p = parsed(lines.withColumn("_h", digest(F.col("value"))), ["file", "line_id", "_h"]).select(
        "file", "line_id", "_h", _map().alias("_m"))
    p = p.select("file", "line_id", "_h",
                 header_value(F.col("_m"), fix.SEQ_NUM, "bigint").alias("seq_num"),
                 header_value(F.col("_m"), fix.POSS_DUP).alias("_pd"))
    p = p.filter(F.col("seq_num").isNotNull() & ~F.coalesce(F.col("_pd") == "Y", F.lit(False)))
    # Equal lines have equal fields: the first copy of each is the smallest line_id.
    p = p.groupBy("file", "_h", "seq_num").agg(F.min("line_id").alias("line_id")).drop("_h")
    p = with_previous(p, ["file"], ["line_id"], ["seq_num"], F.floor(F.col("line_id") / chunk_lines))
    prev, cur = F.col("prev_seq_num"), F.col("seq_num")
    missing = cur.cast("decimal(20,0)") - prev - 1  # both can be at the ends of their type
    kind = (F.when(missing > 0, "gap").when((cur == 1) & (prev >= 1), "reset")
            .when((cur > 1) & (cur <= prev), "repeat_or_back"))
    return (p.filter(prev.isNotNull()).withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .select("file", "line_id", prev.alias("prev_seq"), "seq_num", "kind",
                    F.when(F.col("kind") == "gap", missing).otherwise(F.lit(0)).try_cast("long").alias("missing")))


def resend_duplicates(lines: DataFrame) -> DataFrame:
    """Verbatim repeats of an earlier non-empty line of the file (kind ``copy``) and
    lines flagged as possible resends with 43=Y (kind ``poss_dup``)."""
    lines = lines.filter(F.col("value") != "").select("file", "line_id", "value", digest(F.col("value")).alias("_h"))
    firsts = lines.groupBy("file", "_h").agg(F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("_n"))
    p = parsed(lines, ["file", "line_id", "_h"]).select("file", "line_id", "_h", _map().alias("_m"))
    p = p.select("file", "line_id", "_h", header_value(F.col("_m"), fix.SEQ_NUM, "bigint").alias("seq_num"),
                 (header_value(F.col("_m"), fix.POSS_DUP) == "Y").alias("_pd"))
    p = p.join(firsts.filter(F.col("_n") > 1).drop("_n"), ["file", "_h"], "left")
    kinds = F.array(F.when(F.col("line_id") > F.col("first_line_id"), "copy"), F.when(F.col("_pd"), "poss_dup"))
    return p.select("line_id", F.explode(F.array_compact(kinds)).alias("kind"), "file", "first_line_id", "seq_num").withColumn(
        "first_line_id", F.when(F.col("kind") == "copy", F.col("first_line_id")))


def heartbeat_gaps(lines: DataFrame, threshold_seconds: float = 60.0, chunk: str = "1d") -> DataFrame:
    """Silent periods: consecutive distinct sending times of a file more than
    ``threshold_seconds`` apart (43=Y lines and unreadable times ignored)."""
    p = parsed(lines, ["file"]).select("file", _map().alias("_m"))
    p = p.select("file", header_value(F.col("_m"), fix.SENDING_TIME, "fix_time").alias("t"),
                 header_value(F.col("_m"), fix.POSS_DUP).alias("_pd"))
    times = (p.filter(F.col("t").isNotNull() & ~F.coalesce(F.col("_pd") == "Y", F.lit(False)))
             .select("file", "t").distinct())
    times = with_previous(times, ["file"], ["t"], ["t"], bucket_index(F.col("t"), chunk))
    secs = (F.unix_micros("t") - F.unix_micros("prev_t")) / F.lit(1_000_000.0)
    return (times.filter(F.col("prev_t").isNotNull())
            .select("file", F.col("prev_t").alias("gap_start"), F.col("t").alias("gap_end"), secs.alias("gap_seconds"))
            .filter(F.col("gap_seconds") > F.lit(float(threshold_seconds))))


def reject_summary(lines: DataFrame) -> DataFrame:
    """Dropped tokens per (file, reason): count, distinct lines, first example."""
    r = fix_rejects(lines, keep=("file", "line_id"))
    return r.groupBy("file", "reason").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.count_distinct("line_id").alias("lines"),
        F.min_by("token", F.struct("line_id", "pos")).alias("example"),
    )


#: A message up to the SOH before its last checksum field: head (with the body length), its
#: text and body; then the checksum.
_FRAME = r"(?s)\A(8=FIX[^\x01]*\x019=([0-9]+)\x01((?:.*\x01)?))10=([0-9]+)(?!.*\x0110=)(?:\x01.*)?\z"


def message_integrity(lines: DataFrame) -> DataFrame:
    """Stated and counted body length and checksum of every line that holds a message.

    A message starts at the line's first ``8=FIX``. ``status`` is ``incomplete`` when its
    second field states no length or its last field 10 no checksum, else ``bad_length``,
    ``bad_checksum`` or ``ok``. Bytes are summed as the characters of the text read as
    Latin-1, which has one for each byte."""
    start = F.instr("value", "8=FIX")
    m = parse_once(lines.filter(start > 0), F.col("line_id"), F.substring(F.col("value"), start, F.length("value")).alias("_m"))
    part = lambda k: F.regexp_extract("_m", _FRAME, k)
    read = parse_once(m, F.col("line_id"), to_bigint(part(2)).alias("_l"), to_bigint(part(4)).alias("_c"),
                      F.octet_length(part(3)).cast("long").alias("_body"), F.decode(F.encode(part(1), "UTF-8"), "ISO-8859-1").alias("_bytes"))
    total = F.aggregate(F.transform(F.split("_bytes", ""), F.ascii), F.lit(0).cast("long"), lambda n, x: n + x)
    whole = F.col("_l").isNotNull() & F.col("_c").isNotNull()
    counted = parse_once(read, F.col("line_id"), *(F.when(whole, value).alias(name) for name, value in (
        ("stated_length", F.col("_l")), ("body_length", F.col("_body")), ("stated_checksum", F.col("_c")), ("checksum", total % 256))))
    return counted.withColumn("status", F.when(F.col("stated_length").isNull(), "incomplete")
                              .when(F.col("stated_length") != F.col("body_length"), "bad_length")
                              .when(F.col("stated_checksum") != F.col("checksum"), "bad_checksum").otherwise("ok"))


def gap_fill_requests(entries: DataFrame, chunk_entries: int = LINE_CHUNK) -> DataFrame:
    """Resend requests (35=2) and sequence resets (35=4) with the gaps they answer.

    A run of inbound numbers starts with a session's first one and with every logon that
    sets them back to 1. In a run, a number above the expected one opens a gap, named by its
    entry. An outbound request or inbound reset answers the earlier gaps of its run that
    share a number with its range; others, and unreadable ranges, give one row without a gap.
    A request up to 0 has no end. Runs and expected numbers are running maxima over chunks of
    a session (see :mod:`fixtape.operators.sequence`)."""
    keep = ["session", "entry_id", "direction"]
    number = lambda tag: header_value(F.col("_m"), tag, "bigint")
    p = parsed(entries, keep).select(*keep, _map().alias("_m"))
    p = parse_once(p, *(F.col(c) for c in keep), header_value(F.col("_m"), fix.MSG_TYPE).alias("type"), number(fix.SEQ_NUM).alias("seq"),
                   number("7").alias("first"), number("16").alias("last"), number("36").alias("new_seq"),
                   header_value(F.col("_m"), fix.POSS_DUP, "flag").alias("resent"))
    counted = (F.col("direction") == "in") & F.col("seq").isNotNull()
    starts = counted & (F.col("type") == "A") & (F.col("seq") == 1) & ~F.coalesce("resent", F.lit(False))
    chunk = F.floor(F.col("entry_id") / chunk_entries)
    # The rows before a session's first restart are the run of the least number.
    runs = with_running_max(p.withColumn("_start", F.when(starts, F.col("entry_id"))), ["session"], "entry_id", "_start", "run", chunk)
    runs = runs.fillna(-(1 << 63), ["run"])
    following = F.greatest(F.col("seq").cast("decimal(20,0)") + 1, F.when(F.col("type") == "4", F.col("new_seq")).cast("decimal(20,0)"))
    inbound = with_running_max(runs.filter(counted).withColumn("_next", following), ["session", "run"], "entry_id", "_next", "expected", chunk, -1)
    gaps = inbound.filter(F.col("seq") > F.col("expected")).select(
        "session", "run", F.col("entry_id").alias("gap_id"), F.col("expected").cast("long").alias("gap_begin"), (F.col("seq") - 1).alias("gap_end"))
    is_request = F.col("type") == "2"
    answers = runs.filter(F.col("type").isin("2", "4")).select(
        "session", "run", "entry_id", F.when(is_request, "request").otherwise("reset").alias("kind"),
        F.when(is_request, F.col("first")).otherwise(F.col("seq")).alias("begin_seq"),
        F.when(is_request, F.col("last")).otherwise(F.try_subtract("new_seq", F.lit(1))).alias("end_seq"),
        (F.col("direction") == F.when(is_request, "out").otherwise("in")).alias("asks"))
    a, g = answers.alias("a"), gaps.alias("g")
    open_end = (F.col("a.kind") == "request") & (F.col("a.end_seq") == 0)
    meets = (F.col("a.session") == F.col("g.session")) & (F.col("a.run") == F.col("g.run")) & F.col("a.asks") & (
        F.col("g.gap_id") < F.col("a.entry_id")) & (F.col("a.begin_seq") <= F.col("g.gap_end")) & (
        open_end | (F.col("a.end_seq") >= F.col("g.gap_begin"))) & (open_end | (F.col("a.begin_seq") <= F.col("a.end_seq")))
    return a.join(g, meets, "left").select("a.entry_id", "gap_id", "a.session", "kind", "begin_seq", "end_seq", "gap_begin", "gap_end")


def gateway_latency(entries: DataFrame) -> DataFrame:
    """Time from a message's sending time to its receipt, per session and UTC hour.

    Inbound lines of the session log with a readable sending time count, without resends
    (43=Y) and later copies of a line. ``negative`` counts those received before they were
    sent, as clocks differ; the quantiles are exact (nearest rank), in microseconds."""
    keep = ["session", "entry_id", "logged_at", "direction", "_h"]
    p = parsed(entries.withColumn("_h", digest(F.col("value"))), keep).select(*keep, _map().alias("_m"))
    p = p.select(*keep, header_value(F.col("_m"), fix.SENDING_TIME, "fix_time").alias("_sent"),
                 header_value(F.col("_m"), fix.POSS_DUP, "flag").alias("_pd")).filter("_sent is not null and not _pd")
    # An entry stored twice under one id is two lines; a later id with the same text is a copy.
    stored = p.groupBy("session", "_h", "_sent", "entry_id", "logged_at", "direction").agg(F.count(F.lit(1)).alias("_n"))
    first = stored.groupBy("session", "_h", "_sent").agg(F.min_by(F.struct("direction", "logged_at", "_n"), "entry_id").alias("_l"))
    lags = first.filter("_l.direction = 'in'").select(
        "session", bucket_start(F.col("_l.logged_at"), "1h").alias("hour_start"),
        (F.unix_micros("_l.logged_at") - F.unix_micros("_sent")).alias("lag"), F.explode(F.sequence(F.lit(1), F.col("_l._n"))).alias("_i"))
    lags = lags.filter("lag is not null")
    negative = lags.groupBy("session", "hour_start").agg(F.count_if(F.col("lag") < 0).alias("negative"))
    found = nearest_rank(lags, ["session", "hour_start"], "lag", {"p50_us": 500, "p99_us": 990})
    same = F.col("f.session").eqNullSafe(F.col("g.session")) & (F.col("f.hour_start") == F.col("g.hour_start"))
    return found.alias("f").join(negative.alias("g"), same).select(
        "f.session", "f.hour_start", F.col("n").alias("messages"), "negative", "p50_us", "p99_us", F.col("high").alias("max_us"))
