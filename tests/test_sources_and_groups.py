"""Groups inside groups, silent sessions and the coverage report. Messages and log entries
are made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fixtape import configure
from fixtape.operators import logs
from fixtape.operators.logs import Group
from fixtape.plans import coverage, responses
from fixtape.schemas import SESSION_LOG
from fixtape.sources.tables import read_table
from fixtape.streaming import jobs
from tests.test_streaming import _land

GROUPS = {
    "side": Group("54", ("1", "58")),
    "party": Group("448", ("447", "58"), "side"),
    "sub": Group("523", ("803", "58"), "party"),
    "fee": Group("137", ("138",), "side"),
}


def _nested(message, innermost):
    """Entries of a group by one loop over the fields, each as ((place, values), ...) from the outermost."""
    depth = lambda g: 0 if GROUPS[g].parent is None else 1 + depth(GROUPS[g].parent)
    inside = lambda g, top: g == top or (GROUPS[g].parent is not None and inside(GROUPS[g].parent, top))
    opened, places, found = {}, {}, []
    for tag, value in (f.split("=") for f in message.split("^")):
        name = next((g for g in GROUPS if GROUPS[g].opens == tag), None)
        if name is None:
            owners = [g for g in opened if tag in GROUPS[g].members]
            if owners:
                opened[max(owners, key=depth)][1][tag] = value
            continue
        parent = GROUPS[name].parent
        if parent is not None and parent not in opened:
            continue
        for g in [g for g in opened if inside(g, name)]:
            del opened[g]
        around = id(opened[parent]) if parent else None
        places[name, around] = places.get((name, around), 0) + 1
        opened[name] = (places[name, around], {tag: value})
        if name == innermost:
            path = [name]
            while GROUPS[path[0]].parent:
                path.insert(0, GROUPS[path[0]].parent)
            found.append(tuple(opened[g] for g in path))
    return found


MESSAGES = [
    "35=D^54=1^1=A^448=P^447=D^523=s^803=4^523=t^448=Q^137=5^138=USD^54=2^1=B^448=R^523=u",
    "35=D^58=head^54=1^58=side^448=P^58=party^523=s^58=sub^58=last^448=Q^58=again^54=2^58=other",
    "35=D^448=orphan^523=orphan^54=1^523=orphan^58=mine^448=P^523=s^803=1^803=2^1=late",
    "35=0",
]


@pytest.mark.parametrize("innermost", ["side", "party", "sub", "fee"])
def test_nested_entries_match_one_loop(spark, innermost):
    configure(spark)
    lines = spark.createDataFrame([(i, m.replace("^", "\x01")) for i, m in enumerate(MESSAGES)], "line_id long, value string")
    path = [innermost]
    while GROUPS[path[0]].parent:
        path.insert(0, GROUPS[path[0]].parent)
    got = logs.nested_entries(lines, GROUPS, innermost)
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    rows = [(r["line_id"], *((r[f"{g}_pos"], r[g]) for g in path)) for r in got.orderBy("line_id", *[f"{g}_pos" for g in path]).collect()]
    assert rows == [(i, *entry) for i, m in enumerate(MESSAGES) for entry in _nested(m, innermost)]


def test_silence_is_alerted_while_it_lasts(spark, scratch):
    at = lambda s: dt.datetime(2024, 3, 4, 9, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    message, source, out = "35=0\x0134=1", f"{scratch}/src", f"{scratch}/out"
    entries = [("A", 0, "in", message), ("B", 10, "in", message), ("A", 60, "in", message), ("B", 70.000001, "out", message),
               ("A", 100, "in", "no message"), ("A", 200, "in", message), ("B", 205, "in", message), ("C", 300, "out", message)]
    base, seen = int(at(0).timestamp() * 1e6), []
    os.makedirs(source)
    for n, (session, second, direction, value) in enumerate(entries):
        _land(source, "session_log", n, [(n, session, at(second), direction, value)], SESSION_LOG)
        # A new run continues where the last one ended.
        alerts = jobs.stream_silence_alerts(spark, source, out_dir=out).select(
            "session", F.unix_micros("silent_since").alias("since"), F.unix_micros("resumed_at").alias("resumed"))
        seen.append({(r["session"], (r["since"] - base) / 1e6, r["resumed"] and (r["resumed"] - base) / 1e6) for r in alerts.collect()})
    assert seen[2] == set()
    assert seen[3] == {("B", 10, None)}
    assert seen[4] == {("B", 10, None)}
    assert seen[5] == {("B", 10, None), ("A", 60, 200)}
    assert seen[7] == {("B", 10, 205), ("A", 60, 200), ("A", 200, None), ("B", 205, None)}


def test_backfill_rerun_leaves_no_duplicates(spark, sf001, scratch):
    first = responses.candle_backfill_job(spark, sf001, out_dir=scratch).count()
    again = responses.candle_backfill_job(spark, sf001, out_dir=scratch)
    assert again.count() == first == again.select("symbol", "bar_start").distinct().count() > 0
