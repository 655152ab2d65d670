"""Exact quantiles and the latency reports built on them, against plain sorting in Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from fixtape.operators.quantiles import nearest_rank
from fixtape.plans import feed, logs


def _rank(values: list, per_mille: int):
    values = sorted(values)
    return values[-(-len(values) * per_mille // 1000) - 1]


def _sent(value: str | None) -> dt.datetime | None:
    """Sending time of a FIX message, from its last well-formed field 52."""
    found = None
    for token in (value or "").split("\x01"):
        parts = token.rstrip("=").split("=")
        if len(parts) == 2 and parts[0] == "52" and parts[1]:
            found = parts[1]
    try:
        return dt.datetime.strptime(found, "%Y%m%d-%H:%M:%S" + (".%f" if "." in found else ""))
    except (TypeError, ValueError):
        return None


def _us(delta: dt.timedelta) -> int:
    return delta // dt.timedelta(microseconds=1)


def test_quantiles_of_any_sign_ties_and_null_groups(spark):
    draw = random.Random(1)
    groups = {"a": [draw.randint(-10**9, 10**9) for _ in range(2000)], "b": [5] * 40, None: [0, -1, 1], "c": [7]}
    rows = [(k, v) for k, values in groups.items() for v in values]
    got = nearest_rank(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", {"p1": 1, "p50": 500, "p999": 999}).collect()
    assert {r["k"]: tuple(r)[1:] for r in got} == {
        k: (len(v), min(v), max(v), _rank(v, 1), _rank(v, 500), _rank(v, 999)) for k, v in groups.items()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_feed_lags(spark, data_root, tables):
    lags = defaultdict(list)
    folder = os.path.join(data_root, tables)
    result = feed.feed_lag_profile(spark, folder)
    for r in spark.read.parquet(os.path.join(folder, "feed_records.parquet")).collect():
        sent = _sent(r["value"].decode("utf-8", "replace") if r["value"] is not None else None)
        at = r["timestamp"]
        hour = at.replace(minute=0, second=0, microsecond=0) if at else None
        lags[r["topic"], r["partition"], hour].append(_us(at - sent) if at and sent else None)
    expected = {}
    for key, values in lags.items():
        known = [v for v in values if v is not None]
        figures = [_rank(known, p) for p in (500, 900, 990, 999, 1000)] if known else [None] * 5
        expected[key] = (len(values), len(values) - len(known), *figures)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in result.collect()} == expected


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_gateway_latency(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    result = logs.fix_gateway_latency(spark, folder)
    rows = spark.read.parquet(os.path.join(folder, "session_log.parquet")).collect()
    first = {}
    for r in rows:
        key = r["session"], r["value"]
        first[key] = min(first.get(key, r["entry_id"]), r["entry_id"])
    lags = defaultdict(list)
    for r in rows:
        sent = _sent(r["value"])
        if r["direction"] == "in" and sent and r["logged_at"] and "\x0143=Y\x01" not in r["value"] and first[r["session"], r["value"]] == r["entry_id"]:
            lags[r["session"], r["logged_at"].replace(minute=0, second=0, microsecond=0)].append(_us(r["logged_at"] - sent))
    assert lags and {tuple(r)[:2]: tuple(r)[2:] for r in result.collect()} == {
        k: (len(v), sum(x < 0 for x in v), _rank(v, 500), _rank(v, 990), max(v)) for k, v in lags.items()}
