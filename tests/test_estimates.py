"""Queries whose results are estimates or floating-point statistics, checked
against brute-force computations over the same sf0.01 tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import duckdb
import numpy as np

from fixtape.plans import market, responses


def _duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("trade_ticks", "book_events", "api_responses"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def test_approx_quantiles_within_rank_error(spark, sf01):
    got = {(r["symbol"], r["day"]): r for r in market.approx_trade_size_quantiles(spark, sf01).collect()}
    sizes = defaultdict(list)
    for sym, day, qty in _duck(sf01, """SELECT DISTINCT seq, symbol, CAST(timezone('UTC', ts) AS DATE), qty FROM trade_ticks
                                        WHERE ts IS NOT NULL AND symbol IS NOT NULL AND qty IS NOT NULL"""
                               .replace("SELECT DISTINCT seq, ", "SELECT ").replace("FROM trade_ticks", "FROM (SELECT DISTINCT * FROM trade_ticks)")):
        sizes[(sym, day)].append(qty)
    assert set(got) == set(sizes)
    for key, qs in sizes.items():
        qs.sort()
        n = len(qs)
        assert got[key]["trades"] == n
        for col, frac in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[key][col]
            share = sum(1 for q in qs if q <= v) / n
            exact = qs[math.ceil(frac * n) - 1]
            assert v in qs and (abs(share - frac) <= 0.01 or v == exact), (key, col)


def test_approx_distinct_levels_within_five_percent(spark, sf01):
    got = {(r["symbol"], r["side"], r["day"]): (r["updates"], r["levels"])
           for r in market.approx_distinct_levels(spark, sf01).collect()}
    exact = {(s, side, d): (n, k) for s, side, d, n, k in _duck(sf01, """
        SELECT symbol, side, CAST(timezone('UTC', ts) AS DATE), count(*), count(DISTINCT price) FROM book_events
        WHERE ts IS NOT NULL AND price IS NOT NULL AND side IN ('bid', 'ask') GROUP BY ALL""")}
    assert set(got) == set(exact)
    for key, (n, k) in exact.items():
        updates, levels = got[key]
        assert updates == n and levels <= n and abs(levels - k) <= 0.05 * k


def test_heavy_hitters_exact_shares(spark, sf01):
    got = {(r["day"], r["symbol"]): (r["est_trades"], r["day_trades"]) for r in market.heavy_hitter_symbols(spark, sf01).collect()}
    rows = _duck(sf01, """WITH t AS (SELECT DISTINCT * FROM trade_ticks WHERE ts IS NOT NULL AND symbol IS NOT NULL),
                          g AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, symbol, count(*) AS n FROM t GROUP BY ALL)
                          SELECT day, symbol, n, sum(n) OVER (PARTITION BY day) FROM g""")
    for day, sym, n, total in rows:
        if n >= 0.01 * total:
            assert got[(day, sym)] == (n, total)
        if n < 0.009 * total:
            assert (day, sym) not in got


def test_return_correlation_matches_numpy(spark, sf01):
    returns = {(r["symbol"], r["bar_start"]): r["log_return"]
               for r in market.bar_returns(spark, sf01).collect() if r["log_return"] is not None}
    by_symbol = defaultdict(dict)
    for (sym, ts), v in returns.items():
        by_symbol[sym][ts] = v
    got = {(r["symbol_a"], r["symbol_b"]): (r["overlap"], r["correlation"]) for r in market.return_correlation(spark, sf01).collect()}
    symbols = sorted(by_symbol)
    expected = {}
    for i, a in enumerate(symbols):
        for b in symbols[i + 1:]:
            common = sorted(set(by_symbol[a]) & set(by_symbol[b]))
            if len(common) >= 24:
                x = np.array([by_symbol[a][h] for h in common])
                y = np.array([by_symbol[b][h] for h in common])
                c = None if x.std() == 0 or y.std() == 0 else float(np.corrcoef(x, y)[0, 1])
                expected[(a, b)] = (len(common), c)
    assert set(got) == set(expected)
    for k, (n, c) in expected.items():
        assert got[k][0] == n
        assert (c is None and got[k][1] is None) or abs(got[k][1] - c) < 1e-9


def test_direction_model_held_out_accuracy(spark, sf01):
    scored = market.next_bar_direction_model(spark, sf01).collect()
    train = [r for r in scored if r["split"] == "train"]
    test = [r for r in scored if r["split"] == "test" and r["label"] is not None]
    assert train and test
    assert max(r["bar_start"] for r in train) < min(r["bar_start"] for r in test)
    assert all(0.0 <= r["p_up"] <= 1.0 for r in scored)
    accuracy = sum(r["label"] == r["prediction"] for r in test) / len(test)
    majority = max(sum(r["label"] for r in test), sum(1 - r["label"] for r in test)) / len(test)
    # Hourly direction is close to a coin flip; the model must at least not be
    # much worse than always guessing the more common outcome of the test period.
    assert accuracy >= majority - 0.1


def test_market_snapshot_replays_latest_usable_responses(spark, sf01):
    rows = responses.market_snapshot_entry(spark, sf01).collect()
    kinds = {r["kind"] for r in rows}
    assert kinds == {"price", "level", "bar"}
    prices = [r for r in rows if r["kind"] == "price"]
    assert len({r["ts"] for r in prices}) <= 1
