"""Trade, bar and book semantics on small hand-built tables (invented prices)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fixtape import configure
from fixtape.operators import book, market

TICKS = "seq bigint, ts timestamp, received_at timestamp, symbol string, price decimal(18,8), qty decimal(18,8), aggressor string"
BOOK = "seq bigint, ts timestamp, received_at timestamp, symbol string, side string, price decimal(18,8), qty decimal(18,8)"


def t(h, m, s=0, us=0):
    return dt.datetime(2024, 3, 4, h, m, s, us)


def tick(seq, ts, price, qty="1", symbol="AAA", aggressor="buy"):
    return (seq, ts, ts, symbol, Decimal(price), Decimal(qty), aggressor)


def test_bar_edge_tie_gap_and_repeats(spark):
    configure(spark)
    rows = [
        tick(1, t(9, 59, 59, 999999), "5"),
        tick(2, t(10, 0), "5"), tick(3, t(10, 0), "7"),           # tie on ts: seq decides
        tick(3, t(10, 0), "7"),                                   # delivered twice
        tick(4, t(12, 10), "6"),                                  # 11:00 stays empty
        (5, None, t(12, 11), "AAA", Decimal("9"), Decimal("1"), "buy"),
    ]
    bars = {r["bar_start"]: r for r in market.ohlcv_bars(spark.createDataFrame(rows, TICKS), "1h").collect()}
    assert sorted(bars) == [t(9, 0), t(10, 0), t(12, 0)]
    b10 = bars[t(10, 0)]
    assert (b10["open"], b10["close"], b10["trades"], b10["volume"]) == (Decimal("5"), Decimal("7"), 2, Decimal("2"))
    latest = market.latest_price(spark.createDataFrame(rows, TICKS)).collect()
    assert [(r["seq"], r["price"]) for r in latest] == [(4, Decimal("6"))]


def test_week_and_month_buckets(spark):
    configure(spark)
    rows = [tick(1, dt.datetime(2024, 3, 3, 23, 0), "1"), tick(2, dt.datetime(2024, 3, 4, 1, 0), "2"),
            tick(3, dt.datetime(2024, 2, 29, 1, 0), "3")]
    df = spark.createDataFrame(rows, TICKS)
    weeks = sorted(r["bar_start"] for r in market.ohlcv_bars(df, "1w").collect())
    assert weeks == [dt.datetime(2024, 2, 26), dt.datetime(2024, 3, 4)]
    months = sorted(r["bar_start"] for r in market.ohlcv_bars(df, "1M").collect())
    assert months == [dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)]


def upd(seq, ts, side, price, qty, symbol="AAA"):
    return (seq, ts, ts, symbol, side, Decimal(price), Decimal(qty))


def test_removal_hides_earlier_size_and_unknown_removal_is_ignored(spark):
    configure(spark)
    rows = [upd(1, t(9, 0), "bid", "10", "5"), upd(2, t(9, 1), "bid", "10", "0"),
            upd(3, t(9, 2), "ask", "11", "0"), upd(4, t(9, 3), "ask", "12", "1"),
            upd(5, t(9, 4), "Bid", "9", "1"), upd(6, t(8, 0), "bid", "10", "7")]   # late, older update
    live = book.book_state(spark.createDataFrame(rows, BOOK)).collect()
    assert [(r["side"], r["price"], r["qty"]) for r in live] == [("ask", Decimal("12"), Decimal("1"))]


def test_depth_limit_per_side(spark):
    configure(spark)
    rows = [upd(i, t(9, 0), "bid", str(100 - i), "1") for i in range(101)]
    rows += [upd(1000 + i, t(9, 0), "ask", str(200 + i), "1") for i in range(101)]
    depth = book.book_depth(book.book_state(spark.createDataFrame(rows, BOOK)), limit=100).collect()
    bids = sorted((r["level"], r["price"]) for r in depth if r["side"] == "bid")
    asks = sorted((r["level"], r["price"]) for r in depth if r["side"] == "ask")
    assert len(bids) == len(asks) == 100
    assert bids[0] == (1, Decimal("100")) and Decimal("0") not in [p for _, p in bids]
    assert asks[0] == (1, Decimal("200")) and Decimal("300") not in [p for _, p in asks]


def test_price_jumps_cross_chunks(spark):
    configure(spark)
    rows = [tick(1, t(9, 59), "100"), tick(2, t(10, 1), "103"), tick(3, t(11, 30), "103.5"), tick(4, t(13, 0), "99")]
    got = {r["seq"]: r["prev_price"] for r in market.price_jumps(spark.createDataFrame(rows, TICKS), 0.02).collect()}
    assert got == {2: Decimal("100"), 4: Decimal("103.5")}


def test_volume_bars_equal_a_loop_over_the_trades(spark):
    """Trades that fill a bar exactly, pass several multiples at once or lie hours apart."""
    import datetime as dt
    import random

    from fixtape.operators.market import volume_bars
    from fixtape.schemas import TRADE_TICKS

    rng, start = random.Random(7), dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = [(i, start + dt.timedelta(minutes=i // 3 * 25), start, rng.choice("AAB"), Decimal(rng.choice(["0.00000001", "1", "2.5", "10"])),
             Decimal(rng.choice(["0.5", "1", "4", "0.33333333"])), "buy") for i in range(300)]
    expected, running, bars = [], {}, {}
    for seq, ts, _, symbol, price, qty, _ in rows:
        before = running.get(symbol, Decimal(0))
        running[symbol] = before + price * qty
        bar = bars.setdefault(symbol, [0, 0])
        bar[0] += price * qty
        bar[1] += 1
        if running[symbol] >= (before // 10 + 1) * 10:
            expected.append((symbol, *bars.pop(symbol), True))
    expected += [(symbol, *bar, False) for symbol, bar in bars.items()]
    found = volume_bars(spark.createDataFrame(rows + rows[:50], TRADE_TICKS)).collect()
    assert sorted((r["symbol"], r["value"], r["trades"], r["closed"]) for r in found) == sorted(expected)
    for symbol in "AB":
        numbers = [r["bar_no"] for r in sorted((r for r in found if r["symbol"] == symbol), key=lambda r: r["first_ts"])]
        assert sorted(numbers) == list(range(1, len(numbers) + 1))
