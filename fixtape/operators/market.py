"""Operators over the trade feed (``trade_ticks``) and bars built from it.

Trades arrive with dirt: a trade can be delivered twice as identical rows (same
``seq``), fields can be null, symbols are taken as written. Aggregations that are
insensitive to repeats (last price, highs and lows) skip de-duplication; counts and
sums first drop repeats by ``seq``. Every aggregation is partial (map-side) before
its shuffle, so a symbol holding a large share of trades still spreads over tasks.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixtape.functions.buckets import bucket_index, bucket_start, index_start, interval_micros
from fixtape.functions.ordering import key_seq, key_ts, ts_seq_key
from fixtape.operators.quantiles import nearest_rank
from fixtape.operators.sequence import with_previous, with_running_sum

PRICE_T = "decimal(18,8)"
SUM_T = "decimal(28,8)"
NOTIONAL_T = "decimal(38,16)"


def complete_trades(ticks: DataFrame) -> DataFrame:
    """Trades with ts, symbol, price and qty all present (repeats kept)."""
    return ticks.filter(F.col("ts").isNotNull() & F.col("symbol").isNotNull()
                        & F.col("price").isNotNull() & F.col("qty").isNotNull())


def dedup_trades(ticks: DataFrame, *columns: str) -> DataFrame:
    """One row per ``seq``, keeping ``columns`` (all when none are given).

    Copies of a trade are identical rows, so a distinct over the needed columns plus
    ``seq`` is one row per trade. It plans as a hash aggregation on those columns
    (combined map-side, so most copies vanish before the shuffle) and reads only the
    columns the caller uses."""
    cols = list(columns) or list(ticks.columns)
    if "seq" not in cols:
        cols = ["seq", *cols]
    return ticks.select(*cols).distinct()


def clean_trades(ticks: DataFrame, *columns: str) -> DataFrame:
    """Complete trades (ts, symbol, price, qty present), one row per ``seq``."""
    return dedup_trades(complete_trades(ticks), *columns)


def one_spelling(rows: DataFrame) -> DataFrame:
    """Rows with their ``symbol`` in upper case and without spaces around it; those without
    a symbol are left out."""
    return rows.withColumn("symbol", F.upper(F.trim("symbol"))).filter(F.col("symbol") != "")


def tick_quarantine(ticks: DataFrame) -> DataFrame:
    """Every distinct trade, all columns, with ``reason`` (first failing check) and
    ``quarantined``; the clean-trades table is written from these rows."""
    t = dedup_trades(ticks)
    reason = (F.when(F.col("ts").isNull(), "null_ts").when(F.col("symbol").isNull(), "null_symbol")
              .when(F.col("price").isNull(), "null_price").when(F.col("qty").isNull(), "null_qty")
              .when(~F.col("symbol").rlike(r"\A[A-Z0-9]+\z"), "bad_symbol")
              .when((F.col("price") <= 0) | (F.col("qty") <= 0), "non_positive"))
    return t.withColumn("reason", reason).withColumn("quarantined", F.col("reason").isNotNull())


def late_arrivals(ticks: DataFrame, lateness_seconds: float = 600.0) -> DataFrame:
    """Trades whose ``received_at - ts`` exceeds the lateness, with the delay in µs."""
    t = dedup_trades(ticks.filter(F.col("ts").isNotNull()), "seq", "symbol", "ts", "received_at")
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    return (t.select("seq", "symbol", "ts", "received_at", delay.alias("delay_us"))
            .filter(F.col("delay_us") > F.lit(int(lateness_seconds * 1_000_000))))


def latest_price(ticks: DataFrame) -> DataFrame:
    """Price, ts and seq of every symbol's trade with the greatest (ts, seq).

    Repeats cannot change a maximum, so there is no de-duplication shuffle; the
    aggregation is hash-based on a packed (ts, seq) key.
    """
    t = complete_trades(ticks).select("symbol", "price", ts_seq_key(F.col("ts"), F.col("seq")).alias("_k"))
    g = t.groupBy("symbol").agg(F.max("_k").alias("_k"), F.max_by("price", "_k").alias("price"))
    return g.select("symbol", key_ts(F.col("_k")).alias("ts"), key_seq(F.col("_k")).alias("seq"), "price")


def ohlcv_bars(ticks: DataFrame, bar_interval: str = "1h", volume_type: str = PRICE_T) -> DataFrame:
    """Open, high, low, close, volume and trade count per symbol and bucket.

    Open and close are the first and last trade by (ts, seq). Buckets are
    epoch-aligned in UTC (weeks from Monday, months from the 1st).
    """
    t = clean_trades(ticks, "seq", "ts", "symbol", "price", "qty").select(
        "symbol", "price", "qty", bucket_start(F.col("ts"), bar_interval).alias("bar_start"),
        ts_seq_key(F.col("ts"), F.col("seq")).alias("_k"))
    g = t.groupBy("symbol", "bar_start").agg(
        F.min_by("price", "_k").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "_k").alias("close"), F.sum("qty").alias("volume"), F.count(F.lit(1)).alias("trades"))
    return g.select("symbol", F.lit(bar_interval).alias("bar_interval"), "bar_start", "open", "high", "low",
                    "close", F.col("volume").cast(volume_type).alias("volume"), "trades")


def close_bars(ticks: DataFrame, bar_interval: str = "1h") -> DataFrame:
    """Only the close of every bar. Repeated trades cannot change it, so they need not be
    dropped first and the trades are shuffled once, combined map-side."""
    t = complete_trades(ticks).select("symbol", "price", bucket_start(F.col("ts"), bar_interval).alias("bar_start"),
                                      ts_seq_key(F.col("ts"), F.col("seq")).alias("_k"))
    return t.groupBy("symbol", "bar_start").agg(F.max_by("price", "_k").alias("close"))


def vwap_bars(ticks: DataFrame, bar_interval: str = "1h") -> DataFrame:
    t = clean_trades(ticks, "seq", "ts", "symbol", "price", "qty").select(
        "symbol", "price", "qty", bucket_start(F.col("ts"), bar_interval).alias("bar_start"))
    g = t.groupBy("symbol", "bar_start").agg(
        F.sum("qty").alias("volume"), F.sum(F.col("price") * F.col("qty")).alias("notional"),
        F.count(F.lit(1)).alias("trades"))
    return g.select("symbol", "bar_start", F.col("volume").cast(SUM_T).alias("volume"),
                    F.col("notional").cast(NOTIONAL_T).alias("notional"),
                    F.when(F.col("volume") != 0, F.col("notional").cast("double") / F.col("volume").cast("double"))
                    .alias("vwap"), "trades")


def volume_bars(ticks: DataFrame, size: Decimal | int = 10) -> DataFrame:
    """Bars that close once ``size`` more of the price's currency has been traded.

    A trade belongs to the bar of the last multiple of ``size`` that the value traded
    before it has reached, so bars are a grouping by that multiple and a trade that passes
    several multiples closes one bar. The running value is exact and, like the bar numbers,
    is summed in hourly chunks: a symbol with most of the trades is spread over tasks.
    """
    exact, step = "decimal(37,16)", F.lit(Decimal(size)).cast(PRICE_T)
    t = clean_trades(ticks, "seq", "ts", "symbol", "price", "qty").filter("price > 0 and qty > 0").select(
        "symbol", "ts", "seq", "price", "qty", (F.col("price") * F.col("qty")).cast(exact).alias("value"))
    t = with_running_sum(t, ["symbol"], ["ts", "seq"], "value", "_after", bucket_index(F.col("ts"), "1h"))
    before = (F.col("_after") - F.col("value")).cast(exact)
    t = t.withColumn("_reached", (before - before % step).cast(exact)).withColumn("_k", ts_seq_key(F.col("ts"), F.col("seq")))
    bars = t.groupBy("symbol", "_reached").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.min_by("price", "_k").alias("open"),
        F.max("price").alias("high"), F.min("price").alias("low"), F.max_by("price", "_k").alias("close"),
        F.sum("qty").cast(SUM_T).alias("volume"), F.sum("value").cast(NOTIONAL_T).alias("value"),
        F.count(F.lit(1)).alias("trades"), (F.max("_after") - F.col("_reached") >= step).alias("closed"),
        F.lit(1).cast("long").alias("_one"))
    bars = with_running_sum(bars, ["symbol"], ["_reached"], "_one", "bar_no", bucket_index(F.col("first_ts"), "1h"))
    return bars.select("symbol", "bar_no", "first_ts", "last_ts", "open", "high", "low", "close", "volume", "value", "trades", "closed")


def order_flow_imbalance(ticks: DataFrame, bar_interval: str = "1h") -> DataFrame:
    t = clean_trades(ticks, "seq", "ts", "symbol", "qty", "aggressor").select(
        "symbol", "qty", "aggressor", bucket_start(F.col("ts"), bar_interval).alias("bar_start"))
    a = F.col("aggressor")
    zero = F.lit(0).cast(PRICE_T)
    g = t.groupBy("symbol", "bar_start").agg(
        F.sum(F.when(a == "buy", F.col("qty")).otherwise(zero)).cast(SUM_T).alias("buy_qty"),
        F.sum(F.when(a == "sell", F.col("qty")).otherwise(zero)).cast(SUM_T).alias("sell_qty"),
        F.sum(F.when(a.isNull() | ~a.isin("buy", "sell"), F.col("qty")).otherwise(zero)).cast(SUM_T).alias("unknown_qty"))
    tot = F.col("buy_qty") + F.col("sell_qty")
    return g.withColumn("imbalance", F.when(tot != 0, (F.col("buy_qty") - F.col("sell_qty")).cast("double") / tot.cast("double")))


def top_volume_symbols(ticks: DataFrame, k: int = 10) -> DataFrame:
    t = clean_trades(ticks, "seq", "ts", "symbol", "price", "qty").select(
        "symbol", "price", "qty", F.to_date("ts").alias("day"))
    g = t.groupBy("day", "symbol").agg(
        F.sum(F.col("price") * F.col("qty")).cast(NOTIONAL_T).alias("notional"),
        F.sum("qty").cast(SUM_T).alias("volume"), F.count(F.lit(1)).alias("trades"))
    w = Window.partitionBy("day").orderBy(F.col("notional").desc(), F.col("symbol").asc())
    return (g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int").alias("rank"), "symbol", "notional", "volume", "trades"))


# --- bar series -------------------------------------------------------------------------

def bar_returns(bars: DataFrame) -> DataFrame:
    """Log return of each bar's close over the previous existing bar of the symbol.

    Bars are aggregated data (one row per symbol and bucket), so a plain window per
    symbol is bounded by the length of the series, not by the number of trades.
    """
    w = Window.partitionBy("symbol").orderBy("bar_start")
    b = bars.select("symbol", "bar_start", "close", F.lag("close").over(w).alias("prev_close"),
                    F.lag("bar_start").over(w).alias("_prev_start"))
    lr = F.when((F.col("close") > 0) & (F.col("prev_close") > 0),
                F.ln(F.col("close").cast("double") / F.col("prev_close").cast("double")))
    return (b.filter(F.col("_prev_start").isNotNull())
            .select("symbol", "bar_start", "close", "prev_close", lr.alias("log_return")))


def rolling_volatility(returns: DataFrame, n: int = 24) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy("bar_start").rowsBetween(-(n - 1), 0)
    cnt = F.count("log_return").over(w)
    sd = F.stddev_samp("log_return").over(w)
    return returns.select("symbol", "bar_start", cnt.cast("int").alias("count"),
                          F.when(cnt >= n, sd).alias("volatility"))


def moving_averages(bars: DataFrame, short: int = 20, long: int = 50) -> DataFrame:
    base = Window.partitionBy("symbol").orderBy("bar_start")
    def sma(n: int) -> Column:
        w = base.rowsBetween(-(n - 1), 0)
        return F.when(F.count(F.lit(1)).over(w) >= n, F.avg(F.col("close").cast("double")).over(w))
    return bars.select("symbol", "bar_start", "close", sma(short).alias("sma_short"), sma(long).alias("sma_long"))


def ema_prices(bars: DataFrame, span: int = 20) -> DataFrame:
    """Recursive EMA per symbol: ema_0 = close_0, ema_i = a * close_i + (1 - a) * ema_(i-1).

    The recursion needs each symbol's bars in order. Bars (one row per symbol and
    bucket, bounded by the time span, not by the trade volume) are hash-partitioned by
    symbol and sorted within partitions; one ``mapInPandas`` pass then runs the
    recursion over consecutive rows, with no per-group pandas round trip.
    """
    alpha = 2.0 / (span + 1)

    def run(batches):
        import pandas as pd

        current, ema = None, None
        for pdf in batches:
            out = []
            for sym, start, close in zip(pdf["symbol"], pdf["bar_start"], pdf["close"]):
                c = float(close)
                if sym != current:
                    current, ema = sym, c
                else:
                    ema = alpha * c + (1 - alpha) * ema
                out.append((sym, start, close, ema))
            yield pd.DataFrame(out, columns=["symbol", "bar_start", "close", "ema"])

    ordered = (bars.select("symbol", "bar_start", "close").repartition("symbol")
               .sortWithinPartitions("symbol", "bar_start"))
    return ordered.mapInPandas(run, "symbol string, bar_start timestamp, close decimal(18,8), ema double")


def gap_filled_bars(bars: DataFrame, bar_interval: str = "1h") -> DataFrame:
    """Every bucket from a symbol's first to last bar; empty ones carry the previous close.

    Buckets between two bars are generated with ``sequence`` from the pair itself, so
    no calendar table and no per-symbol collection is needed.
    """
    b = bars.select("symbol", "bar_start", "open", "high", "low", "close", "volume", "trades",
                    bucket_index(F.col("bar_start"), bar_interval).alias("_i"))
    w = Window.partitionBy("symbol").orderBy("_i")
    b = b.withColumn("_next", F.lead("_i").over(w))
    real = b.select("symbol", "bar_start", "open", "high", "low", "close", "volume", "trades",
                    F.lit(False).alias("filled"))
    gaps = b.filter(F.col("_next") > F.col("_i") + 1).select(
        "symbol", "close", F.explode(F.sequence(F.col("_i") + 1, F.col("_next") - 1)).alias("_g"))
    zero = F.lit(0).cast(PRICE_T)
    filled = gaps.select("symbol", index_start(F.col("_g"), bar_interval).alias("bar_start"),
                         F.col("close").alias("open"), F.col("close").alias("high"), F.col("close").alias("low"),
                         "close", zero.alias("volume"), F.lit(0).cast("long").alias("trades"),
                         F.lit(True).alias("filled"))
    return real.unionByName(filled)


def price_jumps(ticks: DataFrame, threshold: float = 0.02, chunk: str = "1h") -> DataFrame:
    """Trades whose price moved more than ``threshold`` from the symbol's previous trade
    in (ts, seq) order. The per-symbol scan is split into time chunks."""
    t = clean_trades(ticks, "seq", "symbol", "ts", "price")
    t = with_previous(t, ["symbol"], ["ts", "seq"], ["price"], bucket_index(F.col("ts"), chunk))
    move = (F.col("price") - F.col("prev_price")).cast("double") / F.col("prev_price").cast("double")
    return (t.filter(F.col("prev_price") > 0)
            .select("seq", "symbol", "ts", "price", "prev_price", move.alias("move"))
            .filter(F.abs(F.col("move")) > F.lit(threshold)))


def trade_size_quantiles(ticks: DataFrame) -> DataFrame:
    """Exact nearest-rank p50, p90, p99 of trade size per symbol and UTC day."""
    t = dedup_trades(ticks.filter(F.col("ts").isNotNull() & F.col("symbol").isNotNull() & F.col("qty").isNotNull()),
                     "seq", "symbol", "ts", "qty")
    q = nearest_rank(t.select("symbol", F.to_date("ts").alias("day"), "qty"), ["symbol", "day"], "qty",
                     {"p50": 500, "p90": 900, "p99": 990}, unit=1e-8)
    return q.select("symbol", "day", F.col("n").alias("trades"), F.col("low").alias("min_qty"), "p50", "p90", "p99",
                    F.col("high").alias("max_qty"))


def approx_trade_size_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 per symbol and day with a mergeable quantile sketch
    (relative rank error about 1 / accuracy), plus the exact trade count."""
    t = dedup_trades(ticks.filter(F.col("ts").isNotNull() & F.col("symbol").isNotNull() & F.col("qty").isNotNull()),
                     "seq", "symbol", "ts", "qty")
    g = t.groupBy("symbol", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.percentile_approx("qty", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("symbol", "day", "trades", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def heavy_hitters(ticks: DataFrame, share: float = 0.01) -> DataFrame:
    """Per UTC day, symbols with at least ``share`` of the day's distinct trades.

    Counts per (day, symbol) are exact and combined map-side, so the shuffle carries
    one row per (task, day, symbol) whatever the skew; the day totals come from the
    same small table.
    """
    t = dedup_trades(ticks.filter(F.col("ts").isNotNull() & F.col("symbol").isNotNull()), "seq", "symbol", "ts")
    per = t.groupBy(F.to_date("ts").alias("day"), "symbol").agg(F.count(F.lit(1)).alias("est_trades"))
    w = Window.partitionBy("day")
    per = per.withColumn("day_trades", F.sum("est_trades").over(w))
    return per.filter(F.col("est_trades") >= F.col("day_trades") * F.lit(share)) \
        .select("day", "symbol", "est_trades", "day_trades")
