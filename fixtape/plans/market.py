"""Reports over the trade feed (``trade_ticks``) and book updates (``book_events``)."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixtape.operators import book as bk
from fixtape.operators import market as mkt
from fixtape.session import configure, run_dir
from fixtape.sources.tables import read_table

# A time inside the sample archive (2024-03-04 .. 2024-03-17): the default as-of time.
DEFAULT_AS_OF = "2024-03-10 12:00:00"


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "trade_ticks")


def _book(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "book_events")


# --- trades -----------------------------------------------------------------------------

def tick_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mkt.dedup_trades(_ticks(spark, tables_dir))


def tick_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Splits distinct trades into a clean table and a quarantine side table with
    reasons (partitions of ``<out_dir>/trades``); returns seq, symbol, quarantined and
    reason for every trade."""
    out_dir = out_dir or run_dir(spark, "tick_quarantine")
    q = mkt.tick_quarantine(_ticks(spark, tables_dir))
    # One pass writes both tables: <out_dir>/trades/quarantined=false is the clean
    # trades table, quarantined=true the side table with reasons.
    q.write.mode("overwrite").partitionBy("quarantined").parquet(f"{out_dir}/trades")
    schema = ("seq bigint, ts timestamp, received_at timestamp, symbol string, price decimal(18,8), "
              "qty decimal(18,8), aggressor string, reason string, quarantined boolean")
    stored = spark.read.schema(schema).parquet(f"{out_dir}/trades")
    return stored.select("seq", "symbol", "quarantined", "reason")


def tick_late_arrivals(spark: SparkSession, tables_dir: str, lateness_seconds: float = 600.0) -> DataFrame:
    return mkt.late_arrivals(_ticks(spark, tables_dir), lateness_seconds)


def latest_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mkt.latest_price(_ticks(spark, tables_dir))


def ohlcv_bars(spark: SparkSession, tables_dir: str, bar_interval: str = "1h") -> DataFrame:
    return mkt.ohlcv_bars(_ticks(spark, tables_dir), bar_interval)


def vwap_bars(spark: SparkSession, tables_dir: str, bar_interval: str = "1h") -> DataFrame:
    return mkt.vwap_bars(_ticks(spark, tables_dir), bar_interval)


def volume_bars(spark: SparkSession, tables_dir: str, size: Decimal | int = 10) -> DataFrame:
    """Bars of equal traded value, which compare busy and quiet markets."""
    return mkt.volume_bars(_ticks(spark, tables_dir), size)


def order_flow_imbalance(spark: SparkSession, tables_dir: str, bar_interval: str = "1h") -> DataFrame:
    return mkt.order_flow_imbalance(_ticks(spark, tables_dir), bar_interval)


def top_volume_symbols(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return mkt.top_volume_symbols(_ticks(spark, tables_dir), k)


def bar_returns(spark: SparkSession, tables_dir: str, bar_interval: str = "1h") -> DataFrame:
    return mkt.bar_returns(mkt.close_bars(_ticks(spark, tables_dir), bar_interval))


def rolling_volatility(spark: SparkSession, tables_dir: str, n: int = 24, bar_interval: str = "1h") -> DataFrame:
    return mkt.rolling_volatility(bar_returns(spark, tables_dir, bar_interval), n)


def moving_averages(spark: SparkSession, tables_dir: str, short: int = 20, long: int = 50) -> DataFrame:
    return mkt.moving_averages(mkt.close_bars(_ticks(spark, tables_dir), "1h"), short, long)


def ema_prices(spark: SparkSession, tables_dir: str, span: int = 20) -> DataFrame:
    return mkt.ema_prices(mkt.close_bars(_ticks(spark, tables_dir), "1h"), span)


def gap_filled_bars(spark: SparkSession, tables_dir: str, bar_interval: str = "1h") -> DataFrame:
    return mkt.gap_filled_bars(mkt.ohlcv_bars(_ticks(spark, tables_dir), bar_interval), bar_interval)


def price_jump_alerts(spark: SparkSession, tables_dir: str, threshold: float = 0.02) -> DataFrame:
    return mkt.price_jumps(_ticks(spark, tables_dir), threshold)


def trade_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mkt.trade_size_quantiles(_ticks(spark, tables_dir))


def approx_trade_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mkt.approx_trade_size_quantiles(_ticks(spark, tables_dir))


def heavy_hitter_symbols(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    return mkt.heavy_hitters(_ticks(spark, tables_dir), share)


def return_correlation(spark: SparkSession, tables_dir: str, min_overlap: int = 24) -> DataFrame:
    from fixtape.operators.correlation import pairwise_correlation
    r = mkt.bar_returns(mkt.close_bars(_ticks(spark, tables_dir), "1h"))
    return pairwise_correlation(r.filter(F.col("log_return").isNotNull()), min_overlap)


# --- book -------------------------------------------------------------------------------

def book_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.book_state(_book(spark, tables_dir))


def book_depth(spark: SparkSession, tables_dir: str, limit: int = 100, symbol: str | None = None) -> DataFrame:
    return bk.book_depth(bk.book_state(_book(spark, tables_dir)), limit, symbol)


def book_snapshot_asof(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return bk.book_state(_book(spark, tables_dir), as_of=as_of).select("symbol", "side", "price", "qty", "ts")


def book_imbalance(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return bk.book_imbalance(bk.book_state(_book(spark, tables_dir)), n)


def depth_liquidity_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.liquidity_bands(bk.book_state(_book(spark, tables_dir)))


def approx_distinct_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.approx_distinct_levels(_book(spark, tables_dir))


def top_of_book_series(spark: SparkSession, tables_dir: str, chunk_rows: int = 50_000) -> DataFrame:
    """Best bid and ask of each symbol after every valid book update, in (ts, seq) order."""
    from fixtape.operators.replay import top_of_book_series as replay
    return replay(_book(spark, tables_dir), chunk_rows)


def trade_quote_asof(spark: SparkSession, tables_dir: str, chunk_rows: int = 50_000) -> DataFrame:
    """Each trade with the quote prevailing at its time (the book after all updates with
    ts at or before the trade), the mid, the inferred direction and effective spread."""
    from fixtape.operators.replay import quotes_at
    trades = mkt.clean_trades(_ticks(spark, tables_dir), "seq", "symbol", "ts", "price")
    m = quotes_at(trades, _book(spark, tables_dir), chunk_rows)
    mid = (F.col("best_bid").cast("double") + F.col("best_ask").cast("double")) / 2
    m = m.withColumn("mid", mid)
    p = F.col("price").cast("double")
    return m.select("seq", "symbol", "ts", "price", "best_bid", "best_ask", "mid",
                    F.when(p > F.col("mid"), "buy").when(p < F.col("mid"), "sell").alias("sign"),
                    (F.lit(2.0) * F.abs(p - F.col("mid")) / F.col("mid")).alias("eff_spread"))


def symbol_return_clusters(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Symbols clustered by the behaviour of their hourly returns (k-means)."""
    from fixtape.operators.models import return_clusters
    return return_clusters(mkt.ohlcv_bars(_ticks(spark, tables_dir), "1h"), k)


def next_bar_direction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression of the next hourly close's direction, trained on the
    earlier three quarters of the bars and scored on all of them."""
    from fixtape.operators.models import direction_model
    return direction_model(mkt.ohlcv_bars(_ticks(spark, tables_dir), "1h"))


def quoted_spread_profile(spark: SparkSession, tables_dir: str, chunk_rows: int = 50_000) -> DataFrame:
    """Market quality per symbol and UTC hour from the replayed top of book.

    For every valid book update the best bid and ask after it are known (see
    ``top_of_book_series``). Per hour: ``updates``; ``two_sided`` updates after which
    both sides exist; ``crossed`` among those with bid >= ask; mean, min and max
    quoted spread and the mean spread in basis points of mid over two-sided,
    uncrossed updates; null when there is none.
    """
    from fixtape.functions.buckets import bucket_start
    from fixtape.operators.replay import top_of_book_series as replay
    q = replay(_book(spark, tables_dir), chunk_rows)
    both = F.col("best_bid").isNotNull() & F.col("best_ask").isNotNull()
    normal = both & (F.col("best_bid") < F.col("best_ask"))
    mid = (F.col("best_bid") + F.col("best_ask")).cast("double") / 2
    bps = F.col("spread").cast("double") / mid * 10000
    g = q.groupBy("symbol", bucket_start(F.col("ts"), "1h").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_if(both).alias("two_sided"),
        F.count_if(both & ~normal).alias("crossed"),
        F.avg(F.when(normal, F.col("spread").cast("double"))).alias("mean_spread"),
        F.min(F.when(normal, F.col("spread"))).alias("min_spread"),
        F.max(F.when(normal, F.col("spread"))).alias("max_spread"),
        F.avg(F.when(normal, bps)).alias("mean_spread_bps"))
    return g


def market_order_cost(spark: SparkSession, tables_dir: str, notional: float = 10_000) -> DataFrame:
    """Price of a market order of a given value against the current book of every symbol."""
    return bk.market_order_cost(bk.book_state(_book(spark, tables_dir)), notional)


def trade_markouts(spark: SparkSession, tables_dir: str, horizons: Sequence[int] = (1, 60, 300), chunk_rows: int = 50_000) -> DataFrame:
    """Where the market stood some seconds after each trade.

    ``mid_then`` is the middle of the book after all updates up to that time, and
    ``markout`` how far it moved in favour of the side that took the trade. Both are null
    where a side of the book is empty or the book's record ends before."""
    from fixtape.operators.replay import quotes_at
    trades = mkt.clean_trades(_ticks(spark, tables_dir), "seq", "symbol", "ts", "price", "aggressor")
    book = _book(spark, tables_dir)
    end = bk.valid_updates(book).agg(F.max(F.unix_micros("ts"))).first()[0]
    probes = trades.withColumn("_h", F.explode(F.array(*map(F.lit, horizons)))).select(
        "seq", "symbol", F.timestamp_micros(F.unix_micros("ts") + F.col("_h") * 1_000_000).alias("ts"), "price",
        F.concat_ws(" ", F.col("_h").cast("string"), "aggressor").alias("label"))
    q = quotes_at(probes, book, chunk_rows).withColumn("_l", F.split("label", " ", 2))
    horizon, then = F.col("_l")[0].cast("int"), F.unix_micros("ts")
    mid = ((F.col("best_bid") + F.col("best_ask")) * F.lit(Decimal("0.5"))).cast("decimal(19,9)")
    q = q.withColumn("mid_then", F.when(then <= F.lit(end), mid))
    side = F.get("_l", F.lit(1))
    return q.select("seq", horizon.alias("horizon_seconds"), "symbol",
                    F.timestamp_micros(then - horizon * F.lit(1_000_000).cast("long")).alias("ts"), "price", "mid_then",
                    F.when(side == "buy", F.col("mid_then") - F.col("price"))
                    .when(side == "sell", F.col("price") - F.col("mid_then")).cast("decimal(20,9)").alias("markout"))


def book_spread_profile(spark: SparkSession, tables_dir: str, chunk_rows: int = 50_000) -> DataFrame:
    """Spread and size at the best prices per symbol and UTC hour, weighted by the time for
    which each quote stood. Only time with both sides quoted counts; a quote that lasts
    over several hours counts in each."""
    from fixtape.functions.buckets import bucket_index, index_start
    from fixtape.operators.replay import top_of_book_series as replay
    from fixtape.operators.sequence import with_previous
    state = ["best_bid", "bid_qty", "best_ask", "ask_qty"]
    q = replay(_book(spark, tables_dir), chunk_rows).filter("symbol is not null")
    q = q.groupBy("symbol", "ts").agg(F.max_by(F.struct(*state), "seq").alias("q")).select("symbol", "ts", "q.*")
    q = with_previous(q, ["symbol"], ["ts"], ["ts", *state], bucket_index(F.col("ts"), "1h"))
    q = q.filter("prev_best_bid is not null and prev_best_ask is not null")
    hour = F.explode(F.sequence(bucket_index(F.col("prev_ts"), "1h"), bucket_index(F.col("ts"), "1h")))
    q = q.withColumn("_hour", hour).withColumn("hour_start", index_start(F.col("_hour"), "1h"))
    start = F.unix_micros("hour_start")
    held = F.least(F.unix_micros("ts"), start + 3_600_000_000) - F.greatest(F.unix_micros("prev_ts"), start)
    q = q.withColumn("_s", held / F.lit(1e6)).filter("_s > 0")
    mean = lambda value: F.sum(value.cast("double") * F.col("_s")) / F.sum("_s")
    return q.groupBy("symbol", "hour_start").agg(
        F.sum("_s").alias("quoted_seconds"), mean(F.col("prev_best_ask") - F.col("prev_best_bid")).alias("avg_spread"),
        mean(F.col("prev_bid_qty")).alias("avg_bid_qty"), mean(F.col("prev_ask_qty")).alias("avg_ask_qty"))
