"""Operators over order-book level updates (``book_events``).

An update sets the absolute size of one (symbol, side, price) level; size 0 removes
it. The live book is therefore "last update per level, kept when its size is
positive" — filtering zeros before choosing the last update would bring removed
levels back. The per-level aggregation is keyed by price as well as symbol, so a
busy symbol spreads over many keys, and it combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixtape.functions.ordering import key_seq, key_ts, ts_seq_key

SUM_T = "decimal(28,8)"
BANDS_BPS = (10, 50, 100, 500)
#: Runs that the moments of one symbol are split into at most, so that a list of them stays short.
MOST_RUNS = 200


def valid_updates(updates: DataFrame) -> DataFrame:
    """Updates with ts, price and qty present and side exactly ``bid`` or ``ask``."""
    return updates.filter(F.col("ts").isNotNull() & F.col("price").isNotNull() & F.col("qty").isNotNull()
                          & F.col("side").isin("bid", "ask"))


def book_state(updates: DataFrame, as_of=None) -> DataFrame:
    """Live levels: for each (symbol, side, price) the size of the update with the
    greatest (ts, seq), kept when positive. With ``as_of``, only updates with
    ``ts <= as_of`` count (judged by event time, whatever their arrival)."""
    u = valid_updates(updates)
    if as_of is not None:
        u = u.filter(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    u = u.select("symbol", "side", "price", "qty", ts_seq_key(F.col("ts"), F.col("seq")).alias("_k"))
    last = u.groupBy("symbol", "side", "price").agg(F.max("_k").alias("_k"), F.max_by("qty", "_k").alias("qty"))
    return (last.filter(F.col("qty") > 0)
            .select("symbol", "side", "price", "qty", key_ts(F.col("_k")).alias("ts"), key_seq(F.col("_k")).alias("seq")))


def _signed_rank() -> Window:
    best_first = F.when(F.col("side") == "bid", -F.col("price")).otherwise(F.col("price"))
    return Window.partitionBy("symbol", "side").orderBy(best_first)


def book_depth(book: DataFrame, limit: int = 100, symbol: str | None = None) -> DataFrame:
    """Best ``limit`` live levels per symbol and side (highest bids, lowest asks).

    ``row_number() <= limit`` lets Spark trim each partition before the shuffle
    (window group limit), so the ranking moves at most ``limit`` rows per
    (task, symbol, side)."""
    if symbol is not None:
        book = book.filter(F.col("symbol") == symbol)
    ranked = book.withColumn("level", F.row_number().over(_signed_rank()))
    return (ranked.filter(F.col("level") <= limit)
            .select("symbol", "side", F.col("level").cast("int").alias("level"), "price", "qty"))


def best_quotes(book: DataFrame) -> DataFrame:
    """Per symbol: best bid (highest live bid) and best ask (lowest live ask)."""
    return book.groupBy("symbol").agg(
        F.max(F.when(F.col("side") == "bid", F.col("price"))).alias("best_bid"),
        F.min(F.when(F.col("side") == "ask", F.col("price"))).alias("best_ask"))


def book_imbalance(book: DataFrame, n: int = 10) -> DataFrame:
    top = book_depth(book, limit=n)
    zero = F.lit(0).cast(SUM_T)
    g = top.groupBy("symbol").agg(
        F.coalesce(F.sum(F.when(F.col("side") == "bid", F.col("qty"))), zero).cast(SUM_T).alias("bid_qty"),
        F.coalesce(F.sum(F.when(F.col("side") == "ask", F.col("qty"))), zero).cast(SUM_T).alias("ask_qty"))
    tot = F.col("bid_qty") + F.col("ask_qty")
    return g.withColumn("imbalance", F.when(tot != 0, (F.col("bid_qty") - F.col("ask_qty")).cast("double") / tot.cast("double")))


def liquidity_bands(book: DataFrame, bands_bps=BANDS_BPS) -> DataFrame:
    """Visible size and notional within each band (basis points of mid) around mid.

    The mids are one row per symbol and are joined back by symbol; one aggregation then
    sums all bands of a side.
    """
    q = best_quotes(book).filter(F.col("best_bid").isNotNull() & F.col("best_ask").isNotNull())
    # Twice the mid keeps the band test in exact decimal arithmetic:
    # |price - mid| <= mid * bps / 10000  <=>  |2 * price - 2 * mid| * 10000 <= 2 * mid * bps.
    mids = q.select("symbol", (F.col("best_bid") + F.col("best_ask")).alias("twice_mid"))
    far = F.abs(F.col("price") * 2 - F.col("twice_mid")) * F.lit(10000)
    within = lambda bps: far <= F.col("twice_mid") * F.lit(bps)
    zero = F.lit(0).cast(SUM_T)
    sums = [F.struct(
        F.lit(bps).alias("band_bps"),
        F.coalesce(F.sum(F.when(within(bps), F.col("qty"))), zero).cast(SUM_T).alias("qty"),
        F.coalesce(F.sum(F.when(within(bps), F.col("price").cast("double") * F.col("qty").cast("double"))), F.lit(0.0)).alias("notional"),
        F.count_if(within(bps)).alias("levels")) for bps in bands_bps]
    sides = book.join(mids, "symbol").groupBy("symbol", "side").agg(F.array(*sums).alias("_bands"))
    return sides.select("symbol", "side", F.inline("_bands"))


def approx_distinct_levels(updates: DataFrame) -> DataFrame:
    """Per symbol, side and UTC day: the update count and the number of distinct prices.

    A HyperLogLog sketch only bounds its error statistically: with thousands of
    small groups some two-price group collides and is off by half. The distinct
    (symbol, side, day, price) keys are bounded by the price grid, not by the update
    volume, and combine map-side, so counting them exactly in two aggregation steps
    costs about what a sketch does and always meets the bound."""
    u = updates.filter(F.col("ts").isNotNull() & F.col("price").isNotNull() & F.col("side").isin("bid", "ask"))
    per_price = u.groupBy("symbol", "side", F.to_date("ts").alias("day"), "price").agg(F.count(F.lit(1)).alias("_n"))
    return per_price.groupBy("symbol", "side", "day").agg(
        F.sum("_n").alias("updates"), F.count(F.lit(1)).alias("levels"))


def crossed(quotes: DataFrame) -> Column:
    return quotes["best_bid"].isNotNull() & quotes["best_ask"].isNotNull() & (quotes["best_bid"] >= quotes["best_ask"])


def market_order_cost(book: DataFrame, notional: float = 10_000) -> DataFrame:
    """What a market order worth ``notional`` pays against the live levels of each symbol.

    A ``buy`` takes asks from the lowest price up, a ``sell`` takes bids from the highest
    down, the last level only in part. ``complete`` tells whether the book holds enough."""
    order = F.lit(notional).cast("decimal(38,16)")
    value = F.col("price") * F.col("qty")
    levels = book.filter("price > 0").withColumn("_upto", F.sum(value).over(_signed_rank().rowsBetween(Window.unboundedPreceding, 0)))
    taken = levels.withColumn("_before", F.col("_upto") - value).filter(F.col("_before") < order)
    whole = F.coalesce(F.sum(F.when(F.col("_upto") <= order, F.col("qty"))).cast("double"), F.lit(0.0))
    part = F.coalesce(F.sum(F.when(F.col("_upto") > order, (order - F.col("_before")).cast("double") / F.col("price").cast("double"))), F.lit(0.0))
    g = taken.groupBy("symbol", "side").agg(
        F.min("price").alias("_lowest"), F.max("price").alias("_highest"), F.count(F.lit(1)).alias("levels"),
        F.least(F.max("_upto"), order).cast("double").alias("filled"), (whole + part).alias("qty"), (F.max("_upto") >= order).alias("complete"))
    ask = F.col("side") == "ask"
    return g.select("symbol", F.when(ask, "buy").otherwise("sell").alias("side"),
                    F.when(ask, F.col("_lowest")).otherwise(F.col("_highest")).alias("best_price"),
                    "levels", "filled", "qty", (F.col("filled") / F.col("qty")).alias("avg_price"), "complete")


def level_intervals(updates: DataFrame) -> DataFrame:
    """Live sizes of every level with the time from which, and up to which, they hold:
    symbol, side, price, qty, ``since`` and ``until`` (null for the current size)."""
    u = valid_updates(updates).select("symbol", "side", "price", "qty", "ts", "seq")
    later = Window.partitionBy("symbol", "side", "price").orderBy("ts", "seq")
    return u.withColumn("until", F.lead("ts").over(later)).filter("qty > 0").withColumnRenamed("ts", "since").drop("seq")


def books_at(updates: DataFrame, moments: DataFrame) -> DataFrame:
    """Best levels of many books at once: for every row of ``moments(id, symbol, at, depth)``
    the ``depth`` best levels per side that were live ``at`` that time (id, side, price, qty).

    Successive moments of a symbol form runs of 10, or more so that no symbol has over
    ``MOST_RUNS``. A level is sent once to every run in which it was live, so a busy symbol
    spreads over its runs. There it meets the moments only if fewer than ``depth`` better
    levels stay for the whole run; otherwise it is in none of the answers."""
    symbol = Window.partitionBy("symbol")
    size = F.greatest(F.lit(10), F.count(F.lit(1)).over(symbol) / MOST_RUNS)
    asked = moments.filter("symbol is not null").withColumn("run", F.floor((F.rank().over(symbol.orderBy("at")) - 1) / size))
    runs = asked.groupBy("symbol", "run").agg(F.min("at").alias("first"), F.max("at").alias("last"))

    live_after = lambda at: F.col("until").isNull() | (F.col("until") > F.col(at))
    levels = level_intervals(updates).withColumnRenamed("symbol", "_symbol").join(
        F.broadcast(runs), (F.col("_symbol") == F.col("symbol")) & (F.col("since") <= F.col("last")) & live_after("first"))
    whole = (F.col("since") <= F.col("first")) & live_after("last")
    # Bids are negated, so that the lowest value is the best on both sides.
    signed = lambda price: F.when(F.col("side") == "bid", -F.col(price)).otherwise(F.col(price))
    levels = levels.select("symbol", "run", "side", signed("price").alias("best"), "qty", "since", "until", whole.alias("whole")).repartition("symbol", "run")

    better = Window.partitionBy("symbol", "run", "side").orderBy("best").rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn("ahead", F.count_if("whole").over(better)).drop("whole")
    met = levels.join(asked, ["symbol", "run"]).filter((F.col("ahead") < F.col("depth")) & (F.col("since") <= F.col("at")) & live_after("at"))
    place = F.row_number().over(Window.partitionBy("symbol", "run", "id", "side").orderBy("best"))
    return met.withColumn("place", place).filter("place <= depth").select("id", "side", signed("best").alias("price"), "qty")
