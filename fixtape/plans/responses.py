"""Jobs and reports over the archive of exchange REST responses (``api_responses``).

The archive is small next to the trade and book feeds (one row per HTTP request),
but bodies can be large; every decoding step is row-local and filters on the
request columns (endpoint, status, symbol, interval) come first so they reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixtape.functions.buckets import bucket_index, bucket_start, index_start, interval_micros
from fixtape.functions.json import has_code_member, is_json, starts_array
from fixtape.operators import book as book_ops
from fixtape.operators import market as mkt
from fixtape.operators import responses as rsp
from fixtape.operators.asof import asof_last
from fixtape.operators.sequence import with_previous
from fixtape.session import configure, run_dir
from fixtape.sources.sinks import response_sink, write_partitioned
from fixtape.sources.tables import read_table

# The busiest symbol of the sample archive; default for single-symbol requests.
DEFAULT_SYMBOL = "NEDUEUR"
KLINE_INTERVALS = ("1m", "15m", "1h", "4h", "1d")


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "api_responses")


def response_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with its request columns and ``body_is_json``."""
    return rsp.response_scan(_responses(spark, tables_dir))


def response_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rsp.response_status(_responses(spark, tables_dir))


def response_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Usable or quarantined with a reason; quarantined rows (with their request
    columns and body) are written to ``<out_dir>/quarantine``."""
    out_dir = out_dir or run_dir(spark, "response_quarantine")
    r = _responses(spark, tables_dir)
    reason = rsp.quarantine_reason(F.col("endpoint"), F.col("status"), F.col("body"))
    flagged = r.withColumn("reason", reason)
    flagged.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return rsp.response_quarantine(r)


def response_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _responses(spark, tables_dir)
    b = F.col("body")
    bad = (F.col("status") == 200) & (b.isNull() | ~is_json(b) | has_code_member(b))
    return (r.groupBy("endpoint", F.date_trunc("hour", "fetched_at").alias("hour_start"), "status")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(bad).alias("bad_body"))
            .select("endpoint", "hour_start", "status", (F.col("status") == 200).alias("ok"), "requests", "bad_body"))


def response_fetch_gaps(spark: SparkSession, tables_dir: str, threshold_seconds: float = 7200.0) -> DataFrame:
    """Stretches longer than the threshold between usable fetches of each requested
    series (endpoint, symbol, interval; nulls equal)."""
    r = _responses(spark, tables_dir)
    s = r.filter(rsp.usable(r)).select("endpoint", "symbol", "bar_interval", "fetched_at", "response_id")
    s = with_previous(s, ["endpoint", "symbol", "bar_interval"], ["fetched_at", "response_id"], ["fetched_at"],
                      bucket_index(F.col("fetched_at"), "1d"))
    secs = (F.unix_micros("fetched_at") - F.unix_micros("prev_fetched_at")) / F.lit(1_000_000.0)
    return (s.filter(secs > F.lit(threshold_seconds))
            .select("endpoint", "symbol", "bar_interval", F.col("prev_fetched_at").alias("gap_start"),
                    F.col("fetched_at").alias("gap_end"), secs.alias("gap_seconds")))


# --- price lists ------------------------------------------------------------------------

def market_price_snapshot_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archived price lists to a prices table partitioned by fetch date.

    The archive is read with its declared schema, bodies that are not valid JSON are
    flagged and skipped, and each listed element of a successful body becomes a row.
    """
    out_dir = out_dir or run_dir(spark, "market_price_snapshot_job")
    scanned = rsp.response_scan(_responses(spark, tables_dir)).filter(F.col("body_is_json"))
    prices = rsp.ticker_ingest(scanned).select("response_id", "ts", "symbol", "price",
                                               F.to_date("ts").alias("fetch_date"))
    write_partitioned(prices, f"{out_dir}/prices", ["fetch_date"])
    schema = "response_id bigint, ts timestamp, symbol string, price decimal(18,8), fetch_date date"
    return spark.read.schema(schema).parquet(f"{out_dir}/prices").drop("fetch_date")


def ticker_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each symbol's listed price between consecutive price-list snapshots."""
    p = rsp.listed_prices(_responses(spark, tables_dir))
    p = with_previous(p, ["symbol"], ["ts", "response_id"], ["price"], bucket_index(F.col("ts"), "1d"))
    change = F.col("price") - F.col("prev_price")
    return (p.filter(F.col("prev_price").isNotNull())
            .select("symbol", "response_id", "ts", "price", "prev_price", change.alias("change"),
                    F.when(F.col("prev_price") != 0, change.cast("double") / F.col("prev_price").cast("double"))
                    .alias("pct_change")))


def ticker_top_movers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    p = rsp.listed_prices(_responses(spark, tables_dir))
    order = F.struct("ts", "response_id")
    g = p.groupBy(F.to_date("ts").alias("day"), "symbol").agg(
        F.min_by("price", order).alias("first_price"), F.max_by("price", order).alias("last_price"),
        F.count(F.lit(1)).alias("_n"))
    g = g.filter((F.col("_n") > 1) & (F.col("first_price") != 0)).withColumn(
        "pct_change", (F.col("last_price") - F.col("first_price")).cast("double") / F.col("first_price").cast("double"))
    w = Window.partitionBy("day").orderBy(F.abs("pct_change").desc(), F.col("symbol").asc())
    return (g.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("day", "rank", "symbol", "first_price", "last_price", "pct_change"))


def ticker_tick_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed price next to the last trade at or before the snapshot time."""
    configure(spark)
    p = rsp.listed_prices(_responses(spark, tables_dir)).select(
        "response_id", "symbol", F.col("ts").alias("fetched_at"), "price")
    t = mkt.clean_trades(read_table(spark, tables_dir, "trade_ticks"), "symbol", "ts", "seq", "price")
    m = asof_last(p, "fetched_at", t, "ts", "seq", ["symbol"],
                  {"last_trade_ts": F.col("ts"), "last_trade_price": F.col("price")})
    diff = F.col("price") - F.col("last_trade_price")
    return m.select("response_id", "symbol", "fetched_at", "price", "last_trade_ts", "last_trade_price",
                    diff.alias("diff"),
                    F.when(F.col("last_trade_price") != 0, diff.cast("double") / F.col("last_trade_price").cast("double"))
                    .alias("pct_diff"))


# --- order books ------------------------------------------------------------------------

def depth_snapshot_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archived order books to one row per side and level, partitioned by fetch date."""
    out_dir = out_dir or run_dir(spark, "depth_snapshot_job")
    levels = rsp.depth_ingest(_responses(spark, tables_dir)).withColumn("fetch_date", F.to_date("fetched_at"))
    write_partitioned(levels, f"{out_dir}/levels", ["fetch_date"])
    schema = ("response_id bigint, fetched_at timestamp, symbol string, last_update_id bigint, side string, "
              "level int, price decimal(18,8), qty decimal(18,8), fetch_date date")
    return spark.read.schema(schema).parquet(f"{out_dir}/levels").drop("fetch_date")


def depth_snapshot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rsp.depth_summary(_responses(spark, tables_dir))


def depth_book_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived order book beside the one rebuilt from updates at its fetch time:
    per response and side, how many levels each has and how many of them agree."""
    responses = _responses(spark, tables_dir)
    fetched = rsp.depth_books(responses).select("response_id", "symbol", "fetched_at")
    listed = rsp.depth_ingest(responses).filter("price is not null and qty is not null").groupBy("response_id", "side", "price").agg(
        F.min_by("qty", "level").alias("listed"))
    depth = responses.select("response_id", F.coalesce("request_limit", F.lit(100)).alias("depth"))
    moments = fetched.join(depth, "response_id").select(
        F.col("response_id").alias("id"), "symbol", F.col("fetched_at").alias("at"), "depth")
    rebuilt = book_ops.books_at(read_table(spark, tables_dir, "book_events"), moments)
    none = F.lit(None).cast("decimal(18,8)")
    levels = listed.withColumn("rebuilt", none).unionByName(rebuilt.select(
        F.col("id").alias("response_id"), "side", "price", none.alias("listed"), F.col("qty").alias("rebuilt")))
    both = levels.groupBy("response_id", "side", "price").agg(F.max("listed").alias("s"), F.max("rebuilt").alias("b"))
    counts = {"snapshot_levels": "s is not null", "book_levels": "b is not null", "same_qty": "s = b", "other_qty": "s <> b",
              "only_snapshot": "s is not null and b is null", "only_book": "s is null and b is not null"}
    found = both.groupBy("response_id", "side").agg(*(F.count_if(F.expr(test)).alias(name) for name, test in counts.items()))
    sides = fetched.withColumn("side", F.explode(F.array(F.lit("bid"), F.lit("ask"))))
    return sides.join(found, ["response_id", "side"], "left").fillna(0, list(counts)).select(
        "response_id", "side", "symbol", "fetched_at", *counts)


def depth_crossed_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots and current books whose best bid is at or above the best ask."""
    snap = rsp.depth_summary(_responses(spark, tables_dir))
    snap = snap.filter(book_ops.crossed(snap)).select(
        F.lit("snapshot").alias("source"), "symbol", F.col("response_id").cast("string").alias("ref"),
        "best_bid", "best_ask")
    live = book_ops.book_state(read_table(spark, tables_dir, "book_events"))
    q = book_ops.best_quotes(live)
    cur = q.filter(book_ops.crossed(q)).select(F.lit("book").alias("source"), "symbol", F.lit("current").alias("ref"),
                                               "best_bid", "best_ask")
    both = snap.unionByName(cur)
    return both.withColumn("crossed_by", F.col("best_bid") - F.col("best_ask"))


# --- candles ----------------------------------------------------------------------------

BARS_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("elem", T.IntegerType()), T.StructField("elems", T.IntegerType()),
    T.StructField("bar_start", T.TimestampType()),
    *[T.StructField(c, T.DecimalType(18, 8)) for c in rsp.CANDLE],
    T.StructField("symbol", T.StringType()), T.StructField("bar_interval", T.StringType()),
])


def kline_history_job(spark: SparkSession, tables_dir: str, symbol: str = DEFAULT_SYMBOL, bar_interval: str = "1h",
                      start=None, end=None, out_dir: str | None = None) -> DataFrame:
    """One symbol's candle history at one interval, latest fetch of each candle winning.

    All candle responses are decoded once into ``<out_dir>/bars`` (Parquet partitioned
    by symbol and interval), so later histories read only their partition; the
    whole history is written to ``<out_dir>/history`` with the same partitioning, and
    ``start`` and ``end`` only limit what is returned.
    """
    out_dir = out_dir or run_dir(spark, "kline_history_job")
    candles = rsp.kline_ingest(_responses(spark, tables_dir))
    write_partitioned(candles.select(*[f.name for f in BARS_SCHEMA.fields]), f"{out_dir}/bars",
                      ["symbol", "bar_interval"])
    bars = spark.read.schema(BARS_SCHEMA).parquet(f"{out_dir}/bars")
    hist = rsp.latest_candles(bars.filter((F.col("symbol") == symbol) & (F.col("bar_interval") == bar_interval)))
    write_partitioned(hist, f"{out_dir}/history", ["symbol", "bar_interval"])
    if start is not None:
        hist = hist.filter(F.col("bar_start") >= F.lit(start).cast("timestamp"))
    if end is not None:
        hist = hist.filter(F.col("bar_start") < F.lit(end).cast("timestamp"))
    return hist


def kline_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles whose values differ between the responses that fetched them."""
    c = rsp.kline_ingest(_responses(spark, tables_dir))
    key = ["symbol", "bar_interval", "bar_start"]
    versions = c.groupBy(*key, *rsp.CANDLE).agg(F.lit(1).alias("_one")).groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"))
    order = F.struct("fetched_at", "response_id", "elem")
    stats = c.groupBy(*key).agg(
        F.count_distinct("response_id").alias("fetches"), F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.max_by(F.col("elem") == F.col("elems") - 1, order).alias("is_last_open"))
    return (versions.filter(F.col("versions") > 1).join(stats, key)
            .select(*key, "versions", "fetches", "first_fetched", "last_fetched", "is_last_open"))


def kline_missing_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing candles inside each (symbol, interval) fetched history."""
    c = rsp.kline_ingest(_responses(spark, tables_dir)).filter(F.col("bar_interval").isin(*KLINE_INTERVALS))
    iv = F.col("bar_interval")
    index = F.coalesce(*[F.when(iv == i, bucket_index(F.col("bar_start"), i)) for i in KLINE_INTERVALS])
    starts = c.select("symbol", "bar_interval", index.alias("_i")).distinct()
    s = with_previous(starts, ["symbol", "bar_interval"], ["_i"], ["_i"], F.floor(F.col("_i") / 4096))
    s = s.filter(F.col("_i") > F.col("prev__i") + 1)

    def start_of(i: F.Column) -> F.Column:
        return F.coalesce(*[F.when(iv == name, index_start(i, name)) for name in KLINE_INTERVALS])

    return s.select("symbol", "bar_interval", start_of(F.col("prev__i") + 1).alias("gap_start"),
                    start_of(F.col("_i") - 1).alias("gap_end"), (F.col("_i") - F.col("prev__i") - 1).alias("missing"))


def _latest_closed_hourly(responses: DataFrame) -> DataFrame:
    c = rsp.kline_ingest(responses.filter(F.col("bar_interval") == "1h"))
    c = c.filter(F.col("elem") < F.col("elems") - 1)
    return rsp.latest_candles(c)


def kline_tick_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchange hourly candles next to candles rebuilt from trades (full outer match)."""
    k = _latest_closed_hourly(_responses(spark, tables_dir)).select(
        "symbol", "bar_start", F.col("close").alias("kline_close"), F.col("volume").alias("kline_volume"))
    t = mkt.ohlcv_bars(read_table(spark, tables_dir, "trade_ticks"), "1h", volume_type="decimal(28,8)").select(
        "symbol", "bar_start", F.col("close").alias("tick_close"), F.col("volume").alias("tick_volume"))
    j = k.withColumn("in_klines", F.lit(True)).join(t.withColumn("in_ticks", F.lit(True)), ["symbol", "bar_start"], "full")
    return j.select("symbol", "bar_start", F.coalesce("in_klines", F.lit(False)).alias("in_klines"),
                    F.coalesce("in_ticks", F.lit(False)).alias("in_ticks"), "kline_close", "tick_close",
                    (F.col("tick_close") - F.col("kline_close")).alias("close_diff"),
                    (F.col("tick_volume") - F.col("kline_volume")).alias("volume_diff"))


BACKFILL_SCHEMA = ("symbol string, bar_start timestamp, open decimal(18,8), high decimal(18,8), low decimal(18,8), "
                   "close decimal(18,8), volume decimal(18,8), source string, bar_date date")


def candle_backfill_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The most complete hourly candle history of every symbol, written by day.

    An hour has the exchange's candle if one was fetched after it closed (the latest fetch
    wins), else the bar of its trades. Spellings of a symbol in other case or with spaces
    around it are one series. A rerun replaces the days it writes."""
    out_dir = out_dir or run_dir(spark, "candle_backfill_job")
    closed = rsp.kline_ingest(_responses(spark, tables_dir).filter(F.col("bar_interval") == "1h")).filter(
        F.col("bar_start") + F.expr("INTERVAL 1 HOUR") <= F.col("fetched_at")).dropna(subset=list(rsp.CANDLE))
    listed = rsp.latest_candles(mkt.one_spelling(closed))
    traded = mkt.ohlcv_bars(mkt.one_spelling(read_table(spark, tables_dir, "trade_ticks")), "1h")
    sides = [bars.select("symbol", "bar_start", F.struct(*rsp.CANDLE, F.lit(source).alias("source")).alias(source))
             for bars, source in ((listed, "exchange"), (traded, "trades"))]
    history = sides[0].join(sides[1], ["symbol", "bar_start"], "full").select(
        "symbol", "bar_start", F.coalesce("exchange", "trades").alias("bar")).select(
        "symbol", "bar_start", "bar.*", F.to_date("bar_start").alias("bar_date"))
    write_partitioned(history.repartition("bar_date"), f"{out_dir}/history", ["bar_date"])
    return spark.read.schema(BACKFILL_SCHEMA).parquet(f"{out_dir}/history").drop("bar_date")


def bar_resample(spark: SparkSession, tables_dir: str, source: str = "1h", target: str = "1d") -> DataFrame:
    """Coarser candles from the latest stored finer ones (no trades needed)."""
    src, tgt = interval_micros(source), interval_micros(target)
    if src is None or (tgt is not None and tgt % src != 0):
        raise ValueError(f"{target} is not a whole multiple of {source}")
    c = rsp.kline_ingest(_responses(spark, tables_dir).filter(F.col("bar_interval") == source))
    bars = rsp.latest_candles(c)
    b = bars.withColumn("_t", bucket_start(F.col("bar_start"), target))
    g = b.groupBy("symbol", "_t").agg(
        F.min_by("open", "bar_start").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "bar_start").alias("close"), F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("source_bars"))
    return g.select("symbol", F.col("_t").alias("bar_start"), "open", "high", "low", "close",
                    F.col("volume").cast("decimal(18,8)").alias("volume"), "source_bars")


# --- archive and replay -----------------------------------------------------------------

def response_archive_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Successful responses stored as JSON lines by endpoint and fetch date (bodies
    unchanged, microsecond fetch times); returns one report row per response."""
    out_dir = out_dir or run_dir(spark, "response_archive_job")
    r = _responses(spark, tables_dir).withColumn("fetch_date", F.to_date("fetched_at"))
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    response_sink(r.filter(ok), f"{out_dir}/responses")
    return r.select("response_id", "endpoint", "fetch_date", "status", ok.alias("ok"),
                    is_json(F.col("body")).alias("valid_json"), ok.alias("archived"))


def _latest_response(responses: DataFrame) -> DataFrame:
    """The single latest response by (fetched_at, response_id): a one-row table."""
    return responses.agg(F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id"))


def market_snapshot_entry(spark: SparkSession, tables_dir: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """The market client replayed from the archive: the latest usable price list, the
    latest usable order book of ``symbol`` and its hourly candle history, as one long
    table with a ``kind`` column (``price``, ``level`` or ``bar``)."""
    r = _responses(spark, tables_dir)
    ok = r.filter(rsp.usable(r))
    tick = ok.filter((F.col("endpoint") == "ticker") & starts_array(F.col("body")))
    last_tick = tick.join(F.broadcast(_latest_response(tick)), "response_id", "left_semi")
    prices = rsp.ticker_ingest(last_tick).select(
        F.lit("price").alias("kind"), "symbol", "ts", F.lit(None).cast("string").alias("side"),
        F.lit(None).cast("int").alias("level"), "price", F.lit(None).cast("decimal(18,8)").alias("qty"))
    depth = rsp.depth_books(ok.filter(F.col("symbol") == symbol)).select("response_id", "fetched_at")
    last_depth = rsp.depth_ingest(ok.join(F.broadcast(_latest_response(depth)), "response_id", "left_semi"))
    levels = last_depth.select(F.lit("level").alias("kind"), "symbol", F.col("fetched_at").alias("ts"), "side",
                               "level", "price", "qty")
    bars = rsp.bar_history(ok, symbol, "1h").select(
        F.lit("bar").alias("kind"), "symbol", F.col("bar_start").alias("ts"), F.lit(None).cast("string").alias("side"),
        F.lit(None).cast("int").alias("level"), F.col("close").alias("price"), F.col("volume").alias("qty"))
    return prices.unionByName(levels).unionByName(bars)
