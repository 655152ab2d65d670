"""Structured Streaming jobs.

Each job is split in two: a transformation of a streaming DataFrame (usable with any
source, see :mod:`fixtape.streaming.sources`) and a runner that starts it with a
checkpoint, a trigger and an idempotent sink, then returns the sink's current
content. The runners read the archived tables as a file stream and use
``trigger(availableNow=True)``, which processes everything present and stops;
pass ``trigger={"processingTime": "1 minute"}`` to keep a job running.

State is bounded wherever the semantics allow it: windowed aggregations and
de-duplication carry a watermark; keyed "latest value" state holds one row per key.
Restarting with the same ``out_dir`` resumes from the checkpoint without loss or
double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fixtape.functions.buckets import bucket_index
from fixtape.functions.json import is_json, starts_array
from fixtape.functions.ordering import key_seq, key_ts, ts_seq_key
from fixtape.functions.values import fix_time
from fixtape.functions import fix
from fixtape.operators import book as bk
from fixtape.operators import feed as fd
from fixtape.operators import logs as lg
from fixtape.operators import market as mkt
from fixtape.operators import responses as rsp
from fixtape.operators.sequence import with_previous
from fixtape.session import configure, run_dir
from fixtape.streaming.sinks import KeyedTable
from fixtape.streaming.sources import table_stream

LATENESS = "10 minutes"
DEFAULT_NEEDLE = "55=NEDUEUR"


def _run(df: DataFrame, out_dir: str, mode: str, sink=None, fmt: str = "parquet", partition_by=None,
         trigger: dict | None = None) -> StreamingQuery:
    """Start a query and wait until it has caught up with its source. By default it then
    ends; with a recurring trigger it keeps running (see ``spark.streams.active``)."""
    trigger = trigger or {"availableNow": True}
    w = df.writeStream.outputMode(mode).option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(**trigger)
    if sink is not None:
        q = w.foreachBatch(sink).start()
    else:
        w = w.partitionBy(*partition_by) if partition_by else w
        q = w.format(fmt).option("path", f"{out_dir}/table").start()
    if "availableNow" in trigger or "once" in trigger:
        q.awaitTermination()
    else:
        q.processAllAvailable()
    return q


# --- latest price and live book: keyed state, one row per key ---------------------------

LATEST_PRICE_SCHEMA = "symbol string, ts timestamp, seq bigint, price decimal(18,8)"


def stream_latest_price(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        trigger: dict | None = None) -> DataFrame:
    configure(spark)
    out_dir = out_dir or run_dir(spark, "stream_latest_price")
    table = KeyedTable(f"{out_dir}/table", ["symbol"], LATEST_PRICE_SCHEMA)
    _run(mkt.latest_price(table_stream(spark, tables_dir, "trade_ticks")), out_dir, "update", sink=table.write, trigger=trigger)
    return table.read(spark)


BOOK_SCHEMA = "symbol string, side string, price decimal(18,8), qty decimal(18,8), ts timestamp, seq bigint"


def book_level_updates(updates: DataFrame) -> DataFrame:
    """Per level the update with the greatest (ts, seq) so far, removals included
    (size 0), so a removal keeps hiding earlier sizes whatever the arrival order."""
    u = bk.valid_updates(updates).select("symbol", "side", "price", "qty", ts_seq_key(F.col("ts"), F.col("seq")).alias("_k"))
    g = u.groupBy("symbol", "side", "price").agg(F.max("_k").alias("_k"), F.max_by("qty", "_k").alias("qty"))
    return g.select("symbol", "side", "price", "qty", key_ts(F.col("_k")).alias("ts"), key_seq(F.col("_k")).alias("seq"))


def stream_book_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      trigger: dict | None = None) -> DataFrame:
    configure(spark)
    out_dir = out_dir or run_dir(spark, "stream_book_state")
    table = KeyedTable(f"{out_dir}/table", ["symbol", "side", "price"], BOOK_SCHEMA)
    _run(book_level_updates(table_stream(spark, tables_dir, "book_events")), out_dir, "update", sink=table.write, trigger=trigger)
    levels = table.read(spark)
    return levels.filter(F.col("qty") > 0)


# --- windowed trade metrics with bounded lateness ---------------------------------------

def _deduped_trades(ticks: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Complete trades with a watermark on ts and repeats of a seq dropped; a copy
    carries the same ts, so de-duplication state expires with the watermark."""
    t = mkt.complete_trades(ticks).withWatermark("ts", lateness)
    return t.dropDuplicatesWithinWatermark(["seq"])


VWAP_SCHEMA = ("symbol string, bar_start timestamp, volume decimal(28,8), notional decimal(38,16), trades bigint")


def vwap_windows(ticks: DataFrame, lateness: str = LATENESS) -> DataFrame:
    t = _deduped_trades(ticks, lateness)
    g = t.groupBy("symbol", F.window("ts", "1 hour").alias("w")).agg(
        F.sum("qty").cast("decimal(28,8)").alias("volume"),
        F.sum(F.col("price") * F.col("qty")).cast("decimal(38,16)").alias("notional"),
        F.count(F.lit(1)).alias("trades"))
    return g.select("symbol", F.col("w.start").alias("bar_start"), "volume", "notional", "trades")


def stream_vwap(spark: SparkSession, tables_dir: str, out_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Hourly VWAP per symbol. Buckets are upserted as they change and are final once
    the watermark (max event time - 10 minutes) passes their end; older state is
    dropped, so a trade more than 10 minutes behind may be missing."""
    configure(spark)
    out_dir = out_dir or run_dir(spark, "stream_vwap")
    table = KeyedTable(f"{out_dir}/table", ["symbol", "bar_start"], VWAP_SCHEMA)
    _run(vwap_windows(table_stream(spark, tables_dir, "trade_ticks")), out_dir, "update", sink=table.write, trigger=trigger)
    b = table.read(spark)
    return b.select("symbol", "bar_start", "volume", "notional",
                    F.when(F.col("volume") != 0, F.col("notional").cast("double") / F.col("volume").cast("double")).alias("vwap"),
                    "trades")


SLIDING_SCHEMA = "symbol string, window_start timestamp, window_end timestamp, volume decimal(28,8), trades bigint"
_STEP_SCHEMA = "symbol string, step_start timestamp, volume decimal(28,8), trades bigint"
_STEP = "5 minutes"
_STEPS_PER_WINDOW = 12


def sliding_volume_steps(ticks: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Volume and trade count per symbol and 5-minute step.

    A one-hour window sliding every five minutes is the sum of twelve consecutive
    steps. Aggregating steps in the stream (one state row per symbol and step, combined
    map-side) instead of windows avoids copying every trade into twelve windows
    before the shuffle and keeps twelve times less state; the windows are summed from
    the steps when the table is read."""
    t = _deduped_trades(ticks, lateness)
    g = t.groupBy("symbol", F.window("ts", _STEP).alias("w")).agg(
        F.sum("qty").cast("decimal(28,8)").alias("volume"), F.count(F.lit(1)).alias("trades"))
    return g.select("symbol", F.col("w.start").alias("step_start"), "volume", "trades")


def windows_from_steps(steps: DataFrame) -> DataFrame:
    """One-hour windows every five minutes from 5-minute steps: each step counts in
    the twelve windows that start at it or up to 55 minutes before it."""
    step_us = 5 * 60 * 1_000_000
    starts = F.transform(F.sequence(F.lit(0), F.lit(_STEPS_PER_WINDOW - 1)),
                         lambda k: F.timestamp_micros(F.unix_micros("step_start") - k.cast("long") * F.lit(step_us)))
    w = steps.select("symbol", "volume", "trades", F.explode(starts).alias("window_start"))
    g = w.groupBy("symbol", "window_start").agg(F.sum("volume").cast("decimal(28,8)").alias("volume"),
                                                F.sum("trades").alias("trades"))
    return g.select("symbol", "window_start",
                    F.timestamp_micros(F.unix_micros("window_start") + F.lit(_STEPS_PER_WINDOW * step_us)).alias("window_end"),
                    "volume", "trades")


def stream_sliding_volume(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          trigger: dict | None = None) -> DataFrame:
    configure(spark)
    out_dir = out_dir or run_dir(spark, "stream_sliding_volume")
    table = KeyedTable(f"{out_dir}/table", ["symbol", "step_start"], _STEP_SCHEMA)
    _run(sliding_volume_steps(table_stream(spark, tables_dir, "trade_ticks")), out_dir, "update", sink=table.write, trigger=trigger)
    return windows_from_steps(table.read(spark))


# --- de-duplicated trade table ----------------------------------------------------------

def dedup_stream(ticks: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Every distinct seq once. Repeats arrive within seconds of the original, so the
    seen-seq state is bounded by a watermark on arrival time."""
    return ticks.withWatermark("received_at", lateness).dropDuplicatesWithinWatermark(["seq"])


def stream_dedup_ticks(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Appends distinct trades to a Parquet table; the file sink's commit log makes a
    restart emit no seq twice."""
    configure(spark)
    out_dir = out_dir or run_dir(spark, "stream_dedup_ticks")
    _run(dedup_stream(table_stream(spark, tables_dir, "trade_ticks")), out_dir, "append", trigger=trigger)
    from fixtape.schemas import TRADE_TICKS
    return spark.read.schema(TRADE_TICKS).parquet(f"{out_dir}/table")


# --- per-symbol state in arrival order --------------------------------------------------

ALERT_SCHEMA = ("seq bigint, symbol string, received_at timestamp, price decimal(18,8), "
                "prev_price decimal(18,8), move double")
_LAST_SCHEMA = "symbol string, price decimal(18,8)"


def _alert_writer(out_dir: str, threshold: float):
    """Finds the alerts of each micro-batch, given the last price of every symbol in the
    batches before it, which are kept as a keyed table."""
    last = KeyedTable(f"{out_dir}/last", ["symbol"], _LAST_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("seq", "symbol", "received_at", "price").persist()
        trades = with_previous(batch, ["symbol"], ["received_at", "seq"], ["price"], bucket_index(F.col("received_at"), "1h"))
        if batch_id:
            known = last.read(batch.sparkSession, before=batch_id).select("symbol", F.col("price").alias("_known"))
            trades = trades.join(known, "symbol", "left").withColumn("prev_price", F.coalesce("prev_price", "_known"))
        move = (F.col("price") - F.col("prev_price")).cast("double") / F.col("prev_price").cast("double")
        alerts = trades.filter("prev_price > 0").select(
            "seq", "symbol", "received_at", "price", "prev_price", move.alias("move")).filter(F.abs("move") > threshold)
        alerts.write.mode("overwrite").parquet(f"{out_dir}/table/batch_id={batch_id}")
        newest = F.max_by("price", ts_seq_key(F.col("received_at"), F.col("seq"))).alias("price")
        last.write(batch.groupBy("symbol").agg(newest), batch_id)
        batch.unpersist()

    return write


def stream_price_alerts(spark: SparkSession, tables_dir: str, threshold: float = 0.02, out_dir: str | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Alerts when a trade moves beyond ``threshold`` from the previous trade received
    for its symbol. Trades are taken batch by batch, and within a batch in order of
    (received_at, seq); the alerts do not depend on where batches end as long as trades
    arrive in that order. A busy symbol's trades are spread over tasks by the hour."""
    configure(spark)
    out_dir = out_dir or run_dir(spark, "stream_price_alerts")
    trades = mkt.complete_trades(table_stream(spark, tables_dir, "trade_ticks")).withWatermark("received_at", LATENESS)
    _run(trades.dropDuplicatesWithinWatermark(["seq"]), out_dir, "append", sink=_alert_writer(out_dir, threshold), trigger=trigger)
    return spark.read.schema(f"{ALERT_SCHEMA}, batch_id long").parquet(f"{out_dir}/table").drop("batch_id")


# --- silent sessions --------------------------------------------------------------------

SILENCE_SCHEMA = "session string, silent_since timestamp, resumed_at timestamp"
_HEARD_SCHEMA = "session string, at timestamp, alerted boolean"


def _silence_writer(out_dir: str, threshold_seconds: float, alerts: KeyedTable):
    """Finds the silences of each micro-batch, given every session's last message in the
    batches before it. The clock is the latest line of any session."""
    heard = KeyedTable(f"{out_dir}/heard", ["session"], _HEARD_SCHEMA)
    limit = int(threshold_seconds * 1_000_000)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        clock = batch.agg(F.max(F.unix_micros("logged_at"))).first()[0] or 0
        times = batch.filter("is_message").select("session", F.col("logged_at").alias("at"), F.lit(False).alias("alerted"))
        if batch_id:
            times = times.unionByName(heard.read(batch.sparkSession, before=batch_id))
        times = times.groupBy("session", "at").agg(F.max("alerted").alias("alerted"))
        pairs = with_previous(times, ["session"], ["at"], ["at"], bucket_index(F.col("at"), "1h"))
        ended = pairs.filter(F.unix_micros("at") - F.unix_micros("prev_at") > limit).select(
            "session", F.col("prev_at").alias("silent_since"), F.col("at").alias("resumed_at"))
        latest = times.groupBy("session").agg(F.max_by("alerted", "at").alias("alerted"), F.max("at").alias("at")).filter("not alerted")
        latest = latest.withColumn("alerted", F.lit(clock) - F.unix_micros("at") > limit)
        begun = latest.filter("alerted").select("session", F.col("at").alias("silent_since"), F.lit(None).cast("timestamp").alias("resumed_at"))
        alerts.write(ended.unionByName(begun), batch_id)
        heard.write(latest.select("session", "at", "alerted"), batch_id)
        batch.unpersist()

    return write


def stream_silence_alerts(spark: SparkSession, tables_dir: str, threshold_seconds: float = 60.0, out_dir: str | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """One alert per silence of a FIX session: no inbound message for more than the threshold.

    An alert is stored as soon as any line of the log, of whichever session, is that much
    later than the session's last message; ``resumed_at`` is null until the next message
    fills it in. Lines arrive in the order of ``logged_at``; where batches end makes no
    difference, and a batch that is repeated after a restart stores the same alerts again."""
    configure(spark)
    out_dir = out_dir or run_dir(spark, "stream_silence_alerts")
    alerts = KeyedTable(f"{out_dir}/table", ["session", "silent_since"], SILENCE_SCHEMA)
    has_type = F.array_contains(fix.field_tags(F.col("value")), fix.MSG_TYPE)
    lines = table_stream(spark, tables_dir, "session_log").select(
        "session", "logged_at", F.coalesce((F.col("direction") == "in") & has_type, F.lit(False)).alias("is_message"))
    _run(lines, out_dir, "append", sink=_silence_writer(out_dir, threshold_seconds, alerts), trigger=trigger)
    return alerts.read(spark)


# --- bus feed ---------------------------------------------------------------------------

SESSION_SCHEMA = "symbol string, session_start timestamp, session_end timestamp, records bigint"
_SESSION_OUT = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("records", T.LongType()),
])
_SESSION_STATE = T.StructType([
    T.StructField("starts", T.ArrayType(T.LongType())), T.StructField("ends", T.ArrayType(T.LongType())),
    T.StructField("counts", T.ArrayType(T.LongType())),
])


def session_activity(records: DataFrame, gap_seconds: int = 300, lateness: str = LATENESS) -> DataFrame:
    """Activity sessions per symbol key: records whose consecutive times differ by
    less than the gap form one session ending at the last time plus the gap.

    A custom stateful step keeps, per symbol, only the sessions the watermark has not
    closed yet; each micro-batch merges its records into them and emits the sessions
    it touched (update mode), so the latest emitted version of a session is exact.
    Records older than the watermark of earlier batches are ignored."""
    gap = gap_seconds * 1_000_000
    columns = [f.name for f in _SESSION_OUT.fields]

    def step(key, batches, state):
        import numpy as np
        import pandas as pd

        if state.exists:
            sessions = [list(t) for t in zip(state.get[0], state.get[1], state.get[2])]
        else:
            sessions = []
        mark = state.getCurrentWatermarkMs() * 1000
        out = sessions
        for pdf in batches:
            # A frame's times shrink to sessions before they meet those already known.
            times = np.sort(pdf["_us"].to_numpy(np.int64))
            times = times[times >= mark]
            cuts = np.flatnonzero(np.diff(times) >= gap) + 1
            new = [[int(part[0]), int(part[-1]) + gap, len(part)] for part in np.split(times, cuts) if len(part)]
            merged, out = sorted(out + new), []
            for s0, e0, c0 in merged:
                if out and s0 < out[-1][1]:
                    out[-1][1] = max(out[-1][1], e0)
                    out[-1][2] += c0
                else:
                    out.append([s0, e0, c0])
        alive = [x for x in out if x[1] > mark]
        state.update(([x[0] for x in alive], [x[1] for x in alive], [x[2] for x in alive]))
        rows = [(key[0], pd.Timestamp(a, unit="us"), pd.Timestamp(b, unit="us"), c) for a, b, c in out]
        yield pd.DataFrame(rows, columns=columns)

    r = (records.filter((F.col("topic") == fd.INCREMENTAL) & F.col("key").isNotNull())
         .select(fd.as_text(F.col("key")).alias("symbol"), "timestamp", F.unix_micros("timestamp").alias("_us"))
         .withWatermark("timestamp", lateness))
    return r.groupBy("symbol").applyInPandasWithState(step, _SESSION_OUT, _SESSION_STATE, "update", "NoTimeout")


def stream_session_activity(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            trigger: dict | None = None) -> DataFrame:
    """Bursts of records per symbol key separated by 5 quiet minutes. Sessions are
    upserted by (symbol, start) as they grow; a session that a later record merged
    into an earlier one is dropped when reading, as its start lies inside it."""
    configure(spark)
    out_dir = out_dir or run_dir(spark, "stream_session_activity")
    table = KeyedTable(f"{out_dir}/table", ["symbol", "session_start"], SESSION_SCHEMA)
    _run(session_activity(table_stream(spark, tables_dir, "feed_records")), out_dir, "update", sink=table.write, trigger=trigger)
    s = table.read(spark)
    from pyspark.sql import Window
    w = Window.partitionBy("symbol").orderBy("session_start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("session_end").over(w) > F.col("session_start"), F.lit(False))
    return s.withColumn("_covered", covered).filter(~F.col("_covered")).drop("_covered")


FEED_TICKS_SCHEMA = ("partition int, offset bigint, entry_pos int, ts timestamp, symbol string, "
                     "price decimal(18,8), qty decimal(18,8)")


def stream_feed_ticks(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      trigger: dict | None = None) -> DataFrame:
    """Trade entries of the feed appended to a Parquet table (exactly once per record)."""
    configure(spark)
    out_dir = out_dir or run_dir(spark, "stream_feed_ticks")
    ticks = fd.feed_trades(table_stream(spark, tables_dir, "feed_records"))
    _run(ticks, out_dir, "append", trigger=trigger)
    return spark.read.schema(FEED_TICKS_SCHEMA).parquet(f"{out_dir}/table")


def undelivered_trades(feed: DataFrame, ticks: DataFrame, window: str = "5 minutes", lateness: str = LATENESS) -> DataFrame:
    """Feed trades for which no trade of the same symbol and price came within ``window``
    before or after. Works on two streams: a row is kept until the watermark of both has
    passed its window, then given out if nothing matched, so state on both sides is bounded."""
    f = feed.filter("ts is not null and symbol is not null and price is not null and qty is not null").withWatermark("ts", lateness)
    t = mkt.complete_trades(ticks).select(F.col("ts").alias("_ts"), F.col("symbol").alias("_symbol"), F.col("price").alias("_price"))
    span = F.expr(f"INTERVAL {window}")
    near = (F.col("_ts") >= F.col("ts") - span) & (F.col("_ts") <= F.col("ts") + span)
    joined = f.join(t.withWatermark("_ts", lateness), (F.col("symbol") == F.col("_symbol")) & (F.col("price") == F.col("_price")) & near, "left")
    return joined.filter("_ts is null").select(feed.columns)


def stream_trade_match(spark: SparkSession, tables_dir: str, window: str = "5 minutes", out_dir: str | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Trades seen on the live feed that the trade feed never delivers, each written once as
    soon as both streams are more than ten minutes past its window."""
    configure(spark)
    out_dir = out_dir or run_dir(spark, "stream_trade_match")
    feed = fd.feed_trades(table_stream(spark, tables_dir, "feed_records"))
    _run(undelivered_trades(feed, table_stream(spark, tables_dir, "trade_ticks"), window), out_dir, "append", trigger=trigger)
    return spark.read.schema(FEED_TICKS_SCHEMA).parquet(f"{out_dir}/table")


ARCHIVE_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, key string, valid_utf8 boolean, "
                  "msg_type string, seq_num bigint, fields map<string,string>, append_date date")


def fix_feed_archive_stream_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                trigger: dict | None = None) -> DataFrame:
    """Every bus record archived once as a parsed message row, in a Parquet table
    partitioned by append date; the file sink's commit log and the checkpoint make
    restarts write no record twice and skip none."""
    configure(spark)
    out_dir = out_dir or run_dir(spark, "fix_feed_archive_stream_job")
    msgs = fd.feed_messages(table_stream(spark, tables_dir, "feed_records")).withColumn(
        "append_date", F.to_date("timestamp"))
    _run(msgs, out_dir, "append", partition_by=["append_date"], trigger=trigger)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{out_dir}/table").drop("append_date")


METRICS_SCHEMA = ("doc_id string, symbol string, bar_start timestamp, open decimal(18,8), high decimal(18,8), "
                  "low decimal(18,8), close decimal(18,8), volume decimal(18,8), trades bigint")


def feed_bar_documents(records: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Hourly trade bars per symbol from the feed, keyed by ``doc_id``.

    Records are de-duplicated on (topic, value) within a watermark on the message's
    sending time (a retry repeats the same value and time), then split into trade
    entries; open and close follow (event time, offset, entry position)."""
    r = records.filter((F.col("topic") == fd.INCREMENTAL) & F.col("value").isNotNull())
    text = fd.as_text(F.col("value"))
    r = lg.parse_once(r, *[F.col(c) for c in r.columns],
                      F.try_element_at(fix.message_map(text), F.lit(fix.SENDING_TIME)).alias("_sent"),
                      F.sha2(F.col("value"), 256).alias("_h"))
    # Reading a time uses its text several times; as a column of its own the message is parsed once for it.
    r = r.withColumn("_t", fix_time(F.col("_sent"))).drop("_sent")
    # The de-duplication state is keyed by a 32-byte SHA-256 of the value instead of
    # the value itself (messages run to kilobytes); equal values give equal digests.
    r = r.filter(F.col("_t").isNotNull()).withWatermark("_t", lateness).dropDuplicatesWithinWatermark(["topic", "_h"])
    t = fd.feed_trades(r.drop("_t", "_h"), keep=("partition", "offset"))
    t = t.filter(F.col("ts").isNotNull() & F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("qty").isNotNull())
    # Offset and position in one number: a message has far fewer than 2^20 entries.
    order = ts_seq_key(F.col("ts"), F.col("offset") * (1 << 20) + F.col("entry_pos"))
    g = t.groupBy("symbol", F.window("ts", "1 hour").alias("w")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum("qty").alias("volume"), F.count(F.lit(1)).alias("trades"))
    g = g.select("symbol", F.col("w.start").alias("bar_start"), "open", "high", "low", "close",
                 F.col("volume").cast("decimal(18,8)").alias("volume"), "trades")
    doc_id = F.concat(F.col("symbol"), F.lit("|"), F.date_format("bar_start", "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    return g.select(doc_id.alias("doc_id"), *g.columns)


def fix_feed_metrics_stream_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                trigger: dict | None = None) -> DataFrame:
    """Hourly per-symbol trade bars from the live feed, upserted as documents keyed by
    ``doc_id``. Each micro-batch overwrites its own folder, so replaying a batch
    changes nothing; the checkpoint lets a stopped job resume."""
    configure(spark)
    out_dir = out_dir or run_dir(spark, "fix_feed_metrics_stream_job")
    table = KeyedTable(f"{out_dir}/documents", ["doc_id"], METRICS_SCHEMA)
    _run(feed_bar_documents(table_stream(spark, tables_dir, "feed_records")), out_dir, "update", sink=table.write, trigger=trigger)
    return table.read(spark)


LEVEL_SCHEMA = ("symbol string, side string, price decimal(18,8), qty decimal(18,8), ts timestamp, partition int, "
                "offset bigint, entry_pos int")
BOOK_DOCUMENT_SCHEMA = ("symbol string, bids array<struct<price:decimal(18,8),qty:decimal(18,8)>>, "
                        "asks array<struct<price:decimal(18,8),qty:decimal(18,8)>>, updated_at timestamp")


def book_documents(levels: DataFrame, limit: int = 100) -> DataFrame:
    """One document per symbol from the last update of every level, removals included:
    its ``limit`` best live bids and asks, best first, and the time of its last update."""
    best = bk.book_depth(levels.filter("qty > 0"), limit)
    side = lambda name: F.transform(F.array_sort(F.collect_list(F.when(F.col("side") == name, F.struct("level", "price", "qty")))),
                                    lambda x: F.struct(x["price"].alias("price"), x["qty"].alias("qty")))
    books = best.groupBy("symbol").agg(side("bid").alias("bids"), side("ask").alias("asks"))
    empty = F.array().cast("array<struct<price:decimal(18,8),qty:decimal(18,8)>>")
    return levels.groupBy("symbol").agg(F.max("ts").alias("updated_at")).join(books, "symbol", "left").select(
        "symbol", F.coalesce("bids", empty).alias("bids"), F.coalesce("asks", empty).alias("asks"), "updated_at")


def feed_book_documents_stream_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, trigger: dict | None = None,
                                   store=None, limit: int = 100) -> DataFrame:
    """Keep one order-book document per symbol current from the live feed.

    Of several entries for a level the one with the greatest (sending time, partition,
    offset, place in the message) decides, so neither the order of arrival nor the batches
    matter. Each micro-batch updates the stored levels and then writes the documents of the
    symbols it touched to ``store``: a :class:`KeyedTable` of files by default, a
    :class:`ConnectorStore` for a document database, or any object with their ``write`` and
    ``read``. Writing a batch again gives the same levels and documents."""
    configure(spark)
    out_dir = out_dir or run_dir(spark, "feed_book_documents_stream_job")
    place = ["ts", "partition", "offset", "entry_pos"]
    levels = KeyedTable(f"{out_dir}/levels", ["symbol", "side", "price"], LEVEL_SCHEMA, order=place)
    store = store or KeyedTable(f"{out_dir}/documents", ["symbol"], BOOK_DOCUMENT_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        levels.write(batch.groupBy("symbol", "side", "price").agg(F.max_by(F.struct("qty", *place), F.struct(*place)).alias("l")).select(
            "symbol", "side", "price", "l.*"), batch_id)
        stored = levels.read(batch.sparkSession)
        touched = batch.sparkSession.read.schema(LEVEL_SCHEMA).parquet(f"{out_dir}/levels/merged=*/batch_id={batch_id}").select("symbol").distinct()
        store.write(book_documents(stored.join(touched, "symbol", "left_semi"), limit), batch_id)

    _run(fd.feed_book_levels(table_stream(spark, tables_dir, "feed_records")), out_dir, "append", sink=write, trigger=trigger)
    return store.read(spark)


# --- response archive -------------------------------------------------------------------

CANDLE_SCHEMA = ("symbol string, bar_interval string, bar_start timestamp, open decimal(18,8), high decimal(18,8), "
                 "low decimal(18,8), close decimal(18,8), volume decimal(18,8), response_id bigint, fetched_at timestamp")


def stream_kline_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Candle table kept current as candle responses arrive: each batch stores its
    latest candle per key, and the table resolves every key to the candle of the
    response with the greatest (fetched_at, response_id), whatever the arrival order."""
    configure(spark)
    out_dir = out_dir or run_dir(spark, "stream_kline_upsert")
    candles = rsp.kline_ingest(table_stream(spark, tables_dir, "api_responses"))
    table = KeyedTable(f"{out_dir}/table", ["symbol", "bar_interval", "bar_start"], CANDLE_SCHEMA,
                       order=["fetched_at", "response_id"])
    _run(candles, out_dir, "append", sink=lambda batch, n: table.write(rsp.latest_candles(batch), n), trigger=trigger)
    return table.read(spark)


OUTCOME_SCHEMA = "symbol string, bar_interval string, fetched_at timestamp, usable boolean"


def kline_outcomes(responses: DataFrame) -> DataFrame:
    """When each candle series (symbol, interval) was fetched and whether the response
    was usable: status 200 and a JSON array."""
    usable = (F.col("status") == 200) & starts_array(F.col("body")) & is_json(F.col("body"))
    return responses.filter(F.col("endpoint") == "klines").select(
        "symbol", "bar_interval", "fetched_at", F.coalesce(usable, F.lit(False)).alias("usable"))


def series_freshness(outcomes: DataFrame) -> DataFrame:
    """Per series the latest usable fetch, the latest fetch, and the failures since the
    latest usable one, whatever order the responses arrived in."""
    last = outcomes.groupBy("symbol", "bar_interval").agg(
        F.max(F.when(F.col("usable"), F.col("fetched_at"))).alias("last_ok_at"), F.max("fetched_at").alias("last_seen_at"))
    o, s = outcomes.alias("o"), last.alias("s")
    same = F.col("o.symbol").eqNullSafe(F.col("s.symbol")) & F.col("o.bar_interval").eqNullSafe(F.col("s.bar_interval"))
    failed_since = ~F.col("usable") & F.coalesce(F.col("fetched_at") > F.col("last_ok_at"), F.col("last_ok_at").isNull())
    return o.join(s, same).groupBy("s.symbol", "s.bar_interval", "last_ok_at", "last_seen_at").agg(
        F.count_if(failed_since).alias("failures_since_ok"))


def stream_kline_freshness(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           trigger: dict | None = None) -> DataFrame:
    """Keeps the outcome of every candle request, without its body, as responses arrive;
    the stream needs no state, and freshness is resolved when the table is read."""
    configure(spark)
    out_dir = out_dir or run_dir(spark, "stream_kline_freshness")
    _run(kline_outcomes(table_stream(spark, tables_dir, "api_responses")), out_dir, "append", trigger=trigger)
    return series_freshness(spark.read.schema(OUTCOME_SCHEMA).parquet(f"{out_dir}/table"))


# --- log search -------------------------------------------------------------------------

def _search_batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("message").write.mode("overwrite").text(f"{path}/text/batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(f"{path}/rows/batch_id={batch_id}")
    return write


def stream_log_search(spark: SparkSession, tables_dir: str, needle: str | None = DEFAULT_NEEDLE,
                      out_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Searches log lines as new files arrive: the needle is applied to the raw line,
    kept lines are parsed and rendered, and each batch is appended to a text folder
    (and a Parquet copy with line ids), one folder per batch so replays are harmless."""
    configure(spark)
    out_dir = out_dir or run_dir(spark, "stream_log_search")
    found = lg.log_search(table_stream(spark, tables_dir, "fix_lines"), needle).select("line_id", "file", "message")
    _run(found, out_dir, "append", sink=_search_batch_writer(out_dir), trigger=trigger)
    rows = spark.read.schema("line_id bigint, file string, message string, batch_id long").parquet(f"{out_dir}/rows")
    return rows.drop("batch_id")
