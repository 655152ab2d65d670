"""Operators over the archive of exchange REST responses.

A response row carries the request (``endpoint``, ``symbol``, ``bar_interval``,
``request_limit``), the HTTP ``status`` and the ``body`` as text. Only status 200 is
a success. Bodies are decoded with Spark's variant parser, row by row, so decoding
adds no shuffle; a cut-off body, an error object or a body of the wrong shape yields
no market rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixtape.functions.json import has_code_member, is_json, parse_json, starts_array, starts_object
from fixtape.functions.values import to_decimal

PRICE_T = "decimal(18,8)"
SUM_T = "decimal(28,8)"


def response_scan(responses: DataFrame) -> DataFrame:
    """All columns unchanged plus ``body_is_json``."""
    return responses.withColumn("body_is_json", is_json(F.col("body")))


def response_status(responses: DataFrame) -> DataFrame:
    """``ok`` is true exactly when status is 200; the body is not inspected."""
    return responses.select("response_id", "fetched_at", "endpoint", "symbol", "bar_interval", "status",
                            F.coalesce(F.col("status") == 200, F.lit(False)).alias("ok"))


def usable(responses: DataFrame) -> Column:
    """Status 200 with a JSON body that is not an error object."""
    b = F.col("body")
    return (F.col("status") == 200) & is_json(b) & ~has_code_member(b)


def quarantine_reason(endpoint: Column, status: Column, body: Column) -> Column:
    """Why a response cannot be used, first match wins; null when usable."""
    v = parse_json(body)
    depth_ok = (starts_object(body)
                & F.try_variant_get(v, "$.bids", "array<variant>").isNotNull()
                & F.try_variant_get(v, "$.asks", "array<variant>").isNotNull())
    shape_ok = (F.when(endpoint == "ticker", starts_array(body))
                .when(endpoint == "depth", depth_ok)
                .when(endpoint == "klines", starts_array(body))
                .otherwise(F.lit(True)))
    return (F.when(~F.coalesce(status == 200, F.lit(False)), F.lit("http_status"))
            .when(body.isNull() | (body == ""), F.lit("empty_body"))
            .when(~is_json(body), F.lit("not_json"))
            .when(has_code_member(body), F.lit("error_object"))
            .when(~shape_ok, F.lit("wrong_shape")))


def response_quarantine(responses: DataFrame) -> DataFrame:
    r = quarantine_reason(F.col("endpoint"), F.col("status"), F.col("body"))
    return responses.select("response_id", "endpoint", "status", r.alias("reason")).select(
        "response_id", "endpoint", "status", F.col("reason").isNull().alias("usable"), "reason")


# --- price lists ------------------------------------------------------------------------

def ticker_ingest(responses: DataFrame) -> DataFrame:
    """Successful price-list bodies to one row per listed element.

    Elements must be objects with a string ``symbol``; ``price`` is the element's
    price text as DECIMAL(18,8) (null when unreadable). ``elem`` is the 0-based
    position in the body, so repeats within a body can be resolved.
    """
    src = responses.filter((F.col("endpoint") == "ticker") & (F.col("status") == 200)
                           & starts_array(F.col("body")))
    elems = F.try_variant_get(parse_json(F.col("body")), "$", "array<variant>")
    x = src.select("response_id", "fetched_at", F.posexplode(elems).alias("elem", "e"))
    sym_v = F.try_variant_get(F.col("e"), "$.symbol", "variant")
    return (x.filter(F.schema_of_variant(F.col("e")).startswith("OBJECT")
                     & (F.schema_of_variant(sym_v) == "STRING"))
            .select("response_id", F.col("fetched_at").alias("ts"),
                    F.try_variant_get(F.col("e"), "$.symbol", "string").alias("symbol"),
                    to_decimal(F.try_variant_get(F.col("e"), "$.price", "string")).alias("price"),
                    "elem"))


def listed_prices(responses: DataFrame) -> DataFrame:
    """Non-null listed prices, one per (response, symbol): the later element wins."""
    p = ticker_ingest(responses).filter(F.col("price").isNotNull())
    return (p.groupBy("response_id", "symbol")
            .agg(F.max("ts").alias("ts"), F.max_by("price", "elem").alias("price")))


# --- order books ------------------------------------------------------------------------

def _side_levels(v: Column, side: str) -> Column:
    arr = F.try_variant_get(v, f"$.{side}s", "array<variant>")
    return F.transform(arr, lambda e, i: F.struct(
        F.lit(side).alias("side"), (i + 1).cast("int").alias("level"),
        to_decimal(F.try_variant_get(e, "$[0]", "string")).alias("price"),
        to_decimal(F.try_variant_get(e, "$[1]", "string")).alias("qty")))


def depth_books(responses: DataFrame) -> DataFrame:
    """Usable depth responses with their levels kept in the row: ``bids`` and ``asks``
    are arrays of (side, level, price, qty) in body order."""
    src = responses.filter((F.col("endpoint") == "depth") & (F.col("status") == 200)
                           & starts_object(F.col("body")))
    v = parse_json(F.col("body"))
    b = src.select("response_id", "fetched_at", "symbol",
                   F.try_variant_get(v, "$.lastUpdateId", "bigint").alias("last_update_id"),
                   _side_levels(v, "bid").alias("bids"), _side_levels(v, "ask").alias("asks"))
    return b.filter(F.col("bids").isNotNull() & F.col("asks").isNotNull())


def depth_ingest(responses: DataFrame) -> DataFrame:
    """One row per side and level of every usable depth response."""
    b = depth_books(responses)
    return b.select("response_id", "fetched_at", "symbol", "last_update_id",
                    F.inline(F.concat("bids", "asks")))


def _sum_qty(levels: Column) -> Column:
    return F.aggregate(levels, F.lit(0).cast(SUM_T), lambda acc, x: (acc + x["qty"]).cast(SUM_T))


def depth_summary(responses: DataFrame) -> DataFrame:
    """Best bid, best ask, spread, mid and visible size of every usable snapshot.

    Computed inside each row from the decoded level arrays: no explode, no shuffle.
    """
    b = depth_books(responses)
    def valid(arr: Column) -> Column:
        return F.filter(arr, lambda x: x["price"].isNotNull() & x["qty"].isNotNull())

    b = b.select("response_id", "symbol", "fetched_at", valid(F.col("bids")).alias("b"), valid(F.col("asks")).alias("a"))
    best_bid = F.array_max(F.transform("b", lambda x: x["price"]))
    best_ask = F.array_min(F.transform("a", lambda x: x["price"]))
    out = b.select("response_id", "symbol", "fetched_at", best_bid.alias("best_bid"), best_ask.alias("best_ask"),
                   _sum_qty(F.col("b")).alias("bid_qty"), _sum_qty(F.col("a")).alias("ask_qty"),
                   F.size("b").alias("bid_levels"), F.size("a").alias("ask_levels"))
    return out.select("response_id", "symbol", "fetched_at", "best_bid", "best_ask",
                      (F.col("best_ask") - F.col("best_bid")).alias("spread"),
                      ((F.col("best_bid") + F.col("best_ask")).cast("double") / 2).alias("mid"),
                      "bid_qty", "ask_qty", "bid_levels", "ask_levels")


# --- candles ----------------------------------------------------------------------------

#: Microseconds in one unit of a body's candle times.
TIME_UNITS = {"us": 1, "ms": 1_000}


def kline_ingest(responses: DataFrame, time_unit: str = "us") -> DataFrame:
    """Candles of successful klines responses, one row per inner array.

    ``time_unit`` is the unit of the bodies' epoch times: ``us`` as in the archive, or
    ``ms`` for responses of servers that were not asked for microseconds.

    Symbol and interval come from the request row. ``elem`` is the 0-based position
    in the body and ``elems`` the body's length (the last candle is still open at
    fetch time). Candles without a readable start are dropped.
    """
    src = responses.filter((F.col("endpoint") == "klines") & (F.col("status") == 200)
                           & starts_array(F.col("body")))
    arr = F.try_variant_get(parse_json(F.col("body")), "$", "array<variant>")
    # Everything per response is computed before the explode: expressions placed next
    # to a generator are evaluated once per generated row, which would re-parse the
    # body for every candle.
    src = src.select("response_id", "fetched_at", "symbol", "bar_interval", arr.alias("_arr"))
    src = src.select("response_id", "fetched_at", "symbol", "bar_interval", F.size("_arr").alias("elems"), "_arr")
    x = src.select("response_id", "fetched_at", "symbol", "bar_interval", "elems",
                   F.posexplode("_arr").alias("elem", "e"))

    def g(i: int) -> Column:
        return to_decimal(F.try_variant_get(F.col("e"), f"$[{i}]", "string"))

    start = F.try_variant_get(F.col("e"), "$[0]", "bigint")
    return (x.select("response_id", "fetched_at", "symbol", "bar_interval", "elem", "elems",
                     F.timestamp_micros(start * TIME_UNITS[time_unit]).alias("bar_start"),
                     g(1).alias("open"), g(2).alias("high"), g(3).alias("low"), g(4).alias("close"),
                     g(5).alias("volume"))
            .filter(F.col("bar_start").isNotNull()))


CANDLE = ("open", "high", "low", "close", "volume")


def latest_candles(candles: DataFrame) -> DataFrame:
    """For each (symbol, bar_interval, bar_start) the candle of the response with the
    greatest (fetched_at, response_id); a later element of the same body wins."""
    order = F.struct("fetched_at", "response_id", "elem")
    last = candles.groupBy("symbol", "bar_interval", "bar_start").agg(
        F.max_by(F.struct(*CANDLE, "response_id", "fetched_at"), order).alias("_c"))
    return last.select("symbol", "bar_interval", "bar_start",
                       *[F.col(f"_c.{c}").alias(c) for c in (*CANDLE, "response_id", "fetched_at")])


def bar_history(responses: DataFrame, symbol: str, bar_interval: str, start=None, end=None) -> DataFrame:
    """One symbol's candles at one interval in ``[start, end)``, latest fetch winning.

    Symbol and interval are tested on the request columns before any body is
    decoded, so with a Parquet archive they are pushed into the scan.
    """
    req = responses.filter((F.col("symbol") == symbol) & (F.col("bar_interval") == bar_interval))
    c = kline_ingest(req)
    if start is not None:
        c = c.filter(F.col("bar_start") >= F.lit(start).cast("timestamp"))
    if end is not None:
        c = c.filter(F.col("bar_start") < F.lit(end).cast("timestamp"))
    return latest_candles(c)
