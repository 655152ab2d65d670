"""Reports that compare the sources of market data with each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixtape.operators import feed, logs, market
from fixtape.operators import responses as rsp
from fixtape.session import configure
from fixtape.sources.tables import read_table


def symbol_source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each source delivered per symbol and UTC day, 0 where it has nothing.

    Rows of all sources are counted in one aggregation, map-side first, so a busy symbol
    costs each task one row per day. Rows without a symbol or a time are left out."""
    table = lambda name: read_table(configure(spark), tables_dir, name)
    responses = table("api_responses")
    reason = rsp.quarantine_reason(F.col("endpoint"), F.col("status"), F.col("body"))
    fetched = responses.filter(F.col("endpoint").isin("depth", "klines") & reason.isNull())
    sources = {
        "trades": market.dedup_trades(table("trade_ticks"), "symbol", "ts"),
        "book_updates": table("book_events"),
        "listed_prices": rsp.ticker_ingest(responses),
        "depth_snapshots": fetched.filter("endpoint = 'depth'").withColumnRenamed("fetched_at", "ts"),
        "candle_fetches": fetched.filter("endpoint = 'klines'").withColumnRenamed("fetched_at", "ts"),
        "log_trades": logs.log_trades(table("fix_lines")),
        "feed_trades": feed.feed_trades(table("feed_records")),
    }
    seen = [market.one_spelling(rows.select("symbol", F.to_date("ts").alias("day"))).filter("day is not null")
            .select("symbol", "day", F.lit(name).alias("source")) for name, rows in sources.items()]
    return reduce(DataFrame.unionByName, seen).groupBy("symbol", "day").agg(
        *(F.count_if(F.col("source") == name).alias(name) for name in sources))
