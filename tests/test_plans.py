"""Physical-plan properties that matter on large inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from fixtape import configure
from fixtape.operators import book, logs, market
from fixtape.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_needle_reaches_the_parquet_scan(spark, sf01):
    configure(spark)
    plan = _plan(logs.log_filter(read_table(spark, sf01, "fix_lines"), "55=NEDUEUR"))
    assert "StringContains(value,55=NEDUEUR)" in plan


def test_parsing_adds_no_shuffle_and_no_python(spark, sf01):
    configure(spark)
    lines = read_table(spark, sf01, "fix_lines")
    for df in (logs.fix_messages(lines), logs.fix_fields(lines), logs.fix_rejects(lines), logs.fix_columns(lines),
               logs.fix_entries(lines), logs.log_trades(lines), logs.log_search(lines, "35=X")):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filters_on_parsed_values_do_not_parse_twice(spark, sf01):
    configure(spark)
    plan = _plan(logs.log_trades(read_table(spark, sf01, "fix_lines")))
    assert plan.count("regexp_extract_all") == 2  # one pass for the tags, one for the values


def test_last_by_time_is_a_hash_aggregation(spark, sf01):
    configure(spark)
    for df in (market.latest_price(read_table(spark, sf01, "trade_ticks")),
               market.ohlcv_bars(read_table(spark, sf01, "trade_ticks")),
               book.book_state(read_table(spark, sf01, "book_events"))):
        plan = _plan(df)
        assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_depth_limit_trims_before_the_shuffle(spark, sf01):
    configure(spark)
    depth = book.book_depth(book.book_state(read_table(spark, sf01, "book_events")), limit=100)
    plan = _plan(depth)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_trade_scan_reads_only_needed_columns(spark, sf01):
    configure(spark)
    plan = _plan(market.vwap_bars(read_table(spark, sf01, "trade_ticks")).select("symbol", F.col("vwap")))
    assert "aggressor" not in plan and "received_at" not in plan
