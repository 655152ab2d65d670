"""Streaming jobs fed batch by batch from files that land in a folder.

Each helper writes one Parquet file per micro-batch into a table folder and reruns
the job on the same output folder, so every run resumes from the checkpoint. Rows
are small and made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from fixtape.schemas import API_RESPONSES, FEED_RECORDS, TRADE_TICKS
from fixtape.streaming import jobs
from fixtape.streaming.sinks import KeyedTable
from fixtape.streaming.sources import log_file_stream


def _land(folder: str, name: str, part: int, rows: list[tuple], schema) -> None:
    fields = []
    for f in schema.fields:
        t = {"LongType()": pa.int64(), "IntegerType()": pa.int32(), "StringType()": pa.string(),
             "TimestampType()": pa.timestamp("us", tz="UTC"), "DecimalType(18,8)": pa.decimal128(18, 8)}[str(f.dataType)]
        fields.append(pa.field(f.name, t))
    cols = list(zip(*rows)) if rows else [[] for _ in fields]
    table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(fields, cols)})
    pq.write_table(table, os.path.join(folder, f"{name}_{part:03d}.parquet"))


def t(h, m):
    return dt.datetime(2024, 3, 4, h, m, tzinfo=dt.timezone.utc)


def tick(seq, ts, price="10", qty="1", symbol="AAA", received=None):
    return (seq, ts, received or ts, symbol, Decimal(price), Decimal(qty), "buy")


def test_late_trade_beyond_watermark_is_left_out(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    os.makedirs(src)
    for i, ts in enumerate([t(9, 10), t(12, 0), t(12, 5), t(9, 20)]):
        _land(src, "trade_ticks", i, [tick(i + 1, ts)], TRADE_TICKS)
        result = jobs.stream_vwap(spark, src, out_dir=out)
    bars = {r["bar_start"].replace(tzinfo=None): r["trades"] for r in result.collect()}
    assert bars[dt.datetime(2024, 3, 4, 9, 0)] == 1
    assert bars[dt.datetime(2024, 3, 4, 12, 0)] == 2


def test_dedup_across_restarts_emits_each_seq_once(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    os.makedirs(src)
    _land(src, "trade_ticks", 0, [tick(1, t(9, 0)), tick(2, t(9, 1)), tick(2, t(9, 1))], TRADE_TICKS)
    jobs.stream_dedup_ticks(spark, src, out_dir=out)
    _land(src, "trade_ticks", 1, [tick(2, t(9, 1), received=t(9, 1)), tick(3, t(9, 2))], TRADE_TICKS)
    got = sorted(r["seq"] for r in jobs.stream_dedup_ticks(spark, src, out_dir=out).collect())
    assert got == [1, 2, 3]


def test_latest_price_keeps_newest_whatever_the_arrival(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    os.makedirs(src)
    _land(src, "trade_ticks", 0, [tick(5, t(10, 0), price="11")], TRADE_TICKS)
    jobs.stream_latest_price(spark, src, out_dir=out)
    _land(src, "trade_ticks", 1, [tick(4, t(9, 0), price="9", received=t(10, 5))], TRADE_TICKS)
    got = [(r["seq"], r["price"]) for r in jobs.stream_latest_price(spark, src, out_dir=out).collect()]
    assert got == [(5, Decimal("11"))]


def test_price_alerts_do_not_depend_on_batches(spark, scratch):
    prices = ["100", "103", "103.5", "99", "99.5"]
    rows = [tick(i + 1, t(9, i), price=p) for i, p in enumerate(prices)]
    one_src, many_src = os.path.join(scratch, "one"), os.path.join(scratch, "many")
    os.makedirs(one_src)
    os.makedirs(many_src)
    _land(one_src, "trade_ticks", 0, rows, TRADE_TICKS)
    single = {r["seq"] for r in jobs.stream_price_alerts(spark, one_src, out_dir=os.path.join(scratch, "o1")).collect()}
    out = os.path.join(scratch, "o2")
    for i, r in enumerate(rows):
        _land(many_src, "trade_ticks", i, [r], TRADE_TICKS)
        many = {r["seq"] for r in jobs.stream_price_alerts(spark, many_src, out_dir=out).collect()}
    assert single == many == {2, 4}


def _klines(rid, fetched, body):
    return (rid, fetched, "klines", "AAA", "1h", None, 200, body)


def test_kline_upsert_latest_fetch_wins_whatever_the_arrival(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    os.makedirs(src)
    start_ms = 1709542800000  # 2024-03-04 09:00 UTC
    newer = f'[[{start_ms},"1","2","0.5","1.5","10"]]'
    older = f'[[{start_ms},"1","2","0.5","1.2","7"]]'
    _land(src, "api_responses", 0, [_klines(2, t(11, 0), newer)], API_RESPONSES)
    jobs.stream_kline_upsert(spark, src, out_dir=out)
    _land(src, "api_responses", 1, [_klines(1, t(10, 0), older)], API_RESPONSES)
    got = jobs.stream_kline_upsert(spark, src, out_dir=out).collect()
    assert [(r["response_id"], r["close"], r["volume"]) for r in got] == [(2, Decimal("1.5"), Decimal("10"))]


def test_replaying_a_batch_changes_nothing_before_and_after_a_merge(spark, scratch):
    table = KeyedTable(os.path.join(scratch, "docs"), ["doc_id"], "doc_id string, v int", merge_every=2)
    batches = [[("a", 1), ("b", 2)], [("a", 3)], [("c", 4)], [("b", 5)]]
    current = [{"a": 1, "b": 2}, {"a": 3, "b": 2}, {"a": 3, "b": 2, "c": 4}, {"a": 3, "b": 5, "c": 4}]
    for n, rows in enumerate(batches):
        for _ in range(2):
            table.write(spark.createDataFrame(rows, table.schema), n)
            assert {r["doc_id"]: r["v"] for r in table.read(spark).collect()} == current[n]
    assert {r["v"] for r in table.read(spark, before=2).collect()} == {2, 3}


def test_jobs_give_one_result_in_one_batch_and_in_several(spark, sf001, scratch):
    """Each table is read whole, and cut by arrival time into three files that land in turn."""
    cases = {"trade_ticks": ("stream_latest_price", "stream_sliding_volume", "stream_dedup_ticks", "stream_price_alerts"),
             "book_events": ("stream_book_state",), "fix_lines": ("stream_log_search",),
             "feed_records": ("stream_feed_ticks", "stream_session_activity", "fix_feed_archive_stream_job"),
             "api_responses": ("stream_kline_freshness", "stream_kline_upsert")}
    for name, names in cases.items():
        table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        arrival = [c for c in ("received_at", "timestamp", "fetched_at") if c in table.column_names]
        table = table.sort_by(arrival[0]) if arrival else table
        whole = {job: getattr(jobs, job)(spark, sf001) for job in names}
        src, third = os.path.join(scratch, name), len(table) // 3 + 1
        os.makedirs(src)
        for part in range(3):
            pq.write_table(table.slice(part * third, third), os.path.join(src, f"{name}_{part}.parquet"))
            parts = {job: getattr(jobs, job)(spark, src, out_dir=os.path.join(scratch, job)) for job in names}
        for job in names:
            one, many = (sorted(map(str, df.collect())) for df in (whole[job], parts[job]))
            assert one == many and (one or job == "stream_log_search"), job


def test_a_job_runs_on_log_files_and_keeps_running(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.log"), "w") as f:
        f.write("35=X\x0155=AB\x01\n35=0\x01\n")
    before = {q.id for q in spark.streams.active}
    found = jobs.stream_log_search(spark, log_file_stream(spark, folder), "55=AB", os.path.join(scratch, "out"),
                                   trigger={"processingTime": "1 second"})
    assert [(r["file"], r["message"]) for r in found.collect()] == [("a.log", "{35=X, 55=AB}")]
    running = [q for q in spark.streams.active if q.id not in before]
    assert len(running) == 1
    running[0].stop()


def test_undelivered_trades_are_found_once_across_restarts(spark, scratch):
    """Feed trades at 9:00 (delivered four minutes later) and 9:01 (never), then at 12:00,
    which is not due before both streams are past it."""
    from fixtape.schemas import FEED_RECORDS

    def record(offset: int, ts: dt.datetime, price: str) -> tuple:
        text = f"35=X\x0152={ts:%Y%m%d-%H:%M:%S}\x01279=0\x01269=2\x0155=AAA\x01270={price}\x01271=1"
        return ("md.fix.incremental", 0, offset, ts, None, text.encode())

    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    os.makedirs(src)

    def land(part: int, records: list[tuple], ticks: list[tuple]) -> list[int]:
        spark.createDataFrame(records, FEED_RECORDS).toPandas().to_parquet(f"{src}/feed_records_{part}.parquet", coerce_timestamps="us")
        _land(src, "trade_ticks", part, ticks, TRADE_TICKS)
        return sorted(r["offset"] for r in jobs.stream_trade_match(spark, src, out_dir=out).collect())

    assert land(0, [record(1, t(9, 0), "10"), record(2, t(9, 1), "11")], [tick(1, t(9, 2), price="12")]) == []
    assert land(1, [record(3, t(9, 5), "12")], [tick(2, t(9, 4), price="10")]) == []
    assert land(2, [record(4, t(12, 0), "13")], [tick(3, t(9, 8), price="14")]) == []
    assert land(3, [record(5, t(12, 1), "13")], [tick(4, t(12, 0), price="15")]) == [2]
    assert land(4, [record(6, t(15, 0), "13")], [tick(5, t(15, 0), price="15")]) == [2, 4, 5]


@pytest.mark.parametrize("job, name", [
    ("feed_book_documents_stream_job", "feed_records"),
    ("fix_feed_archive_stream_job", "feed_records"),
    ("stream_feed_ticks", "feed_records"),
    ("stream_dedup_ticks", "trade_ticks"),
    ("stream_kline_freshness", "api_responses"),
    ("stream_book_state", "book_events"),
    ("fix_feed_metrics_stream_job", "feed_records"),
    ("stream_kline_upsert", "api_responses"),
    ("stream_latest_price", "trade_ticks"),
    ("stream_log_search", "fix_lines"),
    ("stream_price_alerts", "trade_ticks"),
    ("stream_silence_alerts", "session_log"),
    ("stream_session_activity", "feed_records"),
    ("stream_sliding_volume", "trade_ticks"),
    ("stream_vwap", "trade_ticks"),
])
def test_a_job_reads_a_table_stored_as_a_folder(spark, sf001, scratch, job, name):
    table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
    folder, half = os.path.join(scratch, f"{name}.parquet"), len(table) // 2
    os.makedirs(folder)
    for part, start in enumerate((0, half)):
        pq.write_table(table.slice(start, None if part else half), os.path.join(folder, f"part-{part:05d}.parquet"))
    one, several = (sorted(map(str, getattr(jobs, job)(spark, source).collect())) for source in (sf001, scratch))
    assert several and one == several
