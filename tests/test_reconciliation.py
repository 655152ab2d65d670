"""Session gaps, damaged messages, rebuilt books and book documents against plain loops.
Hand-made messages are invented for these tests."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from fixtape.operators import logs
from fixtape.operators.book import book_depth, book_state, books_at
from fixtape.operators.responses import depth_ingest
from fixtape.plans import logs as log_plans
from fixtape.plans import responses as response_plans
from fixtape.streaming import jobs
from fixtape.streaming.sinks import ConnectorStore

FIELD = re.compile(r"[^=]*=[^=]+=*")


def _parse(line):
    tokens = [t for t in line.split("\x01") if FIELD.fullmatch(t)]
    return {t.split("=")[0]: t.split("=")[1] for t in tokens}


def _number(text):
    return int(text) if text and re.fullmatch(r"[+-]?[0-9]+", text) and -2 ** 63 <= int(text) < 2 ** 63 else None


def _answers(entries):
    """Gaps and their answers by one loop over every session."""
    out, state = [], {}
    for entry_id, session, direction, value in sorted(entries):
        m, s = _parse(value), state.setdefault(session, {"next": None, "gaps": []})
        kind, seq = m.get("35"), _number(m.get("34"))
        gaps = list(s["gaps"])
        if direction == "in" and seq is not None:
            if s["next"] is None or kind == "A" and seq == 1 and m.get("43") != "Y":
                s["gaps"], s["next"], gaps = [], seq + 1, []
            elif seq > s["next"]:
                s["gaps"].append((entry_id, s["next"], seq - 1))
            s["next"] = max(s["next"], seq + 1, (_number(m.get("36")) or 0) if kind == "4" else 0)
        if kind not in ("2", "4"):
            continue
        first = _number(m.get("7")) if kind == "2" else seq
        last = _number(m.get("16")) if kind == "2" else _number(m.get("36")) and _number(m.get("36")) - 1
        end = float("inf") if kind == "2" and last == 0 else last
        asks = direction == ("out" if kind == "2" else "in") and first is not None and end is not None
        hits = [g for g in gaps if asks and first <= end and g[1] <= end and g[2] >= first] or [(None, None, None)]
        out += [(entry_id, g[0], session, "request" if kind == "2" else "reset", first, last, g[1], g[2]) for g in hits]
    return Counter(out)


def test_gaps_and_their_answers_equal_a_loop(spark, sf01):
    log = spark.read.parquet(f"{sf01}/session_log.parquet").select("entry_id", "session", "direction", "value")
    want = _answers([tuple(r) for r in log.collect()])
    assert Counter(map(tuple, log_plans.fix_gap_fill_requests(spark, sf01).collect())) == want
    assert sum(r[1] is not None for r in want) > 10
    split = logs.gap_fill_requests(log, chunk_entries=50)  # sessions cut into many chunks
    assert Counter(map(tuple, split.collect())) == want


def test_gaps_at_the_ends_of_the_number_range(spark):
    top = 2 ** 63 - 1
    texts = ["34=5", f"34={top}", "35=2|7=6|16=0", "35=4|34=7|36=-9223372036854775808", "34=9", "35=A|34=1", "34=3", "35=2|7=2|16=2"]
    rows = [(i, "S", "out" if x.startswith("35=2") else "in", x.replace("|", "\x01")) for i, x in enumerate(texts)]
    log = spark.createDataFrame(rows, "entry_id long, session string, direction string, value string")
    found = {(r["entry_id"], r["gap_id"], r["gap_begin"], r["gap_end"]) for r in logs.gap_fill_requests(log).collect()}
    assert found == {(2, 1, 6, top - 1), (3, None, None, None), (7, 6, 2, 2)}
    lines = log.select(F.lit("f").alias("file"), F.col("entry_id").alias("line_id"), "value")
    assert logs.sequence_gaps(lines).filter("line_id = 1").first()["missing"] == top - 6


def _integrity(line):
    if "8=FIX" not in line:
        return None
    raw = line[line.index("8=FIX"):].encode()
    fields = raw.split(b"\x01")
    sums = [i for i, f in enumerate(fields) if f.startswith(b"10=")]
    length = fields[1][2:] if len(fields) > 1 and fields[1].startswith(b"9=") else b""
    total = fields[sums[-1]][3:] if sums else b""
    if not (re.fullmatch(rb"[0-9]+", length) and re.fullmatch(rb"[0-9]+", total)):
        return (None, None, None, None, "incomplete")
    head = b"".join(f + b"\x01" for f in fields[:sums[-1]])
    body, check = len(head) - len(fields[0]) - len(fields[1]) - 2, sum(head) % 256
    status = "bad_length" if int(length) != body else "bad_checksum" if int(total) != check else "ok"
    return (int(length), body, int(total), check, status)


def test_message_integrity_equals_counted_bytes(spark, sf001):
    def framed(body, length=None, total=None):
        head = f"8=FIX.4.4\x019={len(body.encode()) if length is None else length}\x01{body}"
        return f"{head}10={sum(head.encode()) % 256 if total is None else total:03}"
    made = [framed("35=0\x0158=é €\x01"), "IN  : " + framed("35=0\x01") + "\x01", framed("35=0\x01", length=9), framed("35=0\x01", total=1), framed(""),
            framed("10=5\x01"), framed("35=0\x01") + "\x0110=x", "8=FIX.4.4", "8=FIX\x0135=0\x019=5\x0110=001", "no message", ""]
    lines = spark.createDataFrame(list(enumerate(made)), "line_id long, value string")
    stored = spark.read.parquet(f"{sf001}/fix_lines.parquet").select("line_id", "value")
    for table in (lines, stored):
        want = {(i, *w) for i, v in table.collect() if (w := _integrity(v))}
        assert {tuple(r) for r in logs.message_integrity(table).collect()} == want
    assert [_integrity(x)[-1] for x in made[:5]] == ["ok", "ok", "bad_length", "bad_checksum", "ok"]


def test_books_at_fetch_times_equal_single_snapshots(spark, sf01):
    found = {(r["response_id"], r["side"]): r for r in response_plans.depth_book_reconcile(spark, sf01).collect()}
    responses = spark.read.parquet(f"{sf01}/api_responses.parquet")
    updates = spark.read.parquet(f"{sf01}/book_events.parquet")
    levels = defaultdict(dict)
    for r in depth_ingest(responses).orderBy("level").collect():
        if r["price"] is not None and r["qty"] is not None:
            levels[r["response_id"], r["side"]].setdefault(r["price"], r["qty"])
    limit = {r["response_id"]: r["request_limit"] or 100 for r in responses.select("response_id", "request_limit").collect()}
    ids = sorted({i for i, _ in found})
    assert len(found) == 2 * len(ids) and any(r["same_qty"] or r["other_qty"] for r in found.values())
    for i in ids[::max(1, len(ids) // 4)]:
        one = found[i, "bid"]
        at = book_state(updates.filter(F.col("symbol") == one["symbol"]), as_of=one["fetched_at"])
        book = defaultdict(dict)
        for r in book_depth(at, limit[i]).collect():
            book[r["side"]][r["price"]] = r["qty"]
        for side in ("bid", "ask"):
            s, b, r = levels[i, side], book[side], found[i, side]
            assert (r["snapshot_levels"], r["book_levels"]) == (len(s), len(b))
            assert r["same_qty"] == sum(b.get(p) == q for p, q in s.items()) and r["only_book"] == len(b.keys() - s.keys())



def test_books_at_many_moments_equal_a_loop_over_the_updates(spark):
    """Equal times, repeated updates and moments, rows without a symbol, symbols without updates and empty books."""
    updates = spark.range(900).selectExpr(
        "id as seq", "timestamp'2024-03-05 10:00:00' + make_interval(0,0,0,0,0,pmod(hash(id), 3000)) as ts", "timestamp'2024-03-05 10:00:00' as received_at",
        "case when id % 40 = 0 then null when id % 7 = 0 then 'FEW' else 'MANY' end as symbol", "if(hash(id, 1) % 2 = 0, 'bid', 'ask') as side",
        "cast(50 + hash(id, 2) % 30 as decimal(18,8)) as price", "cast(greatest(hash(id, 3) % 5, 0) as decimal(18,8)) as qty")
    updates = updates.unionByName(updates.filter("seq % 9 = 0")).cache()
    moments = spark.range(90).selectExpr(
        "id", "case when id % 30 = 0 then null when id % 11 = 0 then 'NONE' when id % 5 = 0 then 'FEW' else 'MANY' end as symbol",
        "timestamp'2024-03-05 09:00:00' + make_interval(0,0,0,0,0,90 * cast(id / 2 as int)) as at", "cast(array(3, 100, 0, 1)[id % 4] as int) as depth")
    moments = moments.unionByName(moments.filter("id % 8 = 1"))
    want, rows = Counter(), sorted((r for r in updates.collect() if r["symbol"]), key=lambda r: (r["ts"], r["seq"]))
    for (i, symbol, at, depth), copies in Counter(map(tuple, moments.collect())).items():
        book = {(r["side"], r["price"]): r["qty"] for r in rows if r["symbol"] == symbol and r["ts"] <= at}
        for side, first in (("bid", -1), ("ask", 1)):
            best = sorted((p for (s, p), q in book.items() if s == side and q > 0 for _ in range(copies)), key=lambda p: first * p)
            want.update((i, side, p, book[side, p]) for p in best[:depth])
    found = books_at(updates, moments)
    assert Counter(map(tuple, found.collect())) == want and len(want) > 500
    # The levels of a moment already lie together, so ranking them moves nothing.
    assert not re.search(r"Exchange hashpartitioning\(id#", found._jdf.queryExecution().executedPlan().toString())


class _FolderStore(DataSource):
    """A document store for tests: one file per key, replaced when it is written again."""

    @classmethod
    def name(cls):
        return "folder_store"

    def writer(self, schema, overwrite):
        return _FolderWriter(self.options["folder"], self.options["key"])


class _FolderWriter(DataSourceWriter):
    def __init__(self, folder, key):
        self.folder, self.key = folder, key

    def write(self, rows):
        for row in rows:
            with open(os.path.join(self.folder, row[self.key]), "w") as f:
                f.write(repr(([tuple(x) for x in row["bids"]], [tuple(x) for x in row["asks"]])))
        return WriterCommitMessage()


class _WriteOnly(ConnectorStore):
    def read(self, spark):
        return None


def _message(minute, *entries):
    text = f"35=X\x0152=20240304-09:{minute:02}:00\x01" + "".join("\x01".join(e.split("|")) + "\x01" for e in entries)
    return text.encode()


def test_book_documents_do_not_depend_on_batches(spark, scratch):
    values = [_message(1, "279=0|269=0|55=AA|270=10|271=1", "279=0|269=0|55=AA|270=11|271=2"),
              _message(3, "279=2|269=0|55=AA|270=11"), _message(2, "279=1|269=0|55=AA|270=11|271=9"),
              _message(4, "279=0|269=1|55=AA|270=12|271=3", "279=0|269=1|55=BB|270=7|271=1", "279=0|269=2|55=CC|270=7|271=1"),
              b"\xff\xfe", _message(5, "279=2|269=1|55=BB|270=7", "279=0|269=1|55=BB|270=8")]
    when = dt.datetime(2024, 3, 4, 9, 30)
    rows = spark.createDataFrame([("md.fix.incremental", 0, i, when, None, v) for i, v in enumerate(values)],
                                 "topic string, partition int, offset long, timestamp timestamp, key binary, value binary").coalesce(1)
    spark.dataSource.register(_FolderStore)
    stores = {}
    for name, parts in (("one", [range(6)]), ("many", [[i] for i in (3, 0, 5, 1, 4, 2)])):
        source, out, stores[name] = (os.path.join(scratch, f"{name}_{x}") for x in ("in", "out", "store"))
        os.makedirs(stores[name])
        for k, part in enumerate(parts):  # every further part is a restart
            rows.filter(F.col("offset").isin(*part)).write.parquet(f"{source}_part{k}")
            os.makedirs(source, exist_ok=True)
            file = next(f for f in os.listdir(f"{source}_part{k}") if f.endswith(".parquet"))
            os.link(f"{source}_part{k}/{file}", f"{source}/feed_records_{k}.parquet")
            store = _WriteOnly("folder_store", {"folder": stores[name], "key": "symbol"})
            jobs.feed_book_documents_stream_job(spark, source, f"{out}_connector", store=store)
            found = jobs.feed_book_documents_stream_job(spark, source, out)
        docs = {r["symbol"]: r for r in found.collect()}
        assert [int(x["price"]) for x in docs["AA"]["bids"]] == [10] and [int(x["qty"]) for x in docs["AA"]["asks"]] == [3]
        assert docs["BB"]["bids"] == docs["BB"]["asks"] == [] and set(docs) == {"AA", "BB"} and docs["BB"]["updated_at"].minute == 5
    read = lambda folder: {f: open(os.path.join(folder, f)).read() for f in os.listdir(folder)}
    assert read(stores["one"]) == read(stores["many"]) and set(read(stores["one"])) == {"AA", "BB"}
