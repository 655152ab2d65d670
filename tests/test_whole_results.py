"""Results cover all their input, strict parsing, and reruns. Inputs are made up here."""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtape import configure
from fixtape.functions.json import is_json
from fixtape.operators import market as trades
from fixtape.operators.responses import kline_ingest
from fixtape.plans import logs, market, responses
from fixtape.session import shared_dir
from fixtape.sources.tables import read_table

T0 = dt.datetime(2024, 3, 5, 10)
TICKS = ("seq long, ts timestamp, received_at timestamp, symbol string, price decimal(18,8), qty decimal(18,8), aggressor string")


@pytest.mark.parametrize("body, valid", [
    ('{"a":1}', True), ('{"a":1,"a":2}', True), (" [1, 2] ", True), ("null", True), ('{"a":1} xyz', False),
    ("[1,2] []", False), ("1,2", False), ('{"a":', False), ("", False), (None, False), ("<html>", False)])
def test_only_whole_json_bodies_count(spark, body, valid):
    frame = configure(spark).createDataFrame([(body,)], "body string")
    assert frame.select(is_json(F.col("body"))).first()[0] is valid


def test_candle_times_follow_the_stated_unit(spark):
    body = '[[1709632800000000,"1","2","1","2","5"]]'
    rows = spark.createDataFrame([(1, T0, "klines", "AB", "1h", 200, body), (2, T0, "klines", "AB", "1h", 200, body.replace("000000,", "000,"))],
                                 "response_id long, fetched_at timestamp, endpoint string, symbol string, bar_interval string, status int, body string")
    start = lambda n, unit: kline_ingest(rows.filter(f"response_id = {n}"), unit).first()["bar_start"]
    assert start(1, "us") == start(2, "ms") == T0


def test_a_volume_too_large_for_its_type_fails(spark):
    big = Decimal("9000000000")
    ticks = spark.createDataFrame([(i, T0, T0, "AB", Decimal(1), big, "buy") for i in range(3)], TICKS)
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        trades.ohlcv_bars(ticks).collect()


def test_every_symbol_with_a_return_has_its_nearest_centre(spark, sf01):
    rows = market.symbol_return_clusters(spark, sf01, k=4).toPandas()
    bars = trades.ohlcv_bars(read_table(spark, sf01, "trade_ticks"))
    assert set(rows["symbol"]) == {r["symbol"] for r in trades.bar_returns(bars).filter("log_return is not null").select("symbol").distinct().collect()}
    steady = rows[rows["returns"] >= 24]
    names = ["mean_return", "volatility", "mean_abs_return", "up_share", "lag1_autocorr", "log_trades"]
    x = ((rows[names] - steady[names].mean()) / steady[names].std()).to_numpy()
    centres = np.array([x[(rows["cluster"] == c) & (rows["returns"] >= 24)].mean(0) for c in sorted(set(steady["cluster"]))])
    nearest = np.linalg.norm(x[:, None] - centres, axis=2)
    own = nearest[np.arange(len(x)), np.searchsorted(sorted(set(steady["cluster"])), rows["cluster"])]
    assert np.allclose(own, rows["distance"], atol=0.05) and (own <= nearest.min(1) + 0.05).all()


def test_the_latest_bar_is_scored_without_a_label(spark, sf01):
    rows = market.next_bar_direction_model(spark, sf01).toPandas()
    last = rows.sort_values("bar_start").groupby("symbol").tail(1)
    assert last["label"].isna().all() and last["p_up"].between(0, 1).all()
    assert rows["label"].isna().sum() == rows["symbol"].nunique()


def test_a_cluster_without_a_shared_folder_is_an_error():
    class Settings:
        def get(self, key, default=None):
            return default

    class Cluster:
        conf = Settings()
        sparkContext = type("Context", (), {"master": "yarn", "getConf": lambda self: Settings()})()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Cluster())


def test_search_reads_real_log_files(spark, scratch):
    for name, text in (("a.log", "35=A\x0155=AB\x01\r\n\n35=X\x0155=CD\x01\n"), ("b 1.log", "35=X\x0155=AB\x01")):
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write(text)
    found = logs.fix_log_search_job(spark, None, "55=AB", paths=scratch).collect()
    assert sorted((r["file"], r["message"]) for r in found) == [("a.log", "{35=A, 55=AB}"), ("b 1.log", "{35=X, 55=AB}")]


def test_a_limited_history_leaves_the_stored_one_whole(spark, sf01, scratch):
    whole = responses.kline_history_job(spark, sf01, out_dir=scratch).count()
    latest = responses.kline_history_job(spark, sf01, out_dir=scratch).agg(F.max("bar_start")).first()[0]
    assert responses.kline_history_job(spark, sf01, start=latest, out_dir=scratch).count() == 1
    assert spark.read.parquet(f"{scratch}/history").count() == whole > 1


def test_a_rerun_replaces_rejects_that_are_gone(spark, scratch):
    archived = {}
    for value in ("35=A\x01junk", "35=A\x01"):
        folder = os.path.join(scratch, uuid.uuid4().hex)
        spark.createDataFrame([(1, "m_20240306.log", value)], "line_id long, file string, value string").write.parquet(f"{folder}/fix_lines.parquet")
        logs.fix_log_archive_job(spark, folder, out_dir=f"{scratch}/out").collect()
        archived[value] = spark.read.parquet(f"{scratch}/out/rejects").filter("token is not null").count()
    assert list(archived.values()) == [1, 0]
