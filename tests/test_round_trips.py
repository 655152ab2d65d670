"""Writers and readers through real files, each in a new temporary folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fixtape import configure
from fixtape.plans import logs as log_plans
from fixtape.plans import responses as response_plans
from fixtape.schemas import API_RESPONSES
from fixtape.sources.logs import log_scan, write_log_files
from fixtape.sources.sinks import JSON_TIMESTAMP_FORMAT, response_sink
from fixtape.sources.tables import read_table


def test_log_files_round_trip(spark, sf001, scratch):
    configure(spark)
    lines = read_table(spark, sf001, "fix_lines").select("file", "value")
    out = os.path.join(scratch, "logs")
    write_log_files(lines, out)
    back = log_scan(spark, os.path.join(out, "*"))
    assert not back.filter("file is null or file = ''").count()
    assert back.count() == lines.count()
    assert back.select("value").exceptAll(lines.select("value")).count() == 0
    assert lines.select("value").exceptAll(back.select("value")).count() == 0


def test_response_archive_keeps_bodies_and_microseconds(spark, sf001, scratch):
    configure(spark)
    r = read_table(spark, sf001, "api_responses").withColumn("fetch_date", F.to_date("fetched_at"))
    ok = r.filter(F.col("status") == 200)
    out = os.path.join(scratch, "archive")
    response_sink(ok, out)
    back = spark.read.schema(API_RESPONSES).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(out)
    cols = ["response_id", "fetched_at", "body"]
    assert back.select(cols).exceptAll(ok.select(cols)).count() == 0
    assert ok.select(cols).exceptAll(back.select(cols)).count() == 0


def test_archive_job_rerun_adds_no_duplicates(spark, sf001, scratch):
    out = os.path.join(scratch, "archive")
    first = log_plans.fix_log_archive_job(spark, sf001, out_dir=out).count()
    second = log_plans.fix_log_archive_job(spark, sf001, out_dir=out).count()
    assert first == second == read_table(spark, sf001, "fix_lines").count()


def test_response_archive_job_reports_every_response(spark, sf001, scratch):
    report = response_plans.response_archive_job(spark, sf001, out_dir=os.path.join(scratch, "a"))
    assert report.count() == read_table(spark, sf001, "api_responses").count()
    assert report.filter(F.col("archived") != F.col("ok")).count() == 0
