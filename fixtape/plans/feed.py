"""Audits of the message-bus archive of the live FIX feed (``feed_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fixtape.operators import feed
from fixtape.session import configure
from fixtape.sources.tables import read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "feed_records")


def feed_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.offset_audit(_records(spark, tables_dir))


def feed_duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.duplicate_messages(_records(spark, tables_dir))


def feed_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag of the bus behind the senders; tells which watermark the streaming jobs need."""
    return feed.lag_profile(_records(spark, tables_dir))
