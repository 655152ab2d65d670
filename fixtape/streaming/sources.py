"""Streaming sources.

A deployment reads the live feed from a message bus (``format="kafka"``) or new
files from a landing folder; tests and replays read the archived tables as a file
stream. Both yield the same columns, so every job runs unchanged on either.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixtape.schemas import FEED_RECORDS, TABLES
from fixtape.sources.logs import file_name


#: Files that one micro-batch reads at most, so that a backlog arrives in many batches.
FILES_PER_BATCH = 64


def table_stream(spark: SparkSession, source: str | DataFrame, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Rows of table ``name`` as a stream with its declared schema.

    ``source`` is a folder in which ``<name>*.parquet`` lie or appear, each of them a Parquet
    file or a folder of such files, as Spark writes tables. It may also be another stream with
    the table's columns, such as one of :func:`bus_stream`; every job passes its second
    argument on to here.
    """
    if isinstance(source, DataFrame):
        return source
    reader = spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source.rstrip('/')}/{name}*.parquet")


def bus_stream(spark: SparkSession, fmt: str = "kafka", options: Mapping[str, str] | None = None) -> DataFrame:
    """Records of a message bus with the bus record columns (topic, partition,
    offset, timestamp, key, value). For Kafka pass e.g. ``kafka.bootstrap.servers``
    and ``subscribe`` in ``options``; the Kafka connector must be on the classpath."""
    raw = spark.readStream.format(fmt).options(**(options or {})).load()
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEED_RECORDS.fields])


def log_file_stream(spark: SparkSession, path: str) -> DataFrame:
    """Lines of log files appearing in ``path``: ``file`` (base name) and ``value``; their
    ``line_id`` is null."""
    raw = spark.readStream.format("text").load(path)
    return raw.select(F.lit(None).cast("long").alias("line_id"), file_name().alias("file"), "value")
