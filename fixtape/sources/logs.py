"""FIX log files as DataFrames of lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def file_name() -> Column:
    """Base name of the file that a row was read from. Spark gives it as part of an
    address, in which a plus sign is no blank."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def log_scan(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of the log files at ``paths`` (files, folders or globs):
    ``file`` (the file's base name) and ``value`` (the raw line), blank lines kept.

    Plain text files split across tasks; gzipped logs are read whole by one task
    each, so keep compressed logs to moderate sizes.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(paths)
    return raw.select(
        file_name().alias("file"),
        F.col("value"),
    )


def write_log_files(lines: DataFrame, out_dir: str) -> None:
    """Write ``(file, value)`` lines as plain text logs, one folder per file name."""
    lines.select("file", "value").write.mode("overwrite").partitionBy("file").text(out_dir)
