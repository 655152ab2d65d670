"""Reading the stored input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fixtape.schemas import TABLES
from fixtape.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<tables_dir>/<name>.parquet``, with its declared schema.

    Column pruning and filters of later steps reach the Parquet scan, so a job that
    needs two columns reads two columns.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
