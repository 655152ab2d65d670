"""Idempotent sinks for streaming jobs.

Files have no upsert. A keyed table is therefore kept as one folder per micro-batch,
each written with overwrite, so replaying a batch after a failure rewrites the same
folder and changes nothing. Every so many batches the folder holds the whole table as it
stands instead of the batch's changes (``merged=1``). Readers start from the last such
folder, so reads stay cheap however long a job runs; what lies before it is no longer
read and can be removed by the store's retention rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PLACE = "merged int, batch_id long"


@dataclass(frozen=True)
class ConnectorStore:
    """A store that a Spark connector writes to, such as a document database.

    ``fmt`` and ``options`` are the connector's own and name the key by which it replaces
    documents, so that writing a batch again changes nothing.
    """

    fmt: str
    options: Mapping[str, str] = field(default_factory=dict)
    mode: str = "append"

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch; made for ``foreachBatch``."""
        batch.write.format(self.fmt).options(**self.options).mode(self.mode).save()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.fmt).options(**self.options).load()


@dataclass(frozen=True)
class KeyedTable:
    """A table with one current row per key, updated by micro-batches.

    The current row of a key is that of the newest batch or, with ``order``, the one with
    the greatest ordering columns (the newest batch breaks ties), so that arrival order
    does not matter. ``fmt`` and ``options`` are those of Spark's file writers.
    """

    path: str
    keys: Sequence[str]
    schema: str
    order: Sequence[str] = ()
    merge_every: int = 50
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch; made for ``foreachBatch``."""
        merged = int(batch_id > 0 and batch_id % self.merge_every == 0)
        if merged:
            columns = batch.columns
            earlier = self._versions(batch.sparkSession, batch_id)
            batch = self._current(earlier.unionByName(batch.select("*", F.lit(0).alias("merged"), F.lit(batch_id).alias("batch_id")))).select(columns)
        batch.write.mode("overwrite").format(self.fmt).options(**self.options).save(
            f"{self.path}/merged={merged}/batch_id={batch_id}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The current row of every key, or how it stood ``before`` a batch."""
        return self._current(self._versions(spark, before))

    def _versions(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Rows of the last merged folder and of the batches after it."""
        stored = spark.read.schema(f"{self.schema}, {PLACE}").format(self.fmt).options(**self.options).load(self.path)
        if before is not None:
            stored = stored.filter(F.col("batch_id") < before)
        start = stored.filter("merged = 1").agg(F.max("batch_id")).first()[0]
        return stored if start is None else stored.filter(F.col("batch_id") >= start)

    def _current(self, versions: DataFrame) -> DataFrame:
        columns = [c for c in versions.columns if c not in ("merged", "batch_id")]
        rank = F.struct(*self.order, "batch_id")
        latest = versions.groupBy(*self.keys).agg(F.max_by(F.struct(*columns), rank).alias("_r"))
        return latest.select("_r.*")
