"""Exact nearest-rank quantiles of large groups.

Sorting all values of a group in one task does not scale when a group holds a large
share of the rows. Values are therefore counted in bins of nearly equal value first; the
bin counts tell in which bin each quantile lies, and only the values of those bins are
put in order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bins for each doubling of the value.
BINS = 32


def nearest_rank(df: DataFrame, keys: Sequence[str], value: str, per_mille: Mapping[str, int],
                 unit: float = 1.0) -> DataFrame:
    """One row per group of ``keys``: ``n`` rows, their ``low`` and ``high`` value, and per
    entry of ``per_mille`` the smallest value such that at least that many thousandths of
    the rows are no greater. ``value`` holds no nulls and has steps of about ``unit``."""
    keys = list(keys)
    size = F.col("_v").cast("double") / F.lit(unit)
    counts = df.groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_bin", (F.signum(size) * F.floor(F.log2(F.abs(size) + 1) * BINS)).cast("long"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = counts.groupBy(*keys, "_bin").agg(F.sum("_n").alias("_n"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
    bins = bins.select(*keys, "_bin", "_n", F.sum("_n").over(upto).alias("_upto"), F.sum("_n").over(group).alias("n"),
                       F.min("_low").over(group).alias("low"), F.max("_high").over(group).alias("high"))
    reached = [(F.col("_upto") * 1000 >= F.col("n") * p) & ((F.col("_upto") - F.col("_n")) * 1000 < F.col("n") * p)
               for p in per_mille.values()]
    wanted = bins.filter(F.greatest(*reached)).select(
        *(F.col(k).alias(f"_of_{k}") for k in [*keys, "_bin"]), (F.col("_upto") - F.col("_n")).alias("_before"), "n", "low", "high")
    inside = counts.join(wanted, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in [*keys, "_bin"]])
    running = Window.partitionBy(*keys, "_bin").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("_rank", F.col("_before") + F.sum("_n").over(running))
    return ranked.groupBy(*keys).agg(
        F.max("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"),
        *(F.min(F.when(F.col("_rank") * 1000 >= F.col("n") * p, F.col("_v"))).alias(name) for name, p in per_mille.items()))
