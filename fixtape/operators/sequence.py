"""Ordered scans that stay parallel when one key holds a large share of the rows.

Looking at the previous row of a key (previous trade of a symbol, previous line of a
log file) is a window over the key. When one key holds a third of all rows, a plain
``Window.partitionBy(key)`` puts that third into one task. These helpers split each
key into ordered chunks (a time bucket, or a range of line ids), run the window per
(key, chunk), and repair the first row of every chunk from a small per-chunk summary
table, whose size is the number of (key, chunk) pairs and not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_max(df: DataFrame, keys: Sequence[str], order: str, value: str, name: str, chunk: Column,
                     upto: int = 0) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the rows of the same ``keys`` up to ``upto``
    rows after the current one in ``order`` (-1: without it). ``keys`` are not null;
    ``chunk`` is as for :func:`with_previous`."""
    df = df.withColumn("_chunk", chunk)
    inner = F.max(value).over(Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, upto))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = df.groupBy(*keys, "_chunk").agg(F.max(value).alias("_max")).select(*keys, "_chunk", F.max("_max").over(earlier).alias("_before"))
    return df.withColumn("_inner", inner).join(before, [*keys, "_chunk"]).withColumn(
        name, F.greatest("_inner", "_before")).drop("_chunk", "_inner", "_before")


def with_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str, chunk: Column) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``keys`` up to and with
    the current one in ``order``, in the type of ``value``. ``keys`` and ``value`` are not
    null; ``chunk`` is as for :func:`with_previous`."""
    kind = df.schema[value].dataType
    df = df.withColumn("_chunk", chunk)
    inner = F.sum(value).over(Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = df.groupBy(*keys, "_chunk").agg(F.sum(value).alias("_sum")).select(
        *keys, "_chunk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).cast(kind).alias("_before"))
    return df.withColumn("_inner", inner.cast(kind)).join(before, [*keys, "_chunk"]).withColumn(
        name, (F.col("_inner") + F.col("_before")).cast(kind)).drop("_chunk", "_inner", "_before")


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                  chunk: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each ``v`` in ``values``: its value on the previous row of
    the same ``keys`` in ``order`` (null on a key's first row).

    ``chunk`` must be non-decreasing in ``order`` within a key (a bucket of the first
    order column). Rows are assumed distinct in ``keys + order``. Null keys form
    their own group, as in a window.
    """
    keys, order, values = list(keys), list(order), list(values)
    df = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    inner = df.select(
        "*",
        *[F.lag(v).over(w).alias(f"_lag_{v}") for v in values],
        (F.row_number().over(w) == 1).alias("_first"),
    )
    last_in_chunk = (df.groupBy(*keys, "_chunk")
                     .agg(F.max_by(F.struct(*[F.col(v).alias(v) for v in values]),
                                   F.struct(*order)).alias("_last")))
    wc = Window.partitionBy(*keys).orderBy("_chunk")
    carry = last_in_chunk.select(*[F.col(k).alias(f"_ck_{k}") for k in [*keys, "_chunk"]],
                                 F.lag("_last").over(wc).alias("_carry"))
    cond = [F.col(k).eqNullSafe(F.col(f"_ck_{k}")) for k in [*keys, "_chunk"]]
    joined = inner.join(carry, on=cond, how="left")
    out = joined.select(
        *[c for c in df.columns if c != "_chunk"],
        *[F.when(F.col("_first"), F.col("_carry")[v]).otherwise(F.col(f"_lag_{v}")).alias(prefix + v)
          for v in values],
    )
    return out
