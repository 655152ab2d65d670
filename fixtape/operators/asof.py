"""As-of matching: for each probe row, the last event of the same key at or before
the probe's time.

Spark has no as-of join. Events and probes are unioned and ordered by (time, kind,
seq) with events before probes at equal times, so "at or before" holds. The scan
runs per (key, time chunk) so a busy key spreads over tasks; the first probes of a
chunk take the last event of the nearest earlier chunk from a per-chunk summary
(one row per key and chunk).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixtape.functions.buckets import bucket_index


def asof_last(probes: DataFrame, probe_time: str, events: DataFrame, event_time: str, event_seq: str,
              by: Sequence[str], payload: Mapping[str, Column], chunk: str = "1d") -> DataFrame:
    """``probes`` with the ``payload`` columns of the last event (by time, then
    ``event_seq``) of the same ``by`` key whose time is at or before the probe's;
    null when there is none. Probe rows are kept one for one."""
    by = list(by)
    others = [c for c in probes.columns if c not in by and c != probe_time]
    pstruct = F.struct(*[c.alias(n) for n, c in payload.items()])
    ptype = events.select(pstruct.alias("_p")).schema["_p"].dataType
    ev = events.select(*by, F.col(event_time).alias("_t"), F.lit(0).alias("_kind"),
                       F.col(event_seq).cast("long").alias("_seq"), pstruct.alias("_p"),
                       *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in others])
    pr = probes.select(*by, F.col(probe_time).alias("_t"), F.lit(1).alias("_kind"),
                       F.lit(None).cast("long").alias("_seq"), F.lit(None).cast(ptype).alias("_p"), *others)
    u = ev.unionByName(pr).withColumn("_chunk", bucket_index(F.col("_t"), chunk))
    w = (Window.partitionBy(*by, "_chunk").orderBy("_t", "_kind", "_seq")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = (u.withColumn("_in", F.last("_p", ignorenulls=True).over(w))
               .filter(F.col("_kind") == 1))

    ev_last = (ev.withColumn("_chunk", bucket_index(F.col("_t"), chunk)).groupBy(*by, "_chunk")
               .agg(F.max_by("_p", F.struct("_t", "_seq")).alias("_last"), F.lit(0).alias("_kind")))
    pr_chunks = (pr.withColumn("_chunk", bucket_index(F.col("_t"), chunk)).select(*by, "_chunk").distinct()
                 .select(*by, "_chunk", F.lit(None).cast(ptype).alias("_last"), F.lit(1).alias("_kind")))
    wc = (Window.partitionBy(*by).orderBy(F.col("_chunk"), F.col("_kind").desc())
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = (ev_last.unionByName(pr_chunks).withColumn("_carry", F.last("_last", ignorenulls=True).over(wc))
             .filter(F.col("_kind") == 1)
             .select(*[F.col(k).alias(f"_ck_{k}") for k in [*by, "_chunk"]], "_carry"))
    cond = [F.col(k).eqNullSafe(F.col(f"_ck_{k}")) for k in [*by, "_chunk"]]
    j = scanned.join(carry, cond, "left")
    matched = F.coalesce(F.col("_in"), F.col("_carry"))
    return j.select(*by, F.col("_t").alias(probe_time), *others,
                    *[matched[n].alias(n) for n in payload]).select(*probes.columns, *payload.keys())
