"""Pairwise Pearson correlation of per-symbol return series.

Correlating every pair of symbols over the hours both traded needs, per pair, the
overlap count and the sums x, y, x², y², xy over that overlap. Rather than joining
the return table with itself (which would materialise every pair of symbols for
every hour), each task turns its share of hours into small dense matrices and
accumulates the pair sums with matrix products (a Gram-matrix step); the partial
sums are then added up per pair with an ordinary aggregation. The shuffle carries
one row per pair and task, independent of the number of hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMS_SCHEMA = ("symbol_a string, symbol_b string, n long, sx double, sy double, "
                "sxx double, syy double, sxy double")


def pairwise_correlation(returns: DataFrame, min_overlap: int = 24) -> DataFrame:
    """One row per unordered symbol pair (``symbol_a < symbol_b``) with at least
    ``min_overlap`` common hours: ``overlap`` and Pearson ``correlation`` (null when
    either series has zero variance over the overlap).

    ``returns`` holds (symbol, bar_start, log_return) with non-null returns. Hours
    are hash-partitioned so each hour's returns sit in one task.
    """
    def _pair_sums(batches):
        import numpy as np
        import pandas as pd

        frames = [b for b in batches if len(b)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        wide = pdf.pivot_table(index="bar_start", columns="symbol", values="log_return", aggfunc="first")
        symbols = np.array(wide.columns, dtype=object)
        x = wide.to_numpy(dtype="float64")
        m = ~np.isnan(x)
        xv = np.where(m, x, 0.0)
        mf = m.astype("float64")
        n = mf.T @ mf
        sx = xv.T @ mf          # sum of a's returns over hours where b is present
        sxx = (xv * xv).T @ mf
        sxy = xv.T @ xv
        ia, ib = np.triu_indices(len(symbols), k=1)
        keep = n[ia, ib] > 0
        ia, ib = ia[keep], ib[keep]
        yield pd.DataFrame({
            "symbol_a": symbols[ia], "symbol_b": symbols[ib], "n": n[ia, ib].astype("int64"),
            "sx": sx[ia, ib], "sy": sx[ib, ia], "sxx": sxx[ia, ib], "syy": sxx[ib, ia], "sxy": sxy[ia, ib],
        })

    r = returns.select("symbol", "bar_start", "log_return").repartition("bar_start")
    partial = r.mapInPandas(_pair_sums, _SUMS_SCHEMA)
    # Symbols are ordered in each task by their binary order (pandas sorts pivot
    # columns), so symbol_a < symbol_b holds in every partial row.
    s = partial.groupBy("symbol_a", "symbol_b").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")])
    n = F.col("n").cast("double")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    va = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vb = F.col("syy") - F.col("sy") * F.col("sy") / n
    corr = F.when((va > F.col("sxx") * 1e-12) & (vb > F.col("syy") * 1e-12), cov / F.sqrt(va * vb))
    return (s.filter(F.col("n") >= min_overlap)
            .select("symbol_a", "symbol_b", F.col("n").alias("overlap"), corr.alias("correlation")))
