"""A single sortable key for "last by (ts, seq)" aggregations.

``max_by(value, struct(ts, seq))`` is planned as a sort-based aggregation because
the ordering is a struct. Packing (ts, seq) into one DECIMAL(38,0), monotone in
(ts, seq), keeps the aggregation hash-based with map-side partial aggregation:

    key = unix_micros(ts) * 10^20 + (seq + 2^63)

``seq + 2^63`` lies in [0, 1.85e19), below 10^20, so the two parts never overlap,
and the key stays below 10^38 for any timestamp before year 5000. Both parts can be
read back from the key, so ``max(key)`` also yields the winning ts and seq.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_TYPE = "decimal(38,0)"


def _const(text: str) -> Column:
    return F.expr(f"CAST({text} AS DECIMAL(38,0))")


def ts_seq_key(ts: Column, seq: Column) -> Column:
    """Order key of (ts, seq); null when either is null."""
    return (F.unix_micros(ts).cast(KEY_TYPE) * _const("100000000000000000000")
            + (seq.cast(KEY_TYPE) + _const("9223372036854775808")))


def key_ts(key: Column) -> Column:
    """The timestamp packed in a key."""
    return F.timestamp_micros(F.floor(key / _const("100000000000000000000")).cast("long"))


def key_seq(key: Column) -> Column:
    """The sequence number packed in a key."""
    return (F.pmod(key, _const("100000000000000000000")) - _const("9223372036854775808")).cast("long")
